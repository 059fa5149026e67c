"""Test the distributed operators against brute-force results, with hot keys and many partitions."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from closebook.analytics.revisions import build_version_history
from closebook.functions.arrays import count_at_most
from closebook.operators.components import (
    find_component_roots,
    merge_components_locally,
)
from closebook.operators.correlation import find_correlated_pairs_in_tile
from closebook.operators.ordering import exact_medians, with_position
from closebook.operators.rolling import (
    ExponentialSmoothing,
    with_preceding_maxima,
    with_exponential_smoothing,
)
from closebook.operators.skew import salted_join
from closebook.operators.tiles import Tile
from closebook.queries.audits_sql import BAR_VERSION_HISTORY
from closebook.sources.inputs import Inputs
from closebook.sources.scratch import new_scratch_path, get_checkpoint_dir
from tests.compare import assert_same_rows, run_sql
from tests.made_up import bars, make_dataframe


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which half of the rows share one key."""
    return spark.range(3_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 100)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, facts, how):
    lookup_df = spark.range(50).select(
        col("id").alias("key"), lit("found").alias("value")
    )
    joined_df = salted_join(
        facts, lookup_df, ["key"], how, spread_by=["id"], rows_per_task=25
    )
    assert_same_rows(joined_df, facts.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(
    spark, as_on_a_cluster, facts
):
    joined_df = salted_join(
        facts,
        spark.range(100).toDF("key"),
        ["key"],
        "inner",
        spread_by=["id"],
        rows_per_task=40,
    )
    assert max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 750


def test_salted_join_distributes_duplicate_rows_across_partitions(
    spark, as_on_a_cluster
):
    duplicates_df = spark.range(3_000, numPartitions=30).select(
        lit(0).alias("key"), lit(1).alias("id")
    )
    joined_df = salted_join(
        duplicates_df,
        make_dataframe(spark, [(0,)], "key int"),
        ["key"],
        "inner",
        spread_by=["id"],
        rows_per_task=40,
    )
    assert (
        max(Counter(joined_df.select(spark_partition_id()).collect()).values()) < 1_000
    )


def test_positions_are_consecutive_across_partitions(as_on_a_cluster, facts):
    ranked = with_position(facts, [desc("id")], ["key"]).toPandas()
    ids_by_key = ranked.groupby("key").id
    assert (ranked.position == ids_by_key.rank(ascending=False)).all()
    assert (ranked.group_size == ids_by_key.transform("size")).all()


def test_medians_are_exact_for_groups_of_any_size(spark, as_on_a_cluster):
    rng = np.random.default_rng(0)
    groups = [
        rng.normal(size=size)
        for size in (*range(1, 30), 333, 334, 667, 1_000, 2_001, 60_000)
    ]
    groups += [
        np.repeat([1.0, 2.0], 5_000),
        np.where(rng.random(30_000) < 0.4, 0, rng.normal(size=30_000)),
    ]
    df = make_dataframe(
        spark,
        [(i, value) for i, values in enumerate(groups) for value in values.tolist()],
        "i int, x double",
    )
    actual = exact_medians(df.repartition(9), ["i"], "x").orderBy("i").collect()
    assert [(row["count"], row.median) for row in actual] == [
        (len(values), np.median(values)) for values in groups
    ]


def test_versions_are_numbered_across_partitions(
    spark, as_on_a_cluster, awkward_folder
):
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    versions_df = build_version_history(
        Inputs(spark, awkward_folder).read("incoming_bars")
    )
    assert_same_rows(versions_df, run_sql(BAR_VERSION_HISTORY, awkward_folder))


def test_binary_search_count_matches_linear_scan(spark):
    arrays = [
        None,
        *([i // 2 for i in range(size)] for size in (*range(10), 16, 31, 32, 33)),
    ]
    df = make_dataframe(
        spark,
        [(values, bound) for values in arrays for bound in range(-1, 18)],
        "xs array<int>, bound int",
    )
    for values, bound, count in df.withColumn(
        "n", count_at_most(col("xs"), col("bound"))
    ).collect():
        assert count == sum(value <= bound for value in values or [])


@pytest.mark.parametrize("rate", [0.05, 0.9])
def test_exponential_smoothing_matches_pandas_across_blocks(spark, rate):
    closes = np.random.default_rng(0).choice([0.0001, 3, 99_999_999], 900)
    smoothed_df = with_exponential_smoothing(
        bars(spark, A=closes, B=[7]),
        {"mean": ExponentialSmoothing(col("close").cast("double"), rate)},
    )
    expected = [*pd.Series(closes).ewm(alpha=rate, adjust=False).mean(), 7]
    np.testing.assert_allclose(
        [row.mean for row in smoothed_df.orderBy("symbol", "date").collect()],
        expected,
        rtol=1e-12,
    )


@pytest.mark.parametrize("length", [1, 2, 9, 11, 30])
def test_rolling_max_from_short_frames_matches_full_frame(spark, length):
    closes = np.random.default_rng(0).permutation(100).tolist()
    rows = (
        with_preceding_maxima(bars(spark, A=closes), {"most": col("close")}, length)
        .orderBy("date")
        .collect()
    )
    assert [row.most for row in rows] == [
        max(closes[:i][-length:], default=None) for i in range(len(closes))
    ]


@pytest.mark.parametrize(
    ("min_correlation", "min_days"), [(0.7, 120), (0.3, 5), (0.99, 20)]
)
def test_finds_all_pairs_in_tile_despite_missing_values_drift_and_outliers(
    min_correlation, min_days
):
    rng = np.random.default_rng(0)
    num_symbols = 400
    num_days = 250

    def sample_per_symbol(*choices: float) -> np.ndarray:
        return rng.choice(choices, (num_symbols, 1))

    returns = rng.normal(size=num_days) + rng.normal(
        size=(num_symbols, num_days)
    ) * sample_per_symbol(0, 0.1, 0.65, 1.5, 9)
    returns = (returns + sample_per_symbol(0, 0, 0, -3, 3, 500)) * sample_per_symbol(
        1e-6, 1e-2
    )
    returns[:, :3] *= sample_per_symbol(1, 1, 1e5)
    present = (rng.random(returns.shape) >= sample_per_symbol(0, 0, 0.01, 0.4)) & (
        np.arange(num_days) >= sample_per_symbol(0, 12, 125)
    )
    returns[~present] = 0
    indices = np.arange(num_symbols)
    tile = Tile(
        pa.chunked_array([indices]), returns, present, indices, indices, diagonal=True
    )

    actual = {
        (i, j): value
        for edges in find_correlated_pairs_in_tile(tile, min_correlation, min_days)
        for i, j, _, value in zip(*edges)
    }
    expected = (
        pd.DataFrame(returns.T).where(present.T).corr(min_periods=min_days).values
    )
    pairs = list(zip(*np.nonzero(np.triu(expected >= min_correlation, 1))))
    assert len(pairs) > 1_000 and sorted(actual) == pairs
    np.testing.assert_allclose(
        [actual[pair] for pair in pairs], [expected[pair] for pair in pairs], rtol=1e-9
    )


def test_screening_keeps_pair_just_above_threshold():
    rng = np.random.default_rng(0)
    indices = np.arange(2)
    for drift in np.repeat([0, 3, 50], 30):
        returns = rng.normal(size=750) + rng.normal(drift, 0.6, (2, 750))
        tile = Tile(
            pa.chunked_array([indices]),
            returns,
            np.ones((2, 750), bool),
            indices,
            indices,
            diagonal=True,
        )
        thresholds = np.corrcoef(returns)[0, 1] + np.array([-1e-10, 1e-10])
        assert [
            len(next(find_correlated_pairs_in_tile(tile, threshold, 120)).ends)
            for threshold in thresholds
        ] == [1, 0]


@pytest.mark.parametrize("broadcast_keys", [10, 10_000])
def test_salts_every_hot_key_regardless_of_broadcast_limit(
    spark, as_on_a_cluster, monkeypatch, broadcast_keys
):
    monkeypatch.setattr("closebook.operators.skew._BROADCAST_KEYS", broadcast_keys)
    facts_df = spark.range(60_000).withColumn("key", col("id") % 1_500)
    joined_df = salted_join(
        facts_df,
        spark.range(1_500).toDF("key"),
        ["key"],
        "inner",
        spread_by=["id"],
        rows_per_task=4,
    )
    actual = joined_df.withColumn("task", spark_partition_id()).toPandas()
    assert len(actual) == 60_000 and actual.groupby("key").task.nunique().min() > 1


def test_connected_components_of_long_chain_star_and_self_loop(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((150, leaf) for leaf in range(100, 150)),
        (200, 200),
    ]
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(range(101, 151), 100)
    assert (
        dict(
            find_component_roots(make_dataframe(spark, edges, "a int, b int")).collect()
        )
        == expected
    )

    roots = np.arange(201)
    for edge_batch in np.array_split(np.array(edges), 3):
        merge_components_locally(roots, *edge_batch.T)
    assert roots.tolist() == [expected.get(node, node) for node in range(201)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "trial").startswith(
        f"{get_checkpoint_dir(spark)}/trial-"
    )
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
