"""Tests for shuffle volume and memory use in all-pairs symbol comparisons. All prices are synthetic."""

import numpy as np
import pyarrow as pa
from pyspark.sql import GroupedData
from pyspark.sql.functions import date_add

from closebook.analytics import comovement
from closebook.analytics.peers import PeerSearchConfig, find_nearest_peers
from closebook.operators import tiles
from tests.made_up import bars, closes_from_returns


def test_each_series_is_grouped_once_regardless_of_tile_count(spark, monkeypatch):
    row_counts = []
    original_apply = GroupedData.applyInArrow

    def spy_apply(grouped: GroupedData, *args):
        row_counts.append(grouped._df.count())
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply)
    rng = np.random.default_rng(0)
    returns = rng.normal(0, 0.02, 70) + rng.normal(0, 0.005, (20, 70))
    raw = bars(
        spark,
        **{f"S{i}": closes_from_returns(series) for i, series in enumerate(returns)},
    )
    assert (
        find_nearest_peers(raw, PeerSearchConfig(recall=1, block_symbols=3)).count()
        == 20 * 5
    )
    assert (
        comovement.find_correlated_pairs(
            raw, min_shared_days=60, block_symbols=3
        ).count()
        == 20 * 19 / 2
    )
    assert row_counts == [20, 20]


def test_block_memory_is_bounded_for_many_symbols_with_disjoint_dates(
    spark, monkeypatch
):
    block_sizes = []

    def get_large_market_block_size(symbols: int, days: int, cores: int) -> int:
        block_sizes.append(tiles.block_size(10**7, days, cores))
        return block_sizes[-1]

    monkeypatch.setattr(comovement, "block_size", get_large_market_block_size)
    closes = closes_from_returns(np.random.default_rng(0).normal(0, 0.01, 10))
    shifted_df = bars(spark, C=closes).withColumn("date", date_add("date", 700))
    groups = comovement.find_comovement_groups(
        bars(spark, A=closes, B=closes).unionByName(shifted_df), min_shared_days=10
    )
    assert sorted(groups.collect()) == [
        ("A", "A", 2, 1),
        ("B", "A", 2, 1),
        ("C", "C", 1, 0),
    ]
    calendar_days, bytes_per_return = 20, 8
    assert block_sizes[0] * calendar_days * bytes_per_return <= 12e6


def test_tile_comparison_yields_pairs_in_batches(monkeypatch):
    monkeypatch.setattr(
        comovement, "_compare_all", lambda raw, min_days, size, compare, schema: compare
    )
    indices = np.arange(1_500)
    returns = np.tile(np.random.default_rng(0).normal(0, 0.01, 10), (len(indices), 1))
    tile = tiles.Tile(
        pa.chunked_array([indices]),
        returns,
        returns != 0,
        indices,
        indices,
        diagonal=True,
    )
    batch_sizes = [
        batch.num_rows
        for batch in comovement.find_correlated_pairs(None, min_shared_days=10)(tile)
    ]
    assert (
        sum(batch_sizes) == 1_500 * 1_499 / 2
        and max(batch_sizes) < sum(batch_sizes) / 3
    )
