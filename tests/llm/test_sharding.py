"""Tests for sharding stratified by source."""

from zlib import crc32

import pandas as pd
import pytest

from closebook.llm import queries
from closebook.llm.sharding import assign_shards, write_shards


@pytest.fixture(scope="module")
def docs(spark):
    """Create skewed data: a dominant source, a null source, a source of duplicate rows and many single-row sources."""
    rows = (
        [(n, "hot") for n in range(1_500)]
        + [(n, None) for n in range(2_000, 2_203)]
        + [(None, "same")] * 400
    )
    rows += [(n, f"single{n}") for n in range(3_000, 3_800)]
    schema = "doc_id bigint, source string, row string, position string, shard string"
    return spark.createDataFrame([(*row, "r", "p", "s") for row in rows], schema)


def assert_balanced_and_contiguous(assignments: pd.DataFrame, n_shards: int):
    sizes = assignments.groupby("shard").size()
    assert list(sizes.index) == list(range(n_shards)) and sizes.max() - sizes.min() <= 1
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in assignments.groupby("shard").slot
    )


def test_each_shard_preserves_source_distribution(docs):
    assignments = assign_shards(docs, shards=7).toPandas()
    assert (
        list(assignments.columns)
        == ["doc_id", "source", "row", "position", "shard", "slot"]
        and len(assignments) == 2_903
    )
    assert_balanced_and_contiguous(assignments, 7)
    source_counts = pd.crosstab(
        assignments.source.fillna("none").str.rstrip("0123456789"), assignments.shard
    )
    assert (
        source_counts.div(source_counts.mean(axis=1), axis=0) - 1
    ).abs().max().max() < 0.15


def test_order_depends_on_seed_not_partitioning(docs):
    def collect_assignments(df, seed):
        return assign_shards(df, seed=seed).orderBy("shard", "slot").collect()

    assert (
        collect_assignments(docs.repartition(5), 1)
        == collect_assignments(docs, 1)
        != collect_assignments(docs, 2)
    )


def test_salting_does_not_change_assignments(docs, as_on_a_cluster, monkeypatch):
    expected = assign_shards(docs).orderBy("shard", "slot").collect()
    monkeypatch.setattr("closebook.llm.sharding._ROWS_PER_SALT", 7)
    assert assign_shards(docs).orderBy("shard", "slot").collect() == expected


def test_fewer_rows_than_shards(docs):
    assignments = assign_shards(docs.limit(3)).collect()
    assert len({row.shard for row in assignments}) == 3 and {
        row.slot for row in assignments
    } == {0}


def test_output_files_are_sorted_by_slot(docs, tmp_path, as_on_a_cluster):
    write_shards(docs, str(tmp_path / "shards"), shards=2)
    for shard, size in enumerate((1_452, 1_451)):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert len(files) > 1 and pd.concat(
            map(pd.read_parquet, files)
        ).slot.tolist() == list(range(size))


def test_query_assigns_every_document_to_a_shard(spark, sample_folder):
    assignments = (
        queries.shard_places(spark, sample_folder).toPandas().sort_values("doc_id")
    )
    encoded_texts = (
        pd.read_parquet(f"{sample_folder}/documents.parquet")
        .sort_values("doc_id")
        .text.str.encode("utf-8")
    )
    assert list(zip(assignments["size"], assignments.text_crc32)) == [
        (len(text) + 1, crc32(text)) for text in encoded_texts
    ]
    assert_balanced_and_contiguous(assignments, 8)
    source_counts = pd.crosstab(assignments.source, assignments.shard)
    assert source_counts.sub(source_counts.mean(axis=1), axis=0).abs().max().max() < 2
