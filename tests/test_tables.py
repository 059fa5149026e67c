"""Tests for keyed tables: write conflicts, partial failures, pruning and compaction."""

import re
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import DateType, LongType, StringType

from closebook.plans.maintenance import run_compaction
from closebook.schemas import RAW, build_schema
from closebook.sources.tables import (
    ConcurrentWriteError,
    Table,
    TableSpec,
    choose_bucket_count,
)
from tests.made_up import make_dataframe

SPEC = TableSpec(
    build_schema(name=StringType(), day=LongType(), value=LongType()),
    ("name", "day"),
    ("name",),
)
STORED_ROWS = [(f"n{i}", day, i) for i in range(40) for day in (1, 2)]


@pytest.fixture(params=[2, 20], ids=["few_buckets", "pruned_buckets"])
def table(request, spark, tmp_path) -> Table:
    table = Table(spark, tmp_path / "a table, too", SPEC, buckets=request.param)
    table.append(make_dataframe(spark, STORED_ROWS, SPEC.schema))
    return table


def read_sorted_rows(table: Table) -> list[tuple]:
    return sorted(
        map(tuple, Table(table.spark, table.folder.location, SPEC).read().collect())
    )


def batch(table: Table, *rows: tuple):
    return make_dataframe(table.spark, rows, SPEC.schema)


def test_new_table_is_readable_and_empty(spark, tmp_path):
    empty_df = Table(spark, tmp_path, SPEC).read()
    assert empty_df.columns == SPEC.schema.names and empty_df.isEmpty()


def test_rejects_schema_mismatch(spark, tmp_path):
    Table(spark, tmp_path, SPEC)
    with pytest.raises(ValueError, match="holds"):
        Table(spark, tmp_path, TableSpec(RAW, ("symbol",), ("symbol",)))


def test_rejects_partitioning_mismatch(spark, tmp_path):
    Table(spark, tmp_path, TableSpec(RAW, ("symbol", "date"), ("symbol",)))
    with pytest.raises(ValueError, match="by quarter of date"):
        Table(
            spark,
            tmp_path,
            TableSpec(RAW, ("symbol", "date"), ("symbol",), quarters_of="date"),
        )


def test_insert_absent_skips_existing_keys(table):
    inserted_df = table.insert_absent(
        batch(table, ("n1", 2, 99), ("n1", 3, 99), ("new", 1, 99))
    )
    assert sorted(inserted_df.collect()) == [("n1", 3, 99), ("new", 1, 99)]
    assert table.insert_absent(batch(table)).isEmpty()
    assert read_sorted_rows(table) == sorted(
        [*STORED_ROWS, ("n1", 3, 99), ("new", 1, 99)]
    )


def test_insert_absent_by_dates_inserts_only_unmatched_rows(spark, tmp_path):
    spec = TableSpec(
        build_schema(name=StringType(), day=DateType()), ("name", "day"), ("name",)
    )
    first, missing, last = (date(2024, 1, day) for day in (1, 2, 3))
    table = Table(spark, tmp_path, spec, buckets=2)
    table.append(
        make_dataframe(
            spark,
            [("a", first), ("a", first), ("a", last), ("a", None), (None, first)],
            spec.schema,
        )
    )

    def insert_rows(*rows: tuple) -> list:
        df = make_dataframe(spark, rows, spec.schema)
        return table.insert_absent(df, scope=df.union(df), by_dates="day").collect()

    assert insert_rows() == insert_rows(("a", first), ("a", last)) == []
    for new_row in [("a", missing), ("b", first), ("a", None), (None, first)]:
        assert insert_rows(("a", first), new_row) == [new_row]


def test_upsert_is_last_write_wins_including_nulls(table):
    snapshot_df = table.read()
    assert table.upsert(batch(table, ("n1", 2, None), ("new", 1, 5))).count() == 2
    assert table.upsert(batch(table, ("new", 1, 6))).collect() == [("new", 1, 6)]
    assert table.upsert(batch(table)).isEmpty()
    assert read_sorted_rows(table) == sorted(
        {*STORED_ROWS, ("n1", 2, None), ("new", 1, 6)} - {("n1", 2, 1)}
    )
    assert sorted(snapshot_df.collect()) == sorted(STORED_ROWS)


def test_failed_write_leaves_table_unchanged(table):
    failing_df = table.read().withColumn(
        "value", when(col("value") < 39, 0).otherwise(raise_error("stopped"))
    )
    with pytest.raises(PySparkException, match="stopped"):
        table.upsert(failing_df)
    assert read_sorted_rows(table) == sorted(STORED_ROWS)


def test_reads_ignore_uncommitted_files(table):
    uncommitted_path = table.folder.path(f"0000000002-base-{table.buckets}/bucket=0")
    batch(table, ("stray", 1, 1)).write.parquet(uncommitted_path)
    table.append(batch(table, ("new", 1, 1)))
    assert read_sorted_rows(table) == sorted([*STORED_ROWS, ("new", 1, 1)])


def test_labelled_writes_are_idempotent(table):
    def sum_by_key(df):
        return df.groupBy("name", "day").agg(F.sum("value").alias("value"))

    for _ in range(2):
        table.merge(batch(table, ("n0", 1, 10)), sum_by_key, label="increment-1")
        assert (
            table.insert_absent(
                batch(table, ("new", 1, 1)), label="increment-2"
            ).count()
            == 1
        )
    assert read_sorted_rows(table) == sorted(
        [("n0", 1, 10), *STORED_ROWS[1:], ("new", 1, 1)]
    )


def test_compaction_preserves_rows_and_reduces_file_count(table):
    table.append(table.read().withColumn("day", col("day") + 2), split_by=col("day"))
    expected = read_sorted_rows(table)
    compaction = run_compaction(table, buckets=3)
    assert compaction.files_before > compaction.files_after == table.buckets == 3
    assert read_sorted_rows(table) == expected
    assert table.superseded() and not any(
        "0000000003-base" in folder for folder in table.superseded()
    )
    table.upsert(batch(table, ("n0", 1, 7)))
    assert read_sorted_rows(table) == [("n0", 1, 7), *expected[1:]]


def test_upsert_and_lookup_prune_buckets_on_large_table(spark, tmp_path):
    table = Table(spark, tmp_path, SPEC, buckets=20)
    table.append(batch(table, *STORED_ROWS))
    table.upsert(batch(table, ("n7", 1, 0)))
    assert (
        len(list(Path(tmp_path).glob("*-rewrite-*/bucket=*")))
        == len(table.superseded())
        == 1
    )
    result_df = table.lookup(lit("n7"))
    assert sorted(result_df.collect()) == [("n7", 1, 0), ("n7", 2, 7)]
    assert (
        len({re.search(r"bucket=\d+", path)[0] for path in result_df.inputFiles()}) == 1
    )


def test_upsert_of_recent_dates_does_not_rewrite_older_partitions(spark, tmp_path):
    spec = TableSpec(
        build_schema(name=StringType(), day=DateType(), value=LongType()),
        ("name", "day"),
        ("name",),
        "day",
    )
    initial_rows = [
        (f"n{i}", date(2024, month, 1), 0) for i in range(8) for month in range(1, 13)
    ]
    table = Table(spark, tmp_path, spec, buckets=2)
    table.append(make_dataframe(spark, initial_rows, spec.schema))
    old_files = set(table.read().inputFiles())
    recent_rows = [(name, day, 1) for name, day, _ in initial_rows if day.month == 12]
    table.upsert(make_dataframe(spark, recent_rows, spec.schema))
    assert {
        re.search(r"period=\d+", path)[0]
        for path in old_files ^ set(table.read().inputFiles())
    } == {"period=20244"}
    table.upsert(make_dataframe(spark, [("n0", date(2024, 1, 1), 2)], spec.schema))
    other_rows = [(name, day, day.month // 12) for name, day, _ in initial_rows[1:]]
    assert sorted(table.read().collect()) == [("n0", date(2024, 1, 1), 2), *other_rows]
    assert table.lookup(lit("n0")).count() == 12


def test_conflicting_concurrent_write_fails_without_committing(table, monkeypatch):
    other_writer = Table(table.spark, table.folder.location, SPEC)
    original_read_near = table._read_near

    def read_with_concurrent_write(df, table_state):
        snapshot = original_read_near(df, table_state)
        other_writer.upsert(batch(table, ("n0", 1, 7)))
        return snapshot

    monkeypatch.setattr(table, "_read_near", read_with_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        table.upsert(batch(table, ("n0", 2, 8)))
    assert read_sorted_rows(table) == [("n0", 1, 7), *sorted(STORED_ROWS)[1:]]


def test_directory_listing_count_is_constant_across_upserts(table, monkeypatch):
    original_glob, listings = table.folder.glob, []
    monkeypatch.setattr(
        table.folder,
        "glob",
        lambda pattern: listings[-1].append(pattern) or original_glob(pattern),
    )
    for value in range(4):
        listings.append([])
        table.upsert(batch(table, ("n0", 1, value)))
    assert list(map(len, listings)) == [4, 4, 4, 4]
    assert read_sorted_rows(table) == [("n0", 1, 3), *sorted(STORED_ROWS)[1:]]


def test_bucket_count_scales_with_data_size(spark):
    assert [choose_bucket_count(spark, size) for size in (0, 100 << 20, 1 << 40)] == [
        2,
        4,
        4096,
    ]
