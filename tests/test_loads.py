"""Test the load jobs: reruns, late-arriving bars, rejected records and restarts. All responses are synthetic."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from closebook import schemas
from closebook.operators.metrics import price_metrics
from closebook.plans import maintenance, merges
from closebook.plans.warehouse import Warehouse
from closebook.sources.tables import Table
from tests.made_up import NAN, bars, make_dataframe, payloads, weekdays

FIRST = datetime(2024, 3, 10, 2, 30)
SECOND = datetime(2024, 3, 11, 18)
CLOSES = list(range(100, 130))
DAYS = list(zip(weekdays(len(CLOSES)), CLOSES))


def count_by_timestamp(table: Table, column: str) -> dict[datetime, int]:
    return dict(table.read().groupBy(column).count().collect())


def test_setup_is_idempotent_with_custom_layer_locations(spark, tmp_path):
    def make_warehouse() -> Warehouse:
        return Warehouse(
            spark,
            tmp_path / "root",
            raw_location=tmp_path / "a",
            analytics_location=tmp_path / "b",
        )

    assert [
        table.read().count()
        for table in maintenance.run_setup(make_warehouse()).values()
    ] == [0, 0]
    for _ in range(2):
        make_warehouse().adopt(bars(spark, A=[1, 2]))
    assert [
        table.read().count()
        for table in maintenance.run_setup(make_warehouse()).values()
    ] == [2, 0]
    assert sorted(path.name for path in tmp_path.iterdir()) == ["a", "b"]


def make_bar_lines(spark):
    day, next_day = weekdays(2)
    rows = [
        (1, 1, SECOND, "a", day, 2.0),
        (2, 1, FIRST, "A", day, 1.00005),
        (3, 1, FIRST, "A", next_day, 3.0),
    ]
    rows += [(3, 2, FIRST, "A", day, NAN)] * 2
    return make_dataframe(
        spark, [(*row, *[row[-1]] * 3, 7) for row in rows], schemas.INCOMING_BARS
    )


def test_merging_bars_twice_inserts_and_quarantines_once(spark, warehouse):
    incoming_df = make_bar_lines(spark)
    assert [
        merges.run_bar_merge(df, warehouse)
        for df in (incoming_df, incoming_df, incoming_df.limit(0))
    ] == [1, 0, 0]
    assert warehouse.raw.read().select("close", "ingested_at").collect() == [
        (Decimal("1.0001"), FIRST)
    ]
    quarantined = (
        warehouse.refused_bars.read().select("batch_id", "line_no", "reason").collect()
    )
    assert sorted(quarantined) == [(3, 1, "bad_price"), (3, 2, "bad_price")]


def test_metric_merge_rejects_duplicate_keys_but_deduplicates_identical_rows(
    spark, warehouse
):
    day = weekdays(1)[0]
    rows = [(1, 1, FIRST, "a", day, 5.0)] * 2 + [
        (2, 1, SECOND, "A", day, 6.0),
        (2, 2, SECOND, "a", day, 6.0),
    ]
    incoming_df = make_dataframe(
        spark, [(*row, *[NAN] * 6) for row in rows], schemas.INCOMING_METRICS
    )
    assert [
        merges.run_metric_merge(df, warehouse)
        for df in (incoming_df, incoming_df.limit(0))
    ] == [1, 0]
    assert warehouse.analytics.read().collect() == [("A", day, 5, *[None] * 6, FIRST)]
    assert (
        warehouse.refused_metrics.read().filter(col("reason") == "repeated_key").count()
        == 2
    )
