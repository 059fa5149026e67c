"""Test that task count, not task size, grows with row count and results are unchanged. All data is synthetic."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from closebook import schemas
from closebook.analytics.portfolios import compute_portfolio_returns
from closebook.analytics.revisions import find_ignored_corrections
from closebook.analytics.trends import ema_macd, rsi_atr
from closebook.operators import sizing
from tests.made_up import bars, make_dataframe
from tests.test_plans import get_executed_plan


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 100)


def get_shuffle_partition_counts(column: str, df: DataFrame) -> list[int]:
    """Return the partition count of each shuffle whose first key is `column` and that AQE cannot coalesce."""
    return [
        int(n)
        for n in re.findall(
            rf"hashpartitioning\({column}#.*, (\d+)\), REPARTITION_BY_NUM",
            get_executed_plan(df),
        )
    ]


def test_portfolio_partitions_scale_with_list_count_and_size(spark, small_tasks):
    raw = bars(
        spark,
        **{
            f"S{i}": [100, 110, 121] if i % 2 else [100, 100, 100] for i in range(1_200)
        },
    )
    members = [(0, f"s{i}") for i in range(1_200)] + [(i, "S1") for i in range(1, 300)]
    result_df = compute_portfolio_returns(
        make_dataframe(spark, members, schemas.SYMBOL_LISTS), raw
    )
    assert get_shuffle_partition_counts("list_id", result_df) == [10, 10]
    rows = sorted(result_df.collect())
    assert len(rows) == 600
    expected = [
        (1_200, 0.05, 1.05),
        (1_200, 0.05, 1.1025),
        (1, 0.1, 1.1),
        (1, 0.1, 1.21),
    ]
    assert [row[2:] for row in rows[:4]] == [pytest.approx(row) for row in expected]


@pytest.mark.parametrize(("smooth", "sorts"), [(ema_macd, 5), (rsi_atr, 2)])
def test_smoothing_limits_partition_size_and_sort_count(
    spark, small_tasks, smooth, sorts
):
    result_df = smooth(bars(spark, **{f"S{i}": range(1, 21) for i in range(100)}))
    assert (
        get_shuffle_partition_counts("symbol", result_df) == [20]
        and get_executed_plan(result_df).count("Sort [") == sorts
    )


def test_hot_key_is_deduplicated_and_aggregated_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 10_000)
    raw = bars(spark, A=[10, 11])
    received_at = datetime(2024, 12, 2)
    bar_df = make_dataframe(
        spark,
        [(0, 1, received_at, "a", date(2024, 1, 1), *[10.0] * 4, 100)],
        schemas.INCOMING_BARS,
    )
    volume = when(col("id") % 3 == 2, col("id") + 101).otherwise(100)
    input_df = (
        spark.range(60_000)
        .crossJoin(bar_df)
        .withColumns({"batch_id": col("id"), "volume": volume})
        .drop("id")
    )
    result_df = find_ignored_corrections(input_df.union(input_df), raw.union(raw))
    assert set(get_shuffle_partition_counts("symbol", result_df)) == {13}
    assert result_df.collect() == [
        ("A", date(2024, 1, 1), 60_000, 20_000, 10, 100, 10, 60_100, received_at, True)
    ]
