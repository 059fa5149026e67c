"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import array_size

from closebook import schemas
from closebook.operators.metrics import WindowSetting, price_metrics, window_metrics
from closebook.operators.payloads import accepted_bars, parse_payloads
from closebook.operators.skew import SaltedRows
from closebook.operators.universe import parse_tracked_payloads, tracked_symbols
from closebook.plans.merges import run_bar_merge
from closebook.queries import market, reads
from closebook.queries.setting import read_stored_bars
from closebook.sources.inputs import Inputs
from tests import made_up
from tests.made_up import bars, lists, response, weekdays


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def capture_write_plans(monkeypatch) -> list[str]:
    """Return a list that collects the physical plan of each subsequent Parquet write."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    return plans


def test_metrics_scan_three_columns_with_one_shuffle_and_one_sort(spark, sample_folder):
    plan = get_executed_plan(price_metrics(read_stored_bars(spark, sample_folder)))
    assert (count_shuffles(plan), plan.count("Sort ["), "Python" in plan) == (
        1,
        1,
        False,
    )
    assert "struct<symbol:string,date:date,close:decimal(12,4)>" in plan


def test_long_windows_use_short_sliding_frames(spark):
    plan = get_executed_plan(
        window_metrics(bars(spark, A=[1, 2]), [WindowSetting(63), WindowSetting(200)])
    )
    frame_offsets = re.findall(r"RowFrame, -(\d+), currentrow", plan)
    assert max(map(int, frame_offsets)) < 30 and (
        plan.count("Sort ["),
        plan.count("Window ["),
    ) == (1, 3)


def test_parsing_uses_no_shuffles_or_python_udfs(spark, sample_folder):
    payloads_df = spark.read.schema(schemas.PAYLOADS).parquet(
        f"{sample_folder}/price_payloads.parquet"
    )
    plan = get_executed_plan(accepted_bars(parse_payloads(payloads_df)))
    assert count_shuffles(plan) == 0 and "Python" not in plan
    assert not [
        line
        for line in plan.splitlines()
        if "Filter " in line and re.search("from_json|JsonToStructs", line)
    ]


def test_tracked_payloads_are_parsed_before_salted_shuffle(spark, as_on_a_cluster):
    bar = '{"1. open": 1, "2. high": 1, "3. low": 1, "4. close": 1, "5. volume": 1}'
    valid_body = f'{{"Time Series (Daily)": {{"2024-12-02": {bar}}}}}'
    responses = [("hot", valid_body)] * 1_200 + [
        ("A", "not JSON"),
        ("UNLISTED", valid_body),
        (None, valid_body),
    ]
    payloads_df = spark.createDataFrame(
        [(payload_id, *response) for payload_id, response in enumerate(responses)],
        "payload_id bigint, symbol string, body string",
    )
    parsed_df = parse_tracked_payloads(
        payloads_df, tracked_symbols(lists(spark, "HOT", "hot", "A"))
    )
    post_join_plan, _, join_subtree = get_executed_plan(parsed_df).partition(
        "SortMergeJoin"
    )
    assert "from_json" not in post_join_plan and "from_json" in join_subtree
    assert "salt" in join_subtree.splitlines()[0]
    counts_df = parsed_df.groupBy(
        "symbol", "reason", "body", array_size("bars")
    ).count()
    assert set(counts_df.collect()) == {
        ("hot", None, None, 1, 1_200),
        ("A", "malformed", "not JSON", None, 1),
    }


@pytest.mark.parametrize(("threshold", "expected"), [("64k", 0), ("1b", 2)])
def test_skewed_payloads_shuffle_only_if_symbols_cannot_be_broadcast(
    spark, as_on_a_cluster, threshold, expected
):
    # Synthetic API responses.
    payloads_df = made_up.payloads(
        spark, *[("hot", "{}")] * 1_200, ("A", None), ("UNLISTED", "{}"), (None, "{}")
    )
    symbols_df = tracked_symbols(
        lists(spark, "HOT", "hot", "A", None, *(f"S{i}" for i in range(1_000)))
    )
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    parsed_df = parse_tracked_payloads(payloads_df, symbols_df, size_first=True)
    assert count_shuffles(get_executed_plan(parsed_df)) == expected
    assert set(parsed_df.groupBy("symbol", "reason").count().collect()) == {
        ("hot", None, 1_200),
        ("A", "malformed", 1),
    }


def test_page_query_uses_predicate_pushdown_and_top_k_sort(spark, sample_folder):
    plan = get_executed_plan(reads.get_raw_prices(spark, sample_folder))
    assert (
        "EqualTo(symbol,ZQXI)" in plan
        and "TakeOrderedAndProject" in plan
        and count_shuffles(plan) == 0
    )


@pytest.mark.parametrize(
    "run", [market.top_movers, reads.compact_window], ids=lambda run: run.__name__
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_folder, run):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(run(spark, sample_folder))
    )


def test_rejected_payload_has_null_bars(spark):
    # Synthetic payload with one invalid close price.
    invalid_df = made_up.payloads(spark, ("A", response(zip(weekdays(2), [1, "x"]))))
    parsed_df = parse_tracked_payloads(invalid_df, tracked_symbols(lists(spark, "A")))
    assert parsed_df.select("reason", "bad_bars", "bars").collect() == [
        ("bad_price", 1, None)
    ]


def test_merge_computes_batch_counts_once(
    spark, warehouse, awkward_folder, monkeypatch
):
    calls, original_init = [], SaltedRows.__init__
    monkeypatch.setattr(
        SaltedRows,
        "__init__",
        lambda *args, **kwargs: calls.append(original_init(*args, **kwargs)),
    )
    run_bar_merge(Inputs(spark, awkward_folder).read("incoming_bars"), warehouse)
    assert len(calls) == 1 and warehouse.refused_bars.buckets == 1


@pytest.mark.parametrize(
    "run", [reads.raw_pages_bulk, reads.metric_pages_bulk], ids=lambda run: run.__name__
)
def test_bulk_pages_filter_symbols_before_windows_and_aggregations(
    spark, sample_folder, run
):
    join_subtree = get_executed_plan(run(spark, sample_folder)).partition("LeftSemi")[2]
    assert "close" in join_subtree and not re.search(
        "Window|collect_list", join_subtree
    )
