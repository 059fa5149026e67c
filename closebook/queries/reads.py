"""Read queries over the raw and analytics layers: pagination, request log replay and exports."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from closebook.operators import metrics, reads, requests, universe
from closebook.operators.metrics import WindowSetting
from closebook.operators.reads import PageRequest
from closebook.plans import exports, loads, serving
from closebook.plans.warehouse import Warehouse
from closebook.queries.setting import (
    RUN_TIME,
    create_warehouse_from_inputs,
    read_stored_bars,
)
from closebook.sources.inputs import Inputs
from closebook.sources.scratch import new_scratch_path

RAW_PAGE = PageRequest(
    "zqxi", start=date(2023, 3, 1), end=date(2024, 10, 31), offset=20
)
METRICS_PAGE = PageRequest("zqxi", start=date(2024, 1, 1), limit=500, offset=5)
WINDOWS = (
    WindowSetting(10),
    WindowSetting(63, minimum=21),
    WindowSetting(200, minimum=200),
)


def get_raw_prices(
    spark: SparkSession, folder: str, page: PageRequest = RAW_PAGE
) -> DataFrame:
    """Return one page of a symbol's stored bars, newest first."""
    return reads.get_raw_page(read_stored_bars(spark, folder), page)


def get_metrics(
    spark: SparkSession, folder: str, page: PageRequest = METRICS_PAGE
) -> DataFrame:
    """Return one page of a symbol's stored metrics, newest first."""
    return reads.get_metrics_page(Inputs(spark, folder).read("stored_metrics"), page)


def list_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """List the symbols that have bars, numbered in ascending order."""
    return universe.get_stored_symbols(read_stored_bars(spark, folder))


def load_then_read(spark: SparkSession, folder: str) -> DataFrame:
    """Run the daily load, reopen the warehouse from its path, and read the symbol list and a page of each layer."""
    inputs = Inputs(spark, folder)
    target_warehouse = create_warehouse_from_inputs(inputs)
    loads.run_daily_load(
        inputs.payloads(), inputs.read("tracked_symbols"), target_warehouse, RUN_TIME
    )
    warehouse = Warehouse(spark, target_warehouse.root)
    responses = {
        "symbols": serving.read_symbols(warehouse).select("position", "symbol"),
        "raw": serving.read_raw_page(warehouse, PageRequest("zqxi", limit=10)),
        "metrics": serving.read_metrics_page(
            warehouse, PageRequest("zqxi", start=date(2024, 1, 1))
        ),
    }
    endpoint_dfs = (
        df.select(lit(endpoint).alias("endpoint"), "*")
        for endpoint, df in responses.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), endpoint_dfs
    )


def missing_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Find tracked symbols that are missing from the raw or analytics layer."""
    read = Inputs(spark, folder).read
    return universe.find_missing_symbols(
        read("tracked_symbols"), read("daily_prices"), read("stored_metrics")
    )


def compact_window(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest 100 bars for each symbol."""
    return reads.get_compact_snapshots(read_stored_bars(spark, folder))


def custom_window_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the moving average and volatility over rolling windows of 10, 63 and 200 bars."""
    return metrics.window_metrics(read_stored_bars(spark, folder), WINDOWS)


def raw_pages_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result page for each logged request to the raw endpoint."""
    read = Inputs(spark, folder).read
    requested_bars = requests.filter_requested_symbols(
        read("daily_prices"), read("read_requests"), "raw"
    )
    return requests.get_raw_pages(read("read_requests"), requested_bars)


def metric_pages_bulk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the result page for each logged metrics request, recomputed from the symbol's full history."""
    read = Inputs(spark, folder).read
    requested_bars = requests.filter_requested_symbols(
        read("daily_prices"), read("read_requests"), "metrics"
    )
    return requests.get_metric_pages(
        read("read_requests"), metrics.price_metrics(requested_bars)
    )


def read_request_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the status code and row count for each logged request."""
    read = Inputs(spark, folder).read
    return requests.get_request_outcomes(
        read("read_requests"), read("daily_prices"), read("stored_metrics")
    )


def quote_as_of_request(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest stored bar and its age as of each logged request's timestamp."""
    read = Inputs(spark, folder).read
    return requests.get_quotes_as_of(read("read_requests"), read("daily_prices"))


def raw_records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored bars as public JSON records and read them back."""
    records = reads.raw_records(read_stored_bars(spark, folder))
    return exports.export_records(
        records, new_scratch_path(spark, "raw-records")
    ).select(records.columns)


def metric_records_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored metrics as public JSON records and read them back."""
    records = reads.metric_records(Inputs(spark, folder).read("stored_metrics"))
    return exports.export_records(records, new_scratch_path(spark, "metric-records"))


def history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export each tracked symbol's full history, oldest first, and read it back."""
    read = Inputs(spark, folder).read
    return exports.export_histories(
        read("daily_prices"),
        read("tracked_symbols"),
        new_scratch_path(spark, "histories"),
    )
