"""Process a whole log of read requests in one job.

Joining requests to bars by symbol would pair every request with every bar of its symbol. Instead each history is
collected into one sorted array, whose size is bounded by the calendar. A request joins to that single row, finds its
date bounds by binary search and takes a slice, so the cost scales with the response size. Hot symbols are salted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    date_sub,
    datediff,
    get,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    reverse,
    sort_array,
    try_element_at,
    when,
)

from closebook.functions.arrays import collect_sorted, count_at_most
from closebook.functions.series import cumulative_window
from closebook.functions.symbols import canonical_symbol
from closebook.operators.reads import (
    DEFAULT_PAGE_ROWS,
    MAX_PAGE_ROWS,
    to_public_columns,
)
from closebook.operators.skew import salted_join
from closebook.schemas import BAR_VALUES, KEY, METRIC_VALUES

# A request row is small but can expand to 500 output rows, so each task gets far fewer rows than usual.
_REQUESTS_PER_TASK = 2_000


def filter_requested_symbols(
    df: DataFrame, requests: DataFrame, endpoint: str
) -> DataFrame:
    """Filter `df` to the symbols requested from `endpoint`, to avoid computing or collecting other histories."""
    symbols_df = (
        requests.filter(col("endpoint") == endpoint)
        .select(canonical_symbol().alias("symbol"))
        .distinct()
    )
    return df.join(symbols_df, "symbol", "left_semi")


def get_raw_pages(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Return the page of bars for every valid request to the `raw` endpoint."""
    return _build_pages(requests.filter(col("endpoint") == "raw"), raw_df, BAR_VALUES)


def get_metric_pages(requests: DataFrame, analytics_df: DataFrame) -> DataFrame:
    """Return the page of metrics for every valid request to the `metrics` endpoint."""
    return _build_pages(
        requests.filter(col("endpoint") == "metrics"), analytics_df, METRIC_VALUES
    )


def get_request_outcomes(
    requests: DataFrame, raw_df: DataFrame, analytics_df: DataFrame
) -> DataFrame:
    """Return the HTTP status and row count of the response each request would receive."""
    stored_keys_df = raw_df.select(lit("raw").alias("endpoint"), *KEY).unionByName(
        analytics_df.select(lit("metrics").alias("endpoint"), *KEY)
    )
    dates_df = stored_keys_df.groupBy("endpoint", "symbol").agg(
        sort_array(collect_list("date")).alias("dates")
    )
    bounds_df = _with_page_bounds(
        _join_histories(
            _normalize_requests(requests), dates_df, ["endpoint", "symbol"], "left"
        )
    )

    is_symbols_request = col("endpoint") == "symbols"
    status = (
        when(is_symbols_request, 200)
        .when(col("symbol").isNull() | ~col("endpoint").isin("raw", "metrics"), 404)
        .when((col("page_limit") > MAX_PAGE_ROWS) | (col("page_offset") < 0), 422)
        .when(col("page_limit") < 0, 500)
        .when(col("page_rows") == 0, 404)
        .otherwise(200)
    )
    symbol_count = raw_df.agg(count_distinct("symbol")).scalar()
    row_count = (
        when(is_symbols_request, symbol_count)
        .when(status == 200, col("page_rows"))
        .otherwise(0)
    )
    return bounds_df.select(
        "request_id", status.alias("status"), row_count.alias("row_count")
    )


def get_quotes_as_of(requests: DataFrame, raw_df: DataFrame) -> DataFrame:
    """As-of join each request to the latest bar of its symbol that had been ingested by the request time."""
    ingestion_window = cumulative_window(
        Window.partitionBy("symbol").orderBy("ingested_at", "date")
    )
    quote_history_df = (
        raw_df.select(
            "symbol",
            "ingested_at",
            F.max("date").over(ingestion_window).alias("date"),
            max_by("close", "date").over(ingestion_window).alias("close"),
        )
        .groupBy("symbol")
        .agg(collect_sorted("ingested_at", "date", "close").alias("quotes"))
        .withColumn("times", col("quotes.ingested_at"))
    )
    symbol_requests_df = (
        requests.filter(col("symbol").isNotNull())
        .select("request_id", "requested_at", canonical_symbol().alias("symbol"))
        .distinct()
    )
    quote = get("quotes", col("visible_bars") - 1)
    return (
        _join_histories(symbol_requests_df, quote_history_df, ["symbol"], "left")
        .withColumn("visible_bars", count_at_most(col("times"), col("requested_at")))
        .select(
            "request_id",
            "symbol",
            quote["date"].alias("date"),
            quote["close"].alias("close"),
            datediff(col("requested_at").cast("date"), quote["date"]).alias("age_days"),
            col("visible_bars").cast("bigint"),
        )
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Convert symbols to canonical form, fill in the pagination defaults and deduplicate the requests."""
    return requests.select(
        "request_id",
        "endpoint",
        canonical_symbol().alias("symbol"),
        "start_date",
        "end_date",
        coalesce("page_limit", lit(DEFAULT_PAGE_ROWS)).alias("page_limit"),
        coalesce("page_offset", lit(0)).alias("page_offset"),
    ).distinct()


def _join_histories(
    requests: DataFrame, histories: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    return salted_join(
        requests,
        histories,
        join_keys,
        how,
        spread_by=["request_id"],
        rows_per_task=_REQUESTS_PER_TASK,
    )


def _with_page_bounds(requests: DataFrame) -> DataFrame:
    """Add the page size `page_rows`, and `page_end`, the 1-based index of its newest row in the ascending `dates`."""

    def count_dates_through(bound: Column) -> Column:
        return count_at_most(col("dates"), bound).cast("bigint")

    end_position = count_dates_through(
        coalesce("end_date", try_element_at("dates", lit(-1)))
    )
    available_rows = col("page_end") - count_dates_through(date_sub("start_date", 1))
    return requests.withColumn(
        "page_end", end_position - col("page_offset")
    ).withColumn(
        "page_rows", greatest(least(available_rows, col("page_limit")), lit(0))
    )


def _build_pages(
    requests: DataFrame, source_df: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    valid_requests_df = _normalize_requests(requests).filter(
        col("page_limit").between(1, MAX_PAGE_ROWS) & (col("page_offset") >= 0)
    )
    history_df = (
        source_df.select(*KEY, *to_public_columns(value_cols))
        .groupBy("symbol")
        .agg(collect_sorted("date", *value_cols).alias("history"))
        .withColumn("dates", col("history.date"))
    )
    page_size = col("page_rows")
    page_start = col("page_end") - col("page_rows") + 1
    page_records = when(
        page_size > 0,
        reverse(F.slice("history", page_start.cast("int"), page_size.cast("int"))),
    )
    return (
        _with_page_bounds(
            _join_histories(valid_requests_df, history_df, ["symbol"], "inner")
        )
        .select("request_id", "symbol", posexplode(page_records).alias("index", "row"))
        .select("request_id", (col("index") + 1).alias("position"), "symbol", "row.*")
    )
