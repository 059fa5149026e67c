"""Summary statistics for very large tables, computed with compact mergeable aggregates such as sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    trunc,
    xxhash64,
)

from closebook.functions.series import cumulative_window
from closebook.functions.symbols import canonical_symbol
from closebook.operators.returns import get_all_returns
from closebook.schemas import KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_DISTINCT_SKETCH_BITS = 14


def estimate_return_quantiles(
    raw: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0002,
) -> DataFrame:
    """Estimate daily return percentiles per month across all symbols, each within `rank_error` of its true rank."""
    estimates = percentile_approx(
        "daily_return", [p / 100 for p in percentiles], round(1 / rank_error)
    )
    return (
        get_all_returns(raw)
        .groupBy(trunc("date", "month").alias("month_start"))
        .agg(
            count("*").alias("return_count"),
            arrays_zip(lit(list(percentiles)), estimates).alias("points"),
        )
        .select(
            "month_start",
            "return_count",
            inline("points").alias("percentile", "estimate"),
        )
        .select("month_start", "percentile", "return_count", "estimate")
    )


def distinct_bars(delivered_rows: DataFrame) -> DataFrame:
    """Return the row count and approximate daily and cumulative distinct key counts for each delivery date."""
    window = cumulative_window(Window.orderBy("received_on"))
    sketch = hll_sketch_agg(xxhash64(canonical_symbol(), "date"), _DISTINCT_SKETCH_BITS)
    return (
        delivered_rows.dropna(subset=list(KEY))
        .groupBy(col("received_at").cast("date").alias("received_on"))
        .agg(count("*").alias("delivered_rows"), sketch.alias("sketch"))
        .select(
            "received_on",
            "delivered_rows",
            hll_sketch_estimate("sketch").alias("distinct_bars"),
            hll_sketch_estimate(hll_union_agg("sketch").over(window)).alias(
                "distinct_bars_to_date"
            ),
        )
    )


def find_heavy_hitters(
    delivered_rows: DataFrame, share_threshold: float = 0.01
) -> DataFrame:
    """Find symbols whose share of the delivered rows exceeds `share_threshold`, ignoring null symbols.

    Delivered rows are clustered by symbol, so map-side aggregation reduces the data about as well as a sketch
    would while keeping the counts exact.
    """
    rows_with_symbol = delivered_rows.filter(col("symbol").isNotNull())
    return (
        rows_with_symbol.groupBy(canonical_symbol().alias("symbol"))
        .agg(count("*").alias("estimated_rows"))
        .withColumn("total_rows", rows_with_symbol.agg(count("*")).scalar())
        .filter(col("estimated_rows") > share_threshold * col("total_rows"))
    )
