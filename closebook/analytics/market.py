"""Cross-sectional market analytics. A date or month covers every symbol, so none is collected into a single task.

Unpartitioned windows are used only on results already aggregated to one row per date.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lag,
    lead,
    max_by,
    month,
    product,
    row_number,
    trunc,
    when,
    year,
)

from closebook.functions.numbers import divide_truncated, to_ticks
from closebook.functions.series import (
    date_asc_window,
    cumulative_window,
    trailing_window,
    rolling_sum,
    volatility,
)
from closebook.operators.matrices import (
    to_dates,
    sliding_window_indexes,
    map_series,
    flatten_series,
)
from closebook.operators.metrics import AVERAGE_BARS, VOLATILITY_BARS, price_metrics
from closebook.operators.ordering import exact_medians, with_position
from closebook.operators.returns import (
    get_all_returns,
    get_inlier_returns,
    collect_return_series,
)
from closebook.operators.skew import salted_join
from closebook.schemas import KEY
from closebook.sources.scratch import checkpoint_dataframe

RANKED_METRICS = {
    "volatility_rank": "volatility_21",
    "return_rank": "cumulative_return",
}


def build_latest_screen(raw: DataFrame) -> DataFrame:
    """Return each symbol's latest metrics, moving-average trend and market-wide ranks. Ties share a rank."""
    close, fast_ma, medium_ma, slow_ma = map(col, ("close", *AVERAGE_BARS))
    trend = (
        when((close > fast_ma) & (fast_ma > medium_ma) & (medium_ma > slow_ma), "up")
        .when((close < fast_ma) & (fast_ma < medium_ma) & (medium_ma < slow_ma), "down")
        .otherwise("mixed")
    )
    is_latest = lead("date").over(date_asc_window()).isNull()
    latest = checkpoint_dataframe(
        price_metrics(raw)
        .withColumn("is_latest", is_latest)
        .filter("is_latest")
        .drop("is_latest")
    )

    metric_values = latest.unpivot(
        "symbol", list(RANKED_METRICS.values()), "metric", "value"
    ).dropna()
    numbered_values = with_position(
        metric_values, [desc("value"), "symbol"], ["metric"]
    )
    value_ranks = numbered_values.groupBy("metric", "value").agg(
        F.min("position").alias("rank")
    )
    ranks = (
        salted_join(
            numbered_values,
            value_ranks,
            ["metric", "value"],
            "inner",
            spread_by=["symbol"],
        )
        .groupBy("symbol")
        .pivot("metric", list(RANKED_METRICS.values()))
        .agg(F.min("rank"))
        .toDF("symbol", *RANKED_METRICS)
    )
    return latest.withColumn("trend", trend).join(ranks, "symbol", "left")


def find_top_movers(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's top gainers and losers. Each task keeps only its local top N before the shuffle by date."""
    daily_return = col("daily_return")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(daily_return).desc(), "symbol"
    )
    return (
        get_all_returns(raw)
        .withColumn("daily_return", daily_return.cast("decimal(20,6)"))
        .filter(daily_return != 0)
        .withColumn("side", when(daily_return > 0, "gainer").otherwise("loser"))
        .select(
            "date",
            "side",
            row_number().over(rank_window).alias("position"),
            "symbol",
            "close",
            daily_return,
        )
        .filter(col("position") <= top_n)
    )


def compute_market_breadth(raw: DataFrame) -> DataFrame:
    """Compute daily counts of advancers, decliners and closes above the 50-bar average, and the advance-decline line."""
    window = date_asc_window()
    ticks = col("ticks")
    prev_ticks = col("previous")
    ma_bars = AVERAGE_BARS["ma_50"]
    net_advances = F.sum(col("advancers") - col("decliners")).over(
        cumulative_window(Window.orderBy("date"))
    )
    return (
        raw.select(*KEY, to_ticks(col("close")).alias("ticks"))
        .withColumns(
            {
                "previous": lag(ticks).over(window),
                "seasoned": row_number().over(window) >= ma_bars,
                "ticks_so_far": F.sum(ticks).over(cumulative_window(window)),
            }
        )
        .withColumn(
            "above", ticks * ma_bars > rolling_sum(col("ticks_so_far"), window, ma_bars)
        )
        .groupBy("date")
        .agg(
            count("*").alias("symbols"),
            count_if(ticks > prev_ticks).alias("advancers"),
            count_if(ticks < prev_ticks).alias("decliners"),
            count_if(ticks == prev_ticks).alias("unchanged"),
            count_if("seasoned").alias("seasoned"),
            count_if(col("seasoned") & col("above")).alias("above_ma_50"),
        )
        .withColumn("advance_decline_line", net_advances)
    )


def compute_equal_weight_index(raw: DataFrame, base_level: float = 100) -> DataFrame:
    """Compound the daily mean inlier return into a market index, with the median return and index volatility."""
    daily_stats = exact_medians(get_inlier_returns(raw), ["date"], "daily_return")
    date_window = Window.orderBy("date")
    return daily_stats.toDF(
        "date", "members", "mean_return", "median_return"
    ).withColumns(
        {
            "level": base_level
            * product(1 + col("mean_return")).over(cumulative_window(date_window)),
            "volatility_21": volatility(
                "mean_return", trailing_window(date_window, VOLATILITY_BARS)
            ),
        }
    )


def compute_rolling_beta(
    raw: DataFrame, benchmark: str, window_days: int = 63
) -> DataFrame:
    """Compute each symbol's rolling beta and correlation against `benchmark` over dates where both have a return.

    Window frames would recompute three long aggregates per bar, and running sums would lose precision on low-variance
    returns. Tasks operate on arrays instead, and each receives the benchmark series (at most one value per date).
    """
    benchmark_series = collect_return_series(
        get_inlier_returns(raw.filter(col("symbol") == benchmark))
    )
    _, benchmark_days, benchmark_returns = flatten_series(benchmark_series.toArrow())

    def regress_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        row_idx, days, returns = flatten_series(batch)
        shared_idx = np.flatnonzero(np.isin(days, benchmark_days))
        window_idx = shared_idx[
            sliding_window_indexes(row_idx[shared_idx], window_days)
        ]
        x = _centre_rows(
            benchmark_returns[np.searchsorted(benchmark_days, days)[window_idx]]
        )
        y = _centre_rows(returns[window_idx])
        xx = np.vecdot(x, x)
        xy = np.vecdot(x, y)
        yy = np.vecdot(y, y)
        with np.errstate(divide="ignore", invalid="ignore"):
            beta = xy / xx
            correlation = (xy / np.sqrt(xx * yy)).clip(-1, 1)
        return pa.record_batch(
            {
                "symbol": batch["symbol"].take(row_idx[window_idx[:, -1]]),
                "date": to_dates(days[window_idx[:, -1]]),
                "beta": pa.array(beta, mask=xx == 0),
                "correlation": pa.array(correlation, mask=xx * yy == 0),
            }
        )

    schema = "symbol string, date date, beta double, correlation double"
    return map_series(
        collect_return_series(get_inlier_returns(raw)), regress_batch, schema, at_once=8
    )


def compute_momentum_quintiles(raw: DataFrame, lookback_months: int = 6) -> DataFrame:
    """Bucket symbols into monthly quintiles by past growth and return each one's median past and next-month growth."""
    month_window = Window.partitionBy("symbol").orderBy("month_no")

    def close_at_offset(months: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(months, months))

    growth = (
        raw.filter(col("close") > 0)
        .groupBy("symbol", trunc("date", "month").alias("month_start"))
        .agg(max_by("close", "date").cast("double").alias("close"))
        .withColumn("month_no", year("month_start") * 12 + month("month_start"))
        .select(
            "month_start",
            "symbol",
            (col("close") / close_at_offset(-lookback_months)).alias("past"),
            (close_at_offset(1) / col("close")).alias("next"),
        )
        .dropna()
    )
    quintile = (
        divide_truncated(5 * (col("position") - 1), col("group_size")) + 1
    ).cast("int")
    growth_by_quintile = (
        with_position(growth, ["past", "symbol"], ["month_start"])
        .withColumn("quintile", quintile)
        .unpivot(["month_start", "quintile"], ["past", "next"], "period", "growth")
    )

    def median_growth(period: str) -> Column:
        return F.max(when(col("period") == period, col("median"))).alias(
            f"median_{period}_growth"
        )

    return (
        exact_medians(
            growth_by_quintile, ["month_start", "quintile", "period"], "growth"
        )
        .groupBy("month_start", "quintile")
        .agg(
            F.max("count").alias("symbols"),
            median_growth("past"),
            median_growth("next"),
        )
    )


def _centre_rows(matrix: np.ndarray) -> np.ndarray:
    """Subtract each row's mean. Shifting by the first value beforehand makes constant rows exactly zero."""
    shifted = matrix - matrix[:, :1]
    return shifted - shifted.mean(axis=1, keepdims=True)
