"""Per-symbol risk metrics. Each requires a single shuffle on symbol."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    lit,
    pandas_udf,
    row_number,
    size,
    sort_array,
    stddev_samp,
    try_divide,
    try_multiply,
    year,
)

from closebook.functions.series import (
    TRADING_DAYS,
    date_asc_window,
    preceding_window,
    volatility,
)
from closebook.operators.matrices import (
    to_dates,
    sliding_window_indexes,
    map_series,
    flatten_series,
)
from closebook.operators.returns import (
    get_all_returns,
    collect_return_series,
    with_return,
)
from closebook.schemas import KEY

BASELINE_BARS = 21


def find_anomalous_bars(
    raw: DataFrame, z_threshold: float = 4, volume_multiple: int = 5
) -> DataFrame:
    """Find bars whose return or volume is an outlier relative to the symbol's preceding 21 bars."""
    window = date_asc_window()
    baseline = preceding_window(window, BASELINE_BARS)
    returns = col("daily_return")
    median = col("median_volume")
    z_score = try_divide(
        returns - avg(returns).over(baseline), stddev_samp(returns).over(baseline)
    )
    is_high_volume = (median > 0) & (
        col("volume") > try_multiply(median, lit(volume_multiple))
    )
    return (
        with_return(raw)
        .select(
            *KEY,
            z_score.alias("z_score"),
            "volume",
            get(
                sort_array(collect_list("volume").over(baseline)), BASELINE_BARS // 2
            ).alias("median_volume"),
            row_number().over(window).alias("bar_no"),
        )
        .where(col("bar_no") > BASELINE_BARS)
        .drop("bar_no")
        .withColumn(
            "unusual_return", coalesce(F.abs("z_score") > z_threshold, lit(False))
        )
        .withColumn("unusual_volume", coalesce(is_high_volume, lit(False)))
        .where(col("unusual_return") | col("unusual_volume"))
    )


def compute_yearly_summary(raw: DataFrame) -> DataFrame:
    """Compute annualised return, volatility, Sharpe ratio and best/worst daily returns per symbol and calendar year."""
    returns = col("daily_return")
    annual_return = avg(returns) * TRADING_DAYS
    return (
        get_all_returns(raw)
        .groupBy("symbol", year("date").alias("year"))
        .agg(
            count("*").cast("int").alias("return_count"),
            annual_return.alias("annual_return"),
            volatility(returns).alias("annual_volatility"),
            try_divide(annual_return, volatility(returns)).alias("sharpe_ratio"),
            F.max(returns).alias("best_return"),
            F.min(returns).alias("worst_return"),
            count_if(returns > 0).cast("int").alias("up_days"),
        )
    )


def compute_value_at_risk(raw: DataFrame, look_back: int = TRADING_DAYS) -> DataFrame:
    """Compute daily historical 95% value at risk and expected shortfall from prior returns, and flag breaches.

    A window function would collect and sort the look-back period again for every bar. A partial sort over sliding
    windows of the symbol's returns gives the same result many times faster.
    """
    series = collect_return_series(get_all_returns(raw)).where(
        size("returns") > look_back
    )
    schema = "symbol string, date date, daily_return double, var_95 double, shortfall_95 double"
    tail_risk = map_series(
        series, partial(_compute_tail_risk, look_back=look_back), schema, at_once=8
    )
    return tail_risk.withColumn("breached", col("daily_return") < col("var_95"))


def compute_clipped_volatility(raw: DataFrame, z_threshold: float = 4) -> DataFrame:
    """Compute each symbol's volatility after iteratively sigma-clipping its returns until no outliers remain."""

    @pandas_udf(
        "rounds int, kept int, removed int, volatility double, raw_volatility double"
    )
    def clip_returns(return_series: pd.Series) -> pd.DataFrame:
        stats = [_sigma_clip(returns, z_threshold) for returns in return_series]
        return pd.DataFrame(
            stats, columns=["rounds", "kept", "removed", "volatility", "raw_volatility"]
        )

    series = collect_return_series(get_all_returns(raw)).where(size("returns") >= 2)
    return series.select("symbol", clip_returns("returns").alias("clipped")).select(
        "symbol", "clipped.*"
    )


def _compute_tail_risk(series: pa.RecordBatch, look_back: int) -> pa.RecordBatch:
    row_indexes, days, returns = flatten_series(series)
    window_indexes = sliding_window_indexes(row_indexes, look_back + 1)
    tail_size = math.ceil(look_back / 20)
    prior_returns = returns[window_indexes[:, :-1]]
    current_indexes = window_indexes[:, -1]
    prior_returns.partition(tail_size - 1)
    var_95 = prior_returns[:, tail_size - 1]
    return pa.record_batch(
        {
            "symbol": series["symbol"].take(row_indexes[current_indexes]),
            "date": to_dates(days[current_indexes]),
            "daily_return": returns[current_indexes],
            "var_95": var_95,
            # Cap at the VaR: floating-point rounding can put the mean of equal values slightly above them.
            "shortfall_95": np.minimum(
                prior_returns[:, :tail_size].mean(axis=1), var_95
            ),
        }
    )


def _sigma_clip(
    returns: np.ndarray, z_threshold: float
) -> tuple[int, int, int, float, float]:
    inliers, iterations = returns, 0
    while not (
        is_inlier := np.abs(inliers - inliers.mean())
        <= z_threshold * inliers.std(ddof=1)
    ).all():
        inliers, iterations = inliers[is_inlier], iterations + 1
    volatilities = [
        values.std(ddof=1) * math.sqrt(TRADING_DAYS) for values in (inliers, returns)
    ]
    return iterations, len(inliers), len(returns) - len(inliers), *volatilities
