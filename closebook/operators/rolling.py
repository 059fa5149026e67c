"""Long and recursive windows over each symbol's history, composed of cheap built-in window frames.

Spark recomputes a sliding frame's aggregate for every row, so the cost grows with the frame length, and it does not
support recursive frames.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    lag,
    last,
    lit,
    row_number,
    sqrt,
    try_divide,
    when,
)

from closebook.functions.numbers import divide_truncated
from closebook.functions.series import (
    all_preceding_window,
    date_asc_window,
    cumulative_window,
    trailing_window,
    volatility,
)

# Upper bound on the weights within a block, low enough that no weighted price overflows a double.
_MAX_WEIGHT = 1e250


class ExponentialSmoothing(NamedTuple):
    """An exponential moving average seeded with the first `value`, with smoothing factor `rate` between 0 and 1."""

    value: Column
    rate: float


def with_preceding_maxima(
    bars: DataFrame, values: Mapping[str, Column], length: int
) -> DataFrame:
    """Add each value's maximum over the preceding `length` bars, combined from a few much shorter frames."""
    window = date_asc_window()
    chunk_size = math.isqrt(length)
    offsets = sorted(
        {*range(1, length - chunk_size + 1, chunk_size), length - chunk_size + 1}
    )
    return bars.withColumns(
        {
            name: F.max(value).over(trailing_window(window, chunk_size))
            for name, value in values.items()
        }
    ).withColumns(
        {
            name: array_max(array(*(lag(name, n).over(window) for n in offsets)))
            for name in values
        }
    )


def with_volatilities(
    bars: DataFrame,
    return_col: str,
    settings: Mapping[str, tuple[int, int]],
    periods: int,
) -> DataFrame:
    """Add the rolling `volatility` of `return_col` for each named setting: a window length and minimum return count.

    Each window is pooled from a few much shorter frames. Squared deviations within and between them are only ever
    added, which unlike a difference of running sums loses no precision on near-constant returns or after an outlier.
    """
    window = date_asc_window()
    chunk_size = math.isqrt(2 * max(length for length, _ in settings.values()))
    moment_cols = {}
    lagged_cols = {}
    chunks = {name: [] for name in settings}
    for name, (length, _) in settings.items():
        for offset in range(0, length, chunk_size):
            frame_size = min(chunk_size, length - offset)
            frame = trailing_window(window, frame_size)
            moments = {
                f"count_{frame_size}": F.count(return_col).over(frame),
                f"mean_{frame_size}": avg(return_col).over(frame),
                f"variance_{frame_size}": volatility(return_col, frame, periods=1) ** 2,
            }
            moment_cols |= {
                moment: coalesce(value, lit(0.0)) for moment, value in moments.items()
            }
            chunk_cols = {
                f"{moment}_back_{offset}": lag(moment, offset, 0.0).over(window)
                for moment in moments
            }
            lagged_cols |= chunk_cols
            chunks[name].append([col(moment) for moment in chunk_cols])
    pooled_df = bars.withColumns(moment_cols).withColumns(lagged_cols)
    for name, (_, min_periods) in settings.items():
        pooled_df = _with_pooled_volatility(
            pooled_df, name, chunks[name], min_periods, periods
        )
    return pooled_df.select(*bars.columns, *settings)


def with_exponential_smoothing(
    bars: DataFrame, specs: Mapping[str, ExponentialSmoothing]
) -> DataFrame:
    """Add an exponential moving average column for each spec, computed per symbol in date order.

    The recursion unrolls to a running sum of values with geometrically growing weights. To avoid overflow, the
    weights restart in blocks of a few thousand bars, and each block carries over the previous block's total.
    Anything older has decayed far below the precision of a double.
    """
    window = date_asc_window()
    smoothed_df = bars.withColumn("step", row_number().over(window) - 1)
    for rate in sorted({spec.rate for spec in specs.values()}):
        values = {name: spec.value for name, spec in specs.items() if spec.rate == rate}
        smoothed_df = _apply_smoothing(smoothed_df, values, rate)
    return smoothed_df.select(*bars.columns, *specs)


def _with_pooled_volatility(
    bars: DataFrame,
    name: str,
    chunks: list[list[Column]],
    min_periods: int,
    periods: int,
) -> DataFrame:
    """Add the volatility of all returns in `chunks`, given each chunk's count, mean and variance."""
    pooled_count = col("pooled_count")
    pooled_mean = col("pooled_mean")
    sum_squares = sum(
        (count - 1) * variance + count * (mean - pooled_mean) ** 2
        for count, mean, variance in chunks
    )
    return (
        bars.withColumn("pooled_count", sum(count for count, _, _ in chunks))
        .withColumn(
            "pooled_mean",
            try_divide(sum(count * mean for count, mean, _ in chunks), pooled_count),
        )
        .withColumn(
            name,
            when(
                pooled_count >= max(min_periods, 2),
                sqrt(sum_squares / (pooled_count - 1)) * math.sqrt(periods),
            ),
        )
    )


def _apply_smoothing(
    bars: DataFrame, values: Mapping[str, Column], rate: float
) -> DataFrame:
    decay = 1 - rate
    block_size = int(math.log(_MAX_WEIGHT) / -math.log(decay))
    step = col("step")
    block_offset = step % block_size
    weight = when(step == 0, 1.0).otherwise(rate)
    cumulative_decay = col("faded")
    block_window = cumulative_window(date_asc_window("symbol", "block"))
    # Block numbers increase with date, so this is still date order but reuses the sort of `block_window`.
    preceding_window = all_preceding_window(
        Window.partitionBy("symbol").orderBy("block", "date")
    )

    def get_carryover(name: str) -> Column:
        block_total = last(
            when(block_offset == block_size - 1, col(name)), ignorenulls=True
        ).over(preceding_window)
        return coalesce(block_total * cumulative_decay * decay, lit(0.0))

    return (
        bars.withColumns(
            {
                "block": divide_truncated(step, block_size),
                "faded": F.pow(decay, block_offset),
            }
        )
        .withColumns(
            {
                name: F.sum(value * weight / cumulative_decay).over(block_window)
                * cumulative_decay
                for name, value in values.items()
            }
        )
        .withColumns({name: col(name) + get_carryover(name) for name in values})
    )
