"""Window expressions over a price series. Frames are row-based, so calendar gaps do not affect their size."""

import math

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql.functions import desc, lag, stddev_samp, try_divide

TRADING_DAYS = 252


def date_asc_window(*partition_cols: str) -> WindowSpec:
    """Return a window partitioned by `partition_cols` (symbol by default) and ordered by date ascending."""
    return Window.partitionBy(*(partition_cols or ("symbol",))).orderBy("date")


def date_desc_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date descending."""
    return Window.partitionBy("symbol").orderBy(desc("date"))


def trailing_window(window: WindowSpec, num_bars: int) -> WindowSpec:
    """Return a frame of up to `num_bars` rows ending at the current row."""
    return window.rowsBetween(1 - num_bars, Window.currentRow)


def preceding_window(window: WindowSpec, num_bars: int) -> WindowSpec:
    """Return a frame of the `num_bars` rows immediately before the current row."""
    return window.rowsBetween(-num_bars, -1)


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def all_preceding_window(window: WindowSpec) -> WindowSpec:
    """Return a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def whole(window: WindowSpec) -> WindowSpec:
    """Return a frame of the entire partition. Keeping the ordering lets Spark share one sort with the other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def relative_change(value: Column, base: Column) -> Column:
    """Return `value / base - 1` in double precision, or null if the base is zero or null."""
    return try_divide(value.cast("double"), base.cast("double")) - 1


def volatility(
    returns: Column | str, window: WindowSpec | None = None, periods: int = TRADING_DAYS
) -> Column:
    """Return the annualised sample standard deviation over `window` or a group; null for fewer than two returns."""
    stddev = stddev_samp(returns)
    return (stddev if window is None else stddev.over(window)) * math.sqrt(periods)


def rolling_sum(running_total: Column, window: WindowSpec, num_bars: int) -> Column:
    """Compute the sum over the last `num_bars` rows from a running total column.

    Spark re-aggregates a sliding frame for every row. Subtracting two running totals takes constant time
    regardless of frame size, and is exact for integers.
    """
    return running_total - lag(running_total, num_bars, 0).over(window)
