"""Returns for analytics, which unlike the stored metrics ignore any bar that follows a close of zero or less."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    lag,
    lit,
    unix_date,
    when,
)

from closebook.functions.numbers import to_ticks
from closebook.functions.series import date_asc_window, relative_change

# A move of this size or more is taken for a bad tick or an unadjusted split.
MAX_ABS_RETURN = Decimal("0.4")


def with_return(bars: DataFrame) -> DataFrame:
    """Add `previous_close` and the unrounded `daily_return`, which is null unless the previous close is positive."""
    previous = col("previous_close")
    return bars.withColumn(
        "previous_close", lag("close").over(date_asc_window())
    ).withColumn(
        "daily_return", when(previous > 0, relative_change(col("close"), previous))
    )


def get_all_returns(bars: DataFrame) -> DataFrame:
    """The bars that have a return, outliers included."""
    return with_return(bars).filter(col("previous_close") > 0)


def get_inlier_returns(bars: DataFrame) -> DataFrame:
    """The bars whose return is a plausible market move."""
    return with_return(bars).filter(is_inlier_return())


def is_inlier_return() -> Column:
    """Whether the move from `previous_close` is under `MAX_MOVE` either way, compared exactly."""
    close = to_ticks(col("close"))
    previous = to_ticks(col("previous_close"))
    numerator, denominator = MAX_ABS_RETURN.as_integer_ratio()
    return F.abs(close - previous) * denominator < previous * numerator


def collect_return_series(returns: DataFrame) -> DataFrame:
    """One row per symbol, with parallel arrays of `days` since 1970 and `returns`, where a null has become NaN.

    The arrays are in no particular order. Most uses need none, and sorting is much cheaper in Arrow than here.
    """
    return returns.groupBy("symbol").agg(
        collect_list(unix_date("date")).alias("days"),
        collect_list(coalesce("daily_return", lit(float("nan")))).alias("returns"),
    )


def has_nonzero_return() -> Column:
    """Whether any of a series' returns is not zero."""
    return (array_min("returns") != 0) | (array_max("returns") != 0)
