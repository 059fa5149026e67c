"""The analytics layer's metrics: moving averages, annualised volatility, and daily and cumulative return."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    first,
    inline_outer,
    lag,
    least,
    lit,
    row_number,
    struct,
    when,
)

from closebook.functions.logic import any_of
from closebook.functions.numbers import (
    TICKS_PER_UNIT,
    fits_decimal,
    from_ticks,
    divide_half_up,
    to_ticks,
)
from closebook.functions.series import (
    TRADING_DAYS,
    date_asc_window,
    relative_change,
    cumulative_window,
    trailing_window,
    rolling_sum,
    volatility,
    whole,
)
from closebook.operators.rolling import with_volatilities
from closebook.schemas import KEY, METRIC_VALUES, PRICE, RATIO

AVERAGE_BARS = {"ma_7": 7, "ma_21": 21, "ma_50": 50}
VOLATILITY_BARS = 21


class WindowSetting(NamedTuple):
    """A window length and the minimum number of observations required for a result."""

    bars: int
    minimum: int = 1


def price_metrics(bars: DataFrame) -> DataFrame:
    """Compute one row of rounded metrics per bar, using one shuffle and one sort.

    A symbol is dropped entirely if any value overflows its column, since a partial series would be worse than none.
    """
    metrics_df = with_metrics(bars.select(*KEY, col("close").cast(PRICE)))
    return metrics_df.filter(~col("overflow")).select(*KEY, *METRIC_VALUES)


def with_metrics(
    bars: DataFrame, partition_cols: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Add the six rounded metrics, the row number `bar_no` and an `overflow` flag, partitioned by `partition_cols`.

    Averages are exact and allow partial windows. Returns are null on the first bar and after a zero close, and
    volatility needs two returns. Values are rounded last, half away from zero. A value that overflows its column
    becomes null and sets `overflow` on its whole series.
    """
    window = date_asc_window(*partition_cols)
    close, bar_no = col("close"), col("bar_no")
    cumulative_df = bars.withColumns(
        {
            "bar_no": row_number().over(window),
            "ticks_so_far": F.sum(to_ticks(close)).over(cumulative_window(window)),
            "change": relative_change(close, lag(close).over(window)),
            "total_change": relative_change(
                close, first(close).over(cumulative_window(window))
            ),
        }
    )
    averages = {
        name: from_ticks(
            divide_half_up(
                rolling_sum(col("ticks_so_far"), window, n), least(bar_no, lit(n))
            )
        )
        for name, n in AVERAGE_BARS.items()
    }
    ratios = {
        "volatility_21": volatility("change", trailing_window(window, VOLATILITY_BARS)),
        "daily_return": col("change"),
        "cumulative_return": when(bar_no > 1, col("total_change")),
    }
    has_overflow = any_of(~fits_decimal(col(name), RATIO) for name in ratios)
    return cumulative_df.withColumns(averages | ratios).select(
        *bars.columns,
        "bar_no",
        *averages,
        *(col(name).try_cast(RATIO).alias(name) for name in ratios),
        (count_if(has_overflow).over(whole(window)) > 0).alias("overflow"),
    )


def window_metrics(
    bars: DataFrame, settings: Sequence[WindowSetting], periods: int = TRADING_DAYS
) -> DataFrame:
    """Compute the unrounded moving average and volatility for each bar and each window setting."""
    if (
        not settings
        or periods < 1
        or any(not 1 <= min_periods <= length for length, min_periods in settings)
    ):
        raise ValueError(
            "give at least one window, each with 1 <= minimum <= bars, and a positive number of periods"
        )
    window = date_asc_window()
    close = col("close")
    cumulative_df = bars.select(
        *KEY,
        row_number().over(window).alias("bar_no"),
        F.sum(to_ticks(close)).over(cumulative_window(window)).alias("ticks_so_far"),
        relative_change(close, lag(close).over(window)).alias("change"),
    )

    def moving_average(length: int, min_periods: int) -> Column:
        close_count = least(col("bar_no"), lit(length))
        mean = (
            rolling_sum(col("ticks_so_far"), window, length)
            / close_count
            / TICKS_PER_UNIT
        )
        return when(close_count >= min_periods, mean)

    def build_metrics_struct(index: int, length: int) -> Column:
        return struct(
            lit(length).alias("window_bars"),
            col(f"average_{index}").alias("moving_average"),
            col(f"volatility_{index}").alias("volatility"),
        )

    averages = {
        f"average_{index}": moving_average(*setting)
        for index, setting in enumerate(settings)
    }
    volatility_settings = {
        f"volatility_{index}": setting for index, setting in enumerate(settings)
    }
    metrics_df = with_volatilities(
        cumulative_df.withColumns(averages), "change", volatility_settings, periods
    )
    metric_structs = array(
        *(
            build_metrics_struct(index, length)
            for index, (length, _) in enumerate(settings)
        )
    )
    return metrics_df.select(*KEY, inline_outer(metric_structs))
