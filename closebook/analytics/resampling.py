"""Resample and forward-fill daily bars."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_sub,
    explode,
    inline,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    trunc,
    when,
)

from closebook.functions.series import date_asc_window, relative_change
from closebook.operators.calendar import sessions
from closebook.schemas import BAR_VALUES, KEY

GRAINS = ("week", "month", "year")


def resample_bars(raw: DataFrame, grains: tuple[str, ...] = GRAINS) -> DataFrame:
    """Aggregate daily bars to each grain and compute the return since the previous period that has a bar."""

    def period_struct(grain: str) -> Column:
        return struct(
            lit(grain).alias("grain"), trunc("date", grain).alias("period_start")
        )

    period_window = Window.partitionBy("symbol", "grain").orderBy("period_start")
    return (
        raw.select(*KEY, *BAR_VALUES)
        .repartition("symbol")
        .select("*", inline(array(*map(period_struct, grains))))
        .groupBy("symbol", "grain", "period_start")
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(col("volume").cast("decimal(38,0)")).alias("volume"),
            count("*").cast("int").alias("bars"),
        )
        .withColumn(
            "period_return",
            relative_change(col("close"), lag("close").over(period_window)),
        )
    )


def forward_fill_closes(raw: DataFrame, market_days: DataFrame) -> DataFrame:
    """Return a row for every trading session in each symbol's date range, forward-filling missing closes."""
    fill_end_date = coalesce(date_sub(lead("date").over(date_asc_window()), 1), "date")
    is_filled = col("source_date") < col("date")
    return (
        raw.select(
            "symbol",
            col("date").alias("source_date"),
            "close",
            "volume",
            fill_end_date.alias("until"),
        )
        .withColumn("date", explode(sequence("source_date", "until")))
        .join(broadcast(sessions(market_days)), "date", "left_semi")
        .select(
            *KEY,
            "source_date",
            "close",
            when(is_filled, 0).otherwise(col("volume")).alias("volume"),
            is_filled.alias("filled"),
        )
    )
