"""Streaming jobs over incoming bars. Valid rows are processed on arrival, without waiting for batch validation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, inline, lit, try_element_at
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    DoubleType,
    TimestampNTZType,
)

from closebook import schemas
from closebook.functions.arrays import collect_sorted
from closebook.functions.numbers import is_finite
from closebook.functions.symbols import canonical_symbol
from closebook.operators.reads import recency
from closebook.operators.skew import first_per_key, last_per_key, salted_join
from closebook.schemas import ARRIVAL_ORDER, BAR_VALUES, KEY, PRICE, build_schema
from closebook.sources.scratch import cached
from closebook.sources.tables import TableSpec
from closebook.streaming.job import StreamJob


def filter_valid_lines(df: DataFrame) -> DataFrame:
    """Keep rows with a symbol, a date and a finite close, and normalize their symbols."""
    valid_df = df.dropna(subset=list(KEY)).filter(is_finite(col("close")))
    return valid_df.withColumn("symbol", canonical_symbol())


class BarDeduplicator(StreamJob):
    """Deduplicates overlapping snapshots, read in arrival order, by symbol and date into an append-only table."""

    BARS = TableSpec(schemas.INCOMING_BARS, KEY, ("symbol",))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_lines(stream_df)

    def absorb(self, df: DataFrame, label: str) -> None:
        self.table("first_bars", self.BARS).insert_absent(
            first_per_key(df, KEY, ARRIVAL_ORDER), label, scope=df
        )

    def result(self) -> DataFrame:
        return (
            self.table("first_bars", self.BARS)
            .read()
            .select(*KEY, *BAR_VALUES, "batch_id", "received_at")
        )


class LatestQuotes(StreamJob):
    """Maintains each symbol's latest close and 7-bar moving average. Snapshots and corrections may arrive in any order.

    Each quote row also stores the latest record for each of the symbol's seven most recent dates. Older dates can no
    longer affect the result.
    """

    AVERAGE_BARS = 7
    LINE = build_schema(
        build_schema(date=DateType(), close=DoubleType()), schemas.DELIVERY_FIELDS
    )
    QUOTE = build_schema(
        schemas.KEY_FIELDS,
        close=DoubleType(),
        received_at=TimestampNTZType(),
        previous_close=DoubleType(),
        ma_7=DoubleType(),
    )
    QUOTES = TableSpec(
        build_schema(QUOTE, lines=ArrayType(LINE)), ("symbol",), ("symbol",)
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_lines(stream_df).select("symbol", *self.LINE.names)

    def absorb(self, df: DataFrame, label: str) -> None:
        quotes_table = self.table("quotes", self.QUOTES)
        existing_bars_df = quotes_table.read_around(df).select(
            "symbol", inline("lines")
        )
        latest_bar, previous_bar = (
            try_element_at("lines", lit(-offset)) for offset in (1, 2)
        )
        updated_df = (
            quotes_table.clustered(
                last_per_key(existing_bars_df.unionByName(df), KEY, ARRIVAL_ORDER)
            )
            .withColumn("recency", recency())
            .filter(col("recency") <= self.AVERAGE_BARS)
            .groupBy("symbol")
            .agg(
                collect_sorted(*self.LINE.names).alias("lines"),
                avg("close").alias("ma_7"),
            )
            .withColumns(
                {name: latest_bar[name] for name in ("date", "close", "received_at")}
            )
            .withColumn("previous_close", previous_bar["close"])
        )
        quotes_table.upsert(updated_df, scope=df)

    def result(self) -> DataFrame:
        return self.table("quotes", self.QUOTES).read().select(self.QUOTE.names)


class CorrectionAlerts(StreamJob):
    """Emits one alert for each distinct incoming close that differs from the stored bar."""

    ALERTS = TableSpec(
        build_schema(
            schemas.KEY_FIELDS,
            sent_close=PRICE,
            stored_close=PRICE,
            difference=DecimalType(13, 4),
        ),
        key=(*KEY, "sent_close"),
        bucket_by=(*KEY, "sent_close"),
    )

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        raw: DataFrame,
        buckets: int | None = None,
    ):
        super().__init__(spark, location, buckets)
        self.stored = raw.select(*KEY, col("close").alias("stored_close"))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_valid_lines(stream_df).select(
            *KEY, col("close").try_cast(PRICE).alias("sent_close")
        )

    def absorb(self, df: DataFrame, label: str) -> None:
        with cached(df.distinct()) as incoming_df:
            alerts_df = (
                salted_join(
                    incoming_df, self.stored, KEY, "inner", spread_by=["sent_close"]
                )
                .withColumn("difference", col("sent_close") - col("stored_close"))
                .filter(col("difference") != 0)
            )
            self.table("alerts", self.ALERTS).insert_absent(
                alerts_df, label, scope=incoming_df
            )

    def result(self) -> DataFrame:
        return self.table("alerts", self.ALERTS).read()
