"""Streaming jobs over the read request log."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, window
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from closebook.functions.symbols import canonical_symbol
from closebook.schemas import build_schema
from closebook.sources.tables import TableSpec
from closebook.streaming.job import StreamJob


class ReadDemand(StreamJob):
    """Ranks the most requested symbols per 7-day sliding window. Duplicates are dropped however late they arrive."""

    TOP_SYMBOLS = 10
    SEEN = TableSpec(
        build_schema(
            request_id=LongType(), requested_at=TimestampNTZType(), symbol=StringType()
        ),
        key=("request_id",),
        bucket_by=("request_id",),
    )
    WEEKS = TableSpec(
        build_schema(
            window_start=TimestampNTZType(), symbol=StringType(), requests=LongType()
        ),
        key=("window_start", "symbol"),
        bucket_by=("symbol",),
        quarters_of="window_start",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        valid_df = stream_df.filter(col("symbol").isNotNull())
        return valid_df.select(
            "request_id", "requested_at", canonical_symbol().alias("symbol")
        )

    def absorb(self, df: DataFrame, label: str) -> None:
        new_requests_df = self.table("seen", self.SEEN).insert_absent(
            df.distinct(), label, scope=df
        )
        increments_df = new_requests_df.select(
            window("requested_at", "7 days", "1 day")["start"].alias("window_start"),
            "symbol",
            lit(1).alias("requests"),
        )
        self.table("weeks", self.WEEKS).merge(increments_df, _sum_request_counts, label)

    def result(self) -> DataFrame:
        rank_window = Window.partitionBy("window_start").orderBy(
            desc("requests"), "symbol"
        )
        return (
            self.table("weeks", self.WEEKS)
            .read()
            .select(
                "window_start",
                row_number().over(rank_window).alias("position"),
                "symbol",
                "requests",
            )
            .filter(col("position") <= self.TOP_SYMBOLS)
        )


def _sum_request_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "symbol").agg(
        F.sum("requests").alias("requests")
    )
