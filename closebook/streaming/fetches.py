"""Streaming jobs that monitor fetch health, failure bursts and retries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    octet_length,
    struct,
    trunc,
    when,
    window,
)
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from closebook.functions.series import all_preceding_window, cumulative_window
from closebook.functions.symbols import canonical_symbol
from closebook.functions.times import time_literal, time_slot
from closebook.operators.payloads import FAILED_STATUSES, QUOTA_STATUSES, with_status
from closebook.operators.skew import salted_join
from closebook.schemas import build_schema
from closebook.sources.scratch import cached
from closebook.sources.tables import TableSpec
from closebook.streaming.job import StreamJob

_TIME = TimestampNTZType()
_COUNT = LongType()
_TEXT = StringType()


def parse_fetch_attempts(payloads_df: DataFrame) -> DataFrame:
    """Return the ID, normalized symbol, fetch time and status of each payload with a non-null symbol."""
    attempts_df = with_status(payloads_df.filter(col("symbol").isNotNull()))
    return attempts_df.select(
        "payload_id", canonical_symbol().alias("symbol"), "fetched_at", "status"
    )


class FetchHealth(StreamJob):
    """Aggregates responses by hour and status. Executor state is six rows per hour, regardless of traffic."""

    output_mode = "update"
    HOURS = TableSpec(
        build_schema(
            hour_start=_TIME,
            status=_TEXT,
            payloads=_COUNT,
            full_requests=_COUNT,
            body_bytes=_COUNT,
        ),
        key=("hour_start", "status"),
        bucket_by=("hour_start",),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_status(stream_df)
            .groupBy(
                window("fetched_at", "1 hour")["start"].alias("hour_start"), "status"
            )
            .agg(
                count("*").alias("payloads"),
                count_if(col("outputsize") == "full").alias("full_requests"),
                F.sum(coalesce(octet_length("body"), lit(0))).alias("body_bytes"),
            )
        )

    def absorb(self, df: DataFrame, label: str) -> None:
        with cached(df) as updated_totals_df:
            self.table("hours", self.HOURS).upsert(updated_totals_df)

    def result(self) -> DataFrame:
        return self.table("hours", self.HOURS).read()


class FailureBursts(StreamJob):
    """Sessionizes each symbol's failed fetches into bursts, in any arrival order. A late failure may merge two bursts.

    A micro-batch reads and rewrites only the quarters containing its own failures. A burst that crosses a quarter
    boundary is therefore stored as one row per quarter, and `result` merges those rows.
    """

    MAX_GAP = timedelta(minutes=5)
    ATTEMPTS = 3
    BURSTS = TableSpec(
        build_schema(
            symbol=_TEXT,
            first_failed_at=_TIME,
            last_failed_at=_TIME,
            failures=_COUNT,
            quota_failures=_COUNT,
        ),
        key=("symbol", "first_failed_at"),
        bucket_by=("symbol",),
        quarters_of="first_failed_at",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            parse_fetch_attempts(stream_df)
            .filter(col("status").isin(*FAILED_STATUSES))
            .select(
                "symbol",
                col("fetched_at").alias("first_failed_at"),
                col("fetched_at").alias("last_failed_at"),
                lit(1).alias("failures"),
                col("status").isin(*QUOTA_STATUSES).cast("int").alias("quota_failures"),
            )
        )

    def absorb(self, df: DataFrame, label: str) -> None:
        quarter = trunc("first_failed_at", "quarter")
        with cached(df) as failures_df:
            self.table("bursts", self.BURSTS).merge(
                failures_df, lambda bursts: self._chain(bursts, quarter), label
            )

    def result(self) -> DataFrame:
        stored_df = self.table("bursts", self.BURSTS).read()
        padded_start = col("first_failed_at") - self.MAX_GAP
        padded_end = col("last_failed_at") + self.MAX_GAP
        same_quarter = trunc(padded_start, "quarter").eqNullSafe(
            trunc(padded_end, "quarter")
        )
        bursts_df = stored_df.filter(same_quarter).unionByName(
            self._chain(stored_df.filter(~same_quarter), lit(0))
        )
        return bursts_df.withColumn("exhausted", col("failures") >= self.ATTEMPTS)

    def _chain(self, bursts_df: DataFrame, period: Column) -> DataFrame:
        """Merge bursts of the same symbol and `period` that are within `MAX_GAP` of each other.

        Bursts that start in the same `MAX_GAP`-wide time slot always merge. Pre-aggregating them leaves at most one
        row per symbol and slot to sort, regardless of the number of failures.
        """
        agg_exprs = [
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
            F.sum("quota_failures").alias("quota_failures"),
        ]
        burst_window = Window.partitionBy("symbol", "period").orderBy("first_failed_at")
        session_end = (
            F.max("last_failed_at").over(all_preceding_window(burst_window))
            + self.MAX_GAP
        )
        return (
            bursts_df.groupBy(
                "symbol",
                period.alias("period"),
                time_slot(col("first_failed_at"), self.MAX_GAP),
            )
            .agg(*agg_exprs)
            .withColumn("opens", col("first_failed_at") > session_end)
            .withColumn(
                "burst", count_if("opens").over(cumulative_window(burst_window))
            )
            .groupBy("symbol", "period", "burst")
            .agg(*agg_exprs)
            .drop("period", "burst")
        )


class RetryOutcomes(StreamJob):
    """Matches each failed fetch with its first successful retry. Payloads must arrive in `fetched_at` order.

    A failure's outcome is written once event time has passed its deadline and the outcome is final. Only attempts
    still within their deadline are kept as state. `close` finalizes pending failures after the stream ends.
    """

    DEADLINE = timedelta(minutes=15)
    RECENT = TableSpec(
        build_schema(payload_id=_COUNT, symbol=_TEXT, fetched_at=_TIME, status=_TEXT),
        ("payload_id",),
        ("payload_id",),
    )
    OUTCOMES = TableSpec(
        build_schema(
            payload_id=_COUNT,
            symbol=_TEXT,
            status=_TEXT,
            mended_by=_COUNT,
            mended_at=_TIME,
        ),
        key=("payload_id",),
        bucket_by=("payload_id",),
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_fetch_attempts(stream_df)

    def absorb(self, df: DataFrame, label: str) -> None:
        recent_table = self.table("recent", self.RECENT)
        with cached(df.unionByName(recent_table.read()).distinct()) as attempts_df:
            max_fetched_at = attempts_df.agg(F.max("fetched_at")).first()[0]
            if max_fetched_at is None:
                return
            is_final = col("fetched_at") < time_literal(max_fetched_at - self.DEADLINE)
            outcomes_df = self._mends(attempts_df).filter(is_final)
            self.table("outcomes", self.OUTCOMES).insert_absent(
                outcomes_df, label, scope=attempts_df
            )
            recent_table.replace(attempts_df.filter(~is_final))

    def close(self) -> None:
        """Write the outcomes of pending failures, assuming no more payloads will arrive."""
        self.table("outcomes", self.OUTCOMES).insert_absent(
            self._mends(self.table("recent", self.RECENT).read())
        )

    def result(self) -> DataFrame:
        return self.table("outcomes", self.OUTCOMES).read()

    def _mends(self, attempts_df: DataFrame) -> DataFrame:
        """Match each failure with its symbol's next success within the deadline, without a range join.

        Time is divided into `DEADLINE`-wide slots. A successful retry falls in the failure's slot or the next, so each
        timestamp is also replicated into the previous slot. One descending window pass per slot then finds the next
        success for every timestamp.
        """
        fetched_at = col("fetched_at")
        slot = time_slot(col("fetched_at"), self.DEADLINE)
        success = when(
            col("status") == "ok", struct(fetched_at.alias("mended_at"), "payload_id")
        )
        lookahead_window = all_preceding_window(
            Window.partitionBy("symbol", "slot").orderBy(fetched_at.desc())
        )
        recoveries_df = (
            attempts_df.groupBy("symbol", "fetched_at")
            .agg(F.min(success).alias("success"))
            .withColumn("slot", explode(array(slot, slot - 1)))
            .withColumn("mend", F.min("success").over(lookahead_window))
            .filter(
                (col("slot") == slot)
                & (col("mend.mended_at") <= fetched_at + self.DEADLINE)
            )
            .select(
                "symbol",
                "fetched_at",
                col("mend.payload_id").alias("mended_by"),
                "mend.mended_at",
            )
        )
        failures_df = attempts_df.filter(col("status").isin(*FAILED_STATUSES))
        return salted_join(
            failures_df,
            recoveries_df,
            ["symbol", "fetched_at"],
            "left",
            spread_by=["payload_id"],
        )
