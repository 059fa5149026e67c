"""Audit API calls against the quote service's rate limits to identify rejections caused by exceeding them."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from closebook.functions.times import time_slot
from closebook.operators.ordering import with_position
from closebook.operators.payloads import QUOTA_STATUSES, with_status

_MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class RateLimits:
    """Minimum seconds between calls, and maximum calls per rolling minute and per calendar day."""

    spacing_seconds: float = 12
    per_minute: int = 5
    per_day: int = 25


def audit_quota(payloads: DataFrame, limits: RateLimits = RateLimits()) -> DataFrame:
    """Return each call's seconds since the previous one, running minute and day counts, and rate limit compliance.

    All calls share one quota, so a window would move them to a single partition. They are numbered by a range sort
    instead, and each count is the difference of two row numbers. Only one offset per calendar day is broadcast.
    """
    position = col("position")
    micros = col("micros")
    calls = with_status(payloads).select(
        "payload_id",
        "fetched_at",
        col("fetched_at").cast("date").alias("day"),
        time_slot(col("fetched_at"), timedelta(microseconds=1)).alias("micros"),
        col("status").isin(*QUOTA_STATUSES).alias("quota_refusal"),
    )
    calls = with_position(calls, ["micros", "payload_id"])
    previous_calls = calls.select(
        (position + 1).alias("position"), micros.alias("previous_micros")
    )
    day_offsets = calls.groupBy("day").agg((F.min(position) - 1).alias("before_day"))

    # Add a marker one minute before each call. The nth marker sorts after n - 1 markers and all expired calls.
    markers = calls.select(
        (micros - 60 * _MICROS_PER_SECOND).alias("micros"), position.alias("mark")
    )
    timeline = with_position(
        markers.unionByName(calls.select(micros), allowMissingColumns=True),
        ["micros", "mark"],
    )
    expired_counts = timeline.filter(col("mark").isNotNull()).select(
        "mark", (position - col("mark")).alias("expired")
    )

    gap_seconds = (micros - col("previous_micros")) / _MICROS_PER_SECOND
    minute_calls = position - col("expired")
    day_calls = position - col("before_day")
    meets_min_interval = gap_seconds.isNull() | (gap_seconds >= limits.spacing_seconds)
    within_limits = (
        meets_min_interval
        & (minute_calls <= limits.per_minute)
        & (day_calls <= limits.per_day)
    )
    return (
        calls.join(broadcast(day_offsets), "day")
        .join(previous_calls, "position", "left")
        .join(expired_counts.withColumnRenamed("mark", "position"), "position")
        .select(
            "payload_id",
            "fetched_at",
            gap_seconds.alias("gap_seconds"),
            minute_calls.alias("minute_calls"),
            day_calls.alias("day_calls"),
            within_limits.alias("within_limits"),
            "quota_refusal",
        )
    )
