"""The tables maintained by the jobs, under one root directory."""

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StringType, TimestampNTZType

from closebook import schemas
from closebook.operators.accounting import COUNT_COLUMNS
from closebook.plans.concurrency import run_concurrently
from closebook.schemas import KEY, build_schema
from closebook.sources.tables import Table, TableSpec

# Auxiliary table sizes relative to a layer: few deliveries are rejected, and a report has one row per symbol.
_QUARANTINE_SHARE, _REPORT_SHARE = 1 / 16, 1 / 256
_LINE_KEY = ("batch_id", "line_no")
_REPORT_SCHEMA = build_schema(
    run_id=StringType(),
    run_at=TimestampNTZType(),
    job=StringType(),
    symbol=StringType(),
    **dict.fromkeys(COUNT_COLUMNS, LongType()),
    outcome=StringType(),
)

RAW = TableSpec(schemas.RAW, KEY, ("symbol",))
ANALYTICS = TableSpec(schemas.ANALYTICS, KEY, ("symbol",), quarters_of="date")
ACCEPTED_BARS = TableSpec(
    build_schema(schemas.DELIVERY_FIELDS, schemas.BARS), _LINE_KEY, _LINE_KEY
)
REJECTED_PAYLOADS = TableSpec(
    build_schema(schemas.PAYLOADS, reason=StringType(), bad_bars=IntegerType()),
    ("payload_id",),
    ("payload_id",),
)
UNLANDED_PAYLOADS = TableSpec(
    build_schema(schemas.PAYLOADS, reason=StringType()),
    ("payload_id",),
    ("payload_id",),
)
UNRECOGNIZED_FILES = TableSpec(build_schema(path=StringType()), ("path",), ("path",))
REJECTED_BARS = TableSpec(
    build_schema(schemas.INCOMING_BARS, reason=StringType()), _LINE_KEY, _LINE_KEY
)
REJECTED_METRICS = TableSpec(
    build_schema(schemas.INCOMING_METRICS, reason=StringType()), _LINE_KEY, _LINE_KEY
)
LOAD_REPORTS = TableSpec(_REPORT_SCHEMA, ("symbol", "run_id"), ("symbol",))


class Warehouse:
    """The raw and analytics layers, quarantine tables and load reports. Missing tables are created on first use.

    `buckets` controls the bucket count of new tables; see `closebook.sources.tables.choose_bucket_count`. All tables
    are stored under `root` unless a layer's location is overridden.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        buckets: int | None = None,
        *,
        raw_location: str | None = None,
        analytics_location: str | None = None,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw_location = raw_location or f"{self.root}/raw/daily_prices"
        self.analytics_location = (
            analytics_location or f"{self.root}/analytics/price_metrics"
        )
        self._buckets = buckets

    @cached_property
    def raw(self) -> Table:
        """Append-only table of bars as first received."""
        return Table(self.spark, self.raw_location, RAW, self._buckets)

    @cached_property
    def analytics(self) -> Table:
        """Per-bar metrics. Rows are upserted and can always be recomputed from `raw`."""
        return Table(self.spark, self.analytics_location, ANALYTICS, self._buckets)

    @cached_property
    def accepted_bars(self) -> Table:
        """Typed lines from incoming batches that passed validation."""
        return self._table("staging/bars", ACCEPTED_BARS)

    @cached_property
    def rejected_payloads(self) -> Table:
        """Unmodified payloads that could not be loaded, with the rejection reason."""
        return self._table("quarantine/payloads", REJECTED_PAYLOADS, _QUARANTINE_SHARE)

    @cached_property
    def refused_bars(self) -> Table:
        """All lines from rejected bar batches, with the rejection reason."""
        return self._table("quarantine/bars", REJECTED_BARS, _QUARANTINE_SHARE)

    @cached_property
    def refused_metrics(self) -> Table:
        """All lines from rejected metric batches, with the rejection reason."""
        return self._table("quarantine/metrics", REJECTED_METRICS, _QUARANTINE_SHARE)

    @cached_property
    def load_reports(self) -> Table:
        """Load counts and outcome per run and symbol."""
        return self._table("reports/loads", LOAD_REPORTS, _REPORT_SHARE)

    @cached_property
    def unlanded_payloads(self) -> Table:
        """Payloads that could not be written to the landing directory, with the reason."""
        return self._table("reports/unlanded", UNLANDED_PAYLOADS, _REPORT_SHARE)

    @cached_property
    def stray_files(self) -> Table:
        """Landing files whose path cannot be parsed into a symbol, ID and fetch time."""
        return self._table("reports/stray_files", UNRECOGNIZED_FILES, _REPORT_SHARE)

    def adopt(
        self, raw: DataFrame | None = None, analytics: DataFrame | None = None
    ) -> "Warehouse":
        """Import rows from externally stored layers, preserving their timestamps. Existing keys are skipped."""
        writes = []
        if raw is not None:
            writes.append(lambda: self.raw.insert_absent(raw))
        if analytics is not None:
            writes.append(lambda: self.analytics.insert_absent(analytics))
        run_concurrently(self.spark, *writes)
        return self

    def _table(self, name: str, spec: TableSpec, size_ratio: float = 1) -> Table:
        buckets = math.ceil(
            size_ratio * (self._buckets or self.spark.sparkContext.defaultParallelism)
        )
        return Table(self.spark, f"{self.root}/{name}", spec, buckets)
