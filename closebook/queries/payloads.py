"""Queries that land, classify, flatten and quarantine API response payloads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, octet_length, replace, sha2

from closebook.analytics.quota import audit_quota
from closebook.functions.symbols import canonical_symbol
from closebook.operators.payloads import accepted_bars, parse_payloads, with_status
from closebook.plans.loads import run_quarantine
from closebook.queries.setting import create_empty_warehouse
from closebook.sources.inputs import Inputs
from closebook.sources.landing import land_payloads, read_landed
from closebook.sources.scratch import new_scratch_path


def payload_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Write payloads to the landing folder, read them back, and return each body's size, newline count and hash."""
    landing_path = new_scratch_path(spark, "landing")
    land_payloads(Inputs(spark, folder).payloads(), landing_path)
    body_bytes = octet_length("body").cast("bigint")
    return read_landed(spark, landing_path).select(
        "payload_id",
        "symbol",
        body_bytes.alias("body_bytes"),
        (body_bytes - octet_length(replace("body", lit("\n")))).alias("line_feeds"),
        sha2("body", 256).alias("body_sha256"),
    )


def payload_status(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each payload as OK, empty, malformed, an API error or a quota rejection."""
    classified = with_status(Inputs(spark, folder).payloads())
    return classified.select(
        "payload_id", canonical_symbol().alias("symbol"), "status", "message"
    )


def payload_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten valid payloads into typed bars."""
    return accepted_bars(parse_payloads(Inputs(spark, folder).payloads())).drop(
        "fetched_at"
    )


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine payloads that cannot be loaded and return them with their rejection reasons."""
    inputs = Inputs(spark, folder)
    warehouse = create_empty_warehouse(inputs, "price_payloads")
    run_quarantine(inputs.payloads(), warehouse)
    return warehouse.rejected_payloads.read().select(
        "payload_id", "symbol", "fetched_at", "reason", "bad_bars"
    )


def fetch_quota_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check each fetch against the API's minimum request interval and rate limits, and flag quota rejections."""
    return audit_quota(Inputs(spark, folder).payloads())
