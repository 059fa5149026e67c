"""Setup, inspection and compaction of the stored layers."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from closebook.plans.warehouse import Warehouse
from closebook.sources.tables import Table

log = logging.getLogger(__name__)


class CompactionResult(NamedTuple):
    """The number of files read by a full table scan before and after compaction."""

    files_before: int
    files_after: int


def run_setup(warehouse: Warehouse) -> dict[str, Table]:
    """Create both layers if they do not exist and return them by name. Existing data is preserved."""
    return {"raw": warehouse.raw, "analytics": warehouse.analytics}


def describe_layers(warehouse: Warehouse) -> DataFrame:
    """Return one row per layer and column, with the data type, table row count and non-null count."""
    raw, analytics = (
        _describe_layer(layer, table.read())
        for layer, table in run_setup(warehouse).items()
    )
    return raw.unionByName(analytics)


def run_compaction(table: Table, buckets: int | None = None) -> CompactionResult:
    """Compact a table fragmented by appends. Readers see the old files until the rewrite completes."""
    files_before = len(table.read().inputFiles())
    table.compact(buckets)
    result = CompactionResult(files_before, len(table.read().inputFiles()))
    log.info("compacted %s from %d files to %d", table.folder.location, *result)
    return result


def compute_control_totals(raw: DataFrame) -> DataFrame:
    """Compute exact control totals per symbol to detect missing, duplicated or re-timestamped bars."""
    return raw.groupBy("symbol").agg(
        count("*").alias("bars"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.sum("close").alias("close_sum"),
        F.sum(col("volume").cast("decimal(38,0)")).alias("volume_sum"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def _describe_layer(layer: str, df: DataFrame) -> DataFrame:
    column_stats = [
        struct(
            lit(layer).alias("layer"),
            lit(name).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("table_rows"),
            count(name).alias("filled_rows"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
