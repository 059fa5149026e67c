"""Jobs that validate batches of pre-parsed rows and merge them into a layer."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from closebook.functions.symbols import canonical_symbol
from closebook.operators import deliveries
from closebook.plans.concurrency import run_concurrently
from closebook.plans.loads import RejectedInput
from closebook.plans.warehouse import Warehouse
from closebook.sources.scratch import cached, checkpoint_dataframe

log = logging.getLogger(__name__)


def run_bar_validation(
    lines: DataFrame, warehouse: Warehouse, strict: bool = False
) -> DataFrame:
    """Stage accepted batches as typed bars and quarantine the rest. Returns each batch's validation result."""
    batches = deliveries.salt_by_batch(lines)
    validation_results = checkpoint_dataframe(deliveries.validate_bar_batches(lines))
    rejected = validation_results.filter(~col("accepted")).select("batch_id", "reason")

    def quarantine_rejected() -> None:
        warehouse.refused_bars.insert_absent(
            deliveries.get_rejected_lines(batches, rejected), scope=lines
        )

    def stage_accepted() -> None:
        warehouse.accepted_bars.insert_absent(
            deliveries.get_accepted_bar_lines(batches, rejected).distinct(), scope=lines
        )

    if strict and (rejected_batch := rejected.first()):
        quarantine_rejected()
        raise RejectedInput(
            f"batch {rejected_batch.batch_id} was refused: {rejected_batch.reason}"
        )
    run_concurrently(warehouse.spark, quarantine_rejected, stage_accepted)
    return validation_results


def run_bar_merge(lines: DataFrame, warehouse: Warehouse) -> int:
    """Insert incoming bars into the raw layer (first write wins per key). Returns the inserted row count."""
    batches = deliveries.salt_by_batch(lines)
    with cached(deliveries.find_rejected_bar_batches(lines)) as rejected:
        bars = deliveries.get_first_delivered_bars(batches, rejected)
        inserted_count, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.raw.insert_absent(
                bars, scope=_select_incoming_keys(lines)
            ).count(),
            lambda: warehouse.refused_bars.insert_absent(
                deliveries.get_rejected_lines(batches, rejected), scope=lines
            ),
        )
    log.info("inserted %d delivered bars", inserted_count)
    return inserted_count


def run_metric_merge(lines: DataFrame, warehouse: Warehouse) -> int:
    """Upsert incoming metrics (last write wins, replacing the entire row). Returns the upserted row count."""
    batches = deliveries.salt_by_batch(lines)
    with cached(deliveries.find_rejected_metric_batches(lines)) as rejected:
        metrics = deliveries.get_last_delivered_metrics(batches, rejected)
        upserted_count, _ = run_concurrently(
            warehouse.spark,
            lambda: warehouse.analytics.upsert(
                metrics, scope=_select_incoming_keys(lines)
            ).count(),
            lambda: warehouse.refused_metrics.insert_absent(
                deliveries.get_rejected_lines(batches, rejected), scope=lines
            ),
        )
    log.info("upserted %d delivered metric rows", upserted_count)
    return upserted_count


def _select_incoming_keys(lines: DataFrame) -> DataFrame:
    return lines.select(canonical_symbol().alias("symbol"), "date")
