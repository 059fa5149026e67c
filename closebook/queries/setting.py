"""Shared constants and setup helpers for the predefined queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from closebook.plans.warehouse import Warehouse
from closebook.sources.inputs import Inputs
from closebook.sources.scratch import new_scratch_path
from closebook.sources.tables import choose_bucket_count

# Use a fixed timestamp so that results are reproducible across runs.
RUN_TIME = datetime(2025, 1, 2, 18)


def read_stored_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw layer from the input folder."""
    return Inputs(spark, folder).read("daily_prices")


def create_empty_warehouse(inputs: Inputs, *tables: str) -> Warehouse:
    """Create an empty warehouse in the shared scratch folder, sizing its bucket count for the given input tables."""
    spark = inputs.spark
    return Warehouse(
        spark,
        new_scratch_path(spark, "warehouse"),
        choose_bucket_count(spark, inputs.size(*tables)),
    )


def create_warehouse_from_inputs(inputs: Inputs) -> Warehouse:
    """Create a warehouse initialized with the input folder's raw and analytics layers."""
    warehouse = create_empty_warehouse(inputs, "daily_prices", "stored_metrics")
    return warehouse.adopt(inputs.read("daily_prices"), inputs.read("stored_metrics"))
