"""Shuffle partition sizing based on row count.

Spark sizes partitions by compressed bytes. That is a poor cost estimate for a task that sorts or groups its rows
several times, or that explodes each row into a full history.
"""

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 250_000


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits each task to roughly `ROWS_PER_TASK` rows."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def repartition_by_symbol(bars: DataFrame) -> DataFrame:
    """Count `bars` and repartition them by symbol into bounded partitions. Downstream windows reuse this shuffle."""
    return bars.repartition(
        estimate_num_partitions(bars.sparkSession, bars.count()), "symbol"
    )
