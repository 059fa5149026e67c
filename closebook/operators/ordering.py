"""Row numbers and exact medians over groups too large for one task, such as all symbols in the market."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    percentile_approx,
    spark_partition_id,
    when,
)

from closebook.functions.numbers import divide_truncated
from closebook.functions.series import cumulative_window, whole
from closebook.sources.scratch import checkpoint_dataframe

_SKETCH_ACCURACY = 2_000


def with_position(
    df: DataFrame, order_cols: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add `position`, the 1-based row number by `order_cols` within each group, and `group_size`.

    Range partitioning spreads the rows evenly regardless of group skew. A row's position is its position within its
    partition plus the group's row count in earlier partitions. Those offsets are broadcast: there is one per
    partition and one more per group, so `group_cols` must be low-cardinality and non-null, such as months.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*group_cols, *order_cols).withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*group_cols).orderBy("slice")
    offsets_df = (
        sorted_df.groupBy(*group_cols, "slice")
        .agg(count("*").alias("rows"), F.max("place").alias("last_place"))
        .select(
            *group_cols,
            "slice",
            (F.sum("rows").over(cumulative_window(window)) - col("last_place")).alias(
                "offset"
            ),
            F.sum("rows").over(whole(window)).alias("group_size"),
        )
    )
    return sorted_df.join(broadcast(offsets_df), [*group_cols, "slice"]).select(
        *df.columns, (col("place") + col("offset")).alias("position"), "group_size"
    )


def exact_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the `count`, `mean` and exact `median` of a non-null column for each group.

    Spark's built-in median holds a whole group in one task's memory. Here a quantile sketch first finds bounds around
    the median. A second pass collapses the values below and above those bounds into one bucket each, so only a few
    thousandths of a group are ever sorted. `df` is read twice, and one pair of bounds per group is broadcast, so
    `group_cols` must be low-cardinality and non-null, such as dates.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds_df = df.groupBy(*group_cols).agg(
        percentile_approx(
            value_col, [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
        ).alias("bracket")
    )
    value = col(value_col)
    bucket = (
        when(value < col("bracket")[0], float("-inf"))
        .when(value > col("bracket")[1], float("inf"))
        .otherwise(value)
    )
    closest_to_median = when(col("step") == float("-inf"), F.max(value)).otherwise(
        F.min(value)
    )
    window = Window.partitionBy(*group_cols).orderBy("step")
    buckets_df = (
        df.join(broadcast(bounds_df), list(group_cols))
        .withColumn("step", bucket)
        .groupBy(*group_cols, "step")
        .agg(
            count("*").alias("rows"),
            F.sum(value).alias("total"),
            closest_to_median.alias("value"),
        )
        .withColumns(
            {
                "reached": F.sum("rows").over(cumulative_window(window)),
                "size": F.sum("rows").over(whole(window)),
            }
        )
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(when(col("reached") >= rank, col("value")))

    size = col("size")
    return buckets_df.groupBy(*group_cols).agg(
        F.sum("rows").alias("count"),
        (F.sum("total") / F.sum("rows")).alias("mean"),
        (
            (
                value_at_rank(divide_truncated(size + 1, 2))
                + value_at_rank(divide_truncated(size, 2) + 1)
            )
            / 2
        ).alias("median"),
    )
