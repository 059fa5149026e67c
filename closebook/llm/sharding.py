"""Sharding by proportional stratified interleaving, so that each shard preserves the corpus's source distribution.

Rows are shuffled by a seeded hash and ranked within their source. Sorting by rank divided by source size spreads each
source evenly across a global order, which is then split into equal shards. Both sorts are range-partitioned, so a large
source or a heavily duplicated row is spread over many tasks. Only built-in Spark functions are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from closebook.functions.numbers import divide_truncated
from closebook.llm.frames import materialise, row_struct
from closebook.operators.ordering import with_position

_ROWS_PER_SALT = 10_000


def assign_shards(
    docs: DataFrame, shards: int = 8, seed: int = 0, source_col: str = "source"
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous, zero-based `slot` within it, replacing any columns with those names.

    Shard row counts differ by at most one, and any range of slots also reflects the source distribution. The order
    depends only on `seed`, `doc_id` and `source_col`, where null is treated as its own source. Rows that tie on all
    three get separate slots in input order. If there are fewer rows than shards, some shards are empty.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    hashed_df = docs.drop("shard", "slot").select(
        row_struct(),
        struct(col(source_col).alias("name")).alias("source"),
        xxhash64(lit(seed), "doc_id").alias("draw"),
        monotonically_increasing_id().alias("copy"),
    )
    ranked_df = with_position(
        materialise(hashed_df, "draws"), ["source", "draw", "copy"]
    ).select("row", "source", "position")
    with_extent_df = _with_source_extent(ranked_df)

    # Without a per-source offset, all single-row sources would be assigned to the same shard.
    source_offset = pmod(xxhash64(lit(seed), "source"), lit(1 << 30)) / (1 << 30)
    relative_rank = (col("position") - col("first") + source_offset) / col("size")
    interleaved_df = with_position(
        with_extent_df.select("row", "source", relative_rank.alias("fraction")),
        ["fraction", "source"],
    )

    row_index = col("position") - 1
    total_rows = col("group_size")
    shard = divide_truncated(row_index * shards, total_rows)
    slot = row_index - divide_truncated(shard * total_rows + shards - 1, shards)
    return interleaved_df.select(
        "row.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(
    docs: DataFrame,
    output_path: str,
    shards: int = 8,
    seed: int = 0,
    source_col: str = "source",
) -> None:
    """Write a new Parquet dataset partitioned by `shard`. Within a partition, file name order follows `slot` order."""
    sharded_df = assign_shards(docs, shards, seed, source_col).sortWithinPartitions(
        "shard", "slot"
    )
    sharded_df.write.partitionBy("shard").parquet(output_path)


def _with_source_extent(ranked_df: DataFrame) -> DataFrame:
    """Add the `first` position and the `size` of each row's source.

    A source's positions are consecutive, so the join is salted by position range and larger sources get more salts.
    """

    def compute_salt(position: Column) -> Column:
        return divide_truncated(position, _ROWS_PER_SALT)

    source_stats = ranked_df.groupBy("source").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )
    salts = sequence(
        compute_salt(col("first")), compute_salt(col("first") + col("size") - 1)
    )
    salted_stats = materialise(
        source_stats.withColumn("salt", explode(salts)), "sources"
    )
    return ranked_df.withColumn("salt", compute_salt(col("position"))).join(
        salted_stats, ["source", "salt"]
    )
