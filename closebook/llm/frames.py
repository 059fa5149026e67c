"""DataFrame helpers shared by the operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

from closebook.sources.scratch import new_scratch_path

ROW_KEY_SCHEMA = "key struct<doc_id: bigint, text_hash: bigint>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to Parquet in shared scratch storage and read it back, so it is computed once and survives executor loss.

    Upstream shuffle files are not needed after the write, so Spark is configured to delete them immediately.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(col(col_name), lit("")).alias(col_name)


def select_texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    return docs.select(col("doc_id").cast("bigint"), text_or_empty())


def row_key() -> Column:
    """Build a composite `key` from `doc_id` and a text hash, to distinguish documents with duplicate or null ids.

    Rows share a key only if both id and text are equal.
    """
    fields = col("doc_id").cast("bigint").alias("doc_id"), xxhash64(
        text_or_empty()
    ).alias("text_hash")
    return struct(*fields).alias("key")


def row_struct() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return struct("*").alias("row")
