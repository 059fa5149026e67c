"""Read and write public records as UTF-8 JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, from_json, json_object_keys
from pyspark.sql.types import StructType


def write_records(df: DataFrame, location: str) -> None:
    """Write one JSON object per row to a new directory. Null fields are written explicitly, never omitted."""
    df.write.json(
        location, ignoreNullFields=False, encoding="UTF-8", dateFormat="yyyy-MM-dd"
    )


def read_records(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Parse each line into columns, adding its JSON key count as `member_count` and the raw line as `record`."""
    return (
        spark.read.text(location)
        .select(
            from_json("value", schema).alias("members"), col("value").alias("record")
        )
        .select(
            "members.*",
            array_size(json_object_keys("record")).alias("member_count"),
            "record",
        )
    )
