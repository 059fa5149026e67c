"""Reader for a directory of input tables, each a Parquet file or directory named `<table>.parquet`."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType

from closebook import schemas
from closebook.sources.files import Folder

_SERIAL_ID = schemas.build_schema(id=LongType())

INPUT_SCHEMAS = {
    "price_payloads": schemas.PAYLOADS,
    "incoming_bars": schemas.INCOMING_BARS,
    "incoming_metrics": schemas.INCOMING_METRICS,
    "daily_prices": schemas.build_schema(_SERIAL_ID, schemas.RAW),
    "stored_metrics": schemas.build_schema(_SERIAL_ID, schemas.ANALYTICS),
    "tracked_symbols": schemas.SYMBOL_LISTS,
    "read_requests": schemas.READ_REQUESTS,
    "market_days": schemas.MARKET_DAYS,
}

_SCAN_TASK_BYTES = 128 << 20


@dataclass(frozen=True)
class Inputs:
    """Reads input tables with their declared schemas, avoiding schema inference."""

    spark: SparkSession
    folder: str

    def read(self, table: str) -> DataFrame:
        """Read an input table in full."""
        return self.spark.read.schema(INPUT_SCHEMAS[table]).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def size(self, *tables: str) -> int:
        """Return the total on-disk size of the tables in bytes."""
        folder = Folder(self.spark, self.folder)
        return sum(folder.size(f"{table}.parquet") for table in tables)

    def payloads(self) -> DataFrame:
        """Read the fetched responses, repartitioning them when the scan is too small to use all cores.

        Parsing a response costs far more than shuffling it. A large table keeps its scan partitioning.
        """
        payloads_df = self.read("price_payloads")
        parallelism = self.spark.sparkContext.defaultParallelism
        if self.size("price_payloads") < parallelism * _SCAN_TASK_BYTES:
            return payloads_df.repartition(parallelism, "payload_id")
        return payloads_df
