"""Exports for downstream consumers. Each writes to a new directory and returns the data read back from it."""

from pyspark.sql import DataFrame

from closebook.operators.reads import histories
from closebook.operators.universe import filter_by_symbols, tracked_symbols
from closebook.schemas import KEY
from closebook.sources.records import read_records, write_records


def export_histories(raw: DataFrame, symbol_lists: DataFrame, path: str) -> DataFrame:
    """Write each tracked symbol's full history as Parquet, clustered by symbol and sorted by ascending date."""
    return export_table(
        histories(
            filter_by_symbols(raw, tracked_symbols(symbol_lists))
        ).sortWithinPartitions(*KEY),
        path,
    )


def export_records(records: DataFrame, path: str) -> DataFrame:
    """Write public records as JSON Lines with explicit nulls."""
    write_records(records, path)
    return read_records(records.sparkSession, path, records.schema)


def export_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as a Parquet table."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
