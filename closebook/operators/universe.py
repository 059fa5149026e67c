"""The configured symbol lists and the universe of symbols that a run covers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit, when

from closebook.functions.symbols import canonical_symbol
from closebook.operators.ordering import with_position
from closebook.operators.payloads import parse_payloads
from closebook.operators.skew import SaltedRows

# Kept low because each payload contains a hundred or more bars.
_PAYLOADS_PER_TASK = 500


def tracked_symbols(symbol_lists: DataFrame) -> DataFrame:
    """Return the distinct canonical symbols across all lists. Only the `symbol` column is required."""
    return (
        symbol_lists.filter(col("symbol").isNotNull())
        .select(canonical_symbol().alias("symbol"))
        .distinct()
    )


def get_list_members(symbol_lists: DataFrame) -> DataFrame:
    """Return the distinct canonical symbols in each list."""
    return (
        symbol_lists.filter(col("symbol").isNotNull())
        .select("list_id", canonical_symbol().alias("symbol"))
        .distinct()
    )


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Filter a stored layer to the given symbols."""
    return df.join(symbols.select("symbol"), "symbol", "left_semi")


def parse_tracked_payloads(
    payloads: DataFrame, symbols: DataFrame, size_first: bool = False
) -> DataFrame:
    """Parse the payloads requested for `symbols` (the output of `tracked_symbols`), matching case-insensitively.

    Parsing runs before any shuffle, so only the `body` of rejected payloads and the `bars` of valid ones are shuffled.
    `size_first` is passed to `SaltedRows.join` and requires shared storage.
    """

    def parse_and_prune(df: DataFrame) -> DataFrame:
        is_rejected = col("reason").isNotNull()
        pruned_columns = {
            "body": when(is_rejected, col("body")),
            "bars": when(~is_rejected, col("bars")),
        }
        return parse_payloads(df).withColumns(pruned_columns)

    keyed_payloads = payloads.withColumn("requested", canonical_symbol())
    parsed = SaltedRows(
        keyed_payloads, ["requested"], ["payload_id"], _PAYLOADS_PER_TASK
    ).transform(parse_and_prune)
    # Use an inner join because the optimizer would push a semi-join down below the parsing step.
    return parsed.join(
        symbols.select(col("symbol").alias("requested")), "inner", size_first
    ).drop("requested")


def get_stored_symbols(df: DataFrame) -> DataFrame:
    """Return a layer's distinct symbols, with their `position` in code point order."""
    return with_position(df.select("symbol").distinct(), ["symbol"]).select(
        "symbol", "position"
    )


def find_missing_symbols(
    symbol_lists: DataFrame, raw: DataFrame, analytics: DataFrame
) -> DataFrame:
    """Return tracked symbols missing from the raw or analytics layer, with the number of lists containing each."""
    tracked = (
        get_list_members(symbol_lists).groupBy("symbol").agg(count("*").alias("lists"))
    )
    for flag_column, layer_df in (("in_raw", raw), ("in_analytics", analytics)):
        tracked = tracked.join(
            layer_df.select("symbol").distinct().withColumn(flag_column, lit(True)),
            "symbol",
            "left",
        )
    return tracked.select(
        "symbol",
        isnull("in_raw").alias("missing_raw"),
        isnull("in_analytics").alias("missing_metrics"),
        "lists",
    ).filter(col("missing_raw") | col("missing_metrics"))
