"""Ticker symbol normalisation and validation."""

from pyspark.sql import Column
from pyspark.sql.functions import length, upper

from closebook.schemas import MAX_SYMBOL_LENGTH


def canonical_symbol(symbol: Column | str = "symbol") -> Column:
    """Normalise an input symbol to its stored upper-case form. Whitespace is not trimmed."""
    return upper(symbol)


def is_storable_symbol(symbol: Column) -> Column:
    """Return whether a canonical symbol is non-null and within the tables' length limit."""
    return symbol.isNotNull() & (length(symbol) <= MAX_SYMBOL_LENGTH)
