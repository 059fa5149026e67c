"""Helpers for combining conditions and reusing intermediate values within an expression."""

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, get, isnull, transform


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with a logical OR."""
    return reduce(or_, conditions)


def any_null(columns: Iterable[Column | str]) -> Column:
    """Return whether any of the columns is null."""
    return any_of(isnull(column) for column in columns)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating an expensive `value` only once even if `func` references it repeatedly."""
    return get(transform(array(value), func), 0)
