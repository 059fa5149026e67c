"""Column expressions for building and searching sorted arrays."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    collect_list,
    get,
    greatest,
    lit,
    log2,
    sequence,
    sort_array,
    struct,
    when,
)


def collect_sorted(*columns: Column | str) -> Column:
    """Collect a group into an array of structs, sorted ascending by `columns`. Use only on groups of bounded size."""
    return sort_array(collect_list(struct(*columns)))


def count_at_most(sorted_array: Column, upper_bound: Column) -> Column:
    """Count the elements of a sorted array that are <= `upper_bound` using binary search. Return 0 for a null array."""
    top_bit = log2(greatest(array_size(sorted_array), lit(1))).cast("int") + 1

    def advance_search(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(
            get(sorted_array, candidate - 1) <= upper_bound, candidate
        ).otherwise(count)

    return aggregate(sequence(top_bit, lit(0)), lit(0), advance_search)
