"""Validate delivered batches of bars or metrics against the table constraints and deduplicate them by key.

Batches are written atomically, so one invalid line rejects every line that shares its `batch_id`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    get,
    isnan,
    lit,
    min_by,
    pmod,
    shiftright,
    when,
)
from pyspark.sql.types import DecimalType

from closebook.functions.logic import any_null, any_of
from closebook.functions.numbers import fits_decimal
from closebook.functions.symbols import canonical_symbol, is_storable_symbol
from closebook.operators.skew import SaltedRows, first_per_key, last_per_key
from closebook.schemas import (
    ARRIVAL_ORDER,
    BAR_VALUES,
    KEY,
    METRIC_TYPES,
    METRIC_VALUES,
    PRICE,
    PRICES,
)

Lines = DataFrame | SaltedRows

BAR_ERRORS = ("missing_field", "bad_symbol", "bad_price")
_LINE_NO_SENTINEL = 2**31
_PRICE_TYPES = dict.fromkeys(PRICES, PRICE)
_METRIC_VALUE_TYPES = {"close": PRICE, **METRIC_TYPES}


def validate_bar_batches(lines: DataFrame) -> DataFrame:
    """Return one row per bar batch with its line count, invalid line count and first error.

    Each line sets one bit in a 64-bit bitmap. This counts duplicates once, and shuffles one bitmap where `distinct`
    would shuffle 64 lines.
    """
    line_no = col("line_no")
    is_invalid = col("fault").isNotNull()
    error_names = lit(list(BAR_ERRORS))
    line_bit = call_function("shiftleft", lit(1).cast("bigint"), pmod(line_no, lit(64)))
    invalid_count = coalesce(F.sum(bit_count("faulty_bits")), lit(0))
    return (
        lines.withColumn("fault", array_position(error_names, _bar_error()).cast("int"))
        .groupBy("batch_id", shiftright(line_no, 6))
        .agg(
            bit_or(line_bit).alias("bits"),
            bit_or(when(is_invalid, line_bit)).alias("faulty_bits"),
            F.min(when(is_invalid, line_no)).alias("bad_line"),
            min_by("fault", when(is_invalid, line_no)).alias("fault"),
        )
        .groupBy("batch_id")
        .agg(
            F.sum(bit_count("bits")).alias("line_count"),
            invalid_count.alias("bad_lines"),
            (invalid_count == 0).alias("accepted"),
            F.min("bad_line").alias("first_bad_line"),
            get(error_names, min_by("fault", "bad_line") - 1).alias("reason"),
        )
    )


def find_rejected_bar_batches(lines: DataFrame) -> DataFrame:
    """Return the `batch_id` and `reason` of each rejected bar batch. Only invalid lines are shuffled."""
    return _get_first_errors(
        lines.select("batch_id", "line_no", _bar_error().alias("fault"))
    )


def find_rejected_metric_batches(lines: DataFrame) -> DataFrame:
    """Return the `batch_id` and `reason` of each rejected metric batch.

    A batch is rejected for an invalid line, or for two different lines with the same key, which would make the last
    write ambiguous.
    """
    line_errors_df = lines.select("batch_id", "line_no", _metric_error().alias("fault"))
    duplicate_keys_df = (
        lines.groupBy("batch_id", canonical_symbol(), "date")
        .agg((F.min("line_no") < F.max("line_no")).alias("repeated"))
        .filter("repeated")
        .select(
            "batch_id",
            lit(_LINE_NO_SENTINEL).alias("line_no"),
            lit("repeated_key").alias("fault"),
        )
    )
    return _get_first_errors(line_errors_df.unionByName(duplicate_keys_df))


def salt_by_batch(lines: Lines) -> SaltedRows:
    """Prepare the lines for salted joins on `batch_id`. Reuse the result to count large batches only once."""
    return (
        lines
        if isinstance(lines, SaltedRows)
        else SaltedRows(lines, ["batch_id"], spread_by=["line_no"])
    )


def get_rejected_lines(lines: Lines, rejected_batches: DataFrame) -> DataFrame:
    """Return the distinct lines of rejected batches as delivered, each with its batch's `reason`."""
    return salt_by_batch(lines).join(rejected_batches, "inner").distinct()


def get_accepted_bar_lines(
    lines: Lines, rejected_batches: DataFrame | None = None
) -> DataFrame:
    """Return the lines of accepted batches as typed bars, keeping duplicates."""
    return _cast_columns(
        _filter_accepted_bars(salt_by_batch(lines), rejected_batches), _PRICE_TYPES
    )


def get_first_delivered_bars(
    lines: Lines, rejected_batches: DataFrame | None = None
) -> DataFrame:
    """Return rows for the raw table: the first accepted delivery of each key, with its arrival time."""
    accepted_df = _filter_accepted_bars(salt_by_batch(lines), rejected_batches)
    earliest_df = _cast_columns(
        first_per_key(accepted_df, KEY, ARRIVAL_ORDER), _PRICE_TYPES
    )
    return earliest_df.select(
        *KEY, *BAR_VALUES, col("received_at").alias("ingested_at")
    )


def get_last_delivered_metrics(lines: Lines, rejected_batches: DataFrame) -> DataFrame:
    """Return rows for the analytics table: the last accepted delivery of each key, with its arrival time."""
    latest_df = _cast_columns(
        last_per_key(_filter_accepted(lines, rejected_batches), KEY, ARRIVAL_ORDER),
        _METRIC_VALUE_TYPES,
    )
    return latest_df.select(
        *KEY, *METRIC_VALUES, col("received_at").alias("calculated_at")
    )


def _bar_error() -> Column:
    return (
        when(any_null([*KEY, *BAR_VALUES]), "missing_field")
        .when(~is_storable_symbol(canonical_symbol()), "bad_symbol")
        .when(any_of(~fits_decimal(col(name), PRICE) for name in PRICES), "bad_price")
    )


def _metric_error() -> Column:
    overflows = (
        ~isnan(name) & ~fits_decimal(col(name), dtype)
        for name, dtype in _METRIC_VALUE_TYPES.items()
    )
    return (
        when(any_null([*KEY, "close"]) | isnan("close"), "missing_field")
        .when(~is_storable_symbol(canonical_symbol()), "bad_symbol")
        .when(any_of(overflows), "bad_number")
    )


def _get_first_errors(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(col("fault").isNotNull())
        .groupBy("batch_id")
        .agg(min_by("fault", "line_no").alias("reason"))
    )


def _filter_accepted_bars(
    lines: SaltedRows, rejected_batches: DataFrame | None
) -> DataFrame:
    return _filter_accepted(
        lines,
        (
            find_rejected_bar_batches(lines.facts)
            if rejected_batches is None
            else rejected_batches
        ),
    )


def _filter_accepted(lines: Lines, rejected_batches: DataFrame) -> DataFrame:
    return (
        salt_by_batch(lines)
        .join(rejected_batches.select("batch_id"), "left_anti")
        .withColumn("symbol", canonical_symbol())
    )


def _cast_columns(lines: DataFrame, column_types: dict[str, DecimalType]) -> DataFrame:
    """Cast doubles to decimals, rounding their shortest decimal form half away from zero. NaN becomes null."""
    return lines.withColumns(
        {name: col(name).try_cast(dtype) for name, dtype in column_types.items()}
    )
