"""Classify fetched JSON responses and flatten them into typed bars.

A *payload* is one response for one requested symbol. It is validated entirely within its own row, so no shuffle is
needed. One invalid bar rejects the whole payload, because a silently dropped bar would shift every later window.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_min,
    coalesce,
    col,
    concat,
    from_json,
    get,
    inline,
    isnull,
    json_object_keys,
    length,
    lit,
    map_entries,
    regexp_extract,
    regexp_replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from closebook.functions.logic import any_null, evaluate_once
from closebook.functions.symbols import canonical_symbol, is_storable_symbol
from closebook.schemas import PRICE, PRICES, build_schema

# JSON keys in the quote service's daily response: the series, a bar's fields, and the error messages returned
# instead of a series, in order of precedence.
SERIES_MEMBER = "Time Series (Daily)"
BAR_MEMBERS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}
ERROR_MEMBERS = {
    "error": "Error Message",
    "rate_limit": "Note",
    "api_limit": "Information",
}

QUOTA_STATUSES = ("rate_limit", "api_limit")
FAILED_STATUSES = ("malformed", *ERROR_MEMBERS)
BAR_ERROR_REASONS = ("bad_date", "missing_field", "bad_price", "bad_volume")

_ISO_DATE = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_DECIMAL = r"^\s*([-+]?(?:\d++\.?\d*+|\.\d++))(?:[eE]([-+]?\d++))?\s*\z"
_INTEGER = r"^\s*[-+]?\d++\s*\z"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?(?=\s*+[,}])"
_HIGH_PRECISION_NUMBER = r":\s*+-?[\d.]{16}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}
_END_SENTINEL = "end of closebook document"
_RAW_BAR_SCHEMA = build_schema(**dict.fromkeys(BAR_MEMBERS.values(), StringType()))
_ERROR_SCHEMA = build_schema(**dict.fromkeys(ERROR_MEMBERS.values(), VariantType()))
_RESPONSE_SCHEMA = build_schema(
    _ERROR_SCHEMA, **{SERIES_MEMBER: MapType(StringType(), _RAW_BAR_SCHEMA)}
)


def with_status(payloads: DataFrame) -> DataFrame:
    """Add each response's `status`, and the service's `message` for error responses. Bars are not validated.

    The status is `malformed`, `error`, `rate_limit`, `api_limit`, `empty` or `ok`.
    """
    status, error = col("status"), col("notice")
    errors = from_json("body", _ERROR_SCHEMA)
    matched_error = coalesce(
        *(
            when(status == name, errors[member])
            for name, member in ERROR_MEMBERS.items()
        )
    )
    message = when(schema_of_variant(error) == "STRING", error.cast("string"))
    classified_df = _with_series(payloads).withColumn("notice", matched_error)
    return classified_df.select(
        *payloads.columns, _optimizer_barrier(status=status, message=message)
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add the rejection `reason` (null if accepted), `bad_bars` (the number of invalid bars) and the typed `bars`."""
    status = col("status")
    bar_errors = col("faults")
    payload_error = when(status.isin(*FAILED_STATUSES), status).when(
        ~is_storable_symbol(canonical_symbol()), "bad_symbol"
    )
    first_bar_error = get(lit(list(BAR_ERROR_REASONS)), array_min(bar_errors))
    invalid_count = when(
        payload_error.isNull() & first_bar_error.isNotNull(),
        size(array_compact(bar_errors)),
    )
    result_cols = _optimizer_barrier(
        reason=coalesce(payload_error, first_bar_error),
        bad_bars=invalid_count,
        bars=col("bars"),
    )
    return (
        _with_series(payloads)
        .withColumn("bars", transform(_deduplicate_entries(col("series")), _parse_bar))
        .withColumn("faults", transform("bars", _first_error_index))
        .select(*payloads.columns, result_cols)
    )


def accepted_bars(parsed_df: DataFrame) -> DataFrame:
    """Explode accepted payloads into one row per date, labelled with the requested symbol."""
    return (
        parsed_df.filter(col("reason").isNull())
        .select("payload_id", "fetched_at", canonical_symbol().alias("symbol"), "bars")
        .select("payload_id", "fetched_at", "symbol", inline("bars"))
        .drop("incomplete")
    )


def rejected_payloads(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected payloads as received, with their rejection reason."""
    return parsed_df.filter(col("reason").isNotNull()).drop("bars")


def _optimizer_barrier(**columns: Column) -> Column:
    """Wrap the columns in a one-row generator so predicate pushdown cannot copy the parsing into later filters."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def _with_series(payloads: DataFrame) -> DataFrame:
    """Add `status` and `series`, the map entries from a date string to a bar's five string fields.

    A well-formed series is parsed in one pass. Only the remaining bodies, which are mostly short error messages,
    are parsed again to distinguish invalid JSON from valid JSON with a different schema.
    """
    body = col("exact_body")
    response = col("response")
    series = col("series")
    is_well_formed = response[SERIES_MEMBER].isNotNull()
    fallback_members = when(
        ~is_well_formed & _parse_strict_json_object(body, StructType()).isNotNull(),
        json_object_keys(body),
    )

    def has_member(member: str) -> Column:
        return response[member].isNotNull() | array_contains("members", member)

    status = when(~is_well_formed & isnull("members"), "malformed")
    for name, member in ERROR_MEMBERS.items():
        status = status.when(has_member(member), name)
    has_series = has_member(SERIES_MEMBER)
    status = (
        status.when(size(series) > 0, "ok")
        .when(series.isNull() & has_series, "malformed")
        .otherwise("empty")
    )
    entries = when(is_well_formed, map_entries(response[SERIES_MEMBER])).when(
        has_series, _parse_irregular_series(body)
    )
    return (
        payloads.withColumn("exact_body", _quote_long_numbers(col("body")))
        .withColumn("response", _parse_strict_json_object(body, _RESPONSE_SCHEMA))
        .withColumn("members", fallback_members)
        .withColumn("series", entries)
        .withColumn("status", status)
    )


def _member_value_pattern(pattern: str) -> str:
    """Build a regex capturing the next member value that matches `pattern` as group 2.

    Group 1 captures the preceding text, consuming strings whole so that nothing inside them matches.
    """
    return rf'\G((?:{_JSON_STRING}|[^":]++|:(?!\s*+{pattern}))*+:\s*+)({pattern})'


def _quote_long_numbers(body: Column) -> Column:
    """Quote long numeric literals to preserve their precision, since `from_json` would parse them as doubles."""
    quoted = regexp_replace(body, _member_value_pattern(_JSON_NUMBER), '$1"$2"')
    return when(body.rlike(_HIGH_PRECISION_NUMBER), quoted).otherwise(body)


def _parse_strict_json_object(text: Column, schema: StructType) -> Column:
    """Parse `text`, returning null unless it is exactly one valid JSON object that matches `schema`.

    `from_json` ignores whatever follows the first value. Wrapping the text in an array that ends with a sentinel
    makes trailing content an error. The sentinel is the text's own hash, so the text cannot contain it.
    """
    sentinel = sha2(text, 256)
    wrapped_json = concat(
        lit('{"items":['), text, lit(f',{{"{_END_SENTINEL}":"'), sentinel, lit('"}]}')
    )
    wrapper_schema = build_schema(
        items=ArrayType(build_schema(schema, **{_END_SENTINEL: StringType()})),
        damage=StringType(),
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = wrapper["damage"].isNull() & (
            get(wrapper["items"], 1)[_END_SENTINEL] == sentinel
        )
        return when(is_valid, get(wrapper["items"], 0))

    return evaluate_once(
        from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS), unwrap
    )


def _parse_irregular_series(body: Column) -> Column:
    """Parse the series one bar at a time, so that a bar that is not a JSON object does not affect the others.

    When read as text, an object is indistinguishable from a string containing a serialised object. A copy of the
    body with all string values emptied tells them apart.
    """

    def extract_entries(text: Column) -> Column:
        schema = build_schema(**{SERIES_MEMBER: MapType(StringType(), StringType())})
        return map_entries(from_json(text, schema)[SERIES_MEMBER])

    def parse_entry(entry: Column, masked_entry: Column) -> Column:
        bar = when(
            masked_entry["value"].startswith("{"),
            from_json(entry["value"], _RAW_BAR_SCHEMA),
        )
        return struct(entry["key"].alias("key"), bar.alias("value"))

    return zip_with(
        extract_entries(body),
        extract_entries(
            regexp_replace(body, _member_value_pattern(_JSON_STRING), '$1""')
        ),
        parse_entry,
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Deduplicate the entries by key, keeping the last occurrence."""
    keys = entries["key"]
    indexed_entries = transform(
        entries, lambda entry, i: struct(entry["key"], i, entry.alias("entry"))
    )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: ~entry["key"].eqNullSafe(
                get(sorted_entries, i + 1)["key"]
            ),
        )

    has_unique_keys = size(array_distinct(keys)) == size(keys)
    return when(has_unique_keys, entries).otherwise(
        evaluate_once(sort_array(indexed_entries)["entry"], keep_last_per_key)
    )


def _parse_bar(entry: Column) -> Column:
    """Parse one series entry into a typed bar, with null for any value that is missing or invalid.

    Nearly all bars contain only digits and decimal points, so they can be cast directly.
    """
    date_text = entry["key"]
    raw_values = {name: entry["value"][member] for name, member in BAR_MEMBERS.items()}

    def cast_bar(values: dict[str, Column]) -> Column:
        return struct(
            when(date_text.rlike(_ISO_DATE), date_text.try_cast("date")).alias("date"),
            *(values[name].try_cast(PRICE).alias(name) for name in PRICES),
            values["volume"].try_cast("bigint").alias("volume"),
            any_null(raw_values.values()).alias("incomplete"),
        )

    clean_values = {name: _normalize_price_text(raw_values[name]) for name in PRICES}
    clean_values["volume"] = when(
        raw_values["volume"].rlike(_INTEGER), raw_values["volume"]
    )
    return when(
        concat(*raw_values.values()).rlike(r"[^\d.]"), cast_bar(clean_values)
    ).otherwise(cast_bar(raw_values))


def _normalize_price_text(text: Column) -> Column:
    """Return a valid decimal string, or null. Extreme exponents are handled here because casting them is too slow."""
    mantissa = regexp_extract(text, _DECIMAL, 1)
    exponent = regexp_extract(text, _DECIMAL, 2).try_cast("double")
    max_exponent = length(mantissa) + PRICE.precision
    return (
        when(mantissa == "", None)
        .when(~mantissa.rlike("[1-9]") | (exponent < -max_exponent), "0")
        .when(exponent.isNull() | (exponent <= max_exponent), text)
    )


def _first_error_index(bar: Column) -> Column:
    """Return the index in `BAR_ERROR_REASONS` of a typed bar's first error, or null if it is valid."""
    error_conditions = {
        "bad_date": bar["date"].isNull(),
        "missing_field": bar["incomplete"],
        "bad_price": any_null(bar[name] for name in PRICES),
        "bad_volume": bar["volume"].isNull(),
    }
    return coalesce(
        *(
            when(error_conditions[name], index)
            for index, name in enumerate(BAR_ERROR_REASONS)
        )
    )
