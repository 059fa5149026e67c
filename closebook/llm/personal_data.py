"""PII detection and masking using built-in Spark functions, without a shuffle.

A regex finds candidate spans, a validator checks them, and context words raise or lower their scores.
The patterns are written to avoid catastrophic backtracking and stack overflows on long runs of letters or digits.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    flatten,
    forall,
    get,
    greatest,
    least,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
)

from closebook.functions.logic import evaluate_once
from closebook.llm.frames import text_or_empty, select_texts

_CONTEXT_CHARS = 40
_SUPPORT, _DOUBT = 0.35, 0.25
# Context words suggesting that a number identifies an item rather than a person.
_NEGATIVE_CONTEXT_WORDS = "version|build|order|invoice|serial|sku|isbn|tracking|part"
_SCAN_BLOCK_SIZE = 256
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)
# Country codes by IBAN length (ISO 13616).
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one PII type.

    Leftmost non-overlapping matches of `pattern` that pass `valid` get `score` as their base score. `context` is a
    regex of nearby words that raise the score. Every match must contain a digit or an `@`.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str


def passes_luhn(digits: Column) -> Column:
    """Return whether a string of digits has a valid Luhn checksum."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (1 + index % 2)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod_97(iban: Column) -> Column:
    """Return whether an upper-case IBAN without spaces has a valid mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = conv(char, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(iban, lit(5)), left(iban, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _build_iban_pattern() -> str:
    """Build the IBAN regex, using exact lengths for known countries so a trailing `BIC` or amount is not matched."""
    country_patterns = (
        rf"(?:{codes})(?:\x20?[A-Z0-9]){{{length - 2}}}"
        for length, codes in _IBAN_LENGTHS.items()
    )
    fallback_pattern = r"[A-Z0-9]{4}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?"
    return rf"(?=[A-Z]{{2}}[0-9]{{2}})\b(?:{'|'.join(country_patterns)}|{fallback_pattern})\b"


def _is_valid_iban(match: Column) -> Column:
    iban = replace(match, lit(" "))
    return (F.length(iban) >= 15) & passes_mod_97(iban)


# These base scores are high enough that negative context cannot push a match below the default threshold.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        "e-?mail|contact|write|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: forall(
            split(match, r"\."),
            lambda octet: octet.rlike(r"^0*+(25[0-5]|2[0-4]\d|1?\d?\d?)$"),
        ),
        0.8,
        "ip|address|host|server|client|login|adresse",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: F.length(_extract_digits(match)).between(14, 19)
        & passes_luhn(_extract_digits(match)),
        0.85,
        "card|credit|debit|visa|mastercard|amex|carte|karte|kreditkarte|tarjeta",
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: F.length(_extract_digits(match)).between(10, 15),
        0.8,
        "phone|telephone|tel|call|mobile|cell|fax|téléphone|telefon|teléfono",
    ),
)
RECOGNIZERS = (
    *HIGH_CONFIDENCE_RECOGNIZERS,
    # Catch card numbers followed by an expiry date or CVV, where the extra digits make the "card" match invalid.
    Recognizer(
        "payment_card",
        r"[2-6](?<![0-9]{2})[0-9]{3}(?:[\x20-]?[0-9]{4}){3}(?=[\x20-][0-9])",
        lambda match: passes_luhn(_extract_digits(match)),
        0.4,
        f"{HIGH_CONFIDENCE_RECOGNIZERS[2].context}|exp|expiry|expires|cvv|cvc",
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        _is_valid_iban,
        0.7,
        "iban|account|bank|transfer|compte|konto|cuenta",
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(000|666|9)|-00-|0000$"),
        0.4,
        "ssn|social security|taxpayer",
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+][\x20.-]?)(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
        lambda match: _extract_digits(match).rlike("^[2-9]"),
        0.4,
        HIGH_CONFIDENCE_RECOGNIZERS[-1].context,
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id` and the `spans` from `detect_pii_spans` for each row. Null or empty text has no spans."""
    return select_texts(docs).select(
        "doc_id", detect_pii_spans(col("text"), recognizers, threshold).alias("spans")
    )


def mask_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged into one placeholder, named after the first. Null text and text without PII are
    left unchanged.
    """
    text = col("text")
    spans = detect_pii_spans(text_or_empty(), recognizers, threshold)
    masked = evaluate_once(
        spans,
        lambda found: when(size(found) > 0, _mask_spans(text, found)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def detect_pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = 0.5,
) -> Column:
    """Return the PII spans that score at least `threshold`, sorted by `start` and then by recognizer `rank`.

    `start` and `end` (exclusive) are zero-based code point offsets. Spans of different kinds may overlap.
    """
    candidates = concat(
        *(
            _score_spans(text, recognizer, rank)
            for rank, recognizer in enumerate(recognizers)
        )
    )
    accepted = sort_array(F.filter(candidates, lambda span: span["score"] >= threshold))
    return when(text.rlike("[0-9@]"), accepted).otherwise(array().cast(_SPANS_TYPE))


def _score_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return a scored span for every match, with a null score if validation fails.

    Offsets are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            context_chars = lit(_CONTEXT_CHARS)
            context = concat_ws(
                " ",
                right(gaps[index], context_chars),
                left(gaps[index + 1], context_chars),
            )
            has_positive = _contains_words(context, recognizer.context)
            has_negative = _contains_words(context, _NEGATIVE_CONTEXT_WORDS)
            score = least(
                recognizer.score + _SUPPORT * has_positive - _DOUBT * has_negative,
                lit(1.0),
            )
            start = end - F.length(matches[index])
            kind = lit(recognizer.kind)
            return struct(
                start,
                lit(rank),
                end,
                kind,
                when(recognizer.valid(matches[index]), score),
            )

        segment_lengths = transform(
            matches, lambda match, index: F.length(gaps[index]) + F.length(match)
        )
        return transform(_prefix_scan(segment_lengths, add), build_span).cast(
            _SPANS_TYPE
        )

    def build_spans_or_empty(matches: Column) -> Column:
        spans = evaluate_once(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(array().cast(_SPANS_TYPE))

    return evaluate_once(
        regexp_extract_all(text, lit(recognizer.pattern), 0), build_spans_or_empty
    )


def _contains_words(text: Column, pattern: str) -> Column:
    return text.rlike(rf"(?iU)\b(?:{pattern})\b").cast("int")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an integer array with `combine`, using 0 as the initial value.

    Values are processed in blocks because every append copies the array.
    """

    def scan_block(scanned: Column, block: Column) -> Column:
        carry = array(
            coalesce(try_element_at(try_element_at(scanned, lit(-1)), lit(-1)), lit(0))
        )
        prefixes = aggregate(
            block,
            carry,
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )
        return array_append(scanned, F.slice(prefixes, 2, _SCAN_BLOCK_SIZE))

    def split_blocks(items: Column) -> Column:
        starts = sequence(lit(1), size(items), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    return flatten(
        aggregate(
            evaluate_once(values, split_blocks),
            array().cast("array<array<int>>"),
            scan_block,
        )
    )


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, slicing fixed-width UTF-32 to avoid rescanning the text for each offset."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = lit(codecs.BOM_UTF32_BE)
            return decode(
                concat(
                    byte_order_mark, substring(utf32, 4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def mask_span(span: Column, index: Column) -> Column:
            previous_end = coalesce(get(max_ends, index - 1), lit(0))
            placeholder = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return concat_ws(
            "",
            transform(spans, mask_span),
            slice_text(element_at(max_ends, -1), F.length(text)),
        )

    running_max_ends = _prefix_scan(spans["end"], greatest)
    return evaluate_once(
        encode(text, "UTF-32"),
        lambda utf32: evaluate_once(
            running_max_ends, lambda max_ends: build_masked_text(utf32, max_ends)
        ),
    )
