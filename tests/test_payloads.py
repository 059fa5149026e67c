"""Tests for payload classification, parsing and ingestion. All bodies are synthetic; most are deliberately invalid."""

import json
import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from closebook.operators.payloads import (
    BAR_MEMBERS,
    ERROR_MEMBERS,
    SERIES_MEMBER,
    accepted_bars,
    parse_payloads,
    with_status,
)
from tests.made_up import payloads, response

SINGLE_DAY_PRICES = [("2024-01-02", "10.5")]
VALID_PAYLOAD = response(SINGLE_DAY_PRICES)
TIME_SERIES_KEY = '"Time Series (Daily)"'

EXPECTED_STATUSES = {
    VALID_PAYLOAD: ("ok", None),
    f" \n{VALID_PAYLOAD}\r\n": ("ok", None),
    '{"Meta Data": {"Note": "nested"}, "note": 1, ' + VALID_PAYLOAD[1:]: ("ok", None),
    f'{{{TIME_SERIES_KEY}: {{"x": 1}}}}': ("ok", None),
    f"{{{TIME_SERIES_KEY}: 5, " + VALID_PAYLOAD[1:]: ("ok", None),
    "{}": ("empty", None),
    f"{{{TIME_SERIES_KEY}: {{ }}}}": ("empty", None),
    '{"Note": "slow", "Error Message": "no \\"such\\" \\u00e9"}': (
        "error",
        'no "such" é',
    ),
    '{"Note": null}': ("rate_limit", None),
    '{"Note": ""}': ("rate_limit", ""),
    '{"Note": 12, "Information": "later"}': ("rate_limit", None),
    '{"Note": {"a": 1, "a": 2}}': ("rate_limit", None),
    '{"Note": "first", "Note": "last"}': ("rate_limit", "last"),
    '{"Information": null, ' + VALID_PAYLOAD[1:]: ("api_limit", None),
    f'{{{TIME_SERIES_KEY}: [], "Information": "pay"}}': ("api_limit", "pay"),
    **dict.fromkeys(
        [None, "", " ", "null", "7", '"{}"', "[]", "[{}]", "<html>"],
        ("malformed", None),
    ),
    **dict.fromkeys(
        ["{'a': 1}", '{"a": NaN}', '{"a": 01}', '{"a": 1,}'], ("malformed", None)
    ),
    **dict.fromkeys(
        [
            VALID_PAYLOAD[:-1],
            VALID_PAYLOAD + "}",
            VALID_PAYLOAD + VALID_PAYLOAD,
            "{},{}",
            "{}]}",
            '{"Note": "x"} x',
        ],
        ("malformed", None),
    ),
    **{
        VALID_PAYLOAD
        + ',{"end of closebook document":""}'
        + suffix: ("malformed", None)
        for suffix in ("", "]}")
    },
    **{
        f"{{{TIME_SERIES_KEY}: {value}}}": ("malformed", None)
        for value in ("null", "[]", "[{}]", '""', '"{}"', "1")
    },
}

EXPECTED_REJECTION_REASONS = {
    VALID_PAYLOAD: (None, None),
    "{}": (None, None),
    response(SINGLE_DAY_PRICES, low="99", high="-1", volume="-5"): (None, None),
    response([("2024-01-02", "oops"), *SINGLE_DAY_PRICES]): (None, None),
    response([*SINGLE_DAY_PRICES, ("2024-01-02", "oops")]): ("bad_price", 1),
    response([("2024-01-03", "oops"), ("soon", 1), ("soon", 1), *SINGLE_DAY_PRICES]): (
        "bad_date",
        2,
    ),
    VALID_PAYLOAD[:-2]
    + ', "2024-01-03": 5, "2024-01-04": null, "2024-01-05": [], "2024-01-06": {}}}': (
        "missing_field",
        4,
    ),
    response(SINGLE_DAY_PRICES, open="{10.5").replace("\n", '"2024-01-02": 5,', 1): (
        "bad_price",
        1,
    ),
    response(SINGLE_DAY_PRICES, close=None, volume="x"): ("missing_field", 1),
    **{
        response([(day, 1)]): ("bad_date", 1)
        for day in (
            "2024-02-30",
            "20240102",
            "2024-1-2",
            "2024",
            "2024-01-02 ",
            "2024-01-02\\n",
            "0000-01-01",
            "",
        )
    },
    **{
        response(SINGLE_DAY_PRICES, open=value): ("bad_price", 1)
        for value in (
            "NaN",
            "Infinity",
            "1e8",
            "99999999.99995",
            "1_0",
            "1,000",
            "",
            "1d",
            "0x1",
            "1e999999999",
            "5\0",
        )
    },
    **{
        response(SINGLE_DAY_PRICES, open=value): ("bad_price", 1)
        for value in (True, [1])
    },
    **{
        response(SINGLE_DAY_PRICES, volume=value): ("bad_volume", 1)
        for value in (
            "1.5",
            "1.",
            1.0,
            "1e3",
            "1_000",
            "",
            "9223372036854775808",
            2**63,
            False,
            "5\0",
        )
    },
}


def test_extracts_status_and_message(spark):
    rows = with_status(
        payloads(spark, *(("A", body) for body in EXPECTED_STATUSES))
    ).collect()
    assert {row.body: (row.status, row.message) for row in rows} == EXPECTED_STATUSES


def test_reports_rejection_reason_and_bad_bar_count(spark):
    rows = (
        parse_payloads(
            payloads(spark, *(("A", body) for body in EXPECTED_REJECTION_REASONS))
        )
        .drop("bars")
        .collect()
    )
    assert {
        row.body: (row.reason, row.bad_bars) for row in rows
    } == EXPECTED_REJECTION_REASONS


def test_rejects_bar_encoded_as_json_string(spark):
    ((series_key, series),) = json.loads(VALID_PAYLOAD).items()
    body = json.dumps(
        {series_key: {day: json.dumps(bar) for day, bar in series.items()}}
    )
    assert parse_payloads(payloads(spark, ("A", body))).select(
        "reason", "bad_bars"
    ).first() == ("missing_field", 1)


def test_validates_symbol_after_status_and_before_bars(spark):
    bad_bar = response(SINGLE_DAY_PRICES, open="x")
    cases = (
        ("TENLETTERS", VALID_PAYLOAD),
        ("𝔸" * 10, VALID_PAYLOAD),
        ("ELEVENCHARS", bad_bar),
        ("ß" * 6, VALID_PAYLOAD),
        (None, "{}"),
        (None, ""),
    )
    rows = parse_payloads(payloads(spark, *cases)).orderBy("payload_id").collect()
    assert [row.reason for row in rows] == [
        None,
        None,
        "bad_symbol",
        "bad_symbol",
        "bad_symbol",
        "malformed",
    ]
    assert {row.bad_bars for row in rows} == {None}


def test_casts_values_and_keeps_last_bar_for_duplicate_date(spark):
    body = response(
        [("2024-01-02", 1), ("2024-01-02", 2)],
        open="-1.00005",
        high=1.5e2,
        low=".5",
        volume=2**63 - 1,
    )
    rows = (
        accepted_bars(parse_payloads(payloads(spark, (" é.b", body))))
        .drop("payload_id", "fetched_at")
        .collect()
    )
    assert rows == [
        (
            " É.B",
            date(2024, 1, 2),
            Decimal("-1.0001"),
            150,
            Decimal("0.5"),
            2,
            2**63 - 1,
        )
    ]


def test_preserves_precision_of_quoted_and_unquoted_prices(spark):
    prices = {
        "1e-00001": "0.1",
        "1e-10000": "0",
        "1e-999999999": "0",
        "0e50": "0",
        "-15E+1": "-150",
        "5e-5": "0.0001",
    }
    prices |= {"1.00004999999999999999": "1", "99999999.999949999999": "99999999.9999"}
    cases = {
        response(SINGLE_DAY_PRICES, open="?").replace('"?"', literal): Decimal(expected)
        for text, expected in prices.items()
        for literal in (text, f'"{text}"')
    }
    cases['{"a": "b: 1.00004999999999999999, \\": 1.5}", ' + VALID_PAYLOAD[1:]] = (
        Decimal("10.5")
    )
    parsed = parse_payloads(payloads(spark, *(("A", body) for body in cases))).collect()
    assert {row.body: row.reason or row.bars[0].open for row in parsed} == cases


def parse_reference_bars(body: str) -> list[tuple] | None:
    """Parse bars with Python's json and decimal modules, returning None if the payload should be rejected."""

    def extract_match(pattern: str, text: str) -> str:
        return re.fullmatch(rf"\s*({pattern})\s*", text)[1]

    def parse_bar(day: str, bar: dict) -> tuple:
        *texts, volume = (bar[key] for key in BAR_MEMBERS.values())
        prices = [
            Decimal(extract_match(r"[-+.\deE]+", text)).quantize(
                Decimal("0.0001"), ROUND_HALF_UP
            )
            for text in texts
        ]
        if max(map(abs, prices)) >= 10**8 or len(day) != 10:
            raise ValueError(day)
        return date.fromisoformat(day), *prices, int(extract_match(r"[-+]?\d+", volume))

    try:
        document = json.loads(body, parse_float=str, parse_int=str, parse_constant=int)
        bars = sorted(
            parse_bar(day, bar) for day, bar in document.get(SERIES_MEMBER, {}).items()
        )
    except (ValueError, TypeError, KeyError, AttributeError, ArithmeticError):
        return None
    return None if document.keys() & ERROR_MEMBERS.values() else bars


def test_fuzzed_payloads_match_reference_parser(spark):
    rng = random.Random(0)
    valid_body = response(
        [("2024-01-03", "7.25"), ("2024-01-02", "1.00005"), ("2024-01-03", 8)],
        low=1.5,
        volume=12,
    )
    valid_body = (
        '{"Meta Data": {"Note": [1, null, "x"]}, "Notes": true, ' + valid_body[1:]
    )
    tokens = [*'{}[]":,\\ -+.e09\n', "", "", "null", "NaN", "{}", '"a":1,']
    spans = [
        (rng.randrange(len(valid_body) + 1), rng.choice([0, 0, 1, 1, 2, 9, 999]))
        for _ in range(5_000)
    ]
    bodies = {
        valid_body[:offset] + rng.choice(tokens) + valid_body[offset + length :]
        for offset, length in spans
    }
    parsed = parse_payloads(
        payloads(spark, *(("A", body) for body in bodies))
    ).collect()
    actual = {
        row.body: None if row.reason else sorted(bar[:6] for bar in row.bars or [])
        for row in parsed
    }
    assert [body for body in bodies if actual[body] != parse_reference_bars(body)] == []
    assert 500 < sum(map(bool, actual.values())) < len(actual) - 500
