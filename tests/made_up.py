"""Small synthetic test inputs. All symbols, prices and responses are fictional, and many are intentionally invalid."""

import json
import random
from collections.abc import Iterable, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook import schemas
from closebook.operators.payloads import BAR_MEMBERS, SERIES_MEMBER
from closebook.sources.inputs import INPUT_SCHEMAS

STORED_AT = datetime(2024, 1, 1)
# Start of the hour skipped by daylight saving time in the test session's time zone.
DST_GAP_START = datetime(2024, 3, 10, 2)
NAN, INFINITY = float("nan"), float("inf")


def weekdays(count: int, start: date = date(2024, 1, 1)) -> list[date]:
    """Return `count` consecutive weekdays, beginning on or after `start`."""
    return np.busday_offset(start, np.arange(count), roll="forward").tolist()


def price(value: float | str) -> Decimal:
    """Convert a value to a Decimal with the scale of the stored price columns."""
    return Decimal(str(value)).quantize(Decimal("0.0001"))


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    """Build an Arrow table from tuples in the column order of `schema`."""
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )


def make_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def bars(spark: SparkSession, **closes: Sequence[float | str]) -> DataFrame:
    """Build raw bars on consecutive weekdays for each symbol, with all OHLC prices set to the close."""
    rows = [
        (symbol, day, *[price(close)] * 4, 100, STORED_AT)
        for symbol, series in closes.items()
        for day, close in zip(weekdays(len(series)), series)
    ]
    return make_dataframe(spark, rows, schemas.RAW)


def closes_from_returns(returns: np.ndarray, start: float = 100) -> list[float]:
    """Compound returns into a series of closing prices beginning at `start`."""
    return (start * np.cumprod([1, *(1 + returns)])).tolist()


def response(closes: Iterable[tuple[date | str, object]], **overrides: object) -> str:
    """Build a JSON response body with one bar per (date, close) pair. `overrides` replace fields in every bar."""
    entries = []
    for day, close in closes:
        values = (
            dict.fromkeys(schemas.PRICES, str(close)) | {"volume": "100"} | overrides
        )
        entries.append(
            f'"{day}": {json.dumps({BAR_MEMBERS[name]: value for name, value in values.items()})}'
        )
    return f'{{"{SERIES_MEMBER}": {{\n{",".join(entries)}\n}}}}'


def payloads(
    spark: SparkSession, *responses: tuple[str | None, str | None], first_id: int = 1
) -> DataFrame:
    """Build payload rows from (symbol, body) pairs, with fetch timestamps one minute apart."""
    rows = [
        (
            payload_id,
            symbol,
            DST_GAP_START + timedelta(minutes=payload_id),
            "compact",
            body,
        )
        for payload_id, (symbol, body) in enumerate(responses, first_id)
    ]
    return make_dataframe(spark, rows, schemas.PAYLOADS)


def lists(spark: SparkSession, *symbols: str | None) -> DataFrame:
    """Build a DataFrame containing a single symbol list."""
    return make_dataframe(
        spark, [(1, symbol) for symbol in symbols], schemas.SYMBOL_LISTS
    )


def write_inputs(input_dir: Path, tables: dict[str, Iterable[Sequence]]) -> str:
    """Write every input table as Parquet and return the directory. Tables missing from `tables` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            input_dir / f"{name}.parquet",
        )
    return str(input_dir)


def generate_edge_case_inputs(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate a small market dataset with many ties, boundary values, duplicates, hot keys and invalid records."""
    rng = random.Random(seed)
    calendar = [date(2022, 1, 1) + timedelta(days) for days in range(1_096)]
    market_days = [
        (day, day.weekday() < 5 and rng.random() > 0.03)
        for day in calendar
        if rng.random() > 0.01
    ]
    stored_bars = list(
        _generate_stored_bars(
            rng, [day for day, is_open in market_days if is_open][:-20]
        )
    )
    symbols = sorted({row[1] for row in stored_bars})
    raw_symbols = [
        *symbols,
        *(symbol.lower() for symbol in symbols),
        *["zqxi"] * 25,
        "NEW",
        "ELEVENCHARS",
        "x" * 400,
        None,
    ]
    tables = {
        "market_days": market_days,
        "daily_prices": stored_bars,
        "stored_metrics": list(_generate_stored_metrics(rng, stored_bars)),
        "tracked_symbols": [
            (max(0, rng.randrange(-12, 25)), rng.choice(raw_symbols))
            for _ in range(110)
        ],
        "price_payloads": list(_generate_payloads(rng, raw_symbols, calendar)),
        "incoming_bars": list(
            _generate_batches(
                rng, raw_symbols, calendar, _bar_line_factory(rng, stored_bars)
            )
        ),
        "incoming_metrics": list(
            _generate_batches(rng, raw_symbols, calendar, _metric_line_factory(rng))
        ),
        "read_requests": list(_generate_requests(rng, raw_symbols, calendar)),
    }
    for name in ("incoming_bars", "incoming_metrics", "read_requests"):
        tables[name] += rng.choices(tables[name], k=100) + tables[name][:1] * 300
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_stored_bars(
    rng: random.Random, trading_days: list[date]
) -> Iterator[tuple]:
    noise = np.random.default_rng(rng.randrange(100)).normal(
        0, 0.01, (20, len(trading_days) - 1)
    )
    halted_returns = np.where((np.arange(noise.shape[1]) // 90) == 3, 0, noise[0])
    unusual_symbols = "0700", "É", "Ｚ", "𝔸"
    closes_by_symbol = {
        "ZQXI": closes_from_returns(halted_returns),
        "TWIN": closes_from_returns(noise[1]),
        "TWIN ": closes_from_returns(noise[1]),
        " TWIN": closes_from_returns(noise[1]),
        **{
            f"CHAIN.{i}": closes_from_returns(noise[2 + i : 6 + i].sum(axis=0))
            for i in range(4)
        },
        **{
            name: closes_from_returns(noise[10 + i] + noise[0])[: 150 + 90 * i]
            for i, name in enumerate(unusual_symbols)
        },
        "abc": closes_from_returns(noise[15], start=0.01),
        "": closes_from_returns(noise[16])[:100],
        "COARSE": [rng.choice([5, 6, 7, 10, 14]) for _ in range(400)],
        "FLAT": [50] * 300,
        "ONE": [10],
        "ZERO": [rng.choice([0, -1.0001, -2, 3, 4.0001, 5]) for _ in range(130)],
        "ZEROFIRST": [0, 1, 2, 3],
        "OVER": [500] * 30 + [0.0001] + [500] * 130,
        "EDGE": [0.0001, 100],
        "SPLIT": [110, 90, 50, 50, 500, 50, 50, 5, 5, 15, 15, 15, 33.0001, 33],
    }
    row_id = 0
    for symbol, closes in closes_by_symbol.items():
        days = trading_days[-len(closes) :]
        if symbol in ("COARSE", "ZERO"):
            days = sorted(
                rng.sample(
                    [date(2021, 12, 1) + timedelta(days) for days in range(1_160)],
                    len(closes),
                )
            )
        for day, close in zip(days, closes):
            if symbol.startswith(("CHAIN", "É")) and rng.random() < 0.05:
                continue
            delay_days = (
                rng.choice([0, 0, 90])
                if symbol in ("COARSE", "OVER")
                else rng.choice([0] * 50 + [40])
            )
            ingested_at = max(
                STORED_AT, datetime.combine(day, time(2, 30))
            ) + timedelta(delay_days)
            spread = 0 if symbol == "FLAT" else rng.choice([1] * 30 + [0, -1])
            volume = (
                5
                if symbol == "FLAT"
                else rng.choice([10, 10, 20] * 10 + [50, 51, 0, -1])
            )
            volume = 2**63 - 1 - abs(volume) if symbol == "abc" else volume
            prices = (
                close + rng.choice([0] * 40 + [2]) * spread,
                close + spread,
                close - spread,
                close,
            )
            row_id += 2
            yield row_id, symbol, day, *map(price, prices), volume, ingested_at


def _generate_stored_metrics(
    rng: random.Random, stored_bars: list[tuple]
) -> Iterator[tuple]:
    orphans = [
        (1, "ORPHAN", date(2024, 5, 5), *stored_bars[0][3:]),
        (3, "ZQXI", date(2030, 1, 1), *stored_bars[0][3:]),
    ]
    for row_id, symbol, day, _, _, _, close, _, ingested_at in (
        rng.sample(stored_bars, 2_000) + orphans
    ):
        metrics = [rng.choice([None, price(rng.random())]) for _ in schemas.METRICS]
        calculated_at = ingested_at + timedelta(microseconds=rng.choice([-1, 0, 1]))
        yield row_id, symbol, day, close + rng.choice(
            [0, 0, 0, 1]
        ), *metrics, calculated_at


def _generate_payloads(
    rng: random.Random, symbols: list[str | None], calendar: list[date]
) -> Iterator[tuple]:
    invalid_bodies = [
        None,
        "",
        "{cut",
        "[]",
        "{}",
        '{"Note": null}',
        '{"Note": 5}',
        '{"Information": "wait \\u00e9"}',
    ]
    invalid_bodies += [
        '{"Note": "slow", "Error Message": "no"}',
        f'{{"{SERIES_MEMBER}": null}}',
        response([]),
    ]
    invalid_bodies += [
        f'{{"{SERIES_MEMBER}": {{"2024-01-01": 5, "2024-01-02": null, "soon": []}}}}'
    ]
    bad_fields = [
        {"close": None},
        {"low": "n/a"},
        {"high": "99999999.99995"},
        {"volume": "1.0"},
        {"volume": "1_0"},
    ]
    for payload_id in range(260):
        days = rng.choices(
            [*calendar[-40:], *rng.sample(calendar, 5), date(2021, 6, 1)],
            k=rng.randrange(1, 30),
        )
        days += rng.choice([[]] * 20 + [["2024-02-30"]])
        closes = [
            (
                day,
                rng.choice(
                    [round(rng.uniform(90, 110), 5)] * 300 + ["0.0001", "0", "-3"]
                ),
            )
            for day in days
        ]
        body = rng.choice(
            [
                response(closes, **rng.choice([{}] * 20 + bad_fields)),
                rng.choice(invalid_bodies),
            ]
        )
        fetched_at = DST_GAP_START + timedelta(
            minutes=5 * rng.randrange(-20, 20), microseconds=rng.choice([0, 0, 1])
        )
        yield payload_id, rng.choice(symbols), fetched_at, rng.choice(
            ["compact", "full", "FULL"]
        ), body


def _bar_line_factory(rng: random.Random, stored_bars: list[tuple]):
    stored_by_key = {row[1:3]: (*map(float, row[3:7]), row[7]) for row in stored_bars}

    def make_values(symbol: str | None, day: date) -> tuple:
        random_values = (*[rng.choice([1.00005, 1.0001, 99.5, -2.00005, 0.0])] * 4, 7)
        return rng.choice(
            [
                stored_by_key.get(((symbol or "").upper(), day), random_values),
                random_values,
            ]
        )

    return make_values


def _metric_line_factory(rng: random.Random):
    return lambda *_: (
        rng.uniform(1, 9),
        *(rng.choice([None, NAN, 0.1234565, -999999.9999994]) for _ in range(6)),
    )


def _generate_batches(
    rng: random.Random, symbols: list[str | None], calendar: list[date], make_values
) -> Iterator[tuple]:
    for batch_id in range(220):
        symbol = rng.choice(symbols)
        received_at = DST_GAP_START + timedelta(hours=12 * rng.randrange(8))
        days = rng.sample(
            calendar[-45:-25] + rng.sample(calendar, 2), rng.randrange(1, 15)
        )
        for line_no, day in enumerate(
            days + rng.choice([[], [], [calendar[-40]] * 9]), 1
        ):
            row = [
                batch_id,
                line_no,
                received_at,
                symbol,
                day,
                *make_values(symbol, day),
            ]
            if rng.random() < 0.005:
                row[rng.randrange(3, len(row))] = None
            if rng.random() < 0.02:
                row[rng.randrange(5, len(row) - 1)] = rng.choice(
                    [NAN, -INFINITY, 99999999.99995, 99999999.99994]
                )
            yield tuple(row)


def _generate_requests(
    rng: random.Random, symbols: list[str | None], calendar: list[date]
) -> Iterator[tuple]:
    for request_id in range(500):
        requested_at = datetime.combine(
            rng.choice(calendar[725:850]),
            rng.choice([time(0), time(2, 30), time(23, 59)]),
        )
        endpoint = rng.choice(["raw", "metrics"] * 5 + ["symbols", "RAW"])
        start, end = (
            rng.choice([None, None, None, *rng.sample(calendar, 4), date.min, date.max])
            for _ in range(2)
        )
        limit = rng.choice([None, None, 1, 30, 500, 500, 0, 501, -1, 2**31 - 1])
        offset = rng.choice([None, None, 0, 1, 99, 650, -1, -(2**31), 2**31 - 1])
        yield request_id, requested_at, endpoint, rng.choice(
            symbols
        ), start, end, limit, offset
