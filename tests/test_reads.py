"""Tests for pagination, symbol listing and exports."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebook.operators.metrics import price_metrics
from closebook.operators.reads import (
    NotFoundError,
    PageRequest,
    get_metrics_page,
    get_raw_page,
)
from closebook.operators.universe import get_stored_symbols
from closebook.plans.exports import export_histories
from closebook.queries.reads import metric_records_export
from closebook.queries.reads_sql import METRIC_RECORD_MEMBERS
from closebook.schemas import KEY, METRIC_VALUES
from tests.compare import assert_same_rows, run_sql
from tests.made_up import bars, lists


@pytest.fixture(scope="module")
def raw(spark):
    return bars(spark, ABC=range(100, 230), OTHER=[1, 2])


@pytest.mark.parametrize(
    ("page", "closes"),
    [
        (PageRequest("abc"), list(range(229, 129, -1))),
        (PageRequest("ABC", limit=3), [229, 228, 227]),
        (
            PageRequest("ABC", date(2024, 1, 8), date(2024, 1, 12), limit=2, offset=1),
            [108, 107],
        ),
        (PageRequest("ABC", end=date(2024, 1, 2)), [101, 100]),
        (PageRequest("ABC", offset=129), [100]),
    ],
)
def test_page_is_sorted_by_date_descending(raw, page, closes):
    rows = get_raw_page(raw, page, require_rows=True).collect()
    assert [(row.position, row.close) for row in rows] == list(enumerate(closes, 1))


@pytest.mark.parametrize(
    "page",
    [
        PageRequest("NOPE"),
        PageRequest(" ABC"),
        PageRequest("ABC", limit=0),
        PageRequest("ABC", offset=130),
        PageRequest("ABC", offset=2**31 - 1),
        PageRequest("ABC", date(2024, 2, 1), date(2024, 1, 1)),
    ],
)
def test_empty_page_raises_not_found_only_if_rows_are_required(raw, page):
    assert get_raw_page(raw, page).collect() == []
    with pytest.raises(NotFoundError):
        get_metrics_page(price_metrics(raw), page, require_rows=True)


@pytest.mark.parametrize("paging", [{"limit": 501}, {"limit": -1}, {"offset": -1}])
def test_rejects_invalid_limit_or_offset(paging):
    with pytest.raises(ValueError):
        PageRequest("ABC", **paging)


def test_date_filter_is_applied_after_window_functions(raw):
    day = date(2024, 1, 10)
    (row,) = get_metrics_page(
        price_metrics(raw), PageRequest("ABC", day, day)
    ).collect()
    assert (row.close, row.ma_7, row.cumulative_return) == (107, 104, 0.07)


def test_symbols_are_sorted_by_code_point(spark, raw):
    symbols = [" A", "007", "7", "A", "a", "É", "Ｚ", "𝔸"]
    rows = get_stored_symbols(
        bars(spark, **dict.fromkeys(reversed(symbols), [1, 2]))
    ).collect()
    assert rows == [(symbol, position) for position, symbol in enumerate(symbols, 1)]
    assert get_stored_symbols(raw.limit(0)).collect() == []


def test_exported_json_records_include_all_fields(spark, folder):
    exported = metric_records_export(spark, folder).toArrow()
    assert_same_rows(
        exported.drop_columns("record"), run_sql(METRIC_RECORD_MEMBERS, folder)
    )
    assert {tuple(json.loads(line)) for line in exported["record"].to_pylist()} == {
        (*KEY, *METRIC_VALUES)
    }


def test_export_keeps_each_symbol_in_one_file_sorted_by_date(spark, raw, tmp_path):
    export_histories(
        raw.repartition(5), lists(spark, "abc", "other", "ABC"), str(tmp_path / "out")
    )
    file_dfs = [
        pq.read_table(path).to_pandas() for path in Path(tmp_path).glob("out/*.parquet")
    ]
    assert sorted(symbol for df in file_dfs for symbol in df.symbol.unique()) == [
        "ABC",
        "OTHER",
    ]
    assert all(df.equals(df.sort_values(list(KEY))) for df in file_dfs)
