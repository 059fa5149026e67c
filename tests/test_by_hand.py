"""Test queries on small inputs against hand-calculated results. All symbols, prices and responses are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from closebook.queries import market, payloads, reads
from tests.made_up import STORED_AT, price, weekdays, write_inputs

DAYS = weekdays(101)


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, **tables) -> list[tuple]:
        return sorted(
            map(tuple, query(spark, write_inputs(tmp_path, tables)).collect())
        )

    return run_query


def stored(days=DAYS, **closes) -> list[tuple]:
    """Build stored bar rows with a volume of 101, skipping days whose close is None."""
    return [
        (0, symbol, day, *[price(close)] * 4, 101, STORED_AT)
        for symbol, series in closes.items()
        for day, close in zip(days, series)
        if close is not None
    ]


def requests(*params: tuple) -> list[tuple]:
    """Build read request log rows from (endpoint, symbol, limit, offset) tuples."""
    return [
        (n, STORED_AT, endpoint, symbol, None, None, *page)
        for n, (endpoint, symbol, *page) in enumerate(params)
    ]


def test_raw_export_excludes_internal_columns(run):
    assert run(reads.raw_records_export, daily_prices=stored(A=["1.2345"])) == [
        ("A", DAYS[0], *[1.2345] * 4, 101)
    ]


def test_request_outcomes(run):
    cases = {
        ("symbols", None, None, None): (200, 2),
        ("raw", "a", None, 1): (200, 2),
        ("raw", "A", None, 3): (404, 0),
        ("raw", "A", 501, None): (422, 0),
        ("raw", "A", -1, None): (500, 0),
        ("metrics", "A", None, None): (404, 0),
    }
    actual = run(
        reads.read_request_outcomes,
        daily_prices=stored(A=[1, 2, 3], B=[1]),
        read_requests=requests(*cases),
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_metrics_screen_labels_trends_and_ranks_ties_equally(run):
    bars = stored(
        UP=range(100, 160), TWIN=range(100, 160), DOWN=range(61, 1, -1), NEW=[5]
    )
    assert [
        (row[0], *row[-3:])
        for row in run(market.latest_metrics_screen, daily_prices=bars)
    ] == [
        ("DOWN", "down", 1, 3),
        ("NEW", "mixed", None, None),
        ("TWIN", "up", 2, 1),
        ("UP", "up", 2, 1),
    ]


def test_top_movers_and_breadth(run):
    bars = stored(A=[10, 11], B=[20, 22], C=[10, 15], D=[10, 5, 4], E=[7, 7], F=[0, 3])
    assert run(market.top_movers, daily_prices=bars) == [
        (DAYS[1], "gainer", 1, "C", 15, Decimal("0.5")),
        (DAYS[1], "gainer", 2, "A", 11, Decimal("0.1")),
        (DAYS[1], "gainer", 3, "B", 22, Decimal("0.1")),
        (DAYS[1], "loser", 1, "D", 5, Decimal("-0.5")),
        (DAYS[2], "loser", 1, "D", 4, Decimal("-0.2")),
    ]
    assert run(market.market_breadth, daily_prices=bars) == [
        (DAYS[0], 6, 0, 0, 0, 0, 0, 0),
        (DAYS[1], 6, 4, 1, 1, 0, 0, 3),
        (DAYS[2], 1, 0, 1, 0, 0, 0, 2),
    ]


def test_momentum_quintiles(run):
    months = [date(2024, month, 15) for month in (1, 7, 8)]
    bars = stored(
        months,
        A=[4, 1, 1],
        B=[4, 2, 4],
        C=[4, 4, 2],
        D=[4, 4, 12],
        E=[4, 8, 2],
        F=[4, 16, 16],
        G=[4, 99],
    )
    expected = [
        (1, 2, 0.375, 1.5),
        (2, 1, 1, 0.5),
        (3, 1, 1, 3),
        (4, 1, 2, 0.25),
        (5, 1, 4, 1),
    ]
    assert run(market.momentum_quintiles, daily_prices=bars) == [
        (date(2024, 7, 1), *row) for row in expected
    ]


def test_portfolio_return_is_mean_of_inlier_returns(run):
    bars = stored(A=[16, 20, 15], B=[8, 8, 80])
    members = [(1, "A"), (1, "a"), (1, "b"), (1, "unknown")]
    first, second = run(market.list_returns, daily_prices=bars, tracked_symbols=members)
    assert first == (1, DAYS[1], 2, 0.125, pytest.approx(1.125))
    assert second == (1, DAYS[2], 1, -0.25, pytest.approx(0.84375))


def test_quota_audit_handles_ties_sixty_second_boundary_and_midnight(run):
    start = datetime(2024, 3, 9, 23, 59)
    bodies = ["{}", '{"Note": "slow down"}', None, "{}", "{}"]
    times = [start + timedelta(seconds=seconds) for seconds in (0, 0, 12, 59.5, 60)]
    rows = [
        (payload_id, None, time, "full", body)
        for payload_id, (time, body) in enumerate(zip(times, bodies))
    ]
    assert [
        row[2:] for row in run(payloads.fetch_quota_audit, price_payloads=rows)
    ] == [
        (None, 1, 1, True, False),
        (0, 2, 2, False, True),
        (12, 3, 3, True, False),
        (47.5, 4, 4, True, False),
        (0.5, 3, 1, False, False),
    ]
