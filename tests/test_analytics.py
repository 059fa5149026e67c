"""Test analytics that cannot be expressed in SQL against brute-force results or their defining properties."""

import math

import numpy as np
import pytest

from closebook.analytics.comovement import (
    find_comovement_groups,
    find_correlated_pairs,
    find_overlapping_spans,
)
from closebook.analytics.market import compute_rolling_beta
from closebook.analytics.peers import (
    PeerSearchConfig,
    build_index,
    find_nearest_peers,
    get_comparable_series,
)
from closebook.analytics.portfolios import compute_risk_parity_weights
from closebook.queries import market, signals
from closebook.queries.market_sql import (
    COMOVEMENT_GROUPS,
    CORRELATED_PAIRS,
    EXACT_PEERS,
)
from closebook.queries.setting import read_stored_bars
from closebook.queries.setting_sql import ALL_RETURNS, INLIER_RETURNS
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.made_up import bars, closes_from_returns, lists, price

PRICES_SQL = "SELECT symbol, date, high::DOUBLE AS high, low::DOUBLE AS low, close::DOUBLE AS close FROM daily_prices"


def smooth(values, alpha: float) -> np.ndarray:
    smoothed = [values[0]]
    for value in values[1:]:
        smoothed.append(smoothed[-1] + (value - smoothed[-1]) * alpha)
    return np.array(smoothed)


def test_ema_and_macd_match_recursive_definition(spark, folder):
    expected = []
    for _, series in to_sorted_pandas(run_sql(PRICES_SQL, folder)).groupby("symbol"):
        fast, slow = (smooth(series.close.values, 2 / (span + 1)) for span in (12, 26))
        expected += zip(fast, slow, fast - slow, smooth(fast - slow, 0.2))
    actual = to_sorted_pandas(signals.ema_macd(spark, folder)).iloc[:, 2:].values
    expected = np.array(expected)
    assert (
        np.abs(actual - expected) <= 1e-11 * np.abs(expected).max(axis=1, keepdims=True)
    ).all()


def test_rsi_and_atr_match_recursive_definition(spark, folder):
    expected = []
    for _, series in to_sorted_pandas(run_sql(PRICES_SQL, folder)).groupby("symbol"):
        if len(series) >= 15:
            prev_close, (high, low, close) = (
                series.close.values[:-1],
                series[["high", "low", "close"]].values[1:].T,
            )
            true_range = np.max(
                [high - low, abs(high - prev_close), abs(low - prev_close)], axis=0
            )
            moves = (
                (close - prev_close).clip(0),
                (prev_close - close).clip(0),
                true_range,
            )
            for gain, loss, atr in zip(
                *(smooth([move[:14].mean(), *move[14:]], 1 / 14) for move in moves)
            ):
                expected.append(
                    (100 * gain / (gain + loss) if gain + loss else np.nan, atr)
                )
    actual = to_sorted_pandas(signals.smoothed_rsi_atr(spark, folder))
    np.testing.assert_allclose(actual[["rsi_14", "atr_14"]], expected, rtol=1e-9)


def test_sigma_clipping_iterates_until_no_outliers_remain(spark, folder):
    expected = {}
    for symbol, returns in (
        to_sorted_pandas(run_sql(ALL_RETURNS, folder)).groupby("symbol").change
    ):
        inliers, passes = returns, 0
        while (
            is_outlier := (inliers - inliers.mean()).abs() > 4 * inliers.std()
        ).any():
            inliers, passes = inliers[~is_outlier], passes + 1
        if len(returns) >= 2:
            volatilities = inliers.std() * math.sqrt(252), returns.std() * math.sqrt(
                252
            )
            expected[symbol] = pytest.approx(
                (passes, len(inliers), len(returns) - len(inliers), *volatilities),
                rel=1e-9,
            )
    assert {
        row.symbol: row[1:]
        for row in signals.clipped_volatility(spark, folder).collect()
    } == expected


def test_rolling_beta_is_numerically_stable_for_near_constant_returns(spark):
    market_returns = np.random.default_rng(0).normal(0, 0.01, 80)
    closes = {
        "INDEX": closes_from_returns(market_returns),
        "FUND": closes_from_returns(np.full(80, 0.001), start=500_000),
    }
    rounded_closes = (
        np.array([float(price(close)) for close in series])
        for series in closes.values()
    )
    index_returns, fund_returns = (
        series[1:] / series[:-1] - 1 for series in rounded_closes
    )
    actual = to_sorted_pandas(
        compute_rolling_beta(bars(spark, **closes), "INDEX").where("symbol = 'FUND'")
    )
    expected = [
        np.corrcoef(index_returns[end - 63 : end], fund_returns[end - 63 : end])[0, 1]
        for end in range(63, 81)
    ]
    np.testing.assert_allclose(actual.correlation, expected, rtol=1e-9)
    assert compute_rolling_beta(bars(spark, **closes), "ABSENT").collect() == []


def test_approx_quantiles_are_within_rank_error(spark, folder):
    returns = to_sorted_pandas(run_sql(ALL_RETURNS, folder))
    returns_by_month = dict(
        list(returns.change.groupby(returns.date.map(lambda day: day.replace(day=1))))
    )
    estimates = market.approx_return_quantiles(spark, folder).collect()
    assert {row[:2] for row in estimates} == {
        (month, p) for month in returns_by_month for p in (1, 5, 50, 95, 99)
    }
    for month, percentile, count, estimate in estimates:
        assert count == len(returns_by_month[month])
        assert (returns_by_month[month] < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (returns_by_month[month] <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def test_risk_parity_equalizes_risk_contributions(spark, folder):
    returns = (
        run_sql(INLIER_RETURNS, folder)
        .to_pandas()
        .pivot(index="date", columns="symbol", values="change")
    )
    eligible_symbols = set(returns.columns[returns.count() >= 252])
    members = run_sql(
        "SELECT list_id, upper(symbol) AS symbol FROM tracked_symbols", folder
    ).to_pandas()
    actual = dict(
        list(
            market.risk_parity_weights(spark, folder)
            .toPandas()
            .sort_values("symbol")
            .groupby("list_id")
        )
    )
    assert actual
    for list_id, symbols in members.groupby("list_id").symbol:
        aligned = returns[sorted(eligible_symbols.intersection(symbols))].dropna()
        if (
            aligned.shape[1] < 2
            or len(aligned) < 120
            or np.linalg.matrix_rank(aligned.cov()) < aligned.shape[1]
        ):
            assert list_id not in actual
            continue
        portfolio = actual[list_id]
        weights = portfolio.weight.values
        risk_contributions = weights * (aligned.cov().values @ weights)
        assert portfolio.symbol.tolist() == aligned.columns.tolist() and set(
            portfolio.shared_days
        ) == {len(aligned)}
        assert weights.min() > 0 and weights.sum() == pytest.approx(1)
        np.testing.assert_allclose(
            risk_contributions, risk_contributions.mean(), rtol=1e-10
        )
        np.testing.assert_allclose(
            portfolio.list_volatility, math.sqrt(252 * risk_contributions.sum())
        )


def test_risk_parity_skips_portfolio_with_as_many_symbols_as_dates(spark):
    noise = np.random.default_rng(0).normal(0, 0.01, (6, 6))
    raw_df = bars(
        spark,
        **{f"S{i}": closes_from_returns(returns) for i, returns in enumerate(noise)},
    )
    for size, expected in ((6, 0), (5, 5)):
        assert (
            compute_risk_parity_weights(
                lists(spark, *(f"S{i}" for i in range(size))), raw_df, 3, 3
            ).count()
            == expected
        )


def test_pairs_groups_and_peers_match_sql_across_many_tiles(spark, sample_folder):
    raw_df = read_stored_bars(spark, sample_folder)
    assert_same_rows(
        find_correlated_pairs(raw_df, block_symbols=4),
        run_sql(CORRELATED_PAIRS, sample_folder),
    )
    assert_same_rows(
        find_comovement_groups(raw_df, block_symbols=4),
        run_sql(COMOVEMENT_GROUPS, sample_folder),
    )
    assert_same_rows(
        find_nearest_peers(raw_df, PeerSearchConfig(recall=1, block_symbols=2)),
        run_sql(EXACT_PEERS, sample_folder),
    )


def assert_high_peer_recall(spark, input_dir: str) -> None:
    actual = {
        row[:2]: row.similarity
        for row in market.similar_symbols(spark, input_dir).collect()
    }
    exact_pairs = {
        (row["symbol"], row["peer"])
        for row in run_sql(EXACT_PEERS, input_dir).to_pylist()
    }
    assert len(exact_pairs & actual.keys()) >= 0.97 * len(exact_pairs) > 0
    returns = (
        run_sql(INLIER_RETURNS, input_dir)
        .to_pandas()
        .pivot(index="date", columns="symbol", values="change")
    )
    normalized = returns.fillna(0) / np.sqrt((returns**2).sum())
    assert actual == pytest.approx(
        {
            (symbol, peer): normalized[symbol] @ normalized[peer]
            for symbol, peer in actual
        }
    )


def test_peer_search_has_high_recall_on_small_datasets(spark, folder):
    assert_high_peer_recall(spark, folder)


def test_peer_search_has_high_recall_on_largest_dataset(spark, data_dir):
    assert_high_peer_recall(spark, str(data_dir / "sf0.1"))


def test_skips_only_spans_with_insufficient_overlap(spark):
    overlaps = find_overlapping_spans(
        np.array([0, 10, 12]), np.array([18, 30, 40]), np.arange(0, 50, 2), least=5
    )
    assert [indices.tolist() for indices in overlaps] == [[0, 1], [0, 1, 2], [1, 2]]
    closes = closes_from_returns(np.random.default_rng(0).normal(0, 0.01, 20))
    predicate = (
        "symbol = 'A' AND date <= '2024-01-15' OR symbol = 'B' AND date >= '2024-01-08'"
    )
    predicate += " OR symbol = 'C' AND date >= '2024-01-09'"
    pairs_df = find_correlated_pairs(
        bars(spark, A=closes, B=closes, C=closes).where(predicate),
        min_shared_days=5,
        block_symbols=1,
    )
    assert sorted(row[:3] for row in pairs_df.collect()) == [
        ("A", "B", 5),
        ("B", "C", 14),
    ]


def test_correlated_pairs_exclude_constant_returns(spark):
    closes = [1.25**i * 256 for i in range(7)]
    raw_df = bars(
        spark,
        A=closes,
        B=closes,
        C=[*closes[:-1], 976.5626],
        D=[*closes[:-1], 976.5627],
    )
    assert [
        row[:3] for row in find_correlated_pairs(raw_df, min_shared_days=5).collect()
    ] == [("C", "D", 6)]


def test_large_group_of_identical_series_counts_all_members_and_edges(spark):
    closes = closes_from_returns(np.random.default_rng(0).normal(0, 0.01, 9))
    groups_df = find_comovement_groups(
        bars(spark, **{f"S{i:03}": closes for i in range(700)}), min_shared_days=9
    )
    assert groups_df.groupBy(
        "group_symbol", "group_size", "links"
    ).count().collect() == [("S000", 700, 699, 700)]


def test_finds_borderline_peers_with_centroids_from_small_sample(spark):
    rng = np.random.default_rng(0)
    returns = np.repeat(rng.normal(0, 0.011, (100, 250)), 2, axis=0) + rng.normal(
        0, 0.01, (200, 250)
    )
    raw_df = bars(
        spark,
        **{f"S{i:03}": closes_from_returns(series) for i, series in enumerate(returns)},
    )
    configs = PeerSearchConfig(recall=1), PeerSearchConfig(
        fitted_symbols=50, trial_symbols=80
    )
    exact, approx = (
        {row[:2]: row[3] for row in find_nearest_peers(raw_df, config).collect()}
        for config in configs
    )
    assert len(exact) > 100 and len(approx) >= 0.9 * len(exact)
    assert approx == pytest.approx({pair: exact[pair] for pair in approx})


def test_probe_fraction_decreases_as_common_factor_market_grows(spark):
    def compute_probe_fraction(num_symbols: int) -> float:
        rng = np.random.default_rng(0)
        sector_returns = np.repeat(
            rng.normal(0, 0.01, (num_symbols // 10, 100)), 10, axis=0
        )
        returns = (
            rng.normal(0, 0.007, 100)
            + sector_returns
            + rng.normal(0, 0.008, sector_returns.shape)
        )
        raw_df = bars(
            spark,
            **{
                f"S{i}": closes_from_returns(series) for i, series in enumerate(returns)
            },
        )
        index = build_index(get_comparable_series(raw_df), PeerSearchConfig())
        return index.probes / len(index.centres)

    assert compute_probe_fraction(1_600) < 0.6 * compute_probe_fraction(100) < 0.3
