"""Validate models against dense linear algebra, grid search, holdout accuracy and synthetic ground truth."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from closebook.models.bad_ticks import score_bad_ticks
from closebook.models.clusters import FEATURES, cluster_symbols
from closebook.models.factor import compute_market_factor
from closebook.models.forecasts import forecast_direction, forecast_volatility
from closebook.models.regimes import (
    fit_regimes,
    build_observed_series,
    label_volatility_regimes,
)
from closebook.queries import models
from closebook.queries.models import CUTOFF
from closebook.queries.setting import read_stored_bars
from closebook.queries.setting_sql import INLIER_RETURNS
from closebook.schemas import KEY, RAW
from tests.compare import assert_same_rows, to_sorted_pandas, run_sql
from tests.made_up import (
    STORED_AT,
    bars,
    closes_from_returns,
    make_dataframe,
    price,
    weekdays,
)


def read_counted_returns(folder: str) -> pd.DataFrame:
    return to_sorted_pandas(run_sql(INLIER_RETURNS, folder))


def assert_leading_factor(result, folder: str) -> None:
    returns = read_counted_returns(folder).pivot(
        index="symbol", columns="date", values="change"
    )
    vectors, values, _ = np.linalg.svd(returns.fillna(0), full_matrices=False)
    result = result.toPandas().sort_values("symbol")
    assert result.return_count.tolist() == returns.count(axis=1).tolist()
    np.testing.assert_allclose(
        result.loading, vectors[:, 0] * np.sign(vectors[:, 0].sum()), atol=1e-9
    )
    np.testing.assert_allclose(
        result.explained_share, values[0] ** 2 / (values**2).sum()
    )


def test_market_factor_matches_leading_singular_vector(spark, folder):
    assert_leading_factor(models.market_factor(spark, folder), folder)


def test_market_factor_is_empty_for_constant_prices(spark):
    assert compute_market_factor(bars(spark, A=[5, 5, 5], B=[1])).collect() == []


def compute_reference_garch(
    returns: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    target_variance = np.mean(returns**2)
    variance = np.full_like(alpha, target_variance)
    log_likelihood = 0
    for squared_return in returns**2:
        log_likelihood -= (np.log(variance) + squared_return / variance) / 2
        variance = (
            target_variance * (1 - alpha - beta)
            + alpha * squared_return
            + beta * variance
        )
    return log_likelihood, np.sqrt(252 * variance)


def test_garch_log_likelihood_matches_grid_search(spark, folder):
    by_symbol = read_counted_returns(folder).groupby("symbol").change
    histories = {
        symbol: returns.values
        for symbol, returns in by_symbol
        if len(returns) >= 252 and returns.any()
    }
    persistence, ratio = map(
        np.ravel,
        np.meshgrid(1 - np.geomspace(1, 0.001, 70), np.linspace(0, 1, 70) ** 2),
    )
    fits = models.garch_volatility(spark, folder).collect()
    assert {fit.symbol: fit.return_count for fit in fits} == {
        symbol: len(r) for symbol, r in histories.items()
    }
    for fit in fits:
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.999
        expected = compute_reference_garch(
            histories[fit.symbol], np.array(fit.alpha), np.array(fit.beta)
        )
        assert (fit.log_likelihood, fit.next_volatility) == pytest.approx(
            expected, rel=1e-9
        )
        grid = compute_reference_garch(
            histories[fit.symbol], persistence * ratio, persistence * (1 - ratio)
        )[0]
        assert fit.log_likelihood >= max(grid.max() - 0.25, grid[0] - 1e-9)


def test_volatility_forecast_beats_both_baselines(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    returns = read_counted_returns(folder)
    returns["recent"] = returns.groupby("symbol").change.transform(
        lambda r: r.rolling(21).std()
    ) * np.sqrt(252)
    returns[["actual", "known_on"]] = returns.groupby("symbol")[
        ["recent", "date"]
    ].shift(-21)
    examples = returns.dropna(subset=["recent", "actual"])
    holdout = examples[examples.date >= CUTOFF]
    train_mean = examples[examples.known_on < CUTOFF].actual.mean()

    forecast = forecast_volatility(read_stored_bars(spark, folder), CUTOFF)
    scored = to_sorted_pandas(forecast.scored)
    np.testing.assert_allclose(
        scored[["recent", "actual"]], holdout[["recent", "actual"]], atol=1e-6
    )
    errors = [
        np.abs(prediction - scored.actual).mean()
        for prediction in (scored.predicted, train_mean, scored.recent)
    ]
    assert [
        forecast.quality[f"{name}_error"] for name in ("model", "mean", "recent")
    ] == pytest.approx(errors)
    assert errors[0] < min(errors[1:]) and scored.predicted.between(0, 100).all()


def test_direction_forecast_beats_chance_and_is_deterministic(spark, sample_folder):
    raw = read_stored_bars(spark, sample_folder)
    returns = read_counted_returns(sample_folder)
    by_symbol = returns.groupby("symbol").change
    next_returns = by_symbol.shift(-1)[
        (by_symbol.cumcount() >= 20) & (returns.date >= CUTOFF)
    ].dropna()

    forecast = forecast_direction(raw, CUTOFF)
    scored = to_sorted_pandas(forecast.scored)
    assert scored.went_up.tolist() == (next_returns > 0).tolist()
    positives = scored.went_up.sum()
    ranks = scored.probability.rank()
    auc = (
        (ranks[scored.went_up].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(scored) - positives)
    )
    assert auc >= 0.54 and forecast.quality["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    assert (
        forecast_direction(raw.repartition(5, "symbol"), CUTOFF).model == forecast.model
    )


@pytest.mark.parametrize("forecast", [forecast_volatility, forecast_direction])
def test_forecasts_have_no_lookahead_bias(spark, awkward_folder, forecast):
    raw = read_stored_bars(spark, awkward_folder)
    full, truncated = (
        forecast(df, CUTOFF) for df in (raw, raw.where(col("date") < date(2024, 6, 1)))
    )
    merged = to_sorted_pandas(truncated.scored).merge(
        to_sorted_pandas(full.scored), how="left", indicator=True
    )
    assert truncated.model == full.model and set(merged["_merge"]) == {"both"}


@pytest.mark.parametrize("forecast", [forecast_volatility, forecast_direction])
def test_forecasts_handle_empty_training_set(spark, forecast):
    unfitted = forecast(
        bars(spark, FLAT=[5] * 50, RAMP=range(50, 100)), date(2020, 1, 1)
    )
    predictions = unfitted.scored.toPandas().iloc[:, -1]
    assert (
        len(predictions)
        and predictions.between(0, 1).all()
        and not unfitted.quality["fitted"]
    )


@pytest.mark.parametrize(
    ("forecast", "bars_before", "examples"),
    [
        (forecast_volatility, 43, 1),
        (forecast_volatility, 45, 3),
        (forecast_direction, 24, 2),
    ],
)
def test_forecasts_fit_on_minimal_training_set(spark, forecast, bars_before, examples):
    alternating_returns = np.random.default_rng(0).uniform(0.005, 0.02, 80) * (
        -1
    ) ** np.arange(80)
    result = forecast(
        bars(spark, A=closes_from_returns(alternating_returns)),
        weekdays(81)[bars_before],
    )
    assert (
        result.quality["fitted"]
        and result.quality["training_examples"] == examples
        and len(result.model.weights) >= 4
    )
    assert result.scored.toPandas().iloc[:, -1].between(0, 1).all()


def test_fit_regimes_raises_if_not_converged(spark):
    raw = bars(
        spark, A=closes_from_returns(np.random.default_rng(0).normal(0, 0.01, 80))
    )
    with pytest.raises(ArithmeticError, match="did not settle"):
        fit_regimes(build_observed_series(raw), max_passes=1)


def test_clusters_converge_with_low_inertia(spark, folder):
    returns = read_counted_returns(folder)
    returns["liquidity"] = np.log1p(
        (returns.close.astype(float) * returns.volume).abs()
    )
    expected = (
        returns.groupby("symbol")
        .agg({"change": ["mean", "std"], "liquidity": ["mean", "size"]})
        .values
    )

    clusters = cluster_symbols(read_stored_bars(spark, folder))
    assignments = clusters.symbols.toPandas().sort_values("symbol")
    points = assignments[list(FEATURES)]
    np.testing.assert_allclose(
        points, expected[expected[:, 3] >= 60, :3] * [252, np.sqrt(252), 1], atol=1e-12
    )
    points = (points - points.mean()) / points.std(ddof=0)
    distances = (
        (points.values[:, None] - points.groupby(assignments.cluster).mean().values)
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == assignments.cluster).all()
    assert distances.min(axis=1).sum() <= 0.6 * (points.values**2).sum()
    assert [row[:2] for row in clusters.summary] == [
        (n, (assignments.cluster == n).sum()) for n in range(5)
    ]


def test_cluster_count_is_capped_by_distinct_feature_vectors(spark):
    clusters = cluster_symbols(bars(spark, A=[5] * 70, B=[5] * 70, C=[9] * 70))
    assert sorted(row.symbols for row in clusters.summary) == [1, 2]


def test_regime_model_recovers_synthetic_regimes(spark):
    rng = np.random.default_rng(0)
    is_turbulent = np.cumsum(rng.random((20, 500)) < 0.015, axis=1) % 2 == 1
    returns = (
        rng.normal(size=is_turbulent.shape)
        * np.where(is_turbulent, 3, 1)
        * rng.uniform(0.002, 0.02, (20, 1))
    )
    raw = bars(
        spark,
        **{
            f"S{i:02}": closes_from_returns(series[1:])
            for i, series in enumerate(returns)
        },
    )
    model = fit_regimes(build_observed_series(raw))
    assert model.variances[1] / model.variances[0] == pytest.approx(9, rel=0.2)
    assert model.persistence == pytest.approx((0.985, 0.985), abs=0.01)
    labels = to_sorted_pandas(label_volatility_regimes(raw, model)).regime
    assert np.mean((labels == "turbulent") == is_turbulent.ravel()) > 0.93


def test_flags_bad_ticks_but_not_real_price_moves(spark):
    rng = np.random.default_rng(0)
    returns = rng.standard_t(5, 1_999) * 0.01
    returns[[299, 599, 899]] = -0.5, 9, -0.25
    closes = np.array(closes_from_returns(returns))
    spread = np.abs(rng.normal(0, 0.008, (2, len(closes))))
    prices = np.column_stack(
        [closes, closes * (1 + spread[0]), closes * (1 - spread[1]), closes]
    )
    # Inject bad ticks: a 10x close, a whole bar scaled by 0.1, a zero open, and swapped high and low.
    prices[100, 3] *= 10
    prices[400] /= 10
    prices[700, 0] = 0
    prices[800] = prices[800, ::-1]
    rows = [
        ("A", day, *map(price, bar), 1, STORED_AT)
        for day, bar in zip(weekdays(len(closes)), prices)
    ]
    scored = to_sorted_pandas(score_bad_ticks(make_dataframe(spark, rows, RAW)))
    assert scored.cause[scored.suspect].to_dict() == {
        100: "stray",
        400: "spike",
        700: "impossible",
        800: "impossible",
    }


@pytest.mark.parametrize(
    ("run", "share"),
    [
        (models.volatility_regimes, "turbulent_probability"),
        (models.bad_tick_scores, "score"),
    ],
)
def test_every_bar_is_labelled(spark, folder, run, share):
    labelled = run(spark, folder).toArrow()
    assert_same_rows(
        labelled.select(KEY), run_sql("SELECT symbol, date FROM daily_prices", folder)
    )
    assert labelled.to_pandas()[share].between(0, 1).all()
