"""Detect calm and turbulent regimes with a single two-state hidden Markov model fitted to all symbols.

Returns are normalised per symbol, so turbulence is relative to that symbol's own volatility. A bar without an inlier
return is a missing observation, and its regime is inferred from neighbouring bars. Labels use the full history,
including later bars, so they are retrospective and must not be used as a trading signal.
"""

import logging
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from closebook.functions.series import TRADING_DAYS
from closebook.operators.matrices import (
    to_dates,
    map_series,
    flatten_series,
    build_step_matrix,
    sum_batch_matrices,
)
from closebook.operators.returns import (
    is_inlier_return,
    collect_return_series,
    with_return,
)
from closebook.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

_REGIME_SCHEMA = "symbol string, date date, daily_return double, turbulent_probability double, expected_volatility double"
# These bounds prevent a regime from collapsing onto trading halts or isolated jumps.
_MIN_VARIANCE = 0.05
_MAX_SQUARED_RETURN = 25.0


@dataclass(frozen=True)
class RegimeModel:
    """Variances relative to the symbol's own, and self-transition probabilities, each as (calm, turbulent)."""

    variances: tuple[float, float] = (0.45, 2.2)
    persistence: tuple[float, float] = (0.98, 0.95)


def label_volatility_regimes(
    raw: DataFrame, model: RegimeModel | None = None
) -> DataFrame:
    """Label every bar with its `regime`, the probability of turbulence, and the expected annualised volatility."""
    series = checkpoint_dataframe(build_observed_series(raw))
    labelled = map_series(
        series, partial(_label_batch, model or fit_regimes(series)), _REGIME_SCHEMA
    )
    return labelled.withColumn(
        "regime",
        when(col("turbulent_probability") > 0.5, "turbulent").otherwise("calm"),
    )


def build_observed_series(raw: DataFrame) -> DataFrame:
    """Build return series with one step per bar, null where the bar has no inlier return."""
    return collect_return_series(
        with_return(raw).withColumn(
            "daily_return", when(is_inlier_return(), col("daily_return"))
        )
    )


def fit_regimes(
    series: DataFrame, tolerance: float = 1e-4, max_passes: int = 500
) -> RegimeModel:
    """Run Baum-Welch on the output of `build_observed_series`. Each pass is one Spark job that returns ten sums.

    Stop when the log likelihood improves by less than `tolerance` per return. Raise `ArithmeticError` if the fit
    does not converge within `max_passes`.
    """
    model = RegimeModel()
    previous_log_likelihood = -np.inf
    for _ in range(max_passes):
        sums = sum_batch_matrices(series, partial(_compute_expected_counts, model))
        if not sums.size or not sums[:4].all():
            break
        (
            weights,
            weighted_squares,
            self_transitions,
            total_transitions,
            (log_likelihood, return_count),
        ) = sums
        variances = np.maximum(weighted_squares / weights, _MIN_VARIANCE)
        persistence = np.clip(self_transitions / total_transitions, 0.5, 0.9999)
        variance_order = np.argsort(variances)
        model = RegimeModel(
            tuple(variances[variance_order].tolist()),
            tuple(persistence[variance_order].tolist()),
        )
        if log_likelihood - previous_log_likelihood < tolerance * return_count:
            break
        previous_log_likelihood = log_likelihood
    else:
        raise ArithmeticError(f"the regimes did not settle in {max_passes} passes")
    log.info("fitted %s", model)
    return model


def _label_batch(model: RegimeModel, series: pa.RecordBatch) -> pa.RecordBatch:
    rows, days, returns = flatten_series(series)
    squared_returns, mask, mean_square = _normalise_squared_returns(series)
    posterior = _forward_backward(model, squared_returns, mask)[0]
    variance = np.einsum("k,tks->ts", model.variances, posterior) * mean_square
    return pa.record_batch(
        {
            "symbol": series["symbol"].take(rows),
            "date": to_dates(days),
            "daily_return": pa.array(returns, mask=np.isnan(returns)),
            "turbulent_probability": posterior[:, 1].T[mask.T].clip(0, 1),
            "expected_volatility": np.sqrt(TRADING_DAYS * variance).T[mask.T],
        }
    )


def _normalise_squared_returns(
    series: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    returns, mask = build_step_matrix(series)
    mean_square = np.nansum(returns**2, axis=0) / np.maximum(
        np.isfinite(returns).sum(axis=0), 1
    )
    return (
        np.minimum(
            returns**2 / np.where(mean_square > 0, mean_square, 1), _MAX_SQUARED_RETURN
        ),
        mask,
        mean_square,
    )


def _compute_expected_counts(model: RegimeModel, series: pa.RecordBatch) -> np.ndarray:
    squared_returns, mask, _ = _normalise_squared_returns(series)
    posterior, transition_counts, log_likelihood = _forward_backward(
        model, squared_returns, mask
    )
    is_observed = np.isfinite(squared_returns)
    weights, weighted_squares = (
        np.einsum("tks,ts->k", posterior, values)
        for values in (is_observed, np.nan_to_num(squared_returns))
    )
    return np.array(
        [
            weights,
            weighted_squares,
            transition_counts.diagonal(),
            transition_counts.sum(axis=1),
            [log_likelihood, is_observed.sum()],
        ]
    )


def _forward_backward(
    model: RegimeModel, squared_returns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the steps-by-regimes-by-symbols posteriors, the expected transition counts, and the log likelihood."""
    variances, (p_stay_calm, p_stay_turbulent) = (
        np.array(model.variances)[:, None],
        model.persistence,
    )
    transition = np.array(
        [[p_stay_calm, 1 - p_stay_calm], [1 - p_stay_turbulent, p_stay_turbulent]]
    )
    density = np.nan_to_num(
        np.exp(-squared_returns[:, None] / variances / 2) / np.sqrt(variances), nan=1
    )

    forward = np.empty_like(density)
    evidence = np.empty_like(squared_returns)
    prior = np.array([[1 - p_stay_turbulent], [1 - p_stay_calm]]) / (
        2 - p_stay_calm - p_stay_turbulent
    )
    for step in range(len(squared_returns)):
        joint = prior * density[step]
        evidence[step] = joint[0] + joint[1]
        forward[step] = joint / evidence[step]
        prior = transition.T @ forward[step]

    backward = np.ones_like(density)
    density = density / evidence[:, None]
    for step in range(len(squared_returns) - 1, 0, -1):
        backward[step - 1] = transition @ (density[step] * backward[step])
    weighted_backward = (density * backward * mask[:, None])[1:]
    return (
        forward * backward,
        transition * np.einsum("tis,tjs->ij", forward[:-1], weighted_backward),
        np.log(evidence).sum(),
    )
