"""A GARCH(1,1) model with variance targeting for every symbol.

Let `z` be the squared return divided by the symbol's mean square. The variance in the same unit is `1 + alpha * g`,
where `g` sums earlier values of `z - 1` discounted by `beta`, so one recursion per `beta` covers every `alpha`. Each
task fits many symbols at once, using a grid search followed by local refinement around the best grid point.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from closebook.functions.series import TRADING_DAYS
from closebook.operators.matrices import (
    get_series_lengths,
    map_series,
    build_step_matrix,
)
from closebook.operators.returns import (
    get_inlier_returns,
    has_nonzero_return,
    collect_return_series,
)

MAX_PERSISTENCE = 0.999
_FIT_SCHEMA = "symbol string, return_count int, alpha double, beta double, log_likelihood double, next_volatility double"
_SYMBOL_BATCH_SIZE = 64
_GRID_POINTS = 11
_REFINEMENTS = 10


def forecast_garch_volatility(
    raw: DataFrame, min_returns: int = TRADING_DAYS
) -> DataFrame:
    """Return each symbol's maximum-likelihood `alpha` and `beta`, and its annualised volatility for the next day."""
    is_eligible = (size("returns") >= min_returns) & has_nonzero_return()
    return map_series(
        collect_return_series(get_inlier_returns(raw)).filter(is_eligible),
        _fit,
        _FIT_SCHEMA,
        _SYMBOL_BATCH_SIZE,
    )


def _fit(series: pa.RecordBatch) -> pa.RecordBatch:
    returns, mask = build_step_matrix(series)
    counts = get_series_lengths(series)
    mean_square = np.nanmean(returns**2, axis=0)
    squared_returns = np.where(mask, returns**2 / mean_square, 0)
    alpha, beta, log_likelihood = _grid_search(squared_returns, mask)
    shocks = _compute_discounted_shocks(squared_returns, beta[None])[
        counts, 0, np.arange(len(series))
    ]
    return pa.record_batch(
        {
            "symbol": series["symbol"],
            "return_count": counts,
            "alpha": alpha,
            "beta": np.where(alpha > 0, beta, 0),
            "log_likelihood": log_likelihood - counts * np.log(mean_square) / 2,
            "next_volatility": np.sqrt(
                TRADING_DAYS * mean_square * (1 + alpha * shocks)
            ),
        }
    )


def _grid_search(
    squared_returns: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Search the unit square that `_to_alpha_beta` maps to valid parameters, halving the step when progress stalls."""
    symbols = np.arange(squared_returns.shape[1])
    beta_coord = np.full(len(symbols), 0.5)
    alpha_coord = np.full(len(symbols), 0.5)
    step = np.full(len(symbols), 1 / (_GRID_POINTS - 1))
    best_score = np.full(len(symbols), np.inf)
    for num_points in (_GRID_POINTS, *[3] * _REFINEMENTS):
        offsets = (np.arange(num_points) - num_points // 2)[:, None] * step
        beta_coords = np.clip(beta_coord + offsets, 0, 1)
        alpha_coords = np.clip(alpha_coord + offsets, 0, 1)
        scores = _compute_log_likelihoods(
            squared_returns,
            mask,
            *_to_alpha_beta(beta_coords[:, None], alpha_coords[None]),
        )
        row, column = np.divmod(
            scores.reshape(num_points**2, -1).argmax(axis=0), num_points
        )
        beta_coord = beta_coords[row, symbols]
        alpha_coord = alpha_coords[column, symbols]
        score = scores[row, column, symbols]
        step = np.where(score > best_score + 1e-3, step, step / 2)
        best_score = score
    return *_to_alpha_beta(beta_coord, alpha_coord), best_score


def _to_alpha_beta(
    beta_coord: np.ndarray, alpha_coord: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map unit-square coordinates to `alpha` and `beta`, with the finest spacing where the likelihood is steepest."""
    limit = MAX_PERSISTENCE - 1e-12
    beta = 1 - (1 - limit) ** beta_coord
    return np.maximum(limit - beta, 0) * np.sin(alpha_coord * np.pi / 2) ** 2, beta


def _compute_log_likelihoods(
    squared_returns: np.ndarray, mask: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the log likelihood at each point of a betas-by-alphas-by-symbols grid."""
    shocks = (
        _compute_discounted_shocks(squared_returns, betas[:, 0])[:-1] * mask[:, None]
    )
    scores = np.empty(alphas.shape)
    for point in np.ndindex(alphas.shape[:2]):
        variance = 1 + alphas[point] * shocks[:, point[0]]
        scores[point] = -(np.log(variance) + squared_returns / variance).sum(axis=0) / 2
    return scores


def _compute_discounted_shocks(
    squared_returns: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the discounted sum `g` before each step and after the last, for a betas-by-symbols array."""
    shocks = np.zeros((len(squared_returns) + 1, *betas.shape))
    for step, excess in enumerate(squared_returns - 1):
        shocks[step + 1] = excess + betas * shocks[step]
    return shocks
