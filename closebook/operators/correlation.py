"""Find the strongly correlated pairs in a tile, computing each correlation over exactly the pair's shared dates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from closebook.operators.tiles import Tile

# Below this fraction of the sum of squares, catastrophic cancellation makes the one-pass variance unreliable.
_CANCELLATION_THRESHOLD = 1e-4
_PAIR_BATCH_SIZE = 2_048


class CorrelatedPairs(NamedTuple):
    """Pairs of indexes into a tile, with their shared day counts and correlations."""

    ends: np.ndarray = np.empty(0, dtype=int)
    other_ends: np.ndarray = np.empty(0, dtype=int)
    shared_days: np.ndarray = np.empty(0, dtype=np.int32)
    correlation: np.ndarray = np.empty(0)


class _TileSide(NamedTuple):
    returns: np.ndarray
    squares: np.ndarray
    mask: np.ndarray


def find_correlated_pairs_in_tile(
    tile: Tile, min_correlation: float, min_shared_days: int
) -> Iterator[CorrelatedPairs]:
    """Yield all pairs in the tile that meet both `min_correlation` and `min_shared_days`.

    All pairs are screened in single precision. Only symbols in candidate pairs are recomputed in double precision.
    """
    right_f32 = _build_tile_side(tile, tile.right, np.float32)
    for rows, columns, pair_mask in tile.stripes():
        sides_f32 = _build_tile_side(tile, rows, np.float32), _TileSide(
            *(array[columns] for array in right_f32)
        )
        is_candidate = pair_mask & _may_correlate(
            *sides_f32, min_correlation, min_shared_days
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        right_rows = tile.right[columns][column_mask]
        i, j = np.nonzero(is_candidate[row_mask][:, column_mask])
        moments = _compute_moments(
            _build_tile_side(tile, rows, np.float64),
            _build_tile_side(tile, right_rows, np.float64),
        )
        shared_days, sum_xx, sum_yy, centred_xx, centred_yy, centred_xy = (
            moment[i, j] for moment in moments
        )
        left_idx, right_idx = rows[i], right_rows[j]

        is_stable = (centred_xx > _CANCELLATION_THRESHOLD * sum_xx) & (
            centred_yy > _CANCELLATION_THRESHOLD * sum_yy
        )
        correlation = centred_xy / np.sqrt(
            np.where(is_stable, centred_xx * centred_yy, 1)
        )
        unstable_idx = np.flatnonzero(~is_stable)
        for start in range(0, len(unstable_idx), _PAIR_BATCH_SIZE):
            batch = unstable_idx[start : start + _PAIR_BATCH_SIZE]
            correlation[batch] = _compute_two_pass_correlations(
                tile, left_idx[batch], right_idx[batch]
            )
        is_strong = correlation >= min_correlation
        yield CorrelatedPairs(
            left_idx[is_strong],
            right_idx[is_strong],
            shared_days[is_strong].astype(np.int32),
            np.minimum(correlation[is_strong], 1),
        )


def _build_tile_side(tile: Tile, rows: np.ndarray, dtype: type) -> _TileSide:
    returns = tile.returns[rows].astype(dtype, copy=False)
    return _TileSide(returns, returns**2, tile.present[rows].astype(dtype))


def _compute_moments(x: _TileSide, y: _TileSide) -> tuple[np.ndarray, ...]:
    """Compute the count, both sums of squares and the three centred sums of products over each pair's shared dates.

    Missing returns are stored as 0, so multiplying by the other side's mask restricts any sum to the shared dates.
    """
    shared_days = x.mask @ y.mask.T
    sum_x = x.returns @ y.mask.T
    sum_y = x.mask @ y.returns.T
    sum_xx = x.squares @ y.mask.T
    sum_yy = x.mask @ y.squares.T
    count = np.maximum(shared_days, 1)
    centred_xy = x.returns @ y.returns.T - sum_x * sum_y / count
    return (
        shared_days,
        sum_xx,
        sum_yy,
        sum_xx - sum_x**2 / count,
        sum_yy - sum_y**2 / count,
        centred_xy,
    )


def _may_correlate(
    x: _TileSide, y: _TileSide, min_correlation: float, min_shared_days: int
) -> np.ndarray:
    """Return a candidate mask that is False only for pairs that cannot qualify, even with worst-case rounding error.

    The error in a sum of n products is at most about n * eps / 2 times their absolute sum. By Cauchy-Schwarz, the
    error in each centred sum is then at most three times that fraction of the geometric mean of the two sums of
    squares. The tolerance allows a factor of four.
    """
    shared_days, sum_xx, sum_yy, centred_xx, centred_yy, centred_xy = _compute_moments(
        x, y
    )
    is_eligible = (shared_days >= min_shared_days) & (sum_xx > 0) & (sum_yy > 0)
    tolerance = 2 * (x.returns.shape[1] + 8) * np.finfo(np.float32).eps
    lower_xx = np.maximum(centred_xx - tolerance * sum_xx, 0)
    lower_yy = np.maximum(centred_yy - tolerance * sum_yy, 0)
    upper_xy = centred_xy + tolerance * np.sqrt(sum_xx) * np.sqrt(sum_yy)
    return is_eligible & (
        (upper_xy >= min_correlation * np.sqrt(lower_xx) * np.sqrt(lower_yy))
        | (min_correlation < 0)
    )


def _compute_two_pass_correlations(
    tile: Tile, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute correlations with the two-pass formula. Return NaN where either side's shared returns are constant."""
    shared_mask = tile.present[left_idx] & tile.present[right_idx]
    pair_returns = tile.returns[np.stack([left_idx, right_idx])]
    pair_returns -= pair_returns.max(
        axis=2, where=shared_mask, initial=-np.inf, keepdims=True
    )
    x, y = (
        pair_returns - pair_returns.mean(axis=2, where=shared_mask, keepdims=True)
    ) * shared_mask
    with np.errstate(invalid="ignore"):
        return (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
