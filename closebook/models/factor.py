"""The dominant common factor of all symbols' returns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from closebook.operators.matrices import (
    collect_distinct_days,
    get_series_lengths,
    map_series,
    build_return_matrix,
    sum_batch_matrices,
)
from closebook.operators.returns import get_inlier_returns, collect_return_series
from closebook.sources.scratch import checkpoint_dataframe

_LOADING_SCHEMA = "symbol string, return_count int, loading double"


def compute_market_factor(raw: DataFrame) -> DataFrame:
    """Compute each symbol's loading in the leading left singular vector of the symbols-by-dates inlier return matrix.

    The matrix is tall and skinny, so one pass aggregates the dates-by-dates Gram matrix, whose size is bounded by
    the calendar. Its leading eigenvector gives the factor's value on each date.
    """
    series = checkpoint_dataframe(collect_return_series(get_inlier_returns(raw)))
    days = collect_distinct_days(series)
    factor = _compute_leading_factor(series, days) if len(days) else None
    if factor is None:
        return raw.sparkSession.createDataFrame(
            [], f"{_LOADING_SCHEMA}, explained_share double"
        )
    weights, explained_share = factor

    def compute_loadings(batch: pa.RecordBatch) -> pa.RecordBatch:
        loading = build_return_matrix(batch, days)[0] @ weights
        return pa.record_batch(
            {
                "symbol": batch["symbol"],
                "return_count": get_series_lengths(batch),
                "loading": loading,
            }
        )

    return map_series(series, compute_loadings, _LOADING_SCHEMA).withColumn(
        "explained_share", lit(explained_share)
    )


def _compute_leading_factor(
    series: DataFrame, days: np.ndarray
) -> tuple[np.ndarray, float] | None:
    """Return the per-date weights that map returns to loadings, and the factor's share of the total sum of squares.

    Return None if every return is zero.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> np.ndarray:
        returns = build_return_matrix(batch, days)[0]
        return np.vstack([returns.sum(axis=0), returns.T @ returns])

    sums = sum_batch_matrices(series, compute_partial_sums)
    day_totals, gram_matrix = sums[0], sums[1:]
    if not gram_matrix.any():
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    sign = 1 if day_totals @ eigenvectors[:, -1] >= 0 else -1
    return sign * eigenvectors[:, -1] / np.sqrt(eigenvalues[-1]), float(
        eigenvalues[-1] / gram_matrix.trace()
    )
