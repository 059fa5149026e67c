"""NumPy operations on return series, applied to one Arrow batch of symbols at a time.

Input series come from `closebook.operators.returns.collect_return_series`: one row per symbol with its `days` and
`returns`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

Series = pa.Table | pa.RecordBatch
_BATCH_SIZE = 1_000


def collect_distinct_days(series: DataFrame) -> np.ndarray:
    """Collect the days on which any symbol has a return, ascending. The result size is bounded by the calendar."""
    days = (
        series.select(explode("days").alias("day")).agg(collect_set("day")).first()[0]
    )
    return np.array(sorted(days), dtype=np.int32)


def build_return_matrix(
    series: Series, days: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Build a symbols-by-days return matrix with 0 for missing values, and a mask of the values present.

    The columns are `days`, by default those that occur in `series`.
    """
    flat_days = _flatten_column(series, "days")
    days = np.unique(flat_days) if days is None else days
    indexes = np.repeat(
        np.arange(len(series)), get_series_lengths(series)
    ), np.searchsorted(days, flat_days)
    returns = np.zeros((len(series), len(days)))
    mask = np.zeros((len(series), len(days)), dtype=bool)
    returns[indexes], mask[indexes] = _flatten_column(series, "returns"), True
    return returns, mask


def flatten_series(series: Series) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Flatten the series into parallel arrays of row index, day and return, sorted by row and then by date."""
    row_indexes = np.repeat(np.arange(len(series)), get_series_lengths(series))
    days = _flatten_column(series, "days")
    sort_order = np.lexsort((days, row_indexes))
    return row_indexes, days[sort_order], _flatten_column(series, "returns")[sort_order]


def build_step_matrix(series: Series) -> tuple[np.ndarray, np.ndarray]:
    """Build a steps-by-symbols matrix of each symbol's returns in date order, and a mask of the steps that exist.

    Missing returns are NaN, and shorter series are padded with NaN.
    """
    lengths = get_series_lengths(series)
    mask = np.arange(lengths.max(initial=0))[:, None] < lengths
    returns = np.full(mask.shape, np.nan)
    returns.T[mask.T] = flatten_series(series)[2]
    return returns, mask


def sliding_window_indexes(row_indexes: np.ndarray, length: int) -> np.ndarray:
    """Return the indexes of every window of `length` consecutive returns within one symbol.

    `row_indexes` is the first array returned by `flatten_series`.
    """
    end_rows = row_indexes[length - 1 :]
    return np.flatnonzero(row_indexes[: len(end_rows)] == end_rows)[
        :, None
    ] + np.arange(length)


def to_dates(days: np.ndarray) -> pa.Array:
    """Convert days since the Unix epoch to dates."""
    return pa.array(days, pa.int32()).cast(pa.date32())


def to_bitmaps(mask: np.ndarray) -> pa.Array:
    """Pack each row of a boolean matrix into a bitmap."""
    return pa.array([row.tobytes() for row in np.packbits(mask, axis=1)], pa.binary())


def decode_bitmaps(bitmaps: pa.ChunkedArray) -> np.ndarray:
    """Unpack the output of `to_bitmaps` into a boolean matrix, padded with false to a multiple of 8 columns."""
    packed = np.frombuffer(b"".join(bitmaps.to_numpy()), np.uint8)
    return np.unpackbits(packed.reshape(len(bitmaps), -1), axis=1).view(bool)


def get_series_lengths(series: Series) -> np.ndarray:
    """Count the returns of each symbol."""
    return np.asarray(pc.list_value_length(series["returns"]))


def map_series(
    series: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    at_once: int = _BATCH_SIZE,
) -> DataFrame:
    """Apply `batch_fn` to batches of at most `at_once` symbols, which bounds a task's memory."""
    return series.mapInArrow(
        lambda batches: map(batch_fn, _pieces(batches, at_once)), schema
    )


def sum_batch_matrices(
    series: DataFrame, matrix_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape matrices that `matrix_fn` returns for each batch.

    Each task computes a partial sum for its partition, and Spark aggregates those by matrix row.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(map(matrix_fn, _pieces(batches, _BATCH_SIZE)))
        if isinstance(partial_sum, np.ndarray):
            yield pa.record_batch(
                {"row": np.arange(len(partial_sum)), "entries": list(partial_sum)}
            )

    totals = (
        series.mapInArrow(sum_partition, "row bigint, entries array<double>")
        .groupBy("row")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(col("entries")))).alias(
                "entries"
            )
        )
        .toArrow()
        .sort_by("row")
    )
    return _flatten_column(totals, "entries").reshape(
        len(totals), -1 if len(totals) else 0
    )


def _pieces(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, size)
        for batch in batches
        for start in range(0, len(batch), size)
    )


def _flatten_column(series: Series, name: str) -> np.ndarray:
    return np.asarray(pc.list_flatten(series[name]))
