"""Exact substring deduplication: remove long repeated strings from a corpus using blockwise suffix arrays.

A *window* is the substring of `length` bytes at a given position. Its *anchor* (minimizer) is the shorter substring
starting at its minimum hash, so equal windows have equal anchors. Consecutive windows sharing an anchor form a *piece*.

1. Count the anchors. A piece with a unique anchor cannot repeat, so most text is never shuffled.
2. Deduplicate and shuffle the remaining pieces, keeping an occurrence count for each.
3. Bucket the pieces by anchor. Split oversized buckets on progressively longer shared substrings, up to whole
   windows, so that bucket sizes stay bounded regardless of skew.
4. In each task, build a suffix array for one block of buckets at a time. A window is unique if it differs from both
   neighbours in the array and its piece occurs only once. Remove all other windows.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    xxhash64,
)

from closebook.functions.numbers import divide_truncated
from closebook.llm import buffers
from closebook.llm.frames import row_key, materialise, text_or_empty
from closebook.llm.suffix_sort import SuffixSorter

_MIN_REPEAT_LENGTH = 20
_BLOCK_BYTES = 1 << 19
_SPLIT_FANOUT = 11
_DOC_KEY_SCHEMA = "doc_id bigint, text_hash bigint"
# A run of windows is packed into one bigint: start position in the high 32 bits, exclusive end in the low 32 bits.
_RUNS_SCHEMA = f"{_DOC_KEY_SCHEMA}, run bigint"


def remove_repeats(
    docs: DataFrame, length: int = 200, bucket_pieces: int = 2_000
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. Matches are found in the original input and may overlap, but
    never span documents. For each row, returns `doc_id`, `n_bytes`, the maximal `removed` spans (`start`, exclusive
    `end`) and the `kept` UTF-8 bytes, which may be cut mid-character. Null text is treated as empty, text shorter
    than `length` is unchanged, and duplicate rows count as repeats. `bucket_pieces` limits the number of pieces per
    bucket and does not affect the result.
    """
    if length < _MIN_REPEAT_LENGTH:
        raise ValueError(f"length must be at least {_MIN_REPEAT_LENGTH} bytes")
    texts = docs.select(row_key(), text_or_empty().cast("binary").alias("text"))
    unique_anchor_runs = materialise(
        _group_runs_by_document(_find_unique_anchor_runs(texts, length)), "lone-anchors"
    )
    pieces = materialise(
        _deduplicate_pieces(texts.join(unique_anchor_runs, "key", "left"), length),
        "pieces",
    )
    unique_window_runs = _group_runs_by_document(
        _find_unique_window_runs(
            _split_oversized_buckets(pieces, length, bucket_pieces), length
        )
    )
    unique_runs = (
        unique_anchor_runs.union(unique_window_runs)
        .groupBy("key")
        .agg(flatten(collect_list("runs")).alias("runs"))
    )
    return _remove_repeated_windows(
        texts.join(materialise(unique_runs, "single-windows"), "key", "left"), length
    )


def _anchor_length(length: int) -> int:
    return 2 * length // 5


def _pieces(
    data: np.ndarray, offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Return each piece's row index, start and exclusive end window positions, and anchor position."""
    n_candidates = length - _anchor_length(length) + 1
    covered = 1
    minimizers = buffers.sliding_uint64(
        data
    ) * buffers.GOLDEN_RATIO_64 >> 32 << 32 | np.arange(len(data) + 1, dtype=np.uint64)
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        covered = covered + step
    starts = np.union1d(
        np.flatnonzero(buffers.flag_run_starts(minimizers)),
        offsets[offsets < len(data)],
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    ends = np.minimum(np.append(starts[1:], len(data)), offsets[rows + 1] - length + 1)
    non_empty = starts < ends
    return (
        rows[non_empty],
        starts[non_empty],
        ends[non_empty],
        (minimizers[starts[non_empty]] & 0xFFFFFFFF).astype(np.int64),
    )


def _find_unique_anchor_runs(texts: DataFrame, length: int) -> DataFrame:
    """Return the runs of pieces whose anchor hash is unique. Hash collisions only cause extra work downstream."""

    def hash_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text", 1 << 17):
            data, offsets = buffers.flatten_to_bytes(chunk["text"])
            rows, starts, ends, anchor_starts = _pieces(data, offsets, length)
            runs = (starts - offsets[rows]) << 32 | ends - offsets[rows]
            hashes = buffers.hash_spans(
                data, anchor_starts, np.full(len(anchor_starts), _anchor_length(length))
            ).view(np.int64)
            yield pa.record_batch(
                [*chunk["key"].take(rows).flatten(), runs, hashes],
                [*_parse_column_names(_RUNS_SCHEMA), "anchor"],
            )

    by_anchor = texts.mapInArrow(
        hash_anchors, f"{_RUNS_SCHEMA}, anchor bigint"
    ).groupBy("anchor")
    min_exprs = (F.min(name).alias(name) for name in _parse_column_names(_RUNS_SCHEMA))
    return by_anchor.agg(count("*").alias("copies"), *min_exprs).filter("copies = 1")


def _deduplicate_pieces(texts: DataFrame, length: int) -> DataFrame:
    """Deduplicate the pieces outside `runs`. The document key and `start` are only meaningful when `copies` is 1."""
    schema = f"{_DOC_KEY_SCHEMA}, start bigint, anchor_at bigint, piece binary"

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text", 1 << 17):
            data, offsets = buffers.flatten_to_bytes(chunk["text"])
            candidates = np.stack(_pieces(data, offsets, length))
            candidates = candidates[
                :,
                ~np.isin(
                    candidates[1], _unpack_runs(chunk["runs"], offsets)[0], kind="table"
                ),
            ]
            for batch_start in range(0, candidates.shape[1], 1 << 12):
                rows, starts, ends, anchor_starts = candidates[
                    :, batch_start : batch_start + (1 << 12)
                ]
                sizes = ends - starts + length - 1
                pieces = buffers.to_binary_array(
                    data[buffers.concat_ranges(starts, sizes)],
                    buffers.sizes_to_offsets(sizes),
                )
                doc_keys = chunk["key"].take(rows).flatten()
                yield pa.record_batch(
                    [*doc_keys, starts - offsets[rows], anchor_starts - starts, pieces],
                    _parse_column_names(schema),
                )

    anchor = substring("piece", col("anchor_at") + 1, lit(_anchor_length(length)))
    return _merged(
        texts.mapInArrow(extract_pieces, schema).withColumns(
            {"bucket": xxhash64(anchor), "copies": lit(1)}
        )
    )


def _merged(pieces: DataFrame) -> DataFrame:
    min_exprs = (F.min(name).alias(name) for name in ("doc_id", "text_hash", "start"))
    return pieces.groupBy("bucket", "piece", "anchor_at").agg(
        F.sum("copies").alias("copies"), *min_exprs
    )


def _split_oversized_buckets(
    pieces: DataFrame, length: int, bucket_pieces: int
) -> DataFrame:
    """Split buckets to at most `bucket_pieces` pieces each, preserving all windows and keeping equal ones together."""
    bounded_dfs = []
    width = length - _anchor_length(length) + 1
    while width > 1:
        oversized_buckets = materialise(
            pieces.groupBy("bucket").count().filter(col("count") > bucket_pieces),
            "overfull",
        )
        if oversized_buckets.isEmpty():
            break
        bounded_dfs.append(pieces.join(oversized_buckets, "bucket", "left_anti"))
        width = -(-width // _SPLIT_FANOUT)
        pieces = materialise(
            _split_by_anchor_offset(
                pieces.join(oversized_buckets, "bucket", "left_semi"), length, width
            ),
            "narrow-pieces",
        )
    return reduce(DataFrame.unionByName, bounded_dfs, pieces)


def _split_by_anchor_offset(pieces: DataFrame, length: int, width: int) -> DataFrame:
    """Split pieces by the anchor's offset within each window, in steps of `width`.

    The offset depends only on the window's bytes. Windows in the same step share all but `width - 1` bytes, and the
    shared bytes determine their new bucket.
    """
    anchor_offset = col("anchor_at")
    last_window = F.length("piece") - length
    steps = sequence(
        divide_truncated(anchor_offset - last_window, width),
        divide_truncated(anchor_offset, width),
    )
    shared_start = anchor_offset - col("step") * width
    first = greatest(shared_start - width + 1, lit(0))
    last = least(shared_start, last_window)
    split_columns = {
        "bucket": xxhash64(
            "step", substring("piece", shared_start + 1, lit(length - width + 1))
        ),
        "piece": substring("piece", first + 1, last - first + length),
        "start": col("start") + first,
        "anchor_at": anchor_offset - first,
    }
    return _merged(pieces.withColumn("step", explode(steps)).withColumns(split_columns))


def _find_unique_window_runs(pieces: DataFrame, length: int) -> DataFrame:
    def find_unique_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in buffers.iter_group_chunks(
            batches, "bucket", "piece", _BLOCK_BYTES
        ):
            data, offsets = buffers.flatten_to_bytes(block["piece"])
            window_counts = np.diff(offsets) - length + 1
            positions = buffers.concat_ranges(offsets[:-1], window_counts)
            windows = sliding_window_view(data, length)
            is_unique = np.zeros(len(data), bool)
            is_unique[positions] = np.repeat(
                block["copies"].to_numpy() == 1, window_counts
            )
            for suffixes in SuffixSorter(data).buckets(positions):
                sorted_windows = windows[suffixes].view(f"u{np.gcd(length, 8)}")
                duplicates = np.flatnonzero(
                    (sorted_windows[1:] == sorted_windows[:-1]).all(axis=1)
                )
                is_unique[suffixes[duplicates]] = is_unique[
                    suffixes[duplicates + 1]
                ] = False
            starts, ends = buffers.find_true_runs(is_unique)
            rows = np.searchsorted(offsets, starts, "right") - 1
            shift = block["start"].to_numpy()[rows] - offsets[rows]
            doc_keys = block.select(_parse_column_names(_DOC_KEY_SCHEMA)).take(rows)
            yield doc_keys.append_column(
                "run", pa.array((starts + shift) << 32 | ends + shift)
            )

    return (
        pieces.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(find_unique_runs, _RUNS_SCHEMA)
    )


def _group_runs_by_document(runs: DataFrame) -> DataFrame:
    """Collect each document's runs into a list. Runs never overlap, so the document length bounds the list size."""
    return runs.groupBy(struct(*_parse_column_names(_DOC_KEY_SCHEMA)).alias("key")).agg(
        collect_list("run").alias("runs")
    )


def _remove_repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary"

    def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text"):
            data, offsets = buffers.flatten_to_bytes(chunk["text"])
            is_window_start = _coverage_mask(
                offsets[:-1],
                np.maximum(offsets[1:] - length + 1, offsets[:-1]),
                len(data),
            )
            starts, ends = buffers.find_true_runs(
                is_window_start
                & ~_coverage_mask(*_unpack_runs(chunk["runs"], offsets), len(data))
            )
            rows = np.searchsorted(offsets, starts, "right") - 1
            ends = ends + length - 1
            is_new_span = buffers.flag_run_starts(rows) | (starts > np.roll(ends, 1))
            rows = rows[is_new_span]
            starts = starts[is_new_span]
            ends = ends[np.roll(is_new_span, -1)]

            span_offsets = np.searchsorted(rows, np.arange(len(offsets))).astype(
                np.int32
            )
            spans = pa.StructArray.from_arrays(
                [starts - offsets[rows], ends - offsets[rows]], ["start", "end"]
            )
            kept_offsets = (
                offsets - buffers.sizes_to_offsets(ends - starts)[span_offsets]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["key"].field("doc_id"),
                    "n_bytes": np.diff(offsets),
                    "removed": pa.ListArray.from_arrays(span_offsets, spans),
                    "kept": buffers.to_binary_array(
                        data[~_coverage_mask(starts, ends, len(data))], kept_offsets
                    ),
                }
            )

    return texts.mapInArrow(remove_spans, schema)


def _unpack_runs(
    runs: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack runs into sorted start and end positions within the concatenated text buffer."""
    packed = runs.flatten().to_numpy()
    shift = np.repeat(offsets[:-1], runs.value_lengths().fill_null(0).to_numpy())
    return np.sort((packed >> 32) + shift), np.sort((packed & 0xFFFFFFFF) + shift)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping ranges."""
    run_lengths = np.diff(
        np.stack([starts, ends], axis=1).ravel(), prepend=0, append=size
    )
    return np.repeat(np.arange(len(run_lengths)) % 2 == 1, run_lengths)


def _parse_column_names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(",")]
