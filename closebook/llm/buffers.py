"""Helpers for processing text as flat byte buffers, chunked so that task memory is independent of partition size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, size: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of consecutive rows with about `size` bytes in `column`. Oversized values are never split."""
    for batch in batches:
        for start, end in split_by_weight(_sizes(batch[column]), size):
            yield batch.slice(start, end - start)


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Like `iter_chunks`, but never split a group. Rows must be sorted by `key`, with groups of bounded size."""
    pending = []
    for batch in iter_chunks(batches, column, size):
        keys = batch[key].to_numpy()
        last_group_start = int(np.argmax(keys == keys[-1]))
        if last_group_start or pending and pending[-1][key][-1].as_py() != keys[0]:
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)


def split_by_weight(
    weights: np.ndarray, target_weight: int
) -> Iterator[tuple[int, int]]:
    """Return consecutive index ranges that each total at most `target_weight`, not counting their last item."""
    chunk_ids = sizes_to_offsets(weights)[:-1] // target_weight
    return pairwise(
        [*np.flatnonzero(flag_run_starts(chunk_ids)).tolist(), len(weights)]
    )


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of a string array, which must not contain nulls."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting `flatten_to_bytes`. Offsets count elements of `data`, which may be multi-byte."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run index and position within that run, for contiguous runs of the given sizes."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indexes of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Read the eight bytes starting at each offset as a uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for 64-bit integers."""
    values = (values ^ values >> 30) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span."""
    blocks = sliding_uint64(data)
    hashes = (
        mix64(blocks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        + sizes.astype(np.uint64) * GOLDEN_RATIO_64
    )
    if len(long_spans := np.flatnonzero(sizes > 8)):
        tail_counts = (sizes[long_spans] - 1) // 8
        span_ids, block_indexes = enumerate_runs(tail_counts)
        span_ids = long_spans[span_ids]
        offsets = 8 * (block_indexes + 1)
        tail_blocks = (
            blocks[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_blocks + offsets.astype(np.uint64) * GOLDEN_RATIO_64),
            sizes_to_offsets(tail_counts)[:-1],
        )
    return hashes


def hash_words(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word (a run of `word_mask` bytes within one text) and return the hashes with per-text offsets."""
    starts, ends = find_true_runs(word_mask)
    text_boundaries = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    text_boundaries = text_boundaries[
        word_mask[text_boundaries - 1] & word_mask[text_boundaries]
    ]
    starts = np.insert(
        starts, np.searchsorted(starts, text_boundaries), text_boundaries
    )
    ends = np.insert(ends, np.searchsorted(ends, text_boundaries), text_boundaries)
    return hash_spans(data, starts, ends - starts), np.searchsorted(starts, offsets)


def hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the word n-grams of each text and return the hashes with per-text offsets.

    A text with fewer than `n` words yields a single hash of all its words, and a text with no words yields none.
    """
    word_counts = np.diff(offsets)
    ngram_counts = np.where(
        word_counts < n, np.minimum(word_counts, 1), word_counts - n + 1
    )
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n - 1), 0)
    starts = concat_ranges(
        offsets[:-1] + (n - 1) * np.arange(len(word_counts)), ngram_counts
    )
    hashes = padded[: len(padded) - n + 1]
    for shift in range(1, n):
        hashes = mix64(hashes) + padded[shift : shift + len(hashes)]
    return mix64(hashes[starts]), sizes_to_offsets(ngram_counts)


def _sizes(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy()
