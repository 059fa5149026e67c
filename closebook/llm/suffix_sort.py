"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

For any two positions, there is a shift smaller than `PERIOD` that moves both into the difference cover sample. Once
the sampled suffixes are ranked, two suffixes that share their first `PERIOD` bytes can be ordered by comparing two
ranks, regardless of their common prefix length. Only those ranks and one bucket of suffixes are held at a time.
"""

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from closebook.llm.buffers import sliding_uint64

PERIOD = 64
# Difference cover: every residue modulo 64 is the difference of two of these values.
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_RESIDUES = np.arange(PERIOD)
_ON_COVER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, COVER)
_COMMON_SHIFT = np.argmax(_ON_COVER[:, None] & _ON_COVER, axis=2).astype(np.uint8)
_COVER_SLOT = np.searchsorted(COVER, _RESIDUES)


class SuffixSorter:
    """Sorts arbitrary suffixes of a byte buffer. The difference cover sample is ranked on initialization."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        self._leads = sliding_uint64(data, ">")
        self._prefixes = sliding_window_view(
            np.concatenate([data, np.zeros(PERIOD, np.uint8)]), PERIOD
        )
        sample = (np.arange(0, len(data), PERIOD)[:, None] + COVER).ravel()
        order, is_group_start = self._by_prefix(sample[sample < len(data)])
        self._ranks = np.empty(len(order), np.int64)
        self._rank_sample(order, is_group_start)

    def buckets(
        self, positions: np.ndarray, size: int = 1 << 14
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of `positions` in buckets of roughly `size` suffixes.

        Suffixes with the same first eight bytes are always in the same bucket.
        """
        prefix_keys = self._leads[positions].astype(np.uint64)
        bucket_ids = np.searchsorted(
            np.unique(np.sort(prefix_keys)[size::size]), prefix_keys
        )
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            order, is_group_start = self._by_prefix(positions[bucket_ids == bucket_id])
            self._break_ties(order, is_group_start)
            yield order

    def _by_prefix(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions sorted by their first `PERIOD` bytes and a mask marking the start of each tie group."""
        prefixes = self._prefixes[positions]
        sort_indices = np.argsort(prefixes.view(f"S{PERIOD}").ravel())
        words = prefixes.view(np.uint64)[sort_indices]
        is_group_start = np.ones(len(sort_indices), bool)
        is_group_start[1:] = (words[1:] != words[:-1]).any(axis=1)
        return positions[sort_indices], is_group_start

    def _rank_sample(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Rank the sampled suffixes by prefix doubling.

        A sampled position remains in the cover when shifted by a multiple of the period.
        """
        tied = np.arange(len(order))
        prefix_length = PERIOD
        while len(tied):
            self._ranks[_sample_index(order[tied])] = np.maximum.accumulate(
                np.where(is_group_start[tied], tied, 0)
            )
            tied = _filter_tied(tied, is_group_start)
            _refine_groups(
                order, is_group_start, tied, self._rank(order[tied] + prefix_length)
            )
            prefix_length *= 2

    def _break_ties(self, order: np.ndarray, is_group_start: np.ndarray) -> None:
        """Quicksort all tie groups at once, comparing each suffix with its group's pivot in constant time."""
        tied = np.arange(len(order))
        while len(tied := _filter_tied(tied, is_group_start)):
            suffixes = order[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(suffixes[group_starts + group_sizes // 2], group_sizes)
            shift = _COMMON_SHIFT[suffixes % PERIOD, pivots % PERIOD]
            _refine_groups(
                order,
                is_group_start,
                tied,
                np.sign(self._rank(suffixes + shift) - self._rank(pivots + shift)),
            )

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the ranks of cover positions. Ranks past the buffer end are negative so shorter suffixes sort first."""
        sample_ranks = self._ranks.take(_sample_index(positions), mode="clip")
        return np.where(
            positions < self._size, sample_ranks, self._size - 1 - positions
        )


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(COVER) + _COVER_SLOT[positions % PERIOD]


def _filter_tied(indices: np.ndarray, is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups of two or more. `indices` must contain only complete groups."""
    start_mask = is_group_start[indices]
    return indices[~(start_mask & np.roll(start_mask, -1))]


def _refine_groups(
    order: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each tie group by `keys` in place, starting a new group wherever the key changes."""
    keys = (np.cumsum(is_group_start[tied]) << 34) + keys
    sort_indices = np.argsort(keys, kind="stable")
    order[tied] = order[tied[sort_indices]]
    is_group_start[tied[1:]] = np.diff(keys[sort_indices]) != 0
