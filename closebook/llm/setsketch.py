"""SetSketch (Ertl, 2021): compact, mergeable sketches whose register match rate approximates Jaccard similarity."""

import numpy as np

from closebook.llm.buffers import GOLDEN_RATIO_64, mix64

# With these parameters, 16-bit registers support sets of up to 10^18 elements with a low collision probability.
_BASE = 1.001
_RATE = 20
_MAX_REGISTER_VALUE = 2**16 - 1
_MAX_POINTS_PER_BATCH = 64


def sketch(hashes: np.ndarray, sizes: np.ndarray, n_registers: int) -> np.ndarray:
    """Compute one row of registers per set. `hashes` holds the concatenated 64-bit element hashes of all sets.

    Each element seeds an ascending, exponentially spaced sequence of points, each assigned to a random register. A
    register stores the truncated negative logarithm of its minimum point. Sampling stops for an element once it exceeds
    every register minimum of its set, so a large set costs about one point per element. An empty set yields all zeros.
    """
    minima = np.full((len(sizes), n_registers), np.inf)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)
    last_points = np.zeros(len(hashes))
    n_drawn, batch_size = 0, 1
    while len(hashes):
        random_bits = mix64(
            hashes
            + GOLDEN_RATIO_64
            * np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)[:, None]
        )
        points = last_points - np.cumsum(
            np.log(((random_bits >> 32) + 0.5) / 2**32), axis=0
        )
        register_indices = ((random_bits & 0xFFFFFFFF) * n_registers >> 32).view(
            np.int64
        ) + set_ids * n_registers
        np.minimum.at(minima.ravel(), register_indices.ravel(), points.ravel())
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
        n_drawn = n_drawn + batch_size
        batch_size = min(2 * batch_size, _MAX_POINTS_PER_BATCH)
    register_values = np.floor(
        1 - np.log(minima / (_RATE * n_registers)) / np.log(_BASE)
    )
    return np.clip(register_values, 0, _MAX_REGISTER_VALUE).astype(np.uint16)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into a sketch of the union of their sets."""
    return np.maximum(left, right)


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each sketch into one LSH key per band of consecutive registers. Different bands get different keys."""
    keys = np.tile(
        mix64(np.arange(1, n_bands + 1, dtype=np.uint64)), (len(sketches), 1)
    )
    for register in np.moveaxis(sketches.reshape(len(sketches), n_bands, -1), 2, 0):
        keys = mix64(keys + register)
    return keys.view(np.int64)


def estimate_jaccard(
    query: np.ndarray,
    query_size: int,
    candidates: np.ndarray,
    candidate_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate the Jaccard similarity between a query set and each candidate by joint maximum likelihood.

    Let u and v be the two set sizes as fractions of their sum. A query register is larger with probability u - vJ,
    smaller with probability v - uJ, and otherwise equal. For a base near 1, the maximum-likelihood J is the root of a
    quadratic. Using the set sizes and comparison direction gives a tighter estimate than the register match rate.
    """
    frac_larger = (query > candidates).mean(axis=1)
    frac_smaller = (query < candidates).mean(axis=1)
    u = query_size / (query_size + candidate_sizes)
    v = candidate_sizes / (query_size + candidate_sizes)
    u_term = u * u * (1 - frac_larger)
    v_term = v * v * (1 - frac_smaller)
    return (
        u_term
        + v_term
        - np.sqrt(
            (u_term - v_term) ** 2 + 4 * frac_larger * frac_smaller * (u * v) ** 2
        )
    ) / (2 * u * v)
