"""Approximate nearest-neighbour search for peer symbols, by cosine similarity of their return series.

Symbols are clustered around learned centroids, as in an inverted file (IVF) index. The common market component is
removed first because it would concentrate all symbols in a few clusters. Each symbol is then compared by exact cosine
similarity with the members of its nearest clusters. The number of clusters to probe is calibrated against a
brute-force search for a sample of symbols. With roughly sqrt(n) clusters for n symbols, the fraction of pairs compared
falls as n grows. Series are assigned to blocks by their own cluster and store a bitmap of the clusters they probe,
which avoids replicating them per probe.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, pmod, row_number, size, xxhash64

from closebook.operators.matrices import (
    collect_distinct_days,
    decode_bitmaps,
    map_series,
    build_return_matrix,
    to_bitmaps,
)
from closebook.operators.returns import (
    get_inlier_returns,
    has_nonzero_return,
    collect_return_series,
)
from closebook.operators.tiles import Tile, block_size, compare_in_tiles, assign_blocks
from closebook.sources.scratch import checkpoint_dataframe

log = logging.getLogger(__name__)

MIN_RETURNS = 60
_KMEANS_ITERATIONS = 10


@dataclass(frozen=True)
class PeerSearchConfig:
    """Peer search settings. Every symbol is indexed and searched; sampling only affects index training and tuning.

    Centroids are fitted on at most `fitted_symbols`. Exact peers are computed for at most `trial_symbols`, and enough
    clusters are probed to reach the target `recall` on them. A task holds two blocks of at most `block_symbols`.
    """

    peers: int = 5
    min_similarity: float = 0.5
    recall: float = 0.97
    fitted_symbols: int = 10_000
    trial_symbols: int = 1_000
    block_symbols: int = 4_000


@dataclass(frozen=True)
class PeerIndex:
    """IVF index with unit-length centroids (`centres`) over `days`. Each symbol searches `probes` clusters."""

    days: np.ndarray
    centres: np.ndarray
    probes: int = 1

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return all cluster IDs for each vector, nearest first. A symbol is assigned to the first."""
        return np.argsort(-(vectors @ self.centres.T).round(12), axis=1, kind="stable")


def find_nearest_peers(
    raw: DataFrame, config: PeerSearchConfig = PeerSearchConfig()
) -> DataFrame:
    """Return up to `config.peers` peers per symbol, with their rank (`position`) and exact cosine `similarity`."""
    series = get_comparable_series(raw)
    if series.isEmpty():
        return raw.sparkSession.createDataFrame(
            [], "symbol string, peer string, position int, similarity double"
        )
    position = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("similarity"), "peer")
    )
    return (
        _find_candidate_peers(series, build_index(series, config), config)
        .select("symbol", "peer", position.alias("position"), "similarity")
        .filter(col("position") <= config.peers)
    )


def get_comparable_series(raw: DataFrame) -> DataFrame:
    """Return the series that have at least `MIN_RETURNS` inlier returns and are not all zero."""
    return checkpoint_dataframe(
        collect_return_series(get_inlier_returns(raw)).filter(
            (size("returns") >= MIN_RETURNS) & has_nonzero_return()
        )
    )


def build_index(series: DataFrame, config: PeerSearchConfig) -> PeerIndex:
    """Fit centroids with spherical k-means and calibrate the number of clusters to probe."""
    num_symbols = series.count()
    days = collect_distinct_days(series)
    vectors = _normalise_rows(
        build_return_matrix(
            _sample_series(series, num_symbols, config.fitted_symbols, "fit"), days
        )[0]
    )
    market_direction = _normalise_rows(vectors.sum(axis=0, keepdims=True))
    vectors = _normalise_rows(vectors - vectors @ market_direction.T @ market_direction)
    centroids = vectors[: math.ceil(math.sqrt(2 * num_symbols))].copy()
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, np.argmax(vectors @ centroids.T, axis=1), vectors)
        centroids = _normalise_rows(centroids)

    index = PeerIndex(days, centroids)
    required_probes = _compute_required_probes(
        series,
        _sample_series(series, num_symbols, config.trial_symbols, "trial"),
        index,
        config,
    )
    if len(required_probes):
        index = replace(
            index,
            probes=int(np.quantile(required_probes, config.recall, method="higher")),
        )
        log.info(
            "%d of %d cells hold %.3f of true peers",
            index.probes,
            len(centroids),
            np.mean(required_probes <= index.probes),
        )
    return index


def _sample_series(
    series: DataFrame, num_symbols: int, sample_size: int, seed: str
) -> pa.Table:
    uniform_hash = pmod(xxhash64("symbol", lit(seed)), lit(2**53)) / 2**53
    return (
        series.filter(
            uniform_hash < (sample_size + 5 * math.sqrt(sample_size) + 20) / num_symbols
        )
        .orderBy(uniform_hash)
        .limit(sample_size)
        .toArrow()
    )


def _compute_required_probes(
    series: DataFrame, sample: pa.Table, index: PeerIndex, config: PeerSearchConfig
) -> np.ndarray:
    """Return the number of probes needed to find each exact peer of each sampled symbol."""
    query_symbols = sample["symbol"].combine_chunks()
    queries = _normalise_rows(build_return_matrix(sample, index.days)[0])
    cluster_ranks = (np.argsort(index.nearest_cells(queries), axis=1) + 1).astype(
        np.int32
    )

    def find_top_peers_in_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = _normalise_rows(build_return_matrix(batch, index.days)[0])
        is_self_match = np.arange(len(query_symbols))[:, None] == np.asarray(
            pc.index_in(batch["symbol"], query_symbols).fill_null(-1)
        )
        cosines = np.where(is_self_match, -np.inf, queries @ vectors.T)
        top_idx = np.argsort(-cosines, axis=1)[:, : config.peers]
        query_idx, rank_idx = np.nonzero(
            np.take_along_axis(cosines, top_idx, axis=1) >= config.min_similarity
        )
        peer_idx = top_idx[query_idx, rank_idx]
        probe_depth = cluster_ranks[
            query_idx, index.nearest_cells(vectors)[peer_idx, 0]
        ]
        return pa.record_batch(
            {
                "query": query_idx,
                "similarity": cosines[query_idx, peer_idx],
                "depth": probe_depth,
            }
        )

    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("similarity"), "depth")
    )
    candidates = map_series(
        series, find_top_peers_in_batch, "query bigint, similarity double, depth int"
    ).withColumn("rank", rank)
    return np.asarray(candidates.filter(col("rank") <= config.peers).toArrow()["depth"])


def _find_candidate_peers(
    series: DataFrame, index: PeerIndex, config: PeerSearchConfig
) -> DataFrame:
    """Return each symbol's top peers per tile. Tile size is bounded regardless of cluster skew."""

    def assign_clusters(batch: pa.RecordBatch) -> pa.RecordBatch:
        clusters = index.nearest_cells(
            _normalise_rows(build_return_matrix(batch, index.days)[0])
        )
        probe_mask = np.zeros(clusters.shape, dtype=bool)
        np.put_along_axis(probe_mask, clusters[:, : index.probes], True, axis=1)
        return pa.record_batch(
            {
                "symbol": batch["symbol"],
                "home": clusters[:, 0],
                "probed": to_bitmaps(probe_mask),
            }
        )

    assignments = checkpoint_dataframe(
        map_series(series, assign_clusters, "symbol string, home bigint, probed binary")
    )
    auto_block_size = block_size(
        assignments.count(),
        len(index.days),
        series.sparkSession.sparkContext.defaultParallelism,
    )
    symbol_blocks = assign_blocks(
        assignments, ["home", "symbol"], min(config.block_symbols, auto_block_size)
    )
    cluster_ranges = symbol_blocks.groupBy("block").agg(
        F.min("home").alias("first"), F.max("home").alias("last")
    )
    min_ids, max_ids = map(
        np.asarray,
        cluster_ranges.toArrow().sort_by("block").select(["first", "last"]).columns,
    )

    def find_probed_blocks(rows: pa.Table) -> np.ndarray:
        clusters = np.flatnonzero(decode_bitmaps(rows["probed"]).any(axis=0))
        return np.flatnonzero(
            np.searchsorted(clusters, min_ids)
            < np.searchsorted(clusters, max_ids, "right")
        )

    return compare_in_tiles(
        series.join(symbol_blocks, "symbol"),
        len(min_ids),
        index.days,
        find_probed_blocks,
        lambda tile: [
            _find_top_peers_in_tile(tile, config.peers, config.min_similarity)
        ],
        "symbol string, peer string, similarity double",
    )


def _find_similar_pairs(
    tile: Tile, min_similarity: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield both indexes and the cosine of each distinct similar pair where one symbol probes the other's cluster."""
    vectors = _normalise_rows(tile.returns)
    cluster_ids = np.asarray(tile.details["home"])
    probe_mask = decode_bitmaps(tile.details["probed"])
    directions = [(tile.left, tile.right)] + (
        [] if tile.diagonal else [(tile.right, tile.left)]
    )
    for queries, candidates in directions:
        for cluster in np.unique(cluster_ids[candidates]):
            subtile = replace(
                tile,
                left=queries[probe_mask[queries, cluster]],
                right=candidates[cluster_ids[candidates] == cluster],
                diagonal=False,
            )
            cluster_vectors = vectors[subtile.right]
            for rows, _, _ in subtile.stripes():
                cosines = vectors[rows] @ cluster_vectors.T
                i, j = np.nonzero(cosines >= min_similarity)
                src, dst = rows[i], subtile.right[j]
                should_emit = (src < dst) | ~probe_mask[dst, cluster_ids[src]]
                yield src[should_emit], dst[should_emit], cosines[i, j][should_emit]


def _find_top_peers_in_tile(
    tile: Tile, max_peers: int, min_similarity: float
) -> pa.Table:
    symbol_idx = np.empty(0, dtype=int)
    peer_idx = np.empty(0, dtype=int)
    similarity = np.empty(0)
    for src, dst, cosines in _find_similar_pairs(tile, min_similarity):
        if not len(cosines):
            continue
        # Round away floating-point noise so identical series tie regardless of which tile computed them.
        rounded_cosines = np.minimum(cosines.round(13), 1)
        symbol_idx = np.concatenate([symbol_idx, src, dst])
        peer_idx = np.concatenate([peer_idx, dst, src])
        similarity = np.concatenate([similarity, rounded_cosines, rounded_cosines])
        order = np.lexsort((peer_idx, -similarity, symbol_idx))
        top_idx = order[
            np.arange(len(order))
            - np.searchsorted(symbol_idx[order], symbol_idx[order])
            < max_peers
        ]
        symbol_idx = symbol_idx[top_idx]
        peer_idx = peer_idx[top_idx]
        similarity = similarity[top_idx]
    return pa.table(
        {
            "symbol": tile.symbols.take(symbol_idx),
            "peer": tile.symbols.take(peer_idx),
            "similarity": similarity,
        }
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(
        np.linalg.norm(matrix, axis=1, keepdims=True), np.finfo(float).tiny
    )
