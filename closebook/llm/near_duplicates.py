"""Near-duplicate detection using LSH over SetSketch bands, verified by exact Jaccard similarity on shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Representatives that share a band form a bucket. Buckets with the same minimum id (the leader) form a
   *neighbourhood*.
3. Each neighbourhood is split into blocks of bounded size. A task estimates and verifies the candidate pairs in a
   block, skips those already connected, and emits only spanning links. Nearly every neighbourhood fits in one block.
4. In multi-block neighbourhoods, only documents outside the largest connected component are compared across blocks,
   and only if enough of their shingles occur in other documents. This keeps the work linear for very large duplicate
   groups without dropping any candidate.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from closebook.llm import buffers, setsketch
from closebook.llm.frames import materialise, select_texts, row_struct
from closebook.operators.components import find_component_roots
from closebook.operators.skew import salted_join

_REGISTERS_PER_BAND = 5
# Skip verification when a pair's estimated similarity is more than this many standard errors below the threshold.
_ESTIMATE_MARGIN = 5.5
# Per-document overhead, in shingles, used when sizing blocks. Limits the number of very short documents per block.
_DOCUMENT_WEIGHT = 250
_SKETCH_SCHEMA = "doc_id bigint, set_id binary, n_shingles bigint, bands array<bigint>, registers binary, shingles binary"


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sizing parameters for near-duplicate detection.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A document's shingle set holds the 64-bit
    hashes of its distinct n-grams of `shingle_words` words, or of all its words if there are fewer. Two documents are
    linked if their Jaccard similarity is at least `percent` percent. The number of bands is chosen so that a pair
    exactly at the threshold is missed with probability at most `miss`. `block_shingles` limits how many shingles a
    task holds in memory at once.
    """

    shingle_words: int = 5
    percent: int = 80
    miss: float = 1e-6
    block_shingles: int = 500_000

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent < 100
            or not 0 < self.miss < 1
        ):
            raise ValueError(
                f"{self} needs a positive length, a percentage from 1 to 99 and a probability"
            )

    @property
    def bands(self) -> int:
        """The number of LSH bands."""
        return math.ceil(
            math.log(self.miss)
            / math.log(1 - (self.percent / 100) ** _REGISTERS_PER_BAND)
        )

    @property
    def registers(self) -> int:
        """The number of registers in a sketch."""
        return self.bands * _REGISTERS_PER_BAND

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified."""
        threshold = self.percent / 100
        return threshold - _ESTIMATE_MARGIN * math.sqrt(
            threshold * (1 - threshold) / self.registers
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)


def find_near_duplicate_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component of near-duplicates.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the component) and `kept` (whether `doc_id`
    equals `component_id`).

    Documents without words are never linked. Rows that share an id are treated as one document with the union of
    their links. Rows with a null id cannot be linked, so they are kept with a null `component_id`.
    """
    texts = select_texts(docs)
    sketches = materialise(
        _compute_sketches(texts, config, with_sets=False).drop("registers", "shingles"),
        "sketches",
    )
    linkable = sketches.filter(col("doc_id").isNotNull() & (col("n_shingles") > 0))
    distinct_sets = materialise(
        linkable.groupBy("set_id", "n_shingles", "bands").agg(
            F.min("doc_id").alias("doc_id")
        ),
        "distinct-sets",
    )
    representatives = distinct_sets.select("set_id", col("doc_id").alias("other"))
    exact_matches = salted_join(
        linkable.select("set_id", "doc_id"),
        representatives,
        ["set_id"],
        "inner",
        ["doc_id"],
    )

    members = _build_neighbourhoods(distinct_sets, config)
    candidates = texts.join(members.select("doc_id"), "doc_id", "left_semi")
    full_sets = materialise(
        _compute_sketches(candidates, config, with_sets=True)
        .filter("n_shingles > 0")
        .distinct(),
        "full-sets",
    )
    links = _find_verified_links(_build_intra_block_tiles(members), full_sets, config)
    roots = find_component_roots(links.union(exact_matches.select("doc_id", "other")))
    if (
        tiles := _build_unresolved_tiles(members, roots, full_sets, config)
    ) is not None:
        roots = find_component_roots(
            roots.union(_find_verified_links(tiles, full_sets, config))
        )

    components = _with_component(sketches.select("doc_id", "n_shingles"), roots)
    return components.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group.

    Rows that share an id are deduplicated to one. All rows with a null id are kept.
    """
    duplicate_ids = (
        find_near_duplicate_groups(docs, config)
        .groupBy("doc_id", "kept")
        .count()
        .filter(col("doc_id").isNotNull() & (~col("kept") | (col("count") > 1)))
    )
    duplicate_ids = materialise(duplicate_ids, "fates")
    rows = docs.select("doc_id", "text", row_struct())
    deduplicated = rows.join(duplicate_ids, "doc_id", "left_anti").select("row")
    if not (repeated_ids := duplicate_ids.filter("kept")).isEmpty():
        first_row = min_by("row", struct("text")).alias("row")
        rows_by_id = rows.join(repeated_ids, "doc_id", "left_semi").groupBy(
            struct("doc_id")
        )
        deduplicated = deduplicated.union(rows_by_id.agg(first_row).select("row"))
    return deduplicated.select("row.*")


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the offsets that delimit the texts."""
    data, offsets = buffers.flatten_to_bytes(pc.ascii_lower(texts))
    words = buffers.hash_words(data, offsets, (data != 32) & (data - np.uint8(9) > 4))
    shingles, offsets = buffers.hash_ngrams(*words, shingle_words)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_distinct = buffers.flag_run_starts(shingles)
    is_distinct[offsets[offsets < len(shingles)]] = True
    return shingles[is_distinct], buffers.sizes_to_offsets(is_distinct)[offsets]


def _compute_sketches(
    texts: DataFrame, config: SimilarityConfig, with_sets: bool
) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text", 1 << 19):
            shingles, offsets = build_shingle_sets(chunk["text"], config.shingle_words)
            registers = setsketch.sketch(shingles, np.diff(offsets), config.registers)
            row_offsets = np.arange(len(chunk) + 1, dtype=np.int32)
            band_keys = setsketch.compute_band_keys(registers, config.bands)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "set_id": [
                        hashlib.sha256(shingles[start:end]).digest()[:16]
                        for start, end in pairwise(offsets)
                    ],
                    "n_shingles": np.diff(offsets),
                    "bands": pa.ListArray.from_arrays(
                        row_offsets * config.bands, band_keys.ravel()
                    ),
                    "registers": buffers.to_binary_array(
                        registers.ravel(), row_offsets * config.registers
                    ),
                    "shingles": buffers.to_binary_array(
                        shingles, offsets if with_sets else np.zeros_like(offsets)
                    ),
                }
            )

    return texts.mapInArrow(sketch_batches, _SKETCH_SCHEMA)


def _build_neighbourhoods(
    distinct_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return one row per `leader` and `doc_id` that share a bucket, with the `block` index and count of `blocks`."""
    buckets = distinct_sets.select(
        "doc_id", "n_shingles", explode("bands").alias("bucket")
    )
    bucket_stats = buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    leaders = materialise(bucket_stats.filter("size > 1").drop("size"), "leaders")
    members = (
        salted_join(buckets, leaders, ["bucket"], "inner", ["doc_id"])
        .drop("bucket")
        .distinct()
    )
    return _assign_blocks(materialise(members, "members"), config)


def _assign_blocks(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    total_weight = F.sum(
        least(col("n_shingles") + _DOCUMENT_WEIGHT, lit(config.block_shingles // 2))
    )
    block_counts = members.groupBy("leader").agg(
        ceil(total_weight / config.block_shingles).alias("blocks")
    )
    joined = salted_join(
        members,
        materialise(block_counts.filter("blocks > 1"), "block-counts"),
        ["leader"],
        "left",
        ["doc_id"],
    )
    return joined.fillna({"blocks": 1}).withColumn(
        "block", pmod(xxhash64("leader", "doc_id"), "blocks")
    )


def _index_sequence(count_column: str) -> Column:
    return sequence(lit(0).cast("bigint"), col(count_column) - 1)


def _build_intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one comparison tile per block, replicating the leader to each so duplicates connect across blocks."""
    blocks = when(col("doc_id") == col("leader"), _index_sequence("blocks")).otherwise(
        array("block")
    )
    return members.withColumn("block", explode(blocks)).select(
        xxhash64("leader", "block").alias("tile"),
        "doc_id",
        col("doc_id").alias("component_id"),
    )


def _build_unresolved_tiles(
    members: DataFrame, roots: DataFrame, full_sets: DataFrame, config: SimilarityConfig
) -> DataFrame | None:
    """Build tiles comparing documents outside a multi-block neighbourhood's largest component with all its blocks.

    Returns None if no such document could reach the similarity threshold.
    """
    split_members = materialise(
        _with_component(members.filter("blocks > 1"), roots), "crowded"
    )
    largest_components = (
        split_members.groupBy("leader", "component_id")
        .agg(count("*").alias("size"), F.min("n_shingles").alias("fewest"))
        .groupBy("leader")
        .agg(
            F.max(struct("size", "component_id"))["component_id"].alias("main"),
            F.min("fewest").alias("fewest"),
        )
    )
    joined = salted_join(
        split_members,
        materialise(largest_components, "main-groups"),
        ["leader"],
        "inner",
        ["doc_id"],
    )
    unresolved = joined.filter(col("component_id") != col("main"))
    if unresolved.isEmpty():
        return None

    exclusive_counts = _count_exclusive_shingles(
        full_sets.join(split_members.select("doc_id"), "doc_id", "left_semi")
    )
    max_intersection = col("n_shingles") - coalesce("private", lit(0))
    min_union = col("n_shingles") + greatest(col("fewest") - max_intersection, lit(0))
    candidates = materialise(
        unresolved.join(exclusive_counts, ["doc_id", "n_shingles"], "left")
        .filter(100 * max_intersection >= config.percent * min_union)
        .select(
            "leader",
            "doc_id",
            "n_shingles",
            "component_id",
            col("blocks").alias("member_blocks"),
        ),
        "outsiders",
    )
    if candidates.isEmpty():
        return None

    probes = _assign_blocks(candidates, config).withColumnsRenamed(
        {"block": "party", "blocks": "parties"}
    )
    targets = salted_join(
        split_members,
        probes.select("leader", "parties").distinct(),
        ["leader"],
        "inner",
        ["doc_id"],
    )
    tile_columns = (
        xxhash64("leader", "block", "party").alias("tile"),
        "doc_id",
        "component_id",
    )
    probes = probes.withColumn(
        "block", explode(_index_sequence("member_blocks"))
    ).select(*tile_columns)
    return probes.union(
        targets.withColumn("party", explode(_index_sequence("parties"))).select(
            *tile_columns
        )
    )


def _count_exclusive_shingles(full_sets: DataFrame) -> DataFrame:
    """Count the shingles that occur in no other input set, as column `private` per `doc_id` and `n_shingles`."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "shingles"):
            data, offsets = buffers.flatten_to_bytes(chunk["shingles"])
            owner_ids = np.repeat(chunk["owner"].to_numpy(), np.diff(offsets) // 8)
            yield pa.record_batch({"owner": owner_ids, "shingle": data.view(np.int64)})

    indexed_sets = full_sets.select(
        monotonically_increasing_id().alias("owner"), "doc_id", "n_shingles", "shingles"
    )
    indexed_sets = materialise(indexed_sets, "crowded-sets")
    exclusive_counts = (
        indexed_sets.select("owner", "shingles")
        .mapInArrow(explode_shingles, "owner bigint, shingle bigint")
        .groupBy("shingle")
        .agg(count("*").alias("sets"), F.min("owner").alias("owner"))
        .filter("sets = 1")
        .groupBy("owner")
        .count()
    )
    min_count = F.min(coalesce("count", lit(0))).alias("private")
    return (
        indexed_sets.join(exclusive_counts, "owner", "left")
        .groupBy("doc_id", "n_shingles")
        .agg(min_count)
    )


def _find_verified_links(
    tiles: DataFrame, full_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_group_chunks(batches, "tile", "shingles", 1 << 20):
            tile_starts = np.flatnonzero(
                buffers.flag_run_starts(chunk["tile"].to_numpy())
            )
            tiles = (
                chunk.slice(start, end - start)
                for start, end in pairwise([*tile_starts, len(chunk)])
            )
            links = np.array(
                [link for tile in tiles for link in _find_spanning_links(tile, config)],
                np.int64,
            )
            yield pa.record_batch(list(links.reshape(-1, 2).T), ["doc_id", "other"])

    partitioned = (
        tiles.join(full_sets.drop("set_id"), "doc_id")
        .repartition("tile")
        .sortWithinPartitions("tile", "doc_id")
    )
    return partitioned.mapInArrow(find_links, "doc_id bigint, other bigint")


def _find_spanning_links(
    tile: pa.RecordBatch, config: SimilarityConfig
) -> set[tuple[int, int]]:
    """Link each component in a tile to the minimum component id reachable through verified pairs."""
    component_ids = tile["component_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    bands = tile["bands"].flatten().to_numpy().reshape(len(tile), -1)
    registers = (
        buffers.flatten_to_bytes(tile["registers"])[0]
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    shingle_sets = [
        np.frombuffer(shingles, np.uint64) for shingles in tile["shingles"].to_pylist()
    ]
    roots = component_ids.copy()
    for row in range(1, len(tile)):
        unconnected = np.flatnonzero(roots[:row] != roots[row])
        if not len(
            candidates := unconnected[(bands[unconnected] == bands[row]).any(axis=1)]
        ):
            continue
        estimates = setsketch.estimate_jaccard(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            np.argsort(-estimates)[
                : np.count_nonzero(estimates >= config.least_estimate)
            ]
        ]
        while len(candidates):
            best, candidates = candidates[0], candidates[1:]
            if config.links(shingle_sets[row], shingle_sets[best]):
                min_root, max_root = sorted((roots[row], roots[best]))
                roots[roots == max_root] = min_root
                candidates = candidates[roots[candidates] != min_root]
    return {
        (component, root)
        for component, root in zip(component_ids.tolist(), roots.tolist())
        if component != root
    }


def _with_component(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return joined.withColumn("component_id", coalesce("root", "doc_id")).drop("root")
