"""Detect exact and near-duplicate benchmark items in training documents using seed-and-extend alignment.

Items are split into overlapping segments of bounded length. A segment's seeds are its rare word trigrams. Rarity is
estimated from corpus unigram frequencies, so an item stays detectable however often it has leaked. The passages
around seed hits are joined to the segments, and each pair is scored by word-level Smith-Waterman alignment. Only two
fixed-size lookup tables are broadcast, regardless of corpus and benchmark size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    count_distinct,
    explode,
    lit,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    struct,
)

from closebook.llm import buffers
from closebook.llm.frames import (
    ROW_KEY_SCHEMA,
    row_key,
    materialise,
    text_or_empty,
    row_struct,
)
from closebook.operators.skew import salted_join

MATCH, MISMATCH, GAP = 2, -1, -1

_SEED_WORDS = 3
_SEGMENT_WORDS = 64
# A passage is a fixed-size cell of the document, plus a margin on each side to fit a segment and insertions.
_CELL_WORDS, _MARGIN_WORDS = 64, 96
_COUNTER_BITS, _FILTER_BITS = 18, 26
_PAIR_BATCH_SIZE = 512
# Matches a Chinese or Japanese character (these languages do not separate words with spaces) or punctuation mark.
_CJK_PATTERN = r"([\p{Han}\p{Hiragana}\p{Katakana}])|[\x{3000}-\x{303F}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}]"


@dataclass(frozen=True)
class LeakDetectionConfig:
    """Thresholds for selecting seeds and classifying alignments as leaks.

    A trigram is a seed if its total word surprisal is at least `seed_bits`, or if it is in the rarest quartile of its
    segment. An alignment is a leak if it scores at least as much as `sure_words` matching words, or if it reaches both
    the `similarity` fraction of the segment's maximum score and the score of `fewest_words` matching words. Shorter
    items are inconclusive and are never reported.
    """

    seed_bits: float = 26
    similarity: float = 0.5
    sure_words: int = 13
    fewest_words: int = 6


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Return a contamination report with one row per input row.

    The columns are `doc_id`, `contaminated`, `n_items` matched, and the best match's `item_id`, `score` and
    `similarity`. Score ties are broken by the lowest id. A clean document has a null `item_id` and scores 0.

    `benchmark` must have `item_id` and `text`. Case and punctuation are ignored. Null and empty texts on either side
    match nothing, and neither does an empty benchmark. Items that share an id count once. Each Chinese or Japanese
    character counts as a word.
    """
    best_match = F.min(
        struct(-col("score"), "item_id", -col("similarity"), "score", "similarity")
    ).alias("best")
    leaks = _find_leak_matches(docs, benchmark, config).groupBy("key")
    leaks = materialise(
        leaks.agg(count_distinct(struct("item_id")).alias("n_items"), best_match),
        "leaks",
    )
    report = docs.select(row_key()).join(leaks, "key", "left")
    contaminated = col("n_items").isNotNull().alias("contaminated")
    report = report.select(
        "key.doc_id",
        contaminated,
        "n_items",
        "best.item_id",
        "best.score",
        "best.similarity",
    )
    return report.fillna(0, ["n_items", "score", "similarity"])


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakDetectionConfig = LeakDetectionConfig(),
) -> DataFrame:
    """Drop the rows that `find_leaks` would flag as contaminated."""
    leaks = materialise(
        _find_leak_matches(docs, benchmark, config).select("key").distinct(), "leaks"
    )
    return (
        docs.select(row_key(), row_struct())
        .join(leaks, "key", "left_anti")
        .select("row.*")
    )


def compute_alignment_scores(queries: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Return the best local alignment score of each row of `queries` against the same row of `passages`.

    The computation is vectorised across pairs, one query word at a time. With a linear gap penalty, the gaps along a
    row of the score matrix reduce to a running maximum.
    """
    gap_penalties = (-GAP * np.arange(passages.shape[1])).astype(np.int16)[:, None]
    score_row = np.zeros((passages.shape[1] + 1, len(passages)), np.int16)
    best_scores = np.zeros(len(passages), np.int16)
    passages = np.ascontiguousarray(passages.T)
    for words in queries.T:
        diagonal_scores = score_row[:-1] + np.where(
            passages == words, np.int16(MATCH), np.int16(MISMATCH)
        )
        candidate_scores = np.maximum(
            np.maximum(diagonal_scores, score_row[1:] + GAP), 0
        )
        score_row[1:] = (
            np.maximum.accumulate(candidate_scores + gap_penalties, axis=0)
            - gap_penalties
        )
        best_scores = np.maximum(best_scores, score_row.max(axis=0))
    return best_scores


def _find_leak_matches(
    docs: DataFrame, benchmark: DataFrame, config: LeakDetectionConfig
) -> DataFrame:
    texts = docs.select(row_key(), text_or_empty())
    items = benchmark.select(col("item_id").cast("bigint"), text_or_empty()).distinct()
    segments = _with_unique_id(
        _segment_items(items, _compute_word_surprisal(texts), config.seed_bits),
        "segment",
    )
    seeds = segments.select("segment", explode("seeds").alias("seed"))
    passages = _with_unique_id(
        _find_candidate_passages(texts, _build_seed_filter(seeds)), "passage"
    )

    hits = passages.select("passage", explode("seeds").alias("seed"))
    pairs = materialise(
        salted_join(hits, seeds, ["seed"], "inner", ["passage"])
        .drop("seed")
        .distinct(),
        "seeded-pairs",
    )
    pairs = salted_join(
        pairs, segments.drop("seeds"), ["segment"], "inner", ["passage"]
    )
    alignments = _align_pairs(pairs.join(passages.drop("seeds"), "passage"))

    score_in_words = col("score") / MATCH
    is_similar = (col("similarity") >= config.similarity) & (
        score_in_words >= config.fewest_words
    )
    return alignments.filter(is_similar | (score_in_words >= config.sure_words))


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    return materialise(df.withColumn(id_col, monotonically_increasing_id()), id_col)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lower-cased words, splitting on whitespace and on ASCII, Latin-1 and general punctuation."""
    data, offsets = buffers.flatten_to_bytes(
        pc.replace_substring_regex(pc.utf8_lower(texts), _CJK_PATTERN, r" \1 ")
    )
    in_word = (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )
    latin_starts = np.flatnonzero(data[:-1] == 0xC2)
    general_starts = np.flatnonzero(data[:-2] == 0xE2)
    in_word[latin_starts[:, None] + np.arange(2)] = False
    in_word[
        general_starts[data[general_starts + 1] == 0x80][:, None] + np.arange(3)
    ] = False
    return buffers.hash_words(data, offsets, in_word)


def _top_bits(hashes: np.ndarray, n_bits: int) -> np.ndarray:
    return (hashes >> 64 - n_bits).view(np.int64)


def _compute_word_surprisal(texts: DataFrame) -> np.ndarray:
    """Estimate surprisal in bits from corpus word counts, indexed by the top bits of each word's hash."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _COUNTER_BITS, np.int64)
        for chunk in buffers.iter_chunks(batches, "text", 1 << 19):
            np.add.at(counts, _top_bits(_words(chunk["text"])[0], _COUNTER_BITS), 1)
        yield pa.record_batch(
            {"counter": np.flatnonzero(counts), "words": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "counter bigint, words bigint"
    )
    total_counts = (
        partial_counts.groupBy("counter").agg(F.sum("words").alias("words")).toArrow()
    )
    counts = np.ones(1 << _COUNTER_BITS)
    counts[total_counts["counter"].to_numpy()] += total_counts["words"].to_numpy()
    return np.log2(counts.sum() / counts).astype(np.float32)


def _segment_items(
    items: DataFrame, surprisal: np.ndarray, seed_bits: float
) -> DataFrame:
    def iter_segments(words: np.ndarray) -> Iterator[tuple[bytes, np.ndarray]]:
        last_start = max(len(words) - _SEGMENT_WORDS, 0)
        for start in [*range(0, last_start, _SEGMENT_WORDS // 2), last_start]:
            segment = words[start : start + _SEGMENT_WORDS]
            ngrams, _ = buffers.hash_ngrams(
                segment, np.array([0, len(segment)]), _SEED_WORDS
            )
            ngram_surprisal = np.convolve(
                surprisal[_top_bits(segment, _COUNTER_BITS)],
                np.ones(_SEED_WORDS),
                "valid",
            )
            is_rare = ngram_surprisal >= min(
                seed_bits, np.sort(ngram_surprisal)[3 * len(ngram_surprisal) // 4]
            )
            yield segment.tobytes(), np.unique(ngrams[is_rare]).view(np.int64)

    def segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text"):
            words, offsets = _words(chunk["text"])
            item_words, eligible_rows = np.split(words, offsets[1:-1]), np.flatnonzero(
                np.diff(offsets) >= _SEED_WORDS
            )
            segments = [
                (row, *segment)
                for row in eligible_rows
                for segment in iter_segments(item_words[row])
            ]
            if segments:
                rows, queries, seeds = map(list, zip(*segments))
                yield pa.record_batch(
                    {
                        "item_id": chunk["item_id"].take(rows),
                        "query": queries,
                        "seeds": seeds,
                    }
                )

    return items.mapInArrow(
        segment_batches, "item_id bigint, query binary, seeds array<bigint>"
    )


def _build_seed_filter(seeds: DataFrame) -> np.ndarray:
    """Build a single-hash Bloom filter of the seeds. With more seeds, more false positives reach the join."""
    bit_index = shiftrightunsigned("seed", 64 - _FILTER_BITS).cast("int")
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index % 64)
    slot_masks = (
        seeds.groupBy(shiftright(bit_index, 6).alias("slot"))
        .agg(bit_or(mask).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(1 << _FILTER_BITS - 6, np.int64)
    bitset[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return bitset


def _find_candidate_passages(texts: DataFrame, seed_filter: np.ndarray) -> DataFrame:
    broadcast_filter = texts.sparkSession.sparkContext.broadcast(seed_filter)

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "text", 1 << 19):
            words, offsets = _words(chunk["text"])
            ngrams, ngram_offsets = buffers.hash_ngrams(words, offsets, _SEED_WORDS)
            bit_indices = _top_bits(ngrams, _FILTER_BITS)
            hits = np.flatnonzero(
                broadcast_filter.value[bit_indices >> 6] >> (bit_indices & 63) & 1
            )
            rows = np.searchsorted(ngram_offsets, hits, "right") - 1
            cell_starts = (
                offsets[rows]
                + (hits - ngram_offsets[rows]) // _CELL_WORDS * _CELL_WORDS
            )
            first_hits = np.flatnonzero(buffers.flag_run_starts(cell_starts))
            rows = rows[first_hits]
            cell_starts = cell_starts[first_hits]
            starts = np.maximum(cell_starts - _MARGIN_WORDS, offsets[rows])
            sizes = (
                np.minimum(cell_starts + _CELL_WORDS + _MARGIN_WORDS, offsets[rows + 1])
                - starts
            )
            seed_offsets = np.append(first_hits, len(hits)).astype(np.int32)
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(rows),
                    "words": buffers.to_binary_array(
                        words[buffers.concat_ranges(starts, sizes)],
                        buffers.sizes_to_offsets(sizes),
                    ),
                    "seeds": pa.ListArray.from_arrays(
                        seed_offsets, ngrams[hits].view(np.int64)
                    ),
                }
            )

    return texts.mapInArrow(
        scan_batches, f"{ROW_KEY_SCHEMA}, words binary, seeds array<bigint>"
    )


def _align_pairs(pairs: DataFrame) -> DataFrame:
    def pad_sequences(
        column: pa.Array, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = buffers.flatten_to_bytes(column)
        sizes = np.diff(offsets) // 8
        words = np.full((len(sizes), sizes.max()), pad_value, np.uint64)
        words[np.arange(sizes.max()) < sizes[:, None]] = data.view(np.uint64)
        return words, sizes

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _PAIR_BATCH_SIZE):
                chunk = batch.slice(start, _PAIR_BATCH_SIZE)
                queries, sizes = pad_sequences(chunk["query"], 0)
                scores = compute_alignment_scores(
                    queries, pad_sequences(chunk["words"], 1)[0]
                ).astype(np.int64)
                similarity = scores / (MATCH * sizes)
                yield pa.record_batch(
                    {
                        "key": chunk["key"],
                        "item_id": chunk["item_id"],
                        "score": scores,
                        "similarity": similarity,
                    }
                )

    return pairs.mapInArrow(
        align_batches,
        f"{ROW_KEY_SCHEMA}, item_id bigint, score bigint, similarity double",
    )
