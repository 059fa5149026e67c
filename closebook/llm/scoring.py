"""Document likelihood scoring with a context-tree model and a unigram baseline, both trained on the corpus.

The first pass counts words and byte n-grams, and the second scores the documents. Both count tables grow with the
corpus, so only a bounded number of their most frequent entries are broadcast for local lookup. The remaining entries
are joined, which keeps hot keys out of the joins.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
)

from closebook.llm import buffers
from closebook.llm.context_tree import MAX_DEPTH, gram_probabilities
from closebook.llm.frames import materialise, text_or_empty

# End-of-text marker for both the word and byte models, also used to left-pad the context. Never occurs in a word.
_END_TOKEN = b"\n"
_MAX_PENDING_COUNTS = 1 << 19
_COUNT_SCHEMA = pa.schema(
    {"word": pa.binary(), "gram": pa.int64(), "seen": pa.int64(), "trained": pa.int64()}
)
_PARTIAL_SCORE_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_bytes bigint, n_known bigint,
word_log10 double, score double, rare_words array<binary>, rare_grams array<bigint>"""


def score_documents(
    docs: DataFrame, held_out: Column, depth: int = 4, broadcast_rows: int = 1 << 19
) -> DataFrame:
    """Score every row using models trained on the rows where `held_out` is not true.

    Text is split on ASCII whitespace, with A-Z lowercased and an end token appended. Returns for each row:

    - `score`: the log10 probability of the words, joined by single spaces and followed by the end token, under
      context-tree weighting with up to `depth` bytes of context. `bits_per_byte` is the equivalent code length.
    - `base_score`: the sum of log10((c + 0.5) / (N + 0.5 (V + 1))) over tokens, where c is the token's training
      count, N is the total number of training tokens (`train_tokens`) and V is the training vocabulary size.
    - `doc_id`, `held_out`, `n_tokens` and `n_known` (the number of tokens that also occur in the training data).

    Null or empty text yields only the end token. Duplicate rows each count in training. With no training rows, every
    bit has probability 0.5. `broadcast_rows` limits the size of each broadcast table and does not affect the result.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from 0 to {MAX_DEPTH}")
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = docs.select(col("doc_id").cast("bigint"), is_held_out, text_or_empty())
    counts = materialise(_count_words_and_ngrams(texts, depth), "counts")
    words = counts.where(col("word").isNotNull()).drop("gram")
    ngrams = counts.where(col("gram").isNotNull()).drop("word")
    ngrams = materialise(
        gram_probabilities(ngrams, depth).join(ngrams.drop("trained"), "gram"),
        "gram-probabilities",
    )
    train_tokens, vocab_size = words.agg(
        coalesce(F.sum("trained"), lit(0)), count_if(col("trained") > 0)
    ).first()

    partial_scores = _compute_partial_scores(
        texts,
        _collect_most_frequent(words, broadcast_rows),
        _collect_most_frequent(ngrams, broadcast_rows),
        depth,
    )
    partial_scores = materialise(
        partial_scores.withColumn("row", monotonically_increasing_id()),
        "partial-scores",
    )
    rare_words = partial_scores.select("row", explode("rare_words").alias("word")).join(
        words, "word"
    )
    rare_words = rare_words.groupBy("row").agg(
        count_if(col("trained") > 0).alias("more_known"),
        F.sum(log10(col("trained") + 0.5)).alias("more_words"),
    )
    rare_ngrams = partial_scores.select(
        "row", explode("rare_grams").alias("gram")
    ).join(ngrams, "gram")
    rare_ngrams = rare_ngrams.groupBy("row").agg(F.sum("log10").alias("more_grams"))
    joined_df = partial_scores.join(rare_words, "row", "left").join(
        rare_ngrams, "row", "left"
    )

    score = col("score") + col("more_grams")
    base_score = (
        col("word_log10")
        + col("more_words")
        - col("n_tokens") * log10(lit(train_tokens + (vocab_size + 1) / 2))
    )
    return joined_df.fillna(0, ["more_known", "more_words", "more_grams"]).select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + col("more_known")).alias("n_known"),
        lit(train_tokens).cast("bigint").alias("train_tokens"),
        base_score.alias("base_score"),
        score.alias("score"),
        (-score / np.log10(2) / col("n_bytes")).alias("bits_per_byte"),
    )


def _words(texts: pa.Array) -> list[list[bytes]]:
    return [text.lower().split() for text in texts.cast(pa.large_binary()).to_pylist()]


def _grams(texts: list[list[bytes]], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return one packed n-gram per byte of text, including end tokens, and the offsets that delimit the texts."""
    lines = [_END_TOKEN * depth + b" ".join(words) + _END_TOKEN for words in texts]
    sizes = np.array([len(line) for line in lines], np.int64)
    windows = buffers.sliding_uint64(np.frombuffer(b"".join(lines), np.uint8), ">")[:-1]
    boundary_indices = buffers.concat_ranges(
        np.cumsum(sizes) - depth, np.full(len(lines), depth)
    )
    return np.delete(windows >> 8 * (7 - depth), boundary_indices).view(
        np.int64
    ), buffers.sizes_to_offsets(sizes - depth)


class _PartialCounts:
    """Word and n-gram counts, pre-aggregated within a task before the shuffle."""

    def __init__(self, training: bool):
        self._training = training
        self._words = Counter()
        self._grams = []

    def __len__(self) -> int:
        return len(self._words) + sum(len(ngrams) for ngrams, _ in self._grams) // 8

    def add(self, texts: list[list[bytes]], depth: int) -> None:
        """Add the words and n-grams in `texts` to the running counts."""
        self._words.update(chain(*texts, repeat(_END_TOKEN, len(texts))))
        self._grams.append(np.unique(_grams(texts, depth)[0], return_counts=True))

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Yield the accumulated counts as record batches, then reset them."""
        if self._grams:
            ngrams, counts = map(np.concatenate, zip(*self._grams))
            totals = pd.Series(counts).groupby(ngrams, sort=False).sum()
            yield self._batch(
                pa.nulls(len(totals)), totals.index.to_numpy(), totals.to_numpy()
            )
            yield self._batch(
                list(self._words),
                pa.nulls(len(self._words)),
                np.fromiter(self._words.values(), int),
            )
        self._words, self._grams = Counter(), []

    def _batch(self, words, ngrams, counts: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            [words, ngrams, counts, counts * self._training], _COUNT_SCHEMA
        )


def _count_words_and_ngrams(texts: DataFrame, depth: int) -> DataFrame:
    """Count each distinct `word` and `gram` across all rows (`seen`) and across training rows (`trained`)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = {
            held_out: _PartialCounts(training=not held_out)
            for held_out in (False, True)
        }
        for chunk in buffers.iter_chunks(batches, "text"):
            for held_out, counter in counters.items():
                counter.add(
                    _words(
                        chunk["text"].filter(np.array(chunk["held_out"]) == held_out)
                    ),
                    depth,
                )
                if len(counter) > _MAX_PENDING_COUNTS:
                    yield from counter.drain()
        for counter in counters.values():
            yield from counter.drain()

    partial_counts = texts.drop("doc_id").mapInArrow(
        count_partition, "word binary, gram bigint, seen bigint, trained bigint"
    )
    return partial_counts.groupBy("word", "gram").agg(
        F.sum("seen").alias("seen"), F.sum("trained").alias("trained")
    )


def _collect_most_frequent(df: DataFrame, max_rows: int) -> pa.Table:
    """Collect up to `max_rows` rows with the highest `seen` counts, using a 256-bin histogram to avoid a sort."""
    frequency_bin = floor(4 * log2("seen"))
    min_bin, cumulative_rows = 256, 0
    for bin_id, count in sorted(
        df.groupBy(frequency_bin).count().take(256), reverse=True
    ):
        if (cumulative_rows := cumulative_rows + count) <= max_rows:
            min_bin = bin_id
    return df.where(frequency_bin >= min_bin).drop("seen").toArrow().combine_chunks()


def _compute_partial_scores(
    texts: DataFrame, words: pa.Table, ngrams: pa.Table, depth: int
) -> DataFrame:
    """Score each text against the broadcast `words` and `ngrams` tables, and list the entries not found in them."""
    broadcast_tables = texts.sparkSession.sparkContext.broadcast((words, ngrams))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_ngrams = broadcast_tables.value
        train_counts = dict(
            zip(
                common_words["word"].to_numpy(),
                common_words["trained"].to_numpy().tolist(),
            )
        )
        ngram_index = pd.Index(common_ngrams["gram"].to_numpy())
        ngram_log10 = np.append(common_ngrams["log10"].to_numpy(), 0.0)
        for chunk in buffers.iter_chunks(batches, "text"):
            word_lists = _words(chunk["text"])
            tokens = list(
                chain.from_iterable((*text, _END_TOKEN) for text in word_lists)
            )
            token_offsets = buffers.sizes_to_offsets(
                [len(text) + 1 for text in word_lists]
            )
            counts = np.fromiter(
                map(train_counts.get, tokens, repeat(-1)), np.int64, len(tokens)
            )
            chunk_ngrams, ngram_offsets = _grams(word_lists, depth)
            lookup_indices = ngram_index.get_indexer(chunk_ngrams)
            rare_word_indices, rare_ngram_indices = np.flatnonzero(
                counts < 0
            ), np.flatnonzero(lookup_indices < 0)
            rare_words = pa.array([tokens[i] for i in rare_word_indices], pa.binary())
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "n_tokens": np.diff(token_offsets),
                    "n_bytes": np.diff(ngram_offsets),
                    "n_known": np.add.reduceat(counts > 0, token_offsets[:-1]),
                    "word_log10": np.add.reduceat(
                        np.log10(np.where(counts < 0, 1, counts + 0.5)),
                        token_offsets[:-1],
                    ),
                    "score": np.add.reduceat(
                        ngram_log10[lookup_indices], ngram_offsets[:-1]
                    ),
                    "rare_words": _to_list_array(
                        rare_words, rare_word_indices, token_offsets
                    ),
                    "rare_grams": _to_list_array(
                        pa.array(chunk_ngrams[rare_ngram_indices]),
                        rare_ngram_indices,
                        ngram_offsets,
                    ),
                }
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)


def _to_list_array(
    values: pa.Array, positions: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.searchsorted(positions, offsets).astype(np.int32), values
    )
