"""Predefined queries that run each operator with its production settings on a full table from a Parquet directory.

The queries report counts and digests that can be compared across engines, while the operators return the actual texts,
spans and ids. `queries_sql` provides DuckDB equivalents for the columns that can be expressed in SQL.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    transform,
)

from closebook.llm import bpe
from closebook.llm.decontamination import find_leaks
from closebook.llm.extraction import extract_main_text, fit_block_labeller
from closebook.llm.frames import text_or_empty
from closebook.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from closebook.llm.personal_data import HIGH_CONFIDENCE_RECOGNIZERS, find_personal_data
from closebook.llm.quality import score_quality
from closebook.llm.repeated_text import remove_repeats
from closebook.llm.scoring import score_documents
from closebook.llm.sharding import assign_shards
from closebook.llm.token_counts import count_tokens
from closebook.llm.vocabulary import read_vocabulary


def read_table(spark: SparkSession, sf_dir: str, table: str = "documents") -> DataFrame:
    """Read the `documents`, `pages` or `benchmark` Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    pages = read_table(spark, sf_dir, "pages")
    return extract_main_text(pages, fit_block_labeller(pages))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using an 80% similarity threshold on four-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir), SimilarityConfig(shingle_words=4, percent=80)
    )


def quality_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, quality score and pass/fail result."""
    return score_quality(read_table(spark, sf_dir)).drop("votes")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return counts and a digest of each document's address, card and phone spans, plus a list of all its PII spans."""
    spans = col("spans")

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return find_personal_data(read_table(spark, sf_dir)).select(
        "doc_id",
        *(count_spans(recognizer.kind) for recognizer in HIGH_CONFIDENCE_RECOGNIZERS),
        sha2(
            format_spans(
                F.filter(
                    spans, lambda span: span["rank"] < len(HIGH_CONFIDENCE_RECOGNIZERS)
                )
            ),
            256,
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def repeats_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and return per-document removal counts and a digest of the remaining text."""
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, sf_dir), length=200).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens by greedy longest match against the default vocabulary."""
    return count_tokens(read_table(spark, sf_dir), read_vocabulary())


def token_round_trips(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, sf_dir), read_vocabulary(), packed=True, decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def shard_places(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by row count. Assignments may change if a ninth shard is added."""
    text_bytes = text_or_empty().cast("binary")
    size = (length(text_bytes) + 1).cast("bigint").alias("size")
    doc_metadata = read_table(spark, sf_dir).select(
        "doc_id", "source", size, crc32(text_bytes).alias("text_crc32")
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded_df = assign_shards(doc_metadata, shards=8)
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "source",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best-aligned benchmark item."""
    return find_leaks(read_table(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log probability, holding out 20% of documents from training by a hash of `doc_id`."""
    return score_documents(
        read_table(spark, sf_dir), crc32(col("doc_id").cast("string")) % 5 == 1
    )
