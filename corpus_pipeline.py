"""Corpus pipeline: quality filtering, near-duplicate removal, decontamination, PII masking and tokenization.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last return the
columns of `documents`. The first stage drops null and empty texts, and empty input produces empty output.
Part of `closebook.llm`, whose operators document how each stage handles edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2

from closebook.llm import bpe
from closebook.llm.decontamination import drop_leaks
from closebook.llm.frames import materialise
from closebook.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from closebook.llm.personal_data import mask_personal_data
from closebook.llm.quality import drop_poor_quality
from closebook.llm.queries import read_table
from closebook.llm.vocabulary import read_vocabulary


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return drop_poor_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster, linked by 80% similarity of five-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an exact or edited copy of a `benchmark` item."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII in every document and set `n_chars` to the length of the masked text."""
    return mask_personal_data(docs).withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, token `ids` and the SHA-256 of the decoded text."""
    encoded_df = bpe.encode(docs, read_vocabulary(), decoded=True)
    return encoded_df.select(
        "doc_id", "n_tokens", "ids", sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_people),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to `documents`, materializing each stage's output in shared scratch storage."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
