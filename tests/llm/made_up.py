"""Helpers for generating synthetic test documents."""

import random

from pyspark.sql import DataFrame, SparkSession

# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "count",
    "votes",
    "words",
    "spans",
    "score",
    "position",
    "salt",
    "n_words",
    "root",
)


def documents(spark: SparkSession, texts, ids=None) -> DataFrame:
    """Create a multi-partition DataFrame of texts, with extra columns to expose name collisions."""
    rows = [
        (doc_id, text, *CONFLICTING_COLUMNS)
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return spark.createDataFrame(
        rows,
        ", ".join(
            [
                "doc_id bigint",
                "text string",
                *(f"{n} string" for n in CONFLICTING_COLUMNS),
            ]
        ),
    )


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id))


def words(count: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 9)))
        for _ in range(count)
    ]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences of random words interleaved with English stop words."""
    rng = random.Random(seed)
    tokens = words(n_words, seed)
    for i in range(0, n_words, 3):
        tokens[i] = rng.choice(["the", "of", "and", "to", "in", "with", "that"])
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(tokens))


def replace_random_words(text: str, n_words: int, seed: int) -> str:
    """Return the text with `n_words` randomly chosen words replaced."""
    tokens = text.split()
    for i, word in zip(
        random.Random(seed).sample(range(len(tokens)), n_words),
        words(n_words, -seed - 1_000_003),
    ):
        tokens[i] = word
    return " ".join(tokens)
