"""Tests for context-tree weighting and the unigram baseline."""

import math
from zlib import crc32

import duckdb
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from closebook.llm import queries, queries_sql
from closebook.llm.context_tree import gram_probabilities
from closebook.llm.scoring import score_documents
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import collect_sorted_by_id, documents, generate_prose

TEXTS = [
    None,
    "",
    " \n",
    "The  cat\tsat",
    "the cat sat",
    "É😀 \0",
    "ab " * 80,
    *(generate_prose(25, n) for n in range(5)),
]


@pytest.mark.parametrize("depth, broadcast_rows", [(0, 1_000), (2, 0), (4, 40)])
def test_scores_match_recursive_definition(spark, depth, broadcast_rows):
    scored = collect_sorted_by_id(
        score_documents(
            documents(spark, TEXTS), col("doc_id") % 3 == 2, depth, broadcast_rows
        )
    )
    train_texts = [text for doc_id, text in enumerate(TEXTS) if doc_id % 3 != 2]
    tree = brute_force.ContextTree(train_texts, depth)
    assert [row.score for row in scored] == pytest.approx(
        list(map(tree.log10, TEXTS)), rel=1e-7
    )

    train_tokens = [
        token
        for text in train_texts
        for token in [*brute_force.split_words(text, lower=True), None]
    ]
    for row, text in zip(scored, TEXTS):
        counts = [
            train_tokens.count(token)
            for token in [*brute_force.split_words(text, lower=True), None]
        ]
        baseline = sum(
            math.log10(
                (count + 0.5) / (len(train_tokens) + 0.5 * (len(set(train_tokens)) + 1))
            )
            for count in counts
        )
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(counts),
            sum(map(bool, counts)),
            len(train_tokens),
        )
        assert row.base_score == pytest.approx(baseline)


def test_next_byte_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    rows = [
        (context << 8 | byte, (byte * context) % 7 * (context < 3))
        for context in (1, 2, 3)
        for byte in range(256)
    ]
    probs = gram_probabilities(
        spark.createDataFrame(rows, "gram bigint, trained bigint"), depth=1
    ).toPandas()
    assert (10**probs.log10).groupby(
        probs.gram // 256
    ).sum().tolist() == pytest.approx([1, 1, 1])


def test_untrained_model_scores_eight_bits_per_byte_on_long_duplicate_and_null_id_rows(
    spark,
):
    docs = documents(spark, ["a b", "a b", "long text " * 300_000], [1, 1, None])
    scored = collect_sorted_by_id(score_documents(docs, lit(True), depth=1))
    assert [(row.doc_id, row.n_tokens, row.n_known) for row in scored] == [
        (1, 3, 0),
        (1, 3, 0),
        (None, 600_001, 0),
    ]
    assert [row.bits_per_byte for row in scored] == pytest.approx([8, 8, 8])


def test_query_matches_sql_and_predicts_held_out_text(spark, sample_folder):
    scored = queries.language_model_scores(spark, sample_folder).toArrow()
    docs = pd.read_parquet(f"{sample_folder}/documents.parquet")
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        connection.register(
            "folds",
            docs[["doc_id"]].assign(
                held_out=[crc32(b"%d" % n) % 5 == 1 for n in docs.doc_id]
            ),
        )
        expected = connection.sql(queries_sql.WORD_COUNT_SCORES).to_arrow_table()
    assert_same_rows(scored.select(expected.schema.names), expected)
    assert scored.to_pandas().query("held_out").bits_per_byte.median() < 3
