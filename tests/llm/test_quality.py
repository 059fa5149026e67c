"""Tests for the quality rules and their vote model."""

import random
from collections import Counter

import duckdb
import pandas as pd
import pytest

from closebook.llm import queries, queries_sql
from closebook.llm.quality import (
    ABSTAIN,
    COUNT_COLUMNS,
    KEEP,
    REJECT,
    drop_poor_quality,
    fit_vote_model,
    score_quality,
)
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.made_up import collect_sorted_by_id, documents, generate_prose


def test_counts_match_brute_force_on_edge_cases(spark):
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "a a",
        "a a a",
        "a a a a",
        "a b c x a b c y A b c",
    ]
    texts += ["x\n\nx\n \n \nx\r\ny"]
    texts += [
        "😀 é\u00a0é #*$%&|<>!",
        "ab c d a bc d",
        generate_prose(60_000, 1),
        "spam " * 30_000,
    ]
    scored = collect_sorted_by_id(score_quality(documents(spark, texts)))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in scored] == list(
        map(brute_force.quality_counts, texts)
    )
    assert (
        [row.doc_id for row in scored if row.kept]
        == [row.doc_id for row in scored if not row.base_failed]
        == [11]
    )


def test_document_passes_with_one_reject_vote_but_fails_with_several(spark):
    # Synthetic text, deliberately low quality.
    unpunctuated = generate_prose(200, 50).replace(".", "")
    all_caps = generate_prose(200, 51).upper().replace(" ", "!! ")
    docs = documents(
        spark,
        [unpunctuated, all_caps, *(generate_prose(150, seed) for seed in range(20))],
    )
    unpunctuated_row, all_caps_row, *clean_rows = collect_sorted_by_id(
        score_quality(docs)
    )
    assert unpunctuated_row.votes.count(REJECT) == 1 and unpunctuated_row.kept
    assert not all_caps_row.base_failed and not all_caps_row.kept
    assert all(row.kept for row in clean_rows)


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs = documents(
        spark,
        [generate_prose(90, 1), generate_prose(90, 1), generate_prose(90, 2), None],
        [1, 1, None, 2],
    )
    assert collect_sorted_by_id(drop_poor_quality(docs)) == collect_sorted_by_id(
        docs.where("text IS NOT NULL")
    )
    assert drop_poor_quality(docs.limit(0)).collect() == []


def test_vote_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.9, 0.8, 0.7, 0.6)
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = KEEP if rng.random() < 0.7 else REJECT
        votes = (
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        )
        pattern_counts[
            tuple(ABSTAIN if rng.random() < 0.3 else vote for vote in votes)
        ] += 1
    model = fit_vote_model(pattern_counts, len(accuracies))
    assert model.good == pytest.approx(0.7, abs=0.02)
    assert model.right_on_good == pytest.approx(accuracies, abs=0.03)
    assert model.right_on_bad == pytest.approx(accuracies, abs=0.03)


def test_query_matches_sql_and_agrees_with_held_out_labels(spark, sample_folder):
    ratings_df = queries.quality_ratings(spark, sample_folder)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.QUALITY_COUNTS).to_arrow_table()
    assert_same_rows(ratings_df.select(expected.schema.names), expected)
    labels = pd.read_parquet(f"{sample_folder}/labels.parquet")
    labelled = (
        ratings_df.where("NOT base_failed")
        .select("doc_id", "kept")
        .toPandas()
        .merge(labels)
    )
    assert (
        labelled[labelled.quality == 1].kept.mean() > 0.98
        and labelled[labelled.quality == 0].kept.mean() < 0.05
    )
