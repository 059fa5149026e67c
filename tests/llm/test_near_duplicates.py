"""Tests for SetSketch and near-duplicate grouping."""

import numpy as np
import pandas as pd
import pytest

from closebook.llm import queries, setsketch
from closebook.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
    words,
)


def sketches(*hash_sets, registers=175):
    return setsketch.sketch(
        np.concatenate(hash_sets),
        np.array([len(hashes) for hashes in hash_sets]),
        registers,
    )


def random_hashes(count, seed):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def test_merged_sketches_match_sketch_of_union():
    hashes = random_hashes(900, 0)
    first, second, union, empty = sketches(
        hashes[:600], hashes[597:], hashes, hashes[:0]
    )
    assert (setsketch.merge(first, second) == union).all() and not empty.any()
    assert (sketches(hashes[::-1])[0] == union).all()


@pytest.mark.parametrize("size", [10, 2_000])
def test_joint_estimator_is_unbiased_with_lower_mse_than_register_matching(size):
    estimates, match_rates = [], []
    for seed in range(200):
        hashes = random_hashes(size, seed)
        full_sketch, subset_sketch = sketches(hashes, hashes[: size * 8 // 10])
        estimates.append(
            setsketch.estimate_jaccard(
                full_sketch, size, subset_sketch[None], np.array([size * 0.8])
            )[0]
        )
        match_rates.append((full_sketch == subset_sketch).mean())
    assert np.mean(match_rates) == pytest.approx(0.8, abs=0.01) and np.mean(
        estimates
    ) == pytest.approx(0.8, abs=0.02)
    assert np.mean((np.array(estimates) - 0.8) ** 2) < np.mean(
        (np.array(match_rates) - 0.8) ** 2
    )


def assert_equals_brute_force(groups_df, texts, shingle_size):
    expected = brute_force.find_connected_components(texts, shingle_size)
    sizes = {
        doc_id: len(brute_force.build_shingles(text, shingle_size))
        for doc_id, text in texts.items()
    }
    assert list(map(tuple, collect_sorted_by_id(groups_df))) == [
        (doc_id, sizes[doc_id], expected[doc_id], doc_id == expected[doc_id])
        for doc_id in texts
    ]


def test_grouping_handles_edge_cases_transitive_matches_and_exact_threshold(spark):
    tokens = words(400, 0)
    long_text = generate_prose(80_000, 1)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\tWORDS ",
        "É b",
        "é b",
        "a b c d",
        "a " * 99,
        "a " * 5,
        long_text,
    ]
    texts += [
        replace_random_words(long_text, 50, 2),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 80, 8)),
    ]
    texts += [
        " ".join(part)
        for part in (
            tokens[200:303],
            tokens[200:283],
            words(103, 5),
            words(103, 5)[:82],
        )
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(shingle_words=4)
    )
    assert_equals_brute_force(groups_df, dict(enumerate(texts)), 4)
    assert [row.kept for row in collect_sorted_by_id(groups_df)[-4:]] == [
        True,
        False,
        True,
        True,
    ]


def test_group_stays_connected_when_split_across_blocks(spark):
    base = generate_prose(150, 0)
    variants = [replace_random_words(base, seed % 9, seed) for seed in range(8, 128)]
    texts = variants + [
        replace_random_words(text, 1, 500 + seed)
        for seed, text in enumerate(variants[::2])
    ]
    groups_df = find_near_duplicate_groups(
        documents(spark, texts), SimilarityConfig(block_shingles=1_000)
    )
    assert_equals_brute_force(groups_df, dict(enumerate(texts)), 5)


def test_deduplication_keeps_one_row_per_group(spark):
    first = generate_prose(200, 1)
    second = generate_prose(200, 2)
    docs = documents(
        spark,
        [first, first, replace_random_words(first, 1, 0), second, second, None],
        [3, 3, 7, 5, None, 9],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted_by_id(deduped_df)
    ] == [3, 5, 9, None]


def test_query_matches_brute_force(spark, sample_folder):
    texts = (
        pd.read_parquet(f"{sample_folder}/documents.parquet")
        .set_index("doc_id")
        .text.sort_index()
        .to_dict()
    )
    assert_equals_brute_force(queries.near_duplicates(spark, sample_folder), texts, 4)
