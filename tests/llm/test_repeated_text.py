"""Tests for suffix sorting and exact substring deduplication."""

import random
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest

from closebook.llm import queries
from closebook.llm.repeated_text import remove_repeats
from closebook.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize(
    "data",
    [
        b"x",
        b"banana",
        b"\0" * 700,
        b"ab" * 900,
        b"\xff\0" * 70 + b"\0" * 70,
        generate_prose(90, 0).encode() * 4,
    ],
    ids=lambda data: f"{len(data)} bytes",
)
def test_concatenated_buckets_form_suffix_array(data):
    buckets = SuffixSorter(np.frombuffer(data, np.uint8)).buckets(
        np.arange(len(data)), size=50
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda i: data[i:]
    )


def assert_equals_brute_force(spark, texts, min_length, **kwargs):
    rows = collect_sorted_by_id(
        remove_repeats(documents(spark, texts), min_length, **kwargs)
    )
    expected = brute_force.remove_repeated_spans(texts, min_length)
    assert [
        (list(map(tuple, row.removed)), bytes(row.kept)) for row in rows
    ] == expected


def test_matches_brute_force_on_edge_cases(spark):
    at_threshold, too_short, split_text = (
        generate_prose(99, seed).replace("é", "e")[:size]
        for seed, size in enumerate((200, 199, 300))
    )
    texts = [
        None,
        "",
        "short",
        "short",
        at_threshold,
        f"<{at_threshold}>",
        too_short,
        f"<{too_short}>",
        "a" * 200,
    ]
    texts += [
        "b" * 201,
        "é" * 5_000,
        split_text,
        split_text[:150],
        split_text[150:],
        generate_prose(70, 4) * 2,
        generate_prose(60_000, 5),
        generate_prose(900, 6),
    ]
    assert_equals_brute_force(
        spark,
        [
            *texts,
            replace_random_words(texts[-1], 12, 0),
            f"è{at_threshold}é",
            f"é{at_threshold}è",
        ],
        200,
    )


def test_splitting_skewed_buckets_preserves_results(spark):
    passage = generate_prose(60, 0)
    texts = [
        f"{generate_prose(40, n)} {passage[n % 7 * 20 : 400 - n % 5 * 30]} {generate_prose(30, 99 + n)}"
        for n in range(1, 60)
    ]
    assert_equals_brute_force(spark, texts, 200, bucket_pieces=2)


def test_matches_brute_force_on_binary_alphabet(spark):
    rng = random.Random(0)
    assert_equals_brute_force(
        spark, ["".join(rng.choices("ab", k=rng.randrange(900))) for _ in range(90)], 21
    )


def test_handles_duplicate_rows_and_duplicate_or_null_ids(spark):
    duplicate = generate_prose(80, 1)
    unique = generate_prose(80, 2)
    null_id_text = generate_prose(80, 3)
    rows = remove_repeats(
        documents(spark, [duplicate, duplicate, unique, null_id_text], [1, 1, 1, None])
    ).collect()
    assert sorted((row.doc_id or 0, row.kept.decode()) for row in rows) == [
        (0, null_id_text),
        (1, ""),
        (1, ""),
        (1, unique),
    ]


def test_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    texts = (
        pd.read_parquet(f"{folder}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(remaining),
            len(removed_spans),
            sha256(remaining).hexdigest(),
        )
        for text, (removed_spans, remaining) in zip(
            texts, brute_force.remove_repeated_spans(texts, 200)
        )
    ]
    assert [
        row[1:] for row in collect_sorted_by_id(queries.repeats_removed(spark, folder))
    ] == expected
