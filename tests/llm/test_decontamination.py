"""Tests for detecting benchmark contamination in documents."""

import numpy as np
import pandas as pd

from closebook.llm import queries
from closebook.llm.decontamination import (
    compute_alignment_scores,
    drop_leaks,
    find_leaks,
)
from tests.llm import brute_force
from tests.llm.made_up import (
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_alignment_scores_match_smith_waterman():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 5, (60, 12))
    passages = rng.integers(0, 5, (60, 30))
    assert compute_alignment_scores(items, passages).tolist() == list(
        map(brute_force.smith_waterman, items, passages)
    )


def test_detects_edited_copies_and_ignores_incidental_overlap(spark):
    item = generate_prose(40, 1)
    long_item = generate_prose(900, 2)
    words = generate_prose(40, 1).split()
    padded = " ".join(word + " indeed" * (i % 5 == 4) for i, word in enumerate(words))
    leaks = {
        item: 1,
        f"“{item.upper().replace(' ', ', ')}”": 1,
        f"{generate_prose(50_000, 3)} {replace_random_words(item, 10, 0)} {generate_prose(70, 4)}": 1,
        f"{generate_prose(63, 5)} {padded}": 1,
        " ".join(word for i, word in enumerate(words) if i % 5): 1,
        " ".join([*words[20:], *words[:20]]): 1,
        " ".join(long_item.split()[500:530]): 2,
    }
    clean = [
        None,
        "",
        "too short",
        f"{generate_prose(99, 6)} {' '.join(words[7:13])}",
        " ".join(words[::-1]),
        generate_prose(500, 7),
    ]
    items_df = benchmark(
        spark,
        [
            (1, item),
            (1, item),
            (2, long_item),
            (3, None),
            (4, ""),
            (5, "too short"),
            (6, item),
        ],
    )
    rows = collect_sorted_by_id(
        find_leaks(documents(spark, [*leaks, *clean]), items_df)
    )
    assert [row.item_id for row in rows] == [*leaks.values(), *[None] * len(clean)]
    assert rows[0][1:] == rows[1][1:] == (True, 2, 1, 80, 1.0) and rows[-1][1:] == (
        False,
        0,
        None,
        0,
        0.0,
    )


def test_detects_items_in_text_without_spaces(spark):
    def generate_cjk_text(length: int, seed: int) -> str:
        return "".join(
            map(chr, np.random.default_rng(seed).integers(0x4E00, 0x5600, length))
        )

    item = generate_cjk_text(40, 0)
    edited = f"{item[:9]}，{item[9:18]}の{item[19:30]}。{item[32:]}"
    texts = [
        generate_cjk_text(300, 1) + snippet + generate_cjk_text(300, 2)
        for snippet in (item, edited, item[:5])
    ]
    rows = collect_sorted_by_id(
        find_leaks(documents(spark, texts), benchmark(spark, [(1, f"「{item}」")]))
    )
    assert [row.contaminated for row in rows] == [True, True, False] and rows[
        0
    ].similarity == 1


def test_drop_leaks_handles_skew_duplicate_rows_and_null_ids(spark):
    item = generate_prose(20, 1)
    texts = [f"{generate_prose(9, seed)} {item}" for seed in range(2, 3_000)] + [
        item,
        item,
        item,
        generate_prose(50, 0),
        generate_prose(50, -5),
    ]
    docs = documents(spark, texts, [*range(2, 3_000), 1, 1, None, 1, None])
    assert collect_sorted_by_id(
        drop_leaks(docs, benchmark(spark, [(None, item)]))
    ) == collect_sorted_by_id(documents(spark, texts[-2:], [1, None]))
    assert drop_leaks(docs, benchmark(spark, [])).count() == len(texts)


def test_query_flags_all_verbatim_leaks_and_requires_ngram_overlap(
    spark, sample_folder
):
    def read_normalised_texts(table):
        texts = (
            pd.read_parquet(f"{sample_folder}/{table}.parquet")
            .iloc[:, :2]
            .sort_values("text")
        )
        return {key: " ".join(text.lower().split()) for key, text in texts.values}

    docs = read_normalised_texts("documents")
    items = read_normalised_texts("benchmark").values()
    item_shingles = set().union(
        *(brute_force.build_shingles(item, 5) for item in items)
    )
    verbatim = {
        doc_id for doc_id, text in docs.items() if any(item in text for item in items)
    }
    overlapping = {
        doc_id
        for doc_id, text in docs.items()
        if brute_force.build_shingles(text, 5) & item_shingles
    }
    flagged = {
        row.doc_id
        for row in queries.benchmark_leaks(spark, sample_folder)
        .where("contaminated")
        .collect()
    }
    assert set() < verbatim <= flagged <= overlapping
