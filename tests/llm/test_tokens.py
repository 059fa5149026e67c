"""Tests for pre-tokenization, greedy token counts and byte-pair encoding against Hugging Face tokenizers."""

import os
import random
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col
from tokenizers import Tokenizer, models

from closebook.llm import bpe, queries
from closebook.llm.token_counts import LongestMatchAutomaton, count_tokens
from closebook.llm.vocabulary import (
    Vocabulary,
    read_vocabulary,
    memoise_by_word,
    split_words,
)
from tests.llm.made_up import collect_sorted_by_id, documents, generate_prose

TEXT_FRAGMENTS = [
    *"'''   \n\tsretvmldS1é!",
    "<|endoftext|>",
    "\u00a0",
    "\u3000",
    "\x1c",
    "\x85",
    "漢",
    "😀",
    "½",
    "\u0301",
    "\0",
]


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


@pytest.fixture
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


@pytest.fixture
def greedy_library(library):
    settings = {
        "unk_token": "<|endoftext|>",
        "continuing_subword_prefix": "",
        "max_input_chars_per_word": 10**6,
    }
    library.model = models.WordPiece(library.get_vocab(), **settings)
    return library


def generate_random_texts(count):
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


def test_split_words_matches_reference_pre_tokenizer(library):
    texts = generate_random_texts(30_000) + [
        f"a{chr(codepoint)}1 {chr(codepoint)}"
        for codepoint in range(0xE000, 0x33000, 7)
    ]
    words, offsets = split_words(pa.array(texts), {})
    actual = np.split(words.dictionary_decode().to_numpy(False), offsets[1:-1])
    expected = [
        [
            text[start:end].encode()
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        for text in texts
    ]
    assert list(map(list, actual)) == expected


@pytest.mark.parametrize("packed", [False, True])
def test_token_ids_match_reference_and_round_trip(spark, vocabulary, library, packed):
    texts = [
        None,
        "",
        "=" * 20_000,
        generate_prose(5_000, 0).replace(" ", "").replace(".", ""),
        *generate_random_texts(3_000),
    ]
    encoded_df = bpe.encode(documents(spark, texts), vocabulary, packed)
    rows = collect_sorted_by_id(
        encoded_df.withColumn("text", bpe.decode(col("ids"), vocabulary))
    )
    ids = [
        np.frombuffer(row.ids, "<u4").tolist() if packed else row.ids for row in rows
    ]
    assert ids == [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [row.text for row in rows] == [text or "" for text in texts]


@pytest.mark.parametrize("seed", range(40))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = [*b"abc"]
    while len(merges) < 14:
        left, right = rng.choices(candidate_ids[: 3 + len(merges) // 2], k=2)
        if tokens[left] + tokens[right] not in tokens:
            merges.append((left, right, len(tokens)))
            candidate_ids.append(len(tokens))
            tokens.append(tokens[left] + tokens[right])
    encoder = bpe.Encoder(Vocabulary(tokens, merges, {}))
    word = bytes(rng.choices(b"abc", k=600))
    streamed_ids = []
    for byte in word:
        streamed_ids += encoder.feed(bytes([byte]))
        assert len(encoder.pending) < encoder.lookahead + max(map(len, tokens))
    assert streamed_ids + encoder.feed(b"", final=True) == encoder.feed(
        word, final=True
    )


def test_merge_chain_requires_full_lookahead():
    pairs = [b"de", b"cd", b"bc", b"ab"]
    chain_vocab = Vocabulary(
        [bytes([b]) for b in range(256)] + pairs,
        [(*pair, 256 + n) for n, pair in enumerate(pairs)],
        {},
    )
    encoder = bpe.Encoder(chain_vocab)
    assert encoder.lookahead == 4
    assert encoder.feed(b"abcd", final=True)[0] != encoder.feed(b"abcde", final=True)[0]


def test_streaming_decode_matches_reference_on_invalid_sequences(vocabulary, library):
    rng = random.Random(0)
    decoder = bpe.Decoder(vocabulary)
    for _ in range(200):
        ids = rng.choices([*range(90, 260), 50256, 60000], k=12)
        text = "".join(decoder.feed([token_id]) for token_id in ids) + decoder.feed(
            [], final=True
        )
        assert text == library.decode(ids, skip_special_tokens=False)


def test_only_short_words_are_cached():
    calls, long_word = [], b"x" * 10_000
    cached_fn = memoise_by_word(calls.append)
    for word in (b"short", long_word) * 2:
        cached_fn(word)
    assert calls == [b"short", long_word, long_word]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_automaton_matches_brute_force_longest_prefix_search():
    rng = random.Random(0)
    for _ in range(300):
        tokens = {bytes(rng.choices(b"abc", k=rng.randint(1, 4))) for _ in range(12)}
        remaining = word = bytes(rng.choices(b"abc", k=rng.randint(1, 12)))
        expected = 0
        while remaining and (
            matches := [token for token in tokens if remaining.startswith(token)]
        ):
            remaining, expected = remaining[max(map(len, matches)) :], expected + 1
        assert LongestMatchAutomaton(tokens).count(word) == (
            0 if remaining else expected
        )


def test_token_counts_match_wordpiece_on_edge_cases(spark, vocabulary, greedy_library):
    texts = [None, "", "x" * 500, *generate_random_texts(2_000)]
    rows = collect_sorted_by_id(count_tokens(documents(spark, texts), vocabulary))
    assert [row.n_tokens for row in rows] == [
        len(greedy_library.encode(text or "")) for text in texts
    ]


def test_count_tokens_handles_unknown_words_long_words_and_duplicate_rows(spark):
    docs = documents(spark, ["ab ac", "ab ac", "ab" * 500_000], [1, 1, None])
    rows = collect_sorted_by_id(
        count_tokens(docs, Vocabulary([b"a", b"ab", b" "], [], {}))
    )
    assert list(map(tuple, rows)) == [
        (1, 2, 2, 1, 5),
        (1, 2, 2, 1, 5),
        (None, 500_000, 1, 0, 1_000_000),
    ]


def test_round_trip_query_matches_reference(spark, sample_folder, library):
    texts = (
        pd.read_parquet(f"{sample_folder}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    expected = [
        (
            len(encoding),
            sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for text, encoding in zip(
            texts, library.encode_batch(texts, add_special_tokens=False)
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(queries.token_round_trips(spark, sample_folder))
    ] == expected


def test_token_count_query_matches_wordpiece(spark, sample_folder, greedy_library):
    texts = (
        pd.read_parquet(f"{sample_folder}/documents.parquet")
        .sort_values("doc_id")
        .text.tolist()
    )
    rows = collect_sorted_by_id(queries.token_counts(spark, sample_folder))
    assert [row.n_tokens for row in rows] == list(
        map(len, greedy_library.encode_batch(texts))
    )
