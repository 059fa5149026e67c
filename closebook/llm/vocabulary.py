"""Byte-level BPE vocabularies and pre-tokenization, which splits texts into words that no token may span."""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm import buffers

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_SPACE, _APOSTROPHE = b" '"
_CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")
# Bytes that a tokenizer file stores unchanged. The others are mapped, in order, to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_REMEMBERED_WORDS = 1 << 18
_REMEMBERED_WORD_BYTES = 64


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by id, merges as (left, right, result) ids in rank order, and special token ids."""

    pieces: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[bytes, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a byte-level BPE tokenizer's JSON file, by default `byte_bpe_50k.json` in `TOKENIZER_DIR`."""
    file = Path(path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    config = json.loads(file.read_text(encoding="utf-8"))
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer["use_regex"]
        and not pre_tokenizer["add_prefix_space"]
    )
    if (
        model["type"] != "BPE"
        or model.get("ignore_merges")
        or config["normalizer"]
        or not is_plain_byte_level
    ):
        raise ValueError(f"{file} is not a plain byte-level BPE tokenizer")

    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    to_latin_1 = {256 + index: byte for index, byte in enumerate(non_printable)}
    ids = model["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in config["added_tokens"]
    }
    regular_tokens = (
        (token, token_id)
        for token, token_id in ids.items()
        if token.encode() not in special_tokens
    )
    pieces = {
        token_id: token.translate(to_latin_1).encode("latin-1")
        for token, token_id in regular_tokens
    }
    pieces |= {token_id: piece for piece, token_id in special_tokens.items()}
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merges = [(ids[left], ids[right], ids[left + right]) for left, right in pairs]
    return Vocabulary(
        [pieces.get(token_id, b"") for token_id in range(max(pieces) + 1)],
        merges,
        special_tokens,
    )


def split_words(
    texts: pa.Array, special_tokens: dict[bytes, int]
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded words of all texts in order, and the word offsets of the text boundaries.

    Each special token is one word. Any other word is an English contraction, a run of letters, of numbers or of
    other symbols with at most one leading space, or a run of whitespace. Every byte is preserved.
    """
    data, offsets = buffers.flatten_to_bytes(texts)
    special_spans = _find_special_spans(texts, offsets, special_tokens)
    hard_boundaries = np.zeros(len(data) + 3, bool)
    hard_boundaries[offsets] = hard_boundaries[special_spans.ravel()] = True
    is_start = _flag_word_starts(data, hard_boundaries)
    for start, end in special_spans:
        is_start[start + 1 : end] = False
    word_offsets = np.flatnonzero(is_start)
    return buffers.to_binary_array(
        data, word_offsets
    ).dictionary_encode(), np.searchsorted(word_offsets, offsets)


def memoise_by_word[Result](
    func: Callable[[bytes], Result],
) -> Callable[[bytes], Result]:
    """Wrap `func` in an LRU cache. Long words rarely repeat and bypass the cache, which bounds its memory use."""
    cached_func = lru_cache(_REMEMBERED_WORDS)(func)
    return lambda word: (
        cached_func(word) if len(word) <= _REMEMBERED_WORD_BYTES else func(word)
    )


def _find_special_spans(
    texts: pa.Array, offsets: np.ndarray, special_tokens: dict[bytes, int]
) -> np.ndarray:
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(special_tokens, key=len, reverse=True)))
        or b"(?!)"
    )
    data = memoryview(buffers.flatten_to_bytes(texts)[0])
    text_spans = zip(offsets[:-1].tolist(), offsets[1:].tolist())
    return np.array(
        [
            match.span()
            for span in text_spans
            for match in pattern.finditer(data, *span)
        ],
        int,
    ).reshape(-1, 2)


def _flag_word_starts(data: np.ndarray, hard_boundaries: np.ndarray) -> np.ndarray:
    """Return a mask marking each word start and the end of the data. No rule applies across `hard_boundaries`."""
    char_classes = _classify_bytes(data)
    is_start = hard_boundaries[: len(data) + 1].copy()
    transitions = np.flatnonzero(char_classes[1:] != char_classes[:-1]) + 1
    transitions = transitions[~hard_boundaries[transitions]]
    is_start[transitions[data[transitions - 1] != _SPACE]] = True

    last_whitespace = transitions[char_classes[transitions - 1] == _BLANK] - 1
    while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
        last_whitespace -= is_continuation
    is_start[last_whitespace] = True

    apostrophes = np.flatnonzero((data == _APOSTROPHE) & is_start[:-1])
    lookahead = buffers.sliding_uint64(data)[apostrophes]
    for contraction in _CONTRACTIONS:
        size = len(contraction)
        matches = apostrophes[
            lookahead % (1 << 8 * size) == int.from_bytes(contraction, "little")
        ]
        matches = matches[
            ~hard_boundaries[matches + 1] & ~hard_boundaries[matches + size - 1]
        ]
        is_start[matches + 1], is_start[matches + size] = False, True
    return is_start


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each UTF-8 byte, the class of the character it belongs to."""
    char_classes = _classify_code_points(np.arange(256))[data]
    if len(non_ascii := np.flatnonzero(data >= 0x80)):
        text = data[non_ascii].tobytes().decode(errors="surrogateescape")
        code_points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
        distinct, inverse = np.unique(code_points, return_inverse=True)
        char_classes[non_ascii] = np.repeat(
            _classify_code_points(distinct)[inverse],
            np.searchsorted([0, 0x80, 0x800, 0x10000], code_points, "right"),
        )
    return char_classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    chars = pa.array(map(chr, code_points.tolist()), pa.string())
    is_letter, is_number, is_space = (
        np.array(predicate(chars))
        for predicate in (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    )
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    is_space &= (code_points < 0x1C) | (code_points > 0x1F)
    return np.select(
        [is_letter, is_number, is_space], [_LETTER, _NUMBER, _BLANK], _OTHER
    ).astype(np.uint8)
