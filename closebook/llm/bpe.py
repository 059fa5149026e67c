"""Byte-pair encoding as a streaming transducer with bounded lookahead (Berglund and van der Merwe, 2023)."""

import codecs
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from closebook.llm import buffers
from closebook.llm.frames import select_texts
from closebook.llm.vocabulary import Vocabulary, memoise_by_word, split_words

_STEP_BYTES = 256
_STEP_TOKENS = 1 << 16


def compute_required_lookahead(vocabulary: Vocabulary) -> int:
    """Return the number of bytes that must follow a token to guarantee that further input cannot change it.

    New input affects the last token first. The change propagates one token to the left whenever a merge could join
    that token to one starting with the affected token, and each such merge ranks later than the previous one.
    The lookahead is the maximum number of bytes spanned by any such chain of merges.
    """
    left_child = {}
    for left, right, result in vocabulary.merges:
        is_undefined = (
            len(vocabulary.pieces[child]) > 1 and child not in left_child
            for child in (left, right)
        )
        if result in left_child or any(is_undefined):
            raise ValueError(
                "every merge must make a new token from bytes or the results of earlier merges"
            )
        left_child[result] = left

    max_spans = [0] * len(vocabulary.pieces)
    for left, token, _ in reversed(vocabulary.merges):
        span = len(vocabulary.pieces[left]) + max_spans[left]
        while token is not None:
            max_spans[token], token = max(max_spans[token], span), left_child.get(token)
    return max(max_spans)


class Encoder:
    """Streaming encoder from a word's bytes to token ids. Buffers only the tokens within the lookahead."""

    def __init__(self, vocabulary: Vocabulary):
        self.lookahead = compute_required_lookahead(vocabulary)
        byte_to_id = {
            piece: token_id
            for token_id, piece in enumerate(vocabulary.pieces)
            if len(piece) == 1
        }
        self._byte_ids = [byte_to_id[bytes([byte])] for byte in range(256)]
        self._sizes = [len(piece) for piece in vocabulary.pieces]
        self._ranks = {
            (left, right): rank
            for rank, (left, right, _) in enumerate(vocabulary.merges)
        }
        self._results = [result for *_, result in vocabulary.merges]
        self.pending = b""

    def feed(self, data: bytes, final: bool = False) -> list[int]:
        """Consume the word's next bytes and return the tokens that are now stable. Set `final` to end the word."""
        buffer = self.pending + data
        tokens, pending_size = self._merged(buffer), 0
        while not final and tokens and pending_size < self.lookahead:
            pending_size += self._sizes[tokens.pop()]
        self.pending = buffer[len(buffer) - pending_size :]
        return tokens

    def encode(self, word: bytes) -> bytes:
        """Encode a word of any length into token ids packed as unsigned 32-bit integers."""
        ids = array("I")
        for pos in range(0, len(word), _STEP_BYTES):
            ids.extend(
                self.feed(word[pos : pos + _STEP_BYTES], pos + _STEP_BYTES >= len(word))
            )
        return ids.tobytes()

    def _merged(self, buffer: bytes) -> list[int]:
        """Repeatedly apply the lowest-ranked matching merge, leftmost first, until none applies."""
        get_rank = self._ranks.get
        no_merge = len(self._results)
        tokens = [self._byte_ids[byte] for byte in buffer]
        ranks = [*map(get_rank, pairwise(tokens), repeat(no_merge)), no_merge]
        while (min_rank := min(ranks)) != no_merge:
            pos = ranks.index(min_rank)
            del tokens[pos], ranks[pos]
            tokens[pos] = merged = self._results[min_rank]
            if pos:
                ranks[pos - 1] = get_rank((tokens[pos - 1], merged), no_merge)
            if pos + 1 < len(tokens):
                ranks[pos] = get_rank((merged, tokens[pos + 1]), no_merge)
        return tokens


class Decoder:
    """Streaming decoder from token ids to text. Its only state is an incomplete UTF-8 character of up to 3 bytes."""

    def __init__(self, vocabulary: Vocabulary):
        self._pieces = pa.array(vocabulary.pieces, pa.large_binary())
        self.pending = b""

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        """Return the characters completed by these ids. Unknown ids are skipped and invalid UTF-8 becomes U+FFFD."""
        ids = np.asarray(ids, np.int64)
        pieces = self._pieces.take(ids[(ids >= 0) & (ids < len(self._pieces))])
        data = self.pending + buffers.flatten_to_bytes(pieces)[0].tobytes()
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self.pending = data[consumed:]
        return text

    def decode(self, ids: np.ndarray) -> str:
        """Decode a complete sequence of token ids."""
        offsets = range(0, len(ids), _STEP_TOKENS)
        return "".join(
            self.feed(ids[pos : pos + _STEP_TOKENS], pos + _STEP_TOKENS >= len(ids))
            for pos in offsets
        )


def encode(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Tokenise each document into `doc_id`, `n_tokens` and `ids` (an array, or little-endian uint32s if `packed`).

    Special tokens in the text are encoded as their own ids; none are inserted. Null or empty text yields no ids.
    Setting `decoded` adds a `decoded` column with the ids decoded back to text in the same task. No shuffle is needed.
    """
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    special_tokens = vocabulary.specials

    def encode_word(word: bytes) -> bytes:
        return (
            array("I", [special_tokens[word]]).tobytes()
            if word in special_tokens
            else encoder.encode(word)
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_cached = memoise_by_word(encode_word)
        for chunk in buffers.iter_chunks(batches, "text", 1 << 21):
            words, word_offsets = split_words(chunk["text"], special_tokens)
            encoded_dictionary = pa.array(
                list(map(encode_cached, words.dictionary.to_numpy(False))),
                pa.large_binary(),
            )
            data, byte_offsets = buffers.flatten_to_bytes(
                encoded_dictionary.take(words.indices)
            )
            ids, offsets = data.view(np.int32), byte_offsets[word_offsets] // 4
            columns = {"doc_id": chunk["doc_id"], "n_tokens": np.diff(offsets)}
            if packed:
                columns["ids"] = buffers.to_binary_array(ids.astype("<u4"), offsets)
            else:
                columns["ids"] = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            if decoded:
                columns["decoded"] = [
                    decoder.decode(sequence)
                    for sequence in np.split(ids, offsets[1:-1])
                ]
            yield pa.record_batch(columns)

    schema = (
        f"doc_id bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    )
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, decoded string" if decoded else schema
    )


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode array or packed ids from `encode` to text, including special tokens. Return null if `ids` is null."""
    decoder = Decoder(vocabulary)

    def decode_sequence(sequence: pa.Scalar) -> str | None:
        if not sequence.is_valid:
            return None
        if isinstance(sequence, pa.ListScalar):
            return decoder.decode(sequence.values.drop_null().to_numpy())
        return decoder.decode(np.frombuffer(sequence.as_buffer(), "<u4"))

    @arrow_udf("string")
    def decoded(sequences: pa.Array) -> pa.Array:
        return pa.array(
            map(decode_sequence, sequences), pa.string(), size=len(sequences)
        )

    return decoded(ids)
