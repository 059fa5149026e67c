"""Linear-time token counting by greedy longest match (LinMaxMatch; Song et al., 2021)."""

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from closebook.llm import buffers
from closebook.llm.frames import select_texts
from closebook.llm.vocabulary import Vocabulary, memoise_by_word, split_words

_ROOT, _NOWHERE = 0, -1


class LongestMatchAutomaton:
    """A vocabulary trie with failure links for longest-match tokenization without backtracking.

    When a state has no transition for the next byte, greedy matching pops tokens from the start of the matched prefix.
    The number of tokens popped and the state for the remainder depend only on the state, so both are precomputed.
    """

    def __init__(self, tokens: Iterable[bytes]):
        children, terminal_states = [{}], set()
        for token in filter(None, tokens):
            state = _ROOT
            for byte in token:
                if (state := children[state].setdefault(byte, len(children))) == len(
                    children
                ):
                    children.append({})
            terminal_states.add(state)

        self._edges = {
            state << 8 | byte: child
            for state, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_NOWHERE] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            queue.extend(children[parent].values())
            for byte, state in children[parent].items():
                if state in terminal_states:
                    self._failure[state], self._popped[state] = _ROOT, 1
                    continue
                fallback = self._failure[parent]
                popped = self._popped[parent]
                while fallback != _NOWHERE and byte not in children[fallback]:
                    fallback, popped = (
                        self._failure[fallback],
                        popped + self._popped[fallback],
                    )
                if fallback != _NOWHERE:
                    self._failure[state], self._popped[state] = (
                        children[fallback][byte],
                        popped,
                    )

    def count(self, word: bytes) -> int:
        """Return the number of tokens in `word`, or 0 if greedy matching cannot tokenize it."""
        get_edge = self._edges.get
        failure = self._failure
        popped = self._popped
        state, n_tokens = _ROOT, 0
        for byte in word:
            while not (next_state := get_edge(state << 8 | byte)):
                n_tokens += popped[state]
                if (state := failure[state]) == _NOWHERE:
                    return 0
            state = next_state
        while state != _ROOT:
            n_tokens += popped[state]
            if (state := failure[state]) == _NOWHERE:
                return 0
        return n_tokens


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count the tokens in each row without materialising them or triggering a shuffle.

    Returns `doc_id`, `n_tokens`, `n_words`, `n_unknown` and `n_bytes`. Words come from `split_words` and may be any
    length. A word that cannot be tokenized counts as one unknown token. Null or empty text yields zero counts.
    """
    automaton = LongestMatchAutomaton(vocabulary.pieces)
    special_tokens = vocabulary.specials

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cached_count = memoise_by_word(automaton.count)
        for chunk in buffers.iter_chunks(batches, "text", 1 << 22):
            words, offsets = split_words(chunk["text"], special_tokens)
            tokens_per_word = np.fromiter(
                map(cached_count, words.dictionary.to_numpy(False)), np.int64
            )[words.indices.to_numpy()]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_tokens": np.diff(
                        buffers.sizes_to_offsets(np.maximum(tokens_per_word, 1))[
                            offsets
                        ]
                    ),
                    "n_words": np.diff(offsets),
                    "n_unknown": np.diff(
                        buffers.sizes_to_offsets(tokens_per_word == 0)[offsets]
                    ),
                    "n_bytes": np.diff(buffers.flatten_to_bytes(chunk["text"])[1]),
                }
            )

    schema = "doc_id bigint, n_tokens bigint, n_words bigint, n_unknown bigint, n_bytes bigint"
    return select_texts(docs).mapInArrow(count_partition, schema)
