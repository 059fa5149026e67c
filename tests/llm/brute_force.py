"""Brute-force reference implementations of the operators, sharing no code with them."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations


def split_words(text: str | None, lower: bool = False) -> list[str]:
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if lower else data).split()]


def build_shingles(text: str | None, length: int) -> set[tuple]:
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + length])
        for i in range(max(len(words) - length + 1, 1))
        if words
    }


def find_connected_components(
    texts: dict[int, str | None], shingle_size: int, threshold_pct: int = 80
) -> dict[int, int]:
    """Map each document to the minimum id in its connected component, using all-pairs Jaccard similarity."""
    shingles = {
        doc_id: build_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    components = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[left]), len(shingles[right])))
        if (
            min_size
            and 100 * min_size >= threshold_pct * max_size
            and components[left] is not components[right]
        ):
            overlap = len(shingles[left] & shingles[right])
            if 100 * overlap >= threshold_pct * (min_size + max_size - overlap):
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def quality_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def is_luhn_valid(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def certain_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda m: max(map(int, m.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and is_luhn_valid(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed byte ranges and the remaining bytes for each text."""
    data = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + length] for text in data for i in range(len(text) - length + 1)
    )
    results = []
    for text in data:
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        remaining = bytes(
            byte for byte, is_repeated in zip(text, mask) if not is_repeated
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], remaining)
        )
    return results


def smith_waterman(
    one: list, other: list, match: int = 2, mismatch: int = -1, gap: int = -1
) -> int:
    scores = defaultdict(int)
    for i, a in enumerate(one):
        for j, b in enumerate(other):
            diagonal = scores[i - 1, j - 1] + (match if a == b else mismatch)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] + gap, scores[i, j - 1] + gap
            )
    return max(scores.values(), default=0)


class ContextTree:
    """Context-tree weighting: a bit's probability is the ratio of the root's weighted probability with and without it."""

    def __init__(self, texts: list[str | None], depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.children = defaultdict(set)
        for text in texts:
            for context, bit_prefix, bit in self._decisions(text):
                for start in range(depth + 1):
                    self.counts[context[start:], bit_prefix][bit] += 1
                    if start:
                        self.children[context[start:], bit_prefix].add(
                            context[start - 1 :]
                        )
        self._weighted = cache(self._weighted)

    def log10(self, text: str | None) -> float:
        steps = self._decisions(text)
        return sum(
            self._weighted(b"", prefix, ctx, bit) - self._weighted(b"", prefix)
            for ctx, prefix, bit in steps
        ) / math.log(10)

    def _decisions(self, text: str | None):
        data = (
            b"\n" * self.depth
            + " ".join(split_words(text, lower=True)).encode()
            + b"\n"
        )
        for i in range(self.depth, len(data)):
            bits = f"{data[i]:08b}"
            for bit_index in range(8):
                yield data[i - self.depth : i], bits[:bit_index], int(bits[bit_index])

    def _weighted(
        self,
        node: bytes,
        bit_prefix: str,
        context: bytes | None = None,
        bit: int | None = None,
    ) -> float:
        zeros, ones = self.counts[node, bit_prefix]
        zeros = zeros + (bit == 0)
        ones = ones + (bit == 1)
        log_kt = (
            math.lgamma(zeros + 0.5)
            + math.lgamma(ones + 0.5)
            - math.lgamma(zeros + ones + 1)
            - math.log(math.pi)
        )
        if len(node) == self.depth:
            return log_kt
        path_child = context and context[-len(node) - 1 :]
        log_children = sum(
            self._weighted(child, bit_prefix)
            for child in self.children[node, bit_prefix] - {path_child}
        )
        log_children += (
            self._weighted(path_child, bit_prefix, context, bit) if path_child else 0
        )
        return (
            max(log_kt, log_children)
            + math.log1p(math.exp(-abs(log_kt - log_children)))
            - math.log(2)
        )
