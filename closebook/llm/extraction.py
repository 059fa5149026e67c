"""Extract the main text of web pages by sequence labelling of text blocks (based on Leonhardt et al., 2020).

Each block is encoded as a feature vector of its tag path, hashed words and a few size features. A bidirectional LSTM
processes a page's whole block sequence, so context lets it keep a one-word paragraph and drop a long comment.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from itertools import accumulate, batched, chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, octet_length, pmod, xxhash64

from closebook.llm import buffers
from closebook.llm.frames import text_or_empty
from closebook.llm.html_blocks import PATH_BIT, PATH_NAMES, Block, Element, page_blocks
from closebook.llm.lstm import SequenceLabeller
from closebook.llm.page_layouts import ARTICLE_MARKER, PageGenerator

_WORD_SLOTS = 32
# An h1's scope runs to the end of the smallest enclosing element with at least this fraction of the page's text.
_TITLED_SHARE = 0.2
# Larger pages are excluded from training, which also bounds the sample's size in bytes.
_SAMPLED_BYTES, _SAMPLED_BLOCKS = 1 << 18, 200
_PAGE_BATCH_SIZE = 200

LabelledPage = tuple[list[Block], list[bool]]


def fit_block_labeller(
    pages: DataFrame,
    sample_size: int = 200,
    n_synthetic: int = 4_000,
    steps: int = 450,
    seed: int = 0,
) -> SequenceLabeller:
    """Train a labeller on up to `sample_size` pages, sampled by a hash of `html`, and `n_synthetic` synthetic pages.

    A sampled page is used directly as an example if its markup identifies the article unambiguously. The synthetic
    pages use words from all sampled pages. Training is deterministic for the same pages and seed, and an empty
    DataFrame still produces a usable labeller.
    """
    fraction = 2 * sample_size / max(pages.count(), 1)
    sample_key = pmod(xxhash64(lit(seed), "html"), lit(1 << 53)) / (1 << 53)
    candidates = (
        pages.select("html")
        .filter((octet_length("html") <= _SAMPLED_BYTES) & (sample_key < fraction))
        .distinct()
    )
    sample = [row.html for row in candidates.orderBy(sample_key).take(sample_size)]

    examples = (
        page
        for page in _generate_examples(sample, n_synthetic, seed)
        if page and 0 < len(page[0]) <= _SAMPLED_BLOCKS
    )
    encoded_batches = []
    for batch in batched(examples, _PAGE_BATCH_SIZE):
        blocks, labels = zip(*batch)
        encoded_batches.append((*vectorise_blocks(blocks), np.concatenate(labels)))
    features, lengths, labels = map(np.concatenate, zip(*encoded_batches))
    return SequenceLabeller(features.shape[1], seed=seed).fit(
        features, labels, lengths, steps
    )


def extract_main_text(pages: DataFrame, labeller: SequenceLabeller) -> DataFrame:
    """Extract the main text from each row's `html`, returning `page_id`, `url`, `text`, `n_chars` and `n_blocks`.

    `text` holds the content blocks joined by blank lines, and is empty if the page is null, empty or has no article.
    Pages are processed independently and in full, regardless of length or nesting depth, with no shuffle.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in buffers.iter_chunks(batches, "html"):
            parsed_pages = [page_blocks(html) for html in chunk["html"].to_pylist()]
            is_content = iter(
                labeller.probabilities(*vectorise_blocks(parsed_pages)) >= 0.5
                if any(parsed_pages)
                else ()
            )
            texts = [
                "\n\n".join(block.text for block in compress(blocks, is_content))
                for blocks in parsed_pages
            ]
            columns = {
                "text": pa.array(texts, pa.string()),
                "n_blocks": list(map(len, parsed_pages)),
            }
            yield pa.record_batch(
                {"page_id": chunk["page_id"], "url": chunk["url"], **columns}
            )

    input_df = pages.select(
        col("page_id").cast("bigint"), col("url").cast("string"), text_or_empty("html")
    )
    extracted_df = input_df.mapInArrow(
        extract_batches, "page_id bigint, url string, text string, n_blocks bigint"
    )
    return extracted_df.select(
        "page_id",
        "url",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        "n_blocks",
    )


def label_by_marker(html: str) -> LabelledPage:
    """Label the blocks of a `PageGenerator` page by their article markers, then strip the markers."""
    blocks = page_blocks(html)
    labels = [ARTICLE_MARKER in block.text for block in blocks]
    return [
        block._replace(text=block.text.replace(ARTICLE_MARKER, "")) for block in blocks
    ], labels


def label_by_landmark(blocks: list[Block]) -> LabelledPage | None:
    """Label a page whose `article` blocks are contiguous, with one h1 and no boilerplate. Otherwise return None."""
    labels = [bool(block.element.path & PATH_BIT["article"]) for block in blocks]
    article_elements = [block.element for block in compress(blocks, labels)]
    n_headings = sum(element.box.tag == "h1" for element in article_elements)
    is_contiguous = len(buffers.find_true_runs(np.array(labels, bool))[0]) == 1
    return (
        (blocks, labels)
        if is_contiguous
        and n_headings == 1
        and not any(el.furniture for el in article_elements)
        else None
    )


def vectorise_blocks(pages: Sequence[list[Block]]) -> tuple[np.ndarray, np.ndarray]:
    """Return one feature vector per block, and the number of blocks in each page."""
    blocks = list(chain(*pages))
    paths = [
        (block.element.path, (block.element.furniture or block.element.box).own)
        for block in blocks
    ]
    path_bits = (
        np.array(paths, np.uint64)[..., None]
        >> np.arange(len(PATH_NAMES), dtype=np.uint64)
        & 1
    )

    data, offsets = buffers.flatten_to_bytes(
        pc.ascii_lower(pa.array([block.text for block in blocks], pa.large_string()))
    )
    hashes, word_offsets = buffers.hash_words(data, offsets, data != ord(" "))
    slots = buffers.enumerate_runs(np.diff(word_offsets))[0] * _WORD_SLOTS + (
        hashes % _WORD_SLOTS
    ).view(np.int64)
    word_counts = np.bincount(slots, minlength=len(blocks) * _WORD_SLOTS).reshape(
        -1, _WORD_SLOTS
    )

    layout_features = [
        features for page in pages for features in _extract_block_features(page)
    ]
    feature_groups = (
        path_bits.reshape(len(blocks), -1),
        word_counts / (np.diff(word_offsets)[:, None] + 4),
        layout_features,
    )
    return np.hstack(feature_groups, dtype=np.float32), np.array(
        [len(page) for page in pages]
    )


def _generate_examples(
    sample: list[str], n_synthetic: int, seed: int
) -> Iterator[LabelledPage | None]:
    words = []
    for blocks in map(page_blocks, sample):
        words += map(
            sys.intern, chain.from_iterable(block.text.split() for block in blocks)
        )
        yield label_by_landmark(blocks)
    generator = PageGenerator(words, seed)
    yield from (label_by_marker(generator.page()) for _ in range(n_synthetic))


def _extract_block_features(blocks: list[Block]) -> Iterator[list[float]]:
    """Yield each block's layout features: length, link density, h1 scope, depth changes and ancestor statistics."""
    cum_plain_chars = [
        0,
        *accumulate(len(block.text) - block.linked_chars for block in blocks),
    ]
    cum_headings = [0, *accumulate(block.element.box.tag == "h1" for block in blocks)]
    cache: dict[Element | None, tuple] = {None: (0, 0, 0, 0)}

    def get_element_features(element: Element | None) -> tuple:
        if element not in cache:
            start = element.first
            end = min(element.end, len(blocks))
            text_share = (cum_plain_chars[end] - cum_plain_chars[start]) / max(
                cum_plain_chars[-1], 1
            )
            cache[element] = (
                1,
                text_share,
                min(math.log1p(end - start) / 3, 1.3),
                cum_headings[end] > cum_headings[start],
            )
        return cache[element]

    title_mask = np.zeros(len(blocks), bool)
    for heading_index in np.flatnonzero(np.diff(cum_headings)):
        scope = blocks[heading_index].element
        while (
            not title_mask[heading_index]
            and scope.parent
            and get_element_features(scope)[1] < _TITLED_SHARE
        ):
            scope = scope.parent
        title_mask[heading_index : scope.end] = True

    depth = 0
    for (text, element, linked_chars, shared_depth), under_title in zip(
        blocks, title_mask.tolist()
    ):
        parent = (element.box.parent or element).box
        levels_closed = depth - shared_depth
        levels_opened = element.depth - shared_depth
        depth = element.depth
        yield [
            1,
            min(math.log1p(len(text)) / 3, 2.3),
            2 * linked_chars / max(len(text), 1),
            under_title,
            min(levels_closed, 4) / 2,
            min(levels_opened, 4) / 2,
            *get_element_features(parent),
            *get_element_features((parent.parent or parent).box),
            *get_element_features(element.furniture),
        ]
