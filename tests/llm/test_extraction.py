"""Tests for HTML block parsing, the LSTM and main text extraction. All pages and user comments are synthetic."""

import re
from html import unescape

import numpy as np
import pandas as pd
import pytest

from closebook.llm import queries
from closebook.llm.extraction import (
    vectorise_blocks,
    extract_main_text,
    fit_block_labeller,
    label_by_marker,
)
from closebook.llm.html_blocks import page_blocks
from closebook.llm.lstm import SequenceLabeller
from closebook.llm.page_layouts import PageGenerator
from tests.llm.made_up import generate_prose, words

PAGE_SCHEMA = "page_id bigint, url string, html string, text string, n_chars string"
TITLE = generate_prose(6, 1)
FIRST = generate_prose(70, 2)
SHORT = "No."
LAST = generate_prose(45, 3)
NOISE = generate_prose(40, 4)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
NAV_LINKS_HTML = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/s>Sport</a></ul>"
)
LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>Comments</h2><article><b>Kim</b><p>{NOISE}</p></article></section></main>
        <aside><p>{NOISE}</p></aside><footer>Made up</footer>""",
    "named": f"""<div class=cookie-bar><p>{NOISE}</p><button>OK</button></div><div id=menu>{NAV_LINKS_HTML}</div>
        <div class='page has-sidebar'><div class=postBody>{ARTICLE_HTML}</div><div class=sidebar><p>{NOISE}</div></div>
        <div class=comment-list><div class=item><p>{NOISE} {NOISE} {NOISE}</p></div></div>""",
    "nameless": f"""<div class=q1>{NAV_LINKS_HTML}</div><div class=q2><div class=q3>{ARTICLE_HTML}</div>
        <div class=q4><h3>More</h3>{NAV_LINKS_HTML}</div></div><div class=q5>Made up in 2024</div>""",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>Made up in 2024</table>",
    "interrupted": f"""<form><nav>{NAV_LINKS_HTML}</nav><article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class=ad>{NOISE}</div><ul><li>{SHORT}</ul><aside><p>{NOISE}</aside><blockquote>{LAST}</blockquote>
        <div class=share>{NAV_LINKS_HTML}</div></article></form>""",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def labeller(spark, data_dir):
    return fit_block_labeller(
        queries.read_table(spark, str(data_dir / "sf0.001"), "pages")
    )


def run_extraction(spark, labeller, pages):
    rows = [
        (page_id, None, html, "clash", "clash") for page_id, html in enumerate(pages)
    ]
    extracted = (
        extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA), labeller)
        .orderBy("page_id")
        .collect()
    )
    assert [row.n_chars for row in extracted] == [len(row.text) for row in extracted]
    return [row.text for row in extracted]


@pytest.mark.parametrize(
    "html, texts",
    [
        (
            "<p>a <b>b</b>c\n &amp;lt; &#x1F600;&nbsp;<p>1 < 2",
            ["a bc &lt; 😀", "1 < 2"],
        ),
        (
            "<title>t</title><script>'</p>x'</script><STYLE>p{}</STYLE><!-- <p>c -->a<script>b",
            ["a"],
        ),
        ("a<br>b<br> <br/>c", ["a b", "c"]),
        (
            "<p title='a>b'>x<span hidden>y</span><svg><text>z</text></svg></i></div>w",
            ["x", "w"],
        ),
        ("<div style='display: none'><p>x</div>y<a href='", ["y"]),
    ],
)
def test_block_parsing_handles_markup_edge_cases(html, texts):
    assert [block.text for block in page_blocks(html)] == texts


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    model = SequenceLabeller(5, width=3)
    model.weights = {
        name: values.astype(float) for name, values in model.weights.items()
    }
    features = rng.normal(size=(9, 5))
    labels = rng.random(9) < 0.5
    lengths = np.array([2, 0, 6, 1])

    def compute_loss():
        probs = model.probabilities(features, lengths)
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in model.gradients(features, labels, lengths).items():
        loss_before = compute_loss()
        delta = 1e-7 * rng.normal(size=gradient.shape)
        model.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        ), name


def test_predictions_use_bidirectional_context_from_same_page_only():
    model = SequenceLabeller(4)
    features = np.ones((7, 4), np.float32)
    lengths = np.array([5, 2])
    probs_before = model.probabilities(features, lengths)
    features[2] = -3
    assert (model.probabilities(features, lengths) != probs_before).tolist() == [
        True
    ] * 5 + [False] * 2


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    actual = dict(zip(LAYOUTS, run_extraction(spark, labeller, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, "\n\n".join([TITLE, FIRST, SHORT, LAST]))


def test_labeller_accuracy_on_held_out_layouts(labeller):
    generator = PageGenerator(words(5_000, 0), seed=99)
    blocks, labels = zip(*(label_by_marker(generator.page()) for _ in range(300)))
    assert (
        (labeller.probabilities(*vectorise_blocks(blocks)) >= 0.5)
        == np.concatenate(labels)
    ).mean() > 0.97


def test_handles_empty_long_and_deeply_nested_pages(spark, labeller):
    long_page = f"<nav>{NAV_LINKS_HTML}</nav><article>{f'<p>{LAST}' * 5_000}</article><footer>Made up</footer>"
    pages = [None, "", "<div>" * 100_000, "<a " * 100_000, long_page, long_page]
    assert run_extraction(spark, labeller, pages) == [
        "",
        "",
        "",
        "",
        *["\n\n".join([LAST] * 5_000)] * 2,
    ]


def test_query_extracts_article_from_every_page(spark, sample_folder):
    def extract_article(html):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(part).split()) for part in parts))
        )

    pages = pd.read_parquet(f"{sample_folder}/pages.parquet").sort_values("page_id")
    actual = queries.main_texts(spark, sample_folder).toPandas().sort_values("page_id")
    assert (
        actual.text.tolist() == pages.html.map(extract_article).tolist()
        and actual.url.tolist() == pages.url.tolist()
    )
