"""Tests for PII detection and masking. All addresses and numbers are synthetic."""

import random
from hashlib import sha256

import pandas as pd

from closebook.llm import queries
from closebook.llm.personal_data import (
    HIGH_CONFIDENCE_RECOGNIZERS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm import brute_force
from tests.llm.made_up import collect_sorted_by_id, documents

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def collect_pii_spans(spark, texts, **kwargs):
    return [
        row.spans
        for row in collect_sorted_by_id(
            find_personal_data(documents(spark, texts), **kwargs)
        )
    ]


def test_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        CARD,
        "a@b.c",
        *"_@.- +1",
        "00",
        "255",
        "256",
        "10.0.0.1",
        "+1 (555) 010-9999",
        "😀",
        "\n",
    ]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "0000255.00.0.1",
        "1.2.3." + "9" * 20,
        "order " + CARD,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(1_500)
    ]
    actual = [
        [(s.kind, s.start, s.end) for s in spans]
        for spans in collect_pii_spans(
            spark, texts, recognizers=HIGH_CONFIDENCE_RECOGNIZERS
        )
    ]
    assert actual == list(map(brute_force.certain_spans, texts))


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " 1",
        "1 " * 150_000,
        "x@" + "y." * 100_000 + "z",
        "é a@b.c " * 20_000,
    ]
    spans_per_doc = collect_pii_spans(spark, texts)
    assert list(map(len, spans_per_doc)) == [0, 0, 0, 1, 20_000]
    assert [span.start for span in spans_per_doc[-1]] == list(range(2, 160_000, 8))
    assert (
        collect_sorted_by_id(mask_personal_data(documents(spark, texts)))[-1].text
        == "é [EMAIL] " * 20_000
    )


def test_detection_uses_checksums_and_context_words(spark):
    cases = {
        f"pay {IBAN} today": ["iban"],
        f"pay {IBAN.replace('82', '83')} today": [],
        "my SSN is 123-45-6789": ["ssn"],
        "see 123-45-6789": [],
        "my SSN is 666-45-6789": [],
        "Call (555) 010-9999": ["local_phone"],
        "part 555-010-9999": [],
        "call +1 (555) 010-9999": ["phone"],
    }
    assert [
        [span.kind for span in spans] for spans in collect_pii_spans(spark, list(cases))
    ] == list(cases.values())
    boosted, baseline, penalised = (
        spans[0].score
        for spans in collect_pii_spans(spark, [f"Visa {CARD}", CARD, f"{CARD} serial"])
    )
    assert boosted > baseline > penalised


def test_trailing_text_does_not_prevent_iban_or_card_detection(spark):
    cases = {
        "BE68 5390 0754 7034 BIC GEBABEBB": "[IBAN] BIC GEBABEBB",
        "ES9121000418450200051332 100 EUR": "[IBAN] 100 EUR",
        f"AT61 1904 3002 3457 3201 {IBAN}": "[IBAN] [IBAN]",
        f"Visa {CARD} 12/29": "Visa [PAYMENT_CARD] 12/29",
        f"{CARD} 123 (CVV)": "[PAYMENT_CARD] 123 (CVV)",
        f"readings {CARD} 1200 1300": f"readings {CARD} 1200 1300",
        f"Visa {CARD[:-1]}2 1200 1300": f"Visa {CARD[:-1]}2 1200 1300",
    }
    assert [
        row.text
        for row in collect_sorted_by_id(
            mask_personal_data(documents(spark, list(cases)))
        )
    ] == list(cases.values())


def test_masking_preserves_all_rows_and_non_pii_text(spark):
    cases = {
        None: None,
        "": "",
        "nothing in 2024": "nothing in 2024",
        "\ufeff😀 a@b.c\ufeff and 10.0.0.1.": "\ufeff😀 [EMAIL]\ufeff and [IP].",
        "me@10.0.0.1.example 10.0.0.2": "[EMAIL] [IP]",
        f"{CARD}+1 555 010 9999": "[CARD][PHONE]",
    }
    ids = [1, 2, 3, 4, 5, None]
    assert collect_sorted_by_id(
        mask_personal_data(documents(spark, list(cases), ids))
    ) == collect_sorted_by_id(documents(spark, cases.values(), ids))


def test_query_matches_brute_force(spark, sample_folder):
    expected = []
    for text in (
        pd.read_parquet(f"{sample_folder}/documents.parquet").sort_values("doc_id").text
    ):
        spans = brute_force.certain_spans(text)
        serialised = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        expected.append((*counts, sha256(serialised.encode()).hexdigest(), serialised))
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            queries.personal_data_spans(spark, sample_folder)
        )
    ] == expected
