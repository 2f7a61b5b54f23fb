"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.pii import detect_pii, fit_detector, redact_pii
from millrace.llm.pii_examples import generate_synthetic_examples
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    get_physical_plan,
    add_conflicting_columns,
)

CARD = "4111 1111 1111 1111"


def extract_digits(text):
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(text)))
    )
    return 16 <= len(extract_digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def find_validated_spans(text):
    candidates = (
        (kind, is_valid, re.finditer(pattern, text or ""))
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    )
    return [
        (kind, *match.span())
        for kind, is_valid, matches in candidates
        for match in matches
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def detector(spark):
    return fit_detector(generate_synthetic_examples(spark))


def test_pii_query_matches_reference_without_python_udfs_or_shuffles(
    spark, corpus, documents
):
    def summarize_spans(spans):
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return *counts, sha256(serialized.encode()).hexdigest(), serialized

    spans_df = queries.personal_data_spans(spark, corpus)
    assert not re.search(
        f"{PYTHON_OPERATOR_PATTERN}|Exchange", get_physical_plan(spans_df)
    )
    assert_rows(
        spans_df,
        [
            (doc["doc_id"], *summarize_spans(find_validated_spans(doc["text"])))
            for doc in documents
        ],
    )


def test_certain_spans_match_reference_rules_on_random_texts(table, detector):
    rng = random.Random(14)
    fragments = [
        *"@@...--  +(_a😀",
        "b.c",
        "1",
        "25",
        "256",
        "0007",
        "1.2.3",
        "+49 30",
        "5550123",
        CARD,
        "x@y.z",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(3000)]
    detections = detect_pii(table("text string", zip(texts)), detector).collect()
    assert {kind for text in texts for kind, _, _ in find_validated_spans(text)} == set(
        REFERENCE_RULES
    )
    for text, spans in detections:
        assert sorted(span[:3] for span in spans if span.certain) == sorted(
            find_validated_spans(text)
        )


def test_precision_and_recall_on_unseen_examples(spark, detector):
    examples_df = generate_synthetic_examples(spark, 1500, seed=1).withColumnRenamed(
        "spans", "truth"
    )
    rows = detect_pii(examples_df, detector).collect()
    true_spans, detected_spans = (
        {(row.text, *span[:3]) for row in rows for span in row[column]}
        for column in ("truth", "spans")
    )
    classifier_spans = {
        (row.text, *span[:3]) for row in rows for span in row.spans if not span.certain
    }
    assert len(true_spans & detected_spans) > 0.9 * len(true_spans) and len(
        true_spans & classifier_spans
    ) > 0.95 * len(classifier_spans)


def test_uses_context_to_resolve_ambiguous_matches(table, detector):
    redactions = {
        "Call me on 4155550123 tonight": "Call me on [PHONE] tonight",
        "ask (415) 555-0123 or jo [at] example [dot] org": "ask [PHONE] or [EMAIL]",
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "SSN [SSN], IBAN [IBAN].",
        f"card {CARD} 11/29": "card [CARD] 11/29",
        f"so (415) 555-0123 {CARD.replace(' ', '')} 10.0.0.1": "so [PHONE] [CARD] [IP]",
        "😀\ufeffjo@example.org\ufeff😀 10.0.0.1": "😀\ufeff[EMAIL]\ufeff😀 [IP]",
        "+1 (415) 555-0123 and jo@10.0.0.1": "[PHONE] and [EMAIL]",
    }
    non_pii_texts = [
        "Order 4155550123 shipped on 2021-03-14 at 12:30:45",
        "From 1914-1918 some 3 500 000 people, or 12.5%, left",
        "ISBN 978-3-16-148410-0, version 300.1.2.3, pi 3.14159265358979",
        "the number 4111 1111 1111 1112 fails its checksum",
        "look at this dot here, in std::vector",
    ]
    redactions |= dict(zip(non_pii_texts, non_pii_texts))
    docs_df = table("text string", zip(redactions)).select(
        F.col("text").alias("original"), "text"
    )
    assert dict(redact_pii(docs_df, detector).collect()) == redactions


def test_handles_edge_case_and_long_texts(table, detector):
    unchanged = [
        *EDGE_CASE_TEXTS,
        "1" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + "-" * 100_000,
    ]
    rows = [
        *enumerate(unchanged),
        (None, "é a@b.co " * 10_000),
        (99, "a@b" + ".c" * 50_000),
        (99, "a@b.c"),
    ]
    redacted_df = redact_pii(
        add_conflicting_columns(table(TEXT_SCHEMA, rows)), detector
    )
    expected = [
        *enumerate(unchanged),
        (None, "é [EMAIL] " * 10_000),
        (99, "[EMAIL]"),
        (99, "[EMAIL]"),
    ]
    assert_rows(redacted_df.select("doc_id", "text"), expected)
    assert_conflicting_columns_preserved(redacted_df.drop("text"))
    assert detect_pii(table(TEXT_SCHEMA, []), detector).collect() == []


def test_untrained_detector_redacts_only_spans_marked_certain(spark, table):
    docs_df = table("text string", [("phone (415) 555-0123, jo@example.org",)])
    untrained_detector = fit_detector(generate_synthetic_examples(spark, 0))
    assert_rows(
        redact_pii(docs_df, untrained_detector), [("phone (415) 555-0123, [EMAIL]",)]
    )
