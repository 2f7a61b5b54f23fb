"""Tests for substring deduplication against reference SQL and a brute-force baseline."""

import random

import pytest

from millrace.llm import queries, queries_sql
from millrace.llm.substrings import Windows, remove_repeated_passages, super_kmers
from tests.compare import assert_matches_sql, assert_rows, sort_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    fail_first_task_attempt,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def remove_duplicate_substrings_naive(rows, width):
    def extract_ngrams(text):
        words = text.split()
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {
        ngram: doc_id
        for doc_id, text in sorted(rows, reverse=True)
        for ngram in extract_ngrams(text)
    }
    for doc_id, text in rows:
        removed_positions = {
            start + offset
            for start, ngram in enumerate(extract_ngrams(text))
            if min_doc_ids[ngram] < doc_id
            for offset in range(width)
        }
        yield doc_id, " ".join(
            word for i, word in enumerate(text.split()) if i not in removed_positions
        ), len(removed_positions)


def test_query_matches_reference_sql(spark, corpus, corpus_duck):
    assert_matches_sql(
        queries.repeated_passages(spark, corpus),
        corpus_duck,
        queries_sql.REPEATED_PASSAGES,
    )


@pytest.mark.parametrize(
    "windows",
    [Windows(8, 3), Windows(8, 3, bucket_size=4), Windows(8, 9), Windows(1, 1)],
)
def test_matches_brute_force_on_random_repetitive_texts(table, configured, windows):
    rng = random.Random(15)
    passage = generate_text(0, 30)
    texts = [" ".join(rng.choices("abc", k=rng.randint(0, 60))) for _ in range(150)]
    texts += [
        f"{generate_text(i, i % 9)} {passage}\n{generate_text(-i, 5)}"
        for i in range(1, 80)
    ] + ["a " * 500, "b a " * 200] * 3
    rows = [(rng.randrange(200), text) for text in texts]
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 50):
        cleaned_rows = remove_repeated_passages(
            table(TEXT_SCHEMA, rows), windows
        ).collect()
    normalized_rows = [
        (doc_id, " ".join(text.split()), n_removed)
        for doc_id, text, n_removed in cleaned_rows
    ]
    assert sort_rows(normalized_rows) == sort_rows(
        remove_duplicate_substrings_naive(rows, windows.words)
    )


def test_high_frequency_passage_uses_tree_aggregation(table, configured):
    rows = [
        (doc_id, f"opening{doc_id} {generate_text(0, 12)} closing{doc_id}")
        for doc_id in range(250)
    ]
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 2):
        cleaned_df = remove_repeated_passages(
            table(TEXT_SCHEMA, rows), Windows(8, 3, bucket_size=4)
        )
        assert get_physical_plan(cleaned_df).count("Window [") == 3
        assert_rows(cleaned_df, remove_duplicate_substrings_naive(rows, 8))


def test_super_kmers_cover_each_window_once_in_long_runs():
    _, starts, counts = super_kmers(generate_text(1, 5000).encode(), Windows())
    assert starts[0] == 0 and (starts[1:] == (starts + counts)[:-1]).all()
    assert counts.sum() == 5000 - 49 and counts.mean() > 15


def test_preserves_whitespace_edge_case_rows_and_other_columns_after_task_retries(
    table,
):
    passage = generate_text(2, 50)
    long_text = generate_text(3, 60_000)
    unchanged_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, passage),
        (10, passage),
        (None, passage),
        (11, generate_text(2, 49)),
        (12, long_text),
    ]
    expected_changes = {
        (20, f" Intro:\n\n{passage.replace(' ', '\t')}\nThe  end.\n"): (
            " Intro:\n\nThe  end.\n",
            50,
        )
    }
    expected_changes[21, f"{long_text} extra"] = ("extra", 60_000)
    cleaned_df = remove_repeated_passages(
        add_conflicting_columns(
            fail_first_task_attempt(
                table(TEXT_SCHEMA, [*unchanged_rows, *expected_changes])
            )
        )
    )
    expected = [(*row, 0) for row in unchanged_rows] + [
        (doc_id, *result) for (doc_id, _), result in expected_changes.items()
    ]
    assert_rows(cleaned_df.select("doc_id", "text", "n_removed"), expected)
    assert_conflicting_columns_preserved(cleaned_df)


def test_shuffles_documents_only_once(spark, corpus, configured):
    with configured("spark.sql.autoBroadcastJoinThreshold", -1):
        cleaned_df = remove_repeated_passages(
            queries.read_table(spark, corpus, "documents")
        )
        cleaned_df.collect()
    assert "ReusedExchange" in get_physical_plan(cleaned_df)


def test_handles_empty_input(table):
    assert remove_repeated_passages(table(TEXT_SCHEMA, [])).collect() == []
