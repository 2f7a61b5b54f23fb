"""Per-stage and end-to-end tests for the corpus pipeline, using synthetic documents."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from millrace.llm.pieces import decode
from millrace.llm.queries import read_table, load_training_tokenizer
from millrace.storage.scratch import materialize
from tests.compare import collect_sorted_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    count_text_shuffles,
    add_conflicting_columns,
)

SCHEMA = f"{DOCUMENT_SCHEMA}, n_chars long"


def test_each_stage_produces_expected_output(spark, table, tmp_path):
    clean_texts = {doc_id: generate_text(doc_id, 120) for doc_id in range(60)} | {
        60: f"{generate_text(60, 120)} Write to jo@example.org today."
    }
    low_quality_texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                "spam " * 200,
                generate_text(70, 120).upper().replace(" ", "!! "),
            ],
            start=100,
        )
    )
    texts = [
        *clean_texts.items(),
        *low_quality_texts.items(),
        (0, clean_texts[0]),
        (200, clean_texts[1].replace(" ", "  ")),
        (None, clean_texts[2]),
    ]
    rows = [
        (doc_id, text, None, (None, "a", "b")[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    add_conflicting_columns(table(SCHEMA, rows)).write.parquet(
        str(tmp_path / "documents.parquet")
    )

    outputs = [spark.read.parquet(str(tmp_path / "documents.parquet"))]
    for name, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path)), name))
    input_df, filtered_df, deduplicated_df, redacted_df, mixed_df, encoded_df = outputs
    assert all(output_df.dtypes == input_df.dtypes for output_df in outputs[:-1])
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*clean_texts, 0, 200, None]
    )
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        list(clean_texts)
    )

    clean_texts[60] = clean_texts[60].replace("jo@example.org", "[EMAIL]")
    assert collect_sorted_rows(redacted_df.select("doc_id", "text", "n_chars")) == [
        (doc_id, clean_texts[doc_id], len(clean_texts[doc_id]))
        for doc_id in clean_texts
    ]
    copy_counts = Counter(row.doc_id for row in mixed_df.collect())
    assert (
        max(copy_counts.values()) == 2
        and abs(copy_counts.total() - 1.5 * len(clean_texts)) <= 2
    )
    decoded_df = decode(encoded_df, load_training_tokenizer()).select(
        "doc_id", "decoded"
    )
    assert collect_sorted_rows(decoded_df) == collect_sorted_rows(
        mixed_df.select("doc_id", "text")
    )
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path))
    ) == collect_sorted_rows(encoded_df)


@pytest.fixture(scope="module")
def odd_documents(table):
    """Return edge cases: nulls in every column, blank and very long texts, a duplicate row, and an id with two texts."""
    texts = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(4, 40_000)),
        *[(5, generate_text(5, 80))] * 2,
        (6, generate_text(6, 80)),
    ]
    texts += [
        (6, f"{generate_text(7, 80)} jo@example.org"),
        (None, generate_text(8, 80)),
    ]
    docs_df = table(
        SCHEMA,
        [
            *[(doc_id, text, None, None, len(text or "")) for doc_id, text in texts],
            (None,) * 5,
        ],
    )
    output_columns = [
        "kept",
        "n_words",
        "spans",
        "target",
        "rows",
        "repeat",
        "token_ids",
        "decoded",
        "component_id",
    ]
    return materialize(
        add_conflicting_columns(docs_df).withColumns(
            {name: F.lit(name) for name in output_columns}
        ),
        "odd",
    )


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_good_documents, [4, 5, 5, 6, 6, None]),
        (corpus_pipeline.keep_one_of_each_group, [1, 4, 5, 6, 6, None]),
        (corpus_pipeline.redact, [1, 2, 3, 4, 5, 5, 6, 6, None, None]),
    ],
)
def test_stage_keeps_expected_edge_case_rows_and_preserves_columns(
    spark, odd_documents, stage, ids
):
    result_df = materialize(stage(spark, odd_documents, ""), "stage")
    assert result_df.dtypes == odd_documents.dtypes
    output_rows, input_rows = (
        df.drop("text", "n_chars").collect() for df in (result_df, odd_documents)
    )
    assert Counter(row.doc_id for row in output_rows) == Counter(ids) and all(
        row in input_rows for row in output_rows
    )


def test_mix_preserves_edge_case_rows_and_drops_blank_texts(spark, odd_documents):
    mixed_rows = corpus_pipeline.mix(spark, odd_documents, "").collect()
    input_rows = odd_documents.collect()
    assert all(row in input_rows for row in mixed_rows)
    for row in input_rows:
        min_copies = input_rows.count(row) if (row.text or "").split() else 0
        assert min_copies <= mixed_rows.count(row) <= 2 * min_copies


def test_tokenize_encodes_all_edge_case_rows(spark, odd_documents):
    decoded_rows = decode(
        corpus_pipeline.tokenize(spark, odd_documents, ""), load_training_tokenizer()
    ).collect()
    expected = Counter((row.doc_id, row.text or "") for row in odd_documents.collect())
    assert Counter((row.doc_id, row.decoded) for row in decoded_rows) == expected
    assert {row.n_tokens for row in decoded_rows if not row.decoded} == {2}


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_one_of_each_group, corpus_pipeline.mix]
)
def test_stage_with_join_shuffles_text_once(spark, corpus, configured, stage):
    with configured("spark.sql.autoBroadcastJoinThreshold", -1):
        assert (
            count_text_shuffles(
                stage(spark, read_table(spark, corpus, "documents"), corpus)
            )
            == 1
        )


def test_pipeline_handles_empty_corpus(spark, table, tmp_path):
    table(SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
