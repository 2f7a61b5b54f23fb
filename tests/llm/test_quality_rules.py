"""Tests for the text statistics and adaptive thresholds used by the quality rules."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import queries, queries_sql
from millrace.llm.quality_rules import (
    QualityRules,
    filter_by_quality,
    evaluate_quality,
    text_counts,
)
from millrace.llm.sketches import QuantileSketch
from tests.compare import assert_matches_sql, assert_rows
from tests.llm.samples import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    PYTHON_OPERATOR_PATTERN,
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    add_conflicting_columns,
)


def insert_symbols(text):
    return text.replace(" ", "&& ")


def test_base_counts_match_reference_sql(spark, corpus, corpus_duck):
    evaluated_df = queries.quality_verdicts(spark, corpus)
    assert_matches_sql(
        evaluated_df.drop("kept", "failed_rules"),
        corpus_duck,
        queries_sql.BASE_QUALITY_COUNTS,
    )
    assert evaluated_df.filter("kept IS NULL OR kept AND base_failed").isEmpty()
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(evaluated_df))


def test_repeated_word_count_is_exact_despite_hash_collisions(table):
    rng = random.Random(2)
    word_lists = [rng.choices("abc", k=rng.randint(0, 14)) for _ in range(500)]
    # Use enough distinct trigrams to cause 32-bit hash collisions.
    word_lists.append([f"{rng.getrandbits(40):x}" for _ in range(250_000)])

    def count_repeated_words(words):
        trigrams = list(zip(words, words[1:], words[2:]))
        counts = Counter(trigrams)
        return len(
            {
                start + offset
                for start, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for offset in range(3)
            }
        )

    docs_df = table("at int, text string", enumerate(map(" ".join, word_lists)))
    assert_rows(
        docs_df.select("at", text_counts(F.col("text"))["n_repeat_words"]),
        enumerate(map(count_repeated_words, word_lists)),
    )


def test_merged_sketch_quantiles_are_within_relative_error(table):
    values = np.append(
        np.random.default_rng(5).lognormal(sigma=3, size=2000), np.zeros(300)
    )
    sketch = QuantileSketch(error=0.01)
    probabilities = [0, 0.1, 0.25, 0.75, 0.99]
    values_df = table(
        "part int, value double",
        [(i % 7, value) for i, value in enumerate(values.tolist())],
    )
    partial_sketches_df = sketch.build(
        values_df.withColumn("whole", F.lit(1)), ["whole", "part"], F.col("value")
    )
    (merged,) = sketch.quantiles(
        sketch.merge(partial_sketches_df, ["whole"]), ["whole"], probabilities
    ).collect()
    assert merged.quantiles == pytest.approx(
        np.quantile(values, probabilities, method="lower"), rel=0.01
    )


def test_thresholds_fall_back_from_source_to_language_to_corpus(table):
    rows = [(None, generate_text(i, 80), "en", "books") for i in range(120)]
    rows += [
        (None, insert_symbols(generate_text(i, 80)), "code", "scripts")
        for i in range(20)
    ]
    groups = [
        ("en", "books"),
        ("code", "scripts"),
        ("en", "rare"),
        ("code", None),
        (None, None),
    ]
    rows += [
        (doc_id, insert_symbols(generate_text(999, 80)), *group)
        for doc_id, group in enumerate(groups)
    ]
    evaluated_df = evaluate_quality(
        table(DOCUMENT_SCHEMA, rows), QualityRules(min_group=20)
    )
    expected = [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, True, False),
        (4, False, True),
    ]
    result_df = evaluated_df.select(
        "doc_id", "kept", F.array_contains("failed_rules", "symbols")
    )
    assert_rows(result_df, expected + [(None, True, False)] * 140)


def test_repetition_below_base_cutoff_uses_per_source_thresholds(table):
    # The repetitive texts are synthetic test data.
    def generate_lyrics(seed, num_verses, num_refrains):
        return "\n".join(
            [generate_text(100 * seed + i, 60) for i in range(num_verses)]
            + ["kalo miren"] * num_refrains
        )

    rows = [(None, generate_text(i, 80), "en", "books") for i in range(60)]
    rows += [(None, generate_lyrics(i, 12, 8), "en", "songs") for i in range(60)]
    rows += [
        (0, generate_lyrics(99, 12, 8), "en", "books"),
        (1, generate_lyrics(99, 12, 8), "en", "songs"),
    ]
    rows += [(2, generate_lyrics(99, 1, 2), "en", "books")]
    rows += [
        (
            3,
            " ".join(
                [generate_text(1, 239), generate_text(2, 522), generate_text(1, 239)]
            ),
            "en",
            "books",
        )
    ]
    rows += [
        (
            4,
            "\n".join(
                [generate_text(1, 13), generate_text(2, 29), generate_text(1, 13)]
            ),
            "en",
            "books",
        )
    ]
    result_df = evaluate_quality(table(DOCUMENT_SCHEMA, rows)).select(
        "doc_id", "kept", F.array_join("failed_rules", ",")
    )
    rejected = [(0, False, "duplicate_lines"), (3, False, "repeated_words")]
    assert_rows(
        result_df,
        rejected + [(doc_id, True, "") for doc_id in [1, 2, 4, *[None] * 120]],
    )


def test_rejects_low_quality_documents_and_keeps_clean_ones(spark, sample_dir):
    data_dir = str(sample_dir / "sf0.01")
    evaluated_df = queries.quality_verdicts(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        evaluated_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02


def test_filter_preserves_duplicate_rows_and_all_columns(table):
    valid_rows = [
        (10, generate_text(1, 60)),
        (10, generate_text(1, 60)),
        (None, generate_text(2, 500)),
    ]
    docs_df = table(
        DOCUMENT_SCHEMA,
        [(*row, None, None) for row in [*enumerate(EDGE_CASE_TEXTS), *valid_rows]],
    )
    docs_df = add_conflicting_columns(docs_df).withColumns(
        {"kept": F.lit(False), "n_words": F.lit("many")}
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert_rows(
        filtered_df.select("doc_id", "text", "kept", "n_words"),
        [(*row, False, "many") for row in valid_rows],
    )
    assert_conflicting_columns_preserved(filtered_df)


def test_handles_empty_and_all_null_input(table):
    assert evaluate_quality(table(DOCUMENT_SCHEMA, [])).isEmpty()
    assert_rows(
        evaluate_quality(table(DOCUMENT_SCHEMA, [(None,) * 4])).select(
            "n_words", "kept"
        ),
        [(0, False)],
    )
