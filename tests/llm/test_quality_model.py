"""Tests for the additive quality model's accuracy on held-out data."""

import numpy as np
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.quality_model import (
    FEATURES,
    TrainingSettings,
    fit_quality_model,
    score_quality,
)
from millrace.llm.sampling import bounded_sample
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    generate_text,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    data_dir = str(sample_dir / "sf0.01")
    scores_df = queries.quality_scores(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels")
    held_out_df = scores_df.filter("held_out").join(labels_df, "doc_id")
    recall_by_class = dict(
        held_out_df.groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert (
        scores_df.count() == 1000
        and recall_by_class[0] > 0.9
        and recall_by_class[1] > 0.97
    )

    (tmp_path / "documents.parquet").symlink_to(
        sample_dir / "sf0.01" / "documents.parquet"
    )
    flipped_labels_df = labels_df.withColumn(
        "quality", F.expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(scores_df)


def test_learns_pairwise_feature_interaction(table):
    features = np.random.default_rng(4).random((4000, len(FEATURES)), np.float32)
    labels = (features[:, 2] > 0.4) != (features[:, 7] > 0.6)
    rows = list(zip(features.tolist(), labels.astype(float).tolist()))
    model = fit_quality_model(
        table("features array<float>, label double", rows[:3000]),
        TrainingSettings(max_rows=2500),
    )
    held_out_df = table("features array<float>, label double", rows[3000:])
    is_correct = (model.score(F.col("features")) >= 0.5) == (F.col("label") == 1)
    assert (2, 7) in model.tables and held_out_df.filter(is_correct).count() > 900


def test_handles_edge_case_documents_and_labels(table):
    texts = [
        *(generate_text(i, 60) for i in range(40)),
        *("BUY NOW!! " * (20 + i) for i in range(40)),
    ]
    edge_case_rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(7, 50_000)], start=100),
        (0, texts[0]),
        (None, texts[0]),
    ]
    labels = [(doc_id, int(doc_id < 40)) for doc_id in range(80)] + [
        (1, 1),
        (2, None),
        (3, 7),
        (None, 0),
        (999, 0),
    ]
    docs_df = add_conflicting_columns(
        table(TEXT_SCHEMA, [*enumerate(texts), *edge_case_rows])
    )
    scored_rows = collect_sorted_rows(
        score_quality(docs_df, add_conflicting_columns(table(LABEL_SCHEMA, labels)))
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(texts) + len(edge_case_rows) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert all((scores[doc_id] > 0.5) == (doc_id < 40) for doc_id in range(80))
    assert scores[None] == scores[0] and scores[100] == scores[101] == scores[102]


def test_handles_empty_labels_or_documents(table):
    assert_rows(
        score_quality(table(TEXT_SCHEMA, [(1, "a")]), table(LABEL_SCHEMA, [])),
        [(1, 0.5)],
    )
    assert (
        score_quality(table(TEXT_SCHEMA, [(1, "a")]), table(LABEL_SCHEMA, [(1, 1)]))
        .first()
        .score
        > 0.5
    )
    assert score_quality(
        table(TEXT_SCHEMA, []), table(LABEL_SCHEMA, [(1, 1)])
    ).isEmpty()


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(5000, numPartitions=num_partitions), 300).collect()
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 300
    assert bounded_sample(spark.range(20), 300).count() == 20
