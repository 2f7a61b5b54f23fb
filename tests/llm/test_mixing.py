"""Tests for source mixing: targets checked against a reference implementation, and rounding guarantees."""

import random
import re
from collections import Counter
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from millrace.llm import queries
from millrace.llm.columns import WORD
from millrace.llm.mixing import (
    MixSettings,
    mix_sources,
    plan_mix,
    weights_by_name,
    round_robin_weights,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    fail_first_task_attempt,
    add_conflicting_columns,
)

SOURCE_TEXT_SCHEMA = "doc_id long, source string, text string"


def compute_reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        targets = {
            source: capped.get(source, weights[source] * size_per_weight)
            for source in sizes
        }
        if not (
            newly_capped := {
                source: 2 * size
                for source, size in sizes.items()
                if targets[source] > 2 * size
            }
        ):
            return targets
        capped |= newly_capped


def test_each_source_meets_target_within_half_a_document(spark, corpus, documents):
    plan = {row.doc_id: row for row in queries.source_mix(spark, corpus).collect()}
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for doc in documents:
        row = plan[doc["doc_id"]]
        assert row.size == len(re.findall(WORD, doc["text"] or "")) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[doc["source"]] += row.size
        sampled_sizes[doc["source"]] += row.taken
        max_doc_sizes[doc["source"]] = max(max_doc_sizes[doc["source"]], row.size)
    targets = compute_reference_targets(sizes)
    for doc in documents:
        assert plan[doc["doc_id"]][2:4] == (
            sizes[doc["source"]],
            pytest.approx(targets[doc["source"]]),
        )
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2 + 1e-6
        for source in sizes
    )


def test_multilevel_rounding_preserves_total_and_is_unbiased_and_deterministic(
    table, configured
):
    rng = random.Random(6)
    docs_df = table(
        SOURCE_TEXT_SCHEMA,
        [(i, "hot", "w " * rng.choice([3, 10, 40])) for i in range(4000)],
    )
    settings = MixSettings(volume=1.3, fan_in=16)
    weights = weights_by_name({"hot": 1})
    plan = collect_sorted_rows(plan_mix(docs_df, weights, settings))
    assert abs(sum(size * copies for _, size, _, _, copies in plan) - plan[0][3]) <= 20
    for length in (3, 10, 40):
        copies = [row[4] for row in plan if row[1] == length]
        assert set(copies) == {1, 2} and sum(copies) / len(copies) == pytest.approx(
            1.3, abs=0.04
        )
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        assert (
            collect_sorted_rows(
                plan_mix(fail_first_task_attempt(docs_df), weights, settings)
            )
            == plan
        )


def test_duplicate_rows_are_sampled_proportionally_and_spread_across_partitions(table):
    docs_df = table(
        SOURCE_TEXT_SCHEMA,
        [
            *[(0, "web", "the same words")] * 900,
            *[(i, "web", "some words") for i in range(1, 100)],
        ],
    )
    settings = MixSettings(volume=1.3, run_length=50)
    weights = weights_by_name({"web": 1})
    plan = collect_sorted_rows(plan_mix(docs_df, weights, settings))
    assert (
        len(plan) == 999
        and abs(sum(size * copies for _, size, _, _, copies in plan) - plan[0][3])
        <= 1.5
    )
    assert Counter(copies for doc_id, *_, copies in plan if doc_id == 0) == {
        1: 630,
        2: 270,
    }

    mixed_rows = (
        mix_sources(docs_df, weights, settings)
        .select("doc_id", F.spark_partition_id())
        .collect()
    )
    assert sorted(doc_id for doc_id, _ in mixed_rows) == sorted(
        row[0] for row in plan for _ in range(row[4])
    )
    assert (
        max(
            Counter(
                partition_id for doc_id, partition_id in mixed_rows if doc_id == 0
            ).values()
        )
        < 1170 / 2
    )


def test_upsampling_edge_case_rows_preserves_all_columns(table):
    rows = [
        (1, "a", "x y"),
        (1, "a", "x y"),
        (None, None, "z " * 100_000),
        (2, "a", None),
        (3, "blank", " "),
    ]
    docs_df = add_conflicting_columns(
        table(SOURCE_TEXT_SCHEMA, [*rows, (4, "unwanted", "x")])
    )
    mixed_df = mix_sources(
        docs_df,
        weights_by_name({"unwanted": 0}, default=1),
        MixSettings(volume=5, max_copies=3),
    )
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df.select("doc_id"), zip([1] * 6 + [None] * 3))
    assert_conflicting_columns_preserved(mixed_df)


def test_handles_empty_input_and_null_text(table):
    assert mix_sources(
        table(SOURCE_TEXT_SCHEMA, []), round_robin_weights([1])
    ).isEmpty()
    assert_rows(
        plan_mix(
            table(SOURCE_TEXT_SCHEMA, [(1, None, None)]), weights_by_name({}, default=1)
        ),
        [(1, 0, 0, 0, 0)],
    )
