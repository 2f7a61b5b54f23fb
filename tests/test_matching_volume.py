"""Tests that the similarity join's storage and shuffle volume stay within a small multiple of its input size."""

import random
from pathlib import Path
from string import ascii_lowercase
from urllib.parse import urlparse

import pytest
from millrace.operators import matching, similarity_join
from millrace.operators.similarity_join import (
    TASK_CHARACTERS_SETTING,
    find_similar_pairs,
)
from millrace.storage.scratch import get_checkpoint_dir
from tests.compare import assert_rows

# Synthetic strings of random letters, so that no two texts are similar.
TEXTS = [
    "".join(random.Random(seed).choices(ascii_lowercase, k=40)) for seed in range(600)
]


@pytest.fixture
def shuffled(monkeypatch):
    """Capture the DataFrames that are shuffled to the matching tasks."""
    captured_dfs = []

    def spy_spread(*args, original=similarity_join._spread):
        captured_dfs.append(original(*args))
        return captured_dfs[-1]

    monkeypatch.setattr(similarity_join, "_spread", spy_spread)
    return captured_dfs


@pytest.fixture
def on_disk(spark):
    """Return a function that lists the labels of scratch tables the test has created and not yet deleted."""
    checkpoint_dir = Path(urlparse(get_checkpoint_dir(spark)).path)
    existing_paths = set(checkpoint_dir.glob("millrace-*/*"))
    return lambda: sorted(
        path.name.partition("-")[0]
        for path in set(checkpoint_dir.glob("millrace-*/*")) - existing_paths
    )


@pytest.fixture
def catalog(table):
    """Twenty recordings by one artist."""
    rows = [
        (line_no, title, "Ana Bo", *[line_no / 20] * 7)
        for line_no, title in enumerate(TEXTS[:20])
    ]
    feature_schema = ", ".join(
        f"{name} double" for name in matching.UNIT_INTERVAL_FEATURES
    )
    return table(
        f"line_no long, track_name string, artists string, {feature_schema}", rows
    )


@pytest.fixture
def tracks(table):
    """The catalog's recordings, each with a typo in its title and the artist's names swapped."""
    return table(
        "title string, artist_main string",
        [(f"{title}s", "Bo Ana") for title in TEXTS[:20]],
    )


def test_many_small_blocks_are_not_replicated(table, configured, shuffled):
    rows = [
        (block, variant)
        for block, text in enumerate(TEXTS[:200])
        for variant in (text, f"{text}s")
    ]
    with configured(TASK_CHARACTERS_SETTING, 10_000):
        pairs_df = find_similar_pairs(
            table("block int, text string", rows), None, 85, blocks=["block"]
        )
    assert_rows(
        pairs_df.select("left.block", "left.text"), list(enumerate(TEXTS[:200]))
    )
    assert shuffled[0].count() == 2 * len(rows)


@pytest.mark.parametrize("growth", [1, 6, 24])
def test_replication_factor_does_not_exceed_task_count(growth):
    left_size = 100 * growth
    right_size = 550 * growth
    task_capacity = 256
    grid_rows, grid_columns = similarity_join._ways(
        left_size, right_size, 12, task_capacity
    )
    assert max(grid_rows, grid_columns) <= 12 and left_size / grid_rows <= task_capacity


def test_match_tracks_shuffles_only_text_column_of_tracks(tracks, catalog, shuffled):
    matches_df = matching.match_tracks(tracks, matching.prepare_catalog(catalog))
    assert_rows(
        matches_df.select("audio_match_type", "catalog_line_no"),
        [("fuzzy", line_no) for line_no in range(20)],
    )
    assert shuffled[-1].select("left.*").columns == ["text"]


def test_self_join_evaluates_input_once(spark, table):
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    texts_df = table("text string", zip([*TEXTS[:9], f"{TEXTS[0]}s"]))
    pairs_df = find_similar_pairs(
        texts_df.mapInArrow(count_rows, texts_df.schema), None, 85
    )
    assert_rows(pairs_df.select("left.text"), [(TEXTS[0],)])
    assert row_counter.value == 10


def test_fuzzy_candidates_shuffle_one_key_column_per_side(tracks, catalog, shuffled):
    candidates_df = matching.find_fuzzy_candidates(
        tracks, matching.prepare_catalog(catalog)
    ).select("match_key", "catalog_key")
    assert_rows(
        candidates_df,
        [(f"{title}s ||| bo ana", f"{title} ||| ana bo") for title in TEXTS[:20]],
    )
    assert shuffled[0].select("left.*", "right.*").columns == [
        "text",
        "catalog_line_no",
        "text",
    ]


def test_enrichment_keeps_only_matches_on_disk(tracks, catalog, on_disk):
    enriched_df = matching.enrich_with_audio_features(tracks, catalog)
    assert on_disk() == ["matches"]
    assert_rows(
        enriched_df.select("title", "valence"),
        [(f"{TEXTS[line_no]}s", line_no / 20) for line_no in range(20)],
    )
