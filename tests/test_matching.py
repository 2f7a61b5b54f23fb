"""Tests for the similarity join, match rules and connected components, checked against brute-force results."""

import random
from itertools import combinations

import pytest
from millrace.operators.components import connected_components
from millrace.operators.matching import enrich_with_audio_features, prepare_catalog
from millrace.operators.similarity_join import (
    TASK_CHARACTERS_SETTING,
    SignatureIndex,
    find_similar_pairs,
)
from tests import brute_force
from tests.compare import assert_rows
from tests.odd_rows import BEYOND_BMP


def generate_near_threshold_texts(seed: int, threshold: float) -> list[str]:
    """Generate string variants on both sides of the similarity threshold, with edits at one end or at random positions."""
    rng = random.Random(seed)
    alphabet = f"abcdefgh é{BEYOND_BMP}"
    texts = {""}
    for length in [1, 2, 3, 4, 6, 7, 10, 14, 20, 21, 30, 40, 64, 100, 130, 140, 190]:
        base = random.Random(length).choices(alphabet, k=length)
        for _ in range(4):
            chars = list(base)
            relative_pos = rng.choice([0, 1, None])
            insert_prob = rng.choice([0, 0.5, 1])
            for _ in range(
                round(length * (100 - threshold) / 100 * rng.choice([0, 1, 2]))
            ):
                i = int(
                    (rng.random() if relative_pos is None else relative_pos)
                    * max(len(chars) - 1, 0)
                )
                chars[i : i + 1] = (
                    [rng.choice("xyz"), *chars[i : i + 1]]
                    if rng.random() < insert_prob
                    else []
                )
            texts.add("".join(chars))
    return sorted(texts)


def find_expected_matches(pairs, threshold):
    candidates = (
        (a, b)
        for a, b in pairs
        if 200 * min(len(a), len(b)) >= threshold * (len(a) + len(b))
    )
    return [
        (a, b, score)
        for a, b in candidates
        if (score := brute_force.similarity(a, b)) >= threshold
    ]


@pytest.mark.parametrize(
    ("threshold", "task_characters", "buckets"),
    [
        (85, 10**6, 3),
        (85, 5000, 3),
        (85, 10**5, 40),
        (60, 10**6, 3),
        (92.5, 10**6, 3),
        (100, 1000, 20),
    ],
)
def test_similarity_join_matches_brute_force(
    table, configured, threshold, task_characters, buckets
):
    left_texts = generate_near_threshold_texts(1, threshold)
    right_texts = generate_near_threshold_texts(2, threshold)
    with configured(TASK_CHARACTERS_SETTING, task_characters), configured(
        "spark.sql.shuffle.partitions", buckets
    ):
        pairs_df = find_similar_pairs(
            table("text string", zip([*left_texts, None])),
            table("text string", zip(right_texts)),
            threshold,
        )
    expected = find_expected_matches(
        ((a, b) for a in left_texts for b in right_texts), threshold
    )
    assert len(expected) > 15
    assert_rows(
        pairs_df.select("left.text", "right.text", "score").toDF("a", "b", "score"),
        expected,
    )


@pytest.mark.parametrize("task_characters", [2000, 10**5])
def test_self_join_returns_unique_pairs_within_each_block(
    table, configured, task_characters
):
    texts = generate_near_threshold_texts(3, 85)[:45]
    rows = [
        (block, text)
        for i, text in enumerate(texts)
        for block in (None, f"block {i % 2}")
    ]
    with configured(TASK_CHARACTERS_SETTING, task_characters):
        pairs_df = find_similar_pairs(
            table("block string, text string", rows), None, 85, blocks=["block"]
        )
    texts_by_block = {None: texts, "block 0": texts[::2], "block 1": texts[1::2]}
    expected = [
        (block, *pair)
        for block, members in texts_by_block.items()
        for pair in find_expected_matches(combinations(members, 2), 85)
    ]
    text_columns = "`left`.text, `right`.text"
    assert_rows(
        pairs_df.selectExpr(
            "`left`.block",
            f"least({text_columns})",
            f"greatest({text_columns})",
            "score",
        ),
        expected,
    )


def test_materialized_index_is_fully_scanned_for_large_queries_and_pruned_for_small_ones(
    table,
):
    right_texts = generate_near_threshold_texts(2, 85)
    index = SignatureIndex.of(table("text string", zip(right_texts)), 85).stored()
    for left_texts in (
        generate_near_threshold_texts(1, 85),
        [next(text for text in right_texts if len(text) == 20)],
    ):
        pairs_df = index.pairs(table("text string", zip(left_texts))).select(
            "left.text", "right.text", "score"
        )
        assert_rows(
            pairs_df.toDF("a", "b", "score"),
            find_expected_matches(
                ((a, b) for a in left_texts for b in right_texts), 85
            ),
        )
        assert set(index.entries.inputFiles()).isdisjoint(pairs_df.inputFiles()) == (
            len(left_texts) == 1
        )


def test_match_rules_apply_in_priority_order(table):
    catalog_df = table(
        "line_no long, ` Song_Name` string, TRACK_ARTIST string, valence double, Key int",
        [
            (1, "Shape of Yours", "['Ed Sheridn Jr']", 0.1, 1),
            (2, "Shape of You", "['Ed Sheridn']", 0.2, 2),
            (3, "shape of you!", "Ed Sheridn", 0.3, 3),
            (4, "Old Town Roads", "['Lil Nix', 'Billy']", float("nan"), 4),
            (5, "Old Town Roadz", "['Lil Nix']", 0.5, 5),
        ],
    )
    tracks = [
        ("SHAPE OF YOU", "ed sheridn"),
        ("Shape of You", "Ed Sheridn Jr"),
        ("Old Town Road", "Lil Nix"),
    ]
    tracks += [("Hum", "Cy"), (None, "Cy")]
    enriched_df = enrich_with_audio_features(
        table("title string, artist string", [*tracks, tracks[0]]), catalog_df
    )
    assert enriched_df.columns == [
        "title",
        "artist",
        "audio_match_type",
        "audio_match_score",
        "valence",
        "pitch_key",
    ]
    expected_matches = [
        ("exact", 100, 0.2, 2),
        ("fuzzy_artist", 2000 / 23, 0.2, 2),
        ("fuzzy", 5000 / 51, None, 4),
        *[("no_match", 0, None, None)] * 2,
    ]
    assert_rows(
        enriched_df,
        [
            (*track, *match)
            for track, match in [
                *zip(tracks, expected_matches),
                (tracks[0], expected_matches[0]),
            ]
        ],
    )


def test_prepare_catalog_requires_artists_column(table):
    with pytest.raises(ValueError, match="no column for artists"):
        prepare_catalog(table("line_no long, name string", [(1, "Hum")]))


@pytest.mark.parametrize("edges_per_batch", [1, 20, 1000])
def test_connected_components_handles_chains_stars_and_pairs(
    table, configured, edges_per_batch
):
    chain = list(range(100, 160))
    star = list(range(200, 240))
    random.Random(7).shuffle(chain)
    edges = [
        *zip(chain, chain[1:]),
        *((star[-1], leaf) for leaf in star),
        (2, 1),
        (1, 2),
        (5, 5),
        (9, None),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, [1, 2], [5])
        for node in component
    ]
    with configured("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_batch):
        assert_rows(connected_components(table("a long, b long", edges)), expected)
