"""Tests for SimHash fingerprints, covering masks and near-duplicate groups against a brute-force baseline."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from millrace.llm import queries
from millrace.llm.columns import WORD
from millrace.llm.simhash import (
    SimHashSettings,
    covering_masks,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from millrace.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    fail_first_task_attempt,
    generate_text,
    add_conflicting_columns,
)


def compute_reference_simhash(text):
    words = re.findall(
        WORD, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def is_near_duplicate(left, right):
    return ((left ^ right) % 2**64).bit_count() <= 4


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def test_groups_match_all_pairs_comparison(spark, corpus, documents):
    fingerprints = {
        doc["doc_id"]: compute_reference_simhash(doc["text"]) for doc in documents
    }
    component_ids = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(fingerprints, 2)
            if is_near_duplicate(fingerprints[a], fingerprints[b])
        ],
    )
    assert len(set(component_ids.values())) < len(fingerprints) - 3
    assert_rows(
        queries.simhash_groups(spark, corpus),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize(
    ("radius", "fixed"),
    [(0, 0), (3, 0), (4, 0), (4, int(covering_masks(4)[0])), (4, -64)],
)
def test_masks_cover_all_differences_within_hamming_radius(radius, fixed):
    masks = covering_masks(radius, fixed)
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [sum(bits) for bits in combinations(free_bits, radius)], np.uint64
    ).view(np.int64)
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()
    assert len(masks) < 2 << radius and all(
        mask & fixed == fixed != mask for mask in masks.tolist()
    )


def test_splitting_skewed_bucket_preserves_components_without_emitting_all_pairs(table):
    rng = random.Random(3)
    dense_cluster = {
        sum(1 << bit for bit in rng.sample(range(0, 60, 5), 3)) for _ in range(400)
    }
    # These fingerprints all collide in one bucket, but few are near-duplicates.
    bucket_collisions = {
        rng.getrandbits(63) & ~int(covering_masks(4)[7]) | 2**62 for _ in range(150)
    }
    chain = [rng.getrandbits(63) - 2**63]
    for step in range(40):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), 5 if step % 10 == 9 else 4))
        )
    fingerprints = sorted({*dense_cluster, *bucket_collisions, *chain})
    fingerprints_df = materialize(
        table("fingerprint long", zip(fingerprints)), "fingerprints"
    )
    edges = fingerprint_links(
        fingerprints_df, SimHashSettings(bucket_size=48)
    ).collect()
    all_edges = [
        pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)
    ]
    assert (
        all(is_near_duplicate(*edge) for edge in edges)
        and len(edges) < len(all_edges) / 2
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, all_edges
    )


def test_groups_include_null_ids_and_duplicate_rows_after_task_retries(table):
    text = generate_text(1, 40)
    other_text = generate_text(2, 40)
    docs_df = table(
        TEXT_SCHEMA,
        [
            (5, text),
            (5, text),
            (None, text),
            (7, text.replace("k", "K")),
            (None, other_text),
            (9, None),
        ],
    )
    groups_df = near_duplicate_groups(
        add_conflicting_columns(fail_first_task_attempt(docs_df))
    ).drop("fingerprint")
    assert_rows(groups_df, [(5, 5), (5, 5), (None, 5), (7, 5), (None, None), (9, 9)])


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(table):
    long_text = generate_text(4, 20_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (21, long_text),
        *[(20, long_text + " more")] * 2,
        (None, long_text),
        (None, "alone"),
    ]
    docs_df = add_conflicting_columns(table(TEXT_SCHEMA, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), zip([0, 3, 4, 5, 6, 20, None]))
    assert_conflicting_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_groups(table):
    assert near_duplicate_groups(table(TEXT_SCHEMA, [])).isEmpty()
