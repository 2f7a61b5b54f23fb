"""Near-duplicate detection by SimHash (Charikar 2002) and covering locality-sensitive hashing (Pagh 2016).

Two documents share an edge if their 64-bit fingerprints are within a small Hamming distance. Each distinct fingerprint
goes into one bucket per bit mask, and the masks guarantee that every such pair shares a bucket: no false negatives.

Fingerprints are deduplicated before bucketing. An oversized bucket is split recursively on the bits outside its mask,
and each bucket emits a spanning forest instead of all of its edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.disjoint_sets import DisjointSets
from millrace.functions.names import named
from millrace.llm.batches import apply_to_rows, group_starts, rebatch_by_group
from millrace.llm.columns import row_key, text_or_empty, unique_column_name
from millrace.operators.components import component_representatives
from millrace.operators.joins import join_lookup, join_materialized_lookup
from millrace.session import register_module_by_value
from millrace.storage.scratch import materialize

register_module_by_value(__name__)

_BITS = 64
_SHINGLE_SEED = 42
# Bucket sizes are estimated by sampling. This is the expected number of sampled fingerprints in a full bucket.
_WITNESSES = 32


@dataclass(frozen=True)
class SimHashSettings:
    """Shingle size in words (`shingle_words`) and maximum Hamming distance between near duplicates (`max_distance`).

    Buckets with more than about `bucket_size` fingerprints are split. This does not affect the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    bucket_size: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance <= 8:
            raise ValueError(
                "A shingle needs a word, and the distance must be from 0 to 8 bits"
            )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null, empty or blank text has fingerprint 0 and is matched like any other. Texts are never truncated. Duplicate rows
    are preserved. A row with a null id connects its neighbours but never supplies the component id, so a component of
    only such rows has a null `component_id`. Empty input returns an empty result. Other columns are ignored.
    """
    projected = docs.select(
        named(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    fingerprints = _compute_fingerprints(projected, settings, "id", "text")
    grouped = join_lookup(
        fingerprints,
        _select_representatives(fingerprints, settings),
        ["fingerprint"],
        frequency="copies",
    )
    return grouped.select(
        F.col("key.id").alias(id_column),
        "fingerprint",
        F.col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by `near_duplicate_groups`.

    The row with the smallest id is kept, with nulls ordered last. Ties are broken by row hash.
    """
    key = unique_column_name(docs, "key")
    representatives = _select_representatives(
        _compute_fingerprints(docs, settings, id_column, text_column), settings
    )
    keep_keys = representatives.filter("leader = first").select(
        F.col("leader").alias(key)
    )
    return (
        docs.withColumn(key, row_key(docs, id_column))
        .dropDuplicates([key])
        .join(keep_keys, key, "semi")
        .drop(key)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash of a UTF-8 text as a signed integer: the bits set in over half of its shingle hashes.

    Only ASCII letters are lower-cased. A text shorter than a shingle is treated as a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SHINGLE_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def covering_masks(radius: int, fixed_bits: int = 0) -> np.ndarray:
    """Build masks that all include `fixed_bits`, such that any `radius` other bits are all excluded by some mask.

    Each free bit is assigned a non-zero binary vector of length radius + 1, and mask v includes the bits whose vector
    has an odd dot product with v. Any `radius` vectors span a proper subspace, so some v is orthogonal to all of them.
    """
    free_bits = np.array(
        [bit for bit in range(_BITS) if not fixed_bits >> bit & 1], np.int64
    )
    vectors = np.arange(1, 2 << radius)
    # Assign the unit vectors first so that every mask gains a bit whenever more than `radius` bits are free.
    assigned = np.resize(
        vectors[np.argsort(np.bitwise_count(vectors) > 1, kind="stable")],
        len(free_bits),
    )
    included = (np.bitwise_count(vectors[:, None] & assigned) & 1).astype(np.int64)
    return np.unique(np.bitwise_or.reduce(included << free_bits, axis=1) | fixed_bits)


def fingerprint_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges that span each connected component of a materialized table of distinct `fingerprint` values."""
    expand = partial(_expand_masks, radius=settings.max_distance)
    schema = "mask bigint, fingerprint bigint"
    bucket_keys = ["mask", "bits"]
    # Fingerprints that differ only in the same `max_distance` bits always share a bucket, so one must fit them all.
    max_size = max(settings.bucket_size, 1 << settings.max_distance)
    sample_factor = max(1, max_size // max(_WITNESSES, 1 << settings.max_distance))

    def assign_buckets(df: DataFrame) -> DataFrame:
        return (
            df.select("mask", "fingerprint")
            .mapInArrow(expand, schema)
            .withColumn("bits", _masked_fingerprint())
        )

    pending = fingerprints.withColumn("mask", F.lit(0).cast("long"))
    levels = []
    while True:
        sample = assign_buckets(
            pending.filter(F.pmod(F.xxhash64("fingerprint"), F.lit(sample_factor)) == 0)
        )
        oversized = materialize(
            sample.groupBy(*bucket_keys)
            .count()
            .filter(F.col("count") * sample_factor > max_size),
            "crowded",
        )
        if oversized.isEmpty():
            levels.append(assign_buckets(pending))
            break
        flagged = join_materialized_lookup(
            assign_buckets(pending), oversized, bucket_keys, frequency="count"
        )
        levels.append(flagged.filter("count IS NULL").drop("count"))
        pending = materialize(flagged.filter("count IS NOT NULL"), "pending")

    entries = (
        reduce(DataFrame.unionByName, levels)
        .drop("bits")
        .repartition("mask", _masked_fingerprint())
    )
    ordered = entries.withColumn("bits", _masked_fingerprint()).sortWithinPartitions(
        *bucket_keys, "fingerprint"
    )
    return ordered.mapInArrow(
        partial(_link_within_buckets, radius=settings.max_distance),
        "a bigint, b bigint",
    ).distinct()


def _masked_fingerprint() -> Column:
    return F.col("fingerprint").bitwiseAND(F.col("mask"))


def _compute_fingerprints(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    hash_text = partial(fingerprint, shingle_words=settings.shingle_words)
    simhash = apply_to_rows(
        hash_text, "bigint", text_or_empty(text_column).cast("binary")
    )
    return materialize(
        docs.select(
            row_key(docs, id_column).alias("key"), simhash.alias("fingerprint")
        ),
        "fingerprints",
    )


def _select_representatives(
    fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return each fingerprint's row count (`copies`), smallest key (`first`) and component-wide smallest (`leader`)."""

    def min_nulls_last(key: str) -> Column:
        return F.min(F.struct(F.isnull(f"{key}.id"), F.col(key).alias("key")))["key"]

    distinct = fingerprints.groupBy("fingerprint").agg(
        F.count("*").alias("copies"), min_nulls_last("key").alias("first")
    )
    distinct = materialize(distinct, "distinct")
    components = component_representatives(
        fingerprint_links(distinct, settings)
    ).withColumnRenamed("node", "fingerprint")
    members = components.join(distinct, "fingerprint")
    representatives = members.groupBy("host").agg(
        min_nulls_last("first").alias("leader"), F.count("*").alias("size")
    )
    assignments = join_lookup(
        components, representatives, ["host"], frequency="size"
    ).select("fingerprint", "leader")
    return distinct.join(assignments, "fingerprint", "left").withColumn(
        "leader", F.coalesce("leader", "first")
    )


def _expand_masks(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Emit each fingerprint once per covering mask that extends its current mask."""
    for batch in batches:
        masks = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        for mask in np.unique(masks):
            new_masks = covering_masks(radius, int(mask))
            group = fingerprints[masks == mask]
            yield pa.record_batch(
                {
                    "mask": np.repeat(new_masks, len(group)),
                    "fingerprint": np.tile(group, len(new_masks)),
                }
            )


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit only the edges that merge two components."""
    for batch in rebatch_by_group(batches, ["mask", "bits"]):
        fingerprints = batch["fingerprint"].to_numpy()
        bucket_ids = np.append(
            np.cumsum(group_starts(batch["mask"].to_numpy(), batch["bits"].to_numpy())),
            0,
        )
        distinct, nodes = np.unique(fingerprints, return_inverse=True)
        union_find = DisjointSets(len(distinct))
        edges = []
        left, offset = np.arange(len(fingerprints)), 1
        while len(left := left[bucket_ids[left] == bucket_ids[left + offset]]):
            matches = left[
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            spanning = matches[union_find.join(nodes[matches], nodes[matches + offset])]
            edges.append([fingerprints[spanning], fingerprints[spanning + offset]])
            offset += 1
        if edges:
            yield pa.record_batch(list(np.concatenate(edges, axis=1)), names=["a", "b"])
