"""Removal of passages that an earlier document has too, by super-k-mer partitioning (Li and others 2013).

A window's minimiser is the lowest hash among its short runs of words, so equal windows have equal minimisers, and
neighbouring windows mostly share theirs. Consecutive windows with one minimiser form a super-k-mer. It travels to the
minimiser's bucket as one string of words, and the bucket sorts the windows themselves to find the equal ones.

Three things keep the shuffle small and even. Minimisers are counted first, and a super-k-mer whose minimiser no other
document has stays at home. Of equal super-k-mers in a batch, only the earliest document's carries its words. And a
crowded bucket is cut into shares, after which the first holders of each share compare 128-bit digests of their windows.
They meet in a tree, so no group grows with the number of documents that hold a passage.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.batches import (
    apply_to_rows,
    expand_ranges,
    group_starts,
    split_batches,
    rebatch_by_group,
)
from millrace.llm.columns import row_key, text_or_empty, unique_column_name
from millrace.operators.joins import join_materialized_lookup
from millrace.session import register_module_by_value
from millrace.storage.scratch import materialize

register_module_by_value(__name__)

_MAX_WINDOWS = 64
_MAX_BATCH_ROWS = 2048
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD_AND_SPACE = re.compile(rb"\S+\s*")


@dataclass(frozen=True)
class Windows:
    """Passages of `words` words count as repeats.

    Minimisers are taken over runs of `minimiser_words`, and a bucket is cut into shares of about `bucket_size`
    super-k-mers. Neither changes a result.
    """

    words: int = 50
    minimiser_words: int = 10
    bucket_size: int = 1024

    def __post_init__(self) -> None:
        if min(self.words, self.minimiser_words) < 1 or self.bucket_size < 2:
            raise ValueError(
                "Windows and minimisers need a word, and a bucket must hold two super-k-mers"
            )


def remove_repeated_passages(
    docs: DataFrame,
    windows: Windows = Windows(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """The rows without the words of any window that a document with a smaller id has too. Adds `n_removed`.

    Windows are judged on the input. A removed word takes the white space after it along; all other white space stays.
    Texts of any length are searched whole. A text that is null, empty or shorter than a window stays as it is, and so
    do repeats within one document. Rows of equal id never remove from each other, and a row without an id takes no
    part. An empty table gives an empty result. Other columns pass through.
    """
    key, found, cut = (
        unique_column_name(docs, stem) for stem in ("key", "found", "cut")
    )
    text = text_or_empty(text_column).cast("binary")
    identity = row_key(docs, id_column)
    keyed = docs.withColumn(key, identity)
    key_type = keyed.schema[key].dataType.simpleString()

    texts = keyed.select(F.col(key).alias("key"), text.alias("text"))
    shared, largest_bucket = _shared_super_kmers(texts, key_type, windows)
    # Deriving the key anew makes this join read the same columns as the last one, so one shuffle serves both.
    senders = (
        keyed.join(shared.toDF(key, found), key)
        .select(identity, text, found)
        .toDF("key", "text", "super_kmers")
    )
    packed = senders.mapInArrow(
        partial(_pack_super_kmers, width=windows.words),
        f"key {key_type}, bucket bigint, divided boolean, start int, windows int, words binary",
    )
    sorted_out = (
        packed.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_classify_windows, width=windows.words),
            f"key {key_type}, start int, windows int, digest binary",
        )
    )
    repeats = _merge_split_buckets(sorted_out, largest_bucket, windows.bucket_size)
    repeats = repeats.groupBy("key").agg(F.collect_set(F.array("start", "windows")))

    affected = F.col(found).isNotNull()
    cut_out = partial(_remove_repeated_windows, width=windows.words)
    remainder = apply_to_rows(
        cut_out, "text binary, removed bigint", F.when(affected, text), F.col(found)
    )
    results = {
        text_column: F.when(affected, F.col(cut)["text"].cast("string")).otherwise(
            named(text_column)
        ),
        "n_removed": F.col(cut)["removed"],
    }
    joined = keyed.join(repeats.toDF(key, found), key, "left")
    return joined.withColumn(cut, remainder).withColumns(results).drop(key, found, cut)


def super_kmers(
    text: bytes, windows: Windows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The minimiser, first window and number of windows of each super-k-mer. Together they hold every window once."""
    codes = np.fromiter(map(zlib.crc32, text.split()), np.uint64)
    if len(codes) < windows.words:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    run = min(windows.minimiser_words, windows.words)
    hashes = _sliding_reduce(
        codes,
        run,
        lambda left, right: ((left ^ (left >> 29)) * _HASH_MULTIPLIER + right)
        * _HASH_MULTIPLIER,
    )
    minimisers = _sliding_reduce(hashes, windows.words - run + 1, np.minimum).view(
        np.int64
    )
    changes = np.flatnonzero(group_starts(minimisers))
    # Only a text that repeats itself keeps one minimiser for long.
    owners, parts = expand_ranges(
        -(-np.diff(changes, append=len(minimisers)) // _MAX_WINDOWS)
    )
    starts = changes[owners] + parts * _MAX_WINDOWS
    return (
        minimisers[starts],
        starts.astype(np.int32),
        np.diff(starts, append=len(minimisers)).astype(np.int32),
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """One value for every `width` consecutive ones, by combining stretches of doubling length."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _shared_super_kmers(
    texts: DataFrame, key_type: str, windows: Windows
) -> tuple[DataFrame, int]:
    """Per document, the super-k-mers whose minimiser another document has too, each with the bucket to go to.

    Also how many super-k-mers the most frequent minimiser has.
    """
    schema = f"key {key_type}, minimiser bigint, start int, windows int"
    outlines = texts.filter("key.id IS NOT NULL").mapInArrow(
        partial(_extract_super_kmers, windows=windows), schema
    )
    outlines = materialize(outlines, "minimisers")
    is_shared = (F.min("key.id") < F.max("key.id")).alias("is_shared")
    sizes = (
        outlines.groupBy("minimiser")
        .agg(F.count("*").alias("size"), is_shared)
        .filter("is_shared")
    )
    sizes = materialize(sizes.drop("is_shared"), "buckets")
    shared = join_materialized_lookup(
        outlines, sizes, ["minimiser"], frequency="size"
    ).filter("size IS NOT NULL")
    shares = F.ceil(F.col("size") / windows.bucket_size)
    bucket = F.xxhash64("minimiser", F.pmod(F.xxhash64("key", "start"), shares))
    address = F.struct(
        bucket.alias("bucket"), (shares > 1).alias("divided"), "start", "windows"
    )
    return (
        shared.groupBy("key").agg(F.collect_set(address)),
        sizes.agg(F.max("size")).first()[0] or 0,
    )


def _merge_split_buckets(
    sorted_out: DataFrame, largest_bucket: int, fan_in: int
) -> DataFrame:
    """The repeats that buckets found, and those among the windows that came first in a share of a divided bucket.

    Only one document per share is left to hold a window. About `fan_in` of them meet in a node of the tree, and the
    earliest goes on to the next level. The others lose their digest, which marks them as repeats.
    """
    is_repeat, levels = F.col("digest").isNull(), [1]
    while levels[-1] * fan_in**2 < largest_bucket:
        levels.append(levels[-1] * fan_in)
    for nodes in reversed(levels):
        node = F.when(is_repeat, F.xxhash64("key", "start")).otherwise(
            F.pmod(F.xxhash64("key.id"), F.lit(nodes))
        )
        is_first = F.col("key.id") == F.min("key.id").over(
            Window.partitionBy("digest", node)
        )
        sorted_out = sorted_out.withColumn("digest", F.when(is_first, F.col("digest")))
    return sorted_out.filter(is_repeat)


def _extract_super_kmers(
    batches: Iterator[pa.RecordBatch], windows: Windows
) -> Iterator[pa.RecordBatch]:
    for docs in split_batches(batches):
        found = [super_kmers(text, windows) for text in docs["text"].to_pylist()]
        owners = np.repeat(
            np.arange(len(docs)), [len(starts) for _, starts, _ in found]
        )
        columns = [docs["key"].take(owners), *map(np.concatenate, zip(*found))]
        yield pa.record_batch(columns, names=["key", "minimiser", "start", "windows"])


def _pack_super_kmers(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Spell out super-k-mers. One that an earlier document of the batch has whole is a repeat and needs no words."""
    for docs in split_batches(batches, _MAX_BATCH_ROWS):
        spelled = []
        for text, own in zip(docs["text"], docs["super_kmers"]):
            words = text.as_py().split()
            starts, counts = (
                own.values.field(name).to_pylist() for name in ("start", "windows")
            )
            spelled += [
                b" ".join(words[start : start + count + width - 1])
                for start, count in zip(starts, counts)
            ]
        keys = docs["key"].take(pc.list_parent_indices(docs["super_kmers"]))
        strings = pa.array(spelled, pa.binary())
        buckets, divided, starts, counts = docs["super_kmers"].flatten().flatten()
        repeat = _duplicate_mask(
            strings.dictionary_encode().indices.to_numpy(), _id_ranks(keys)
        )
        # A known repeat can pass through any bucket, so it keeps out of the one that its copies crowd.
        buckets = buckets.to_numpy() ^ np.where(repeat, np.arange(len(repeat)), 0)
        columns = [
            keys,
            buckets,
            divided,
            starts,
            counts,
            pc.if_else(repeat, None, strings),
        ]
        yield pa.record_batch(
            columns, names=["key", "bucket", "divided", "start", "windows", "words"]
        )


def _classify_windows(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows, without a digest, and single windows that another share may hold too, with one."""

    def report(
        keys: pa.Array, starts, counts, digests: list[bytes] | None = None
    ) -> pa.RecordBatch:
        numbers = [
            pa.array(np.asarray(values, np.int32)) for values in (starts, counts)
        ]
        marks = (
            pa.nulls(len(keys), pa.binary())
            if digests is None
            else pa.array(digests, pa.binary())
        )
        return pa.record_batch(
            [keys, *numbers, marks], names=["key", "start", "windows", "digest"]
        )

    for arrived in rebatch_by_group(
        split_batches(batches, _MAX_BATCH_ROWS), ["bucket"]
    ):
        known = arrived.filter(arrived["words"].is_null())
        rows = arrived.filter(arrived["words"].is_valid())
        yield report(known["key"], known["start"], known["windows"])
        if not len(rows):
            continue
        words = pc.split_pattern(rows["words"], b" ")
        owners, places = expand_ranges(rows["windows"].to_numpy())
        firsts, starts = (
            words.offsets.to_numpy()[owners] + places,
            rows["start"].to_numpy()[owners] + places,
        )
        coded = sliding_window_view(
            words.values.dictionary_encode().indices.to_numpy(), width
        )[firsts]
        kinds = np.unique(
            coded.view(f"V{coded.itemsize * width}").ravel(), return_inverse=True
        )[1]
        repeat = _duplicate_mask(kinds, _id_ranks(rows["key"])[owners])

        runs = np.flatnonzero(group_starts(owners, repeat))
        lengths = np.diff(runs, append=len(owners))[repeat[runs]]
        runs = runs[repeat[runs]]
        yield report(rows["key"].take(owners[runs]), starts[runs], lengths)

        unsure = np.flatnonzero(
            ~repeat & rows["divided"].to_numpy(zero_copy_only=False)[owners]
        )
        joined = b" ".join(rows["words"].to_pylist())
        offsets = np.append(0, np.cumsum(pc.binary_length(words.values).to_numpy() + 1))
        bounds = zip(
            offsets[firsts[unsure]].tolist(), offsets[firsts[unsure] + width].tolist()
        )
        digests = [
            blake2b(joined[begin : end - 1], digest_size=16).digest()
            for begin, end in bounds
        ]
        yield report(
            rows["key"].take(owners[unsure]),
            starts[unsure],
            np.ones(len(unsure)),
            digests,
        )


def _id_ranks(keys: pa.StructArray) -> np.ndarray:
    return pc.rank(keys.field("id"), tiebreaker="dense").to_numpy()


def _duplicate_mask(kinds: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """A mask of the items of whose kind there is one with a lower rank."""
    lowest = np.full(len(kinds), ranks.max())
    np.minimum.at(lowest, kinds, ranks)
    return lowest[kinds] < ranks


def _remove_repeated_windows(
    text: bytes | None, repeats: list[list[int]] | None, width: int
) -> tuple[bytes | None, int]:
    if not repeats:
        return None, 0
    pieces = np.array(_WORD_AND_SPACE.findall(text), object)
    removed = np.zeros(len(pieces), bool)
    for start, count in repeats:
        removed[start : start + count + width - 1] = True
    indent = text[: len(text) - len(text.lstrip())]
    return indent + b"".join(pieces[~removed]), int(removed.sum())
