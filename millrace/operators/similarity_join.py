"""Similarity join that finds all pairs of similar texts without a cross join.

Pairs are filtered in three steps, none of which drops a pair that meets the threshold: texts must share a signature,
their lengths and character counts must be close, and the few remaining candidates are scored.

Spark shuffles the texts by block, splits a block that is too large for one task across a grid of tasks, and sorts
each cell by length. Signatures are many times larger than their text, so they are never shuffled: a task computes them
one chunk at a time, and only compares chunks whose text lengths are close enough.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.candidates import Pairs, SortedEntries, candidate_pairs
from millrace.functions.names import quote_identifiers
from millrace.functions.selection import Selection, all_similar
from millrace.functions.signatures import (
    SLACK,
    Signed,
    Signer,
    aligned_chunks,
    signature_count,
)
from millrace.functions.similarity import Texts
from millrace.session import (
    can_broadcast,
    get_int_setting,
    create_report_df,
    register_module_by_value,
    run_concurrently,
    get_shuffle_partition_count,
)
from millrace.storage.scratch import materialize
from millrace.storage.summary import ObservedMetrics

register_module_by_value(__name__)

TASK_CHARACTERS_SETTING = "spark.millrace.similarity.maxTaskCharacters"
_DEFAULT_TASK_CHARACTERS = 16_000_000
# Roughly a few thousand texts with their signatures. Anything smaller does not justify the overhead of a task.
_MIN_TASK_CHARACTERS = 1_000_000
_SIGNATURE_BATCH_SIZE = 100_000
# Texts are much smaller without signatures, so a task can hold this many chunks but compute signatures for only one.
_CHUNKS_PER_CELL = 16
# A probe signature needs this many times the memory of an indexed one.
_PROBE_COST = 8
# Probes up to this fraction of the index size leave most index entries unmatched.
SMALL_FRACTION = 0.05
# Per-row overhead excluding the text, in characters. Each signature counts as one character.
_ROW_WEIGHT = 10

TextTransform = Callable[[Column], Column]
"""Maps a text to a comparison value of similar length. Applied after the shuffle, so the result is never shuffled."""


def as_written(text: Column) -> Column:
    """Return the text unchanged (the identity `TextTransform`)."""
    return text


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    blocks: Sequence[str] = (),
    selection: Selection = all_similar,
    form: TextTransform = as_written,
) -> DataFrame:
    """Find the distinct row pairs that match on the `blocks` columns and whose `text` similarity meets `threshold`.

    Returns the two rows as the structs `left` and `right`, and their `score`. If `right` is None, `left` is
    self-joined and each pair of different texts appears once. Rows with a null text never match.
    `selection` lets tasks skip pairs that the caller does not need. The `form` transform is applied before texts are
    scored or tested for equality.
    """
    index = SignatureIndex.of(
        left if right is None else right, threshold, blocks, form=form
    )
    if right is not None:
        return index.pairs(left, selection)
    index = index.stored(signed=False)
    return index.pairs(index.entries.select("right.*"), selection, in_one_order=True)


@dataclass(frozen=True)
class SignatureIndex:
    """The right side of a similarity join: its `entries`, signature settings, and total `weight` once materialized."""

    entries: DataFrame
    threshold: float
    blocks: Sequence[str]
    signer: Signer
    form: TextTransform = as_written
    weight: int | None = None

    @classmethod
    def of(
        cls,
        texts: DataFrame,
        threshold: float,
        blocks: Sequence[str] = (),
        signer: Signer = aligned_chunks,
        form: TextTransform = as_written,
    ) -> SignatureIndex:
        """Create a lazily evaluated index of the rows with a non-null `text`."""
        if not 0 < threshold <= 100:
            raise ValueError("threshold must be above 0 and at most 100")
        index = cls(texts, threshold, blocks, signer, form)
        return replace(index, entries=index._weighed(texts, "right"))

    def stored(self, signed: bool = True) -> SignatureIndex:
        """Materialize the index so that it can be reused across searches.

        If `signed`, signatures are stored too, so that a search for a few rows shuffles only the matching entries.
        """
        if self.weight is not None:
            return self
        entries, weight = _store(
            self._signed(self.entries, "right") if signed else self.entries, "entries"
        )
        return replace(self, entries=entries, weight=weight)

    def pairs(
        self,
        left: DataFrame,
        selection: Selection = all_similar,
        in_one_order: bool = False,
    ) -> DataFrame:
        """Return the similar pairs between `left` and the indexed rows. See `find_similar_pairs`."""
        spark = left.sparkSession
        materialize_left = partial(_store, self._weighed(left, "left"), "probes")
        index, (probes, probe_weight) = run_concurrently(
            spark, partial(self.stored, signed=False), materialize_left
        )
        should_prefilter = (
            "signatures" in index.entries.columns
            and probe_weight < SMALL_FRACTION * index.weight
        )
        entries = index._hit_by(probes) if should_prefilter else index.entries
        texts = probes.unionByName(entries.drop("signatures"), allowMissingColumns=True)
        schema = texts.selectExpr(
            "`left`", "`right`", "CAST(NULL AS DOUBLE) AS score"
        ).schema
        task_capacity = get_int_setting(
            spark, TASK_CHARACTERS_SETTING, _DEFAULT_TASK_CHARACTERS
        )
        find_pairs = partial(
            _find_pairs,
            self.signer,
            self.threshold,
            selection,
            in_one_order,
            task_capacity,
        )
        pairs = _spread(
            texts, probe_weight + index.weight, task_capacity, self.form
        ).mapInArrow(find_pairs, schema)
        # Signatures are hashes, so compare the blocking columns to discard pairs caused by hash collisions.
        same_block = [
            f"`left`.{name} <=> `right`.{name}"
            for name in quote_identifiers(self.blocks)
        ]
        return pairs.filter(" AND ".join(same_block) or "true").distinct()

    def _weighed(self, table: DataFrame, side: str) -> DataFrame:
        """Return the `block` hash, `weight` (estimated size) and row struct, named `side`, for each non-null text."""
        length = F.length("text").cast("bigint")
        return table.filter("text IS NOT NULL").select(
            F.expr(
                f"xxhash64({', '.join(['0', *quote_identifiers(self.blocks)])}) AS block"
            ),
            (
                length
                + signature_count(self.signer, length, self.threshold)
                + _ROW_WEIGHT
            ).alias("weight"),
            F.expr(f"struct(*) AS `{side}`"),
        )

    def _signed(self, rows: DataFrame, side: str) -> DataFrame:
        """Add the upper 32 bits of each row's `signatures`, which are enough to rule out most candidates."""
        add_signatures = partial(_add_signatures, self.signer, self.threshold, side)
        repartitioned = rows.repartition(
            get_shuffle_partition_count(rows.sparkSession), side
        )
        transformed = repartitioned.withColumn("text", self.form(F.col(f"{side}.text")))
        return transformed.mapInArrow(
            add_signatures, f"{rows.schema.toDDL()}, signatures array<int>"
        )

    def _hit_by(self, probes: DataFrame) -> DataFrame:
        """Return the entries sharing a signature with a probe, or all if the probe signatures cannot be broadcast."""
        probe_signatures = materialize(
            self._signed(probes, "left").select(
                F.explode("signatures").alias("signature")
            ),
            "wanted",
        )
        if not can_broadcast(probe_signatures):
            return self.entries
        exploded_entries = self.entries.withColumn("signature", F.explode("signatures"))
        matches = exploded_entries.join(
            F.broadcast(probe_signatures), "signature", "left_semi"
        )
        return materialize(
            matches.select("block", "weight", "right").distinct(), "hits"
        )


def _store(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    metrics = ObservedMetrics(rows, weight=F.sum("weight"))
    return materialize(metrics.frame, label), metrics.read()["weight"]


def _spread(texts: DataFrame, weight: int, room: int, form: TextTransform) -> DataFrame:
    """Replicate each left text across one grid row and each right text across one column, so a pair shares one cell.

    Blocks are hashed into buckets sized to fit the task capacity `room`. Each bucket has its own grid, usually a single
    `cell`. Within a cell, left rows sort before right rows, then by the length of `text` after the `form` transform.
    """
    spark = texts.sparkSession
    num_buckets = max(get_shuffle_partition_count(spark), math.ceil(2 * weight / room))
    texts = texts.withColumn("bucket", F.expr(f"int(pmod(block, {num_buckets}))"))
    weight_sums = [
        F.expr(f"sum(IF(`{side}`.text IS NULL, 0, weight)) AS {side}s")
        for side in ("left", "right")
    ]
    bucket_weights = sorted(
        texts.groupBy("bucket")
        .agg(*weight_sums)
        .filter("lefts > 0 AND rights > 0")
        .collect()
    )
    total_cost = sum(
        left_weight * right_weight for _, left_weight, right_weight in bucket_weights
    )
    total_weight = sum(
        left_weight + right_weight for _, left_weight, right_weight in bucket_weights
    )
    num_tasks = min(
        get_shuffle_partition_count(spark), total_weight // _MIN_TASK_CHARACTERS + 1
    )
    grids, num_cells = [], 0
    for bucket, left_weight, right_weight in bucket_weights:
        rows, columns = _ways(
            left_weight,
            right_weight,
            round(num_tasks * left_weight * right_weight / total_cost),
            _CHUNKS_PER_CELL * room,
        )
        grids.append(
            {
                "bucket": bucket,
                "grid_rows": rows,
                "grid_columns": columns,
                "first_cell": num_cells,
            }
        )
        num_cells += rows * columns
    num_partitions = num_cells if total_weight > num_tasks * room else num_tasks

    layout = create_report_df(
        spark, grids, "bucket int, grid_rows int, grid_columns int, first_cell int"
    )
    replica_ids = "sequence(0, IF(`right` IS NULL, grid_columns, grid_rows) - 1)"
    left_offset = "pmod(hash(`left`), grid_rows) * grid_columns + turn"
    right_offset = "turn * grid_columns + pmod(hash(`right`), grid_columns)"
    replicated = texts.join(F.broadcast(layout), "bucket").selectExpr(
        "*", f"explode({replica_ids}) AS turn"
    )
    cell = f"first_cell + IF(`right` IS NULL, {left_offset}, {right_offset}) AS cell"
    repartitioned = replicated.selectExpr(
        cell, "block", "weight", "`left`", "`right`"
    ).repartitionById(num_partitions, "cell")
    transformed = repartitioned.withColumn(
        "text", form(F.coalesce("left.text", "right.text"))
    )
    # Break ties by text so that tasks seeing the same cluster tend to pick the same pairs, which are then deduplicated.
    return transformed.sortWithinPartitions(
        F.expr("2 * cell + int(`right` IS NOT NULL)"), F.length("text"), "text"
    )


def _ways(
    left_weight: int, right_weight: int, target_cells: int, room: int
) -> tuple[int, int]:
    """Return (rows, columns) for a grid of about `target_cells`, as square as a cell's left capacity `room` allows.

    Right texts are streamed through a task. Extra columns are added for them only while the replicated left texts
    are no larger in total than the right texts.
    """
    rows = max(
        min(round(math.sqrt(target_cells * left_weight / right_weight)), target_cells),
        math.ceil(left_weight / room),
    )
    columns = max(target_cells // rows, 1)
    return rows, columns * max(
        min(math.ceil(2 * right_weight / room), right_weight // left_weight) // columns,
        1,
    )


def _split_batch_by_key(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (key, rows) for each run of consecutive rows with the same key. Keys must be non-negative."""
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(keys, prepend=-1)), len(batch)]
    ):
        yield keys[start], batch[start:end]


def _chunk_batches(
    batches: Iterable[pa.RecordBatch], weight: int
) -> Iterator[pa.Table]:
    """Regroup batches into chunks of approximately `weight` each, preserving row order."""

    def assign_chunk_ids() -> Iterator[tuple[int, pa.RecordBatch]]:
        cumulative_weight = 0
        for batch in batches:
            weights = batch["weight"].to_numpy()
            yield from _split_batch_by_key(
                batch, (cumulative_weight + weights.cumsum()) // weight
            )
            cumulative_weight += weights.sum()

    for _, runs in groupby(assign_chunk_ids(), itemgetter(0)):
        yield pa.Table.from_batches([rows for _, rows in runs])


class _JoinChunk:
    """A chunk of rows from one side of the join, prepared for comparison."""

    def __init__(self, chunk: pa.Table, side: str) -> None:
        self.is_left = side == "left"
        self.blocks = chunk["block"].to_numpy().view(np.uint64)
        self.rows = chunk[side].combine_chunks()
        self.text_column = chunk["text"].combine_chunks()
        self.texts = Texts.of(self.text_column)

    def signed(self, signer: Signer, threshold: float) -> Iterator[Signed]:
        """Yield the signatures for one small batch of rows at a time."""
        starts = np.flatnonzero(
            np.diff(self.texts.starts // _SIGNATURE_BATCH_SIZE, prepend=-1)
        )
        for start, end in pairwise([*starts, len(self.texts)]):
            batch = signer(
                Texts.of(self.text_column[start:end]), threshold, self.is_left
            )
            yield Signed(batch.rows + start, batch.signatures).within(self.blocks)


def _add_signatures(
    signer: Signer, threshold: float, side: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in _chunk_batches(batches, _MIN_TASK_CHARACTERS):
        rows, signatures = Signed.joined(
            _JoinChunk(chunk, side).signed(signer, threshold)
        )
        upper_bits = (
            (signatures[np.argsort(rows, kind="stable")] >> 32)
            .astype(np.uint32)
            .view(np.int32)
        )
        offsets = np.append(0, np.bincount(rows, minlength=len(chunk)).cumsum())
        with_signatures = chunk.append_column(
            "signatures", pa.ListArray.from_arrays(offsets, upper_bits)
        )
        yield from with_signatures.drop_columns("text").to_batches()


def _iter_chunk_pairs(
    batches: Iterator[pa.RecordBatch], threshold: float, room: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield (left rows, right chunk) within each cell, keeping only left rows that pass the chunk's length filter."""

    def split_by_cell_and_side(
        batch: pa.RecordBatch,
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        return _split_batch_by_key(
            batch,
            2 * batch["cell"].to_numpy()
            + batch["right"].is_valid().to_numpy(zero_copy_only=False),
        )

    def get_text_lengths(rows: pa.Table) -> np.ndarray:
        return pc.utf8_length(rows["text"]).to_numpy()

    max_length_ratio = (200 - threshold) / threshold + SLACK
    buffered_cell = None
    for key, runs in groupby(
        (run for batch in batches for run in split_by_cell_and_side(batch)),
        itemgetter(0),
    ):
        (cell, is_right), side_batches = divmod(key, 2), map(itemgetter(1), runs)
        if not is_right:
            buffered_cell = cell
            left_rows = pa.Table.from_batches(side_batches).drop_columns(
                ["cell", "right"]
            )
            left_lengths = get_text_lengths(left_rows)
        elif cell == buffered_cell:
            for right_rows in _chunk_batches(side_batches, room):
                min_length, max_length = get_text_lengths(right_rows)[[0, -1]]
                start, end = np.searchsorted(
                    left_lengths,
                    [min_length / max_length_ratio, max_length * max_length_ratio + 1],
                )
                if start < end:
                    yield left_rows[start:end], right_rows


def _find_pairs(
    signer: Signer,
    threshold: float,
    selection: Selection,
    in_one_order: bool,
    room: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs from the grid cells of one partition."""

    def join_chunk(left_rows: pa.Table, right: _JoinChunk) -> Iterator[pa.RecordBatch]:
        entries = SortedEntries.of(right.texts, right.signed(signer, threshold))
        for chunk in _chunk_batches(
            left_rows.to_batches(), math.ceil(room / _PROBE_COST)
        ):
            left = _JoinChunk(chunk, "left")
            probes = Signed.joined(left.signed(signer, threshold))
            candidates = candidate_pairs(
                left.texts, right.texts, probes, entries, threshold
            )
            if in_one_order:
                candidates = _filter_ordered_pairs(candidates, left, right)
            for left_idx, right_idx, scores in selection(
                left.texts, right.texts, candidates, threshold
            ):
                pairs = pa.table(
                    {
                        "left": left.rows.take(left_idx),
                        "right": right.rows.take(right_idx),
                        "score": scores,
                    }
                )
                yield from pairs.to_batches(max_chunksize=10_000)

    for left_rows, right_rows in _iter_chunk_pairs(batches, threshold, room):
        yield from join_chunk(left_rows, _JoinChunk(right_rows, "right"))


def _filter_ordered_pairs(
    candidates: Pairs, left: _JoinChunk, right: _JoinChunk
) -> Pairs:
    for left_idx, right_idx in candidates:
        is_ordered = pc.less(
            left.text_column.take(left_idx), right.text_column.take(right_idx)
        ).to_numpy(zero_copy_only=False)
        yield left_idx[is_ordered], right_idx[is_ordered]
