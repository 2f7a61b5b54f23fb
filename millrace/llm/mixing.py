"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé 1998).

A source's target assigns each of its documents an expected copy count, such as 1.4. Rounding counts independently would
add sampling error to the total. Instead, expected words are transferred between pairs of documents in unbiased random
steps until one has an integer count. Each step preserves the source total, so only the final fraction is rounded.

Rounding runs as a tree reduction. Documents are hashed into leaves of bounded size, and each node passes at most one
document with a fractional count to its parent, up to one root per source. This spreads large sources across many tasks.
Duplicate rows cannot be separated by hashing, so they are pre-aggregated and rounded together. All random values are
derived from hashes, making the result deterministic across reruns, task retries and changes in partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.batches import group_starts
from millrace.llm.columns import row_key, text_or_empty, unique_column_name, word_count
from millrace.operators.joins import join_materialized_lookup
from millrace.operators.keys import add_surrogate_key
from millrace.session import register_module_by_value, get_shuffle_partition_count
from millrace.storage.scratch import materialize

register_module_by_value(__name__)

Weights = Callable[[DataFrame], DataFrame]
"""A transform that adds `weight` to a DataFrame with one row per `source` and its `source_size` in words."""

_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of `volume` times the corpus word count, with at most `max_copies` copies per document.

    Each node of the rounding tree processes about `fan_in` documents. Copies of a row are generated in chunks of at
    most `run_length`, which does not affect the result.
    """

    volume: float = 1.0
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 512
    run_length: int = 4096

    def __post_init__(self) -> None:
        if (
            self.volume < 0
            or min(self.max_copies, self.run_length) < 1
            or self.fan_in < 2
        ):
            raise ValueError(
                "The volume must be at least 0, max_copies and run_length at least 1, fan_in at least 2"
            )


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weights:
    """Return a transform that assigns weights by source name, using `default` for unlisted sources."""
    entries = [
        F.lit(item)
        for name, weight in weights.items()
        for item in (name, float(weight))
    ]
    weight_map = F.create_map(*entries).cast("map<string, double>")
    return lambda sources: sources.withColumn(
        "weight", F.coalesce(weight_map[F.col("source")], F.lit(float(default)))
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Return a transform that assigns weights round-robin to sources sorted by code point, with nulls last."""
    weight = F.lit([float(weight) for weight in weights])[
        (F.col("place") - 1) % len(weights)
    ]
    return (
        lambda sources: add_surrogate_key(sources, "place", ["source"])
        .withColumn("weight", weight)
        .drop("place")
    )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, `size` in words, `source_size`, source `target` and number of `copies`.

    The volume is allocated to sources by weight. Each target is capped at `max_copies` times the source size, and the
    excess is redistributed to the other sources. Each source meets its target to within half of one of its documents.

    Null is treated as a regular source. Null, empty or blank text has size 0 and gets no copies. Documents are never
    truncated. Duplicate rows and rows with a null id count as separate documents. Empty input produces an empty plan.
    Other columns are ignored.
    """
    doc_sizes = _materialize_doc_sizes(docs, id_column, source_column, text_column)
    plan = _replicate_rows(
        _plan_copies(doc_sizes, weights, settings),
        "rows",
        "repeat",
        doc_sizes,
        settings,
    )
    copies_per_row = F.expr("(copies + repeat) div rows").cast("int").alias("copies")
    return plan.select(
        F.col("key.id").alias(id_column),
        "size",
        "source_size",
        "target",
        copies_per_row,
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    settings: MixSettings = MixSettings(),
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> DataFrame:
    """Replicate each row according to its copy count in `plan_mix`, preserving the input columns.

    Unlike in `plan_mix`, rows with the same id, source and text that differ in another column are rounded separately.
    Their source still meets the same target, but with a different sample of documents.
    """
    key_column, copies_column, index_column = (
        unique_column_name(docs, name) for name in ("key", "copies", "repeat")
    )
    join_key = row_key(docs, id_column)
    doc_sizes = _materialize_doc_sizes(
        docs, id_column, source_column, text_column, join_key
    )
    plan = (
        _plan_copies(doc_sizes, weights, settings)
        .filter("copies > 0")
        .select("key", "copies")
        .toDF(key_column, copies_column)
    )
    sampled = (
        docs.withColumn(key_column, join_key)
        .dropDuplicates([key_column])
        .join(plan, key_column)
    )
    return _replicate_rows(
        sampled, copies_column, index_column, doc_sizes, settings
    ).drop(key_column, copies_column, index_column)


def compute_source_targets(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a `target` word count to a materialized DataFrame of each source's `source_size` and `weight`.

    Uses water-filling: the words per unit of weight increase until no more sources reach their cap. Each iteration is
    a single aggregation, so the sources never need to fit on one machine.
    """
    cap = settings.max_copies * F.col("source_size").cast("double")
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (weight * scale >= cap)
        exprs = [
            F.col("source_size"),
            F.when(is_capped, cap),
            F.when(~is_capped & (weight > 0), weight),
        ]
        total_size, capped_size, uncapped_weight = sources.agg(
            *[F.zeroifnull(F.sum(expr)) for expr in exprs]
        ).first()
        next_scale = (
            (settings.volume * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale * (1 + 1e-12):
            return sources.withColumn(
                "target", F.least(F.greatest(weight * scale, F.lit(0.0)), cap)
            )
        scale = next_scale


def _materialize_doc_sizes(
    docs: DataFrame,
    id_column: str,
    source_column: str,
    text_column: str,
    key: Column | None = None,
) -> DataFrame:
    """Materialize the row count (`rows`) for each distinct `key`, `source`, `size` and sampling hash (`draw`)."""
    doc_id = named(id_column)
    text = text_or_empty(text_column)
    projected = docs.select(
        (F.struct(doc_id.alias("id")) if key is None else key).alias("key"),
        F.struct(named(source_column).cast("string").alias("name")).alias("source"),
        word_count(text).alias("size"),
        F.xxhash64(doc_id, text).alias("draw"),
    )
    return materialize(
        projected.groupBy(*projected.columns).agg(F.count("*").alias("rows")), "sizes"
    )


def _replicate_rows(
    df: DataFrame,
    count_column: str,
    index_column: str,
    doc_sizes: DataFrame,
    settings: MixSettings,
) -> DataFrame:
    """Repeat each row `count_column` times with a zero-based `index_column`. Only multi-chunk rows are shuffled."""
    chunks = df.withColumn(index_column, F.lit(0).cast("long"))
    if not doc_sizes.filter(
        F.col("rows") > settings.run_length // settings.max_copies
    ).isEmpty():
        needs_split = F.col(count_column) > settings.run_length
        offsets = F.explode(
            F.sequence(
                F.col(index_column), F.col(count_column) - 1, F.lit(settings.run_length)
            )
        )
        repartitioned = (
            chunks.filter(needs_split)
            .withColumn(index_column, offsets)
            .repartition(get_shuffle_partition_count(df.sparkSession))
        )
        chunks = chunks.filter(~needs_split).union(repartitioned)
    last_index = (
        F.least(F.col(index_column) + settings.run_length, F.col(count_column)) - 1
    )
    return chunks.withColumn(
        index_column, F.explode(F.sequence(F.col(index_column), last_index))
    )


def _plan_copies(
    doc_sizes: DataFrame, weights: Weights, settings: MixSettings
) -> DataFrame:
    totals = doc_sizes.groupBy(F.col("source.name").alias("source"))
    totals = totals.agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("documents")
    )
    sources = materialize(weights(totals), "sources")
    max_doc_count = sources.agg(F.max("documents")).first()[0] or 0
    targets = compute_source_targets(sources, settings).withColumn(
        "source", F.struct(F.col("source").alias("name"))
    )

    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size") * F.col("rows")
    ).otherwise(0.0)
    pending = join_materialized_lookup(
        doc_sizes, targets.drop("weight"), ["source"], "documents"
    ).withColumn("copies", expected_copies)
    is_integer = F.col("copies") == F.floor("copies")
    rounded_dfs = []
    docs_per_node = settings.fan_in
    while docs_per_node < max_doc_count:
        level_df = materialize(
            _round_tree_level(pending, docs_per_node, settings), "traded"
        )
        rounded_dfs.append(level_df.filter(is_integer))
        pending = level_df.filter(~is_integer)
        docs_per_node = docs_per_node * settings.fan_in
    rounded_dfs.append(_round_tree_level(pending, docs_per_node, settings))
    return reduce(DataFrame.unionByName, rounded_dfs).withColumn(
        "copies", F.round("copies").cast("long")
    )


def _round_tree_level(
    docs: DataFrame, docs_per_node: int, settings: MixSettings
) -> DataFrame:
    """Apply pivotal rounding to one tree level, where each node covers about `docs_per_node` documents of a source."""
    node_id = F.xxhash64(
        "source",
        F.isnull("source.name"),
        F.pmod("draw", F.ceil(F.col("documents") / docs_per_node)),
    )
    random_value = (
        F.pmod(
            F.xxhash64("draw", F.lit(docs_per_node), F.lit(settings.seed)),
            F.lit(_HASH_RANGE),
        )
        / _HASH_RANGE
    )
    partitioned = docs.withColumns(
        {"node": node_id, "chance": random_value}
    ).repartition("node")
    # Sort longest first so that the document left with a fractional count tends to be short.
    ordered = partitioned.sortWithinPartitions("node", F.desc("size"), "draw", "key")
    return ordered.mapInArrow(_pivotal_sample, partitioned.schema).drop(
        "node", "chance"
    )


def _pivotal_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Round copy counts, leaving at most one fractional count per node. Only the pivot row carries across batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        copies, sizes, random_values = (
            rows[name].to_pylist() for name in ("copies", "size", "chance")
        )
        pivot = None
        for i, is_node_start in enumerate(
            group_starts(rows["node"].to_numpy()).tolist()
        ):
            if is_node_start or not copies[pivot] % 1:
                pivot = i
            elif copies[i] % 1:
                copies[pivot], copies[i] = _pivotal_step(
                    copies[pivot], sizes[pivot], copies[i], sizes[i], random_values[i]
                )
                pivot = pivot if copies[pivot] % 1 else i
        field_index = rows.schema.get_field_index("copies")
        rounded = rows.set_column(
            field_index, rows.field(field_index), pa.array(copies, pa.float64())
        )
        carryover = [rounded.take([pivot])]
        yield rounded.filter(np.arange(len(rounded)) != pivot)
    yield from carryover


def _pivotal_step(
    copies_a: float, size_a: int, copies_b: float, size_b: int, random_value: float
) -> tuple[float, float]:
    """Transfer expected words between two documents until one copy count is an integer, keeping both unbiased."""

    def transfer(
        to_copies: float, to_size: int, from_copies: float, from_size: int
    ) -> tuple[float, float, float]:
        capacity = (math.ceil(to_copies) - to_copies) * to_size
        available = from_copies % 1 * from_size
        if capacity < available:
            return (
                capacity,
                math.ceil(to_copies),
                max(from_copies - capacity / from_size, math.floor(from_copies)),
            )
        return (
            available,
            min(to_copies + available / to_size, math.ceil(to_copies)),
            math.floor(from_copies),
        )

    words_to_a, a_up, b_down = transfer(copies_a, size_a, copies_b, size_b)
    words_to_b, b_up, a_down = transfer(copies_b, size_b, copies_a, size_a)
    return (
        (a_up, b_down)
        if random_value * (words_to_a + words_to_b) < words_to_b
        else (a_down, b_up)
    )
