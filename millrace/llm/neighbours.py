"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index and adaptive pruning.

Each vector is rotated, stored in column blocks and assigned to the inverted list of its nearest centroid. To avoid
skew, the lists are concatenated and split into equal-sized shards, so a large list spans many tasks and small lists
share one. A query is searched in two passes: its few nearest lists establish a lower bound on the top-k score, and
`dimension_scan` then uses that bound to prune most candidates in the remaining probed lists early.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.batches import expand_ranges, group_starts, split_batches
from millrace.llm.dimension_scan import (
    as_matrix,
    block_names,
    normalise_and_rotate,
    scan_shard,
    partial_distance_limits,
)
from millrace.llm.sampling import bounded_sample
from millrace.operators.joins import join_materialized_lookup
from millrace.session import create_literal_df, register_module_by_value
from millrace.storage.scratch import materialize

register_module_by_value(__name__)

_MAX_BATCH_ROWS = 1024
_SAMPLES_PER_LIST = 32
_KMEANS_ITERATIONS = 8
_TRIAL_QUERIES = 256
_NEAREST_LISTS = 4


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching a vector index.

    Centroids are fitted on a sample of at most `sample_values` values (rows times dimensions). The number of lists is
    the square root of the row count, capped so that there are 32 sampled rows per list. Each block holds
    `block_dimensions` dimensions. Each task scans about `shard_rows` rows for about `queries_per_task` queries.
    """

    sample_values: int = 1 << 21
    block_dimensions: int = 16
    shard_rows: int = 4096
    queries_per_task: int = 4096
    seed: int = 0


@dataclass(frozen=True, eq=False)
class VectorIndex:
    """An IVF index: the sharded `rows`, the rotation and centroids used to assign them, and each list's offset."""

    rows: DataFrame
    rotation: np.ndarray
    centroids: np.ndarray
    block_ends: list[int]
    list_starts: np.ndarray
    sample: pa.Table
    settings: IndexSettings

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        significance: float = 0.001,
    ) -> DataFrame:
        """Return `query_id`, `rank`, `id` and `score` for the top `k` matches of each query.

        `queries` must come from `filter_valid_vectors`. The probe count is tuned so that trial queries reach
        `target_recall` against brute force on the sample. Each pruning test drops a true neighbour with probability at
        most `significance`. The search is exact with `target_recall=1` and `significance=0`.
        """
        queries = materialize(
            queries.groupBy("id").agg(F.min("vector").alias("vector")), "queries"
        )
        route = partial(
            _route_queries,
            rotation=self.rotation,
            centroids=self.centroids,
            starts=self.list_starts,
            shard_rows=self.settings.shard_rows,
            probes=self.probes_needed(queries, k, target_recall),
            at_least=2 * k,
        )
        schema = (
            queries.schema.toDDL() + ", shard bigint, is_near boolean, lists array<int>"
        )
        routed = materialize(queries.mapInArrow(route, schema), "visits")
        scan = partial(
            self._scan,
            k=k,
            limits=partial_distance_limits(
                self.block_ends, len(self.rotation), significance
            ),
        )

        first_pass = materialize(
            _rank_top_k(scan(routed.filter("is_near"), None), k), "nearest"
        )
        min_scores = first_pass.filter(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        return _rank_top_k(
            first_pass.drop("rank").unionByName(
                scan(routed.filter("NOT is_near"), min_scores)
            ),
            k,
        )

    def probes_needed(self, queries: DataFrame, k: int, target_recall: float) -> int:
        """Estimate how many lists each query must probe to reach `target_recall` on the sample.

        The estimate is conservative, because neighbours are closer in the full table than in a sample.
        """
        if target_recall >= 1:
            return len(self.centroids)
        trials = bounded_sample(queries, _TRIAL_QUERIES).toArrow()
        sample_vectors, query_vectors = (
            as_matrix(table["vector"], len(self.rotation))
            for table in (self.sample, trials)
        )
        assignments = _nearest_centroids(
            normalise_and_rotate(sample_vectors, self.rotation)[1], self.centroids
        )
        list_ranks = np.argsort(
            np.argsort(
                -normalise_and_rotate(query_vectors, self.rotation)[1]
                @ self.centroids.T,
                axis=1,
            ),
            axis=1,
        )
        probe_ranks = [np.zeros(1, np.int64)]
        for query_id, query, rank_by_list in zip(
            trials["id"].to_numpy(), query_vectors, list_ranks
        ):
            candidates = np.flatnonzero(self.sample["id"].to_numpy() != query_id)
            top_k = (
                np.argpartition(-(sample_vectors @ query)[candidates], k)[:k]
                if len(candidates) > k
                else slice(None)
            )
            probe_ranks.append(rank_by_list[assignments[candidates[top_k]]])
        return (
            int(
                np.quantile(np.concatenate(probe_ranks), target_recall, method="higher")
            )
            + 1
        )

    def _scan(
        self,
        routed: DataFrame,
        min_scores: DataFrame | None,
        k: int,
        limits: list[float],
    ) -> DataFrame:
        """Scan each shard for the queries routed to it, salting hot shards to spread their queries across tasks."""
        query_counts = materialize(
            routed.groupBy("shard").agg(F.count("*").alias("visitors")), "crowds"
        )
        num_salts = F.ceil(F.col("visitors") / self.settings.queries_per_task)
        if min_scores is None:
            routed = routed.withColumn("floor", F.lit(None).cast("double"))
        else:
            routed = routed.join(min_scores, "id", "left")
        routed = join_materialized_lookup(
            routed, query_counts, ["shard"], "visitors"
        ).withColumn("share", F.pmod(F.hash("id"), num_salts))
        rows = self.rows.join(query_counts, "shard").withColumn(
            "share", F.explode(F.sequence(F.lit(0), num_salts - 1))
        )
        scan = partial(scan_shard, rotation=self.rotation, limits=limits, k=k)
        rows, routed = (
            df.drop("visitors").groupBy("shard", "share") for df in (rows, routed)
        )
        result_schema = "query_id bigint, id bigint, score double"
        return rows.cogroup(routed).applyInArrow(
            lambda shard, queries: scan(shard, queries), result_schema
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top `k` rows by inner product, as `query_id`, a 1-based `rank`, the row's id and `score`.

    Scores are computed exactly, in double precision on the original vectors, and ties go to the smaller id. A query
    never matches its own id. Rows are skipped if the id or vector is null, or if the vector is empty, all zeros or
    contains a null or non-finite value. Shorter vectors are zero-padded. Duplicate rows count as separate candidates,
    but queries are deduplicated by id, keeping the smallest vector. The result is empty if either input is empty.
    Other columns are ignored.
    """
    index = build_index(
        filter_valid_vectors(vectors, id_column, vector_column), settings
    )
    return index.search(
        filter_valid_vectors(queries, id_column, vector_column), k
    ).withColumnRenamed("id", id_column)


def filter_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Return `id` and `vector` for rows with a non-null id and a finite, non-zero vector."""
    rows = df.select(
        named(id_column).cast("long").alias("id"), named(vector_column).alias("vector")
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index over the output of `filter_valid_vectors`."""
    row_count, dimensions = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    sample = bounded_sample(
        vectors, max(1, settings.sample_values // dimensions), row_count
    ).toArrow()
    rotation = np.linalg.qr(
        np.random.default_rng(settings.seed).normal(size=(dimensions, dimensions))
    )[0]
    unit_vectors = normalise_and_rotate(
        as_matrix(sample["vector"], dimensions), rotation
    )[1]
    centroids = _fit_centroids(
        unit_vectors,
        max(1, min(math.isqrt(row_count), len(sample) // _SAMPLES_PER_LIST)),
    )

    ends = [
        *range(settings.block_dimensions, dimensions, settings.block_dimensions),
        dimensions,
    ]
    block_fields = [f"{name} array<float>" for name in block_names(len(ends))]
    schema = ", ".join(
        [vectors.schema.toDDL(), "list int", "length double", *block_fields]
    )
    assigned = vectors.mapInArrow(
        partial(_assign_to_lists, rotation=rotation, centroids=centroids, ends=ends),
        schema,
    )
    assigned = materialize(assigned, "index")

    sizes = dict(assigned.groupBy("list").count().collect())
    starts = np.cumsum(
        [0, *(sizes.get(list_id, 0) for list_id in range(len(centroids)))]
    )
    list_ranges = [
        {"list": list_id, "start": int(starts[list_id]), "size": size}
        for list_id, size in sizes.items()
    ]
    # Safe to broadcast: the sample size bounds the number of lists.
    list_ranges = F.broadcast(
        create_literal_df(
            vectors.sparkSession, list_ranges, "list int, start bigint, size bigint"
        )
    )
    shard = F.expr(
        f"(start + pmod(xxhash64(id, length), size)) div {settings.shard_rows}"
    )
    rows = (
        assigned.join(list_ranges, "list")
        .withColumn("shard", shard)
        .drop("start", "size")
    )
    return VectorIndex(rows, rotation, centroids, ends, starts, sample, settings)


def measure_recall(index: VectorIndex, queries: DataFrame, k: int) -> float:
    """Return the recall@k of the approximate search, measured against an exhaustive search."""
    exact = materialize(
        index.search(queries, k, target_recall=1, significance=0), "exact"
    )
    missed = exact.join(index.search(queries, k), ["query_id", "id"], "anti")
    return 1 - missed.count() / max(exact.count(), 1)


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )


def _fit_centroids(unit_vectors: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialised from the first rows of a shuffled sample."""
    centroids = (
        unit_vectors[:num_lists].copy()
        if len(unit_vectors)
        else np.ones((1, unit_vectors.shape[1]), np.float32)
    )
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(unit_vectors, centroids)
        sums = np.stack(
            [np.bincount(assignments, column, num_lists) for column in unit_vectors.T],
            axis=1,
        )
        norms = np.linalg.norm(sums, axis=1)
        centroids[norms > 0] = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _nearest_centroids(unit_vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(unit_vectors, len(unit_vectors) // _MAX_BATCH_ROWS + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def _assign_to_lists(
    batches: Iterator[pa.RecordBatch],
    rotation: np.ndarray,
    centroids: np.ndarray,
    ends: list[int],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _MAX_BATCH_ROWS):
        norms, unit_vectors = normalise_and_rotate(
            as_matrix(batch["vector"], len(rotation)), rotation
        )
        parts = np.hsplit(unit_vectors, ends[:-1])
        blocks = [
            pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * part.shape[1], part.ravel()
            )
            for part in parts
        ]
        columns = [
            *batch.columns,
            _nearest_centroids(unit_vectors, centroids).astype(np.int32),
            norms,
            *blocks,
        ]
        yield pa.record_batch(
            columns, names=["id", "vector", "list", "length", *block_names(len(ends))]
        )


def _route_queries(
    batches: Iterator[pa.RecordBatch],
    rotation: np.ndarray,
    centroids: np.ndarray,
    starts: np.ndarray,
    shard_rows: int,
    probes: int,
    at_least: int,
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query, search pass and shard, with the lists to probe in that shard.

    Each query probes its `probes` nearest lists, plus any more needed to cover `at_least` rows.
    """
    sizes = np.diff(starts)
    first_shards = starts[:-1] // shard_rows
    shard_counts = np.where(
        sizes > 0, (starts[1:] - 1) // shard_rows - first_shards + 1, 0
    )
    for queries in split_batches(
        batches,
        max(1, (_MAX_BATCH_ROWS << 8) // (len(shard_counts) + int(shard_counts.sum()))),
    ):
        list_order = np.argsort(
            -normalise_and_rotate(
                as_matrix(queries["vector"], len(rotation)), rotation
            )[1]
            @ centroids.T,
            axis=1,
        )
        rows_before = sizes[list_order].cumsum(axis=1) - sizes[list_order]
        query_idx, ranks = np.nonzero(
            (np.arange(len(sizes)) < probes) | (rows_before < at_least)
        )
        probe_idx, offsets = expand_ranges(shard_counts[list_order[query_idx, ranks]])
        query_idx, list_ids, is_near = (
            query_idx[probe_idx],
            list_order[query_idx, ranks][probe_idx],
            ranks[probe_idx] < _NEAREST_LISTS,
        )
        shards = first_shards[list_ids] + offsets
        sort_order = np.lexsort([shards, is_near, query_idx])
        group_offsets = np.flatnonzero(
            group_starts(query_idx[sort_order], is_near[sort_order], shards[sort_order])
        )
        probed_lists = pa.ListArray.from_arrays(
            np.append(group_offsets, len(list_ids)),
            list_ids[sort_order].astype(np.int32),
        )
        first_idx = sort_order[group_offsets]
        columns = [
            *queries.take(query_idx[first_idx]).columns,
            shards[first_idx],
            is_near[first_idx],
            probed_lists,
        ]
        yield pa.record_batch(
            columns, names=["id", "vector", "shard", "is_near", "lists"]
        )
