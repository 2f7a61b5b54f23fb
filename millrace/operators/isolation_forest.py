"""Isolation forest (Liu, Ting and Zhou 2008): rows isolated by only a few random splits are anomalies.

Each split is a random oblique line over two features (Hariri, Carrasco Kind and Brunner 2019). Axis-parallel splits
miss rows whose values are common individually but not in combination.

By design, each tree is fitted on its own small subsample, so the model has a fixed size. Leaf sizes, however, are
counted over the whole table. Every row is then scored without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, quoted
from millrace.operators.columns import coerce_numeric
from millrace.session import register_module_by_value
from millrace.settings import Settings

register_module_by_value(__name__)

_TREE_SCHEMA = (
    "tree long, columns array<array<long>>, weights array<array<double>>, cuts array<double>, "
    "path_lengths array<double>, medians array<double>"
)


@dataclass(frozen=True)
class Forest:
    """Complete binary trees in heap layout, storing a split per internal node and a path length per leaf."""

    columns: np.ndarray
    weights: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    medians: np.ndarray

    def leaves(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaf index of every row, one array per tree. Missing values are imputed with the column median."""
        rows = np.where(np.isnan(rows), self.medians, rows)
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        flat_values = rows.ravel()
        num_leaves = self.path_lengths.shape[1]
        for columns, weights, thresholds in zip(self.columns, self.weights, self.cuts):
            node = np.ones(len(rows), np.int64)
            for _ in range(num_leaves.bit_length() - 1):
                first_term = (
                    flat_values[row_offsets + columns[0][node]] * weights[0][node]
                )
                second_term = (
                    flat_values[row_offsets + columns[1][node]] * weights[1][node]
                )
                node = 2 * node + (first_term + second_term > thresholds[node])
            yield node - num_leaves

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score from 0 to 1 for each row. Inliers score about 0.5 or less."""
        return 2 ** (
            -sum(map(np.take, self.path_lengths, self.leaves(rows))) / len(self.cuts)
        )


def fit_forest(
    df: DataFrame,
    columns: Sequence[str],
    num_trees: int = 100,
    sample_size: int = 256,
    seed: int = 0,
) -> Forest | None:
    """Fit a forest on the columns, or return None if `df` is empty. The result is independent of partitioning."""
    total_rows = df.count()
    if not total_rows:
        return None
    # Assign each row to consecutive trees from a hashed offset. Oversample, since sample sizes vary randomly.
    sample_fraction = min(1.0, 1.25 * sample_size / total_rows)
    uniform_draw = F.pmod(F.xxhash64(ROW_ID, F.lit(seed)), F.lit(1 << 52)) / float(
        1 << 52
    )
    trees_per_row = F.floor(uniform_draw + sample_fraction * num_trees).cast("int")
    samples_df = (
        df.filter(trees_per_row > 0)
        .select(
            ROW_ID,
            _feature_array(columns).alias("measures"),
            F.explode(F.sequence(F.lit(1), trees_per_row)).alias("turn"),
        )
        .withColumn(
            "tree",
            F.pmod(
                F.hash(ROW_ID, F.lit(seed)).cast("long") + F.col("turn"),
                F.lit(num_trees),
            ),
        )
        .select("tree", F.xxhash64(ROW_ID, "tree").alias("lot"), "measures")
    )
    max_depth = max(1, math.ceil(math.log2(sample_size)))

    def fit_group(sample: pa.Table) -> pa.Table:
        tree_id = sample["tree"][0].as_py()
        rows = _to_matrix(sample.sort_by("lot")["measures"].combine_chunks())[
            :sample_size
        ]
        return pa.Table.from_pylist(
            [
                {
                    "tree": tree_id,
                    **_fit_tree(
                        rows, max_depth, np.random.default_rng([seed, tree_id])
                    ),
                }
            ]
        )

    trees = sorted(
        samples_df.groupBy("tree").applyInArrow(fit_group, _TREE_SCHEMA).collect(),
        key=lambda row: row.tree,
    )
    _, *tree_arrays, medians = map(np.array, zip(*trees))
    forest = Forest(*tree_arrays, np.nan_to_num(_medians(medians)))

    # Extend each path by the expected depth below its leaf, using the full-table leaf size scaled to the sample size.
    effective_sample_size = min(sample_size, total_rows)
    path_lengths = forest.path_lengths + _expected_depth(
        _leaf_sizes(forest, df, columns) * effective_sample_size / total_rows
    )
    normalized_lengths = (
        np.maximum(path_lengths, 0) / _expected_depth(effective_sample_size)
        if effective_sample_size > 1
        else np.ones_like(path_lengths)
    )
    return replace(forest, path_lengths=normalized_lengths)


def flag_anomalies(
    df: DataFrame,
    columns: Sequence[str],
    settings: Settings = Settings(),
    seed: int = 0,
) -> DataFrame:
    """Add `anomaly_score` and `is_outlier`, which is true for rows scoring above `settings.forest_threshold`."""
    df = coerce_numeric(df, columns)
    forest = fit_forest(
        df, columns, settings.forest_trees, settings.forest_sample_rows, seed
    )

    def score(features: pa.Array) -> pa.Array:
        return pa.array(forest.scores(_to_matrix(features)))

    scored_df = df.withColumn(
        "anomaly_score", F.arrow_udf(score, "double")(_feature_array(columns))
    )
    return scored_df.withColumn(
        "is_outlier", F.col("anomaly_score") > settings.forest_threshold
    )


def _leaf_sizes(forest: Forest, df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Count the rows of the whole table that fall into each leaf of each tree."""
    shape = forest.path_lengths.shape

    def count_leaf_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(shape, np.int64)
        for batch in batches:
            sizes += [
                np.bincount(leaves, minlength=shape[1])
                for leaves in forest.leaves(_to_matrix(batch.column(0)))
            ]
        yield pa.record_batch({"leaf": np.flatnonzero(sizes), "size": sizes[sizes > 0]})

    partial_counts_df = df.select(_feature_array(columns).alias("measures")).mapInArrow(
        count_leaf_rows, "leaf long, size long"
    )
    leaves, sizes = zip(*partial_counts_df.groupBy("leaf").sum("size").collect())
    return np.bincount(leaves, sizes, math.prod(shape)).reshape(shape)


def _feature_array(columns: Sequence[str]) -> Column:
    return F.expr(
        f"array({', '.join(f'CAST({quoted(name)} AS DOUBLE)' for name in columns)})"
    )


def _to_matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)


def _medians(rows: np.ndarray) -> np.ndarray:
    non_nan_values = [column[~np.isnan(column)] for column in rows.T]
    return np.array(
        [np.median(values) if len(values) else np.nan for values in non_nan_values]
    )


def _expected_depth(row_count: np.ndarray | int) -> np.ndarray:
    """Return the expected depth to isolate one of n rows: 2 * H(n) - 2, where H is the harmonic number."""
    return 2 * (
        np.log(row_count + 0.5) + np.euler_gamma + 1 / (24 * (row_count + 0.5) ** 2) - 1
    )


def _fit_tree(
    rows: np.ndarray, max_depth: int, rng: np.random.Generator
) -> dict[str, list]:
    """Fit one tree. A node that cannot split keeps an infinite threshold, routing every row to its leftmost leaf."""
    medians = _medians(rows)
    num_leaves = 1 << max_depth
    columns = np.zeros((2, num_leaves), np.int64)
    weights = np.zeros((2, num_leaves))
    thresholds = np.full(num_leaves, np.inf)
    path_lengths = np.zeros(num_leaves)
    stack = [(1, 0, np.where(np.isnan(rows), np.nan_to_num(medians), rows))]
    while stack:
        node, depth, node_rows = stack.pop()
        feature_ranges = (
            np.ptp(node_rows, axis=0)
            if depth < max_depth and len(node_rows) > 1
            else ()
        )
        splittable_features = np.flatnonzero(feature_ranges)
        if len(splittable_features) == 0:
            path_lengths[(node << (max_depth - depth)) - num_leaves] = depth
            continue
        feature_pair = splittable_features[
            rng.integers(len(splittable_features), size=2)
        ]
        columns[:, node], weights[:, node] = (
            feature_pair,
            rng.normal(size=2) / feature_ranges[feature_pair],
        )
        projections = (node_rows[:, feature_pair] * weights[:, node]).sum(axis=1)
        thresholds[node] = rng.uniform(projections.min(), projections.max())
        right_mask = projections > thresholds[node]
        stack += [
            (2 * node, depth + 1, node_rows[~right_mask]),
            (2 * node + 1, depth + 1, node_rows[right_mask]),
        ]
    tree_arrays = {
        "columns": columns,
        "weights": weights,
        "cuts": thresholds,
        "path_lengths": path_lengths,
        "medians": medians,
    }
    return {name: array.tolist() for name, array in tree_arrays.items()}
