"""A quality classifier: a generalised additive model with pairwise interactions (Lou et al. 2013).

The log-odds of good quality are a sum of lookup table entries: one table per feature, indexed by the feature's bin, and
one per selected feature pair. Shallow trees are boosted on the tables in round-robin order, so correlated features
share credit and each table can be read as that feature's effect. Scoring is a binary search and an addition per table.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.batches import apply_to_rows
from millrace.llm.columns import text_or_empty
from millrace.llm.sampling import bounded_sample
from millrace.llm.trees import Tree, logistic_derivatives
from millrace.session import register_module_by_value
from millrace.storage.scratch import materialize

register_module_by_value(__name__)

# Each class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&@^~=+_",
    "separators": b"|<>[]{}/\\",
}
FEATURES = (
    "log_words",
    "word_length",
    "distinct_words",
    "top_word",
    "stutters",
    "distinct_triples",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
    *_BYTE_CLASSES,
)
_BYTE_CLASS_MASKS = np.array(
    [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
    np.int64,
)


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for fitting the model on at most `max_rows` labelled documents.

    Each feature is discretised into at most `bins` bins. Each of the `rounds` boosting rounds adds a depth-2 tree,
    scaled by `learning_rate`, to every table. The `pairs` feature pairs that best explain the residuals are then
    boosted the same way.
    """

    max_rows: int = 100_000
    bins: int = 32
    rounds: int = 40
    pairs: int = 6
    learning_rate: float = 0.1
    penalty: float = 5.0


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted model: bin `edges` for each of the `FEATURES`, and log-odds `tables` keyed by feature indices."""

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def score(self, features: Column) -> Column:
        """Return the probability of good quality for a `text_features` column."""
        predict = partial(_predict_log_odds, edges=self.edges, tables=self.tables)

        def log_odds(batch: pa.Array) -> pa.Array:
            return pa.array(predict(_to_matrix(batch)))

        return 1 / (
            1 + F.exp(-self.intercept - F.arrow_udf(log_odds, "double")(features))
        )


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Train on the labels (1 good, 0 bad) and return each row's id with a `score` from 0 to 1, based only on its text.

    Null text is treated as empty, with all features 0. Texts are never truncated. Identical texts get the same score,
    and duplicate rows are preserved. Labels that are null, are neither 0 nor 1, or have a null id are ignored; multiple
    labels for one id are averaged. With no labels, every score is 0.5. Empty input returns an empty result.
    Other columns are ignored.
    """
    features = docs.select(
        named(id_column).alias("id"),
        text_features(text_or_empty(text_column)).alias("features"),
    )
    features = materialize(features, "features")
    raw_labels = labels.select(
        named(id_column).alias("id"), named(label_column).cast("double").alias("label")
    )
    targets = (
        raw_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.avg("label").alias("label"))
    )
    model = fit_quality_model(features.join(targets, "id"), settings)
    return features.select(
        F.col("id").alias(id_column), model.score(F.col("features")).alias("score")
    )


def text_features(text: Column) -> Column:
    """Extract the `FEATURES` of a non-null text as an array."""
    return apply_to_rows(_extract_features, "array<float>", text.cast("binary"))


def fit_quality_model(
    examples: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Fit a model to rows of `features` and a `label` from 0 to 1."""
    sample = bounded_sample(
        materialize(examples, "examples"), settings.max_rows
    ).toArrow()
    if not len(sample):
        return QualityModel([np.empty(0)] * len(FEATURES), 0.0, {})
    values = _to_matrix(sample["features"].combine_chunks())
    labels = sample["label"].to_numpy()
    edges = [_bin_edges(column, settings.bins) for column in values.T]
    bins = _bin_features(values, edges)
    intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    log_odds = np.full(len(labels), intercept)
    tables = {}

    def fit_tree(
        term: tuple[int, ...], derivatives: tuple[np.ndarray, np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Fit one tree on the term's features and return its lookup table and per-example predictions."""
        shape = [len(edges[feature]) + 1 for feature in term]
        cells = np.ravel_multi_index(bins[list(term)], shape)
        grid = np.indices(shape).reshape(len(term), -1).T
        histograms = [
            np.bincount(cells, derivative, len(grid)) for derivative in derivatives
        ]
        if len(term) == 1:
            tree = Tree.grow(grid, *histograms, depth=2, penalty=settings.penalty)
        else:
            tree = Tree.quadrants(
                *(histogram.reshape(shape) for histogram in histograms),
                settings.penalty,
            )
        table = tree.predict(grid)
        return table.reshape(shape), table[cells]

    def boost(terms: list[tuple[int, ...]]) -> None:
        for term in terms * settings.rounds:
            table, update = fit_tree(term, logistic_derivatives(log_odds, labels))
            tables[term] = tables.get(term, 0) + settings.learning_rate * table
            log_odds[:] += settings.learning_rate * update

    boost([(feature,) for feature in range(len(FEATURES))])
    grad_hess = logistic_derivatives(log_odds, labels)
    gains = {
        pair: fit_tree(pair, grad_hess)[1] @ grad_hess[0]
        for pair in combinations(range(len(FEATURES)), 2)
    }
    boost(sorted(gains, key=gains.get, reverse=True)[: settings.pairs])
    return QualityModel(edges, intercept, tables)


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place half of the bin edges at quantiles and the rest in the widest gaps, which separate types of text."""
    distinct = np.unique(values)
    widest = np.argsort(np.diff(distinct), kind="stable")[::-1][: n_bins // 2]
    return np.union1d(
        np.quantile(values, np.arange(2, n_bins, 2) / n_bins),
        (distinct[widest] + distinct[widest + 1]) / 2,
    )


def _extract_features(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    word_counts = Counter(words)
    per_word = [
        sum(map(len, words)),
        len(word_counts),
        max(word_counts.values()),
        sum(map(eq, words, words[1:])),
        len(set(zip(words, words[1:], words[2:]))) + min(2, len(words)),
    ]
    per_line = [len(words), len(set(lines)), sum(line[-1] in b'.?!"' for line in lines)]
    per_byte = _BYTE_CLASS_MASKS @ np.bincount(
        np.frombuffer(text, np.uint8), minlength=256
    )
    ratios = [
        np.divide(per_word, len(words)),
        np.divide(per_line, len(lines)),
        per_byte / len(text),
    ]
    return [math.log1p(len(words)), *np.concatenate(ratios).tolist()]


def _to_matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, len(FEATURES))


def _bin_features(values: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.array(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, values.T)
        ]
    )


def _predict_log_odds(
    values: np.ndarray,
    edges: list[np.ndarray],
    tables: dict[tuple[int, ...], np.ndarray],
) -> np.ndarray:
    bins = _bin_features(values, edges)
    return sum(
        (table[tuple(bins[list(term)])] for term, table in tables.items()),
        np.zeros(len(values)),
    )
