"""Detect and redact personally identifiable information (PII) with gradient-boosted trees over candidate spans.

High-recall generators produce candidate spans, which may overlap. Well-formed email addresses, IP addresses, card
numbers and international phone numbers are accepted directly. All other candidates are scored on their format and
context, and accepted if their calibrated probability meets the threshold for their kind.

The trees compile to a SQL expression, so a corpus is scanned in one narrow pass with no Python UDF or shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.columns import let, prefix_scan, text_or_empty
from millrace.llm.pii_candidates import FEATURES, KINDS, find_candidates
from millrace.llm.sampling import bounded_sample
from millrace.llm.trees import Tree, logistic_derivatives
from millrace.storage.scratch import materialize

_FIXED_WIDTH_ENCODING = "UTF-32"
_BYTES_PER_CODE_POINT = 4
# Decoding strips one leading byte order mark, so prepend one to each slice to preserve any in the text itself.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for fitting a detector on at most `max_candidates` labelled spans.

    Two thirds of the spans train the trees. The rest are held out to calibrate the scores and select each kind's
    threshold: the lowest probability, at least 0.5, that achieves the target `precision`.
    """

    max_candidates: int = 100_000
    trees: int = 24
    depth: int = 4
    learning_rate: float = 0.4
    penalty: float = 2.0
    precision: float = 0.98


@dataclass(frozen=True)
class PiiDetector:
    """A calibrated tree ensemble. The log-odds that a span is PII are `slope * sum(tree outputs) + offset`."""

    trees: tuple[Tree, ...]
    slope: float
    offset: float
    thresholds: dict[str, float]

    def spans(self, text: Column) -> Column:
        """Return the `kind`, `start`, `end`, `certain` and `probability` of each detected span, in text order.

        Spans marked `certain` are always kept, even if they overlap. Others are dropped if nested in an accepted span.
        """
        thresholds = F.create_map(
            *[F.lit(part) for entry in self.thresholds.items() for part in entry]
        )

        def score_span(span: Column) -> Column:
            probability = F.when(span["certain"], 1.0).otherwise(
                self._probability(span["features"])
            )
            fields = [
                span[name].alias(name) for name in ("kind", "start", "end", "certain")
            ]
            result = F.struct(*fields, probability.alias("probability")).alias("span")
            return F.struct(span["start"], -span["end"], ~span["certain"], result)

        def drop_nested_spans(spans: Column) -> Column:
            def filter_spans(max_ends: Column) -> Column:
                return F.filter(
                    spans,
                    lambda span, i: span["certain"]
                    | (span["end"] > _previous_max_end(max_ends, i)),
                )

            return let(prefix_scan(spans["end"], F.greatest), filter_spans)

        sorted_spans = F.sort_array(F.transform(find_candidates(text), score_span))[
            "span"
        ]
        return let(
            F.filter(
                sorted_spans,
                lambda span: span["probability"] >= thresholds[span["kind"]],
            ),
            drop_nested_spans,
        )

    def _probability(self, features: Column) -> Column:
        values = [features[i] for i in range(len(FEATURES))]
        leaves = F.array(*[tree.column(values) for tree in self.trees])
        raw_score = F.aggregate(leaves, F.lit(0.0), lambda acc, leaf: acc + leaf)
        return 1 / (1 + F.exp(-self.slope * raw_score - self.offset))


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add a `spans` column of detected PII. Offsets are 0-based code point positions with an exclusive end.

    Null or empty text has no spans. Text is never truncated. If two spans share a start, the longer comes first. Rows
    are scanned independently, so duplicates and empty inputs need no special handling. Other columns are preserved.
    """
    return docs.withColumn("spans", detector.spans(text_or_empty(text_column)))


def redact_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace each span that `detect_pii` finds with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans merge into one placeholder, named after the first. Null text and text without PII are unchanged.
    All rows and other columns are preserved.
    """
    text = named(text_column)

    def replace_spans(spans: Column, max_ends: Column, utf32_text: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32_text,
                start * _BYTES_PER_CODE_POINT + 1,
                (end - start) * _BYTES_PER_CODE_POINT,
            )
            return F.decode(
                F.concat(F.lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH_ENCODING
            )

        def redact_segment(span: Column, i: Column) -> Column:
            placeholder = F.format_string("[%s]", F.upper(span["kind"]))
            previous_end = _previous_max_end(max_ends, i)
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), placeholder),
            )

        return F.concat_ws(
            "",
            F.transform(spans, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_text(spans: Column) -> Column:
        # A fixed-width encoding allows slicing by byte offset without scanning the preceding text.
        utf32_text = F.encode(F.make_valid_utf8(text), _FIXED_WIDTH_ENCODING)
        max_ends = prefix_scan(spans["end"], F.greatest)
        result = let(
            utf32_text,
            lambda encoded: let(
                max_ends, lambda ends: replace_spans(spans, ends, encoded)
            ),
        )
        return F.when(F.size(spans) > 0, result).otherwise(text)

    return docs.withColumn(
        text_column, let(detector.spans(text_or_empty(text_column)), redact_text)
    )


def fit_detector(
    examples: DataFrame, training: TrainingSettings = TrainingSettings()
) -> PiiDetector:
    """Fit a detector on rows of `text` and ground-truth `spans`, each with a `kind`, `start` and `end`.

    A candidate is labelled positive if a ground-truth span has the same kind and offsets. With no examples, the
    detector accepts only spans marked `certain`.
    """
    candidates = examples.select(
        "text", "spans", F.inline(find_candidates(text_or_empty("text")))
    ).filter("NOT certain")
    is_positive = F.expr(
        "exists(spans, span -> (span.kind, span.start, span.end) = (kind, start, end))"
    )
    label = is_positive.eqNullSafe(True).alias("label")
    text_hash = F.hash("text").alias("origin")
    labelled = candidates.select("kind", "features", label, text_hash)
    sample = bounded_sample(
        materialize(labelled, "candidates"), training.max_candidates
    ).collect()
    kinds = np.array([row.kind for row in sample], str)
    labels = np.array([row.label for row in sample], float)
    features = np.array([row.features for row in sample], np.int64).reshape(
        -1, len(FEATURES)
    )
    held_out = np.array([row.origin % 3 == 0 for row in sample], bool)

    trees, raw_scores = [], np.zeros(len(sample))
    for _ in range(training.trees):
        derivatives = logistic_derivatives(
            training.learning_rate * raw_scores[~held_out], labels[~held_out]
        )
        trees.append(
            Tree.grow(
                features[~held_out], *derivatives, training.depth, training.penalty
            )
        )
        raw_scores += trees[-1].predict(features)

    slope, offset = _fit_platt_scaling(raw_scores[held_out], labels[held_out])
    probabilities = 0.5 + 0.5 * np.tanh((slope * raw_scores + offset) / 2)
    kind_masks = {kind: held_out & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: _select_threshold(probabilities[mask], labels[mask], training.precision)
        for kind, mask in kind_masks.items()
    }
    return PiiDetector(tuple(trees), slope, offset, thresholds)


def _previous_max_end(max_ends: Column, index: Column) -> Column:
    """Return the maximum end offset of the spans before `index`, or 0 if there are none."""
    return F.coalesce(F.get(max_ends, index - 1), F.lit(0))


def _fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression on the scores. Label smoothing keeps the slope finite under perfect separation."""
    num_positives = labels.sum()
    smoothed_labels = np.where(
        labels > 0,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    design = np.stack([scores, np.ones(len(scores))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(25):
        residuals, weights = logistic_derivatives(
            design @ coefficients, smoothed_labels
        )
        coefficients += np.linalg.solve(
            design.T * weights @ design + 1e-6 * np.eye(2), design.T @ residuals
        )
    return float(coefficients[0]), float(coefficients[1])


def _select_threshold(
    probabilities: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    for threshold in np.linspace(0.5, 0.99, 50):
        if (
            accepted_labels := labels[probabilities >= threshold]
        ).size and accepted_labels.mean() >= precision:
            return float(threshold)
    return 1.0
