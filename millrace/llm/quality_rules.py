"""Quality rules with adaptive thresholds per language and source, using only Spark SQL functions.

Typical values differ between corpora: German words are long, and source code is full of symbols. So no signal has a
fixed threshold. Each task summarises its documents in quantile sketches, Spark merges those per language and source,
and a document is rejected if a signal lies far outside its group's quartiles (Tukey's fences). Unlike a percentile
cutoff, this removes nothing from a group that has no outliers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.columns import WORD, let, text_or_empty, words
from millrace.llm.sketches import QuantileSketch
from millrace.operators.joins import join_lookup
from millrace.storage.scratch import materialize

_WINDOW = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)


@dataclass(frozen=True)
class Signal:
    """A ratio of two counts that is checked for high outliers and, if `two_sided`, for low ones too.

    `min_spread` is a lower bound on the interquartile range, so that a group of nearly constant values, such as one
    without any symbols, does not reject every slight deviation.
    """

    name: str
    count: str
    per: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        return F.try_divide(F.col(self.count), F.col(self.per))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules and for outlier detection.

    Documents under `min_words`, or with over `max_repeat_percent` of their words in repeated trigrams, always fail.
    The rest determine the outlier thresholds, `fence` interquartile ranges beyond the quartiles. A group with fewer
    than `min_group` of them falls back to the thresholds of its language, and then to those of the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 4.0
    min_group: int = 50
    sketch: QuantileSketch = QuantileSketch()
    signals: tuple[Signal, ...] = (
        Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
        Signal("symbols", "n_symbols", "word_chars", 0.01),
        Signal("capitals", "n_capitals", "word_chars", 0.05),
        Signal("punctuation", "n_marks", "word_chars", 0.025),
        # In a short, valid text, one duplicate line can repeat up to a third of the lines and nearly half of the words.
        Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.084),
        Signal("repeated_words", "n_repeat_words", "n_words", 0.119),
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep_columns: Sequence[str] = ("doc_id",),
    group_columns: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's `keep_columns`, `text_counts`, `base_failed`, `failed_rules` and `kept`.

    `group_columns` are ordered from coarse to fine, and null forms its own group. Null or empty text has counts of 0
    and fails the base rules. Texts are never truncated. A value exactly on a threshold passes. Duplicate rows are each
    counted and get the same result. Empty input returns an empty result. Other columns are ignored, regardless of name.
    """
    result_columns = [*_COUNTS, "base_failed", "failed_rules", "kept"]
    passthrough_columns = [
        name for name in keep_columns if name.lower() not in result_columns
    ]
    return _apply_rules(
        docs, rules, passthrough_columns, group_columns, text_column
    ).select("row.*", *result_columns)


def filter_by_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    group_columns: Sequence[str] = ("lang", "source"),
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with their original columns only."""
    return (
        _apply_rules(docs, rules, docs.columns, group_columns, text_column)
        .filter("kept")
        .select("row.*")
    )


def text_counts(text: Column) -> Column:
    """Return a struct of the text statistics that the rules use.

    `word_chars` counts code points in words, `n_symbols` the characters `#*$%&|<>`, `n_capitals` upper-case letters and
    `n_marks` punctuation. `n_lines` counts non-blank lines, and `n_dup_lines` those that duplicate an earlier line.
    `n_repeat_words` counts words covered by a trigram that occurs more than once in the text.
    """

    def build_counts(all_words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(all_words),
            "word_chars": F.length(F.concat_ws("", all_words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": F.when(
                F.size(all_words) > _WINDOW, _repeated_words(all_words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_marks": F.regexp_count(text, F.lit(r"\p{P}")),
        }
        return F.struct(*[values[name].cast("long").alias(name) for name in _COUNTS])

    non_blank_lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        words(text),
        lambda all_words: let(
            non_blank_lines, lambda lines: build_counts(all_words, lines)
        ),
    )


def _repeated_words(all_words: Column) -> Column:
    """Count words in repeated n-grams. A cheap sort by packed hash and position finds candidates to compare exactly."""

    def get_ngram(start: Column) -> list[Column]:
        return [all_words[start + offset] for offset in range(_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_WINDOW)),
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    all_starts = F.sequence(F.lit(0), F.size(all_words) - _WINDOW)
    hashed = F.transform(
        all_starts,
        lambda start: F.shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start,
    )
    candidates = _filter_to_duplicates(hashed, lambda packed: F.shiftright(packed, 32))
    repeated = _filter_to_duplicates(
        F.transform(candidates, unpack_ngram), lambda candidate: candidate["words"]
    )
    return let(F.sort_array(repeated["start"]), count_covered_words)


def _filter_to_duplicates(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must order them by key."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (key(item) == key(F.get(ordered, i - 1)))
            | (key(item) == key(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), keep_adjacent_duplicates)


def _apply_rules(
    docs: DataFrame,
    rules: QualityRules,
    keep_columns: Sequence[str],
    group_columns: Sequence[str],
    text_column: str,
) -> DataFrame:
    with_counts = docs.select(
        F.struct(*map(named, keep_columns)).alias("row"),
        F.array(*[named(name).cast("string") for name in group_columns])
        .cast("array<string>")
        .alias("group"),
        text_counts(text_or_empty(text_column)).alias("counts"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    metrics = materialize(with_counts.select("row", "group", "counts.*"), "counts")
    metrics = metrics.withColumn(
        "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
    )

    def flag_outlier(signal: Signal) -> Column:
        q1, q3 = (F.col("quartiles")[signal.name][i] for i in (0, 1))
        margin = rules.fence * F.greatest(q3 - q1, F.lit(signal.min_spread))
        too_low = F.lit(signal.two_sided) & (signal.value < q1 - margin)
        return F.when((signal.value > q3 + margin) | too_low, signal.name)

    with_quartiles = join_lookup(
        metrics, _group_quartiles(metrics, rules), ["group"], frequency="documents"
    )
    evaluated = with_quartiles.withColumn(
        "failed_rules", F.array_compact(F.array(*map(flag_outlier, rules.signals)))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def _group_quartiles(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Return each group's `documents` count and signal `quartiles` from the narrowest scope with enough documents."""
    signals = F.create_map(
        *[
            part
            for signal in rules.signals
            for part in (F.lit(signal.name), signal.value)
        ]
    )
    values = metrics.filter("NOT base_failed").select(
        "group", F.explode(signals).alias("signal", "value")
    )
    group_sketches = rules.sketch.build(values, ["group", "signal"], F.col("value"))

    # A group's scopes are the prefixes of its key: the corpus, the language, and the language and source.
    scope = F.expr(
        "explode(transform(sequence(0, size(`group`)), depth -> slice(`group`, 1, depth)))"
    )
    scope_sketches = rules.sketch.merge(
        group_sketches.withColumn("scope", scope), ["scope", "signal"]
    )
    quartiles = rules.sketch.quantiles(
        scope_sketches, ["scope", "signal"], [0.25, 0.75]
    )
    eligible = quartiles.filter(
        (F.col("values") >= rules.min_group) | (F.size("scope") == 0)
    ).groupBy("scope")
    eligible = eligible.agg(
        F.map_from_entries(F.collect_list(F.struct("signal", "quantiles"))).alias(
            "quartiles"
        )
    )

    groups = materialize(
        metrics.groupBy("group").agg(F.count("*").alias("documents")), "groups"
    )
    candidates = join_lookup(
        groups.withColumn("scope", scope), eligible, ["scope"]
    ).filter("quartiles IS NOT NULL")
    return candidates.groupBy("group", "documents").agg(
        F.max_by("quartiles", F.size("scope")).alias("quartiles")
    )
