"""Synthetic documents and shared test helpers."""

from __future__ import annotations

import random
import re

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
TEXT_SCHEMA = "doc_id long, text string"
PYTHON_OPERATOR_PATTERN = "Python|Pandas|Arrow|ExistingRDD"

# Names that the operators use for their intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "key",
        "key_",
        "id",
        "row",
        "group",
        "found",
        "cut",
        "fields",
        "size",
        "copies",
        "fingerprint",
        "count",
    ),
    *("start", "features", "label", "vector", "turns", "_salt", "_ways", "a.b"),
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate `num_words` synthetic words, grouped into sentences."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sa",
        "vé",
        "no",
        "pi",
        "dor",
        "e",
        "an",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return " ".join(
        f"{word}." if i % 12 == 11 else word for i, word in enumerate(words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two\u00a0joined  WORDS\n",
    "ÉÀ 😀 \x00 \x1c \ufeff İ",
    "x" * 30_000,
]


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names collide with intermediate columns, plus a non-comparable map column."""
    return df.select(
        "*",
        *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS],
        F.expr("map('k', 1)").alias("notes"),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    """Assert that the columns added by `add_conflicting_columns` are unchanged."""
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    assert all(row.notes == {"k": 1} for row in rows)


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Return the same rows, forcing a retry by failing the first task attempt after it emits its output."""

    def inject_failure(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    return df.coalesce(1).mapInArrow(inject_failure, df.schema)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_text_shuffles(df: DataFrame) -> int:
    """Count the exchanges that shuffle the `text` column, directly or in a `dropDuplicates` aggregation buffer."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return len(re.findall(r"\) Exchange\nInput .*\b(?:text|valueSet)#", plan))
