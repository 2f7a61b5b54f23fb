"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from millrace.functions.names import named
from millrace.operators.hot_keys import row_hash

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(named(name).cast("string"), F.lit(""))


def words(text: Column) -> Column:
    """Split text into an array of words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the whitespace-delimited words in the text."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if it is reused or referenced in array functions."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array using an associative function.

    Each step combines every element with an earlier one, doubling the offset each time. This takes O(n log n)
    operations, whereas appending to a result array would take O(n^2).
    """

    def scan_step(acc: Column, power: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            acc,
            lambda x, i: F.when(i < offset, x).otherwise(combine(acc[i - offset], x)),
        )

    def scan(items: Column) -> Column:
        max_power = F.log2(F.greatest(F.size(items), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), max_power), items, scan_step)

    return let(values, scan)


def row_key(df: DataFrame, id_column: str) -> Column:
    """Build a join key from the id and row hash. Only identical rows share a key, even with duplicate or null ids."""
    # Match the nullable fields of a materialized key. Otherwise the join would add a cast and an extra shuffle.
    stored_type = (
        StructType()
        .add("id", df.select(named(id_column)).schema[0].dataType)
        .add("digest", LongType())
    )
    return F.struct(named(id_column), row_hash(df)).cast(stored_type)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, evaluating the struct once per row."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
