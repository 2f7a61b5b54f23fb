"""Helpers to find, rename, cast and filter on columns. None of them shuffles or triggers a Spark job."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from millrace.functions.names import ROW_ID, named, quoted, quote_identifiers
from millrace.functions.parsing import as_date, as_number, parse_flag
from millrace.functions.text import strip

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)


def columns_of_type(df: DataFrame, *types: type) -> list[str]:
    """Return the names of the columns with the given types, excluding the row id."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, types) and field.name != ROW_ID
    ]


def data_columns(df: DataFrame) -> list[str]:
    """Return all column names except the row id."""
    return [name for name in df.columns if name != ROW_ID]


def find_column(names: Iterable[str], aliases: Sequence[str]) -> str | None:
    """Return the first name that matches a lower-case alias, trying exact, then whole-word, then substring matches.

    Matching is case-insensitive. Aliases of up to four letters never match as substrings, so 'date' does not match
    'last_update'.
    """
    names = list(names)
    matchers: list[Callable[[str, str], bool]] = [
        lambda name, alias: name.strip().lower() == alias,
        lambda name, alias: alias
        in (word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", name)),
        lambda name, alias: len(alias) > 4 and alias in name.lower(),
    ]
    return next(
        (
            name
            for matcher in matchers
            for name in names
            if any(matcher(name, alias) for alias in aliases)
        ),
        None,
    )


def require_columns(df: DataFrame, names: Iterable[str], table_label: str) -> None:
    """Raise a ValueError if any of the columns is missing. `table_label` identifies the input in the message."""
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(
            f"{table_label} has no column for {', '.join(missing)}; its columns are {df.columns}"
        )


def rename_by_map(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> DataFrame:
    """Rename columns to their canonical names. `aliases` maps each canonical name to its lower-case source headers.

    Matching ignores case and surrounding whitespace. If several headers match, they are coalesced into one column in
    list order. The canonical name takes precedence unless the list gives it an explicit position.
    """
    sources: dict[str, list[str]] = {}
    for target, headers in aliases.items():
        accepted = headers if target in headers else (target, *headers)
        sources[target] = [
            name
            for header in accepted
            for name in df.columns
            if name.strip().lower() == header
        ]
    targets = {name: target for target, names in sources.items() for name in names}
    if all(name == target for name, target in targets.items()):
        return df
    return df.selectExpr(
        *[
            f"coalesce({', '.join(quote_identifiers(sources.get(name) or [name]))}) AS {quoted(name)}"
            for name in dict.fromkeys(targets.get(name, name) for name in df.columns)
        ]
    )


def project_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select exactly the schema's columns, in order and cast to its types. Missing columns are filled with null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return df.selectExpr(
        *[
            f"CAST({quoted(field.name) if field.name in df.columns else 'NULL'} "
            f"AS {field.dataType.simpleString()}) AS {quoted(field.name)}"
            for field in struct
        ]
    )


def reorder_columns(df: DataFrame, preferred_order: Sequence[str]) -> DataFrame:
    """Move the columns in `preferred_order` to the front, ignoring any that do not exist."""
    leading = [name for name in preferred_order if name in df.columns]
    return df.selectExpr(*quote_identifiers(dict.fromkeys([*leading, *df.columns])))


def convert_columns(
    df: DataFrame, names: Iterable[str], convert: Callable[[Column, DataType], Column]
) -> DataFrame:
    """Replace each named column with `convert(column, data_type)`, ignoring any that do not exist."""
    converted = {
        name: convert(named(name), df.schema[name].dataType)
        for name in names
        if name in df.columns
    }
    return df.withColumns(converted) if converted else df


def coerce_numeric(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse string columns as numbers. Unparseable, NaN and infinite values become null."""
    return convert_columns(df, names, as_number)


def null_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in all floating-point columns, as Spark would otherwise count them as values."""
    return coerce_numeric(df, columns_of_type(df, DoubleType, FloatType))


def coerce_date(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Parse columns as dates. Unparseable values become null."""
    return convert_columns(df, names, as_date)


def coerce_bool(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Convert columns to non-null booleans."""

    def to_boolean(value: Column, source_type: DataType) -> Column:
        if isinstance(source_type, StringType):
            return parse_flag(value)
        return F.coalesce(value.cast("boolean"), F.lit(False))

    return convert_columns(df, names, to_boolean)


def trim_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Strip leading and trailing whitespace from string columns."""
    return convert_columns(df, names, lambda value, _: strip(value))


def block_filter_pushdown(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Prevent later filters on the named columns from being pushed down. The data is unchanged.

    Predicate pushdown inlines each column's expression into the filter, so every row would be parsed two or more
    times. Spark does not push a filter through the generator that produces its columns.
    """
    if not names:
        return df
    column_list = ", ".join(quote_identifiers(names))
    other_columns = quote_identifiers(name for name in df.columns if name not in names)
    return df.selectExpr(
        *other_columns, f"stack(1, {column_list}) AS ({column_list})"
    ).selectExpr(*quote_identifiers(df.columns))


def require_columns_not_null(
    df: DataFrame, names: Iterable[str], parsed: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all the named columns are non-null. `parsed` lists those that are expensive to compute."""
    return block_filter_pushdown(df, parsed).filter(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def require_any_not_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep rows where at least one of the named columns is non-null."""
    return df.filter(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false"
    )


def unpivot_columns(
    df: DataFrame, names: Sequence[str], value_type: str, id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named columns to one row per non-null value, with `id_columns`, a zero-based `column_no` and `value`.

    This lets one aggregation cover any number of columns in a single pass.
    """
    stack_args = ", ".join(
        f"{i}, CAST({quoted(name)} AS {value_type})" for i, name in enumerate(names)
    )
    stacked = df.selectExpr(
        *quote_identifiers(id_columns),
        f"stack({len(names)}, {stack_args}) AS (column_no, value)",
    )
    return stacked.filter("value IS NOT NULL")
