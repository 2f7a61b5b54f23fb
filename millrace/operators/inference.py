"""Type inference for string columns that hold dates or numbers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from millrace.functions.names import ROW_ID, named, quoted
from millrace.functions.parsing import parse_date, parse_number
from millrace.operators.columns import (
    coerce_date,
    coerce_numeric,
    columns_of_type,
    unpivot_columns,
)

# Column name substrings that suggest a date column.
DATE_HINTS = ("date", "dt", "time")
_SAMPLE_ROWS = 1000


@dataclass(frozen=True)
class TextColumnProfile:
    """Counts of a string column's non-null values and of those that parse as dates and as numbers."""

    column_name: str
    non_null: int = 0
    date_values: int = 0
    number_values: int = 0

    @property
    def inferred_type(self) -> str:
        """'date' or 'double' only if every non-null value parses as that type, so casting never loses a value."""
        if self.non_null and self.date_values == self.non_null:
            return "date"
        return (
            "double"
            if self.non_null and self.number_values == self.non_null
            else "string"
        )


@dataclass(frozen=True)
class DateDetectionResult:
    """Whether a string column holds dates and, if so, how many of its values fail to parse."""

    column_name: str
    by_name: bool
    by_sample: bool
    is_date: bool
    bad_dates: int | None


def profile_text_columns(
    df: DataFrame, columns: Sequence[str] | None = None
) -> list[TextColumnProfile]:
    """Profile every value of the given string columns (default: all) in one pass."""
    columns = columns_of_type(df, StringType) if columns is None else columns
    if not columns:
        return []
    value = named("value")
    parsed_date = F.when(value.contains("-") | value.contains("/"), parse_date(value))
    counts_df = (
        unpivot_columns(df, columns, "STRING")
        .groupBy("column_no")
        .agg(
            F.array(F.count(value), F.count(parsed_date), F.count(parse_number(value)))
        )
    )
    counts_by_column = dict(counts_df.collect())
    return [
        TextColumnProfile(name, *counts_by_column.get(column_no, ()))
        for column_no, name in enumerate(columns)
    ]


def convertible_columns(df: DataFrame) -> list[TextColumnProfile]:
    """Return the profiles of string columns whose values are all dates or all numbers.

    One unparseable value rules a column out, so only columns with none in the first rows are fully scanned.
    """
    string_columns = columns_of_type(df, StringType)
    if not string_columns:
        return []
    is_unparseable = (
        parse_date(named("value")).isNull() & parse_number(named("value")).isNull()
    )
    unparseable_df = (
        unpivot_columns(df.limit(_SAMPLE_ROWS), string_columns, "STRING")
        .filter(is_unparseable)
        .select("column_no")
        .distinct()
    )
    excluded_columns = {
        string_columns[column_no] for (column_no,) in unparseable_df.collect()
    }
    profiles = profile_text_columns(
        df, [name for name in string_columns if name not in excluded_columns]
    )
    return [profile for profile in profiles if profile.inferred_type != "string"]


def infer_types(
    df: DataFrame, profiles: Sequence[TextColumnProfile] | None = None
) -> DataFrame:
    """Cast each string column to date or double if all of its non-null values parse as that type."""
    profiles = profile_text_columns(df) if profiles is None else profiles
    date_names = [
        profile.column_name for profile in profiles if profile.inferred_type == "date"
    ]
    numeric_names = [
        profile.column_name for profile in profiles if profile.inferred_type == "double"
    ]
    return coerce_numeric(coerce_date(df, date_names), numeric_names)


def has_date_name(name: str) -> bool:
    """Return whether the name suggests a date column."""
    return any(hint in name.lower() for hint in DATE_HINTS)


def date_columns(df: DataFrame) -> list[str]:
    """Return the string columns that hold dates, based on their name or their first non-null values."""
    string_columns = columns_of_type(df, StringType)
    by_sample = _starts_with_dates(
        df, [name for name in string_columns if not has_date_name(name)]
    )
    return [name for name in string_columns if by_sample.get(name, True)]


def detect_date_columns(
    df: DataFrame, sample_size: int = 5, min_parse_rate: float = 0.8
) -> list[DateDetectionResult]:
    """Classify each string column as date or non-date, by name or by the parse rate of its first `sample_size` values.

    Unparseable dates are then counted over all rows of each date column.
    """
    columns = columns_of_type(df, StringType)
    by_sample = _starts_with_dates(df, columns, sample_size, min_parse_rate)
    date_names = [name for name in columns if has_date_name(name) or by_sample[name]]
    invalid_count_exprs = [
        F.count(named(name)) - F.count(parse_date(named(name))) for name in date_names
    ]
    invalid_counts = (
        dict(zip(date_names, df.agg(*invalid_count_exprs).first()))
        if date_names
        else {}
    )
    return [
        DateDetectionResult(
            name,
            has_date_name(name),
            by_sample[name],
            name in invalid_counts,
            invalid_counts.get(name),
        )
        for name in columns
    ]


def _starts_with_dates(
    df: DataFrame,
    columns: Sequence[str],
    sample_size: int = 5,
    min_parse_rate: float = 0.8,
) -> dict[str, bool]:
    if not columns:
        return {}
    sample_dfs = [
        df.filter(f"{quoted(name)} IS NOT NULL")
        .orderBy(ROW_ID if ROW_ID in df.columns else F.hash(named(name)))
        .limit(sample_size)
        .selectExpr(f"{column_no} AS column_no", f"{quoted(name)} AS value")
        for column_no, name in enumerate(columns)
    ]
    parse_rate = F.count(parse_date(named("value"))) / F.count("*")
    is_date_by_column = dict(
        reduce(DataFrame.union, sample_dfs)
        .groupBy("column_no")
        .agg(parse_rate >= min_parse_rate)
        .collect()
    )
    return {
        name: is_date_by_column.get(column_no, False)
        for column_no, name in enumerate(columns)
    }
