"""Reshape tables by unpivoting date columns and exploding delimited lists."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, any_of, named, quoted, quote_identifiers
from millrace.functions.text import contains_ignore_case, strip

# The keyword that identifies each metric in a label or file name.
METRIC_KEYWORDS = {"confirmed": "confirmed", "deaths": "death", "recovered": "recover"}

# Date formats used in source column headers. Formats in the same group are ambiguous, so a table may use only one of
# them: the first that parses all its headers.
DATE_HEADER_FORMATS = (
    ("d_%Y_%m_%d",),
    ("%Y-%m-%d",),
    ("%m/%d/%Y", "%d/%m/%Y"),
    ("%d-%m-%Y", "%m-%d-%Y"),
    ("%d.%m.%Y",),
    ("%b %d %Y",),
    ("%b %d, %Y",),
    ("%d %b %Y",),
    ("%d-%b-%Y",),
)
DATE_HEADER_PATTERN = r"^\s*(?:d_)?\d{1,4}([-/._])\d\d?\1\d{1,4}\s*$"


def parse_date_headers(headers: Iterable[str]) -> dict[str, date]:
    """Map each date header to its parsed date. Two-digit years are read as 20yy.

    Raise ValueError if a date-like header does not parse in the table's format, to avoid silently dropping its column.
    """
    headers, dates = [header for header in headers if re.search(r"\d", header)], {}
    for format_group in DATE_HEADER_FORMATS:
        parse_results = [
            {
                header: parsed
                for header in headers
                if (parsed := _parse_date_header(fmt, header))
            }
            for fmt in format_group
        ]
        dates |= max(parse_results, key=len)
    if unparsed := [
        header
        for header in headers
        if header not in dates and re.match(DATE_HEADER_PATTERN, header)
    ]:
        raise ValueError(
            f"The headers {unparsed} look like dates but name no day in the layout of the others"
        )
    return {header: dates[header] for header in headers if header in dates}


def _parse_date_header(fmt: str, header: str) -> date | None:
    normalised = (
        re.sub(r"(?<=[-/.])(\d\d)$", r"20\1", header.strip())
        if fmt.endswith("%Y")
        else header.strip()
    )
    try:
        return datetime.strptime(normalised, fmt).date()
    except ValueError:
        return None


def infer_metric(text: Column) -> Column:
    """Return the first metric whose keyword appears in `text`, or null if there is none."""
    return F.coalesce(
        *[
            F.when(contains_ignore_case(text, keyword), metric)
            for metric, keyword in METRIC_KEYWORDS.items()
        ]
    )


def build_metric_conditions(label_column: str) -> dict[str, Column]:
    """Map each metric to a condition that checks `label_column` for its keyword."""
    return {
        metric: contains_ignore_case(named(label_column), keyword)
        for metric, keyword in METRIC_KEYWORDS.items()
    }


def pivot_metrics(
    df: DataFrame, keys: Sequence[str], value: Column, metrics: Mapping[str, Column]
) -> DataFrame:
    """Pivot metric rows into columns, like a full outer join but with a single shuffle.

    `metrics` maps each output column to a condition that selects its source rows; `value` is taken from the first
    matching row per key. The result keeps the lowest row id of the matching rows.
    """
    metric_exprs = [
        F.min_by(value, F.when(condition, named(ROW_ID))).alias(name)
        for name, condition in metrics.items()
    ]
    return (
        df.filter(any_of(metrics.values()))
        .groupBy(*map(named, keys))
        .agg(F.min(ROW_ID).alias(ROW_ID), *metric_exprs)
    )


def wide_to_long(
    df: DataFrame,
    keys: Sequence[str],
    metrics: Mapping[str, Column] | str = "value",
    date_column: str = "report_date",
) -> DataFrame:
    """Unpivot to one row per key and date column, with a column per metric.

    `metrics` is a mapping as in `pivot_metrics`, or a name if all rows hold the same metric. Metrics are pivoted
    while the table is still wide, so the shuffle moves one row per series rather than one per day.
    """
    dates = parse_date_headers(df.columns)
    if not dates:
        raise ValueError(f"No column is named after a day: {df.columns}")
    metrics = {metrics: F.lit(True)} if isinstance(metrics, str) else metrics
    has_mixed_types = len({df.schema[name].dataType for name in dates}) > 1
    value_exprs = [
        f"CAST({quoted(name)} AS STRING)" if has_mixed_types else quoted(name)
        for name in dates
    ]
    pivoted_df = pivot_metrics(
        df.selectExpr("*", f"array({', '.join(value_exprs)}) AS _days"),
        keys,
        named("_days"),
        metrics,
    )
    date_literals = ", ".join(f"DATE '{day}'" for day in dates.values())
    daily_df = pivoted_df.selectExpr(
        "*", f"posexplode(array({date_literals})) AS (_day_no, {quoted(date_column)})"
    )
    metric_exprs = [
        f"get({quoted(name)}, _day_no) AS {quoted(name)}" for name in metrics
    ]
    return daily_df.selectExpr(
        ROW_ID, *quote_identifiers([*keys, date_column]), *metric_exprs
    )


def explode_tags(
    df: DataFrame, column: str = "tags", output_column: str = "tag_name"
) -> DataFrame:
    """Explode a comma-separated column into one row per trimmed, non-empty tag."""
    exploded_df = df.withColumn(
        output_column, F.explode(F.split(named(column), ","))
    ).drop(column)
    return exploded_df.withColumn(output_column, strip(named(output_column))).filter(
        f"{quoted(output_column)} != ''"
    )
