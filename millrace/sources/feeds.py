"""Batch and streaming readers for raw feeds, located by name in an input folder."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.columns import rename_by_map
from millrace.session import create_report_df, run_concurrently
from millrace.sources.files import SUFFIXES, read_any
from millrace.storage import paths
from millrace.storage.datasets import MissingInput

# These feeds have no arrival order, so they do not need a row ID.
UNORDERED_FEEDS = ("country_codes", "landed_files")

# Streaming reads cannot inspect their files in advance to infer a schema, so streamed feeds declare one.
STREAM_SCHEMAS = {
    "case_reports": (
        "line_no bigint, country string, province string, iso_code string, report_date string, confirmed bigint, "
        "deaths bigint, recovered bigint, active bigint, population bigint, icu_patients bigint, "
        "excess_mortality double, last_update timestamp_ntz, remark string"
    ),
    "chart_rows": (
        "line_no bigint, chart_name string, chart_date string, chart_rank int, title string, artist string, "
        "weeks_on_chart int, peak_position int, last_week_rank int, is_new boolean"
    ),
    "landed_files": "file_id bigint, feed string, file_name string, landed_at timestamp_ntz, body string",
}


def find_feed(spark: SparkSession, folder: str, feed: str) -> str | None:
    """Return the path of the file or folder named `feed`, with or without a supported extension, or None if missing."""
    candidates = (
        paths.join(folder, name)
        for name in [*(f"{feed}.{suffix}" for suffix in SUFFIXES), feed]
    )
    return next((path for path in candidates if paths.exists(spark, path)), None)


def feed_path(spark: SparkSession, folder: str, feed: str) -> str:
    """Return the path from `find_feed`, raising MissingInput if the feed is missing."""
    path = find_feed(spark, folder, feed)
    if path is None:
        raise MissingInput(f"Feed '{feed}' is missing from {folder}")
    return path


def read_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read an entire feed, standardizing column names for charts and track lookups."""
    df = read_any(
        spark, feed_path(spark, folder, feed), numbered=feed not in UNORDERED_FEEDS
    )
    standardize = {
        "chart_rows": standard_chart_rows,
        "track_lookups": standard_lookups,
    }.get(feed)
    return standardize(df) if standardize else df


def standard_chart_rows(raw: DataFrame, chart_name: str = "chart") -> DataFrame:
    """Standardize chart column names, adding `chart_name` as a constant column if it is missing."""
    renamed_df = rename_by_map(raw, {"chart_rank": ("rank",)})
    return (
        renamed_df
        if "chart_name" in raw.columns
        else renamed_df.withColumn("chart_name", F.lit(chart_name))
    )


def standard_lookups(raw: DataFrame) -> DataFrame:
    """Standardize lookup column names that have a service prefix, such as `<service>_listeners`."""
    column_suffixes = {
        "play_count": "_play_count",
        "listeners": "_listeners",
        "was_found": "_found",
    }
    headers = [name.strip().lower() for name in raw.columns]
    aliases = {
        name: [header for header in headers if header.endswith(suffix)]
        for name, suffix in column_suffixes.items()
    }
    return rename_by_map(raw, aliases)


def build_feed_report(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[str],
    analyze: Callable[[str, DataFrame], list[dict]],
    schema: str,
) -> DataFrame:
    """Analyze feeds concurrently and combine their reports, with the feed name in a leading `table_name` column."""

    def analyze_feed(feed: str) -> list[dict]:
        return [
            {"table_name": feed, **record}
            for record in analyze(feed, read_feed(spark, folder, feed))
        ]

    reports = run_concurrently(spark, *[partial(analyze_feed, feed) for feed in feeds])
    return create_report_df(
        spark,
        [record for report in reports for record in report],
        f"table_name string, {schema}",
    )


def stream_feed(
    spark: SparkSession, folder: str, feed: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream a Parquet feed's existing files and, if the feed is a folder, any files that arrive later."""
    path = feed_path(spark, folder, feed)
    # The streaming file source only accepts a single file when its path is a glob pattern.
    pattern = re.sub(r"([\\*?\[\]{}])", r"\\\1", path[:-1]) + f"[{path[-1]}]"
    return (
        spark.readStream.schema(STREAM_SCHEMAS[feed])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )
