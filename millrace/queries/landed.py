"""Queries that validate, ingest and transform landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.plans import ingest
from millrace.plans.epidemic.files import transform_landed_cases
from millrace.plans.epidemic.job import read_country_codes
from millrace.plans.epidemic.series import load_landed_series
from millrace.queries.epidemic import CASE_FACTS
from millrace.settings import Settings
from millrace.sources import landed
from millrace.sources.feeds import read_feed
from millrace.storage.workspace import Workspace


def check_landed_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the size of each landed file and its validation error, if any."""
    return ingest.check_files(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir)
    ).rows


def landed_file_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the file count, valid file count and size in megabytes for each feed."""
    return landed.summarize_feeds(
        landed.validate_landed_files(read_feed(spark, data_dir, "landed_files"))
    )


def ingest_case_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest all CSV, JSON and XML case files into one typed table."""
    return ingest.ingest_cases(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir)
    ).rows


def ingest_wide_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Unpivot the time series files into one table with a row per area and date. Date columns may vary by file."""
    return ingest.ingest_series(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir)
    ).rows


def ingest_chart_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest the chart files into one typed table, dropping duplicates caused by resumed fetches."""
    return ingest.ingest_charts(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir)
    ).rows


def read_xml_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract every field of each XML record as a string, preserving the source field names."""
    return ingest.extract_xml_fields(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir)
    ).rows


def load_series_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load national case facts from all time series files. Each file has one metric and its own set of dates."""
    files = read_feed(spark, data_dir, "landed_files")
    country_codes = read_country_codes(spark, data_dir)
    return (
        load_landed_series(files, Workspace(spark, out_dir), country_codes)
        .rows.select(*CASE_FACTS)
        .drop("active_cases")
    )


def transform_case_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Transform the case files using per-file statistics and return one summary row per file."""
    return transform_landed_cases(
        read_feed(spark, data_dir, "landed_files"), Workspace(spark, out_dir), settings
    ).rows
