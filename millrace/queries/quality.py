"""Feed profiling and pre-load data quality checks."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID
from millrace.operators import constraints, inference, profiling, validation
from millrace.operators.cleaning import clean
from millrace.operators.columns import coerce_date
from millrace.plans.epidemic.job import read_country_codes
from millrace.plans.epidemic.tables import (
    CASES,
    COUNTRIES,
    FACT_KEY,
    TESTING,
    VACCINATIONS,
    standardize_reports,
    get_target_types,
)
from millrace.plans.music.stages import transformed_charts, transformed_tracks
from millrace.queries.epidemic import table_deliveries, table_rows
from millrace.session import run_concurrently
from millrace.settings import Settings
from millrace.sources.feeds import read_feed, build_feed_report
from millrace.storage.scratch import materialize

FACT_FEEDS = {
    "case_reports": CASES,
    "vaccination_reports": VACCINATIONS,
    "testing_reports": TESTING,
}
PROFILED_FEEDS = (
    *FACT_FEEDS,
    "case_wide",
    "chart_rows",
    "track_lookups",
    "audio_catalog",
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule in the raw case reports."""
    return validation.build_validation_report(
        read_feed(spark, data_dir, "case_reports"), date_columns=["report_date"]
    )


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's size, missing values, duplicate rows and columns with nulls."""
    return _analyze_feeds(
        spark, data_dir, PROFILED_FEEDS, lambda _, df: profiling.profile(df)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact null counts and approximate distinct counts for each column of the large feeds."""
    feeds = ("case_reports", "chart_rows", "audio_catalog")
    return _analyze_feeds(
        spark, data_dir, feeds, lambda _, df: profiling.estimate_column_profile(df)
    )


def compare_profiles(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compare row, column, missing value and duplicate counts per feed before and after transformation."""
    transforms = {
        "case_reports": lambda raw_df: clean(
            raw_df, ["country", "province"], "report_date", settings
        ).rows,
        "chart_rows": lambda raw_df: materialize(transformed_charts(raw_df), "charts"),
        "track_lookups": lambda raw_df: materialize(
            transformed_tracks(raw_df), "tracks"
        ),
    }

    def compare(feed: str, raw_df: DataFrame) -> DataFrame:
        return profiling.compare_profiles(raw_df, transforms[feed](raw_df))

    return _analyze_feeds(spark, data_dir, list(transforms), compare)


def detect_date_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each string column of the dated feeds holds dates, and count the invalid ones."""
    return build_feed_report(
        spark,
        data_dir,
        ["case_reports", "testing_reports", "chart_rows"],
        lambda _, df: [asdict(result) for result in inference.detect_date_columns(df)],
        "column_name string, by_name boolean, by_sample boolean, is_date boolean, bad_dates bigint",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source rows that would violate each NOT NULL constraint of the target tables."""
    fact_dfs = _read_fact_feeds(spark, data_dir)
    checks = {
        table: constraints.check_not_null(df, FACT_KEY)
        for table, df in fact_dfs.items()
    }
    charts_df, lookups_df = (
        coerce_date(read_feed(spark, data_dir, feed), ["chart_date"]).withColumnRenamed(
            "artist", "artist_name"
        )
        for feed in ("chart_rows", "track_lookups")
    )
    checks["chart_entries"] = constraints.check_not_null(
        charts_df, ["title", "artist_name", "chart_date", "chart_rank"]
    )
    checks["tracks"] = constraints.check_not_null(lookups_df, ["title", "artist_name"])
    return _union_with_labels("target_table", checks)


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (country, date) keys in each fact table's source, with their distinct province counts."""
    duplicates = {}
    for table, df in _read_fact_feeds(spark, data_dir).items():
        province_count = F.count_distinct(F.struct("province")).alias("provinces")
        line_range = [
            F.min(ROW_ID).alias("first_line_no"),
            F.max(ROW_ID).alias("last_line_no"),
        ]
        duplicates[table] = constraints.check_unique(
            df, FACT_KEY, province_count, *line_range
        )
    return _union_with_labels("target_table", duplicates)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each fact table's country codes that are missing from the country table, with the affected date range."""
    table_dfs = table_rows(spark, data_dir)
    countries_df = table_dfs.pop(COUNTRIES.name)
    date_range = [
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
    ]
    orphans = {
        table: constraints.check_foreign_key(
            df, countries_df, ["country_code"], *date_range
        )
        for table, df in table_dfs.items()
    }
    return _union_with_labels("target_table", orphans)


def rejected_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and offending column of each source row rejected by the fact table loads."""
    deliveries = table_deliveries(spark, data_dir)
    rejected_dfs = {
        spec.name: deliveries[spec.name].rejected() for spec in FACT_FEEDS.values()
    }
    return _union_with_labels(
        "target_table",
        {
            table: df.select(ROW_ID, "rejected_for")
            for table, df in rejected_dfs.items()
        },
    )


def check_column_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that exceed the numeric range or maximum length of their target column."""

    def find_type_violations(feed: str, reports_df: DataFrame) -> DataFrame:
        return constraints.check_column_fit(
            reports_df, get_target_types(reports_df, FACT_FEEDS[feed])
        )

    return _analyze_feeds(
        spark, data_dir, list(FACT_FEEDS), find_type_violations
    ).withColumnRenamed("table_name", "source_table")


def _analyze_feeds(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    examine: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    def analyze_feed(feed: str) -> DataFrame:
        return examine(feed, read_feed(spark, data_dir, feed))

    return _union_with_labels(
        "table_name",
        dict(
            zip(
                feeds,
                run_concurrently(
                    spark, *[partial(analyze_feed, feed) for feed in feeds]
                ),
            )
        ),
    )


def _read_fact_feeds(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    country_codes = read_country_codes(spark, data_dir)
    return {
        spec.name: coerce_date(
            standardize_reports(read_feed(spark, data_dir, feed), spec, country_codes),
            ["report_date"],
        )
        for feed, spec in FACT_FEEDS.items()
    }


def _union_with_labels(
    label_column: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    return reduce(
        DataFrame.union,
        [
            df.selectExpr(f"'{label}' AS {label_column}", "*")
            for label, df in dfs_by_label.items()
        ],
    )
