"""Queries that apply individual cleaning strategies to entire feeds."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.names import ROW_ID
from millrace.operators import fill, inference, outliers, profiling
from millrace.operators.columns import coerce_date
from millrace.operators.isolation_forest import flag_anomalies
from millrace.operators.matching import AUDIO_FEATURES
from millrace.plans.untyped import clean_untyped
from millrace.settings import Settings
from millrace.sources.feeds import read_feed, build_feed_report
from millrace.storage.workspace import Workspace

CASE_NUMERIC_COLUMNS = (
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "population",
    "icu_patients",
    "excess_mortality",
)
INTERPOLATED_COLUMNS = (
    "confirmed",
    "deaths",
    "recovered",
    "icu_patients",
    "excess_mortality",
)
AUDIO_NUMERIC_COLUMNS = (*AUDIO_FEATURES, "duration_ms")
VACCINATION_COUNTS = (
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "daily_vaccinations",
)
TESTING_CATEGORIES = ("country_code", "province", "test_units")
UNTYPED_FEEDS = ("testing_reports", "vaccination_reports", "country_facts")


def interpolate_whole_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linearly interpolate missing case counts across the whole table in ingestion order."""
    counts_df = read_feed(spark, data_dir, "case_reports").select(
        ROW_ID, *INTERPOLATED_COLUMNS
    )
    return fill.interpolate_linear(counts_df, INTERPOLATED_COLUMNS)


def forward_fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing report dates and update timestamps in the case reports."""
    datetime_columns = ["report_date", "last_update"]
    reports_df = coerce_date(
        read_feed(spark, data_dir, "case_reports").select(ROW_ID, *datetime_columns),
        ["report_date"],
    )
    return fill.forward_fill(reports_df, datetime_columns)


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing audio catalog values with the column mean for numbers and 'Unknown' for strings."""
    catalog_df = read_feed(spark, data_dir, "audio_catalog").select(
        ROW_ID, "track_name", "artists", *AUDIO_NUMERIC_COLUMNS
    )
    return fill.fill_missing(catalog_df, "mean")


def fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing case counts with the exact column median."""
    return fill.fill_missing(
        read_feed(spark, data_dir, "case_reports").select(
            ROW_ID, *CASE_NUMERIC_COLUMNS
        ),
        "median",
    )


def fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the testing reports with the column mode."""
    return fill.fill_missing(
        read_feed(spark, data_dir, "testing_reports").select(
            ROW_ID, *TESTING_CATEGORIES
        ),
        "mode",
    )


def drop_incomplete_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Keep vaccination reports whose four counts all parse as numbers, and report the dropped row count."""
    workspace = Workspace(spark, out_dir)
    reports_df = read_feed(spark, data_dir, "vaccination_reports")
    reports_df = reports_df.select(
        ROW_ID, "country", "province", "report_date", *VACCINATION_COUNTS
    )
    dataset = workspace.processed("complete_vaccination_reports")
    rows_written = dataset.write(
        fill.drop_null_rows(
            coerce_date(reports_df, ["report_date"]), VACCINATION_COUNTS
        )
    ).rows
    workspace.report(
        dataset.name,
        {"rows_kept": rows_written, "rows_dropped": reports_df.count() - rows_written},
    )
    return dataset.read()


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write the case and testing reports without sparse columns, and return null stats and a drop flag per column."""
    workspace = Workspace(spark, out_dir)
    threshold = settings.sparse_threshold

    def write_dense_feed(feed: str, df: DataFrame) -> list[dict]:
        null_stats = profiling.count_nulls(df)
        workspace.processed(f"dense_{feed}").write(
            profiling.drop_sparse_columns(df, threshold, null_stats)
        )
        return [
            {**asdict(stats), "dropped": stats.is_sparse(threshold)}
            for stats in null_stats
        ]

    schema = "column_name string, null_rows bigint, null_share double, dropped boolean"
    return build_feed_report(
        spark, data_dir, ["case_reports", "testing_reports"], write_dense_feed, schema
    )


def infer_column_types(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the untyped feeds with types inferred from all values, and return a profile of each string column."""
    workspace = Workspace(spark, out_dir)

    def write_typed_feed(feed: str, df: DataFrame) -> list[dict]:
        profiles = inference.profile_text_columns(df)
        workspace.processed(f"typed_{feed}").write(inference.infer_types(df, profiles))
        return [
            {**asdict(profile), "inferred_type": profile.inferred_type}
            for profile in profiles
        ]

    schema = "column_name string, non_null bigint, date_values bigint, number_values bigint, inferred_type string"
    return build_feed_report(spark, data_dir, UNTYPED_FEEDS, write_typed_feed, schema)


def transform_untyped_reports(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Clean the untyped testing reports using inferred column types and return one row per cleaned cell."""
    reports_df = read_feed(spark, data_dir, "testing_reports")
    workspace = Workspace(spark, out_dir)
    series_keys = ["country_code", "province"]
    return clean_untyped(
        reports_df, "testing_reports", series_keys, "report_date", workspace, settings
    ).rows


def clip_outliers_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip each numeric audio feature to its Tukey fences."""
    catalog_df = read_feed(spark, data_dir, "audio_catalog").select(
        ROW_ID, *AUDIO_NUMERIC_COLUMNS
    )
    return outliers.handle_outliers(catalog_df, "tukey")


def null_outliers_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set audio feature values with an absolute z-score above 3 to null and count the outliers per row."""
    catalog_df = read_feed(spark, data_dir, "audio_catalog").select(
        ROW_ID, *AUDIO_NUMERIC_COLUMNS
    )
    return outliers.null_outliers_zscore(
        catalog_df, AUDIO_NUMERIC_COLUMNS, count_as="outliers"
    )


def isolation_forest_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return an isolation forest anomaly score and outlier flag for each catalog row, based on its audio features."""
    flagged_df = flag_anomalies(
        read_feed(spark, data_dir, "audio_catalog"), AUDIO_NUMERIC_COLUMNS, settings
    )
    return flagged_df.select(
        ROW_ID, "track_name", "artists", "anomaly_score", "is_outlier"
    )


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartiles and fences per numeric case column, with an exact count of values outside them."""
    return outliers.estimate_fences(
        read_feed(spark, data_dir, "case_reports"), CASE_NUMERIC_COLUMNS
    )
