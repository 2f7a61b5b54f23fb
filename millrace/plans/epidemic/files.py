"""Transform many landed case files using per-file statistics, in a single Spark job instead of one per file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, count_true, named
from millrace.operators.cleaning import clean_groups
from millrace.operators.features import engineer_features
from millrace.operators.validation import cap_part_to_whole
from millrace.plans.ingest import (
    CASE_COUNTS,
    LANDED_CASES,
    parse_case_records,
    materialize_records,
    get_valid_records,
)
from millrace.plans.results import JobResult
from millrace.session import run_concurrently, get_shuffle_partition_count
from millrace.settings import Settings
from millrace.storage.scratch import scratch_scope
from millrace.storage.summary import ObservedMetrics
from millrace.storage.workspace import Workspace

_RECORDS_PER_PART = 100_000
_SUMMED_METRICS = (
    "rows_in",
    "rows_out",
    "missing_before",
    "missing_after",
    "columns_dropped",
)


def transform_landed_cases(
    files: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> JobResult:
    """Clean each file's records, derive features, apply corrections, and return one row of metrics per file.

    Output is written as CSV partitioned by `file_id`. Time series, null fractions and quartiles are computed per file.
    Missing values are interpolated and outliers are clipped or left unchanged. Other strategies raise `ValueError`.
    """
    if settings.fill_strategy != "interpolate" or settings.outlier_method not in (
        "tukey",
        "none",
    ):
        raise ValueError(
            "Files are transformed together only by interpolation and the outlier method tukey or none"
        )
    spark = workspace.spark
    output = workspace.processed("transformed_landed_cases")
    summary = workspace.processed("landed_case_figures")
    with scratch_scope(spark):
        records = get_valid_records(
            materialize_records(parse_case_records(files))
        ).selectExpr(f"record_no AS {ROW_ID}", *LANDED_CASES.columns)
        series_key = ["country", "province"]
        clip_outliers = settings.outlier_method == "tukey"
        cleaned = clean_groups(
            records,
            "file_id",
            series_key,
            "report_date",
            settings.sparse_threshold,
            clip_outliers,
        )
        part_no = F.expr(f"{ROW_ID} div {_RECORDS_PER_PART}")

        def write_rows() -> None:
            repartitioned = _add_features_and_correct(cleaned, settings).repartition(
                get_shuffle_partition_count(spark), "file_id", part_no
            )
            output.write(repartitioned, "csv", partition_by=["file_id"])

        file_metrics = ObservedMetrics(
            _compute_file_metrics(records, cleaned),
            **{metric: F.sum(metric) for metric in _SUMMED_METRICS},
        )
        run_concurrently(spark, write_rows, lambda: summary.write(file_metrics.frame))
        totals = file_metrics.read()
    return JobResult(
        summary.read(),
        workspace.report(summary.name, {"files": totals.pop("rows"), **totals}),
    )


def _add_features_and_correct(cleaned: DataFrame, settings: Settings) -> DataFrame:
    """Derive features and cap deaths and recoveries at the confirmed cases.

    Trends are null for files whose `report_date` was dropped, and `new_cases` is null if that or `confirmed` was dropped.
    """
    features = engineer_features(cleaned, settings.features, within=["file_id"])
    is_date_dropped = _is_dropped("report_date")
    trend_columns = [
        name
        for name in features.columns
        if name.endswith("_7d_ma") or name == "doubling_time"
    ]
    masked_columns = {
        name: F.when(~is_date_dropped, named(name)) for name in trend_columns
    }
    masked_columns["new_cases"] = F.when(
        ~is_date_dropped & ~_is_dropped("confirmed"), named("new_cases")
    )
    return cap_part_to_whole(
        features.withColumns(masked_columns), ["deaths", "recovered"], "confirmed"
    ).drop("dropped_columns")


def _compute_file_metrics(records: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Count each file's rows and the nulls in its `CASE_COUNTS` columns, before and after cleaning."""
    before = records.groupBy("file_id").agg(
        F.count("*").alias("rows_in"),
        F.sum(count_true(named(name).isNull() for name in CASE_COUNTS)).alias(
            "missing_before"
        ),
    )
    after = cleaned.groupBy("file_id").agg(
        F.count("*").alias("rows_out"),
        F.sum(
            count_true(
                named(name).isNull() & ~_is_dropped(name) for name in CASE_COUNTS
            )
        ).alias("missing_after"),
        F.max(count_true(map(_is_dropped, CASE_COUNTS))).alias("columns_dropped"),
        F.sum("confirmed").alias("confirmed_sum"),
    )
    return before.join(after, "file_id").select(
        "file_id", *_SUMMED_METRICS, "confirmed_sum"
    )


def _is_dropped(name: str) -> Column:
    return F.array_contains("dropped_columns", name)
