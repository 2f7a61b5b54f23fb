"""Load case facts from wide-format time series with one column per date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, named
from millrace.functions.parsing import coerce_to_type, parse_day_first
from millrace.operators.columns import require_columns
from millrace.operators.reshape import DATE_HEADER_PATTERN, METRIC_KEYWORDS
from millrace.plans.epidemic.tables import (
    CASES,
    COUNTRY_CODE,
    FACT_KEY,
    build_cases,
    standardize_reports,
)
from millrace.plans.ingest import (
    materialize_records,
    get_quarantined_records,
    series_days,
    parse_series_records,
    get_valid_records,
)
from millrace.plans.loading import load_table
from millrace.plans.results import STATUS_WITH_WARNINGS, JobResult
from millrace.session import run_concurrently
from millrace.storage.schema import TEXT
from millrace.storage.scratch import materialize, scratch_scope
from millrace.storage.workspace import Workspace


def load_case_series(
    series: DataFrame,
    workspace: Workspace,
    codes: DataFrame | None = None,
    metric: str = "confirmed",
    sum_provinces: bool = False,
) -> JobResult:
    """Unpivot the series and load them as case facts. A series without a valid country code is rejected entirely."""
    standardized_df = standardize_reports(series, CASES, codes)
    require_columns(standardized_df, ["country_code"], "The series table")
    has_code = coerce_to_type(named("country_code"), TEXT, COUNTRY_CODE).isNotNull()
    rows_read, rows_rejected = standardized_df.agg(
        F.count("*"), F.count_if(~has_code)
    ).first()
    load_result = load_table(
        build_cases(standardized_df.filter(has_code), codes, metric, sum_provinces),
        workspace,
        "append_new",
    )
    stats = {
        "rows_read": rows_read,
        "rows_rejected": rows_rejected,
        "days": load_result.report,
    }
    return JobResult(
        load_result.rows,
        workspace.report(
            "load_case_series", {"status": load_result.report["status"], **stats}
        ),
    )


def load_landed_series(
    files: DataFrame, workspace: Workspace, codes: DataFrame | None = None
) -> JobResult:
    """Load country-level case facts from landed series files, each with one metric and its own date columns.

    Overlapping cells are deduplicated by province, metric and date, keeping the first, then summed by country.
    Invalid records, date-like headers that fail to parse, rejected cell counts per file, and files that contributed
    no cells are written to quarantine. If there are no cells to load, the run completes with warnings.
    """
    with scratch_scope(workspace.spark):
        records = materialize_records(parse_series_records(files))
        standardized_df = standardize_reports(get_valid_records(records), CASES, codes)
        has_code = coerce_to_type(named("country_code"), TEXT, COUNTRY_CODE).isNotNull()
        rejection_reason = F.when(named("metric").isNull(), "metric").when(
            ~has_code, "country_code"
        )
        cells = series_days(
            standardized_df.withColumn("rejected_for", rejection_reason),
            parse_day_first,
        )

        first_cell = F.min(
            F.struct("file_id", "record_no", "field_no", "amount")
        ).alias("cell")
        deduped_df = (
            cells.filter("rejected_for IS NULL")
            .groupBy(*FACT_KEY, "province", "metric")
            .agg(first_cell)
        )
        deduped_df = materialize(
            deduped_df.select(*FACT_KEY, "metric", "cell.file_id", "cell.amount"),
            "cells",
        )
        load_result = load_table(
            build_cases(_sum_by_country(deduped_df)), workspace, "append_new"
        )

        headers = (
            get_valid_records(records)
            .select("file_id", "file_name", "names")
            .distinct()
        )
        headers = headers.select(
            "file_id", "file_name", F.explode("names").alias("header")
        )
        is_invalid_date = (
            named("header").rlike(DATE_HEADER_PATTERN)
            & parse_day_first(named("header")).isNull()
        )
        series_files = files.filter("feed = 'wide'").select("file_id", "file_name")
        quarantine_dfs = {
            "unusable_records": get_quarantined_records(records),
            "false_day_headers": headers.filter(is_invalid_date),
            "rejected_cells": cells.filter("rejected_for IS NOT NULL")
            .groupBy("file_id", "rejected_for")
            .count(),
            "unused_files": series_files.join(
                deduped_df.select("file_id").distinct(), "file_id", "left_anti"
            ),
        }
        write_tasks = [
            partial(workspace.quarantine(f"series_{name}").write, df)
            for name, df in quarantine_dfs.items()
        ]
        report = {
            name: write_result.rows
            for name, write_result in zip(
                quarantine_dfs, run_concurrently(workspace.spark, *write_tasks)
            )
        }
    report["rejected_cells"] = (
        workspace.quarantine("series_rejected_cells")
        .read()
        .agg(F.sum("count"))
        .first()[0]
        or 0
    )
    status = (
        load_result.report["status"]
        if load_result.report["rows_read"]
        else STATUS_WITH_WARNINGS
    )
    report = {"status": status, **report, "days": load_result.report}
    return JobResult(load_result.rows, workspace.report("load_series_files", report))


def _sum_by_country(cells: DataFrame) -> DataFrame:
    """Sum each metric by country and date. Amounts are rounded first, and any overflow makes the sum null."""

    def sum_metric(metric: str) -> Column:
        amount = F.when(named("metric") == metric, named("amount"))
        rounded = amount.try_cast("decimal(28,0)")
        return F.when(
            F.count(amount) == F.count(rounded), F.sum(rounded).try_cast("long")
        ).alias(metric)

    return cells.groupBy(*FACT_KEY).agg(
        F.min("file_id").alias(ROW_ID), *map(sum_metric, METRIC_KEYWORDS)
    )
