"""Queries that transform, load and analyse epidemic reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import reshape
from millrace.operators.columns import project_to_schema
from millrace.operators.delivery import Delivery
from millrace.operators.features import engineer_features
from millrace.operators.roles import CaseColumns
from millrace.operators.validation import validate
from millrace.plans.epidemic import analysis, deliveries, tables
from millrace.plans.epidemic.countries import find_unmapped_names
from millrace.plans.epidemic.job import (
    feed_inputs,
    load_epidemic,
    read_country_codes,
    run_epidemic,
    transform_cases,
)
from millrace.plans.epidemic.reload import reload_corrected
from millrace.plans.epidemic.series import load_case_series
from millrace.plans.loading import load_table
from millrace.plans.results import require_success
from millrace.session import create_report_df, run_concurrently
from millrace.settings import Settings
from millrace.sources.feeds import feed_path, read_feed
from millrace.storage.workspace import Workspace

CASE_COUNTS = ("confirmed_cases", "deaths", "recoveries", "active_cases")
CASE_FACTS = (*tables.FACT_KEY, *CASE_COUNTS, "mortality_rate", "recovery_rate")
DELIVERY_CUTOFF = datetime(2021, 7, 1)
REPORTING_PERIOD = {"first_day": date(2020, 1, 1), "last_day": date(2023, 12, 31)}

_CLEAN_CORE_SCHEMA = (
    "line_no bigint, country string, province string, iso_code string, report_date date, "
    "confirmed double, deaths double, recovered double, active double, population double"
)
_CLEAN_EXTRAS_SCHEMA = "icu_patients double, excess_mortality double, last_update timestamp_ntz, remark string"
_REPORT_KEY_SCHEMA = "line_no bigint, country string, province string, report_date date"
_FEATURES_SCHEMA = (
    "cases_per_million double, deaths_per_million double, mortality_rate double, recovery_rate double, "
    "doubling_time double, new_cases double, confirmed_7d_ma double, deaths_7d_ma double, recovered_7d_ma double"
)


def epi_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the epidemic job end to end and return the case fact table."""
    workspace = Workspace(spark, out_dir)
    require_success(run_epidemic(data_dir, workspace, settings))
    return workspace.warehouse.read(tables.CASES.name).drop(tables.CASES.serial)


def epi_transform(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Clean case reports, derive features and correct invalid counts. Dropped columns are returned as null."""
    result = transform_cases(
        feed_path(spark, data_dir, "case_reports"), Workspace(spark, out_dir), settings
    )
    require_success(result.report)
    return project_to_schema(result.rows, f"{_CLEAN_CORE_SCHEMA}, {_FEATURES_SCHEMA}")


def epi_clean(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Deduplicate case reports, fill missing values and clip outliers. Dropped sparse columns are returned as null."""
    path = feed_path(spark, data_dir, "case_reports")
    workspace = Workspace(spark, out_dir)
    result = transform_cases(
        path,
        workspace,
        settings,
        order=["cleaner"],
        file_format=settings.handoff_format,
    )
    require_success(result.report)
    return project_to_schema(
        result.rows, f"{_CLEAN_CORE_SCHEMA}, {_CLEAN_EXTRAS_SCHEMA}"
    )


def epi_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Compute rates, doubling time, new cases and moving averages for each case report. Skipped features are null."""
    return project_to_schema(
        _build_case_features(spark, data_dir, settings.features),
        f"{_REPORT_KEY_SCHEMA}, {_FEATURES_SCHEMA}",
    )


def outcome_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active cases, their moving average and the fatality rate among closed cases for each case report."""
    schema = f"{_REPORT_KEY_SCHEMA}, active_cases double, case_fatality_rate double, active_cases_7d_ma double"
    return project_to_schema(
        _build_case_features(spark, data_dir, ["active_cases", "case_fatality_rate"]),
        schema,
    )


def epi_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report data quality issues and write the case reports with deaths and recoveries capped at confirmed cases."""
    workspace = Workspace(spark, out_dir)
    reports_df = read_feed(spark, data_dir, "case_reports")
    corrected_df, issues_df = validate(
        reports_df, flag_as="corrected", date_columns=["report_date"]
    )
    dataset = workspace.processed("validated_case_reports")
    issue_counts, write_result = run_concurrently(
        spark, issues_df.collect, lambda: dataset.write(corrected_df)
    )
    workspace.report(
        dataset.name, {"issues": dict(issue_counts), "written": write_result}
    )
    return dataset.read().select(
        "line_no",
        "country",
        "province",
        "report_date",
        "confirmed",
        "deaths",
        "recovered",
        "corrected",
    )


def epi_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Load the four epidemic tables from the raw feeds and return one row of load metrics per table."""
    feeds = feed_inputs(spark, data_dir)
    country_codes = read_country_codes(spark, data_dir)
    report = load_epidemic(
        feeds, Workspace(spark, out_dir), country_codes, mode=settings.load_mode
    )
    return create_report_df(
        spark,
        report["tables"],
        "table_name string, load_order int, status string, rows_read bigint, rows_rejected bigint, "
        "rows_duplicate bigint, rows_loaded bigint, orphan_rows bigint, seconds double",
    )


def epi_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the raw feeds, replace the facts with their latest revisions for known countries, and return the changes."""
    feeds = feed_inputs(spark, data_dir)
    country_codes = read_country_codes(spark, data_dir)
    result = reload_corrected(feeds, Workspace(spark, out_dir), country_codes)
    require_success(result.report)
    return result.rows


def load_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the country dimension with the first valid record for each country."""
    batch = tables.build_countries(
        read_feed(spark, data_dir, "country_facts"), read_country_codes(spark, data_dir)
    )
    return load_table(batch, Workspace(spark, out_dir)).rows


def load_cases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first case report for each country and date."""
    batch = tables.build_cases(read_feed(spark, data_dir, "case_reports"))
    return load_table(batch, Workspace(spark, out_dir), "append_new").rows.select(
        *CASE_FACTS
    )


def load_cases_wide(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load case facts from wide-format time series with one column per date and one row per metric."""
    return _load_series(spark, data_dir, out_dir, sum_provinces=False)


def load_cases_wide_summed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Like `load_cases_wide`, but sum each country's provinces instead of keeping only the first."""
    return _load_series(spark, data_dir, out_dir, sum_provinces=True)


def load_vaccinations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first vaccination report for each country and date, looking up the country code by name."""
    reports_df = read_feed(spark, data_dir, "vaccination_reports")
    country_codes = read_country_codes(spark, data_dir)
    batch = tables.build_vaccinations(reports_df, country_codes)
    return load_table(batch, Workspace(spark, out_dir), "append_new").rows.drop("id")


def load_testing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the first testing report for each country and date."""
    batch = tables.build_testing(read_feed(spark, data_dir, "testing_reports"))
    return load_table(batch, Workspace(spark, out_dir), "append_new").rows.drop("id")


def wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape wide-format time series to one row per area and date, with confirmed, deaths and recovered columns."""
    wide_df = read_feed(spark, data_dir, "case_wide")
    return reshape.wide_to_long(
        wide_df, ["country", "province"], reshape.build_metric_conditions("metric")
    ).drop("line_no")


def append_new_cases(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Load the reports issued before the cutoff, then append later reports with a new (country, date) key."""
    workspace = Workspace(spark, out_dir)
    initial_df, incremental_df = deliveries.split_by_issue_time(
        read_feed(spark, data_dir, "case_reports"), cutoff
    )
    deliveries.append_delivery(initial_df, 1, workspace)
    return deliveries.append_delivery(incremental_df, 2, workspace).rows.select(
        *CASE_FACTS, "delivery_no"
    )


def upsert_case_revisions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: datetime = DELIVERY_CUTOFF,
) -> DataFrame:
    """Load the reports issued before the cutoff, then upsert the rest, keeping the latest per area and date."""
    workspace = Workspace(spark, out_dir)
    initial_df, incremental_df = deliveries.split_by_issue_time(
        read_feed(spark, data_dir, "case_reports"), cutoff
    )
    deliveries.merge_revisions(initial_df, workspace)
    return deliveries.merge_revisions(incremental_df, workspace).rows


def sql_continent_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    text: str = analysis.CONTINENT_MONTHLY_SQL,
    parameters: Mapping[str, object] = REPORTING_PERIOD,
) -> DataFrame:
    """Load countries and cases, then run a SQL query over them. Defaults to monthly counts per continent."""
    workspace = Workspace(spark, out_dir)
    warehouse = workspace.warehouse
    run_concurrently(
        spark,
        *[
            partial(loader, spark, data_dir, workspace.root)
            for loader in (load_countries, load_cases)
        ],
    )
    return warehouse.run_sql(text, parameters)


def country_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate provinces into daily national totals, with new cases, a moving average and cases per million."""
    countries = tables.build_countries(
        read_feed(spark, data_dir, "country_facts"), read_country_codes(spark, data_dir)
    )
    return analysis.build_national_series(
        read_feed(spark, data_dir, "case_reports"), countries.rows()
    )


def case_series_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps and decreases in confirmed cases per area, which distort new cases, doubling time and averages."""
    return analysis.find_series_breaks(read_feed(spark, data_dir, "case_reports"))


def country_daily_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join cases, vaccinations, testing and country attributes into one row per country and date."""
    dfs = table_rows(spark, data_dir)
    return analysis.build_daily_panel(
        dfs["covid_cases"], dfs["vaccinations"], dfs["testing"], dfs["countries"]
    )


def unmapped_country_names(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Return reported country names missing from the country code lookup, each with its closest known match."""
    report_dfs = [
        read_feed(spark, data_dir, feed)
        for feed in ("case_reports", "case_wide", "vaccination_reports")
    ]
    return find_unmapped_names(
        report_dfs,
        read_feed(spark, data_dir, "country_codes"),
        settings.match_threshold,
    )


def table_deliveries(spark: SparkSession, data_dir: str) -> dict[str, Delivery]:
    """Build a load batch from the raw feeds for each of the four tables, keyed by table name."""
    country_codes = read_country_codes(spark, data_dir)
    builders = {
        "country_facts": tables.build_countries,
        "case_reports": tables.build_cases,
        "vaccination_reports": tables.build_vaccinations,
        "testing_reports": tables.build_testing,
    }
    batches = [
        builder(read_feed(spark, data_dir, feed), country_codes)
        for feed, builder in builders.items()
    ]
    return {batch.spec.name: batch for batch in batches}


def table_rows(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Return the rows that would be loaded from the raw feeds into each of the four tables, without writing them."""
    batches_by_table = table_deliveries(spark, data_dir)
    return dict(
        zip(
            batches_by_table,
            run_concurrently(
                spark, *[batch.rows for batch in batches_by_table.values()]
            ),
        )
    )


def _load_series(
    spark: SparkSession, data_dir: str, out_dir: str | None, sum_provinces: bool
) -> DataFrame:
    wide_df = read_feed(spark, data_dir, "case_wide")
    country_codes = read_country_codes(spark, data_dir)
    result = load_case_series(
        wide_df, Workspace(spark, out_dir), country_codes, sum_provinces=sum_provinces
    )
    return result.rows.select(*CASE_FACTS).drop("active_cases")


def _build_case_features(
    spark: SparkSession, data_dir: str, features: Sequence[str]
) -> DataFrame:
    reports_df = read_feed(spark, data_dir, "case_reports")
    columns = CaseColumns.detect(reports_df)
    canonical_names = {
        columns.country: "country",
        columns.province: "province",
        columns.date: "report_date",
    }
    rename_map = {
        source: target for source, target in canonical_names.items() if source
    }
    return engineer_features(reports_df, features, columns).withColumnsRenamed(
        rename_map
    )
