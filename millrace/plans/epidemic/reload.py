"""Reload the fact tables from corrected feeds and report the differences."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.columns import coerce_date
from millrace.operators.dedupe import dedupe_by_key
from millrace.operators.delivery import Delivery
from millrace.plans.epidemic.job import Inputs, load_epidemic
from millrace.plans.epidemic.tables import COUNTRIES, FACT_KEY, FACT_TABLES
from millrace.plans.results import JobResult, overall_status
from millrace.session import run_concurrently
from millrace.storage.schema import TableSpec
from millrace.storage.scratch import materialize
from millrace.storage.workspace import Workspace

# The cumulative count column shown in each fact table's diff.
TOTAL_COLUMNS = {
    "covid_cases": "confirmed_cases",
    "vaccinations": "total_vaccinations",
    "testing": "total_tests",
}


def correct_delivery(delivery: Delivery, countries: DataFrame) -> Delivery:
    """Deduplicate the delivery by area and date, keeping the last row, and drop rows with unknown countries."""
    dated_df = coerce_date(delivery.source, ["report_date"])
    dedupe_key = [*FACT_KEY, *(["province"] if "province" in dated_df.columns else [])]
    latest_df = dedupe_by_key(dated_df, dedupe_key, keep="last")
    return replace(
        delivery, source=latest_df.join(countries, "country_code", "left_semi")
    )


def reload_corrected(
    inputs: Inputs, workspace: Workspace, codes: DataFrame | None = None
) -> JobResult:
    """Load the feeds as is, then overwrite the fact tables with the output of `correct_delivery`.

    Returns one row per fact present after the first load, with its total before and after the reload and its
    `change_type`: 'removed', 'changed' (in any column) or 'same'.
    """
    warehouse = workspace.warehouse
    load_report = load_epidemic(inputs, workspace, codes)
    snapshot_tasks = [
        partial(materialize, _pack_facts(warehouse.read(spec.name), spec), spec.name)
        for spec in FACT_TABLES
    ]
    snapshots = run_concurrently(workspace.spark, *snapshot_tasks)

    def apply_corrections(delivery: Delivery) -> Delivery:
        return correct_delivery(delivery, warehouse.read(COUNTRIES.name))

    reload_report = load_epidemic(
        inputs, workspace, codes, mode="replace", correct=apply_corrections
    )
    diffs = [
        _diff_facts(before_df, _pack_facts(warehouse.read(spec.name), spec), spec)
        for before_df, spec in zip(snapshots, FACT_TABLES)
    ]
    report = {
        "status": overall_status([load_report["status"], reload_report["status"]]),
        "load": load_report,
        "reload": reload_report,
    }
    return JobResult(
        reduce(DataFrame.union, diffs), workspace.report("epidemic_reload", report)
    )


def _pack_facts(facts_df: DataFrame, spec: TableSpec) -> DataFrame:
    return facts_df.select(
        *FACT_KEY, F.struct(*spec.loaded_columns).dropFields(*FACT_KEY).alias("facts")
    )


def _diff_facts(
    before_df: DataFrame, after_df: DataFrame, spec: TableSpec
) -> DataFrame:
    joined_df = before_df.toDF(*FACT_KEY, "before").join(
        after_df.toDF(*FACT_KEY, "after"), list(FACT_KEY), "left"
    )
    return joined_df.select(
        F.lit(spec.name).alias("table_name"),
        *FACT_KEY,
        *[
            F.col(side)[TOTAL_COLUMNS[spec.name]].cast("long").alias(f"total_{side}")
            for side in ("before", "after")
        ],
        F.expr(
            "IF(after IS NULL, 'removed', IF(before = after, 'same', 'changed'))"
        ).alias("change_type"),
    )
