"""Smoke tests on real feeds that check handling of rejected writes and failures on a new cluster or storage system."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.functions.parsing import parse_date
from millrace.plans.steps import Steps, transform_table
from millrace.session import create_report_df
from millrace.sources.feeds import read_feed
from millrace.storage.schema import TableSpec
from millrace.storage.workspace import Workspace


def table_write_modes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    recent_from: date = date(2020, 1, 1),
) -> DataFrame:
    """Exercise every write mode on a table of chart rows, from create to drop, and report each operation's result."""
    warehouse = Workspace(spark, out_dir).warehouse
    chart_df = read_feed(spark, data_dir, "chart_rows")
    spec = TableSpec.from_schema("write_drill", chart_df.schema)
    is_old = F.coalesce(parse_date(named("chart_date")) < recent_from, F.lit(False))
    old_df = chart_df.filter(is_old)
    recent_df = chart_df.filter(~is_old)
    operations = [
        lambda: warehouse.create_table(spec, if_exists="error"),
        lambda: warehouse.write_table(old_df, spec, "append"),
        lambda: warehouse.create_table(spec, if_exists="skip"),
        lambda: warehouse.write_table(recent_df, spec, "append"),
        lambda: warehouse.write_table(old_df, spec, "fail"),
        lambda: warehouse.write_table(recent_df, spec, "replace"),
        lambda: warehouse.write_table(chart_df.limit(0), spec, "replace"),
        lambda: warehouse.truncate_table(spec.name),
        lambda: warehouse.drop_table(spec.name),
        lambda: warehouse.write_table(old_df, spec, "append"),
    ]
    report_rows = []
    for step_no, operation in enumerate(operations, start=1):
        result = operation()
        exists = warehouse.table_exists(spec.name)
        table_state = {
            "table_exists": exists,
            "table_rows": warehouse.read(spec.name).count() if exists else None,
        }
        report_rows.append(
            {
                "step_no": step_no,
                "status": result.status,
                "rows_written": result.rows,
                **table_state,
            }
        )
    schema = "step_no int, status string, rows_written bigint, table_exists boolean, table_rows bigint"
    return create_report_df(spark, report_rows, schema)


def run_named_steps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run built-in and custom steps on the case reports and report each step's status. One step fails on purpose."""
    registry = Steps()
    registry.register("broken", _fail_when_computed)
    registry.register("drop_undated", lambda df: df.filter("report_date IS NOT NULL"))
    step_order = ["validator", "broken", "drop_undated", "cleaner"]
    reports_df = read_feed(spark, data_dir, "case_reports")
    report = transform_table(
        reports_df,
        "step_drill",
        Workspace(spark, out_dir),
        registry,
        step_order,
        "parquet",
    ).report
    return create_report_df(
        spark,
        [{**step, "run_status": report["status"]} for step in report["steps"]],
        "step_no int, step_name string, status string, rows_in bigint, rows_out bigint, run_status string",
    )


def _fail_when_computed(df: DataFrame) -> DataFrame:
    message = F.format_string("This step fails on purpose, after %d rows", F.count("*"))
    return df.agg(F.raise_error(message).cast("string").alias("outcome"))
