"""Incremental loading of case report deliveries: append new dates, or upsert revisions of existing ones."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions.names import ROW_ID, named
from millrace.functions.parsing import coerce_to_type
from millrace.operators.columns import project_to_schema, rename_by_map, require_columns
from millrace.operators.dedupe import dedupe_by_key
from millrace.operators.joins import null_safe_join
from millrace.plans.epidemic.tables import CASES, build_cases
from millrace.plans.loading import load_table
from millrace.plans.results import JobResult
from millrace.storage.batches import KeyedTable
from millrace.storage.schema import INT
from millrace.storage.scratch import materialize_with_month_filter, scratch_scope
from millrace.storage.summary import ObservedMetrics
from millrace.storage.workspace import Workspace

DELIVERED_CASES = replace(
    CASES, name="delivered_cases", columns={**CASES.columns, "delivery_no": INT}
)

REVISION_KEY = ("country", "province", "report_date")
REVISION_ORDER = ("last_update", ROW_ID)
REVISION_SCHEMA = (
    "country string, province string, report_date date, line_no bigint, "
    "confirmed bigint, deaths bigint, recovered bigint, last_update timestamp_ntz"
)
# Source header aliases for these columns. Every column also matches its own name, case-insensitively.
_REVISION_ALIASES = {
    "country": ("country/region",),
    "province": ("province/state",),
    "report_date": ("date",),
}


def split_by_issue_time(
    reports: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split reports into those with `last_update` before the cutoff and the rest, including null timestamps."""
    cutoff_sql = f"TIMESTAMP_NTZ '{cutoff.isoformat(' ')}'"
    return reports.filter(f"last_update < {cutoff_sql}"), reports.filter(
        f"last_update >= {cutoff_sql} OR last_update IS NULL"
    )


def append_delivery(
    reports: DataFrame, delivery_no: int, workspace: Workspace
) -> JobResult:
    """Append a delivery's rows for new (country, date) keys. Existing rows are never updated."""
    delivery = replace(
        build_cases(reports.withColumn("delivery_no", F.lit(delivery_no))),
        spec=DELIVERED_CASES,
    )
    result = load_table(delivery, workspace, "append_new")
    metrics = {
        "rows_appended": result.report["rows_loaded"],
        "rows_skipped": result.report["rows_already_stored"],
        "rows_rejected": result.report["rows_rejected"],
    }
    return JobResult(result.rows, workspace.report(f"delivery_{delivery_no}", metrics))


def revisions_table(workspace: Workspace) -> KeyedTable:
    """Return the table that holds the latest revision for each area and date."""
    path = workspace.path("current", "case_revisions")
    return KeyedTable(
        workspace.spark, path, REVISION_SCHEMA, REVISION_KEY, sorted_by="report_date"
    )


def merge_revisions(reports: DataFrame, workspace: Workspace) -> JobResult:
    """Upsert a delivery: insert new (area, date) keys and replace existing rows if the incoming version is newer.

    Versions are ordered by `last_update`, then by row ID (arrival order), so merges are idempotent and can run in any
    order. Only changed rows are written, and they are committed atomically.
    """
    table = revisions_table(workspace)
    # Give invalid rows an all-null key so that the deduplication also counts them.
    is_valid = "country IS NOT NULL AND report_date IS NOT NULL"
    key_exprs = {key: F.expr(f"IF({is_valid}, {key}, NULL)") for key in REVISION_KEY}
    keyed = _cast_to_schema(reports, table.schema).withColumns(key_exprs)
    deduped = ObservedMetrics(
        dedupe_by_key(
            keyed, REVISION_KEY, REVISION_ORDER, keep="last", copies="copies"
        ),
        rejected=F.expr("sum(IF(country IS NULL, copies, 0))"),
    )
    batch_no = table.next_batch_no()
    with scratch_scope(workspace.spark):
        upserts = _get_rows_to_upsert(
            deduped.frame.filter(is_valid).drop("copies"), table
        )
        changes = ObservedMetrics(upserts, replaced=F.count("stored"))
        table.write(changes.frame, batch_no)
        change_counts = changes.read()
    metrics = {
        "rows_inserted": change_counts["rows"] - change_counts["replaced"],
        "rows_replaced": change_counts["replaced"],
        "rows_rejected": deduped.read()["rejected"],
    }
    return JobResult(
        table.read(), workspace.report(f"case_revisions_{batch_no}", metrics)
    )


def _cast_to_schema(reports: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast columns to match the schema. Values that cannot be cast become null."""
    reports = rename_by_map(
        reports, dict.fromkeys(schema.names, ()) | _REVISION_ALIASES
    )
    require_columns(reports, ["country", "report_date", ROW_ID], "The delivery")
    common_fields = [field for field in reports.schema if field.name in schema.names]
    casts = {
        field.name: coerce_to_type(
            named(field.name), field.dataType, schema[field.name].dataType
        )
        for field in common_fields
    }
    return project_to_schema(reports.withColumns(casts), schema)


def _get_rows_to_upsert(delivery: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the rows to insert or update, each with the `stored` version that it replaces (null for inserts)."""
    if table.is_new():
        return delivery.withColumn("stored", F.lit(None))
    version = f"struct({', '.join(REVISION_ORDER)})"
    incoming, month_filter = materialize_with_month_filter(
        delivery, "arrived", "report_date"
    )
    existing = table.read(matching=incoming.select(*REVISION_KEY), where=month_filter)
    joined = null_safe_join(
        incoming,
        existing.selectExpr(*REVISION_KEY, f"{version} AS stored"),
        REVISION_KEY,
        "left",
    )
    return joined.filter(f"stored IS NULL OR stored < {version}")
