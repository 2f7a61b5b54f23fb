"""Load deliveries into declared tables, individually or in ordered stages, and report on each table."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.constraints import VIOLATIONS, find_violations
from millrace.operators.delivery import Delivery, DeliveryCounts
from millrace.plans.results import (
    STATUS_WITH_WARNINGS,
    JobResult,
    format_error,
    overall_status,
)
from millrace.session import run_concurrently
from millrace.storage.datasets import Dataset
from millrace.storage.schema import TableSpec
from millrace.storage.scratch import scratch_scope
from millrace.storage.summary import ObservedMetrics
from millrace.storage.warehouse import Warehouse
from millrace.storage.workspace import Workspace

log = logging.getLogger("millrace")


@dataclass(frozen=True)
class TableLoad:
    """Configuration for loading one table in a stage.

    prepare: reads and transforms the input when the table's load starts; None if there is no input.
    mode: a write mode of `Warehouse.write_table`.
    optional: whether an input with no valid rows is reported as 'skipped' instead of 'success'.
    source_rows: returns the input row count, for deliveries whose rows do not map one-to-one to input rows.
    """

    spec: TableSpec
    prepare: Callable[[], Delivery] | None
    mode: str = "replace"
    optional: bool = False
    source_rows: Callable[[], int] | None = None


def load_table(
    delivery: Delivery,
    workspace: Workspace,
    mode: str = "replace",
    optional: bool = False,
) -> JobResult:
    """Create the target table if it does not exist, write the delivery's rows, and report load metrics."""
    spec = delivery.spec
    warehouse = workspace.warehouse
    warehouse.create_table(spec)
    report = _store(TableLoad(spec, lambda: delivery, mode, optional), warehouse)
    return JobResult(
        warehouse.read(spec.name), workspace.report(f"load_{spec.name}", report)
    )


def load_tables(
    stages: Sequence[Sequence[TableLoad]],
    workspace: Workspace,
    job_name: str,
    create_tables: bool = True,
    check_constraints: bool = True,
    report_extras: Mapping[str, object] | None = None,
) -> dict:
    """Run the stages in order, loading each stage's tables concurrently, then check their constraints.

    Missing tables are created and existing ones kept. A table without input is skipped with a warning, and a table
    that fails does not stop the others. Constraint violations, such as orphaned foreign keys, are written to
    quarantine. `report_extras` is merged into the report.
    """
    warehouse = workspace.warehouse
    specs = [load.spec for stage in stages for load in stage]
    warehouse.adopt(specs)
    results = []
    for stage in stages:
        results += run_concurrently(
            workspace.spark,
            *[
                partial(_try_load_table, load, warehouse, create_tables)
                for load in stage
            ],
        )

    quarantine = workspace.quarantine(f"{job_name}_violations")
    with scratch_scope(workspace.spark):
        violations = (
            check_tables(specs, warehouse, quarantine) if check_constraints else {}
        )
    status = overall_status(result["status"] for result in results)
    has_invalid_rows = any(
        counts["incomplete_rows"] or counts["repeated_keys"]
        for counts in violations.values()
    )
    if status == "success" and (
        has_invalid_rows
        or any(load.prepare is None for stage in stages for load in stage)
    ):
        status = STATUS_WITH_WARNINGS
    tables = [
        {
            "table_name": spec.name,
            "load_order": load_order,
            **result,
            **violations.get(spec.name, {}),
        }
        for load_order, (spec, result) in enumerate(zip(specs, results), start=1)
    ]
    report = {
        "status": status,
        "rows_loaded": sum(table["rows_loaded"] for table in tables),
        "tables": tables,
    }
    return workspace.report(
        job_name,
        {
            **report,
            **(report_extras or {}),
            **({"violations": quarantine.path} if violations else {}),
        },
    )


def check_tables(
    specs: Sequence[TableSpec], warehouse: Warehouse, quarantine: Dataset
) -> dict[str, dict[str, int]]:
    """Write all constraint violations to `quarantine` in a single write, and return their counts per table.

    A table is checked only if it and all the tables it references exist.
    """
    violations_by_table = {}
    for spec in specs:
        if not warehouse.missing_tables([spec.name, *spec.foreign_keys.values()]):
            parents = {
                parent: warehouse.read(parent) for parent in spec.foreign_keys.values()
            }
            violations = find_violations(warehouse.read(spec.name), spec, parents)
            violations_by_table[spec.name] = violations.select(
                F.lit(spec.name).alias("table_name"), "*"
            )
    if not violations_by_table:
        return {}
    sums = {
        f"{table} {violation}": F.expr(
            f"sum(IF(table_name = '{table}', {violation}, 0))"
        )
        for table in violations_by_table
        for violation in VIOLATIONS
    }
    observed = ObservedMetrics(
        reduce(DataFrame.union, violations_by_table.values()), **sums
    )
    quarantine.write(observed.frame, "csv")
    counts = observed.read()
    return {
        table: {violation: counts[f"{table} {violation}"] for violation in VIOLATIONS}
        for table in violations_by_table
    }


def _try_load_table(load: TableLoad, warehouse: Warehouse, create_table: bool) -> dict:
    empty_stats = {**asdict(DeliveryCounts()), "rows_loaded": 0, "seconds": 0.0}
    try:
        if create_table:
            warehouse.create_table(load.spec)
        if load.prepare is None:
            return {"status": "skipped", **empty_stats}
        with scratch_scope(warehouse.spark):
            return _store(load, warehouse)
    except Exception as error:
        log.warning("Loading %s failed: %s", load.spec.name, format_error(error))
        return {"status": "failed", "error": format_error(error), **empty_stats}


def _store(load: TableLoad, warehouse: Warehouse) -> dict:
    start_time = time.perf_counter()
    df, read_counts = load.prepare().counted()
    write_result = warehouse.write_table(df, load.spec, load.mode)
    if write_result.status == "failed":
        raise RuntimeError(write_result.error)
    counts = read_counts()
    return {
        "status": (
            "skipped" if load.optional and not counts.rows_accepted else "success"
        ),
        **asdict(counts),
        "rows_read": load.source_rows() if load.source_rows else counts.rows_read,
        "rows_loaded": write_result.rows,
        "rows_already_stored": counts.rows_accepted - write_result.rows,
        "rows_per_second": write_result.rows_per_second,
        "seconds": time.perf_counter() - start_time,
    }
