"""Clean a feed whose values are all ingested as strings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, named
from millrace.operators.cleaning import clean
from millrace.operators.inference import detect_date_columns
from millrace.operators.validation import is_invalid_date
from millrace.plans.results import JobResult
from millrace.session import run_concurrently
from millrace.settings import Settings
from millrace.storage.scratch import scratch_scope
from millrace.storage.workspace import Workspace

_VALUE_COLUMN_BY_TYPE = {
    "double": "number_value",
    "date": "date_value",
    "string": "text_value",
}


def clean_untyped(
    raw_df: DataFrame,
    feed_name: str,
    series_keys: Sequence[str],
    date_column: str,
    workspace: Workspace,
    settings: Settings = Settings(),
) -> JobResult:
    """Write the cleaned table with inferred types as `cleaned_<feed_name>` and report invalid dates per date column.

    The result has one row per cell of that table, with the value in the column matching its type. For date columns,
    `bad_date` flags raw values that were present but could not be parsed as dates.
    """
    dataset = workspace.processed(f"cleaned_{feed_name}")
    with scratch_scope(workspace.spark):
        date_profiles, cleaned = run_concurrently(
            workspace.spark,
            lambda: detect_date_columns(raw_df),
            lambda: clean(raw_df, series_keys, date_column, settings),
        )
        write_result = dataset.write(cleaned.rows, settings.handoff_format)
    invalid_date_counts = {
        profile.column_name: profile.bad_dates
        for profile in date_profiles
        if profile.is_date
    }
    metrics = {
        "status": "success",
        "rows_written": write_result.rows,
        **cleaned.details,
        "bad_dates": invalid_date_counts,
    }
    return JobResult(
        _unpivot_cells(dataset.read(), raw_df, list(invalid_date_counts)),
        workspace.report(dataset.name, metrics),
    )


def _unpivot_cells(
    cleaned_df: DataFrame, raw_df: DataFrame, date_columns: Sequence[str]
) -> DataFrame:
    invalid_columns = F.array_compact(
        F.array(*[F.when(is_invalid_date(named(name)), name) for name in date_columns])
    )
    invalid_dates_df = (
        raw_df.select(ROW_ID, invalid_columns.alias("_bad_dates"))
        .filter("size(_bad_dates) > 0")
        .distinct()
    )

    def build_cell_struct(name: str, dtype: str) -> Column:
        values = [
            (named(name) if value_type == dtype else F.lit(None))
            .cast(value_type)
            .alias(alias)
            for value_type, alias in _VALUE_COLUMN_BY_TYPE.items()
        ]
        is_bad_date = (
            F.array_contains("_bad_dates", name).eqNullSafe(True)
            if name in date_columns
            else F.lit(None)
        )
        metadata = F.lit(name).alias("column_name"), F.lit(dtype).alias("column_type")
        return F.struct(
            *metadata, *values, is_bad_date.cast("boolean").alias("bad_date")
        )

    cells = [
        build_cell_struct(name, dtype)
        for name, dtype in cleaned_df.dtypes
        if name != ROW_ID
    ]
    return cleaned_df.join(invalid_dates_df, ROW_ID, "left").select(
        ROW_ID, F.inline(F.array(*cells))
    )
