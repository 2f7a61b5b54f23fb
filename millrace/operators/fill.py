"""Missing value imputation. NaN and infinities count as missing, and filled numeric columns become doubles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millrace.functions.names import ROW_ID, named
from millrace.operators.columns import (
    TEMPORAL_TYPES,
    coerce_numeric,
    columns_of_type,
    require_columns_not_null,
    unpivot_columns,
)
from millrace.operators.quantiles import exact_quantiles
from millrace.operators.series import Series

UNKNOWN = "Unknown"


def interpolate_linear(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] = (ROW_ID,),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Linearly interpolate missing values by row position, within each series or across the whole table."""
    return Series.measure(df, partition_by, order_by).fill_gaps(
        coerce_numeric(df, columns), interpolate=columns
    )


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str] = (ROW_ID,),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Fill missing values with the last known value, within each series or across the whole table."""
    return Series.measure(df, partition_by, order_by).fill_gaps(df, forward=columns)


def fill_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in each numeric column with its mean."""
    df = coerce_numeric(df, columns)
    means = df.agg(*[F.avg(named(name)) for name in columns]).first() if columns else ()
    return _fill_numbers(df, dict(zip(columns, means)))


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values in each numeric column with its exact median."""
    medians = exact_quantiles(df, columns, [0.5])
    return _fill_numbers(
        coerce_numeric(df, columns),
        {name: medians.get(name, [None])[0] for name in columns},
    )


def fill_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill missing values with each column's mode, the smallest on ties. All-null string columns get 'Unknown'."""
    numeric_columns = [
        name for name in columns if name in columns_of_type(df, NumericType)
    ]
    string_columns = [name for name in columns if name not in numeric_columns]
    df = coerce_numeric(df, numeric_columns)
    string_modes = {
        name: UNKNOWN if mode is None else mode
        for name, mode in _compute_modes(df, string_columns, "STRING").items()
    }
    filled_df = _fill_numbers(df, _compute_modes(df, numeric_columns, "DOUBLE"))
    return filled_df.withColumns(
        {
            name: F.coalesce(named(name), F.lit(mode))
            for name, mode in string_modes.items()
        }
    )


def fill_constant(
    df: DataFrame, columns: Sequence[str], value: object = UNKNOWN
) -> DataFrame:
    """Fill nulls in the given columns with a constant."""
    return df.withColumns(
        {name: F.coalesce(named(name), F.lit(value)) for name in columns}
    )


def drop_null_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Coerce the columns to numeric and drop rows where any of them is missing."""
    return require_columns_not_null(
        coerce_numeric(df, columns), columns, parsed=columns
    )


def fill_missing(
    df: DataFrame,
    strategy: str = "interpolate",
    series: Series | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Handle missing values in the given columns (default: all) according to their data type.

    Numeric columns use `strategy`: 'interpolate', 'mean', 'median', 'mode' or 'drop'. Dates and timestamps are
    forward-filled. Strings are filled with 'Unknown', or with their mode under 'mode'. `series` sets the partitioning
    and ordering, by default the whole table ordered by row id. Ordering columns are never filled.
    """
    handlers = {
        "mean": fill_mean,
        "median": fill_median,
        "mode": fill_mode,
        "drop": drop_null_rows,
    }
    if strategy != "interpolate" and strategy not in handlers:
        raise ValueError(f"Unknown fill strategy {strategy!r}")
    target_columns = set(df.columns if columns is None else columns) - set(
        series.order if series else ()
    )
    numeric_columns, temporal_columns, string_columns = (
        [name for name in columns_of_type(df, *types) if name in target_columns]
        for types in ([NumericType], TEMPORAL_TYPES, [StringType])
    )

    interpolated_columns = numeric_columns if strategy == "interpolate" else []
    if interpolated_columns or temporal_columns:
        series = series or Series.measure(df, [], [ROW_ID])
    df = handlers.get(strategy, coerce_numeric)(df, numeric_columns)
    if series:
        df = series.fill_gaps(df, interpolated_columns, temporal_columns)
    return (
        fill_mode(df, string_columns)
        if strategy == "mode"
        else fill_constant(df, string_columns)
    )


def _fill_numbers(df: DataFrame, fill_values: Mapping[str, float | None]) -> DataFrame:
    return df.withColumns(
        {
            name: F.coalesce(named(name).cast("double"), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def _compute_modes(
    df: DataFrame, columns: Sequence[str], as_type: str
) -> dict[str, object]:
    if not columns:
        return {}
    counts_df = (
        unpivot_columns(df, columns, as_type).groupBy("column_no", "value").count()
    )
    modes = dict(
        counts_df.groupBy("column_no")
        .agg(F.expr("min(struct(-count, value)).value"))
        .collect()
    )
    return {name: modes.get(column_no) for column_no, name in enumerate(columns)}
