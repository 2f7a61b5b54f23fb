"""Detect and handle outliers in numeric columns using table-wide statistics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.functions.names import count_true, named, quote_identifiers
from millrace.functions.parsing import as_number
from millrace.operators.columns import columns_of_type, convert_columns
from millrace.operators.isolation_forest import flag_anomalies
from millrace.operators.quantiles import exact_quantiles
from millrace.session import create_report_df
from millrace.settings import Settings

QUARTILES = (0.25, 0.75)

# Prevents floating-point error in the mean and standard deviation from flagging a value exactly on the threshold.
_ROUNDING_TOLERANCE_FACTOR = 1 + 1e-12


def tukey_fences(q1: Column | float, q3: Column | float, k: float = 1.5) -> tuple:
    """Return the lower and upper bounds `k` interquartile ranges beyond the quartiles. Accepts scalars or columns."""
    return q1 - k * (q3 - q1), q3 + k * (q3 - q1)


def clip(value: Column, lower: Column | float, upper: Column | float) -> Column:
    """Clip the value to the given bounds, preserving nulls."""
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)


def clip_outliers_tukey(
    df: DataFrame, columns: Sequence[str], k: float = 1.5
) -> DataFrame:
    """Clip each column to the Tukey fences computed from its exact quartiles."""
    quartiles = exact_quantiles(df, columns, QUARTILES)
    clip_exprs = {
        name: clip(named(name), *tukey_fences(q1, q3, k))
        for name, (q1, q3) in quartiles.items()
    }
    return _cast_to_double(df, columns).withColumns(clip_exprs)


def null_outliers_zscore(
    df: DataFrame,
    columns: Sequence[str],
    threshold: float = 3.0,
    count_as: str | None = None,
) -> DataFrame:
    """Null out values more than `threshold` population standard deviations from their column's mean.

    If `count_as` is set, add a column of that name with the number of values nulled in each row.
    """
    df = _cast_to_double(df, columns)
    stats_exprs = [
        f"struct(avg({name}), stddev_pop({name}), min({name}) < max({name}))"
        for name in quote_identifiers(columns)
    ]
    is_outlier = {
        name: F.abs(named(name) - mean)
        > threshold * stddev * _ROUNDING_TOLERANCE_FACTOR
        for name, (mean, stddev, has_variance) in zip(
            columns, df.selectExpr(*stats_exprs).first() or ()
        )
        if has_variance
    }
    output_exprs = {
        name: F.when(~condition, named(name)) for name, condition in is_outlier.items()
    }
    if count_as:
        output_exprs[count_as] = count_true(is_outlier.values())
    return df.withColumns(output_exprs)


def null_isolated_rows(
    df: DataFrame, columns: Sequence[str], settings: Settings = Settings()
) -> DataFrame:
    """Null out `columns` in rows that an isolation forest flags as multivariate outliers."""
    flagged_df = flag_anomalies(_cast_to_double(df, columns), columns, settings)
    nulled_df = flagged_df.withColumns(
        {name: F.when(~named("is_outlier"), named(name)) for name in columns}
    )
    return nulled_df.drop("anomaly_score", "is_outlier")


def handle_outliers(
    df: DataFrame,
    method: str = "tukey",
    columns: Sequence[str] | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Apply 'tukey', 'zscore', 'isolation_forest' or 'none' to `columns` (default: all numeric columns)."""
    forest_handler = partial(null_isolated_rows, settings=settings)
    handlers = {
        "tukey": clip_outliers_tukey,
        "zscore": null_outliers_zscore,
        "isolation_forest": forest_handler,
    }
    if method != "none" and method not in handlers:
        raise ValueError(f"Unknown outlier method {method!r}")
    columns = columns_of_type(df, NumericType) if columns is None else columns
    return handlers[method](df, columns) if columns and method in handlers else df


def estimate_fences(
    df: DataFrame, columns: Sequence[str], rank_error: float = 0.00025, k: float = 1.5
) -> DataFrame:
    """Report each column's approximate quartiles, their Tukey fences and the exact count of values outside them.

    Quartiles come from a mergeable sketch with a relative rank error of at most `rank_error`.
    """
    df = _cast_to_double(df, columns)
    quartile_exprs = [
        F.percentile_approx(named(name), [0.25, 0.5, 0.75], round(1 / rank_error))
        for name in columns
    ]
    report_rows, count_exprs = [], []
    for name, quartiles in zip(columns, df.agg(*quartile_exprs).first()):
        row, is_outlier = {"column_name": name}, F.lit(False)
        if quartiles:
            q1, median, q3 = quartiles
            lower, upper = tukey_fences(q1, q3, k)
            row |= {
                "q1": q1,
                "median": median,
                "q3": q3,
                "lower_fence": lower,
                "upper_fence": upper,
            }
            is_outlier = ~named(name).between(lower, upper)
        report_rows.append(row)
        count_exprs.append(
            F.struct(
                F.count(named(name)).alias("non_null"),
                F.count_if(is_outlier).alias("outliers"),
            )
        )
    return create_report_df(
        df.sparkSession,
        [
            row | counts.asDict()
            for row, counts in zip(report_rows, df.agg(*count_exprs).first())
        ],
        "column_name string, non_null bigint, q1 double, median double, q3 double, "
        "lower_fence double, upper_fence double, outliers bigint",
    )


def _cast_to_double(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return convert_columns(
        df,
        columns,
        lambda value, source_type: as_number(value, source_type).cast("double"),
    )
