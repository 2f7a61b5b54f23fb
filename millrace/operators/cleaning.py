"""The cleaning pipeline: deduplicate, infer types, fill missing values, drop sparse columns and handle outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from millrace.functions.names import ROW_ID, named, quote_identifiers
from millrace.operators.columns import (
    coerce_date,
    columns_of_type,
    data_columns,
    null_non_finite,
    require_columns,
)
from millrace.operators.dedupe import drop_exact_duplicates
from millrace.operators.fill import fill_missing
from millrace.operators.hot_keys import reduce_in_shards
from millrace.operators.inference import (
    TextColumnProfile,
    convertible_columns,
    infer_types,
)
from millrace.operators.joins import join_lookup
from millrace.operators.outliers import QUARTILES, clip, handle_outliers, tukey_fences
from millrace.operators.profiling import NullCount, drop_sparse_columns
from millrace.operators.quantiles import grouped_quantiles
from millrace.operators.series import Series
from millrace.settings import Settings
from millrace.storage.scratch import materialize
from millrace.storage.summary import ObservedMetrics

_COPIES = "_copies"


@dataclass(frozen=True)
class CleaningResult:
    """The cleaned rows, a summary of what was removed, the inferred types of converted columns, and the input series."""

    rows: DataFrame
    row_count: int
    repeats_removed: int
    dropped_columns: list[str]
    converted_columns: dict[str, str]
    series: Series

    @property
    def details(self) -> dict[str, object]:
        """The cleaning summary to include in a report."""
        return {
            name: getattr(self, name)
            for name in ("repeats_removed", "converted_columns", "dropped_columns")
        }


def clean(
    df: DataFrame,
    series_keys: Sequence[str] = (),
    date_column: str | None = None,
    settings: Settings = Settings(),
) -> CleaningResult:
    """Clean a table using table-wide statistics.

    String columns that contain only dates or only numbers are converted after deduplication and then treated as that
    type. Missing values are filled within each `series_keys` group, ordered by `date_column` and then by row id.
    The filled rows are materialized once; null counts are observed during that write, and the outlier statistics read
    only the numeric columns of the materialized copy.
    """
    columns = data_columns(df)
    profiles = convertible_columns(df.drop(*filter(None, [date_column])))
    filled, series = _dedupe_and_fill(
        df, series_keys, date_column, settings.fill_strategy, columns, profiles
    )
    metrics = ObservedMetrics(
        filled,
        source_rows=F.sum(_COPIES),
        **{f"known_{i}": F.count(named(name)) for i, name in enumerate(columns)},
    )
    materialized = materialize(metrics.frame.drop(_COPIES), "filled")
    counts = metrics.read()
    null_counts = [
        NullCount.of(name, counts[f"known_{i}"], counts["rows"])
        for i, name in enumerate(columns)
    ]
    dense = drop_sparse_columns(materialized, settings.sparse_threshold, null_counts)
    return CleaningResult(
        rows=handle_outliers(dense, settings.outlier_method, settings=settings),
        row_count=counts["rows"],
        repeats_removed=counts["source_rows"] - counts["rows"],
        dropped_columns=[name for name in columns if name not in dense.columns],
        converted_columns={
            profile.column_name: profile.inferred_type for profile in profiles
        },
        series=series,
    )


def clean_groups(
    df: DataFrame,
    group_key: str,
    series_keys: Sequence[str] = (),
    date_column: str | None = None,
    sparse_threshold: float = 0.5,
    clip_outliers: bool = True,
) -> DataFrame:
    """Clean any number of groups at once, each independently, using interpolation and per-group Tukey fences.

    A column that is too sparse within a group is set to null for that group and listed in its `dropped_columns`.
    """
    columns = [name for name in data_columns(df) if name != group_key]
    clip_columns = [
        name
        for name in columns_of_type(df, NumericType)
        if name != group_key and clip_outliers
    ]
    filled, _ = _dedupe_and_fill(
        df, [group_key, *series_keys], date_column, "interpolate", columns
    )
    materialized = materialize(filled.drop(_COPIES), "filled")

    sparse = [
        F.when(F.avg(named(name).isNull().cast("int")) > sparse_threshold, name)
        for name in columns
    ]
    statistics = materialized.groupBy(named(group_key)).agg(
        F.array_compact(F.array(*sparse)).alias("dropped_columns")
    )
    if clip_columns:
        statistics = statistics.join(
            grouped_quantiles(materialized, [group_key], clip_columns, QUARTILES),
            group_key,
            "left",
        )

    def clean_column(name: str) -> Column:
        value = named(name)
        if name in clip_columns:
            quartiles = named(f"{name}_quantiles")
            value = clip(value, *tukey_fences(quartiles[0], quartiles[1]))
        return F.when(~F.array_contains("dropped_columns", name), value)

    cleaned = join_lookup(materialized, statistics, [group_key]).withColumns(
        {name: clean_column(name) for name in columns}
    )
    return cleaned.selectExpr(*quote_identifiers(df.columns), "dropped_columns")


def _dedupe_and_fill(
    df: DataFrame,
    series_keys: Sequence[str],
    date_column: str | None,
    strategy: str,
    columns: Sequence[str],
    profiles: Sequence[TextColumnProfile] = (),
) -> tuple[DataFrame, Series]:
    """Deduplicate and fill missing values, sharing one shuffle between deduplication and the window functions."""
    date_columns = [date_column] if date_column else []
    require_columns(df, [*series_keys, *date_columns, ROW_ID], "The table to clean")
    # Deduplication and series grouping compare raw values, so keep raw copies of converted columns until the end.
    converted_columns = [
        *date_columns,
        *(
            profile.column_name
            for profile in profiles
            if profile.column_name in series_keys
        ),
    ]
    raw_aliases = {name: f"_spelling_{i}" for i, name in enumerate(converted_columns)}
    parsed = coerce_date(
        null_non_finite(df).withColumns(
            {alias: named(name) for name, alias in raw_aliases.items()}
        ),
        date_columns,
    )
    series = Series.measure(
        parsed,
        [raw_aliases.get(name, name) for name in series_keys],
        [*date_columns, ROW_ID],
    )
    if series.is_cut:
        # Only a long series can contain a heavily duplicated row, and its duplicates may span several segments.
        is_long = series.segments.is_long
        short_series = parsed.filter(~is_long).withColumn(_COPIES, F.lit(1))
        dedupe_with_counts = partial(drop_exact_duplicates, copies=_COPIES)
        parsed = short_series.unionByName(
            reduce_in_shards(
                parsed.filter(is_long), data_columns(parsed), dedupe_with_counts
            )
        )
    deduped = infer_types(
        drop_exact_duplicates(series.arrange(parsed), _COPIES), profiles
    )
    if strategy not in ("interpolate", "drop"):
        deduped = materialize(deduped, "distinct")
    return (
        fill_missing(deduped, strategy, series, columns).selectExpr(
            *quote_identifiers(df.columns), _COPIES
        ),
        series,
    )
