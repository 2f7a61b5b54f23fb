"""Deduplication. Both operators aggregate before the shuffle, so heavily duplicated rows do not cause skew."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, named, quote_identifiers
from millrace.operators.columns import data_columns
from millrace.operators.hot_keys import reduce_duplicate_keys


def drop_exact_duplicates(df: DataFrame, copies: str | None = None) -> DataFrame:
    """Deduplicate on all columns except the row id, keeping the first row. Nulls compare as equal.

    `copies` names an output column for each group's row count. If that column already exists, it is summed.
    """
    row_count = F.sum(named(copies)) if copies in df.columns else F.count("*")
    row_id_aggs = [F.min(ROW_ID).alias(ROW_ID)] if ROW_ID in df.columns else []
    group_columns = [named(name) for name in data_columns(df) if name != copies]
    grouped = df.groupBy(*group_columns).agg(
        row_count.alias(copies or "_copies"), *row_id_aggs
    )
    return grouped.selectExpr(
        *quote_identifiers(dict.fromkeys([*df.columns, *([copies] if copies else [])]))
    )


def dedupe_by_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str] = (ROW_ID,),
    keep: str = "first",
    copies: str | None = None,
    supplied_by: Mapping[str, Column] | None = None,
    mostly_unique: bool = False,
) -> DataFrame:
    """Keep the 'first' or 'last' row per key according to `order_by`. Null is a valid key value and sorts first.

    `copies` names an output column for each key's row count. A column in `supplied_by` takes its value from the first or
    last row that satisfies its condition. Use `mostly_unique` for a materialized table with few duplicate keys: the
    table is scanned several times, but only rows with duplicate keys are shuffled.
    """
    agg_fn = {"first": F.min_by, "last": F.max_by}[keep]
    sort_key = F.expr(
        ROW_ID
        if list(order_by) == [ROW_ID]
        else f"struct({', '.join(quote_identifiers(order_by))})"
    )
    sort_overrides = {
        name: F.when(condition, sort_key)
        for name, condition in (supplied_by or {}).items()
    }
    orderings = {
        name: sort_overrides.get(name, sort_key)
        for name in df.columns
        if name not in key
    }
    count_col = copies or "_copies"

    def aggregate_by_key(rows: DataFrame) -> DataFrame:
        values = [
            agg_fn(named(name), ordering).alias(name)
            for name, ordering in orderings.items()
        ]
        return rows.groupBy(*map(named, key)).agg(
            F.count("*").alias(count_col), *values
        )

    if mostly_unique:
        unique_row_values = [
            F.when(ordering.isNotNull(), named(name)).alias(name)
            for name, ordering in orderings.items()
        ]
        grouped = reduce_duplicate_keys(
            df,
            key,
            aggregate_by_key,
            [*map(named, key), F.lit(1).alias(count_col), *unique_row_values],
        )
    else:
        grouped = aggregate_by_key(df)
    return grouped.selectExpr(
        *quote_identifiers([*df.columns, *([copies] if copies else [])])
    )
