"""Data skew handling: detect hot keys whose rows must be spread across several tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, quote_identifiers
from millrace.session import (
    can_broadcast,
    is_large,
    repartition_by_keys,
    get_rows_per_task,
)
from millrace.storage.scratch import materialize
from millrace.storage.summary import ObservedMetrics

_SLOTS = 4096


def key_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes the key columns, or a constant if there are no keys."""
    return (
        f"xxhash64({', '.join(f'string({key})' for key in quote_identifiers(keys))})"
        if keys
        else "0L"
    )


def row_hash(df: DataFrame) -> Column:
    """Return a hash of all values in a row, regardless of their data types."""
    values = [
        named(name).cast("string") if "map<" in dtype else named(name)
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*values, *[value.isNull() for value in values])


def most_frequent_keys(
    df: DataFrame, keys: Sequence[str], top_n: int, frequency: str | None = None
) -> tuple[int, dict[int, int]]:
    """Return the total row count and the row counts of the `top_n` most frequent keys, indexed by `key_hash`.

    If `frequency` is given, `df` must have one row per key, with the counts in that column.
    """
    if not keys:
        row_count = df.count()
        return row_count, {0: row_count}
    hash_expr = F.expr(key_hash(keys))
    counts_df = (
        df.select(hash_expr, named(frequency).alias("count"))
        if frequency
        else df.groupBy(hash_expr).count()
    )
    metrics = ObservedMetrics(counts_df, total=F.sum("count"))
    top_counts = dict(metrics.frame.orderBy(F.desc("count")).limit(top_n).collect())
    return metrics.read()["total"], top_counts


def reduce_in_shards(
    df: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `aggregate`, which groups by `keys` or a superset of them, in tasks of bounded size.

    Intended for groups of one or two rows, where map-side aggregation saves nothing and makes each task hold its whole
    input in memory. Rows are repartitioned first instead. A counting pass finds the few hash buckets that contain a
    hot key, and only their rows are pre-aggregated before the shuffle.
    """
    spark, dtypes = df.sparkSession, dict(df.dtypes)
    hashable_keys = [named(key) for key in keys if "map<" not in dtypes[key]]
    if not hashable_keys or can_broadcast(df):
        return aggregate(df)
    bucket = F.pmod(F.xxhash64(*hashable_keys), F.lit(_SLOTS))
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    if not is_large(spark, total_rows):
        return aggregate(df)
    skew_threshold = get_rows_per_task(spark) // 4 + 2 * total_rows // _SLOTS
    is_skewed = bucket.isin(
        [bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold]
    )
    return aggregate(
        repartition_by_keys(df.filter(~is_skewed), total_rows, *hashable_keys)
    ).union(aggregate(df.filter(is_skewed)))


def reduce_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    unique_row_exprs: Sequence[Column],
) -> DataFrame:
    """Apply `aggregate`, which groups by `keys`, to a materialized table without shuffling rows with a unique key.

    Only key hashes are shuffled to find duplicates. `unique_row_exprs` must match the output of `aggregate` for a
    single-row group. Falls back to `reduce_in_shards` if there are too many duplicate hashes to broadcast.
    """
    if not keys or can_broadcast(df):
        return aggregate(df)
    hash_expr = F.xxhash64(*map(named, keys))
    counts_df = reduce_in_shards(
        df.select(hash_expr.alias("_hash")),
        ["_hash"],
        lambda hashes_df: hashes_df.groupBy("_hash").count(),
    )
    duplicate_hashes_df = materialize(
        counts_df.filter("count > 1").select("_hash"), "repeated"
    )
    if not can_broadcast(duplicate_hashes_df):
        return reduce_in_shards(df, keys, aggregate)
    unique_df, duplicates_df = (
        df.join(F.broadcast(duplicate_hashes_df), hash_expr == named("_hash"), how)
        for how in ("anti", "semi")
    )
    return aggregate(duplicates_df).unionByName(unique_df.select(*unique_row_exprs))
