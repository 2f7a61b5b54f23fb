"""Null-safe and skew-aware joins that the DataFrame API has no shorthand for."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named, quoted
from millrace.operators.hot_keys import key_hash, most_frequent_keys, row_hash
from millrace.session import (
    can_broadcast,
    create_literal_df,
    repartition_by_keys,
    get_shuffle_partition_count,
)
from millrace.storage.scratch import materialize

_SHARDS_PER_TASK = 8


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join, with an optional `extra_condition`.

    The join key columns come from the left side.
    """
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    keys_match = F.expr(
        " AND ".join(
            f"{quoted(key)} <=> {alias}" for key, alias in right_aliases.items()
        )
    )
    condition = keys_match if extra_condition is None else keys_match & extra_condition
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
) -> DataFrame:
    """Left-join `df`, whose join keys may be skewed, to a lookup table with one row per key.

    The lookup is materialized first so that Spark knows its actual size and broadcasts it only if it is under the
    broadcast threshold. Otherwise, hot keys are salted and their lookup rows replicated for each salt. Detecting hot
    keys takes a pass over `df`, unless `frequency` names a lookup column that already holds each key's row count.
    """
    return join_materialized_lookup(
        df, materialize(lookup_df, "lookup"), keys, frequency
    )


def join_materialized_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    frequency: str | None = None,
) -> DataFrame:
    """Like `join_lookup`, for a lookup table that is already materialized."""
    if can_broadcast(lookup_df):
        return df.join(lookup_df, list(keys), "left")
    total_rows, hot_keys_df = _find_hot_keys(
        lookup_df if frequency else df, keys, frequency
    )
    # The join's own shuffle uses a fixed partition count, so sorting a large table would spill to disk.
    needs_repartition = get_shuffle_partition_count(
        df.sparkSession, total_rows
    ) > get_shuffle_partition_count(df.sparkSession)

    def left_join(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        return (
            repartition_by_keys(left, total_rows, *map(named, on))
            if needs_repartition
            else left
        ).join(right, on, "left")

    if hot_keys_df is None:
        return left_join(df, lookup_df, list(keys))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_count_df = input_df.join(
            F.broadcast(hot_keys_df), F.expr(f"{key_hash(keys)} = _hot_key"), "left"
        ).fillna({"_ways": 1})
        return with_salt_count_df.withColumn("_salt", salt).drop(*hot_keys_df.columns)

    row_salt = F.pmod(row_hash(df), F.col("_ways")).cast("int")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_ways") - 1))
    return left_join(
        add_salt(df, row_salt), add_salt(lookup_df, all_salts), [*keys, "_salt"]
    ).drop("_salt")


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], frequency: str | None
) -> tuple[int, DataFrame | None]:
    """Return the total row count and the keys with more than one shard's worth of rows, each with its salt count.

    The shard count bounds the number of hot keys.
    """
    num_shards = _SHARDS_PER_TASK * get_shuffle_partition_count(df.sparkSession)
    total_rows, top_counts = most_frequent_keys(df, keys, num_shards, frequency)
    salt_counts = {
        key: min(count, math.ceil(count * num_shards / total_rows))
        for key, count in top_counts.items()
    }
    hot_keys = [
        {"_hot_key": key, "_ways": count}
        for key, count in salt_counts.items()
        if count > 1
    ]
    return total_rows, (
        create_literal_df(df.sparkSession, hot_keys, "_hot_key bigint, _ways int")
        if hot_keys
        else None
    )
