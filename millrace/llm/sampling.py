"""Deterministic, size-bounded sampling for fitting models and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.hot_keys import row_hash

_HASH_RANGE = 1 << 52


def bounded_sample(
    df: DataFrame, max_rows: int, total_rows: int | None = None
) -> DataFrame:
    """Sample at most `max_rows` of the `total_rows` rows. The rows and their order are independent of partitioning.

    Rows are pre-filtered by hash within each partition, so only about `max_rows` of them are sorted.
    """
    total_rows = df.count() if total_rows is None else total_rows
    sample_key = F.pmod(row_hash(df), F.lit(_HASH_RANGE))
    fraction = min(1.0, (1.1 * max_rows + 100) / max(total_rows, 1))
    return (
        df.filter(sample_key < int(fraction * _HASH_RANGE))
        .orderBy(sample_key)
        .limit(max_rows)
    )
