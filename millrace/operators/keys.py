"""Generate gapless surrogate keys without sorting the table in a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import ROW_ID, named
from millrace.operators.series import Series
from millrace.storage.scratch import materialize


def add_surrogate_key(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[str] = (ROW_ID,),
    after: int = 0,
) -> DataFrame:
    """Add a sequential surrogate key starting at `after` + 1, in the given order."""
    materialized_df = materialize(df, "unnumbered")
    numbered_df = Series.measure(materialized_df, [], order_by).running_total(
        materialized_df, F.lit(1), output_column
    )
    return numbered_df.withColumn(output_column, named(output_column) + after)
