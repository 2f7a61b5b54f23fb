"""Mergeable quantile sketches with bounded relative error (DDSketch; Masson, Rim and Lee 2019), stored as table rows.

A sketch counts values in buckets whose bounds grow geometrically, and sketches merge by summing their counts. With one
row per bucket, even the sketch of a single huge group is merged in parallel, and merge order does not affect the result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class QuantileSketch:
    """Estimates quantiles of non-negative values with a relative error of at most `error`."""

    error: float = 0.005

    def build(self, df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
        """Build one sketch per key, as rows of `bucket` and `count`. Zeros go into the null bucket."""
        bucket = F.when(value > 0, F.ceil(F.log(value) / math.log(self._growth)))
        return (
            df.filter(value.isNotNull()).groupBy(*keys, bucket.alias("bucket")).count()
        )

    def merge(self, sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge the sketches that share the given keys."""
        return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))

    def quantiles(
        self, sketches: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
    ) -> DataFrame:
        """Return each sketch's value count (`values`) and an array of its estimated `quantiles`."""
        window = Window.partitionBy(*keys)
        ranked = sketches.withColumns(
            {
                "so_far": F.sum("count").over(window.orderBy("bucket")),
                "values": F.sum("count").over(window),
            }
        )
        bucket_value = F.coalesce(
            2 * F.pow(self._growth, "bucket") / (self._growth + 1), F.lit(0.0)
        )
        estimates = [
            F.min(F.when(F.col("so_far") > p * (F.col("values") - 1), bucket_value))
            for p in probabilities
        ]
        return ranked.groupBy(*keys, "values").agg(
            F.array(*estimates).alias("quantiles")
        )

    @property
    def _growth(self) -> float:
        return (1 + self.error) / (1 - self.error)
