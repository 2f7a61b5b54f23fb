"""Split series that are too long for one task into segments of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from millrace.functions.names import named, quoted
from millrace.operators.hot_keys import key_hash, most_frequent_keys
from millrace.session import get_int_setting, get_shuffle_partition_count

SEGMENT = "_segment"

MIN_SEGMENT_ROWS_SETTING = "spark.millrace.series.minSegmentRows"
_MIN_SEGMENT_ROWS = 5000

# Use a few segments per task, or more if they would be too large. Their count bounds all collected or broadcast data.
_SEGMENTS_PER_TASK = 4
_MAX_SEGMENTS = 1 << 16
_SAMPLES_PER_SEGMENT = 16


@dataclass(frozen=True, eq=False)
class Segments:
    """Segment boundaries for the long series of a table.

    The boundaries are literals in the query plan, so segment assignment is deterministic across task retries.

    place: a sort key struct of a row's series id and its position in that series.
    is_long: whether a row's series is split into segments.
    levels: the boundaries as a binary search tree, with one array of sort keys per level.
    tasks: the number of partitions to distribute the table across.
    """

    place: Column
    is_long: Column
    levels: Sequence[Column]
    tasks: int

    @classmethod
    def measure(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> tuple[Segments | None, int]:
        """Return the segment boundaries for skewed series (None if there are none) and the total row count."""
        spark = df.sparkSession
        num_segments = min(
            _SEGMENTS_PER_TASK * get_shuffle_partition_count(spark), _MAX_SEGMENTS
        )
        series_id_sql = key_hash(keys)
        total_rows, key_counts = most_frequent_keys(df, keys, num_segments)
        initial_limit = num_segments
        num_segments = max(
            num_segments,
            min(get_shuffle_partition_count(spark, total_rows), _MAX_SEGMENTS),
        )
        if (
            len(key_counts) == initial_limit < num_segments
            and min(key_counts.values()) > total_rows // num_segments
        ):
            _, key_counts = most_frequent_keys(df, keys, num_segments)
        segment_rows = max(
            get_int_setting(spark, MIN_SEGMENT_ROWS_SETTING, _MIN_SEGMENT_ROWS),
            total_rows // num_segments,
        )
        long_series_ids = [
            series_id
            for series_id, count in key_counts.items()
            if count > segment_rows or not keys
        ]
        if not long_series_ids:
            return None, total_rows

        is_long = F.expr(
            f"{series_id_sql} IN ({', '.join(f'{series_id}L' for series_id in long_series_ids)})"
        )
        order_fields = [
            f"{name} IS NULL AS null_{i}, {name} AS value_{i}"
            for i, name in enumerate(map(quoted, order))
        ]
        sort_key = F.expr(
            f"struct({series_id_sql} AS series, {', '.join(order_fields)})"
        )
        levels = _sample_boundaries(
            df.filter(is_long).select(sort_key.alias("place")), segment_rows
        )
        return (
            cls(
                sort_key,
                is_long,
                levels,
                get_shuffle_partition_count(spark, total_rows),
            ),
            total_rows,
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the `SEGMENT` id, which increases along a long series and is a negative constant for any other series."""
        sort_key, node = named("_place"), named(SEGMENT)
        segmented_df = df.withColumns({"_place": self.place, SEGMENT: F.lit(0)})
        for boundaries in self.levels:
            segmented_df = segmented_df.withColumn(
                SEGMENT,
                2 * node + F.when(F.get(boundaries, node) <= sort_key, 1).otherwise(0),
            )
        hash_bucket = -1 - F.pmod(sort_key["series"], F.lit(self.tasks)).cast("int")
        return segmented_df.withColumn(
            SEGMENT, F.when(self.is_long, node).otherwise(hash_bucket)
        ).drop("_place")


def _sample_boundaries(sort_keys_df: DataFrame, segment_rows: int) -> list[Column]:
    """Sample boundaries about `segment_rows` rows apart and return them as binary search tree levels, root first."""
    step = min(_SAMPLES_PER_SEGMENT, segment_rows)
    boundary_keys = F.filter(
        F.sort_array(F.collect_list("place")), lambda _, i: i % step == step - 1
    )
    (boundaries,) = (
        sort_keys_df.sample(step / segment_rows, seed=0)
        .agg(F.transform(boundary_keys, lambda key: F.to_json(key)))
        .first()
    )
    # An all-null sentinel sorts before every row, so even a table too small to split has a first segment.
    boundaries = ["{}", *boundaries]
    strides = [1 << power for power in reversed(range(len(boundaries).bit_length()))]
    array_type = ArrayType(sort_keys_df.schema["place"].dataType)
    return [
        F.from_json(
            F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"), array_type
        )
        for stride in strides
    ]
