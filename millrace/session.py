"""SparkSession creation and helpers that adapt jobs to the session configuration."""

from __future__ import annotations

import json
import math
import sys
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

ROWS_PER_TASK_SETTING = "spark.millrace.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 250_000


def build_session(
    master: str | None = None, config: Mapping[str, object] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. They do not affect results, so any other session works too."""
    builder = SparkSession.builder.appName("millrace").config(
        map={**DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partition_count(spark: SparkSession, row_count: int = 0) -> int:
    """Return the configured shuffle partition count, with a minimum of one partition per core.

    The count is increased if `row_count` would otherwise exceed the target number of rows per task.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None) or ""
    min_partitions = math.ceil(row_count / get_rows_per_task(spark)) if row_count else 1
    return max(
        int(configured) if configured.isdigit() else 1,
        spark.sparkContext.defaultParallelism,
        min_partitions,
    )


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for grouping and sorting."""
    return get_int_setting(spark, ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK)


def is_large(spark: SparkSession, row_count: int) -> bool:
    """Return whether `row_count` requires more than one task per core."""
    return row_count > get_rows_per_task(spark) * spark.sparkContext.defaultParallelism


def repartition_by_keys(
    df: DataFrame, row_count: int, *keys: Column | str
) -> DataFrame:
    """Repartition by `keys`. For large tables, scale the partition count with the approximate `row_count`."""
    spark = df.sparkSession
    return (
        df.repartition(get_shuffle_partition_count(spark, row_count), *keys)
        if is_large(spark, row_count)
        else df.repartition(*keys)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a stored table is its total file size."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_int_setting(spark: SparkSession, name: str, default: int) -> int:
    """Read an integer from the session configuration."""
    return int(spark.conf.get(name, None) or default)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently so that straggler tasks do not leave the cluster idle."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small set of job report records, ignoring keys that are not in the schema."""
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct)), struct
    )


def create_literal_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame of numbers, strings and lists, embedded in the query plan as a single SQL literal."""
    literal = F.from_json(
        F.lit(json.dumps(list(records))), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(literal))


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
