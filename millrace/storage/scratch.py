"""Intermediate tables in the cluster's shared checkpoint directory.

A result that is read several times is materialized once as Parquet. This truncates its lineage, tolerates executor
loss, allows column pruning on each read, and gives the planner accurate sizes for choosing join strategies.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.names import named, quoted
from millrace.session import is_local
from millrace.storage import paths
from millrace.storage.summary import ObservedMetrics

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    folder = paths.join(
        get_checkpoint_dir(spark), f"millrace-{label}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = paths.resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit. DataFrames built on them must not be used afterwards."""
    folder = create_scratch_folder(spark, "scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        fs, hadoop_path = paths.resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(
    df: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write `df` to scratch storage and return a DataFrame that reads it back. Partition columns move to the end."""
    spark = df.sparkSession
    folder = paths.join(
        _scope.get() or create_scratch_folder(spark, "table"),
        f"{label}-{uuid.uuid4().hex}",
    )
    df.write.parquet(folder, partitionBy=list(partition_by) or None)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_step(
    spark: SparkSession, step: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of `step` and delete the intermediate tables it created."""
    folder = paths.join(
        _scope.get() or create_scratch_folder(spark, "table"),
        f"{label}-{uuid.uuid4().hex}",
    )
    with scratch_scope(spark):
        result_df = step()
        result_df.write.parquet(folder)
    return spark.read.schema(result_df.schema).parquet(folder)


def materialize_with_month_filter(
    df: DataFrame, label: str, date_column: str
) -> tuple[DataFrame, Column]:
    """Materialize `df` and return it with a predicate on `date_column` that matches the months it covers.

    New rows span only a few months. When they are compared with a much larger table stored in date order, the
    predicate lets Spark skip most of that table.
    """
    date_expr = named(date_column)
    metrics = ObservedMetrics(
        df, months=F.collect_set(F.year(date_expr) * 12 + F.month(date_expr) - 1)
    )
    materialized_df = materialize(metrics.frame, label)
    months = set(metrics.read()["months"] or ())
    starts, ends = (
        sorted(month for month in months if month + offset not in months)
        for offset in (-1, 1)
    )

    def month_start_sql(month: int) -> str:
        return f"make_date({month // 12}, {month % 12 + 1}, 1)"

    name = quoted(date_column)
    predicates = [
        f"{name} >= {month_start_sql(start)} AND {name} < {month_start_sql(end + 1)}"
        for start, end in zip(starts, ends)
    ]
    return materialized_df, F.expr(" OR ".join(predicates) or "false")
