"""Partitioned CSV writer for high-cardinality partition keys on a mounted file system.

On such file systems, Spark's built-in writer spawns a process to set permissions on each file and folder unless the
Hadoop native library is available, then commits every partition folder in a single thread. Here Spark formats and
sorts the lines, and each task writes and commits its own files.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import batched, groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.session import register_module_by_value

register_module_by_value(__name__)

# The partition value that Spark reads as null.
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


def write_partitioned_csv(
    df: DataFrame, folder: str, key: str, options: Mapping[str, object]
) -> int:
    """Write CSV partitioned by an integer column, in the same layout as `partitionBy`, and return the row count.

    Each file is written atomically, and a retried task overwrites the files from its previous attempt.
    """
    data_columns = [name for name in df.columns if name != key]
    (header,) = (
        df.sparkSession.range(1)
        .select(F.to_csv(F.struct(*map(F.lit, data_columns)), options))
        .first()
    )
    lines_df = df.select(
        F.coalesce(named(key).cast("string"), F.lit(_NULL_PARTITION_VALUE)).alias(
            "key"
        ),
        F.to_csv(F.struct(*map(named, data_columns)), options)
        .cast("binary")
        .alias("line"),
    )
    write = partial(
        _write_files, f"{folder}/{key}=", header.encode(), options["maxRecordsPerFile"]
    )
    return (
        lines_df.sortWithinPartitions("key")
        .mapInArrow(write, "rows bigint")
        .agg(F.sum("rows"))
        .first()[0]
        or 0
    )


def _write_files(
    prefix: str, header: bytes, rows_per_file: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    task_context, row_count = TaskContext.get(), 0
    rows = (
        row
        for batch in batches
        for row in zip(batch["key"].to_pylist(), batch["line"].to_pylist())
    )
    for key, partition_rows in groupby(rows, itemgetter(0)):
        folder = Path(prefix + key)
        folder.mkdir(exist_ok=True)
        for file_index, lines in enumerate(
            batched(map(itemgetter(1), partition_rows), rows_per_file)
        ):
            temp_path = folder / f".draft-{task_context.taskAttemptId()}"
            temp_path.write_bytes(b"\n".join([header, *lines, b""]))
            temp_path.replace(
                folder / f"part-{task_context.partitionId():05d}-{file_index:03d}.csv"
            )
            row_count += len(lines)
    yield pa.record_batch({"rows": [row_count]})
