"""Base class for streaming jobs, with workspace checkpoints and exactly-once micro-batch writes."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from millrace.session import get_shuffle_partition_count
from millrace.storage import paths
from millrace.storage.batches import BatchTable
from millrace.storage.scratch import scratch_scope
from millrace.storage.workspace import Workspace

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_STREAM_METADATA_FILE = "_stream.json"


class CheckpointMismatchError(RuntimeError):
    """Raised when a table's batch IDs come from a different or missing checkpoint."""


class StreamJob(ABC):
    """Updates a table incrementally from a stream.

    Spark replays an interrupted batch with the same batch ID, and the table skips IDs it has already committed, so a
    restart neither loses nor duplicates rows. This only holds for the checkpoint that populated the table, so any
    other checkpoint is rejected. No job uses a watermark, so late data is never dropped.
    """

    name: str
    feed: str
    table: BatchTable
    defaults: Mapping[str, str] = {}

    def __init__(self, workspace: Workspace) -> None:
        self.workspace = workspace
        self.spark = workspace.spark
        self.folder = workspace.path("current", self.name)
        self.checkpoint = workspace.path("checkpoints", self.name)

    @abstractmethod
    def changes(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. Aggregations emit only the groups updated by a batch."""

    def merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows to write for one micro-batch of `changes`."""
        return batch_df

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self.table.read()

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering every `interval` if set, or else stopping after the available data."""
        self._refuse_foreign_checkpoint()
        writer = (
            self.changes(stream_df)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._store)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _apply_default_settings(
            self.spark,
            {
                "spark.sql.shuffle.partitions": str(
                    get_shuffle_partition_count(self.spark)
                ),
                **self.defaults,
            },
        ):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available data and return the table."""
        self.start(stream_df).awaitTermination()
        return self.read()

    def _stream_id(self, directory: str, file_name: str) -> str | None:
        path = paths.join(directory, file_name)
        return (
            json.loads(paths.read_text(self.spark, path))["id"]
            if paths.exists(self.spark, path)
            else None
        )

    def _refuse_foreign_checkpoint(self) -> None:
        checkpoint_query_id = self._stream_id(self.checkpoint, "metadata")
        table_query_id = self._stream_id(self.folder, _STREAM_METADATA_FILE)
        if self.table.is_new():
            is_compatible = not any(
                map(
                    str.isdigit,
                    paths.list_folder(
                        self.spark, paths.join(self.checkpoint, "commits")
                    ),
                )
            )
        else:
            is_compatible = checkpoint_query_id is not None and table_query_id in (
                checkpoint_query_id,
                None,
            )
        if not is_compatible:
            raise CheckpointMismatchError(
                f"{self.folder} was not filled under the checkpoint at {self.checkpoint}; "
                "restore the one that is missing, or start again in a new workspace"
            )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.is_new():
            metadata = {"id": self._stream_id(self.checkpoint, "metadata")}
            paths.write_text(
                self.spark,
                paths.join(self.folder, _STREAM_METADATA_FILE),
                json.dumps(metadata),
            )
        if self.table.has_batch(batch_id):
            # A replayed batch must still be executed so that Spark updates its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark):
            self.table.write(self.merge(batch_df, batch_id), batch_id)


@contextmanager
def _apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings not already set on the session. A streaming query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
