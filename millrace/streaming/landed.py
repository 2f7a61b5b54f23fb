"""Case records updated incrementally from a stream of downloads, where a file may be redelivered with new content."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.plans.ingest import (
    CASE_FEEDS,
    LANDED_CASES,
    QUARANTINE_SCHEMA,
    parse_case_records,
    materialize_records,
    get_quarantined_records,
    get_valid_records,
)
from millrace.storage.batches import BatchTable, KeyedTable
from millrace.storage.scratch import materialize
from millrace.storage.workspace import Workspace
from millrace.streaming.job import StreamJob


class LandedCases(StreamJob):
    """Tracks the current version of each file name and a summary of that version's records.

    The current version is the most recently landed one. Records are stored by `file_id` and are visible only while
    the file table references that ID, so committing the file table replaces all of a file's records atomically.
    """

    name = "landed_case_files"
    feed = "landed_files"

    def __init__(self, workspace: Workspace) -> None:
        super().__init__(workspace)
        schema = (
            "file_name string, file_id bigint, landed_at timestamp_ntz, downloads bigint, records bigint, "
            "first_date date, last_date date, confirmed_sum double"
        )
        self.table = KeyedTable(self.spark, self.folder, schema, ["file_name"])
        records_dir = workspace.path("current", "landed_case_records")
        self.parsed = BatchTable(self.spark, records_dir, LANDED_CASES.column_ddl())
        self.quarantine = BatchTable(
            self.spark, workspace.path("quarantine", self.name), QUARANTINE_SCHEMA
        )

    def records(self) -> DataFrame:
        """Return the records from the current version of each file."""
        return self.parsed.read().join(self.table.read(), "file_id", "left_semi")

    def changes(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(named("feed").isin(*CASE_FEEDS))

    def merge(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        downloads_df = materialize(batch_df, "downloads")
        incoming_df = downloads_df.groupBy("file_name").agg(
            F.max(F.struct("landed_at", "file_id")).alias("newest"),
            F.count("*").alias("more"),
        )
        files_df = incoming_df.join(
            self.table.read(matching=downloads_df.select("file_name")),
            "file_name",
            "left",
        ).selectExpr(
            "* EXCEPT (downloads)",
            "coalesce(downloads, 0) + more AS downloads",
            "struct(landed_at, file_id) < newest AS replaced",
        )
        files_df = materialize(files_df, "names")
        current_df = files_df.filter("replaced").select(
            "file_name", "newest.*", "downloads"
        )

        # Only versions that become current are parsed.
        records_df = materialize_records(
            parse_case_records(downloads_df.join(current_df, "file_id", "left_semi"))
        )
        self.parsed.write(get_valid_records(records_df), batch_id)
        self.quarantine.write(get_quarantined_records(records_df), batch_id)

        agg_exprs = [
            "count(*) AS records",
            "min(report_date) AS first_date",
            "max(report_date) AS last_date",
            "sum(confirmed) AS confirmed_sum",
        ]
        summaries_df = (
            get_valid_records(records_df)
            .groupBy("file_id")
            .agg(*map(F.expr, agg_exprs))
        )
        replaced_df = current_df.join(summaries_df, "file_id", "left").fillna(
            {"records": 0}
        )
        return replaced_df.unionByName(
            files_df.filter("NOT replaced").select(*self.table.schema.names)
        )
