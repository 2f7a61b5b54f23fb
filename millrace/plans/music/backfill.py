"""Backfill chart history in resumable chunks of weeks, and assign stable track IDs."""

from __future__ import annotations

import json
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.operators.charts import charted_tracks, first_weekday, week_number
from millrace.operators.keys import add_surrogate_key
from millrace.plans.music.tables import CHART_ENTRIES
from millrace.plans.results import JobResult
from millrace.settings import Settings
from millrace.storage import paths
from millrace.storage.batches import BatchTable
from millrace.storage.schema import INT
from millrace.storage.scratch import materialize, scratch_scope
from millrace.storage.summary import ObservedMetrics
from millrace.storage.workspace import Workspace

CHART_HISTORY = replace(
    CHART_ENTRIES,
    name="chart_history",
    columns={**CHART_ENTRIES.loaded_columns, "run_no": INT, "chunk_no": INT},
    serial=None,
    partition_by=("chunk_no",),
)
TRACK_ID_SCHEMA = "track_id bigint, title string, artist_name string, load_no int"


@dataclass(frozen=True)
class ChartHistory:
    """A table of chart entries with one partition per chunk of weeks.

    A chunk is finished once its partition contains a completion marker file. Overwriting or truncating a partition
    also deletes the marker, so progress stays consistent with the data.
    """

    workspace: Workspace
    settings: Settings = Settings()
    weeks_per_chunk: int = 50

    @property
    def chunks(self) -> range:
        """All chunk numbers in the configured date range."""
        weeks = (
            self.settings.last_chart_day - first_weekday(self.settings.first_chart_day)
        ).days // 7
        return range(1, weeks // self.weeks_per_chunk + 2)

    def with_chunk_no(self, entries: DataFrame) -> DataFrame:
        """Add a `chunk_no` column, which is null if the entry's date is not a chart day in the configured range."""
        week = week_number(
            named("chart_date"),
            self.settings.first_chart_day,
            self.settings.last_chart_day,
        )
        return entries.withColumn(
            "chunk_no", F.floor(week / self.weeks_per_chunk).cast("int") + 1
        )

    def finished(self) -> dict[int, dict]:
        """Return the run number and row count of each finished chunk."""
        spark = self.workspace.spark
        finished_chunks = [
            chunk for chunk in self.chunks if paths.exists(spark, self._record(chunk))
        ]
        return {
            chunk: json.loads(paths.read_text(spark, self._record(chunk)))
            for chunk in finished_chunks
        }

    def load(
        self, entries: DataFrame, fresh: bool = False, max_chunks: int | None = None
    ) -> JobResult:
        """Load pending chunks in order, overwriting any partial output from an interrupted run.

        `fresh` truncates the table first. `max_chunks` limits the chunks loaded, leaving the rest for the next run.
        """
        warehouse = self.workspace.warehouse
        warehouse.create_table(CHART_HISTORY)
        if fresh:
            warehouse.truncate_table(CHART_HISTORY.name)
        finished = self.finished()
        run_no = max((marker["run_no"] for marker in finished.values()), default=0) + 1
        pending = [chunk for chunk in self.chunks if chunk not in finished][:max_chunks]
        report = {
            "run_no": run_no,
            "chunks_kept": sorted(finished),
            "chunks_stored": pending,
        }
        if pending:
            report |= self._store(entries, pending, run_no)
        return JobResult(
            warehouse.read(CHART_HISTORY.name),
            self.workspace.report(CHART_HISTORY.name, report),
        )

    def stored_weeks(self) -> DataFrame:
        """Return the chunk number, run number, entry count and best rank for each stored chart and week."""
        history_df = self.workspace.warehouse.read(CHART_HISTORY.name)
        return history_df.groupBy("chart_name", "chart_date", "chunk_no", "run_no").agg(
            F.count("*").alias("entries"),
            F.min("chart_rank").cast("int").alias("best_rank"),
        )

    def _store(
        self, entries: DataFrame, chunks: list[int], run_no: int
    ) -> dict[str, int]:
        """Write the chunks. Entries are staged once, partitioned by chunk, so each write scans only its partition."""
        spark = self.workspace.spark
        warehouse = self.workspace.warehouse
        rows_loaded = 0
        observed = ObservedMetrics(
            self.with_chunk_no(entries),
            off_calendar=F.expr("count_if(chunk_no IS NULL)"),
        )
        with scratch_scope(spark):
            pending_df = observed.frame.filter(
                named("chunk_no").isin(chunks)
            ).withColumn("run_no", F.lit(run_no))
            staged_df = materialize(pending_df, "entries", partition_by=["chunk_no"])
            for chunk in chunks:
                write_result = warehouse.replace_partition(
                    staged_df.filter(named("chunk_no") == chunk), CHART_HISTORY, chunk
                )
                paths.write_text_atomically(
                    spark,
                    self._record(chunk),
                    json.dumps({"run_no": run_no, "rows": write_result.rows}),
                )
                rows_loaded += write_result.rows
        return {
            "rows_loaded": rows_loaded,
            "entries_off_calendar": observed.read()["off_calendar"],
        }

    def _record(self, chunk: int) -> str:
        return paths.join(
            self.workspace.warehouse.location(CHART_HISTORY.name),
            f"chunk_no={chunk}",
            "_finished.json",
        )


def assign_track_ids(
    chart_rows: DataFrame, load_no: int, workspace: Workspace
) -> JobResult:
    """Assign the next sequential IDs to new tracks in the fetched rows, in order of first appearance.

    Each load commits atomically, so IDs stay gapless even if a load is interrupted and retried.
    """
    table = BatchTable(
        workspace.spark, workspace.path("current", "track_ids"), TRACK_ID_SCHEMA
    )
    existing_tracks = table.read()
    max_id = existing_tracks.agg(F.max("track_id")).first()[0] or 0
    tracks = charted_tracks(chart_rows).selectExpr(
        "title", "artist_main AS artist_name", "first_line_no"
    )
    with scratch_scope(workspace.spark):
        new_tracks = tracks.join(existing_tracks, ["title", "artist_name"], "left_anti")
        observed = ObservedMetrics(
            add_surrogate_key(new_tracks, "track_id", ["first_line_no"], after=max_id)
        )
        table.write(
            observed.frame.withColumn("load_no", F.lit(load_no)), table.next_batch_no()
        )
    report = {
        "load_no": load_no,
        "tracks_before": max_id,
        "tracks_added": observed.read()["rows"],
    }
    return JobResult(table.read(), workspace.report(f"track_ids_{load_no}", report))
