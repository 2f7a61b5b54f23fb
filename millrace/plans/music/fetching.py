"""Build the fetchers' work lists of missing chart weeks and pending track lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.charts import chart_coverage, unique_tracks
from millrace.plans.results import JobResult
from millrace.settings import Settings
from millrace.storage.summary import ObservedMetrics
from millrace.storage.workspace import Workspace

LOOKUP_STATES = ("found", "not_found", "pending")


def list_missing_weeks(
    chart_rows: DataFrame, workspace: Workspace, settings: Settings = Settings()
) -> JobResult:
    """Return the Saturdays with no fetched rows for each chart, and write per-chart counts to `chart_coverage`."""
    coverage = workspace.output("chart_coverage")
    sums = {
        metric: F.sum(metric)
        for metric in ("weeks_attempted", "weeks_fetched", "weeks_failed")
    }
    observed = ObservedMetrics(
        chart_coverage(chart_rows, settings.first_chart_day, settings.last_chart_day),
        **sums,
    )
    coverage.write(observed.frame)
    totals = observed.read()
    report = workspace.report(
        coverage.name,
        {"charts": totals.pop("rows"), **totals, "per_chart": coverage.path},
    )
    return JobResult(
        coverage.read().select(
            "chart_name", F.explode("missing_weeks").alias("chart_date")
        ),
        report,
    )


def list_track_lookups(
    chart_rows: DataFrame, lookups: DataFrame, workspace: Workspace
) -> JobResult:
    """Write each charted title and artist credit to CSV with its lookup status: 'found', 'not_found' or 'pending'."""
    statuses = lookups.groupBy("title", "artist").agg(
        F.expr("IF(bool_or(was_found), 'found', 'not_found') AS status")
    )
    tracks = (
        unique_tracks(chart_rows)
        .join(statuses, ["title", "artist"], "left")
        .fillna({"status": "pending"})
    )
    observed = ObservedMetrics(
        tracks,
        **{state: F.expr(f"count_if(status = '{state}')") for state in LOOKUP_STATES},
    )
    dataset = workspace.output("tracks_to_look_up")
    dataset.write(observed.frame, "csv")
    return JobResult(dataset.read(), workspace.report(dataset.name, observed.read()))
