"""Queries that transform, load and analyse music charts and track lookups."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from millrace.functions.music import split_featuring
from millrace.functions.names import named
from millrace.operators.charts import (
    chart_coverage,
    charted_tracks,
    clean_tracks,
    add_chart_features,
    normalise_chart,
)
from millrace.operators.columns import coerce_date
from millrace.operators.matching import (
    AUDIO_COLUMNS,
    MATCH_COLUMNS,
    TRACK_COLUMNS,
    enrich_with_audio_features,
)
from millrace.plans.loading import load_table
from millrace.plans.music import analysis, fetching, stages, tables
from millrace.plans.music.backfill import assign_track_ids
from millrace.plans.music.job import outputs_per_artist, run_music
from millrace.plans.results import require_success
from millrace.session import create_report_df, run_concurrently
from millrace.settings import Settings
from millrace.sources.feeds import read_feed
from millrace.storage.scratch import materialize, scratch_scope
from millrace.storage.workspace import Workspace

SECOND_LOAD_FROM = date(2020, 1, 1)


def music_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the music job end to end and return per-artist row counts for each output."""
    workspace = Workspace(spark, out_dir)
    require_success(run_music(data_dir, workspace, settings))
    return outputs_per_artist(workspace)


def music_transform_charts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the raw chart rows, split out featured artists and derive velocity, longevity, peak ratio and decade."""
    return stages.transform_charts(
        read_feed(spark, data_dir, "chart_rows"), Workspace(spark, out_dir)
    ).rows


def music_transform_tracks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean the track lookups and derive plays per listener and the popularity score."""
    return stages.transform_tracks(
        read_feed(spark, data_dir, "track_lookups"), Workspace(spark, out_dir)
    ).rows


def music_enrich(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Enrich each cleaned chart row with audio features from its exact or fuzzy catalog match."""
    workspace = Workspace(spark, out_dir)
    catalog = read_feed(spark, data_dir, "audio_catalog")
    stages.transform_charts(
        read_feed(spark, data_dir, "chart_rows"),
        workspace,
        settings.handoff_format,
        compare=False,
    )
    enriched = stages.enrich(catalog, workspace, settings).rows
    return enriched.select(
        "line_no",
        "chart_name",
        "chart_date",
        "chart_rank",
        *TRACK_COLUMNS,
        *MATCH_COLUMNS,
        *AUDIO_COLUMNS,
    )


def music_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Export the wide dataset of chart rows, listening metrics and audio features, then read it back."""
    workspace = Workspace(spark, out_dir)
    run_music(data_dir, workspace, settings, stop_after="export")
    return workspace.output(stages.FINAL).read()


def music_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Transform and load the four music tables without audio features, and return one summary row per table."""
    report = run_music(data_dir, Workspace(spark, out_dir), settings, skip_enrich=True)
    schema = "table_name string, load_order int, status string, rows_read bigint, rows_loaded bigint, seconds double"
    return create_report_df(spark, report["load"]["tables"], schema)


def load_artists(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the artist dimension with the main artists from the charts."""
    charts = stages.transformed_charts(read_feed(spark, data_dir, "chart_rows"))
    return load_table(tables.build_artists(charts), Workspace(spark, out_dir)).rows


def load_tracks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Overwrite the track table with each track's first lookup and its matched audio features."""
    chart_tracks = charted_tracks(read_feed(spark, data_dir, "chart_rows")).select(
        *TRACK_COLUMNS
    )
    catalog = read_feed(spark, data_dir, "audio_catalog")
    with scratch_scope(spark):
        tracks, enriched = run_concurrently(
            spark,
            lambda: stages.transformed_tracks(
                read_feed(spark, data_dir, "track_lookups")
            ),
            lambda: enrich_with_audio_features(
                materialize(chart_tracks, "charted"), catalog, settings.match_threshold
            ),
        )
        return load_table(
            tables.build_tracks(tracks, enriched), Workspace(spark, out_dir)
        ).rows


def load_chart_entries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the chart entries table with the first fetched row per chart, week and track."""
    charts = stages.transformed_charts(read_feed(spark, data_dir, "chart_rows"))
    return load_table(
        tables.build_chart_entries(charts), Workspace(spark, out_dir)
    ).rows


def load_track_tags(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the tag table with one row per track and tag. Skip the load if there are no tags."""
    tracks = clean_tracks(read_feed(spark, data_dir, "track_lookups"))
    return load_table(
        tables.build_track_tags(tracks), Workspace(spark, out_dir), optional=True
    ).rows


def table_info(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the tables that do not need the audio catalog, then return catalog metadata for all four music tables."""
    workspace = Workspace(spark, out_dir)
    table_names = [spec.name for spec in tables.TABLES]
    warehouse = workspace.warehouse
    loaders = (load_artists, load_chart_entries, load_track_tags)
    run_concurrently(
        spark, *[partial(loader, spark, data_dir, workspace.root) for loader in loaders]
    )
    missing = warehouse.missing_tables(table_names)
    workspace.report("music_tables", {"ready": not missing, "missing_tables": missing})
    return warehouse.table_info(table_names).drop("column_default")


def assign_serial_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    second_load_from: date = SECOND_LOAD_FROM,
) -> DataFrame:
    """Assign gapless surrogate keys to tracks in two loads split at `second_load_from`, preserving existing keys."""
    workspace = Workspace(spark, out_dir)
    chart_date = named("chart_date")
    charts = coerce_date(read_feed(spark, data_dir, "chart_rows"), ["chart_date"])
    assign_track_ids(charts.filter(chart_date < second_load_from), 1, workspace)
    return assign_track_ids(
        charts.filter(chart_date >= second_load_from), 2, workspace
    ).rows


def missing_chart_weeks(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: Settings = Settings(),
) -> DataFrame:
    """Return the dates (Saturdays) that still need to be fetched for each chart."""
    charts = read_feed(spark, data_dir, "chart_rows")
    return fetching.list_missing_weeks(charts, Workspace(spark, out_dir), settings).rows


def chart_week_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Count the expected, fetched and failed weeks for each chart."""
    charts = read_feed(spark, data_dir, "chart_rows")
    return chart_coverage(
        charts, settings.first_chart_day, settings.last_chart_day
    ).drop("missing_weeks")


def track_lookup_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the charted tracks with their lookup status: found, not found or pending."""
    charts = read_feed(spark, data_dir, "chart_rows")
    lookups = read_feed(spark, data_dir, "track_lookups")
    return fetching.list_track_lookups(charts, lookups, Workspace(spark, out_dir)).rows


def split_artist_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each distinct artist credit into main and featured artists."""
    main, featured = split_featuring(named("artist"))
    credits = (
        read_feed(spark, data_dir, "chart_rows")
        .select("artist")
        .filter("artist IS NOT NULL")
        .distinct()
    )
    return credits.withColumns({"artist_main": main, "artist_feat": featured})


def chart_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chart entries whose reported last-week rank does not match the previous week's chart."""
    return analysis.audit_last_week_ranks(chart_entries(spark, data_dir))


def artist_chart_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the chart history of each main artist."""
    return analysis.artist_careers(chart_entries(spark, data_dir))


def artist_collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph linking main and featured artists."""
    return analysis.collaboration_groups(
        normalise_chart(read_feed(spark, data_dir, "chart_rows"))
    )


def tag_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate track count, plays and popularity by tag."""
    tracks = materialize(
        stages.transformed_tracks(read_feed(spark, data_dir, "track_lookups")), "tracks"
    )
    return analysis.compare_tags(tables.build_track_tags(tracks).rows(), tracks)


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the rows of the chart entries table without writing or counting them."""
    # Rows are deduplicated by key anyway, so skip the extra shuffle to drop exact duplicates.
    return tables.build_chart_entries(
        add_chart_features(normalise_chart(read_feed(spark, data_dir, "chart_rows")))
    ).rows()
