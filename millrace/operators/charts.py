"""Cleaning, feature engineering and summaries for fetched chart rows and track lookups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import music
from millrace.functions.names import ROW_ID, named
from millrace.operators.columns import (
    coerce_bool,
    coerce_date,
    coerce_numeric,
    reorder_columns,
    require_any_not_null,
    require_columns,
    require_columns_not_null,
    trim_columns,
)
from millrace.operators.dedupe import drop_exact_duplicates
from millrace.operators.hot_keys import reduce_in_shards

SATURDAY = 5

_CHART_NUMERIC_COLUMNS = (
    "chart_rank",
    "weeks_on_chart",
    "peak_position",
    "last_week_rank",
)
_CHART_REQUIRED_COLUMNS = ("chart_date", "chart_rank", "title", "artist")
_TRACK_COUNT_COLUMNS = ("play_count", "listeners")


def normalise_chart(raw: DataFrame) -> DataFrame:
    """Apply row-level cleaning: coerce types, drop incomplete rows and split the artist credit."""
    return _add_track_columns(coerce_bool(_drop_incomplete_rows(raw), ["is_new"]))


def clean_chart(raw: DataFrame) -> DataFrame:
    """Deduplicate refetched rows, then apply `normalise_chart`."""
    return normalise_chart(_deduplicate_chart(raw))


def add_chart_features(charts: DataFrame) -> DataFrame:
    """Add velocity, longevity, peak ratio and decade to cleaned chart rows, skipping any with missing input columns."""
    features = {
        "chart_velocity": (music.chart_velocity, ("chart_rank", "last_week_rank")),
        "longevity_score": (music.longevity_score, ("weeks_on_chart", "peak_position")),
        "peak_ratio": (music.peak_ratio, ("peak_position", "chart_rank")),
        "decade": (lambda day: music.decade(F.year(day)), ("chart_date",)),
    }
    available = set(charts.columns)
    return charts.withColumns(
        {
            name: build(*map(named, inputs))
            for name, (build, inputs) in features.items()
            if available >= set(inputs)
        }
    )


def charted_tracks(raw: DataFrame) -> DataFrame:
    """Return the first line number, first and last date, and best rank per `title` and `artist_main`.

    Incomplete rows are ignored. A track charts for many weeks, so rows are pre-aggregated before their text is parsed.
    """
    aggregations = {
        "first_line_no": ("min", ROW_ID),
        "first_date": ("min", "chart_date"),
        "last_date": ("max", "chart_date"),
        "best_rank": ("min", "chart_rank"),
    }
    credits = _drop_incomplete_rows(raw).groupBy("title", "artist")
    credits = credits.agg(
        *[
            F.expr(f"{agg_fn}({source}) AS {name}")
            for name, (agg_fn, source) in aggregations.items()
        ]
    )
    tracks = _add_track_columns(credits).groupBy("title", "artist_main")
    return tracks.agg(
        *[
            F.expr(f"{agg_fn}({name}) AS {name}")
            for name, (agg_fn, _) in aggregations.items()
        ]
    )


def clean_tracks(raw: DataFrame) -> DataFrame:
    """Deduplicate track lookups, drop rows where both counts are null, and trim title and artist."""
    require_columns(raw, _TRACK_COUNT_COLUMNS, "The track table")
    typed = coerce_numeric(
        _deduplicate_chart(raw), [*_TRACK_COUNT_COLUMNS, "duration_ms"]
    )
    return trim_columns(
        require_any_not_null(typed, _TRACK_COUNT_COLUMNS), ["title", "artist"]
    )


def add_track_features(tracks: DataFrame, raw: DataFrame | None = None) -> DataFrame:
    """Add plays per listener and a popularity score relative to the maximum play and listener counts.

    Cleaning does not change the maxima, so they are read from the `raw` lookups when given, which avoids a shuffle.
    """
    plays, listeners = map(named, _TRACK_COUNT_COLUMNS)
    counts = tracks if raw is None else coerce_numeric(raw, _TRACK_COUNT_COLUMNS)
    max_log_plays, max_log_listeners = counts.agg(
        F.max(music.log_count(plays)), F.max(music.log_count(listeners))
    ).first()
    return tracks.withColumns(
        {
            "plays_per_listener": music.plays_per_listener(plays, listeners),
            "popularity_score": music.popularity_score(
                plays, listeners, max_log_plays, max_log_listeners
            ),
        }
    )


def unique_tracks(raw: DataFrame) -> DataFrame:
    """Return the distinct title and artist pairs exactly as fetched, each with its first line number."""
    valid_rows = require_columns_not_null(raw, ["title", "artist"])
    return valid_rows.groupBy("title", "artist").agg(
        F.min(ROW_ID).alias("first_line_no")
    )


def first_weekday(start: date, weekday: int = SATURDAY) -> date:
    """Return the first date on or after `start` that falls on `weekday` (Monday is 0)."""
    return start + timedelta((weekday - start.weekday()) % 7)


def weekly_calendar(start: date, end: date, weekday: int = SATURDAY) -> Column:
    """Return an array of the dates that fall on `weekday` from `start` to `end`, inclusive."""
    first_date = first_weekday(start, weekday)
    if first_date > end:
        return F.array().cast("array<date>")
    return F.expr(f"sequence(DATE '{first_date}', DATE '{end}', INTERVAL 7 DAYS)")


def week_number(day: Column, start: date, end: date, weekday: int = SATURDAY) -> Column:
    """Return the zero-based index of `day` in the `weekly_calendar`, or null if it is absent."""
    first_date = first_weekday(start, weekday)
    days = F.datediff(day, F.expr(f"DATE '{first_date}'"))
    return F.when(
        days.between(0, (end - first_date).days) & (days % 7 == 0),
        (days / 7).cast("int"),
    )


def chart_coverage(
    raw: DataFrame, start: date, end: date, weekday: int = SATURDAY
) -> DataFrame:
    """Return each chart's counts of attempted, fetched and failed calendar weeks, and its `missing_weeks`.

    Each chart is aggregated to a set of fetched weeks whose size is bounded by the calendar, so no join is needed.
    """
    calendar = weekly_calendar(start, end, weekday)
    day = named("chart_date")
    chart_dates = coerce_date(
        raw.select("chart_name", "chart_date").distinct(), ["chart_date"]
    )
    fetched = F.collect_set(
        F.when(week_number(day, start, end, weekday).isNotNull(), day)
    )
    return chart_dates.groupBy("chart_name").agg(
        F.size(calendar).alias("weeks_attempted"),
        F.size(fetched).alias("weeks_fetched"),
        (F.size(calendar) - F.size(fetched)).alias("weeks_failed"),
        F.array_except(calendar, fetched).alias("missing_weeks"),
    )


def _deduplicate_chart(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates. Large tables are partitioned by track, as co-located rows compress better downstream."""
    return reduce_in_shards(
        raw,
        [name for name in ("title", "artist") if name in raw.columns],
        drop_exact_duplicates,
    )


def _drop_incomplete_rows(raw: DataFrame) -> DataFrame:
    require_columns(raw, _CHART_REQUIRED_COLUMNS, "The chart")
    typed = coerce_numeric(coerce_date(raw, ["chart_date"]), _CHART_NUMERIC_COLUMNS)
    return require_columns_not_null(
        typed, _CHART_REQUIRED_COLUMNS, parsed=["chart_date"]
    )


def _add_track_columns(df: DataFrame) -> DataFrame:
    main_artist, featured_artists = music.split_featuring(named("artist"))
    with_artists = trim_columns(df, ["title"]).withColumns(
        {"artist_main": main_artist, "artist_feat": featured_artists}
    )
    return reorder_columns(
        with_artists,
        [*df.columns[: df.columns.index("artist") + 1], "artist_main", "artist_feat"],
    )
