"""DuckDB SQL that defines the expected results of the queries that match tracks to the audio catalog."""

from __future__ import annotations

from millrace.queries.common_sql import (
    WHITESPACE_PATTERN,
    expand_template,
    finite_or_null,
    qualify_first_per_key,
    round_and_cast,
    normalise_text,
    similarity_join,
    sort_tokens,
    strip_whitespace,
)
from millrace.queries.music_sql import (
    CHART_ENTRIES,
    DEDUPLICATED_LOOKUPS,
    MAIN_ARTIST,
    TRACK_TAGS,
    TRANSFORMED_CHARTS,
    TRANSFORMED_TRACKS,
    connected_components,
)

UNIT_MEASURES = [
    "valence",
    "energy",
    "danceability",
    "acousticness",
    "instrumentalness",
    "liveness",
    "speechiness",
]
MEASURES = [*UNIT_MEASURES, "loudness", "tempo"]
FINITE_CATALOG = f"(SELECT * REPLACE ({expand_template(finite_or_null('@') + ' AS @', MEASURES)}) FROM audio_catalog)"

_AUDIO_COLUMNS = expand_template(
    "@",
    [*MEASURES, "pitch_key", "scale_mode", "time_signature", "duration_ms", "explicit"],
)
_QUOTED_NAME_PATTERN = r"""(?:''(?:[^''\\]|\\.)*''|"(?:[^"\\]|\\.)*")"""
_ARTIST_LIST_PATTERN = rf"'(?s)^\[{WHITESPACE_PATTERN}*({_QUOTED_NAME_PATTERN})(?:{WHITESPACE_PATTERN}*,{WHITESPACE_PATTERN}*{_QUOTED_NAME_PATTERN})*{WHITESPACE_PATTERN}*,?{WHITESPACE_PATTERN}*\]$'"
_FIRST_ARTIST = rf"nullif(regexp_replace(regexp_extract({strip_whitespace('artists')}, {_ARTIST_LIST_PATTERN}, 1), '(?s)\\(.)', '\1', 'g'), '')"

CATALOG_INDEX = f"""
    SELECT min(line_no) AS catalog_line_no, title_key, artist_key, title_key || ' ||| ' || artist_key AS match_key,
           count(*) AS copies
    FROM (
        SELECT line_no, {normalise_text("track_name")} AS title_key,
               {normalise_text(f"coalesce({_FIRST_ARTIST}, artists)")} AS artist_key
        FROM audio_catalog WHERE track_name IS NOT NULL AND artists IS NOT NULL
    ) GROUP BY title_key, artist_key
"""


def _pairs(left_table: str, column: str, condition: str = "true") -> str:
    select_prefix = f"SELECT *, {sort_tokens(column)} AS text FROM"
    return similarity_join(
        f"{select_prefix} {left_table}", f"{select_prefix} entries", condition
    )


_MATCH_KEY_CTES = f"""
    entries AS MATERIALIZED ({CATALOG_INDEX}),
    tracks AS MATERIALIZED (
        SELECT *, {normalise_text("title")} AS title_key, {normalise_text("artist_main")} AS artist_key,
               title_key || ' ||| ' || artist_key AS match_key
        FROM (SELECT DISTINCT title, artist_main FROM ({TRANSFORMED_CHARTS}))
    ), inexact AS MATERIALIZED (
        SELECT DISTINCT title_key, artist_key, match_key FROM tracks ANTI JOIN entries USING (match_key)
    )
"""

TRACK_MATCHES = f"""
    WITH {_MATCH_KEY_CTES}, offers AS (
        SELECT match_key, 1 AS rule, 100e0 AS score, catalog_line_no FROM entries
        UNION ALL SELECT l.match_key, 2, score, r.catalog_line_no
                  FROM ({_pairs("inexact", "artist_key", "l.title_key = r.title_key")})
        UNION ALL SELECT l.match_key, 3, score, r.catalog_line_no FROM ({_pairs("inexact", "match_key")})
    )
    SELECT title, artist_main, coalesce(['exact', 'fuzzy_artist', 'fuzzy'][rule], 'no_match') AS audio_match_type,
           coalesce(score, 0) AS audio_match_score, catalog_line_no
    FROM tracks LEFT JOIN offers USING (match_key)
    QUALIFY row_number() OVER (PARTITION BY title, artist_main ORDER BY rule, score DESC, catalog_line_no) = 1
"""

FUZZY_CANDIDATES = f"""
    WITH {_MATCH_KEY_CTES}
    SELECT l.match_key AS match_key, r.catalog_line_no AS catalog_line_no, r.match_key AS catalog_key, score,
           row_number() OVER (PARTITION BY l.match_key ORDER BY score DESC, r.catalog_line_no)::INT AS candidate_no
    FROM ({_pairs("inexact", "match_key")})
"""

DUPLICATE_CLUSTERS = f"""
    WITH entries AS MATERIALIZED ({CATALOG_INDEX}), nodes AS (SELECT catalog_line_no AS node FROM entries),
    links AS MATERIALIZED (
        SELECT l.catalog_line_no AS a, r.catalog_line_no AS b
        FROM (({_pairs("entries", "title_key", "l.artist_key = r.artist_key")})
              UNION ALL ({_pairs("entries", "artist_key", "l.title_key = r.title_key")}))
        WHERE '' NOT IN (l.title_key, l.artist_key, r.title_key, r.artist_key)
    )
    SELECT catalog_line_no, match_key, root AS cluster_line_no, members AS cluster_size
    FROM entries JOIN ({connected_components("nodes", "links")}) ON node = catalog_line_no
"""

_ENRICHED = f"""
    SELECT c.*, audio_match_type, audio_match_score, {_AUDIO_COLUMNS}
    FROM ({TRANSFORMED_CHARTS}) c JOIN ({TRACK_MATCHES}) USING (title, artist_main)
    LEFT JOIN {FINITE_CATALOG} a ON a.line_no = catalog_line_no
"""

ENRICHED_CHARTS = f"""
    SELECT line_no, chart_name, chart_date, chart_rank, title, artist_main, audio_match_type, audio_match_score,
           {_AUDIO_COLUMNS}
    FROM ({_ENRICHED})
"""

_LISTENING_COLUMNS = "play_count, listeners, plays_per_listener, popularity_score, tags"

FINAL_DATASET = f"""
    SELECT title, artist_main, artist_feat, chart_date, decade, chart_rank, peak_position, weeks_on_chart,
           last_week_rank, is_new, chart_velocity, longevity_score, peak_ratio, {_LISTENING_COLUMNS}, {_AUDIO_COLUMNS},
           audio_match_type, audio_match_score, line_no, chart_name, artist
    FROM ({_ENRICHED}) LEFT JOIN (
        SELECT {normalise_text("title")} AS title_key, {normalise_text(MAIN_ARTIST)} AS artist_key, {_LISTENING_COLUMNS}
        FROM ({TRANSFORMED_TRACKS}) {qualify_first_per_key("title_key", "artist_key")}
    ) ON title_key = {normalise_text("title")} AND artist_key = {normalise_text("artist_main")}
"""

TRACKS = f"""
    SELECT t.title, artist AS artist_name, TRY_CAST(t.duration_ms AS INT) AS duration_ms, play_count,
           TRY_CAST(listeners AS INT) AS listeners,
           {round_and_cast("plays_per_listener", "DECIMAL(8,2)")} AS plays_per_listener,
           {round_and_cast("popularity_score", "DECIMAL(6,2)")} AS popularity_score,
           {expand_template(round_and_cast("@", "DECIMAL(5,4)") + " AS @", UNIT_MEASURES)},
           {round_and_cast("loudness", "DECIMAL(6,2)")} AS loudness, {round_and_cast("tempo", "DECIMAL(7,3)")} AS tempo,
           {expand_template("TRY_CAST(@ AS SMALLINT) AS @", ["pitch_key", "scale_mode", "time_signature"])}, explicit,
           audio_match_type, round_even(audio_match_score, 0)::SMALLINT AS audio_match_score
    FROM ({DEDUPLICATED_LOOKUPS}) t LEFT JOIN ({TRACK_MATCHES}) m ON m.title = t.title AND artist_main = {MAIN_ARTIST}
    LEFT JOIN {FINITE_CATALOG} a ON a.line_no = catalog_line_no
"""

_MATCH_TYPES = ["exact", "fuzzy_artist", "fuzzy", "no_match"]
_RULE_COUNTS = expand_template(
    "count(*) FILTER (audio_match_type = '@') AS @_rows", _MATCH_TYPES
)

MATCHES_PER_CHART = f"""
    SELECT chart_name, count(*) AS entries, {_RULE_COUNTS},
           100 * avg((audio_match_type != 'no_match')::INT) AS matched_pct,
           avg(audio_match_score) FILTER (audio_match_type LIKE 'fuzzy%') AS mean_fuzzy_score
    FROM ({_ENRICHED}) GROUP BY chart_name
"""

AUDIO_FEATURES_BY_YEAR = f"""
    SELECT year(chart_date)::INT AS chart_year, decade, count(*) AS entries,
           count(*) FILTER (audio_match_type != 'no_match') AS matched_entries,
           {expand_template("avg(@) AS mean_@", ["valence", "energy", "danceability", "loudness"])},
           median(tempo) AS median_tempo, avg(explicit::INT) AS explicit_share
    FROM ({_ENRICHED}) GROUP BY ALL
"""

TOP_TEN_EXAMPLES = f"""
    SELECT title, artist_main, IF(min(chart_date) < DATE '2020-01-01', 'train', 'test') AS split,
           bool_or(chart_rank BETWEEN 1 AND 10) AS top_ten, {expand_template("@", UNIT_MEASURES)}
    FROM ({_ENRICHED}) WHERE {expand_template("@ IS NOT NULL", UNIT_MEASURES, " AND ")} GROUP BY ALL
"""

OUTPUTS_PER_ARTIST = f"""
    SELECT name, {expand_template("coalesce(@, 0) AS @", ["chart_entries", "tracks", "matched_tracks", "track_tags"])},
           exported_rows, exported_with_plays
    FROM (
        SELECT artist_main AS name, count(*) AS exported_rows, count(play_count) AS exported_with_plays
        FROM ({FINAL_DATASET}) GROUP BY ALL
    ) LEFT JOIN (SELECT artist_name AS name, count(*) AS chart_entries FROM ({CHART_ENTRIES}) GROUP BY ALL) USING (name)
    LEFT JOIN (SELECT artist_name AS name, count(*) AS track_tags FROM ({TRACK_TAGS}) GROUP BY ALL) USING (name)
    LEFT JOIN (
        SELECT artist_name AS name, count(*) AS tracks,
               count(*) FILTER (audio_match_type != 'no_match') AS matched_tracks
        FROM ({TRACKS}) GROUP BY ALL
    ) USING (name)
"""
