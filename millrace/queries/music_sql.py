"""DuckDB SQL that defines the expected results of music queries that need no audio catalog. Serial IDs are omitted."""

from __future__ import annotations

from millrace.queries.common_sql import (
    WHITESPACE_PATTERN,
    parse_date,
    expand_template,
    deduplicate_rows,
    qualify_first_per_key,
    round_and_cast,
    normalise_text,
    rounded_quotient,
    strip_whitespace,
)

_FEATURING_PATTERN = rf"(?:feat\.?|featuring\.?|ft\.?|with){WHITESPACE_PATTERN}"


def split_credit(credit: str) -> tuple[str, str]:
    """Return SQL expressions for the main and featured artists in an artist credit."""
    trimmed = strip_whitespace(credit)
    pattern = rf"'(?is)^(.*?[^\pL\pN_]){_FEATURING_PATTERN}(.*)$'"
    has_featured = f"regexp_matches({trimmed}, {pattern}) AND NOT regexp_matches({trimmed}, '(?i)^{_FEATURING_PATTERN}')"
    main, featured = (
        strip_whitespace(f"regexp_extract({trimmed}, {pattern}, {group})")
        for group in (1, 2)
    )
    return (
        f"IF({has_featured}, {main}, {trimmed})",
        f"IF({has_featured}, {featured}, NULL)",
    )


MAIN_ARTIST, _GUESTS = split_credit("artist")

ARTIST_CREDITS = f"""
    SELECT artist, {MAIN_ARTIST} AS artist_main, {_GUESTS} AS artist_feat
    FROM (SELECT DISTINCT artist FROM chart_rows WHERE artist IS NOT NULL)
"""

TRANSFORMED_CHARTS = f"""
    SELECT line_no, chart_name, chart_date, chart_rank, {strip_whitespace("title")} AS title, artist, artist_main, artist_feat,
           weeks_on_chart, peak_position, last_week_rank, coalesce(is_new, false) AS is_new,
           chart_rank::BIGINT - nullif(last_week_rank, 0) AS chart_velocity,
           {rounded_quotient("weeks_on_chart", "peak_position", 4, half_even=True)} AS longevity_score,
           {rounded_quotient("peak_position", "chart_rank", 4, half_even=True)} AS peak_ratio,
           (year(chart_date) // 10 * 10)::INT AS decade
    FROM (SELECT * REPLACE ({parse_date("chart_date")} AS chart_date) FROM ({deduplicate_rows("chart_rows")})) c
    JOIN ({ARTIST_CREDITS}) USING (artist)
    WHERE chart_date IS NOT NULL AND chart_rank IS NOT NULL AND c.title IS NOT NULL
"""

_LOG_COUNT = "ln(1 + greatest(@, 0)::DOUBLE)"
_NORMALISED_LOG_COUNT = (
    f"{_LOG_COUNT} / coalesce(nullif(max({_LOG_COUNT}) OVER (), 0), 1)"
)

TRANSFORMED_TRACKS = f"""
    SELECT * REPLACE ({expand_template(strip_whitespace("@") + " AS @", ["title", "artist"])}),
           {rounded_quotient("play_count", "listeners", 2, half_even=True)} AS plays_per_listener,
           round_even(100 * (0.6 * {expand_template(_NORMALISED_LOG_COUNT, ["play_count"])} + 0.4 * {expand_template(_NORMALISED_LOG_COUNT, ["listeners"])}), 2)
               AS popularity_score
    FROM ({deduplicate_rows("track_lookups")}) WHERE play_count IS NOT NULL OR listeners IS NOT NULL
"""

ARTISTS = f"SELECT DISTINCT artist_main AS name, lower(artist_main) AS name_clean FROM ({TRANSFORMED_CHARTS})"

_SMALLINT_CAST = "TRY_CAST(@ AS SMALLINT) AS @"

CHART_ENTRIES = f"""
    SELECT chart_name, title, artist_main AS artist_name, chart_date,
           {expand_template(_SMALLINT_CAST, ["chart_rank", "peak_position", "weeks_on_chart", "last_week_rank"])}, is_new,
           {expand_template(_SMALLINT_CAST, ["chart_velocity"])},
           {expand_template(round_and_cast("@", "DECIMAL(8,4)") + " AS @", ["longevity_score", "peak_ratio"])}, {expand_template(_SMALLINT_CAST, ["decade"])}
    FROM ({TRANSFORMED_CHARTS}) c WHERE c.chart_rank BETWEEN -32768 AND 32767
    {qualify_first_per_key("chart_name", "title", "artist_main", "chart_date")}
"""

TRACK_TAGS = f"""
    SELECT DISTINCT title, artist AS artist_name, {strip_whitespace("piece")} AS tag_name
    FROM (SELECT title, artist, unnest(string_split(tags, ',')) AS piece FROM ({TRANSFORMED_TRACKS}))
    WHERE title IS NOT NULL AND artist IS NOT NULL AND tag_name != ''
"""

DEDUPLICATED_LOOKUPS = f"""
    SELECT * FROM ({TRANSFORMED_TRACKS}) WHERE title IS NOT NULL AND artist IS NOT NULL {qualify_first_per_key("title", "artist")}
"""

_LOADS = {
    "artists": (TRANSFORMED_CHARTS, ARTISTS),
    "tracks": (TRANSFORMED_TRACKS, DEDUPLICATED_LOOKUPS),
    "chart_entries": (TRANSFORMED_CHARTS, CHART_ENTRIES),
    "track_tags": (TRANSFORMED_TRACKS, TRACK_TAGS),
}

MUSIC_LOAD_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, {load_order} AS load_order,
           IF(table_name = 'track_tags' AND rows_loaded = 0, 'skipped', 'success') AS status, rows_read, rows_loaded
    FROM (SELECT count(*) AS rows_read FROM ({source})), (SELECT count(*) AS rows_loaded FROM ({loaded_sql}))
    """
    for load_order, (table, (source, loaded_sql)) in enumerate(_LOADS.items(), start=1)
)

TRACK_IDS = f"""
    SELECT row_number() OVER (ORDER BY load_no, line_no) AS track_id, title, artist_main AS artist_name, load_no
    FROM (
        SELECT *, IF(chart_date < DATE '2020-01-01', 1, 2) AS load_no FROM ({TRANSFORMED_CHARTS})
        QUALIFY row_number() OVER (PARTITION BY title, artist_main ORDER BY load_no, line_no) = 1
    )
"""

MISSING_WEEKS = f"""
    SELECT chart_name, week::DATE AS chart_date
    FROM (SELECT DISTINCT chart_name FROM chart_rows),
         generate_series(DATE '2015-01-03', DATE '2025-01-01', INTERVAL 7 DAY) weeks(week)
    EXCEPT SELECT chart_name, {parse_date("chart_date")} FROM chart_rows
"""

WEEKS_PER_CHART = f"""
    SELECT chart_name, 522 AS weeks_attempted, (522 - count(chart_date))::INT AS weeks_fetched,
           count(chart_date)::INT AS weeks_failed
    FROM (SELECT DISTINCT chart_name FROM chart_rows) LEFT JOIN ({MISSING_WEEKS}) USING (chart_name) GROUP BY chart_name
"""

LOOKUP_LIST = """
    SELECT title, artist, first_line_no, coalesce(status, 'pending') AS status
    FROM (SELECT title, artist, min(line_no) AS first_line_no FROM chart_rows GROUP BY ALL)
    LEFT JOIN (SELECT title, artist, IF(bool_or(was_found), 'found', 'not_found') AS status
               FROM track_lookups GROUP BY ALL) USING (title, artist)
    WHERE title IS NOT NULL AND artist IS NOT NULL
"""

WRONG_LAST_WEEK_RANKS = f"""
    WITH entries AS MATERIALIZED ({CHART_ENTRIES})
    SELECT e.chart_name, e.chart_date, e.title, e.artist_name,
           nullif(e.last_week_rank, 0)::INT AS stated_rank, p.chart_rank::INT AS actual_rank,
           CASE WHEN actual_rank IS NULL THEN 'not_listed' WHEN stated_rank IS NULL THEN 'not_stated'
                ELSE 'other_rank' END AS problem
    FROM entries e LEFT JOIN entries p
      ON (p.chart_name, p.title, p.artist_name, p.chart_date) = (e.chart_name, e.title, e.artist_name, e.chart_date - 7)
    WHERE stated_rank IS DISTINCT FROM actual_rank
      AND EXISTS (SELECT 1 FROM entries w WHERE w.chart_name = e.chart_name AND w.chart_date = e.chart_date - 7)
"""

ARTIST_CAREERS = f"""
    SELECT artist_name, count(*) AS entries, count(DISTINCT title) AS titles, count(DISTINCT chart_date) AS weeks,
           count(*) FILTER (chart_rank = 1) AS number_one_entries,
           (min(chart_rank) FILTER (chart_rank >= 1))::INT AS best_rank,
           min(chart_date) AS first_date, max(chart_date) AS last_date, avg(chart_velocity) AS mean_velocity,
           first(title ORDER BY title_entries DESC, title) AS top_title
    FROM (SELECT *, count(*) OVER (PARTITION BY artist_name, title) AS title_entries FROM ({CHART_ENTRIES}))
    GROUP BY artist_name
"""

TAG_COMPARISON = f"""
    SELECT tag_name, count(*) AS tracks, count(DISTINCT artist_name) AS artists, sum(play_count)::BIGINT AS total_plays,
           avg(popularity_score) AS mean_popularity,
           first(g.title ORDER BY popularity_score DESC, line_no) AS top_title,
           first(artist_name ORDER BY popularity_score DESC, line_no) AS top_artist
    FROM ({TRACK_TAGS}) g JOIN ({DEDUPLICATED_LOOKUPS}) t ON g.title = t.title AND artist_name = artist GROUP BY tag_name
"""


def connected_components(nodes: str, edges: str) -> str:
    """Label each `node` with its component's smallest node (`root`) and size. `edges` must include both directions."""
    return f"""
        WITH RECURSIVE reach(node, root) AS (
            SELECT node, node FROM {nodes}
            UNION SELECT b, root FROM reach JOIN {edges} ON a = node WHERE root < b
        )
        SELECT node, min(root) AS root, count(*) OVER (PARTITION BY min(root)) AS members FROM reach GROUP BY node
    """


COLLABORATION_GROUPS = f"""
    WITH roles AS MATERIALIZED (
        SELECT DISTINCT {normalise_text("artist_main")} AS a, {normalise_text("artist_feat")} AS b FROM ({TRANSFORMED_CHARTS})
    ), both_ways AS (SELECT a, b FROM roles UNION SELECT b, a FROM roles),
    nodes AS (SELECT DISTINCT a AS node FROM both_ways WHERE a != ''),
    links AS MATERIALIZED (SELECT * FROM both_ways WHERE a != '' AND b != '' AND a != b)
    SELECT node AS artist_key, (SELECT count(*) FROM links WHERE a = node) AS collaborators,
           root AS group_key, members AS group_size
    FROM ({connected_components("nodes", "links")})
"""
