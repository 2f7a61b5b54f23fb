"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from __future__ import annotations

from millrace.queries.common_sql import qualify_first_per_key
from millrace.queries.epidemic_sql import DATED_REPORTS, with_features
from millrace.queries.matching_sql import TRACK_MATCHES
from millrace.queries.music_sql import TRANSFORMED_CHARTS
from millrace.queries.quality_sql import VIOLATION_COUNTS

_FROM_VALID_REPORTS = (
    f"FROM {DATED_REPORTS} WHERE country IS NOT NULL AND report_date IS NOT NULL"
)

CLEAN_CHARTS = f"SELECT * EXCLUDE (line_no) FROM ({TRANSFORMED_CHARTS})"

MATCHED_TRACKS = f"""
    SELECT m.*, min(chart_date) AS first_date, max(chart_date) AS last_date, min(chart_rank) AS best_rank
    FROM ({TRACK_MATCHES}) m JOIN ({TRANSFORMED_CHARTS}) USING (title, artist_main) GROUP BY ALL
"""

LATEST_CASES = f"""
    SELECT country, province, report_date, line_no, confirmed, deaths, recovered,
           1e6 * confirmed / nullif(population, 0) AS cases_per_million,
           1e2 * deaths / nullif(confirmed, 0) AS mortality_rate
    {_FROM_VALID_REPORTS} AND confirmed IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country, province ORDER BY report_date DESC, last_update DESC NULLS LAST, line_no DESC
    ) = 1
"""

CASE_TRENDS = f"""
    SELECT country, province, report_date, confirmed, new_cases, doubling_time, confirmed_7d_ma
    FROM ({with_features(f"(SELECT * {_FROM_VALID_REPORTS} {qualify_first_per_key('country', 'province', 'report_date')})")})
"""

VIOLATIONS_PER_DAY = f"""
    SELECT last_update::DATE AS update_day, count(*) AS reports, {VIOLATION_COUNTS} FROM case_reports GROUP BY 1
"""
