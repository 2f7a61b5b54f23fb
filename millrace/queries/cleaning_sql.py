"""DuckDB reference SQL for the cleaning queries."""

from __future__ import annotations

from millrace.queries.common_sql import (
    clip_to_fences,
    parse_date,
    expand_template,
    deduplicate_rows,
    interpolate_column,
    parse_number,
)
from millrace.queries.epidemic_sql import CASE_NUMBERS, DATED_REPORTS, FINITE_REPORTS
from millrace.queries.matching_sql import FINITE_CATALOG, MEASURES

_AUDIO_NUMERIC_COLUMNS = [*MEASURES, "duration_ms"]
_AUDIO_SOURCE = (
    f"(SELECT * REPLACE (duration_ms::DOUBLE AS duration_ms) FROM {FINITE_CATALOG})"
)
_VACCINATION_COUNTS = [
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
    "daily_vaccinations",
]


def unpivot_cells(table_name: str, source_sql: str | None = None) -> str:
    """Return SQL that unpivots a table to one row per cell: line number, column name, column type and string value."""
    return f"""
        SELECT '{table_name}' AS table_name, column_name, column_type, line, cell
        FROM (DESCRIBE SELECT * FROM {table_name}) LEFT JOIN (
            FROM (SELECT line_no AS line, COLUMNS(*)::VARCHAR FROM {source_sql or table_name})
            UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line))))
        ) USING (column_name)
    """


INTERPOLATED_COUNTS = f"""
    SELECT line_no, {expand_template(interpolate_column("@") + " AS @", ["confirmed", "deaths", "recovered", *CASE_NUMBERS[-2:]])}
    FROM (SELECT *, row_number() OVER (ORDER BY line_no) AS place FROM {FINITE_REPORTS})
"""

FORWARD_FILLED_DATES = f"""
    SELECT line_no, {expand_template("last_value(@ IGNORE NULLS) OVER (ORDER BY line_no) AS @", ["report_date", "last_update"])}
    FROM {DATED_REPORTS}
"""

MEAN_FILLED_CATALOG = f"""
    SELECT line_no, {expand_template("coalesce(@, 'Unknown') AS @", ["track_name", "artists"])},
           {expand_template("coalesce(@, avg(@) OVER ()) AS @", _AUDIO_NUMERIC_COLUMNS)}
    FROM {_AUDIO_SOURCE}
"""

MEDIAN_FILLED_COUNTS = f"""
    SELECT line_no, {expand_template("coalesce(@::DOUBLE, median(@::DOUBLE) OVER ()) AS @", CASE_NUMBERS)} FROM {FINITE_REPORTS}
"""

_MODE = "(SELECT @ FROM testing_reports WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"

MODE_FILLED_CATEGORIES = f"""
    SELECT line_no, {expand_template(f"coalesce(@, {_MODE}, 'Unknown') AS @", ["country_code", "province", "test_units"])}
    FROM testing_reports
"""

COMPLETE_VACCINATION_REPORTS = f"""
    SELECT * FROM (
        SELECT line_no, country, province, {parse_date("report_date")} AS report_date,
               {expand_template(parse_number("@") + " AS @", _VACCINATION_COUNTS)}
        FROM vaccination_reports
    ) WHERE {expand_template("@ IS NOT NULL", _VACCINATION_COUNTS, " AND ")}
"""

SPARSE_COLUMNS = f"""
    SELECT table_name, column_name, count(line) - count(cell) AS null_rows,
           null_rows / nullif(count(line), 0) AS null_share, coalesce(null_share > 0.5, false) AS dropped
    FROM ({unpivot_cells("case_reports", FINITE_REPORTS)} UNION ALL {unpivot_cells("testing_reports")}) GROUP BY table_name, column_name
"""

INFERRED_TYPES = f"""
    SELECT table_name, column_name, count(cell) AS non_null, count({parse_date("cell")}) AS date_values,
           count({parse_number("cell")}) AS number_values,
           CASE non_null WHEN 0 THEN 'string' WHEN date_values THEN 'date' WHEN number_values THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM ({expand_template(unpivot_cells("@"), ["testing_reports", "vaccination_reports", "country_facts"], " UNION ALL ")})
    WHERE column_type = 'VARCHAR' GROUP BY table_name, column_name
"""

_CELL_SERIES = "PARTITION BY column_name, country_code, province"

CLEANED_TESTING_CELLS = f"""
    WITH raw AS (
        SELECT column_name, line, cell, {parse_date("cell")} AS as_day, {parse_number("cell")} AS as_number
        FROM ({unpivot_cells("testing_reports")}) WHERE column_name != 'line_no'
    ), kinds AS (
        SELECT column_name,
               CASE WHEN column_name = 'report_date' THEN 'date' WHEN count(cell) = 0 THEN 'string'
                    WHEN count(as_day) = count(cell) THEN 'date' WHEN count(as_number) = count(cell) THEN 'double'
                    ELSE 'string' END AS column_type,
               regexp_matches(column_name, 'date|dt|time') OR list_avg(
                   (list((as_day IS NOT NULL)::INT ORDER BY line) FILTER (cell IS NOT NULL))[:5]
               ) >= 0.8 AS holds_dates
        FROM raw GROUP BY column_name
    ), kept AS (
        SELECT line_no, country_code, province, row_number() OVER (
            PARTITION BY country_code, province ORDER BY {parse_date("report_date")} NULLS LAST, line_no
        ) AS place
        FROM ({deduplicate_rows("testing_reports")})
    ), filled AS (
        SELECT *, IF(column_type = 'double', {interpolate_column("as_number", _CELL_SERIES)}, NULL) AS amount,
               CASE WHEN column_name = 'report_date' THEN as_day WHEN column_type = 'date'
                    THEN last_value(as_day IGNORE NULLS) OVER ({_CELL_SERIES} ORDER BY place) END AS date_value,
               IF(column_type = 'string', coalesce(cell, 'Unknown'), NULL) AS text_value
        FROM kept JOIN (SELECT DISTINCT * FROM raw) ON line = line_no JOIN kinds USING (column_name)
    ), fenced AS (
        SELECT column_name, quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3 FROM filled
        GROUP BY column_name HAVING 2 * (count(amount) + count(date_value) + count(text_value)) >= count(*)
    )
    SELECT line_no, column_name, column_type,
           IF(amount IS NULL, NULL, least(greatest(amount, q1 - 1.5 * (q3 - q1)), q3 + 1.5 * (q3 - q1))) number_value,
           date_value, text_value, IF(holds_dates, cell IS NOT NULL AND as_day IS NULL, NULL) AS bad_date
    FROM filled JOIN fenced USING (column_name)
"""

CLIPPED_MEASURES = f"SELECT line_no, {expand_template(clip_to_fences('@') + ' AS @', _AUDIO_NUMERIC_COLUMNS)} FROM {_AUDIO_SOURCE}"

_IS_ZSCORE_OUTLIER = "coalesce(abs(@ - avg(@) OVER ()) > 3 * stddev_pop(@) OVER () AND min(@) OVER () < max(@) OVER (), false)"

MEASURES_WITHOUT_OUTLIERS = f"""
    SELECT line_no, {expand_template("IF(far_@, NULL, @) AS @", _AUDIO_NUMERIC_COLUMNS)},
           {expand_template("far_@::INT", _AUDIO_NUMERIC_COLUMNS, " + ")} AS outliers
    FROM (SELECT *, {expand_template(_IS_ZSCORE_OUTLIER + " AS far_@", _AUDIO_NUMERIC_COLUMNS)} FROM {_AUDIO_SOURCE})
"""
