"""DuckDB reference SQL for the expected results of the smoke tests in `drills`."""

from millrace.queries.common_sql import parse_date, expand_template
from millrace.queries.epidemic_sql import DATED_REPORTS

WRITE_OUTCOMES = f"""
    SELECT outcome.* FROM (
        SELECT count(*) FILTER ({parse_date("chart_date")} < DATE '2020-01-01') AS old, count(*) - old AS recent
        FROM chart_rows
    ), LATERAL (VALUES
        (1, 'success', 0, true, 0), (2, 'success', old, true, old), (3, 'skipped', 0, true, old),
        (4, 'success', recent, true, old + recent), (5, 'failed', 0, true, old + recent),
        (6, 'success', recent, true, IF(recent > 0, recent, old)), (7, 'success', 0, true, IF(recent > 0, recent, old)),
        (8, 'success', 0, true, 0), (9, 'success', 0, false, NULL), (10, 'failed', 0, false, NULL)
    ) outcome(step_no, status, rows_written, table_exists, table_rows)
"""

STEP_OUTCOMES = f"""
    WITH dated AS (
        SELECT * EXCLUDE (line_no) REPLACE ({expand_template("IF(@ > confirmed, confirmed, @) AS @", ["deaths", "recovered"])})
        FROM {DATED_REPORTS} WHERE report_date IS NOT NULL
    )
    SELECT outcome.*, 'partial_success' AS run_status
    FROM (SELECT count(*) AS raw FROM case_reports), (SELECT count(*) AS kept FROM dated),
         (SELECT count(*) AS different FROM (SELECT DISTINCT * FROM dated)),
         LATERAL (VALUES
             (1, 'validator', 'success', raw, raw), (2, 'broken', 'failed', raw, raw),
             (3, 'drop_undated', 'success', raw, kept), (4, 'cleaner', 'success', kept, different)
         ) outcome(step_no, step_name, status, rows_in, rows_out)
"""
