"""DuckDB reference queries for the profiles and data quality checks."""

from __future__ import annotations

from millrace.queries.cleaning_sql import unpivot_cells
from millrace.queries.common_sql import (
    parse_date,
    expand_template,
    round_and_cast,
    parse_number,
)
from millrace.queries.epidemic_sql import (
    CLEANED_CASES,
    SOURCES_WITH_COUNTRY_CODE,
    COUNTRIES,
    FACT_TABLES,
    FINITE_REPORTS,
)
from millrace.queries.matching_sql import FINITE_CATALOG
from millrace.queries.music_sql import TRANSFORMED_CHARTS, TRANSFORMED_TRACKS

_UNION_ALL = " UNION ALL "
_RAW_SOURCES = {
    "case_reports": FINITE_REPORTS,
    "audio_catalog": FINITE_CATALOG,
    **{
        name: name
        for name in (
            "case_wide",
            "vaccination_reports",
            "testing_reports",
            "chart_rows",
            "track_lookups",
        )
    },
}

VALIDATION_RULES = {
    "bad_dates": f"report_date IS NOT NULL AND {parse_date('report_date')} IS NULL",
    "missing_critical": "country IS NULL OR report_date IS NULL",
    "negative_rows": "confirmed < 0 OR deaths < 0 OR population < 0",
    "deaths_exceed_cases": "deaths > confirmed",
    "recovered_exceed_cases": "recovered > confirmed",
    "active_cases_mismatch": "abs(confirmed::HUGEINT - deaths - recovered - active) > 1",
    "unrealistic_population": "population NOT BETWEEN 1000 AND 1500000000",
}
VIOLATION_COUNTS = ", ".join(
    f"count(*) FILTER ({condition}) AS {rule}"
    for rule, condition in VALIDATION_RULES.items()
)

ISSUES_PER_RULE = f"""
    WITH counts AS (
        SELECT {VIOLATION_COUNTS},
               {expand_template("count(*) FILTER (@ < 0)", ["confirmed", "deaths", "population"], " + ")} AS negative,
               count(*) - count(DISTINCT (country, province, {parse_date("report_date")})) AS uniqueness,
               (SELECT count(*) FROM {FINITE_REPORTS} WHERE COLUMNS(* EXCLUDE (line_no)) IS NULL) AS blank
        FROM case_reports
    ), rules AS (
        FROM (
            SELECT bad_dates AS date_format, unrealistic_population, negative + unrealistic_population AS numeric_range,
                   blank + missing_critical AS completeness, uniqueness, deaths_exceed_cases, recovered_exceed_cases,
                   active_cases_mismatch
            FROM counts
        ) UNPIVOT (issues FOR rule IN (COLUMNS(*)))
    )
    SELECT rule, issues FROM rules UNION ALL SELECT 'total', sum(issues)::BIGINT FROM rules
"""


def _build_profile_sql(relation: str, counted: str = "true") -> str:
    """Build SQL that profiles a table over the data columns whose non-null count (`known`) satisfies `counted`."""
    return f"""
        WITH data AS MATERIALIZED (SELECT * EXCLUDE (line_no) FROM {relation}),
             size AS (SELECT count(*) AS total_rows FROM data)
        SELECT total_rows, count(*)::INT AS total_columns, sum(total_rows - known)::BIGINT AS missing_cells,
               100 * missing_cells / nullif(total_rows * total_columns, 0) AS missing_pct,
               total_rows - any_value(different) AS duplicate_rows,
               100 * duplicate_rows / nullif(total_rows, 0) AS duplicate_pct,
               (count(*) FILTER (known < total_rows))::INT AS columns_with_nulls,
               100 * columns_with_nulls / total_columns AS columns_with_nulls_pct
        FROM (SELECT count(COLUMNS(*)) FROM data) UNPIVOT (known FOR name IN (COLUMNS(*))), size,
             (SELECT count(*) AS different FROM (SELECT DISTINCT * FROM data))
        WHERE {counted} GROUP BY total_rows
    """


TABLE_PROFILES = _UNION_ALL.join(
    f"SELECT '{name}' AS table_name, * FROM ({_build_profile_sql(relation)})"
    for name, relation in _RAW_SOURCES.items()
)

_CLEANED_PROFILES = {
    "case_reports": _build_profile_sql(
        f"({CLEANED_CASES})", counted="known > 0 OR total_rows = 0"
    ),
    "chart_rows": _build_profile_sql(f"({TRANSFORMED_CHARTS})"),
    "track_lookups": _build_profile_sql(f"({TRANSFORMED_TRACKS})"),
}

PROFILE_CHANGES = _UNION_ALL.join(f"""
    SELECT '{name}' AS table_name, b.total_rows AS rows_before, a.total_rows AS rows_after,
           b.total_columns AS columns_before, a.total_columns AS columns_after,
           b.missing_cells AS missing_before, a.missing_cells AS missing_after,
           b.duplicate_rows AS duplicates_before, a.duplicate_rows AS duplicates_after
    FROM ({_build_profile_sql(_RAW_SOURCES[name])}) b, ({cleaned_profile_sql}) a
    """ for name, cleaned_profile_sql in _CLEANED_PROFILES.items())

EXACT_COLUMN_PROFILES = f"""
    SELECT table_name, column_name, count(line) AS total_rows, count(line) - count(cell) AS null_rows,
           count(DISTINCT cell) AS distinct_values
    FROM ({_UNION_ALL.join(unpivot_cells(name, _RAW_SOURCES[name]) for name in ("case_reports", "chart_rows", "audio_catalog"))}) GROUP BY ALL
"""

DATE_COLUMNS = f"""
    SELECT table_name, column_name, regexp_matches(lower(column_name), 'date|dt|time') AS by_name,
           coalesce(avg(parses::INT) FILTER (place <= 5 AND cell IS NOT NULL) >= 0.8, false) AS by_sample,
           by_name OR by_sample AS is_date, IF(is_date, count(cell) FILTER (NOT parses), NULL) AS bad_dates
    FROM (
        SELECT *, {parse_date("cell")} IS NOT NULL AS parses,
               row_number() OVER (PARTITION BY table_name, column_name ORDER BY cell IS NULL, line) AS place
        FROM ({expand_template(unpivot_cells("@"), ["case_reports", "testing_reports", "chart_rows"], _UNION_ALL)}) WHERE column_type = 'VARCHAR'
    ) GROUP BY table_name, column_name
"""

_REQUIRED_COLUMNS = {
    **{
        table: (relation, ["country_code", "report_date"])
        for table, relation in SOURCES_WITH_COUNTRY_CODE.items()
    },
    "chart_entries": (
        f"(SELECT * REPLACE ({parse_date('chart_date')} AS chart_date), artist AS artist_name FROM chart_rows)",
        ["title", "artist_name", "chart_date", "chart_rank"],
    ),
    "tracks": (
        "(SELECT *, artist AS artist_name FROM track_lookups)",
        ["title", "artist_name"],
    ),
}

MISSING_REQUIRED_VALUES = _UNION_ALL.join(
    f"""
    SELECT '{table}' AS target_table, '{column}' AS column_name, count(*) AS rows_checked,
           count(*) - count({column}) AS null_rows, min(line_no) FILTER ({column} IS NULL) AS first_line_no
    FROM {relation}
    """
    for table, (relation, columns) in _REQUIRED_COLUMNS.items()
    for column in columns
)

DUPLICATE_KEYS = _UNION_ALL.join(f"""
    SELECT '{table}' AS target_table, country_code, report_date, count(*) AS copies,
           count(DISTINCT [province]) AS provinces, min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM {relation} WHERE country_code IS NOT NULL AND report_date IS NOT NULL GROUP BY ALL HAVING copies > 1
    """ for table, relation in SOURCES_WITH_COUNTRY_CODE.items())

REJECTED_ROWS = _UNION_ALL.join(f"""
    SELECT '{table}' AS target_table, line_no,
           IF(length(country_code) <= 3, 'report_date', 'country_code') AS rejected_for
    FROM {relation} WHERE country_code IS NULL OR length(country_code) > 3 OR report_date IS NULL
    """ for table, relation in SOURCES_WITH_COUNTRY_CODE.items())

ORPHAN_CODES = _UNION_ALL.join(f"""
    SELECT '{table}' AS target_table, country_code, count(*) AS orphan_rows, min(report_date) AS first_date,
           max(report_date) AS last_date
    FROM ({fact_sql}) ANTI JOIN ({COUNTRIES}) USING (country_code) GROUP BY ALL
    """ for table, fact_sql in FACT_TABLES.items())

_VACCINATION_COLUMNS = [
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
]
_DECLARED_TYPES = {
    "case_reports": {
        "iso_code": "CODE",
        **dict.fromkeys(["confirmed", "deaths", "recovered", "active"], "INT"),
    },
    "vaccination_reports": {
        **dict.fromkeys([*_VACCINATION_COLUMNS, "daily_vaccinations"], "BIGINT"),
        **{f"{name}_per_hundred": "DECIMAL(6,2)" for name in _VACCINATION_COLUMNS},
    },
    "testing_reports": {
        "country_code": "CODE",
        **dict.fromkeys(["total_tests", "new_tests"], "BIGINT"),
        **dict.fromkeys(
            ["total_tests_per_thousand", "new_tests_per_thousand"], "DECIMAL(8,3)"
        ),
        "tests_per_case": "DECIMAL(8,2)",
        "positive_rate": "DECIMAL(5,4)",
    },
}


def _build_type_violations_sql(table: str, column: str, declared_type: str) -> str:
    value = parse_number(f"{column}::VARCHAR")
    violation = "overflow"
    condition = (
        f"{value} IS NOT NULL AND {round_and_cast(value, declared_type)} IS NULL"
    )
    if declared_type == "CODE":
        violation = "too_long"
        condition = f"length({column}) > 3"
    return f"""
        SELECT DISTINCT '{table}' AS source_table, line_no, '{column}' AS column_name, {column}::VARCHAR AS raw_value,
               '{violation}' AS problem
        FROM {table} WHERE {condition}
    """


TYPE_VIOLATIONS = _UNION_ALL.join(
    _build_type_violations_sql(table, *column_spec)
    for table, column_types in _DECLARED_TYPES.items()
    for column_spec in column_types.items()
)
