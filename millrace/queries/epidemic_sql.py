"""DuckDB SQL that defines the expected results of the epidemic queries."""

from __future__ import annotations

from collections.abc import Callable

from millrace.queries.common_sql import (
    clip_to_fences,
    parse_date,
    expand_template,
    finite_or_null,
    deduplicate_rows,
    qualify_first_per_key,
    round_and_cast,
    interpolate_column,
    normalise_text,
    parse_number,
    rounded_quotient,
    similarity_join,
    sort_tokens,
)

CASE_NUMBERS = [
    "confirmed",
    "deaths",
    "recovered",
    "active",
    "population",
    "icu_patients",
    "excess_mortality",
]
FINITE_REPORTS = f"(SELECT * REPLACE ({finite_or_null('excess_mortality')} AS excess_mortality) FROM case_reports)"
DATED_REPORTS = f"(SELECT * REPLACE ({parse_date('report_date')} AS report_date) FROM {FINITE_REPORTS})"

_AREA_PARTITION = "PARTITION BY country, province"
_SERIES_WINDOW = (
    f"WINDOW series AS ({_AREA_PARTITION} ORDER BY report_date NULLS LAST, line_no)"
)
_CUTOFF = "TIMESTAMP '2021-07-01 00:00:00'"


def _moving_average(column: str) -> str:
    return f"IF(country IS NULL, NULL, avg({column}) OVER (series ROWS 6 PRECEDING)) AS {column}_7d_ma"


def with_features(reports: str) -> str:
    """Build a query that adds the nine default features to reports with parsed dates."""
    previous = "IF(country IS NULL, NULL, lag(confirmed) OVER series)"
    return f"""
        SELECT *, 1e6 * confirmed / nullif(population, 0) AS cases_per_million,
               1e6 * deaths / nullif(population, 0) AS deaths_per_million,
               1e2 * deaths / nullif(confirmed, 0) AS mortality_rate,
               1e2 * recovered / nullif(confirmed, 0) AS recovery_rate,
               IF({previous} > 0 AND confirmed > {previous}, ln(2) / ln(confirmed / {previous}), NULL) AS doubling_time,
               greatest(confirmed - {previous}, 0)::DOUBLE AS new_cases,
               {_moving_average("confirmed")}, {_moving_average("deaths")}, {_moving_average("recovered")}
        FROM {reports} {_SERIES_WINDOW}
    """


def _null_if_sparse(expr: str, column: str) -> str:
    return (
        f"IF(2 * count({column}) OVER () < count(*) OVER (), NULL, {expr}) AS {column}"
    )


CLEANED_CASES = f"""
    WITH dated AS (
        SELECT * REPLACE ({parse_date("report_date")} AS report_date) FROM ({deduplicate_rows(FINITE_REPORTS)})
    ), placed AS (
        SELECT *, row_number() OVER series AS place FROM dated {_SERIES_WINDOW}
    ), filled AS (
        SELECT * REPLACE (
            {expand_template(interpolate_column("@", _AREA_PARTITION) + " AS @", CASE_NUMBERS)},
            last_value(last_update IGNORE NULLS) OVER ({_AREA_PARTITION} ORDER BY place) AS last_update
        ) FROM placed
    )
    SELECT line_no, {expand_template("coalesce(@, 'Unknown') AS @", ["country", "province", "iso_code"])},
           {_null_if_sparse("report_date", "report_date")}, {expand_template(_null_if_sparse(clip_to_fences("@"), "@"), CASE_NUMBERS)},
           {_null_if_sparse("last_update", "last_update")}, coalesce(remark, 'Unknown') AS remark
    FROM filled
"""

_CAPPED_COUNTS = expand_template(
    "IF(@ > confirmed, confirmed, @) AS @", ["deaths", "recovered"]
)

_TREND_COLUMNS = ["doubling_time", "confirmed_7d_ma", "deaths_7d_ma", "recovered_7d_ma"]

TRANSFORMED_CASES = f"""
    SELECT * EXCLUDE (icu_patients, excess_mortality, last_update, remark) REPLACE (
        {_CAPPED_COUNTS}, {expand_template("IF(count(report_date) OVER () > 0, @, NULL) AS @", _TREND_COLUMNS)},
        IF(count(report_date) OVER () > 0 AND count(confirmed) OVER () > 0, new_cases, NULL) AS new_cases
    )
    FROM ({with_features(f"({CLEANED_CASES})")})
"""

CASE_FEATURES = f"""
    SELECT * EXCLUDE (iso_code, {expand_template("@", CASE_NUMBERS)}, last_update, remark) FROM ({with_features(DATED_REPORTS)})
"""

OUTCOME_FEATURES = f"""
    SELECT line_no, country, province, report_date, active_cases,
           1e2 * deaths / nullif(recovered + deaths, 0) AS case_fatality_rate, {_moving_average("active_cases")}
    FROM (SELECT *, (confirmed - recovered - deaths)::DOUBLE AS active_cases FROM {DATED_REPORTS}) {_SERIES_WINDOW}
"""

CORRECTED_CASES = f"""
    SELECT line_no, country, province, report_date, confirmed, {_CAPPED_COUNTS},
           coalesce(r.deaths > confirmed OR r.recovered > confirmed, false) AS corrected
    FROM {DATED_REPORTS} r
"""


def filter_valid_facts(reports: str) -> str:
    """Build a query for the reports whose `country_code` and parsed date pass load validation."""
    return f"SELECT * FROM {reports} WHERE length(country_code) <= 3 AND report_date IS NOT NULL"


def _deduplicate_facts(reports: str) -> str:
    return f"({filter_valid_facts(reports)} {qualify_first_per_key('country_code', 'report_date')})"


def _exact_rate(numerator: str) -> str:
    return round_and_cast(
        f"IF(confirmed > 0, {rounded_quotient(numerator, 'confirmed', 4, half_even=False)}, NULL)",
        "DECIMAL(5,4)",
    )


def _parse_numeric_columns(column_type: str, *columns: str) -> str:
    return expand_template(
        round_and_cast(parse_number("@"), column_type) + " AS @", columns
    )


_COUNTS = f"""{round_and_cast("confirmed", "INT")} AS confirmed_cases, {round_and_cast("r.deaths", "INT")} AS deaths,
    {round_and_cast("recovered", "INT")} AS recoveries"""
_RATES = f"{_exact_rate('r.deaths')} AS mortality_rate, {_exact_rate('recovered')} AS recovery_rate"


def _case_facts(reports: str) -> str:
    return f"""
        SELECT country_code, report_date, {_COUNTS}, {round_and_cast("active", "INT")} AS active_cases, {_RATES}
        FROM {_deduplicate_facts(reports)} r
    """


SOURCES_WITH_COUNTRY_CODE = {
    "covid_cases": f"(SELECT *, iso_code AS country_code FROM {DATED_REPORTS})",
    "vaccinations": f"""(SELECT * REPLACE ({parse_date("report_date")} AS report_date)
        FROM vaccination_reports LEFT JOIN country_codes ON country = country_name)""",
    "testing": f"(SELECT * REPLACE ({parse_date('report_date')} AS report_date) FROM testing_reports)",
}

CASE_FACTS = _case_facts(SOURCES_WITH_COUNTRY_CODE["covid_cases"])

TRANSFORMED_CASE_FACTS = f"""
    SELECT country_code, report_date, {_COUNTS}, {round_and_cast("active", "INT")} AS active_cases,
           {expand_template(round_and_cast("@", "DECIMAL(8,2)") + " AS @", ["cases_per_million", "deaths_per_million"])},
           {round_and_cast("IF(confirmed > 0, r.deaths / confirmed, NULL)", "DECIMAL(5,4)")} AS mortality_rate,
           {round_and_cast("IF(confirmed > 0, recovered / confirmed, NULL)", "DECIMAL(5,4)")} AS recovery_rate,
           {round_and_cast("doubling_time", "DECIMAL(6,2)")} AS doubling_time
    FROM {_deduplicate_facts(f"(SELECT *, iso_code AS country_code FROM ({TRANSFORMED_CASES}))")} r
"""

_VACCINATION_COUNTS = [
    "total_vaccinations",
    "people_vaccinated",
    "people_fully_vaccinated",
]


def _vaccination_facts(reports: str) -> str:
    return f"""
        SELECT country_code, report_date, {_parse_numeric_columns("BIGINT", *_VACCINATION_COUNTS, "daily_vaccinations")},
               {_parse_numeric_columns("DECIMAL(6,2)", *[f"{column}_per_hundred" for column in _VACCINATION_COUNTS])}
        FROM {_deduplicate_facts(reports)}
    """


def _testing_facts(reports: str) -> str:
    return f"""
        SELECT country_code, report_date, {_parse_numeric_columns("BIGINT", "total_tests", "new_tests")},
               {_parse_numeric_columns("DECIMAL(8,3)", "total_tests_per_thousand", "new_tests_per_thousand")},
               {_parse_numeric_columns("DECIMAL(8,2)", "tests_per_case")}, {_parse_numeric_columns("DECIMAL(5,4)", "positive_rate")}
        FROM {_deduplicate_facts(reports)}
    """


VACCINATION_FACTS = _vaccination_facts(SOURCES_WITH_COUNTRY_CODE["vaccinations"])
TESTING_FACTS = _testing_facts(SOURCES_WITH_COUNTRY_CODE["testing"])

_VALID_COUNTRIES = """
    SELECT * FROM (
        SELECT coalesce(c.country_code, iso_code) AS country_code,
               f.* REPLACE (coalesce(country, f.country_name) AS country_name,
                            coalesce(continent, world_region) AS continent)
        FROM country_facts f LEFT JOIN country_codes c ON c.country_name = coalesce(country, f.country_name)
    ) WHERE length(country_code) <= 3 AND length(country_name) <= 255
"""

COUNTRIES = f"""
    SELECT country_code, country_name, IF(length(continent) <= 50, continent, NULL) AS continent,
           {_parse_numeric_columns("BIGINT", "population")}, {_parse_numeric_columns("DECIMAL(10,2)", "gdp_per_capita")},
           {_parse_numeric_columns("DECIMAL(5,2)", "electricity_access_percent", "rural_population_percent")}
    FROM ({_VALID_COUNTRIES}) {qualify_first_per_key("country_code")}
"""

FACT_TABLES = {
    "covid_cases": CASE_FACTS,
    "vaccinations": VACCINATION_FACTS,
    "testing": TESTING_FACTS,
}


def _load_summary_row(
    load_order: int, table: str, source: str, valid_sql: str, loaded_sql: str
) -> str:
    return f"""
        SELECT '{table}' AS table_name, {load_order} AS load_order, 'success' AS status, rows_read,
               rows_read - usable AS rows_rejected, usable - rows_loaded AS rows_duplicate, rows_loaded, orphan_rows
        FROM (SELECT count(*) AS rows_read FROM {source}), (SELECT count(*) AS usable FROM ({valid_sql})),
             (SELECT count(*) AS rows_loaded, count(*) - count(known.country_code) AS orphan_rows
              FROM ({loaded_sql}) LEFT JOIN ({COUNTRIES}) known USING (country_code))
    """


EPIDEMIC_LOAD_COUNTS = " UNION ALL ".join(
    [_load_summary_row(1, "countries", "country_facts", _VALID_COUNTRIES, COUNTRIES)]
    + [
        _load_summary_row(
            load_order, table, source, filter_valid_facts(source), FACT_TABLES[table]
        )
        for load_order, (table, source) in enumerate(
            SOURCES_WITH_COUNTRY_CODE.items(), start=2
        )
    ]
)


def _changed_facts(
    table: str, build_facts: Callable[[str], str], total_column: str
) -> str:
    corrected = f"""(
        SELECT * FROM {SOURCES_WITH_COUNTRY_CODE[table]} SEMI JOIN ({COUNTRIES}) USING (country_code)
        QUALIFY row_number() OVER (PARTITION BY country_code, province, report_date ORDER BY line_no DESC) = 1
    )"""
    return f"""(
        WITH before AS ({FACT_TABLES[table]}), corrected AS ({build_facts(corrected)}),
             after AS (FROM corrected UNION ALL FROM before WHERE NOT EXISTS (FROM corrected))
        SELECT '{table}' AS table_name, b.country_code, b.report_date,
               b.{total_column}::BIGINT AS total_before, a.{total_column}::BIGINT AS total_after,
               IF(a.report_date IS NULL, 'removed', IF(a IS DISTINCT FROM b, 'changed', 'same')) AS change_type
        FROM before b LEFT JOIN after a ON a.country_code = b.country_code AND a.report_date = b.report_date
    )"""


RELOADED_FACTS = " UNION ALL ".join(
    [
        _changed_facts("covid_cases", _case_facts, "confirmed_cases"),
        _changed_facts("vaccinations", _vaccination_facts, "total_vaccinations"),
        _changed_facts("testing", _testing_facts, "total_tests"),
    ]
)


def _constraint_report_rows(table: str, loaded_sql: str, constraints: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, constraint_type, column_names, table_rows,
               IF(constraint_type = 'foreign_key', orphans, 0) AS violating_rows, violating_rows = 0 AS enforced
        FROM (VALUES {constraints}) AS declared (constraint_type, column_names),
             (SELECT count(*) AS table_rows, count(*) - count(known.country_code) AS orphans
              FROM ({loaded_sql}) LEFT JOIN ({COUNTRIES}) known USING (country_code))
    """


_COUNTRY_CONSTRAINTS = "('primary_key', 'country_code'), ('not_null', 'country_code'), ('not_null', 'country_name')"
_FACT_CONSTRAINTS = f"""('primary_key', 'id'), {expand_template("('not_null', '@')", ["id", "country_code", "report_date"])},
    ('unique', 'country_code,report_date'), ('foreign_key', 'country_code')"""

ENFORCED_CONSTRAINTS = " UNION ALL ".join(
    [_constraint_report_rows("countries", COUNTRIES, _COUNTRY_CONSTRAINTS)]
    + [
        _constraint_report_rows(table, loaded_sql, _FACT_CONSTRAINTS)
        for table, loaded_sql in FACT_TABLES.items()
    ]
)


def _unpivot_series(series: str, keys: str) -> str:
    metric_aggs = ", ".join(
        f"first(amount ORDER BY line_no) FILTER (contains(lower(metric), '{keyword}')) AS {column}"
        for column, keyword in {
            "confirmed": "confirmed",
            "deaths": "death",
            "recovered": "recover",
        }.items()
    )
    return f"""
        SELECT {keys}, strptime(header, 'd_%Y_%m_%d')::DATE AS report_date, {metric_aggs}
        FROM {series} UNPIVOT INCLUDE NULLS (amount FOR header IN (COLUMNS('^d_')))
        WHERE regexp_matches(lower(metric), 'confirmed|death|recover') GROUP BY ALL
    """


LONG_SERIES = _unpivot_series("case_wide", "country, province")

_SERIES_WITH_COUNTRY_CODE = "(SELECT * FROM case_wide JOIN country_codes ON country = country_name WHERE length(country_code) <= 3)"

SERIES_CASE_FACTS = f"""
    SELECT country_code, report_date, {_COUNTS}, {_RATES} FROM ({_unpivot_series(_SERIES_WITH_COUNTRY_CODE, "country_code")}) r
"""

SUMMED_SERIES_CASE_FACTS = f"""
    SELECT country_code, report_date, {_COUNTS}, {_RATES} FROM (
        SELECT country_code, report_date, {expand_template("sum(@) AS @", ["confirmed", "deaths", "recovered"])}
        FROM ({_unpivot_series(_SERIES_WITH_COUNTRY_CODE, "country_code, province")}) GROUP BY ALL
    ) r
"""

SERIES_BREAKS = f"""
    SELECT country, province, report_date, lag(report_date) OVER series AS previous_date,
           (report_date - lag(report_date) OVER series - 1)::INT AS missing_days,
           greatest(lag(confirmed) OVER series - confirmed::HUGEINT, 0)::DOUBLE AS cases_withdrawn
    FROM (
        SELECT * FROM {DATED_REPORTS} WHERE country IS NOT NULL AND report_date IS NOT NULL AND confirmed IS NOT NULL
        {qualify_first_per_key("country", "province", "report_date")}
    ) {_SERIES_WINDOW} QUALIFY missing_days > 0 OR cases_withdrawn > 0
"""

_DELIVERY = f"(SELECT * FROM {SOURCES_WITH_COUNTRY_CODE['covid_cases']} WHERE IF(last_update < {_CUTOFF}, 1, 2) = @)"

DELIVERED_CASE_FACTS = f"""
    SELECT * FROM ({expand_template(f"SELECT *, @ AS delivery_no FROM ({_case_facts(_DELIVERY)})", "12", " UNION ALL ")})
    QUALIFY row_number() OVER (PARTITION BY country_code, report_date ORDER BY delivery_no) = 1
"""

LATEST_REVISIONS = f"""
    SELECT country, province, report_date, line_no, confirmed, deaths, recovered, last_update
    FROM {DATED_REPORTS} WHERE country IS NOT NULL AND report_date IS NOT NULL
    QUALIFY row_number() OVER ({_AREA_PARTITION}, report_date ORDER BY last_update DESC NULLS LAST, line_no DESC) = 1
"""

CONTINENT_MONTHLY_COUNTS = f"""
    SELECT continent, month_start, count(DISTINCT country_code) AS countries,
           sum(confirmed_cases)::BIGINT AS confirmed_cases, sum(deaths)::BIGINT AS deaths
    FROM (
        SELECT coalesce(continent, 'Unknown') AS continent, date_trunc('month', report_date)::DATE AS month_start,
               country_code, max(confirmed_cases) AS confirmed_cases, max(deaths) AS deaths
        FROM ({CASE_FACTS}) JOIN ({COUNTRIES}) USING (country_code)
        WHERE report_date BETWEEN DATE '2020-01-01' AND DATE '2023-12-31' GROUP BY ALL
    ) GROUP BY ALL
"""

NATIONAL_SERIES = f"""
    WITH areas AS (
        SELECT * FROM {SOURCES_WITH_COUNTRY_CODE["covid_cases"]} WHERE country_code IS NOT NULL AND report_date IS NOT NULL
        {qualify_first_per_key("country_code", "province", "report_date")}
    ), totals AS (
        SELECT country_code, report_date, count(*) AS areas,
               {expand_template("sum(@)::BIGINT AS @", ["confirmed", "deaths", "recovered"])}
        FROM areas GROUP BY ALL
    )
    SELECT totals.*, greatest(confirmed - lag(confirmed) OVER days, 0) AS new_cases,
           avg(confirmed) OVER (days ROWS 6 PRECEDING) AS confirmed_7d_ma,
           1e6 * confirmed / nullif(population, 0) AS cases_per_million
    FROM totals LEFT JOIN ({COUNTRIES}) USING (country_code)
    WINDOW days AS (PARTITION BY country_code ORDER BY report_date)
"""

DAILY_PANEL = f"""
    SELECT country_code, report_date, country_name, continent, c.report_date IS NOT NULL AS has_cases,
           v.report_date IS NOT NULL AS has_vaccinations, t.report_date IS NOT NULL AS has_testing,
           confirmed_cases, deaths, mortality_rate, total_vaccinations, people_fully_vaccinated_per_hundred,
           new_tests, positive_rate
    FROM ({CASE_FACTS}) c FULL JOIN ({VACCINATION_FACTS}) v USING (country_code, report_date)
    FULL JOIN ({TESTING_FACTS}) t USING (country_code, report_date) LEFT JOIN ({COUNTRIES}) USING (country_code)
"""

_NAME_PAIRS = similarity_join(
    f"SELECT country, {sort_tokens(normalise_text('country'))} AS text FROM unmapped",
    f"SELECT *, {sort_tokens(normalise_text('country_name'))} AS text FROM country_codes",
)

UNMAPPED_NAMES = f"""
    WITH unmapped AS (
        SELECT country, count(*) AS source_rows
        FROM ({expand_template("SELECT country FROM @", ["case_reports", "case_wide", "vaccination_reports"], " UNION ALL ")})
        WHERE country IS NOT NULL AND country NOT IN (SELECT country_name FROM country_codes) GROUP BY ALL
    ), best AS (
        SELECT l.country AS country, r.country_name AS suggested_name, r.country_code AS suggested_code, score
        FROM ({_NAME_PAIRS}) QUALIFY row_number() OVER (PARTITION BY l.country ORDER BY score DESC, r.country_name) = 1
    )
    SELECT * FROM unmapped LEFT JOIN best USING (country)
"""
