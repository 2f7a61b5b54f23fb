"""Analytics tables built from case reports and the loaded epidemic tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions.arithmetic import difference
from millrace.functions.epidemic import per_million
from millrace.functions.names import named
from millrace.operators.columns import coerce_date, require_columns_not_null
from millrace.operators.dedupe import dedupe_by_key
from millrace.operators.features import MOVING_AVERAGE_ROWS
from millrace.plans.epidemic.tables import FACT_KEY

CONTINENT_MONTHLY_SQL = """
    WITH country_months AS (
        SELECT country_code, trunc(report_date, 'MONTH') AS month_start,
               max(confirmed_cases) AS confirmed_cases, max(deaths) AS deaths
        FROM covid_cases
        WHERE report_date BETWEEN :first_day AND :last_day
        GROUP BY ALL
    )
    SELECT coalesce(continent, 'Unknown') AS continent, month_start, count(*) AS countries,
           sum(confirmed_cases) AS confirmed_cases, sum(deaths) AS deaths
    FROM country_months JOIN countries USING (country_code)
    GROUP BY ALL
"""
"""Spark SQL query that counts reporting countries and sums their maximum cumulative counts per continent and month."""


def build_national_series(reports: DataFrame, countries: DataFrame) -> DataFrame:
    """Sum the first report of each province per country and day, and add trends and cases per million.

    Both aggregations combine map-side before the shuffle. Each window partition then has at most one row per day.
    """
    parsed = coerce_date(
        reports.withColumnRenamed("iso_code", "country_code"), ["report_date"]
    )
    deduped = dedupe_by_key(
        require_columns_not_null(parsed, FACT_KEY, parsed=["report_date"]),
        [*FACT_KEY, "province"],
    )
    sums = [
        F.try_sum(name).alias(name) for name in ("confirmed", "deaths", "recovered")
    ]
    totals = deduped.groupBy(*FACT_KEY).agg(F.count("*").alias("areas"), *sums)
    window = Window.partitionBy("country_code").orderBy("report_date")
    confirmed = named("confirmed")
    return totals.join(
        countries.select("country_code", "population"), "country_code", "left"
    ).select(
        *totals.columns,
        F.greatest(
            F.try_subtract(confirmed, F.lag(confirmed).over(window)), F.lit(0)
        ).alias("new_cases"),
        F.avg(confirmed)
        .over(window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0))
        .alias("confirmed_7d_ma"),
        per_million(confirmed, named("population")).alias("cases_per_million"),
    )


def find_series_breaks(reports: DataFrame) -> DataFrame:
    """Find the dates where an area's confirmed cases follow a gap (`missing_days`) or decrease (`cases_withdrawn`).

    Trend columns hide both, because they are row-based and treat a decrease as zero new cases. Only the first count
    of each day is used, which limits each window partition to one row per day.
    """
    area_key = ["country", "province"]
    report_date = named("report_date")
    confirmed = named("confirmed")
    parsed = coerce_date(reports, ["report_date"])
    valid_reports = require_columns_not_null(
        parsed, ["country", "report_date", "confirmed"], parsed=["report_date"]
    )
    window = Window.partitionBy(*area_key).orderBy(report_date)
    deltas = dedupe_by_key(valid_reports, [*area_key, "report_date"]).select(
        *area_key,
        report_date,
        F.lag(report_date).over(window).alias("previous_date"),
        (F.datediff(report_date, F.lag(report_date).over(window)) - 1).alias(
            "missing_days"
        ),
        F.greatest(
            difference(F.lag(confirmed).over(window), confirmed), F.lit(0.0)
        ).alias("cases_withdrawn"),
    )
    return deltas.filter("missing_days > 0 OR cases_withdrawn > 0")


def build_daily_panel(
    cases: DataFrame, vaccinations: DataFrame, testing: DataFrame, countries: DataFrame
) -> DataFrame:
    """Full outer join the fact tables into one row per country and day, with the main measures of each table."""
    join_key = list(FACT_KEY)
    measures = {
        "cases": (cases, ["confirmed_cases", "deaths", "mortality_rate"]),
        "vaccinations": (
            vaccinations,
            ["total_vaccinations", "people_fully_vaccinated_per_hundred"],
        ),
        "testing": (testing, ["new_tests", "positive_rate"]),
    }
    fact_dfs = [
        df.selectExpr(*join_key, f"true AS in_{name}", *columns)
        for name, (df, columns) in measures.items()
    ]
    joined = (
        fact_dfs[0]
        .join(fact_dfs[1], join_key, "full")
        .join(fact_dfs[2], join_key, "full")
    )
    return joined.join(countries, "country_code", "left").selectExpr(
        *join_key,
        "country_name",
        "continent",
        *[f"in_{name} IS NOT NULL AS has_{name}" for name in measures],
        *[column for _, columns in measures.values() for column in columns],
    )
