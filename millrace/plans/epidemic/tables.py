"""Schemas for the four epidemic tables, and transforms that map each source layout to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, IntegralType, VarcharType

from millrace.functions.arithmetic import ratio, rounded_quotient
from millrace.functions.names import ROW_ID, named
from millrace.operators.columns import coerce_numeric, rename_by_map, require_columns
from millrace.operators.delivery import Delivery
from millrace.operators.reshape import (
    parse_date_headers,
    build_metric_conditions,
    wide_to_long,
)
from millrace.plans.epidemic.countries import map_country_code
from millrace.storage.schema import BIGINT, DATE, INT, TableSpec

COUNTRY_CODE = VarcharType(3)
FACT_KEY = ("country_code", "report_date")


def _daily_fact_spec(name: str, **measures: DataType) -> TableSpec:
    columns = {
        "id": BIGINT,
        "country_code": COUNTRY_CODE,
        "report_date": DATE,
        **measures,
    }
    return TableSpec(
        name,
        columns,
        key=FACT_KEY,
        serial="id",
        foreign_keys={"country_code": "countries"},
    )


COUNTRIES = TableSpec(
    "countries",
    {
        "country_code": COUNTRY_CODE,
        "country_name": VarcharType(255),
        "continent": VarcharType(50),
        "population": BIGINT,
        "gdp_per_capita": DecimalType(10, 2),
        "electricity_access_percent": DecimalType(5, 2),
        "rural_population_percent": DecimalType(5, 2),
    },
    key=("country_code",),
    not_null=("country_name",),
)
CASES = _daily_fact_spec(
    "covid_cases",
    confirmed_cases=INT,
    deaths=INT,
    recoveries=INT,
    active_cases=INT,
    cases_per_million=DecimalType(8, 2),
    deaths_per_million=DecimalType(8, 2),
    mortality_rate=DecimalType(5, 4),
    recovery_rate=DecimalType(5, 4),
    doubling_time=DecimalType(6, 2),
)
VACCINATIONS = _daily_fact_spec(
    "vaccinations",
    total_vaccinations=BIGINT,
    people_vaccinated=BIGINT,
    people_fully_vaccinated=BIGINT,
    daily_vaccinations=BIGINT,
    total_vaccinations_per_hundred=DecimalType(6, 2),
    people_vaccinated_per_hundred=DecimalType(6, 2),
    people_fully_vaccinated_per_hundred=DecimalType(6, 2),
)
TESTING = _daily_fact_spec(
    "testing",
    total_tests=BIGINT,
    new_tests=BIGINT,
    total_tests_per_thousand=DecimalType(8, 3),
    new_tests_per_thousand=DecimalType(8, 3),
    tests_per_case=DecimalType(8, 2),
    positive_rate=DecimalType(5, 4),
)
FACT_TABLES = (CASES, VACCINATIONS, TESTING)
TABLES = (COUNTRIES, *FACT_TABLES)

# Source header aliases for each column. Every column also matches its own name, case-insensitively.
ALIASES = {
    "country_code": ("iso_code",),
    "country_name": ("country/region", "country", "country name", "country_name"),
    "province": ("province/state",),
    "continent": ("region", "world_region"),
    "gdp_per_capita": ("gdp per capita",),
    "report_date": ("date",),
    "metric": ("variable",),
    "confirmed_cases": ("confirmed",),
    "recoveries": ("recovered",),
    "active_cases": ("active", "active_cases"),
}


def standardize_column_names(source: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename source columns to match the table schema."""
    return rename_by_map(source, dict.fromkeys(spec.loaded_columns, ()) | ALIASES)


def get_target_types(source: DataFrame, spec: TableSpec) -> dict[str, DataType]:
    """Return the target type of each source column that maps to the table, keyed by source column name."""
    columns = spec.loaded_columns
    types_by_header = {
        header: columns[name]
        for name in columns
        for header in (name, *ALIASES.get(name, ()))
    }
    return {
        name: types_by_header[header]
        for name in source.columns
        if (header := name.strip().lower()) in types_by_header
    }


def standardize_reports(
    reports: DataFrame, spec: TableSpec, codes: DataFrame | None = None
) -> DataFrame:
    """Standardize column names and look up the country code if the reports do not provide one."""
    return map_country_code(standardize_column_names(reports, spec), codes)


def build_countries(facts: DataFrame, codes: DataFrame | None = None) -> Delivery:
    """Build the `COUNTRIES` delivery. Codes are looked up by country name, falling back to the source's code."""
    facts = standardize_column_names(facts, COUNTRIES)
    require_columns(facts, ["country_name"], "The input for table countries")
    return Delivery(map_country_code(facts, codes, override=True), COUNTRIES)


def build_cases(
    reports: DataFrame,
    codes: DataFrame | None = None,
    metric: str = "confirmed",
    sum_provinces: bool = False,
) -> Delivery:
    """Build the `CASES` delivery from reports in long (row per date) or wide (column per date) format.

    `metric` and `sum_provinces` apply only to the wide format; see `unpivot_case_series`.
    """
    standardized_df = standardize_reports(reports, CASES, codes)
    if parse_date_headers(standardized_df.columns):
        standardized_df = unpivot_case_series(standardized_df, metric, sum_provinces)
    return Delivery(standardized_df, CASES, derive=fraction_rates)


def build_vaccinations(reports: DataFrame, codes: DataFrame | None = None) -> Delivery:
    """Build the `VACCINATIONS` delivery from vaccination reports."""
    return Delivery(standardize_reports(reports, VACCINATIONS, codes), VACCINATIONS)


def build_testing(reports: DataFrame, codes: DataFrame | None = None) -> Delivery:
    """Build the `TESTING` delivery from testing reports."""
    return Delivery(standardize_reports(reports, TESTING, codes), TESTING)


def unpivot_case_series(
    wide_df: DataFrame, metric: str = "confirmed", sum_provinces: bool = False
) -> DataFrame:
    """Unpivot wide-format series to one row per country and date.

    Each series' metric comes from the `metric` column if present, otherwise from the `metric` argument. The first
    series per country and metric is kept. With `sum_provinces`, the first series of each province are summed instead.
    """
    require_columns(wide_df, ["country_code"], "The input for table covid_cases")
    metrics = (
        build_metric_conditions("metric")
        if "metric" in wide_df.columns
        else {metric: F.lit(True)}
    )
    if not (sum_provinces and "province" in wide_df.columns):
        return standardize_column_names(
            wide_to_long(wide_df, ["country_code"], metrics), CASES
        )
    provinces_df = coerce_numeric(
        wide_to_long(wide_df, ["country_code", "province"], metrics), metrics
    )
    sums = [F.try_sum(name).alias(name) for name in metrics]
    return standardize_column_names(
        provinces_df.groupBy(*FACT_KEY).agg(F.min(ROW_ID).alias(ROW_ID), *sums), CASES
    )


def fraction_rates(cases: DataFrame) -> DataFrame:
    """Compute mortality and recovery rates as fractions of confirmed cases, where the confirmed count is positive.

    Overwrites any percentage columns of the same name. Integer counts use exact arithmetic.
    """
    numerators = {"mortality_rate": "deaths", "recovery_rate": "recoveries"}
    if "confirmed_cases" not in cases.columns:
        return cases
    cases, confirmed = coerce_numeric(
        cases, ["confirmed_cases", *numerators.values()]
    ), named("confirmed_cases")

    def compute_rate(rate: str, numerator: str) -> Column:
        if all(
            isinstance(cases.schema[name].dataType, IntegralType)
            for name in (numerator, "confirmed_cases")
        ):
            return rounded_quotient(
                named(numerator), confirmed, CASES.columns[rate].scale, half_even=False
            )
        return ratio(named(numerator), confirmed)

    return cases.withColumns(
        {
            rate: F.when(confirmed > 0, compute_rate(rate, numerator))
            for rate, numerator in numerators.items()
            if numerator in cases.columns
        }
    )
