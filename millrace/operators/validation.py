"""Data-quality rules for epidemic tables. Each rule is a row-level condition, so violations are counted in one pass."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from millrace.functions.arithmetic import difference
from millrace.functions.epidemic import cap_at_total
from millrace.functions.names import (
    any_of,
    count_true,
    named,
    quoted,
    quote_identifiers,
)
from millrace.functions.parsing import as_date, parse_date
from millrace.operators import inference
from millrace.operators.columns import (
    coerce_date,
    columns_of_type,
    data_columns,
    null_non_finite,
)
from millrace.operators.roles import CaseColumns

# Populations outside this range are implausible for a reporting area.
POPULATION_RANGE = (1_000, 1_500_000_000)
# Columns whose names contain one of these substrings should never be negative.
NON_NEGATIVE_HINTS = ("confirmed", "deaths", "cases", "population")
# Maximum allowed difference between reported active cases and confirmed - deaths - recovered.
BALANCE_TOLERANCE = 1


def is_invalid_date(text: Column) -> Column:
    """Return whether the text is non-null and cannot be parsed as a date."""
    return text.isNotNull() & parse_date(text).isNull()


def is_unrealistic_population(people: Column) -> Column:
    """Return whether the population is outside `POPULATION_RANGE`."""
    return ~people.between(*POPULATION_RANGE)


def exceeds(part: Column, whole: Column) -> Column:
    """Return whether `part` is greater than `whole`."""
    return part > whole


def is_out_of_balance(whole: Column, *parts: Column) -> Column:
    """Return whether the sum of `parts` differs from `whole` by more than `BALANCE_TOLERANCE`."""
    return F.abs(difference(whole, *parts)) > BALANCE_TOLERANCE


@dataclass(frozen=True, eq=False)
class ViolationCounts:
    """Per-row violation counts for each rule. Comparisons with null and missing columns are not violations."""

    bad_dates: Column
    negative_cells: Column
    empty_row: Column
    missing_critical: Column
    unrealistic_population: Column
    deaths_exceed_cases: Column
    recovered_exceed_cases: Column
    active_cases_mismatch: Column

    @classmethod
    def of(
        cls,
        df: DataFrame,
        columns: CaseColumns,
        date_columns: Sequence[str] | None = None,
    ) -> ViolationCounts:
        """Build the rule expressions for `df`. By default, string columns with date-like names are checked as dates."""
        if date_columns is None:
            date_columns = [
                name
                for name in columns_of_type(df, StringType)
                if inference.has_date_name(name)
            ]
        numeric_columns = columns_of_type(df, NumericType)
        count_columns = [
            name
            for name in numeric_columns
            if any(hint in name.lower() for hint in NON_NEGATIVE_HINTS)
        ]

        def check_rule(condition: Callable[..., Column], *roles: str) -> Column:
            names = columns.names(*roles)
            return count_true([condition(*map(named, names))] if names else [])

        def check_nulls(names: Sequence[str], operator: str) -> Column:
            return count_true(
                [
                    F.expr(
                        f" {operator} ".join(
                            f"{quoted(name)} IS NULL" for name in names
                        )
                        or "false"
                    )
                ]
            )

        return cls(
            bad_dates=count_true(is_invalid_date(named(name)) for name in date_columns),
            negative_cells=count_true(
                F.expr(f"{name} < 0") for name in quote_identifiers(count_columns)
            ),
            empty_row=check_nulls(data_columns(df), "AND"),
            missing_critical=check_nulls(
                [name for name in (columns.country, columns.date) if name], "OR"
            ),
            unrealistic_population=check_rule(is_unrealistic_population, "population"),
            deaths_exceed_cases=check_rule(exceeds, "deaths", "confirmed"),
            recovered_exceed_cases=check_rule(exceeds, "recovered", "confirmed"),
            active_cases_mismatch=check_rule(
                is_out_of_balance, "confirmed", "deaths", "recovered", "active"
            ),
        )


def build_validation_report(
    df: DataFrame,
    columns: CaseColumns | None = None,
    date_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the number of `issues` per `rule`, plus a 'total' row. An input row may count under several rules.

    If `date_columns` is not given, the string columns to check as dates are inferred from their names and first values.
    """
    columns = columns or CaseColumns.detect(df)
    df = null_non_finite(df)
    violations = vars(
        ViolationCounts.of(
            df,
            columns,
            inference.date_columns(df) if date_columns is None else date_columns,
        )
    )
    sums = [
        F.zeroifnull(F.sum(count)).alias(name) for name, count in violations.items()
    ]
    if columns.names("country", "date"):
        subtotals = _aggregate_by_date_bucket(df, columns, sums)
        totals = subtotals.agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in subtotals.columns]
        )
    else:
        totals = df.agg(*sums, F.expr("0L AS repeated_keys"))

    rules = {
        "date_format": "bad_dates",
        "unrealistic_population": "unrealistic_population",
        "numeric_range": "negative_cells + unrealistic_population",
        "completeness": "empty_row + missing_critical",
        "uniqueness": "repeated_keys",
        "deaths_exceed_cases": "deaths_exceed_cases",
        "recovered_exceed_cases": "recovered_exceed_cases",
        "active_cases_mismatch": "active_cases_mismatch",
    }
    rules["total"] = " + ".join(rules.values())
    stack_args = ", ".join(f"'{rule}', {issues}" for rule, issues in rules.items())
    return totals.selectExpr(f"stack({len(rules)}, {stack_args}) AS (rule, issues)")


def _aggregate_by_date_bucket(
    df: DataFrame, columns: CaseColumns, sums: Sequence[Column]
) -> DataFrame:
    """Compute `sums` and `repeated_keys` per area and 64-day bucket. All null dates count as the same day.

    Days are tracked in a bitmask, so the aggregation state is one integer per bucket instead of one entry per report.
    """
    day = F.unix_date(as_date(named(columns.date), df.schema[columns.date].dataType))
    keys = [*map(named, columns.area), F.shiftright("_day", 6)]
    key_names = [f"_key_{i}" for i in range(len(keys))]
    duplicate_count = F.expr(
        "count(*) - bit_count(bit_or(shiftleft(1L, coalesce(_day, 0) & 63))) AS repeated_keys"
    )
    grouped = df.withColumn("_day", day).groupBy(
        *[key.alias(name) for key, name in zip(keys, key_names)]
    )
    return grouped.agg(*sums, duplicate_count).drop(*key_names)


def cap_part_to_whole(
    df: DataFrame, parts: Sequence[str], whole: str, flag_as: str | None = None
) -> DataFrame:
    """Cap each column in `parts` at the `whole` column. `flag_as` names an optional column that flags capped rows."""
    updates = {part: cap_at_total(named(part), named(whole)) for part in parts}
    if flag_as:
        updates[flag_as] = F.coalesce(
            any_of(named(part) > named(whole) for part in parts), F.lit(False)
        )
    return df.withColumns(updates)


def correct_cases(
    df: DataFrame, columns: CaseColumns | None = None, flag_as: str | None = None
) -> DataFrame:
    """Parse the date column and cap deaths and recoveries at the confirmed cases. No rows are dropped."""
    columns = columns or CaseColumns.detect(df)
    outcomes = [
        name
        for name in (columns.deaths, columns.recovered)
        if name and columns.confirmed
    ]
    return cap_part_to_whole(
        coerce_date(null_non_finite(df), [columns.date]),
        outcomes,
        columns.confirmed,
        flag_as,
    )


def validate(
    df: DataFrame,
    columns: CaseColumns | None = None,
    flag_as: str | None = None,
    date_columns: Sequence[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the output of `correct_cases` and the validation report for the uncorrected input."""
    return correct_cases(df, columns, flag_as), build_validation_report(
        df, columns, date_columns
    )
