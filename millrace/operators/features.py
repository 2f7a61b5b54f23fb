"""Rate and trend features for cumulative epidemic time series."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from millrace.functions import epidemic
from millrace.functions.names import ROW_ID, named
from millrace.operators.columns import coerce_date, null_non_finite
from millrace.operators.roles import CaseColumns
from millrace.operators.series import Series
from millrace.settings import Settings

log = logging.getLogger("millrace")

MOVING_AVERAGE_ROWS = 7

# Row-level features, each mapped to its builder function and input column roles.
ROW_FEATURES = {
    "cases_per_million": (epidemic.per_million, ("confirmed", "population")),
    "deaths_per_million": (epidemic.per_million, ("deaths", "population")),
    "mortality_rate": (epidemic.mortality_rate, ("deaths", "confirmed")),
    "recovery_rate": (epidemic.recovery_rate, ("recovered", "confirmed")),
    "active_cases": (epidemic.active_cases, ("confirmed", "recovered", "deaths")),
    "case_fatality_rate": (epidemic.case_fatality_rate, ("deaths", "recovered")),
}
# Lag features, computed from a count and its value in the previous row.
STEP_FEATURES = {
    "doubling_time": epidemic.doubling_time,
    "new_cases": epidemic.daily_new,
}


def add_trends(
    df: DataFrame,
    series: Series,
    count_column: str | None,
    steps: Sequence[str] = ("new_cases", "doubling_time"),
    averaged: Sequence[str] = (),
    in_series: Column | None = None,
) -> DataFrame:
    """Add lag features (`steps`) for a cumulative count and `<name>_7d_ma` for each `averaged` column, in one pass.

    The lag is one row, regardless of date gaps. A moving average is the mean of the non-null values in the current
    and six preceding rows. Rows where `in_series` is false get a null lag value and null moving averages.
    """
    steps = steps if count_column else ()
    if not steps and not averaged:
        return df

    def build_trends(window: WindowSpec) -> dict[str, Column]:
        def mask(value: Column) -> Column:
            return value if in_series is None else F.when(in_series, value)

        rolling_window = window.rowsBetween(1 - MOVING_AVERAGE_ROWS, 0)
        trends = {
            step: STEP_FEATURES[step](
                named(count_column), mask(F.lag(named(count_column)).over(window))
            )
            for step in steps
        }
        return trends | {
            f"{name}_7d_ma": mask(F.avg(named(name)).over(rolling_window))
            for name in averaged
        }

    return series.look_back(
        df,
        [*([count_column] if count_column else []), *averaged],
        MOVING_AVERAGE_ROWS - 1 if averaged else 1,
        build_trends,
    )


def engineer_features(
    df: DataFrame,
    features: Sequence[str] = Settings.features,
    columns: CaseColumns | None = None,
    within: Sequence[str] = (),
    all_short: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Add the selected features, new cases and moving averages, skipping any whose input columns are missing.

    Series are partitioned by area and the `within` columns, and ordered by date and then row id. Rows with a null
    country belong to no series. Set `all_short` when every series is known to fit in one task, to skip the pass
    that measures them. The partition count is then derived from `row_count`.
    """
    unknown = sorted(set(features) - {*ROW_FEATURES, *STEP_FEATURES})
    if unknown:
        raise ValueError(
            f"Unknown features {unknown}; choose from {[*ROW_FEATURES, *STEP_FEATURES]}"
        )
    columns = columns or CaseColumns.detect(df)

    feature_exprs = {}
    for feature in (name for name in features if name in ROW_FEATURES):
        build_feature, roles = ROW_FEATURES[feature]
        if input_columns := columns.names(*roles):
            feature_exprs[feature] = build_feature(*map(named, input_columns))
        else:
            log.info(
                "Skipping %s, which needs columns for %s", feature, " and ".join(roles)
            )
    df = coerce_date(null_non_finite(df), [columns.date]).withColumns(feature_exprs)

    if not columns.names("country", "date"):
        log.info("Skipping trends, which need columns for country and date")
        return df
    count_columns = [
        columns.confirmed,
        columns.deaths,
        columns.recovered,
        "active_cases",
    ]
    order_by = [name for name in (columns.date, ROW_ID) if name in df.columns]
    keys = [*within, *columns.area]
    return add_trends(
        df,
        (
            Series(keys, order_by, measured_rows=row_count)
            if all_short
            else Series.measure(df, keys, order_by)
        ),
        columns.confirmed,
        steps=[
            step for step in STEP_FEATURES if step in features or step == "new_cases"
        ],
        averaged=[name for name in count_columns if name in df.columns],
        in_series=named(columns.country).isNotNull(),
    )
