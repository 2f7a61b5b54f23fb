"""Tests that ordered computations return the same rows regardless of whether or where a series is segmented."""

import random
from collections import defaultdict
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.operators.features import add_trends
from millrace.operators.keys import add_surrogate_key
from millrace.operators.segments import MIN_SEGMENT_ROWS_SETTING, SEGMENT
from millrace.operators.series import Series
from tests import brute_force
from tests.compare import assert_rows

SCHEMA = "line_no long, area string, day int, dense long, sparse long, empty long"


def make_skewed_rows():
    """Generate rows where null is the most frequent area and a third of each area's rows share one day."""
    rng = random.Random(4)

    def random_int_or_none(non_null_rate):
        return rng.randint(-50, 50) if rng.random() < non_null_rate else None

    areas = [None] * 6 + ["busy"] * 3 + [f"quiet {n}" for n in range(3)]
    rows = [
        (
            3 * i,
            rng.choice(areas),
            rng.choice([7, None, rng.randint(0, 40)]),
            random_int_or_none(0.7),
            random_int_or_none(0.02),
            None,
        )
        for i in range(400)
    ]
    return [*rows, (5000, "single", 1, None, 1, None)]


ROWS = make_skewed_rows()


def group_by_series(by_area: bool):
    groups = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[2] is None, row[2] or 0, row[0])):
        groups[row[1] if by_area else None].append(row)
    return groups.values()


@pytest.fixture(scope="module", params=["uncut", "cut", "whole table", "tiny segments"])
def layout(request, table, configured):
    df = table(SCHEMA, ROWS)
    keys = [] if request.param == "whole table" else ["area"]
    min_rows, num_partitions = {"uncut": (1000, 3), "tiny segments": (2, 60)}.get(
        request.param, (5, 3)
    )
    with configured(MIN_SEGMENT_ROWS_SETTING, min_rows), configured(
        "spark.sql.shuffle.partitions", num_partitions
    ):
        series = Series.measure(df, keys, ["day", "line_no"])
    assert series.is_cut == (request.param != "uncut")
    return df, series


def test_gaps_are_filled_across_segments(layout):
    df, series = layout
    expected = []
    for rows in group_by_series(bool(series.keys)):
        interpolated_columns = [
            brute_force.interpolate([row[i] for row in rows]) for i in (3, 4, 5)
        ]
        last_non_null = None
        for row, *values in zip(rows, *interpolated_columns):
            last_non_null = last_non_null if row[4] is None else row[4]
            expected.append((*row[:3], *values, last_non_null))
    assert_rows(
        series.fill_gaps(
            df.withColumn("held", df.sparse), ["dense", "sparse", "empty"], ["held"]
        ),
        expected,
    )


def test_trend_windows_span_segments(layout):
    df, series = layout
    expected = []
    for rows in group_by_series(bool(series.keys)):
        counts = [row[3] for row in rows]
        for i, row in enumerate(rows):
            delta = (
                counts[i] - counts[i - 1]
                if i and None not in counts[i - 1 : i + 1]
                else 0
            )
            window_values = [
                count for count in counts[max(i - 6, 0) : i + 1] if count is not None
            ]
            expected.append(
                (*row, max(delta, 0), fmean(window_values) if window_values else None)
            )
    assert_rows(add_trends(df, series, "dense", ["new_cases"], ["dense"]), expected)


def test_running_totals_continue_across_segments(layout):
    df, series = layout
    expected = [
        (*row, 2 * i, 2 * len(rows))
        for rows in group_by_series(bool(series.keys))
        for i, row in enumerate(rows, 1)
    ]
    assert_rows(series.running_total(df, F.lit(2), "so_far", "overall"), expected)


def test_skewed_series_is_split_into_small_segments(table, configured):
    df = table(SCHEMA, ROWS)
    with configured(MIN_SEGMENT_ROWS_SETTING, 5):
        series = Series.measure(df, ["area"], ["day", "line_no"])
    max_segment_size = (
        series.segments.assign(df)
        .groupBy("area", SEGMENT)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_segment_size < len(ROWS) / 5


def test_surrogate_keys_are_gapless_and_ordered(table, configured):
    with configured(MIN_SEGMENT_ROWS_SETTING, 5):
        numbered_df = add_surrogate_key(
            table(SCHEMA, ROWS).select("line_no"), "id", after=10
        )
    assert_rows(numbered_df, [(row[0], 11 + i) for i, row in enumerate(ROWS)])
