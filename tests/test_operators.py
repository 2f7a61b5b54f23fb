"""Unit tests for the column, cleaning and feature operators."""

from datetime import date

import pytest

from millrace.operators import charts, columns
from millrace.operators.cleaning import clean
from millrace.operators.features import engineer_features
from millrace.operators.outliers import null_outliers_zscore
from millrace.operators.reshape import parse_date_headers
from millrace.operators.roles import CaseColumns
from millrace.operators.validation import validate
from millrace.settings import Settings
from tests.compare import assert_rows


def test_rename_by_map_coalesces_column_aliases(table):
    df = table(
        "` COUNTRY` string, `Country/Region` string, `No.` int",
        [("a", None, 1), ("b", "c", 2)],
    )
    renamed_df = columns.rename_by_map(
        df, {"country_name": ("country/region", "country"), "absent": ("gone",)}
    )
    assert renamed_df.columns == ["country_name", "No."]
    assert_rows(
        columns.reorder_columns(renamed_df, ["absent", "No."]), [(1, "a"), (2, "c")]
    )


def test_detects_column_roles_by_alias_and_type(table):
    schema = (
        "last_update timestamp_ntz, Location string, ObservationDate string, active_cases int, total_cases int, "
        "population_density double, Population long, total_vaccinations long"
    )
    df = table(schema, [])
    expected = {
        "confirmed": "total_cases",
        "active": "active_cases",
        "date": "ObservationDate",
        "country": "Location",
    }
    assert CaseColumns.detect(df) == CaseColumns(**expected, population="Population")
    assert CaseColumns.detect(df, population=None) == CaseColumns(**expected)


def test_detects_date_columns_by_header():
    headers = [
        "d_2020_03_01",
        "3/1/20",
        " 03/01/2020",
        "2020-03-01",
        "1-3-20",
        "Mar 1, 2020",
        "1-Mar-20",
    ]
    assert parse_date_headers([*headers, "Lat", "Market", "2020"]) == dict.fromkeys(
        headers, date(2020, 3, 1)
    )


@pytest.mark.parametrize("layout", ["{}-03-2020", "03-{}-2020", "{}/3/20", "3/{}/20"])
def test_parses_all_date_headers_with_one_format(layout):
    dates_by_header = {layout.format(day): date(2020, 3, day) for day in range(11, 15)}
    assert parse_date_headers(dates_by_header) == dates_by_header


@pytest.mark.parametrize(
    "headers", [["2/28/20", "2/30/20"], ["13-03-2020", "03-14-2020"]]
)
def test_invalid_or_inconsistent_date_headers_raise(headers):
    with pytest.raises(ValueError, match="look like dates"):
        parse_date_headers(headers)


def test_clean_infers_types_but_groups_series_by_raw_keys(table):
    rows = [
        (1, "1", "10", "1/1/21", "a"),
        (2, "1", None, None, None),
        (3, "1", "30", "1/3/21", "7"),
    ]
    df = table(
        "line_no long, area string, n string, issued string, note string",
        [*rows, (4, "01", None, None, None)],
    )
    result = clean(df, ["area"])
    assert result.converted_columns == {
        "area": "double",
        "n": "double",
        "issued": "date",
    }
    jan_1, jan_3 = date(2021, 1, 1), date(2021, 1, 3)
    expected = [
        (10, jan_1, "a"),
        (20, jan_1, "Unknown"),
        (30, jan_3, "7"),
        (None, None, "Unknown"),
    ]
    assert_rows(result.rows.select("n", "issued", "note"), expected)


def test_validation_detects_date_columns_by_value(table):
    df = table(
        "line_no long, published string", enumerate(["1/1/21"] * 5 + ["soon", "never"])
    )
    assert_rows(
        validate(df)[1].filter("issues > 0"), [("date_format", 2), ("total", 2)]
    )


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (
            "interpolate",
            [(1, 1.0, "b"), (2, 1.0, "Unknown"), (3, 5.5, "a"), (5, 10.0, "b")],
        ),
        ("mean", [(1, 1.0, "b"), (2, 1.0, "Unknown"), (3, 4.0, "a"), (5, 10.0, "b")]),
        ("median", [(1, 1.0, "b"), (2, 1.0, "Unknown"), (3, 1.0, "a"), (5, 10.0, "b")]),
        ("mode", [(1, 1.0, "b"), (2, 1.0, "b"), (3, 1.0, "a"), (5, 10.0, "b")]),
        ("drop", [(1, 1, "b"), (2, 1, "Unknown"), (5, 10, "b")]),
    ],
)
def test_fill_strategies_apply_after_deduplication(table, strategy, expected):
    df = table(
        "line_no long, `n.o` int, kind string",
        [(1, 1, "b"), (2, 1, None), (3, None, "a"), (5, 10, "b"), (6, 10, "b")],
    )
    result = clean(df, settings=Settings(fill_strategy=strategy, outlier_method="none"))
    assert (result.repeats_removed, result.row_count) == (1, len(expected))
    assert_rows(result.rows, expected)


@pytest.mark.parametrize(
    ("method", "spike"),
    [("tukey", 150.0), ("zscore", None), ("isolation_forest", None), ("none", 1e6)],
)
def test_outlier_methods(table, method, spike):
    df = table(
        "line_no long, n double, blank int",
        [(n, 1e6 if n == 100 else float(n), None) for n in range(101)],
    )
    result = clean(df, settings=Settings(outlier_method=method))
    assert result.dropped_columns == ["blank"]
    assert_rows(result.rows.filter("line_no IN (50, 100)"), [(50, 50.0), (100, spike)])


def test_zscore_keeps_value_at_exactly_three_standard_deviations(table):
    rows = [(0.1, 0.7)] * 9 + [(1.1, 0.7)]
    assert_rows(
        null_outliers_zscore(
            table("edge double, constant double", rows), ["edge", "constant"]
        ),
        rows,
    )


def test_engineer_features_resolves_aliases_and_skips_features_with_missing_inputs(
    table,
):
    df = table(
        "Nation string, DT string, Cases int, DEATH int",
        [("a", "1/9/21", 20, 1), ("a", "1/1/21", 10, 0), (None, "1/1/21", 0, 0)],
    )
    features_df = engineer_features(df)
    assert features_df.columns[4:] == [
        "mortality_rate",
        "doubling_time",
        "new_cases",
        "Cases_7d_ma",
        "DEATH_7d_ma",
    ]
    expected = [
        (0.0, None, 0.0, 10.0, 0.0),
        (5.0, 1.0, 10.0, 15.0, 0.5),
        (None, None, 0.0, None, None),
    ]
    assert_rows(features_df.select(features_df.columns[4:]), expected)
    assert engineer_features(df.drop("Nation")).columns == [
        "DT",
        "Cases",
        "DEATH",
        "mortality_rate",
    ]
    with pytest.raises(ValueError, match="Unknown features"):
        engineer_features(df, ["luck"])


def test_validation_does_not_modify_non_case_tables(table):
    rows = [("a", "2020-01-01"), ("a", "soon"), (None, None)]
    corrected_df, report_df = validate(table("item string, ship_time string", rows))
    assert_rows(corrected_df, rows)
    assert_rows(
        report_df.filter("issues > 0"),
        [("date_format", 1), ("completeness", 1), ("total", 2)],
    )


def test_chart_features(table):
    df = table(
        "chart_date string, chart_rank string, last_week_rank int, weeks_on_chart int, peak_position int, "
        "title string, artist string",
        [
            ("2020-01-04", "5", 10, 8, 2, " A ", "X"),
            ("2015-06-13", "1", 3, 20, 1, "B", "Y ft. Z"),
            ("2009-03-07", "50", 0, 1, 32, "C", "Z"),
            ("chart_date", "rank", None, None, None, "title", "artist"),
        ],
    )
    features_df = charts.add_chart_features(charts.clean_chart(df.union(df)))
    assert_rows(
        features_df.select(
            "title",
            "artist_main",
            "chart_velocity",
            "longevity_score",
            "peak_ratio",
            "decade",
        ),
        [
            ("A", "X", -5, 4.0, 0.4, 2020),
            ("B", "Y", -2, 20.0, 1.0, 2010),
            ("C", "Z", None, 0.0312, 0.64, 2000),
        ],
    )


def test_track_features(table):
    rows = [
        ("A", 1_000_000, 100_000),
        ("B", 0, None),
        ("C", None, None),
        ("D", 1_000_000, 0),
    ]
    features_df = charts.add_track_features(
        charts.clean_tracks(
            table("title string, play_count long, listeners long", rows)
        )
    )
    assert_rows(
        features_df.drop("play_count", "listeners"),
        [("A", 10.0, 100.0), ("B", None, 0.0), ("D", None, 60.0)],
    )


def test_chart_coverage_for_arbitrary_date_range(table):
    df = table(
        "chart_name string, chart_date string",
        [("a", "1/4/20"), ("a", "2020-01-05"), ("a", "2019-12-28"), ("b", None)],
    )
    start, end = date(2020, 1, 4), date(2020, 1, 11)
    assert_rows(
        charts.chart_coverage(df, start, end),
        [("a", 2, 1, 1, [end]), ("b", 2, 0, 2, [start, end])],
    )
    assert_rows(
        charts.chart_coverage(df, date(2020, 1, 5), date(2020, 1, 6)),
        [("a", 0, 0, 0, []), ("b", 0, 0, 0, [])],
    )
