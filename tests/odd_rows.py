"""Edge-case rows for the input feeds. All data, including the corrupt files, is synthetic."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
NO_BREAK = chr(0xA0)
WIDE_SPACE = chr(0x3000)
ACUTE = chr(0x301)
BEYOND_BMP = chr(0x20000)


def _make_case_report(report_date, confirmed=None, deaths=None, **overrides):
    location = {"country": "Oddland", "iso_code": "ODD"}
    return {
        **location,
        "report_date": report_date,
        "confirmed": confirmed,
        "deaths": deaths,
        **overrides,
    }


def _make_chart_entry(
    title, artist, chart_date="2019-12-28", chart_rank=3, **overrides
):
    chart_fields = {
        "chart_name": "odd",
        "chart_date": chart_date,
        "chart_rank": chart_rank,
    }
    return {**chart_fields, "title": title, "artist": artist, **overrides}


def _make_track_lookup(title, artist, play_count=None, listeners=None, **overrides):
    counts = {"play_count": play_count, "listeners": listeners}
    return {"title": title, "artist": artist, **counts, "was_found": True, **overrides}


def _make_recording(track_name, artists, **overrides):
    return {
        "track_name": track_name,
        "artists": artists,
        "valence": 0.12345,
        "tempo": 99.9995,
        **overrides,
    }


def _make_landed_file(file_name, body, feed="cases", landed_at=datetime(2021, 1, 1)):
    return {"feed": feed, "file_name": file_name, "landed_at": landed_at, "body": body}


_CHART_HEADER = (
    "chart_date,rank,title,artist,weeks_on_chart,peak_position,last_week_rank,is_new\n"
)
_FIVE_DAY_CSV_ROWS = "".join(f"A,2021-01-0{day},{day}\n" for day in range(1, 6))

EDGE_CASE_ROWS = {
    "case_reports": [
        {},
        {},
        _make_case_report(
            "2021-03-01",
            20000,
            1,
            population=0,
            excess_mortality=NAN,
            last_update=datetime(2021, 3, 14, 2, 30, 0, 7),
        ),
        _make_case_report(
            "2021-03-01",
            20000,
            1,
            population=0,
            excess_mortality=INF,
            last_update=datetime(2021, 3, 14, 2, 30, 0, 7),
        ),
        _make_case_report(
            f"{NO_BREAK}3/1/21\t", 7, 700, last_update=datetime(2021, 7, 1)
        ),
        _make_case_report("3/2/2021", None, 4, remark='two\r\n"lines" '),
        _make_case_report(
            "2021-03-03", 2**40, 2**39, recovered=2**41, active=5, remark=""
        ),
        _make_case_report("2021-03-04", -5, 0, population=999),
        _make_case_report(
            "2021-03-05", 32, -1, recovered=0, active=31, population=1_500_000_001
        ),
        _make_case_report("2021-02-30", 1),
        _make_case_report("2021-3-6", 2),
        _make_case_report("13/1/21", 3),
        _make_case_report("12/31/99", 4, province="Unknown"),
        _make_case_report("2021-03-01", 5, iso_code=""),
        _make_case_report("2021-03-01", 6, iso_code="ODD "),
        _make_case_report("2021-03-01", 8, country=None),
        _make_case_report("2021-03-02", 9, country=None),
        _make_case_report("2021-03-01", 9, country="  ODDLANDIA"),
        _make_case_report("2021-03-01", 9, country="?!"),
    ],
    "case_wide": [
        {
            "metric": "confirmed deaths",
            "country": "Oddland",
            "d_2020_03_01": 2**33,
            "d_2020_03_02": 3,
        },
        {"metric": "Confirmed", "country": "Oddland", "d_2020_03_03": 1},
        {"metric": None, "country": "Oddland", "province": "North", "d_2020_03_01": 1},
        {"metric": "RECOVERIES", "d_2020_03_01": -1},
        {"metric": "deaths", "country": "Longcodia", "d_2020_03_01": 1},
    ],
    "vaccination_reports": [
        {
            "country": "Oddland",
            "report_date": f"2021-04-{day:02}",
            "total_vaccinations_per_hundred": raw_value,
        }
        | dict.fromkeys(
            [
                "total_vaccinations",
                "people_vaccinated",
                "people_fully_vaccinated",
                "daily_vaccinations",
            ],
            raw_value,
        )
        for day, raw_value in enumerate(
            [
                "9999.995",
                "9999.994",
                "-2.5",
                " .5",
                "5.",
                "1e400",
                "1e19",
                "0x10",
                "1d",
                "+1E+2",
                "",
            ],
            1,
        )
    ],
    "testing_reports": [
        {
            "country_code": "ODD",
            "report_date": "2021-04-01",
            "positive_rate": "9.99995",
            "test_units": "",
        },
        {"country_code": "odd", "report_date": "4/1/21", "positive_rate": "0.00005"},
        {"country_code": "ODDS", "report_date": "2021-04-01"},
    ],
    "country_facts": [
        {
            "country_name": "Oddland",
            "iso_code": "XXX",
            "world_region": "x" * 51,
            "population": "0.5",
        },
        {"country": "y" * 256, "iso_code": "YYY"},
        {"country": "Longcodia", "iso_code": "LON"},
        {"iso_code": "ZZZ"},
    ],
    "country_codes": [
        {"country_name": "Oddland", "country_code": "ODD"},
        {"country_name": "Longcodia", "country_code": "LONG"},
    ],
    "chart_rows": [
        _make_chart_entry(
            "Blinding Lanterns",
            "Ana Bo feat. Cy",
            weeks_on_chart=1,
            peak_position=32,
            last_week_rank=0,
        ),
        _make_chart_entry(
            "Blinding Lanterns",
            "Ana Bo feat. Cy",
            weeks_on_chart=1,
            peak_position=32,
            last_week_rank=0,
        ),
        _make_chart_entry(
            " Blinding Lanterns",
            "Ana Bo",
            "1/4/20",
            1,
            last_week_rank=4,
            weeks_on_chart=3,
            peak_position=32,
        ),
        _make_chart_entry(
            "Lanterns Blinding",
            "Bo Ana",
            "2020-01-04",
            0,
            peak_position=0,
            weeks_on_chart=70000,
        ),
        _make_chart_entry("Blinding Lanterns", "Ana Boa", chart_rank=40000),
        _make_chart_entry(
            "Blinding Lanterns",
            "Ana Boa",
            chart_rank=-(2**31),
            last_week_rank=2**31 - 1,
        ),
        _make_chart_entry("Tie", "With Confidence with Kroft Ana"),
        _make_chart_entry("Tie", "Kroft Ana (FT. Ana Bo) with Cy"),
        _make_chart_entry(
            "Tie", f"{BEYOND_BMP}ft Cy{WIDE_SPACE}Featuring.{NO_BREAK}Dee"
        ),
        _make_chart_entry("Tie", "Cy feat. "),
        _make_chart_entry("???", " "),
        _make_chart_entry("", "!!! with Cy"),
        _make_chart_entry(f"Cafe{ACUTE} del Sol y Mar", "Cy with CY"),
        _make_chart_entry('Line\nbreak, "quoted"', "NULL"),
        _make_chart_entry("abcdefghijklmnopqrst", "abcdefghijklmnopqrst"),
        _make_chart_entry("Tie", "Cy", "2020-01-05"),
        _make_chart_entry("Tie", "Cy", "never", chart_name="undated"),
    ],
    "track_lookups": [
        _make_track_lookup(
            "blinding lanterns!",
            "ANA BO ft Cy",
            1,
            8,
            tags=f"pop, Pop,,{NO_BREAK}pop ,",
        ),
        _make_track_lookup(
            "Blinding Lanterns", "Ana Bo feat. Cy", 3, 8, duration_ms=2**31
        ),
        _make_track_lookup(
            "Blinding Lanterns", "Ana Boa", 2**61 + 1, 2**60, tags="NULL"
        ),
        _make_track_lookup("!", "", -4, 0, tags="", artist_uid=' a;b\\"c\r\n '),
        _make_track_lookup(None, "Cy", 5, tags="orphan"),
        _make_track_lookup("Tie", "Cy", tags="uncounted"),
    ],
    "audio_catalog": [
        _make_recording(
            "Blinding Lanterns",
            r"""[ 'An\a Bo' , "Cy O'Dun"]""",
            energy=NAN,
            loudness=-INF,
            explicit=True,
        ),
        _make_recording("BLINDING LANTERNS", "Ana Bo", energy=0.5),
        _make_recording("Lanterns, Blinding", "['Ana Bo']"),
        _make_recording("Blinding Lantern", "['Ana Bo']"),
        _make_recording("Binding Lanter", "['Ana Bo']"),
        _make_recording("Bindin Lante", "['Ana Bo']"),
        _make_recording("Tie", "['Cy', 'Dee'"),
        _make_recording("...", "[]"),
        _make_recording("Café del Sol y Mar", "['Cy']", pitch_key=70000),
        _make_recording("abcdefghijklmnopqrst", "abcdefghijklmnopqxyz"),
        _make_recording("abcdefghijklmnopqrst", "xyzdefghijklmnopqrst"),
        _make_recording(None, None),
    ],
    "landed_files": [
        _make_landed_file("none.csv", None),
        _make_landed_file("blank.csv", "\r\n\n"),
        _make_landed_file("no_suffix", "Country\nA\n"),
        _make_landed_file("page.csv", "<HTML>\n<body>", "cases_api"),
        _make_landed_file("narrow.csv", "Country,Date\nA,1/1/21", "cases_api"),
        _make_landed_file(
            "quotes.CSV",
            '"Country/Region", COUNTRY ,Deaths\r\n\r\n"A ""x"",\nB",C,1\r\nD"E\\,"",\r\n"F"G\n""\n',
        ),
        _make_landed_file(
            "late_faults.csv",
            "Country,Date,Confirmed\n"
            + _FIVE_DAY_CSV_ROWS
            + 'A,1/6/21,6,7\nA,1/7/21,900\n"A,1/8/21\nA,1/9/21,9',
        ),
        _make_landed_file(
            "early_fault.csv",
            "Country,Date,Confirmed\nA,1/6/21,6,7\n" + _FIVE_DAY_CSV_ROWS,
        ),
        _make_landed_file(
            "large.csv",
            "Country,Date,Confirmed\n"
            + "".join(f"A,1/1/21,{n if n % 5 else ''}\n" for n in range(2000)),
        ),
        _make_landed_file("again.json", '[{"country": "old"}]'),
        _make_landed_file(
            "again.json",
            '[{" Country ": " A ", "country/region": "B", "Deaths": 1e2}, {}, {"Date": null}]',
        ),
        _make_landed_file(
            "again.json", '[{"country": "older"}]', landed_at=datetime(2020, 1, 1)
        ),
        _make_landed_file(
            "gone.json", '[{"country": "A"}]', landed_at=datetime(2020, 1, 1)
        ),
        _make_landed_file("gone.json", '[{"country": "A"}] trailing'),
        _make_landed_file("object.json", '{"country": "A"}'),
        _make_landed_file("single.json", "[{'country': 'A'}]"),
        _make_landed_file("nothing.json", " [] "),
        _make_landed_file(
            "tree.xml",
            "<r><row><COUNTRY>A &amp; B</COUNTRY><Country>C</Country><Deaths/></row><other/></r>",
        ),
        _make_landed_file("cut.xml", "<r><row><Country>A</Country></row>"),
        _make_landed_file(
            "Deaths_confirmed.csv",
            "Country/Region, 1/2/21 ,2/30/21,2021-01-02,Total\nA,1,2,x,3\n B \n",
            "wide",
        ),
        _make_landed_file("unnamed.csv", "Province/State,1/2/21\nP,1e1\n", "wide"),
        _make_landed_file("deaths.json", '[{"1/2/21": 1}]', "wide"),
        _make_landed_file(
            "resumed.csv",
            2 * (_CHART_HEADER + "2021-01-02,12.0,NULL,Cy,1.5,3000000000,,TRUE\n")
            + "1/2/21,12, NULL,Cy,,,,1\n1/2/21,1.5,T,A\n",
            "charts",
        ),
    ],
}


def write_feeds_with_edge_cases(source_dir: Path, target_dir: Path) -> None:
    """Copy each feed and append its edge-case rows, assigning ids above the current maximum if it has row ids."""
    for feed, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(source_dir / f"{feed}.parquet")
        first_column = sample.column_names[0]
        if first_column in ("line_no", "file_id"):
            max_id = pc.max(sample[first_column]).as_py()
            rows = [
                {first_column: max_id + 2 * offset, **row}
                for offset, row in enumerate(rows, start=1)
            ]
        pq.write_table(
            pa.concat_tables([sample, pa.Table.from_pylist(rows, sample.schema)]),
            target_dir / f"{feed}.parquet",
        )
