"""Tests that the file readers either return every record from every file or raise an error."""

import gzip
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from millrace.sources.files import read_any, read_csv, read_json, read_xml
from millrace.sources.formats import LINE_BREAKS_SETTING, MalformedInput
from tests.compare import assert_rows, collect_sorted_rows


def collect_in_file_order(df):
    return [row[1:] for row in collect_sorted_rows(df)]


def test_reads_mixed_json_layouts_from_one_directory(spark, inbox):
    files = {
        "a": '\n[{"n": 1, "s": "x\\ny"},\n{"n": 2},\n{"n": 3}]',
        "b": '{"n": 4}\n\n{"n": 5}\n',
    }
    files["c"] = '{\n"n": 6\n}'
    input_dir = inbox({f"{name}.json": content for name, content in files.items()})
    assert collect_in_file_order(read_json(spark, input_dir)) == [
        (1, "x\ny"),
        *((n, None) for n in range(2, 7)),
    ]
    assert collect_in_file_order(read_json(spark, input_dir, "n int")) == list(
        zip(range(1, 7))
    )


def test_reads_xml_root_children_as_records_with_string_values(spark, inbox):
    input_dir = inbox(
        {
            "a.xml": "<all><meta><by>Ana</by></meta><row><n>007</n></row><row><n>1</n><n> 2.0</n></row></all>",
            "b.xml": f"<!--{'x' * 70_000}--><days><day><n>3<deep><n>9</n></deep></n></day><day/></days>",
        }
    )
    df = read_xml(spark, input_dir)
    assert df.columns == ["line_no", "by", "n"]
    assert collect_in_file_order(df) == [
        ("Ana", None),
        (None, "007"),
        (None, " 2.0"),
        (None, "3"),
        (None, None),
    ]


# Synthetic, deliberately corrupt files.
@pytest.mark.parametrize(
    ("record", "fault"),
    [
        ("Korea, South,1/1/21,5", "too_many_fields"),
        ('"Peru,1/1/21,5', "unclosed_quote"),
        ('A,1,"5', "unclosed_quote"),
    ],
)
def test_malformed_csv_record_raises_instead_of_losing_data(
    spark, inbox, record, fault
):
    input_dir = inbox(
        {
            "cases.csv": f"Country,Date,Confirmed\nChad,1/1/21,1\n{record}\nMali,1/1/21,2\n"
        }
    )
    with pytest.raises(MalformedInput, match=f"cases.csv: {fault}"):
        read_any(spark, f"{input_dir}/cases.csv")


# Synthetic, deliberately corrupt files.
@pytest.mark.parametrize(
    "files",
    [
        {"x.json/a": '{"n": 1}\n{"n": \n'},
        {"x.json/a": '[{"n": 1},\n{"n"', "x.json/b": '{"n": 1}\n'},
        {"x.xml/a": "<all><row><n>1</n></row>"},
        {"x.csv/a": "m,n\n1,2\n", "x.csv/b": "n,m\n1,2\n"},
    ],
)
def test_corrupt_files_and_mismatched_headers_raise(spark, inbox, files):
    with pytest.raises(
        (PySparkException, Py4JJavaError),
        match="MALFORMED_RECORD|well-formed|FAILED_READ_FILE",
    ):
        read_any(
            spark, f"{inbox(files)}/{next(iter(files))[:-2]}", numbered=False
        ).collect()


def test_reads_valid_csv_with_short_records_quotes_and_line_breaks(spark, inbox):
    multiline_text = "long\n" * 400_000
    input_dir = inbox(
        {"a.csv": f'm;n\r\n"x;\n""y""";1,5\r\n\r\n5" disk\r\n"{multiline_text}";"z"'}
    )
    df = read_any(spark, f"{input_dir}/a.csv", numbered=False, sep=";")
    assert_rows(df, [('x;\n"y"', "1,5"), ('5" disk', None), (multiline_text, "z")])


def test_csv_file_is_splittable_when_multiline_is_disabled(spark, inbox, configured):
    input_dir = inbox({"a.csv": "line_no\n" + "".join(f"{n}\n" for n in range(900))})
    with configured("spark.sql.files.maxPartitionBytes", 500), configured(
        LINE_BREAKS_SETTING, False
    ):
        partition_ids = collect_sorted_rows(
            read_csv(spark, input_dir).selectExpr("spark_partition_id()")
        )
    assert len(partition_ids) == 900 and len(set(partition_ids)) > 3


def test_reads_gzipped_and_uncompressed_xml_together(spark, inbox):
    input_dir = inbox({"a.xml": "<all><row><n>1</n></row></all>"})
    Path(input_dir, "b.xml.gz").write_bytes(
        gzip.compress(b"<all><day><n>2</n></day></all>")
    )
    assert collect_in_file_order(read_xml(spark, input_dir)) == [("1",), ("2",)]


def test_staged_copy_of_mixed_json_layouts_is_smaller_than_input(spark, inbox):
    records = [
        f'{{"line_no": {n}, "remark": "{"no change since yesterday " * 4}"}}'
        for n in range(4000)
    ]
    files = {
        "a.json": "\n".join(records[:2000]),
        "b.json": "[\n" + ",\n".join(records[2000:]) + "\n]",
    }
    df = read_json(spark, inbox(files))
    assert_rows(df.select("line_no"), list(zip(range(4000))))
    staged_bytes = sum(
        Path(urlparse(file).path).stat().st_size for file in df.inputFiles()
    )
    assert staged_bytes < sum(map(len, files.values())) / 2
