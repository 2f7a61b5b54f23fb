"""Parsing of CSV, JSON and XML documents stored in a column, each with its own schema.

Spark's readers require one schema for all documents and cannot identify which record is malformed, so documents are
split with column expressions instead: first into raw records, then into field names and values.
"""

from __future__ import annotations

from collections.abc import Iterator
from io import StringIO
from typing import IO
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.session import register_module_by_value

register_module_by_value(__name__)

# Only a leading quote opens a quoted field. All quantifiers are possessive, so matching is linear and needs no stack.
_UNQUOTED_TEXT = r"(?:[^,\r\n]++|\r(?!\n))*+"
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?+)?+{_UNQUOTED_TEXT}'
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"
_UNCLOSED = rf'\A(?:{_FIELD},)*+"{_QUOTED_TEXT}\z'

_STRICT_JSON = {"allowSingleQuotes": "false"}


def csv_records(document: Column, first: int | None = None) -> Column:
    """Split a CSV document into raw records, including the header and skipping empty lines.

    If set, `first` limits the number of records. Quoted fields may span lines, and an unclosed quote consumes the rest
    of the document.
    """
    if first:
        document = F.regexp_extract(
            document, rf"\A(?:(?:\r?\n)*+{_RECORD}){{0,{first}}}+", 0
        )
    return F.regexp_extract_all(document, F.lit(_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a CSV record into unquoted field values."""

    def unquote(field: Column) -> Column:
        content, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT})"?+(.*+)', group)
            for group in (1, 2)
        )
        value = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), value).otherwise(field)

    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD})"), 1
    )
    return F.when(record.contains('"'), F.transform(fields, unquote)).otherwise(
        F.split(record, ",")
    )


def csv_parse_error(record: Column, fields: Column, header: Column) -> Column:
    """Return 'unclosed_quote' or 'too_many_fields' if the record cannot be parsed against the header, else null."""
    unclosed = record.contains('"') & record.rlike(_UNCLOSED)
    return F.when(unclosed, "unclosed_quote").when(
        F.array_size(fields) > F.array_size(header), "too_many_fields"
    )


def json_records(document: Column) -> Column:
    """Split a JSON array of objects into one string per object. Return null for any other input."""
    # Spark ignores trailing content after a JSON value. Wrapping it in an outer array makes that a syntax error.
    wrapped = F.from_json(
        F.concat(F.lit("["), document, F.lit(",[]]")),
        "array<array<string>>",
        _STRICT_JSON,
    )

    def unwrap_if_valid(outer: Column) -> Column:
        records = F.get(outer, 0)
        return F.when(
            (F.array_size(outer) == 2)
            & F.forall(records, lambda record: record.startswith("{")),
            records,
        )

    return F.get(F.transform(F.array(wrapped), unwrap_if_valid), 0)


def xml_records(document: Column) -> Column:
    """Parse a document into an array of `xml_children` records. Return null if it is null, empty or malformed."""
    result_type = (
        "array<struct<name: string, names: array<string>, fields: array<string>>>"
    )
    return F.arrow_udf(_parse_xml_batch, result_type)(document)


def xml_children(source: IO) -> Iterator[dict]:
    """Yield a record per child of the root: its `name`, and the `names` and `fields` (leading text) of its children.

    Namespaces are stripped from names. Only one child is held in memory at a time.
    """

    def get_local_name(element: ElementTree.Element) -> str:
        return element.tag.rpartition("}")[2]

    events = ElementTree.iterparse(source, ["start", "end"])
    (_, root), depth = next(events), 0
    for event, element in events:
        depth += 1 if event == "start" else -1
        if depth == 0:
            yield {
                "name": get_local_name(element),
                "names": list(map(get_local_name, element)),
                "fields": [child.text for child in element],
            }
            root.clear()


def json_fields(record: Column) -> Column:
    """Parse a JSON object into a map of field names to string values, preserving field order."""
    return F.from_json(record, "map<string,string>", _STRICT_JSON)


def _parse_xml_batch(documents: pa.Array) -> pa.Array:
    def parse_document(document: str | None) -> list[dict] | None:
        try:
            return list(xml_children(StringIO(document)))
        except ElementTree.ParseError:
            return None

    record_type = pa.struct(
        {
            "name": pa.string(),
            "names": pa.list_(pa.string()),
            "fields": pa.list_(pa.string()),
        }
    )
    return pa.array(
        [parse_document(document) for document in documents.to_pylist()],
        pa.list_(record_type),
    )
