"""Slow, pure Python reference implementations used to verify the Spark results."""

from __future__ import annotations

import json
import math
import re
from datetime import date
from xml.etree import ElementTree

import numpy as np


def similarity(left: str, right: str) -> float:
    previous = [0] * (len(right) + 1)
    for left_char in left:
        current = [0]
        for i, right_char in enumerate(right):
            current.append(
                previous[i] + 1
                if left_char == right_char
                else max(previous[i + 1], current[-1])
            )
        previous = current
    return 200 * previous[-1] / (len(left) + len(right)) if left or right else 100.0


def interpolate(values: list) -> list:
    known_points = [(i, value) for i, value in enumerate(values) if value is not None]
    return (
        np.interp(range(len(values)), *zip(*known_points)).tolist()
        if known_points
        else values
    )


def day(text: str | None) -> date | None:
    text = (text or "").strip()
    if match := re.fullmatch(r"(\d{4})-(\d\d)-(\d\d)", text, re.ASCII):
        year, month, day_of_month = match.groups()
    elif match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d{4}|\d\d)", text, re.ASCII):
        month, day_of_month, year = match.groups()
    else:
        return None
    try:
        return date(
            int(year) + (2000 if len(year) == 2 else 0), int(month), int(day_of_month)
        )
    except ValueError:
        return None


def number(text: str | None) -> float | None:
    text = (text or "").strip()
    match = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if match and math.isfinite(float(text)) else None


def parse_csv_rows(text: str) -> list[list[str] | None]:
    """Parse CSV text into rows of fields, character by character. A row with an unterminated quote is None."""
    rows = []
    fields = [""]
    pos = 0
    at_field_start = True
    in_record = False
    while pos < len(text):
        if text[pos] == "\n" or text.startswith("\r\n", pos):
            rows += [fields] if in_record else []
            fields = [""]
            pos = text.index("\n", pos) + 1
            at_field_start = True
            in_record = False
            continue
        in_record = True
        if at_field_start and text[pos] == '"':
            pos += 1
            while text[pos : pos + 1] != '"' or text.startswith('""', pos):
                if pos >= len(text):
                    return [*rows, None]
                fields[-1] += text[pos]
                pos += 2 if text[pos] == '"' else 1
        elif text[pos] == ",":
            fields.append("")
        else:
            fields[-1] += text[pos]
        at_field_start, pos = text[pos] == ",", pos + 1
    return [*rows, fields] if in_record else rows


def validate_file(file: dict) -> str:
    if not file["body"]:
        return "missing" if file["body"] is None else "empty"
    if not file["file_name"].lower().endswith(".csv"):
        return "ok"
    sample_rows = parse_csv_rows(file["body"])[:6]
    if any(row is None or len(row) > len(sample_rows[0]) for row in sample_rows):
        return "unparsable"
    if len(sample_rows) < 2:
        return "no_rows"
    if file["feed"] == "cases_api" and re.search(
        "<html|<!doctype", sample_rows[0][0].lower()
    ):
        return "html"
    return (
        "few_columns"
        if file["feed"] == "cases_api" and len(sample_rows[0]) < 3
        else "ok"
    )


def parse_records(
    file: dict, formats: tuple[str, ...] = ("csv",)
) -> list[list[tuple[str, str | None]]]:
    """Return a file's valid records as lists of (field name, trimmed value) pairs."""
    suffix, records = file["file_name"].lower().rpartition(".")[2], []
    if validate_file(file) != "ok" or suffix not in formats:
        return []
    if suffix == "csv":
        header, *rows = parse_csv_rows(file["body"])
        records = [
            zip(header, row + [""] * len(header))
            for row in rows
            if row and len(row) <= len(header)
        ]
    try:
        if suffix == "json":
            parsed = json.loads(
                file["body"], object_pairs_hook=tuple, parse_int=str, parse_float=str
            )
            records = parsed if isinstance(parsed, list) else []
        if suffix == "xml":
            records = [
                [(child.tag, child.text) for child in row]
                for row in ElementTree.fromstring(file["body"])
            ]
    except (ValueError, ElementTree.ParseError):
        return []
    return [
        [
            (name.strip().lower(), (value or "").strip() or None)
            for name, value in record
        ]
        for record in records
    ]


def field(record: list[tuple[str, str | None]], *names: str) -> str | None:
    return next((value for name, value in record if name in names), None)


def parse_case_rows(file: dict) -> list[tuple]:
    if file["feed"] not in ("cases", "cases_api"):
        return []
    return [
        (
            field(record, "country/region", "country"),
            field(record, "province/state", "province"),
            day(field(record, "date")),
            *(
                number(field(record, metric))
                for metric in ("confirmed", "deaths", "recovered")
            ),
        )
        for record in parse_records(file, ("csv", "json", "xml"))
    ]


def summarize_current_files(files: list[dict]) -> list[tuple]:
    versions_by_name: dict[str, list[dict]] = {}
    for file in files:
        if file["feed"] in ("cases", "cases_api"):
            versions_by_name.setdefault(file["file_name"], []).append(file)
    summaries = []
    for name, versions in versions_by_name.items():
        current = max(versions, key=lambda file: (file["landed_at"], file["file_id"]))
        rows = parse_case_rows(current)
        dates, counts = ([row[i] for row in rows if row[i] is not None] for i in (2, 3))
        stats = (
            len(rows),
            min(dates, default=None),
            max(dates, default=None),
            sum(counts) if counts else None,
        )
        summaries.append(
            (name, current["file_id"], current["landed_at"], len(versions), *stats)
        )
    return summaries
