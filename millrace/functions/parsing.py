"""Parsing and casting of untrusted values. Invalid input returns null and never raises, regardless of ANSI mode."""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from millrace.functions.text import SPACE, strip

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"
_ANY_DATE_PATTERN = rf"\A{SPACE}*+(?:(?!0000)\d{{4}}-\d\d-\d\d|\d\d?/\d\d?/(?!0000)\d\d(?:\d\d)?){SPACE}*+\z"
_NUMBER_PATTERN = (
    rf"\A{SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){SPACE}*+\z"
)


def parse_date(text: Column) -> Column:
    """Parse a valid date in yyyy-MM-dd, M/d/yyyy or M/d/yy (as 20yy) format, ignoring surrounding whitespace."""
    four_digit_year = F.regexp_replace(strip(text), r"/(\d\d)\z", "/20$1")
    year_first = F.regexp_replace(four_digit_year, r"(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return (
        F.when(text.rlike(_ISO_DATE_PATTERN), text)
        .when(text.rlike(_ANY_DATE_PATTERN), year_first)
        .try_cast("date")
    )


def parse_day_first(text: Column) -> Column:
    """Parse a valid date in d-M-yyyy or d-M-yy (as 20yy) format, or any format supported by `parse_date`."""
    return parse_date(
        F.regexp_replace(strip(text), r"\A(\d\d?)-(\d\d?)-(\d\d|\d{4})\z", "$2/$1/$3")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) <= sys.float_info.max, number)


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, fraction, exponent and surrounding whitespace."""
    # Array functions reference the input expression only once; a conditional would make Spark evaluate it again.
    numbers = F.regexp_extract_all(text, F.lit(_NUMBER_PATTERN)).cast("array<double>")
    return F.get(F.array_remove(F.array_remove(numbers, math.inf), -math.inf), 0)


def parse_whole(text: Column) -> Column:
    """Parse a whole number that fits in an int, regardless of notation: '12.0' returns 12 and '12.5' returns null."""
    number = parse_number(text)
    return F.when(number == F.rint(number), number.try_cast("int"))


def parse_flag(text: Column) -> Column:
    """Parse 'true' (case-insensitive) and '1' as true, and everything else, including null, as false."""
    return F.coalesce(F.lower(strip(text)).isin("true", "1"), F.lit(False))


def as_date(value: Column, source: DataType) -> Column:
    """Convert a string, date or timestamp to a date. Return null for other types."""
    if isinstance(source, (DateType, TimestampType, TimestampNTZType)):
        return value.cast("date")
    return parse_date(value if isinstance(source, StringType) else value.cast("string"))


def as_number(value: Column, source: DataType) -> Column:
    """Convert a string or numeric value to a finite number. Integers and decimals keep their type and precision."""
    if isinstance(source, StringType):
        return parse_number(value)
    return (
        finite_or_null(value) if isinstance(source, (DoubleType, FloatType)) else value
    )


def coerce_to_type(value: Column, source: DataType, target: DataType) -> Column:
    """Cast a value to the target column type, returning null if it is too long, out of range or unparseable.

    Numbers are rounded half away from zero, based on their shortest decimal representation.
    """
    if isinstance(target, VarcharType):
        text = value.cast("string")
        return F.when(F.length(text) <= target.length, text)
    if isinstance(target, DateType):
        return as_date(value, source)
    if isinstance(target, NumericType):
        value = as_number(value, source)
        if isinstance(target, IntegralType) and not isinstance(source, IntegralType):
            value = value.try_cast("decimal(19,0)")
    return value if source == target else value.try_cast(target.simpleString())


def overflows_type(value: Column, source: DataType, target: DataType) -> Column:
    """Check whether a parseable value exceeds the length or range of the target column type."""
    if isinstance(target, VarcharType):
        return F.coalesce(F.length(value) > target.length, F.lit(False))
    if isinstance(target, NumericType) and source != target:
        return F.isnotnull(as_number(value, source)) & F.isnull(
            coerce_to_type(value, source, target)
        )
    return F.lit(False)
