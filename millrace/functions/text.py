"""Unicode-aware trimming and normalisation of free text into comparison keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
_SPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACE_CODE_POINTS))
SPACE = r"\p{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace. Unlike `trim`, this handles tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def first_match(text: Column, pattern: str) -> Column:
    """Extract the capture group of the first match. Unlike `regexp_extract`, this returns null if nothing matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern)), 0)


def blank_to_null(text: Column) -> Column:
    """Strip surrounding whitespace and convert empty strings to null."""
    return F.nullif(strip(text), F.lit(""))


def normalise_text(text: Column) -> Column:
    """Normalise text to lowercase words of letters, numbers and underscores, separated by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), f"[^{WORD_CHARACTERS}]+", " "))


def sort_words(text: Column) -> Column:
    """Sort space-separated words by code point so that comparisons ignore word order."""
    return F.array_join(F.sort_array(F.array_remove(F.split(text, " "), "")), " ")


def contains_ignore_case(text: Column, substring: str) -> Column:
    """Check whether the text contains `substring`, ignoring case. `substring` must be lowercase."""
    return F.contains(F.lower(text), F.lit(substring))
