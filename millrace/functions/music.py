"""Artist credit parsing, match keys, and metrics for chart entries and tracks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.arithmetic import rounded_quotient
from millrace.functions.text import (
    SPACE,
    WORD_CHARACTERS,
    first_match,
    normalise_text,
    strip,
)

# Keywords that introduce a featured artist. Java lookbehind works on whole code points only if the pattern itself
# contains a character above U+FFFF, which is why the literal U+10000 is included.
_FEATURING_MARKER = (
    f"(?<![{WORD_CHARACTERS}\U00010000])"
    + rf"(?i:(?:feat|featuring|ft)\.?|with){SPACE}++(?=.)"
)
_BEFORE_MARKER = rf"(?:[^fFwW]++|(?!{_FEATURING_MARKER}).)++"

_QUOTED = r"""(?:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
_OPTIONAL_SPACE = f"{SPACE}*+"
_NAME_LIST = rf"(?s)\A{_OPTIONAL_SPACE}\[{_OPTIONAL_SPACE}({_QUOTED})(?:{_OPTIONAL_SPACE},{_OPTIONAL_SPACE}{_QUOTED})*+{_OPTIONAL_SPACE},?{_OPTIONAL_SPACE}\]{_OPTIONAL_SPACE}\z"

KEY_SEPARATOR = " ||| "

# Weights of plays and listeners in the popularity score.
PLAYS_WEIGHT, LISTENERS_WEIGHT = 0.6, 0.4


def split_featuring(credit: Column) -> tuple[Column, Column]:
    """Split a credit into main and featured artists at the first 'feat.', 'featuring', 'ft.' or 'with'.

    A marker inside a word ('Kroft Ana') or at the very start ('With Confidence') is treated as part of the name, in
    which case the featured artists are null.
    """
    main_artist = F.regexp_extract(credit, rf"(?s)\A{SPACE}*+({_BEFORE_MARKER}|.*+)", 1)
    featured_artists = first_match(
        credit, rf"(?s)\A{SPACE}*+{_BEFORE_MARKER}{_FEATURING_MARKER}(.++)"
    )
    return strip(main_artist), strip(featured_artists)


def first_artist(artists: Column) -> Column:
    """Extract and normalise the first artist in a list such as `['Ana', "Bo"]`. Other text is normalised in full."""
    artist = F.regexp_replace(first_match(artists, _NAME_LIST), r"(?s)\\(.)", "$1")
    return normalise_text(F.coalesce(artist, artists))


def match_key(title_key: Column, artist_key: Column) -> Column:
    """Build a composite match key from a normalised title and artist."""
    return F.concat(title_key, F.lit(KEY_SEPARATOR), artist_key)


def chart_velocity(rank: Column, last_week_rank: Column) -> Column:
    """Return the week-over-week rank change (negative for a climb), or null if the track did not chart last week."""
    return rank.cast("long") - F.nullif(last_week_rank, F.lit(0))


def longevity_score(weeks_on_chart: Column, peak_position: Column) -> Column:
    """Divide weeks on the chart by peak position. Longer chart runs and better peaks score higher."""
    return rounded_quotient(weeks_on_chart, peak_position, 4, half_even=True)


def peak_ratio(peak_position: Column, rank: Column) -> Column:
    """Divide peak position by current rank. A ratio of 1 means the track is at its peak."""
    return rounded_quotient(peak_position, rank, 4, half_even=True)


def decade(year: Column) -> Column:
    """Round a year down to the start of its decade."""
    return year - F.pmod(year, F.lit(10))


def plays_per_listener(plays: Column, listeners: Column) -> Column:
    """Return the average number of plays per listener."""
    return rounded_quotient(plays, listeners, 2, half_even=True)


def log_count(count: Column) -> Column:
    """Return ln(1 + count), treating null and negative counts as 0."""
    return F.log1p(F.greatest(count, F.lit(0)))


def popularity_score(
    plays: Column, listeners: Column, max_log_plays: float, max_log_listeners: float
) -> Column:
    """Compute a weighted 0-100 score from the `log_count` of plays and listeners, each divided by its table maximum."""
    plays_score = PLAYS_WEIGHT * log_count(plays) / (max_log_plays or 1.0)
    listeners_score = (
        LISTENERS_WEIGHT * log_count(listeners) / (max_log_listeners or 1.0)
    )
    return F.bround(100 * (plays_score + listeners_score), 2)
