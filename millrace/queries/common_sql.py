"""DuckDB SQL builders shared by the reference queries."""

from __future__ import annotations

from collections.abc import Iterable

WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for `@` in the template and join the results with `separator`."""
    return separator.join(template.replace("@", name) for name in names)


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def parse_date(expr: str) -> str:
    """Return SQL that parses a string as a date, yielding null if it is invalid."""
    trimmed = strip_whitespace(expr)
    return rf"""CASE
        WHEN regexp_full_match({trimmed}, '\d{{4}}-\d\d-\d\d') THEN try_strptime({trimmed}, '%Y-%m-%d')
        WHEN regexp_full_match({trimmed}, '\d\d?/\d\d?/\d\d(\d\d)?')
            THEN try_strptime(regexp_replace({trimmed}, '/(\d\d)$', '/20\1'), '%m/%d/%Y')
    END::DATE"""


def finite_or_null(expr: str) -> str:
    """Return SQL that casts a number to double, yielding null for NaN and infinity."""
    return f"IF(isfinite(({expr})::DOUBLE), ({expr})::DOUBLE, NULL)"


def parse_number(expr: str) -> str:
    """Return SQL that parses a string as a finite double, yielding null if it is invalid."""
    trimmed = strip_whitespace(expr)
    is_decimal = (
        rf"regexp_full_match({trimmed}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return finite_or_null(f"IF({is_decimal}, TRY_CAST({trimmed} AS DOUBLE), NULL)")


def round_and_cast(expr: str, column_type: str) -> str:
    """Return SQL that rounds a number's shortest decimal form half away from zero and casts it (null on overflow)."""
    scale = column_type.rstrip(")").partition(",")[2] or 0
    return f"TRY_CAST(round(TRY_CAST(({expr})::VARCHAR AS DECIMAL(38,18)), {scale}) AS {column_type})"


def rounded_quotient(numerator: str, divisor: str, scale: int, half_even: bool) -> str:
    """Return SQL for the exact quotient of two integers, rounded to `scale` decimal places, as a double."""
    num = f"(abs({numerator}::HUGEINT) * {10**scale})"
    denom = f"nullif(abs({divisor}::HUGEINT), 0)"
    round_up_on_tie = f"({num} // {denom}) % 2 = 1" if half_even else "true"
    round_up = f"(2 * ({num} % {denom}) > {denom} OR (2 * ({num} % {denom}) = {denom} AND {round_up_on_tie}))"
    return f"((sign({numerator}) * sign({divisor}) * ({num} // {denom} + {round_up}::INT))::DOUBLE / {10**scale})"


def normalise_text(expr: str) -> str:
    """Return SQL that normalises a string to lowercase words separated by single spaces.

    DuckDB's `lower` lacks two Unicode special casing rules (dotted capital I and final sigma), so they run first.
    """
    special_cased = rf"regexp_replace(replace({expr}, 'İ', 'i' || chr(775)), '(\pL)Σ($|\PL)', '\1ς\2', 'g')"
    return rf"trim(regexp_replace(lower({special_cased}), '[^\pL\pN_]+', ' ', 'g'))"


def sort_tokens(expr: str) -> str:
    """Return SQL that sorts space-separated tokens in code point order."""
    return f"coalesce(array_to_string(list_sort(regexp_extract_all({expr}, '[^ ]+')), ' '), '')"


def similarity_join(left_query: str, right_query: str, condition: str = "true") -> str:
    """Return SQL for a brute-force fuzzy join: all row pairs `l`, `r` whose `text` similarity `score` is at least 85.

    One string is padded so that any character of the other can align with padding. The Levenshtein distance then
    equals the padded length minus the length of the longest common subsequence. Two lower bounds on the edit distance
    prune most pairs before this step.
    """
    letters = "aeioustrlnkh"
    letter_counts = expand_template(
        "length(text) - length(replace(text, '@', '')) AS count_@", letters
    )
    select_stats = f"SELECT *, length(text) AS size, {letter_counts} FROM"
    padded = "repeat('#', r.size) || regexp_replace(l.text, '(.)', '\\1' || repeat('#', r.size), 'g')"
    return f"""
        WITH near AS MATERIALIZED (
            SELECT l, r FROM ({select_stats} ({left_query})) l JOIN ({select_stats} ({right_query})) r
              ON {condition} AND 100 * abs(l.size - r.size) <= 15 * (l.size + r.size)
             AND 100 * ({expand_template("abs(l.count_@ - r.count_@)", letters, " + ")}) <= 15 * (l.size + r.size)
        ), nearer AS MATERIALIZED (
            SELECT * FROM near WHERE 100 * levenshtein(l.text, r.text) <= 60 * (l.size + r.size)
               AND (strlen(l.text || r.text) > l.size + r.size
                    OR 100 * levenshtein(l.text, r.text) <= 15 * (l.size + r.size))
        ), recoded AS (
            SELECT l, r, array_to_string(list_distinct(string_split('#' || l.text || r.text, '')), '') AS alphabet,
                   array_to_string([chr(code::INT) FOR code IN range(1, length(alphabet) + 1)], '') AS single_bytes,
                   translate({padded}, alphabet, single_bytes) AS padded,
                   translate(r.text, alphabet, single_bytes) AS plain
            FROM nearer
        ), scored AS MATERIALIZED (
            SELECT l, r, length(padded) - levenshtein(padded, plain) AS common,
                   coalesce(200e0 * common / nullif(l.size + r.size, 0), 100) AS score
            FROM recoded
        )
        SELECT l, r, score FROM scored WHERE score >= 85
    """


def deduplicate_rows(table: str) -> str:
    """Return SQL that deduplicates on all columns except `line_no`, keeping the first occurrence."""
    return (
        f"SELECT min(line_no) AS line_no, * EXCLUDE (line_no) FROM {table} GROUP BY ALL"
    )


def qualify_first_per_key(*key: str) -> str:
    """Return a QUALIFY clause that keeps the first row per key, ordered by `line_no`."""
    return f"QUALIFY row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY line_no) = 1"


def interpolate_column(column: str, partition_clause: str = "") -> str:
    """Return SQL that linearly interpolates a column along `place` within each window partition."""
    preceding = f"OVER ({partition_clause} ORDER BY place ROWS UNBOUNDED PRECEDING)"
    following = (
        f"OVER ({partition_clause} ORDER BY place DESC ROWS UNBOUNDED PRECEDING)"
    )
    prev_value, next_value = (
        f"last_value({column}::DOUBLE IGNORE NULLS) {window}"
        for window in (preceding, following)
    )
    non_null_pos = f"IF({column} IS NULL, NULL, place)"
    prev_pos, next_pos = (
        f"last_value({non_null_pos} IGNORE NULLS) {window}"
        for window in (preceding, following)
    )
    interpolated = f"{prev_value} + ({next_value} - {prev_value}) * (place - {prev_pos}) / nullif({next_pos} - {prev_pos}, 0)"
    return f"coalesce({column}::DOUBLE, {interpolated}, {prev_value}, {next_value})"


def clip_to_fences(column: str) -> str:
    """Return SQL that clips a double column to Tukey fences computed over the whole table."""
    q1, q3 = (
        f"quantile_cont({column}, {quantile}) OVER ()" for quantile in (0.25, 0.75)
    )
    return f"IF({column} IS NULL, NULL, least(greatest({column}, {q1} - 1.5 * ({q3} - {q1})), {q3} + 1.5 * ({q3} - {q1})))"
