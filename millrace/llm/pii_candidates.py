"""Candidate span generation and feature extraction for PII detection.

Every regex runs in linear time: quantifiers are possessive or bounded, and a run of characters is only matched from
its start.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.llm.columns import let, prefix_scan

KINDS = ("email", "ip", "card", "phone", "ssn", "iban")
FEATURES = (
    *(f"is_{kind}" for kind in KINDS),
    "passes_check",
    "is_typical",
    "length",
    "digits",
    "groups",
    "glued_left",
    "glued_right",
    "beside_number",
    "cue_before",
    "counter_cue_before",
    "unit_after",
)
_CONTEXT_CHARS = 40

# Context keywords: cues for each PII kind, cues for non-PII numbers, and units that follow a quantity.
_CUES = {
    "email": "e-?mail|mail|contact|write|reach|courriel|correo",
    "ip": "ip|ipv[46]|host|server|client|address|login|connect",
    "card": "card|visa|mastercard|amex|credit|debit|carte|karte|tarjeta",
    "phone": "phone|tel|call|mobile|cell|fax|dial|whatsapp|tél|handy|móvil",
    "ssn": "ssn|social security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
}
_NEGATIVE_CUES = (
    "version|release|build|order|invoice|isbn|serial|tracking|ticket|part|item|model|section|page|chapter|total|price"
    "|timestamp|id|ref|reference|doi|hash|commit|token|key|score|year|date"
)
_UNITS = (
    "%|€|km|kg|ms|usd|eur|bytes|units|people|views|points|dollars|euros|rows|seconds"
)


@dataclass(frozen=True)
class CandidateGenerator:
    """A rule that generates candidates from the leftmost non-overlapping matches of a regex.

    `check` validates a match's checksum or range, and `typical` is a regex for the kind's usual format. If `certain`
    is set, a match is PII if and only if it passes the check; otherwise the model scores it.
    """

    kind: str
    pattern: str
    check: Callable[[Column], Column]
    typical: str = ""
    certain: bool = False


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _matches(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


def _passes_luhn(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .cast("int")
        )

    def check(value: Column) -> Column:
        total = F.aggregate(
            F.transform(F.split(F.reverse(_extract_digits(value)), ""), weight_digit),
            F.lit(0),
            lambda a, b: a + b,
        )
        return F.when(
            _has_digits(min_digits, max_digits)(value), total % 10 == 0
        ).otherwise(False)

    return check


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return (
            remainder * F.when(char <= "9", 10).otherwise(100)
            + F.conv(char, 36, 10).cast("int")
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(.{4})(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_LOCAL_PART_CHAR = "[A-Za-z0-9._%+-]"
_DOMAIN_LABEL_CHAR = "[A-Za-z0-9-]"
_OCTET_CHECK = _matches(
    r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})(?:[^0-9]++|$)){4}$"
)
_OBFUSCATED_DOT = r"(?: ?[\[(](?i:dot|\.)[\])] ?| (?i:dot) )"
_OBFUSCATED_AT = rf"(?: ?[\[(](?i:at)[\])] ?| @ |(?:@| (?i:at) )(?={_DOMAIN_LABEL_CHAR}{{1,63}}+{_OBFUSCATED_DOT}))"
_OBFUSCATED_DOMAIN = rf"{_DOMAIN_LABEL_CHAR}{{1,63}}+(?:(?:{_OBFUSCATED_DOT}|\.){_DOMAIN_LABEL_CHAR}{{1,63}}+){{1,6}}"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART_CHAR})){_LOCAL_PART_CHAR}++@{_DOMAIN_LABEL_CHAR}++(?:\.{_DOMAIN_LABEL_CHAR}++)++",
        F.isnotnull,
        certain=True,
    ),
    CandidateGenerator(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _OCTET_CHECK, certain=True
    ),
    CandidateGenerator(
        "card", r"[0-9](?:[ -]?[0-9])++", _passes_luhn(16, 19), certain=True
    ),
    CandidateGenerator(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", _has_digits(8, 15), certain=True
    ),
    CandidateGenerator(
        "email",
        rf"(?<!{_LOCAL_PART_CHAR}){_LOCAL_PART_CHAR}{{1,64}}+{_OBFUSCATED_AT}{_OBFUSCATED_DOMAIN}",
        _matches(r"(?i)[^a-z](?:[a-z]{2}|com|org|net|edu|gov|info)$"),
        r"(?i)[\[(]at[\])]|@",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]{0,2}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])",
        _OCTET_CHECK,
        r"\[\.\]",
    ),
    CandidateGenerator(
        "ip",
        r"[0-9A-Fa-f](?<![0-9A-Za-z:].)[0-9A-Fa-f]{0,3}+:(?:[0-9A-Fa-f]{0,4}+:){1,6}[0-9A-Fa-f]{1,4}+",
        _matches(r"^(?:[^:]+:){7}[^:]+$|^(?:[^:]+:)+(?::[^:]+)+$"),
        "^(?:2[0-9a-f]|f[de])[0-9a-f]{2}:",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{1,4}|[0-9]{6}\1[0-9]{4,5})(?![0-9])",
        _passes_luhn(13, 16),
        r"^(?:(?:4[0-9]|5[1-5]|6[05])[0-9]{2}(?:[ .-]?[0-9]{4}){3}|3[47][0-9]{2}[ .-]?[0-9]{6}[ .-]?[0-9]{5})$",
    ),
    CandidateGenerator(
        "phone",
        r"[(0-9](?<![0-9].)[0-9]{1,5}\)?(?:[ ./-]?[0-9]{2,4}){2,4}(?![0-9])",
        _has_digits(9, 13),
        r"^(?:\([0-9]{3}\) ?[0-9]{3}-|[0-9]{3}-[0-9]{3}-|[0-9]{3}\.[0-9]{3}\.)[0-9]{4}$",
    ),
    CandidateGenerator(
        "ssn",
        r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
        _matches(r"^(?!000|666|9)[0-9]{3}[ -]?(?!00)[0-9]{2}[ -]?(?!0000)[0-9]{4}$"),
        "-",
    ),
    CandidateGenerator(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?![0-9A-Za-z])",
        _passes_mod_97,
        " ",
    ),
)
# Text that does not match this pattern cannot match any generator.
_PREFILTER_PATTERN = r"[0-9@:\[(]| (?i:dot) "


def find_candidates(text: Column) -> Column:
    """Return the candidate spans from all generators for a non-null text. Spans may overlap.

    Each span has a `kind`, `start` and `end` code point offsets (0-based, end exclusive) and a `certain` flag.
    `features` is populated only when `certain` is false.
    """
    candidates = F.concat(*[_match_spans(text, generator) for generator in GENERATORS])

    def add_features(span: Column) -> Column:
        fields = [
            span[name].alias(name) for name in ("kind", "start", "end", "certain")
        ]
        return F.struct(
            *fields, F.when(~span["certain"], _extract_features(span)).alias("features")
        )

    eligible = F.filter(
        candidates, lambda span: span["passes_check"] | ~span["certain"]
    )
    return F.when(
        text.rlike(_PREFILTER_PATTERN), F.transform(eligible, add_features)
    ).otherwise(F.array())


def _match_spans(text: Column, generator: CandidateGenerator) -> Column:
    """Return a span for each match of the generator's pattern.

    Matches and the gaps between them cover the whole text, so offsets are the cumulative sum of their lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = F.concat_ws("", F.get(gaps, i - 1), F.get(matches, i - 1), gaps[i])
            return F.struct(
                F.lit(generator.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                F.lit(generator.certain).alias("certain"),
                generator.check(matches[i]).alias("passes_check"),
                matches[i].rlike(generator.typical).alias("is_typical"),
                matches[i].alias("value"),
                F.right(before, F.lit(_CONTEXT_CHARS)).alias("before"),
                F.left(
                    F.concat_ws("", gaps[i + 1], F.get(matches, i + 1)),
                    F.lit(_CONTEXT_CHARS),
                ).alias("after"),
            )

        segment_lengths = F.transform(
            matches, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(prefix_scan(segment_lengths, add), build_span)

    def locate_matches(matches: Column) -> Column:
        gaps_expr = F.when(F.size(matches) > 0, F.split(text, generator.pattern))
        return let(gaps_expr, lambda gaps: build_spans(matches, gaps))

    return let(F.regexp_extract_all(text, F.lit(generator.pattern), 0), locate_matches)


def _extract_features(span: Column) -> Column:
    kind, value, before, after = (
        span[name] for name in ("kind", "value", "before", "after")
    )
    cue_matches = [
        F.when(kind == name, before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})"))
        for name, cues in _CUES.items()
    ]
    features = {
        **{f"is_{name}": kind == name for name in KINDS},
        "passes_check": span["passes_check"],
        "is_typical": span["is_typical"],
        "length": F.length(value),
        "digits": F.length(_extract_digits(value)),
        "groups": F.regexp_count(value, F.lit("[0-9A-Za-z]+")),
        "glued_left": before.rlike(r"(?:[\p{L}_$€£#]|[0-9][.,:/-]?)\z"),
        "glued_right": after.rlike(r"^(?:[\p{L}_]|[.,:/-]?[0-9])"),
        "beside_number": before.rlike(r"[0-9] \z") | after.rlike("^ [0-9]"),
        "cue_before": F.coalesce(*cue_matches),
        "counter_cue_before": before.rlike(
            rf"(?i)\b(?:{_NEGATIVE_CUES})s?\b.{{0,12}}\z"
        ),
        "unit_after": after.rlike(rf"(?i)^ ?(?:{_UNITS})(?!\p{{L}})"),
    }
    return F.array(*[features[name].cast("int") for name in FEATURES])
