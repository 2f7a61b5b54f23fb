"""Licence scanning by sentences and rules (after German, Manabe and Inoue 2010), in SQL functions alone.

A text is cut into sentences, and those about licensing are normalised and mapped to the identifiers of known licence
sentences. Ordered rules then match the sequence of identifiers. Line breaks, comment markers, case and punctuation
make no difference, while a missing clause does, and merely mentioning a licence grants none.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import any_of
from millrace.llm.columns import let, text_or_empty, expand_struct
from millrace.llm.keywords import required_words
from millrace.llm.licence_rules import CATEGORIES, RULES, SENTENCE_PATTERNS, LicenceRule

UNKNOWN = "Unknown"

_SPDX_TAG = "SPDX-License-Identifier:"
_SENTENCE_END = "|".join(
    [
        r"[.!?;](?<!\b(?i:v|ver|inc|ltd|corp|co|e\.g|i\.e)\.)[\"')]*+\s(?!\W{0,20}(?:either\W{1,20})?version)",
        r":(?<=\b(?i:met|conditions|restrictions):)",
        r"\n[^\p{L}\p{N}\n]*+(?:\n|(?=Copyright|SPDX|Licen[sc]e:|Licensed|Released|All rights|This ))",
    ]
)
# An unrecognised sentence is worth a look if it speaks of terms in one of these ways.
_LICENCE_TERMS_PATTERN = r"\b(?:licensed under|spdx license|under (?:\S+ ){0,8}license|permission is (?:hereby )?granted)\b"


def scan_licences(
    docs: DataFrame,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenceRule] = RULES,
    keywords: Sequence[str] | None = None,
    text_column: str = "text",
) -> DataFrame:
    """Add `licences`, sorted; `licence_category`, the most restrictive of theirs; and the evidence, `sentence_ids`.

    Without a licence the category is 'unknown' if a sentence states terms that no rule resolves, and else 'none', as
    for a null or empty text. Texts of any length are scanned whole. Where patterns or rules compete, the earlier wins.
    Each row is scanned on its own, so repeated rows and empty tables need no rule. Other columns pass through.
    `keywords` are those of `sentence_ids`.
    """

    def verdict(ids: Column, matched: Column) -> Column:
        strictest = F.get(F.lit(list(CATEGORIES)), F.array_max(matched["strictness"]))
        is_open = F.exists(ids, lambda name: (name == UNKNOWN) | name.endswith("Grant"))
        return F.struct(
            F.sort_array(F.array_distinct(matched["licence"])).alias("licences"),
            F.coalesce(strictest, F.when(is_open, "unknown").otherwise("none")).alias(
                "licence_category"
            ),
            ids.alias("sentence_ids"),
        )

    found = sentence_ids(text_or_empty(text_column), sentences, keywords)
    return expand_struct(
        docs,
        let(
            found,
            lambda ids: let(
                _matched_rules(ids, rules), lambda hits: verdict(ids, hits)
            ),
        ),
    )


def sentence_ids(
    text: Column,
    sentences: Mapping[str, str] = SENTENCE_PATTERNS,
    keywords: Sequence[str] | None = None,
) -> Column:
    """The identifiers of a text's licence sentences, in order.

    Only sentences with one of the `keywords` are examined. By default these are derived from the patterns, so that
    no sentence that could match is skipped. With `[""]` every sentence is examined.
    """
    patterns = {**sentences, UNKNOWN: _LICENCE_TERMS_PATTERN}
    keywords = required_words(patterns.values()) if keywords is None else keywords

    def has_keyword(part: Column) -> Column:
        return let(
            _normalise_spelling(part),
            lambda spelled: any_of(spelled.contains(keyword) for keyword in keywords),
        )

    def identify(sentence: Column) -> Column:
        return F.coalesce(
            *[
                F.when(sentence.rlike(pattern), name)
                for name, pattern in patterns.items()
            ]
        )

    one_per_tag = F.regexp_replace(
        text, f" (?:AND|OR) (?<={_SPDX_TAG}.{{0,200}})", f"\n{_SPDX_TAG} "
    )
    relevant = F.filter(
        F.split(F.when(has_keyword(text), one_per_tag).otherwise(""), _SENTENCE_END),
        has_keyword,
    )
    return F.array_compact(
        F.transform(relevant, lambda sentence: let(normalise(sentence), identify))
    )


def normalise(sentence: Column) -> Column:
    """Lower case, one spelling of "license" and "copyright", and no punctuation but that of version numbers."""
    return F.trim(
        F.regexp_replace(
            _normalise_spelling(sentence),
            r"(?:[^\p{L}\p{N}.+]|(?<![0-9])[.+]|\.(?![0-9]))++",
            " ",
        )
    )


def _normalise_spelling(text: Column) -> Column:
    return F.replace(
        F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")),
        F.lit("©"),
        F.lit(" copyright "),
    )


def _matched_rules(ids: Column, rules: Sequence[LicenceRule]) -> Column:
    """The rules that match, one after the other, in what the earlier ones left of the sequence."""

    def pattern(rule: LicenceRule) -> str:
        parts = (
            f"(?:<{re.escape(name.rstrip('?'))}>){'?' * name.endswith('?')}"
            for name in rule.sentences.split()
        )
        return "".join(parts)

    def apply(state: Column, rule: Column) -> Column:
        rest = F.regexp_replace(state["rest"], rule["pattern"], "<>")
        hits = F.array_append(state["hits"], rule)
        after = F.struct(rest.alias("rest"), hits.alias("hits"))
        applies = F.contains(state["rest"], rule["anchor"]) & F.rlike(
            state["rest"], rule["pattern"]
        )
        return F.when(
            applies & ~(rule["fallback"] & (F.size(state["hits"]) > 0)), after
        ).otherwise(state)

    records = [
        {
            "licence": rule.licence,
            "strictness": CATEGORIES.index(rule.category),
            "anchor": next(
                f"<{name}>" for name in rule.sentences.split() if not name.endswith("?")
            ),
            "pattern": pattern(rule),
            "fallback": rule.fallback,
        }
        for rule in rules
    ]
    listing = "array<struct<licence: string, strictness: int, anchor: string, pattern: string, fallback: boolean>>"
    applicable = F.when(
        F.size(ids) > 0, F.from_json(F.lit(json.dumps(records)), listing)
    ).otherwise(F.array())
    written = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    start = F.struct(written.alias("rest"), F.array().cast(listing).alias("hits"))
    return F.aggregate(applicable, start, apply)["hits"]
