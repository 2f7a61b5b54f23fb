"""Sentence patterns for common licence notices, and rules that map sentence sequences to licences.

Patterns match normalised text: lower case, with "license" spelled with an s and punctuation replaced by single spaces,
except for dots and plus signs in version numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)


@dataclass(frozen=True)
class LicenceRule:
    """A rule that maps a space-separated sequence of sentence ids to a licence. A trailing `?` makes an id optional.

    A `fallback` rule applies only if no other licence has matched.
    """

    licence: str
    category: str
    sentences: str
    fallback: bool = False


_VERB = "(?:licensed|released|distributed|available|published|provided|covered|governed|modify it|subject)"
_GRANT = rf"\b(?:{_VERB} (?:under|by|to)|spdx license identifier|^license)\b"
_DATED_TITLE = r"^(?=.{0,50} version [0-9.]+ (?:[0-9]+ )?(?:january|february|june|november) [0-9]{4})"
_CREDIT_LINE = r"\bcopyright .{0,60}? (?=cc by)"
_LICENCE_PREFIX = rf"(?:{_GRANT}(?: (?:the|an?|terms|and|conditions|of|either)){{0,8}} |{_DATED_TITLE}|{_CREDIT_LINE})"

# Licences that a single sentence can grant by name, as (identifier, category, name pattern).
_NAMED_LICENCES = [
    ("MIT", "permissive", "mit|expat"),
    (
        "Apache-2.0",
        "permissive",
        r"apache(?: software)?(?: license)?(?: version| v)? ?2(?:\.0)?",
    ),
    ("BSD-2-Clause", "permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
    (
        "BSD-3-Clause",
        "permissive",
        "bsd 3 clause|(?:3 clause|new|revised|modified) bsd",
    ),
    ("BSD", "permissive", "bsd"),
    ("ISC", "permissive", "isc"),
    ("Zlib", "permissive", "zlib"),
    ("BSL-1.0", "permissive", r"boost software license|bsl 1\.0"),
    (
        "MPL-2.0",
        "copyleft",
        r"(?:mozilla public license|mpl)(?: version| v)? ?2(?:\.0)?",
    ),
    (
        "EPL-2.0",
        "copyleft",
        r"(?:eclipse public license|epl)(?: version| v)? ?2(?:\.0)?",
    ),
    ("GFDL", "copyleft", "gnu free documentation license|gfdl"),
    ("Unlicense", "public_domain", "unlicense"),
    ("CC0-1.0", "public_domain", "(?:creative commons )?cc0|creative commons zero"),
]
# GNU licence families with their versions, and Creative Commons conditions with their name patterns.
_GNU_LICENCES = [
    ("AGPL", "affero ", ["3.0"]),
    ("LGPL", "(?:lesser|library) ", ["3.0", "2.1", "2.0"]),
    ("GPL", "", ["3.0", "2.0"]),
]
_CC_CONDITIONS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv(?:ative)?s?(?: works)?",
}
_CC_CATEGORIES = {
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
    "BY-NC": "non_commercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}


def _build_gnu_patterns() -> list[tuple[str, str, str]]:
    licences = []
    for family, qualifier, versions in _GNU_LICENCES:
        family_pattern = (
            f"(?:gnu )?(?:{qualifier}general public license|{family.lower()})"
        )
        for version in versions:
            version_pattern = version.replace(".0", r"(?:\.0)?").replace(".1", r"\.1")
            full_pattern = rf"{family_pattern}(?: ?v? ?|.{{0,80}}? version ){version_pattern}(?![.0-9])"
            licences += [
                (
                    f"{family}-{version}-or-later",
                    "copyleft",
                    rf"{full_pattern}(?:\+|.{{0,60}}? later)",
                ),
                (f"{family}-{version}", "copyleft", full_pattern),
            ]
        licences.append((family, "copyleft", family_pattern))
    return licences


def _build_cc_patterns() -> list[tuple[str, str, str]]:
    licences = []
    for code, category in _CC_CATEGORIES.items():
        conditions = "".join(
            f" (?:{_CC_CONDITIONS[condition]})" for condition in code.split("-")[1:]
        )
        pattern = f"(?:creative commons|cc) (?:by|attribution){conditions}"
        licences += [
            (f"CC-{code}-{major}.0", category, rf"{pattern}(?: license)? {major}\.0")
            for major in (4, 3)
        ]
        licences.append((f"CC-{code}", category, pattern))
    return licences


_ALL_NAMED_LICENCES = [*_NAMED_LICENCES, *_build_gnu_patterns(), *_build_cc_patterns()]

# Order matters: each sentence is assigned the id of the first pattern it matches.
SENTENCE_PATTERNS = {
    "Denial": rf"\b(?:not|never|no longer|isn t|wasn t)(?: be| been| yet)? {_VERB} under\b",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MitNotice": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification are permitted",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software must display",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZlibOrigin": "the origin of this software must not be misrepresented",
    "UnlicenseGrant": "this is free and unencumbered software released into the public domain",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    **{
        f"Names:{name}": rf"{_LICENCE_PREFIX}(?:{pattern})(?![a-z0-9])"
        for name, _, pattern in _ALL_NAMED_LICENCES
    },
    "Dedication": r"\bthis\b.{0,40}? is(?: hereby| released| dedicated| placed){0,3} (?:in|into|to) the public domain",
    "CopyingBanned": "unauthori[sz]ed (?:copying|reproduction|use|distribution).{0,80}? prohibited",
    "AsIs": r"\b(?:provided|distributed)\b.{0,60}? as is\b",
    "NoWarranty": "distributed in the hope that it will be useful but without any warranty",
    "NoLiability": "in no event (?:shall|will).{0,80}? liable",
    "RightsReserved": "all rights reserved|tous droits réservés|alle rechte vorbehalten|derechos reservados",
    "Copyright": r"\bcopyright (?:c |copyright )?[0-9]{4}",
}

# Rules are applied in order and consume the sentences they match, so a longer sequence must come before any of its
# subsequences.
RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    LicenceRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"
    ),
    LicenceRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    LicenceRule("MIT", "permissive", "MitGrant MitNotice AsIs? NoLiability?"),
    LicenceRule("MIT-0", "permissive", "MitGrant AsIs NoLiability?"),
    LicenceRule("ISC", "permissive", "IscGrant AsIs? NoLiability?"),
    LicenceRule("Zlib", "permissive", "ZlibGrant ZlibOrigin"),
    LicenceRule("Unlicense", "public_domain", "UnlicenseGrant"),
    *(
        LicenceRule(name, category, f"Names:{name}")
        for name, category, _ in _ALL_NAMED_LICENCES
    ),
    LicenceRule("Public-Domain", "public_domain", "Dedication"),
    LicenceRule("Proprietary", "proprietary", "RightsReserved? CopyingBanned"),
    LicenceRule("All-Rights-Reserved", "proprietary", "RightsReserved", fallback=True),
)
