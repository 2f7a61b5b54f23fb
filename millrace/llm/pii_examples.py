"""Synthetic labelled sentences for training the PII detector when no annotated corpus is available.

All examples are generated from templates and random digits. Both PII and hard negatives, such as dates, versions and
order numbers, appear after context cues, among neutral filler words, and next to other numbers.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from millrace.session import create_literal_df

# Template placeholders: # is a digit, N a digit from 2 to 9, H a hex digit, L an uppercase letter and W a word. Each
# kind maps to its unambiguous templates, the templates that count as PII only after a cue, and its cues.
_PII_TEMPLATES = {
    "email": (
        [
            "W [at] W [dot] com",
            "W(at)W.org",
            "W.W[at]W[.]net",
            "W at W dot com",
            "W @ W.de",
            "W## (at) W (dot) edu",
        ],
        [],
        ["email", "write to", "contact:", "reach me at", "E-Mail:"],
    ),
    "ip": (
        [
            "1##[.]N#[.]#[.]N#",
            "N#.1##.#[.]1##",
            "2HHH:HHH::HHHH",
            "fe80::HHHH:HHH",
            "2HHH:HHHH:H:HH:HHHH:HHH:HH:HHHH",
        ],
        [],
        ["IP", "client", "login from", "the host", "address:"],
    ),
    "card": (
        [
            "4" + "#" * 15,
            "4###.####.####.####",
            "52## #### #### ####",
            "37## ###### #####",
            "34#############",
        ],
        ["4############", "36## ###### ####", "30############"],
        ["card", "credit card number:", "Visa", "paid by Amex", "tarjeta"],
    ),
    "phone": (
        ["(N##) N##-####", "N##-N##-####", "N##.N##.####", "(N##)N##-####"],
        [
            "N#########",
            "0N# #### ####",
            "0N ## ## ## ##",
            "0N##/#######",
            "N## ### ###",
            "N##-####",
            "N## N## ####",
        ],
        [
            "phone:",
            "call me on",
            "Tel.",
            "mobile",
            "fax",
            "my phone number is",
            "téléphone",
        ],
    ),
    "ssn": (
        ["1##-N#-N###", "5##-N#-N###"],
        ["4##N#N###", "2## N# N###"],
        ["SSN", "social security number", "SSN:"],
    ),
    "iban": (
        [
            "DE## #### #### #### #### ##",
            "GB## LLLL #### #### #### ##",
            "FR" + "#" * 25,
            "NL##LLLL##########",
        ],
        [],
        ["IBAN", "transfer to", "bank account:", "Konto"],
    ),
}
_HARD_NEGATIVE_TEMPLATES = [
    *[
        "20##-0N-1#",
        "1#.0N.19##",
        "1#/0N/20##",
        "19##-20##",
        "20##-0N-1# 1#:3#",
        "1#:3#:4#",
    ],
    *["N##-N###", "19## 19## 20##"],
    *[
        "N## ### ###",
        "N#.###.###",
        "N.###.###.###",
        "N#.######",
        "N## ## ####",
        "N#####",
        "N########",
        "1#########",
    ],
    *[
        "N#########",
        "1############",
        "N###############",
        "N### #### #### ####",
        "N##############",
        "N# N# N# N# N#",
    ],
    *[
        "978-#-###-#####-#",
        "N##.N##.N##.9##",
        "HH:HH:HH:HH:HH:HH",
        "LL##LLLL####LLLL",
        "LLLL##L#LL##LLLL#LLL",
    ],
    *[
        "H" * 18,
        "H" * 40,
        "HHHHHHHH-HHHH-HHHH-HHHH-HHHHHHHHHHHH",
        "$N######",
        "W at W dot W",
        "N# @ N#.##",
        "H::HH",
    ],
]
# PII-like formats that are negative examples when preceded by a negative cue.
_AMBIGUOUS_TEMPLATES = ["N##-N##-####", "1##-N#-N###", "N#########"]
_NEGATIVE_CUES = [
    "order",
    "invoice no.",
    "ISBN",
    "serial number",
    "version",
    "tracking id",
    "part",
    "total:",
]
_ADJACENT_NUMBER_TEMPLATES = ["N", "N-N", "1/2#", "N.#"]
_UNITS = ["km", "bytes", "people", "EUR", "views"]
_FILLER = "the and with from about which river stone garden yesterday letter window paper green north small".split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate rows of `text` with labelled PII `spans`. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    return create_literal_df(
        spark, [_generate_example(rng) for _ in range(count)], schema
    )


def _generate_example(rng: random.Random) -> dict:
    has_cue = rng.random() < 0.5
    kind = rng.choice([*_PII_TEMPLATES, *[None] * 6])
    unit = ""
    if kind:
        unambiguous, ambiguous, cues = _PII_TEMPLATES[kind]
        value = _with_checksum(
            kind, _fill_template(rng.choice(unambiguous + ambiguous * has_cue), rng)
        )
    else:
        cues = _NEGATIVE_CUES
        value = _fill_template(
            rng.choice(_HARD_NEGATIVE_TEMPLATES + 2 * _AMBIGUOUS_TEMPLATES * has_cue),
            rng,
        )
        unit = rng.choice(_UNITS) if rng.random() < 0.15 else ""
        if re.match(r"20..-0|1..0..(19|20)|1.:3", value) and rng.random() < 0.5:
            cues = rng.choice(list(_PII_TEMPLATES.values()))[2]
    adjacent_number = _fill_template(rng.choice(_ADJACENT_NUMBER_TEMPLATES), rng)
    prefix_words = (
        [rng.choice(cues)] if has_cue else rng.choice([[], [], [adjacent_number]])
    )
    before = "".join(
        f"{word} "
        for word in [*rng.choices(_FILLER, k=rng.randint(0, 5)), *prefix_words]
    )
    after = (
        f" {unit}" if unit else rng.choice(["", "", ".", ",", f" {adjacent_number}"])
    )
    spans = (
        [{"kind": kind, "start": len(before), "end": len(before) + len(value)}]
        if kind
        else []
    )
    return {
        "text": f"{before}{value}{after} {' '.join(rng.choices(_FILLER, k=3))}",
        "spans": spans,
    }


def _fill_template(template: str, rng: random.Random) -> str:
    choices = {
        "#": string.digits,
        "N": "23456789",
        "H": "0123456789abcdef",
        "L": string.ascii_uppercase,
        "W": _FILLER,
    }
    country = template[:2] if re.match("(DE|GB|FR|NL)#", template) else ""
    return country + "".join(
        rng.choice(choices.get(char, char)) for char in template[len(country) :]
    )


def _with_checksum(kind: str, value: str) -> str:
    if kind == "card":
        digits = [int(digit) for digit in reversed(value[:-1]) if digit.isdigit()]
        total = sum(
            sum(divmod(digit * (2 - i % 2), 10)) for i, digit in enumerate(digits)
        )
        return f"{value[:-1]}{-total % 10}"
    if kind == "iban":
        number = int(
            "".join(
                str(int(char, 36))
                for char in f"{value[4:]}{value[:2]}00".replace(" ", "")
            )
        )
        return f"{value[:2]}{98 - number % 97:02}{value[4:]}"
    return value
