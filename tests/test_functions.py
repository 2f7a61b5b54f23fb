"""Tests for column expressions, using known examples and pure-Python reference implementations."""

import random
from datetime import date
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, ShortType, StringType, VarcharType

from millrace.functions import music
from millrace.functions.arithmetic import difference, rounded_quotient
from millrace.functions.disjoint_sets import DisjointSets
from millrace.functions.parsing import (
    coerce_to_type,
    parse_date,
    parse_flag,
    parse_number,
    parse_whole,
)
from millrace.functions.text import normalise_text, strip
from tests import brute_force
from tests.odd_rows import ACUTE, BEYOND_BMP, NO_BREAK, WIDE_SPACE

TEXT_STRATEGY = st.text(f"ab é{BEYOND_BMP}")


@pytest.fixture
def apply(table):
    """Return a helper that evaluates a column expression on strings and maps each input to its result."""

    def evaluate(build_expr, texts):
        return dict(
            table("text string", [(text,) for text in texts])
            .select("text", build_expr(F.col("text")))
            .collect()
        )

    return evaluate


def generate_random_strings(tokens, count, max_tokens):
    rng = random.Random(1)
    return [
        "".join(rng.choices(tokens, k=rng.randint(0, max_tokens))) for _ in range(count)
    ]


def test_parse_date_accepts_only_valid_dates_in_supported_formats(apply):
    expected = {
        "2020-02-29": date(2020, 2, 29),
        f"\t1/2/2020{NO_BREAK}": date(2020, 1, 2),
        "12/31/99": date(2099, 12, 31),
        "2020-01-01\n": date(2020, 1, 1),
        **dict.fromkeys(
            [
                "2021-02-29",
                "2020-1-2",
                "2020",
                "1/2/020",
                "0000-01-01",
                "2020-01-01T00",
                "١/٢/٢٠",
                "",
                None,
            ]
        ),
    }
    assert apply(parse_date, expected) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_date_and_number_parsing_matches_reference_on_fuzzed_input(
    apply, configured, ansi
):
    dates = generate_random_strings(
        ["1/", "02/", "13/", "31/", "0/", "20", "00", "2020-", "02-", "29", " "],
        3000,
        5,
    )
    numbers = generate_random_strings(
        ["1", "07", ".", "-", "+", "e", "E", "400", " ", ",", "NaN", "inf", "f"],
        3000,
        5,
    )
    with configured("spark.sql.ansi.enabled", ansi):
        assert apply(parse_date, dates) == {
            text: brute_force.day(text) for text in dates
        }
        assert apply(parse_number, numbers) == {
            text: brute_force.number(text) for text in numbers
        }


def test_parses_integers_and_booleans(apply):
    expected_ints = {
        "12.0": 12,
        "-1e3": -1000,
        "2147483647": 2147483647,
        "2147483648": None,
        "12.5": None,
        "x": None,
    }
    expected_flags = {
        " TRUE ": True,
        "1": True,
        "1.0": False,
        "yes": False,
        None: False,
    }
    assert apply(parse_whole, expected_ints) == expected_ints
    assert apply(parse_flag, expected_flags) == expected_flags


@pytest.mark.parametrize(
    ("target", "expected"),
    [
        (
            DecimalType(6, 2),
            {
                "1.005": Decimal("1.01"),
                "-1.005": Decimal("-1.01"),
                "9999.995": None,
                "n/a": None,
            },
        ),
        (ShortType(), {"2.5": 3, "-2.5": -3, "32767.4": 32767, "32767.5": None}),
        (LongType(), {"1.2e+03": 1200, "1e19": None}),
        (VarcharType(3), {BEYOND_BMP * 3: BEYOND_BMP * 3, "abc ": None, "": ""}),
    ],
)
def test_coercion_rounds_half_away_from_zero_and_nulls_invalid_values(
    apply, target, expected
):
    assert (
        apply(lambda text: coerce_to_type(text, StringType(), target), expected)
        == expected
    )


@pytest.mark.parametrize("half_even", [True, False])
def test_quotients_are_rounded_exactly(table, half_even):
    rng = random.Random(2)
    pairs = [
        (rng.randint(-999, 999), rng.choice([-800, -8, 3, 7, 40, 200, 1000]))
        for _ in range(500)
    ]
    for scale in (10**15, 2**55 // 200):
        pairs += [
            (sign * (odd * scale + offset), 200 * scale)
            for odd in (1, 3, 201)
            for offset in (-1, 0, 1)
            for sign in (1, -1)
        ]

    def compute_expected(numerator, divisor):
        exact = Fraction(100 * numerator, divisor)
        rounded_half_up = int(abs(exact) + Fraction(1, 2)) * (1 if exact > 0 else -1)
        return (round(exact) if half_even else rounded_half_up) / 100

    df = table("n long, d long", [*pairs, (1, 0), (2**62, 0), (None, 1)])
    actual = {
        (n, d): q
        for n, d, q in df.select(
            "*", rounded_quotient(df.n, df.d, 2, half_even)
        ).collect()
    }
    assert actual == {pair: compute_expected(*pair) for pair in pairs} | dict.fromkeys(
        [(1, 0), (2**62, 0), (None, 1)]
    )


def test_differences_are_exact_and_do_not_overflow(table):
    df = table("a long, b long", [(2**62 + 1, 2**62), (-(2**63), 2**62)])
    assert {row[0] for row in df.select(difference(df.a, df.b)).collect()} == {
        1.0,
        -1.5 * 2**63,
    }


def test_normalises_text_and_strips_whitespace(apply):
    expected = {
        "it's a test!": "it s a test",
        "Jay-Z": "jay z",
        "  hello   world  ": "hello world",
    }
    expected |= {
        "BEYONCÉ_2": "beyoncé_2",
        f"cafe{ACUTE}s": "cafe s",
        "?!": "",
        None: None,
    }
    assert apply(normalise_text, expected) == expected
    assert list(apply(strip, [f"{WIDE_SPACE}\t a b{NO_BREAK}\r\n"]).values()) == ["a b"]


def test_extracts_first_artist(apply):
    expected = {
        "['Dara', 'Fenn']": "dara",
        ' ["Cy O\'Dun"] ': "cy o dun",
        r"['A\nb \'C\'', 'D']": "anb c",
        "['', 'Dara']": "",
        "Plain Name": "plain name",
        "['Dara', 'Fenn'": "dara fenn",
        "['Dara', 7]": "dara 7",
        "[]": "",
        "[" + ", ".join(["'x\\'y'"] * 20000) + "]": "x y",
    }
    assert apply(music.first_artist, expected) == expected


def test_splits_credits_into_primary_and_featured_artists(apply):
    expected = {
        "Pia Malo feat. 21 Sage": ("Pia Malo", "21 Sage"),
        "Lil Nix FT Billy with Ray": ("Lil Nix", "Billy with Ray"),
        "Tay Swift Featuring Ed": ("Tay Swift", "Ed"),
        "Ana (feat. Bo)": ("Ana (", "Bo)"),
        f" Ana{NO_BREAK}with\nBo ": ("Ana", "Bo"),
        "Ana ft. ": ("Ana ft.", None),
        "  ": ("", None),
        None: (None, None),
    }
    unsplit_credits = [
        "Daft Funk",
        "With Ana feat. Bo",
        "Ana & Bo x Cy, Dee",
        "Ana ft.Bo",
        "Ana without Bo",
    ]
    expected |= {
        credit: (credit, None) for credit in [*unsplit_credits, f"{BEYOND_BMP}ft Bo"]
    }
    assert (
        apply(lambda credit: F.struct(*music.split_featuring(credit)), expected)
        == expected
    )


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), max_size=30))
def test_disjoint_sets_join_selects_spanning_forest(pairs):
    components = {node: {node} for node in range(20)}
    for a, b in pairs:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    edges = np.array(pairs, int).reshape(-1, 2)
    sets = DisjointSets(20)
    rebuilt_sets = DisjointSets(20)
    spanning_edges = edges[sets.join(*edges.T)]
    rebuilt_sets.join(*spanning_edges.T)
    assert (
        sets.roots.tolist()
        == rebuilt_sets.roots.tolist()
        == [min(components[node]) for node in range(20)]
    )
    assert len(spanning_edges) == 20 - len(set(sets.roots))
