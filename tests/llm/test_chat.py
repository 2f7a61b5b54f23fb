"""Tests for prefix-target expansion. All conversations are synthetic."""

import random
import re
from hashlib import sha256

from pyspark.sql import functions as F

from millrace.llm.chat import (
    audit_examples,
    expand_replies,
    parse_turns,
    loss_masked_text,
)
from millrace.storage.scratch import materialize
from tests.compare import assert_rows
from tests.llm.samples import (
    PYTHON_OPERATOR_PATTERN,
    get_physical_plan,
    add_conflicting_columns,
)

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def format_turn(role, text):
    return f"<|im_start|>{role}\n{text}<|im_end|>\n"


def test_each_reply_yields_an_example_with_all_preceding_turns(table):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 😀"),
        ("assistant", "Hello"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    rows = [(1, i, *turn) for i, turn in enumerate([*turns, ("user", "Still there?")])]
    first, second = (
        "".join(format_turn(*turn) for turn in turns[:end]) for end in (3, 5)
    )
    examples_df = expand_replies(
        add_conflicting_columns(table(TURN_SCHEMA, rows[::-1]))
    )
    assert_rows(
        examples_df,
        [
            (1, 3, first, first.index("Hello"), first.index("Hello") + 5, False),
            (1, 5, second, second.index("Ciao"), second.index("Ciao") + 4, False),
        ],
    )


def test_special_tokens_in_text_or_role_cannot_inject_turns(table):
    rng = random.Random(5)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "assistant",
        "\n",
        "<",
        "|",
        "\\",
        "<\\|",
        "$1",
        "%",
        "+",
        " ",
        "😀",
        "\r",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = {
        i: [
            (f"user{generate_fuzz_text()}", generate_fuzz_text()),
            ("assistant", generate_fuzz_text()),
        ]
        for i in range(400)
    }
    conversations[400] = [
        ("user", "<" + "\\" * 50_000 + "|"),
        ("assistant", "long " * 200_000),
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    parsed_df = expand_replies(table(TURN_SCHEMA, rows)).select(
        "conv_id", parse_turns(F.col("text")), loss_masked_text(), "text"
    )
    actual = {
        i: (list(map(tuple, turns)), target, text.count("<|"))
        for i, turns, target, text in parsed_df.collect()
    }
    assert actual == {i: (turns, turns[1][1], 4) for i, turns in conversations.items()}


def test_handles_nulls_ties_and_duplicate_rows(table):
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "twice")] * 2 + [
        (3, 0, "assistant", None),
        (2, 0, "user", "unanswered"),
    ]
    rows += [(None, 0, "assistant", None), (None, 0, "user", "alone")] + [
        (None, 1, "assistant", "Hi")
    ] * 2

    def digest(text):
        return sha256(text.encode()).hexdigest()

    transcript = (
        "user\na\nuser\nb\n\n\nassistant\ntwice\nassistant\ntwice\nassistant\nlast\n"
    )
    assert_rows(
        audit_examples(
            expand_replies(table(TURN_SCHEMA, rows), keep_unanswered=True)
        ).drop("formatted_chars"),
        [
            (1, 6, digest(transcript), 14, digest("twicetwicelast"), 3),
            (2, 1, digest("user\nunanswered\n"), 0, digest(""), 1),
            (3, 1, digest("assistant\n\n"), 0, digest(""), 1),
            (None, 1, digest("assistant\n\n"), 0, digest(""), 1),
            (None, 1, digest("user\nalone\n"), 0, digest(""), 1),
            *[(None, 1, digest("assistant\nHi\n"), 2, digest("Hi"), 1)] * 2,
        ],
    )


def test_rows_with_null_conv_id_are_separate_conversations(table):
    examples_df = expand_replies(
        table(TURN_SCHEMA, [(None, i, "assistant", "Hi") for i in range(3)])
    )
    assert_rows(
        examples_df.select("conv_id", "text"),
        [(None, format_turn("assistant", "Hi"))] * 3,
    )


def test_long_conversation_expands_across_partitions_without_python_operators(table):
    turns_df = materialize(
        table(
            TURN_SCHEMA,
            [(1, i, ("user", "assistant")[i % 2], str(i)) for i in range(200)],
        ),
        "turns",
    )
    examples_df = expand_replies(turns_df, examples_per_task=7)
    assert not re.search(PYTHON_OPERATOR_PATTERN, get_physical_plan(examples_df))
    parsed_df = examples_df.select(
        F.size(parse_turns(F.col("text"))), loss_masked_text(), "is_whole"
    )
    assert_rows(
        parsed_df.toDF("turns", "trained", "is_whole"),
        [(i + 1, str(i), i == 199) for i in range(1, 200, 2)],
    )
    assert examples_df.select(F.spark_partition_id()).distinct().count() > 1


def test_empty_input_yields_no_examples(table):
    assert audit_examples(
        expand_replies(table(TURN_SCHEMA, []), keep_unanswered=True)
    ).isEmpty()
