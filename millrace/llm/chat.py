"""Chat formatting by prefix-target expansion, in SQL functions alone.

Every assistant turn becomes an example of its own: all turns before it are the context, and only its text is trained
on. A turn is written `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed.

No text can forge a marker. Wherever a text has `<`, any number of backslashes and `|`, one more backslash goes in
between, so `<|` occurs only in markers and taking one backslash out restores the text. Roles are percent-encoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.columns import text_or_empty
from millrace.session import get_shuffle_partition_count

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
_TURN_PATTERN = r"(?s)<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n"


def expand_replies(
    turns: DataFrame,
    keep_unanswered: bool = False,
    trained_role: str = "assistant",
    examples_per_task: int = 32,
    id_column: str = "conv_id",
    order_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
) -> DataFrame:
    """Training examples from a table with one row per turn.

    An example has its conversation's id, `n_turns`, the formatted `text`, the loss mask as code point offsets
    `loss_start` and `loss_end` (from 0, the end excluded), and `is_whole`, true if it holds the whole conversation.
    Turns after the last reply teach nothing. With `keep_unanswered` they close one more example, whose mask is empty.

    The last example holds its conversation in one string, so a conversation has to fit in a row. Its examples together
    are far larger than that, so those of a long conversation are written by many tasks, `examples_per_task` each.

    A null text or role is empty. Turns of equal number go by role, then text, and those without a number come last.
    A repeated row is a further turn. A row without an id is a conversation of its own. No text is ever cut. An empty
    table gives no examples. Other columns are ignored.
    """
    order = named(order_column)
    turn = F.struct(
        order.isNull(),
        order,
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    spoken = turns.select(named(id_column).alias("id"), turn.alias("turn"))
    gathered = (
        spoken.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    )
    gathered = gathered.union(spoken.filter("id IS NULL").select("id", F.array("turn")))

    def closes_example(turn: Column, at: Column) -> Column:
        return F.when(
            (turn["role"] == trained_role)
            | (F.lit(keep_unanswered) & (at + 1 == F.size("turns"))),
            at + 1,
        )

    conversations = gathered.select(
        "id",
        F.transform("turns", _format_turn).alias("pieces"),
        F.size("turns").alias("length"),
        F.array_compact(F.transform("turns", closes_example)).alias("ends"),
    )
    is_long = F.size("ends") > examples_per_task
    shares = conversations.filter(~is_long).unionByName(
        _distribute_conversations(conversations.filter(is_long), examples_per_task)
    )

    examples = shares.withColumn("n_turns", F.explode("ends")).select(
        "id",
        "n_turns",
        F.array_join(F.slice("pieces", 1, F.col("n_turns")), "").alias("text"),
        F.element_at("pieces", F.col("n_turns")).alias("last"),
        (F.col("n_turns") == F.col("length")).alias("is_whole"),
    )
    header = _format_header(F.lit(trained_role))
    end = F.length("text") - len(TURN_END)
    start = F.when(
        F.startswith("last", header),
        F.length("text") - F.length("last") + F.length(header),
    ).otherwise(end)
    mask = start.alias("loss_start"), end.alias("loss_end")
    return examples.select(
        F.col("id").alias(id_column), "n_turns", "text", *mask, "is_whole"
    )


def audit_examples(examples: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """What a trainer would read from each conversation's examples, as counts and SHA-256 digests.

    `n_turns` and `turns_sha256` (role, line feed, text and line feed per turn) come from parsing the whole example and
    are null without one. `loss_chars` and `loss_sha256` cover the text under all the masks, in order. An example
    without an id is a conversation of its own, and so has a row of its own.
    """
    read = examples.select(
        named(id_column).alias("id"),
        F.when(F.col("is_whole"), parse_turns(F.col("text"))).alias("turns"),
        F.struct("n_turns", loss_masked_text().alias("text")).alias("trained"),
        F.length("text").alias("characters"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    n_turns = F.array_size("turns").cast("long")
    digest = F.sha2(F.array_join(lines, ""), 256)
    conversations = read.filter("id IS NOT NULL").groupBy("id")
    gathered = conversations.agg(
        F.max(n_turns).alias("n_turns"),
        F.max(digest).alias("turns_sha256"),
        F.array_join(F.sort_array(F.collect_list("trained"))["text"], "").alias(
            "trained"
        ),
        F.sum("characters").alias("formatted_chars"),
        F.count("*").alias("n_examples"),
    )
    alone = read.filter("id IS NULL").select(
        "id", n_turns, digest, "trained.text", "characters", F.lit(1)
    )
    return gathered.union(alone).select(
        F.col("id").alias(id_column),
        "n_turns",
        "turns_sha256",
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
        "n_examples",
    )


def escape(text: Column) -> Column:
    """The text with no `<|` left in it."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """The inverse of `escape`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def parse_turns(formatted: Column) -> Column:
    """The `role` and original `text` of each turn of a formatted example."""
    roles, texts = (
        F.regexp_extract_all(formatted, F.lit(_TURN_PATTERN), group) for group in (1, 2)
    )
    return F.zip_with(
        roles,
        texts,
        lambda role, text: F.struct(
            F.url_decode(role).alias("role"), unescape(text).alias("text")
        ),
    )


def loss_masked_text() -> Column:
    """The original text under the loss mask of an example."""
    return unescape(
        F.substring(
            "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
        )
    )


def _format_header(role: Column) -> Column:
    return F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n"))


def _format_turn(turn: Column) -> Column:
    return F.concat(_format_header(turn["role"]), escape(turn["text"]), F.lit(TURN_END))


def _distribute_conversations(conversations: DataFrame, size: int) -> DataFrame:
    """Each conversation once per `size` of its examples, with only the turns that those need, spread over tasks."""
    shares = conversations.withColumn(
        "first", F.explode(F.sequence(F.lit(1), F.size("ends"), F.lit(size)))
    )
    shares = shares.withColumn("ends", F.slice("ends", F.col("first"), size))
    shares = shares.withColumn("pieces", F.slice("pieces", 1, F.element_at("ends", -1)))
    return shares.repartition(
        get_shuffle_partition_count(shares.sparkSession), "id", "first"
    ).drop("first")
