"""Queries that run the corpus operators with production settings on the tables in an input directory.

Long outputs are reported as counts and SHA-256 digests, so that two runs can be compared row by row.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.columns import text_or_empty, words
from millrace.llm.licences import scan_licences
from millrace.llm.mixing import MixSettings, plan_mix, round_robin_weights
from millrace.llm.neighbours import nearest_neighbours
from millrace.llm.piece_model import PieceModel, read_piece_model
from millrace.llm.pieces import encode_and_decode
from millrace.llm.pii import detect_pii, fit_detector
from millrace.llm.pii_candidates import GENERATORS, KINDS
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.quality_model import score_quality
from millrace.llm.quality_rules import evaluate_quality
from millrace.llm.simhash import near_duplicate_groups
from millrace.llm.substrings import remove_repeated_passages
from millrace.storage import paths

SOURCE_WEIGHTS = (5, 2, 1)
TRAINING_MIX = MixSettings(volume=1.5, max_copies=2)
TOKENIZER_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read the named table from a Parquet file or directory."""
    return spark.read.parquet(paths.join(directory, f"{name}.parquet"))


def load_training_tokenizer(directory: str | None = None) -> PieceModel:
    """Load the corpus tokenizer from `directory`, defaulting to the TOKENIZER_DIR environment variable."""
    return read_piece_model(
        Path(directory or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted probability of good quality.

    Labels for a third of the ids are held out from training. A row with a null id has no label and a null `held_out`.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    scores = score_quality(
        read_table(spark, sf_dir, "documents"),
        read_table(spark, sf_dir, "labels").filter(~held_out),
    )
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, and its source's target."""
    plan = plan_mix(
        read_table(spark, sf_dir, "documents"),
        round_robin_weights(SOURCE_WEIGHTS),
        TRAINING_MIX,
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 nearest neighbours by inner product for every 20th embedding, excluding self-matches."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, load_training_tokenizer()).select(
        "doc_id", *token_summary()
    )


def token_summary() -> list[Column]:
    """Build the `n_tokens`, `ids_sha256` and `decoded_sha256` columns for the output of `encode_and_decode`."""
    return [
        F.expr("length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def licence_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category, and the ids of the matching sentences."""
    scanned = scan_licences(read_table(spark, sf_dir, "documents"))
    licences, sentence_ids = (
        F.array_join(name, ",").alias(name) for name in ("licences", "sentence_ids")
    )
    return scanned.select("doc_id", licences, "licence_category", sentence_ids)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's `certain` PII spans, plus a list of all its spans."""

    def format_spans(spans: Column) -> Column:
        def to_sortable_entry(span: Column) -> Column:
            formatted = F.concat_ws(
                ":", span["kind"], span["start"], span["end"]
            ).alias("written")
            return F.struct(
                F.array_position(F.lit(list(KINDS)), span["kind"]),
                span["start"],
                formatted,
            )

        return F.array_join(
            F.sort_array(F.transform(spans, to_sortable_entry))["written"], ","
        )

    def count_certain_spans(kind: str) -> Column:
        return (
            F.size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(
        read_table(spark, sf_dir, "documents"),
        fit_detector(generate_synthetic_examples(spark)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    return detections.select(
        "doc_id",
        *[
            count_certain_spans(generator.kind)
            for generator in GENERATORS
            if generator.certain
        ],
        F.sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in passages duplicated from an earlier document, and hash the remaining words."""
    cleaned = remove_repeated_passages(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("kept", words(text_or_empty("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it passes the quality rules, and which rules it fails."""
    evaluated = evaluate_quality(read_table(spark, sf_dir, "documents"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", failed_rules
    )
