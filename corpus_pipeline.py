"""Convert raw documents to training token IDs: filter, deduplicate, redact, mix and tokenize.

Each stage takes a Spark session, the previous stage's output, and the input directory. Its result is materialized
before the next stage starts, so losing an executor requires recomputing at most one stage.

Stages are independent. Each processes text of any length without truncation and returns empty output for empty input.
All but the last pass extra columns through, regardless of their names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.mixing import mix_sources, round_robin_weights
from millrace.llm.pieces import encode_and_decode
from millrace.llm.pii import fit_detector, redact_pii
from millrace.llm.pii_examples import generate_synthetic_examples
from millrace.llm.quality_rules import filter_by_quality
from millrace.llm.queries import (
    SOURCE_WEIGHTS,
    TRAINING_MIX,
    read_table,
    token_summary,
    load_training_tokenizer,
)
from millrace.llm.simhash import drop_near_duplicates
from millrace.session import build_session
from millrace.storage.scratch import materialize_step


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality rules for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and IDs are ignored. Thresholds
    are inclusive. Duplicate rows are either all kept or all dropped.
    """
    return filter_by_quality(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest ID in each near-duplicate cluster.

    Null, empty and blank texts form one cluster. Null IDs sort last, and ties are broken by row hash. At most one copy
    of a duplicate row is kept.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` if present.

    All rows are kept, including duplicates. Null and empty texts are unchanged. Overlapping spans are merged into one
    placeholder.
    """
    redacted = redact_pii(docs, fit_detector(generate_synthetic_examples(spark)))
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting zero, one or two copies of each.

    Null, empty and blank texts contribute no words and are dropped. A null source sorts last. Duplicate rows and rows
    with a null ID are treated as separate documents. Ties are broken by hash, so reruns are deterministic.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS), TRAINING_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document copy's packed token IDs, token count, and digests of the IDs and the decoded text.

    Every row is kept with its ID, language and source, even if null. Null and empty texts encode to only the BOS and
    EOS tokens. Tied merges are applied leftmost first.
    """
    encoded = encode_and_decode(
        docs.select("doc_id", "lang", "source", "text"), load_training_tokenizer()
    )
    return encoded.select("doc_id", *token_summary(), "lang", "source", "token_ids")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", redact),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir), name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="a new folder for the encoded documents, as Parquet",
    )
    options = parser.parse_args()
    run(build_session(), options.input).write.parquet(options.output)


if __name__ == "__main__":
    main()
