"""Fixtures providing a small corpus for the query tests."""

from __future__ import annotations

import shutil

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import EDGE_CASE_TEXTS, generate_text


@pytest.fixture(scope="session")
def corpus(sample_dir, tmp_path_factory) -> str:
    """Write the smallest sample corpus plus edge-case texts with no language or source, and return its directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents = pq.read_table(sample_dir / "sf0.001" / "documents.parquet")
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 6000),
        "Before. " + generate_text(1, 3000),
        "la " * 300,
        "la " * 49,
        "a\n\na\n \n \na\r\n",
    ]
    rows = [{"doc_id": 1000 + i, "text": text} for i, text in enumerate(texts)]
    edge_cases = pa.Table.from_pylist(rows, documents.schema)
    pq.write_table(
        pa.concat_tables([documents, edge_cases]), corpus_dir / "documents.parquet"
    )
    for name in ("labels", "embeddings"):
        shutil.copy(sample_dir / "sf0.001" / f"{name}.parquet", corpus_dir)
    return str(corpus_dir)


@pytest.fixture(scope="session")
def documents(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def corpus_duck(corpus):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus}/documents.parquet").create_view("documents")
        yield connection
