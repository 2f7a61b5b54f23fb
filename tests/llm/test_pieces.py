"""Tests for token encoding and decoding against the sentencepiece library."""

import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pytest
import sentencepiece

from millrace.llm import queries
from millrace.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    PieceModel,
    read_piece_model,
)
from millrace.llm.pieces import decode, encode, encode_and_decode
from millrace.llm.prefix_table import PrefixEncoder
from tests.compare import assert_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    TEXT_SCHEMA,
    assert_conflicting_columns_preserved,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture(scope="module")
def model():
    return queries.load_training_tokenizer()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )


def encode_token_ids(processor, text):
    return processor.encode(text or "", add_bos=True, add_eos=True)


def test_token_digests_match_sentencepiece(spark, corpus, documents, library):
    def summarize_tokens(ids):
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )

    expected = [
        (doc["doc_id"], *summarize_tokens(encode_token_ids(library, doc["text"])))
        for doc in documents
    ]
    assert_rows(queries.token_digests(spark, corpus), expected)


def test_encode_matches_sentencepiece_on_random_and_long_texts(table, model, library):
    # Synthetic fuzz inputs; the texts are intentionally meaningless.
    rng = random.Random(12)
    edge_case_fragments = [
        " ",
        " " * 7,
        "▁",
        "\n",
        "\r",
        "\t",
        "=",
        "-",
        "a",
        "the",
        "é",
        "😀",
        "\U0010ffff",
        "\0",
        "<s>",
        "梦",
        "7",
    ]
    texts = [
        "".join(rng.choices(pool, k=rng.randint(0, 25)))
        for pool in (edge_case_fragments, model.pieces) * 1500
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *(" " * count + "a" for count in range(70)),
        "=" * 100_000,
        generate_text(3, 400_000),
    ]
    texts.append(generate_text(4, 20_000).replace(" ", "").replace(".", ""))
    encoded_df = encode(table(TEXT_SCHEMA, enumerate(texts)), model).select(
        "doc_id", "token_ids"
    )
    assert dict(encoded_df.collect()) == {
        doc_id: encode_token_ids(library, text) for doc_id, text in enumerate(texts)
    }


@pytest.mark.parametrize("seed", range(8))
def test_prefix_encoder_matches_naive_bpe_with_tied_scores_and_unreachable_pieces(seed):
    rng = random.Random(seed)
    merged_pieces = rng.sample(
        [
            "".join(letters)
            for size in (2, 3, 4, 5)
            for letters in product("ab", repeat=size)
        ],
        25,
    )
    pieces = (
        "<unk>",
        "<s>",
        "</s>",
        *(f"<0x{byte:02X}>" for byte in range(256)),
        "a",
        "b",
        *merged_pieces,
    )
    scores = {piece: float(rng.randint(-4, 0)) for piece in pieces}
    piece_types = (UNKNOWN, CONTROL, CONTROL, *[BYTE] * 256, *[NORMAL] * 27)

    def encode_naive_bpe(text):
        parts = list(text)
        while candidates := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in scores
        ]:
            i = min(candidates)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return [1, *(pieces.index(part.replace("c", "<0x63>")) for part in parts), 2]

    texts = [
        "".join(rng.choices("abc", [10, 10, 1], k=rng.randint(0, 30)))
        for _ in range(300)
    ]
    encoder = PrefixEncoder(PieceModel(pieces, tuple(scores.values()), piece_types))
    assert encoder.encode(texts).to_pylist() == list(map(encode_naive_bpe, texts))


def test_decode_matches_sentencepiece_on_arbitrary_ids(table, model, library):
    rng = random.Random(13)
    space_id = model.pieces.index("▁")
    id_ranges = [(0, 2), (3, 300), (space_id, space_id), (0, len(model.pieces) - 1)]
    sequences = [
        [rng.randint(*rng.choice(id_ranges)) for _ in range(rng.randint(0, 7))]
        for _ in range(3000)
    ]
    tokens_df = table(
        "at int, token_ids array<int>",
        enumerate([*sequences, None, [None], [-1], [10**6]]),
    )
    expected = [*map(library.decode, sequences), "", *[library.decode([0])] * 3]
    assert_rows(
        decode(tokens_df, model).drop("token_ids"),
        enumerate(text or "" for text in expected),
    )


def test_packed_ids_round_trip_and_preserve_other_columns(table, model):
    rows = [(1, "Same  text\n"), (1, "Same  text\n"), (None, None)]
    decoded_df = decode(
        encode(add_conflicting_columns(table(TEXT_SCHEMA, rows)), model, packed=True),
        model,
    )
    assert_rows(
        decoded_df.select("doc_id", "decoded"),
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert_conflicting_columns_preserved(decoded_df)
    assert (
        encode_and_decode(
            add_conflicting_columns(table(TEXT_SCHEMA, [])), model
        ).collect()
        == []
    )


def test_rejects_unsupported_model_types(tmp_path):
    # A synthetic model file with one piece and default settings.
    (tmp_path / "other.model").write_bytes(b"\x0a\x03\x0a\x01a")
    with pytest.raises(
        ValueError, match="must be of the merge type and fall back to bytes"
    ):
        read_piece_model(tmp_path / "other.model")
