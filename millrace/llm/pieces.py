"""SentencePiece encoding and decoding for DataFrames, matching the output of the sentencepiece library.

Both are single-pass narrow transformations with no shuffle. The model is compiled once and shipped in the task closure.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.names import named
from millrace.llm.batches import apply_to_rows, group_starts
from millrace.llm.columns import text_or_empty, expand_struct
from millrace.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, PieceModel
from millrace.llm.prefix_table import PrefixEncoder
from millrace.session import register_module_by_value

register_module_by_value(__name__)

_SPACE = "▁"
_PACKED_ID = np.dtype("<u4")
_INVALID_UTF8_BYTE = re.compile("[\udc80-\udcff]")
_MAX_BATCH_BYTES = 2 << 20


def encode(
    docs: DataFrame, model: PieceModel, packed: bool = False, text_column: str = "text"
) -> DataFrame:
    """Add `token_ids`, including BOS and EOS, as an array or, if `packed`, as binary little-endian 32-bit integers.

    Null or empty text yields only BOS and EOS. Text is never truncated. Ties in merge score go to the leftmost pair.
    Out-of-vocabulary characters fall back to bytes, and control strings such as `<s>` are treated as plain text. Rows
    are encoded independently, so duplicates and empty inputs need no special handling. Other columns are preserved.
    """
    output_format = (
        (_pack_token_ids, "binary") if packed else (lambda ids: ids, "array<int>")
    )
    return docs.withColumn(
        "token_ids", _encode_column(text_column, model, *output_format)
    )


def decode(
    df: DataFrame, model: PieceModel, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` text column from token ids in either format produced by `encode`.

    Null or empty input decodes to an empty string. Control ids are dropped, null or out-of-vocabulary ids decode as
    the unknown piece, and each invalid UTF-8 byte becomes U+FFFD.
    """
    return df.withColumn(
        "decoded", apply_to_rows(_build_decoder(model), "string", named(ids_column))
    )


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text_column: str = "text"
) -> DataFrame:
    """Add packed `token_ids` and their `decoded` text in a single round trip to the Python worker."""
    decode_ids = _build_decoder(model)

    def pack_and_decode(ids: pa.ListArray) -> pa.Array:
        packed = _pack_token_ids(ids)
        texts = pa.array(map(decode_ids, packed.to_pylist()), pa.string())
        return pa.StructArray.from_arrays([packed, texts], ["token_ids", "decoded"])

    return expand_struct(
        docs,
        _encode_column(
            text_column, model, pack_and_decode, "token_ids binary, decoded string"
        ),
    )


def _encode_column(
    text_column: str,
    model: PieceModel,
    postprocess: Callable[[pa.ListArray], pa.Array],
    result_type: str,
) -> Column:
    encoder = PrefixEncoder(model)
    prefix = _SPACE if model.dummy_prefix else ""

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in filter(len, batches):
            starts = np.flatnonzero(
                group_starts(
                    pc.binary_length(texts).to_numpy().cumsum() // _MAX_BATCH_BYTES
                )
            )
            for start, end in zip(starts, [*starts[1:], len(texts)]):
                escaped = [
                    _decode_utf8(text).replace(" ", _SPACE)
                    for text in texts[start:end].to_pylist()
                ]
                yield postprocess(
                    encoder.encode([text and prefix + text for text in escaped])
                )

    return F.arrow_udf(encode_batches, result_type)(
        text_or_empty(text_column).cast("binary")
    )


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    sequences = np.split(
        ids.values.to_numpy().astype(_PACKED_ID), ids.offsets.to_numpy()[1:-1]
    )
    return pa.array([sequence.tobytes() for sequence in sequences], pa.binary())


def _build_decoder(
    model: PieceModel,
) -> Callable[[bytes | list[int | None] | None], str]:
    piece_decoders = {
        NORMAL: lambda piece: piece.replace(_SPACE, " ").encode(),
        BYTE: lambda piece: bytes.fromhex(piece[3:5]),
        UNKNOWN: lambda _: model.unknown_surface.encode(),
        CONTROL: lambda _: b"",
    }
    piece_bytes = np.array(
        [piece_decoders[kind](piece) for piece, kind in zip(model.pieces, model.kinds)],
        object,
    )
    has_prefix = np.array(
        [model.dummy_prefix and piece.startswith(_SPACE) for piece in model.pieces]
    )
    is_control = np.equal(model.kinds, CONTROL)
    unknown_id = model.kinds.index(UNKNOWN)

    def decode_ids(raw_ids: bytes | list[int | None] | None) -> str:
        ids = (
            np.frombuffer(raw_ids, _PACKED_ID)
            if isinstance(raw_ids, bytes)
            else np.array(raw_ids or [], float)
        )
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id).astype(
            np.int64
        )
        control_mask = is_control[ids]
        text = "".join(
            _decode_utf8(b"".join(run.tolist()))
            for run in np.split(piece_bytes[ids], np.flatnonzero(control_mask))
        )
        return text[1:] if text and has_prefix[ids[control_mask.argmin()]] else text

    return decode_ids


def _decode_utf8(encoded: bytes) -> str:
    try:
        return encoded.decode()
    except UnicodeDecodeError:
        return _INVALID_UTF8_BYTE.sub(
            "\ufffd", encoded.decode(errors="surrogateescape")
        )
