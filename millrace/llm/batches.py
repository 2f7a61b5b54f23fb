"""Utilities for processing Arrow batches in small chunks, so Python worker memory is independent of partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from millrace.session import register_module_by_value

register_module_by_value(__name__)

_MAX_BATCH_ROWS = 256
_MAX_BATCH_BYTES = 16 << 20


def apply_to_rows(
    function: Callable[..., object], result_type: str, *columns: Column
) -> Column:
    """Apply a Python function to the given columns row by row, using an Arrow UDF to transfer data in batches."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches):
            yield pa.array(
                list(map(function, *(field.to_pylist() for field in batch.flatten()))),
                arrow_type,
            )

    args_struct = F.struct(
        *[column.alias(f"argument_{index}") for index, column in enumerate(columns)]
    )
    return F.arrow_udf(apply, result_type)(args_struct)


def split_batches(batches: Iterable, max_rows: int = _MAX_BATCH_ROWS) -> Iterator:
    """Split arrays or record batches into chunks of at most `max_rows` rows, using smaller chunks for large rows."""
    for batch in batches:
        chunk_size = min(
            max_rows, len(batch) * _MAX_BATCH_BYTES // max(batch.nbytes, 1) + 1
        )
        for start in range(0, len(batch), chunk_size):
            yield batch.slice(start, chunk_size)


def group_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where any key differs from the previous row."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return is_start


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by numeric keys so that no group spans batches. The caller must bound the group size."""
    pending = None
    for batch in filter(len, batches):
        combined = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = np.flatnonzero(
            group_starts(*(combined[key].to_numpy() for key in keys))
        )[-1]
        if last_group_start:
            yield combined.slice(0, last_group_start)
        pending = combined.slice(last_group_start)
    if pending is not None:
        yield pending


def expand_ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's range index and offset within that range, for concatenated ranges of the given lengths."""
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) - (np.cumsum(lengths) - lengths)[range_indices],
    )
