"""Helpers for applying Arrow and NumPy functions to Spark columns with bounded memory use."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2**20


def apply_in_chunks(
    func: Callable[[pa.Array], Sequence],
    column: Column,
    schema: StructType | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a column in chunks and return a struct column.

    ``func`` returns one array per struct field. Each chunk holds at most ``chunk_bytes`` or a
    single value, so worker memory use does not depend on the session's Arrow batch size.
    """
    return_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    field_names = return_type.names

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(batch, chunk_bytes):
                yield pa.StructArray.from_arrays(list(func(chunk)), field_names)
            # Workers are reused across tasks, and Arrow's pool would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()

    return process_batches(column)


def iter_chunks(values: pa.Array | pa.RecordBatch, max_bytes: int) -> Iterator:
    """Yield chunks in order, halving until each fits in ``max_bytes`` or holds a single value."""
    if len(values) > 1 and values.nbytes > max_bytes:
        yield from iter_chunks(values[: len(values) // 2], max_bytes)
        yield from iter_chunks(values[len(values) // 2 :], max_bytes)
    elif len(values):
        yield values


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def sum_segments(values: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
    """Sum each contiguous segment of values; empty segments sum to zero."""
    return np.diff(
        np.concatenate([[0], np.cumsum(values)])[lengths_to_offsets(lengths)]
    )


def to_list_array(
    values: pa.Array | np.ndarray, lengths: Sequence[int]
) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_list_lengths(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null list."""
    return lists.value_lengths().fill_null(0).to_numpy()


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the strings and their boundary offsets."""
    _, offsets, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class VectorizedLookup:
    """An integer-to-integer mapping with vectorized lookup over an array of keys."""

    def __init__(self, mapping: Mapping[int, int], default: int):
        keys = sorted(mapping)
        self._keys = np.array([*keys, np.iinfo(np.int64).max], np.int64)
        self._values = np.array([*map(mapping.get, keys), default], np.int32)
        self._missing = default

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        indices = np.searchsorted(self._keys, keys)
        return np.where(
            self._keys[indices] == keys, self._values[indices], self._missing
        )
