"""Utilities for ragged arrays, stored as a flat NumPy array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=dtype), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def row_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each row, or 0 for empty rows."""
    return _reduce_rows(np.add, values, offsets, dtype)


def row_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum integer in each row, or 0 for empty rows."""
    return _reduce_rows(np.maximum, values, offsets, np.int64)


def _reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, dtype: type
) -> np.ndarray:
    non_empty = np.diff(offsets) > 0
    result = np.zeros(len(non_empty), dtype)
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def distinct_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate each row and sort it in ascending order, returning the new values and offsets."""
    values = values.copy()
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return values[is_first], lengths_to_offsets(row_sums(is_first, offsets))


def iter_row_slices(
    offsets: np.ndarray, max_values: int, max_rows: int
) -> Iterator[slice]:
    """Yield the largest consecutive row slices within both limits. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        max_end = (
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1
        )
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each row as one binary value, so Spark can transfer it without per-element overhead."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, data]
    )


def from_binary(
    array: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Decode an Arrow binary or string array into values and offsets. Nulls become empty rows."""
    array = array.cast(pa.large_binary())
    if isinstance(array, pa.ChunkedArray):
        array = array.combine_chunks()
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        array.offset : array.offset + len(array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
