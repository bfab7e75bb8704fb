"""NumPy and Arrow helpers for ragged arrays: many short segments stored contiguously in one flat array."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment id and its position within that segment."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return segment_ids, np.arange(len(segment_ids)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    non_empty_sums = np.add.reduceat(values, offsets[:-1][non_empty], axis=0)
    sums = np.zeros((len(non_empty), *values.shape[1:]), non_empty_sums.dtype)
    sums[non_empty] = non_empty_sums
    return sums


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the elements that differ from their predecessor. The first entry is always true."""
    return np.concatenate(
        [np.ones(min(len(values), 1), bool), values[1:] != values[:-1]]
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct ``(first, second)`` pairs and their counts. Values must be below 2**31."""
    keys = np.sort(first.astype(np.int64) << 32 | second)
    starts = np.flatnonzero(change_mask(keys))
    distinct_keys = keys[starts]
    return (
        distinct_keys >> 32,
        distinct_keys & 0xFFFFFFFF,
        np.diff(starts, append=len(keys)),
    )


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_byte_strings(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary column to a list of ``bytes``."""
    return column.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list column from flat values and segment lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def pack(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack the segments into a binary column, which Spark transfers without per-element overhead."""
    offsets = (lengths_to_offsets(lengths) * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    )


def unpack(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and segment lengths of a binary column. The inverse of ``pack``."""
    segments = to_byte_strings(column)
    values = np.frombuffer(b"".join(segments), dtype)
    return values, np.array(
        [len(segment) // values.itemsize for segment in segments], np.int64
    )
