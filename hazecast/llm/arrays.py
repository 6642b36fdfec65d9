"""Helpers for ragged arrays within a task, stored as a flat NumPy array of values plus row offsets."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

TOKEN_ID = np.dtype("<u4")
BLOCK_BYTES = 2 << 20

ArrayFunction = Callable[[pa.Array], pa.Array]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive rows with at most `limit` values per slice. An oversized row gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, int(offsets[start]) + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_array(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a null-free string or binary array, without copying the bytes."""
    rows = rows.cast(pa.binary())
    _, offsets, data = rows.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(rows) + 1, 4 * rows.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_list_array(rows: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of a null-free list array."""
    offsets = rows.offsets.to_numpy()
    return rows.flatten(), offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row's values."""
    byte_offsets = pa.array(
        offsets.astype(np.int64) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def split_rows(
    data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
) -> pa.Array:
    """Split each row into a list of byte strings, starting a new string wherever `split_mask` is true."""
    is_start = np.append(split_mask, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets), to_binary_array(data, starts)
    )


def map_and_join_parts(rows: pa.Array, map_fn: ArrayFunction) -> pa.Array:
    """Map each row's parts to bytes and concatenate them. `map_fn` processes each distinct part only once."""
    parts, offsets = flatten_list_array(rows)
    encoded = parts.dictionary_encode()
    data, part_offsets = flatten_binary_array(
        map_fn(encoded.dictionary).take(encoded.indices)
    )
    return to_binary_array(data, part_offsets[offsets])


def iter_blocks(rows: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a batch of strings into size-limited blocks to bound memory usage."""
    return (
        rows[row_slice]
        for row_slice in bounded_slices(flatten_binary_array(rows)[1], block_bytes)
    )
