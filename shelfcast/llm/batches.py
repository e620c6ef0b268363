"""Arrow and numpy helpers for tasks that hold many texts in one flat array."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that ``column`` exceeds ``max_bytes`` by at most one row per batch."""
    for batch in batches:
        row_offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())[
            :-1
        ]
        boundaries = [
            *np.flatnonzero(mark_run_starts(row_offsets // max_bytes)),
            batch.num_rows,
        ]
        for start, stop in pairwise(boundaries):
            yield batch.slice(start, stop - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def get_run_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def get_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def unpack(
    values: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null strings or binaries into a flat ``dtype`` array and offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return flat, (offsets - offsets[0]) // flat.itemsize


def pack(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a flat array and offsets. The inverse of ``unpack``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * flat.itemsize),
        pa.py_buffer(flat),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_runs(values: pa.Array, run_offsets: np.ndarray) -> pa.Array:
    """Concatenate each run of values, delimited by ``run_offsets``, into one binary value."""
    flat, offsets = unpack(values)
    return pack(flat, offsets[run_offsets])


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return all non-empty words and the word count per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(non_empty)[word_lists.offsets.to_numpy()])
    return words if non_empty.all() else words.filter(non_empty), counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def read_leading_bytes(
    data: np.ndarray, offsets: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Read ``counts`` bytes (at most eight) at each offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return windows[offsets] & _LOW_BYTE_MASKS[np.minimum(counts, 8)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash all bytes of each string to 64 bits, deterministically across processes."""
    data, offsets = unpack(strings)
    block_counts = np.diff(offsets) // 8 + 1
    starts = np.repeat(offsets[:-1], block_counts) + 8 * get_run_positions(block_counts)
    remaining = np.repeat(offsets[1:], block_counts) - starts
    hashes = mix64(
        mix64(read_leading_bytes(data, starts, remaining)) + remaining.view(np.uint64)
    )
    return np.add.reduceat(hashes, lengths_to_offsets(block_counts)[:-1])


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return each value's index in ``value_set``, or ``len(value_set)`` if it is missing."""
    return (
        pc.index_in(pa.array(values), pa.array(value_set))
        .fill_null(len(value_set))
        .to_numpy()
    )
