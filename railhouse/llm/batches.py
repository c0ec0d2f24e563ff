"""Helpers for chunking, rebatching and packing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 2 << 20


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total size exceeds ``limit`` by less than their last item."""
    return (
        slice(*bounds)
        for bounds in pairwise(run_bounds(sizes_to_offsets(sizes)[:-1] // limit))
    )


def text_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text."""
    # Workers are reused across operators and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``chunk_bytes`` bytes in the ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], chunk_bytes)
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive range sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand consecutive ranges into each element's range index and position within its range."""
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) - sizes_to_offsets(sizes)[range_ids]


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no key spans two batches. The input must be sorted by ``key``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_run_start = run_bounds(batch[key].to_numpy())[-2]
        if last_run_start:
            yield batch[:last_run_start]
        pending = [batch[last_run_start:]]
    yield from pending


def pack_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per ``bucket``, concatenating each column into a binary value.

    Without packing, row headers would dominate the shuffle size for records of only a few bytes.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bounds = run_bounds(bucket[order])
    packed = {"bucket": pa.array(bucket[order[bounds[:-1]]], pa.int64())}
    packed |= {
        name: to_binary_array(values[order], bounds) for name, values in columns.items()
    }
    return pa.record_batch(packed)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array over ``values``, split at the offsets in ``bounds``."""
    byte_offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_values(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Unpack a binary column into a flat NumPy array of ``dtype``."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)
