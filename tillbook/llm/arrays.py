"""NumPy and Arrow helpers for tasks that process a few megabytes of text at a time."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A task's working arrays use roughly twenty times as much memory as the text being processed.
CHUNK_BYTES = 1 << 20

_MAX_VECTORIZED_BYTES = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_by_size(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Group non-null texts into slices of about ``target_bytes``. A single text is never split."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // target_bytes
    )
    return [
        slice(*bounds)
        for bounds in pairwise([*find_run_starts(chunk_ids).tolist(), len(texts)])
    ]


def chunks(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into chunks whose ``text`` column holds about ``target_bytes``."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in slice_by_size(batch["text"], target_bytes)
        )


def flatten_to_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of non-null texts and their boundary offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes() if data else b"", bounds - bounds[
        0
    ]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - ends + counts, counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def unnest(lists: pa.Array) -> tuple[np.ndarray, ...]:
    """Flatten a list column into parent row indices, followed by the values or one array per struct field."""
    row_indices = np.repeat(
        np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy()
    )
    values = lists.flatten()
    fields = values.flatten() if pa.types.is_struct(values.type) else [values]
    return row_indices, *(field.to_numpy().astype(np.int64) for field in fields)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_bytes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each ``data[start:end]``, vectorised across slices eight bytes at a time."""
    words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=1)
    lengths = ends - starts
    hashes = mix64(
        mix64(lengths.astype(np.uint64))
        ^ (words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_VECTORIZED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            ^ (
                words[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes
