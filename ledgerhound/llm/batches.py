"""Helpers for processing Arrow batches in Python tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size. Limits memory use, as vectorised steps need tens of bytes of scratch space per byte of text.
CHUNK_BYTES = 1 << 20

# Per-row overhead added to the text size; it bounds the row count in a chunk of very short texts.
_ROW_BYTES = 512


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices that divide the array into chunks of about ``target_bytes``, never splitting a text."""
    row_sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_BYTES
    yield from _equal_key_slices((np.cumsum(row_sizes) - row_sizes) // target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``target_bytes`` of ``text``."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], target_bytes):
            yield batch[row_slice]
    # Python workers are reused across tasks and would otherwise retain unused memory while idle.
    pa.default_memory_pool().release_unused()


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[object, Iterator[pa.RecordBatch]]]:
    """Lazily yield each ``key`` value with its rows, without buffering groups. Input must be sorted by ``key``."""

    def split_by_key() -> Iterator[tuple[object, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy(zero_copy_only=False)
            yield from (
                (keys[row_slice.start], batch[row_slice])
                for row_slice in _equal_key_slices(keys)
            )

    return (
        (value, map(itemgetter(1), group))
        for value, group in groupby(split_by_key(), itemgetter(0))
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by ``key``, flushing at the first key boundary once ``target_rows`` rows are buffered."""
    buffer, row_count = [], 0
    for _, group_batches in groups(batches, key):
        for batch in group_batches:
            buffer.append(batch)
            row_count += len(batch)
        if row_count >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated bytes and their offsets: the start of each text and the end of the last."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_view(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters and split on whitespace, returning the flattened words and per-text offsets."""
    return flatten_non_empty(pc.ascii_split_whitespace(pc.ascii_lower(texts)))


def flatten_non_empty(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten the lists, returning the non-empty strings and per-list offsets."""
    strings = lists.flatten()
    is_non_empty = pc.binary_length(strings).to_numpy() > 0
    return (
        strings.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[
            lengths_to_offsets(lists.value_lengths().to_numpy())
        ],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def reduce_segments(
    values: np.ndarray, offsets: np.ndarray, reducer: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each segment's values with ``reducer``, returning 0 for empty segments."""
    is_non_empty = np.diff(offsets) > 0
    reduced = reducer.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros(len(is_non_empty), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def _equal_key_slices(keys: np.ndarray) -> Iterator[slice]:
    boundaries = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
    return (slice(start, end) for start, end in pairwise(boundaries) if end > start)
