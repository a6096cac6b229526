"""NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterable[pa.RecordBatch]

# Tasks work on this much text at a time. Their arrays take some twenty times as much.
CHUNK_BYTES = 4 << 20


def iter_chunks(
    batches: Batches, column: str = "text", limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Non-empty slices of the batches that hold at most ``limit`` bytes of the column, and one more row."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, length in zip(*find_runs(lengths_to_offsets(sizes)[:-1] // limit)):
            yield batch.slice(first, length)
    release_memory()


def release_memory() -> None:
    """Give back what Arrow and NumPy have freed. Python workers are reused, and would keep it while they idle."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive segments starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive segments, the number of its segment."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first one does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of consecutive segments, which may be empty."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=sums.dtype
    )
    return sums


def sort_unique_segments(
    values: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The segments with their values sorted and distinct, and their new lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths).tolist()
    for start, end in zip(offsets, offsets[1:]):
        values[start:end].sort()
    distinct = change_mask(values, segment_ids(lengths))
    return values[distinct], segment_sums(distinct, lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mapping of 64-bit values to evenly spread unsigned ones."""
    values = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    return values


def string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null strings, one after another and not copied, and the strings' offsets in them."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes between consecutive offsets, as an Arrow array that shares them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def substrings(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copies of the given ranges of bytes, which may overlap."""
    views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(data))
    return to_binary_array(views.flatten().to_numpy(), lengths_to_offsets(lengths))


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Consecutive segments as an Arrow array of lists."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every task."""
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


class TokenizedTexts(NamedTuple):
    """The words of several texts: ``codes`` point into ``distinct``, and text ``i`` has ``lengths[i]`` of them."""

    codes: np.ndarray
    distinct: pa.Array
    lengths: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split non-null texts at spaces and at the characters from tab to carriage return."""
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    words = (flat if is_word.all() else flat.filter(is_word)).dictionary_encode()
    return TokenizedTexts(
        words.indices.to_numpy(),
        words.dictionary,
        segment_sums(is_word, parts.value_lengths().to_numpy()),
    )
