"""NumPy helpers for Arrow batches: text buffers, tokenization, hashing and packed columns."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Longer tokens are rare and cheaper to hash individually.
_SHORT_TOKEN_BYTES = 32


class Tokens(NamedTuple):
    """Token byte ranges in ``data``; text ``i`` has tokens ``bounds[i]`` to ``bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token's full contents."""
        blocks = _to_uint64_blocks(self.data)
        lengths = self.ends - self.starts
        first_block = _read_uint64(blocks, self.starts, lengths)
        hashes = mix64(first_block + lengths.astype(np.uint64) * ODD_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_TOKEN_BYTES, 8):
            remaining = lengths[pending] - offset
            block = _read_uint64(blocks, self.starts[pending] + offset, remaining)
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for i in pending:
            token_bytes = self.data[self.starts[i] : self.ends[i]]
            hashes[i] = xxhash.xxh3_64_intdigest(token_bytes)
        return hashes

    def heads(self, selection: np.ndarray | slice, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each selected token as a uint64."""
        starts = self.starts[selection]
        return _read_uint64(
            _to_uint64_blocks(self.data),
            starts,
            np.minimum(self.ends[selection] - starts, size),
        )

    def values(self) -> pa.Array:
        """Return the tokens as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        return binary_array(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))


class TextBuffer(NamedTuple):
    """Concatenated UTF-8 texts; text ``i`` starts at byte ``offsets[i]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBuffer:
        """Build a buffer from a string or binary column, treating nulls as empty."""
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        text_bytes = data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
        return cls(text_bytes, offsets - offsets[0])

    def each(self) -> list[bytes]:
        """Split the buffer into a list of texts."""
        return [self.data[start:end] for start, end in pairwise(self.offsets.tolist())]

    def lower(self) -> TextBuffer:
        """Lowercase ASCII letters, leaving all other bytes unchanged."""
        return self._replace(data=self.data.lower())

    def tokens(self, class_table: bytes) -> Tokens:
        """Tokenize into maximal runs of one nonzero class; see :func:`build_byte_class_table`."""
        classes = np.frombuffer(self.data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(classes) + 1, bool)
        np.not_equal(classes[1:], classes[:-1], out=is_boundary[1 : len(classes)])
        is_boundary[self.offsets] = True
        splits = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(classes[splits[:-1]] != 0)
        starts = splits[runs]
        return Tokens(
            self.data, starts, splits[runs + 1], np.searchsorted(starts, self.offsets)
        )


class HashIndex:
    """Hash index of 64-bit ``keys``, faster than a pandas index once they exceed the CPU caches.

    Most keys do not collide, so lookups are vectorized slot reads. Only keys overwritten by a
    later collision go into an overflow pandas index.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = len(keys).bit_length() + 1
        slots = self._slots(keys)
        indices = np.arange(len(keys), dtype=np.int32)
        self._places = np.full(2**self._bits, -1, np.int32)
        self._places[slots] = indices
        overflow = np.flatnonzero(self._places[slots] != indices)
        self._others = pd.Index(keys[overflow])
        self._other_places = np.append(overflow, -1)
        self.is_unique = (
            self._others.is_unique and (self.places(keys[overflow]) == overflow).all()
        )

    def __reduce__(self) -> tuple:
        return HashIndex, (self.keys,)

    def places(self, targets: np.ndarray) -> np.ndarray:
        """Return each target's index in ``keys``, or -1 if missing. The keys must be unique."""
        indices = self._places.take(self._slots(targets)).astype(np.int64)
        if len(self.keys):
            collisions = np.flatnonzero(
                (self.keys.take(indices) != targets) & (indices >= 0)
            )
            indices[collisions] = self._other_places[
                self._others.get_indexer(targets[collisions])
            ]
        return indices

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - self._bits).view(np.int64)


def build_byte_class_table(*patterns: bytes) -> bytes:
    """Map each byte to the 1-based index of the first pattern it matches, or 0 if none."""
    return bytes(
        next(
            (
                i
                for i, pattern in enumerate(patterns, 1)
                if re.match(pattern, bytes([byte]))
            ),
            0,
        )
        for byte in range(256)
    )


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the zero-padded eight-byte window at every offset, including the end, as a uint64."""
    return np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Return the low 32 bits modulo ``num_buckets``; NumPy division is faster than remainder."""
    low_bits = hashes.astype(np.uint32)
    return low_bits - low_bits // num_buckets * num_buckets


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return the column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array over ``data``, split at the byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def packed(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of ``values`` between consecutive offsets into one binary value."""
    return binary_array(values, values.itemsize * offsets).cast(pa.binary())


def pack_by_partition(partition_ids: np.ndarray, *columns: np.ndarray) -> Sequence:
    """Return the distinct partition ids (small integers) and each column :func:`packed` per id."""
    partition_ids = partition_ids.astype(
        np.min_scalar_type(partition_ids.max(initial=0))
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = np.flatnonzero(is_run_start(partition_ids[order]))
    packed_columns = (
        packed(column[order], np.append(starts, len(order))) for column in columns
    )
    return partition_ids[order[starts]].astype(np.int32), *packed_columns


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a :func:`packed` column."""
    data, offsets = TextBuffer.of(column)
    values = np.frombuffer(data, dtype)
    return values, offsets // values.itemsize


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def stack_with_nulls(top: Sequence, bottom: Sequence) -> list[pa.Array]:
    """Union two sets of rows with disjoint columns, filling the missing values with nulls."""
    top, bottom = (
        [pa.array(column) for column in columns] for columns in (top, bottom)
    )
    return [
        *(
            pa.concat_arrays([column, pa.nulls(len(bottom[0]), column.type)])
            for column in top
        ),
        *(
            pa.concat_arrays([pa.nulls(len(top[0]), column.type), column])
            for column in bottom
        ),
    ]


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of a list column, treating null lists as empty."""
    column = to_contiguous_array(column)
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def lists_to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix with one row per list."""
    return to_contiguous_array(column).flatten().to_numpy().reshape(len(column), -1)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _to_uint64_blocks(data: bytes) -> np.ndarray:
    return np.frombuffer(data + bytes(16 - len(data) % 8), "<u8")


def _read_uint64(
    blocks: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes per range; two aligned NumPy reads are faster than one unaligned."""
    block_indices = starts >> 3
    shift = (starts.astype(np.uint8) & 7) * 8
    values = blocks.take(block_indices)
    next_blocks = blocks[1:].take(block_indices)
    values >>= shift
    next_blocks <<= 64 - shift
    values |= next_blocks
    values &= _LOW_BYTE_MASKS.take(lengths, mode="clip", out=next_blocks)
    return values
