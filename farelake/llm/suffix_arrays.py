"""Suffix array (SA-IS) and permuted longest-common-prefix (PLCP) construction for one shard.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting",
and Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (both 2009). Each scan
is processed in blocks so that numpy can vectorize it.
"""

from __future__ import annotations

import numpy as np

from farelake.llm.arrays import (
    lengths_to_offsets,
    sliding_uint64,
    concat_ranges,
    is_run_start,
)

_PENDING = -1
_MIN_BLOCK, _MAX_BLOCK = 2**11, 2**15


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. ``symbols`` must be non-negative."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _is_s_type(symbols)
    lms_positions = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
        np.int32
    )
    suffix_array = _induced_sort(symbols, is_s_type, lms_positions)
    if len(lms_positions) < 2:
        return suffix_array

    # The first induced sort has ordered the LMS (leftmost S-type) substrings.
    lms_indices = np.full(len(symbols), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_order = lms_indices.take(suffix_array)
    lms_order = lms_order[lms_order >= 0]
    lms_names = np.empty(len(lms_positions), np.int32)
    lms_names[lms_order] = (
        np.cumsum(_is_new_lms_substring(symbols, lms_positions, lms_order)) - 1
    )
    if lms_names[lms_order[-1]] < len(lms_positions) - 1:
        lms_order = build_suffix_array(lms_names)
    return _induced_sort(symbols, is_s_type, lms_positions.take(lms_order))


def build_plcp_array(data: bytes, suffix_array: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in ``suffix_array``, in text order.

    If both suffixes are preceded by the same byte, the value is one less than at the previous
    position, so only the remaining (irreducible) positions are compared.
    """
    size = len(data)
    if not size:
        return np.empty(0, np.int32)
    symbols = np.frombuffer(data, np.uint8)
    words = sliding_uint64(data)
    is_irreducible = is_run_start(symbols.take(suffix_array - 1))
    full_text_rank = int(suffix_array.argmin())
    is_irreducible[full_text_rank : full_text_rank + 2] = True
    prev_ranks = np.flatnonzero(is_irreducible[1:])
    starts = suffix_array.take(prev_ranks + 1)
    prev_starts = suffix_array.take(prev_ranks)

    positions = np.arange(size, dtype=np.int32)
    match_ends, offset = positions.copy(), 0
    while len(starts):
        diff_bits = words[starts + offset] ^ words[prev_starts + offset]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        remaining_bytes = size - np.maximum(starts, prev_starts) - offset
        match_ends[starts] = starts + offset + np.minimum(equal_bytes, remaining_bytes)
        active = np.flatnonzero((diff_bits == 0) & (remaining_bytes > 8))
        starts = starts.take(active)
        prev_starts = prev_starts.take(active)
        offset = offset + 8
    return np.maximum.accumulate(match_ends) - positions


def _is_s_type(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). End of text sorts first."""
    run_starts = np.flatnonzero(is_run_start(symbols))
    run_symbols = symbols.take(run_starts)
    is_s_run = np.append(run_symbols[:-1] < run_symbols[1:], False)
    return np.repeat(is_s_run, np.diff(run_starts, append=len(symbols)))


def _is_new_lms_substring(
    symbols: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Return a mask of the sorted LMS substrings that differ from their predecessor."""
    # The last substring includes the end of the text, so it is always unique.
    lengths = np.append(np.diff(lms_positions) + 1, 0).take(lms_order)
    starts = lms_positions.take(lms_order)
    is_new = is_run_start(lengths)
    active, offset = np.flatnonzero(~is_new), 0
    while len(active):
        is_mismatch = symbols.take(starts.take(active) + offset) != symbols.take(
            starts[active - 1] + offset
        )
        is_new[active[is_mismatch]] = True
        offset += 1
        active = active[~is_mismatch & (lengths.take(active) > offset)]
    return is_new


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_positions: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes left to right, then S-type right to left."""
    size = len(symbols)
    bucket_sizes = np.bincount(symbols)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    l_type_counts = np.bincount(
        np.compress(~is_s_type, symbols), minlength=len(bucket_sizes)
    )
    sub_bucket_sizes = np.column_stack(
        [l_type_counts, bucket_sizes - l_type_counts]
    ).ravel()
    is_s_slot = np.repeat(np.tile([False, True], len(bucket_sizes)), sub_bucket_sizes)

    # Position 0 induces nothing, so it doubles as a placeholder for slots the forward scan skips.
    suffix_array = np.where(is_s_slot, np.int32(0), np.int32(_PENDING))
    lms_symbols = symbols.take(lms_positions)
    lms_counts = np.bincount(lms_symbols, minlength=len(bucket_sizes))
    suffix_array[concat_ranges(bucket_offsets[1:] - lms_counts, lms_counts)] = (
        lms_positions.take(_stable_argsort(lms_symbols))
    )
    bucket_heads = bucket_offsets[:-1].copy()
    suffix_array[bucket_heads[symbols[-1]]] = size - 1
    bucket_heads[symbols[-1]] += 1

    prev_symbols = symbols[:-1].astype(
        np.int16 if len(bucket_sizes) < 2**15 else np.int32
    )
    _induce_pass(
        suffix_array,
        np.insert(np.where(is_s_type[:-1], -1, prev_symbols), 0, -1),
        bucket_heads,
    )
    reversed_suffixes = np.where(is_s_slot, np.int32(_PENDING), suffix_array)[
        ::-1
    ].copy()
    _induce_pass(
        reversed_suffixes,
        np.insert(np.where(is_s_type[:-1], prev_symbols, -1), 0, -1),
        size - bucket_offsets[1:],
    )
    return reversed_suffixes[::-1].copy()


def _induce_pass(
    suffix_array: np.ndarray, prev_buckets: np.ndarray, bucket_heads: np.ndarray
) -> None:
    """Scan ``suffix_array``, writing each suffix's predecessor to the head of its bucket, if any.

    Suffixes up to the next pending slot are independent, so they are processed as one block.
    """
    offset = 0
    block_size = _MIN_BLOCK
    block_indices = np.arange(_MAX_BLOCK)
    while offset < len(suffix_array):
        block = suffix_array[offset : offset + block_size]
        min_index = block.argmin()
        if block[min_index] == _PENDING:
            block = block[:min_index]
        offset += len(block)
        block_size = min(_MAX_BLOCK, max(_MIN_BLOCK, 4 * len(block)))
        buckets = prev_buckets.take(block)
        (inducing,) = (buckets >= 0).nonzero()
        inducing = inducing.take(_stable_argsort(buckets.take(inducing)))
        buckets = buckets.take(inducing).astype(np.intp)
        indices = block_indices[: len(inducing)]
        slots = (
            bucket_heads.take(buckets)
            + indices
            - np.maximum.accumulate(indices * is_run_start(buckets))
        )
        suffix_array[slots] = block.take(inducing) - 1
        np.add.at(bucket_heads, buckets, 1)


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort, working around numpy only using radix sort for up to 16 bits."""
    if values.itemsize <= 2:
        return values.argsort(kind="stable")
    return np.sort(values.astype(np.int64) << 32 | np.arange(len(values))) & 0xFFFFFFFF
