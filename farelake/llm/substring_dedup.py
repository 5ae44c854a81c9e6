"""Deduplicate exact substrings across a corpus using sharded suffix arrays.

Every passage that already occurs earlier in the corpus is removed. A suffix array only finds
duplicates within its shard, so the text is partitioned by content. Every window of ``min_bytes``
has an *anchor* (a minimizer: the minimum hash of its shorter substrings), and equal windows have
equal anchors. Consecutive windows with the same anchor form a *piece*, and pieces are sharded by
anchor. Text whose anchors are unique in the corpus cannot be a duplicate and skips suffix sorting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import ODD_MULTIPLIER, TextBuffer
from farelake.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    map_groups,
    map_texts,
    merge_spans,
    array_or_empty,
    salted_join,
    with_text_columns,
)
from farelake.llm.scratch import scratch_space, setting, materialize
from farelake.llm.suffix_arrays import build_plcp_array, build_suffix_array
from farelake.operators.frames import union_by_name

SHARD_BYTES = 2**21
BROADCAST_ANCHORS = 1_000_000
# Maximum windows per segment. Longer texts are split into overlapping segments.
STRETCH_WINDOWS = 2**16
# Bytes of text that a task deduplicates at a time before the shuffle (map-side combine).
COMBINED_BYTES = 2**21

_HASHED_BYTES = 2**15
_ANCHORS = "anchor long, doc_id long, start int, end int, repeats boolean"
# Null text marks a piece already known to duplicate an earlier one.
_PIECES = "anchor long, doc_id long, variant long, start int, end int, text binary"
_SPANS = "doc_id long, variant long, start int, end int"


class _Pieces(NamedTuple):
    """Parallel arrays of each piece's anchor, source row index and byte range in that row."""

    anchors: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


@scratch_space()
def drop_repeated_passages(
    documents: DataFrame, min_bytes: int = 100, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Add ``removed`` (maximal byte ranges, end exclusive) and ``kept_bytes`` (all other bytes).

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` that also occurs
    in a smaller ``doc_id``, or starts earlier in the same document. Substrings may overlap, never
    cross documents, and are matched against the original input. The output is binary because a
    removed range can split a multi-byte character.

    Nothing is removed from null or short texts. Rows with a null id are excluded from matching.
    Rows that share an id count as one document, so duplicate rows do not match each other. Other
    columns are preserved unless an output column has the same name. Empty input gives empty
    output. ``shard_bytes`` never affects the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    # Use smaller Arrow batches than Spark's default 64 MB to leave memory for sorting.
    with setting(
        documents.sparkSession, "spark.sql.execution.arrow.maxBytesPerBatch", "4m"
    ):
        spans = materialize(
            _find_duplicate_spans(texts, min_bytes, shard_bytes), keep=True
        )
    with_spans = join_results(documents, spans).withColumn(
        "removed", array_or_empty("removed")
    )
    span_bounds = F.flatten(
        F.transform("removed", lambda span: F.array(span["start"], span["end"]))
    )
    return with_text_columns(
        with_spans, _remove_spans, "kept_bytes binary", span_bounds
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the ``removed`` byte ranges for each text that contains duplicates."""
    # Pieces of a skewed anchor that would overflow a shard are split again with longer anchors.
    anchor_sizes = sorted(
        {math.ceil(min_bytes * fraction) for fraction in (0.32, 0.72, 0.92, 1)}
    )
    segments = _find_candidate_segments(texts, min_bytes, anchor_sizes[0])
    span_dfs = []
    for anchor_bytes in anchor_sizes:
        extract_pieces = partial(_extract_pieces, min_bytes, anchor_bytes)
        pieces = materialize(
            map_texts(segments, extract_pieces, _PIECES, COMBINED_BYTES)
        )
        span_dfs.append(pieces.filter("text IS NULL").drop("anchor", "text"))
        skew_threshold = shard_bytes if anchor_bytes < min_bytes else math.inf
        sharded, segments = _assign_shards(
            pieces.filter("text IS NOT NULL"), shard_bytes, skew_threshold
        )
        find_spans = partial(_find_shard_duplicate_spans, min_bytes)
        span_dfs.append(materialize(map_groups(sharded, ["shard"], find_spans, _SPANS)))
        if segments is None:
            break
    return merge_spans(union_by_name(span_dfs), ROW_KEY, "removed")


def _find_candidate_segments(
    texts: DataFrame, window: int, anchor_bytes: int
) -> DataFrame:
    """Return the text segments, with their ``start``, whose windows have a non-unique anchor."""
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.length("text").alias("end"))
    )
    extract_anchors = partial(_extract_anchors, window, anchor_bytes)
    segments = _split_into_segments(texts, full_span, window).drop("variant")
    anchors = map_texts(segments, extract_anchors, _ANCHORS, COMBINED_BYTES)
    # To limit skew, a task shuffles at most two rows per anchor; the rest are flagged and rekeyed.
    # The sort is a total order, so a retried task sends each row to the same partition.
    sorted_anchors = anchors.sortWithinPartitions("anchor", "doc_id", "start", "end")
    flagged = sorted_anchors.mapInArrow(_mark_frequent_anchors, _ANCHORS)
    partitioned = flagged.repartition("anchor").sortWithinPartitions("anchor")
    candidates = partitioned.mapInArrow(_filter_repeated_anchors, _ANCHORS)
    spans = materialize(
        merge_spans(candidates.select("doc_id", "start", "end"), ["doc_id"], "spans")
    )
    return _split_into_segments(
        texts.join(spans.hint("shuffle_hash"), "doc_id"), F.col("spans"), window
    )


def _split_into_segments(texts: DataFrame, spans: Column, window: int) -> DataFrame:
    """Explode spans into bounded segments that overlap so every window lies within one of them."""

    def split_span(span: Column) -> Column:
        def build_segment(start: Column) -> Column:
            length = F.least(span["end"] - start, F.lit(STRETCH_WINDOWS + window - 1))
            text = F.substring("text", start + 1, length)
            return F.struct(start.alias("start"), text.alias("text"))

        starts = F.sequence(span["start"], span["end"] - window, F.lit(STRETCH_WINDOWS))
        return F.transform(starts, build_segment)

    eligible_spans = F.filter(spans, lambda span: span["end"] - span["start"] >= window)
    return texts.select(
        *ROW_KEY, F.inline(F.flatten(F.transform(eligible_spans, split_span)))
    )


def _assign_shards(
    pieces: DataFrame, shard_bytes: int, skew_threshold: float
) -> tuple[DataFrame, DataFrame | None]:
    """Return the pieces with one partition per ``shard``, and the skewed pieces (or None).

    Anchors whose pieces total more than ``skew_threshold`` bytes are skewed and left unsharded.
    """
    total_bytes = F.sum(F.col("end") - F.col("start"))
    num_shards = math.ceil((pieces.agg(total_bytes).first()[0] or 1) / shard_bytes)
    anchor_stats = pieces.groupBy("anchor").agg(
        total_bytes.alias("bytes"), F.count("*").alias("pieces")
    )
    skewed_anchors = materialize(
        anchor_stats.filter(F.col("bytes") > skew_threshold).drop("bytes")
    )
    skewed_pieces = None
    if (num_skewed := skewed_anchors.count()) > BROADCAST_ANCHORS:
        joined = materialize(
            salted_join(pieces, skewed_anchors, ["anchor"], "pieces", "left")
        )
        pieces, skewed_pieces = joined.filter("pieces IS NULL"), joined.filter(
            "pieces IS NOT NULL"
        )
    elif num_skewed:
        broadcast_anchors = F.broadcast(skewed_anchors)
        pieces, skewed_pieces = (
            pieces.join(broadcast_anchors, "anchor", how)
            for how in ("left_anti", "left_semi")
        )
    shard = F.pmod(F.xxhash64("anchor"), F.lit(num_shards)).cast("int")
    return (
        pieces.withColumn("shard", shard).repartitionById(num_shards, "shard"),
        skewed_pieces,
    )


def _extract_anchors(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        anchors, rows, starts, ends = _find_pieces(batch["text"], window, anchor_bytes)
        base_offsets = batch["start"].to_numpy()[rows]
        is_repeat = np.zeros(len(rows), bool)
        yield anchors, batch["doc_id"].take(
            rows
        ), base_offsets + starts, base_offsets + ends, is_repeat


def _mark_frequent_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Flag all but the first two rows of each anchor as repeats, and rekey them by position."""
    prev_anchors = np.empty(0, np.int64)
    for batch in batches:
        anchors = np.concatenate([prev_anchors, batch["anchor"]])
        is_repeat = np.zeros(len(anchors), bool)
        is_repeat[2:] = anchors[2:] == anchors[:-2]
        is_repeat = is_repeat[len(prev_anchors) :]
        position_keys = (batch["doc_id"].to_numpy() << 24) + batch["start"].to_numpy()
        shuffle_keys = np.where(is_repeat, position_keys, anchors[len(prev_anchors) :])
        prev_anchors = anchors[-2:]
        yield pa.record_batch(
            [shuffle_keys, *batch.columns[1:4], is_repeat], batch.schema.names
        )


def _filter_repeated_anchors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Keep rows that are flagged or share an anchor. The input must be sorted by anchor."""
    carryover: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        matches_prev = ~arrays.is_run_start(rows["anchor"].to_numpy())
        is_repeat = rows["repeats"].to_numpy(zero_copy_only=False)
        carryover = [rows[-1:]]
        yield rows.filter(is_repeat | matches_prev | np.roll(matches_prev, -1))


def _extract_pieces(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    for batch in batches:
        pieces = _find_pieces(batch["text"], window, anchor_bytes)
        texts = batch["text"].to_pylist()
        for chunk in arrays.chunk_by_size(
            pieces.ends - pieces.starts, 8 * COMBINED_BYTES
        ):
            anchors, rows, starts, ends = (column[chunk] for column in pieces)
            spans = zip(rows.tolist(), starts.tolist(), ends.tolist(), strict=True)
            piece_texts = pa.array(
                [texts[row][start:end] for row, start, end in spans], pa.binary()
            )
            doc_ids, variants, base_offsets = map(
                np.array, batch.select([*ROW_KEY, "start"]).take(rows)
            )
            is_duplicate = _is_later_occurrence(
                piece_texts.dictionary_encode().indices.to_numpy(),
                doc_ids,
                base_offsets + starts,
            )
            masked_texts = pc.if_else(is_duplicate, None, piece_texts)
            yield anchors, doc_ids, variants, base_offsets + starts, base_offsets + ends, masked_texts


def _find_pieces(text_column: pa.Array, window: int, anchor_bytes: int) -> _Pieces:
    piece_chunks = [np.empty((4, 0), np.int64)]
    for chunk in arrays.chunk_by_size(
        pc.binary_length(text_column).to_numpy(), _HASHED_BYTES
    ):
        data, offsets = TextBuffer.of(text_column[chunk])
        if len(data) < window:
            continue
        hashes = _hash_substrings(data, anchor_bytes)
        min_hashes = hashes
        width = 1
        hashes_per_window = window - anchor_bytes + 1
        while step := min(width, hashes_per_window - width):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            width = width + step
        # Also start a new piece where the anchor recurs, so no piece contains duplicate windows.
        is_piece_start = arrays.is_run_start(min_hashes) | (
            hashes[hashes_per_window - 1 :] == min_hashes
        )
        is_piece_start[offsets[offsets < len(min_hashes)]] = True
        starts = np.flatnonzero(is_piece_start)
        rows = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(min_hashes)) + window - 1, offsets[rows + 1]
        )
        anchors = min_hashes[starts].view(np.int64)
        base_offsets = offsets[rows]
        pieces = np.stack(
            [anchors, rows + chunk.start, starts - base_offsets, ends - base_offsets]
        )
        piece_chunks.append(pieces[:, ends - starts >= window])
    return _Pieces(*np.hstack(piece_chunks))


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes by repeatedly doubling the hashed width."""
    width = min(length, 8)
    hashes = arrays.sliding_uint64(data)[: len(data) - width + 1] << 8 * (8 - width)
    while step := min(width, length - width):
        mixed = hashes[:-step] * ODD_MULTIPLIER
        hashes = (mixed ^ mixed >> 29) + hashes[step:]
        width = width + step
    return hashes * ODD_MULTIPLIER


def _find_shard_duplicate_spans(window: int, shard: pa.Table) -> Sequence:
    """Return the spans of a shard's pieces covered by windows that also occur earlier."""
    anchors, doc_ids, variants, starts, ends = (
        shard[name].to_numpy() for name in ("anchor", *ROW_KEY, "start", "end")
    )
    texts = arrays.to_contiguous_array(shard["text"])
    # Deduplicate identical pieces first, so only the earliest occurrence is suffix-sorted.
    is_duplicate = _is_later_occurrence(
        texts.dictionary_encode().indices.to_numpy(), doc_ids, starts
    )
    duplicate_rows = np.flatnonzero(is_duplicate)
    original_rows = np.flatnonzero(~is_duplicate)
    _, anchor_groups, group_sizes = np.unique(
        anchors[original_rows], return_inverse=True, return_counts=True
    )
    candidate_rows = original_rows[group_sizes[anchor_groups] > 1]

    data, offsets = TextBuffer.of(texts.take(candidate_rows))
    positions, group_ids = _group_equal_windows(data, offsets, window)
    piece_indices = np.searchsorted(offsets, positions, "right") - 1
    rows = candidate_rows[piece_indices]
    doc_offsets = starts[rows] + positions - offsets[piece_indices]
    duplicate_windows = np.flatnonzero(
        _is_later_occurrence(group_ids, doc_ids[rows], doc_offsets)
    )
    duplicate_windows = duplicate_windows[np.argsort(positions[duplicate_windows])]
    is_span_start = arrays.is_run_start(
        positions[duplicate_windows]
        + piece_indices[duplicate_windows]
        - np.arange(len(duplicate_windows))
    )
    first_windows = duplicate_windows[is_span_start]
    last_windows = duplicate_windows[np.roll(is_span_start, -1)]

    rows = np.concatenate([duplicate_rows, rows[first_windows]])
    span_starts = np.concatenate([starts[duplicate_rows], doc_offsets[first_windows]])
    span_ends = np.concatenate(
        [ends[duplicate_rows], doc_offsets[last_windows] + window]
    )
    return doc_ids[rows], variants[rows], span_starts, span_ends


def _group_equal_windows(
    data: bytes, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and group ids of candidate duplicate windows.

    Equal windows share a group id. Windows that cross a piece boundary are excluded.
    """
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    matches_prev = (build_plcp_array(data, suffix_array) >= window).take(suffix_array)
    in_piece = np.zeros(len(data), bool)
    in_piece[arrays.concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = True
    ranks = np.flatnonzero(
        (matches_prev | np.roll(matches_prev, -1)) & in_piece.take(suffix_array)
    )
    return suffix_array[ranks], np.cumsum(~matches_prev, dtype=np.int32)[ranks]


def _is_later_occurrence(
    group_ids: np.ndarray, doc_ids: np.ndarray, doc_offsets: np.ndarray
) -> np.ndarray:
    """Return a mask of entries whose (doc id, offset) is greater than their group's minimum."""
    is_later = np.zeros(len(group_ids), bool)
    for values in (doc_ids, doc_offsets.astype(np.int64)):
        group_min = np.full(group_ids.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(group_min, group_ids[~is_later], values[~is_later])
        is_later |= values > group_min[group_ids]
    return is_later


def _remove_spans(texts: TextBuffer, span_bounds: pa.Array) -> Sequence:
    deduplicated = []
    for text, bounds in zip(texts.each(), span_bounds.to_pylist(), strict=True):
        retained_spans = zip(
            [0, *bounds[1::2]], [*bounds[0::2], len(text)], strict=True
        )
        deduplicated.append(b"".join(text[start:end] for start, end in retained_spans))
    return (deduplicated,)
