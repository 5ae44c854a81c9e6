"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each *segment* indexes a few megabytes of whole texts. It is
therefore built without a shuffle, and every posting list, even a stop word's, fits in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import TextBuffer
from farelake.llm.frames import ROW_KEY, select_keyed_texts, map_groups, map_texts
from farelake.llm.scratch import materialize
from farelake.operators.frames import union_by_name
from farelake.session import PARQUET_WRITE_OPTIONS

SEGMENT_BYTES = 2**23
# Phrases are broadcast and searched in blocks of roughly this many bytes.
PHRASE_BLOCK_BYTES = 2**21

_WORD_BYTES = arrays.build_byte_class_table(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")
_CANDIDATES_AT_ONCE = 2**20
# Each (segment, term) row holds delta-encoded positions. The null-term row lists the documents.
_INDEX = """segment long, term binary, gaps array<int>,
    documents array<struct<doc_id long, variant long, n_words long>>"""
_MATCHES = (
    "doc_id long, variant long, item_id string, start long, end long, exact boolean"
)


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index. Words are runs of digits, letters and non-ASCII; A to Z is lowercased."""

    rows: DataFrame

    @classmethod
    def build(
        cls,
        documents: DataFrame,
        path: str | None = None,
        segment_bytes: int = SEGMENT_BYTES,
    ) -> PositionalIndex:
        """Index every word, writing to the new directory ``path`` or, if omitted, scratch space."""
        rows = map_texts(
            select_keyed_texts(documents), _build_postings, _INDEX, segment_bytes
        )
        if path is None:
            return cls(materialize(rows))
        rows.write.options(**PARQUET_WRITE_OPTIONS).parquet(path)
        return cls.open(documents.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Open an existing index at ``path``."""
        return cls(spark.read.schema(_INDEX).parquet(path))

    def documents(self) -> DataFrame:
        """Return ``doc_id``, ``variant`` (a hash of the text) and ``n_words`` per indexed row."""
        return self.rows.select(F.inline("documents"))

    def search(self, items: DataFrame, window: int, slop: int = 0) -> DataFrame:
        """Find occurrences of the ``window``-word n-grams of ``items`` (``item_id``, ``text``).

        A shorter item is a single n-gram, and an item with no words matches nothing. A match may
        contain up to ``slop`` intervening words, in which case it is not ``exact``. Overlapping
        matches of an item are merged. Returns ``doc_id``, ``variant``, ``item_id`` as a string,
        ``start`` and ``end`` (word positions, end exclusive) and ``exact``.

        Items are deduplicated and searched in blocks. Each block's matches are materialized to
        scratch space before the next block is read, so only one block is in memory at a time.
        """
        if window < 1 or slop < 0:
            raise ValueError("a window needs a word, and slop cannot be negative")
        items = items.select(F.col("item_id").cast("string").alias("item_id"), "text")
        items = items.filter("text != ''")
        total_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0]
        num_blocks = math.ceil((total_bytes or 1) / PHRASE_BLOCK_BYTES)
        block_expr = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        return union_by_name(
            materialize(
                self._search_block(
                    items.filter(block_expr == block_id).distinct(), window, slop
                )
            )
            for block_id in range(num_blocks)
        )

    def _search_block(self, items: DataFrame, window: int, slop: int) -> DataFrame:
        phrases = _Phrases.of(items.toArrow(), window)
        # Include the null term to select each segment's document metadata row.
        terms = pa.table(
            {"wanted": pa.chunked_array([phrases.terms, [None]], pa.binary())}
        )
        query_terms = F.broadcast(self.rows.sparkSession.createDataFrame(terms))
        postings = self.rows.join(
            query_terms, F.col("term").eqNullSafe(F.col("wanted")), "left_semi"
        )
        return map_groups(
            postings, ["segment"], partial(_search_segment, phrases, slop), _MATCHES
        )


class _Phrases(NamedTuple):
    """Query words encoded as indices into ``terms``, and the sliding windows over them."""

    terms: pa.Array
    words: np.ndarray
    item_ids: pa.Array
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _Phrases:
        terms, term_ids, offsets = _dictionary_encode_words(items["text"])
        word_counts = np.diff(offsets)
        window_counts = np.maximum(word_counts - window + 1, word_counts > 0)
        item_indices = arrays.offsets_to_parent_indices(
            arrays.lengths_to_offsets(window_counts)
        )
        starts = arrays.concat_ranges(offsets[:-1], window_counts)
        lengths = np.minimum(word_counts, window)[item_indices]
        return cls(
            terms,
            term_ids,
            arrays.to_contiguous_array(items["item_id"]),
            item_indices,
            starts,
            lengths,
        )


class _Postings(NamedTuple):
    """A segment's posting lists for the query terms, as sorted keys ``term << 32 | position``."""

    keys: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, segment: pa.Table, terms: pa.Array) -> _Postings:
        rows = pc.index_in(terms, value_set=arrays.to_contiguous_array(segment["term"]))
        gaps, offsets = arrays.flatten_lists(segment["gaps"].take(rows))
        prefix_sums = arrays.lengths_to_offsets(gaps)
        term_ids = arrays.offsets_to_parent_indices(offsets)
        keys = term_ids << 32 | prefix_sums[1:] - prefix_sums[offsets[term_ids]]
        return cls(np.append(keys, np.iinfo(np.int64).max), offsets)

    def next_position(self, term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after the given one; 2**32 or more if none."""
        indices = np.searchsorted(self.keys, term_ids << 32 | np.maximum(positions, 0))
        return self.keys[indices] - (term_ids << 32)


def _dictionary_encode_words(
    column: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the term id of each word, and the per-text offsets."""
    tokens = TextBuffer.of(column).lower().tokens(_WORD_BYTES)
    encoded = tokens.values().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary.cast(pa.binary()), term_ids, tokens.bounds


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    for segment, batch in enumerate(batches, TaskContext.get().partitionId() << 32):
        terms, term_ids, doc_offsets = _dictionary_encode_words(batch["text"])
        positions = (
            np.sort(term_ids << 32 | np.arange(len(term_ids))) & 0xFFFFFFFF
        ).astype(np.int32)
        posting_offsets = arrays.lengths_to_offsets(np.bincount(term_ids))
        gaps = np.diff(positions, prepend=np.int32(0))
        gaps[posting_offsets[:-1]] = positions[posting_offsets[:-1]]
        num_terms = len(terms)
        yield np.full(num_terms, segment), terms, arrays.list_array(
            gaps, posting_offsets
        ), pa.nulls(num_terms)

        doc_metadata = batch.select(ROW_KEY).append_column(
            "n_words", pa.array(np.diff(doc_offsets))
        )
        documents = arrays.list_array(
            doc_metadata.to_struct_array(), np.array([0, len(batch)])
        )
        yield [segment], [None], [None], documents


def _search_segment(phrases: _Phrases, slop: int, segment: pa.Table) -> Sequence:
    doc_ids, variants, n_words = (
        arrays.to_contiguous_array(segment["documents"]).flatten().flatten()
    )
    doc_offsets = arrays.lengths_to_offsets(n_words.to_numpy())
    postings = _Postings.of(segment, phrases.terms)

    frequencies = np.diff(postings.bounds)[phrases.words]
    offsets = np.minimum(
        np.arange(phrases.lengths.max(initial=1)), phrases.lengths[:, None] - 1
    )
    counts = frequencies[phrases.starts[:, None] + offsets]
    offsets_by_freq = np.take_along_axis(offsets, np.argsort(counts, axis=1), axis=1)

    match_chunks = [np.empty((5, 0), np.int64)]
    for chunk in arrays.chunk_by_size(counts.min(axis=1), _CANDIDATES_AT_ONCE):
        windows = np.arange(chunk.start, chunk.stop)
        windows, starts = _intersect_postings(
            phrases, postings, windows, offsets_by_freq, slop
        )
        if slop:
            windows, starts, ends = _find_ordered_matches(
                phrases, postings, windows, starts, slop
            )
        else:
            ends = starts + phrases.lengths[windows]
        rows = np.searchsorted(doc_offsets, starts, "right") - 1
        exact = ends - starts == phrases.lengths[windows]
        matches = np.stack([rows, phrases.items[windows], exact, starts, ends])
        match_chunks.append(
            _merge_overlapping_matches(matches[:, ends <= doc_offsets[rows + 1]])
        )

    rows, item_indices, exact, starts, ends = _merge_overlapping_matches(
        np.hstack(match_chunks)
    )
    id_columns = (
        doc_ids.take(rows),
        variants.take(rows),
        phrases.item_ids.take(item_indices),
    )
    return (
        *id_columns,
        starts - doc_offsets[rows],
        ends - doc_offsets[rows],
        exact.astype(bool),
    )


def _intersect_postings(
    phrases: _Phrases,
    postings: _Postings,
    windows: np.ndarray,
    offsets_by_freq: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the windows and start positions where every term is within ``slop`` of its offset."""
    rarest_terms = phrases.words[phrases.starts[windows] + offsets_by_freq[windows, 0]]
    counts = postings.bounds[rarest_terms + 1] - postings.bounds[rarest_terms]
    windows = np.repeat(windows, counts)
    positions = (
        postings.keys[arrays.concat_ranges(postings.bounds[rarest_terms], counts)]
        & 0xFFFFFFFF
    )
    starts = positions - offsets_by_freq[windows, 0]
    for column in offsets_by_freq.T[1:]:
        offsets = column[windows]
        term_ids = phrases.words[phrases.starts[windows] + offsets]
        expected = starts + offsets
        within_slop = (
            postings.next_position(term_ids, expected - slop) <= expected + slop
        )
        windows = windows[within_slop]
        starts = starts[within_slop]
    return windows, starts


def _find_ordered_matches(
    phrases: _Phrases,
    postings: _Postings,
    windows: np.ndarray,
    anchors: np.ndarray,
    slop: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the shortest in-order match from each start up to ``slop`` words before an anchor."""
    windows = np.repeat(windows, slop + 1)
    starts = (anchors[:, None] - np.arange(slop + 1)).ravel()
    ends = starts
    for offset in range(phrases.lengths.max()):
        lengths = phrases.lengths[windows]
        term_ids = phrases.words[
            phrases.starts[windows] + np.minimum(offset, lengths - 1)
        ]
        positions = np.where(
            offset < lengths, postings.next_position(term_ids, ends), ends - 1
        )
        within_slop = positions - starts <= (offset + slop if offset else 0)
        windows = windows[within_slop]
        starts = starts[within_slop]
        ends = positions[within_slop] + 1
    return windows, starts, ends


def _merge_overlapping_matches(matches: np.ndarray) -> np.ndarray:
    """Merge overlapping intervals with the same (row, item, exact) key.

    Each column of ``matches`` is one match: (row, item, exact, start, end).
    """
    matches = matches[:, np.lexsort(matches[::-1])]
    group_offsets = (
        np.cumsum(np.any([arrays.is_run_start(key) for key in matches[:3]], axis=0))
        << 32
    )
    running_max_end = np.maximum.accumulate(group_offsets + matches[4])
    is_start = arrays.is_run_start(group_offsets) | (
        group_offsets + matches[3] >= np.roll(running_max_end, 1)
    )
    return np.vstack(
        [
            matches[:4, is_start],
            (running_max_end - group_offsets)[np.roll(is_start, -1)],
        ]
    )
