"""Deduplicate lines across documents, shuffling only the candidates flagged by Bloom filters.

The seen-once and seen-twice filters are blocked Bloom filters: a key sets one bit in each byte of
one 64-bit word. They are stored as a table of words, sized for the corpus, that Spark merges by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import TextBuffer, mix64, is_run_start
from farelake.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    map_texts,
    array_or_empty,
    salted_join,
    with_text_columns,
)
from farelake.llm.scratch import scratch_space, materialize

# 16 bits per key gives a false positive rate of about 1 in 500 unique lines.
KEYS_PER_WORD = 4
BROADCAST_WORDS = 2_000_000

_LINES = "doc_id long, variant long, line int, key binary, hash long, bits long"
_FILTER_NAMES = ["word", "once", "twice"]
_FILTERS = ", ".join(f"{name} long" for name in _FILTER_NAMES)


@scratch_space()
def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 10, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Add ``n_lines``, ``dropped_lines`` (zero-based line numbers) and ``kept_text``.

    Texts are split on LF; a null or empty text counts as one empty line. A line's deduplication key
    is the line with ASCII whitespace trimmed and ASCII letters lowercased. Lines whose key has at
    least ``min_chars`` code points are kept only in the smallest ``doc_id`` containing the key, which
    retains every occurrence. Rows that share an id are treated as one document, and rows with a null
    id are excluded from deduplication. Other columns are preserved unless an output column has the
    same name. Empty input produces empty output.

    The seen-twice filter is broadcast if it has at most ``broadcast_words`` non-zero words. A larger
    filter is shuffle-joined to the line hashes. Both strategies give the same exact result.
    """
    texts = select_keyed_texts(documents).filter(F.col("doc_id").isNotNull())
    candidates = materialize(
        _find_candidate_lines(texts, min_chars, broadcast_words).select(
            *ROW_KEY, "line", "key"
        )
    )
    duplicate_keys = materialize(
        candidates.groupBy("key")
        .agg(
            F.min("doc_id").alias("first"),
            F.max("doc_id").alias("last"),
            F.count("*").alias("n"),
        )
        .filter(F.col("first") < F.col("last"))
    )
    dropped_df = (
        salted_join(candidates, duplicate_keys, ["key"], "n")
        .filter(F.col("doc_id") > F.col("first"))
        .groupBy(*ROW_KEY)
        .agg(F.sort_array(F.collect_set("line")).alias("dropped_lines"))
    )
    annotated_df = join_results(documents, materialize(dropped_df, keep=True))
    annotated_df = annotated_df.withColumn(
        "dropped_lines", array_or_empty("dropped_lines")
    )
    return with_text_columns(
        annotated_df,
        _remove_lines,
        "n_lines long, kept_text string",
        F.col("dropped_lines"),
    )


def build_duplicate_filter(hashes: DataFrame, num_words: int) -> DataFrame:
    """Build a Bloom filter of possibly repeated hashes, as non-zero (``word``, ``twice``) rows."""
    filter_rows = hashes.select(
        _filter_word_index(num_words), "bits", F.lit(0).cast("long")
    ).toDF(*_FILTER_NAMES)
    # Pre-aggregate before the shuffle, so that each task emits only one row for a frequent line.
    partial_filters = filter_rows.sortWithinPartitions("word").mapInArrow(
        _merge_sorted, _FILTERS
    )
    shuffled_df = partial_filters.repartition("word").sortWithinPartitions("word")
    return (
        shuffled_df.mapInArrow(_merge_sorted, _FILTERS)
        .filter("twice != 0")
        .drop("once")
    )


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, broadcast_words: int
) -> DataFrame:
    """Return the keyed lines whose bits are all set in the seen-twice filter."""
    extract_lines = partial(_extract_keyed_lines, min_chars)
    hashes = materialize(
        map_texts(texts, partial(extract_lines, with_keys=False), _LINES).drop("key")
    )
    num_words = max(1, math.ceil(hashes.count() / KEYS_PER_WORD))
    bloom_filter = materialize(build_duplicate_filter(hashes, num_words))
    in_filter = (_filter_word_index(num_words) == F.col("word")) & F.expr(
        "(bits & twice) = bits"
    )
    if bloom_filter.count() <= broadcast_words:
        return map_texts(texts, extract_lines, _LINES).join(
            F.broadcast(bloom_filter), in_filter, "left_semi"
        )

    probe_counts = hashes.groupBy(_filter_word_index(num_words).alias("word")).count()
    probes = hashes.withColumn("word", _filter_word_index(num_words))
    candidates = (
        salted_join(
            probes,
            materialize(bloom_filter.join(probe_counts, "word")),
            ["word"],
            "count",
        )
        .filter(in_filter)
        .groupBy(*ROW_KEY)
        .agg(F.collect_set("line").alias("wanted"))
    )
    return map_texts(
        texts.join(candidates.hint("shuffle_hash"), ROW_KEY), extract_lines, _LINES
    )


def _filter_word_index(num_words: int) -> Column:
    return F.pmod("hash", F.lit(num_words))


def _extract_keyed_lines(
    min_chars: int, batches: Iterator[pa.RecordBatch], with_keys: bool = True
) -> Iterator[Sequence]:
    """Yield lines with keys of at least ``min_chars``, limited to the ``wanted`` column if present."""
    for batch in batches:
        selected_lines = (
            batch["wanted"].to_pylist() if "wanted" in batch.column_names else None
        )
        row_indices, line_numbers, keys = [], [], []
        for row_index, text in enumerate(TextBuffer.of(batch["text"]).lower().each()):
            lines = text.split(b"\n")
            for line_number in (
                selected_lines[row_index] if selected_lines else range(len(lines))
            ):
                key = lines[line_number].strip()
                if (
                    len(key) >= 4 * min_chars
                    or len(key.decode(errors="replace")) >= min_chars
                ):
                    row_indices.append(row_index)
                    line_numbers.append(line_number)
                    keys.append(key)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))
        bits = (np.uint8(1) << (mix64(hashes).view(np.uint8) & 7)).view(np.int64)
        ids = batch.select(ROW_KEY).take(pa.array(row_indices, pa.int64())).columns
        yield *ids, line_numbers, (
            keys if with_keys else pa.nulls(len(keys))
        ), hashes.view(np.int64), bits


def _merge_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge filter rows sorted by word, carrying each batch's last word over to the next batch."""
    carry = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [carry, np.stack([batch[name].to_numpy() for name in _FILTER_NAMES])]
        )
        merged = _merge_filter_words(*rows)
        carry = merged[:, -1:]
        yield pa.record_batch(list(merged[:, :-1]), _FILTER_NAMES)
    yield pa.record_batch(list(carry), _FILTER_NAMES)


def _merge_filter_words(
    words: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> np.ndarray:
    """Merge to one row per word, adding repeated ``once`` bits to ``twice`` if they can form a key."""
    is_first = is_run_start(words)
    prev_bits = np.where(is_first, 0, np.roll(once, 1))
    step = 1
    while (same_word := words[step:] == words[:-step]).any():
        prev_bits[step:] |= np.where(same_word, prev_bits[:-step], 0)
        step *= 2
    repeated_bits = once & prev_bits
    may_contain_key = repeated_bits.view(np.uint8).reshape(-1, 8).all(axis=1)
    filters = np.stack([once, twice | np.where(may_contain_key, repeated_bits, 0)])
    return np.vstack(
        [
            words[is_first],
            np.bitwise_or.reduceat(filters, np.flatnonzero(is_first), axis=1),
        ]
    )


def _remove_lines(texts: TextBuffer, dropped: pa.Array) -> Sequence:
    line_counts, kept_texts = [], []
    for text, dropped_lines in zip(
        texts.each(), map(set, dropped.to_pylist()), strict=True
    ):
        lines = text.split(b"\n")
        line_counts.append(len(lines))
        kept_texts.append(
            b"\n".join(line for i, line in enumerate(lines) if i not in dropped_lines)
        )
    return line_counts, pa.array(kept_texts, pa.binary()).view(pa.string())
