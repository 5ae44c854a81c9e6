"""Bin-pack tokenised documents into training sequences, splitting only those over capacity.

Each partition is packed by best-fit decreasing. Dual feasible functions give a lower bound on its
sequence count, which either proves it optimal or leaves an optimality gap. Partitions with a gap
shuffle their partially filled sequences and are repacked. Partitions that are optimal only because
they lack short pieces are included too, since they have the spare capacity that the others need.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import TextBuffer
from farelake.llm.frames import select_keyed_texts, map_groups, map_texts
from farelake.llm.scratch import materialize
from farelake.llm.tokenizing import Encoder
from farelake.operators.frames import literal_rows, union_by_name

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
PARTITION_PIECES = 100_000

_ENCODED_BYTES = 2**22
_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
# ``is_loose`` marks the pieces to shuffle and repack in the next round.
_PLACEMENT_SCHEMA = (
    "key long, length long, sequence_id long, offset long, is_loose boolean"
)


@dataclass(frozen=True)
class PackingResult:
    """An assignment of pieces to sequences, with a bound on its optimality gap.

    ``pieces`` has ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document),
    ``length``, ``token_ids`` (little-endian uint32 values), their checksum ``ids_crc32``,
    ``sequence_id``, and ``offset`` in that sequence.
    """

    pieces: DataFrame
    capacity: int

    def sequences(self) -> DataFrame:
        """Return ``token_ids`` and the pieces' ``doc_ids`` and ``offsets`` per ``sequence_id``."""
        sorted_pieces = F.sort_array(
            F.collect_list(F.struct("offset", "doc_id", "token_ids"))
        )
        token_ids = F.aggregate(
            sorted_pieces["token_ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
        )
        return self.pieces.groupBy("sequence_id").agg(
            token_ids.alias("token_ids"),
            sorted_pieces["doc_id"].alias("doc_ids"),
            sorted_pieces["offset"].alias("offsets"),
        )

    def certificate(self) -> DataFrame:
        """Return one row with the number of ``sequences`` and a ``lower_bound`` on the optimum."""
        sequence_count_expr = F.count_if(F.col("offset") == 0)
        by_length = self.pieces.groupBy("length").agg(F.count("*"), sequence_count_expr)
        lengths, counts, sequence_counts = (
            column.to_numpy() for column in by_length.toArrow().columns
        )
        row = int(sequence_counts.sum()), lower_bound(lengths, counts, self.capacity)
        return literal_rows(
            self.pieces.sparkSession, [row], "sequences long, lower_bound long"
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    end_id: int = 2,
    max_repack_rounds: int = 2,
    partition_pieces: int = PARTITION_PIECES,
) -> PackingResult:
    """Tokenise documents, append ``end_id`` to each, and pack into ``capacity``-token sequences.

    ``tokenizer_path`` is a ``tokenizers`` file readable by the calling process; it defaults to
    :data:`DEFAULT_TOKENIZER` in ``TOKENIZER_DIR``. Only documents longer than ``capacity`` are
    split, and only their first piece may be shorter than ``capacity``. Repacking runs up to
    ``max_repack_rounds`` times and stops early if a round does not reduce the sequence count.

    A null or empty text encodes to just ``end_id``. Every row is packed, including duplicates and
    rows with a null id. Pieces of equal length are taken in their stored order. Other columns are
    ignored. Empty input produces no pieces.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenize_batches = partial(
        _tokenize_and_split, Path(path).read_text(encoding="utf-8"), capacity, end_id
    )
    # Materialize so that the generated keys stay stable if tasks are retried later.
    pieces = materialize(
        map_texts(
            select_keyed_texts(documents).drop("variant"),
            tokenize_batches,
            _PIECES_SCHEMA,
            _ENCODED_BYTES,
        )
        .withColumn("ids_crc32", F.crc32("token_ids"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    placements = assign_sequences(
        pieces.select("key", "length"), capacity, max_repack_rounds, partition_pieces
    )
    return PackingResult(
        pieces.join(placements.hint("shuffle_hash"), "key").drop("key"), capacity
    )


def assign_sequences(
    pieces: DataFrame,
    capacity: int,
    max_repack_rounds: int = 2,
    partition_pieces: int = PARTITION_PIECES,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``.

    ``key`` must be unique and ``length`` must not exceed ``capacity``. A sequence's id is the key
    of its first piece.
    """
    singletons = pieces.selectExpr(
        "key", "length", "key AS sequence_id", "0L AS offset"
    )
    completed, pending = [
        singletons.filter(F.col("length") == capacity)
    ], singletons.filter(f"length < {capacity}")
    num_pieces = num_sequences = pending.count()
    is_pending = F.col("is_loose")
    is_first = F.col("offset") == 0
    for round_index in range(max_repack_rounds + 1):
        # Partition by sequence so that each partition can check locally whether it improved.
        num_partitions = max(1, math.ceil(num_pieces / partition_pieces))
        partitioned = pending.select(*singletons.columns).withColumn(
            "partition",
            F.pmod(
                F.xxhash64("sequence_id", F.lit(round_index)), F.lit(num_partitions)
            ),
        )
        packed = materialize(
            map_groups(
                partitioned,
                ["partition"],
                partial(_repack_partition, capacity),
                _PLACEMENT_SCHEMA,
            )
        )
        completed.append(packed.filter(~is_pending))
        pending, sequences_before = packed.filter(is_pending), num_sequences
        count_exprs = (
            F.count_if(condition)
            for condition in (is_first, is_pending, is_first & is_pending)
        )
        sequences_after, num_pieces, num_sequences = packed.agg(*count_exprs).first()
        if sequences_after == sequences_before or not num_pieces:
            break
    return union_by_name(
        df.select("key", "sequence_id", "offset") for df in [*completed, pending]
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each piece, the index of its sequence's first piece and its own offset."""
    bin_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    bins_by_free_space: dict[int, list[int]] = {}
    # Bit r is set while some sequence has exactly r tokens of free space.
    free_space_mask = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, piece
        bin_ids[piece], offsets[piece] = bin_id, capacity - free_space
        bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
        free_space_mask |= 1 << free_space - length
    return np.array(bin_ids, np.int64), np.array(offsets, np.int64)


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the sequences needed for ``counts`` pieces of each of ``lengths``.

    A dual feasible function maps lengths so that whatever fits together still does, so the mapped
    total over the mapped capacity is a bound. This uses the two families of Fekete and Schepers,
    "New classes of fast lower bounds for bin packing problems" (2001), alone and composed.
    """
    step_params, bound = np.arange(1, 11)[:, None], 0
    thresholds = np.where(2 * lengths > capacity, capacity - lengths + 1, lengths)
    for threshold in np.union1d(thresholds[2 * thresholds <= capacity], [0]):
        rounded = np.where(
            lengths > capacity - threshold, capacity, lengths * (lengths >= threshold)
        )
        steps, remainder = np.divmod((step_params + 1) * rounded, capacity)
        stepped = np.where(remainder == 0, step_params * rounded, steps * capacity)
        step_bounds = -(-(stepped @ counts) // (step_params.ravel() * capacity))
        bound = max(bound, -(-(rounded @ counts) // capacity), step_bounds.max())
    return int(bound)


def _tokenize_and_split(
    tokenizer_json: str, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Sequence]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(tokenizer_json)
        ids, offsets = encoder.encode(TextBuffer.of(batch["text"]))
        ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        rows = arrays.offsets_to_parent_indices(arrays.lengths_to_offsets(piece_counts))
        piece_indices = arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
        ends = doc_lengths[rows] - capacity * (piece_counts[rows] - 1 - piece_indices)
        lengths = np.minimum(ends, capacity)
        token_ids = arrays.binary_array(
            ids, ids.itemsize * arrays.lengths_to_offsets(lengths)
        )
        yield batch["doc_id"].take(
            rows
        ), piece_indices, ends - lengths, lengths, token_ids


def _repack_partition(capacity: int, partition: pa.Table) -> Sequence:
    """Repack a partition, keeping the previous packing if the new one uses more sequences."""
    partition = partition.sort_by("key")
    keys, lengths, sequence_ids, offsets = (
        partition[name].to_numpy()
        for name in ("key", "length", "sequence_id", "offset")
    )
    bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(new_offsets == 0) <= np.sum(offsets == 0):
        sequence_ids, offsets = keys[bin_ids], new_offsets
    _, sequence_indices = np.unique(sequence_ids, return_inverse=True)
    free_space = capacity - np.bincount(sequence_indices, lengths).astype(np.int64)
    optimality_gap = len(free_space) - lower_bound(
        *np.unique(lengths, return_counts=True), capacity
    )
    should_repack = optimality_gap > 0 or free_space.sum() >= capacity
    return (
        keys,
        lengths,
        sequence_ids,
        offsets,
        should_repack & (free_space[sequence_indices] > 0),
    )
