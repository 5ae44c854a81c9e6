"""Sum the weights of each text's keys, using a lookup table that is too large to broadcast.

A plain join would shuffle a row with the text id for every key, several times the corpus size.
Instead, the table is sharded by key, and each block of texts sends its keys to a shard as one
packed value. Texts are identified by their index in the block, so a key costs ten bytes in the
request and at most ten in the response, regardless of the number of shards. Large jobs process the
table in several passes and free each pass's shuffle files before starting the next.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from farelake.llm import arrays
from farelake.llm.arrays import HashIndex, TextBuffer
from farelake.llm.frames import (
    ARROW_BATCH_CONF,
    CHUNK_BYTES,
    ROW_KEY,
    hash_bucket,
    map_groups,
    map_texts,
)
from farelake.llm.scratch import setting, materialize
from farelake.operators.frames import union_by_name

# Approximate maximum number of weights a task holds in memory; lookup keys are streamed.
SHARD_ROWS = 3_000_000
# Every pass rereads the texts, so passes are capped and only added per this many bytes.
TURN_BYTES, MOST_TURNS = 128 * 2**20, 3
# Flush a block at this many keys or texts. Indices fit in uint16 even at twice the text limit.
BLOCK_KEYS, BLOCK_TEXTS = 2**18, 2**15

_LEAST_TASK_BYTES = 32 * 2**20
_OFFERED_BATCHES = 20
# The block id modulo this prime determines which shard forwards the block's text metadata.
_PLACES = 1_000_003
_OFFERED = "shard int, keys binary, weights binary"
_SUMS = ", ".join([*(f"{name} long" for name in ROW_KEY), "sum double", "count long"])


class LookupTerms(NamedTuple):
    """64-bit lookup ``keys``, their text indices (``owners``), and per-text sums and counts."""

    keys: np.ndarray
    owners: np.ndarray
    sums: np.ndarray
    counts: np.ndarray


class WeightTable(NamedTuple):
    """Unique ``keys`` and their ``values``, with a trailing zero as default for missing keys."""

    keys: HashIndex
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> WeightTable:
        """Build a table, summing the values of duplicate keys, as hashes can collide at scale."""
        index = HashIndex(keys)
        if not index.is_unique:
            values = pd.Series(values).groupby(keys).sum()
            index = HashIndex(values.index.to_numpy())
        return cls(index, np.append(values, 0))


class PackedWeights(NamedTuple):
    """A table of ``size`` weights stored in packed arrays instead of one row per weight.

    ``mapped(func, columns)`` applies ``func`` to arrays of keys, weights and bucket keys.
    """

    size: int
    mapped: Callable[[Callable[..., Sequence], str], DataFrame]


def compute_weight_sums(
    texts: DataFrame,
    extract_terms: Callable[[int, int, TextBuffer], LookupTerms],
    weights: Sequence[DataFrame],
    shared_weights: DataFrame,
    packed: Sequence[PackedWeights] = (),
) -> DataFrame:
    """Materialize a partial ``sum`` and ``count`` per text and pass, keyed by :data:`ROW_KEY`.

    ``texts`` comes from :func:`select_keyed_texts`. Each table has a ``weight`` per ``key``, and
    missing keys contribute zero. Rows of ``weights`` are assigned to a pass by :func:`hash_bucket`
    on their ``lot`` column. ``packed`` weights are split the same way, while ``shared_weights``
    are included in every pass. ``extract_terms`` receives the pass id, the number of passes and a
    batch of texts, and returns the terms to sum.
    """
    num_rows = sum(table.count() for table in weights) + sum(
        table.size for table in packed
    )
    cores = texts.sparkSession.sparkContext.defaultParallelism
    total_bytes, num_passes, parallelism = 16 * num_rows + 1, MOST_TURNS, cores
    # Skip measuring the texts if the table alone requires the maximum number of passes.
    if total_bytes <= (MOST_TURNS - 1) * TURN_BYTES:
        # A text's keys take about as many bytes as the text itself.
        total_bytes += texts.agg(F.sum(F.length("text"))).first()[0] or 0
        num_passes = min(math.ceil(total_bytes / TURN_BYTES), MOST_TURNS)
        parallelism = min(
            math.ceil(total_bytes / num_passes / _LEAST_TASK_BYTES), cores
        )
    num_shards = max(
        math.ceil((num_rows / num_passes + shared_weights.count()) / SHARD_ROWS),
        parallelism,
    )
    # Sort so that a retried task assigns each text the same index in the same block.
    numbered = texts.sortWithinPartitions(*ROW_KEY).select(
        *ROW_KEY, "text", F.monotonically_increasing_id().alias("number")
    )
    block_schema = f"block long, texts array<struct<{_SUMS}>>, owners binary"

    def run_pass(pass_id: int) -> DataFrame:
        pass_weights = union_by_name(
            [
                union_by_name(weights).where(hash_bucket("lot", num_passes) == pass_id),
                shared_weights,
            ]
        )
        pack_weights = partial(_pack_weights_for_pass, pass_id, num_passes, num_shards)
        sharded_weights = [table.mapped(pack_weights, _OFFERED) for table in packed]
        sharded_weights.append(
            _pack_weights_by_shard(pass_weights.coalesce(num_shards), num_shards)
        )
        build_requests = partial(
            _generate_lookup_requests,
            partial(extract_terms, pass_id, num_passes),
            num_shards,
            BLOCK_KEYS,
            BLOCK_TEXTS,
        )
        responses = (
            union_by_name(
                [
                    *sharded_weights,
                    map_texts(
                        numbered,
                        build_requests,
                        f"shard int, {block_schema}, keys binary",
                    ),
                ]
            )
            .repartitionById(num_shards, "shard")
            .sortWithinPartitions(F.col("weights").isNull())
            .mapInArrow(_sum_shard_weights, f"{block_schema}, sums binary")
        )
        return materialize(map_groups(responses, ["block"], _sum_block_weights, _SUMS))

    with setting(texts.sparkSession, *ARROW_BATCH_CONF):
        return union_by_name(map(run_pass, range(num_passes)))


def _pack_weights_by_shard(weights: DataFrame, num_shards: int) -> DataFrame:
    """Pack batches of rows into binary ``keys`` and ``weights`` columns, grouped by ``shard``.

    Spark feeds narrow rows to an Arrow UDF four times as fast as to ``mapInArrow``. The UDF must
    return a value per row, so the first row carries all packed data and the rest get empty arrays.
    """

    def pack(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for batch_group in batched(batches, _OFFERED_BATCHES):
            keys, values = (
                pa.chunked_array(column).to_numpy() for column in zip(*batch_group)
            )
            packed = pa.StructArray.from_arrays(
                _group_by_shard(num_shards, keys, values), schema.names
            )
            yield arrays.list_array(
                packed, np.append(0, np.full(len(keys), len(packed)))
            )

    schema = StructType.fromDDL(_OFFERED)
    return weights.select(
        F.inline(F.arrow_udf(pack, ArrayType(schema))("key", "weight"))
    )


def _pack_weights_for_pass(
    pass_id: int,
    num_passes: int,
    num_shards: int,
    keys: np.ndarray,
    weights: np.ndarray,
    bucket_keys: np.ndarray,
) -> Sequence:
    selected = np.flatnonzero(arrays.hash_buckets(bucket_keys, num_passes) == pass_id)
    return _group_by_shard(num_shards, keys[selected], weights[selected])


def _generate_lookup_requests(
    extract_terms: Callable[[TextBuffer], LookupTerms],
    num_shards: int,
    key_limit: int,
    text_limit: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Sequence]:
    block, num_keys, num_texts = [], 0, 0
    for batch in batches:
        for start in range(0, len(batch), text_limit):
            rows = batch.slice(start, text_limit)
            terms = extract_terms(TextBuffer.of(rows["text"]))
            block.append(
                (
                    rows.drop_columns("text"),
                    terms._replace(owners=terms.owners + num_texts),
                )
            )
            num_keys = num_keys + len(terms.keys)
            num_texts = num_texts + len(rows)
            if num_keys >= key_limit or num_texts >= text_limit:
                yield from _build_block_requests(num_shards, block)
                block, num_keys, num_texts = [], 0, 0
    if block:
        yield from _build_block_requests(num_shards, block)


def _build_block_requests(
    num_shards: int, block: list[tuple[pa.RecordBatch, LookupTerms]]
) -> Iterator[Sequence]:
    """Yield a request row per shard the block needs, plus a keyless row of ``texts`` metadata."""
    batches, terms = zip(*block)
    rows, (keys, text_indices, sums, counts) = pa.concat_batches(batches), map(
        np.concatenate, zip(*terms)
    )
    block_id = rows["number"][0].as_py()
    shard_ids, keys, text_indices = _group_by_shard(
        num_shards, keys, text_indices.astype(np.uint16)
    )
    yield shard_ids, np.full(len(shard_ids), block_id), [None] * len(
        shard_ids
    ), text_indices, keys
    columns = [*rows.select(ROW_KEY).columns, sums.astype(np.float64), counts]
    metadata = pa.StructArray.from_arrays(columns, [*ROW_KEY, "sum", "count"])
    metadata_list = arrays.list_array(metadata, np.array([0, len(metadata)]))
    yield [block_id % _PLACES % num_shards], [block_id], metadata_list, [b""], [b""]


def _sum_shard_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Load the shard's weights, which are sorted first, then resolve its lookup requests."""
    keys = bytearray()
    weights = bytearray()
    table = None
    for batch in batches:
        num_weight_rows = len(batch) - batch["weights"].null_count
        if num_weight_rows:
            keys += TextBuffer.of(batch["keys"][:num_weight_rows]).data
            weights += TextBuffer.of(batch["weights"][:num_weight_rows]).data
        if num_weight_rows == len(batch):
            continue
        if table is None:
            table = WeightTable.of(
                np.frombuffer(keys, np.int64), np.frombuffer(weights)
            )
        requests = batch[num_weight_rows:]
        for chunk in arrays.chunk_by_size(
            pc.binary_length(requests["keys"]).to_numpy(), CHUNK_BYTES
        ):
            yield _resolve_lookup_requests(table, requests[chunk])


def _resolve_lookup_requests(
    table: WeightTable, requests: pa.RecordBatch
) -> pa.RecordBatch:
    """Deduplicate each request's ``owners`` and replace its keys with per-text weight ``sums``."""
    keys, offsets = arrays.unpack_column(requests["keys"], np.int64)
    text_indices, _ = arrays.unpack_column(requests["owners"], np.uint16)
    is_first = np.append(arrays.is_run_start(text_indices), False)
    is_first[offsets] = True
    starts = np.flatnonzero(is_first[:-1])
    sums = np.add.reduceat(table.values.take(table.keys.places(keys)), starts)
    output_offsets = np.searchsorted(starts, offsets)
    packed = (
        arrays.packed(column, output_offsets) for column in (text_indices[starts], sums)
    )
    columns = [requests["block"], requests["texts"], *packed]
    return pa.record_batch(columns, ["block", "texts", "owners", "sums"])


def _sum_block_weights(responses: pa.Table) -> Sequence:
    *row_key, local_sums, counts = (
        arrays.to_contiguous_array(responses["texts"]).flatten().flatten()
    )
    text_indices, _ = arrays.unpack_column(responses["owners"], np.uint16)
    sums, _ = arrays.unpack_column(responses["sums"], np.float64)
    return (
        *row_key,
        local_sums.to_numpy() + np.bincount(text_indices, sums, len(local_sums)),
        counts,
    )


def _group_by_shard(num_shards: int, keys: np.ndarray, values: np.ndarray) -> Sequence:
    """Hash-partition by key, returning shard ids with each shard's packed keys and values."""
    shard_ids = arrays.hash_buckets(arrays.mix64(keys.view(np.uint64)), num_shards)
    return arrays.pack_by_partition(shard_ids, keys, values)
