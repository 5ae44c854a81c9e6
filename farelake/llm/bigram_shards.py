"""Count bigrams and join each with the statistics of its two words.

Most bigrams in a corpus occur once, so a row-by-row shuffle and join costs far more than the
computation itself. Instead, each row holds many bigrams of one shard in packed columns. Spark
groups the rows by symbol shard for counting, then by context shard for scoring.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.frames import (
    HOT_KEYS,
    ROWS_PER_SALT,
    hash_bucket,
    map_cogroups,
    map_groups,
    map_packed_rows,
)

# Approximate number of corpus words per shard; a task holds one shard's bigrams at a time.
SHARD_WORDS = 2**19
# Number of bigrams packed into each row of a trained model.
PACK_BIGRAMS = 2**12

# Votes are multiples of 1/8, so their float32 sums are exact for a batch of up to 2 MB of text.
_TALLIED = {"context": "i8", "symbol": "i8", "n": "i4", "votes": "f4", "toxic": "f4"}
_COUNTED = _TALLIED | {
    "n": "i8",
    "votes": "f8",
    "toxic": "f8",
    "share": "f8",
    "continued": "i8",
}
_OF_WORDS = {"word": "i8", "word_share": "f8", "stem": "i8", "word_continued": "i8"}
_KINDS = _COUNTED | {"excess": "f8"}
_TYPES = {"i8": "long", "f8": "double"}
# Below this many bigrams, the overhead of a Python task exceeds the time spent unpacking.
_TASK_BIGRAMS = 2**21
_DEGREES = ["symbol", "followers", "continued"]

TALLIES = ", ".join(["shard long", *(f"{name} binary" for name in _TALLIED)])
_COUNTS = (
    f"shard long, {', '.join(f'{name} binary' for name in _COUNTED | _OF_WORDS)}, "
    "degrees array<struct<symbol long, followers long, continued long>>"
)


class PackedBigrams(NamedTuple):
    """Scored bigrams stored as packed binary columns in ``packs``; ``size`` is the bigram count."""

    packs: DataFrame
    size: int

    def mapped(self, names: Sequence[str], func: Callable, columns: str) -> DataFrame:
        """Apply ``func`` to unpacked batches of ``names``; ``columns`` is the output schema."""
        packed_df = self.packs.coalesce(self.size // _TASK_BIGRAMS + 1)
        return map_packed_rows(
            packed_df, {name: _KINDS[name] for name in names}, func, columns
        )

    def rows(self, names: Sequence[str], threshold: int = 0) -> DataFrame:
        """Unpack the named columns into one row per bigram whose count exceeds ``threshold``."""

        def filter_by_count(n: np.ndarray, *values: np.ndarray) -> Sequence:
            indices = np.flatnonzero(n > threshold)
            other_columns = iter(values)
            return [
                (n if name == "n" else next(other_columns))[indices] for name in names
            ]

        schema = ", ".join(f"{name} {_TYPES[_KINDS[name]]}" for name in names)
        return self.mapped(["n", *names], filter_by_count, schema)

    def histogram(self) -> DataFrame:
        """Return the number of bigrams with each count ``n``."""
        partials = self.mapped(
            ["n"], partial(np.unique, return_counts=True), "n long, size long"
        )
        return partials.groupBy("n").sum("size")


class BigramShards(NamedTuple):
    """The shard count (``number``) and the ``symbol``, ``share`` and ``stem`` of all ``words``.

    A word's bigrams are co-located in one shard so that one task sees them all. The few ``common``
    words are hot keys: their bigrams are spread across shards to avoid skew, and their statistics
    are sent to every task. These words and the stems form the ``unsharded`` part of the vocabulary.
    """

    number: int
    words: DataFrame
    common: pd.DataFrame
    unsharded: DataFrame

    @classmethod
    def of(cls, vocabulary: DataFrame, size: int, start: int) -> BigramShards:
        """Plan shards for ``size`` words, given symbol counts ``n`` and the ``start`` symbol."""
        hot_key_threshold = max(min(size // HOT_KEYS, SHARD_WORDS), ROWS_PER_SALT)
        common = vocabulary.where(
            (F.col("n") > hot_key_threshold) | (F.col("symbol") == start)
        )
        common = _deduplicate_by_symbol(common.select("symbol", "share").toArrow())
        words = vocabulary.where("n > 0").select("symbol", "share", "stem")
        unsharded = vocabulary.where(
            (F.col("n") > hot_key_threshold) | F.col("n").isNull()
        )
        return cls(size // SHARD_WORDS + 1, words, common, unsharded)

    @property
    def place(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A partitioner for use in tasks, mapping a bigram's key word and other word to a shard."""
        return partial(_assign_shards, self.number, self.common.index)

    def counted(
        self, partial_counts: DataFrame, pass_index: int, num_passes: int
    ) -> DataFrame:
        """Sum :data:`TALLIES` rows where ``shard % num_passes == pass_index``; repack by context.

        The input is sharded by symbol. Each shard emits one extra row that keeps its shard id and
        holds its words. That row's ``degrees`` give each common word's distinct contexts
        (``continued``) and ``followers`` in the shard; other words are summed under a null symbol.
        """
        count_shard = partial(_count_shard, self.place, self.common.index)
        words = self.words.withColumn("shard", hash_bucket("symbol", self.number))
        words = words.where(F.col("shard") % num_passes == pass_index)
        return map_cogroups(partial_counts, words, ["shard"], count_shard, _COUNTS)

    def with_degrees(self, counts: DataFrame) -> tuple[BigramShards, int]:
        """Return a copy with the common words' degrees added, and the distinct bigram count."""
        sums = counts.select(F.inline("degrees")).groupBy("symbol").sum(*_DEGREES[1:])
        sums = sums.toDF(*_DEGREES).toArrow()
        common = self.common.join(sums.drop_null().to_pandas().set_index("symbol"))
        return self._replace(common=common), int(sums["continued"].to_numpy().sum())

    def rated(
        self,
        counts: DataFrame,
        score_func: Callable[[pd.DataFrame, pd.DataFrame], Sequence],
        columns: str,
    ) -> DataFrame:
        """Apply ``score_func`` to each full shard of ``counts``; ``columns`` is the output schema.

        Its first argument is the shard's bigrams, sorted by context. Each has its counts, its
        symbol's ``share`` and ``continued``, and its context's ``context_share`` and ``followers``.
        The second holds the ``share``, ``stem`` and ``continued`` of the words in the shard.
        """
        common = self.common

        def score_shard(table: pa.Table) -> Sequence:
            symbols, share, stem, continued = _unpack_columns(table, _OF_WORDS).values()
            words = pd.DataFrame(
                {"share": share, "stem": stem, "continued": continued}, symbols
            )
            return score_func(_attach_context_shares(common, table, words.share), words)

        return map_groups(counts.drop("degrees"), ["shard"], score_shard, columns)


def pack_bigram_counts(shard_ids: np.ndarray, *columns: np.ndarray) -> Sequence:
    """Pack the bigram counts of one batch of texts into :data:`TALLIES` rows, one per shard."""
    return arrays.pack_by_partition(
        shard_ids, *map(np.asarray, columns, _TALLIED.values())
    )


def _assign_shards(
    num_shards: int, common: pd.Index, words: np.ndarray, others: np.ndarray
) -> np.ndarray:
    return arrays.hash_buckets(
        words + others * (common.get_indexer(words) >= 0), num_shards
    )


def _count_shard(
    place: Callable, common: pd.Index, table: pa.Table, words: pa.Table
) -> Sequence:
    counts = _unpack_columns(table, _TALLIED)
    words = _deduplicate_by_symbol(words)
    (context_idx, contexts), (symbol_idx, symbols) = (
        pd.factorize(counts[name]) for name in ("context", "symbol")
    )
    pairs, pair_idx = np.unique(symbol_idx << 32 | context_idx, return_inverse=True)
    context_idx = pairs & 0xFFFFFFFF
    symbol_idx = pairs >> 32
    n, votes, toxic = (
        np.bincount(pair_idx, counts[name]) for name in ("n", "votes", "toxic")
    )
    followers = np.bincount(context_idx)
    continued = np.bincount(symbol_idx)

    bigrams = contexts[context_idx], symbols[symbol_idx]
    # For common words, neither statistic is known in this shard; both are filled in during scoring.
    symbol_stats = (
        words.share.reindex(symbols).to_numpy()[symbol_idx],
        continued[symbol_idx],
    )
    columns = *bigrams, n.astype(np.int64), votes, toxic, *symbol_stats
    shard_ids, *packed = arrays.pack_by_partition(place(*bigrams), *columns)

    out_degrees = np.stack([contexts, followers, np.zeros_like(followers)])
    in_degrees = np.stack([symbols, np.zeros_like(continued), continued])
    is_local = common.get_indexer(symbols) < 0
    is_common = common.get_indexer(contexts) >= 0
    local_degrees = [[0], [0], [continued[is_local].sum()]]
    keys, *degrees = np.hstack(
        [local_degrees, out_degrees[:, is_common], in_degrees[:, ~is_local]]
    )
    keys = pa.array(keys, mask=np.arange(len(keys)) == 0)
    degrees = pa.StructArray.from_arrays([keys, *degrees], _DEGREES)
    degrees = arrays.list_array(degrees, np.array([0, len(degrees)]))
    words = words.loc[symbols[is_local]]
    word_row = (
        symbols[is_local],
        words.share.to_numpy(),
        words.stem.to_numpy(),
        continued[is_local],
    )
    word_row = *([column.tobytes()] for column in word_row), degrees
    return np.append(shard_ids, table["shard"][0].as_py()), *arrays.stack_with_nulls(
        packed, word_row
    )


def _attach_context_shares(
    common: pd.DataFrame, table: pa.Table, shares: pd.Series
) -> pd.DataFrame:
    bigrams = _unpack_columns(table, _COUNTED)
    order = np.argsort(bigrams["context"])
    bigrams = {name: column[order] for name, column in bigrams.items()}
    starts = np.flatnonzero(arrays.is_run_start(bigrams["context"]))
    contexts = bigrams["context"][starts]
    followers = np.diff(starts, append=len(order))

    def fill_common(name: str, indices: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.where(indices < 0, values, common[name].to_numpy()[indices])

    indices = common.index.get_indexer(bigrams["symbol"])
    bigrams |= {
        name: fill_common(name, indices, bigrams[name])
        for name in ("share", "continued")
    }
    indices = common.index.get_indexer(contexts)
    shares = fill_common("share", indices, shares.reindex(contexts).to_numpy())
    bigrams["context_share"] = shares.repeat(followers)
    bigrams["followers"] = fill_common("followers", indices, followers).repeat(
        followers
    )
    return pd.DataFrame(bigrams, copy=False)


def _deduplicate_by_symbol(words: pa.Table) -> pd.DataFrame:
    """Return one row per symbol. Billions of hashes may collide; keep each column's maximum."""
    columns = {name: words[name].to_numpy() for name in words.column_names}
    pdf = pd.DataFrame(index=columns.pop("symbol"), data=columns)
    return pdf if pdf.index.is_unique else pdf.groupby(level=0).max()


def _unpack_columns(table: pa.Table, dtypes: dict[str, str]) -> dict[str, np.ndarray]:
    return {
        name: arrays.unpack_column(table[name], dtype)[0]
        for name, dtype in dtypes.items()
    }
