"""Kneser-Ney bigram models of ordinary and toxic text, estimated as tables without pruning.

Both models are built from the bigram and continuation counts of all examples. Each count is
allocated between them by its *share*, the fraction of its votes that came from toxic texts. Shares
with little evidence are shrunk towards a prior, so the models differ only where the data supports it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import HashIndex
from farelake.llm.bigram_shards import PACK_BIGRAMS, BigramShards, PackedBigrams
from farelake.llm.scratch import (
    materialize,
    materialize_split,
    materialize_with_cleanup,
)
from farelake.operators.frames import literal_rows, union_by_name

DISCOUNT = 0.75
SHARED_WEIGHT = 0.1
# Prior odds that a form (word or stem) or a bigram, respectively, has its own distinct share.
FORM_ODDS, BIGRAM_ODDS = 1e-3, 1e-4
# Votes from one language or topic are correlated, so the effective sample size saturates here.
INDEPENDENT_VOTES = 50

# Reserved symbols for an out-of-vocabulary word with no known stem, and for the start of a text.
OTHER, START = 0, 1
BIGRAM = ["context", "symbol"]
MODELS = ("ordinary", "toxic")
TABLES = ("symbols", "bigrams")

_RATIOS = ("backoff", "lower_order")
_COUNTS = ("total", *_RATIOS)
_OF_BIGRAM = (*BIGRAM, "n", "excess")
# Aggregates over a context's bigrams within one shard.
_OF_CONTEXT = ("followers", "kept", "kept_toxic")
# A row holds packed bigrams or one word. A common word has a row of only partial sums per shard.
_RATED = (
    "context binary, symbol binary, n binary, excess binary, share binary, word long, "
    "word_share double, stem long, continued long, followers long, kept double, kept_toxic double"
)

# The same formulas score forms as Spark columns and bigrams as NumPy arrays within a task.
Numbers = Column | np.ndarray


class BigramArrays(NamedTuple):
    """In-memory :class:`BigramTables`, with one row per model in each of the last four arrays.

    A bigram is encoded as ``context << 32 | symbol``, where both are indices into ``symbols``. The
    last column of ``discounted`` is for unseen bigrams.
    """

    symbols: pd.Index
    bigrams: pd.Index
    discounted: np.ndarray
    total: np.ndarray
    backoff: np.ndarray
    lower_order: np.ndarray

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(symbol | context) under the ordinary (row 0) and toxic (row 1) models."""
        contexts = bigrams >> 32
        symbols = bigrams & 0xFFFFFFFF
        discounted_prob = (
            self.discounted[:, self.bigrams.get_indexer(bigrams)]
            / self.total[:, contexts]
        )
        return (
            discounted_prob + self.backoff[:, contexts] * self.lower_order[:, symbols]
        )


class FrequentWords(NamedTuple):
    """Contributions to a text's log-ratio for each of ``words``, followed by :data:`OTHER`.

    ``inner`` scores a word as both symbol and context. ``last`` scores the final word, which is not
    a context, and includes the start-of-text context instead.
    """

    words: HashIndex
    inner: np.ndarray
    last: np.ndarray


class BigramTables(NamedTuple):
    """The models as two tables of log-ratios, log(toxic) - log(ordinary).

    The log-ratio of a bigram (``context``, ``symbol``) is its context's ``backoff_ratio``, plus its
    symbol's ``lower_order_ratio``, plus its own ``excess`` if it was observed. A symbol's
    ``backoff_step`` and ``lower_order_step`` are the deltas from the ratios of its next shorter stem.
    A bigram's count ``n`` and a symbol's continuation count ``continued`` determine which rows are
    worth keeping in memory.

    Models that fit in memory also keep structs with a field for each of :data:`MODELS`: a symbol's
    ``total`` count and ``backoff`` weight as a context, its ``lower_order`` probability, and a
    bigram's ``discounted`` count.

    Newly estimated bigrams are stored in ``packed`` and only unpacked when ``bigrams`` is read.
    """

    symbols: DataFrame
    bigrams: DataFrame
    packed: PackedBigrams | None = None

    @classmethod
    def estimate(
        cls,
        vocabulary: DataFrame,
        count_bigrams: Callable[[BigramShards], Sequence[DataFrame]],
        base_rate: float,
        max_rows: int,
    ) -> BigramTables:
        """Estimate the models from each ``symbol``'s ``share``, the bigrams and the toxic base rate.

        ``vocabulary`` must be materialized. Each symbol references its next shorter ``stem``, and
        each word has a count ``n``. ``count_bigrams`` returns bigrams with their count ``n``, total
        ``votes`` and ``toxic`` votes, partitioned by shard modulo the number of parts. Multiple parts
        are scored in two slices each, to limit how many shuffle files exist at once.
        Models with up to ``max_rows`` rows are considered to fit in memory.
        """
        reserved_rows = [(OTHER, base_rate, OTHER), (START, base_rate, OTHER)]
        schema = "symbol long, share double, stem long"
        vocabulary = union_by_name(
            [literal_rows(vocabulary.sparkSession, reserved_rows, schema), vocabulary]
        )
        num_forms, num_words, num_tokens = vocabulary.agg(
            F.count("*"), F.count("n"), F.sum("n")
        ).first()
        shards = BigramShards.of(vocabulary, num_tokens or 0, START)
        parts = count_bigrams(shards)
        num_slices = 2 * len(parts) if len(parts) > 1 else 1
        materialized_parts = []
        for part_index, part in enumerate(parts):
            part = shards.counted(part, part_index, len(parts))
            part = part.withColumn("slice", F.col("shard") % num_slices)
            materialized_parts.append(
                materialize_with_cleanup(part, read_by=["slice"], repeats=False)
            )
        counts = union_by_name(part for part, _ in materialized_parts)
        shards, num_bigrams = shards.with_degrees(counts)
        unused_cols = ("share", *_COUNTS) if num_forms + num_bigrams > max_rows else ()
        # Sum of all continuation counts; a symbol with no preceding context counts as DISCOUNT.
        continuation_total = num_bigrams + DISCOUNT * (num_forms - num_words)

        def allocate(count: Column, model: str) -> Column:
            return _allocate_count(count, F.col("share"), base_rate, model)

        score_shard = partial(_score_shard, base_rate, continuation_total)

        def score_slice(slice_index: int) -> DataFrame:
            return shards.rated(
                counts.where(F.col("slice") == slice_index), score_shard, _RATED
            ).drop(*unused_cols)

        packed_df, sums, release_sums = materialize_split(
            [*map(score_slice, range(num_slices))], F.isnull("word")
        )
        for _, release_part in materialized_parts:
            release_part()
        packed = PackedBigrams(packed_df, num_bigrams)
        if unused_cols:
            bigrams = packed.rows(_OF_BIGRAM)
        else:
            discounted = _per_model_struct(
                "discounted", partial(allocate, F.col("n") - DISCOUNT)
            )
            bigrams = packed.rows([*_OF_BIGRAM, "share"]).select(
                *BIGRAM, "n", discounted, "excess"
            )
        sums = sums.selectExpr(
            "word AS symbol", "word_share AS share", "stem", "continued", *_OF_CONTEXT
        )
        unsharded_df, release_unsharded = materialize_with_cleanup(
            _get_unsharded_rows(shards, sums.where("stem IS NULL"))
        )
        symbols = union_by_name([unsharded_df, sums.where("stem IS NOT NULL")])

        continuations = F.greatest("continued", F.lit(DISCOUNT))
        model_totals = symbols.agg(
            *(F.sum(allocate(continuations, model)).alias(model) for model in MODELS)
        ).first()
        lower_order = _per_model_struct(
            "lower_order",
            lambda model: allocate(continuations, model) / model_totals[model],
        )

        def backoff_mass(model: str) -> Column:
            # Allocated like the lower-order counts, so that merely observing a bigram is neutral.
            return (
                DISCOUNT
                * F.greatest("followers", F.lit(1))
                * model_totals[model]
                / continuation_total
            )

        def context_total(model: str) -> Column:
            discounted_sum = _allocate_count(
                F.col("kept"), F.try_divide("kept_toxic", "kept"), base_rate, model
            )
            return backoff_mass(model) + F.zeroifnull(discounted_sum)

        backoff = _per_model_struct(
            "backoff", lambda model: backoff_mass(model) / context_total(model)
        )
        ratios = {
            f"{name}_ratio": _quantise_log_ratio(
                F.log(F.col(f"{name}.toxic") / F.col(f"{name}.ordinary"))
            )
            for name in _RATIOS
        }

        def with_ratios(symbols: DataFrame) -> DataFrame:
            symbols = symbols.select(
                "*", _per_model_struct("total", context_total), backoff, lower_order
            )
            return symbols.withColumns(ratios).drop("share", *_OF_CONTEXT, *unused_cols)

        symbols = materialize(
            _with_stem_deltas(with_ratios(symbols), with_ratios(unsharded_df)),
            keep=True,
        )
        release_unsharded()
        release_sums()
        return cls(symbols, bigrams, packed)

    def collected(self, max_rows: int) -> BigramArrays | None:
        """Collect the models, or return None if they exceed ``max_rows`` or hold only log-ratios."""
        rows = union_by_name([self.symbols, self.bigrams])
        if "discounted" not in rows.columns or rows.count() > max_rows:
            return None
        symbols = self.symbols.select("symbol", "total", *_RATIOS).toArrow()
        bigrams = self.bigrams.select(*BIGRAM, "discounted").toArrow()
        index = build_symbol_index(symbols["symbol"].to_numpy())
        # A word's hash may collide with a stem id; keep only one of the two rows.
        _, order = np.unique(
            index.get_indexer(symbols["symbol"].to_numpy()), return_index=True
        )
        symbols = symbols.take(order)
        context, symbol = (
            index.get_indexer(bigrams[name].to_numpy()) for name in BIGRAM
        )
        return BigramArrays(
            index,
            pd.Index(context << 32 | symbol),
            np.pad(_structs_to_matrix(bigrams["discounted"]), ((0, 0), (0, 1))),
            *(
                _structs_to_matrix(symbols[name])
                for name in ("total", "backoff", "lower_order")
            ),
        )

    def frequent_words(self, max_rows: int) -> FrequentWords:
        """Collect up to ``max_rows`` top words by continuation count, for in-memory scoring."""
        is_frequent = F.col("continued") > _find_count_cutoff(
            _count_histogram(self.symbols, "continued"), max_rows
        )
        frequent_df = self.symbols.where(
            is_frequent | F.col("symbol").isin(OTHER, START)
        )
        ratios = frequent_df.select(
            "symbol", "backoff_ratio", "lower_order_ratio", "continued"
        )
        # Sort the most frequent words last, so they are adjacent and win hash index collisions.
        ratios = ratios.toArrow().sort_by("continued").drop_columns("continued")
        ratios = ratios.to_pandas().set_index("symbol")
        words = ratios.index.drop([OTHER, START]).to_numpy()
        backoff, lower_order = ratios.loc[np.append(words, OTHER)].to_numpy().T
        last_word_ratios = lower_order + ratios.backoff_ratio[START]
        return FrequentWords(HashIndex(words), lower_order + backoff, last_word_ratios)

    def frequent_bigrams(self, max_rows: int) -> DataFrame:
        """Return up to ``max_rows`` top bigrams, or none if the model was saved without counts."""
        if "n" not in self.bigrams.columns:
            return self.bigrams.limit(0)
        if self.packed is not None:
            return self.packed.rows(
                _OF_BIGRAM, _find_count_cutoff(self.packed.histogram(), max_rows)
            )
        return self.bigrams.where(
            F.col("n")
            > _find_count_cutoff(_count_histogram(self.bigrams, "n"), max_rows)
        )


def apply_shrinkage(
    prior_odds: float,
    toxic: Numbers,
    votes: Numbers,
    prior: Numbers,
    *other_priors: Numbers,
) -> Numbers:
    """Return the weighted mean of the priors and a row's own share of ``toxic`` ``votes``.

    Each is weighted by its likelihood given the votes, and the row's own also by ``prior_odds``.
    """
    math_module = _get_math_module(votes)
    vote_weight = 1 / (1 + votes / INDEPENDENT_VOTES)
    toxic, votes = toxic * vote_weight, votes * vote_weight

    def likelihood(share: Numbers) -> Numbers:
        # In Spark, log followed by exp is faster than pow.
        return math_module.exp(
            toxic * math_module.log(share)
            + (votes - toxic) * math_module.log(1 - share)
        )

    row_share = (toxic + prior) / (votes + 1)
    weighted_shares = [
        (estimate, likelihood(estimate)) for estimate in (prior, *other_priors)
    ]
    weighted_shares.append(
        (row_share, prior_odds * likelihood(row_share) / math_module.sqrt(votes + 1))
    )
    total_weight = sum(weight for _, weight in weighted_shares)
    return _clip_probability(
        sum(share * weight for share, weight in weighted_shares) / total_weight
    )


def build_symbol_index(symbols: np.ndarray) -> pd.Index:
    """Index the distinct symbols so that :data:`OTHER` and :data:`START` map to themselves."""
    return pd.Index(np.append([OTHER, START], symbols)).unique()


def _score_shard(
    base_rate: float,
    continuation_total: float,
    bigrams: pd.DataFrame,
    words: pd.DataFrame,
) -> Sequence:
    """Compute the :data:`_RATED` columns for one shard's bigrams and words."""
    input_cols = "context", "symbol", "n", "toxic", "votes", "share", "context_share"
    contexts, symbols, n, toxic, votes, symbol_share, context_share = (
        bigrams[name].values for name in input_cols
    )
    # Any word after an insult is in a toxic text, so factor the context's lift out of the share.
    lift = _odds(context_share) / _odds(base_rate)
    share = _scale_odds(
        apply_shrinkage(BIGRAM_ODDS, toxic, votes, _scale_odds(symbol_share, lift)),
        1 / lift,
    )
    discounted = n - DISCOUNT
    backoff_count = (
        DISCOUNT * bigrams.followers * bigrams.continued / continuation_total
    ).to_numpy()

    def log_gain(model: str) -> np.ndarray:
        model_count = _allocate_count(discounted, share, base_rate, model)
        return np.log1p(
            model_count / _allocate_count(backoff_count, symbol_share, base_rate, model)
        )

    excess = _quantise_log_ratio(log_gain("toxic") - log_gain("ordinary"))
    offsets = np.append(np.arange(0, len(n), PACK_BIGRAMS), len(n))
    packed_cols = [
        arrays.packed(column, offsets)
        for column in (contexts, symbols, n, excess, share)
    ]

    indices, word_ids = pd.factorize(np.append(words.index, contexts))
    indices, num_extra_contexts = indices[len(words) :], len(word_ids) - len(words)
    sums = (
        np.bincount(indices, weights, len(word_ids))
        for weights in (None, discounted, discounted * share)
    )
    word_cols = (pa.array(words[name]) for name in ("share", "stem", "continued"))
    word_cols = (
        pa.concat_arrays([column, pa.nulls(num_extra_contexts, column.type)])
        for column in word_cols
    )
    return arrays.stack_with_nulls(packed_cols, [word_ids, *word_cols, *sums])


def _get_unsharded_rows(shards: BigramShards, sums: DataFrame) -> DataFrame:
    """Return the rows for stems and common words, aggregating the latter's per-shard ``sums``."""
    continuations = shards.common.continued.fillna(0).astype(np.int64)
    continuations = pa.table(
        {
            "symbol": continuations.index.to_numpy(),
            "continued": continuations.to_numpy(),
        }
    )
    combined_df = union_by_name(
        [shards.unsharded, sums.sparkSession.createDataFrame(continuations), sums]
    )
    max_aggs = (F.max(name).alias(name) for name in ("share", "stem"))
    sum_aggs = (
        F.zeroifnull(F.sum(name)).alias(name) for name in ("continued", *_OF_CONTEXT)
    )
    return combined_df.groupBy("symbol").agg(*max_aggs, *sum_aggs)


def _allocate_count(
    count: Numbers, share: Numbers, base_rate: float, model: str
) -> Numbers:
    """Return the weighted count allocated to one of the :data:`MODELS`, given the toxic share."""
    lift = share / base_rate if model == "toxic" else (1 - share) / (1 - base_rate)
    return count * ((1 - SHARED_WEIGHT) * lift + SHARED_WEIGHT)


def _count_histogram(rows: DataFrame, count_col: str) -> DataFrame:
    return rows.where(F.col(count_col) > 0).groupBy(count_col).count()


def _find_count_cutoff(histogram: DataFrame, max_rows: int) -> int:
    """Return the lowest count that at most ``max_rows`` rows exceed, given a histogram of counts."""
    for value, frequency in sorted(histogram.collect(), reverse=True):
        if (max_rows := max_rows - frequency) < 0:
            return value
    return 0


def _with_stem_deltas(symbols: DataFrame, stems: DataFrame) -> DataFrame:
    """Replace ``stem`` with the deltas between each symbol's ratios and those of its stem."""
    stem_ratios = stems.selectExpr(
        "symbol AS stem", *(f"{n}_ratio AS {n}_step" for n in _RATIOS)
    )
    deltas = {
        f"{name}_step": F.col(f"{name}_ratio") - F.col(f"{name}_step")
        for name in _RATIOS
    }
    return (
        symbols.join(stem_ratios.hint("shuffle_hash"), "stem")
        .withColumns(deltas)
        .drop("stem")
    )


def _get_math_module(values: Numbers) -> ModuleType:
    return F if isinstance(values, Column) else np


def _quantise_log_ratio(log_ratio: Numbers) -> Numbers:
    """Round to a multiple of 2**-32, so identical texts score the same in any summation order."""
    return _get_math_module(log_ratio).rint(log_ratio * 2**32) / 2**32


def _odds(share: Numbers | float) -> Numbers | float:
    return share / (1 - share)


def _scale_odds(share: Numbers, factor: Numbers) -> Numbers:
    """Return the share after multiplying its odds by ``factor``."""
    return _clip_probability(1 - 1 / (1 + factor * _odds(share)))


def _clip_probability(share: Numbers) -> Numbers:
    """Clip the share away from 0 and 1, so that odds stay finite and likelihoods positive."""
    if isinstance(share, np.ndarray):
        return share.clip(1e-6, 1 - 1e-6)
    return F.least(F.greatest(share, F.lit(1e-6)), F.lit(1 - 1e-6))


def _per_model_struct(name: str, value: Callable[[str], Column]) -> Column:
    return F.struct(*(value(model).alias(model) for model in MODELS)).alias(name)


def _structs_to_matrix(structs: pa.ChunkedArray) -> np.ndarray:
    return np.stack([field.to_numpy() for field in structs.flatten()])
