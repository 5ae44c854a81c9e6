"""Toxicity scoring by the likelihood ratio of two Kneser-Ney bigram models, one per label.

Both models share a vocabulary of all training words and their stems. An out-of-vocabulary word
falls back to its longest known stem, which covers rare inflections. Sampling noise between the
labels would outweigh a few insults in a long text, so each word form is shrunk towards its next
shorter stem and the global toxic rate, and each bigram towards the estimate from its two words.

The vocabulary and the models grow with the training data. They are broadcast if their row count is
small enough. Otherwise each text is joined with the entries it needs, which gives the same scores.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import ODD_MULTIPLIER, TextBuffer, Tokens
from farelake.llm.bigram_shards import (
    TALLIES,
    BigramShards,
    PackedBigrams,
    pack_bigram_counts,
)
from farelake.llm.frames import (
    ARROW_BATCH_CONF,
    CHUNK_BYTES,
    ROW_KEY,
    join_results,
    select_keyed_texts,
    map_groups,
    map_texts,
    with_text_columns,
)
from farelake.llm.kneser_ney import (
    BIGRAM,
    FORM_ODDS,
    OTHER,
    START,
    TABLES,
    BigramArrays,
    BigramTables,
    FrequentWords,
    apply_shrinkage,
)
from farelake.llm.model_files import load_arrays, save_arrays
from farelake.llm.scratch import (
    scratch_space,
    setting,
    materialize,
    materialize_with_cleanup,
)
from farelake.llm.supervision import Calibration, build_training_examples
from farelake.llm.weight_sums import (
    PackedWeights,
    LookupTerms,
    WeightTable,
    compute_weight_sums,
)
from farelake.operators.frames import union_by_name

STEM_BYTES = (6, 5, 4, 3)
# Votes are damped term counts: up to this many occurrences per text, each weighted half the last.
VOTES = 4
# Broadcast threshold in rows; each symbol or bigram takes at most 80 bytes.
BROADCAST_ROWS = 600_000
# At or above this word count, bigrams are counted in a few partitions and scored in slices.
SLICE_WORDS, MOST_PARTS = 2_500_000, 3
# Approximate text size per word-count shard; a task aggregates one shard at a time.
WORD_SHARD_BYTES = 2**22

_LOWER_CASE = ord("a") - ord("A")
_COUNTED_BYTES = 2**21
# "head" is the word's prefix packed into an integer, from which all its stems are derived.
_WORD_TALLIES = {"word": "i8", "head": "u8", "n": "i4", "votes": "f4", "toxic": "f4"}
# A bigram key is the context hash, rotated left by this many bits, XOR the word hash.
_ROTATION = 21
# The JVM does not JIT-compile longer methods, and estimating form shares would generate one.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit", "8000"


class FrequentNgrams(NamedTuple):
    """The frequent words and bigrams to broadcast when the full models do not fit in memory."""

    words: FrequentWords
    bigrams: WeightTable

    @classmethod
    def of(cls, tables: BigramTables, max_rows: int) -> FrequentNgrams:
        """Collect up to ``max_rows`` frequent words and up to ``max_rows`` frequent bigrams."""
        with setting(tables.symbols.sparkSession, *ARROW_BATCH_CONF):
            bigrams = (
                _bigram_weights(tables.frequent_bigrams(max_rows)).drop("lot").toArrow()
            )
        weights = WeightTable.of(*(column.to_numpy() for column in bigrams.columns))
        return cls(tables.frequent_words(max_rows), weights)


class ScoredCorpus(NamedTuple):
    """The ``documents`` passed to training, and materialized ``margins`` for the whole corpus."""

    documents: DataFrame
    margins: DataFrame


@dataclass(frozen=True)
class ToxicityModel:
    """Two language models and the calibration of their likelihood ratio.

    The models are held ``in_memory`` if they fit; otherwise tasks hold the ``frequent`` n-grams.
    """

    tables: BigramTables
    in_memory: BigramArrays | None
    calibration: Calibration
    frequent: FrequentNgrams | None = None
    corpus: ScoredCorpus | None = None

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed only from each row's full text.

        Texts without words, such as null or empty ones, score 0. Identical texts get equal scores.
        All rows and columns are preserved, except that an existing ``score`` is replaced. Empty
        input gives empty output. No shuffle is needed if the models are in memory.
        """
        slope, intercept = self.calibration
        probability = 1 / (1 + F.exp(-slope * F.col("score") - intercept))
        if self.corpus is not None and documents is self.corpus.documents:
            scored = join_results(documents, self.corpus.margins)
        else:
            scored = _with_margins(
                documents, self.tables, self.in_memory, self.frequent
            )
        return scored.withColumn("score", F.coalesce(probability, F.lit(0.0)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory. Until saved, its tables are only scratch data."""
        for name in TABLES:
            getattr(self.tables, name).write.parquet(f"{path}/{name}")
        save_arrays(spark, path, "toxicity", calibration=self.calibration)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, broadcast_rows: int = BROADCAST_ROWS
    ) -> ToxicityModel:
        """Load a saved model from ``path``."""
        calibration = Calibration(
            *load_arrays(spark, path, "toxicity")["calibration"].tolist()
        )
        table_paths = (f"{path}/{name}" for name in TABLES)
        tables = BigramTables(*map(spark.read.parquet, table_paths))
        in_memory, frequent = _collect_models(tables, broadcast_rows)
        return cls(tables, in_memory, calibration, frequent)


def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    broadcast_rows: int = BROADCAST_ROWS,
    rate_corpus: bool = False,
) -> ToxicityModel:
    """Train on texts joined to ``labels[column]`` by ``doc_id`` (:func:`build_training_examples`).

    Counting and calibration use all examples, and no words or bigrams are pruned.
    ``broadcast_rows`` limits the rows held in memory and affects scores only through rounding.
    With a single class, all texts with words score the smoothed toxic rate; with no examples, 0.5.

    Set ``rate_corpus`` if the model will score this same DataFrame object with unchanged rows.
    A model that scores by joins then computes margins once, for both calibration and scoring.
    """
    with scratch_space():
        # Use the label as doc_id, so that per-document counting yields per-label counts.
        examples = build_training_examples(documents, labels, column).withColumnRenamed(
            "label", "doc_id"
        )
        tables = _estimate_bigram_tables(examples, broadcast_rows)
        in_memory, frequent = _collect_models(tables, broadcast_rows)
        if in_memory is not None or not rate_corpus:
            calibration = _fit_calibration(
                _with_margins(examples, tables, in_memory, frequent)
            )
            return ToxicityModel(tables, in_memory, calibration, frequent)
        # Drop the example texts to free disk space before the corpus is shuffled.
        examples, release = materialize_with_cleanup(
            select_keyed_texts(examples).drop("text"), keep=True
        )
    corpus = ScoredCorpus(
        documents, _compute_margins_by_join(documents, tables, frequent)
    )
    text_margins = corpus.margins.groupBy("variant").agg(F.max("score").alias("score"))
    calibration = _fit_calibration(
        examples.join(text_margins.hint("shuffle_hash"), "variant")
    )
    release()
    return ToxicityModel(tables, in_memory, calibration, frequent, corpus)


def _estimate_bigram_tables(examples: DataFrame, broadcast_rows: int) -> BigramTables:
    words, release_words = materialize_with_cleanup(
        _count_words(examples), repeats=False
    )
    totals = words.agg(F.sum("toxic"), F.sum("votes"), F.sum("n")).first()
    toxic_votes, total_votes, num_tokens = (total or 0 for total in totals)
    global_rate = (toxic_votes + 1) / (total_votes + 2)
    num_parts = min(math.isqrt(num_tokens // SLICE_WORDS) + 1, MOST_PARTS)
    with setting(examples.sparkSession, *_METHOD_LIMIT):
        vocabulary, release_vocabulary = materialize_with_cleanup(
            _estimate_form_shares(words, global_rate)
        )
        release_words()
        count_bigrams = partial(_count_bigrams, examples, num_parts)
        tables = BigramTables.estimate(
            vocabulary, count_bigrams, global_rate, broadcast_rows
        )
    release_vocabulary()
    return tables


def _fit_calibration(examples: DataFrame) -> Calibration:
    """Fit the calibration to the margins in ``score`` and the labels in ``doc_id``."""
    # The shared weight bounds every margin, which also bounds the size of this histogram.
    histogram = (
        examples.where("score IS NOT NULL")
        .groupBy(F.round("score", 4), "doc_id")
        .count()
    )
    return Calibration.fit(
        *(column.to_numpy() for column in histogram.toArrow().columns)
    )


def _collect_models(
    tables: BigramTables, max_rows: int
) -> tuple[BigramArrays | None, FrequentNgrams | None]:
    """Collect the full models if they fit in ``max_rows``, otherwise their frequent n-grams."""
    in_memory = tables.collected(max_rows)
    return in_memory, FrequentNgrams.of(tables, max_rows) if in_memory is None else None


def _with_margins(
    documents: DataFrame,
    tables: BigramTables,
    in_memory: BigramArrays | None,
    frequent: FrequentNgrams | None,
) -> DataFrame:
    """Add ``score``, the toxic vs. non-toxic log-likelihood ratio per word; null without words."""
    if in_memory is not None:
        return with_text_columns(
            documents, partial(_compute_margins_in_memory, in_memory), "score double"
        )
    return join_results(
        documents, _compute_margins_by_join(documents, tables, frequent)
    )


@scratch_space()
def _compute_margins_by_join(
    documents: DataFrame, tables: BigramTables, frequent: FrequentNgrams
) -> DataFrame:
    """Materialize the margin of each text with words as ``score``, keyed by :data:`ROW_KEY`."""
    # Each word is scored in a single pass, but its stems may be looked up in any pass.
    is_word = F.col("continued") > 0
    words, stems = (
        _form_weights(tables.symbols.where(cond)) for cond in (is_word, ~is_word)
    )
    if tables.packed is None:
        weights = [_bigram_weights(tables.bigrams), words], stems
    else:
        weights = [words], stems, [_pack_bigram_weights(tables.packed)]
    # Broadcast once for all passes; a task closure would leave one copy per pass on every disk.
    frequent_bc = documents.sparkSession.sparkContext.broadcast(frequent)
    try:
        sums = compute_weight_sums(
            select_keyed_texts(documents),
            partial(_build_lookup_terms, frequent_bc),
            *weights,
        )
    finally:
        frequent_bc.destroy()
    sums = sums.where("count > 0")
    margins = sums.groupBy(*ROW_KEY).agg((F.sum("sum") / F.sum("count")).alias("score"))
    return materialize(margins, keep=True)


def _compute_margins_in_memory(models: BigramArrays, texts: TextBuffer) -> Sequence:
    contexts, symbols, text_indices = _lookup_bigram_indices(models.symbols, texts)
    encoded = pa.array(contexts << 32 | symbols).dictionary_encode()
    non_toxic, toxic = np.log(models.probabilities(encoded.dictionary.to_numpy()))
    num_texts = len(texts.offsets) - 1
    sums = np.bincount(
        text_indices, (toxic - non_toxic)[encoded.indices.to_numpy()], num_texts
    )
    word_counts = np.bincount(text_indices, minlength=num_texts)
    return (pa.array(sums / np.maximum(word_counts, 1), mask=word_counts == 0),)


def _estimate_form_shares(words: DataFrame, global_rate: float) -> DataFrame:
    """Estimate the smoothed toxic ``share`` of each word and stem; stems pool their word votes."""

    def shrink_towards(prior: Column) -> Column:
        return apply_shrinkage(
            FORM_ODDS, F.col("toxic"), F.col("votes"), prior, F.lit(global_rate)
        )

    stem_exprs = {
        f"stem_{size}": _stem_column(F.col("head"), size) for size in sorted(STEM_BYTES)
    }
    stem_cols = list(stem_exprs)
    count_cols = ("toxic", "votes")
    shares = words.groupBy("head").agg(
        *(F.sum(name).alias(f"own_{name}") for name in count_cols)
    )
    # Sort once so that all windows reuse the same ordering.
    shares = (
        shares.withColumns(stem_exprs)
        .repartition(stem_cols[0])
        .sortWithinPartitions(*stem_cols)
    )
    symbols, prior, stem = [], F.lit(global_rate), F.lit(OTHER).cast("long")
    for depth, form in enumerate(stem_cols, 1):
        stem_window = Window.partitionBy(*stem_cols[:depth])
        sums = {name: F.sum(f"own_{name}").over(stem_window) for name in count_cols}
        share = F.when(F.col(form) != OTHER, shrink_towards(prior)).otherwise(prior)
        shares = shares.withColumns(sums).withColumn(f"{form}_share", share)
        prior = F.col(f"{form}_share")
        fields = {"symbol": F.col(form), "share": prior, "stem": stem}
        symbols.append(F.struct(*(value.alias(name) for name, value in fields.items())))
        stem = F.when(F.col(form) != OTHER, F.col(form)).otherwise(stem)
    shares = materialize(
        shares.select("head", *stem_cols, *(f"{form}_share" for form in stem_cols))
    )
    stem_shares = shares.select(F.inline(F.array(*symbols))).where(
        F.col("symbol") != OTHER
    )
    word_shares = words.join(shares.hint("shuffle_hash"), "head").select(
        F.col("word").alias("symbol"),
        shrink_towards(prior).alias("share"),
        stem.alias("stem"),
        "n",
    )
    return union_by_name([stem_shares.distinct(), word_shares])


def _stem_column(head: Column, size: int) -> Column:
    """Return the Column equivalent of :func:`_extract_stems` for one stem length."""
    stem = F.shiftleft(head, 64 - 8 * size) + size
    return F.when(head >= 256 ** (size - 1), stem).otherwise(OTHER)


def _build_lookup_terms(
    sent: Broadcast[FrequentNgrams], pass_id: int, num_passes: int, texts: TextBuffer
) -> LookupTerms:
    """Score frequent words and bigrams locally, and emit lookup keys for the rest.

    A word and the bigram that ends in it are handled in the same pass.
    """
    tokens = _tokenize(texts)
    num_texts = len(texts.offsets) - 1
    contexts, words = _hash_word_pairs(tokens)
    selected = _indices_in_partition(words, pass_id, num_passes)
    words = words[selected]
    offsets = np.searchsorted(selected, tokens.bounds)
    keys = _bigram_keys(contexts[selected], words)
    text_indices = arrays.offsets_to_parent_indices(offsets)
    is_last = selected == np.repeat(tokens.bounds[1:] - 1, np.diff(offsets))

    frequent_words, frequent_bigrams = sent.value
    word_indices = frequent_words.words.places(words)
    bigram_indices = frequent_bigrams.keys.places(keys)
    local_weights = frequent_words.inner.take(word_indices)
    local_weights[is_last] = frequent_words.last[word_indices[is_last]]
    local_weights += frequent_bigrams.values.take(bigram_indices)

    rare_words = np.flatnonzero(word_indices < 0)
    rare_bigrams = np.flatnonzero(bigram_indices < 0)
    forms = np.vstack(
        [
            words[rare_words],
            _extract_stems(_token_prefixes(tokens, selected[rare_words])),
        ]
    )
    valid_forms = np.flatnonzero(forms.T != OTHER)
    token_indices = rare_words[valid_forms // len(forms)]
    form_keys = forms.T.take(valid_forms)
    np.invert(form_keys, out=form_keys, where=is_last[token_indices])
    return LookupTerms(
        np.append(keys[rare_bigrams], form_keys),
        np.append(text_indices[rare_bigrams], text_indices[token_indices]),
        np.bincount(text_indices, local_weights, num_texts),
        np.diff(offsets),
    )


def _bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    bits = contexts.view(np.uint64)
    return (bits << _ROTATION | bits >> 64 - _ROTATION).view(np.int64) ^ words


def _pack_bigram_weights(bigrams: PackedBigrams) -> PackedWeights:
    """Return the packed equivalent of :func:`_bigram_weights`, avoiding one row per bigram."""

    def map_weights(func: Callable[..., Sequence], columns: str) -> DataFrame:
        def map_batch(
            contexts: np.ndarray, words: np.ndarray, excess: np.ndarray
        ) -> Sequence:
            return func(_bigram_keys(contexts, words), excess, words)

        return bigrams.mapped([*BIGRAM, "excess"], map_batch, columns)

    return PackedWeights(bigrams.size, map_weights)


def _bigram_weights(bigrams: DataFrame) -> DataFrame:
    """Select each bigram's ``key``, its excess as ``weight`` and its word as bucket key ``lot``."""
    rotated = F.shiftleft("context", _ROTATION) + F.shiftrightunsigned(
        "context", 64 - _ROTATION
    )
    key = rotated.bitwiseXOR(F.col("symbol")).alias("key")
    return bigrams.select(
        key, F.col("excess").alias("weight"), F.col("symbol").alias("lot")
    )


def _form_weights(symbols: DataFrame) -> DataFrame:
    """Select each form's ``key``, its deltas as ``weight`` and its symbol as bucket key ``lot``.

    The deltas of a word's known forms sum to the ratios of its longest known form. The last word
    of a text is never a context, so it uses bitwise-inverted keys, which omit the backoff term.
    """
    stack_args = "symbol, backoff_step + lower_order_step, ~symbol, lower_order_step"
    return symbols.selectExpr(
        f"stack(2, {stack_args}) AS (key, weight)", "symbol AS lot"
    )


def _count_words(examples: DataFrame) -> DataFrame:
    """Count each word's occurrences (``n``), total ``votes`` and votes from ``toxic`` examples."""
    num_shards = (
        examples.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // WORD_SHARD_BYTES + 1
    packed_fields = ", ".join(f"{name} binary" for name in _WORD_TALLIES)
    partial_counts = _map_vote_counts(
        examples, partial(_count_word_votes, num_shards), f"shard int, {packed_fields}"
    )
    schema = "word long, head long, n long, votes double, toxic double"
    return map_groups(partial_counts, ["shard"], _sum_word_counts, schema)


def _count_bigrams(
    examples: DataFrame, num_parts: int, shards: BigramShards
) -> list[DataFrame]:
    """Count bigram occurrences and votes per batch of examples, packed by shard."""
    count_fns = (
        partial(_count_bigram_votes, shards.place, part, num_parts)
        for part in range(num_parts)
    )
    return [_map_vote_counts(examples, count_fn, TALLIES) for count_fn in count_fns]


def _map_vote_counts(
    examples: DataFrame, count_fn: Callable[..., Sequence], columns: str
) -> DataFrame:
    def count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield count_fn(batch["text"], batch["doc_id"].to_numpy())

    return map_texts(examples, count_votes, columns, _COUNTED_BYTES)


def _tokenize(texts: TextBuffer) -> Tokens:
    # Surround each text with NUL bytes so that word starts and ends alternate.
    raw_bytes = np.frombuffer(b"\0".join([b"", *texts.each(), b""]), np.uint8)
    # Words consist of letters, digits and non-ASCII bytes. Comparing is faster than a lookup table.
    is_letter = (raw_bytes | _LOWER_CASE) - ord("a") < 26
    in_word = is_letter | (raw_bytes - ord("0") < 10) | (raw_bytes > 127)
    lowercased = (raw_bytes | is_letter.view(np.uint8) * _LOWER_CASE).tobytes()
    starts, ends = (
        np.flatnonzero(arrays.is_run_start(in_word))[1:].reshape(-1, 2).T.copy()
    )
    offsets = texts.offsets + np.arange(len(texts.offsets))
    return Tokens(lowercased, starts, ends, np.searchsorted(starts, offsets))


def _token_prefixes(tokens: Tokens, indices: np.ndarray | slice) -> np.ndarray:
    return tokens.heads(indices, max(STEM_BYTES))


def _extract_stems(prefixes: np.ndarray) -> np.ndarray:
    """Return one row of stems per stem length, with :data:`OTHER` where a word is too short."""
    # Words contain no zero bytes, so the magnitude of a prefix gives its length.
    stems = [
        (prefixes << 64 - 8 * size | size) * (prefixes >= 256 ** (size - 1))
        for size in STEM_BYTES
    ]
    return np.stack(stems).view(np.int64)


def _hash_word_forms(texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes stacked on one row per stem length, and each word's text index."""
    tokens = _tokenize(texts)
    forms = np.vstack(
        [
            tokens.hashes().view(np.int64),
            _extract_stems(_token_prefixes(tokens, slice(None))),
        ]
    )
    return forms, arrays.offsets_to_parent_indices(tokens.bounds)


def _hash_word_pairs(tokens: Tokens) -> Sequence:
    """Return the context hash and the word hash of each token."""
    words = tokens.hashes().view(np.int64)
    contexts = np.append(START, words)
    contexts[tokens.bounds] = START
    return contexts[:-1], words


def _indices_in_partition(hashes: np.ndarray, part: int, num_parts: int) -> np.ndarray:
    return np.flatnonzero(arrays.hash_buckets(hashes, num_parts) == part)


def _count_word_votes(num_shards: int, texts: pa.Array, labels: np.ndarray) -> Sequence:
    tokens = _tokenize(TextBuffer.of(texts))
    words = tokens.hashes().view(np.int64)
    distinct, *votes = _aggregate_votes(
        words, arrays.offsets_to_parent_indices(tokens.bounds), labels
    )
    columns = words[distinct], _token_prefixes(tokens, distinct), *votes
    columns = map(np.asarray, columns, _WORD_TALLIES.values())
    return arrays.pack_by_partition(
        arrays.hash_buckets(words[distinct], num_shards), *columns
    )


def _sum_word_counts(packed_counts: pa.Table) -> Sequence:
    words, prefixes, *counts = (
        arrays.unpack_column(packed_counts[name], dtype)[0]
        for name, dtype in _WORD_TALLIES.items()
    )
    codes, words = pd.factorize(words)
    # Hash collisions are possible among billions of words; keep the largest prefix.
    max_prefixes = np.zeros(len(words), np.uint64)
    np.maximum.at(max_prefixes, codes, prefixes)
    n, votes, toxic_votes = (np.bincount(codes, values) for values in counts)
    return words, max_prefixes.view(np.int64), n.astype(np.int64), votes, toxic_votes


def _count_bigram_votes(
    place: Callable, part: int, num_parts: int, texts: pa.Array, labels: np.ndarray
) -> Sequence:
    def extract_bigrams(chunk: slice) -> Sequence:
        tokens = _tokenize(TextBuffer.of(texts[chunk]))
        contexts, words = _hash_word_pairs(tokens)
        shard_ids = place(words, contexts)
        selected = _indices_in_partition(shard_ids, part, num_parts)
        text_indices = chunk.start + arrays.offsets_to_parent_indices(
            np.searchsorted(selected, tokens.bounds)
        )
        return contexts[selected], words[selected], shard_ids[selected], text_indices

    chunks = arrays.chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)
    contexts, words, shard_ids, text_indices = map(
        np.concatenate, zip(*map(extract_bigrams, chunks))
    )
    hashes = contexts.view(np.uint64) * ODD_MULTIPLIER + words.view(np.uint64)
    distinct, *votes = _aggregate_votes(hashes, text_indices, labels)
    return pack_bigram_counts(
        shard_ids[distinct], contexts[distinct], words[distinct], *votes
    )


def _aggregate_votes(
    hashes: np.ndarray, owners: np.ndarray, labels: np.ndarray
) -> Sequence:
    """Return a representative index, count, votes and toxic votes for each distinct hash."""
    codes, distinct = pd.factorize(hashes)
    indices = np.empty(len(distinct), np.int64)
    indices[codes] = np.arange(len(codes))
    pairs, term_counts = np.unique(codes << 32 | owners, return_counts=True)
    votes = np.cumsum(0.5 ** np.arange(VOTES))[np.minimum(term_counts, VOTES) - 1]
    sums = (
        np.bincount(pairs >> 32, weights)
        for weights in (votes, votes * labels[pairs & 0xFFFFFFFF])
    )
    return indices, np.bincount(codes), *sums


def _lookup_bigram_indices(
    index: pd.Index, texts: TextBuffer
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's context and symbol positions in ``index``, and its text index."""
    forms, text_indices = _hash_word_forms(texts)
    symbols = np.full(len(text_indices), OTHER)
    for positions in index.get_indexer(forms.ravel()).reshape(forms.shape)[::-1]:
        np.copyto(symbols, positions, where=positions > START)
    return (
        np.where(arrays.is_run_start(text_indices), START, np.roll(symbols, 1)),
        symbols,
        text_indices,
    )
