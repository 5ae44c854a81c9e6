"""NBSVM quality classifier: a linear SVM on n-grams scaled by Naive Bayes log-count ratios.

The model follows Wang and Manning, "Baselines and bigrams" (2012). The solver follows Hsieh et
al., "A dual coordinate descent method for large-scale linear SVM" (2008).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise, zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm import arrays
from farelake.llm.arrays import ODD_MULTIPLIER, TextBuffer
from farelake.llm.frames import map_texts, array_or_empty, with_text_columns
from farelake.llm.model_files import load_arrays, save_arrays
from farelake.llm.scratch import scratch_space
from farelake.llm.supervision import Calibration, build_training_examples

FEATURE_BITS = 20
FEATURES = 2**FEATURE_BITS
CALIBRATION_FOLDS = 3

# Punctuation runs count as tokens and case is preserved: both help separate prose from junk.
_TOKEN_CLASSES = arrays.build_byte_class_table(
    rb"[0-9A-Za-z\x80-\xff]", rb"[^\x20\x09-\x0D]"
)
_BYTE_SHAPES = arrays.build_byte_class_table(rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]")
_FIT_RESULT_SCHEMA = "ratios array<float>, weights array<float>, bias array<double>, margins array<double>"


class _Features(NamedTuple):
    """Hashed n-grams in CSR layout: text ``i`` has distinct ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def each(self) -> list[np.ndarray]:
        return [self.ids[start:end] for start, end in pairwise(self.bounds.tolist())]


class _SampleCandidate(NamedTuple):
    """Hash rank, label and text size of an example considered for the training sample."""

    rank: int
    label: int
    size: int


class _Hyperplane(NamedTuple):
    """Linear decision function on binary features, scaled by ``ratios`` and L2-normalised."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def margins(self, features: _Features) -> np.ndarray:
        row_ids = arrays.offsets_to_parent_indices(features.bounds)
        n_rows = len(features.bounds) - 1
        scaled = self.ratios.take(features.ids)
        dot_products = np.bincount(
            row_ids, scaled * self.weights.take(features.ids), n_rows
        )
        norms = np.sqrt(np.bincount(row_ids, scaled * scaled, n_rows))
        return dot_products / np.maximum(norms, 1e-12) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """A trained quality classifier whose size is independent of the corpus."""

    plane: _Hyperplane
    calibration: Calibration
    knows_both_labels: bool

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability of label 1.

        Each text is scored independently and in full, without a shuffle, so identical texts get
        identical scores. Null and empty texts have no n-grams and are scored by the bias alone.
        All rows and columns are preserved, except that an existing ``score`` is replaced.
        """
        return with_text_columns(documents, self._scores, "score double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        metadata = {
            "calibration": self.calibration,
            "knows_both_labels": self.knows_both_labels,
        }
        save_arrays(spark, path, "quality", **self.plane._asdict(), **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        """Load a saved model from ``path``."""
        saved = load_arrays(spark, path, "quality")
        plane = _Hyperplane(saved["ratios"], saved["weights"], float(saved["bias"]))
        calibration = Calibration(*saved["calibration"].tolist())
        return cls(plane, calibration, bool(saved["knows_both_labels"]))

    def _scores(self, texts: TextBuffer) -> Sequence:
        return (
            self.calibration.probability(self.plane.margins(_extract_features(texts))),
        )


@scratch_space()
def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "quality",
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_example_bytes: int = 2**25,
) -> QualityModel:
    """Train on ``labels[column]``, joined on ``doc_id``; see :func:`build_training_examples`.

    Log-count ratios are computed over all examples. The hinge loss, weighted by ``cost``, is
    minimised on a stratified sample of untruncated texts, limited to ``max_examples`` rows and
    ``max_example_bytes`` in total. Probabilities are calibrated by cross-validation on that
    sample, reweighted to the class counts of the full training set. With a single class, every
    text gets its smoothed prior; with no examples, every text scores 0.5.

    Fitting runs on one executor, which receives the counts and the sample, both bounded in size.
    The driver collects only the model and a few numbers per sample candidate.
    """
    examples = build_training_examples(documents, labels, column)
    ranks, targets = _stratified_sample(examples, max_examples, max_example_bytes)
    plane, out_of_fold_margins = _train(examples, ranks, targets, cost)

    counts = np.array(
        examples.agg(*(F.count_if(F.col("label") == label) for label in (0, 1))).first()
    )
    sample_weights = counts[targets] / np.bincount(targets)[targets]
    calibration = Calibration.fit(out_of_fold_margins, targets, sample_weights)
    return QualityModel(plane, calibration, bool(counts.all()))


def _extract_features(texts: TextBuffer) -> _Features:
    """Hash token unigrams and bigrams, plus token-shape 4-grams that generalise to unseen words."""
    tokens = texts.tokens(_TOKEN_CLASSES)
    unigrams = tokens.hashes()
    row_ids = arrays.offsets_to_parent_indices(tokens.bounds)
    is_first_token = arrays.is_run_start(row_ids)

    def lag(values: np.ndarray) -> np.ndarray:
        return np.where(is_first_token, np.uint64(1), np.roll(values, 1))

    # A token's shape encodes the classes of its first and last bytes, and whether it repeats
    # either of the previous two tokens.
    kinds = np.frombuffer(texts.data.translate(_BYTE_SHAPES), np.uint8)
    prev_unigrams = lag(unigrams)
    is_repeat = (unigrams == prev_unigrams) | (unigrams == lag(prev_unigrams))
    shapes = (
        kinds[tokens.starts] << 3 | kinds[tokens.ends - 1] << 1 | is_repeat
    ).astype(np.uint64)
    shape_bigrams = lag(shapes) << 8 | shapes
    shape_4grams = arrays.mix64(lag(lag(shape_bigrams)) << 16 | shape_bigrams)

    ngrams = np.stack(
        [unigrams, prev_unigrams * ODD_MULTIPLIER + unigrams, shape_4grams]
    )
    ngrams >>= 64 - FEATURE_BITS
    keys = np.sort(ngrams.view(np.int64) | row_ids << FEATURE_BITS, axis=None)
    keys = keys[arrays.is_run_start(keys)]
    offsets = np.searchsorted(keys, np.arange(len(tokens.bounds)) << FEATURE_BITS)
    return _Features(keys & FEATURES - 1, offsets)


def _count_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the negative (``zeros``) and positive (``ones``) examples with each ``feature``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        totals = np.zeros(2 * FEATURES, np.int64)
        for batch in batches:
            ids, offsets = _extract_features(TextBuffer.of(batch["text"]))
            np.add.at(
                totals, ids + FEATURES * np.repeat(batch["label"], np.diff(offsets)), 1
            )
        neg_counts, pos_counts = totals.reshape(2, FEATURES)
        seen_ids = np.flatnonzero(neg_counts + pos_counts)
        yield seen_ids, neg_counts[seen_ids], pos_counts[seen_ids]

    partials = map_texts(
        examples, count_partition, "feature int, zeros long, ones long"
    )
    return partials.groupBy("feature").agg(
        *(F.sum(name).alias(name) for name in ("zeros", "ones"))
    )


def _with_hash_rank(examples: DataFrame) -> DataFrame:
    return examples.withColumn("rank", F.xxhash64("text", "label"))


def _stratified_sample(
    examples: DataFrame, max_rows: int, max_bytes: int
) -> tuple[list[int], np.ndarray]:
    """Sample the classes round-robin in hash order and return the selected ranks and labels.

    Texts that would exceed the limits are skipped. A class that would be left out still contributes
    its shortest candidate, which has at most :data:`FEATURES` features regardless of length.
    """
    candidates = _with_hash_rank(examples).select(
        "rank", "label", F.length("text").alias("size")
    )
    # Sort oversized texts last so they do not displace usable candidates under the row limit.
    ordered = candidates.orderBy(F.col("size") > max_bytes, "rank")
    # Unlike ``take``, this merges the top rows of each partition on an executor.
    top_k = (
        ordered.filter(F.col("label") == label).limit(max_rows).toArrow()
        for label in (0, 1)
    )
    queues = [
        list(map(_SampleCandidate, *table.to_pydict().values())) for table in top_k
    ]
    selected, remaining_bytes = {}, max_bytes
    for row in filter(None, chain.from_iterable(zip_longest(*queues))):
        if len(selected) < max_rows and row.size <= remaining_bytes:
            selected[row.rank] = row.label
            remaining_bytes -= row.size
    for label, queue in enumerate(queues):
        if queue and label not in selected.values():
            selected[min(queue, key=lambda row: row.size).rank] = label
    ranks = sorted(selected)
    return ranks, np.array([selected[rank] for rank in ranks], np.int64)


def _train(
    examples: DataFrame, ranks: list[int], labels: np.ndarray, cost: float
) -> tuple[_Hyperplane, np.ndarray]:
    """Fit on the examples in ``ranks`` and return the hyperplane and out-of-fold margins."""
    if not ranks:
        return _Hyperplane(*np.zeros((2, FEATURES), np.float32), 0.0), np.empty(0)

    def vectorise(texts: TextBuffer) -> Sequence:
        return (arrays.list_array(*_extract_features(texts)),)

    ranks_df = examples.sparkSession.createDataFrame(pa.table({"rank": ranks}))
    selected = _with_hash_rank(examples).join(
        F.broadcast(ranks_df), "rank", "left_semi"
    )
    sample = with_text_columns(selected, vectorise, "features array<int>").select(
        "rank", "features"
    )
    inputs = sample.unionByName(
        _count_document_frequencies(examples), allowMissingColumns=True
    )
    # Spark converts long runs of null arrays to Arrow much more slowly than empty arrays.
    inputs = inputs.withColumn("features", array_or_empty("features"))
    result = inputs.repartition(1).mapInArrow(
        partial(_fit_sample, ranks, labels, cost), _FIT_RESULT_SCHEMA
    )
    ratios, weights, (bias,), margins = (
        arrays.flatten_lists(values)[0] for values in result.toArrow().columns
    )
    return _Hyperplane(ratios, weights, float(bias)), margins


def _fit_sample(
    ranks: list[int], labels: np.ndarray, cost: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Fit on document frequencies and sampled features; yield a :data:`_FIT_RESULT_SCHEMA` row."""
    counts = np.zeros((2, FEATURES), np.int64)
    ids_by_rank = {}
    for batch in batches:
        ids, neg_counts, pos_counts = (
            batch.select(["feature", "zeros", "ones"]).drop_null().columns
        )
        counts[:, ids.to_numpy()] = neg_counts.to_numpy(), pos_counts.to_numpy()
        batch_ranks, features = batch.select(["rank", "features"]).drop_null().columns
        ids_by_rank.update(
            zip(
                batch_ranks.to_pylist(),
                _Features(*arrays.flatten_lists(features)).each(),
            )
        )
    rows = [ids_by_rank[rank] for rank in ranks]
    margins = _out_of_fold_margins(rows, labels, counts, cost)
    ratios, weights, bias = _fit_svm(rows, labels, counts, cost)
    result = {"ratios": ratios, "weights": weights, "bias": [bias], "margins": margins}
    yield pa.RecordBatch.from_pylist([result])


def _out_of_fold_margins(
    rows: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> np.ndarray:
    """Compute each row's margin with its fold excluded from both the counts and the SVM fit."""
    # Assign folds round-robin within each class to spread the minority class evenly.
    folds = np.argsort(np.argsort(labels, kind="stable")) % CALIBRATION_FOLDS
    margins = np.zeros(len(rows))
    for fold in np.unique(folds):
        test_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        train_counts = counts.copy()
        for row in test_idx:
            train_counts[labels[row], rows[row]] -= 1
        plane = _fit_svm(
            [rows[row] for row in train_idx], labels[train_idx], train_counts, cost
        )
        for chunk in arrays.chunk_by_size(
            np.array([len(rows[row]) for row in test_idx]), FEATURES
        ):
            test_rows = [rows[row] for row in test_idx[chunk]]
            offsets = arrays.lengths_to_offsets(
                np.array([len(ids) for ids in test_rows])
            )
            margins[test_idx[chunk]] = plane.margins(
                _Features(np.concatenate(test_rows), offsets)
            )
    return margins


def _fit_svm(
    rows: list[np.ndarray], labels: np.ndarray, counts: np.ndarray, cost: float
) -> _Hyperplane:
    """Minimise the hinge loss by dual coordinate descent, with the bias as a constant feature."""
    # Smooth each class in proportion to its size so that unseen n-grams get zero weight.
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = counts / totals + 1 / totals.min()
    ratios = np.log(frequencies[1] / frequencies[0]).astype(np.float32)
    vectors = [ratios.take(ids) for ids in rows]
    for vector in vectors:
        vector /= max(np.linalg.norm(vector), 1e-12)

    weights = np.zeros(FEATURES, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    signs = (2.0 * labels - 1).tolist()
    rng = np.random.default_rng(0)
    for _ in range(30):
        max_step = 0.0
        for row in rng.permutation(len(rows)).tolist():
            ids, vector, sign = rows[row], vectors[row], signs[row]
            gradient = sign * (float(weights.take(ids) @ vector) + bias) - 1
            # A unit vector extended with the constant feature has a squared norm of 2.
            step = min(max(duals[row] - gradient / 2, 0), cost) - duals[row]
            if step:
                duals[row] += step
                weights[ids] += sign * step * vector
                bias += sign * step
                max_step = max(max_step, abs(step))
        if max_step < 0.02:
            break
    return _Hyperplane(ratios, weights, bias)
