"""Tests for the quality and toxicity models on held-out texts. Spam and insults are synthetic."""

import random
import re
import tracemalloc
from dataclasses import replace
from functools import partial

import numpy as np
import pytest

from farelake.llm import bigram_shards, kneser_ney, quality, toxicity, weight_sums
from farelake.llm.arrays import TextBuffer
from farelake.llm.quality import train_quality_model
from farelake.llm.supervision import Calibration, sigmoid
from farelake.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)
from tests.measuring import stages_run

LABEL_SCHEMA = "doc_id long, quality int, toxic int"
TRAINERS = [train_quality_model, train_toxicity_model]


def example(rng, is_high_quality, is_toxic, endings=("", "s", "er")):
    words = generate_text(rng, rng.randrange(20, 200)).split()
    if not is_high_quality:
        corrupt = rng.choice(
            [lambda word: f"{word.upper()}!!", lambda word: " ".join([word] * 6)]
        )
        words = [*map(corrupt, words[:30])]
    for _ in range(is_toxic * (2 + len(words) // 40)):
        insult = rng.choice(["grobx", "zanfy", "pudgl"]) + rng.choice(endings)
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(9)
    labels = [(n, int(rng.random() < 0.8), int(rng.random() < 0.2)) for n in range(300)]
    texts = {doc_id: example(rng, *flags) for doc_id, *flags in labels}
    edge_case_labels = [
        (None, 0, 1),
        (1, None, None),
        (2, 7, 7),
        (999, 0, 1),
        labels[3],
        (300, 1, 0),
    ]
    return documents(spark, texts | {300: None}), spark.createDataFrame(
        labels + edge_case_labels, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def models(labelled):
    train_join_based = partial(train_toxicity_model, broadcast_rows=0)
    return [
        train(*map(with_clashes, labelled)) for train in [*TRAINERS, train_join_based]
    ]


@pytest.mark.parametrize(
    ("which", "threshold"), [(0, 0.7), (1, 0.3)], ids=["quality", "toxicity"]
)
def test_classifies_held_out_texts_with_unseen_suffixes(
    spark, models, which, threshold
):
    rng = random.Random(10)
    labels = {doc_id: (doc_id % 2, doc_id % 3 == 0) for doc_id in range(200)}
    texts = {
        doc_id: example(rng, *flags, endings=["ish", "ine"])
        for doc_id, flags in labels.items()
    }
    scored = models[which].score(documents(spark, texts)).collect()
    assert (
        np.mean(
            [(row.score >= threshold) == labels[row.doc_id][which] for row in scored]
        )
        > 0.97
    )


def test_detects_insults_at_end_of_long_text(spark, models):
    clean_text = generate_text(random.Random(11), 150_000)
    scored_df = models[1].score(
        documents(spark, {1: clean_text, 2: clean_text + " grobx ka" * 8_000})
    )
    assert [row.score > 0.3 for row in scored_df.orderBy("doc_id").collect()] == [
        False,
        True,
    ]


@pytest.mark.parametrize("broadcast_rows", [10**6, 0], ids=["in memory", "by joins"])
def test_toxic_bigrams_and_rare_insults_increase_score(spark, broadcast_rows):
    rng = random.Random(13)
    # Both labels use both words equally often; only their order differs.
    phrases = ["wump snig", "snig wump"]
    labels = [(n, 1, int(n % 5 == 0)) for n in range(200)]
    texts = {
        n: f"{generate_text(rng, 9)} {phrases[toxic]} {generate_text(rng, 9)}"
        for n, _, toxic in labels
    }
    texts |= {n: f"{texts[n]} zanfy" for n in (0, 5, 10)} | {15: f"{texts[15]} pudgl"}
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    model = train_toxicity_model(
        documents(spark, texts), labels, broadcast_rows=broadcast_rows
    )

    prefix = generate_text(rng, 18)
    test_texts = [
        f"{prefix} {suffix}" for suffix in [*phrases, "xyxyx", "pudgl", "zanfy"]
    ]
    scored = (
        model.score(documents(spark, enumerate(test_texts))).orderBy("doc_id").collect()
    )
    clean_score, toxic_score, never_seen, seen_once, seen_thrice = (
        row.score for row in scored
    )
    assert clean_score < 0.3 < toxic_score
    assert never_seen < seen_once < seen_thrice


@pytest.mark.parametrize("which", [0, 1, 2])
def test_edge_case_rows_are_scored_by_text_only(spark, models, which):
    rows = [
        (None, "ka lo"),
        (1, "ka lo"),
        (1, "ka lo"),
        (2, None),
        (3, ""),
        (4, "x" * 2_000_000),
    ]
    scored = collect_and_check_columns(
        models[which].score(with_clashes(documents(spark, rows), "score"))
    )
    assert len(scored) == 6 and all(0 <= row.score <= 1 for row in scored)
    assert len({(row.text or "", row.score) for row in scored}) == 3
    assert models[which].score(documents(spark, {})).select("score").isEmpty()


@pytest.mark.parametrize("train", TRAINERS)
@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0.5), ([(1, 1, 1), (2, 1, 1)], 0.75)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, train, labels, expected):
    corpus = documents(spark, {1: "ka lo", 2: "mi ren", 3: "tu"})
    scored = (
        train(corpus, spark.createDataFrame(labels, LABEL_SCHEMA))
        .score(corpus)
        .collect()
    )
    assert [row.score for row in scored] == pytest.approx([expected] * 3)


def test_language_model_probabilities_sum_to_one(models):
    in_memory = models[1].in_memory
    symbols = np.arange(len(in_memory.symbols))
    for context in symbols:
        probabilities = in_memory.probabilities(context << 32 | symbols)
        assert probabilities.min() > 0 and probabilities.sum(axis=1) == pytest.approx(
            [1, 1]
        )


def test_join_based_scoring_matches_broadcast_scoring(spark, models):
    rng = random.Random(12)
    corpus = documents(
        spark, {n: example(rng, n % 5, n % 2, ["", "ish"]) for n in range(100)}
    )
    broadcast_scores, join_scores = (
        model.score(corpus).orderBy("doc_id").toPandas().score for model in models[1:]
    )
    assert models[1].in_memory is not None and models[2].in_memory is None
    np.testing.assert_allclose(join_scores, broadcast_scores, atol=1e-6)


def test_slicing_batching_and_frequent_words_preserve_scores(
    spark, labelled, models, monkeypatch, tmp_path
):
    monkeypatch.setattr(toxicity, "SLICE_WORDS", 20_000)
    monkeypatch.setattr(weight_sums, "TURN_BYTES", 500_000)
    monkeypatch.setattr(weight_sums, "SHARD_ROWS", 5_000)
    train_toxicity_model(*labelled, broadcast_rows=30).save(spark, str(tmp_path))
    sliced_model = toxicity.ToxicityModel.load(spark, str(tmp_path), broadcast_rows=30)
    rng = random.Random(15)
    texts = {n: example(rng, n % 5, n % 2, ["", "ish"]) for n in range(100)}
    corpus = documents(spark, texts | {100: "grobxish", 101: "q", 102: None})
    expected, actual = (
        model.score(corpus).orderBy("doc_id").toPandas()
        for model in (models[1], sliced_model)
    )
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-6)


def test_join_based_scoring_shuffles_few_rows_per_document(spark, models):
    rng = random.Random(16)
    corpus = documents(spark, {n: generate_text(rng, 2_000) for n in range(50)})
    with stages_run(spark) as stages:
        assert len(models[2].score(corpus).select("doc_id", "score").collect()) == 50
    assert sum(stage.shuffled_rows for stage in stages) < 1_000


def test_more_shards_do_not_add_shuffle_rows_per_document(spark, models, monkeypatch):
    rng = random.Random(17)
    corpus = documents(
        spark, {n: generate_text(rng, 100) for n in range(2_000)}
    ).coalesce(2)
    scores, shuffled_rows = [], []
    for shard_rows in (10**9, models[2].tables.bigrams.count() // 12):
        monkeypatch.setattr(weight_sums, "SHARD_ROWS", shard_rows)
        with stages_run(spark) as stages:
            scores.append(
                dict(models[2].score(corpus).select("doc_id", "score").collect())
            )
        shuffled_rows.append(sum(stage.shuffled_rows for stage in stages))
    assert scores[1] == scores[0] and shuffled_rows[1] < shuffled_rows[0] + 2_000


def test_block_size_and_frequent_bigrams_preserve_scores(spark, models, monkeypatch):
    rng = random.Random(18)
    texts = {
        n: example(rng, n % 5, n % 2, ["", "ish"]) * (n % 20 > 8) for n in range(100)
    }
    corpus = documents(spark, texts).coalesce(1)
    baseline = models[2]
    expected = dict(baseline.score(corpus).select("doc_id", "score").collect())
    monkeypatch.setattr(weight_sums, "BLOCK_KEYS", 300)
    monkeypatch.setattr(weight_sums, "BLOCK_TEXTS", 4)
    assert 0 < baseline.tables.frequent_bigrams(3_000).count() <= 3_000
    for tables in (
        baseline.tables,
        baseline.tables._replace(bigrams=baseline.tables.bigrams.drop("n")),
    ):
        model = replace(
            baseline, tables=tables, frequent=toxicity.FrequentNgrams.of(tables, 3_000)
        )
        assert dict(model.score(corpus).select("doc_id", "score").collect()) == expected


def test_training_shuffles_far_fewer_rows_than_distinct_bigrams(spark):
    rng = random.Random(21)
    corpus = documents(spark, {n: generate_text(rng, 4_000) for n in range(100)})
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(100)], LABEL_SCHEMA)
    with stages_run(spark) as stages:
        model = train_toxicity_model(corpus, labels)
    tokenized_texts = [["", *row.text.split()] for row in corpus.collect()]
    bigrams = {pair for words in tokenized_texts for pair in zip(words, words[1:])}
    assert model.tables.bigrams.count() == len(bigrams)
    assert sum(stage.shuffled_rows for stage in stages) < len(bigrams) / 2


def test_corpus_scoring_reads_and_writes_fewer_rows_than_bigrams(spark):
    rng = random.Random(22)
    corpus = documents(spark, {n: generate_text(rng, 8_000) for n in range(100)})
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(100)], LABEL_SCHEMA)
    with stages_run(spark) as stages:
        model = train_toxicity_model(
            corpus, labels, broadcast_rows=1_000, rate_corpus=True
        )
        assert len(model.score(corpus).select("doc_id", "score").collect()) == 100
    num_bigrams = model.tables.bigrams.count()
    assert 0 < sum(stage.written_rows for stage in stages) < num_bigrams / 4
    assert 0 < sum(stage.read_rows for stage in stages) < num_bigrams / 2


def test_bigram_packing_and_batching_preserve_scores_of_unsaved_model(
    spark, labelled, models, monkeypatch
):
    monkeypatch.setattr(toxicity, "WORD_SHARD_BYTES", 20_000)
    monkeypatch.setattr(kneser_ney, "PACK_BIGRAMS", 7)
    monkeypatch.setattr(weight_sums, "TURN_BYTES", 1_000)
    packed_model = train_toxicity_model(*labelled, broadcast_rows=300)
    rng = random.Random(23)
    texts = {n: example(rng, n % 5, n % 2, ["", "ish"]) for n in range(100)}
    corpus = documents(spark, texts | {100: "grobxish", 101: "q", 102: None})
    expected, actual = (
        model.score(corpus).orderBy("doc_id").toPandas()
        for model in (models[1], packed_model)
    )
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-6)


def test_shard_retains_words_that_only_occur_at_end_of_text(spark, monkeypatch):
    monkeypatch.setattr(bigram_shards, "SHARD_WORDS", 1)
    corpus = documents(spark, {n: f"ka {n}" for n in range(10)})
    labels = spark.createDataFrame([(n, 1, n % 2) for n in range(10)], LABEL_SCHEMA)
    model = train_toxicity_model(corpus, labels)
    assert model.tables.symbols.where("continued = 1").count() == 11
    assert all(
        (row.score > 0.5) == row.doc_id % 2 for row in model.score(corpus).collect()
    )


def test_tokenizer_lowercases_and_keeps_alphanumeric_and_non_ascii_bytes():
    text = b"".join(b"x%cY " % byte for byte in range(256))
    words = (
        toxicity._tokenize(TextBuffer(text, np.array([0, len(text)])))
        .values()
        .to_pylist()
    )
    assert words == re.findall(rb"[0-9a-z\x80-\xff]+", text.lower())


@pytest.mark.parametrize("common_above", [0, 20, 10**9], ids=["all", "some", "none"])
def test_sharding_and_hot_key_salting_preserve_scores(
    spark, labelled, models, monkeypatch, common_above
):
    monkeypatch.setattr(toxicity, "SLICE_WORDS", 20_000)
    monkeypatch.setattr(bigram_shards, "SHARD_WORDS", 3_000)
    monkeypatch.setattr(bigram_shards, "HOT_KEYS", 10**9)
    monkeypatch.setattr(bigram_shards, "ROWS_PER_SALT", common_above)
    model_pair = models[1], train_toxicity_model(*labelled)
    expected, actual = (
        model.score(labelled[0]).orderBy("doc_id").toPandas() for model in model_pair
    )
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-9)


def test_precomputed_corpus_scores_are_reused_and_match_recomputed_scores(
    spark, labelled, models
):
    train_df, labels = labelled
    unlabelled = [
        (None, "ka grobx"),
        (400, "ka lo"),
        (400, "ka lo"),
        (400, "zanfy"),
        (401, "?"),
    ]
    corpus = with_clashes(
        train_df.union(train_df).union(documents(spark, unlabelled)), "score"
    )
    model = train_toxicity_model(corpus, labels, broadcast_rows=0, rate_corpus=True)

    def get_scores(scored_df):
        return [
            row.score
            for row in collect_and_check_columns(scored_df.orderBy("doc_id", "text"))
        ]

    assert model.calibration == pytest.approx(models[2].calibration)
    without_tables = replace(model, tables=None)
    assert get_scores(without_tables.score(corpus)) == pytest.approx(
        get_scores(models[2].score(corpus))
    )
    unseen_df = with_clashes(documents(spark, {1: "pudgl mi", 2: "ren tu"}))
    assert get_scores(model.score(unseen_df)) == pytest.approx(
        get_scores(models[2].score(unseen_df))
    )


@pytest.mark.parametrize("which", [0, 1])
def test_save_and_load_preserve_scores(spark, labelled, models, tmp_path, which):
    model, (corpus, _) = models[which], labelled
    model.save(spark, str(tmp_path))
    model_pair = model, type(model).load(spark, str(tmp_path))
    before, after = (m.score(corpus).orderBy("doc_id").collect() for m in model_pair)
    assert after == before


def test_stratified_sample_respects_count_and_size_limits(spark):
    examples = documents(spark, {n: f"{n:09} " for n in range(50)}).selectExpr(
        "text", "1 AS label"
    )
    assert len(quality._stratified_sample(examples, 20, 10**6)[0]) == 20
    assert len(quality._stratified_sample(examples, 20, 75)[0]) == 7


def test_learns_minority_class_from_small_sample(spark):
    rng = random.Random(14)
    texts = {
        n: generate_text(rng, 30) + " BUY NOW!!" * (9 * (n < 4)) for n in range(600)
    }
    labels = spark.createDataFrame([(n, int(n >= 4), 0) for n in texts], LABEL_SCHEMA)
    model = train_quality_model(documents(spark, texts), labels, max_examples=12)
    rejected = model.score(documents(spark, texts)).where("score < 0.7").collect()
    assert model.knows_both_labels and {row.doc_id for row in rejected} == {0, 1, 2, 3}


def test_stratified_sample_skips_long_texts_but_keeps_every_class(spark):
    rows = [(f"{n:09} " * (1 if n < 5 else 20), int(n < 49)) for n in range(50)]
    _, labels = quality._stratified_sample(
        spark.createDataFrame(rows, "text string, label int"), 20, 75
    )
    assert sorted(labels) == [0, 1, 1, 1, 1, 1]


def test_quality_training_collects_only_the_model_to_the_driver(spark):
    rng = random.Random(20)
    corpus = documents(spark, {n: generate_text(rng, 2_000) for n in range(200)})
    labels = spark.createDataFrame([(n, n % 2, 0) for n in range(200)], LABEL_SCHEMA)
    with stages_run(spark) as stages:
        tracemalloc.start()
        try:
            hyperplane = train_quality_model(corpus, labels).plane
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
    model_bytes = hyperplane.ratios.nbytes + hyperplane.weights.nbytes
    assert peak_bytes < 3 * model_bytes
    assert sum(stage.result_bytes for stage in stages) < model_bytes + 2**20


def test_coordinate_descent_separates_classes_with_unit_margin():
    rows = [np.array([1, 3]), np.array([1, 4]), np.array([2, 3])]
    labels = np.array([1, 1, 0])
    counts = np.zeros((2, quality.FEATURES), int)
    for feature_ids, label in zip(rows, labels):
        counts[label, feature_ids] += 1
    hyperplane = quality._fit_svm(rows, labels, counts, cost=100)
    margins = hyperplane.margins(
        quality._Features(np.concatenate(rows), np.array([0, 2, 4, 6]))
    )
    assert (margins * (2 * labels - 1)).min() == pytest.approx(1, abs=0.06)


def test_calibration_recovers_a_logistic_curve():
    rng = np.random.default_rng(1)
    margins = rng.normal(size=20_000)
    labels = (rng.random(len(margins)) < sigmoid(3 * margins - 1)).astype(int)
    assert Calibration.fit(margins, labels) == pytest.approx((3, -1), abs=0.15)
