"""Tests comparing phrase and proximity search with a brute-force scan."""

import random
from collections import Counter, defaultdict

from farelake.llm import positional_index
from farelake.llm.decontamination import benchmark_overlap
from farelake.llm.positional_index import PositionalIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)

ITEM_SCHEMA = "item_id long, text string"


def test_hits_match_brute_force_across_segments_and_item_blocks(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(positional_index, "PHRASE_BLOCK_BYTES", 900)
    monkeypatch.setattr(positional_index, "_CANDIDATES_AT_ONCE", 50)
    rng = random.Random(7)
    items = [
        (item_id, generate_text(rng, rng.choice([3, 12, 13, 14, 40])))
        for item_id in range(5, 25)
    ]
    texts = {}
    for doc_id in range(120):
        excerpts = [
            rng.choice(items)[1].split()[rng.randrange(3) :] for _ in range(doc_id % 3)
        ]
        parts = [
            generate_text(rng, rng.randrange(300)),
            *(",_".join(words).title() for words in excerpts),
        ]
        texts[doc_id] = " ".join(parts)
    items += [
        (None, "without id"),
        (7, "same id"),
        (30, None),
        (31, "?!"),
        (32, "a " * 20),
    ]
    edge_cases = [
        None,
        "",
        "same",
        "id",
        "Without-ID, same id",
        "a " * 12,
        "a " * 30_000,
    ]
    texts |= dict(enumerate(edge_cases, 200))

    docs_df = documents(spark, texts)
    path = str(tmp_path / "index")
    PositionalIndex.build(docs_df.orderBy("doc_id"), path, segment_bytes=9_000)
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    rows = benchmark_overlap(
        docs_df, benchmark_df, index=PositionalIndex.open(spark, path)
    ).collect()
    actual = {row.doc_id: (row.n_words, row.n_hit, row.item_ids) for row in rows}
    assert actual == brute_force.benchmark_hits(texts, items, 13)
    assert all(row.contaminated == (0 < row.n_hit >= row.n_words / 20) for row in rows)


def test_proximity_search_respects_word_order_and_slop(spark):
    rng, phrase, slop = random.Random(8), "abac", 2
    texts = {doc_id: "".join(rng.choices("aabbcd", k=25)) for doc_id in range(150)}
    expected = defaultdict(set)
    for doc_id, text in texts.items():
        for start in (start for start, word in enumerate(text) if word == phrase[0]):
            window = iter(
                enumerate(text[start : start + len(phrase) + slop], start + 1)
            )
            ends = [
                next((end for end, word in window if word == term), 0)
                for term in phrase
            ]
            if ends[-1]:
                expected[doc_id, ends[-1] - start == len(phrase)].update(
                    range(start, ends[-1])
                )

    index = PositionalIndex.build(
        documents(spark, {n: " ".join(t) for n, t in texts.items()})
    )
    actual = defaultdict(set)
    for row in index.search(
        spark.createDataFrame([(1, "a b a c")], ITEM_SCHEMA), 13, slop
    ).collect():
        actual[row.doc_id, row.exact].update(range(row.start, row.end))
    assert actual == expected and {exact for _, exact in actual} == {True, False}


def test_threshold_with_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(None, "leak"), *((1, "leak" + " x" * count) for count in (19, 19, 20))]
    docs_df = with_clashes(documents(spark, rows), "hits", "n_words")
    result_df = benchmark_overlap(
        docs_df, with_clashes(spark.createDataFrame([(1, "leak")], ITEM_SCHEMA))
    )
    actual = Counter(
        (row.doc_id, row.n_hit, row.contaminated)
        for row in collect_and_check_columns(result_df)
    )
    assert actual == {(None, 1, True): 1, (1, 1, True): 2, (1, 1, False): 1}


def test_empty_corpus_or_benchmark(spark):
    benchmark_df = spark.createDataFrame([(1, "leak")], ITEM_SCHEMA)
    assert (
        benchmark_overlap(documents(spark, {}), benchmark_df)
        .select("contaminated")
        .isEmpty()
    )
    result_df = benchmark_overlap(
        documents(spark, {1: "leak", 2: None}), benchmark_df.limit(0)
    )
    assert [(row.n_hit, row.contaminated) for row in result_df.collect()] == [
        (0, False)
    ] * 2
