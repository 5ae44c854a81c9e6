"""Tests for line deduplication (against brute force) and its Bloom filter false positive rate."""

import random
from collections import Counter

import pytest

from farelake.llm import line_dedup
from farelake.llm.frames import select_keyed_texts
from farelake.llm.line_dedup import drop_repeated_lines
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)


def corpus():
    rng = random.Random(1)
    edge_cases = [
        "",
        " ",
        "too short",
        "ten chars!",
        "é" * 10,
        "é" * 9,
        "É" * 10,
        "x" * 50_000,
    ]
    edge_cases += ["\x0b TEN Chars!\r", "\xa0ten chars!", "ten  chars!"]
    line_pool = edge_cases + [generate_text(rng, 4) for _ in range(600)]
    texts = {
        doc_id: "\n".join(
            [*rng.choices(line_pool, k=rng.randrange(4)), "a line that all share"]
        )
        for doc_id in rng.sample(range(-1000, 1000), 400)
    }
    return texts | {
        -2000: "said twice here\nsaid twice here",
        2000: None,
        2001: "",
        2002: "\n",
    }


@pytest.mark.parametrize(
    ("broadcast_words", "keys_per_word"),
    [(10**6, 4), (0, 4), (10**6, 500)],
    ids=["broadcast", "joined", "saturated"],
)
def test_matches_brute_force_across_bloom_filter_configs(
    spark, monkeypatch, broadcast_words, keys_per_word
):
    monkeypatch.setattr(line_dedup, "KEYS_PER_WORD", keys_per_word)
    texts = corpus()
    rows = drop_repeated_lines(
        documents(spark, texts), broadcast_words=broadcast_words
    ).collect()
    expected = brute_force.deduplicate_lines(texts)
    assert {row.doc_id: row.kept_text for row in rows} == {
        doc_id: "\n".join(lines) for doc_id, lines in expected.items()
    }
    assert all(
        row.n_lines - len(row.dropped_lines) == len(expected[row.doc_id])
        for row in rows
    )


def test_bloom_filter_has_few_false_positives(spark, set_conf):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    texts = {
        n: f"unique line {n}\nshared line {n // 2 if n < 200 else n}"
        for n in range(3000)
    }
    candidates_df = line_dedup._find_candidate_lines(
        select_keyed_texts(documents(spark, texts)), 10, 10**6
    )
    assert 200 <= candidates_df.count() < 200 + 60


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    line = "the very same line"
    rows = [(None, line), (1, line), (1, line), (2, line), (2, f"another one\n{line}")]
    result_df = drop_repeated_lines(
        with_clashes(documents(spark, rows), "kept_text", "dropped_lines")
    )
    actual = Counter(
        (row.doc_id, row.kept_text) for row in collect_and_check_columns(result_df)
    )
    assert actual == Counter([*rows[:3], (2, ""), (2, "another one")])


def test_empty_input(spark):
    assert drop_repeated_lines(documents(spark, {})).select("kept_text").isEmpty()
