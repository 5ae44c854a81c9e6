"""Tests comparing suffix arrays and substring deduplication with brute-force references."""

import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from farelake.llm import substring_dedup
from farelake.llm.substring_dedup import drop_repeated_passages
from farelake.llm.suffix_arrays import build_plcp_array, build_suffix_array
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from(b"\x00ab\xff"), max_size=60).map(bytes), st.integers(1, 5)
)
@example(generate_text(random.Random(1), 1500).encode(), 1)
def test_suffix_and_plcp_arrays_match_brute_force(pattern, repeats):
    data = pattern * repeats
    suffix_array = build_suffix_array(np.frombuffer(data, np.uint8))
    assert suffix_array.tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )
    lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in pairwise(suffix_array)
    ]
    assert (
        build_plcp_array(data, suffix_array)[suffix_array].tolist()
        == [0, *lcp][: len(data)]
    )


def corpus():
    rng = random.Random(2)
    boilerplate = generate_text(rng, 40)
    source_text = generate_text(rng, 400)
    texts = {}
    for doc_id in rng.sample(range(-500, 500), 150):
        start = rng.randrange(len(source_text))
        excerpt = source_text[start : start + rng.randrange(80, 130)]
        texts[doc_id] = (
            generate_text(rng, 9) + boilerplate + generate_text(rng, 5) + excerpt
        )
    passage = generate_text(rng, 50)
    edge_cases = [
        None,
        "",
        "a" * 99,
        "b" * 100,
        "c" * 101,
        "xy" * 3000,
        passage + passage,
        generate_text(rng, 30_000),
    ]
    return texts | dict(
        enumerate(
            [*edge_cases, passage[:60], passage[60:120], edge_cases[-1][60_000:70_000]],
            1000,
        )
    )


@pytest.mark.parametrize(
    ("min_bytes", "shard_bytes", "broadcast_anchors"),
    [(100, 2**21, 10**6), (100, 4000, 10**6), (100, 4000, 0), (5, 2**18, 10**6)],
)
def test_matches_brute_force_across_shard_configs(
    spark, monkeypatch, min_bytes, shard_bytes, broadcast_anchors
):
    monkeypatch.setattr(substring_dedup, "COMBINED_BYTES", 20_000)
    monkeypatch.setattr(substring_dedup, "BROADCAST_ANCHORS", broadcast_anchors)
    texts = corpus()
    rows = drop_repeated_passages(
        documents(spark, texts), min_bytes, shard_bytes
    ).collect()
    assert {
        row.doc_id: row.removed for row in rows
    } == brute_force.find_duplicate_spans(texts, min_bytes)
    for row in rows:
        expected_bytes = bytearray((row.text or "").encode())
        for start, end in reversed(row.removed):
            del expected_bytes[start:end]
        assert row.kept_bytes == expected_bytes


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = generate_text(random.Random(3), 40)
    rows = [
        (None, text),
        (1, text),
        (1, text),
        (2, text),
        (2, "short"),
        (2, f"!{text}"),
    ]
    result_df = drop_repeated_passages(
        with_clashes(documents(spark, rows), "removed", "kept_bytes")
    )
    actual = Counter(
        (row.doc_id, row.kept_bytes.decode())
        for row in collect_and_check_columns(result_df)
    )
    assert actual == Counter([*rows[:3], (2, ""), (2, "short"), (2, "!")])


def test_empty_input(spark):
    assert drop_repeated_passages(documents(spark, {})).select("kept_bytes").isEmpty()
