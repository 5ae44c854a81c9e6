"""Tests comparing MinHash near-duplicate clusters with exact all-pairs Jaccard similarity."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farelake.llm import minhash_dedup
from farelake.llm.arrays import TextBuffer, lists_to_matrix
from farelake.llm.minhash_dedup import near_duplicates
from farelake.llm.odd_sketches import Sketcher, estimate_jaccard
from tests.llm import brute_force
from tests.llm.corpora import (
    collect_and_check_columns,
    documents,
    generate_text,
    with_clashes,
)


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"w{rng.random()}"
    return " ".join(words)


def corpus():
    """Build a near-threshold cluster, a chain of edits, exact threshold ties and edge cases."""
    rng = random.Random(4)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 100)]
    long_text = generate_text(rng, 40_000)
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    tokens = [f"t{i}" for i in range(22)]
    texts = [
        apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(120)
    ] + chain
    texts += [" ".join(tokens), " ".join(tokens[:19]), " ".join(tokens[4:])]
    texts += [
        None,
        "",
        " \t\n",
        " ",
        "one",
        "ONE\n",
        "one two",
        "É",
        "é",
        "a " * 50,
        "a " * 9,
    ]
    texts += [long_text, apply_random_edits(rng, long_text, 50)]
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("size", "threshold", "slice_documents"),
    [(3, "0.85", 512), (3, "0.85", 8), (5, "0.8", 16)],
)
def test_components_match_brute_force_across_tile_sizes(
    spark, size, threshold, slice_documents
):
    texts = corpus()
    rows = near_duplicates(
        documents(spark, texts), size, float(threshold), slice_documents=slice_documents
    ).collect()
    expected = brute_force.shingle_components(texts, size, threshold)
    assert {row.doc_id: row.component_id for row in rows} == expected
    assert all(
        row.n_shingles == len(brute_force.shingles(row.text, size)) for row in rows
    )
    assert {row.doc_id for row in rows if row.kept} == set(expected.values())


def test_large_near_duplicate_cluster_uses_few_tiles_per_document(spark, monkeypatch):
    rng = random.Random(5)
    assignment_counts = []
    original = minhash_dedup._confirmed_links

    def confirmed_links_spy(sketcher, candidates, tiles):
        assignment_counts.append(tiles.count())
        return original(sketcher, candidates, tiles)

    monkeypatch.setattr(minhash_dedup, "_confirmed_links", confirmed_links_spy)
    base = generate_text(rng, 200)
    docs_df = documents(
        spark, {doc_id: apply_random_edits(rng, base, 1) for doc_id in range(2000)}
    )
    assert near_duplicates(docs_df, slice_documents=32).filter("kept").count() == 1
    assert sum(assignment_counts) <= 4 * 2000


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    rng = random.Random(6)
    base = generate_text(rng, 600)
    texts = [base, *(apply_random_edits(rng, base, n_edits) for n_edits in range(30))]
    *_, parity = Sketcher.tuned(3, 0.85, 1e-5).sketch(TextBuffer.of(pa.array(texts)))
    bitmaps = lists_to_matrix(parity).view(np.uint64)
    estimates = estimate_jaccard(np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1))
    shingles = [brute_force.shingles(text, 3) for text in texts]
    errors = np.abs(
        estimates - [len(s & shingles[0]) / len(s | shingles[0]) for s in shingles]
    )
    assert errors.mean() < 0.02 and errors.max() < 0.08


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, "c"), (3, "c")]
    result_df = near_duplicates(
        with_clashes(documents(spark, rows), "kept", "component_id")
    )
    actual = Counter(
        (row.doc_id, row.component_id, row.kept)
        for row in collect_and_check_columns(result_df)
    )
    assert actual == {
        (None, None, True): 1,
        (1, 1, True): 2,
        (2, 1, False): 2,
        (3, 1, False): 1,
    }


def test_empty_input(spark):
    assert near_duplicates(documents(spark, {})).select("kept").isEmpty()
