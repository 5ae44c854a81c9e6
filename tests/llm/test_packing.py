"""Tests for tokenizer parity, bin packing (against exhaustive search) and packing round trips."""

import os
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from farelake.llm import packing, tokenizing
from farelake.llm.arrays import TextBuffer
from farelake.llm.packing import (
    best_fit_decreasing,
    lower_bound,
    pack_documents,
    assign_sequences,
)
from farelake.llm.tokenizing import Encoder
from tests.llm import brute_force
from tests.llm.corpora import documents, generate_text, with_clashes

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\r",
    "\x1c",
    "\x85",
    "\xa0",
    " ",
    " ",
    " ",
    "　",
]
TEXT_FRAGMENTS += [
    "a",
    "Word",
    "é",
    "7",
    "'s",
    "'",
    "ll",
    ".",
    "!?",
    "\x00",
    "\U0001f695",
    "<|endoftext|>",
]


def make_tokenizer_and_encoder(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer, Encoder(tokenizer_json)


def assert_encodings_match(tokenizer, encoder, texts):
    ids, offsets = encoder.encode(TextBuffer.of(pa.array(texts, pa.binary())))
    decoded = (text.decode(errors="replace") for text in texts)
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in decoded
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", [packing.DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_cached_chunk_encoding_matches_full_text_encoding(name):
    rng, (tokenizer, encoder) = random.Random(15), make_tokenizer_and_encoder(name)
    for _ in range(30):
        texts = [
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(200)
        ]
        assert_encodings_match(tokenizer, encoder, [text.encode() for text in texts])


def test_token_ids_match_with_invalid_utf8_small_batches_and_cache_eviction(
    monkeypatch,
):
    monkeypatch.setattr(tokenizing, "REMEMBERED_CHUNKS", 500)
    monkeypatch.setattr(tokenizing, "_BYTES_PER_CALL", 20)
    rng = random.Random(16)
    tokenizer_and_encoder = make_tokenizer_and_encoder(packing.DEFAULT_TOKENIZER)
    # The invalid UTF-8 sequences are synthetic test data.
    parts = [
        *(part.encode() for part in TEXT_FRAGMENTS),
        b"\xff",
        b"\xc3",
        b"\xe2\x80",
        b"\xa9",
    ]
    for count in (0, 200, 200, 1, 200, 200):
        texts = [
            b"".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(count)
        ]
        assert_encodings_match(*tokenizer_and_encoder, [*texts, b""])


@pytest.mark.parametrize("suffix", ["", "</w>"])
def test_falls_back_to_full_text_encoding_when_tokens_do_not_match_input_bytes(suffix):
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet()) if suffix else ["a", "b"]
    tokens = dict.fromkeys([*alphabet, *(char + suffix for char in alphabet)])
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    tokenizer = Tokenizer(models.BPE(vocabulary, [], end_of_word_suffix=suffix))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    assert_encodings_match(
        tokenizer, Encoder(tokenizer.to_str()), [b"a cab, b", b"", b"ba c a"]
    )


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.integers(1, 12), max_size=7), st.integers(12, 13))
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(lengths, capacity):
    sizes = np.array(lengths, int)
    n_bins = np.sum(best_fit_decreasing(sizes, capacity)[1] == 0)
    bound = lower_bound(*np.unique(sizes, return_counts=True), capacity)
    assert n_bins == brute_force.count_best_fit_bins(lengths, capacity)
    assert (
        sum(lengths) / capacity
        <= bound
        <= brute_force.count_optimal_bins(lengths, capacity)
        <= n_bins
    )


@pytest.mark.parametrize(("lengths", "bound"), [([51], 30), ([34], 15), ([70, 31], 40)])
def test_lower_bound_is_tighter_than_total_length_bound(lengths, bound):
    assert lower_bound(np.array(lengths), np.full(len(lengths), 30), 100) == bound


def assert_contiguous(assignments, capacity):
    """Assert (sequence, offset, length) triples are contiguous and fit; return the sequence count."""
    next_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(assignments):
        assert offset == next_offsets[sequence_id] <= capacity - length
        next_offsets[sequence_id] += length
    return len(next_offsets)


def test_cross_partition_exchanges_close_most_of_the_optimality_gap(spark):
    lengths = np.random.default_rng(1).integers(1, 101, 4000)
    pieces_df = spark.createDataFrame(
        enumerate(lengths.tolist()), "key long, length long"
    )
    counts = []
    for n_exchanges in (0, 3):
        assignments = assign_sequences(
            pieces_df, 100, n_exchanges, partition_pieces=100
        ).collect()
        assert sorted(row.key for row in assignments) == list(range(4000))
        counts.append(
            assert_contiguous(
                [(*row[1:], lengths[row.key]) for row in assignments], 100
            )
        )
    bound = lower_bound(*np.unique(lengths, return_counts=True), 100)
    assert 0 <= counts[1] - bound < 0.5 * (counts[0] - bound)


def test_packing_round_trips_every_row(spark):
    rng, (tokenizer, _) = random.Random(16), make_tokenizer_and_encoder(
        packing.DEFAULT_TOKENIZER
    )
    texts = [generate_text(rng, rng.randrange(40)) for _ in range(80)] + [
        None,
        "",
        generate_text(rng, 20_000),
    ]
    texts += ["a" + " a" * count for count in (61, 62, 63, 126)]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id"), (0, texts[0])]
    packed = pack_documents(
        with_clashes(documents(spark, rows), "length", "piece"), capacity=64
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2)
        spans = pairwise([0, *range((len(ids) - 1) % 64 + 1, len(ids) + 1, 64)])
        expected.update(
            (doc_id, n, start, ids[start:end]) for n, (start, end) in enumerate(spans)
        )
    sequence_rows = packed.sequences().collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4") for row in sequence_rows
    }
    pieces = packed.pieces.collect()
    assert expected == Counter(
        (*row[:3], tuple(sequences[row.sequence_id][row.offset :][: row.length]))
        for row in pieces
    )
    count = assert_contiguous(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 64
    )
    certificate = packed.certificate().first()
    assert (
        certificate.lower_bound
        <= certificate.sequences
        == count
        <= certificate.lower_bound + 1
    )


def test_empty_input(spark):
    packed = pack_documents(documents(spark, {}))
    assert packed.sequences().isEmpty() and tuple(packed.certificate().first()) == (
        0,
        0,
    )
