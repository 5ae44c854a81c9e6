"""Shingle sets, MinHash LSH bands, and odd sketches of the MinHash samples.

An odd sketch flips one bit per sample. Samples shared by two sets cancel out when the sketches are
XORed, so a few bytes give an accurate estimate of a small symmetric difference (Mitzenmacher, Pagh
and Pham, "Efficient estimation for high similarities using odd sketches", 2014).
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import xxhash

from farelake.llm import arrays
from farelake.llm.arrays import ODD_MULTIPLIER, TextBuffer, mix64

SAMPLES = 256
SKETCH_BITS = 1024
SKETCH_COLUMNS = (
    "n_shingles long, digest binary, buckets array<long>, parity array<long>"
)

_WORD_BYTES = arrays.build_byte_class_table(rb"[^\x20\x09-\x0D]")
_SAMPLE_NUMBERS = np.arange(1, SAMPLES + 1, dtype=np.uint64)
# Multiplying well-mixed hashes by an odd number permutes them.
_PERMUTATIONS = mix64(_SAMPLE_NUMBERS).astype(np.uint32) | 1


@dataclass(frozen=True)
class Sketcher:
    """Computes text sketches and applies similarity thresholds to sketches and shingle sets."""

    shingle_words: int
    threshold: Fraction
    band_samples: int
    min_estimate: float

    @classmethod
    def tuned(cls, shingle_words: int, threshold: float, miss_rate: float) -> Sketcher:
        """Create a sketcher with the strictest band size and sketch cutoff ``miss_rate`` allows.

        Each stage has a false negative rate of at most ``miss_rate / 2`` at the threshold.
        """
        if shingle_words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie in (0, 1]"
            )
        band_samples = max(
            size
            for size in range(1, SAMPLES + 1)
            if size == 1 or (1 - threshold**size) ** (SAMPLES // size) <= miss_rate / 2
        )
        binomial_pmf = (
            math.comb(SAMPLES, count)
            * (1 - threshold) ** count
            * threshold ** (SAMPLES - count)
            for count in range(SAMPLES + 1)
        )
        max_mismatches = sum(
            cdf < 1 - miss_rate / 2 for cdf in accumulate(binomial_pmf)
        )
        # A mismatched sample sets at most two bits, so this bound holds regardless of collisions.
        min_estimate = float(estimate_jaccard(np.array(2 * max_mismatches)))
        rational_threshold = Fraction(threshold).limit_denominator(10**6)
        return cls(shingle_words, rational_threshold, band_samples, min_estimate)

    def shingle_sets(self, texts: TextBuffer) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        tokens = texts.lower().tokens(_WORD_BYTES)
        lengths = np.diff(tokens.bounds)
        padding = self.shingle_words - 1
        # Zero-pad each text so that one with too few words still produces a shingle.
        starts = tokens.bounds + padding * np.arange(len(tokens.bounds))
        word_hashes = np.zeros(starts[-1] + padding, np.uint64)
        word_hashes[arrays.concat_ranges(starts[:-1], lengths)] = tokens.hashes()
        rolling_hashes = word_hashes[: starts[-1]]
        for shift in range(1, self.shingle_words):
            rolling_hashes = (
                rolling_hashes * ODD_MULTIPLIER
                + word_hashes[shift : shift + starts[-1]]
            )

        counts = np.maximum(lengths - padding, lengths > 0)
        shingles = mix64(rolling_hashes[arrays.concat_ranges(starts[:-1], counts)])
        offsets = arrays.lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = arrays.is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        distinct_indices = np.flatnonzero(is_first)
        return shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)

    def sketch(self, texts: TextBuffer) -> Sequence:
        """Compute :data:`SKETCH_COLUMNS` for each text; equal digests mean equal shingle sets."""
        shingles, offsets = self.shingle_sets(texts)
        sizes = np.diff(offsets)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets)
        ]

        hashes32 = shingles.astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((len(sizes), SAMPLES), np.uint64)
        min_hashes[sizes > 0] = np.column_stack(
            [np.minimum.reduceat(hashes32 * factor, starts) for factor in _PERMUTATIONS]
        )
        samples = mix64(_SAMPLE_NUMBERS << 32 | min_hashes)

        num_bands = SAMPLES // self.band_samples
        bands = samples[:, : num_bands * self.band_samples].reshape(
            len(sizes), num_bands, -1
        )
        buckets = bands.sum(axis=2).view(np.int64)
        flip_counts = np.zeros(len(sizes) * SKETCH_BITS, np.uint8)
        bit_indices = (
            samples.view(np.int64) % SKETCH_BITS
            + SKETCH_BITS * np.arange(len(sizes))[:, None]
        )
        np.add.at(flip_counts, bit_indices.ravel(), np.uint8(1))
        parity = np.packbits(flip_counts & 1).view(np.int64).reshape(len(sizes), -1)
        return (
            sizes,
            digests,
            arrays.matrix_to_lists(buckets),
            arrays.matrix_to_lists(parity),
        )

    def may_be_similar(self, parity: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs to verify, based on their odd sketches and set sizes."""
        distances = np.zeros((len(sizes), len(sizes)), np.uint16)
        for words in parity.view(np.uint64).T:
            distances += np.bitwise_count(words[:, None] ^ words)
        passes_cutoff = (
            estimate_jaccard(np.arange(SKETCH_BITS + 1)) >= self.min_estimate - 1e-9
        )
        passes_size_filter = self.is_similar(sizes[:, None], sizes)
        return passes_cutoff.take(distances) & passes_size_filter & passes_size_filter.T

    def is_similar(
        self, intersection_sizes: np.ndarray, union_sizes: np.ndarray
    ) -> np.ndarray:
        """Check Jaccard similarity against the threshold, using integers to avoid rounding."""
        return (
            intersection_sizes * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )


def estimate_jaccard(distances: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarity from odd sketch Hamming distances; return 0 if saturated."""
    parity_bias = np.maximum(1 - 2 * distances / SKETCH_BITS, 1e-9)
    return np.maximum(1 + SKETCH_BITS / (4 * SAMPLES) * np.log(parity_bias), 0)
