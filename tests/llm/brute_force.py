"""Brute-force reference implementations of the corpus operators, over texts keyed by ID."""

from __future__ import annotations

import re
import string
from collections import Counter, defaultdict
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

import numpy as np

Corpus = dict[int, str | None]

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def deduplicate_lines(corpus: Corpus) -> dict[int, list[str]]:
    first_doc_ids, deduplicated = {}, {}
    for doc_id in sorted(corpus):
        lines = (corpus[doc_id] or "").split("\n")
        keyed_lines = [(line, lower(line).strip(" \t\n\v\f\r")) for line in lines]
        deduplicated[doc_id] = [
            line
            for line, key in keyed_lines
            if len(key) < 10 or first_doc_ids.setdefault(key, doc_id) == doc_id
        ]
    return deduplicated


def find_duplicate_spans(
    corpus: Corpus, window: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id in sorted(corpus):
        data = (corpus[doc_id] or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        spans[doc_id] = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
    return spans


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    component_by_node = {node: {node} for node in nodes}
    for left, right in edges:
        if component_by_node[left] is not component_by_node[right]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}


def word_ngrams(words: list[str], size: int) -> set[tuple[str, ...]]:
    starts = range(max(len(words) - size + 1, bool(words)))
    return {tuple(words[start : start + size]) for start in starts}


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    return word_ngrams(re.findall(r"[^\x20\x09-\x0D]+", lower(text)), size)


def shingle_components(corpus: Corpus, size: int, threshold: str) -> dict[int, int]:
    shingle_sets = {doc_id: shingles(text, size) for doc_id, text in corpus.items()}
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    numerator, denominator = Fraction(threshold).as_integer_ratio()
    edges = [
        (left, right)
        for (left, right), overlap in overlaps.items()
        if overlap * denominator
        >= numerator * (len(shingle_sets[left]) + len(shingle_sets[right]) - overlap)
    ]
    return components(corpus, edges)


def find_cosine_pairs(
    vectors: dict[int, list[float]], threshold: float
) -> list[tuple[int, int]]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
    return [(ids[left], ids[right]) for left, right in np.argwhere(is_similar)]


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def benchmark_hits(
    corpus: Corpus, items: list[tuple[object, str | None]], ngram_size: int
) -> dict[int, tuple[int, int, list[str]]]:
    """Return each document's word count, matched word count and matching benchmark item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in word_ngrams(tokenize_words(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in item_ids_by_ngram}
    results = {}
    for doc_id, text in corpus.items():
        words = tokenize_words(text)
        matched_positions = set()
        matched_ids = set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + size])):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ids - {None}
        results[doc_id] = (
            len(words),
            len(matched_positions),
            sorted(map(str, matched_ids)),
        )
    return results


def personal_data(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return sum(digits[::-2] + doubled) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def secrets(text: str | None) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
    findings = [
        ("assign", match)
        for match in re.finditer(assign_pattern, lower(text))
        if len(match[2]) >= 8
    ]
    for kind, pattern, min_length in (
        ("access", "AKIA[A-Z0-9]+", 16),
        ("hex", "[0-9a-f]+", 32),
    ):
        matches = re.finditer(pattern, text or "")
        findings += [(kind, match) for match in matches if len(match[0]) >= min_length]
    return sorted(
        ((kind, *match.span()) for kind, match in findings), key=lambda span: span[1]
    )


def count_best_fit_bins(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min(
            (free for free in free_space if free >= length), default=capacity
        )
        if best_fit < capacity:
            free_space.remove(best_fit)
        free_space.append(best_fit - length)
    return len(free_space)


def count_optimal_bins(
    lengths: list[int], capacity: int, free_space: tuple[int, ...] = ()
) -> int:
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    placements = [
        (*free_space[:i], free - first, *free_space[i + 1 :])
        for i, free in enumerate(free_space)
    ]
    feasible = [placement for placement in placements if min(placement) >= 0] + [
        (*free_space, capacity - first)
    ]
    return min(count_optimal_bins(rest, capacity, placement) for placement in feasible)
