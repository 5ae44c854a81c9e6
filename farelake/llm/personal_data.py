"""PII detection using strict rules, extended by bootstrapping from the context of their matches.

Rule matches are the seeds. The tokens around each identifier-like string form its *patterns*,
giving a corpus-wide bipartite graph of patterns and *instances*. A pattern is trusted if most of
its instances are known to be of one kind. That label then propagates to its other instances, which
become seeds for the next iteration (Agichtein and Gravano, "Snowball", 2000).
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from itertools import count, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelake.llm.arrays import TextBuffer, binary_array
from farelake.llm.frames import (
    ROW_KEY,
    join_results,
    select_keyed_texts,
    map_texts,
    array_or_empty,
    salted_join,
)
from farelake.llm.scratch import scratch_space, materialize
from farelake.llm.spans import SPANS_TYPE, Span, coverage_mask

PII_KINDS = ("email", "ip", "card", "phone")
# When scoring a pattern, an unlabelled instance carries half the penalty of one of another kind.
UNKNOWN_WEIGHT = 0.5
CONTEXT_CHARS = 60

# Detection rules. Each is written to run in linear time on any input.
_EMAIL_LOCAL_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Candidate identifiers: an obfuscated email address such as "name [at] example.com", grouped
# digits, or any token containing a digit or at sign.
_IDENTIFIER = re.compile(
    r"""(?<![\w@+./-])(?:
        [\w.+-]++\x20?[\[(]at[\])]\x20?[\w-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[\w-]++)+
      | \+?(?:\([0-9]+\)|[0-9]++)(?:[\x20.-](?:\([0-9]+\)|[0-9]++)){1,7}(?![\w@])
      | (?=[\w+./-]*?[0-9@])[\w@+./-]+
    )""",
    re.VERBOSE,
)
_IDENTIFIER_PREFILTER = r"[0-9@]|[\[(]at[\])]"
_CONTEXT_TOKEN = re.compile(r"\w+|[^\w\s]")
_DIGITS = re.compile(r"[0-9]+")
_MENTIONS_SCHEMA = """doc_id long, variant long, start int, end int, rule string, instance string,
    patterns array<string>"""


@scratch_space()
def find_personal_data(
    documents: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.8,
    iterations: int | None = None,
) -> DataFrame:
    """Add ``spans``: rule matches (:func:`find_rule_spans`) and learnt matches, sorted by start.

    ``seeds`` (``instance``, ``kind``) can supply extra identifiers, including new kinds such as
    staff numbers. A pattern is trusted if it scores at least ``min_confidence``; by default it
    takes six known instances to label one more. A learnt instance is tagged across the corpus
    wherever no rule match overlaps it; ties go to the alphabetically last kind. Bootstrapping runs
    until no new instances are found, or for at most ``iterations`` rounds if given.

    Null and empty texts have no spans. Each row gets the spans of its own text regardless of its
    id, and duplicate texts add no evidence. Other columns are preserved, but an existing ``spans``
    column is replaced. Empty input gives empty output.
    """
    mentions = materialize(
        map_texts(select_keyed_texts(documents), _extract_mentions, _MENTIONS_SCHEMA)
    )
    rule_matches = mentions.filter("rule IS NOT NULL")
    unmatched = mentions.filter("rule IS NULL")
    all_seeds = rule_matches.select("instance", F.col("rule").alias("kind"))
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select(F.lower("instance"), "kind").dropna())
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    instances = bootstrap(edges, all_seeds, min_confidence, iterations)

    instance_labels = materialize(
        unmatched.groupBy("instance").count().join(instances, "instance")
    )
    learnt_matches = salted_join(
        unmatched.drop("patterns"), instance_labels, ["instance"], "count"
    )
    location_columns = [*ROW_KEY, "start", "end"]
    spans = rule_matches.selectExpr(
        *location_columns, "rule AS kind", "false AS learnt", "1d AS confidence"
    )
    spans = spans.union(
        learnt_matches.select(*location_columns, "kind", F.lit(True), "confidence")
    )
    sorted_spans = F.sort_array(
        F.collect_set(F.struct("start", F.struct(*Span._fields).alias("span")))
    )
    results = spans.groupBy(*ROW_KEY).agg(
        sorted_spans["span"].cast(SPANS_TYPE).alias("spans")
    )
    return join_results(documents, materialize(results, keep=True)).withColumn(
        "spans", array_or_empty("spans")
    )


def bootstrap(
    edges: DataFrame, seeds: DataFrame, min_confidence: float, iterations: int | None
) -> DataFrame:
    """Propagate seed labels over distinct (``pattern``, ``instance``) edges.

    Returns ``instance``, ``kind`` and ``confidence`` for the seeds and all discovered instances.
    """
    edges = materialize(edges)
    # A pattern with a single instance has no other instance to propagate a label to.
    patterns = materialize(
        edges.groupBy("pattern").agg(F.count("*").alias("size")).filter("size > 1")
    )
    edges = materialize(salted_join(edges, patterns, ["pattern"], "size"))
    degrees = materialize(edges.groupBy("instance").agg(F.count("*").alias("degree")))

    def with_degrees(instances: DataFrame) -> DataFrame:
        return materialize(instances.join(degrees, "instance", "left"))

    unique_seeds = seeds.groupBy("instance").agg(F.max("kind").alias("kind"))
    labelled = with_degrees(unique_seeds.withColumn("confidence", F.lit(1.0)))
    # Every iteration but the last adds an instance, so the loop terminates even without a limit.
    for _ in islice(count(), iterations):
        trusted_patterns = materialize(
            _score_patterns(edges, labelled).filter(F.col("trust") >= min_confidence)
        )
        # Noisy-OR: each trusted pattern is independent evidence for the instance's kind.
        confidence = -F.expm1(F.sum(F.log1p(-F.col("trust"))))
        discovered = with_degrees(
            salted_join(edges.drop("size"), trusted_patterns, ["pattern"], "size")
            .groupBy("instance", "kind")
            .agg(F.round(confidence, 9).alias("confidence"))
            .groupBy("instance")
            .agg(F.max(F.struct("confidence", "kind")).alias("best"))
            .join(labelled, "instance", "left_anti")
            .select("instance", "best.kind", "best.confidence")
        )
        if discovered.isEmpty():
            break
        labelled = labelled.union(discovered)
    return labelled.drop("degree")


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind that pass validation.

    An ``email`` has a dotted domain. An ``ip`` has four octets up to 255. A ``card`` has 16 to 19
    digits with a Luhn check digit. A ``phone`` starts with a plus sign and has 8 to 15 digits.
    """
    rules = (
        ("ip", _IP, lambda value: all(map(_is_valid_octet, value.split(".")))),
        (
            "card",
            _CARD,
            lambda value: 16 <= len(_extract_digits(value)) <= 19
            and _passes_luhn_check(_extract_digits(value)),
        ),
        ("phone", _PHONE, lambda value: 8 <= len(_extract_digits(value)) <= 15),
    )
    spans = list(_find_emails(text))
    for kind, regex, is_valid in rules:
        spans += [
            Span(kind, *match.span())
            for match in regex.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _score_patterns(edges: DataFrame, labelled: DataFrame) -> DataFrame:
    """Compute ``trust``, the smoothed fraction of a pattern's instances that are of each kind."""
    evidence = (
        salted_join(edges, labelled, ["instance"], "degree")
        .groupBy("pattern", "size", "kind")
        .agg(F.sum("confidence").alias("support"), F.count("*").alias("instances"))
    )
    num_labelled = F.sum("instances").over(Window.partitionBy("pattern"))
    smoothed_total = num_labelled + UNKNOWN_WEIGHT * (F.col("size") - num_labelled) + 1
    trust = F.round(F.col("support") / smoothed_total, 9).alias("trust")
    return evidence.select("pattern", "size", "kind", trust)


def _extract_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    """Yield all rule matches and other candidate identifiers with their context patterns."""
    for batch in batches:
        texts = binary_array(*TextBuffer.of(batch["text"]))
        mentions = []
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _IDENTIFIER_PREFILTER)
        ):
            text = texts[row].as_py().decode(errors="replace")
            spans = find_rule_spans(text)
            for rule, start, end, *_ in [*spans, *_find_other_identifiers(text, spans)]:
                instance = text[start:end].lower()
                patterns = _extract_context_patterns(text, start, end)
                mentions.append((row.as_py(), start, end, rule, instance, patterns))
        if mentions:
            rows, *columns = zip(*mentions, strict=True)
            yield *batch.select(ROW_KEY).take(list(rows)).columns, *columns


def _find_other_identifiers(
    text: str, spans: list[Span]
) -> Iterator[tuple[None, int, int]]:
    covered = coverage_mask(spans, len(text))
    for match in _IDENTIFIER.finditer(text):
        candidate = match[0].rstrip("+./-")
        start = match.start()
        end = match.start() + len(candidate)
        is_address = "@" in candidate or "at]" in candidate or "at)" in candidate
        if len(candidate) >= 6 and (is_address or len(_extract_digits(candidate)) >= 4):
            if 1 not in covered[start:end]:
                yield None, start, end


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    """Return left, surrounding and right contexts, with ``_`` for the mention and 0 for numbers."""

    def tokenize(context: str) -> list[str]:
        return _CONTEXT_TOKEN.findall(_DIGITS.sub("0", context.lower()))

    before = tokenize(text[max(0, start - CONTEXT_CHARS) : start])
    after = tokenize(text[end : end + CONTEXT_CHARS])
    return [
        " ".join([*before[len(before) - left :], "_", *after[:right]])
        for left, right in ((1, 0), (2, 0), (1, 1), (0, 2))
        if left <= len(before) and right <= len(after)
    ]


def _find_emails(text: str) -> Iterator[Span]:
    """Match emails outwards from the at sign, as trying every local part takes quadratic time."""
    min_start = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_EMAIL_LOCAL_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(text: str) -> str:
    return "".join(_DIGITS.findall(text))


def _is_valid_octet(digits: str) -> bool:
    significant = digits.lstrip("0")
    return len(significant) <= 3 and int(significant or "0") <= 255


def _passes_luhn_check(digits: str) -> bool:
    values = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0
