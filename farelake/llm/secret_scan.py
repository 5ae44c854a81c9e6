"""Detect passwords, tokens and keys with regex rules and a character-level neural network."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.llm.arrays import TextBuffer, binary_array
from farelake.llm.character_network import CharacterNetwork, Example
from farelake.llm.frames import select_keyed_texts, map_texts, with_text_columns
from farelake.llm.model_files import load_arrays, save_arrays
from farelake.llm.scratch import scratch_space, materialize
from farelake.llm.spans import SPANS_TYPE, Span, coverage_mask
from farelake.llm.supervision import Calibration

SECRET_KINDS = ("assign", "access", "hex")
LEARNT_KIND = "secret"
CONTEXT_CHARS = 32
# Logit histogram bin width. The network's last layer bounds the logits, and so the bin count.
LOGIT_STEP = 1e-3

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
# Candidates are long tokens (which contain every access and hex match) and assigned values.
_LONG_TOKEN = re.compile(r"[A-Za-z0-9+/_.=-]{16,}")
_ASSIGNED_VALUE = re.compile(r"""[:=]\x20*["']?([A-Za-z0-9+/_.=-]{8,})""")
# Also match the full value: up to the closing quote or end of line, or to whitespace if unquoted.
_VALUE_PATTERNS = (
    _ASSIGNED_VALUE,
    re.compile(r"""[:=][\x20\t]*"((?:[^"\\\n]|\\.){8,})"""),
    re.compile(r"""[:=][\x20\t]*'((?:[^'\\\n]|\\.){8,})"""),
    re.compile(r"""[:=][\x20\t]*([^\s"']\S{7,})"""),
)
_CANDIDATE_PREFILTER = "|".join(
    regex.pattern for regex in (_LONG_TOKEN, *_VALUE_PATTERNS)
)
# Words and numbers, alone or joined as in names, hosts, paths and sentences.
_PLAIN_TEXT = re.compile(
    r"""(?:(?:[A-Z]?[a-z\x80-\U0010ffff]++|[A-Z]*+)[0-9]*+(?:[\x20"'(),:;?+/_.=-]++|\Z))+"""
)


@dataclass(frozen=True)
class SecretModel:
    """A secret classifier: a network, its probability calibration and a decision threshold.

    If ``network`` is None, detection is rule-based only.
    """

    network: CharacterNetwork | None = None
    calibration: Calibration = Calibration(1.0, 0.0)
    threshold: float = 0.5

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a ``spans`` column with all rule matches and any candidates meeting the threshold.

        Each rule yields its leftmost non-overlapping matches: ``assign`` (a key such as password or
        token with a value of 8 or more characters), ``access`` (AKIA followed by 12 or more
        upper-case letters or digits) and ``hex`` (32 or more lower-case hex digits). Spans are
        sorted by start offset and carry the network's ``confidence``, but a low score never
        suppresses a rule match. A model-detected span may extend beyond a rule match, and is
        dropped if it is contained in another model-detected span.

        Each text is scanned independently and in full, without a shuffle. Null and empty texts have
        no spans, and empty input yields empty output. All rows and columns are preserved, except
        that an existing ``spans`` is replaced.
        """
        return with_text_columns(documents, self._spans, f"spans {SPANS_TYPE}")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new folder."""
        weights = self.network._asdict() if self.network else {}
        metadata = {"calibration": self.calibration, "threshold": self.threshold}
        save_arrays(spark, path, "secret", **weights, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SecretModel:
        """Load a saved model from ``path``."""
        saved = load_arrays(spark, path, "secret")
        calibration = saved.pop("calibration").tolist()
        threshold = float(saved.pop("threshold"))
        network = CharacterNetwork(**saved) if saved else None
        return cls(network, Calibration(*calibration), threshold)

    def _spans(self, texts: TextBuffer) -> Sequence:
        candidates = list(_extract_candidates(texts))
        if self.network is None:
            scores = [float(not span.learnt) for _, span, _ in candidates]
        else:
            logits = self.network.logits([example for *_, example in candidates])
            scores = self.calibration.probability(logits).tolist()
        spans = [[] for _ in texts.offsets[1:]]
        max_end_by_row = [0] * len(spans)
        for (row, span, _), score in zip(candidates, scores, strict=True):
            if span.learnt:
                if score < self.threshold or span.end <= max_end_by_row[row]:
                    continue
                max_end_by_row[row] = span.end
            spans[row].append(span._replace(confidence=score))
        return (spans,)


def label_findings_by_rules(documents: DataFrame) -> DataFrame:
    """Generate weakly labelled findings for training when no reviewed findings are available.

    The output columns are ``before``, ``value``, ``after`` and ``label``. Candidates made of plain
    words and numbers are labelled 0 and rule matches 1. The label is null when the two heuristics
    conflict or neither applies; those findings are worth reviewing manually.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            rows = []
            for _, group in groupby(
                _extract_candidates(TextBuffer.of(batch["text"])), itemgetter(0)
            ):
                _, spans, examples = zip(*group, strict=True)
                rule_spans = [span for span in spans if not span.learnt]
                rule_mask = coverage_mask(rule_spans, max(span.end for span in spans))
                for span, example in zip(spans, examples, strict=True):
                    is_plain = bool(_PLAIN_TEXT.fullmatch(example[1]))
                    is_benign = is_plain and 1 not in rule_mask[span.start : span.end]
                    has_label = is_benign if span.learnt else not is_plain
                    rows.append((*example, int(not span.learnt) if has_label else None))
            if rows:
                yield list(zip(*rows, strict=True))

    texts = select_keyed_texts(documents).select("text")
    return map_texts(
        texts, label_batches, "before string, value string, after string, label int"
    )


@scratch_space()
def train_secret_model(
    findings: DataFrame,
    min_recall: float = 0.99,
    max_per_label: int = 5000,
    steps: int = 300,
) -> SecretModel:
    """Train on findings with a ``value``, its ``before`` and ``after`` context, and a ``label``.

    The network is trained on 75% of the first ``max_per_label`` distinct values of each class, in
    hash order. All remaining values are held out, scored in Spark and used for calibration. The
    threshold is 0.5, lowered as needed to reach ``min_recall`` on the held-out secrets.
    Findings with a null value or a label other than 0 or 1 are ignored, and null context is treated
    as empty. If either class has fewer than four values, the model has no network.
    """
    context = F.struct(
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("before", "after"))
    )
    deduplicated_df = materialize(
        findings.filter(F.col("value").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("value", "label")
        .agg(F.min(context).alias("context"))
    )
    ordered_df = deduplicated_df.orderBy(F.xxhash64("value"))
    negatives, positives = (
        ordered_df.filter(F.col("label") == label)
        .select("context.before", "value", "context.after")
        .take(max_per_label)
        for label in (0, 1)
    )
    if min(len(negatives), len(positives)) < 4:
        return SecretModel()

    examples = negatives + positives
    labels = np.repeat([0, 1], [len(negatives), len(positives)])
    train_idx = np.flatnonzero(np.arange(len(examples)) % 4)
    network = CharacterNetwork.trained(
        [examples[i] for i in train_idx], labels[train_idx], steps
    )
    train_keys = pa.table(
        {"value": [examples[i].value for i in train_idx], "label": labels[train_idx]}
    )
    train_keys = F.broadcast(findings.sparkSession.createDataFrame(train_keys))
    held_out_df = deduplicated_df.join(train_keys, ["value", "label"], "left_anti")
    logits, targets, counts = _logit_histogram(network, held_out_df)
    calibration = Calibration.fit(logits, targets, counts)

    # Use a lower bound on each bin's score so that rounding never reduces recall.
    min_scores = np.minimum(
        *(calibration.probability(logits + sign * LOGIT_STEP) for sign in (-1, 1))
    )
    order = np.argsort(min_scores)
    cum_positives = np.cumsum((counts * targets)[order])
    max_false_negatives = min(
        math.floor((1 - min_recall) * cum_positives[-1]), cum_positives[-1] - 1
    )
    threshold = min_scores[order][
        np.searchsorted(cum_positives, max_false_negatives, "right")
    ]
    return SecretModel(network, calibration, min(0.5, float(threshold)))


def _logit_histogram(
    network: CharacterNetwork, findings: DataFrame
) -> tuple[np.ndarray, ...]:
    """Return logits rounded to :data:`LOGIT_STEP`, labels, and the finding count for each pair."""

    def bin_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("before", "text", "after"))
            logits = network.logits(list(zip(*columns, strict=True)))
            yield np.rint(logits / LOGIT_STEP).astype(np.int64), batch["label"]

    inputs = findings.selectExpr("context.*", "value AS text", "label")
    histogram = (
        map_texts(inputs, bin_logits, "bin long, label int")
        .groupBy("bin", "label")
        .count()
    )
    sorted_histogram = histogram.toArrow().sort_by(
        [("bin", "ascending"), ("label", "ascending")]
    )
    bins, labels, counts = (column.to_numpy() for column in sorted_histogram.columns)
    return bins * LOGIT_STEP, labels, counts


def _extract_candidates(texts: TextBuffer) -> Iterator[tuple[int, Span, Example]]:
    """Yield (row index, span, value with context) for every candidate, including rule matches."""
    column = binary_array(*texts)
    passes_prefilter = pc.match_substring_regex(column, _CANDIDATE_PREFILTER)
    for row in pc.indices_nonzero(passes_prefilter).to_pylist():
        text = column[row].as_py().decode(errors="replace")
        for span, start in sorted(
            _find_candidate_spans(text), key=lambda pair: pair[0].start
        ):
            before = text[max(0, start - CONTEXT_CHARS) : start]
            after = text[span.end : span.end + CONTEXT_CHARS]
            yield row, span, (before, text[start : span.end], after)


def _find_candidate_spans(text: str) -> list[tuple[Span, int]]:
    """Return each candidate span in ``text`` with the start offset of its value."""
    tokens = [match.span() for match in _LONG_TOKEN.finditer(text)]
    values = [
        match.span(1) for pattern in _VALUE_PATTERNS for match in pattern.finditer(text)
    ]
    assignments = _ASSIGN.finditer(text) if values else ()
    candidates = [
        (Span("assign", *m.span()), m.start(1)) for m in assignments if m[1][7:]
    ]
    for kind, rule in (("access", _ACCESS), ("hex", _HEX)):
        matches = (match for token in tokens for match in rule.finditer(text, *token))
        candidates += [(Span(kind, *match.span()), match.start()) for match in matches]

    rule_mask = coverage_mask([span for span, _ in candidates], len(text))
    # For equal start offsets, put the longest span first so that nested ones can be dropped.
    for start, end in sorted({*values, *tokens}, reverse=True):
        if 0 in rule_mask[start:end]:
            candidates.append((Span(LEARNT_KIND, start, end, learnt=True), start))
    return candidates
