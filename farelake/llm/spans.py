"""Text spans returned by the PII and secret scanners, and helpers to redact them."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.arrays import TextBuffer
from farelake.llm.frames import with_text_columns

# ``learnt`` is true for model-detected spans and false for rule matches.
SPANS_TYPE = (
    "array<struct<kind string, start int, end int, learnt boolean, confidence double>>"
)


class Span(NamedTuple):
    """A range of code points, end exclusive."""

    kind: str
    start: int
    end: int
    learnt: bool = False
    confidence: float = 1.0


def redact(documents: DataFrame) -> DataFrame:
    """Add a ``redacted`` column with each of the text's ``spans`` replaced by ``[KIND]``.

    Overlapping spans merge into one placeholder with the first span's kind. Null text yields an
    empty string.
    """
    return with_text_columns(
        documents, _redact_texts, "redacted string", F.col("spans")
    )


def coverage_mask(spans: Sequence[Span], length: int) -> bytearray:
    """Return a mask with 1 at each code point covered by a span and 0 elsewhere."""
    mask = bytearray(length)
    for span in spans:
        mask[span.start : span.end] = b"\x01" * (span.end - span.start)
    return mask


def _redact_texts(texts: TextBuffer, spans: pa.Array) -> Sequence:
    results = []
    for raw_text, row_spans in zip(texts.each(), spans.to_pylist(), strict=True):
        text = raw_text.decode(errors="replace")
        parts = []
        cursor = 0
        for span in sorted(row_spans or [], key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        results.append("".join(parts) + text[cursor:])
    return (results,)
