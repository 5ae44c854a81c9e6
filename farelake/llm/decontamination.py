"""Detect benchmark contamination using a positional index of the corpus."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.frames import (
    ROW_KEY,
    join_results,
    total_span_length,
    merge_spans,
    array_or_empty,
)
from farelake.llm.positional_index import PositionalIndex
from farelake.llm.scratch import scratch_space, materialize


@scratch_space()
def benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
    index: PositionalIndex | None = None,
) -> DataFrame:
    """Add the columns ``n_words``, ``hits``, ``item_ids``, ``n_hit`` and ``contaminated``.

    A word is a hit if it is part of a match with ``window`` consecutive words of a benchmark item
    (``item_id``, ``text``), or with an entire shorter item; see :meth:`PositionalIndex.search` for
    ``slop``. ``hits`` holds the merged spans of these words, and ``item_ids`` the distinct matching
    ids as sorted strings. A document is contaminated if it has any hits and they cover at least
    ``min_share`` of its words. Pass an ``index`` of the same documents to reuse it across
    benchmarks.

    Null and empty texts have no words, in both documents and items. Items with a null id produce
    hits but are omitted from ``item_ids``. Each row is evaluated on its own text regardless of its
    id, and duplicate rows get identical results. Other columns are preserved unless a result column
    has the same name. An empty benchmark yields no hits, and an empty corpus yields no rows.
    """
    index = index or PositionalIndex.build(documents)
    matches = index.search(benchmark, window, slop)
    items = matches.groupBy(*ROW_KEY).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    # Union and aggregate instead of joining, so that rows with a null id also get their matches.
    combined = index.documents().unionByName(items, allowMissingColumns=True)
    combined = combined.unionByName(
        merge_spans(matches, ROW_KEY, "hits"), allowMissingColumns=True
    )
    ratio = Fraction(min_share).limit_denominator(10**6)
    meets_threshold = (
        F.col("n_hit") * ratio.denominator >= F.col("n_words") * ratio.numerator
    )
    results = (
        combined.groupBy(*ROW_KEY)
        .agg(*(F.max(name).alias(name) for name in ("n_words", "hits", "item_ids")))
        .withColumns(
            {"hits": array_or_empty("hits"), "item_ids": array_or_empty("item_ids")}
        )
        .withColumn("n_hit", total_span_length("hits"))
        .withColumn("contaminated", (F.col("n_hit") > 0) & meets_threshold)
    )
    return join_results(documents, materialize(results, keep=True))
