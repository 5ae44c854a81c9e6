"""Distributed ranking that avoids sorting all rows in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.functions.ranges import bucket_index
from farelake.operators.joins import join_on_keys
from farelake.session import materialise

RANK_RANGES = 256


def with_rank(
    df: DataFrame, score_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``, the SQL ``RANK`` of each row within its group by descending ``score_col``.

    Scores must be non-null. Rows are first counted per score, and the distinct scores are split
    into ranges of similar size. Each range is ranked independently, then offset by the row count of
    the higher ranges.
    """
    counts = materialise(
        df.groupBy(*within, score_col).agg(F.count("*").alias("_rows"))
    )
    probabilities = [i / RANK_RANGES for i in range(1, RANK_RANGES)]
    split_points = sorted(
        filter(
            math.isfinite, set(counts.approxQuantile(score_col, probabilities, 0.001))
        )
    )
    bucketed = counts.withColumn("_range", bucket_index(score_col, split_points))

    def count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
        window = Window.partitionBy(*within, *partition_cols).orderBy(F.desc(order_col))
        return F.sum("_rows").over(window) - F.col("_rows")

    totals = bucketed.groupBy(*within, "_range").agg(F.sum("_rows").alias("_rows"))
    offsets = totals.select(
        *within, "_range", count_preceding_rows("_range").alias("_offset")
    )
    ranks = join_on_keys(bucketed, offsets, [*within, "_range"]).select(
        *within,
        score_col,
        (F.col("_offset") + count_preceding_rows(score_col, "_range") + 1).alias(
            rank_col
        ),
    )
    return join_on_keys(df, ranks, [*within, score_col])
