"""Assign values to range buckets without a join."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def bucket_index(value_sql: str, boundaries: Sequence[int | float]) -> Column:
    """Return the number of ``boundaries`` less than or equal to the value, or 0 for null.

    Boundaries must be finite and ascending. The expression is a binary search, so thousands of
    boundaries need only about a dozen comparisons per row.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        boundary_sql = (
            f"{boundaries[mid]!r}{'D' if isinstance(boundaries[mid], float) else 'L'}"
        )
        return f"IF({value_sql} >= {boundary_sql}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return F.expr(build_search_sql(0, len(boundaries)))
