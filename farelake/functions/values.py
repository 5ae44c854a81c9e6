"""Predicate helpers for data that may contain null, NaN and infinity."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_finite(number: Column) -> Column:
    """Return false for NaN and positive or negative infinity. Spark orders NaN above infinity."""
    return (number > float("-inf")) & (number < float("inf"))


def is_finite_positive(column: str) -> Column:
    """Return true for finite values greater than zero."""
    return (F.col(column) > 0) & (F.col(column) < float("inf"))


def non_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def null_safe_isin(column: str, values: Iterable[object]) -> Column:
    """Like ``isin``, except that a ``None`` among the values matches null."""
    values = set(values)
    is_match = F.col(column).isin(sorted(values - {None}))
    return is_match | F.col(column).isNull() if None in values else is_match
