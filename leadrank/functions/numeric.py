"""Null-preserving expressions for clipping, binning and encoding."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. Use before comparisons, as Spark orders NaN above every number."""
    return F.when(~F.isnan(value), value)


def clip(value: Column, low: float, high: float | None = None) -> Column:
    """Clip a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    clipped = F.when(value <= low, low)
    if high is not None:
        clipped = clipped.when(value >= high, high)
    return clipped.otherwise(value)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN returning the value of the first true condition, or null if none match."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def recode(value: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a value in a small mapping, returning null for unmapped values."""
    return first_match((value == key, code) for key, code in mapping.items())


def bin_left_closed(
    value: Column, edges: Sequence[float], labels: Sequence[int]
) -> Column:
    """Return the label of the value's ``[low, high)`` bin, or null if it is out of range."""
    bins = ((value >= low) & (value < high) for low, high in pairwise(edges))
    return first_match(zip(bins, labels, strict=True))


def bin_right_closed(
    value: Column, edges: Sequence[float], labels: Sequence[int]
) -> Column:
    """Return the label of the value's ``(low, high]`` bin, or null if it is out of range."""
    bins = ((value > low) & (value <= high) for low, high in pairwise(edges))
    return first_match(zip(bins, labels, strict=True))


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def null_to_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, staying exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))
