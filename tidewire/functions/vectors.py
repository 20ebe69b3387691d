"""Vector expressions over ``ARRAY<FLOAT>`` columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(a: Column, b: Column) -> Column:
    """Sum of squared differences, in double, added left to right."""
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double"))
                       * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def euclidean(a: Column, b: Column) -> Column:
    return F.sqrt(squared_distance(a, b))


def has_length(v: Column, n: int) -> Column:
    return v.isNotNull() & (F.size(v) == F.lit(n))


def mean_pool(vectors: Column, mask: Column) -> Column:
    """Mean of the token vectors whose mask is 1: their sum divided by
    ``max(count, 1e-9)``, so a document with no unmasked token gets zeros.

    ``vectors`` is an array of equally long arrays (one per token) and
    ``mask`` an array of 0/1 of the same length.
    """
    kept = F.filter(F.zip_with(vectors, mask, lambda v, m: F.when(m == 1, v)), lambda v: v.isNotNull())
    width = F.size(F.element_at(vectors, 1))
    zeros = F.array_repeat(F.lit(0.0), width)
    sums = F.aggregate(kept, zeros, lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b.cast("double")))
    n = F.greatest(F.size(kept).cast("double"), F.lit(1e-9))
    return F.transform(sums, lambda s: s / n)


def is_finite(col: str, width: int) -> Column:
    """Whether an array column holds ``width`` numbers, none of them null, NaN or infinite."""
    return F.coalesce((F.size(col) == width) & F.forall(col, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
