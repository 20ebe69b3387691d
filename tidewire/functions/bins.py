"""Return bins for next-move targets.

Bins are right-closed and numbered 0..10 by how many break points lie strictly
below the return, so ``ret <= -1`` is bin 0 and ``ret > 1`` is bin 10.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Break points of the return bins, ascending.
RETURN_BREAKS = (-1.0, -0.1, -0.05, -0.03, -0.01, 0.01, 0.03, 0.05, 0.1, 1.0)

# Label of each bin, in bin order 0..10.
BIN_LABELS = (
    "(-inf, -1]", "(-1, -0.1]", "(-0.1, -0.05]", "(-0.05, -0.03]", "(-0.03, -0.01]",
    "(-0.01, 0.01]", "(0.01, 0.03]", "(0.03, 0.05]", "(0.05, 0.1]", "(0.1, 1]", "(1, inf]",
)

CLASS_PREFIX = "price_"


def return_bin(ret: Column, breaks=RETURN_BREAKS) -> Column:
    """Ordinal bin of a return; null and NaN returns give null."""
    ordinal = sum((ret > F.lit(b)).cast("int") for b in breaks)
    return F.when(ret.isNotNull() & ~F.isnan(ret), ordinal)


def bin_label(bin_col: Column) -> Column:
    """Text label of a bin ordinal."""
    labels = F.array(*[F.lit(s) for s in BIN_LABELS])
    return F.when(bin_col.isNotNull(), F.element_at(labels, bin_col + 1))


def relative_change(cur: Column, prev: Column) -> Column:
    """``(cur - prev) / prev``; null when either side is null or NaN, or prev is 0."""
    ok = (cur.isNotNull() & prev.isNotNull() & ~F.isnan(cur) & ~F.isnan(prev)
          & (prev != F.lit(0.0)))
    return F.when(ok, (cur - prev) / prev)
