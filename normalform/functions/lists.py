"""List helpers for grouped string aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sorted_join(values, sep: str = ", ") -> Column:
    """Join an array of strings in code-point order, NULL for an empty array.

    Repeats are kept; NULL elements are skipped.
    """
    v = F.col(values) if isinstance(values, str) else values
    kept = F.filter(v, lambda x: x.isNotNull())
    return F.when(F.size(kept) > 0, F.array_join(F.array_sort(kept), sep))


def repeat_each(values, times) -> Column:
    """Every element of ``values`` repeated ``times`` times, order kept."""
    v = F.col(values) if isinstance(values, str) else values
    n = F.col(times) if isinstance(times, str) else times
    return F.flatten(F.transform(v, lambda x: F.array_repeat(x, n.cast("int"))))
