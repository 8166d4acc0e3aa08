"""A set of 64-bit keys as a bitmap of one size, whatever the number of keys.

A key that is in the set is always found.  Another one may be taken for it,
the more often the fuller the bitmap; so bitmaps only save work before an exact
step.  ``BITS`` is 16 MB.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 27
_BUCKET_BITS = 15  # of a bitmap that Spark builds


def bitmap(keys: DataFrame, column: str) -> np.ndarray:
    """The bitmap of all ``column`` values, built by Spark in parts."""
    low = F.col(column).bitwiseAND((1 << BITS) - 1)
    parts = keys.groupBy(F.shiftright(low, _BUCKET_BITS).alias("part")).agg(
        F.bitmap_construct_agg(low.bitwiseAND((1 << _BUCKET_BITS) - 1)).alias("bits"))
    found = np.zeros((1 << (BITS - _BUCKET_BITS), 1 << (_BUCKET_BITS - 3)), np.uint8)
    for row in parts.toLocalIterator():
        found[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return found.ravel()


def among(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``keys`` the bitmap may hold."""
    low = keys.astype(np.uint64) & np.uint64((1 << BITS) - 1)
    return (bits[low >> np.uint64(3)] >> (low & np.uint64(7)).astype(np.uint8)) & 1 == 1
