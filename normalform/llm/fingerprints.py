"""Document fingerprints by winnowing.

The hashes of all runs of ``GRAM`` characters are read through a window of
``WINDOW`` hashes, and the smallest hash of each window is chosen, the
rightmost among equal ones.  Two texts that share a passage of at least
``GRAM + WINDOW - 1`` characters therefore share a chosen hash.  The places of
the chosen hashes are kept, so a match can be shown in both texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.llm.words import mix, slices

GRAM = 8
WINDOW = 56


def _window_minima(values: np.ndarray, window: int) -> np.ndarray:
    """The smallest value of every window, by windows that double in length."""
    length = 1
    while 2 * length <= window:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = window - length
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def winnow(text: str, gram: int = GRAM, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """The chosen 32-bit hashes of a text and their places, ascending.

    Short texts have shorter windows, so that they, too, get several hashes.  The
    runs are equally long in all texts that reach ``gram`` characters, so hashes
    of texts of any length compare; a shorter text is one run, an empty one none.
    """
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.zeros(0, np.uint32), np.zeros(0, np.int64)
    rolled, length = points + np.uint64(1), 1
    gram = min(gram, len(points))
    factor = np.uint64(0x100000001B3)
    with np.errstate(over="ignore"):
        while 2 * length <= gram:
            rolled = rolled[:-length] * factor + rolled[length:]
            length, factor = 2 * length, factor * factor
        for k in range(length, gram):
            rolled = rolled[:len(points) - k] * np.uint64(0x100000001B3) + points[k:]
    hashes = mix(rolled) & np.uint64(0xFFFFFFFF)
    # The place, counted from the end, in the low half: the smallest is the rightmost among equals.
    places = np.arange(len(hashes) - 1, -1, -1, dtype=np.uint64)
    chosen = np.unique(_window_minima((hashes << np.uint64(32)) | places, min(window, 1 + len(hashes) // 8)))
    at = len(hashes) - 1 - (chosen & np.uint64(0xFFFFFFFF)).astype(np.int64)
    order = np.argsort(at)
    return (chosen >> np.uint64(32)).astype(np.uint32)[order], at[order]


def fingerprints(rows: DataFrame, texts: list[str]) -> DataFrame:
    """Add, for each of the columns ``texts``, its chosen hashes and places as
    ``<column>_hashes`` and ``<column>_places``, in place of the text.

    A null text counts as empty.  Other columns stay.
    """
    others = [c for c in rows.columns if c not in texts]
    sized = rows.select(F.struct(*others).alias("others"), *texts)
    others_type = sized.schema["others"].dataType.simpleString()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, texts[0]):
            columns = {"others": batch.column("others")}
            for text in texts:
                found = [winnow(t or "") for t in batch.column(text).to_pylist()]
                columns[f"{text}_hashes"] = pa.array([f[0] for f in found], pa.list_(pa.int64()))
                columns[f"{text}_places"] = pa.array([f[1] for f in found], pa.list_(pa.int64()))
            yield pa.record_batch(columns)

    added = [f"{t}_{part} array<bigint>" for t in texts for part in ("hashes", "places")]
    return sized.mapInArrow(apply, f"others {others_type}, {', '.join(added)}").select("others.*", *(
        a.split()[0] for a in added))


def likeness(a: Column, b: Column) -> Column:
    """The share of hashes in both among those in either; 1 for two empty fingerprints."""
    either = F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / either)


def as_text(hashes: Column) -> Column:
    """A fingerprint as eight hexadecimal digits for each hash, in text order."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")
