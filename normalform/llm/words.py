"""Words of many texts at once, as integer codes.

A word is a run of characters other than ASCII white space.  A batch of texts
becomes one flat array of word codes, the bounds of each text in it, and the
batch's distinct words, so that later steps are array arithmetic and only
distinct words are looked at one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 8 << 20


class Words(NamedTuple):
    codes: np.ndarray  # word codes of all texts, one after another
    bounds: np.ndarray  # text i holds codes[bounds[i]:bounds[i + 1]]
    distinct: pa.Array  # the word of each code


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of each text; a null text has none.  ``lower`` turns A-Z into a-z first."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, "").cast(pa.large_string()))
    bounds = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values.slice(bounds[0], bounds[-1] - bounds[0])
    full = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(full)])
    flat = flat.filter(pa.array(full))
    encoded = (pc.ascii_lower(flat) if lower else flat).dictionary_encode()
    return Words(encoded.indices.to_numpy(), before[bounds - bounds[0]], encoded.dictionary)


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word, in text order, equal wherever the word is equal."""
    distinct = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words.distinct.to_pylist()),
                           np.uint64, len(words.distinct))
    return distinct[words.codes] if len(distinct) else np.zeros(0, np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all input bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds few enough bytes of text to work on in memory."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // size
        starts = np.flatnonzero(np.diff(piece, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows], strict=True):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def count_words(texts: pa.Array) -> np.ndarray:
    """The number of words of each text; a null text has none."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    chars = np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]]
    bounds = bounds - bounds[0]
    space = (chars == 32) | ((chars > 8) & (chars < 14))
    first = ~space
    first[1:] &= space[:-1]
    heads = bounds[:-1][np.diff(bounds) > 0]
    first[heads] = ~space[heads]
    return np.diff(np.searchsorted(np.flatnonzero(first), bounds))
