"""Encode many texts with a tokenizer file, looking up words already seen.

Encoding is slow per word and texts repeat their words, so each Python worker
remembers the ids of words it has encoded.  This is exact for tokenizers that
never join characters across ASCII white space and drop the white space, which
``WordEncoder`` checks when it loads the file; others encode text by text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from normalform.llm.words import slices, split_words

VOCABULARY = "word_bpe_49k.json"
REMEMBERED = 1_000_000
#: A plain word and the punctuation after it, whose ids simply follow each other.
_PLAIN = "^(?P<stem>[A-Za-z]+)(?P<tail>[.,!?;:|]*)$"


def default_tokenizer() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


class WordEncoder:
    """Token ids of whole texts.  Remembers up to about ``remembered`` words, then starts afresh."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.size = self.tokenizer.get_vocab_size()
        probe = ["One, two.", "Don't 12", "l'été ##"]
        parts = [i for text in probe for i in self._plain(text.split(" "))]
        self.by_word = self._plain([" \n".join(probe)])[0] == [i for part in parts for i in part]
        self._forget()

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.lengths, self.ids = np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _plain(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: list[str]) -> None:
        found = self._plain(words)
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words)), strict=True))
        self.lengths = np.concatenate([self.lengths, np.fromiter(map(len, found), np.int64, len(found))])
        self.ids = np.concatenate([self.ids, np.fromiter((i for x in found for i in x), np.uint32)])

    def _known(self, words: pa.Array) -> np.ndarray:
        """Where the ids of each word are kept, after encoding the words not met before."""
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_pylist()
        slots = np.fromiter((self.slots.get(w, -1) for w in distinct), np.int64, len(distinct))
        new = np.flatnonzero(slots < 0)
        if len(new):
            slots[new] = np.arange(len(new)) + len(self.slots)
            self._learn([distinct[i] for i in new])
        return slots[encoded.indices.to_numpy()]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, one text after another, and the bounds of each text in them; null is empty."""
        if not self.by_word:
            found = self._plain([t or "" for t in texts.to_pylist()])
            bounds = np.cumsum([0, *map(len, found)])
            return np.fromiter((i for x in found for i in x), np.uint32, bounds[-1]), bounds
        if len(self.slots) > self.remembered:
            self._forget()
        words = split_words(texts)
        parts = pc.extract_regex(words.distinct, _PLAIN)
        stems = pc.coalesce(pc.ascii_lower(pc.struct_field(parts, "stem")), words.distinct)
        tails = pc.fill_null(pc.struct_field(parts, "tail"), "")
        slots = np.stack([self._known(stems), self._known(tails)], axis=1)
        starts = np.cumsum(self.lengths) - self.lengths
        ids, ends = _gather(self.ids, starts[slots.ravel()], self.lengths[slots.ravel()])
        ends = ends[::2]
        ids, ends = _gather(ids, ends[:-1][words.codes], np.diff(ends)[words.codes])
        return ids, ends[words.bounds]

    def encode_in_parts(self, texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The same as ``encode``, but only about ``size`` bytes of text are worked on at a time."""
        found = [self.encode(part.column("text")) for part in slices(iter([pa.record_batch({"text": texts})]), size=size)]
        lengths = np.concatenate([np.zeros(1, np.int64), *(np.diff(bounds) for _, bounds in found)])
        return np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in found)]), np.cumsum(lengths)


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of ``values`` that begin at ``starts``, one after another, and their bounds."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)], ends


@lru_cache(maxsize=2)
def encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """The encoder for a tokenizer file, one per Python process."""
    return WordEncoder(path, remembered)


def append_id(ids: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with the id ``end`` after each."""
    return np.insert(ids, bounds[1:], end), bounds + np.arange(len(bounds))
