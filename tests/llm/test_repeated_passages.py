"""Repeated passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest

from normalform.llm import repeated_passages as rp

WORD = re.compile(r"[^ \t-\r]+")


def plain(rows):
    """``id, words, removed, digest`` per row, from a dictionary of all windows."""
    least = {}
    split = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    for doc_id, words in split:
        for k in range(len(words) - 12) if doc_id is not None else ():
            window = tuple(words[k:k + 13])
            least[window] = min(least.get(window, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        gone = set()
        for k in range(len(words) - 12) if doc_id is not None else ():
            if least[tuple(words[k:k + 13])] < doc_id:
                gone.update(range(k, k + 13))
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        out.append((doc_id, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest()))
    return sorted(out, key=str)


def invented(n=150):
    """Made-up documents that quote each other, with repeats inside, few different words, and odd rows."""
    rng = np.random.default_rng(3)
    texts = []
    for k in range(n):
        words = [f"w{i}" for i in rng.integers(0, 3 if k % 10 == 0 else 400, int(rng.integers(0, 90)))]
        for _ in range(int(rng.integers(0, 3)) if texts else 0):
            other = texts[int(rng.integers(0, len(texts)))].split()
            cut = int(rng.integers(0, len(other) + 1))
            place = int(rng.integers(0, len(words) + 1))
            words[place:place] = other[cut:cut + int(rng.integers(5, 40))]
        texts.append("\n ".join(words) + " " * (k % 3))
    rows = list(enumerate(texts))
    return [*rows, (7, texts[9]), (8, texts[8]), (None, texts[3]), (None, None), (900, None), (901, ""), (902, " \t")]


@pytest.mark.parametrize("crowd", [1000, 2])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(rp, "CROWD", crowd)
    rows = invented()
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, rp.kept_words(frame).collect()), key=str) == plain(rows)
    assert rp.kept_words(frame.limit(0)).count() == 0


def test_other_columns_and_white_space_stay(spark):
    words = [f"w{k}" for k in range(20)]
    rows = [(1, "\n".join(words), "a", 5), (2, "Yes,  " + "\n".join(words) + "\n no\n", "b", 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_words int")
    found = rp.without_repeats(frame)
    assert found.columns == ["doc_id", "text", "digest", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect())) == [(1, rows[0][1], "a", 20, 0), (2, "Yes,  no\n", "b", 22, 20)]


def test_automaton_finds_the_longest_runs():
    rng = np.random.default_rng(4)
    for _ in range(200):
        texts = [rng.integers(0, 3, int(rng.integers(1, 15))).tolist() for _ in range(4)]
        known = rp.SuffixAutomaton()
        for text in texts[:3]:
            known.add(text)
        runs = {tuple(t[a:b]) for t in texts[:3] for a in range(len(t)) for b in range(a, len(t) + 1)}
        expected = [max(n for n in range(k + 2) if tuple(texts[3][k + 1 - n:k + 1]) in runs) for k in range(len(texts[3]))]
        assert known.matches(texts[3]) == expected
