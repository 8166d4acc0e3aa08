"""Phrases against plain counting of all word runs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np

from normalform.llm import collocations as co

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, support, most):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(tuple(words[k:k + size]) for k in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= support}
        hidden = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and a >= often[p[i:j]]}
        scored = []
        for phrase, a in often.items():
            if phrase not in hidden:
                cuts = [(1000 * a * totals[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def test_collocations_equal_plain_counting(spark):
    # Made-up texts: few words, set phrases, mixed case, punctuation inside words, odd characters and missing values.
    rng = np.random.default_rng(5)
    words = [*"abcd", "É", "(x)", "ß-1", " wide", "don't", "a\x1cb"]
    phrases = ["New York City", "rule of law and", "É ß-1 (x)"]
    rows = []
    for k in range(3000):
        parts = [words[i] for i in rng.integers(0, len(words), int(rng.integers(0, 30)))]
        parts[len(parts) // 2:len(parts) // 2] = [phrases[k % 3]] if k % 4 else []
        text = "".join(p + str(rng.choice([" ", "  ", "\t", ". ", ",", "\n", "\r\n", ":", " "], p=[.6, .1, *[.04] * 6, .06])) for p in parts)
        rows.append(([None, "en", "de", "en"][k % 4], [text, text, text, None][int(rng.integers(0, 4))]))
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    assert sorted(map(tuple, co.collocations(frame).collect())) == plain(rows, 100, 2000)
    assert sorted(map(tuple, co.collocations(frame, 3).collect())) == plain(rows, 100, 3)
    assert len(plain(rows, 100, 2000)) > 20
    assert co.collocations(frame.limit(0)).count() == 0


def test_scores_beyond_64_bits(spark, monkeypatch):
    # Made-up counts of a very large corpus.
    rows = [("en", None, 9 * 10 ** 14), ("en", "a", 10 ** 13), ("en", "b", 3 * 10 ** 12), ("en", "a b", 2 * 10 ** 12)]
    monkeypatch.setattr(co, "frequent_phrases", lambda docs: docs)
    found = co.collocations(spark.createDataFrame(rows, "lang string, phrase string, n long")).collect()
    assert [tuple(r) for r in found] == [("en", 1, "a b", 2 * 10 ** 12, 10 ** 13, 3 * 10 ** 12, 9 * 10 ** 14, 60000)]
