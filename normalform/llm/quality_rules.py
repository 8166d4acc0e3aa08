"""Quality rules learned as a decision list over simple statistics of a text.

Sequential covering: a rule is a conjunction of thresholds, grown one condition
at a time on part of the labelled documents and pruned on the rest; documents
that it covers are set aside and the next rule is learned from what is left.
The rules become one ordered Spark conditional expression that people can read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.llm.labels import labelled_sample
from normalform.llm.words import mix, slices, split_words

SAMPLE = 20_000
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_same", "n_marks", "n_capitals"]
#: What rules may test, in percent of the words or per word.
SHARES = {"symbol_share": "n_symbols", "repeat_share": "n_repeat_words", "same_share": "n_same",
          "mark_share": "n_marks", "capital_share": "n_capitals", "word_length": "word_chars"}
MAX_RULES, MAX_CONDITIONS, CUTS = 12, 3, 64
MIN_PRECISION = 0.9

Rule = list[tuple[str, str, float]]  # column, ">=" or "<", threshold


def _repeated_words(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text the words in five-word windows that occur twice or more in it."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    n = max(len(codes) - WINDOW + 1, 0)
    if not n:
        return np.zeros(len(bounds) - 1, np.int64)
    rolled = text[:n].astype(np.uint64)
    for k in range(WINDOW):
        rolled = mix(rolled * np.uint64(0x100000001B3) + codes[k:k + n].astype(np.uint64))
    whole = np.flatnonzero(text[:n] == text[WINDOW - 1:])
    _, which, counts = np.unique(rolled[whole], return_inverse=True, return_counts=True)
    starts = whole[counts[which] > 1]
    covered = np.zeros(len(codes), bool)
    for k in range(WINDOW):
        covered[starts + k] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[bounds])


def _repeated_lines(text: str | None) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The numbers in ``COUNTS`` for each text; all are 0 for a null or empty one."""
    words = split_words(texts)

    def total(per_word: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(per_word)])[words.bounds])

    def by_word(values: pa.Array) -> np.ndarray:
        return total(values.to_numpy(zero_copy_only=False).astype(np.int64)[words.codes])

    same = np.concatenate([[False], words.codes[1:] == words.codes[:-1]])[:len(words.codes)]
    same[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": by_word(pc.utf8_length(words.distinct)),
        "n_symbols": by_word(pc.count_substring_regex(words.distinct, SYMBOLS)),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(words.codes, words.bounds),
        "n_same": total(same.astype(np.int64)),
        "n_marks": by_word(pc.count_substring_regex(words.distinct, "[!?]")),
        "n_capitals": by_word(pc.match_substring_regex(words.distinct, r"^\PL*\p{Lu}\PL*\p{Lu}\P{Ll}*$")),
    }


def document_counts(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, the numbers in ``COUNTS``, their shares and the columns ``more``, per row."""
    kept = docs.select(F.col("doc_id").cast("bigint"), "text", *(F.col(c).cast("bigint") for c in more))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            columns = {c: batch.column(c) for c in ("doc_id", *more)}
            yield pa.record_batch(columns | {k: pa.array(v, pa.int64()) for k, v in
                                             text_counts(batch.column("text")).items()})

    counted = kept.mapInArrow(apply, ", ".join(f"{c} bigint" for c in ("doc_id", *more, *COUNTS)))
    words = F.greatest("n_words", F.lit(1))
    return counted.select("*", *(
        (F.col(c) * (1.0 if s == "word_length" else 100.0) / words).alias(s) for s, c in SHARES.items()))


def _covers(rule: Rule, rows: dict[str, np.ndarray]) -> np.ndarray:
    tests = [rows[c] >= t if op == ">=" else rows[c] < t for c, op, t in rule]
    return np.logical_and.reduce(tests)


def _grow(rows: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """Add the condition with the largest information gain until no good document is covered."""
    rule: Rule = []
    inside = np.ones(len(bad), bool)
    while len(rule) < MAX_CONDITIONS and (~bad[inside]).any():
        base = np.log2(bad[inside].mean())
        best = (1e-9, None)
        for column in SHARES:
            values = rows[column]
            for cut in np.unique(np.quantile(values[inside], np.linspace(0, 1, CUTS))):
                for op in (">=", "<"):
                    hit = inside & (values >= cut if op == ">=" else values < cut)
                    caught = np.count_nonzero(bad[hit])
                    if caught and (gain := caught * (np.log2(caught / np.count_nonzero(hit)) - base)) > best[0]:
                        best = (gain, (column, op, float(cut)))
        if best[1] is None:
            break
        rule.append(best[1])
        inside &= _covers([best[1]], rows)
    return rule


def _worth(rule: Rule, rows: dict[str, np.ndarray], bad: np.ndarray) -> float:
    hit = _covers(rule, rows)
    caught, wrong = np.count_nonzero(bad & hit), np.count_nonzero(~bad & hit)
    return (caught - wrong) / max(caught + wrong, 1)


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules for bad documents, in order.  A third of the rows, every third one, prunes and judges them."""
    rules: list[Rule] = []
    left = np.ones(len(bad), bool)
    judge = np.arange(len(bad)) % 3 == 2
    while len(rules) < MAX_RULES and np.count_nonzero(bad & left & ~judge) > 1:
        def part(mask: np.ndarray) -> dict[str, np.ndarray]:
            return {c: v[mask] for c, v in rows.items()}

        rule = _grow(part(left & ~judge), bad[left & ~judge])
        judged, truth = part(left & judge), bad[left & judge]
        while len(rule) > 1 and _worth(rule[:-1], judged, truth) >= _worth(rule, judged, truth):
            rule = rule[:-1]
        hit = left & _covers(rule, rows) if rule else np.zeros(0, bool)
        if not rule or np.mean(bad[hit]) < MIN_PRECISION or _worth(rule, judged, truth) < 0:
            break
        rules.append(rule)
        left &= ~hit
    return rules


def as_expression(rules: list[Rule]) -> Column:
    """True for documents to keep: false from the first rule that covers one."""
    verdict = None
    for rule in rules:
        test = F.lit(True)
        for column, op, cut in rule:
            test = test & (F.col(column) >= cut if op == ">=" else F.col(column) < cut)
        verdict = F.when(test, False) if verdict is None else verdict.when(test, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = SAMPLE) -> list[Rule]:
    """Rules from the statistics of at most ``sample`` labelled documents; label 0 is bad."""
    counted = document_counts(labelled_sample(docs, labels, label, sample), "label")
    found = counted.select("doc_id", "label", *SHARES).orderBy(F.xxhash64("doc_id"), "doc_id").toPandas()
    return learn_rules({c: found[c].to_numpy() for c in SHARES}, found["label"].to_numpy() == 0)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Statistics of every document, whether it fails the fixed limits, and the learned verdict."""
    rules = train(docs, labels)
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return document_counts(docs).select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & as_expression(rules)).alias("kept"))
