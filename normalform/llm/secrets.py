"""Secrets in text: known forms, and strings whose characters look random.

Three known forms are found by pattern: values assigned to a name such as
``password``, cloud access keys and long hexadecimal strings.  Other candidate
strings are read through a sliding window.  The Shannon entropy of the window
follows from how often each character occurs in it, and a step of the window
changes only two of these counts.  Hexadecimal strings, letters of one case with
digits, and strings over the base-64 alphabet have their own thresholds, and an
allow-list of harmless forms suppresses candidates.  Only built-in functions are used.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normalform.llm.spans import let, matches, written

ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
              r"([A-Za-z0-9+/_.=-]+)")
KINDS = ["assign", "access", "hex", "entropy"]
WINDOW = 20
#: Bits per character from which a window counts as random.
HEX_BITS, ONE_CASE_BITS, BASE64_BITS = 3.0, 3.5, 3.8
#: Candidates hold a letter and a digit; only the start of a run is tried.
_RUN = "[A-Za-z0-9+/_=-]"
CANDIDATE = rf"(?<!{_RUN})(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z]){_RUN}{{{WINDOW},}}"
#: Harmless strings: UUIDs, paths of words, dated names.
ALLOWED = [r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
           r"^/?([A-Za-z]+[/_=-])+[A-Za-z]*[0-9]{0,4}$",
           r"^[A-Za-z_-]*[0-9]{4}-?[0-9]{2}-?[0-9]{2}[A-Za-z_-]*$"]
_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def random_part(value: Column) -> Column:
    """``first`` and ``last``: the windows of a string (by their last character) that look
    random, from the first to the last one; null if none does."""
    weight = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    limit = (F.when(value.rlike("^[0-9a-fA-F]+$"), HEX_BITS)
             .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), ONE_CASE_BITS).otherwise(BASE64_BITS))

    def changed(state: Column, char: Column, by: int) -> Column:
        def update(count: Column) -> Column:
            counts = state["counts"]
            return F.struct(
                F.concat(F.slice(counts, F.lit(1), char - 1), F.array(count + by),
                         F.slice(counts, char + 1, F.lit(len(_ALPHABET)))).alias("counts"),
                (state["sum"] + F.element_at(weight, count + by + 1) - F.element_at(weight, count + 1)).alias("sum"),
                state["first"].alias("first"), state["last"].alias("last"))
        return let(F.element_at(state["counts"], char), update)

    def scan(chars: Column) -> Column:
        def step(state: Column, at: Column) -> Column:
            entered = changed(state, F.element_at(chars, at), 1)
            moved = let(entered, lambda s: F.when(
                at > WINDOW, changed(s, F.element_at(chars, F.greatest(at - WINDOW, F.lit(1))), -1)).otherwise(s))
            return let(moved, lambda s: let(
                (at >= WINDOW) & (F.lit(math.log2(WINDOW)) - s["sum"] / WINDOW >= limit),
                lambda hot: F.struct(
                    s["counts"].alias("counts"), s["sum"].alias("sum"),
                    F.when(hot, F.coalesce(s["first"], at)).otherwise(s["first"]).alias("first"),
                    F.when(hot, at).otherwise(s["last"]).alias("last"))))

        start = F.struct(F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"), F.lit(0.0).alias("sum"),
                         F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
        return F.aggregate(F.sequence(F.lit(1), F.size(chars)), start, step)

    return let(F.transform(F.split(value, ""), lambda c: F.instr(F.lit(_ALPHABET), c)), scan)


def secret_spans(text: Column) -> Column:
    """The secrets of a text: an array of ``kind, start, end``; a null text has none."""
    text = F.coalesce(text, F.lit(""))

    def all_of(kind: str, pattern: str, keep=None) -> Column:
        found = matches(text, pattern)
        return F.transform(F.filter(found, keep) if keep else found, lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))

    def entropy(found: Column) -> Column:
        harmless = "|".join(f"(?:{p})" for p in ALLOWED)
        seen = F.transform(F.filter(found, lambda m: ~m["match"].rlike(harmless)), lambda m: F.struct(
            m["start"].alias("start"), random_part(m["match"]).alias("part")))
        return F.transform(F.filter(seen, lambda m: m["part"]["last"].isNotNull()), lambda m: F.struct(
            F.lit("entropy").alias("kind"), (m["start"] + m["part"]["first"] - WINDOW).alias("start"),
            (m["start"] + m["part"]["last"]).alias("end")))

    return F.concat(
        all_of("assign", ASSIGNMENT, lambda m: F.length(F.regexp_extract(m["match"], ASSIGNMENT, 2)) >= 8),
        all_of("access", "AKIA[A-Z0-9]{12,}"), all_of("hex", "[0-9a-f]{32,}"), entropy(matches(text, CANDIDATE)))


def secrets_per_document(docs: DataFrame) -> DataFrame:
    """Per document the number of secrets of each known form, a digest of their places, and all spans."""
    found = docs.select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select("doc_id", *span_report("found", KINDS[:3], KINDS))


def span_report(found: str, known: list[str], kinds: list[str]) -> list[Column]:
    """Counts per known kind, ``base_sha256`` over the known spans and ``spans`` with all of them."""
    def number(kind: str) -> Column:
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    return [*map(number, known),
            F.sha2(written(F.filter(found, lambda s: s["kind"].isin(known)), kinds), 256).alias("base_sha256"),
            written(F.col(found), kinds).alias("spans")]


def masked(text: Column, spans: Column, mask: str = "<secret>") -> Column:
    """The text with every span replaced by ``mask``, overlapping spans as one."""
    merged = F.aggregate(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))),
        F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda done, s: F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["end"] <= done["at"], done["parts"]).otherwise(F.concat(
                done["parts"], F.when((s["start"] >= done["at"]) | (done["at"] == 0), F.array(F.concat(
                    F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int")),
                    F.lit(mask)))).otherwise(F.array().cast("array<string>")))).alias("parts")),
        lambda done: F.concat(F.array_join(done["parts"], ""),
                              F.substring(text, (done["at"] + 1).cast("int"), F.length(text))))
    return F.when(F.size(spans) > 0, merged).otherwise(text)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with their secrets masked and ``n_chars`` to match; other columns stay.

    Documents without secrets, or without text, are unchanged.
    """
    names = docs.columns
    found = docs.select(*names, secret_spans(F.col("text")).alias("__found"))
    clean = found.select(*names, "__found", masked(F.col("text"), F.col("__found")).alias("__text"))
    has = F.size("__found") > 0
    return clean.select(*(
        F.when(has, F.col("__text")).otherwise(F.col("text")).alias(c) if c == "text"
        else F.when(has, F.length("__text").cast("bigint")).otherwise(F.col("n_chars")).alias(c) if c == "n_chars"
        else F.col(c) for c in names))
