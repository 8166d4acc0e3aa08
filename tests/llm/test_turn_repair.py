"""Conversation repair against a plain search over all edits."""

from __future__ import annotations

import random

from normalform.llm import turn_repair

ROLES = {"s": "system", "u": "user", "a": "assistant", "?": "tool"}


def plain(rows):
    """The least (cost, initials) over all edits, one row and one inserted turn at a time."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    labels = {"": (0, "")}

    def with_inserts(labels):
        for _ in range(4):
            for last, (cost, audit) in list(labels.items()):
                for kind in follows[last].replace("s", ""):
                    label = cost + 5, audit + "I"
                    labels[kind] = min(labels.get(kind, label), label)
        return labels

    for role, fault in rows:
        following = {}
        for last, (cost, audit) in with_inserts(labels).items():
            ways = [(last, 2, "D")]
            if fault not in "bd":
                extra = 5 * (fault == "t")
                ways += [(k, extra, "K") if k == role else (k, extra + 1, "R")
                         for k in follows[last] if k == role or k != "s"]
            for kind, step, initial in ways:
                label = cost + step, audit + initial
                following[kind] = min(following.get(kind, label), label)
        labels = following
    return min(v for k, v in with_inserts(labels).items() if k in ("", "a"))


def codes(rng, n):
    return [rng.choice("suuaaa?") + rng.choice("----bdt") for _ in range(n)]


def test_two_sided_search_equals_plain_search():
    rng = random.Random(1)
    for n in list(range(1, 9)) * 150:
        rows = codes(rng, n)
        found = min(filter(None, (turn_repair.cheapest_edits(rows, "", end) for end in ("", "a"))))
        assert found == plain(rows), rows


def test_pieces_join_to_the_whole():
    rng = random.Random(2)
    for n in (5, 12, 40):
        for _ in range(20):
            rows = codes(rng, n)
            cuts = sorted({0, n, *rng.sample(range(1, n), 3)})
            parts = ["".join(rows[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
            ways = [turn_repair.piece_edits(p, k == 0, k == len(parts) - 1) for k, p in enumerate(parts)]
            assert turn_repair.join_pieces(ways) == plain(rows)


def test_repair_of_invented_conversations(spark, monkeypatch):
    # Made-up turns: sound, with a gap, blank, repeated, truncated and null values, an odd role, no conversation id.
    monkeypatch.setattr(turn_repair, "PIECE", 4)
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"), (1, 5, "user", "Hi."), (1, 6, "tool", "cut"),
            (2, 0, "assistant", None), (None, None, "user", "Well?"), (None, 1, None, "So."),
            *((3, k, "user" if k % 2 else "assistant", f"Turn {k}.") for k in range(1, 31))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, number string")
    report, turns = turn_repair.repair_conversations(frame)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {1: (3, 0, 1, 1, 1, 4, "KKDD"), 2: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 0, 1, 1, "KR"),
                     3: (0, 0, 0, 0, 0, 0, "K" * 30)}
    texts = {}
    for row in turns.orderBy("number").collect():
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    assert texts[1] == [("user", "Hi."), ("assistant", "Yes!")] and 2 not in texts and len(texts[3]) == 30
    assert texts[None] == [("user", "Well?"), ("assistant", "So.")]
    empty = turn_repair.repair_conversations(frame.limit(0))
    assert empty[0].count() == empty[1].count() == 0
