"""Text operators compared with plain Python on texts put together at random.  All texts are made up."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa

from normalform.llm import chat, fingerprints, personal_data, quality_classifier, quality_rules, secrets


def texts_of(parts, n=150, seed=1):
    random = np.random.default_rng(seed)
    return [None, "", *("".join(random.choice(parts, int(random.integers(1, 14)))) for _ in range(n))]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def spans_found(text, rules):
    """Matches per kind, left to right without overlaps; those that fail their check are dropped."""
    found = [(m.start(), k, m.end()) for k, (_, pattern, keep) in enumerate(rules)
             for m in re.finditer(pattern, text or "") if keep(m)]
    return [(rules[k][0], start, end) for start, k, end in sorted(found)]


def compare_spans(rows, texts, rules):
    hits = 0
    for row in rows:
        expected = spans_found(texts[row.doc_id], rules)
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in expected)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest(), texts[row.doc_id]
        assert all(row[f"n_{kind}"] == sum(e[0] == kind for e in expected) for kind, _, _ in rules)
        hits += len(expected)
    assert hits > 50 and len(rows) == len(texts)


def test_known_secrets(spark):
    texts = texts_of(["token", "Secret", "api_key", "APIKEY", "passwd", '"', "'", " ", "  ", ":", "=", "abcd", "1234", "é",
                      "AKIA", "ABCDEFGH", "AKIAQRSTUVWXYZ234", "0a1b2c3d4e5f6071", "0a1b2c3d" * 4, "token=", "secret: ", "abcd1234ef", "𝒳", "\n", ".", "-"], 300)
    rules = [("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
              lambda m: len(m[2]) >= 8),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)]
    compare_spans(secrets.secrets_per_document(frame(spark, texts)).collect(), texts, rules)


def test_entropy_of_every_window(spark):
    random = np.random.default_rng(6)
    alphabets = ["0123456789abcdef", "abcdefghijklmnop0123456789", "ABCabc019+/xyzKLM"]
    texts = ["".join(random.choice(list(alphabets[k % 3])[:int(random.integers(6, 27))], 20 + k % 30)) + "a1"
             for k in range(150)]
    size, seen = secrets.WINDOW, 0
    for row in secrets.secrets_per_document(frame(spark, texts)).collect():
        text = texts[row.doc_id]
        limit = (secrets.HEX_BITS if re.fullmatch("[0-9a-fA-F]+", text) else secrets.ONE_CASE_BITS
                 if re.fullmatch("[0-9a-z]+|[0-9A-Z]+", text) else secrets.BASE64_BITS)
        bits = [-sum(n / size * math.log2(n / size) for n in Counter(text[k:k + size]).values())
                for k in range(len(text) - size + 1)]
        if any(abs(b - limit) < 1e-9 for b in bits) or any(re.search(p, text) for p in secrets.ALLOWED):
            continue
        hot = [k for k, b in enumerate(bits) if b >= limit]
        expected = [f"entropy:{hot[0]}:{hot[-1] + size}"] if hot else []
        assert [s for s in row.spans.split(",") if s.startswith("entropy")] == expected, text
        seen += 1
    assert seen > 100


def luhn(text):
    digits = [int(c) for c in re.sub("[^0-9]", "", text)][::-1]
    return 14 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0


def test_known_personal_data(spark):
    texts = texts_of(["a", "b.c", "@", "x.org", ".", "-", "_", " ", "+", "12", "7", "255", "256", "1.2.3.4", "(", ")", "é",
                      "4111 1111 1111 1111", "5500-0000-0000-0004", "+1 555 123 4567", "me@b.example", "order ", "\n"], 300)
    rules = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m[0].split("."))) <= 255),
             ("card", "[0-9]([ -]?[0-9])+", lambda m: luhn(m[0])),
             ("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15)]
    compare_spans(personal_data.personal_data_per_document(frame(spark, texts)).collect(), texts, rules)


def test_digests_of_conversations(spark):
    texts = texts_of(["### ", "\\", "</turn>", "Assistant: ", "user", "\n", "𝒳", "hello"], 60)
    rows = [(k % 9, k, ["user", "assistant", "system"][k % 3], t) for k, t in enumerate(texts)]
    found = chat.conversation_digests(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string"))
    for row in found.collect():
        turns = [(r[2], r[3] or "") for r in rows if r[0] == row.conv_id]
        loss = "".join(t for role, t in turns if role == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in turns).encode()).hexdigest()
        assert (row.n_turns, row.loss_chars) == (len(turns), len(loss)) and row.formatted_chars > len(loss)
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()
    assert found.count() == 9


def test_chosen_hashes_are_the_rightmost_minima():
    for text in [t or "" for t in texts_of(["ab", "a", "aaaaaaaa", "xyz ", "𝒳", "hello world "], 60)] + ["ab" * 400]:
        hashes, _ = fingerprints.winnow(text, window=1)
        window, chosen = min(fingerprints.WINDOW, 1 + len(hashes) // 8), set()
        for start in range(len(hashes) - window + 1 if len(hashes) else 0):
            chosen.add(min(range(start, start + window), key=lambda k: (hashes[k], -k)))
        found = fingerprints.winnow(text)
        assert found[1].tolist() == sorted(chosen)
        assert found[0].tolist() == [hashes[k] for k in sorted(chosen)]


def labelled_texts(spark):
    random = np.random.default_rng(8)
    texts = [" ".join(random.choice(["good", "plain", "words", "here", "and", "there"] if k % 2 else ["#", "|", "$$", "buy", "now"], 40))
             for k in range(300)]
    return frame(spark, [*texts, None, "", "one two"]), [(k, k % 2) for k in range(300)]


def test_verdicts_of_the_rules(spark):
    docs, labels = labelled_texts(spark)
    table = spark.createDataFrame(labels, "doc_id long, quality int")
    rules = quality_rules.train(docs, table)
    shares = quality_rules.document_counts(docs).orderBy("doc_id").toPandas()
    columns = {c: shares[c].to_numpy() for c in quality_rules.SHARES}
    caught = np.logical_or.reduce([np.zeros(len(shares), bool), *(quality_rules._covers(r, columns) for r in rules)])
    rows = quality_rules.judge_documents(docs, table).orderBy("doc_id").collect()
    assert len(rules) > 0 and len(rows) == len(shares)
    for row, bad in zip(rows, caught, strict=True):
        failed = row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        assert (row.base_failed, row.kept) == (failed, not failed and not bad)


def test_held_out_labels_are_never_learned(spark):
    docs, labels = labelled_texts(spark)
    held = {k for k in range(303) if zlib.crc32(str(k).encode()) % 5 == 0}
    turned = [(k, 1 - q if k in held else q) for k, q in labels]
    first, second = ({r.doc_id: r for r in quality_classifier.document_quality(
        docs, spark.createDataFrame(rows, "doc_id long, quality int")).collect()} for rows in (labels, turned))
    assert first == second and {k for k, r in first.items() if r.held_out} == held and len(first) == 303
    assert all(r.predicted == (r.score >= quality_classifier.THRESHOLD) and 0 <= r.score <= 1 for r in first.values())
    assert np.mean([first[k].predicted == q for k, q in labels if k in held]) > 0.95
    alone = quality_classifier.scores(pa.array([""]), np.zeros(quality_classifier.SIZE + 1, np.float32))
    assert alone[0] == 0.5
