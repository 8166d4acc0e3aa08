"""Whole-corpus operators on invented documents: round trips, totals, held-out accuracy."""

from __future__ import annotations

import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa

import corpus_pipeline
from normalform.llm import mixing, packing, quality_classifier, token_files
from normalform.llm.labels import labelled_sample
from normalform.llm.tokens import WordEncoder, default_tokenizer, encoder

FIELDS = "doc_id bigint, text string, lang string, source string, n_chars bigint, number string"


def corpus(spark, n=120):
    """Word salad of several lengths, with empty and null texts and a missing source."""
    random = np.random.default_rng(2)
    rows = []
    for i in range(n):
        text = " ".join(f"w{k}" for k in random.integers(0, 900, int(random.integers(1, 900))))
        text = [None, "", text][min(i % 40, 2)]
        rows.append((i, text, "en", [None, "a", "b", "b", "b"][i % 5], len(text or ""), "clash"))
    return spark.createDataFrame(rows, FIELDS)


def test_code_lengths_are_limited_and_complete():
    counts = np.array([0, 1, 1, *(2 ** k for k in range(40))])
    lengths = token_files.code_lengths(counts)
    assert lengths[0] == 0 and lengths.max() == token_files.MAX_BITS
    assert sum(2.0 ** -int(b) for b in lengths if b) == 1
    assert token_files.code_lengths(np.array([0, 5])).tolist() == [0, 1]
    assert token_files.code_lengths(np.array([0, 0])).tolist() == [0, 0]


def test_token_files_read_back(spark):
    docs = corpus(spark)
    found = {r.doc_id: r for r in token_files.token_file_round_trip(docs).collect()}
    tokenizer, start = encoder(default_tokenizer()).tokenizer, 0
    for row in docs.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_places_of_equal_ids_are_fixed(spark):
    # Made-up documents: many rows share an id or have none.
    docs = spark.createDataFrame([([None, 5, 6][i % 3], f"text {i % 50} " * (i % 7)) for i in range(200)],
                                 "doc_id long, text string")
    once = sorted(token_files.token_file_round_trip(docs).collect(), key=str)
    again = sorted(token_files.token_file_round_trip(docs.orderBy("text").repartition(5)).collect(), key=str)
    assert once == again
    place = 0
    for row in sorted(once, key=lambda r: r.start):
        assert row.start == place
        place += row.n_tokens


def test_mix_meets_its_targets(spark):
    docs = corpus(spark)
    source = {r.doc_id: r.source for r in docs.collect()}
    taken, target = defaultdict(int), {}
    rows = mixing.words_taken(docs).collect()
    for row in rows:
        assert 0 <= row.taken <= 2 * row.size
        taken[source[row.doc_id]] += row.taken
        target[source[row.doc_id]] = row.target
    assert all(abs(taken[s] - target[s]) <= 0.03 * target[s] for s in target)
    assert sorted(rows) == sorted(mixing.words_taken(docs.repartition(3)).collect())
    assert mixing.targets([100, 100, 100], [5, 2, 1]) == [200, 500 / 3, 250 / 3]
    for size in (1, 2, 3, 100, 1000):
        assert sorted(mixing.permuted(np.arange(size), size, 9)) == list(range(size))


def test_mix_of_missing_and_repeated_ids(spark):
    # Made-up documents: 20 without an id, 20 rows of one id, 5 of them equal, and 20 with their own ids.
    texts = [" ".join(f"d{max(i - 5, 0) if 20 <= i < 26 else i}x{k}" for k in range(300 + i)) for i in range(60)]
    ids = [None] * 20 + [7] * 20 + list(range(100, 120))
    frame = spark.createDataFrame([(d, t, "en", "a", len(t), "") for d, t in zip(ids, texts, strict=True)], FIELDS)
    rows = mixing.words_taken(frame).collect()
    assert len(rows) == 60 and all(r.taken <= 2 * r.size for r in rows)
    target = rows[0].target
    assert abs(sum(r.taken for r in rows) - target) <= 0.03 * target
    assert sum(r.taken for r in rows if r.doc_id is None) > 0
    mixed = mixing.mixed_documents(frame).collect()
    assert abs(sum(len(r.text.split()) for r in mixed) - target) <= 0.03 * target
    assert {r.doc_id for r in mixed} >= {None, 7}


def test_every_slot_owed_is_filled_once(spark):
    owed, blocks = [30000, 0, 700, 9001], [16000, 0, 700, 4600]
    rows = mixing._slots(owed, blocks, spark).collect()
    assert len({(r.shard, r.slot) for r in rows}) == len(rows) == sum(owed)
    used = defaultdict(lambda: defaultdict(int))
    for r in rows:
        used[r.number][r.block] += 1
    for k, (slots, size) in enumerate(zip(owed, blocks, strict=True)):
        assert sum(used[k].values()) == slots and set(used[k]) <= set(range(size))
        assert all(slots // size <= used[k][b] <= -(-slots // size) for b in range(size))
    assert mixing._slots([0, 0], [0, 0], spark).count() == 0


def test_draws_of_a_very_large_mix():
    # 4 * 10 ** 12 slots are planned; only a few shards of them are drawn.
    owed = np.array([3 * 10 ** 12, 0, 10 ** 12 + 1])
    drawn = np.array([mixing.shard_draw(owed, shard) for shard in range(10 ** 8, 10 ** 8 + 50)])
    assert (drawn.sum(axis=1) == mixing.SHARD).all() and drawn[:, 1].sum() == 0
    assert abs(drawn[:, 0].mean() / mixing.SHARD - 0.75) < 0.005 and len(set(drawn[:, 0])) > 20
    turn = np.arange(5000) + 2 * 10 ** 12 - 2500
    found = mixing.block_of(np.zeros(5000, int), turn, np.array([2 * 10 ** 12]))
    assert found.min() >= 0 and found.max() < 2 * 10 ** 12 and len(set(found)) == 5000


def test_encoding_in_parts_changes_nothing():
    # Made-up words, so that the encoder forgets some between the parts.
    texts = pa.array([" ".join(f"w{k * n}x" for k in range(n)) for n in range(40)] + [None, ""])
    whole = WordEncoder(default_tokenizer()).encode(texts)
    parts = WordEncoder(default_tokenizer(), 50).encode_in_parts(texts, 500)
    assert all(np.array_equal(a, b) for a, b in zip(whole, parts, strict=True))


def test_packing_places_every_id_once(spark):
    docs = corpus(spark)
    sequences, pieces = defaultdict(list), defaultdict(list)
    for row in packing.packed_documents(docs).collect():
        sequences[row.sequence_id].append((row.offset, row.length))
        pieces[row.doc_id].append((row.start, bytes(row.ids)))
    for parts in sequences.values():
        ends = np.cumsum([p[1] for p in sorted(parts)])
        assert [p[0] for p in sorted(parts)] == [0, *ends[:-1]]
        assert ends[-1] <= 2048 and int(ends[-1]).bit_count() == 1
    tokenizer = encoder(default_tokenizer()).tokenizer
    for row in docs.collect():
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p[1] for p in sorted(pieces[row.doc_id])) == np.array(ids, "<u4").tobytes()


def test_classifier_on_documents_it_has_not_seen(medium):
    import duckdb
    rows = duckdb.sql(f"select text, quality from '{medium}/documents.parquet' join '{medium}/labels.parquet' "
                      "using (doc_id) order by hash(doc_id)").fetchall()
    texts, labels = pa.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    half = len(rows) // 2
    weights = quality_classifier.learn_weights(texts[:half], labels[:half].tolist())
    scores = quality_classifier.scores(texts[half:], weights)
    assert np.mean((scores >= quality_classifier.THRESHOLD) == labels[half:]) > 0.93
    assert 0 <= quality_classifier.scores(pa.array(["", None]), weights)[0] <= 1


def test_scores_do_not_depend_on_other_texts():
    # Made-up texts: one long, many short, some empty.
    random = np.random.default_rng(4)
    texts = [" ".join(f"w{k}" for k in random.integers(0, 99, n)) for n in (30000, *random.integers(0, 40, 200))]
    weights = random.normal(size=quality_classifier.SIZE + 1).astype(np.float32)
    together = quality_classifier.scores(pa.array(texts), weights)
    assert together.tolist() == [quality_classifier.scores(pa.array([t]), weights)[0] for t in texts]


def test_sample_stays_within_its_bound(spark):
    # Made-up labels: ids that repeat in both tables, and missing ones.
    ids = [1, 1, 1, 2, 2, None, 3, 4]
    docs = spark.createDataFrame([(i, f"text {k}") for k, i in enumerate(ids)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, k % 2) for k, i in enumerate(ids)], "doc_id long, quality int")
    rows = labelled_sample(docs, labels, "quality", 3).collect()
    assert len(rows) == 3 == len({r.doc_id for r in rows})


def test_pipeline_stages(spark, small):
    for docs in (corpus(spark, 0), corpus(spark, 60)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, small)
            if name != "packing":
                assert found.columns == docs.columns
                docs = spark.createDataFrame(found.collect(), FIELDS)
            else:
                found.count()
