"""Tokens, text probabilities, vectors, archives and quotations on rows made up for these tests."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from datetime import datetime, timezone

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cohortkit.llm import quotes, sentencepiece_codec, subword_lm, vector_dups, warc
from cohortkit.llm.components import Forest
from cohortkit.llm.tables import Scratch


@pytest.fixture(scope="module")
def model():
    return sentencepiece_codec.read_model()


def test_encoding_equals_the_library(spark, model):
    rng, own = random.Random(2), SentencePieceProcessor(model_proto=model)
    signs = "ab the   \n\t▁éß日本語한\U0001d538\x00.,in er<s>0x"
    texts = [None, "", "  ", "▁", "a" * 3000, *("".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(500))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    encoded = sentencepiece_codec.encode_texts(docs, model)
    decoded = {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(encoded, model).collect()}
    for r in encoded.collect():
        ids = own.encode(texts[r.doc_id] or "")
        assert r.ids == ids and decoded[r.doc_id] == own.decode(ids)


def test_lattice_sums_over_all_ways_to_cut(model):
    pieces = [b" a", b" ab", b"b", b"ab", b"c", b" ", b"a"]
    p = np.array([0.2, 0.1, 0.2, 0.1, 0.1, 0.1, 0.1])
    lattice = subword_lm.Lattice(pieces, math.log(0.1), np.log(p))

    def ways(rest: bytes) -> float:
        return 1.0 if not rest else sum(q * ways(rest[len(x) :]) for x, q in zip(pieces, p) if rest.startswith(x))

    rows = np.frombuffer(b" abc aab", np.uint8).reshape(2, 4)
    assert np.allclose(np.exp(lattice.score(rows)), [ways(b" abc"), ways(b" aab")])
    used = np.zeros(len(pieces))
    lattice.score(rows[:1], np.ones(1), used)
    assert math.isclose(sum(u * len(x) for u, x in zip(used, pieces)), 4)


def test_text_probabilities(spark, model):
    texts = {i: " ".join(random.Random(i).choices(["The", "cat", "sat", "émigré", "x" * 500], k=i % 7)) for i in range(60)}
    docs = spark.createDataFrame([*texts.items(), (100, None)], "doc_id long, text string")
    texts[100] = ""
    tokens = {i: [*t.replace("T", "t").split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in t)
    total, kinds = sum(counts.values()), len(counts)
    for r in subword_lm.score_documents(docs, model).collect():
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in tokens[r.doc_id])
        assert math.isclose(r.base_score, want, rel_tol=1e-9) and r.train_tokens == total and r.n_tokens == len(tokens[r.doc_id])
        assert r.score < 0 and r.words_score < 0 and r.n_known == sum(counts[w] > 0 for w in tokens[r.doc_id])
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 1)


def test_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "TILE", 20)
    monkeypatch.setattr(vector_dups, "PACK_BYTES", 50 * 24 * 8)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(10, 24))
    rows = [(int(i), (centres[i % 10] * rng.uniform(1, 9) + rng.normal(size=24) * 0.45).tolist()) for i in range(300)]
    rows += [(300 + i, rows[5][1]) for i in range(5)]
    odd = [(400, None), (401, []), (402, [0.0] * 24), (403, [math.nan] * 24), (404, [1.0, None]), (405, [math.inf] * 24)]
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    forest, links = Forest(), near.sum(axis=1)
    forest.join((rows[a][0], rows[b][0]) for a, b in np.argwhere(near))
    found = vector_dups.near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()
    want = {i: (int(links[k]), forest.root(i)) for k, (i, _) in enumerate(rows)} | {i: (0, i) for i, _ in odd}
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == want and 0 < near.sum() < near.size / 2


def test_no_vectors(spark):
    assert not vector_dups.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect()


def test_archives_with_marks_in_payloads(spark):
    # A payload that looks like a record of its own, one that is cut by marks, and repeated ones.
    trap = f"a{warc.MARK}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{warc.MARK}b"
    pages = [(1, "http://a b", trap), (2, None, "same"), (3, "u", "same"), (4, "u", None), (5, "u", ""), (2**60 + 1, "u", "é" * 9), (6, "u", trap)]
    rows = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(1)).collect()
    first = {"same": 2, "": 4, trap: 1}
    want = set()
    for i, _, html in pages:
        raw = (html or "").encode()
        other = first.get(html or "", i)
        kind = ("response", None) if other == i else ("revisit", other)
        want.add((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), *kind))
    assert len(rows) == len(pages) and set(map(tuple, rows)) == want


def test_headers_of_archives(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], "page_id long, url string, html string")
    scratch, zone = Scratch(spark, "headers"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        warc.write_archives(pages, f"{scratch.root}/archives", scratch)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    text = "".join(r[0] for r in spark.read.text(f"{scratch.root}/archives", wholetext=True).collect())
    times = [datetime.strptime(t, "%Y-%m-%dT%H:%M:%SZ") for t in re.findall("WARC-Date: (.*)\r", text)]
    assert len(times) == 2 and all(abs((datetime.now(timezone.utc).replace(tzinfo=None) - t).total_seconds()) < 600 for t in times)
    assert text.count("WARC-Profile: ") == text.count("WARC-Type: revisit") == 1


def test_record_without_http_header():
    raw = b"WARC-Type: resource\r\nContent-Type: text/plain\r\nContent-Length: 9\r\n\r\nab\r\n\r\nabc"
    assert warc.parse_record(raw)["bytes"] == 9


def test_archives_read_in_many_parts(spark):
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    pages = spark.range(300).selectExpr("id AS page_id", "'u' AS url", f"concat(repeat('x', int(id)), '{warc.MARK}'.x, id)".replace("'.x", "'") + " AS html")
    scratch = Scratch(spark, "parts")
    warc.write_archives(pages.coalesce(1), f"{scratch.root}/archives", scratch)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        rows = warc.read_archives(spark, f"{scratch.root}/archives", scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert sorted((r.page_id, r.bytes) for r in rows) == [(i, i + len(warc.MARK) + len(str(i))) for i in range(300)]


def test_conversations(spark):
    # Made-up mail.
    rows = [
        ("a", 1, 10, "Shall we meet? Noon is fine."),
        ("a", 2, 11, "> Shall we meet?\n> Noon is\n> fine.\nYes. At the gate."),
        ("a", 3, 12, "> > shall we meet?\n> Yes. At the\n> gate.\nGood."),
        ("a", 4, 13, ">> Shall we meet?\n> A lost message.\nAnd me?"),
        ("b", 5, 14, "> Shall we meet?\nOther channel"),
        (None, 6, 15, None),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "channel string, sent long, message_id long, text string")).collect()
    got = {r.message_id: (r.conversation_id, r.parent_id, r.depth, r.text) for r in found}
    assert got == {
        10: (10, None, 0, "Shall we meet? Noon is fine."),
        11: (10, 10, 1, "Yes. At the gate."),
        12: (10, 11, 2, "Good."),
        13: (10, 10, 1, "And me?"),
        14: (14, None, 0, "Other channel"),
        15: (15, None, 0, ""),
    }


def test_quotes_of_recurring_sentences(spark):
    # Made-up mail.
    rows = [
        ("a", 1, 1, "I agree."),
        ("a", 2, 2, "Ship it."),
        ("a", 3, 3, "I agree. Ship it. Today."),
        ("a", 4, 4, "I agree. Ship it."),
        ("a", 5, 5, "> I agree. Ship it. Today.\nWhy?"),
        ("a", 6, 6, "> I agree.\nFine.\n> Ship it.\nNo."),
        ("a", 7, 7, "> Ship it. Today.\nNever."),
        ("a", 7, 8, "> Ship it. Today.\nNever."),
        ("a", 8, 9, "> Never.\nNever."),
    ]
    found = quotes.conversations(spark.createDataFrame(rows, "channel string, sent long, message_id long, text string")).collect()
    assert {r.message_id: r.parent_id for r in found} == {1: None, 2: None, 3: None, 4: None, 5: 3, 6: 4, 7: 3, 8: 3, 9: 8}


def test_one_phrase_over_many_tasks(spark):
    # Everyone quotes and repeats the same made-up words.
    rows = spark.range(3000).selectExpr("'a' AS channel", "id AS sent", "id AS message_id", "if(id % 3 = 0, 'Me too.', '> Me too.\nGood ' || id) AS text")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = quotes.conversations(rows).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert {r.message_id: r.parent_id for r in found} == {i: i - i % 3 if i % 3 else None for i in range(3000)}


def test_pipeline_runs(spark, data_root):
    import corpus_pipeline

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert 0 < out.count() < docs.count() and out.where("NOT restored").isEmpty()
