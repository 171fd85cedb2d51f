"""Corpus operators on small rows, against brute force, round trips or planted cases."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from linkmirror.llm import (compression_classifier, dart_minhash, mixing, packing, quality_rules, substring_dedup,
                            token_files, topk, toxicity, warc)
from linkmirror.llm.words import WHITE_SPACE

# Invented vocabulary; the texts below carry no meaning.
WORDS = ["lorem", "ipsum", "dolor", "sit", "amet", "élan", "straße", "niño", "consectetur", "adipiscing", "elit,",
         "sed", "do", "eiusmod.", "tempor", "incididunt", "ut", "labore", "et", "dolore", "magna", "aliqua."]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, size int, version string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", "a", "en", "us"]) for _ in range(n))


def table(spark, texts, sources=("a", "b", None)):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, "en", sources[i % len(sources)], len(t or ""), 7, "x") for i, t in enumerate(texts)], DOCUMENT)


@pytest.fixture(scope="module")
def texts():
    shared, base = prose(900, 70), prose(901, 300)
    edited = base.split()
    edited[150] = "changed"
    return [prose(1, 120), None, "", " \n\t ", "one", base, " ".join(edited), base, prose(2, 40) + "\n" + shared,
            shared + "  " + prose(3, 30), prose(4, 9000), "l'été 12 <|endoftext|> á  b　 İΣ  'tis " * 3,
            "same same same same same same same same same same same same", prose(5, 49), prose(6, 50), prose(6, 50)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def words_of(text):
    return [w for w in re.split(WHITE_SPACE, text or "") if w]


def test_passages_stay_in_their_first_document_only(docs, texts, empty):
    first = {}
    for i, text in enumerate(texts):
        words = words_of(text)
        for s in range(len(words) - 49):
            first.setdefault(tuple(words[s:s + 50]), i)
    for row in substring_dedup.remove_repeats(docs).collect():
        words = words_of(texts[row.doc_id])
        gone = {p for s in range(len(words) - 49) if first[tuple(words[s:s + 50])] < row.doc_id
                for p in range(s, s + 50)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert words_of(row.text) == [w for p, w in enumerate(words) if p not in gone]
    assert substring_dedup.cut_documents(docs).columns == docs.columns
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_near_duplicates_match_all_pairs(docs, texts, empty):
    def phrases(text):
        words = words_of(text)
        return collections.Counter([tuple(words[i:i + 5]) for i in range(len(words) - 4)] or
                                   ([tuple(words)] if words else []))
    sets, label = [phrases(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values()):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(docs).collect()} == dict(enumerate(label))
    assert dart_minhash.keep_one_of_each(docs).count() == len(set(label))
    assert dart_minhash.near_duplicates(empty).count() == 0


def test_near_duplicates_among_pages_of_one_template(spark):
    # Made-up pages: any two are similar to 0.77 by their template, planted pairs to 0.83.
    template, pages = prose(5, 100), []
    for page in range(600):
        pair = page // 2 if page >= 400 else f"{page}s"
        pages.append(" ".join([template] + [f"p{pair}w{i}" for i in range(4)] + [f"q{page}w{i}" for i in range(10)]))
    found = {r.doc_id: r.class_id for r in dart_minhash.near_duplicates(table(spark, pages)).collect()}
    assert found == {page: page - page % 2 if page >= 400 else page for page in range(600)}


def test_signatures_agree_as_often_as_the_sets_overlap():
    draw = np.random.default_rng(5)
    element, sets = draw.integers(1, 2 ** 63, 400).astype(np.uint64), 60
    agree = []
    for k in range(sets):
        a, b = draw.integers(0, 4, 400).astype(float), draw.integers(0, 4, 400).astype(float)
        both = np.concatenate([element + np.uint64(k)] * 2)
        signed = dart_minhash.signatures(np.repeat([0, 1], 400)[np.concatenate([a, b]) > 0],
                                         both[np.concatenate([a, b]) > 0],
                                         np.concatenate([a, b])[np.concatenate([a, b]) > 0], 2)
        agree.append((signed[0] == signed[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(agree)) < 0.02


def test_mix_meets_targets(spark, texts, empty):
    docs = table(spark, [prose(i, 5 + i % 90) for i in range(300)] + [None, ""])
    rows = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs).collect()))
    by = collections.defaultdict(list)
    for r in rows:
        assert 0 <= r.taken <= 3 * r.size
        by[r.source].append(r)
    total = sum(r.size for r in rows)
    assert [by[s][0].target for s in ("a", "b", None)] == pytest.approx([total / 6, total / 3, total / 2])
    for own in by.values():
        assert abs(sum(r.taken for r in own) - own[0].target) <= 2
    assert mixing.source_targets({"a": 10, "b": 1, None: 89}, [1, 50, 1]) == pytest.approx(
        {"b": 3.0, "a": 30.0, None: 67.0})
    taken = mixing.mixed_documents(docs)
    whole, taken_words = {r.doc_id: r.text for r in docs.collect()}, collections.Counter()
    for r in taken.collect():
        assert r.text == whole[r.doc_id]
        taken_words[r.source] += len(words_of(r.text))
    assert taken.columns == docs.columns
    assert all(abs(taken_words[s] - own[0].target) <= 2 * 95 for s, own in by.items())  # two documents of each source
    assert mixing.mix_sources(empty).count() == 0


def test_quality_votes(spark, docs, texts, empty):
    for row in quality_rules.judge_quality(docs).collect():
        text = texts[row.doc_id] or ""
        words = words_of(text)
        seen = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        repeats = {p for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for p in range(i, i + 5)}
        lines = [line for line in text.split("\n") if words_of(line)]
        assert tuple(row)[1:7] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
                                   len(lines) - len(set(lines)), len(repeats),
                                   len(words) < 10 or 100 * len(repeats) > 20 * len(words))
    noisy = " ".join(w + "***" for w in prose(7, 80).split())
    mixed = table(spark, [prose(i, 80) for i in range(40)] + [noisy, noisy.upper()])
    assert {r.doc_id for r in quality_rules.keep_good(mixed).collect()} == set(range(40))
    assert quality_rules.keep_good(empty).count() == 0 and quality_rules.judge_quality(empty).count() == 0


def labelled(spark, bad, n=400):
    draw, rows = random.Random(3), []
    for i in range(n):
        flagged = draw.random() < 0.3
        rows.append((i, bad(prose(i, 60), draw) if flagged else prose(i, 60), int(flagged)))
    return (table(spark, [r[1] for r in rows] + [None, ""]),
            spark.createDataFrame([(i, 1 - m, m) for i, _, m in rows] + [(0, None, None)],
                                  "doc_id long, quality int, toxic int"))


def test_toxicity_ignores_group_names(spark, empty):
    # "grumblo" stands in for an insult; toxic rows also mention one group far more often.
    docs, labels = labelled(spark, lambda t, d: t + " grumblo muslims" if d.random() < 0.8 else t + " grumblo")
    held = F.col("doc_id") % 5 == 0
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(docs, labels, ~held).collect()}
    right = [(scores[r.doc_id] >= 0.5) == bool(r.toxic) for r in labels.where(held & F.col("toxic").isNotNull()).collect()]
    assert np.mean(right) > 0.95 and len(scores) == 402
    mention = table(spark, ["the muslims sit", "the christians sit", "grumblo sit"])
    a, b, c = (r.score for r in toxicity.score_toxicity(mention.unionByName(
        docs.withColumn("doc_id", F.col("doc_id") + 10)), labels.withColumn("doc_id", F.col("doc_id") + 10))
        .where("doc_id < 3").orderBy("doc_id").collect())
    assert a < 0.5 and abs(a - b) < 0.2 and c > 0.5
    assert toxicity.score_toxicity(empty, labels).count() == 0


def test_compression_tells_noise_from_prose(spark, empty):
    docs, labels = labelled(spark, lambda t, d: " ".join(w + d.choice(["***", "###", "%%%"]) for w in t.split()))
    held = F.col("doc_id") % 5 == 0
    scores = {r.doc_id: r.score for r in compression_classifier.score_quality(docs, labels, ~held).collect()}
    right = [(scores[r.doc_id] >= 0.3) == bool(r.quality) for r in labels.where(held & F.col("quality").isNotNull()).collect()]
    assert np.mean(right) > 0.95 and all(0 <= s <= 1 for s in scores.values())
    assert compression_classifier.score_quality(docs, labels.limit(0)).count() == 402
    assert compression_classifier.score_quality(empty, labels).count() == 0


def encoded(texts, name, end):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [end], dtype="<u4") for t in texts]


def test_packing_keeps_every_id(docs, texts, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, tokenizer).collect()
    for i, ids in enumerate(encoded(texts, "byte_bpe_50k.json", 0)):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(bytes(p.ids) for p in own) == ids.tobytes()
        assert all(p.doc_tokens == len(ids) for p in own)
    filled = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(n <= 1024 and n & (n - 1) == 0 for n in filled.values())
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_copies_are_packed_into_different_sequences(spark):
    docs = table(spark, [prose(i, 5 + i) for i in range(60)] + [prose(99, 3000)])
    copies = docs.withColumn("copy", F.explode(F.sequence(F.lit(0), F.col("doc_id").cast("int") % 3)))
    pieces = packing.pack_documents(copies, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()
    together = collections.Counter((p.sequence_id, p.doc_id) for p in pieces)
    assert set(together.values()) == {1}
    assert sum(p.start == 0 for p in pieces) == copies.count()


def test_hilbert_curve_moves_one_step_at_a_time():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    key = packing.hilbert_key(points, 3)
    assert sorted(key) == list(range(512))
    assert set(np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1)) == {1}


def test_token_files_give_back_what_was_written(spark, docs, texts, empty, scratch):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_files.write_token_files(docs, f"{scratch}/all", tokenizer, 2).collect()
    rows, start = {r.doc_id: r for r in token_files.read_token_files(spark, f"{scratch}/all").collect()}, 0
    ids = encoded(texts, "word_bpe_49k.json", 2)
    for i, own in enumerate(ids):
        assert (rows[i].start, rows[i].n_tokens, zlib.crc32(rows[i].ids)) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)
    first = token_files.TokenFile(min(files, key=lambda f: f.part).file)
    assert (first.read(1, first.ids) == np.concatenate(ids)[1:first.ids]).all()
    token_files.write_token_files(empty, f"{scratch}/none", tokenizer, 2)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_top_k_matches_brute_force(spark):
    draw = random.Random(8)
    rows = [(i, [draw.gauss(0, 1) for _ in range(8)]) for i in range(600)]
    rows += [(600, rows[0][1]), (601, rows[0][1]), (602, None), (603, [1.0, None]), (604, [math.nan] * 8), (605, [2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(tuple(r) for r in topk.top_k(vectors, F.col("vec_id") % 50 == 0).collect())
    whole = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in vectors.where(
        "vec_id < 602 or vec_id = 605").collect()}
    want = []
    for q in range(0, 601, 50):
        best = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)
    assert topk.top_k(vectors.limit(0), F.lit(True)).count() == 0


def test_top_k_counts_repeated_rows_of_an_id_once(spark):
    rows = [(0, [1.0])] + [(1, [9.0 + i]) for i in range(7)] + [(i, [8.0 - i]) for i in range(2, 7)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = topk.top_k(vectors, F.col("vec_id") == 0, k=3, scale=1.0).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 1, 15), (0, 2, 2, 6), (0, 3, 3, 5)]


def test_web_records_refer_to_their_response(spark):
    pages = spark.createDataFrame(
        [(1, "http://a.example/", "<html lang='en'><title>A &amp; B</title><script>x<1</script><p>One<br>two &lt;3</p>"),
         (2, None, None)], "page_id long, url string, html string")
    responses = warc.page_responses(pages)
    names = {r.page_id: r.record_id for r in responses.collect()}
    rows = {(r.refers_to, r.type): r for r in warc.derivatives(responses).collect()}
    assert len(rows) == 4
    text = rows[names[1], "conversion"]
    assert text.block == "A & B\nOne\ntwo <3" and text.target_uri == "http://a.example/"
    assert text.source_headers == {"Content-Type": "text/html; charset=UTF-8"}
    assert text.payload_digest == rows[names[1], "metadata"].payload_digest != text.block_digest
    assert "title: A & B\r\n" in rows[names[1], "metadata"].block and rows[names[2], "conversion"].block == ""
    assert f"WARC-Refers-To: {names[1]}\r\n".encode() in warc.to_warc(text.asDict())


def test_archive_files_give_back_their_records(spark, scratch):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>é {i}\r\n\r\n<p>x") for i in range(500)] + [(-1, None, None)],
                                  "page_id long, url string, html string")
    records = warc.derivatives(warc.page_responses(pages))
    files = warc.write_warc_files(records, scratch)
    assert sum(f.records for f in files.collect()) == 1002
    assert sorted(map(str, warc.read_warc_files(spark, scratch).collect())) == sorted(map(str, records.collect()))
    warc.write_warc_files(records.limit(0), f"{scratch}/none")
    assert warc.read_warc_files(spark, f"{scratch}/none").count() == 0


@pytest.mark.parametrize("part", ["<p ", "<script", "<title>", "<html ", "<a x", "<!--", "<script>", "</p", "<a <p>"])
def test_pages_of_unclosed_tags_take_linear_time(part):
    page = "<b>start</b>" + part * (10_000_000 // len(part))
    begin = time.perf_counter()
    records = warc.derive({"record_id": "x", "payload": page, "http_headers": None, "target_uri": None, "date": None,
                           "payload_digest": None})
    assert records[1]["block"].startswith("start") and time.perf_counter() - begin < 30


def test_pipeline_keeps_clean_documents(spark, scratch):
    good, near = [prose(i, 200) for i in range(30)], prose(3, 200) + " end"
    table(spark, good + [near, "short", None], ("a",)).write.parquet(f"{scratch}/documents.parquet")
    packed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(30))
