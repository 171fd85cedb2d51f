"""Periodic runs against a search of all periods, on small texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from linkmirror.llm import periodic_runs
from linkmirror.llm.words import split_words

DOCUMENT = "doc_id long, text string, source string, row long, runs int"


def all_runs(words):
    """(start, length, period) of every run, from all periods one by one."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i + period - start
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def made_up(seed):
    """Words from a small alphabet with stretches that repeat."""
    draw, words = random.Random(seed), []
    while len(words) < draw.choice([5, 40, 300]):
        block = [draw.choice("abc") for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 21]))]
        words += (block * 9)[:draw.randint(1, len(block) * 9)]
        words += [draw.choice("abcdefgh") for _ in range(draw.randint(0, 6))]
    return words


def expected(words):
    runs = all_runs(words)
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_fragments_cover_every_run_of_random_texts():
    texts = [" ".join(made_up(seed)) for seed in range(300)]
    for words in split_words(pa.array(texts).cast(pa.binary())):
        row, start, end, period = periodic_runs.fragments(words)
        for i, text in enumerate(texts):
            own = text.split()
            for s, e, p in zip(start[row == i], end[row == i], period[row == i]):
                assert own[s:e - p] == own[s + p:e]


@pytest.mark.parametrize("tile", [4, 1 << 17])
def test_runs_match_all_periods(spark, tile, monkeypatch):
    monkeypatch.setattr(periodic_runs, "TILE", tile)
    texts = [" ".join(made_up(seed)) for seed in range(200)]
    whole = {i: [] for i in range(len(texts))}
    for words in split_words(pa.array(texts).cast(pa.binary())):
        row, start, end, period = periodic_runs.fragments(words)
        for r, s, e, p in zip(*(x.tolist() for x in (row, start, end, period))):
            whole[r].append((s, e - s, p))
    rows = spark.createDataFrame([(i, [tuple(map(int, x)) for x in runs]) for i, runs in whole.items()],
                                 "row long, runs array<struct<start: long, length: long, period: long>>")
    got = {r.row: [tuple(x) for x in r.runs] for r in periodic_runs._stitched(rows).collect()}
    assert got == {i: runs for i, text in enumerate(texts) if (runs := all_runs(text.split()))}


def test_documents_without_their_repeats(spark):
    texts = [" ".join(made_up(seed)) for seed in range(60)]
    texts += [None, "", " \n ", "one", "é " * 6, "same\n" * 20_000, " ".join(map(str, range(5000))) + " x y" * 300,
              texts[3], "  ".join(["a", "b", "c", "d"] * 3), "ab ab ab ab ab"]
    docs = spark.createDataFrame([(i if i != 7 else 6, t, "s", 1, 2) for i, t in enumerate(texts)] +
                                 [(None, "x " * 9, "s", 1, 2)], DOCUMENT)
    got = sorted((r.doc_id is None, r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text)
                 for r in periodic_runs.collapse_runs(docs).collect())
    want = sorted((i is None, i, len((t or "").split()), *expected((t or "").split()))
                  for i, t in [(i if i != 7 else 6, t) for i, t in enumerate(texts) if i != 65] + [(None, "x " * 9)])
    long = [g for g in got if g[1] == 65]
    assert [g for g in got if g[1] != 65] == want
    assert long == [(False, 65, 20_000, [(0, 20_000, 1)], "same")]
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def test_report_names_the_run_with_most_periods(spark):
    docs = spark.createDataFrame([(1, "a b " * 4 + "c " * 8 + "d " * 8, "s", 1, 2), (2, None, "s", 1, 2)], DOCUMENT)
    one, two = periodic_runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(one)[1:6] == (3, 8, 8, 1, 8000)
    assert tuple(two)[1:6] == (0, None, None, None, None) and len(two.runs_sha256) == 64
