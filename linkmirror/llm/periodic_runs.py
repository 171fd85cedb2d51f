"""Finds stretches of words that repeat with a fixed period, and cuts the repeats.

A run is a stretch in which words ``period`` apart are always equal and which
no neighbouring word extends.  Only runs of four periods or more count.

Periods are searched by octave: ``B <= period < 2B`` for B = 1, 2, 4, ...  For
each octave a document is laid out in overlapping tiles with a boundary every B
words.  At a boundary the Z-function tells how far the words from there repeat
at each offset.  Inside a run of the octave the next ``2B`` words after a
boundary come back after exactly one period and not before, so the first offset
at which they do is the only one to follow.  Each tile is solved on its own and
gives fragments of runs.  Fragments are shuffled by document and period and
stitched where they overlap by a period.  A run whose period is a multiple of a
smaller one covers the same words as the run of the smaller one and is dropped.

The Z-function is read off prefix hashes of the words (64 bits), so all
boundaries of a tile are solved at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmirror.llm.words import Words, split_words
from linkmirror.sources.tables import new_run_folder, write_table

REPEATS = 4
LEAST_WORDS = 6
#: Words whose offsets are compared at once.
TILE = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_RUNS = "array<struct<start: long, length: long, period: long>>"


class _Prefixes:
    """Equality of any two stretches of a word sequence, by polynomial hashes."""

    def __init__(self, words: np.ndarray):
        steps = np.full(len(words) + 1, _BASE, dtype=np.uint64)
        steps[0] = 1
        self._powers = np.cumprod(steps)
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(words * self._powers[:-1])))

    def equal(self, at: np.ndarray, offset: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether ``length`` words from ``at`` come back ``offset`` words later."""
        here = (self._sums[at + length] - self._sums[at]) * self._powers[offset]
        return here == self._sums[at + offset + length] - self._sums[at + offset]

    def reach(self, at: np.ndarray, offset: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words from ``at`` on (or before it) come back ``offset`` later, up to ``limit``."""
        low, high = np.zeros_like(limit), limit.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.equal(at - middle if back else at, offset, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low


def _solve_tile(text: _Prefixes, at: np.ndarray, first: np.ndarray, last: np.ndarray, base: int) -> tuple:
    """Start, end and period of the fragments at boundaries ``at`` of texts ``first`` to ``last``."""
    offsets = base + np.arange(base)
    fits = at[:, None] + offsets + 2 * base <= last[:, None]
    same = text.equal(at[:, None], np.where(fits, offsets, 0), 2 * base) & fits
    found = np.flatnonzero(same.any(axis=1))
    at, first, last, period = at[found], first[found], last[found], base + same[found].argmax(axis=1)
    before = text.reach(at, period, np.minimum(at - first, base), back=True)
    after = text.reach(at, period, np.minimum(last - at - period, 3 * base))
    # Neighbouring boundaries of one run become one fragment.
    fresh = np.ones(len(at), dtype=bool)
    fresh[1:] = (np.diff(at) != base) | (np.diff(period) != 0) | (np.diff(first) != 0)
    opens = np.flatnonzero(fresh)
    closes = np.append(opens[1:], len(at))[:len(opens)] - 1
    return (at - before)[opens], (at + period + after)[closes], period[opens]


def fragments(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, start, end and period of fragments of runs; starts and ends count from the text's first word."""
    text, out, base = _Prefixes(words.hash), [], 1
    count = np.diff(words.first_word)
    while (rows := np.flatnonzero(count >= max(REPEATS * base, LEAST_WORDS))).size:
        boundaries = count[rows] // base - 2
        row = np.repeat(rows, boundaries)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(boundaries) - boundaries, boundaries)
        first, last = words.first_word[row], words.first_word[row + 1]
        step = max(1, TILE // base)
        for tile in range(0, len(row), step):
            some = slice(tile, tile + step)
            start, end, period = _solve_tile(text, first[some] + nth[some] * base, first[some], last[some], base)
            own = np.searchsorted(words.first_word, start, side="right") - 1
            out.append((own, start - words.first_word[own], end - words.first_word[own], period))
        base *= 2
    if not out:
        return (np.zeros(0, dtype=np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*out))


def _joined(words: Words, row: int, kept: np.ndarray | None = None) -> bytes:
    """The words of a text with one blank between them."""
    some = slice(words.first_word[row], words.first_word[row + 1])
    start, end = words.start[some], words.end[some]
    if kept is not None:
        start, end = start[kept], end[kept]
    if not len(start):
        return b""
    data = words.data[start[0]:end[-1]].tobytes()
    return b" ".join([data[a:b] for a, b in zip((start - start[0]).tolist(), (end - start[0]).tolist())])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text")):
            row, start, end, period = fragments(words)
            order = np.argsort(row, kind="stable")
            cuts = np.searchsorted(row[order], np.arange(words.rows + 1)).astype(np.int32)
            found = pa.StructArray.from_arrays(
                [pa.array(start[order]), pa.array((end - start)[order]), pa.array(period[order])],
                ["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(words.first_row, words.rows), pa.array(np.diff(words.first_word)),
                 pa.array([_joined(words, i) for i in range(words.rows)], pa.binary()),
                 pa.ListArray.from_arrays(cuts, found)], ["doc_id", "n_words", "text", "runs"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep each run's first period only."""
    for batch in batches:
        runs, texts = batch.column("runs").to_pylist(), []
        for words in split_words(batch.column("text")):
            for row in range(words.rows):
                kept = np.ones(words.first_word[row + 1] - words.first_word[row], dtype=bool)
                for run in runs[words.first_row + row]:
                    kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                texts.append(_joined(words, row, kept))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.binary()))


def _stitched(found: DataFrame) -> DataFrame:
    """All runs of each row, by start and period: ``row, runs``."""
    pieces = found.select("row", F.explode("runs").alias("run")).select("row", "run.*")
    order = Window.partitionBy("row", "period").orderBy("start", "length")
    reached = F.max(F.col("start") + F.col("length")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True))
    runs = (pieces.withColumn("apart", apart.cast("int")).withColumn("run", F.sum("apart").over(order))
            .groupBy("row", "period", "run")
            .agg(F.min("start").alias("start"), F.max(F.col("start") + F.col("length")).alias("end"))
            .withColumn("length", F.col("end") - F.col("start"))
            .where((F.col("length") >= REPEATS * F.col("period")) & (F.col("length") >= LEAST_WORDS))
            .groupBy("row", "start", "length").agg(F.min("period").alias("period")))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Each document with its periodic runs, and its words without the repeats.

    Returns ``doc_id, n_words, runs, text``: ``runs`` has the number of the
    first word (from 0), the words and the smallest period of every run of
    at least four periods and six words, by start, then period; they may
    overlap.  ``text`` has the words that no run holds after its first period,
    with one blank between them.

    A null or empty text has no words and no runs.  Repeated ids and rows
    without an id are documents of their own.  Other columns do not matter.
    An empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "periodic_runs")
    layout = f"doc_id long, n_words long, text binary, runs {_RUNS}"
    searched = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
                .mapInArrow(_search, layout))
    # Most texts have no run and are done here; only the others are kept for the second step.
    found = write_table(searched.where(F.size("runs") > 0).withColumn("row", F.monotonically_increasing_id()), folder)
    cut = (found.drop("runs").join(_stitched(found), "row", "left")
           .select("doc_id", "n_words", "text", F.coalesce("runs", F.array().cast(_RUNS)).alias("runs"))
           .mapInArrow(_cut, layout))
    return (searched.where(F.size("runs") == 0).unionByName(cut)
            .select("doc_id", "n_words", "runs", F.col("text").cast("string").alias("text")))


def strongest_run(runs: str = "runs") -> Column:
    """The run with most periods, the first of several: a null where there is none."""
    # Exact comparison of length / period, without division.
    return F.aggregate(F.slice(runs, 2, F.greatest(F.size(runs), F.lit(1))), F.get(runs, F.lit(0)),
                       lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"],
                                                run).otherwise(best))


def run_report(docs: DataFrame) -> DataFrame:
    """One line on each document's runs: number, strongest run, and digests of all runs and of the kept words."""
    found = collapse_runs(docs).withColumn("best", strongest_run())
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
