"""Mixes sources of documents to target weights with cube-method sampling.

Each source has a target number of words.  A document's expected number of
copies is its source's target over its size, for every document of the source
alike: the whole part is taken for certain and the rest is an inclusion
probability.  The cube method moves these probabilities to 0 or 1 without
changing two totals, the expected words and the expected documents: it walks
along a direction in which both stay the same until some document is settled,
and goes on with the next one.

Sources are cut into blocks of bounded size that walk on their own.  Each
leaves at most two documents unsettled, which meet again in the next, far
smaller pass.  The last one or two documents of a source (the landing
problem) contribute their opening words, so the target is met to the word.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.llm.words import WORD
from linkmirror.sources.tables import new_run_folder, write_table

#: Most documents that one task settles together, and the most copies of a document.
BLOCK_ROWS = 20_000
MAX_COPIES = 3

_SETTLED = 1e-9


def source_targets(sizes: dict[str | None, int], weights: list[float],
                   max_copies: int = MAX_COPIES) -> dict[str | None, float]:
    """Share the words of all sources by weight, at most ``max_copies`` times a source's own.

    Sources take the weights in turn by code point order of their names, null
    last.  What a full source cannot take is shared again among the others.
    """
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        unit = left / sum(weight[n] for n in open_names)
        full = [n for n in open_names if weight[n] * unit >= max_copies * sizes[n]]
        if not full:
            return targets | {n: weight[n] * unit for n in open_names}
        targets |= {n: float(max_copies * sizes[n]) for n in full}
        left = max(0.0, left - sum(max_copies * sizes[n] for n in full))
        open_names = [n for n in open_names if n not in targets]
    return targets


def settle(sizes: list[int], chances: list[float], seed: str) -> list[float]:
    """The flight of the cube method: all but at most two chances end at 0 or 1.

    The sum of ``chance * size`` and the sum of the chances stay as they are.
    """
    draw, out, active, following = random.Random(seed), list(chances), [], 0
    while True:
        while len(active) < 3 and following < len(out):
            if _SETTLED < out[following] < 1 - _SETTLED:
                active.append(following)
            following += 1
        if len(active) < 2 or len(active) == 2 and sizes[active[0]] != sizes[active[1]]:
            return out
        if len(active) == 2:
            step = (1, -1)
        else:
            a, b, c = (sizes[i] for i in active)
            step = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
        up = min((1 - out[i]) / s if s > 0 else out[i] / -s for i, s in zip(active, step) if s)
        down = min(out[i] / s if s > 0 else (1 - out[i]) / -s for i, s in zip(active, step) if s)
        move = up if draw.random() * (up + down) < down else -down
        for i, s in zip(active, step):
            value = out[i] + move * s
            out[i] = 0.0 if value < _SETTLED else 1.0 if value > 1 - _SETTLED else value
        active = [i for i in active if 0 < out[i] < 1]


def _settle_block(level: int):
    def run(key, block):
        block = block.sort_values(["doc_id", "size"], na_position="last")
        chance = settle(block["size"].tolist(), block["chance"].tolist(), f"{level}/{key[0]}/{key[1]}")
        return block.assign(chance=chance)
    return run


def mix_sources(docs: DataFrame, weights: list[float] | None = None,
                max_copies: int = MAX_COPIES) -> DataFrame:
    """How many words of each document a mix of its sources takes.

    ``weights`` (1, 2, 3 by default) go to the sources in turn by name.  The
    mix is as large as the input.  Returns one row per row of ``docs``:
    ``doc_id, source, size, source_size, target, taken``; sizes are words,
    ``target`` is the source's, and ``taken`` counts repeats, so a document
    taken twice has ``taken = 2 * size``.  Only one or two documents of a
    source are taken in part, from their beginning.  The draw depends on the
    rows alone, so a rerun gives the same mix.

    Null and empty texts have size 0 and nothing is taken from them; a null
    source is a source of its own.  Other columns of ``docs`` do not matter.
    """
    spark = docs.sparkSession
    folder = new_run_folder(spark, "mix_sources")
    sized = write_table(docs.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), f"{folder}/sizes")
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights or [1, 2, 3], max_copies)
    # Written so that Spark knows its size and picks the join by it.
    sources = write_table(spark.createDataFrame(
        [(n, i, sizes[n], t, min(t / sizes[n], float(max_copies)) if sizes[n] else 0.0)
         for i, (n, t) in enumerate(targets.items())],
        "name string, number long, source_size long, target double, copies double").coalesce(1), f"{folder}/sources")
    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "source", "size", "source_size", "target", "number",
                    F.floor("copies").alias("whole"), (F.col("copies") - F.floor("copies")).alias("chance")))
    is_open = (F.col("size") > 0) & F.col("chance").between(_SETTLED, 1 - _SETTLED)
    done = [rows.where(~is_open)]
    rows, level, blocks = rows.where(is_open), 0, 2
    while blocks > 1:
        counts = rows.groupBy("number").count().agg(F.max("count")).first()[0] or 0
        blocks = max(1, math.ceil(counts / BLOCK_ROWS))
        walked = write_table(
            rows.groupBy("number", F.pmod(F.xxhash64("doc_id", F.lit(level)), F.lit(blocks)).alias("block"))
            .applyInPandas(_settle_block(level), rows.schema), f"{folder}/pass-{level}")
        done.append(walked.where(~is_open))
        rows, level = walked.where(is_open), level + 1
    out = rows
    for part in done:
        out = out.unionByName(part)
    taken = F.round(F.col("size") * (F.col("whole") + F.col("chance"))).cast("long")
    return out.select("doc_id", "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float] | None = None,
                    max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents of the mix: one row for each time a document is taken.

    Keeps all columns of ``docs``, and every text whole: one that the mix takes
    in part is taken if that part is at least half of it.  Rows that repeat an
    id share the number of copies of the one taken most.  Documents that are
    not taken are left out.
    """
    taken = (mix_sources(docs, weights, max_copies).where("taken > 0")
             .groupBy(F.col("doc_id").alias("__id"))
             .agg(F.max(F.floor(F.col("taken") / F.col("size") + 0.5)).cast("int").alias("__copies"))
             .where("__copies > 0"))
    return (docs.join(taken, F.col("doc_id").eqNullSafe(F.col("__id")))
            .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
            .select(*docs.columns))
