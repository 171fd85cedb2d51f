"""Finds near-duplicate documents with DartMinHash signatures.

A document is a weighted set: its five-word phrases, each weighted by how
often it occurs.  DartMinHash throws darts at the plane of weight and rank over
every phrase.  Where darts land depends on the phrase alone; a document is hit
by those below its weight and rank limit, about ``k ln k + 2k`` however long it
is, and each signature coordinate keeps its earliest dart.  Two documents agree
on a coordinate with the probability of their weighted Jaccard similarity.

Signatures are cut into bands.  Documents that agree on a band are compared
exactly, by the phrases themselves, with the smallest id that shares the band.
Where that leaves some of them apart, all documents of the band go through an
exact search: two similar documents must share one of their rarest phrases, so
only those that do are compared.  A long template that many pages have in
common is not among a page's rarest phrases, unless the page has little else;
then it is similar to the page with the least besides the template, and is
compared with that one first.  Linked documents form a class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.llm.words import Words, span_hashes, mix, split_words
from linkmirror.sources.tables import new_run_folder, write_table

PHRASE = 5
BANDS, BAND_WIDTH = 24, 6
COORDINATES = BANDS * BAND_WIDTH
DARTS = COORDINATES * (math.log(COORDINATES) + 2)
#: Texts with one phrase that are compared in one task.
HOT_PHRASE = 1000

_STEP = np.uint64(0x9E3779B97F4A7C15)
_NONE = np.iinfo(np.uint64).max


def _unit(bits: np.ndarray) -> np.ndarray:
    return (bits >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


def _edges(first: float, limit: float) -> list[tuple[float, float]]:
    """Cells [0, first), [first, 2 first), [2 first, 4 first), ... up to ``limit``."""
    cells = [(0.0, first)]
    while cells[-1][1] < limit:
        cells.append((cells[-1][1], 2 * cells[-1][1]))
    return cells


def _poisson(mean: float) -> np.ndarray:
    """Distribution function of the number of darts in a cell of this area."""
    k = np.arange(int(mean + 12 * math.sqrt(mean) + 20))
    logs = k * math.log(mean) - mean - np.concatenate(([0.0], np.cumsum(np.log(k[1:]))))
    return np.cumsum(np.exp(logs))


def signatures(row: np.ndarray, element: np.ndarray, weight: np.ndarray, rows: int) -> np.ndarray:
    """DartMinHash of weighted sets: one row of ``COORDINATES`` dart names per set.

    ``row`` tells the set of each element.  A set without elements has no darts.
    """
    out = np.full(rows * COORDINATES, _NONE, dtype=np.uint64)
    total = np.bincount(row, weights=weight, minlength=rows)
    limit = np.divide(DARTS, total, out=np.zeros(rows), where=total > 0)
    while len(row):
        highest = limit[row]
        for w, (low_w, high_w) in enumerate(_edges(1.0, weight.max())):
            for r, (low_r, high_r) in enumerate(_edges(1 / 16, highest.max())):
                hit = np.flatnonzero((weight > low_w) & (highest > low_r))
                cell = mix(element[hit] ^ mix(np.array([w * 64 + r + 1], dtype=np.uint64)))
                darts = np.searchsorted(_poisson((high_w - low_w) * (high_r - low_r)), _unit(cell))
                hit, cell = np.repeat(hit, darts), np.repeat(cell, darts)
                number = np.arange(len(cell)) - np.repeat(np.cumsum(darts) - darts, darts)
                dart = mix(cell + (number.astype(np.uint64) + np.uint64(1)) * _STEP)
                rank = low_r + (high_r - low_r) * _unit(mix(dart + np.uint64(1)))
                inside = (rank < highest[hit]) & (low_w + (high_w - low_w) * _unit(dart) < weight[hit])
                hit, dart, rank = hit[inside], mix(dart[inside] + np.uint64(2)), rank[inside]
                early = rank.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32)
                place = row[hit] * COORDINATES + (dart % np.uint64(COORDINATES)).astype(np.int64)
                np.minimum.at(out, place, early | dart >> np.uint64(32))
        # Sets with a coordinate that no dart reached try again with twice the rank limit.
        bare = (out.reshape(rows, -1) == _NONE).any(axis=1)
        again = bare[row]
        row, element, weight, limit = row[again], element[again], weight[again], limit * 2
    return out.reshape(rows, -1)


def _phrases(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of each five-word phrase; a shorter text is one phrase."""
    at, phrase = words.phrases(PHRASE)
    count = np.diff(words.first_word)
    short = np.flatnonzero((count > 0) & (count < PHRASE))
    whole = span_hashes(words.hash, words.first_word[short], words.first_word[short + 1])
    return np.concatenate([words.row[at], short]), np.concatenate([phrase, whole])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content hash, number of words and band keys of each text that has words."""
    for batch in batches:
        for words in split_words(batch.column("text")):
            row, phrase = _phrases(words)
            _, first, times = np.unique(mix(phrase + row.astype(np.uint64) * _STEP),
                                        return_index=True, return_counts=True)
            darts = signatures(row[first], phrase[first], times.astype(np.float64), words.rows)
            names = mix(darts & np.uint64(0xFFFFFFFF)).reshape(words.rows, BANDS, BAND_WIDTH)
            keys = np.zeros((words.rows, BANDS), dtype=np.uint64)
            for i in range(BAND_WIDTH):
                keys = keys * _STEP + names[:, :, i]
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            count = np.diff(words.first_word)
            some = np.flatnonzero(count)
            content = span_hashes(words.hash, words.first_word[:-1], words.first_word[1:])
            bands = pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS,
                                             pa.array(keys[some].view(np.int64).ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(words.first_row + some)),
                 pa.array(content[some].view(np.int64)), pa.array(count[some]), bands],
                ["doc_id", "content", "n_words", "bands"])


def _phrase_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content hash and sorted 32-bit hashes of each text's phrases, repeats included."""
    for batch in batches:
        for words in split_words(batch.column("text")):
            row, phrase = _phrases(words)
            code = np.sort(row.astype(np.uint64) << np.uint64(32) | phrase >> np.uint64(32))
            cuts = np.searchsorted(code >> np.uint64(32), np.arange(words.rows + 1))
            data = pa.py_buffer(code.astype(np.uint32))
            content = span_hashes(words.hash, words.first_word[:-1], words.first_word[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(words.first_row, words.rows), pa.array(content.view(np.int64)),
                 pa.Array.from_buffers(pa.binary(), words.rows,
                                       [None, pa.py_buffer((cuts * 4).astype(np.int32)), data])],
                ["doc_id", "content", "phrases"])


def _numbered_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Phrases of each set; a phrase's second, third, ... occurrence has a name of its own."""
    for batch in batches:
        names = []
        for phrases in batch.column("phrases"):
            phrase = np.frombuffer(phrases.as_buffer(), np.uint32)
            first = np.flatnonzero(np.diff(phrase, prepend=~phrase[:1]))
            nth = np.arange(len(phrase)) - np.repeat(first, np.diff(first, append=len(phrase)))
            names.append(mix(phrase + nth.astype(np.uint64) * _STEP).view(np.int64))
        cuts = np.cumsum([0, *map(len, names)]).astype(np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("content"),
             pa.ListArray.from_arrays(cuts, pa.array(np.concatenate([np.zeros(0, np.int64), *names])))],
            ["doc_id", "content", "phrases"])


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared over all elements of two sorted multisets."""
    if not len(a) or not len(b):
        return 0.0
    values, counts = np.unique(a, return_counts=True)
    others, times = np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(values, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts[i], times[j]).sum())
    return shared / (len(a) + len(b) - shared)


def _compare(least: float):
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            like = [weighted_jaccard(np.frombuffer(a.as_buffer(), np.uint32),
                                     np.frombuffer(b.as_buffer(), np.uint32)) >= least
                    for a, b in zip(batch.column("one"), batch.column("two"))]
            yield batch.select(["a", "b"]).filter(pa.array(like, pa.bool_()))
    return run


def _similar(phrases: DataFrame, pairs: DataFrame, least: float, folder: str) -> DataFrame:
    """The pairs ``a, b`` of document ids whose phrases are similar enough."""
    one = phrases.select(F.col("doc_id").alias("a"), F.col("phrases").alias("one"))
    two = phrases.select(F.col("doc_id").alias("b"), F.col("phrases").alias("two"))
    return write_table(pairs.join(one, "a").join(two, "b").select("a", "b", "one", "two")
                       .mapInArrow(_compare(least), "a long, b long").distinct(), folder)


def _rarest_phrases(phrases: DataFrame, least: float, folder: str) -> DataFrame:
    """The phrases of which two similar texts share at least one: ``phrase, node, size, reach, texts``.

    All texts order their phrases alike, the rarest first.  If the first one
    that two texts share has ``rest`` phrases from there on in one of them, they
    share at most ``rest``.  So that text can only be similar to texts of up to
    ``reach`` phrases, and its later phrases are not needed once none is left.
    """
    texts = phrases.mapInArrow(_numbered_phrases, "doc_id long, content long, phrases array<long>")
    each = texts.select("doc_id", "content", F.size("phrases").alias("size"), F.explode("phrases").alias("phrase"))
    met = each.groupBy("phrase").agg(F.count("*").alias("times")).where("times > 1")
    # Phrases that no other text has come first and are only counted.
    common = (each.join(met, "phrase").groupBy("doc_id", "content", "size")
              .agg(F.sort_array(F.collect_set(F.struct("times", "phrase"))).alias("common")))
    slack = 1e-3  # rounding must not lose a pair
    rest = F.size("common") - F.col("at")
    rows = (common.select("*", F.posexplode("common").alias("at", "one"))
            .where(rest >= least * F.col("size") - slack)
            .select(F.col("one.phrase").alias("phrase"), F.col("doc_id").alias("node"), "size",
                    (rest * ((1 + least) / least) - F.col("size") + slack).alias("reach")))
    rows = write_table(rows, f"{folder}/rarest")
    shortest = rows.groupBy("phrase").agg(F.min("size").alias("shortest"), F.count("*").alias("texts"))
    return write_table(rows.join(shortest.where("texts > 1"), "phrase").where("reach >= shortest")
                       .select(*rows.columns, "texts"), f"{folder}/useful")


def _dealt(rows: DataFrame) -> DataFrame:
    """Split the texts of a common phrase into blocks of about ``HOT_PHRASE``, and meet them block by block.

    A text goes to every pair of blocks that has its own, so any two texts
    meet in one ``cell``; those of one block also meet elsewhere, where ``own``
    tells that they need not be compared.
    """
    blocks = F.ceil(F.col("texts") / HOT_PHRASE)
    return (rows.withColumn("block", F.pmod(F.xxhash64("node"), blocks))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("cell", F.struct(F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
            .drop("other", "texts"))


def components(links: DataFrame, folder: str) -> DataFrame:
    """Smallest id reachable over ``links`` (``a, b``) from every linked id: ``doc_id, root``.

    Alternates two steps until nothing changes: every id hands its larger, then
    its smaller neighbours over to the smallest one it knows.  Chains shorten
    by half each time, and no step holds the neighbours of an id in memory.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    before, turn = None, 0
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = write_table(large, f"{folder}/large-{turn}")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = write_table(small, f"{folder}/small-{turn}")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("root"))
        before, turn = now, turn + 1


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """Class of near-duplicates of each document: ``doc_id, class_id``.

    Two documents are linked if the weighted Jaccard similarity of their
    five-word phrases is at least ``least``; a class holds all that are linked
    directly or through others, and its id is its smallest ``doc_id``.  Words
    are compared as written, white space does not count, and a text of fewer
    than five words is one phrase.

    Every id is returned once.  Texts that are null or have no words are alone
    in their class.  Rows without an id are left out.  Rows that share an id
    count as one document with several texts.  Other columns do not matter.
    """
    folder = new_run_folder(docs.sparkSession, "near_duplicates")
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"),
                                                   F.col("text").cast("binary").alias("text"))
    signed = write_table(docs.mapInArrow(_sign, "doc_id long, content long, n_words long, bands array<long>"),
                         f"{folder}/signatures")
    # Texts with the same words are one node from here on.
    nodes = write_table(signed.groupBy("content", "n_words").agg(
        F.min("doc_id").alias("node"), F.min_by("bands", "doc_id").alias("bands")), f"{folder}/nodes")
    rows = nodes.select("node", "n_words", F.explode("bands").alias("key"))
    leaders = rows.groupBy("key").agg(F.min("node").alias("leader"), F.min_by("n_words", "node").alias("leads"),
                                      F.count("*").alias("size")).where("size > 1").drop("size")
    shared = write_table(rows.join(leaders, "key").where("node > leader"), f"{folder}/shared")

    def alike(a: str, b: str):  # lengths rule out what cannot be similar enough
        return F.least(a, b) >= F.lit(least) * F.greatest(a, b) - PHRASE

    # Only texts that share a band are ever compared: their phrases are kept, and no text is moved again.
    # Texts go by id here at any size, so that the job needs in proportion what it needs on a small corpus.
    together = shared.select(F.explode(F.array("node", "leader")).alias("doc_id")).distinct()
    phrases = write_table(docs.join(together.hint("merge"), "doc_id", "left_semi")
                          .mapInArrow(_phrase_sets, "doc_id long, content long, phrases binary"), f"{folder}/phrases")
    first = write_table(shared.where(alike("n_words", "leads")).groupBy(F.col("node").alias("a"))
                        .agg(F.min("leader").alias("b")), f"{folder}/first")
    links = _similar(phrases, first, least, f"{folder}/first-check")
    roots = components(links, f"{folder}/first-classes")

    def rooted(frame: DataFrame, column: str) -> DataFrame:
        known = roots.select(F.col("doc_id").alias(column), F.col("root").alias(f"{column}_root"))
        return frame.join(known, column, "left").withColumn(
            f"{column}_root", F.coalesce(f"{column}_root", column))

    # Two members of a band that are still apart cannot both be in the class of its leader.
    apart = write_table(rooted(rooted(shared, "node"), "leader").where("node_root != leader_root")
                        .select("key", "leader"), f"{folder}/apart")
    members = (shared.join(apart.select("key").distinct(), "key", "left_semi").select("node")
               .unionByName(apart.select(F.col("leader").alias("node"))).distinct())
    rarest = _rarest_phrases(phrases.join(members, phrases["doc_id"] == members["node"], "left_semi"), least,
                             f"{folder}/search")

    def fits(a: str, b: str):
        return ((F.col(f"{a}_root") != F.col(f"{b}_root")) & (F.col(f"{a}_size") <= F.col(f"{b}_reach"))
                & (F.col(f"{b}_size") <= F.col(f"{a}_reach")))

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        own = ("node", "size", "reach", "root", *keys[1:])
        return rows.select("phrase", *keys[:1], *(F.col(c).alias(f"{name}_{c}") for c in own))

    # First each text with the one that reaches furthest, then all that are still apart.
    for step in ("nearest", "all"):
        rows = rooted(rarest, "node").withColumnRenamed("node_root", "root")
        if step == "nearest":
            other = side(rows.groupBy("phrase").agg(F.max_by(F.struct("node", "size", "reach", "root"),
                                                             F.struct("reach", "node")).alias("top"))
                         .select("phrase", "top.*"), "b")
            pairs = (side(rows, "a").join(other, "phrase").where(fits("a", "b")).groupBy("a_node")
                     .agg(F.max_by("b_node", F.struct("b_reach", "b_node")).alias("b_node")))
        else:
            mixed = rows.groupBy("phrase").agg(F.min("root").alias("low"), F.max("root").alias("high"))
            rows = write_table(rows.join(mixed.where("low != high"), "phrase", "left_semi"), f"{folder}/mixed")
            rows = _dealt(rows)
            met = side(rows, "a", "cell", "block").join(side(rows, "b", "cell", "block"), ["phrase", "cell"])
            once = F.expr("a_node > b_node and (a_block != b_block or cell.low = cell.high)")
            pairs = met.where(fits("a", "b") & once).select("a_node", "b_node").distinct()
        pairs = write_table(pairs.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")),
                            f"{folder}/{step}")
        more = _similar(phrases, pairs, least, f"{folder}/{step}-check")
        if not more.isEmpty():
            links = links.unionByName(more)
            roots = components(links, f"{folder}/{step}-classes")
    # Every text of an id joins the classes of that id, so the smallest root is taken.
    own = signed.join(nodes.select("content", "n_words", "node"), ["content", "n_words"])
    classes = (own.join(roots.withColumnRenamed("doc_id", "node"), "node", "left")
               .groupBy("doc_id").agg(F.min(F.coalesce("root", "node")).alias("class_id")))
    return (docs.select("doc_id").distinct().join(classes, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id")))


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` without near-duplicates: each class keeps the document with its smallest id.

    All columns stay.  Rows without an id are kept.
    """
    copies = (near_duplicates(docs, least).where("doc_id != class_id")
              .select(F.col("doc_id").alias("__copy")))
    return docs.join(copies, docs["doc_id"] == F.col("__copy"), "left_anti")
