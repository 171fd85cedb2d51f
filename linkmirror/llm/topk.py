"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are stored in blocks of neighbouring ids.  A block is its own forward
index (the components of its vectors) with the largest and smallest value of
each component.  These bound every score in the block: a query takes the
largest value where its own component is positive and the smallest where it is
negative.  A query visits its blocks from the highest bound down and stops when
the next bound lies below its k-th best score, which cannot change any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 256
#: Vectors that one task searches, and queries that it holds at a time.
SHARD_ROWS = 8_192
QUERY_ROWS = 16_384

_BLOCK = "shard long, width int, ids binary, components binary"


def _blocks(scale: float):
    def run(batches: Iterator[pa.RecordBatch]):
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                lengths = part.column("vector").value_lengths().to_numpy()
                table = np.zeros((len(part), int(lengths.max())))
                table[np.arange(table.shape[1]) < lengths[:, None]] = np.floor(
                    scale * part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64))
                yield pa.RecordBatch.from_pylist(
                    [{"shard": shard, "width": table.shape[1],
                      "ids": part.column("id").to_numpy().tobytes(), "components": table.tobytes()}],
                    pa.schema([("shard", pa.int64()), ("width", pa.int32()),
                               ("ids", pa.binary()), ("components", pa.binary())]))
    return run


def _unpack(table: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    return sorted(((np.frombuffer(r["ids"], dtype=np.int64),
                    np.frombuffer(r["components"]).reshape(-1, r["width"])) for r in table.to_pylist()),
                  key=lambda b: b[0][0])


def _widened(table: np.ndarray, width: int) -> np.ndarray:
    return np.pad(table, ((0, 0), (0, width - table.shape[1])))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2 ** 53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return (whole(a) @ whole(b).T).astype(np.int64)  # raises if a score does not fit


def best_in_blocks(query_ids: np.ndarray, queries: np.ndarray,
                   blocks: list[tuple[np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` best vectors of the blocks for each query: query number, vector id, score."""
    limits = np.iinfo(np.int64)
    bounds = np.stack([_products(np.maximum(queries, 0), table.max(axis=0, keepdims=True))[:, 0]
                       + _products(np.minimum(queries, 0), table.min(axis=0, keepdims=True))[:, 0]
                       for _, table in blocks], axis=1)
    visits = np.argsort(-bounds, axis=1, kind="stable")
    kth = np.full(len(queries), limits.min)
    best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))
    for turn in range(len(blocks)):
        block = visits[:, turn]
        active = np.flatnonzero(np.take_along_axis(bounds, block[:, None], 1)[:, 0] >= kth)
        if not len(active):
            break
        found = [best]
        for b in np.unique(block[active]):
            ids, table = blocks[b]
            asking = active[block[active] == b]
            scores = _products(queries[asking], table)
            row, column = np.nonzero((scores >= kth[asking, None]) & (ids != query_ids[asking, None]))
            found.append((asking[row], ids[column], scores[row, column]))
        query, vector, score = (np.concatenate(c) for c in zip(*found))
        # Repeated rows of an id take one place, that of their best score.
        order = np.lexsort((-score, vector, query))
        query, vector, score = query[order], vector[order], score[order]
        best_row = (np.diff(query, prepend=-1) != 0) | (np.diff(vector, prepend=0) != 0)
        query, vector, score = query[best_row], vector[best_row], score[best_row]
        order = np.lexsort((vector, -score, query))
        query, vector, score = query[order], vector[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kth[query[rank == k - 1]] = score[rank == k - 1]
        best = (query[rank < k], vector[rank < k], score[rank < k])
    return best


def _search(k: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(vectors) and len(queries):
            blocks, asked = _unpack(vectors), _unpack(queries)
            width = max(t.shape[1] for _, t in blocks + asked)
            blocks = [(ids, _widened(t, width)) for ids, t in blocks]
            for first in range(0, len(asked), 8):
                ids = np.concatenate([i for i, _ in asked[first:first + 8]])
                table = np.concatenate([_widened(t, width) for _, t in asked[first:first + 8]])
                query, vector, score = best_in_blocks(ids, table, blocks, k)
                found.append((ids[query], vector, score))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))
    return run


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id",
          vector_column: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query vector.

    Components are taken as ``floor(scale * x)`` and scores are exact integers.
    Queries are the rows where ``is_query`` holds; every other row is a
    candidate.  Returns ``query_id, rank, vec_id, score``, ranks from 1, ties
    to the smaller id.  A query has fewer rows if there are fewer candidates.

    Rows whose id or vector is null, or whose vector is empty or holds a null,
    infinite or NaN component, take no part.  Missing components at the end of
    a shorter vector count as 0.  Repeated rows of an id are one candidate with
    its best score and never answer a query of the same id.  A score that does
    not fit into a long is an error.
    """
    usable = (vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"),
                             F.coalesce(is_query, F.lit(False)).alias("asks"))
              .where(F.col("id").isNotNull() & (F.size("vector") > 0)
                     & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x)
                                & (F.abs(x) < float("inf")))))
    counted = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, chunks = (max(1, -(-counted[0] // SHARD_ROWS)), max(1, -(-counted[1] // QUERY_ROWS)))

    def blocks(rows: DataFrame, parts: int) -> DataFrame:
        return (rows.select("id", "vector").repartitionByRange(parts, "id").sortWithinPartitions("id")
                .mapInArrow(_blocks(scale), _BLOCK))

    stored = blocks(usable, shards).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))))
    asked = (blocks(usable.where("asks"), chunks).withColumn("chunk", F.pmod("shard", F.lit(chunks)).cast("int"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")))))
    stored = stored.withColumn("shard", F.pmod("shard", F.lit(shards)))
    found = (stored.groupBy("shard", "chunk").cogroup(asked.groupBy("shard", "chunk"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
