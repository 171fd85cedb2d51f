"""A manifest of documents as one hash tree, with a proof for each document.

Every document is a leaf.  Per source, the leaves in order of their ids are
hashed together three at a time, and their parents again, until one node is
left: the source's root.  The sources' roots are joined in the same way into
the root of the whole dataset.  Whoever holds the root can check one document
against it with nothing but the siblings on its way up.

The tree is built in blocks of 3^7 nodes, each a whole subtree that fits in a
task, and then from the tops of those blocks, so no task sees more than one
block of a source however large the source is.  A parent keeps a copy of its
hash state from before each child.  To fold another child into it, the state
at that place is taken up again with the replacement and the siblings to its
right; what is to the left is never hashed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkmirror.sources.tables import new_run_folder, write_table

CHILDREN = 3
LEVELS = 7
BLOCK = CHILDREN ** LEVELS

#: The columns that a leaf covers, in this order.
COVERED = ("doc_id", "source", "lang", "n_chars", "text")


def record_digest(values: list[Column]) -> Column:
    """Hex SHA-256 of a record: ``-`` for a null, else the value after its length in bytes and a colon."""
    parts = []
    for value in values:
        text = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


class Subtree:
    """The parents above some neighbouring nodes, with their hash state before each child.

    It has ``levels`` levels, or as many as it takes to get to a single node.
    """

    def __init__(self, nodes: list[bytes], levels: int | None = None):
        self.levels: list[tuple[list[bytes], list]] = []
        while len(nodes) > 1 if levels is None else len(self.levels) < levels:
            states, parents = [], []
            for first in range(0, len(nodes), CHILDREN):
                state = hashlib.sha256()
                for child in nodes[first:first + CHILDREN]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append((nodes, states))
            nodes = parents
        self.top = nodes[0]

    def siblings(self, place: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands before and after the node at ``place`` and each of its parents, going up."""
        for nodes, _ in self.levels:
            first = place - place % CHILDREN
            yield b"".join(nodes[first:place]), b"".join(nodes[place + 1:first + CHILDREN])
            place //= CHILDREN

    def fold(self, place: int, node: bytes) -> bytes:
        """The top as it would be with ``node`` at ``place``."""
        for nodes, states in self.levels:
            state = states[place].copy()
            state.update(node)
            state.update(b"".join(nodes[place + 1:place - place % CHILDREN + CHILDREN]))
            node, place = state.hexdigest().encode(), place // CHILDREN
        return node


def _subtree(row: dict) -> Subtree:
    return Subtree([child["node"].encode() for child in row["children"]],
                   None if row["size"] <= BLOCK else LEVELS)


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [{"tree": row["tree"], "size": -(-row["size"] // BLOCK), "place": row["block"],
                 "node": _subtree(row).top.decode()} for row in batch.to_pylist()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
            [("tree", pa.string()), ("size", pa.int64()), ("place", pa.int64()), ("node", pa.string())]))


_PATH = "top string, before array<string>, after array<string>"


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The way up from each node of a block: its siblings in the block, then those of the block."""
    strings = pa.list_(pa.string())
    for batch in batches:
        for row in batch.to_pylist():
            tree, out = _subtree(row), []
            for place, child in enumerate(row["children"]):
                own = [(a.decode(), b.decode()) for a, b in tree.siblings(place)]
                out.append({"tree": row["tree"], "place": child["place"], "top": row["top"],
                            "before": [a for a, _ in own] + row["before"],
                            "after": [b for _, b in own] + row["after"]})
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("tree", pa.string()), ("place", pa.int64()), ("top", pa.string()),
                 ("before", strings), ("after", strings)]))


def _proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each leaf with its proof, and the root that its received copy leads to."""
    for batch in batches:
        for row in batch.to_pylist():
            tree = _subtree(row)
            above = [(hashlib.sha256(a.encode()), b.encode()) for a, b in zip(row["before"], row["after"])]
            shared = "".join(a + b for a, b in zip(row["before"], row["after"]))
            proofs, roots = [], []
            for place, child in enumerate(row["children"]):
                proofs.append(b"".join(a + b for a, b in tree.siblings(place)).decode() + shared)
                node = tree.fold(place, child["received"].encode())
                for before, after in above:
                    state = before.copy()
                    state.update(node + after)
                    node = state.hexdigest().encode()
                roots.append(node.decode())
            count = len(roots)
            yield pa.RecordBatch.from_arrays(
                [pa.array([c["doc_id"] for c in row["children"]], pa.int64()),
                 pa.array([c["node"] for c in row["children"]]), pa.array([row["subroot"]] * count),
                 pa.array([row["root"]] * count), pa.array(proofs), pa.array(roots),
                 pa.array([root == row["root"] for root in roots])],
                ["doc_id", "leaf", "subroot", "root", "proof", "folded_root", "verified"])


def _placed(nodes: DataFrame, order: list[str], folder: str) -> DataFrame:
    """Number the nodes of each tree from 0 in the given order, and add the size of their tree."""
    rows = write_table(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                       .withColumn("row", F.monotonically_increasing_id()), folder)
    rows = rows.withColumn("part", F.shiftright("row", 33))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each part that a tree lies in.
    starts = (rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("count"))
              .select("tree", "part", "first", F.sum("count").over(whole).alias("size"),
                      F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")))
    return (rows.join(starts, ["tree", "part"])
            .withColumn("place", F.col("row") - F.col("first") + F.col("start")).drop("row", "part", "first", "start"))


def _blocks(nodes: DataFrame, folder: str) -> DataFrame:
    """One row for each block of neighbouring nodes, at most ``BLOCK`` of them."""
    own = [c for c in nodes.columns if c not in ("tree", "size", "place")]
    return write_table(nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"))
                       .agg(F.sort_array(F.collect_list(F.struct("place", *own))).alias("children")), folder)


def _above(blocks: DataFrame, folder: str) -> DataFrame:
    """The way from each block to the top of its tree: ``tree, block``, the top and the siblings."""
    tops = write_table(blocks.mapInArrow(_tops, "tree string, size long, place long, node string"), f"{folder}/tops")
    return _climb(tops, folder).withColumnRenamed("place", "block")


def _climb(nodes: DataFrame, folder: str) -> DataFrame:
    """The way from each node to the top of its tree."""
    if (nodes.agg(F.max("size")).first()[0] or 0) <= 1:
        none = F.array().cast("array<string>")
        return nodes.select("tree", "place", F.col("node").alias("top"), none.alias("before"), none.alias("after"))
    blocks = _blocks(nodes, f"{folder}/blocks")
    return (blocks.join(_above(blocks, f"{folder}/up"), ["tree", "block"])
            .mapInArrow(_paths, f"tree string, place long, {_PATH}"))


def prove_documents(docs: DataFrame, received: dict[str, Column] | None = None) -> DataFrame:
    """Proof of every document, and whether the received copy of it leads to the same root.

    ``received`` gives the columns of a copy, such as a text read back from
    elsewhere, where they may differ from those of ``docs``.  Returns
    ``doc_id, leaf, subroot, root, proof, folded_root, verified``: digests in
    hex, the proof as the siblings from the leaf up to the root in a row.

    A null column is part of the record and differs from an empty one.  Null
    sources form a source of their own, the first; null ids come first in
    theirs.  Rows that share an id are leaves of their own, ordered by digest.
    Other columns do not matter.  An empty table gives no rows.
    """
    folder = new_run_folder(docs.sparkSession, "hash_tree")
    copy = [(received or {}).get(name, F.col(name)) for name in COVERED]
    leaves = docs.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"),
                         F.col("doc_id").cast("long").alias("doc_id"),
                         record_digest([F.col(name) for name in COVERED]).alias("node"),
                         record_digest(copy).alias("received"))
    blocks = _blocks(_placed(leaves, ["doc_id", "node", "received"], f"{folder}/leaves"), f"{folder}/blocks")
    paths = write_table(_above(blocks, f"{folder}/sources"), f"{folder}/paths")
    roots = _placed(paths.groupBy(F.col("tree").alias("name")).agg(F.first("top").alias("node"))
                    .withColumn("tree", F.lit("all")), ["name"], f"{folder}/roots")
    whole = (_climb(roots.drop("name"), f"{folder}/whole").join(roots.select("name", "place"), "place")
             .select(F.col("name").alias("tree"), F.col("top").alias("root"),
                     F.col("before").alias("left"), F.col("after").alias("right")))
    ways = (paths.join(whole, "tree")
            .select("tree", "block", F.col("top").alias("subroot"), "root",
                    F.concat("before", "left").alias("before"), F.concat("after", "right").alias("after")))
    return (blocks.join(ways, ["tree", "block"])
            .mapInArrow(_proofs, "doc_id long, leaf string, subroot string, root string, proof string, "
                                 "folded_root string, verified boolean"))
