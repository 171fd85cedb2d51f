"""Packs documents into training sequences along a space-filling curve.

Each document's words are hashed into a vector and projected to a few
dimensions; its place on the Hilbert curve through that space becomes a sort
key.  Documents are range-partitioned by the key, so neighbours on the curve,
which use similar words, end up in the same sequences.  Within a partition the
token streams follow each other without gaps and are cut every
``length`` ids.  The rest at the end of a partition is cut into sequences
whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.llm.tokens import Encoder, encode_rows, read_definition
from linkmirror.llm.words import mix, split_words

DIMENSIONS = 4
BITS = 12
#: Text bytes per packed partition.
PART_BYTES = 24 << 20
#: Copies that a partition keeps waiting for a sequence without their document.
MOST_WAITING = 4096

_PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
           "sequence_id long, offset long")


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Distance along the Hilbert curve of integer points (rows) below ``2 ** bits``.

    The curve visits the cells of the grid so that each step changes one
    coordinate by one.  From the highest bit down, the axes of the current
    half are exchanged or mirrored; the Gray code of the result is the key.
    """
    x = [c.astype(np.int64) for c in points.T]
    n = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(n):
            upper = (x[i] >> level & 1).astype(bool)
            swap = np.where(upper, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(upper, x[0] ^ low, x[0] ^ swap)
            x[i] = x[i] ^ swap if i else x[0]
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the curve key of each text."""
    for batch in batches:
        keys = []
        for words in split_words(batch.column("text")):
            count = np.maximum(np.diff(words.first_word), 1)
            point = np.empty((words.rows, DIMENSIONS), dtype=np.int64)
            for axis in range(DIMENSIONS):
                # Every word pulls each axis up or down; texts of like words lie close together.
                pull = (mix(words.hash + np.uint64(axis)) >> np.uint64(63)).astype(np.float64) * 2 - 1
                mean = np.bincount(words.row, weights=pull, minlength=words.rows) / count
                point[:, axis] = (np.tanh(4 * mean) + 1) / 2 * ((1 << BITS) - 1)
            keys.append(hilbert_key(point, BITS))
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.concatenate(keys) if keys else [], pa.int64())],
            [*batch.schema.names, "curve"])


class _Packer:
    """Cuts one partition's token stream into sequences.

    Copies of a document follow each other along the curve.  One that would
    share a sequence with another waits for a later sequence.
    """

    def __init__(self, length: int):
        self.length, self.sequence = length, TaskContext.get().partitionId() << 33
        self.waiting: list[tuple[int, bytes]] = []
        self.tried = self.sequence
        self.open: list[tuple] = []  # pieces of the sequence being filled
        self.filled = 0
        self.inside: set[int] = set()  # their documents
        self.done: list[tuple] = []

    def _close(self, size: int) -> None:
        """Move the first ``size`` ids of the open pieces into a sequence of their own."""
        offset, rest = 0, []
        for doc_id, start, ids, total in self.open:
            here = ids[:4 * max(0, size - offset)]
            if here:
                self.done.append((doc_id, start, len(here) // 4, here, total, self.sequence, offset))
                offset += len(here) // 4
            if len(here) < len(ids):
                rest.append((doc_id, start + len(here) // 4, ids[len(here):], total))
        self.open, self.filled = rest, self.filled - size
        self.inside = {piece[0] for piece in rest if piece[0] is not None}
        self.sequence += 1

    def offer(self, doc_id: int | None, ids: bytes) -> None:
        """Add a document, or let it wait while the open sequence has a copy of it."""
        if doc_id in self.inside and len(self.waiting) < MOST_WAITING:
            self.waiting.append((doc_id, ids))
        else:
            self.add(doc_id, ids)
        if self.waiting and self.tried != self.sequence:
            self.tried = self.sequence
            self.retry()

    def retry(self) -> None:
        again, self.waiting = self.waiting, []
        for doc_id, ids in again:
            if doc_id in self.inside:
                self.waiting.append((doc_id, ids))
            else:
                self.add(doc_id, ids)

    def add(self, doc_id: int, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            part = ids[4 * start:4 * (start + self.length - self.filled)]
            self.open.append((doc_id, start, part, total))
            if doc_id is not None:
                self.inside.add(doc_id)
            self.filled += len(part) // 4
            start += len(part) // 4
            if self.filled == self.length:
                self._close(self.length)

    def finish(self) -> None:
        while self.filled or self.waiting:
            while self.filled:
                self._close(1 << self.filled.bit_length() - 1)
            self.retry()

    def take(self) -> pa.RecordBatch:
        names = [f.split()[0] for f in _PIECES.split(", ")]
        kinds = [pa.binary() if n == "ids" else pa.int64() for n in names]
        columns = zip(*self.done) if self.done else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
        self.done = []
        return batch


def _pack(definition: str, end_id: int, length: int):
    def run(batches: Iterator[pa.RecordBatch]):
        packer = _Packer(length)
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_rows(Encoder.of(definition), batch.column("text"), end_id)):
                packer.offer(doc_id, ids)
                if len(packer.done) >= 5_000:
                    yield packer.take()
        packer.finish()
        yield packer.take()
    return run


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 0, length: int = 1024) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` token ids.

    Every text is encoded whole and followed by ``end_id``; documents may be
    cut between sequences and each id lies in exactly one piece.  Returns one
    row per piece: ``doc_id, start`` (ids of the document before the piece),
    ``length, ids`` (little-endian unsigned 32-bit), ``doc_tokens,
    sequence_id, offset``.  Sequences are full or have a length that is a
    power of two, so nothing is padded if ``length`` is a power of two.

    A null text counts as empty and gives just the end id.  A row without an
    id is packed with a null ``doc_id``; repeated rows are packed repeatedly,
    in different sequences unless thousands of copies follow each other.
    An empty table gives no pieces.  Other columns of ``docs`` do not matter.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return (texts.mapInArrow(_place, "doc_id long, text binary, curve long")
            .repartitionByRange(max(1, -(-size // PART_BYTES)), "curve", "doc_id")
            .sortWithinPartitions("curve", "doc_id")
            .select("doc_id", F.col("text").cast("string").alias("text"))
            .mapInArrow(_pack(read_definition(tokenizer), end_id, length), _PIECES))
