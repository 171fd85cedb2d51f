"""Token ids in binary files of compressed byte planes.

A file holds the ids of consecutive documents.  They are cut into chunks of
``CHUNK_IDS`` ids; a chunk is transposed into four planes (all lowest bytes,
then all second bytes, and so on) and each plane is compressed with
zstandard, which suits them far better than the mixed bytes: the two upper
planes of a small vocabulary are nearly constant.

Layout, all integers little-endian::

    "TOKPLANE"
    planes of chunk 0, planes of chunk 1, ...
    document ids (int64) and lengths (uint32), each as planes
    index: for every plane the end of its bytes in the file (uint64)
    ids in the file, documents in the file (uint64 each), "TOKPLANE"

The index finds the chunk of any id, so a reader can fetch a range of ids
without the rest of the file.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkmirror.llm.tokens import Encoder, encode_rows, read_definition

MAGIC = b"TOKPLANE"
CHUNK_IDS = 1 << 16
#: Text bytes per file.
FILE_BYTES = 32 << 20

_FILES = "part long, file string, documents long, ids long"


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def _planes(values: np.ndarray, width: int, packer: zstandard.ZstdCompressor) -> list[bytes]:
    """Compressed byte planes of fixed-width integers."""
    table = values.view(np.uint8).reshape(-1, width)
    return [packer.compress(np.ascontiguousarray(table[:, i]).tobytes()) for i in range(width)]


def _unplane(planes: list[bytes], dtype: str) -> np.ndarray:
    unpacker = zstandard.ZstdDecompressor()
    columns = [np.frombuffer(unpacker.decompress(p), dtype=np.uint8) for p in planes]
    return np.ascontiguousarray(np.stack(columns, axis=1)).view(dtype).ravel()


class TokenWriter:
    """Writes one token file, a chunk at a time."""

    def __init__(self, path: str, level: int = 3):
        store, place = _open(path)
        store.create_dir(place.rsplit("/", 1)[0], recursive=True)
        self._out = store.open_output_stream(place)
        self._packer = zstandard.ZstdCompressor(level=level)
        self._out.write(MAGIC)
        self._ends = [len(MAGIC)]
        self._pending = bytearray()
        self._documents: list[int] = []
        self._lengths: list[int] = []
        self.ids = 0

    def _put(self, values: np.ndarray, width: int) -> None:
        for plane in _planes(values, width, self._packer):
            self._out.write(plane)
            self._ends.append(self._ends[-1] + len(plane))

    def add(self, doc_id: int, ids: bytes) -> None:
        self._documents.append(doc_id)
        self._lengths.append(len(ids) // 4)
        self.ids += len(ids) // 4
        self._pending += ids
        whole = len(self._pending) // (4 * CHUNK_IDS)
        for i in range(whole):
            chunk = bytes(self._pending[4 * CHUNK_IDS * i:4 * CHUNK_IDS * (i + 1)])
            self._put(np.frombuffer(chunk, dtype="<u4"), 4)
        if whole:
            del self._pending[:4 * CHUNK_IDS * whole]

    def close(self) -> int:
        """Write the last chunk, the documents and the index; return the number of documents."""
        if self._pending:
            self._put(np.frombuffer(bytes(self._pending), dtype="<u4"), 4)
        self._put(np.array(self._documents, dtype="<i8"), 8)
        self._put(np.array(self._lengths, dtype="<u4"), 4)
        self._out.write(np.array(self._ends, dtype="<u8").tobytes())
        self._out.write(np.array([self.ids, len(self._documents)], dtype="<u8").tobytes() + MAGIC)
        self._out.close()
        return len(self._documents)


class TokenFile:
    """Random access to one token file through its index."""

    def __init__(self, path: str):
        store, place = _open(path)
        self._file = store.open_input_file(place)
        size = self._file.size()
        tail = self._file.read_at(24, size - 24)
        if tail[16:] != MAGIC:
            raise ValueError(f"{path} is not a complete token file")
        self.ids, self.documents = (int(x) for x in np.frombuffer(tail[:16], dtype="<u8"))
        self.chunks = -(-self.ids // CHUNK_IDS)
        planes = 4 * self.chunks + 12
        self._ends = np.frombuffer(self._file.read_at(8 * (planes + 1), size - 24 - 8 * (planes + 1)),
                                   dtype="<u8").astype(np.int64)

    def _read(self, first: int, width: int, dtype: str) -> np.ndarray:
        ends = self._ends[first:first + width + 1]
        data = self._file.read_at(int(ends[-1] - ends[0]), int(ends[0]))
        cuts = ends - ends[0]
        return _unplane([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], dtype)

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop - 1`` of the file; only their chunks are read."""
        if stop <= start:
            return np.zeros(0, dtype="<u4")
        first, last = start // CHUNK_IDS, (stop - 1) // CHUNK_IDS
        ids = np.concatenate([self._read(4 * c, 4, "<u4") for c in range(first, last + 1)])
        return ids[start - first * CHUNK_IDS:stop - first * CHUNK_IDS]

    def lengths(self) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the documents and how many token ids each has, in file order."""
        first = 4 * self.chunks
        return self._read(first, 8, "<i8"), self._read(first + 8, 4, "<u4").astype(np.int64)

    def close(self) -> None:
        self._file.close()


def _write(folder: str, definition: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]):
        task, writer, path = TaskContext.get(), None, ""
        for batch in batches:
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(),
                                   encode_rows(Encoder.of(definition), batch.column("text"), end_id)):
                if writer is None:  # a retried task writes a file of its own
                    path = f"{folder}/{task.partitionId():08d}-{task.taskAttemptId()}.tok"
                    writer = TokenWriter(path)
                writer.add(doc_id, ids)
        if writer is not None:
            documents = writer.close()
            yield pa.RecordBatch.from_pylist(
                [{"part": task.partitionId(), "file": path, "documents": documents, "ids": writer.ids}])
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every text and write the ids as token files below ``folder``.

    Documents follow in ascending ``doc_id`` over all files.  ``folder`` must
    be storage that every executor shares.  Returns the list of files
    (``part, file, documents, ids``), stored as ``folder/files.parquet``; only
    files on that list count, so what a lost task left behind is ignored.

    A null text is an empty one and an empty text has only the end id.  Rows
    without an id take no part.  Repeated ids follow each other in no
    particular order.  An empty table gives an empty list.
    """
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // FILE_BYTES)
    (texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_write(folder, read_definition(tokenizer), end_id), _FILES)
     .write.parquet(f"{folder}/files.parquet"))
    return docs.sparkSession.read.parquet(f"{folder}/files.parquet")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            file = TokenFile(row["file"])
            doc_ids, lengths = file.lengths()
            stops = np.cumsum(lengths)
            first = 0
            while first < len(doc_ids):  # documents that begin within the same few chunks
                begin = int(stops[first] - lengths[first])
                last = max(first + 1, int(np.searchsorted(stops, begin + 16 * CHUNK_IDS, side="right")))
                ids = file.read(begin, int(stops[last - 1]))
                offsets = (4 * np.concatenate(([0], stops[first:last] - begin))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[first:last]),
                     pa.array(row["start"] + stops[first:last] - lengths[first:last]),
                     pa.array(lengths[first:last]),
                     pa.Array.from_buffers(pa.binary(), last - first,
                                           [None, pa.py_buffer(offsets), pa.py_buffer(ids)])],
                    ["doc_id", "start", "n_tokens", "ids"])
                first = last
            file.close()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the token files below ``folder``.

    Returns ``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all
    documents before it, ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/files.parquet")
    # One row per file, so one task can add up where each begins.
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("start"))
    return (placed.repartition(max(1, files.count()))
            .mapInArrow(_read_back, "doc_id long, start long, n_tokens long, ids binary"))
