"""Removes passages that an earlier document already contains.

The repeats are found with suffix trees that are cut into parts by prefix.
Every word starts a suffix; a suffix matters only down to ``window`` words,
because a node at that depth is a passage of ``window`` words, and one with
leaves in several documents is a repeat.

* A suffix is filed under a prefix of variable length: the words up to the end
  of the phrase with the lowest hash in its first ``window`` words.  Equal
  passages have equal prefixes, and neighbouring suffixes mostly share the
  phrase, so they travel as one row.
* Prefixes that hold more suffixes than a tree should are extended to the full
  ``window`` words, which splits them over many trees.  Their number is
  bounded by ``MAX_EXTENDED``.
* Before anything is shuffled, a block of documents resolves its own repeats
  and sends on only the suffixes of its earliest document, so thousands of
  copies of a text do not meet in one task.
* A tree is built from its sorted root-to-``window`` paths, each held as a
  fingerprint: equal neighbours share a deep internal node, whose earliest
  document keeps the passage.  Adjacent windows join into maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from linkmirror.llm.words import mix, sliding_minimum, split_words

PHRASE = 8
#: Suffixes resolved together before the shuffle, and text bytes per tree.
BLOCK_SUFFIXES = 1_500_000
TREE_BYTES = 16 << 20
#: Most prefixes that are extended to the whole window.
MAX_EXTENDED = 10_000
PATH_BYTES = 6

_RUNS = "prefix long, doc_id long, version long, start int, length int, paths binary"
_SPANS = "doc_id long, version long, start int, length int"


def _suffixes(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Blocks of suffixes of at least ``window`` words: prefix, path, doc_id, version, start."""
    held, count = [], 0
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        versions = batch.column(1).to_numpy(zero_copy_only=False)
        for words in split_words(batch.column(2)):
            at, path = words.phrases(window)
            if not len(at):
                continue
            phrase_at, phrase = words.phrases(min(PHRASE, window))
            spread = np.full(len(words.hash), np.iinfo(np.uint64).max, dtype=np.uint64)
            spread[phrase_at] = phrase
            prefix = sliding_minimum(spread, window - min(PHRASE, window) + 1)[at]
            row = words.first_row + words.row[at]
            held.append((prefix, path, ids[row], versions[row], at - words.first_word[words.row[at]]))
            count += len(at)
            if count >= BLOCK_SUFFIXES:
                yield tuple(np.concatenate(c) for c in zip(*held))
                held, count = [], 0
    if held:
        yield tuple(np.concatenate(c) for c in zip(*held))


def _later_than_first(path: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Leaves below a deep node that lie in a later document than the node's first one."""
    order = np.argsort(path, kind="stable")
    ordered = path[order]
    node = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    first = np.minimum.reduceat(doc_id[order], node)
    later = np.empty(len(path), dtype=bool)
    later[order] = doc_id[order] > np.repeat(first, np.diff(np.append(node, len(path))))
    return later


def _runs(*same: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive starts with equal other columns."""
    if not len(start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    broken = start[1:] != start[:-1] + 1
    for column in same:
        broken |= column[1:] != column[:-1]
    first = np.flatnonzero(np.concatenate(([True], broken)))
    return first, np.diff(np.append(first, len(start)))


def _binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Binary column of consecutive pieces of ``values`` (rows of bytes)."""
    offsets = np.concatenate(([0], np.cumsum(lengths) * values.shape[1])).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths),
                                 [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _prefix_sizes(window: int):
    def run(batches):
        for prefix, *_ in _suffixes(batches, window):
            values, counts = np.unique(prefix, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)],
                                             ["prefix", "suffixes"])
    return run


def _send(window: int, extended: np.ndarray):
    def run(batches):
        for prefix, path, doc_id, version, start in _suffixes(batches, window):
            if len(extended):
                at = np.minimum(np.searchsorted(extended, prefix), len(extended) - 1)
                prefix = np.where(extended[at] == prefix, mix(path), prefix)
            later = _later_than_first(path, doc_id)
            found, length = _runs(doc_id[later], version[later], start=start[later])
            columns = [doc_id[later][found], version[later][found], start[later][found]]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mix(columns[0]).view(np.int64)), *map(pa.array, columns[:2]),
                 pa.array(columns[2], pa.int32()), pa.array(length, pa.int32()),
                 pa.nulls(len(found), pa.binary())],
                ["prefix", "doc_id", "version", "start", "length", "paths"])
            prefix, path, doc_id, version, start = (c[~later] for c in (prefix, path, doc_id, version, start))
            first, length = _runs(prefix, doc_id, version, start=start)
            short = path.view(np.uint8).reshape(-1, 8)[:, :PATH_BYTES]
            yield pa.RecordBatch.from_arrays(
                [pa.array(prefix[first].view(np.int64)), pa.array(doc_id[first]), pa.array(version[first]),
                 pa.array(start[first], pa.int32()), pa.array(length, pa.int32()), _binary(short, length)],
                ["prefix", "doc_id", "version", "start", "length", "paths"])
    return run


def _trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among the suffixes of one task's prefixes, as runs of window starts."""
    names = ["doc_id", "version", "start", "length"]
    held = []
    for batch in batches:
        filed = batch.column("paths").is_valid()
        yield batch.filter(pa.compute.invert(filed)).select(names)
        held.append(batch.filter(filed))
    held = [b for b in held if len(b)]
    if not held:
        return
    column = {n: np.concatenate([b.column(n).to_numpy(zero_copy_only=False) for b in held])
              for n in ("prefix", *names)}
    joined = b"".join(b"".join(b.column("paths").to_pylist()) for b in held)
    held.clear()
    path = np.zeros((len(joined) // PATH_BYTES, 8), dtype=np.uint8)
    path[:, :PATH_BYTES] = np.frombuffer(joined, dtype=np.uint8).reshape(-1, PATH_BYTES)
    length = column["length"]
    run = np.repeat(np.arange(len(length)), length)
    path = mix(path.view(np.uint64).ravel() ^ mix(column["prefix"].view(np.uint64))[run])
    later = _later_than_first(path, column["doc_id"][run])
    within = np.arange(len(run)) - np.repeat(np.cumsum(length) - length, length)
    run, start = run[later], (column["start"][run] + within)[later]
    first, length = _runs(run, start=start)
    yield pa.RecordBatch.from_arrays(
        [pa.array(column["doc_id"][run[first]]), pa.array(column["version"][run[first]]),
         pa.array(start[first], pa.int32()), pa.array(length, pa.int32())], names)


def repeated_windows(docs: DataFrame, window: int = 50) -> DataFrame:
    """Windows that also start in a document with a smaller id.

    Returns ``doc_id, version, start, length``: the windows of ``window``
    words that begin at words ``start`` to ``start + length - 1`` of the
    document.  ``version`` is the hash of the text, which tells apart
    documents that share an id.  Rows without an id take no part.
    """
    texts = (docs.where("doc_id is not null and text is not null")
             .select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"),
                     F.col("text").cast("binary").alias("text")))
    sizes = (texts.select("doc_id", "version", "text")
             .mapInArrow(_prefix_sizes(window), "prefix long, suffixes long")
             .groupBy("prefix").agg(F.sum("suffixes").alias("suffixes")))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    trees = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // TREE_BYTES)
    # A prefix is extended when it fills a tenth of a tree; a text has at most one word in two bytes.
    limit = max(size // 2 // MAX_EXTENDED, TREE_BYTES // 60)
    extended = np.sort(np.array([r.prefix for r in sizes.where(F.col("suffixes") > limit).collect()],
                                dtype=np.int64).view(np.uint64))
    return (texts.mapInArrow(_send(window, extended), _RUNS)
            .repartition(trees, "prefix")
            .mapInArrow(_trees, _SPANS))


def _cut(window: int):
    def run(batches):
        for batch in batches:
            rest, total, removed = [], [], []
            texts, spans = batch.column("__text"), batch.column("__spans")
            for words in split_words(texts):
                part = spans.slice(words.first_row, words.rows)
                count = np.diff(words.first_word)
                change = np.zeros(len(words.hash) + 1, dtype=np.int64)
                packed = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                owner = np.repeat(np.arange(words.rows), part.value_lengths().fill_null(0).to_numpy())
                start = words.first_word[owner] + (packed >> 32)
                np.add.at(change, start, 1)
                np.add.at(change, start + (packed & 0xFFFFFFFF) - 1 + window, -1)
                drop = np.cumsum(change)[:-1] > 0
                # A word goes together with the white space up to the next word of its text.
                edge = np.zeros(len(words.data) + 1, dtype=np.int8)
                until = np.append(words.start[1:], len(words.data))
                last = words.first_word[1:][count > 0] - 1
                until[last] = words.offsets[1:][count > 0]
                np.add.at(edge, words.start[drop], 1)
                np.add.at(edge, until[drop], -1)
                keep = np.cumsum(edge, dtype=np.int8)[:-1] == 0
                sums = np.concatenate(([0], np.cumsum(keep)))[words.offsets]
                text = words.data[keep].tobytes()
                rest += [text[a:b] for a, b in zip(sums[:-1], sums[1:])]
                total.append(count)
                removed.append(np.bincount(words.row[drop], minlength=words.rows))
            text = pa.array(rest, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))
            join = lambda parts: pa.array(np.concatenate(parts) if parts else [], pa.int64())
            columns = [c for c in batch.schema.names if c not in ("__text", "__spans")]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), text.cast(pa.string()), join(total), join(removed)],
                [*columns, "__text", "__n_words", "__n_removed"])
    return run


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """``docs`` with the remaining text and the numbers of words, in columns that start with ``__``."""
    spans = (repeated_windows(docs, window)
             .groupBy(F.col("doc_id").alias("__id"), F.col("version").alias("__version"))
             .agg(F.collect_list(F.shiftleft(F.col("start").cast("long"), 32)
                                 .bitwiseOR(F.col("length").cast("long"))).alias("__spans")))
    joined = docs.join(spans, (docs["doc_id"] == F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__version")), "left")
    rest = [c for c in docs.columns if c != "text"]
    schema = StructType([docs.schema[c] for c in rest]
                        + [StructField("__text", StringType())]
                        + [StructField(c, LongType()) for c in ("__n_words", "__n_removed")])
    return (joined.select(*[docs[c] for c in rest], docs["text"].cast("binary").alias("__text"), "__spans")
            .mapInArrow(_cut(window), schema))


def remove_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut every passage of ``window`` or more words that an earlier document has.

    A word goes if some window of ``window`` consecutive words that covers it
    also starts in a document with a smaller ``doc_id``; windows are judged on
    the input, so a passage stays in its first document only.  Words are
    compared exactly as written; white space between them does not count.

    Returns ``doc_id, text, n_words, n_removed``, one row per input row: the
    remaining text keeps its own white space.  Null texts stay null with no
    words, a text shorter than the window stays whole, and rows without an id
    are kept as they are.  Repeated rows share an id, so none is earlier than
    the other and both stay.  Other columns of ``docs`` do not matter.
    """
    return (_without_repeats(docs.select("doc_id", "text"), window)
            .select(F.col("doc_id").cast("long"), F.col("__text").alias("text"),
                    F.col("__n_words").alias("n_words"), F.col("__n_removed").alias("n_removed")))


def cut_documents(docs: DataFrame, window: int = 50) -> DataFrame:
    """``docs`` with their remaining texts, as :func:`remove_repeats` leaves them, and all other columns."""
    return (_without_repeats(docs, window)
            .select(*[F.col("__text").alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns]))
