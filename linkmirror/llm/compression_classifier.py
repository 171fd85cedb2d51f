"""Scores texts for quality by how well good and bad examples help to compress them.

Two zstandard dictionaries are built, from good and from bad labelled texts.  A
text is compressed with each of them, a block at a time so that the dictionary
matters for every part of it.  The difference of the two sizes over their sum
tells which examples it resembles; a logistic curve, fitted on labelled texts
that neither dictionary has seen, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmirror.llm.labelled import fit_logistic, labelled_texts, logistic

BLOCK = 2_048
DICTIONARY_BYTES = 64 << 10
LEVEL = 3


def build_dictionary(texts: list[bytes]) -> bytes:
    """A dictionary of what the texts have in common; empty if there is too little to learn from."""
    blocks = [t[i:i + BLOCK] for t in texts for i in range(0, len(t), BLOCK)]
    if sum(map(len, blocks)) < 16 * 1024 or len(blocks) < 16:
        return b"".join(blocks)[:DICTIONARY_BYTES]
    size = min(DICTIONARY_BYTES, sum(map(len, blocks)) // 4)
    return zstandard.train_dictionary(size, blocks).as_bytes()


class Sizes:
    """Compresses texts with the dictionaries of good and of bad examples."""

    def __init__(self, good: bytes, bad: bytes):
        self._packers = [zstandard.ZstdCompressor(
            dict_data=zstandard.ZstdCompressionDict(d), level=LEVEL, write_content_size=False, write_dict_id=False)
            if d else zstandard.ZstdCompressor(level=LEVEL, write_content_size=False) for d in (good, bad)]

    def measures(self, text: bytes) -> tuple[float, float]:
        """Difference of the compressed sizes over their sum, and their mean over the text's own size."""
        sizes = [sum(len(p.compress(text[i:i + BLOCK])) for i in range(0, len(text), BLOCK))
                 for p in self._packers]
        total = sum(sizes)
        return ((sizes[1] - sizes[0]) / total, total / (2 * len(text))) if total else (0.0, 1.0)


def _design(measures: list[tuple[float, float]]) -> np.ndarray:
    """Features of the logistic curve: texts that shrink to almost nothing are a kind of their own."""
    difference, ratio = np.array(measures, dtype=np.float64).reshape(-1, 2).T
    return np.column_stack([20 * difference, 5 * ratio, np.maximum(0.0, 0.25 - ratio) * 20])


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                  most_labelled: int = 6_000, longest: int = 50_000) -> DataFrame:
    """Probability that each text is of good quality: ``doc_id, score``, one row per row of ``docs``.

    Learns from at most ``most_labelled`` rows of ``labels`` (``doc_id,
    quality``) that meet ``learn_from`` and whose texts have at most
    ``longest`` characters: half of them fill the dictionaries, the others fit
    the curve.  Every text is scored whole, from its bytes alone.

    Null and empty texts get the score of a text that neither dictionary
    helps.  Without labels, or with labels of one kind only, every text gets
    the share of good labels.  Other columns of ``docs`` do not matter.
    """
    sample = (labelled_texts(docs.where(F.char_length("text") <= longest), labels, "quality", learn_from, most_labelled)
              .select("doc_id", "label", F.col("text").cast("binary").alias("text")).orderBy("doc_id").toArrow())
    texts, marks = sample.column("text").to_pylist(), sample.column("label").to_numpy().astype(np.float64)
    first = np.arange(len(texts)) % 2 == 0
    good, bad = (build_dictionary([t for t, f, m in zip(texts, first, marks) if f and m == mark]) for mark in (1, 0))
    sizes, rest = Sizes(good, bad), marks[~first]
    if len(rest) and rest.min() != rest.max():
        curve = fit_logistic(_design([sizes.measures(t) for t, f in zip(texts, first) if not f]), rest)
    else:
        share = (marks.sum() + 0.5) / (len(marks) + 1)
        curve = np.array([0.0, 0.0, 0.0, np.log(share / (1 - share))])

    def apply(batches: Iterator[pa.RecordBatch]):
        packed = Sizes(good, bad)
        for batch in batches:
            measures = [packed.measures(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column("text")]
            score = logistic(_design(measures) @ curve[:-1] + curve[-1])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score)], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(apply, "doc_id long, score double"))
