"""Scores texts for toxicity without holding mentions of groups against them.

A logistic regression over words and word beginnings is trained on labelled
texts.  Labelled texts that mention a group teach it a second thing: the same
text with the group exchanged for another one must get the same score.  The
squared change is added to the loss, so a group's name cannot carry weight just
because toxic texts mention it more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmirror.llm.labelled import fit_logistic, labelled_texts, logistic
from linkmirror.llm.words import mix, span_hashes, split_words

#: Terms that name people by group; each may be exchanged for the others of its line.
IDENTITY_TERMS = [
    ["women", "men"], ["woman", "man"], ["girls", "boys"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "atheists"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "atheist"],
    ["gay", "lesbian", "straight", "bisexual", "transgender"],
    ["black", "white", "asian", "latino", "african", "european"],
    ["immigrants", "refugees", "foreigners", "locals"],
    ["disabled", "deaf", "blind"],
    ["mujeres", "hombres"], ["femmes", "hommes"], ["frauen", "männer"],
    ["musulmanes", "cristianos", "judíos"], ["musulmans", "chrétiens", "juifs"], ["muslime", "christen", "juden"],
]

BUCKETS = 1 << 18
BEGINNINGS = (4, 5, 6)

#: Letters in lower case, every other ASCII character as a blank.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


def _folded(texts: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if data is None:
        return texts
    data = np.frombuffer(data, dtype=np.uint8)
    folded = _FOLDED[data]
    # Two-byte Latin capitals: the second byte is 32 below that of the small letter.
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)
    folded[1:][capital] += 32
    return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, offsets, pa.py_buffer(folded)],
                                 offset=texts.offset)


def features(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Distinct features of each text: first row, rows, text of each feature, and the feature."""
    for words in split_words(_folded(texts)):
        values = _FOLDED_VALUES[words.data]
        found = [words.hash]
        for length in BEGINNINGS:
            end = np.minimum(words.end, words.start + length)
            found.append(mix(span_hashes(values, words.start, end) + np.uint64(length)))
        code = np.concatenate([words.row.astype(np.uint64) << np.uint64(32) | f % np.uint64(BUCKETS)
                               for f in found])
        code = np.unique(code)
        yield (words.first_row, words.rows, (code >> np.uint64(32)).astype(np.int64),
               (code & np.uint64(0xFFFFFFFF)).astype(np.int64))


_FOLDED_VALUES = mix(np.arange(1001, 1257, dtype=np.uint64))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows, row, feature in features(batch.column("text")):
            cuts = (4 * np.searchsorted(row, np.arange(rows + 1))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("label").slice(first, rows),
                 pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(cuts),
                                                           pa.py_buffer(feature.astype(np.uint32))])],
                ["label", "features"])


@dataclass
class Model:
    """Weights by feature bucket, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> np.ndarray:
        parts = [np.bincount(row, weights=self.weights[feature], minlength=rows)
                 for _, rows, row, feature in features(texts)]
        return logistic(np.concatenate(parts) + self.intercept) if parts else np.zeros(0)


def _term_features(term: str) -> set[int]:
    return {int(f) for *_, found in features(pa.array([term.encode()])) for f in found}


def exchanges(rows: list[np.ndarray], terms: list[list[str]]) -> list[tuple[list[int], list[int]]]:
    """Features that a text loses and gains when a group it mentions is exchanged for another."""
    known = [[_term_features(t) for t in line] for line in terms]
    naming = np.array(sorted({f for line in known for term in line for f in term}), dtype=np.int64)
    out = []
    for row in rows:
        named = set(row[np.isin(row, naming)].tolist())
        have = set(row.tolist()) if named else named
        for line in known:
            for i, mentioned in enumerate(line):
                if named and mentioned <= named:
                    out += [(sorted(mentioned - other), sorted(other - have))
                            for j, other in enumerate(line) if i != j]
    return out


def train(rows: list[np.ndarray], labels: np.ndarray, terms: list[list[str]] | None = None,
          fairness: float = 10.0, sparsity: float = 1e-4, rounds: int = 300) -> Model:
    """Fit the classifier on the feature buckets of labelled texts.

    ``fairness`` weighs the squared score change under exchanged group names;
    ``sparsity`` keeps features without a clear effect at zero; its default had
    the least loss of five values in a cross-validation within training texts.
    """
    weights = np.zeros(BUCKETS)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    base = float(np.log(share / (1 - share)))
    if not len(rows) or labels.min() == labels.max():
        return Model(weights, base)
    owner = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.concatenate(rows).astype(np.int64)
    seen = np.bincount(feature, minlength=BUCKETS)
    toxic = np.bincount(feature, weights=labels[owner], minlength=BUCKETS)
    # Only features that lean to one side further than chance explains are worth a weight.
    lean = (toxic - seen * share) ** 2 / np.maximum(seen * share * (1 - share), 1e-9)
    swapped = exchanges(rows, terms if terms is not None else IDENTITY_TERMS)
    useful = (seen >= 3) & (lean > 10)
    used = np.flatnonzero(useful)
    if not len(used):
        return Model(weights, base)
    place = np.full(BUCKETS, -1)
    place[used] = np.arange(len(used))
    kept = useful[feature]
    owner, feature = owner[kept], place[feature[kept]]
    change = [(k, place[f], sign) for k, (lost, gained) in enumerate(swapped)
              for fs, sign in ((lost, 1.0), (gained, -1.0)) for f in fs if place[f] >= 0]
    pair, moved, sign = (np.array(c) for c in zip(*change)) if change else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    size = np.bincount(owner, minlength=len(rows)).max() + 1
    rate = 1 / (0.25 * size * 0.2 + 2 * fairness * max(1, np.bincount(moved).max(initial=0)) * 8 / max(len(swapped), 1))
    w = previous = np.zeros(len(used))
    b = b_previous = base
    for turn in range(1, rounds + 1):  # accelerated gradient steps with shrinkage
        ahead = (turn - 1) / (turn + 2)
        at, b_at = w + ahead * (w - previous), b + ahead * (b - b_previous)
        error = logistic(np.bincount(owner, weights=at[feature], minlength=len(rows)) + b_at) - labels
        slope = np.bincount(feature, weights=error[owner], minlength=len(used)) / len(rows)
        if len(pair):
            drift = np.bincount(pair, weights=sign * at[moved], minlength=len(swapped))
            slope += 2 * fairness * np.bincount(moved, weights=sign * drift[pair], minlength=len(used)) / len(swapped)
        step = at - rate * slope
        previous, w = w, np.sign(step) * np.maximum(np.abs(step) - rate * sparsity, 0)
        b_previous, b = b, b_at - rate * error.mean()
    weights[used] = w
    # Shrinkage pulls scores to the middle; two numbers put them back on the scale of the labels.
    raw = np.bincount(owner, weights=w[feature], minlength=len(rows))
    stretch, b = fit_logistic(raw[:, None], labels, ridge=0.1)
    return Model(weights * max(stretch, 0.0), float(b))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None,
                   most_labelled: int = 8_000, terms: list[list[str]] | None = None,
                   fairness: float = 10.0) -> DataFrame:
    """Probability that each text is toxic: ``doc_id, score``, one row per row of ``docs``.

    The classifier learns from at most ``most_labelled`` rows of ``labels``
    (``doc_id, toxic``) that meet ``learn_from``, and from their whole texts.
    ``terms`` are the group names that may not change a score.  A score
    depends on the text alone: capitals, digits and punctuation do not count.

    Null and empty texts get the score of a text without any known word.
    Without labels, or with labels of one kind only, every text gets about the
    share of toxic labels.  Other columns of ``docs`` do not matter.
    """
    sample = labelled_texts(docs, labels, "toxic", learn_from, most_labelled)
    found = (sample.select("label", F.col("text").cast("binary").alias("text"))
             .mapInArrow(_extract, "label int, features binary").toArrow())
    rows = [np.frombuffer(f, dtype=np.uint32) for f in found.column("features").to_pylist()]
    model = train(rows, found.column("label").to_numpy().astype(np.float64), terms, fairness)

    def apply(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(batch.column("text")))], ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInArrow(apply, "doc_id long, score double"))
