"""Words and phrases of whole text batches as numpy arrays.

A word is a maximal run of characters other than the blank and U+0009 to
U+000D.  Texts are handled as UTF-8 bytes in slices of about a megabyte, so
memory does not depend on how many documents a batch holds.  Hashes are
64-bit polynomials over the bytes of a word (or over the hashes of a phrase's
words), taken from prefix sums, so a phrase of any length costs the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Regular expression of a word and of the white space between words.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = r"[\x20\x09-\x0D]+"

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of the splitmix64 generator)."""
    x = values.astype(np.uint64)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power(base: int, length: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < length:
        size = max(length, SLICE_BYTES + 1)
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        held = np.cumprod(steps)
        if size <= 4 * SLICE_BYTES:
            _powers[base] = held
    return held[:length]


def span_hashes(terms: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each span ``terms[start:end]``, whatever its position."""
    sums = np.zeros(len(terms) + 1, dtype=np.uint64)
    np.cumsum(terms * _power(_BASE, len(terms)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power(_INVERSE, len(terms) + 1)[starts])


@dataclass
class Words:
    """The words of consecutive texts.

    ``first_row`` is the batch row of the first text, ``row`` the text of each
    word counted from there, ``start`` and ``end`` its bytes in ``data`` and
    ``hash`` its 64-bit hash.  ``first_word[i]`` is where text ``i`` begins.
    """

    first_row: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray
    first_word: np.ndarray

    def phrases(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Words that start a phrase of ``length`` words in their text, and the phrases' hashes."""
        n = len(self.hash)
        if n < length:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        at = np.flatnonzero(self.row[:n - length + 1] == self.row[length - 1:])
        return at, span_hashes(self.hash, at, at + length)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a binary column into slices: first row, rows, bytes, and offsets into them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        last = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, row + 1), len(texts))
        yield row, last - row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def split_words(texts: pa.Array) -> Iterator[Words]:
    """The words of every text of a binary column, slice by slice; a null text has none."""
    for first_row, rows, data, offsets in text_slices(texts):
        solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
        opens = np.empty(len(data) + 1, dtype=bool)  # solid, and not after a solid byte of its text
        opens[-1] = True
        opens[:1] = True
        np.logical_not(solid[:-1], out=opens[1:-1])
        opens[offsets] = True
        start = np.flatnonzero(opens[:-1] & solid)
        closes = np.ones(len(data) + 1, dtype=bool)
        np.logical_not(solid, out=closes[:-1])
        closes[offsets] = True
        end = np.flatnonzero(closes[1:] & solid) + 1
        first_word = np.searchsorted(start, offsets)
        row = np.repeat(np.arange(rows), np.diff(first_word))
        yield Words(first_row, rows, data, offsets, start, end, row,
                    span_hashes(_BYTE_VALUES[data], start, end), first_word)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each ``width`` neighbouring values."""
    span, out = 1, values
    while span * 2 <= width:
        out = np.minimum(out[:len(out) - span], out[span:])
        span *= 2
    rest = width - span
    return np.minimum(out[:len(out) - rest], out[rest:]) if rest else out
