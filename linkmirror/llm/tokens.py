"""Token ids of whole texts, with the tokenizers library called once per distinct piece.

A text is cut only where no token can cross: between a letter and an ASCII
character that is no letter, and between a printable ASCII character and white
space.  Most pieces are words that come back often, so their ids are looked up
instead of being merged again.  The ids are those of the whole text.  A text
that contains a special token of the tokenizer is encoded in one go, since such
a token is found before anything is cut.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Pieces kept per Python worker, and the longest one that is kept.
KEPT_PIECES = 1_200_000
KEPT_LENGTH = 64

_SPACE = r" \t\n\r\x0B\x0C"
_LETTER = r"A-Za-zÀ-ÖØ-öø-ÿ"
_MARK = r"0-9!-/:-@\[-`{-~"
_CORE = rf"[{_SPACE}]*+[{_MARK}]*+[{_LETTER}]*+"
#: Any other character glues its neighbours to one piece.
_PIECE = re.compile(rf"{_CORE}(?:[^{_SPACE}{_MARK}{_LETTER}]++{_CORE})*+")

_encoders: dict[int, "Encoder"] = {}


class Encoder:
    """Ids of a text as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(added) or r"\Z(?!\Z)")
        self._known: dict[str, bytes] = {"": b""}

    @staticmethod
    def of(definition: str) -> "Encoder":
        """The encoder of this Python worker for a tokenizer's JSON definition."""
        key = zlib.crc32(definition.encode())
        if key not in _encoders:
            _encoders[key] = Encoder(definition)
        return _encoders[key]

    def encode(self, text: str) -> bytes:
        if self._special.search(text):
            return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        pieces = _PIECE.findall(text)
        try:
            return b"".join(map(self._known.__getitem__, pieces))
        except KeyError:
            pass
        new = list({p for p in pieces if p not in self._known})
        if len(self._known) + len(new) > KEPT_PIECES:
            self._known = {"": b""}
            new = list(set(pieces) - {""})
        coded = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        ids = {p: np.array(c.ids, dtype="<u4").tobytes() for p, c in zip(new, coded)}
        self._known.update((p, b) for p, b in ids.items() if len(p) <= KEPT_LENGTH)
        known = self._known
        return b"".join([ids[p] if p in ids else known[p] for p in pieces])


def encode_rows(encoder: Encoder, texts: pa.Array, end_id: int) -> Iterator[bytes]:
    """Ids of each text of a string column, ``end_id`` appended; a null text has only that."""
    end = np.array([end_id], dtype="<u4").tobytes()
    for first in range(0, len(texts), 256):
        for text in texts.slice(first, 256).to_pylist():
            yield (encoder.encode(text) if text else b"") + end


def read_definition(tokenizer: str) -> str:
    """The JSON definition in a tokenizer file, read where the job is planned."""
    with open(tokenizer, encoding="utf-8") as source:
        return source.read()
