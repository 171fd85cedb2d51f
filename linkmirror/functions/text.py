"""Text helpers: stored-column widths and lenient username matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units, the unit the stored NVARCHAR widths count.

    ``length`` counts code points, so a character outside the Basic
    Multilingual Plane would count once where the store counts two.
    """
    return (F.octet_length(F.encode(text, "UTF-16LE")) / 2).cast("int")


def fold_username(text: Column) -> Column:
    """Username as a lenient directory compares it: trailing blanks dropped, lower case.

    Each character is folded on its own, so a sigma at the end of a word is the
    same as elsewhere and a dotted capital I becomes a plain i.
    """
    return F.lower(F.translate(F.rtrim(text), "\u03a3\u0130", "\u03c3i"))
