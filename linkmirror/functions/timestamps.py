"""Parsing of the device ``last_seen`` text into a zone-free timestamp.

The listing reports last-seen times in several spellings.  Anything that does
not parse becomes the sentinel 1900-01-01 00:00:00, which the stored table
uses for "never".  All results are whole seconds in UTC, as TIMESTAMP_NTZ,
and none of the arithmetic depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SENTINEL = dt.datetime(1900, 1, 1)

# The default list of extra formats: US month/day/year with a 12-hour clock.
DEFAULT_FORMATS = ("M/d/yyyy h:mm:ss a",)

# ISO 8601 date-time: yyyy-MM-dd, then optionally 'T' or a space, HH:mm:ss,
# an optional fraction and an optional Z or +HH:MM / -HH:MM offset.
ISO_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2}):(\d{2})(?:\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$"
)

_EPOCH = dt.datetime(1970, 1, 1)

# Pattern letters that carry a zone or offset; formats with them are parsed as given.
_ZONE_LETTERS = set("VzOXxZ")


def ntz_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal that does not pass through the session time zone."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


# Where the numbers of an ISO text begin, and how long they are.
_PLACES = {1: (1, 4), 2: (6, 2), 3: (9, 2), 4: (12, 2), 5: (15, 2), 6: (18, 2)}


def _part(text: Column, group: int) -> Column:
    """A group of ``ISO_PATTERN`` in a text that matches it; only the offset has no fixed place."""
    return F.substring(text, *_PLACES[group]) if group in _PLACES else F.regexp_extract(text, ISO_PATTERN, group)


def _iso(text: Column) -> Column:
    matched = text.rlike(ISO_PATTERN)
    hour = F.when(_part(text, 4) == "", F.lit(0)).otherwise(_part(text, 4).cast("int"))
    minute = F.when(_part(text, 5) == "", F.lit(0)).otherwise(_part(text, 5).cast("int"))
    second = F.when(_part(text, 6) == "", F.lit(0)).otherwise(_part(text, 6).cast("int"))
    second = F.when(second < 60, second)  # the maker of timestamps would carry a 60 over
    wall = F.try_make_timestamp_ntz(
        _part(text, 1).cast("int"), _part(text, 2).cast("int"), _part(text, 3).cast("int"),
        hour, minute, second,
    )
    offset = _part(text, 7)
    sign = F.when(F.substring(offset, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    off_h = F.substring(offset, 2, 2).cast("int")
    off_m = F.substring(offset, 5, 2).cast("int")
    offset_seconds = (
        F.when((offset == "") | (offset == "Z"), F.lit(0))
        .when((off_h <= 18) & (off_m < 60), sign * (off_h * 3600 + off_m * 60))
    )
    return F.when(matched, F.timestamp_add("SECOND", -offset_seconds, wall))


def _with_format(text: Column, fmt: str) -> Column:
    """Parse with a datetime pattern; a pattern without an offset is read as UTC."""
    if _ZONE_LETTERS & set(fmt.replace("'", "")):
        instant = F.try_to_timestamp(text, F.lit(fmt))
    else:
        instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(fmt + " Z"))
    return F.timestamp_add("SECOND", F.unix_seconds(instant), ntz_literal(_EPOCH))


def trim_last_seen(text: Column) -> Column:
    """``last_seen`` text without leading and trailing white space."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_trimmed_last_seen(trimmed: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """As :func:`parse_last_seen` for text from :func:`trim_last_seen`.

    Every part of the time is cut from the text on its own, so ``trimmed``
    should be a column of an earlier projection; Spark then trims only once.
    """
    candidates = [_iso(trimmed)] + [_with_format(trimmed, f) for f in formats]
    return F.coalesce(*candidates, ntz_literal(SENTINEL))


def parse_last_seen(text: Column, formats: Sequence[str] = DEFAULT_FORMATS) -> Column:
    """Timestamp in whole UTC seconds, or the 1900-01-01 sentinel when unparseable.

    Leading and trailing white space is ignored.  Fractions of a second are
    cut, never rounded.
    """
    return parse_trimmed_last_seen(trim_last_seen(text), formats)
