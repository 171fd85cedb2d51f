"""Checks rows against the types and text widths of the table they are meant for.

A bulk load stops at the first value that does not fit.  This check lists all
of them beforehand, with the reason, and changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmirror.functions import envelope as env
from linkmirror.functions.text import utf16_length
from linkmirror.functions.timestamps import DEFAULT_FORMATS, SENTINEL, ntz_literal, parse_last_seen
from linkmirror.operators.decode import EARLIEST_TIME, RECORD_WIDTHS

#: Columns of the device staging table: a width for text, otherwise a type.
DEVICE_COLUMNS: dict[str, int | str] = RECORD_WIDTHS | {
    "activated": "boolean", "sms_passcodes_sent": "boolean", "last_seen": "timestamp"}


def _fault(value: Column, kind: int | str, formats: Sequence[str]) -> Column:
    """Why a value does not fit its column; NULL if it does."""
    found, text = env.variant_type(value), env.as_text(value)
    nested = found.startswith("OBJECT") | found.startswith("ARRAY")
    fault = (F.when(found.isNull(), "missing").when(found == env.NULL_TYPE, "null")
             .when(found != env.BOOLEAN_TYPE if kind == "boolean" else nested, "type"))
    if isinstance(kind, int):
        return fault.when(utf16_length(text) > kind, "width")
    if kind == "timestamp":
        seen = parse_last_seen(text, formats)
        return fault.when((seen < ntz_literal(EARLIEST_TIME)) & (seen != ntz_literal(SENTINEL)), "range")
    return fault


def conform(rows: DataFrame, columns: Mapping[str, int | str], keys: Sequence[str],
            record: str | None = "record", formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Every value of ``rows`` that would not fit: ``*keys, column_name, fault``.

    ``columns`` gives each target column its width in UTF-16 code units (text),
    or ``'boolean'`` or ``'timestamp'``.  The values are the keys of the VARIANT
    column ``record``; with ``record=None`` they are the columns of ``rows``.

    ``fault`` is the first that holds: ``missing``, ``null``, ``type``,
    ``width`` or ``range`` (a time before 1753).  A time that cannot be parsed
    fits, because it is stored as 1900-01-01.
    """
    unknown = [k for k in columns.values() if not isinstance(k, int) and k not in ("boolean", "timestamp")]
    if unknown:
        raise ValueError(f"unknown column types: {unknown}")
    whole = F.col(record) if record else F.to_variant_object(F.struct("*"))
    faults = [F.struct(F.lit(name).alias("column_name"), _fault(env.field(whole, name), kind, formats).alias("fault"))
              for name, kind in columns.items()]
    return (rows.select(*keys, F.explode(F.array(*faults)).alias("found"))
            .select(*keys, "found.*").where(F.col("fault").isNotNull()))
