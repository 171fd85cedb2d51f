"""Canonical request parameters and resource paths for the write-back API.

The API signs requests over a canonical form of their parameters: each key
and value percent-encoded as UTF-8 with upper-case hex, leaving only
``A-Z a-z 0-9 - _ . ~`` bare (so a space is ``%20``), then the encoded
``key=value`` strings sorted in code point order and joined with ``&``.
Everything is built from native string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent_encode(text: Column) -> Column:
    """RFC 3986 percent-encoding of UTF-8 text with upper-case hex.

    ``url_encode`` follows HTML form rules: it writes a space as ``+``,
    leaves ``*`` bare and escapes ``~``.  Those three are put right here; a
    literal ``+`` was already escaped as ``%2B``, so only spaces become ``%20``.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def canonical_params(params: Column) -> Column:
    """Canonical text of a ``map<string,string>`` of request parameters."""
    pairs = F.transform(
        F.map_entries(params),
        lambda e: F.concat(percent_encode(e["key"]), F.lit("="), percent_encode(e["value"])),
    )
    return F.array_join(F.array_sort(pairs), "&")


def resource_path(template: str, **values: Column) -> Column:
    """Fill a path template such as ``/admin/v1/users/{user_id}/phones``; values are not escaped."""
    parts: list[Column] = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            parts.append(F.lit(head))
        parts.append(values[name])
    if rest:
        parts.append(F.lit(rest))
    return F.concat(*parts)
