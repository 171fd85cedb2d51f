"""Column expressions that read the API's JSON envelope.

A body is ``{"stat": "OK", "response": ...}`` on success and
``{"stat": ..., "code": ..., "message": ..., "message_detail": ...}`` on
failure.  The body is parsed once into a VARIANT; a missing key is SQL NULL
while a JSON null is a variant null, which is what lets the rules below tell
"absent" from "null".  Everything here is a native expression, so it runs
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OK = "ok"
API_ERROR = "api_error"
BAD_RESPONSE = "bad_response"

_END = "end of body"

# Variant type names reported by schema_of_variant for JSON scalars.
INTEGER_TYPE = "BIGINT"
STRING_TYPE = "STRING"
BOOLEAN_TYPE = "BOOLEAN"
NULL_TYPE = "VOID"


def parse_body(text: Column) -> Column:
    """Parse JSON text into a VARIANT; invalid JSON or a repeated key gives NULL.

    The parser stops after the first value, so the text is read as the first
    of two array elements; text after the JSON breaks that array.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    return F.when((F.try_variant_get(pair, "$[1]", "string") == _END)
                  & F.try_variant_get(pair, "$[2]", "variant").isNull(),
                  F.try_variant_get(pair, "$[0]", "variant"))


# A number that a parsed body would not give back as written is kept as a text after this character.
_MARK = "\u0001"
# Such a number is followed by the end of its element, which tells it from most times and codes inside texts.
_WRITTEN_OTHERWISE = r"[:,\[]\s*+(?:-0|-?\d++[.eE]|-?\d{19})[\d.eE+-]*+\s*+[,\]}]"
_SKIPPED = r"""(?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9]\d{0,17}+)(?![\d.eE]))*+"""


def keep_numbers(text: Column) -> Column:
    """JSON text in which numbers such as ``5.0`` or ``1e2`` keep their spelling when it is parsed.

    Most bodies have none and pass as they are.  :func:`as_text` reads the
    numbers and :func:`as_written` restores a value taken from such a body.
    """
    marked = F.regexp_replace(text, rf"(?s)\G({_SKIPPED})(-?\d[\d.eE+-]*+)", r'$1"\\u0001$2"')
    return F.when(text.rlike(_WRITTEN_OTHERWISE), marked).otherwise(text)


def as_written(v: Column) -> Column:
    """A VARIANT from a body read with :func:`keep_numbers`, with its numbers as numbers again."""
    return F.try_parse_json(F.regexp_replace(F.to_json(v), r'"\\u0001([^"]*)"', "$1"))


def field(v: Column, key: str) -> Column:
    """The value under ``key`` as a VARIANT: NULL when absent, a variant null when JSON null."""
    return F.try_variant_get(v, f"$.{key}", "variant")


def variant_type(v: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID`` ...)."""
    return F.schema_of_variant(v)


def is_json_string(v: Column) -> Column:
    return F.coalesce(variant_type(v) == STRING_TYPE, F.lit(False))


def as_text(v: Column) -> Column:
    """A scalar variant as text in its JSON spelling (``5`` -> ``'5'``, ``true`` -> ``'true'``)."""
    return F.ltrim(F.try_variant_get(v, "$", "string"), F.lit(_MARK))


def envelope(v: Column) -> dict[str, Column]:
    """Classify a parsed body and extract its error fields and record count.

    ``outcome`` is ``ok`` when ``stat`` is exactly the JSON string ``OK`` and a
    ``response`` key is present (whatever its value); ``api_error`` for any
    other ``stat`` when both ``code`` and ``message`` are present; otherwise
    ``bad_response``, which also covers invalid JSON, a non-object body and a
    body without ``stat``.  The HTTP status plays no part.
    """
    stat = field(v, "stat")
    response = field(v, "response")
    code = field(v, "code")
    message = field(v, "message")
    detail = field(v, "message_detail")
    stat_ok = F.coalesce(F.try_variant_get(v, "$.stat", "string") == "OK", F.lit(False))

    outcome = (
        F.when(stat.isNull(), F.lit(BAD_RESPONSE))
        .when(stat_ok & response.isNotNull(), F.lit(OK))
        .when(stat_ok, F.lit(BAD_RESPONSE))
        .when(code.isNotNull() & message.isNotNull(), F.lit(API_ERROR))
        .otherwise(F.lit(BAD_RESPONSE))
    )
    is_error = outcome == API_ERROR
    code_value = F.when(
        is_error,
        F.coalesce(
            F.when(variant_type(code) == INTEGER_TYPE, F.try_variant_get(code, "$", "int")),
            F.lit(0),
        ),
    )
    message_value = F.when(is_error & is_json_string(message), as_text(message))
    detail_value = F.when(
        is_error,
        F.when(detail.isNull(), F.lit("")).when(is_json_string(detail), as_text(detail)),
    )
    payload = F.when(outcome == OK, F.try_variant_get(v, "$.response", "array<variant>"))
    return {
        "outcome": outcome,
        "code": code_value.cast("int"),
        "message": message_value,
        "message_detail": detail_value,
        "payload": payload,
        # Only counted, so no element is copied; those that are no booleans become NULL.
        "records": F.when(outcome == OK, F.array_size(F.try_variant_get(v, "$.response", "array<boolean>"))).cast("int"),
    }


def error_text(outcome: Column, code: Column, message: Column, detail: Column,
               http_status: Column) -> Column:
    """One readable line for a failed call: the API's error fields, or the HTTP status."""
    return (
        F.when(outcome == OK, F.lit(None).cast("string"))
        .when(
            outcome == API_ERROR,
            F.format_string("API error %s: %s%s", code, F.coalesce(message, F.lit("")),
                            F.when(F.coalesce(detail, F.lit("")) != "",
                                   F.concat(F.lit(" ("), detail, F.lit(")"))).otherwise(F.lit(""))),
        )
        .otherwise(F.format_string("unreadable response (HTTP %s)", http_status))
    )
