"""Record rules: judge, type and flatten the device records of a snapshot.

A record is accepted only when it holds every key the stored tables need,
with the right JSON types, within the stored widths.  Rejected records are
kept with a reason instead of ending the scan, so one bad record can neither
hide the records after it nor make their devices look deleted.

The checks are native variant expressions evaluated where the records are
exploded; nothing here shuffles.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions import envelope as env
from linkmirror.functions.text import utf16_length
from linkmirror.functions.timestamps import (DEFAULT_FORMATS, SENTINEL, ntz_literal,
                                             parse_last_seen, parse_trimmed_last_seen, trim_last_seen)
from linkmirror.operators.merge import guard_unique

# The 13 keys every device record must hold, in the order they are checked.
RECORD_KEYS = ("phone_id", "activated", "capabilities", "extension", "last_seen", "name",
               "number", "platform", "predelay", "postdelay", "sms_passcodes_sent", "type",
               "users")
BOOLEAN_KEYS = ("activated", "sms_passcodes_sent")
SCALAR_KEYS = ("phone_id", "extension", "last_seen", "name", "number", "platform",
               "predelay", "postdelay", "type")
ARRAY_KEYS = ("capabilities", "users")
# Stored widths in UTF-16 code units; user_id and username apply to each nested user.
RECORD_WIDTHS = {"phone_id": 50, "name": 50, "number": 50, "platform": 20, "type": 30}
USER_WIDTHS = {"user_id": 50, "username": 50}
# The earliest time the stored datetime column can hold.
EARLIEST_TIME = dt.datetime(1753, 1, 1)


def _is_object(t: Column) -> Column:
    return F.coalesce(t.startswith("OBJECT"), F.lit(False))


def _is_scalar(t: Column) -> Column:
    """Present, not JSON null, not an object or array."""
    return F.coalesce(
        (t != env.NULL_TYPE) & ~t.startswith("OBJECT") & ~t.startswith("ARRAY"), F.lit(False))


def _is_array_or_null(t: Column) -> Column:
    return F.coalesce((t == env.NULL_TYPE) | t.startswith("ARRAY"), F.lit(False))


def _user_is_valid(u: Column) -> Column:
    return (_is_object(env.variant_type(u))
            & _is_scalar(env.variant_type(env.field(u, "user_id")))
            & _is_scalar(env.variant_type(env.field(u, "username"))))


def _judged_user(u: Column) -> Column:
    """The texts of a listed user and whether it has both as scalars."""
    return F.struct(_user_is_valid(u).alias("valid"), *[env.as_text(env.field(u, k)).alias(k) for k in USER_WIDTHS])


def _user_too_wide(u: Column) -> Column:
    """Whether a text of a judged user is too long to be stored."""
    checks = [utf16_length(u[k]) > w for k, w in USER_WIDTHS.items()]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def last_seen_text(record: Column) -> Column:
    """The record's ``last_seen`` as text when it is a non-null scalar, else NULL."""
    v = env.field(record, "last_seen")
    return F.when(_is_scalar(env.variant_type(v)), env.as_text(v))


def decode_records(scanned: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Judge and type every scanned record.

    Keeps the scan columns and adds ``device_id`` (``phone_id`` as text when a
    non-null scalar), ``accepted``, ``reason`` (the first broken rule, NULL when
    accepted) and the typed fields ``activated, last_seen, name, number,
    platform, type, sms_passcodes_sent`` and ``users`` (an array of
    ``user_id, username`` structs, NULL when the record has no user list).

    A record is taken apart once, into a struct of its keys.  The per-key type
    names and texts are computed in the next projection and then referenced by
    every rule, so no key is extracted twice.
    """
    rec = F.col("record")
    taken = scanned.withColumn("_keys", F.try_variant_get(
        rec, "$", "struct<" + ", ".join(f"{k}: variant" for k in RECORD_KEYS) + ">"))
    key = {k: F.col(f"_keys.{k}") for k in RECORD_KEYS}
    first = taken.select(
        *scanned.columns,
        *[env.variant_type(key[k]).alias(f"_t_{k}") for k in RECORD_KEYS],
        *[env.as_text(key[k]).alias(f"_x_{k}") for k in SCALAR_KEYS],
        *[F.try_variant_get(key[k], "$", "boolean").alias(f"_b_{k}") for k in BOOLEAN_KEYS],
        F.transform(F.try_variant_get(key["users"], "$", "array<variant>"), _judged_user).alias("_users"),
    )
    t = {k: F.col(f"_t_{k}") for k in RECORD_KEYS}
    text = {k: F.col(f"_x_{k}") for k in SCALAR_KEYS}
    users = F.col("_users")
    seen_text = F.when(_is_scalar(t["last_seen"]), text["last_seen"])
    second = (first.withColumn("_trimmed", trim_last_seen(seen_text))
              .withColumn("_seen", parse_trimmed_last_seen(F.col("_trimmed"), formats)))
    seen = F.col("_seen")

    # A record without phone_id is checked for being an object at all; only
    # then is the (costlier) type of the whole record computed.
    broken: list[tuple[Column, str]] = [
        (t["phone_id"].isNull() & ~_is_object(env.variant_type(rec)), "record is not an object")]
    broken += [(t[k].isNull(), f"missing key {k}") for k in RECORD_KEYS]
    broken += [(F.coalesce(t[k] != env.BOOLEAN_TYPE, F.lit(True)), f"{k} is not a boolean")
               for k in BOOLEAN_KEYS]
    broken += [(~_is_scalar(t[k]), f"{k} is null, an object or an array") for k in SCALAR_KEYS]
    broken += [(~_is_array_or_null(t[k]), f"{k} is neither null nor an array") for k in ARRAY_KEYS]
    broken.append((F.coalesce(F.exists(users, lambda u: ~u["valid"]), F.lit(False)),
                   "a user lacks a scalar user_id or username"))
    broken += [(F.coalesce(utf16_length(text[k]) > w, F.lit(False)), f"{k} longer than {w}")
               for k, w in RECORD_WIDTHS.items()]
    broken.append((F.coalesce(F.exists(users, _user_too_wide), F.lit(False)),
                   "a user_id or username longer than 50"))
    broken.append((F.coalesce((seen < ntz_literal(EARLIEST_TIME))
                              & (seen != ntz_literal(SENTINEL)), F.lit(False)),
                   "last_seen before 1753-01-01"))
    reason = F.coalesce(*[F.when(cond, F.lit(msg)) for cond, msg in broken])

    typed_users = F.transform(users, lambda u: F.struct(u["user_id"].alias("user_id"), u["username"].alias("username")))
    # In a projection of its own, so the rules are not gone through again for ``accepted`` and what depends on it.
    judged = second.withColumn("_reason", reason)
    return judged.select(
        *scanned.columns,
        F.when(_is_scalar(t["phone_id"]), text["phone_id"]).alias("device_id"),
        F.col("_reason").isNull().alias("accepted"),
        F.col("_reason").alias("reason"),
        F.col("_b_activated").alias("activated"),
        seen_text.alias("last_seen_text"),
        seen.alias("last_seen"),
        text["name"].alias("name"),
        text["number"].alias("number"),
        text["platform"].alias("platform"),
        text["type"].alias("type"),
        F.col("_b_sms_passcodes_sent").alias("sms_passcodes_sent"),
        typed_users.alias("users"),
    )


class DuplicateKeyError(RuntimeError):
    """Raised when a source for a merge holds one key twice or a NULL key."""


def project_devices(decoded: DataFrame, check_unique: bool = True) -> DataFrame:
    """The eight stored device columns of every accepted record.

    The job fails when two accepted records share a ``device_id``.  The check
    runs inside the same plan (a grouping by device id), so the run is not
    decoded twice.
    """
    devices = decoded.where(F.col("accepted")).select(*[f.name for f in schemas.DEVICES.fields])
    if not check_unique:
        return devices
    return guard_unique(devices, ["device_id"], "the snapshot's accepted records",
                        allow_repeats=False)


def explode_links(decoded: DataFrame) -> DataFrame:
    """One row per user listed on each accepted record, duplicates kept.

    Columns: ``device_id, user_pos, user_id, username``.  A record whose
    ``users`` is null or empty gives no row.
    """
    return decoded.where(F.col("accepted")).select(
        "device_id", F.posexplode("users").alias("user_pos", "u"),
    ).select("device_id", F.col("user_pos").cast("int"), "u.user_id", "u.username")


def record_rejects(decoded: DataFrame) -> DataFrame:
    """The rejected records with their place, key and reason, as a quarantine table."""
    return decoded.where(~F.col("accepted")).select(
        "snapshot_id", "page_no", "page_id", "pos", "device_id", "reason", env.as_written(F.col("record")).alias("record"))


def last_seen_values(scanned: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """``last_seen`` text and parsed value of every record that has it as a scalar."""
    txt = last_seen_text(F.col("record"))
    return (scanned.select("page_id", "pos", txt.alias("last_seen_text"))
            .where(F.col("last_seen_text").isNotNull())
            .withColumn("last_seen", parse_last_seen(F.col("last_seen_text"), formats)))


# Reference SQL (DuckDB dialect) for the record rules, kept in usable_page_records.sql
# beside this module; the queries below select from it.
USABLE_PAGE_RECORDS_SQL = (resources.files(__package__) / "usable_page_records.sql").read_text()

DECODED_RECORDS_SQL = ("SELECT * EXCLUDE (run_rank) FROM (" + USABLE_PAGE_RECORDS_SQL
                       + ") r WHERE run_rank = 1")

DECODE_RECORDS_SQL = ("SELECT page_id, pos, device_id, accepted, reason FROM ("
                      + DECODED_RECORDS_SQL + ") d")

PROJECT_DEVICES_SQL = ("SELECT device_id, activated, last_seen, name, number, platform, type, "
                       "sms_passcodes_sent FROM (" + DECODED_RECORDS_SQL + ") d WHERE accepted")

PARSE_LAST_SEEN_SQL = ("SELECT page_id, pos, last_seen_text, last_seen FROM ("
                       + DECODED_RECORDS_SQL + ") d WHERE last_seen_text IS NOT NULL")

EXPLODE_LINKS_SQL = """
SELECT device_id, (unnest(range(len(users)::BIGINT)))::INTEGER AS user_pos,
       json_extract_string(unnest(users), '$.user_id') AS user_id,
       json_extract_string(unnest(users), '$.username') AS username
FROM (""" + DECODED_RECORDS_SQL + """) d WHERE accepted AND users IS NOT NULL
"""
