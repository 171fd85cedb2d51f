"""Checks before a run is mirrored, before removals are sent, and after both.

* :func:`snapshot_gate` judges every listing run before it is mirrored;
* :func:`lockout_check` finds accounts that planned removals leave without a device;
* :func:`verify_sent_changes` compares confirmed changes with a later listing;
* :func:`link_history` tells in which periods each link was listed, and
  :func:`device_history` what each device looked like;
* :func:`offboard_accounts` finds listed links of people who left the directory;
* :func:`restore_removed_links` tells which archived removals can be undone.

Runs are decoded where their pages are read; only compact rows are grouped and joined.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions import envelope as env
from linkmirror.functions.text import fold_username
from linkmirror.functions.timestamps import DEFAULT_FORMATS, ntz_literal
from linkmirror.operators import calls, decode
from linkmirror.operators.reconcile import ASSOCIATE, DISASSOCIATE, PLAN_LINK_CHANGES_SQL
from linkmirror.operators.skew import join_splitting_hot_keys
from linkmirror.sources import snapshot
from linkmirror.sources.tables import new_run_folder, write_table

LINK_KEY = ["device_id", "user_id"]


def _compact(formats: Sequence[str], values: Sequence[str] = ("users",)):
    """The part of a decoded record that the checks need."""
    return lambda records: decode.decode_records(records, formats).select(
        "snapshot_id", "page_id", "place", "pos", "device_id", "accepted", *values)


def _decoded_runs(responses: DataFrame, formats: Sequence[str],
                  values: Sequence[str] = ("users",)) -> tuple[DataFrame, DataFrame]:
    """All runs (``snapshot_id, complete``) and the records of their usable pages, each stored once."""
    folder = new_run_folder(responses.sparkSession, "decoded_runs")
    responses = snapshot.with_place(responses)
    pages = snapshot.store_counting(snapshot.classify_responses(responses), f"{folder}/pages")
    records = write_table(snapshot.counting_records(responses, pages, _compact(formats, values)), f"{folder}/records")
    return pages.groupBy("snapshot_id").agg(F.bool_and("usable").alias("complete")), records


def _listed(records: DataFrame) -> DataFrame:
    """One row per user listed on an accepted record."""
    return (records.where("accepted").select("snapshot_id", "device_id", F.explode("users").alias("user"))
            .select("snapshot_id", "device_id", "user.*"))


def snapshot_gate(responses: DataFrame, devices: DataFrame,
                  formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Whether each landed run can be mirrored without losing stored devices by mistake.

    A run is ``safe`` if it is complete, lists records, and has no rejected
    record without a readable device id, no device in two accepted records and
    no link with two usernames.  ``devices_lost`` counts the stored devices that
    a complete run no longer lists; it informs and does not decide.
    """
    runs, records = _decoded_runs(responses, formats)
    totals = records.groupBy("snapshot_id").agg(
        F.count("*").alias("records"), F.count_if(~F.col("accepted") & F.col("device_id").isNull()).alias("unreadable"))
    by_device = records.where("device_id is not null").groupBy("snapshot_id", "device_id").agg(
        F.count_if("accepted").alias("rows"))
    repeated = by_device.groupBy("snapshot_id").agg(F.count_if(F.col("rows") > 1).alias("repeated_devices"))
    stored = devices.groupBy("device_id").agg(F.count("*").alias("stored"))
    kept = by_device.join(stored, "device_id").groupBy("snapshot_id").agg(F.sum("stored").alias("kept"))
    conflicts = (_listed(records).groupBy("snapshot_id", *LINK_KEY)
                 .agg((F.min("username") != F.max("username")).alias("differs"))
                 .groupBy("snapshot_id").agg(F.count_if("differs").alias("conflicting_links")))
    joined = runs
    for part in (totals, repeated, conflicts, kept):
        joined = joined.join(part, "snapshot_id", "left")
    counts = ["records", "unreadable", "repeated_devices", "conflicting_links"]
    return joined.fillna(0, [*counts, "kept"]).select(
        "snapshot_id", "complete", *counts,
        F.when(F.col("complete"), F.lit(devices.count()) - F.col("kept")).alias("devices_lost"),
        F.expr("complete and records > 0 and unreadable = 0 and repeated_devices = 0 and conflicting_links = 0")
        .alias("safe"))


def link_history(responses: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The periods in which complete runs listed each link, one row per unbroken period.

    A run that rejects a record of a device says nothing about that device, so
    it is skipped for it.  Runs are numbered per device without the skipped
    ones; a period is a series of listing runs with consecutive numbers.
    """
    runs, records = _decoded_runs(responses, formats)
    # One row per run, so a single task can number them.
    numbered = (runs.where("complete").join(records.select("snapshot_id").distinct(), "snapshot_id")
                .select("snapshot_id", F.row_number().over(Window.orderBy("snapshot_id")).alias("run")))
    records = records.join(numbered, "snapshot_id")
    skipped = (records.where("not accepted and device_id is not null")
               .groupBy("device_id").agg(F.collect_set("run").alias("skipped")))
    place = F.col("run") - F.size(F.filter("skipped", lambda run: run < F.col("run")))
    listed = (_listed(records).select("snapshot_id", *LINK_KEY).distinct().join(numbered, "snapshot_id")
              .join(skipped, "device_id", "left")
              .withColumn("skipped", F.coalesce("skipped", F.array().cast("array<int>")))
              .where(~F.array_contains("skipped", F.col("run")))
              .select("snapshot_id", *LINK_KEY, place.alias("place"), F.size("skipped").alias("without")))
    row = F.row_number().over(Window.partitionBy(*LINK_KEY).orderBy("place"))
    return (listed.withColumn("period", F.col("place") - row).groupBy(*LINK_KEY, "period").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
        F.count("*").alias("runs"), (F.max("place") + F.max("without") == numbered.count()).alias("still_listed"))
        .drop("period"))


def device_history(responses: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Every version of each device over the complete runs, one row per unbroken series of equal values.

    A run that rejects a record of a device or accepts several says nothing
    about it and is skipped for it.  ``last_seen`` changes all the time: it
    makes no new version and is the one of the version's last run.
    """
    values = [c for c in schemas.DEVICE_VALUE_COLUMNS if c != "last_seen"]
    runs, records = _decoded_runs(responses, formats, schemas.DEVICE_VALUE_COLUMNS)
    # One row per run, so a single task can number them.
    numbered = (runs.where("complete").join(records.select("snapshot_id").distinct(), "snapshot_id")
                .select("snapshot_id", F.row_number().over(Window.orderBy("snapshot_id")).alias("run")))
    total = numbered.count()
    listed = (records.where("device_id is not null").join(numbered, "snapshot_id")
              .groupBy("device_id", "run", "snapshot_id")
              .agg((F.count("*") != F.count_if("accepted")).alias("rejected"), F.count("*").alias("rows"),
                   F.any_value(F.struct("last_seen", *values)).alias("device"))
              .withColumn("skipped", F.expr("rejected or rows > 1")))
    by_run = Window.partitionBy("device_id").orderBy("run")  # at most one row per run
    listed = (listed.withColumn("place", F.col("run") - F.count_if("skipped").over(by_run))
              .withColumn("places", total - F.count_if("skipped").over(Window.partitionBy("device_id")))
              .where("not skipped").withColumn("now", F.struct(*[f"device.{c}" for c in values])))
    same = (F.lag("place").over(by_run) == F.col("place") - 1) & F.lag("now").over(by_run).eqNullSafe(F.col("now"))
    versions = (listed.withColumn("opens", (~F.coalesce(same, F.lit(False))).cast("int"))
                .withColumn("version", F.sum("opens").over(by_run)))
    return versions.groupBy("device_id", "version").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"),
        F.count("*").alias("runs"), (F.max("place") == F.any_value("places")).alias("current"),
        F.max_by("device", "run").alias("device")).select(
        "device_id", "first_snapshot", "last_snapshot", "runs", "current",
        *[f"device.{c}" for c in schemas.DEVICE_VALUE_COLUMNS])


class EmptyDirectoryError(RuntimeError):
    """Raised when the account directory is empty, which must not look like everyone leaving."""


def offboard_accounts(responses: DataFrame, accounts: DataFrame, snapshot_id: int | None = None,
                      formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Removal requests for the listed links whose account is gone from the directory.

    An account is still there if the directory has its user id, or any username
    that the run lists for it, whatever the case or trailing blanks.
    """
    if accounts.isEmpty():
        raise EmptyDirectoryError("the account directory is empty; refusing to revoke every device")
    _, records = snapshot.scan_snapshot_with_id(responses, snapshot_id, prepare=_compact(formats))
    links = write_table(_listed(records).select(*LINK_KEY, fold_username(F.col("username")).alias("name")),
                        new_run_folder(responses.sparkSession, "listed_links"))
    users = links.select("user_id", "name").distinct()
    named = users.join(accounts.select(fold_username(F.col("username")).alias("name")).distinct(), "name", "left_semi")
    there = named.select("user_id").unionByName(accounts.select("user_id").where("user_id is not null")).distinct()
    gone = users.select("user_id").distinct().join(there, "user_id", "left_anti")
    revoked = join_splitting_hot_keys(links.select(*LINK_KEY).distinct(), gone, ["user_id"])
    return calls.build_outbox(revoked.withColumn("action", F.lit(DISASSOCIATE)))


def restore_removed_links(archive: DataFrame, responses: DataFrame, accounts: DataFrame,
                          snapshot_id: int | None = None, since: dt.datetime | None = None,
                          formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Which archived removals (from ``since`` on) can be put back, with the requests that do it.

    ``state`` is the first that holds: ``unknown`` if the run began before the
    removal or rejects a record of the device; ``no_device`` or ``listed`` by
    what it lists; ``no_account`` if the directory lacks the user; else
    ``restore``, and only then there is a request.
    """
    sid, records = snapshot.scan_snapshot_with_id(responses, snapshot_id, prepare=_compact(formats))
    records = write_table(records, new_run_folder(responses.sparkSession, "restore_removed_links"))
    began = (responses.where(F.col("snapshot_id") == sid).agg(F.min("fetched_at").cast("string"))).first()[0]
    if since is not None:
        archive = archive.where(F.col("removed_at") >= ntz_literal(since))
    last = archive.groupBy(*LINK_KEY).agg(F.max("removed_at").alias("removed_at"))
    seen = (records.where("device_id is not null").groupBy("device_id")
            .agg(F.bool_or(~F.col("accepted")).alias("rejected")))
    listed = _listed(records).select(*LINK_KEY).distinct().withColumn("listed", F.lit(True))
    known = accounts.select("user_id").where("user_id is not null").distinct().withColumn("known", F.lit(True))
    state = (F.when((F.col("removed_at") >= F.lit(began).cast("timestamp_ntz")) | F.coalesce("rejected", F.lit(False)), "unknown")
             .when(F.col("rejected").isNull(), "no_device").when(F.col("listed"), "listed")
             .when(F.col("known").isNull(), "no_account").otherwise("restore"))
    judged = (last.join(seen, "device_id", "left").join(listed, LINK_KEY, "left").join(known, "user_id", "left")
              .select(*LINK_KEY, "removed_at", state.alias("state")))
    requests = (calls.build_outbox(judged.where("state = 'restore'").withColumn("action", F.lit(ASSOCIATE)))
                .select(*LINK_KEY, "method", "path", "query", "body", "request_key"))
    return judged.join(requests, LINK_KEY, "left")


def lockout_check(changes: DataFrame, links: DataFrame, devices: DataFrame) -> DataFrame:
    """Usable devices of every account with a planned removal, before and after all changes.

    A device is usable if it is stored as activated.  Additions come first and
    removals last, so a link that is both added and removed is gone.
    """
    usable = devices.where("activated").select("device_id").distinct().withColumn("usable", F.lit(True))
    no = F.lit(False)
    pairs = (links.select(*LINK_KEY, F.lit(True).alias("stored"), no.alias("added"), no.alias("removed"))
             .unionByName(changes.select(*LINK_KEY, no.alias("stored"), (F.col("action") == ASSOCIATE).alias("added"),
                                         (F.col("action") == DISASSOCIATE).alias("removed")))
             .groupBy(*LINK_KEY).agg(*[F.bool_or(c).alias(c) for c in ("stored", "added", "removed")]))
    return (pairs.join(usable, "device_id", "left").groupBy("user_id").agg(
        F.count_if(F.expr("usable and stored")).alias("devices_before"),
        F.count_if(F.expr("usable and stored and removed")).alias("devices_removed"),
        F.count_if(F.expr("usable and (stored or added) and not removed")).alias("devices_after"),
        F.bool_or("removed").alias("removed"))
        .where("removed").drop("removed")
        .withColumn("locked_out", F.expr("devices_before > 0 and devices_after = 0")))


def verify_sent_changes(log: DataFrame, responses: DataFrame, snapshot_id: int | None = None,
                        formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Whether a listing run (the latest by default) shows the changes that were confirmed.

    The last confirmed call of each link is ``held`` if the run agrees with it,
    ``undone`` if not, and ``unknown`` if the run cannot tell: it began before
    the call, rejects a record of the device, or is incomplete without it.
    """
    if snapshot_id is None:
        snapshot_id = responses.agg(F.max("snapshot_id")).first()[0]
    run = snapshot.with_place(responses).where(F.col("snapshot_id") == F.lit(snapshot_id).cast("long"))
    began = run.agg(F.min("fetched_at").cast("string")).first()[0]  # as text it never passes through a time zone
    folder = new_run_folder(responses.sparkSession, "verify_sent_changes")
    pages = snapshot.store_counting(snapshot.classify_responses(run), f"{folder}/pages")
    records = write_table(snapshot.counting_records(run, pages, _compact(formats)), f"{folder}/records")
    complete = bool(pages.agg(F.bool_and("usable")).first()[0])
    seen = (records.where("device_id is not null").groupBy("device_id")
            .agg(F.bool_or(~F.col("accepted")).alias("rejected")))
    listed = _listed(records).select(*LINK_KEY).distinct().withColumn("listed", F.lit(True))
    last = (calls.classify_calls(log).where((F.col("outcome") == env.OK) & F.col("method").isin("POST", "DELETE"))
            .groupBy(*LINK_KEY).agg(F.max_by(F.struct("method", "sent_at"), F.struct("sent_at", "call_id")).alias("call"))
            .select(*LINK_KEY, "call.*"))
    first_fetch = F.lit(began).cast("timestamp_ntz")
    unknown = (F.coalesce(F.col("sent_at") >= first_fetch, F.lit(True))
               | F.coalesce("rejected", F.lit(not complete)))
    agrees = (F.col("method") == "POST") == F.coalesce("listed", F.lit(False))
    return (last.join(seen, "device_id", "left").join(listed, LINK_KEY, "left")
            .select(*LINK_KEY, "method", "sent_at",
                    F.when(unknown, "unknown").when(agrees, "held").otherwise("undone").alias("state")))


# Reference SQL (DuckDB dialect) over links, accounts and devices.
LOCKOUT_CHECK_SQL = """
WITH plan AS (""" + PLAN_LINK_CHANGES_SQL + """),
gone AS (SELECT DISTINCT device_id, user_id FROM plan WHERE action = 'disassociate'),
good AS (SELECT DISTINCT device_id FROM devices WHERE activated),
before AS (SELECT DISTINCT device_id, user_id FROM links WHERE device_id IN (FROM good)),
after AS (SELECT device_id, user_id FROM before
          UNION SELECT device_id, user_id FROM plan WHERE action = 'associate' AND device_id IN (FROM good)
          EXCEPT SELECT device_id, user_id FROM gone),
counts AS (
  SELECT user_id, (SELECT count(*) FROM before b WHERE b.user_id = u.user_id) AS devices_before,
         (SELECT count(*) FROM before b JOIN gone g USING (device_id, user_id)
          WHERE b.user_id = u.user_id) AS devices_removed,
         (SELECT count(*) FROM after a WHERE a.user_id = u.user_id) AS devices_after
  FROM (SELECT DISTINCT user_id FROM gone) u)
SELECT *, devices_before > 0 AND devices_after = 0 AS locked_out FROM counts
"""

# Reference SQL (DuckDB dialect) over responses.
DEVICE_HISTORY_SQL = """
WITH r AS (SELECT *, dense_rank() OVER (ORDER BY snapshot_id) AS run
           FROM (""" + decode.USABLE_PAGE_RECORDS_SQL + """) u WHERE run_rank IS NOT NULL),
d AS (SELECT device_id, run, snapshot_id, count(*) > 1 OR bool_or(NOT accepted) AS skipped, any_value(last_seen) AS last_seen,
             any_value({'activated': activated, 'name': name, 'number': number, 'platform': platform, 'type': type,
                        'sms_passcodes_sent': sms_passcodes_sent}) AS v
      FROM r WHERE device_id IS NOT NULL GROUP BY ALL),
p AS (SELECT *, run - sum(skipped::INT) OVER (PARTITION BY device_id ORDER BY run) AS place,
             (SELECT max(run) FROM r) - sum(skipped::INT) OVER (PARTITION BY device_id) AS places FROM d),
o AS (SELECT *, CASE WHEN lag(place) OVER w = place - 1 AND lag(v) OVER w = v THEN 0 ELSE 1 END AS opens
      FROM p WHERE NOT skipped WINDOW w AS (PARTITION BY device_id ORDER BY run)),
n AS (SELECT *, sum(opens) OVER (PARTITION BY device_id ORDER BY run) AS version FROM o)
SELECT device_id, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot, count(*) AS runs,
       max(place) = any_value(places) AS current, arg_max(last_seen, run) AS last_seen, unnest(any_value(v))
FROM n GROUP BY device_id, version
"""

# Over responses and accounts.
OFFBOARD_ACCOUNTS_SQL = """
WITH l AS (SELECT DISTINCT device_id, user_id, lower(rtrim(username, ' ')) AS name FROM (""" + decode.EXPLODE_LINKS_SQL + """) e),
there AS (SELECT user_id FROM accounts WHERE user_id IS NOT NULL
          UNION SELECT user_id FROM l WHERE name IN (SELECT lower(rtrim(username, ' ')) FROM accounts))
SELECT DISTINCT device_id, user_id, 'DELETE' AS method, '/admin/v1/users/' || user_id || '/phones' AS path,
       'phone_id=' || device_id AS query
FROM l WHERE user_id NOT IN (SELECT user_id FROM there)
"""

# Over link_archive, responses and accounts.
RESTORE_REMOVED_LINKS_SQL = """
WITH s AS (SELECT * FROM (""" + decode.USABLE_PAGE_RECORDS_SQL + """) u WHERE run_rank = 1),
began AS (SELECT min(fetched_at) AS t FROM responses WHERE snapshot_id = (SELECT any_value(snapshot_id) FROM s)),
a AS (SELECT device_id, user_id, max(removed_at) AS removed_at FROM link_archive GROUP BY ALL),
j AS (SELECT *, CASE
        WHEN removed_at >= (SELECT t FROM began)
             OR device_id IN (SELECT device_id FROM s WHERE NOT accepted AND device_id IS NOT NULL) THEN 'unknown'
        WHEN device_id NOT IN (SELECT device_id FROM s WHERE device_id IS NOT NULL) THEN 'no_device'
        WHEN (device_id, user_id) IN (SELECT (device_id, user_id) FROM (""" + decode.EXPLODE_LINKS_SQL + """) e) THEN 'listed'
        WHEN user_id NOT IN (SELECT user_id FROM accounts WHERE user_id IS NOT NULL) THEN 'no_account'
        ELSE 'restore' END AS state FROM a)
SELECT *, CASE WHEN state = 'restore' THEN 'POST' END AS method,
       CASE WHEN state = 'restore' THEN '/admin/v1/users/' || user_id || '/phones' END AS path,
       CASE WHEN state = 'restore' THEN 'phone_id=' || device_id END AS body
FROM j
"""
