"""Mirror one snapshot run into the stored devices and links tables.

Steps, in order:

1. refuse an incomplete run (a missing page would look like deleted devices);
2. decode every record once and stage the run: accepted device rows, listed
   links and the rejected records (the quarantine) are written to the run
   folder and read back, which also cuts the lineage to the page bodies;
3. refuse a run in which two accepted records share a device id, or one
   (device, user) is listed with two usernames;
4. label every stored and new row with one full outer join per table;
   devices and links of rejected records are ``quarantined`` and kept as stored;
5. validate both new tables, then write both.

Stored removal flags survive (only ``username`` of a link is updated) and new
links start with flag false.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions.timestamps import DEFAULT_FORMATS
from linkmirror.operators import decode, merge
from linkmirror.sources import snapshot
from linkmirror.sources.tables import materialize, new_run_folder, remove_folder, write_table

DEVICE_KEY = ["device_id"]
LINK_KEY = ["device_id", "user_id"]
NEW_LINK_DEFAULTS = {"flag": False}


class DuplicateSourceError(RuntimeError):
    """Raised when a run lists one device twice or one link with two usernames."""


class UnsafeSnapshotError(RuntimeError):
    """Raised when a run has a rejected record whose device cannot be told and the caller asked to refuse it."""


@dataclass
class StagedSnapshot:
    """A decoded run: accepted device rows, listed links and rejected records."""

    snapshot_id: int
    devices: DataFrame
    links: DataFrame
    rejects: DataFrame


@dataclass
class MirrorResult:
    """What a mirror run wrote: the action per row and both new tables."""

    snapshot_id: int
    actions: DataFrame
    devices: DataFrame
    links: DataFrame
    rejects: DataFrame
    folder: str | None


def stage_links(exploded: DataFrame, path: str) -> DataFrame:
    """Write a run's listed links as a fresh staging table with the stored columns."""
    staged = exploded.select("device_id", "user_id", "username",
                             F.lit(None).cast("boolean").alias("flag"))
    return write_table(staged, path, schemas.LINKS, mode="overwrite")


def stage_snapshot(responses: DataFrame, snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS, *, folder: str,
                   counting: DataFrame | None = None, only_safe: bool = False) -> StagedSnapshot:
    """Decode a complete run once and check it; then write the staged tables to ``folder``.

    The checks (a device listed by two accepted records, a link listed with
    two usernames) run before any table is written.
    ``counting`` may pass the run's counting fetches when the caller has already
    found ``snapshot_id`` complete; ``responses`` then has their ``place``.  ``only_safe``
    also refuses a run with a rejected record that names no device, because the
    device behind it cannot be protected from deletion.
    """
    def decoded_rows(records: DataFrame) -> DataFrame:
        rows = decode.decode_records(records, formats)  # the raw record is only kept for a rejected one
        return rows.withColumn("record", F.when(~F.col("accepted"), F.col("record")))

    if counting is not None and snapshot_id is not None:
        sid = snapshot_id
        decoded = snapshot.counting_records(
            responses.where(F.col("snapshot_id") == snapshot_id), counting, decoded_rows)
        if not counting.agg(F.sum("records")).first()[0]:
            raise snapshot.EmptySnapshotError(f"snapshot {sid} lists no records; refusing to mirror it")
    else:
        sid, decoded = snapshot.scan_snapshot_with_id(responses, snapshot_id, prepare=decoded_rows, folder=folder)
    decoded = decoded.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # One pass of its own fills the cache.  The checks below read it from two stages at once, on
        # different executors, and would each decode the records that are not there yet.
        unnamed = decoded.agg(F.count_if(~F.col("accepted") & F.col("device_id").isNull())).first()[0]
        rejects = decode.record_rejects(decoded)
        devices = decoded.where(F.col("accepted")).select(*schemas.DEVICES.fieldNames())
        links = decode.explode_links(decoded).select("device_id", "user_id", "username")
        check_source(sid, devices, links)
        if only_safe and unnamed:
            raise UnsafeSnapshotError(f"snapshot {sid} has a rejected record without a readable device id")
        devices = write_table(devices, f"{folder}/staging/devices", schemas.DEVICES, mode="overwrite")
        links = write_table(links, f"{folder}/staging/links", mode="overwrite")
        rejects = write_table(rejects, f"{folder}/record_rejects", mode="overwrite")
    finally:
        decoded.unpersist()
    return StagedSnapshot(sid, devices, links, rejects)


def check_source(snapshot_id: int, devices: DataFrame, links: DataFrame) -> None:
    """Raise on a device listed by two accepted records or a link with two usernames.

    Both checks are aggregations over the decoded run, gathered in one job.
    """
    repeated_devices = (devices.groupBy("device_id").count().where(F.col("count") > 1)
                        .select(F.lit("device").alias("kind"), "device_id",
                                F.lit(None).cast("string").alias("user_id")))
    # Partitioned by the key first, the de-duplication and the count share one shuffle.
    conflicting_links = (links.select("device_id", "user_id", "username").repartition(*LINK_KEY).distinct()
                         .groupBy("device_id", "user_id").count()
                         .where((F.col("count") > 1) | F.col("device_id").isNull()
                                | F.col("user_id").isNull())
                         .select(F.lit("link").alias("kind"), "device_id", "user_id"))
    found = repeated_devices.unionByName(conflicting_links).limit(1).collect()
    if not found:
        return
    row = found[0]
    if row["kind"] == "device":
        raise DuplicateSourceError(
            f"snapshot {snapshot_id} lists device {row['device_id']!r} "
            "in more than one accepted record")
    raise DuplicateSourceError(
        f"snapshot {snapshot_id} lists link ({row['device_id']!r}, {row['user_id']!r}) "
        "with a NULL part or two usernames")


def label_tables(staged: StagedSnapshot, devices: DataFrame,
                 links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label stored and new rows of both tables; returns (device labels, link labels)."""
    # Partitioned by the merge key first, the de-duplication and the merge
    # share one shuffle of the listed links.
    source_links = (staged.links.select("device_id", "user_id", "username")
                    .repartition(*LINK_KEY).distinct())
    quarantine = quarantined_devices(staged)
    return (label_devices(devices, staged.devices, quarantine),
            label_links(links, source_links, quarantine))


def quarantined_devices(staged: StagedSnapshot) -> DataFrame:
    return staged.rejects.where(F.col("device_id").isNotNull()).select("device_id").distinct()


def label_devices(stored: DataFrame, listed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Stored devices and new ones of the run, with what happens to each."""
    return merge.sync_merge(
        stored, listed, DEVICE_KEY,
        compare_columns=schemas.DEVICE_VALUE_COLUMNS,
        update_columns=schemas.DEVICE_VALUE_COLUMNS,
        quarantine=quarantine)


def label_links(stored: DataFrame, listed: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Stored links and new ones of the run (each listed once), with what happens to each."""
    return merge.sync_merge(
        stored, listed, LINK_KEY,
        compare_columns=["username"], update_columns=["username"],
        defaults=NEW_LINK_DEFAULTS, quarantine=quarantine)


def action_rows(device_labels: DataFrame, link_labels: DataFrame) -> DataFrame:
    """``table_name, device_id, user_id, action`` for every labelled row of both tables."""
    return (device_labels.select(F.lit("devices").alias("table_name"), "device_id",
                                 F.lit(None).cast("string").alias("user_id"), "action")
            .unionByName(link_labels.select(F.lit("links").alias("table_name"), "device_id",
                                            "user_id", "action")))


def validate_tables(new_devices: DataFrame, new_links: DataFrame) -> None:
    """Check both new tables, in one job, before either is written."""
    bad_devices = (new_devices.groupBy("device_id").count()
                   .where(F.col("device_id").isNull() | (F.col("count") > 1))
                   .select(F.lit("devices").alias("table_name")))
    bad_links = (new_links.where(F.col("device_id").isNull() | F.col("user_id").isNull())
                 .select(F.lit("links").alias("table_name")))
    found = bad_devices.unionByName(bad_links).limit(1).collect()
    if found:
        raise merge.SourceKeyError(
            f"the new {found[0]['table_name']} table would hold a NULL or repeated key")


def mirror_snapshot(responses: DataFrame, devices: DataFrame, links: DataFrame,
                    folder: str, snapshot_id: int | None = None,
                    formats: Sequence[str] = DEFAULT_FORMATS,
                    on_reject: str = "quarantine",
                    counting: DataFrame | None = None, only_safe: bool = False) -> MirrorResult:
    """Mirror one complete run; writes ``devices``, ``links``, ``actions`` under ``folder``.

    ``on_reject='fail'`` refuses a run with any rejected record instead of
    quarantining its devices.  ``counting`` and ``only_safe`` are passed on to
    :func:`stage_snapshot`; a run it refuses leaves nothing written.
    """
    staged = stage_snapshot(responses, snapshot_id, formats, folder=folder, counting=counting,
                            only_safe=only_safe)
    if on_reject == "fail" and staged.rejects.limit(1).count():
        raise decode.DuplicateKeyError(
            f"snapshot {staged.snapshot_id} has rejected records; see {folder}/record_rejects")
    device_labels, link_labels = label_tables(staged, devices, links)
    device_labels = device_labels.persist(StorageLevel.MEMORY_AND_DISK)
    link_labels = link_labels.persist(StorageLevel.MEMORY_AND_DISK)
    new_devices = merge.merged_table(device_labels)
    new_links = merge.merged_table(link_labels)
    validate_tables(new_devices, new_links)
    written_devices = write_table(new_devices, f"{folder}/devices", schemas.DEVICES,
                                  mode="overwrite")
    written_links = write_table(new_links, f"{folder}/links", schemas.LINKS, mode="overwrite")
    actions = write_table(action_rows(device_labels, link_labels), f"{folder}/actions",
                          mode="overwrite")
    device_labels.unpersist()
    link_labels.unpersist()
    return MirrorResult(staged.snapshot_id, actions, written_devices, written_links,
                        staged.rejects, folder)


def mirror_dry_run(responses: DataFrame, devices: DataFrame, links: DataFrame,
                   snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Rows per (table_name, action) that mirroring would produce; nothing stays written.

    The decoded run is staged as for mirroring, so it is read once, and removed again.
    """
    spark = responses.sparkSession
    folder = new_run_folder(spark, "mirror_dry_run")
    try:
        staged = stage_snapshot(responses, snapshot_id, formats, folder=folder)
        counts = (action_rows(*label_tables(staged, devices, links))
                  .groupBy("table_name", "action").agg(F.count(F.lit(1)).alias("rows")))
        return spark.createDataFrame(counts.collect(), counts.schema)  # two tables, five actions
    finally:
        remove_folder(spark, folder)


def lost_flags(responses: DataFrame, devices: DataFrame, links: DataFrame,
               snapshot_id: int | None = None,
               formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Stored flagged links that mirroring deletes, and whether the run still lists the device."""
    staged = stage_snapshot(responses, snapshot_id, formats,
                            folder=new_run_folder(responses.sparkSession, "lost_flags"))
    _, link_labels = label_tables(staged, devices, links)
    listed = staged.devices.select("device_id").distinct().withColumn("_listed", F.lit(True))
    return (link_labels.where((F.col("action") == merge.DELETE)
                              & F.coalesce(F.col("flag"), F.lit(False)))
            .join(listed, "device_id", "left")
            .select("device_id", "user_id", "username",
                    F.coalesce(F.col("_listed"), F.lit(False)).alias("device_listed")))


def usable_record_counts(responses: DataFrame, formats: Sequence[str] = DEFAULT_FORMATS,
                         classified: DataFrame | None = None) -> DataFrame:
    """Per run: records on usable counting fetches and how many of them are rejected.

    ``classified`` may pass the pages already classified, with the ``place`` that
    ``responses`` has, so the bodies are parsed only for the records themselves.
    """
    responses = snapshot.with_place(responses)
    if classified is None:
        classified = snapshot.classify_responses(responses)
    counting = snapshot.store_counting(classified, new_run_folder(responses.sparkSession, "counting_fetches"))
    decoded = snapshot.counting_records(
        responses, counting, lambda records: decode.decode_records(records, formats).drop("record"))
    return decoded.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(~F.col("accepted")).alias("rejected"))


def _run_summary(responses: DataFrame, snapshot_id: int, formats: Sequence[str],
                 counting: DataFrame | None = None) -> DataFrame:
    """The decoded records of one run without the raw record, computed once.

    Several comparisons read the same run; checkpointing this compact form
    keeps the page bodies from being parsed once per comparison.
    """
    def summary(records: DataFrame) -> DataFrame:
        return decode.decode_records(records, formats).select(
            "snapshot_id", "page_no", "page_id", "place", "pos", "device_id", "accepted",
            *schemas.DEVICE_VALUE_COLUMNS, "users")

    _, decoded = snapshot.scan_snapshot_with_id(responses, snapshot_id, prepare=summary, counting=counting)
    return materialize(decoded.drop("snapshot_id", "page_no", "page_id", "pos"))


def _two_runs(responses: DataFrame, a: int | None, b: int | None,
              formats: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The decoded records of runs ``a`` and ``b``, by default the two latest complete ones."""
    responses = snapshot.with_place(responses)
    counting: dict[int, DataFrame] = {}
    if a is None or b is None:
        counting = dict(snapshot.latest_complete_runs(
            responses, 2, new_run_folder(responses.sparkSession, "counting_fetches")))
        if len(counting) < 2:
            raise snapshot.IncompleteSnapshotError("fewer than two complete snapshot runs")
        a, b = counting
    if not a < b:
        raise ValueError(f"expected a < b, got {a} and {b}")
    return (_run_summary(responses, a, formats, counting.get(a)),
            _run_summary(responses, b, formats, counting.get(b)))


def snapshot_diff(responses: DataFrame, a: int | None = None, b: int | None = None,
                  formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Compare two complete runs device by device (default: the two latest complete runs).

    ``change`` is ``rejected`` (in either run), ``added``, ``removed``,
    ``changed`` (device columns or the set of listed (user_id, username)
    pairs differ) or ``same``; ``links_added`` and ``links_removed`` count
    the pairs gained and lost.
    """
    sides = dict(zip("ab", _two_runs(responses, a, b, formats)))
    ids = (sides["a"].select("device_id", F.lit(True).alias("in_a"), F.lit(None).cast("boolean").alias("in_b"), (~F.col("accepted")).alias("rej"))
           .unionByName(sides["b"].select("device_id", F.lit(None).cast("boolean").alias("in_a"), F.lit(True).alias("in_b"), (~F.col("accepted")).alias("rej")))
           .where(F.col("device_id").isNotNull())
           .groupBy("device_id")
           .agg(F.bool_or("in_a").alias("in_a"), F.bool_or("in_b").alias("in_b"),
                F.bool_or("rej").alias("rejected")))
    cols = schemas.DEVICE_VALUE_COLUMNS
    dev_a = decode.project_devices(sides["a"]).select(
        "device_id", F.struct(*cols).alias("va"))
    dev_b = decode.project_devices(sides["b"]).select(
        "device_id", F.struct(*cols).alias("vb"))
    pairs_a = decode.explode_links(sides["a"]).select(
        "device_id", "user_id", "username").distinct().withColumn("pa", F.lit(True))
    pairs_b = decode.explode_links(sides["b"]).select(
        "device_id", "user_id", "username").distinct().withColumn("pb", F.lit(True))
    pair_counts = (pairs_a.join(pairs_b, ["device_id", "user_id", "username"], "full_outer")
                   .groupBy("device_id")
                   .agg(F.count_if(F.col("pa").isNull()).alias("gained"),
                        F.count_if(F.col("pb").isNull()).alias("lost")))
    joined = (ids.join(dev_a, "device_id", "left").join(dev_b, "device_id", "left")
              .join(pair_counts, "device_id", "left"))
    gained = F.coalesce(F.col("gained"), F.lit(0))
    lost = F.coalesce(F.col("lost"), F.lit(0))
    change = (F.when(F.col("rejected"), F.lit("rejected"))
              .when(F.col("in_a").isNull(), F.lit("added"))
              .when(F.col("in_b").isNull(), F.lit("removed"))
              .when(~F.col("va").eqNullSafe(F.col("vb")) | (gained > 0) | (lost > 0),
                    F.lit("changed"))
              .otherwise(F.lit("same")))
    rejected = F.col("change") == "rejected"
    return joined.select("device_id", change.alias("change"), gained.alias("g"),
                         lost.alias("l")).select(
        "device_id", "change",
        F.when(~rejected, F.col("g")).cast("int").alias("links_added"),
        F.when(~rejected, F.col("l")).cast("int").alias("links_removed"))


def snapshot_link_changes(responses: DataFrame, a: int | None = None, b: int | None = None,
                          formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The listed links gained and lost between two complete runs, one row per link.

    A link is a distinct (device_id, user_id, username) of an accepted
    record.  ``change`` is ``gained`` (listed in ``b`` only) or ``lost``
    (listed in ``a`` only).  Devices rejected in either run are left out,
    since mirroring keeps their stored links as they are.  By default the
    two latest complete runs are compared.
    """
    before, after = _two_runs(responses, a, b, formats)
    rejected = (before.unionByName(after)
                .where(~F.col("accepted") & F.col("device_id").isNotNull())
                .select("device_id").distinct())
    key = ["device_id", "user_id", "username"]
    in_a = decode.explode_links(before).select(*key).distinct().withColumn("_a", F.lit(True))
    in_b = decode.explode_links(after).select(*key).distinct().withColumn("_b", F.lit(True))
    return (in_a.join(in_b, key, "full_outer")
            .where(F.col("_a").isNull() | F.col("_b").isNull())
            .join(rejected, "device_id", "left_anti")
            .select(*key, F.when(F.col("_a").isNull(), F.lit("gained"))
                    .otherwise(F.lit("lost")).alias("change")))


# Reference SQL (DuckDB dialect) over responses, devices and links, built on
# the record rules' reference SQL: the mirror written as full outer joins.
_RUN = "WITH d AS (" + decode.DECODED_RECORDS_SQL + """),
src AS (SELECT device_id, activated, last_seen, name, number, platform, type, sms_passcodes_sent
        FROM d WHERE accepted),
rej AS (SELECT DISTINCT device_id FROM d WHERE NOT accepted AND device_id IS NOT NULL),
sl AS (SELECT DISTINCT device_id, json_extract_string(u, '$.user_id') AS user_id,
              json_extract_string(u, '$.username') AS username
       FROM (SELECT device_id, unnest(users) AS u FROM d WHERE accepted AND users IS NOT NULL) x),
dl AS (
  SELECT t.*, s.device_id AS s_id, s.activated AS s_activated, s.last_seen AS s_last_seen,
         s.name AS s_name, s.number AS s_number, s.platform AS s_platform, s.type AS s_type,
         s.sms_passcodes_sent AS s_sms,
         CASE WHEN t.device_id IS NOT NULL AND t.device_id IN (SELECT device_id FROM rej)
                THEN 'quarantined'
              WHEN t.device_id IS NOT NULL AND s.device_id IS NULL THEN 'delete'
              WHEN t.device_id IS NOT NULL AND (
                     t.activated IS DISTINCT FROM s.activated OR t.last_seen IS DISTINCT FROM s.last_seen
                  OR t.name IS DISTINCT FROM s.name OR t.number IS DISTINCT FROM s.number
                  OR t.platform IS DISTINCT FROM s.platform OR t.type IS DISTINCT FROM s.type
                  OR t.sms_passcodes_sent IS DISTINCT FROM s.sms_passcodes_sent) THEN 'update'
              WHEN t.device_id IS NOT NULL THEN 'unchanged'
              ELSE 'insert' END AS action
  FROM devices t FULL OUTER JOIN src s ON t.device_id = s.device_id),
ll AS (
  SELECT t.*, s.device_id AS s_device_id, s.user_id AS s_user_id, s.username AS s_username,
         CASE WHEN t.device_id IS NOT NULL AND t.device_id IN (SELECT device_id FROM rej)
                THEN 'quarantined'
              WHEN t.device_id IS NOT NULL AND s.device_id IS NULL THEN 'delete'
              WHEN t.device_id IS NOT NULL AND t.username IS DISTINCT FROM s.username THEN 'update'
              WHEN t.device_id IS NOT NULL THEN 'unchanged'
              ELSE 'insert' END AS action
  FROM links t FULL OUTER JOIN sl s ON t.device_id = s.device_id AND t.user_id = s.user_id)
"""

MIRROR_SNAPSHOT_SQL = _RUN + """
SELECT 'devices' AS table_name, coalesce(device_id, s_id) AS device_id,
       CAST(NULL AS VARCHAR) AS user_id, action FROM dl
UNION ALL
SELECT 'links', coalesce(device_id, s_device_id), coalesce(user_id, s_user_id), action FROM ll
"""

MIRROR_DEVICES_SQL = _RUN + """
SELECT CASE WHEN action = 'quarantined' THEN device_id ELSE s_id END AS device_id,
       CASE WHEN action = 'quarantined' THEN activated ELSE s_activated END AS activated,
       CASE WHEN action = 'quarantined' THEN last_seen ELSE s_last_seen END AS last_seen,
       CASE WHEN action = 'quarantined' THEN name ELSE s_name END AS name,
       CASE WHEN action = 'quarantined' THEN number ELSE s_number END AS number,
       CASE WHEN action = 'quarantined' THEN platform ELSE s_platform END AS platform,
       CASE WHEN action = 'quarantined' THEN type ELSE s_type END AS type,
       CASE WHEN action = 'quarantined' THEN sms_passcodes_sent ELSE s_sms END
         AS sms_passcodes_sent
FROM dl WHERE action <> 'delete'
"""

MIRROR_LINKS_SQL = _RUN + """
SELECT device_id, user_id, CASE WHEN action = 'update' THEN s_username ELSE username END
         AS username, flag
FROM ll WHERE action IN ('update', 'unchanged', 'quarantined')
UNION ALL
SELECT s_device_id, s_user_id, s_username, false FROM ll WHERE action = 'insert'
"""

MIRROR_DRY_RUN_SQL = ("SELECT table_name, action, count(*) AS rows FROM ("
                      + MIRROR_SNAPSHOT_SQL + ") m GROUP BY table_name, action")

LOST_FLAGS_SQL = _RUN + """
SELECT device_id, user_id, username, device_id IN (SELECT device_id FROM src) AS device_listed
FROM ll WHERE action = 'delete' AND flag
"""

MERGE_UPDATE_DEVICES_SQL = _RUN + """
SELECT t.device_id,
       CASE WHEN s.device_id IS NOT NULL THEN s.activated ELSE t.activated END AS activated,
       CASE WHEN s.device_id IS NOT NULL THEN s.last_seen ELSE t.last_seen END AS last_seen,
       CASE WHEN s.device_id IS NOT NULL THEN s.name ELSE t.name END AS name,
       CASE WHEN s.device_id IS NOT NULL THEN s.number ELSE t.number END AS number,
       CASE WHEN s.device_id IS NOT NULL THEN s.platform ELSE t.platform END AS platform,
       CASE WHEN s.device_id IS NOT NULL THEN s.type ELSE t.type END AS type,
       CASE WHEN s.device_id IS NOT NULL THEN s.sms_passcodes_sent ELSE t.sms_passcodes_sent END
         AS sms_passcodes_sent
FROM devices t LEFT JOIN src s ON t.device_id = s.device_id
"""

MERGE_INSERT_LINKS_SQL = _RUN + """
SELECT device_id, user_id, username, flag FROM links
UNION ALL
SELECT s.device_id, s.user_id, s.username, false FROM sl s
WHERE NOT EXISTS (SELECT 1 FROM links t WHERE t.device_id = s.device_id AND t.user_id = s.user_id)
"""

MERGE_PRUNE_DEVICES_SQL = _RUN + """
SELECT * FROM devices t
WHERE t.device_id IN (SELECT device_id FROM d WHERE device_id IS NOT NULL)
"""

STAGE_LINKS_SQL = ("SELECT device_id, user_id, username, CAST(NULL AS BOOLEAN) AS flag FROM ("
                   + decode.EXPLODE_LINKS_SQL + ") e")

_TWO_RUNS = "WITH d AS (SELECT * FROM (" + decode.USABLE_PAGE_RECORDS_SQL + """) r
                WHERE run_rank <= 2),
pairs AS (SELECT DISTINCT run_rank, device_id, json_extract_string(u, '$.user_id') AS user_id,
                 json_extract_string(u, '$.username') AS username
          FROM (SELECT run_rank, device_id, unnest(users) AS u FROM d
                WHERE accepted AND users IS NOT NULL) x),
pa AS (SELECT device_id, user_id, username FROM pairs WHERE run_rank = 2),
pb AS (SELECT device_id, user_id, username FROM pairs WHERE run_rank = 1),
rej AS (SELECT DISTINCT device_id FROM d WHERE NOT accepted AND device_id IS NOT NULL),
moved AS (
  SELECT coalesce(pa.device_id, pb.device_id) AS device_id,
         coalesce(pa.user_id, pb.user_id) AS user_id,
         coalesce(pa.username, pb.username) AS username,
         CASE WHEN pa.device_id IS NULL THEN 'gained' ELSE 'lost' END AS change
  FROM pa FULL OUTER JOIN pb
    ON pa.device_id = pb.device_id AND pa.user_id = pb.user_id AND pa.username = pb.username
  WHERE pa.device_id IS NULL OR pb.device_id IS NULL)
"""

# Reference SQL (DuckDB dialect): the two latest complete runs compared.
SNAPSHOT_LINK_CHANGES_SQL = _TWO_RUNS + """
SELECT device_id, user_id, username, change FROM moved
WHERE device_id NOT IN (SELECT device_id FROM rej)
"""

SNAPSHOT_DIFF_SQL = _TWO_RUNS + """,
ids AS (SELECT device_id, bool_or(run_rank = 2) AS in_a, bool_or(run_rank = 1) AS in_b,
               bool_or(NOT accepted) AS rejected
        FROM d WHERE device_id IS NOT NULL GROUP BY device_id),
va AS (SELECT * FROM d WHERE accepted AND run_rank = 2),
vb AS (SELECT * FROM d WHERE accepted AND run_rank = 1),
counts AS (SELECT device_id, count(*) FILTER (WHERE change = 'gained') AS gained,
                  count(*) FILTER (WHERE change = 'lost') AS lost
           FROM moved GROUP BY device_id)
SELECT ids.device_id,
       CASE WHEN ids.rejected THEN 'rejected'
            WHEN NOT ids.in_a THEN 'added'
            WHEN NOT ids.in_b THEN 'removed'
            WHEN va.activated IS DISTINCT FROM vb.activated
              OR va.last_seen IS DISTINCT FROM vb.last_seen OR va.name IS DISTINCT FROM vb.name
              OR va.number IS DISTINCT FROM vb.number OR va.platform IS DISTINCT FROM vb.platform
              OR va.type IS DISTINCT FROM vb.type
              OR va.sms_passcodes_sent IS DISTINCT FROM vb.sms_passcodes_sent
              OR coalesce(c.gained, 0) > 0 OR coalesce(c.lost, 0) > 0 THEN 'changed'
            ELSE 'same' END AS change,
       CASE WHEN NOT ids.rejected THEN coalesce(c.gained, 0)::INTEGER END AS links_added,
       CASE WHEN NOT ids.rejected THEN coalesce(c.lost, 0)::INTEGER END AS links_removed
FROM ids LEFT JOIN va ON ids.device_id = va.device_id
         LEFT JOIN vb ON ids.device_id = vb.device_id
         LEFT JOIN counts c ON ids.device_id = c.device_id
"""

# Reference SQL (DuckDB dialect): the per-run health summary.  Page counts
# come from the page rules' reference SQL, record counts from the record
# rules' reference SQL over every usable page.
SNAPSHOT_HEALTH_SQL = "WITH c AS (" + snapshot.CLASSIFY_RESPONSES_SQL + """),
f AS (SELECT *, outcome = 'ok' AND records IS NOT NULL AS usable FROM c),
counting AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_id, page_no
                               ORDER BY fetched_at DESC, page_id DESC) AS rn FROM f) r
  WHERE rn = 1),
per_run AS (SELECT snapshot_id, count(*) AS pages, count(*) FILTER (WHERE usable) AS usable_pages
            FROM counting GROUP BY snapshot_id),
per_fetch AS (SELECT snapshot_id, count(*) AS fetches, count(*) FILTER (WHERE NOT usable) AS failed
              FROM f GROUP BY snapshot_id),
per_landing AS (SELECT snapshot_id, count(*) AS landings, min(fetched_at) AS first_fetch,
                       max(fetched_at) AS last_fetch FROM responses GROUP BY snapshot_id),
per_record AS (SELECT snapshot_id, count(*) AS records,
                      count(*) FILTER (WHERE NOT accepted) AS rejected
               FROM (""" + decode.USABLE_PAGE_RECORDS_SQL + """) u GROUP BY snapshot_id)
SELECT r.snapshot_id, r.pages, p.fetches, l.landings, p.failed AS failed_fetches, r.usable_pages,
       r.usable_pages = r.pages AS complete, coalesce(x.records, 0) AS records,
       coalesce(x.rejected, 0) AS rejected, l.first_fetch, l.last_fetch
FROM per_run r JOIN per_fetch p USING (snapshot_id) JOIN per_landing l USING (snapshot_id)
LEFT JOIN per_record x USING (snapshot_id)
"""
