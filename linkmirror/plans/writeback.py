"""Write-back: push planned changes, archive confirmed removals, delete them from links.

Order matters.  Additions go first, then removals; the sent results are
written before anything uses them, so a recomputation never sends twice.
Only removals the service confirmed are archived, and the archive is
written before the links are rewritten, so a stop between the two leaves an
archived link still stored rather than a deleted link without a record.

Archiving can be repeated after a stop: the receipts of a run are files named
after it, and those that are complete are not written again.
:func:`resume` takes up a run whose sending stopped midway, from its call log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions import envelope as env
from linkmirror.operators import calls, merge
from linkmirror.operators.reconcile import PLAN_LINK_CHANGES_SQL
from linkmirror.sources import service
from linkmirror.sources.tables import move_files, path_exists, write_table

LINK_KEY = ["device_id", "user_id"]


@dataclass
class ArchiveResult:
    archive: DataFrame
    links: DataFrame
    archived: int


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """All receipts of an archive, whichever run appended them."""
    return spark.read.schema(schemas.LINK_ARCHIVE).parquet(archive_path)


def append_archive(archive_path: str, receipts: DataFrame, run_id: str) -> int:
    """Append a run's receipts to the archive at ``archive_path``; returns how many the run has there.

    They are first written to a folder that readers of the archive skip.
    Spark marks it once it is complete; its files then move into the archive
    under names that begin with ``run_id``.  Called again for the same run, it
    finds the mark, moves what has not moved yet and writes nothing anew, so a
    run that stopped at any point archives each receipt once.
    """
    spark = receipts.sparkSession
    staged = f"{archive_path}/_run-{run_id}"
    if not path_exists(spark, f"{staged}/_SUCCESS"):
        write_table(receipts.select(*schemas.LINK_ARCHIVE.fieldNames()), staged, mode="overwrite")
    move_files(spark, staged, archive_path, f"{run_id}.")
    return read_archive(spark, f"{archive_path}/{run_id}.part-*").count()


def copy_archive(archive: DataFrame, folder: str) -> str:
    """Copy the stored archive into ``folder``, unless an earlier try has; returns its path."""
    path = f"{folder}/link_archive"
    if not path_exists(archive.sparkSession, f"{path}/_SUCCESS"):
        write_table(archive.select(*schemas.LINK_ARCHIVE.fieldNames()), path, mode="overwrite")
    return path


def append_to_copy(archive: DataFrame, receipts: DataFrame, folder: str, run_id: str = "1") -> DataFrame:
    """A new archive table at ``folder``: every stored row, then the receipts appended."""
    path = copy_archive(archive, folder)
    append_archive(path, receipts, run_id)
    return read_archive(archive.sparkSession, path)


def archive_and_remove(links: DataFrame, archive_path: str, receipts: DataFrame,
                       links_path: str, run_id: str) -> ArchiveResult:
    """Archive the receipts at ``archive_path``, then write links without them to ``links_path``.

    A confirmed (device, user) removes all its link rows whatever the
    username or flag; equality is binary.  Receipts whose link is already
    gone are archived all the same.  Stopped at any point and called again
    with the same ``run_id``, it archives each receipt once.
    """
    confirmed = receipts.select(*LINK_KEY, "removed_at").cache()
    archived = append_archive(archive_path, confirmed, run_id)
    remaining = write_table(merge.delete_by_keys(links, confirmed, LINK_KEY), links_path,
                            schemas.LINKS, mode="overwrite")
    confirmed.unpersist()
    return ArchiveResult(read_archive(links.sparkSession, archive_path), remaining, archived)


def archive_and_remove_copy(links: DataFrame, archive: DataFrame, receipts: DataFrame,
                            folder: str, run_id: str = "1") -> ArchiveResult:
    """As :func:`archive_and_remove`, on copies of the stored tables placed in ``folder``."""
    return archive_and_remove(links, copy_archive(archive, folder), receipts, f"{folder}/links", run_id)


@dataclass
class WriteBackResult:
    results: DataFrame
    receipts: DataFrame
    archive: DataFrame
    links: DataFrame
    archived: int


def write_back(changes: DataFrame, links: DataFrame, archive: DataFrame,
               send: service.Send | service.RecordedReplies, folder: str, tasks: int = service.DEFAULT_SEND_TASKS,
               clock: Callable[[], dt.datetime] | None = None) -> WriteBackResult:
    """Push additions, then removals; save results and receipts; archive and delete removals."""
    kwargs = {"tasks": tasks} | ({"clock": clock} if clock else {})
    outbox = write_table(calls.build_outbox(changes), f"{folder}/outbox", schemas.OUTBOX)
    added = write_table(service.push_associations(outbox, send, **kwargs),
                        f"{folder}/sent/associations")
    removed = write_table(service.push_disassociations(outbox, send, **kwargs),
                          f"{folder}/sent/disassociations")
    results = added.unionByName(removed)
    receipts = write_table(service.receipts(removed), f"{folder}/receipts",
                           schemas.LINK_ARCHIVE)
    done = archive_and_remove_copy(links, archive, receipts, folder)
    return WriteBackResult(results, receipts, done.archive, done.links, done.archived)


@dataclass
class ResumeResult:
    results: DataFrame
    archive: DataFrame
    links: DataFrame
    archived: int


def resume(outbox: DataFrame, log: DataFrame, links: DataFrame, archive: DataFrame,
           send: service.Send | service.RecordedReplies, folder: str, tasks: int = service.DEFAULT_SEND_TASKS,
           clock: Callable[[], dt.datetime] | None = None) -> ResumeResult:
    """Take up a write-back that stopped midway, by the log of the calls it made.

    Requests that the log shows as confirmed are skipped; the others are sent,
    additions first.  ``results`` has one row for each request: ``device_id,
    user_id, method, sent, outcome, answered_at``.  All removals confirmed by
    then, in the log or now, are archived unless the archive holds them
    already, and deleted from the links.
    """
    kwargs = {"tasks": tasks} | ({"clock": clock} if clock else {})
    request = ["method", "path", "params"]
    before = (calls.classify_calls(log).where(F.col("outcome") == env.OK)
              .groupBy(*request).agg(F.min("sent_at").alias("answered_at")))
    asked = write_table(outbox.withColumn("params", F.coalesce("query", "body")).join(before, request, "left"),
                        f"{folder}/outbox")
    pending = asked.where("answered_at is null").drop("answered_at", "params")
    added = write_table(service.push_associations(pending, send, **kwargs), f"{folder}/sent/associations")
    removed = write_table(service.push_disassociations(pending, send, **kwargs), f"{folder}/sent/disassociations")
    key = ["device_id", "user_id", "method"]
    now = added.unionByName(removed).select(*key, F.lit(True).alias("sent"), "outcome", F.col("sent_at").alias("answered_at"))
    skipped = asked.where("answered_at is not null").select(
        *key, F.lit(False).alias("sent"), F.lit(env.OK).alias("outcome"), "answered_at")
    confirmed = write_table(calls.confirmed_removals(log).unionByName(service.receipts(removed)).distinct(),
                            f"{folder}/receipts")
    missing = confirmed.join(archive, schemas.LINK_ARCHIVE.fieldNames(), "left_anti")
    path = copy_archive(archive, folder)
    archived = append_archive(path, missing, "resumed")
    remaining = write_table(merge.delete_by_keys(links, confirmed.select(*LINK_KEY).distinct(), LINK_KEY),
                            f"{folder}/links", schemas.LINKS)
    return ResumeResult(skipped.unionByName(now), read_archive(links.sparkSession, path), remaining, archived)


# Reference SQL (DuckDB dialect) over links, accounts, send_log and service_replies.
_OUTBOX = """
SELECT DISTINCT device_id, user_id, CASE action WHEN 'associate' THEN 'POST' ELSE 'DELETE' END AS method,
       '/admin/v1/users/' || user_id || '/phones' AS path, 'phone_id=' || device_id AS params
FROM (""" + PLAN_LINK_CHANGES_SQL + """) p
"""

_ANSWERS = """
SELECT o.*, r.sent_at AS answered_at, CASE WHEN r.request IS NULL THEN 'no_reply' ELSE r.outcome END AS outcome
FROM (""" + _OUTBOX + """) o
LEFT JOIN (""" + calls.CLASSIFIED_LOG_SQL.replace("(SELECT DISTINCT * FROM send_log)", "service_replies") + """) r
  ON r.request = o.method || ' ' || o.path || '?' || o.params
"""

RESUME_WRITE_BACK_SQL = """
WITH done AS (
  SELECT method, path, params, min(sent_at) AS answered_at
  FROM (""" + calls.CLASSIFIED_LOG_SQL + """) c WHERE outcome = 'ok' GROUP BY ALL)
SELECT a.device_id, a.user_id, a.method, d.method IS NULL AS sent,
       CASE WHEN d.method IS NULL THEN a.outcome ELSE 'ok' END AS outcome,
       CASE WHEN d.method IS NULL THEN a.answered_at ELSE d.answered_at END AS answered_at
FROM (""" + _ANSWERS + """) a LEFT JOIN done d USING (method, path, params)
"""

WRITE_BACK_SQL = """
SELECT l.* FROM links l WHERE NOT EXISTS (
  SELECT 1 FROM (""" + _ANSWERS + """) a
  WHERE a.method = 'DELETE' AND a.outcome = 'ok' AND a.device_id = l.device_id AND a.user_id = l.user_id)
"""
