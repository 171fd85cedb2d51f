"""Planning pipelines: write the change list, mirror then plan, and the nightly run.

The nightly run mirrors the latest complete snapshot first, so a flagged link
the listing no longer shows is gone (flag included) before planning, then
plans on the mirrored links and writes the request outbox.  Nothing is sent;
:func:`full_sync` goes on and sends the changes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions.timestamps import DEFAULT_FORMATS
from linkmirror.operators import calls, merge, reconcile
from linkmirror.plans import mirror, replay, versions, writeback
from linkmirror.sources import service, snapshot
from linkmirror.sources.tables import materialize, path_exists, write_table


def write_change_list(changes: DataFrame, path: str) -> DataFrame:
    """Write the planned changes as a table and return them read back."""
    return write_table(changes.select(*schemas.CHANGES.fieldNames()), path, schemas.CHANGES,
                       mode="overwrite")


@dataclass
class PlanResult:
    mirrored: mirror.MirrorResult
    changes: DataFrame


@dataclass
class SyncResult:
    mirrored: mirror.MirrorResult
    changes: DataFrame
    outbox: DataFrame


def mirror_then_plan(responses: DataFrame, devices: DataFrame, links: DataFrame,
                     accounts: DataFrame, folder: str, snapshot_id: int | None = None,
                     formats: Sequence[str] = DEFAULT_FORMATS) -> PlanResult:
    """Mirror one run into ``folder``, then plan on the mirrored links; writes the change list."""
    mirrored = mirror.mirror_snapshot(responses, devices, links, folder,
                                      snapshot_id=snapshot_id, formats=formats)
    changes = write_change_list(reconcile.plan_link_changes(mirrored.links, accounts),
                                f"{folder}/changes")
    return PlanResult(mirrored, changes)


@dataclass
class FullSyncResult:
    mirrored: mirror.MirrorResult
    changes: DataFrame
    sent: writeback.WriteBackResult


def full_sync(responses: DataFrame, devices: DataFrame, links: DataFrame, accounts: DataFrame, archive: DataFrame,
              send: service.Send | service.RecordedReplies, folder: str, snapshot_id: int | None = None,
              formats: Sequence[str] = DEFAULT_FORMATS) -> FullSyncResult:
    """Mirror one run, plan on the mirrored links, send the changes, and archive and delete confirmed removals.

    A run that cannot be mirrored raises before anything is written or sent.
    """
    planned = mirror_then_plan(responses, devices, links, accounts, f"{folder}/mirror", snapshot_id, formats)
    sent = writeback.write_back(planned.changes, planned.mirrored.links, archive, send, f"{folder}/write_back")
    return FullSyncResult(planned.mirrored, planned.changes, sent)


def sync_run(responses: DataFrame, devices: DataFrame, links: DataFrame, accounts: DataFrame,
             folder: str, snapshot_id: int | None = None,
             formats: Sequence[str] = DEFAULT_FORMATS) -> SyncResult:
    """Mirror, plan and write the outbox of requests; sends nothing."""
    planned = mirror_then_plan(responses, devices, links, accounts, folder,
                               snapshot_id=snapshot_id, formats=formats)
    outbox = write_table(calls.build_outbox(planned.changes), f"{folder}/outbox",
                         schemas.OUTBOX, mode="overwrite")
    return SyncResult(planned.mirrored, planned.changes, outbox)


def current_plan(links: DataFrame, accounts: DataFrame, state_dir: str) -> DataFrame:
    """The planned changes for the tables that a replay keeps in ``state_dir``.

    The plan is stored with the version of the tables that it was made for.
    From the latest version that has one, only the devices whose links changed
    since are planned again.  Without such a version, or when the directory
    has changed, everything is planned.  ``links`` is the stored table as
    given, for a replay that has applied no run.
    """
    spark = links.sparkSession
    done = replay.applied_runs(spark, state_dir)
    version = current = next(reversed(done), replay.FIRST)
    directory = accounts.agg(F.sum(F.xxhash64(*accounts.columns).cast("decimal(38,0)"))).first()[0]

    def place(name: str) -> str:
        return f"{state_dir}/versions/{name}/plan-{directory}"

    since = []
    while version != replay.FIRST and not path_exists(spark, f"{place(version)}/_SUCCESS"):
        since.append(f"{state_dir}/versions/{version}/links/changes")
        version = done[version]["previous"]
    if current != replay.FIRST:
        links = versions.load(spark, f"{state_dir}/versions/{current}").links.read(spark)
    if not path_exists(spark, f"{place(version)}/_SUCCESS"):
        return write_change_list(reconcile.plan_link_changes(links, accounts), place(current))
    planned = spark.read.schema(schemas.CHANGES).parquet(place(version))
    if not since:
        return planned
    touched = spark.read.parquet(*since).where(F.col("action") != merge.QUARANTINED)
    return write_change_list(reconcile.replan_link_changes(planned, links, accounts, touched), place(current))


def replay_then_plan(responses: DataFrame, devices: DataFrame, links: DataFrame, accounts: DataFrame,
                     state_dir: str, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Apply every landed run in order, with a plan after each; returns the plan after the last one.

    Called again with more landed runs it goes on from the stored tables and plan.
    """
    responses = snapshot.with_place(responses)
    classified = materialize(snapshot.classify_responses(responses))
    changes, version = current_plan(links, accounts, state_dir), None
    while True:
        replay.replay_snapshots(responses, devices, links, state_dir, formats, max_runs=1, classified=classified)
        latest = next(reversed(replay.applied_runs(responses.sparkSession, state_dir)), replay.FIRST)
        if latest == version:
            return changes
        changes, version = current_plan(links, accounts, state_dir), latest
