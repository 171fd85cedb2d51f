"""Runnable jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding the tables
(``responses``, ``devices``, ``links``, ``accounts``, ``link_archive``,
``send_log``, ``service_replies``, one Parquet dataset each), reads them with their fixed schemas,
runs one operator or pipeline and returns the result as a DataFrame.  Jobs
that write tables put them in a fresh folder under the session's checkpoint
folder (``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions.timestamps import DEFAULT_FORMATS
from linkmirror.operators import audit, calls, decode, merge, reconcile
from linkmirror.operators.conform import DEVICE_COLUMNS
from linkmirror.operators.conform import conform as check_values
from linkmirror.plans import checks, mirror, planning, replay, writeback
from linkmirror.sources import service, snapshot, tables
from linkmirror.sources.tables import new_run_folder, read_table, write_table
from linkmirror.streaming import pages as streams


def _read(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


# ---------------------------------------------------------------- landed pages

def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome, error fields and record count of every distinct landed page."""
    (responses,) = _read(spark, tables_dir, "responses")
    return snapshot.classify_responses(responses).select(*snapshot.CLASSIFIED_COLUMNS)


def effective_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The counting fetch of every page of every run, and whether the run is complete."""
    (responses,) = _read(spark, tables_dir, "responses")
    return snapshot.effective_pages(snapshot.classify_responses(responses)).select(
        "snapshot_id", "page_no", "page_id", "fetched_at", "outcome", "usable", "fetches",
        "snapshot_complete")


def api_error_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed fetches per run, outcome, code and status, and how many were fetched again."""
    (responses,) = _read(spark, tables_dir, "responses")
    return snapshot.api_error_report(responses)


def snapshot_health(spark: SparkSession, tables_dir: str,
                    formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Per-run summary of pages, fetches, failures, completeness and record counts."""
    responses = snapshot.with_place(*_read(spark, tables_dir, "responses"))
    classified = tables.materialize(snapshot.classify_responses(responses))
    counts = mirror.usable_record_counts(responses, formats, classified)
    return snapshot.snapshot_health(responses, counts, classified).select(
        "snapshot_id", "pages", "fetches", "landings", "failed_fetches", "usable_pages",
        "complete", F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        "first_fetch", "last_fetch")


def scan_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                  allow_empty: bool = False) -> DataFrame:
    """One row per device record of a complete run (the latest complete run by default)."""
    (responses,) = _read(spark, tables_dir, "responses")
    return snapshot.scan_snapshot(responses, snapshot_id, allow_empty)


def _decoded(spark: SparkSession, tables_dir: str, snapshot_id: int | None,
             formats: Sequence[str]) -> DataFrame:
    (responses,) = _read(spark, tables_dir, "responses")
    return decode.decode_records(snapshot.scan_snapshot(responses, snapshot_id, keep_numbers=True), formats)


def decode_records(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Accept or reject every record of a run, with the first broken rule as reason."""
    return _decoded(spark, tables_dir, snapshot_id, formats).select(
        "page_id", "pos", "device_id", "accepted", "reason")


def record_rejects(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The quarantine of a run: its rejected records, written as a table."""
    rejects = decode.record_rejects(_decoded(spark, tables_dir, snapshot_id, formats))
    return write_table(rejects, new_run_folder(spark, "record_rejects"))


def parse_last_seen(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                    formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Last-seen text and its parsed timestamp for every record of a run."""
    (responses,) = _read(spark, tables_dir, "responses")
    return decode.last_seen_values(snapshot.scan_snapshot(responses, snapshot_id, keep_numbers=True), formats)


def project_devices(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                    formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The typed device rows of a run's accepted records."""
    return decode.project_devices(_decoded(spark, tables_dir, snapshot_id, formats))


def explode_links(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                  formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """One row per user listed on each accepted device record of a run."""
    return decode.explode_links(_decoded(spark, tables_dir, snapshot_id, formats))


def stage_links(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """A run's links loaded into a fresh staging table with the stored columns, flag empty."""
    exploded = decode.explode_links(_decoded(spark, tables_dir, snapshot_id, formats))
    return mirror.stage_links(exploded, new_run_folder(spark, "stage_links"))


# ---------------------------------------------------------------- merges

def merge_update_devices(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                         columns: Sequence[str] = tuple(schemas.DEVICE_VALUE_COLUMNS),
                         formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Stored devices with the chosen columns overwritten from the run where the id matches."""
    (devices,) = _read(spark, tables_dir, "devices")
    source = decode.project_devices(_decoded(spark, tables_dir, snapshot_id, formats))
    return merge.merge_update(devices, source, ["device_id"], list(columns))


def merge_insert_links(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                       default_flag: bool | None = False,
                       formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Stored links plus the run's links whose key is new, with a default flag."""
    (links,) = _read(spark, tables_dir, "links")
    listed = decode.explode_links(_decoded(spark, tables_dir, snapshot_id, formats))
    source = merge.guard_unique(listed.select("device_id", "user_id", "username"),
                                ["device_id", "user_id"], "the snapshot's links")
    return merge.merge_insert(links, source, ["device_id", "user_id"], {"flag": default_flag})


def merge_prune_devices(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                        allow_empty: bool = False,
                        formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Stored devices that the run still lists (accepted or rejected records alike)."""
    (devices, responses) = _read(spark, tables_dir, "devices", "responses")
    scanned = snapshot.scan_snapshot(responses, snapshot_id, allow_empty=allow_empty, keep_numbers=True)
    ids = (decode.decode_records(scanned, formats).where(F.col("device_id").isNotNull())
           .select("device_id").distinct())
    return merge.merge_prune(devices, ids, ["device_id"], allow_empty=allow_empty)


def purge_archived_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links without the keys the archive says were removed, written as a new table."""
    (links, archive) = _read(spark, tables_dir, "links", "link_archive")
    purged = merge.delete_by_keys(links, archive, ["device_id", "user_id"])
    return write_table(purged, new_run_folder(spark, "purge_archived_links"), schemas.LINKS)


# ---------------------------------------------------------------- audits

def duplicate_link_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link keys held by more than one stored row."""
    (links,) = _read(spark, tables_dir, "links")
    return audit.duplicate_link_keys(links)


def orphan_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links without a stored device or a directory account."""
    (links, devices, accounts) = _read(spark, tables_dir, "links", "devices", "accounts")
    return audit.orphan_links(links, devices, accounts)


def account_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usernames that collide once case and trailing blanks are ignored."""
    (accounts,) = _read(spark, tables_dir, "accounts")
    return audit.account_key_conflicts(accounts)


def archived_link_reappearance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived removals whose link is still, or again, stored."""
    (links, archive) = _read(spark, tables_dir, "links", "link_archive")
    return audit.archived_link_reappearance(links, archive)


def principal_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sibling-group size and device reach of every principal."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.principal_sizes(links, accounts)


# ---------------------------------------------------------------- mirror

def mirror_snapshot(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                    formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Mirror one run into new devices and links tables; one action row per stored or new row."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    result = mirror.mirror_snapshot(responses, devices, links,
                                    new_run_folder(spark, "mirror_snapshot"),
                                    snapshot_id=snapshot_id, formats=formats)
    return result.actions


def mirror_devices(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The devices table after mirroring one run."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    return mirror.mirror_snapshot(responses, devices, links,
                                  new_run_folder(spark, "mirror_devices"),
                                  snapshot_id=snapshot_id, formats=formats).devices


def mirror_links(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                 formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """The links table after mirroring one run."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    return mirror.mirror_snapshot(responses, devices, links,
                                  new_run_folder(spark, "mirror_links"),
                                  snapshot_id=snapshot_id, formats=formats).links


def mirror_dry_run(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                   formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Counts per table and action of what mirroring one run would do; writes nothing."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    return mirror.mirror_dry_run(responses, devices, links, snapshot_id=snapshot_id,
                                 formats=formats)


def lost_flags(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
               formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Flagged links that mirroring one run deletes."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    return mirror.lost_flags(responses, devices, links, snapshot_id=snapshot_id, formats=formats)


def snapshot_diff(spark: SparkSession, tables_dir: str, a: int | None = None,
                  b: int | None = None, formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Device-by-device comparison of two complete runs (the two latest by default)."""
    (responses,) = _read(spark, tables_dir, "responses")
    return mirror.snapshot_diff(responses, a, b, formats)


def snapshot_link_changes(spark: SparkSession, tables_dir: str, a: int | None = None,
                          b: int | None = None,
                          formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Links gained and lost between two complete runs (the two latest by default)."""
    (responses,) = _read(spark, tables_dir, "responses")
    return mirror.snapshot_link_changes(responses, a, b, formats)


def replay_snapshots(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Apply every landed run in order, stopping before the first incomplete one."""
    (responses, devices, links) = _read(spark, tables_dir, "responses", "devices", "links")
    state_dir = state_dir or new_run_folder(spark, "replay_snapshots")
    return replay.replay_snapshots(responses, devices, links, state_dir, formats=formats)


def _stream_source(tables_dir: str, name: str) -> str:
    """Streaming source path of a table, written as a pattern because a stream refuses a single file."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def stream_land_pages(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Classify pages as a stream lands them; returns the classified page table."""
    state_dir = state_dir or new_run_folder(spark, "stream_land_pages")
    query = streams.land_pages(spark, _stream_source(tables_dir, "responses"),
                               f"{state_dir}/pages", f"{state_dir}/checkpoint",
                               max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return spark.read.parquet(f"{state_dir}/pages")


def stream_send_outcomes(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-request outcomes current while the call log streams in."""
    state_dir = state_dir or new_run_folder(spark, "stream_send_outcomes")
    query = streams.track_send_outcomes(spark, _stream_source(tables_dir, "send_log"),
                                        f"{state_dir}/outcomes", f"{state_dir}/checkpoint",
                                        max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return streams.read_outcomes(spark, f"{state_dir}/outcomes")


def stream_mirror_snapshots(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                            max_files_per_trigger: int | None = None,
                            formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Mirror runs as their pages stream in; returns the status of every run at the end."""
    (devices, links, manifest) = _read(spark, tables_dir, "devices", "links", "run_manifest")
    state_dir = state_dir or new_run_folder(spark, "stream_mirror_snapshots")
    query = streams.mirror_as_pages_land(spark, _stream_source(tables_dir, "responses"),
                                         devices, links, state_dir, formats=formats, manifest=manifest,
                                         max_files_per_trigger=max_files_per_trigger)
    query.awaitTermination()
    return streams.settle(spark, devices, links, state_dir, formats)


# ---------------------------------------------------------------- planning

def attach_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored links joined to the accounts with the same username."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.attach_principal(links, accounts)


def expand_to_siblings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attached links expanded to every account of the same principal."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.expand_to_siblings(reconcile.attach_principal(links, accounts), accounts,
                                        reconcile.hot_principals(links, accounts))


def group_max_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strongest removal flag per device and sibling account."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.link_candidates(links, accounts)


def except_stored_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wanted links minus those already stored with the same flag."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.except_stored_links(reconcile.link_candidates(links, accounts), links)


def filter_links_by_flag(spark: SparkSession, tables_dir: str, value: int = 1) -> DataFrame:
    """Stored links whose flag equals ``value`` (0 or 1)."""
    (links,) = _read(spark, tables_dir, "links")
    return reconcile.filter_links(links, value)


def plan_link_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links to add and remove, written as a change-list table."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return planning.write_change_list(reconcile.plan_link_changes(links, accounts),
                                      new_run_folder(spark, "plan_link_changes"))


def plan_link_changes_ci(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan with usernames matched ignoring case and trailing blanks."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.plan_link_changes(links, accounts, lenient=True)


def plan_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planning candidates skipped for an all-NULL flag group or a missing user id."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.plan_rejects(links, accounts)


def order_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned changes numbered in sending order."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.order_changes(reconcile.plan_link_changes(links, accounts))


def plan_impact_by_principal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned additions, removals and devices per principal."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    return reconcile.plan_impact_by_principal(reconcile.plan_link_changes(links, accounts),
                                              accounts)


def mirror_then_plan(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                     formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Mirror one run, then plan link changes on the mirrored links."""
    (responses, devices, links, accounts) = _read(
        spark, tables_dir, "responses", "devices", "links", "accounts")
    return planning.mirror_then_plan(responses, devices, links, accounts,
                                     new_run_folder(spark, "mirror_then_plan"),
                                     snapshot_id=snapshot_id, formats=formats).changes


def replay_then_plan(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                     formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Apply every landed run in order and keep the plan current, planning only devices whose links changed."""
    (responses, devices, links, accounts) = _read(
        spark, tables_dir, "responses", "devices", "links", "accounts")
    return planning.replay_then_plan(responses, devices, links, accounts,
                                     state_dir or new_run_folder(spark, "replay_then_plan"), formats)


def build_outbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every planned change rendered as its API request, written as the outbox table."""
    (links, accounts) = _read(spark, tables_dir, "links", "accounts")
    outbox = calls.build_outbox(reconcile.plan_link_changes(links, accounts))
    return write_table(outbox, new_run_folder(spark, "build_outbox"), schemas.OUTBOX)


def sync_run(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
             formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Nightly run: mirror the latest complete run, plan, and write the outbox; sends nothing."""
    (responses, devices, links, accounts) = _read(
        spark, tables_dir, "responses", "devices", "links", "accounts")
    return planning.sync_run(responses, devices, links, accounts,
                             new_run_folder(spark, "sync_run"),
                             snapshot_id=snapshot_id, formats=formats).outbox


# ---------------------------------------------------------------- checks

def conform(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Values of a run's records that would not fit the device staging table."""
    (responses,) = _read(spark, tables_dir, "responses")
    return check_values(snapshot.scan_snapshot(responses, snapshot_id, keep_numbers=True), DEVICE_COLUMNS, ["page_id", "pos"])


def snapshot_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed run can be mirrored without losing stored devices by mistake."""
    (responses, devices) = _read(spark, tables_dir, "responses", "devices")
    return checks.snapshot_gate(responses, devices)


def link_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods in which the listing runs held each device-account link."""
    (responses,) = _read(spark, tables_dir, "responses")
    return checks.link_history(responses)


def lockout_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts with planned removals and the usable devices these leave them."""
    (links, accounts, devices) = _read(spark, tables_dir, "links", "accounts", "devices")
    return checks.lockout_check(reconcile.plan_link_changes(links, accounts), links, devices)


def verify_sent_changes(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Whether a later listing run shows the link changes that the service confirmed."""
    (log, responses) = _read(spark, tables_dir, "send_log", "responses")
    return checks.verify_sent_changes(log, responses, snapshot_id)


def device_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each device's attributes over the listing runs."""
    (responses,) = _read(spark, tables_dir, "responses")
    return checks.device_history(responses)


def offboard_accounts(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Removal requests for the devices of people who left the directory, written as an outbox."""
    (responses, accounts) = _read(spark, tables_dir, "responses", "accounts")
    outbox = checks.offboard_accounts(responses, accounts, snapshot_id)
    return write_table(outbox, new_run_folder(spark, "offboard_accounts"), schemas.OUTBOX).select(
        "device_id", "user_id", "method", "path", "query")


def restore_removed_links(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None,
                          since: dt.datetime | None = None) -> DataFrame:
    """Which archived removals can be undone, and the requests for it, written as an outbox."""
    (archive, responses, accounts) = _read(spark, tables_dir, "link_archive", "responses", "accounts")
    folder = new_run_folder(spark, "restore_removed_links")
    judged = write_table(checks.restore_removed_links(archive, responses, accounts, snapshot_id, since), f"{folder}/judged")
    write_table(judged.where("state = 'restore'").select(*schemas.OUTBOX.fieldNames()), f"{folder}/outbox")
    return judged.select("device_id", "user_id", "removed_at", "state", "method", "path", "body")


# ---------------------------------------------------------------- write-back against recorded replies

def _planned_outbox(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, service.RecordedReplies, str]:
    (links, accounts, replies) = _read(spark, tables_dir, "links", "accounts", "service_replies")
    folder = new_run_folder(spark, "write_back")
    outbox = write_table(calls.build_outbox(reconcile.plan_link_changes(links, accounts)), f"{folder}/planned",
                         schemas.OUTBOX)
    return outbox, service.RecordedReplies(replies), folder


def push_associations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The outcome of every planned addition, as the recorded service answers it."""
    outbox, replies, folder = _planned_outbox(spark, tables_dir)
    return write_table(service.push_associations(outbox, replies), f"{folder}/sent")


def push_disassociations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A timed receipt for every planned removal that the recorded service confirms."""
    outbox, replies, folder = _planned_outbox(spark, tables_dir)
    sent = write_table(service.push_disassociations(outbox, replies), f"{folder}/sent")
    return write_table(service.receipts(sent), f"{folder}/receipts", schemas.LINK_ARCHIVE)


def write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Send the planned changes to the recorded service; returns the links without confirmed removals."""
    (links, accounts, archive, replies) = _read(spark, tables_dir, "links", "accounts", "link_archive", "service_replies")
    return writeback.write_back(reconcile.plan_link_changes(links, accounts), links, archive,
                                service.RecordedReplies(replies), new_run_folder(spark, "write_back")).links


def resume_write_back(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take up the write-back that the call log shows; returns the outcome of every planned request."""
    (links, log, archive) = _read(spark, tables_dir, "links", "send_log", "link_archive")
    outbox, replies, folder = _planned_outbox(spark, tables_dir)
    return writeback.resume(outbox, log, links, archive, replies, f"{folder}/resumed").results


def full_sync(spark: SparkSession, tables_dir: str, snapshot_id: int | None = None) -> DataFrame:
    """Mirror a run, plan, send to the recorded service and archive; returns the links at the end."""
    (responses, devices, links, accounts, archive, replies) = _read(
        spark, tables_dir, "responses", "devices", "links", "accounts", "link_archive", "service_replies")
    return planning.full_sync(responses, devices, links, accounts, archive, service.RecordedReplies(replies),
                              new_run_folder(spark, "full_sync"), snapshot_id).sent.links


# ---------------------------------------------------------------- write-back log

def send_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One outcome per request of the write-back call log."""
    (log,) = _read(spark, tables_dir, "send_log")
    return calls.send_outcomes(log)


def failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests of the call log that never succeeded."""
    (log,) = _read(spark, tables_dir, "send_log")
    return calls.failed_requests(calls.send_outcomes(log))


def confirmed_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Removal receipts: links whose removal the service confirmed, with the time."""
    (log,) = _read(spark, tables_dir, "send_log")
    return calls.confirmed_removals(log)


def append_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The archive with the confirmed removals appended, in a new archive folder."""
    (log, archive) = _read(spark, tables_dir, "send_log", "link_archive")
    return writeback.append_to_copy(archive, calls.confirmed_removals(log),
                                    new_run_folder(spark, "append_archive"))


def archive_and_remove(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive the confirmed removals, then delete them from the links; returns the links."""
    (log, links, archive) = _read(spark, tables_dir, "send_log", "links", "link_archive")
    return writeback.archive_and_remove_copy(
        links, archive, calls.confirmed_removals(log),
        new_run_folder(spark, "archive_and_remove")).links


def count_archived(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many removals one archive run appended."""
    (log,) = _read(spark, tables_dir, "send_log")
    return calls.confirmed_removals(log).agg(F.count(F.lit(1)).alias("archived"))


__all__ = [
    "account_key_conflicts",
    "api_error_report",
    "append_archive",
    "archive_and_remove",
    "archived_link_reappearance",
    "attach_principal",
    "build_outbox",
    "classify_responses",
    "confirmed_removals",
    "conform",
    "count_archived",
    "decode_records",
    "device_history",
    "duplicate_link_keys",
    "effective_pages",
    "except_stored_links",
    "expand_to_siblings",
    "explode_links",
    "failed_requests",
    "filter_links_by_flag",
    "full_sync",
    "group_max_flag",
    "link_history",
    "lockout_check",
    "lost_flags",
    "merge_insert_links",
    "merge_prune_devices",
    "merge_update_devices",
    "mirror_devices",
    "mirror_dry_run",
    "mirror_links",
    "mirror_snapshot",
    "mirror_then_plan",
    "offboard_accounts",
    "order_changes",
    "orphan_links",
    "parse_last_seen",
    "plan_impact_by_principal",
    "plan_link_changes",
    "plan_link_changes_ci",
    "plan_rejects",
    "principal_sizes",
    "project_devices",
    "purge_archived_links",
    "push_associations",
    "push_disassociations",
    "record_rejects",
    "replay_snapshots",
    "replay_then_plan",
    "restore_removed_links",
    "resume_write_back",
    "scan_snapshot",
    "send_outcomes",
    "snapshot_diff",
    "snapshot_gate",
    "snapshot_health",
    "snapshot_link_changes",
    "stage_links",
    "stream_land_pages",
    "stream_mirror_snapshots",
    "stream_send_outcomes",
    "sync_run",
    "verify_sent_changes",
    "write_back",
]
