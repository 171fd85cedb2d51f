"""Jobs over the stored tables agree with their reference SQL run in DuckDB."""

from __future__ import annotations

import glob
import os

import pytest

from linkmirror import jobs
from linkmirror.operators import audit, calls, decode, merge, reconcile
from linkmirror.plans import checks, mirror, writeback
from linkmirror.sources import snapshot
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows, rows_of

CASES = {
    "classify_responses": snapshot.CLASSIFY_RESPONSES_SQL,
    "effective_pages": snapshot.EFFECTIVE_PAGES_SQL,
    "api_error_report": snapshot.API_ERROR_REPORT_SQL,
    "decode_records": decode.DECODE_RECORDS_SQL,
    "project_devices": decode.PROJECT_DEVICES_SQL,
    "parse_last_seen": decode.PARSE_LAST_SEEN_SQL,
    "explode_links": decode.EXPLODE_LINKS_SQL,
    "mirror_snapshot": mirror.MIRROR_SNAPSHOT_SQL,
    "mirror_devices": mirror.MIRROR_DEVICES_SQL,
    "mirror_links": mirror.MIRROR_LINKS_SQL,
    "mirror_dry_run": mirror.MIRROR_DRY_RUN_SQL,
    "lost_flags": mirror.LOST_FLAGS_SQL,
    "merge_update_devices": mirror.MERGE_UPDATE_DEVICES_SQL,
    "merge_insert_links": mirror.MERGE_INSERT_LINKS_SQL,
    "merge_prune_devices": mirror.MERGE_PRUNE_DEVICES_SQL,
    "stage_links": mirror.STAGE_LINKS_SQL,
    "snapshot_diff": mirror.SNAPSHOT_DIFF_SQL,
    "snapshot_health": mirror.SNAPSHOT_HEALTH_SQL,
    "snapshot_link_changes": mirror.SNAPSHOT_LINK_CHANGES_SQL,
    "attach_principal": reconcile.ATTACH_PRINCIPAL_SQL,
    "expand_to_siblings": reconcile.EXPAND_TO_SIBLINGS_SQL,
    "group_max_flag": reconcile.GROUP_MAX_FLAG_SQL,
    "except_stored_links": reconcile.EXCEPT_STORED_LINKS_SQL,
    "filter_links_by_flag": reconcile.FILTER_LINKS_BY_FLAG_SQL,
    "plan_link_changes": reconcile.PLAN_LINK_CHANGES_SQL,
    "plan_link_changes_ci": reconcile.PLAN_LINK_CHANGES_CI_SQL,
    "plan_rejects": reconcile.PLAN_REJECTS_SQL,
    "order_changes": reconcile.ORDER_CHANGES_SQL,
    "plan_impact_by_principal": reconcile.PLAN_IMPACT_BY_PRINCIPAL_SQL,
    "principal_sizes": reconcile.PRINCIPAL_SIZES_SQL,
    "duplicate_link_keys": audit.DUPLICATE_LINK_KEYS_SQL,
    "orphan_links": audit.ORPHAN_LINKS_SQL,
    "account_key_conflicts": audit.ACCOUNT_KEY_CONFLICTS_SQL,
    "archived_link_reappearance": audit.ARCHIVED_LINK_REAPPEARANCE_SQL,
    "purge_archived_links": merge.PURGE_ARCHIVED_LINKS_SQL,
    "send_outcomes": calls.SEND_OUTCOMES_SQL,
    "failed_requests": calls.FAILED_REQUESTS_SQL,
    "confirmed_removals": calls.CONFIRMED_REMOVALS_SQL,
    "append_archive": calls.APPEND_ARCHIVE_SQL,
    "archive_and_remove": calls.ARCHIVE_AND_REMOVE_SQL,
    "count_archived": calls.COUNT_ARCHIVED_SQL,
    "write_back": writeback.WRITE_BACK_SQL,
    "resume_write_back": writeback.RESUME_WRITE_BACK_SQL,
    "device_history": checks.DEVICE_HISTORY_SQL,
    "offboard_accounts": checks.OFFBOARD_ACCOUNTS_SQL,
    "restore_removed_links": checks.RESTORE_REMOVED_LINKS_SQL,
}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, tables):
    folder = data_dir(tables)
    df = getattr(jobs, name)(spark, folder)
    expected = duckdb_rows(folder, CASES[name], df.columns)
    assert_same_rows(rows_of(df), expected)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_full_sync_writes_back_on_the_mirrored_links(spark, scratch, tables):
    for name in ("accounts", "service_replies"):
        os.symlink(f"{data_dir(tables)}/{name}.parquet", f"{scratch}/{name}.parquet")
    jobs.mirror_links(spark, data_dir(tables)).coalesce(1).write.parquet(f"{scratch}/mirrored")
    (part,) = glob.glob(f"{scratch}/mirrored/*.parquet")
    os.symlink(part, f"{scratch}/links.parquet")
    df = jobs.full_sync(spark, data_dir(tables))
    assert_same_rows(rows_of(df), duckdb_rows(scratch, writeback.WRITE_BACK_SQL, df.columns))


@pytest.mark.parametrize("name", ["plan_link_changes", "plan_link_changes_ci", "orphan_links",
                                  "principal_sizes", "plan_impact_by_principal"])
def test_hot_key_split_matches_reference_sql(spark, monkeypatch, name):
    """With a low hot-key threshold the shared kiosk account takes the map-side path."""
    from linkmirror.operators import skew

    monkeypatch.setattr(skew, "HOT_MIN_ROWS", 10)
    folder = data_dir("sf0.01")
    links = spark.read.parquet(f"{folder}/links.parquet")
    hot = [r[0] for r in skew.hot_keys(links, ["username"]).collect()]
    assert "frontdesk.kiosk" in hot
    df = getattr(jobs, name)(spark, folder)
    assert_same_rows(rows_of(df), duckdb_rows(folder, CASES[name], df.columns))
