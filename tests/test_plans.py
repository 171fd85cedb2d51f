"""Plan checks: no cartesian products or nested-loop joins, and no Python in the data path.

Only the sending jobs run Python in tasks; every other job is native expressions.
"""

from __future__ import annotations

import pytest

from linkmirror import jobs
from linkmirror.operators import calls, reconcile
from linkmirror.sources import service, tables
from tests.conftest import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
             "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = ["classify_responses", "effective_pages", "api_error_report", "decode_records",
        "project_devices", "explode_links", "merge_update_devices", "merge_insert_links",
        "merge_prune_devices", "duplicate_link_keys", "orphan_links", "account_key_conflicts",
        "archived_link_reappearance", "mirror_dry_run", "lost_flags", "snapshot_diff",
        "attach_principal", "expand_to_siblings", "group_max_flag", "except_stored_links",
        "plan_link_changes_ci", "plan_rejects", "plan_impact_by_principal", "principal_sizes",
        "send_outcomes", "failed_requests", "confirmed_removals"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_job_plan_is_native(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for word in FORBIDDEN:
        assert word not in plan, f"{name}: {word}"


def test_only_sending_runs_python(spark):
    folder = data_dir("sf0.001")
    links = tables.read_table(spark, folder, "links")
    accounts = tables.read_table(spark, folder, "accounts")
    outbox = calls.build_outbox(reconcile.plan_link_changes(links, accounts))
    assert not any(word in _plan(outbox) for word in FORBIDDEN)

    def send(method, path, query, body):
        return 200, '{"stat":"OK","response":""}'

    assert "MapInPandas" in _plan(service.push_associations(outbox, send))


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(jobs.plan_link_changes_ci(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<username:string,principal:string>" in plan
