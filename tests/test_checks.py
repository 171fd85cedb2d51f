"""Checks around mirroring and sending, on small invented listings and against reference SQL."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from linkmirror import jobs, schemas
from linkmirror.operators.conform import DEVICE_COLUMNS, conform
from linkmirror.plans import checks, mirror
from linkmirror.sources.snapshot import scan_snapshot
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, duckdb_rows, rows_of


def record(device, *users, **changes):
    """An invented device record that meets every rule, with some keys changed."""
    return {"phone_id": device, "activated": True, "capabilities": None, "extension": "", "last_seen": "", "name": "",
            "number": "", "platform": "", "predelay": "", "postdelay": "", "sms_passcodes_sent": False, "type": "",
            "users": [{"user_id": u, "username": n} for u, n in users]} | changes


def listing(spark, runs):
    """One page per run; None stands for a page that could not be fetched."""
    rows = [(n, n, 0, dt.datetime(2024, 1, n), 200,
             json.dumps({"stat": "OK", "response": r}) if r is not None else "lost") for n, r in runs.items()]
    return spark.createDataFrame(rows, schemas.RESPONSES)


A, B = ("u1", "ann"), ("u2", "bob")


def test_gate_refuses_runs_that_would_lose_devices(spark, scratch):
    devices = spark.createDataFrame([(d,) + (None,) * 7 for d in ("d1", "d2", "d3")], schemas.DEVICES)
    links = spark.createDataFrame([], schemas.LINKS)
    responses = listing(spark, {
        1: [record("d1", A), record("d2", B)], 2: None, 3: [], 4: [record("d1", A), record(None)],
        5: [record("d1", A), record("d1", ("u1", "anna")), record("d2", name=None)]})
    assert sorted(map(tuple, checks.snapshot_gate(responses, devices).collect())) == [
        (1, True, 2, 0, 0, 0, 1, True), (2, False, 0, 0, 0, 0, None, False), (3, True, 0, 0, 0, 0, 3, False),
        (4, True, 2, 1, 0, 0, 2, False), (5, True, 3, 0, 1, 1, 1, False)]
    with pytest.raises(mirror.UnsafeSnapshotError):
        mirror.mirror_snapshot(responses, devices, links, f"{scratch}/refused", snapshot_id=4, only_safe=True)
    with pytest.raises(Exception, match="Path does not exist|PATH_NOT_FOUND"):
        spark.read.parquet(f"{scratch}/refused/staging/devices")


def test_link_history_skips_runs_that_reject_the_device(spark):
    responses = listing(spark, {
        1: [record("d1", A, A)], 2: [record("d1", A, name=None)], 3: None, 4: [record("d1", A, B)],
        5: [record("d2")], 6: [record("d1", A)], 7: [], 8: [record("d1", name=None)]})
    assert sorted(map(tuple, checks.link_history(responses).collect())) == [
        ("d1", "u1", 1, 4, 2, False), ("d1", "u1", 6, 6, 1, True), ("d1", "u2", 4, 4, 1, False)]


def test_device_history_starts_a_version_when_a_value_changes(spark):
    responses = listing(spark, {
        1: [record("d1", last_seen="2024-01-01")], 2: [record("d1", last_seen="2024-01-02")], 3: None,
        4: [record("d1", name=None)], 5: [record("d1", last_seen="2024-01-05"), record("d2")],
        6: [record("d1", name="x"), record("d2"), record("d2")], 7: [], 8: [record("d1")]})
    found = sorted((r.device_id, r.first_snapshot, r.last_snapshot, r.runs, r.current, r.name, r.last_seen.day)
                   for r in checks.device_history(responses).collect())
    assert found == [("d1", 1, 5, 3, False, "", 5), ("d1", 6, 6, 1, False, "x", 1), ("d1", 8, 8, 1, True, "", 1),
                     ("d2", 5, 5, 1, False, "", 1)]


def test_only_accounts_gone_from_the_directory_are_offboarded(spark):
    responses = listing(spark, {1: [record("d1", A, B, ("u3", "Cy ")), record("d2", ("u3", "else"), ("u4", "dan"))]})
    accounts = spark.createDataFrame([("x", "u1", None), ("cy", None, None)], schemas.ACCOUNTS)
    assert {(r.device_id, r.user_id, r.method) for r in checks.offboard_accounts(responses, accounts).collect()} == {
        ("d1", "u2", "DELETE"), ("d2", "u4", "DELETE")}
    with pytest.raises(checks.EmptyDirectoryError):
        checks.offboard_accounts(responses, accounts.limit(0))


def test_archived_removals_are_restored_only_where_it_is_safe(spark):
    responses = listing(spark, {5: [record("d1", A), record("d2", name=None)]})
    accounts = spark.createDataFrame([("ann", "u1", None), ("bob", "u2", None)], schemas.ACCOUNTS)
    rows = [("d1", "u1", 2), ("d1", "u2", 1), ("d1", "u2", 3), ("d1", "u9", 2), ("d2", "u1", 2), ("d3", "u1", 2), ("d1", "u3", 5)]
    archive = spark.createDataFrame([(d, u, dt.datetime(2024, 1, n)) for d, u, n in rows], schemas.LINK_ARCHIVE)
    found = {(r.device_id, r.user_id): (r.state, r.removed_at.day, r.path) for r in checks.restore_removed_links(
        archive, responses, accounts).collect()}
    assert found == {("d1", "u1"): ("listed", 2, None), ("d1", "u2"): ("restore", 3, "/admin/v1/users/u2/phones"),
                     ("d1", "u9"): ("no_account", 2, None), ("d2", "u1"): ("unknown", 2, None),
                     ("d3", "u1"): ("no_device", 2, None), ("d1", "u3"): ("unknown", 5, None)}
    assert checks.restore_removed_links(archive, responses, accounts, since=dt.datetime(2024, 1, 4)).count() == 1


def test_sent_changes_are_compared_with_the_listing(spark):
    def call(n, device, user, method, day=2, response='{"stat":"OK","response":""}'):
        return (n, str(n), method, "/", "", device, user, dt.datetime(2024, 1, day), 200, response)
    log = spark.createDataFrame([
        call(1, "d1", "u1", "POST"), call(2, "d1", "u2", "POST"), call(3, "d1", "u3", "DELETE"),
        call(4, "d2", "u1", "DELETE"), call(5, "d3", "u1", "POST"), call(6, "d1", "u4", "POST", day=9),
        call(7, "d1", "u1", "DELETE", response="lost"), call(8, "d1", "u2", "DELETE")], schemas.SEND_LOG)
    responses = listing(spark, {5: [record("d1", A), record("d2", A, name=None)]})
    found = {(r.device_id, r.user_id): (r.method, r.state) for r in checks.verify_sent_changes(log, responses).collect()}
    assert found == {("d1", "u1"): ("POST", "held"), ("d1", "u2"): ("DELETE", "held"), ("d1", "u3"): ("DELETE", "held"),
                     ("d2", "u1"): ("DELETE", "unknown"), ("d3", "u1"): ("POST", "undone"),
                     ("d1", "u4"): ("POST", "unknown")}


def test_conform_lists_every_value_that_does_not_fit(spark):
    responses = listing(spark, {1: [
        record("d" * 51, activated="yes", name=None, platform="😀" * 11, last_seen="1700-01-01 00:00:00", type=[1]), 5]})
    found = conform(scan_snapshot(responses), DEVICE_COLUMNS, ["page_id", "pos"])
    assert {(r.column_name, r.fault) for r in found.where("pos = 0").collect()} == {
        ("phone_id", "width"), ("activated", "type"), ("name", "null"), ("platform", "width"), ("last_seen", "range"),
        ("type", "type")}
    assert {r.fault for r in found.where("pos = 1").collect()} == {"missing"}
    table = spark.createDataFrame([(1, "abc", None), (2, "ab", True)], "id int, name string, ok boolean")
    assert sorted(map(tuple, conform(table, {"name": 2, "ok": "boolean"}, ["id"], record=None).collect())) == [
        (1, "name", "width"), (1, "ok", "null")]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_lockout_check_matches_reference_sql(spark, tables):
    found = jobs.lockout_check(spark, data_dir(tables))
    assert_same_rows(rows_of(found), duckdb_rows(data_dir(tables), checks.LOCKOUT_CHECK_SQL, found.columns))
