"""Merges and the mirror pipeline on hand-made tables and on the stored test tables."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from linkmirror import jobs, schemas
from linkmirror.operators import merge
from linkmirror.plans import mirror, replay
from linkmirror.sources import snapshot, tables
from tests.conftest import data_dir

T0 = dt.datetime(2024, 3, 4, 2, 0, 0)
KEY = ["device_id", "user_id"]


def test_link_sync_hand_case(spark):
    stored = spark.createDataFrame([
        ("D1", "U1", "ann", True), ("D1", "U2", "ann.adm", False), ("D2", "U1", "ann", True),
        ("D3", "U4", "bob", False)], schemas.LINKS)
    source = spark.createDataFrame([
        ("D1", "U1", "anne"), ("D1", "U2", "ann.adm"), ("D2", "U4", "bob"), ("D3", "U4", None)],
        "device_id string, user_id string, username string")
    labelled = merge.sync_merge(stored, source, KEY, ["username"], ["username"],
                                defaults={"flag": False})
    got = {(r["device_id"], r["user_id"]): (r["action"], r["username"], r["flag"])
           for r in labelled.collect()}
    assert got == {
        ("D1", "U1"): ("update", "anne", True),
        ("D1", "U2"): ("unchanged", "ann.adm", False),
        ("D2", "U1"): ("delete", "ann", True),
        ("D2", "U4"): ("insert", "bob", False),
        ("D3", "U4"): ("update", None, False),
    }


def test_source_keys_are_checked(spark):
    dup = spark.createDataFrame([("D1", "U1", "a"), ("D1", "U1", "b")],
                                "device_id string, user_id string, username string")
    with pytest.raises(merge.SourceKeyError):
        merge.check_source_keys(dup, KEY)
    null = spark.createDataFrame([("D1", None, "a")],
                                 "device_id string, user_id string, username string")
    with pytest.raises(merge.SourceKeyError):
        merge.check_source_keys(null, KEY)


def test_prune_refuses_empty_source(spark):
    stored = spark.createDataFrame([("D1", "U1", "a", None)], schemas.LINKS)
    empty = stored.limit(0).select(*KEY)
    with pytest.raises(merge.EmptySourceError):
        merge.merge_prune(stored, empty, KEY)
    assert merge.merge_prune(stored, empty, KEY, allow_empty=True).count() == 0


def test_update_overwrites_with_null_and_insert_uses_defaults(spark):
    devices = spark.createDataFrame(
        [("D1", True, T0, "Desk", "1", "iOS", "Mobile", False)], schemas.DEVICES)
    source = spark.createDataFrame(
        [("D1", None, T0, "Desk", None, "iOS", "Mobile", True)], schemas.DEVICES)
    row = merge.merge_update(devices, source, ["device_id"], ["activated", "number"]).first()
    assert row["activated"] is None and row["number"] is None and row["sms_passcodes_sent"] is False
    links = spark.createDataFrame([("D1", "U1", "a", True)], schemas.LINKS)
    new = spark.createDataFrame([("D1", "U1", "b"), ("D2", "U1", "a")],
                                "device_id string, user_id string, username string")
    out = {(r["device_id"], r["username"], r["flag"])
           for r in merge.merge_insert(links, new, KEY, {"flag": None}).collect()}
    assert out == {("D1", "a", True), ("D2", "a", None)}


def _record(phone_id, users, **extra):
    rec = {"phone_id": phone_id, "activated": True, "capabilities": [], "extension": "",
           "last_seen": "2024-03-01T10:00:00", "name": f"n-{phone_id}", "number": "1",
           "platform": "iOS", "predelay": "", "postdelay": "", "sms_passcodes_sent": False,
           "type": "Mobile", "users": [{"user_id": u, "username": n} for u, n in users]}
    rec.update(extra)
    return rec


def _mirror_inputs(spark):
    body = json.dumps({"stat": "OK", "response": [
        _record("D1", [("U1", "ann"), ("U2", "ann.adm")]),
        _record("D2", []),
        _record("D3", [("U3", "cat")], activated="yes"),      # rejected: quarantined
        _record("D4", [("U4", "dan")]),
    ]})
    responses = spark.createDataFrame([(1, 5, 0, T0, 200, body)], schemas.RESPONSES)
    devices = spark.createDataFrame([
        ("D1", True, dt.datetime(2024, 3, 1, 10), "n-D1", "1", "iOS", "Mobile", False),
        ("D2", False, T0, "old", "1", "iOS", "Mobile", False),
        ("D3", True, T0, "keep", "9", "Android", "Mobile", True),
        ("D9", True, T0, "gone", "1", "iOS", "Mobile", False)], schemas.DEVICES)
    links = spark.createDataFrame([
        ("D1", "U1", "ann", True), ("D1", "U1", "ann", True), ("D2", "U5", "eve", True),
        ("D3", "U3", "cat", None), ("D9", "U1", "ann", False)], schemas.LINKS)
    return responses, devices, links


def test_mirror_labels_keep_flags_and_quarantine(spark, scratch):
    responses, devices, links = _mirror_inputs(spark)
    result = mirror.mirror_snapshot(responses, devices, links, f"{scratch}/m")
    actions = sorted(tuple(r) for r in result.actions.collect())
    assert actions == sorted([
        ("devices", "D1", None, "unchanged"), ("devices", "D2", None, "update"),
        ("devices", "D3", None, "quarantined"), ("devices", "D4", None, "insert"),
        ("devices", "D9", None, "delete"),
        ("links", "D1", "U1", "unchanged"), ("links", "D1", "U1", "unchanged"),
        ("links", "D1", "U2", "insert"), ("links", "D2", "U5", "delete"),
        ("links", "D3", "U3", "quarantined"), ("links", "D4", "U4", "insert"),
        ("links", "D9", "U1", "delete")])
    new_links = sorted(tuple(r) for r in result.links.collect())
    assert new_links == sorted([("D1", "U1", "ann", True), ("D1", "U1", "ann", True),
                                ("D1", "U2", "ann.adm", False), ("D3", "U3", "cat", None),
                                ("D4", "U4", "dan", False)])
    kept = {r["device_id"]: r for r in result.devices.collect()}
    assert set(kept) == {"D1", "D2", "D3", "D4"} and kept["D3"]["name"] == "keep"
    assert result.rejects.count() == 1
    lost = mirror.lost_flags(responses, devices, links)
    assert sorted(tuple(r) for r in lost.collect()) == [("D2", "U5", "eve", True)]


def test_second_mirror_changes_nothing(spark, scratch):
    responses, devices, links = _mirror_inputs(spark)
    first = mirror.mirror_snapshot(responses, devices, links, f"{scratch}/one")
    second = mirror.mirror_snapshot(responses, first.devices, first.links, f"{scratch}/two")
    assert {r["action"] for r in second.actions.collect()} <= {"unchanged", "quarantined"}
    assert sorted(map(tuple, second.links.collect())) == sorted(map(tuple, first.links.collect()))


def test_incomplete_snapshot_writes_nothing(spark, scratch):
    responses, devices, links = _mirror_inputs(spark)
    broken = responses.unionByName(spark.createDataFrame(
        [(2, 5, 1, T0, 503, "<html>")], schemas.RESPONSES))
    with pytest.raises(snapshot.IncompleteSnapshotError):
        mirror.mirror_snapshot(broken, devices, links, f"{scratch}/m")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/m/devices").count()


def test_mirror_on_stored_tables_keeps_keys_and_flags(spark):
    folder = data_dir("sf0.01")
    links = tables.read_table(spark, folder, "links")
    new_links = jobs.mirror_links(spark, folder)
    actions = jobs.mirror_snapshot(spark, folder)
    dry = {(r["table_name"], r["action"]): r["rows"] for r in jobs.mirror_dry_run(spark, folder).collect()}
    counted = actions.groupBy("table_name", "action").count().collect()
    assert dry == {(r["table_name"], r["action"]): r["count"] for r in counted}
    kept = (new_links.where(F.col("flag").isNotNull()).join(links, KEY, "left_semi"))
    stored_flags = links.select(*KEY, F.col("flag").alias("old")).distinct()
    changed = kept.join(stored_flags, KEY).where(~F.col("flag").eqNullSafe(F.col("old")))
    assert changed.count() == 0
    assert new_links.where(F.col("flag").isNull()).count() <= links.where(F.col("flag").isNull()).count()


def test_replay_resumes_after_a_stop(spark, scratch):
    folder = data_dir("sf0.01")
    responses, devices, links = (tables.read_table(spark, folder, n)
                                 for n in ("responses", "devices", "links"))
    whole = replay.replay_snapshots(responses, devices, links, f"{scratch}/whole")
    part = replay.replay_snapshots(responses, devices, links, f"{scratch}/part", max_runs=1)
    assert [r["status"] for r in part.orderBy("snapshot_id").collect()][1] == "pending"
    resumed = replay.replay_snapshots(responses, devices, links, f"{scratch}/part")
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, whole.collect()))
    statuses = [r["status"] for r in whole.orderBy("snapshot_id").collect()]
    assert statuses == ["applied", "applied", "incomplete"]
    a_dev, a_links = replay.current_tables(spark, f"{scratch}/whole", devices, links)
    b_dev, b_links = replay.current_tables(spark, f"{scratch}/part", devices, links)
    assert sorted(map(tuple, a_links.collect())) == sorted(map(tuple, b_links.collect()))
    assert sorted(map(tuple, a_dev.collect())) == sorted(map(tuple, b_dev.collect()))


def test_device_listed_twice_raises_and_writes_nothing(spark, scratch):
    body = json.dumps({"stat": "OK", "response": [
        _record("D1", [("U1", "ann")]), _record("D1", [("U1", "ann")], name="other")]})
    responses = spark.createDataFrame([(1, 5, 0, T0, 200, body)], schemas.RESPONSES)
    _, devices, links = _mirror_inputs(spark)
    with pytest.raises(mirror.DuplicateSourceError):
        mirror.mirror_snapshot(responses, devices, links, f"{scratch}/m")
    with pytest.raises(Exception):
        spark.read.parquet(f"{scratch}/m/record_rejects").count()


def test_link_with_two_usernames_raises(spark, scratch):
    body = json.dumps({"stat": "OK", "response": [
        _record("D1", [("U1", "ann"), ("U1", "Ann")])]})
    responses = spark.createDataFrame([(1, 5, 0, T0, 200, body)], schemas.RESPONSES)
    _, devices, links = _mirror_inputs(spark)
    with pytest.raises(mirror.DuplicateSourceError):
        mirror.mirror_snapshot(responses, devices, links, f"{scratch}/m")


def test_guard_unique_fails_inside_the_job(spark):
    rows = spark.createDataFrame([("D1", "U1", "a"), ("D1", "U1", "a"), ("D2", "U1", "b")],
                                 "device_id string, user_id string, username string")
    assert merge.guard_unique(rows, KEY).count() == 2
    with pytest.raises(Exception, match="more than once"):
        merge.guard_unique(rows, KEY, allow_repeats=False).collect()
    clash = rows.unionByName(spark.createDataFrame([("D2", "U1", "c")], rows.schema))
    with pytest.raises(Exception, match="more than once"):
        merge.guard_unique(clash, KEY).collect()
    null = spark.createDataFrame([("D3", None, "c")], rows.schema)
    with pytest.raises(Exception, match="NULL key"):
        merge.guard_unique(null, KEY).collect()


def test_snapshot_diff_and_link_changes_on_two_runs(spark):
    run_a = json.dumps({"stat": "OK", "response": [
        _record("D1", [("U1", "ann")]), _record("D2", [("U2", "bob")]),
        _record("D3", [("U3", "cat")]), _record("D5", [("U5", "eve")], activated="no")]})
    run_b = json.dumps({"stat": "OK", "response": [
        _record("D1", [("U1", "ann"), ("U4", "dan")]), _record("D3", [("U3", "cat")], name="new"),
        _record("D4", []), _record("D5", [("U6", "fay")])]})
    responses = spark.createDataFrame(
        [(1, 1, 0, T0, 200, run_a), (2, 2, 0, T0, 200, run_b)], schemas.RESPONSES)
    diff = {r["device_id"]: (r["change"], r["links_added"], r["links_removed"])
            for r in mirror.snapshot_diff(responses).collect()}
    assert diff == {"D1": ("changed", 1, 0), "D2": ("removed", 0, 1), "D3": ("changed", 0, 0),
                    "D4": ("added", 0, 0), "D5": ("rejected", None, None)}
    changes = sorted(tuple(r) for r in mirror.snapshot_link_changes(responses).collect())
    assert changes == [("D1", "U4", "dan", "gained"), ("D2", "U2", "bob", "lost")]
