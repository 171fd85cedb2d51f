"""Versions of the stored tables: what a merge moves and writes, and going back to an earlier one."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.operators import merge, reconcile
from linkmirror.plans import mirror, planning, replay, versions
from linkmirror.sources import buckets, tables
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of


def _staged(spark, devices, links, rejected=()):
    rejects = spark.createDataFrame([(d,) for d in rejected], "device_id string")
    return mirror.StagedSnapshot(1, devices, links.select("device_id", "user_id", "username"), rejects)


def test_a_merge_writes_only_the_buckets_with_changes(spark, scratch):
    devices, links = (tables.read_table(spark, data_dir("sf0.01"), n) for n in ("devices", "links"))
    links = links.dropDuplicates(["device_id", "user_id"])
    devices, links = (tables.write_table(t, f"{scratch}/{n}") for t, n in ((devices, "d"), (links, "l")))
    stored = versions.store_tables(devices, links, f"{scratch}/v0")
    assert_same_rows(rows_of(stored.devices.read(spark)), rows_of(devices))
    one, gone = (r[0] for r in devices.select("device_id").orderBy("device_id").limit(2).collect())
    listed = (devices.where(F.col("device_id") != gone)
              .withColumn("name", F.when(F.col("device_id") == one, "renamed").otherwise(F.col("name"))))
    new = versions.merge_snapshot(_staged(spark, listed, links), stored, f"{scratch}/v1")
    assert_same_rows(rows_of(new.devices.read(spark)), rows_of(listed))
    moved = [a != b for a, b in zip(stored.devices.folders, new.devices.folders)]
    assert 1 <= sum(moved) <= 2 < len(moved)
    assert new.links == stored.links
    assert_same_rows(rows_of(stored.devices.read(spark)), rows_of(devices))  # the old version is still whole
    changes = spark.read.parquet(f"{scratch}/v1/devices/changes")
    assert rows_of(changes.select("device_id", "action")) == {(one, "update"): 1, (gone, "delete"): 1}
    assert versions.load(spark, f"{scratch}/v1") == new


def test_stored_rows_are_not_shuffled(spark, scratch):
    links = tables.read_table(spark, data_dir("sf0.001"), "links").dropDuplicates(["device_id", "user_id"])
    stored = buckets.write_buckets(links, mirror.LINK_KEY, 8, f"{scratch}/stored")
    listed = buckets.write_buckets(links.drop("flag"), mirror.LINK_KEY, 8, f"{scratch}/listed")
    rejected = tables.write_table(links.select("device_id").limit(3), f"{scratch}/rejected")
    with buckets.opened(spark, stored) as rows, buckets.opened(spark, listed) as new:
        labels = mirror.label_links(rows, new, rejected)
        plan = labels._jdf.queryExecution().executedPlan().toString()
        assert labels.where(F.col("action") == merge.UNCHANGED).count() > 0
    assert plan.count("Bucketed: true") == 2
    # The list of rejected devices is the only thing that moves, on its way to a broadcast.
    moved = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(moved) <= 1, plan


def _page(page_id, run, minute, *records):
    body = json.dumps({"stat": "OK", "response": [
        {"phone_id": d, "activated": True, "capabilities": [], "extension": "", "last_seen": "2024-01-01T00:00:00",
         "name": "n", "number": "1", "platform": "p", "predelay": "", "postdelay": "",
         "sms_passcodes_sent": False, "type": "Mobile",
         "users": [{"user_id": u, "username": u.lower()} for u in users]} for d, users in records]})
    return (page_id, run, 0, dt.datetime(2024, 3, run, 2, minute), 200, body)


def test_a_late_page_leads_to_the_same_tables_as_a_fresh_replay(spark, scratch):
    """The devices and accounts are made up for the test."""
    devices = spark.createDataFrame([], schemas.DEVICES)
    links = spark.createDataFrame([("D1", "U1", "u1", True)], schemas.LINKS)
    pages = [_page(1, 4, 0, ("D1", ["U2"])), _page(2, 5, 0, ("D1", ["U1", "U2"]))]
    late = _page(3, 4, 30, ("D1", ["U1"]))  # run 4 did list the first link, so its flag must survive

    def landed(rows, name):
        return tables.write_table(spark.createDataFrame(rows, schemas.RESPONSES), f"{scratch}/{name}")

    def result(state):
        return rows_of(replay.current_tables(spark, f"{scratch}/{state}", devices, links)[1])

    replay.replay_snapshots(landed(pages, "a"), devices, links, f"{scratch}/state")
    assert result("state") == {("D1", "U1", "u1", False): 1, ("D1", "U2", "u2", False): 1}
    status = replay.replay_snapshots(landed([*pages, late], "b"), devices, links, f"{scratch}/state")
    replay.replay_snapshots(landed([*pages, late], "c"), devices, links, f"{scratch}/fresh")
    assert [r["status"] for r in status.collect()] == ["applied", "applied"]
    assert result("state") == result("fresh") == {("D1", "U1", "u1", True): 1, ("D1", "U2", "u2", False): 1}
    # A late failure makes the first run incomplete: back to the tables as they were given.
    broken = (4, 4, 0, dt.datetime(2024, 3, 4, 3), 503, "<html>")
    status = replay.replay_snapshots(landed([*pages, late, broken], "d"), devices, links, f"{scratch}/state")
    assert [r["status"] for r in status.collect()] == ["incomplete", "pending"]
    assert result("state") == rows_of(links)


def test_plan_kept_over_runs_equals_a_full_plan(spark, scratch, monkeypatch):
    responses, devices, links, accounts = (tables.read_table(spark, data_dir("sf0.001"), n)
                                           for n in ("responses", "devices", "links", "accounts"))
    planned = []
    whole = reconcile.plan_link_changes
    monkeypatch.setattr(reconcile, "plan_link_changes", lambda l, *rest: planned.append(l) or whole(l, *rest))
    kept = planning.replay_then_plan(responses, devices, links, accounts, scratch)
    mirrored = replay.current_tables(spark, scratch, devices, links)[1]
    assert_same_rows(rows_of(kept), rows_of(whole(mirrored, accounts)))
    assert len(planned) == 3  # the tables as given, and after each of the two complete runs
    again = planning.replay_then_plan(responses, devices, links, accounts, scratch)
    assert rows_of(again) == rows_of(kept) and len(planned) == 3
