"""Values at the edge of what the record, envelope and username rules accept."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linkmirror.functions import envelope, text, timestamps
from linkmirror.operators import merge
from linkmirror.plans import replay
from linkmirror.sources import snapshot, tables
from tests.conftest import data_dir


@pytest.mark.parametrize("after", ["", " \n", " trailing", "]", ',{"a":1}', ' {"a":1}', ",0] junk"])
def test_text_after_the_json_makes_a_body_unreadable(spark, after):
    body = spark.createDataFrame([('{"stat":"OK","response":[]}' + after,)], "body string")
    outcome = body.select(envelope.envelope(envelope.parse_body(F.col("body")))["outcome"]).first()[0]
    assert outcome == ("ok" if not after.strip() else "bad_response")


def test_second_sixty_is_not_a_time(spark):
    times = spark.createDataFrame([("2024-01-02T10:00:60",), ("2024-01-02T10:00:59",)], "t string")
    assert [r[0] for r in times.select(timestamps.parse_last_seen(F.col("t"))).collect()] == [
        dt.datetime(1900, 1, 1), dt.datetime(2024, 1, 2, 10, 0, 59)]


def test_usernames_fold_character_by_character(spark):
    names = spark.createDataFrame([("ΑΣ  ",), ("ασ",), ("İx",), ("ab \n",)], "n string")
    assert [r[0] for r in names.select(text.fold_username(F.col("n"))).collect()] == ["ασ", "ασ", "ix", "ab \n"]


def test_repeated_key_is_found_even_if_only_rows_are_counted(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 2)], "k string, v int")
    with pytest.raises(Exception, match="more than once"):
        merge.guard_unique(rows, ["k"]).count()


def test_replay_refuses_a_run_without_records(spark, scratch):
    page = spark.createDataFrame(
        [(1, 7, 0, dt.datetime(2024, 1, 1), 200, '{"stat":"OK","response":[]}')],
        "page_id long, snapshot_id long, page_no int, fetched_at timestamp_ntz, http_status int, body string")
    devices, links = (tables.read_table(spark, data_dir("sf0.001"), n) for n in ("devices", "links"))
    with pytest.raises(snapshot.EmptySnapshotError):
        replay.replay_snapshots(page, devices, links, scratch)
    assert replay.applied_runs(spark, scratch) == {}
