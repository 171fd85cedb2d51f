"""Page bodies and records are taken apart once, however many columns are read from them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from linkmirror.functions import envelope as env
from linkmirror.operators import decode
from linkmirror.plans import mirror
from linkmirror.sources import snapshot


def landed(spark, runs):
    """Made-up pages: one per run, with one device record."""
    record = {"phone_id": "D1", "activated": True, "capabilities": None, "extension": "", "name": "n", "number": "1",
              "last_seen": " 2024-01-01T10:20:30.125 ", "platform": "p", "predelay": "", "postdelay": "",
              "sms_passcodes_sent": False, "type": "t", "users": [{"user_id": "U1", "username": "u"}]}
    rows = [(i, i, 1, dt.datetime(2024, 1, 1), 200, json.dumps(
        {"stat": "OK", "response": [dict(record, name=f"n{i}")]} if good else {"stat": "FAIL"}))
        for i, good in enumerate(runs)]
    return spark.createDataFrame(rows, "page_id long, snapshot_id long, page_no int, fetched_at timestamp_ntz, "
                                       "http_status int, body string")


def optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def test_records_are_listed_without_parsing_for_a_filter(spark):
    pages = snapshot.with_place(landed(spark, [True]))
    counting = snapshot.counting_fetches(snapshot.classify_responses(pages))
    filters = [line for line in optimized(snapshot.counting_records(pages, counting, keep_numbers=True))
               if "Filter" in line]
    assert filters and not any("try_variant_get" in line for line in filters)


def test_times_in_texts_are_no_reason_to_mark_numbers(spark):
    texts = {'{"last_seen": "2024-01-01T10:20:30.125Z", "code": [7, "1.5"]}': False, '{"a": 1.50}': True,
             '{"a": [1, 1e2 , 3]}': True, '{"a": -0\n}': True, '{"a": 1234567890123456789}': True}
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", F.col("t").rlike(env._WRITTEN_OTHERWISE)).collect()
    assert dict(found) == texts


def test_last_seen_is_trimmed_once(spark):
    records = snapshot.scan_snapshot(landed(spark, [True]), keep_numbers=True)
    decoded = decode.decode_records(records).select("last_seen")
    assert decoded.first()[0] == dt.datetime(2024, 1, 1, 10, 20, 30)
    assert sum(line.count(r"^\s+|\s+$") for line in optimized(decoded)) == 1


def test_text_after_a_body_and_odd_elements(spark):
    bodies = {'{"stat":"OK","response":[{}, null, "x", 1.5, [1], true]}': 6, '{"stat":"OK","response":[]}': 0,
              '{"stat":"OK","response":[1]} x': None, '{"stat":"OK","response":[1]}, 1': None,
              '{"stat":"OK","response":[1]},"end of body"': None, '{"stat":"OK","response":{"a":1}}': None}
    rows = spark.createDataFrame([(b,) for b in bodies], "b string").select("b", env.parse_body(F.col("b")).alias("v"))
    assert dict(rows.select("b", env.envelope(F.col("v"))["records"]).collect()) == bodies


def test_runs_are_compared_after_classifying_the_pages_once(spark, monkeypatch):
    calls = []
    classify = snapshot.classify_responses
    monkeypatch.setattr(snapshot, "classify_responses", lambda pages: calls.append(1) or classify(pages))
    pages = landed(spark, [True, True, True, False])
    assert [tuple(r) for r in mirror.snapshot_diff(pages).collect()] == [("D1", "changed", 0, 0)]
    assert mirror.snapshot_link_changes(pages).collect() == []
    assert len(calls) == 2


def test_records_are_judged_once(spark):
    decoded = decode.decode_records(snapshot.scan_snapshot(landed(spark, [True]), keep_numbers=True))
    kept = decoded.withColumn("record", F.when(~F.col("accepted"), F.col("record")))
    assert sum(line.count("record is not an object") for line in optimized(kept)) == 1


def test_records_are_decoded_once_for_both_checks_of_a_run(spark, scratch, monkeypatch):
    held = []

    def check(snapshot_id, devices, links):
        held.extend(info.numCachedPartitions() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo())

    monkeypatch.setattr(mirror, "check_source", check)
    mirror.stage_snapshot(landed(spark, [True]), folder=scratch)
    assert any(held)
