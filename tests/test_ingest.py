"""Envelopes, counting fetches, record rules and last-seen parsing on hand-made pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions.timestamps import parse_last_seen
from linkmirror.operators import decode
from linkmirror.sources import snapshot

T0 = dt.datetime(2024, 3, 4, 2, 0, 0)

ENVELOPES = [
    (200, '{"stat":"OK","response":[]}', ("ok", None, None, None, 0)),
    (500, '{"stat":"OK","response":[]}', ("ok", None, None, None, 0)),
    (200, '{"stat":"OK","response":""}', ("ok", None, None, None, None)),
    (400, '{"stat":"FAIL","code":40002,"message":"Invalid","message_detail":"id"}',
     ("api_error", 40002, "Invalid", "id", None)),
    (401, '{"stat":"FAIL","code":"x","message":"Denied"}', ("api_error", 0, "Denied", "", None)),
    (401, '{"stat":"FAIL","code":"40103","message":"Denied"}', ("api_error", 0, "Denied", "", None)),
    (400, '{"stat":"FAIL","message":"Invalid"}', ("bad_response", None, None, None, None)),
    (200, '{"stat":"OK"}', ("bad_response", None, None, None, None)),
    (502, "<html>", ("bad_response", None, None, None, None)),
    (200, '{"stat":"OK","response":[1],"stat":"OK"}', ("bad_response", None, None, None, None)),
    (200, '[{"stat":"OK"}]', ("bad_response", None, None, None, None)),
    (200, '{"stat":"ok","code":1,"message":7,"message_detail":null}',
     ("api_error", 1, None, None, None)),
    (200, '{"stat":"OK","response":[{"a":1},{"b":2}]', ("bad_response", None, None, None, None)),
]


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.RESPONSES)


def test_envelope_rules(spark):
    rows = [(i, 1, i, T0, status, body) for i, (status, body, _) in enumerate(ENVELOPES)]
    got = {r["page_id"]: (r["outcome"], r["code"], r["message"], r["message_detail"], r["records"])
           for r in snapshot.classify_responses(_pages(spark, rows)).collect()}
    for i, (_, body, expected) in enumerate(ENVELOPES):
        assert got[i] == expected, body


def _record(**changes):
    rec = {"phone_id": "D1", "activated": True, "capabilities": ["push", "sms"], "extension": "",
           "last_seen": "2017-03-01T10:20:30", "name": "Desk", "number": "+15555550100",
           "platform": "Generic", "predelay": "", "postdelay": "", "sms_passcodes_sent": False,
           "type": "Mobile",
           "users": [{"user_id": "U1", "username": "ann"}, {"user_id": "U2", "username": "ann.adm"}]}
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return rec


def _ok(records):
    return json.dumps({"stat": "OK", "response": records})


def test_repeated_landing_and_retry_pick_latest_fetch(spark):
    good = _ok([_record()])
    rows = [
        (1, 7, 0, T0, 503, "<html>"),
        (2, 7, 0, T0 + dt.timedelta(hours=1), 200, good),
        (2, 7, 0, T0 + dt.timedelta(hours=1), 200, good),   # the same landing stored twice
        (3, 7, 1, T0, 200, _ok([_record(phone_id="D2")])),
    ]
    responses = _pages(spark, rows)
    pages = {r["page_no"]: r for r in
             snapshot.effective_pages(snapshot.classify_responses(responses)).collect()}
    assert pages[0]["page_id"] == 2 and pages[0]["fetches"] == 2 and pages[0]["usable"]
    assert pages[0]["snapshot_complete"] and pages[1]["snapshot_complete"]
    scanned = snapshot.scan_snapshot(responses)
    assert sorted((r["page_id"], r["pos"]) for r in scanned.collect()) == [(2, 0), (3, 0)]


def test_incomplete_snapshot_is_refused(spark):
    rows = [(1, 8, 0, T0, 200, _ok([_record()])), (2, 8, 1, T0, 429,
            '{"code":42901,"message":"Too Many Requests","stat":"FAIL"}')]
    with pytest.raises(snapshot.IncompleteSnapshotError):
        snapshot.scan_snapshot(_pages(spark, rows), 8)
    with pytest.raises(snapshot.IncompleteSnapshotError):
        snapshot.scan_snapshot(_pages(spark, rows))


def test_empty_snapshot_needs_permission(spark):
    rows = [(1, 9, 0, T0, 200, _ok([]))]
    with pytest.raises(snapshot.EmptySnapshotError):
        snapshot.scan_snapshot(_pages(spark, rows))
    assert snapshot.scan_snapshot(_pages(spark, rows), allow_empty=True).count() == 0


def test_latest_complete_snapshot_is_default(spark):
    rows = [(1, 10, 0, T0, 200, _ok([_record()])),
            (2, 11, 0, T0, 200, _ok([_record(phone_id="D5")])),
            (3, 12, 0, T0, 503, "<html>")]
    scanned = snapshot.scan_snapshot(_pages(spark, rows))
    assert [r["snapshot_id"] for r in scanned.collect()] == [11]


RECORD_CASES = [
    ({}, True),
    ({"users": []}, True),
    ({"users": None}, True),
    ({"model": "X1"}, True),
    ({"predelay": 5}, True),
    ({"name": KeyError}, False),
    ({"name": None}, False),
    ({"activated": "true"}, False),
    ({"users": [{"user_id": "U1"}]}, False),
    ({"users": "U1"}, False),
    ({"platform": "p" * 20}, True),
    ({"platform": "p" * 21}, False),
    ({"name": "\U0001F600" * 25}, True),
    ({"name": "\U0001F600" * 26}, False),
    ({"name": {"first": "a"}}, False),
    ({"last_seen": "1700-01-01"}, False),
    ({"last_seen": "never"}, True),
    ({"last_seen": None}, False),
]


def test_record_rules(spark):
    body = _ok([_record(**changes) for changes, _ in RECORD_CASES] + ["not an object"])
    decoded = decode.decode_records(snapshot.scan_snapshot(_pages(spark, [(1, 1, 0, T0, 200, body)])))
    got = {r["pos"]: (r["accepted"], r["reason"]) for r in decoded.collect()}
    for pos, (changes, accepted) in enumerate(RECORD_CASES):
        assert got[pos][0] is accepted, (changes, got[pos])
        assert (got[pos][1] is None) is accepted
    assert got[len(RECORD_CASES)][0] is False


def test_projection_and_links(spark):
    body = _ok([_record(predelay=5), _record(phone_id="D2", users=[]),
                _record(phone_id="D3", users=[{"user_id": "U1", "username": "ann"},
                                              {"user_id": "U1", "username": "ann"}])])
    decoded = decode.decode_records(snapshot.scan_snapshot(_pages(spark, [(1, 1, 0, T0, 200, body)])))
    devices = {r["device_id"]: r for r in decode.project_devices(decoded).collect()}
    assert set(devices) == {"D1", "D2", "D3"}
    assert devices["D1"]["last_seen"] == dt.datetime(2017, 3, 1, 10, 20, 30)
    assert devices["D1"]["activated"] is True and devices["D1"]["sms_passcodes_sent"] is False
    links = sorted(tuple(r) for r in decode.explode_links(decoded).collect())
    assert links == [("D1", 0, "U1", "ann"), ("D1", 1, "U2", "ann.adm"),
                     ("D3", 0, "U1", "ann"), ("D3", 1, "U1", "ann")]


def test_two_accepted_records_for_one_device_raise(spark):
    body = _ok([_record(), _record(name="Other")])
    decoded = decode.decode_records(snapshot.scan_snapshot(_pages(spark, [(1, 1, 0, T0, 200, body)])))
    with pytest.raises(Exception, match="more than once"):
        decode.project_devices(decoded).collect()


SENTINEL = dt.datetime(1900, 1, 1)
TIMES = [
    ("2017-03-01T10:20:30.987", dt.datetime(2017, 3, 1, 10, 20, 30)),
    ("2017-03-01T10:20:30+02:00", dt.datetime(2017, 3, 1, 8, 20, 30)),
    ("2017-03-01T10:20:30Z", dt.datetime(2017, 3, 1, 10, 20, 30)),
    ("2017-03-01 10:20:30", dt.datetime(2017, 3, 1, 10, 20, 30)),
    ("  2017-03-01T10:20:30-05:00 ", dt.datetime(2017, 3, 1, 15, 20, 30)),
    ("2017-03-01", dt.datetime(2017, 3, 1)),
    ("3/1/2017 10:20:30 AM", dt.datetime(2017, 3, 1, 10, 20, 30)),
    ("3/1/2017 10:20:30 PM", dt.datetime(2017, 3, 1, 22, 20, 30)),
    ("", SENTINEL), ("never", SENTINEL), ("2017-02-30", SENTINEL),
    ("2017-02-30T10:00:00", SENTINEL), ("2017", SENTINEL), ("1700-01-01", dt.datetime(1700, 1, 1)),
]


def test_last_seen_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in TIMES], "t string")
    got = dict(df.select("t", parse_last_seen(F.col("t")).alias("ts")).collect())
    for text, expected in TIMES:
        assert got[text] == expected, text


def test_last_seen_parsing_ignores_session_time_zone(spark):
    df = spark.createDataFrame([("3/1/2017 10:20:30 AM",), ("2017-03-12T02:30:00",)], "t string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [r[0] for r in df.select(parse_last_seen(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.datetime(2017, 3, 1, 10, 20, 30), dt.datetime(2017, 3, 12, 2, 30)]
