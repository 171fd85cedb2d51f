"""Numbers in records keep the spelling that the service gave them."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from linkmirror.functions import envelope as env
from linkmirror.operators import decode
from linkmirror.plans import checks
from linkmirror.sources import snapshot

# A made-up record; %s stands where a number may be.
RECORD = ('{"phone_id": "D%d", "activated": true, "capabilities": null, "extension": "", "last_seen": "", "name": %s, '
          '"number": %s, "platform": "a \\"1e2\\" b", "predelay": 0, "postdelay": "", "sms_passcodes_sent": false, '
          '"type": "x: 5.0, y", "users": [{"user_id": %s, "username": "u"}]}')
SPELLINGS = ["5.0", "1.50", "1e2", "1E+2", "-0", "-0.0", "5", "12345678901234567890123", "0.1", "-7"]


def landed(spark, records):
    body = '{"stat": "OK", "response": [' + ", ".join(records) + "]}"
    return spark.createDataFrame([(1, 1, 1, dt.datetime(2024, 1, 1), 200, body)],
                                 "page_id long, snapshot_id long, page_no int, fetched_at timestamp_ntz, "
                                 "http_status int, body string")


def test_numbers_keep_their_spelling(spark):
    pages = landed(spark, [RECORD % (i, n, n, n) for i, n in enumerate(SPELLINGS)])
    decoded = decode.decode_records(snapshot.scan_snapshot(pages, 1, keep_numbers=True))
    rows = {r.device_id: r for r in decoded.collect()}
    for i, n in enumerate(SPELLINGS):
        assert (rows[f"D{i}"].name, rows[f"D{i}"].number, rows[f"D{i}"].users[0].user_id) == (n, n, n)
        assert rows[f"D{i}"].platform == 'a "1e2" b' and rows[f"D{i}"].type == "x: 5.0, y"


def test_widths_count_the_spelling(spark):
    pages = landed(spark, [RECORD % (1, "1." + "0" * 48, "1", "1"), RECORD % (2, "1." + "0" * 49, "1", "1")])
    decoded = decode.decode_records(snapshot.scan_snapshot(pages, 1, keep_numbers=True))
    assert {r.device_id: r.accepted for r in decoded.collect()} == {"D1": True, "D2": False}
    (reject,) = decode.record_rejects(decoded).select(F.to_json("record").alias("r"), F.schema_of_variant(
        F.try_variant_get("record", "$.name", "variant")).alias("t")).collect()
    assert json.loads(reject.r)["name"] == 1.0 and not reject.t.startswith("STRING")


def test_long_strings_and_escapes_pass(spark):
    text = json.dumps({"a": "x\\\" 5.0 " * 100_000, "b": [1.0, "é", {"c": -1.5e3}], "d": None})
    row = spark.createDataFrame([(text,)], "t string").select(env.parse_body(env.keep_numbers(F.col("t"))).alias("v")).select(
        env.as_text(env.field(F.col("v"), "a")).alias("a"), F.to_json(env.as_written(F.col("v"))).alias("all")).first()
    assert row.a == json.loads(text)["a"] and json.loads(row.all) == json.loads(text)


def test_first_fetch_is_compared_without_a_time_zone(spark):
    pages = landed(spark, [RECORD % (1, '"n"', '"1"', '"U1"')])
    log = spark.createDataFrame(
        [(1, "k", "POST", "/p", "phone_id=D1", "D1", "U1", dt.datetime(2023, 12, 31, 22), 200, '{"stat":"OK","response":""}')],
        "call_id long, request_key string, method string, path string, params string, device_id string, user_id string, "
        "sent_at timestamp_ntz, http_status int, response string")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            assert [r.state for r in checks.verify_sent_changes(log, pages).collect()] == ["held"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
