"""Outbox rendering, sending from tasks, receipts and the archive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions.params import canonical_params, percent_encode
from linkmirror.operators import calls
from linkmirror.plans import writeback
from linkmirror.sources import service
from linkmirror.sources.tables import write_table

NOW = dt.datetime(2024, 3, 7, 2, 0, 0)


def _changes(spark):
    return spark.createDataFrame([
        ("D1", "U2", "ann.adm", "associate"), ("D2", "U2", "ann.adm", "disassociate"),
        ("D9", "U2", "ann.adm", "disassociate"), ("D2", "U3", "ann.svc", "disassociate"),
        ("D9", "U3", "ann.svc", "disassociate")], schemas.CHANGES)


def test_percent_encoding_and_sorting(spark):
    df = spark.createDataFrame([("a b+~*!()é/-_.",)], "v string")
    assert df.select(percent_encode(F.col("v"))).first()[0] == "a%20b%2B~%2A%21%28%29%C3%A9%2F-_."
    params = spark.range(1).select(canonical_params(F.create_map(
        F.lit("a"), F.lit("1"), F.lit("a-b"), F.lit("2"), F.lit("B"), F.lit("3"))))
    assert params.first()[0] == "B=3&a-b=2&a=1"


def test_outbox_methods_and_keys(spark):
    outbox = {(r["device_id"], r["user_id"]): r for r in calls.build_outbox(_changes(spark)).collect()}
    post = outbox[("D1", "U2")]
    assert (post["method"], post["path"], post["query"], post["body"]) == \
        ("POST", "/admin/v1/users/U2/phones", None, "phone_id=D1")
    delete = outbox[("D2", "U2")]
    assert (delete["method"], delete["query"], delete["body"]) == ("DELETE", "phone_id=D2", None)
    assert len({r["request_key"] for r in outbox.values()}) == len(outbox)


def _send(method, path, query, body):
    """Made-up service for the test: removals for U3 fail, everything else succeeds."""
    if "/U3/" in path:
        return 404, '{"stat":"FAIL","code":40401,"message":"Resource not found"}'
    return 200, '{"stat":"OK","response":""}'


def test_every_row_is_tried_and_only_confirmed_removals_get_receipts(spark):
    outbox = calls.build_outbox(_changes(spark))
    removed = service.push_disassociations(outbox, _send, tasks=2, clock=lambda: NOW)
    rows = removed.collect()
    assert len(rows) == 4
    assert {r["outcome"] for r in rows if r["user_id"] == "U3"} == {"api_error"}
    got = sorted(tuple(r) for r in service.receipts(removed).collect())
    assert got == [("D2", "U2", NOW), ("D9", "U2", NOW)]


def test_a_raising_sender_is_recorded_not_fatal(spark):
    def broken(method, path, query, body):
        raise ConnectionError("made-up network failure")

    outbox = calls.build_outbox(_changes(spark))
    rows = service.push_associations(outbox, broken, tasks=1, clock=lambda: NOW).collect()
    assert len(rows) == 1 and rows[0]["http_status"] is None
    assert rows[0]["outcome"] == "bad_response" and "ConnectionError" in rows[0]["response"]


def test_write_back_archives_and_deletes_confirmed_removals(spark, scratch):
    links = spark.createDataFrame([
        ("D1", "U1", "ann", False), ("D2", "U1", "ann", True), ("D2", "U2", "ann.adm", False),
        ("D2", "U2", "ann.adm", False), ("D9", "U1", "ann", True), ("D9", "U2", "ann.adm", None)],
        schemas.LINKS)
    archive = spark.createDataFrame([("D0", "U0", NOW)], schemas.LINK_ARCHIVE)
    result = writeback.write_back(_changes(spark), links, archive, _send, f"{scratch}/wb",
                                  tasks=2, clock=lambda: NOW)
    assert result.archived == 2
    assert sorted(tuple(r) for r in result.archive.collect()) == [
        ("D0", "U0", NOW), ("D2", "U2", NOW), ("D9", "U2", NOW)]
    assert sorted(tuple(r) for r in result.links.collect()) == [
        ("D1", "U1", "ann", False), ("D2", "U1", "ann", True), ("D9", "U1", "ann", True)]


def test_a_run_stopped_between_archive_and_delete_archives_each_receipt_once(spark, scratch):
    links = spark.createDataFrame([("D2", "U2", "ann.adm", False), ("D3", "U2", "ann.adm", False)], schemas.LINKS)
    archive = spark.createDataFrame([("D0", "U0", NOW), ("D2", "U2", NOW)], schemas.LINK_ARCHIVE)
    receipts = spark.createDataFrame([("D2", "U2", NOW), ("D9", "U2", NOW)], schemas.LINK_ARCHIVE)
    path = writeback.copy_archive(archive, scratch)
    assert writeback.append_archive(path, receipts, "monday") == 2  # the run stops here
    for _ in range(2):
        done = writeback.archive_and_remove(links, path, receipts, f"{scratch}/links", "monday")
        assert done.archived == 2 and [r.device_id for r in done.links.collect()] == ["D3"]
    assert sorted(r.device_id for r in done.archive.collect()) == ["D0", "D2", "D2", "D9"]
    writeback.append_archive(path, receipts, "tuesday")  # another run keeps its own
    assert writeback.read_archive(spark, path).count() == 6


def reply(method, user, device, response, day=8):
    """A made-up recorded reply."""
    return (f"{method} /admin/v1/users/{user}/phones?phone_id={device}", dt.datetime(2024, 3, day), 200, response)


OK, FAIL = '{"stat":"OK","response":""}', '{"stat":"FAIL","code":40401,"message":"Resource not found"}'


def test_recorded_replies_of_every_kind(spark):
    replies = service.RecordedReplies(spark.createDataFrame(
        [reply("POST", "U2", "D1", OK), reply("DELETE", "U2", "D2", FAIL), reply("DELETE", "U2", "D9", OK + " x"),
         reply("DELETE", "U3", "D2", '{"stat":"OK"}')], schemas.SERVICE_REPLIES))
    outbox = calls.build_outbox(_changes(spark))
    assert [r.outcome for r in service.push_associations(outbox, replies).collect()] == ["ok"]
    removed = service.push_disassociations(outbox, replies)
    assert {(r.device_id, r.user_id): r.outcome for r in removed.collect()} == {
        ("D2", "U2"): "api_error", ("D9", "U2"): "bad_response", ("D2", "U3"): "bad_response", ("D9", "U3"): "no_reply"}
    assert service.receipts(removed).count() == 0


def test_a_stopped_write_back_sends_only_what_is_not_confirmed(spark, scratch):
    links = spark.createDataFrame([(d, u, "x", False) for d in ("D2", "D9") for u in ("U1", "U2", "U3")], schemas.LINKS)
    early, late = dt.datetime(2024, 3, 1), dt.datetime(2024, 3, 8)

    def call(n, method, user, device, response):
        return (n, str(n), method, f"/admin/v1/users/{user}/phones", f"phone_id={device}", device, user, early, 200, response)
    log = spark.createDataFrame([call(1, "POST", "U2", "D1", OK), call(2, "DELETE", "U2", "D2", OK),
                                 call(2, "DELETE", "U2", "D2", OK), call(3, "DELETE", "U2", "D9", FAIL)], schemas.SEND_LOG)
    replies = service.RecordedReplies(spark.createDataFrame(
        [reply("DELETE", "U2", "D9", OK), reply("DELETE", "U2", "D2", OK)], schemas.SERVICE_REPLIES))
    archive = spark.createDataFrame([("D2", "U2", early)], schemas.LINK_ARCHIVE)
    done = writeback.resume(calls.build_outbox(_changes(spark)), log, links, archive, replies, scratch)
    assert {tuple(r) for r in done.results.collect()} == {
        ("D1", "U2", "POST", False, "ok", early), ("D2", "U2", "DELETE", False, "ok", early),
        ("D9", "U2", "DELETE", True, "ok", late), ("D2", "U3", "DELETE", True, "no_reply", None),
        ("D9", "U3", "DELETE", True, "no_reply", None)}
    assert sorted(map(tuple, done.archive.collect())) == [("D2", "U2", early), ("D9", "U2", late)]
    assert done.archived == 1 and {(r.device_id, r.user_id) for r in done.links.collect()} == {
        (d, u) for d in ("D2", "D9") for u in ("U1", "U3")}


def test_only_replies_to_the_method_sent_are_read(spark, scratch):
    # Made-up replies: one to an addition, one to a removal.
    replies = spark.createDataFrame([
        ("POST /admin/v1/users/U2/phones?phone_id=D1", NOW, 200, '{"stat":"OK","response":""}'),
        ("DELETE /admin/v1/users/U2/phones?phone_id=D2", NOW, 200, '{"stat":"OK","response":""}')],
        schemas.SERVICE_REPLIES)
    outbox = write_table(calls.build_outbox(_changes(spark)), f"{scratch}/outbox", schemas.OUTBOX)
    added = service.push_associations(outbox, service.RecordedReplies(replies))
    assert [(r["device_id"], r["outcome"]) for r in added.collect()] == [("D1", "ok")]
    filters = [line for line in added._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Filter" in line]
    assert any("substring_index(request" in line and "= POST" in line for line in filters)
