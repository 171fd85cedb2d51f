"""The per-run health summary against a plain Python count over the landed pages."""

from __future__ import annotations

import json
import os
from collections import defaultdict

import pyarrow.parquet as pq

from linkmirror import jobs
from tests.conftest import data_dir


def _classify(body):
    """The page rules, written directly on Python's JSON parser."""
    def no_repeats(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("repeated key")
        return dict(pairs)
    try:
        doc = json.loads(body, object_pairs_hook=no_repeats)
    except ValueError:
        return "bad_response", None
    if not isinstance(doc, dict) or "stat" not in doc:
        return "bad_response", None
    if doc["stat"] == "OK":
        if "response" not in doc:
            return "bad_response", None
        resp = doc["response"]
        return "ok", len(resp) if isinstance(resp, list) else None
    if "code" in doc and "message" in doc:
        return "api_error", None
    return "bad_response", None


def _expected(folder):
    rows = pq.read_table(os.path.join(folder, "responses.parquet")).to_pylist()
    landings = defaultdict(int)
    pages = {}
    for r in rows:
        landings[r["page_id"]] += 1
        pages[r["page_id"]] = r
    runs = defaultdict(lambda: {"pages": {}, "fetches": 0, "landings": 0, "failed": 0,
                                "times": []})
    for r in rows:
        runs[r["snapshot_id"]]["times"].append(r["fetched_at"])
        runs[r["snapshot_id"]]["landings"] += 1
    for page_id, r in pages.items():
        outcome, records = _classify(r["body"])
        run = runs[r["snapshot_id"]]
        run["fetches"] += 1
        usable = outcome == "ok" and records is not None
        run["failed"] += not usable
        best = run["pages"].get(r["page_no"])
        if best is None or (r["fetched_at"], page_id) > (best[0], best[1]):
            run["pages"][r["page_no"]] = (r["fetched_at"], page_id, usable, records or 0)
    out = {}
    for sid, run in runs.items():
        usable_pages = sum(1 for p in run["pages"].values() if p[2])
        out[sid] = (len(run["pages"]), run["fetches"], run["landings"], run["failed"],
                    usable_pages, usable_pages == len(run["pages"]),
                    sum(p[3] for p in run["pages"].values() if p[2]),
                    min(run["times"]), max(run["times"]))
    return out


def test_health_matches_plain_count(spark):
    for name in ("sf0.01", "odd"):
        folder = data_dir(name)
        got = {r["snapshot_id"]: (r["pages"], r["fetches"], r["landings"], r["failed_fetches"],
                                  r["usable_pages"], r["complete"], r["records"],
                                  r["first_fetch"], r["last_fetch"])
               for r in jobs.snapshot_health(spark, folder).collect()}
        assert got == _expected(folder), name


def test_rejected_counts_match_record_rules(spark):
    folder = data_dir("sf0.01")
    health = {r["snapshot_id"]: r["rejected"] for r in jobs.snapshot_health(spark, folder).collect()}
    decoded = jobs.decode_records(spark, folder)
    latest = decoded.join(jobs.scan_snapshot(spark, folder).select("page_id", "snapshot_id"),
                          "page_id").select("snapshot_id").first()[0]
    assert health[latest] == decoded.where("NOT accepted").count()
