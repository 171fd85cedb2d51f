"""Streaming jobs end with the batch result, whatever the batch sizes, order and restarts."""

from __future__ import annotations

from pyspark.sql import functions as F

from linkmirror.operators import calls
from linkmirror.sources import snapshot, tables
from linkmirror.streaming import pages as streams
from tests.conftest import data_dir
from tests.helpers import assert_same_rows, rows_of


def _land_in_parts(df, folder, parts, seed):
    """Write ``df`` as ``parts`` files in a shuffled order, repeating some rows in a later file."""
    shuffled = df.withColumn("_part", (F.rand(seed) * parts).cast("int"))
    for part in range(parts):
        chunk = shuffled.where(F.col("_part") == part).drop("_part")
        if part == parts - 1:
            chunk = chunk.unionByName(df.limit(3))
        chunk.coalesce(1).write.mode("append").parquet(folder)


def test_land_pages_with_restarts_equals_batch(spark, scratch):
    responses = tables.read_table(spark, data_dir("sf0.01"), "responses")
    expected = rows_of(snapshot.classify_responses(responses)
                       .select(*snapshot.CLASSIFIED_COLUMNS))
    source = f"{scratch}/landing"
    first, second = responses.randomSplit([0.5, 0.5], seed=3)
    _land_in_parts(first, source, 3, seed=1)
    streams.land_pages(spark, source, f"{scratch}/pages", f"{scratch}/ck",
                       max_files_per_trigger=1).awaitTermination()
    _land_in_parts(second, source, 2, seed=2)
    streams.land_pages(spark, source, f"{scratch}/pages", f"{scratch}/ck",
                       max_files_per_trigger=2).awaitTermination()
    got = spark.read.parquet(f"{scratch}/pages").select(*snapshot.CLASSIFIED_COLUMNS)
    assert_same_rows(rows_of(got), expected)


def test_send_outcomes_stream_equals_batch(spark, scratch):
    log = tables.read_table(spark, data_dir("odd"), "send_log")
    expected = rows_of(calls.send_outcomes(log))
    source = f"{scratch}/log"
    first, second = log.randomSplit([0.6, 0.4], seed=5)
    _land_in_parts(first, source, 2, seed=4)
    streams.track_send_outcomes(spark, source, f"{scratch}/out", f"{scratch}/ck",
                                max_files_per_trigger=1).awaitTermination()
    _land_in_parts(second, source, 3, seed=6)
    streams.track_send_outcomes(spark, source, f"{scratch}/out", f"{scratch}/ck",
                                max_files_per_trigger=1).awaitTermination()
    assert_same_rows(rows_of(streams.read_outcomes(spark, f"{scratch}/out")), expected)


def test_mirror_stream_ends_like_replay(spark, scratch):
    from linkmirror.plans import replay

    folder = data_dir("sf0.01")
    responses, devices, links = (tables.read_table(spark, folder, n)
                                 for n in ("responses", "devices", "links"))
    expected = replay.replay_snapshots(responses, devices, links, f"{scratch}/replay")
    source = f"{scratch}/landing"
    for sid in sorted(r[0] for r in responses.select("snapshot_id").distinct().collect()):
        responses.where(F.col("snapshot_id") == sid).coalesce(1).write.mode("append").parquet(source)
        streams.mirror_as_pages_land(spark, source, devices, links, f"{scratch}/stream",
                                     max_files_per_trigger=1).awaitTermination()
    final = streams.settle(spark, devices, links, f"{scratch}/stream")
    assert sorted(map(tuple, final.collect())) == sorted(map(tuple, expected.collect()))
    got_dev, got_links = replay.current_tables(spark, f"{scratch}/stream/replay", devices, links)
    exp_dev, exp_links = replay.current_tables(spark, f"{scratch}/replay", devices, links)
    assert rows_of(got_links) == rows_of(exp_links)
    assert rows_of(got_dev) == rows_of(exp_dev)


def test_outcome_log_is_merged_level_by_level(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "COMPACT", 2)
    log = calls.classify_calls(tables.read_table(spark, data_dir("odd"), "send_log")).dropDuplicates(["call_id"])
    parts = log.withColumn("part", F.pmod(F.xxhash64("call_id"), F.lit(5)))
    for batch in [0, 1, 1, 2, 3, 4]:  # the second batch is repeated, as after a stop
        rows = parts.where(F.col("part") == batch).drop("part")
        streams.add_outcomes(streams._partial_outcomes(rows), batch, f"{scratch}/log")
    assert [f.removeprefix(f"{scratch}/log/") for f in streams.outcome_folders(f"{scratch}/log", 5)] == [
        "level=2/first=000000000000", "level=0/first=000000000004"]
    expected = calls.send_outcomes(tables.read_table(spark, data_dir("odd"), "send_log"))
    assert_same_rows(rows_of(streams.read_outcomes(spark, f"{scratch}/log")), rows_of(expected))
