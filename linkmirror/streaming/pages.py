"""Streaming jobs over landed pages and the write-back call log.

All three read their source folder with Structured Streaming and keep
progress in a checkpoint folder, so a stopped job resumes where it left off
and ends with the same rows as an uninterrupted one.

* :func:`land_pages` classifies pages as they land and appends one row per
  distinct ``page_id`` to a table.  De-duplication is Spark's streaming
  ``dropDuplicates`` without a watermark: no page is ever dropped for
  arriving late, and the state holds only page ids.
* :func:`track_send_outcomes` keeps one outcome per request current.  Log
  rows are de-duplicated by ``call_id`` in streaming state, and each micro-batch
  adds a partial outcome per request to a log.  Every ``COMPACT`` folders of
  the log are merged into one of the next level, so a row is written again
  only a logarithmic number of times.  Folders are named for the batches they
  cover, so a batch replayed after a failure rewrites the same ones.
* :func:`mirror_as_pages_land` lands page bodies and their classification per
  batch, then applies every run whose fetches have all landed with the
  resumable replay.
"""

from __future__ import annotations

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmirror import schemas
from linkmirror.functions import envelope as env
from linkmirror.functions.timestamps import DEFAULT_FORMATS
from linkmirror.operators import calls
from linkmirror.plans import replay
from linkmirror.sources import snapshot
from linkmirror.sources.tables import append_table, materialize, path_exists, write_table

BATCHES = T.StructType([T.StructField("batch_id", T.LongType())])
PARTIAL_OUTCOMES = """request_key string, attempts long, last struct<sent_at: timestamp_ntz, call_id: long,
    method: string, device_id: string, user_id: string, http_status: int, outcome: string>, first_ok_at timestamp_ntz"""
#: Folders of one level of the outcome log that are merged into one of the next.
COMPACT = 8


def _source(spark: SparkSession, path: str, schema: T.StructType,
            max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def land_pages(spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str,
               max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start the page-landing stream; returns the running query.

    With ``available_now`` the query processes what has landed and stops.
    """
    pages = _source(spark, source_path, schemas.RESPONSES, max_files_per_trigger)
    classified = (snapshot.classify_landings(pages)
                  .select(*snapshot.CLASSIFIED_COLUMNS)
                  .dropDuplicates(["page_id"]))
    writer = (classified.writeStream.format("parquet").outputMode("append")
              .option("path", table_path).option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _partial_outcomes(batch: DataFrame) -> DataFrame:
    """Outcome per request key of one batch of new (already de-duplicated) attempts."""
    return batch.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.struct("sent_at", "call_id", "method", "device_id", "user_id",
                          "http_status", "outcome"),
                 F.struct("sent_at", "call_id")).alias("last"),
        F.min(F.when(F.col("outcome") == env.OK, F.col("sent_at"))).alias("first_ok_at"))


def _merged_outcomes(spark: SparkSession, folders: list[str]) -> DataFrame:
    """One outcome per request from partial ones."""
    return spark.read.schema(PARTIAL_OUTCOMES).parquet(*folders).groupBy("request_key").agg(
        F.sum("attempts").alias("attempts"),
        F.max_by("last", F.struct("last.sent_at", "last.call_id")).alias("last"),
        F.min("first_ok_at").alias("first_ok_at"))


def _log_folder(table_path: str, first: int, level: int) -> str:
    return f"{table_path}/level={level}/first={first:012d}"


def outcome_folders(table_path: str, batches: int) -> list[str]:
    """The fewest folders of the outcome log that cover the first ``batches`` batches."""
    folders, first = [], 0
    while first < batches:
        level = 0
        while first % COMPACT ** (level + 1) == 0 and first + COMPACT ** (level + 1) <= batches:
            level += 1
        folders.append(_log_folder(table_path, first, level))
        first += COMPACT ** level
    return folders


def add_outcomes(partial: DataFrame, batch_id: int, table_path: str) -> None:
    """Add a batch's partial outcomes to the log and merge the levels that it fills."""
    spark = partial.sparkSession
    partial.write.mode("overwrite").parquet(_log_folder(table_path, batch_id, 0))
    level = 1
    while (batch_id + 1) % COMPACT ** level == 0:
        size = COMPACT ** level
        first = batch_id + 1 - size
        parts = [_log_folder(table_path, first + i * size // COMPACT, level - 1) for i in range(COMPACT)]
        _merged_outcomes(spark, parts).write.mode("overwrite").parquet(_log_folder(table_path, first, level))
        level += 1
    append_table(spark.createDataFrame([(batch_id,)], BATCHES).coalesce(1), f"{table_path}/finished")


def read_outcomes(spark: SparkSession, table_path: str) -> DataFrame:
    """The current outcome of every request, from the log kept by :func:`track_send_outcomes`."""
    if not path_exists(spark, f"{table_path}/finished"):
        raise FileNotFoundError(f"no outcomes have been written under {table_path}")
    last = spark.read.schema(BATCHES).parquet(f"{table_path}/finished").agg(F.max("batch_id")).first()[0]
    return _merged_outcomes(spark, outcome_folders(table_path, last + 1)).select(
        "request_key", "last.method", "last.device_id", "last.user_id", "attempts",
        F.col("last.outcome").alias("last_outcome"), F.col("last.http_status").alias("last_status"),
        "first_ok_at")


def track_send_outcomes(spark: SparkSession, source_path: str, table_path: str,
                        checkpoint_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Start the outcome-tracking stream over the call log; returns the running query."""
    log = _source(spark, source_path, schemas.SEND_LOG, max_files_per_trigger)
    attempts = calls.classify_calls(log).dropDuplicates(["call_id"])

    def add(batch: DataFrame, batch_id: int) -> None:
        add_outcomes(_partial_outcomes(batch), batch_id, table_path)

    writer = attempts.writeStream.foreachBatch(add).option("checkpointLocation",
                                                             checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def mirror_as_pages_land(spark: SparkSession, source_path: str, devices: DataFrame,
                         links: DataFrame, state_dir: str,
                         formats: Sequence[str] = DEFAULT_FORMATS,
                         max_files_per_trigger: int | None = None,
                         available_now: bool = True, manifest: DataFrame | None = None):
    """Start the mirroring stream; returns the running query.

    Each batch lands its page bodies and classified rows under ``state_dir``
    (one folder per batch id, rewritten if the batch is replayed).  A run is
    applied once no page of it can still arrive.  ``manifest`` (``page_id,
    snapshot_id`` of every fetch of the finished runs) tells when that is,
    whatever the order in which pages land.  Without it pages must land run
    by run, and a run counts as finished once a later one has started.  Call
    :func:`settle` when the source is known to be finished to apply the rest.
    """
    pages = _source(spark, source_path, schemas.RESPONSES, max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        landed = write_table(batch, f"{state_dir}/landed/batch={batch_id}", mode="overwrite")
        snapshot.classify_landings(snapshot.with_place(landed)).write.mode("overwrite").parquet(
            f"{state_dir}/classified/batch={batch_id}")
        _apply_closed_runs(session, devices, links, state_dir, formats, settle_last=False, manifest=manifest)

    writer = pages.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                          f"{state_dir}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def _apply_closed_runs(spark: SparkSession, devices: DataFrame, links: DataFrame,
                       state_dir: str, formats: Sequence[str], settle_last: bool,
                       manifest: DataFrame | None = None) -> DataFrame:
    landed = spark.read.parquet(f"{state_dir}/landed").select(*schemas.RESPONSES.fieldNames())
    landings = spark.read.parquet(f"{state_dir}/classified").drop("batch")
    classified = materialize(snapshot.collapse_landings(landings))
    runs = [r[0] for r in classified.select("snapshot_id").distinct().orderBy("snapshot_id")
            .collect()]
    if settle_last:
        closed = runs
    elif manifest is None:
        closed = runs[:-1]
    else:
        closed = _fully_landed(manifest, classified)
    return replay.replay_snapshots(landed, devices, links, f"{state_dir}/replay",
                                   formats=formats, closed=closed, classified=classified)


def _fully_landed(manifest: DataFrame, classified: DataFrame) -> list[int]:
    """Finished runs all of whose fetches have landed, up to the first one that lacks any."""
    landed = classified.select("page_id", F.lit(True).alias("landed"))
    runs = (manifest.join(landed, "page_id", "left").groupBy("snapshot_id")
            .agg(F.bool_and(F.coalesce("landed", F.lit(False))).alias("whole"))
            .orderBy("snapshot_id").collect())
    return [r["snapshot_id"] for r in itertools.takewhile(lambda r: r["whole"], runs)]


def settle(spark: SparkSession, devices: DataFrame, links: DataFrame, state_dir: str,
           formats: Sequence[str] = DEFAULT_FORMATS) -> DataFrame:
    """Treat every landed run as finished and apply what can be applied; returns run statuses."""
    return _apply_closed_runs(spark, devices, links, state_dir, formats, settle_last=True)
