"""Apply every landed snapshot run in order, resumably.

Runs are applied in ascending ``snapshot_id``; the tables written for one run
are the stored tables of the next.  The first incomplete run stops the
replay: it and every later run wait.

Each applied run leaves a version of both tables, named for the fetches that
counted in it and in all runs before it.  A version is recorded durably in
``<state_dir>/applied`` after its tables are written, so a replay stopped at
any point and started again takes up the recorded versions and rewrites a
half-written one.  When a page is fetched again after its run was applied, the
names of that run and of the later ones change: the replay goes back to the
last version that still holds and applies them again.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkmirror.functions.timestamps import DEFAULT_FORMATS
from linkmirror.plans import mirror, versions
from linkmirror.sources import snapshot
from linkmirror.sources.tables import append_table, materialize, path_exists, write_table

APPLIED = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("previous", T.StringType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("devices", T.LongType()),
    T.StructField("links", T.LongType()),
    T.StructField("applied_at", T.TimestampNTZType()),
])
#: Version of the tables as given, before any run.
FIRST = "stored"

STATUS = T.StructType([
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("devices", T.LongType()),
    T.StructField("links", T.LongType()),
])


def applied_runs(spark: SparkSession, state_dir: str) -> dict[str, dict]:
    """The versions recorded under ``state_dir``, the current one last (one small row per run)."""
    if not path_exists(spark, f"{state_dir}/applied"):
        return {}
    rows = spark.read.schema(APPLIED).parquet(f"{state_dir}/applied").collect()
    return {r["version"]: r.asDict() for r in sorted(rows, key=lambda r: r["applied_at"])}


def landed_runs(fetches: DataFrame) -> list[tuple[int, bool, int]]:
    """(snapshot_id, complete, digest of the counting fetches) of every landed run, ascending."""
    return [(int(r[0]), bool(r[1]), r[2]) for r in
            fetches.groupBy("snapshot_id").agg(F.bool_and("usable"), F.bit_xor(F.xxhash64("page_no", "page_id")))
            .orderBy("snapshot_id").collect()]


def _next_version(version: str, snapshot_id: int, digest: int) -> str:
    return f"{snapshot_id}-" + hashlib.sha256(f"{version} {snapshot_id} {digest}".encode()).hexdigest()[:16]


def current_tables(spark: SparkSession, state_dir: str, devices: DataFrame,
                   links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The tables after the latest replay, or the given tables if it applied no run."""
    version = next(reversed(applied_runs(spark, state_dir)), FIRST)
    if version == FIRST:
        return devices, links
    tables = versions.load(spark, f"{state_dir}/versions/{version}")
    return tables.devices.read(spark), tables.links.read(spark)


def replay_snapshots(responses: DataFrame, devices: DataFrame, links: DataFrame,
                     state_dir: str, formats: Sequence[str] = DEFAULT_FORMATS,
                     max_runs: int | None = None,
                     closed: Sequence[int] | None = None,
                     classified: DataFrame | None = None) -> DataFrame:
    """Apply runs not yet applied; one status row per landed run.

    ``status`` is ``applied``, ``incomplete`` (the first run that cannot be
    applied) or ``pending``; ``devices`` and ``links`` are the table sizes
    right after an applied run.  ``max_runs`` bounds how many runs this call
    applies (the rest stay ``pending`` for the next call).  ``closed``, when
    given, lists the runs whose fetching is over; the first other run is
    still landing, so it and every later run stay ``pending``.
    ``classified`` may carry the pages already classified (one row per
    distinct ``page_id``, as :func:`snapshot.classify_responses` gives for
    :func:`snapshot.with_place` of the same files), so a
    caller that keeps that small table current need not parse every body again.
    """
    spark = responses.sparkSession
    done = applied_runs(spark, state_dir)
    current = next(reversed(done), FIRST)
    version, tables = FIRST, None
    statuses: list[tuple] = []
    stopped = False
    applied_now = 0
    responses = snapshot.with_place(responses)
    if classified is None:
        classified = materialize(snapshot.classify_responses(responses))
    fetches = snapshot.counting_fetches(classified)

    def record(name: str, previous: str | None, sid: int | None, n_devices: int | None, n_links: int | None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        append_table(spark.createDataFrame([(name, previous, sid, n_devices, n_links, now)], APPLIED),
                     f"{state_dir}/applied")

    for sid, complete, digest in landed_runs(fetches):
        if stopped:
            statuses.append((sid, "pending", None, None))
            continue
        following = _next_version(version, sid, digest)
        if complete and following in done:
            version, tables = following, None
            statuses.append((sid, "applied", done[version]["devices"], done[version]["links"]))
            continue
        if (max_runs is not None and applied_now >= max_runs) or (closed is not None and sid not in closed):
            statuses.append((sid, "pending", None, None))
            stopped = True
            continue
        if not complete:
            statuses.append((sid, "incomplete", None, None))
            stopped = True
            continue
        folder = f"{state_dir}/versions/{following}"
        counting = write_table(fetches.where(F.col("snapshot_id") == sid).select(*snapshot.COUNTING_COLUMNS),
                               f"{folder}/counting", mode="overwrite")
        staged = mirror.stage_snapshot(responses, sid, formats, folder=folder, counting=counting)
        if tables is None:
            place = f"{state_dir}/versions/{version}"
            whole = version != FIRST or path_exists(spark, f"{place}/link_buckets/_SUCCESS")
            tables = versions.load(spark, place) if whole else versions.store_tables(devices, links, place)
        tables = versions.merge_snapshot(staged, tables, folder)
        n_devices, n_links = tables.devices.read(spark).count(), tables.links.read(spark).count()
        record(following, version, sid, n_devices, n_links)
        version = current = following
        statuses.append((sid, "applied", n_devices, n_links))
        applied_now += 1
    if version != current:  # back to an earlier version: pages of later runs changed and these cannot be applied now
        known = done.get(version, {})
        record(version, known.get("previous"), known.get("snapshot_id"), known.get("devices"), known.get("links"))
    return spark.createDataFrame(statuses, STATUS)
