"""Landed response pages: classification, counting fetches and the snapshot scan.

A listing run (snapshot) fetches numbered pages; a failed page is fetched
again later under a new ``page_id``, and a landing may be stored twice.  The
jobs here decide which fetch counts for each page, whether a run is complete,
and turn a complete run into one row per device record.

Page bodies are taken apart in the tasks that read them and never cross the
network; only per-page columns and decoded records do.  A job reads them twice:
once to classify the pages, and once for the records of the fetches that count.
Of several stored copies of a fetch one is picked by its place in the files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.functions import envelope as env
from linkmirror.sources.tables import materialize, new_run_folder, remove_folder, write_table


class IncompleteSnapshotError(RuntimeError):
    """Raised when a run has a page without a usable fetch, or no such run exists."""


class EmptySnapshotError(RuntimeError):
    """Raised when a complete run lists no records and empty input was not allowed."""


PAGE_COLUMNS = ["page_id", "snapshot_id", "page_no", "fetched_at", "http_status"]
CLASSIFIED_COLUMNS = PAGE_COLUMNS + ["outcome", "code", "message", "message_detail", "records"]


def with_place(responses: DataFrame) -> DataFrame:
    """Adds ``place``, which tells the stored copies of one fetch apart.

    It stands for the file and the row in it.  Rows that do not come from
    files are written to the workspace first.
    """
    if "place" in responses.columns:
        return responses
    try:
        return responses.withColumn("place", F.xxhash64("_metadata.file_path", "_metadata.row_index"))
    except AnalysisException:
        return with_place(write_table(responses, new_run_folder(responses.sparkSession, "landed_pages")))


def classify_landings(responses: DataFrame) -> DataFrame:
    """Classify every landing row; the body is parsed once and then dropped.

    Adds ``outcome``, ``code``, ``message``, ``message_detail``, ``records`` and
    ``usable`` (an ``ok`` body whose ``response`` is an array).
    """
    kept = [c for c in (*PAGE_COLUMNS, "place") if c in responses.columns]
    parsed = responses.select(*kept, env.parse_body(F.col("body")).alias("_v"))
    fields = env.envelope(F.col("_v"))
    return parsed.select(
        *kept,
        fields["outcome"].alias("outcome"),
        fields["code"].alias("code"),
        fields["message"].alias("message"),
        fields["message_detail"].alias("message_detail"),
        fields["records"].alias("records"),
    ).withColumn("usable", F.coalesce(F.col("records").isNotNull(), F.lit(False)))


def classify_responses(responses: DataFrame) -> DataFrame:
    """One row per distinct ``page_id`` with its outcome, error fields and record count.

    Repeated landings of a ``page_id`` are identical; ``landings`` counts them.
    The de-duplication shuffles only the classified columns, never the body.
    """
    return collapse_landings(classify_landings(responses))


def collapse_landings(landings: DataFrame) -> DataFrame:
    """One row per ``page_id`` of classified landing rows, with the number of landings."""
    cols = [c for c in landings.columns if c != "page_id"]
    return landings.groupBy("page_id").agg(
        *[F.any_value(c).alias(c) for c in cols], F.count(F.lit(1)).alias("landings"))


def counting_fetches(classified: DataFrame) -> DataFrame:
    """The counting fetch of each (snapshot_id, page_no), with the page's fetch count.

    The counting fetch is the latest by ``fetched_at``, ties broken by the
    greater ``page_id``.  ``classified`` is the output of
    :func:`classify_responses`; a ``place`` in it is kept.
    """
    own = ["page_id", "fetched_at", "outcome", "usable", "records",
           *(c for c in ("place",) if c in classified.columns)]
    return classified.groupBy("snapshot_id", "page_no").agg(
        F.max_by(F.struct(*own), F.struct("fetched_at", "page_id")).alias("c"),
        F.count(F.lit(1)).alias("fetches"),
    ).select("snapshot_id", "page_no", *(f"c.{c}" for c in own), "fetches")


def effective_pages(classified: DataFrame) -> DataFrame:
    """The counting fetch of each page and whether every page of its run is usable.

    Completeness is judged on the landed page numbers only.
    """
    per_page = counting_fetches(classified)
    runs = per_page.groupBy("snapshot_id").agg(F.bool_and("usable").alias("snapshot_complete"))
    return per_page.join(runs, "snapshot_id")


#: What is kept of a counting fetch to find its records.
COUNTING_COLUMNS = ["page_id", "place", "usable", "records"]


def _run_counting(responses: DataFrame, snapshot_id: int, folder: str) -> tuple[int, bool, DataFrame]:
    """(landed pages, complete, counting fetches) of one run, parsing its bodies once.

    The counting fetches, one small row per page, are written to the workspace,
    so Spark knows their size when it picks the join to the records.
    """
    per_page = write_table(
        counting_fetches(classify_responses(responses.where(F.col("snapshot_id") == snapshot_id)))
        .select(*COUNTING_COLUMNS), f"{folder}/{snapshot_id}")
    row = per_page.agg(F.count(F.lit(1)).alias("n"), F.bool_and("usable").alias("ok")).first()
    return int(row["n"]), bool(row["ok"]), per_page


def _resolve(responses: DataFrame, snapshot_id: int | None, folder: str) -> tuple[int, DataFrame]:
    """The run to scan and its counting fetches."""
    if snapshot_id is None:
        ids = [r[0] for r in responses.select("snapshot_id").distinct()
               .where(F.col("snapshot_id").isNotNull()).orderBy(F.desc("snapshot_id")).collect()]
        for sid in ids:
            pages, complete, counting = _run_counting(responses, sid, folder)
            if pages and complete:
                return sid, counting
        raise IncompleteSnapshotError("no landed snapshot run is complete")
    pages, complete, counting = _run_counting(responses, snapshot_id, folder)
    if not pages:
        raise IncompleteSnapshotError(f"snapshot {snapshot_id} has no landed pages")
    if not complete:
        raise IncompleteSnapshotError(
            f"snapshot {snapshot_id} has a page without a usable fetch; refusing to scan it")
    return snapshot_id, counting


def store_counting(classified: DataFrame, path: str) -> DataFrame:
    """The counting fetches of classified pages that have a ``place``, written to ``path``."""
    return write_table(counting_fetches(classified).select("snapshot_id", *COUNTING_COLUMNS), path)


def counting_records(responses: DataFrame, counting: DataFrame,
                     prepare: Callable[[DataFrame], DataFrame] | None = None,
                     keep_numbers: bool = False) -> DataFrame:
    """Records of the usable counting fetches, without a completeness check.

    Bodies are taken apart in the tasks that read them and never move.  What
    meets the set of counting fetches is their records, already reduced by
    ``prepare``, which turns records into the rows that the caller needs and
    keeps ``page_id`` and ``place``.  Both frames must have got their ``place``
    from the same call of :func:`with_place`.

    With ``keep_numbers``, and always for ``prepare``, numbers in the records
    can be read as they were written (see :mod:`linkmirror.functions.envelope`).
    """
    body = env.keep_numbers(F.col("body")) if keep_numbers or prepare is not None else F.col("body")
    listed = F.try_variant_get(env.parse_body(body), "$.response", "array<variant>")
    # The plain posexplode makes Spark filter on the length of its input first, which parses each body again.
    records = (responses.select("snapshot_id", "page_no", "page_id", "place", listed.alias("listed"))
               .select("snapshot_id", "page_no", "page_id", "place", F.posexplode_outer("listed").alias("pos", "record"))
               .where(F.col("pos").isNotNull())
               .withColumn("pos", F.col("pos").cast("int")))
    if prepare is not None:
        records = prepare(records)
    chosen = counting.where(F.col("usable")).select("page_id", "place")
    return records.join(chosen, ["page_id", "place"], "left_semi").select(*records.columns).drop("place")


def scan_snapshot_with_id(responses: DataFrame, snapshot_id: int | None = None,
                          allow_empty: bool = False,
                          prepare: Callable[[DataFrame], DataFrame] | None = None,
                          keep_numbers: bool = False, folder: str | None = None,
                          counting: DataFrame | None = None) -> tuple[int, DataFrame]:
    """As :func:`scan_snapshot`, also returning the id of the run scanned.

    ``prepare`` and ``keep_numbers`` are passed on to :func:`counting_records`.
    The small list of counting fetches goes below ``folder``, by default one of
    its own in the workspace.  ``counting`` may pass it when the caller has already
    found ``snapshot_id`` complete; ``responses`` then has their ``place``.
    """
    responses = with_place(responses)
    folder = f"{folder or new_run_folder(responses.sparkSession, 'scan_snapshot')}/counting_fetches"
    try:
        sid, counting = _resolve(responses, snapshot_id, folder) if counting is None else (snapshot_id, counting)
        if not allow_empty and not counting.agg(F.sum("records")).first()[0]:
            raise EmptySnapshotError(
                f"snapshot {sid} lists no records; pass allow_empty=True to accept that")
    except (IncompleteSnapshotError, EmptySnapshotError):
        remove_folder(responses.sparkSession, folder)  # a refused run leaves nothing behind
        raise
    return sid, counting_records(responses.where(F.col("snapshot_id") == sid), counting, prepare, keep_numbers)


def scan_snapshot(responses: DataFrame, snapshot_id: int | None = None,
                  allow_empty: bool = False, keep_numbers: bool = False) -> DataFrame:
    """One row per element of the response arrays of a complete run's counting fetches.

    Columns: ``snapshot_id, page_no, page_id, pos, record`` (the element as a
    VARIANT, whatever its shape).  Raises :class:`IncompleteSnapshotError` for
    an incomplete run and :class:`EmptySnapshotError` for a run without
    records unless ``allow_empty``.  ``keep_numbers`` is for jobs that read
    numbers as text; the records then hold some numbers in another form.
    """
    return scan_snapshot_with_id(responses, snapshot_id, allow_empty, keep_numbers=keep_numbers)[1]


def complete_snapshots(responses: DataFrame) -> list[int]:
    """Ids of the complete runs, ascending (one small row per run)."""
    return [r[0] for r in effective_pages(classify_responses(responses))
            .where(F.col("snapshot_complete")).select("snapshot_id").distinct()
            .orderBy("snapshot_id").collect()]


def latest_complete_runs(responses: DataFrame, runs: int, folder: str) -> list[tuple[int, DataFrame]]:
    """Ids and counting fetches of the latest complete ``runs``, ascending, or of fewer if there are no more.

    ``responses`` has its ``place``.  All bodies are parsed once; the counting
    fetches go below ``folder`` and serve to read the records of each run.
    """
    counting = store_counting(classify_responses(responses), folder)
    latest = (counting.groupBy("snapshot_id").agg(F.bool_and("usable").alias("complete")).where("complete")
              .orderBy(F.desc("snapshot_id")).limit(runs).collect())
    return [(r[0], counting.where(F.col("snapshot_id") == r[0])) for r in reversed(latest)]


def snapshot_health(responses: DataFrame, decoded_counts: DataFrame | None = None,
                    classified: DataFrame | None = None) -> DataFrame:
    """Per run: pages, fetches, landings, failures, usable pages, completeness, time range.

    ``decoded_counts`` optionally carries ``snapshot_id, records, rejected``
    for the usable pages; without it those two columns are absent.
    ``classified`` may pass the output of :func:`classify_responses`.
    """
    if classified is None:
        classified = materialize(classify_responses(responses))
    pages = effective_pages(classified)
    by_page = pages.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_if("usable").alias("usable_pages"),
    )
    by_fetch = classified.groupBy("snapshot_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.sum("landings").alias("landings"),
        F.count_if(~F.col("usable")).alias("failed_fetches"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    out = by_page.join(by_fetch, "snapshot_id").withColumn(
        "complete", F.col("usable_pages") == F.col("pages"))
    if decoded_counts is not None:
        out = out.join(decoded_counts, "snapshot_id", "left")
    return out


def api_error_report(responses: DataFrame) -> DataFrame:
    """Failed fetches per (snapshot_id, outcome, code, http_status) and how many were recovered.

    A fetch fails when its outcome is not ``ok`` or its ``ok`` body has no
    array payload (reported as ``bad_payload``).  It is recovered when a later
    fetch of the same page is usable.
    """
    classified = classify_responses(responses)
    failed = classified.where(~F.col("usable")).select(
        "snapshot_id", "page_no", "fetched_at", "http_status", "code",
        F.when(F.col("outcome") == env.OK, F.lit("bad_payload"))
        .otherwise(F.col("outcome")).alias("outcome"),
    )
    last_good = (classified.where(F.col("usable"))
                 .groupBy("snapshot_id", "page_no")
                 .agg(F.max("fetched_at").alias("last_good_at")))
    return (failed.join(last_good, ["snapshot_id", "page_no"], "left")
            .withColumn("recovered", F.coalesce(F.col("last_good_at") > F.col("fetched_at"),
                                                F.lit(False)))
            .groupBy("snapshot_id", "outcome", "code", "http_status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("recovered").alias("recovered")))


__all__ = [
    "CLASSIFIED_COLUMNS", "EmptySnapshotError", "IncompleteSnapshotError",
    "api_error_report", "classify_landings", "classify_responses", "counting_fetches",
    "effective_pages",
    "complete_snapshots", "counting_records", "latest_complete_runs",
    "scan_snapshot", "scan_snapshot_with_id", "snapshot_health", "store_counting", "with_place",
]


# Reference SQL (DuckDB dialect) over a table named responses: the page rules
# written with DuckDB's JSON functions.  (DuckDB accepts repeated keys in an
# object, which the rules reject; the reference SQL does not model that case.)
CLASSIFY_RESPONSES_SQL = """
WITH p AS (SELECT DISTINCT * FROM responses),
j AS (SELECT *, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                     THEN body::JSON END AS jb FROM p),
c AS (SELECT *,
        CASE WHEN jb IS NULL OR json_type(jb, '$.stat') IS NULL THEN 'bad_response'
             WHEN json_type(jb, '$.stat') = 'VARCHAR' AND json_extract_string(jb, '$.stat') = 'OK'
               THEN CASE WHEN json_type(jb, '$.response') IS NOT NULL THEN 'ok'
                         ELSE 'bad_response' END
             WHEN json_type(jb, '$.code') IS NOT NULL AND json_type(jb, '$.message') IS NOT NULL
               THEN 'api_error'
             ELSE 'bad_response' END AS outcome
      FROM j)
SELECT page_id, snapshot_id, page_no, fetched_at, http_status, outcome,
  CASE WHEN outcome = 'api_error' THEN
    CASE WHEN json_type(jb, '$.code') IN ('BIGINT', 'UBIGINT')
              AND json_extract(jb, '$.code')::HUGEINT BETWEEN -2147483648 AND 2147483647
         THEN json_extract(jb, '$.code')::INTEGER ELSE 0 END END AS code,
  CASE WHEN outcome = 'api_error' AND json_type(jb, '$.message') = 'VARCHAR'
       THEN json_extract_string(jb, '$.message') END AS message,
  CASE WHEN outcome = 'api_error' THEN
    CASE WHEN json_type(jb, '$.message_detail') IS NULL THEN ''
         WHEN json_type(jb, '$.message_detail') = 'VARCHAR'
         THEN json_extract_string(jb, '$.message_detail') END END AS message_detail,
  CASE WHEN outcome = 'ok' AND json_type(jb, '$.response') = 'ARRAY'
       THEN json_array_length(jb, '$.response')::INTEGER END AS records
FROM c
"""

EFFECTIVE_PAGES_SQL = """
WITH c AS (""" + CLASSIFY_RESPONSES_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY snapshot_id, page_no
                                   ORDER BY fetched_at DESC, page_id DESC) AS rn,
             count(*) OVER (PARTITION BY snapshot_id, page_no) AS fetches
      FROM c)
SELECT snapshot_id, page_no, page_id, fetched_at, outcome,
       (outcome = 'ok' AND records IS NOT NULL) AS usable, fetches,
       bool_and(outcome = 'ok' AND records IS NOT NULL) OVER (PARTITION BY snapshot_id)
         AS snapshot_complete
FROM r WHERE rn = 1
"""

API_ERROR_REPORT_SQL = """
WITH c AS (""" + CLASSIFY_RESPONSES_SQL + """),
f AS (SELECT *, (outcome = 'ok' AND records IS NOT NULL) AS usable FROM c),
x AS (SELECT f.*, EXISTS (SELECT 1 FROM f g
                          WHERE g.snapshot_id = f.snapshot_id AND g.page_no = f.page_no
                            AND g.usable AND g.fetched_at > f.fetched_at) AS rec
      FROM f WHERE NOT f.usable)
SELECT snapshot_id, CASE WHEN outcome = 'ok' THEN 'bad_payload' ELSE outcome END AS outcome,
       code, http_status, count(*) AS fetches, count(*) FILTER (WHERE rec) AS recovered
FROM x GROUP BY ALL
"""
