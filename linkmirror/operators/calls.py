"""Requests to the directory API and the log of calls made.

``build_outbox`` renders each planned change as the request that carries it.
The call-log jobs reduce the append-only log of attempts to one outcome per
request, the failures to resend, and the removal receipts the archive needs.
A log row is classified from its response body with the same envelope rules
as the landed pages; the HTTP status is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.functions import envelope as env
from linkmirror.functions.params import canonical_params, resource_path
from linkmirror.operators.reconcile import ASSOCIATE, DISASSOCIATE

# The API resource that holds a user's phones; the user id is put in unescaped.
USER_PHONES_PATH = "/admin/v1/users/{user_id}/phones"
# Methods whose parameters travel in the form body; all others carry them in the query.
BODY_METHODS = ("POST", "PUT")
METHOD_BY_ACTION = {ASSOCIATE: "POST", DISASSOCIATE: "DELETE"}


def request_key(method, path, query, body):
    """Equal for two requests exactly when method, path, query and body are all equal."""
    return F.sha2(F.to_json(F.struct(method.alias("m"), path.alias("p"), query.alias("q"),
                                     body.alias("b"))), 256)


def build_outbox(changes: DataFrame, path_template: str = USER_PHONES_PATH) -> DataFrame:
    """One request per distinct (device_id, user_id, method) of the planned changes."""
    method = F.when(F.col("action") == ASSOCIATE, F.lit(METHOD_BY_ACTION[ASSOCIATE])) \
        .when(F.col("action") == DISASSOCIATE, F.lit(METHOD_BY_ACTION[DISASSOCIATE]))
    requests = changes.select("device_id", "user_id", method.alias("method")).distinct()
    params = canonical_params(F.create_map(F.lit("phone_id"), F.col("device_id")))
    in_body = F.col("method").isin(*BODY_METHODS)
    rendered = requests.select(
        "device_id", "user_id", "method",
        resource_path(path_template, user_id=F.col("user_id")).alias("path"),
        F.when(~in_body, params).alias("query"),
        F.when(in_body, params).alias("body"))
    return rendered.withColumn(
        "request_key", request_key(F.col("method"), F.col("path"), F.col("query"), F.col("body")))


def classify_calls(log: DataFrame) -> DataFrame:
    """The log with each response classified: adds ``outcome``, ``code`` and ``message``."""
    fields = env.envelope(env.parse_body(F.col("response")))
    return log.withColumns({"outcome": fields["outcome"], "code": fields["code"],
                            "message": fields["message"]})


def send_outcomes(log: DataFrame) -> DataFrame:
    """Per request key: attempts, the last attempt's result and the first success time.

    Repeated log rows share a ``call_id`` and count once.  The first
    aggregation removes them (combining map-side); the second is a plain
    mergeable aggregation per key, so a key with many retries is still
    combined in each task before the shuffle.
    """
    attempts = (classify_calls(log)
                .groupBy("request_key", "call_id")
                .agg(F.any_value(F.struct("sent_at", "method", "device_id", "user_id",
                                          "http_status", "outcome")).alias("a")))
    return attempts.groupBy("request_key").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max_by(F.col("a"), F.struct(F.col("a.sent_at"), F.col("call_id"))).alias("last"),
        F.min(F.when(F.col("a.outcome") == env.OK, F.col("a.sent_at"))).alias("first_ok_at"),
    ).select(
        "request_key", "last.method", "last.device_id", "last.user_id", "attempts",
        F.col("last.outcome").alias("last_outcome"), F.col("last.http_status").alias("last_status"),
        "first_ok_at")


def failed_requests(outcomes: DataFrame) -> DataFrame:
    """Requests with no successful attempt."""
    return outcomes.where(F.col("first_ok_at").isNull())


def confirmed_removals(log: DataFrame) -> DataFrame:
    """(device_id, user_id, removed_at) for each link whose removal the service confirmed."""
    return (classify_calls(log.where(F.col("method") == "DELETE"))
            .where(F.col("outcome") == env.OK)
            .groupBy("device_id", "user_id")
            .agg(F.min("sent_at").alias("removed_at")))


# Reference SQL (DuckDB dialect) over send_log.  A response is classified
# with DuckDB's JSON functions; the HTTP status is not used.
CLASSIFIED_LOG_SQL = """
SELECT *, CASE
  WHEN NOT coalesce(json_valid(response), false) OR json_type(response) <> 'OBJECT'
       OR json_extract(response, '$.stat') IS NULL THEN 'bad_response'
  WHEN json_extract(response, '$.stat') = '"OK"'::JSON THEN
       CASE WHEN json_extract(response, '$.response') IS NOT NULL THEN 'ok'
            ELSE 'bad_response' END
  WHEN json_extract(response, '$.code') IS NOT NULL
       AND json_extract(response, '$.message') IS NOT NULL THEN 'api_error'
  ELSE 'bad_response' END AS outcome
FROM (SELECT DISTINCT * FROM send_log) s
"""

SEND_OUTCOMES_SQL = """
WITH c AS (""" + CLASSIFIED_LOG_SQL + """)
SELECT request_key,
       arg_max(method, (sent_at, call_id)) AS method,
       arg_max(device_id, (sent_at, call_id)) AS device_id,
       arg_max(user_id, (sent_at, call_id)) AS user_id,
       count(DISTINCT call_id) AS attempts,
       arg_max(outcome, (sent_at, call_id)) AS last_outcome,
       arg_max(http_status, (sent_at, call_id)) AS last_status,
       min(sent_at) FILTER (WHERE outcome = 'ok') AS first_ok_at
FROM c GROUP BY request_key
"""

FAILED_REQUESTS_SQL = "SELECT * FROM (" + SEND_OUTCOMES_SQL + ") o WHERE first_ok_at IS NULL"

CONFIRMED_REMOVALS_SQL = """
WITH c AS (""" + CLASSIFIED_LOG_SQL + """)
SELECT device_id, user_id, min(sent_at) AS removed_at
FROM c WHERE method = 'DELETE' AND outcome = 'ok'
GROUP BY device_id, user_id
"""

APPEND_ARCHIVE_SQL = """
SELECT device_id, user_id, removed_at FROM link_archive
UNION ALL
SELECT device_id, user_id, removed_at FROM (""" + CONFIRMED_REMOVALS_SQL + """) r
"""

ARCHIVE_AND_REMOVE_SQL = """
SELECT l.* FROM links l
WHERE NOT EXISTS (SELECT 1 FROM (""" + CONFIRMED_REMOVALS_SQL + """) r
                  WHERE r.device_id = l.device_id AND r.user_id = l.user_id)
"""

COUNT_ARCHIVED_SQL = "SELECT count(*) AS archived FROM (" + CONFIRMED_REMOVALS_SQL + ") r"
