"""Sending requests from Spark tasks to the directory API.

The caller supplies ``send(method, path, query, body) -> (http_status,
response_text)``, for example a signed HTTPS client; it runs inside Python
workers, one call per outbox row.  Every row is tried, and a failure is
recorded rather than stopping the rest.

Side effects are at least once: a retried or recomputed task sends its rows
again.  So each request carries a stable ``request_key`` (equal tries share
it), the number of sending tasks is capped, and the results are written out
and read back at once so that later steps never recompute the sends.  Turn
speculative execution off for jobs that send.

In place of ``send``, :class:`RecordedReplies` answers from a table of replies,
to try a write-back without the service.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.functions import envelope as env

Send = Callable[[str, str, "str | None", "str | None"], "tuple[int | None, str]"]

NO_REPLY = "no_reply"

# Upper bound on concurrent sending tasks, so the service sees bounded load.
DEFAULT_SEND_TASKS = 16


def _utc_now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _sender(send: Send, clock: Callable[[], dt.datetime]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            statuses, bodies, times = [], [], []
            for row in batch.itertuples(index=False):
                try:
                    status, text = send(row.method, row.path, row.query, row.body)
                except Exception as err:  # the failure is the outcome of this row
                    status, text = None, f"send failed: {type(err).__name__}: {err}"
                times.append(clock())
                statuses.append(status)
                bodies.append(text)
            params = batch["body"].where(batch["body"].notna(), batch["query"])
            yield pd.DataFrame({
                "request_key": batch["request_key"], "device_id": batch["device_id"],
                "user_id": batch["user_id"], "method": batch["method"], "path": batch["path"],
                "params": params, "sent_at": pd.to_datetime(pd.Series(times, dtype="object")),
                "http_status": pd.array(statuses, dtype="Int32"),
                "response": pd.Series(bodies, dtype="object"),
            })
    return run


@dataclass
class RecordedReplies:
    """A service that gives recorded replies: ``request, sent_at, http_status, response``.

    ``request`` is the method, a blank, the path, ``?`` and the encoded
    parameters, wherever the request carries them.
    """

    replies: DataFrame

    def answer(self, outbox: DataFrame) -> DataFrame:
        """One result row per request; without a recorded reply its time, status and response are NULL."""
        params = F.coalesce("query", "body")
        asked = outbox.select(
            "request_key", "device_id", "user_id", "method", "path", params.alias("params"),
            F.concat("method", F.lit(" "), "path", F.lit("?"), params).alias("request"))
        # Joined by method as well, so that for requests of one method Spark reads the replies to that one only.
        recorded = self.replies.select("request", F.substring_index("request", " ", 1).alias("method"),
                                       "sent_at", "http_status", "response")
        return asked.join(recorded, ["method", "request"], "left").select(*schemas.SEND_RESULT.fieldNames())


def push_requests(outbox: DataFrame, send: Send | RecordedReplies, tasks: int = DEFAULT_SEND_TASKS,
                  clock: Callable[[], dt.datetime] = _utc_now) -> DataFrame:
    """Send every outbox row once; one result row per request in the call-log layout.

    Rows are spread over ``tasks`` tasks by request, so an account with very
    many devices does not keep one task busy after all others are done.
    """
    if isinstance(send, RecordedReplies):
        results = send.answer(outbox)
    else:
        results = (outbox.repartition(tasks, "request_key")
                   .mapInPandas(_sender(send, clock), schemas.SEND_RESULT))
    return results.withColumn("call_id", F.xxhash64("request_key", "sent_at"))


def classify_results(results: DataFrame) -> DataFrame:
    """Adds ``outcome`` and ``error`` (readable text for failures) to sent results.

    A request that got no response at all has the outcome ``no_reply``.
    """
    fields = env.envelope(F.col("_parsed"))
    with_outcome = results.withColumn("_parsed", env.parse_body(F.col("response"))).withColumns({
        "outcome": F.when(F.col("response").isNull(), NO_REPLY).otherwise(fields["outcome"]), "_code": fields["code"], "_message": fields["message"],
        "_detail": fields["message_detail"]})
    return with_outcome.withColumn(
        "error", env.error_text(F.col("outcome"), F.col("_code"), F.col("_message"),
                                F.col("_detail"), F.col("http_status"))
    ).drop("_parsed", "_code", "_message", "_detail")


def push_associations(outbox: DataFrame, send: Send | RecordedReplies, tasks: int = DEFAULT_SEND_TASKS,
                      clock: Callable[[], dt.datetime] = _utc_now) -> DataFrame:
    """Send the POST (add link) requests; one classified outcome per request."""
    return classify_results(push_requests(outbox.where(F.col("method") == "POST"), send,
                                          tasks, clock))


def push_disassociations(outbox: DataFrame, send: Send | RecordedReplies, tasks: int = DEFAULT_SEND_TASKS,
                         clock: Callable[[], dt.datetime] = _utc_now) -> DataFrame:
    """Send the DELETE (remove link) requests; one classified outcome per request."""
    return classify_results(push_requests(outbox.where(F.col("method") == "DELETE"), send,
                                          tasks, clock))


def receipts(results: DataFrame) -> DataFrame:
    """Timed receipts of the removals the service confirmed."""
    return (results.where((F.col("method") == "DELETE") & (F.col("outcome") == env.OK))
            .select("device_id", "user_id", F.col("sent_at").alias("removed_at")))
