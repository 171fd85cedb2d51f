"""Fixed schemas of the stored tables, the landed pages and the job outputs.

Every reader binds these schemas by name instead of inferring them, so a
file with a missing or retyped column fails at read time rather than
silently changing the meaning of a merge.
"""

from __future__ import annotations

from pyspark.sql import types as T

RESPONSES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("page_no", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

DEVICES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("activated", T.BooleanType()),
    T.StructField("last_seen", T.TimestampNTZType()),
    T.StructField("name", T.StringType()),
    T.StructField("number", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("sms_passcodes_sent", T.BooleanType()),
])

LINKS = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("flag", T.BooleanType()),
])

ACCOUNTS = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("principal", T.StringType()),
])

LINK_ARCHIVE = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("removed_at", T.TimestampNTZType()),
])

SEND_LOG = T.StructType([
    T.StructField("call_id", T.LongType()),
    T.StructField("request_key", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

RUN_MANIFEST = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("snapshot_id", T.LongType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

SERVICE_REPLIES = T.StructType([
    T.StructField("request", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response", T.StringType()),
])

TABLES = {
    "responses": RESPONSES,
    "devices": DEVICES,
    "links": LINKS,
    "accounts": ACCOUNTS,
    "link_archive": LINK_ARCHIVE,
    "send_log": SEND_LOG,
    "run_manifest": RUN_MANIFEST,
    "service_replies": SERVICE_REPLIES,
}

# The seven device columns a snapshot carries besides the key.
DEVICE_VALUE_COLUMNS = [f.name for f in DEVICES.fields if f.name != "device_id"]

# Width limits of the stored columns, counted in UTF-16 code units.
DEVICE_WIDTHS = {"device_id": 50, "name": 50, "number": 50, "platform": 20, "type": 30}
LINK_WIDTHS = {"device_id": 50, "user_id": 50, "username": 50}

CHANGES = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("username", T.StringType()),
    T.StructField("action", T.StringType()),
])

OUTBOX = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("query", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("request_key", T.StringType()),
])

SEND_RESULT = T.StructType([
    T.StructField("request_key", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("method", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("params", T.StringType()),
    T.StructField("sent_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("response", T.StringType()),
])
