"""Data-quality audits of the stored tables.

Each audit finds rows that make a merge or the plan behave in a way a reader
of the tables would not expect: repeated keys, links pointing nowhere,
usernames that only a lenient collation would match, and archived removals
whose link came back.  All are aggregations with map-side combining; the one
join of links against the directory splits hot usernames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.functions.text import fold_username
from linkmirror.operators.skew import hot_keys, join_splitting_hot_keys

LINK_KEY = ["device_id", "user_id"]


def duplicate_link_keys(links: DataFrame) -> DataFrame:
    """Link keys held by two or more rows: row count, distinct (username, flag), usernames."""
    per_value = links.groupBy(*LINK_KEY, "username", "flag").agg(F.count(F.lit(1)).alias("n"))
    return (per_value.groupBy(*LINK_KEY)
            .agg(F.sum("n").alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("username").alias("usernames"))
            .where(F.col("rows") > 1)
            .select(*LINK_KEY, F.col("rows").cast("long"), "distinct_rows", "usernames"))


def orphan_links(links: DataFrame, devices: DataFrame, accounts: DataFrame) -> DataFrame:
    """Links with no stored device, no account of that username, or no account with that id."""
    device_ids = devices.select("device_id").distinct().withColumn("_device", F.lit(True))
    names = accounts.select("username").distinct().withColumn("_name", F.lit(True))
    pairs = (accounts.where(F.col("user_id").isNotNull()).select("username", "user_id")
             .distinct().withColumn("_pair", F.lit(True)))
    marked = links.join(device_ids, "device_id", "left")
    # Hot keys are counted on the stored links, so the joins below run once.
    marked = join_splitting_hot_keys(marked, names, ["username"], how="left", hot=hot_keys(links, ["username"]))
    marked = join_splitting_hot_keys(marked, pairs, ["username", "user_id"], how="left",
                                     hot=hot_keys(links, ["username", "user_id"]))
    out = marked.select(
        "device_id", "user_id", "username", "flag",
        F.col("_device").isNull().alias("no_device"),
        F.col("_name").isNull().alias("no_account"),
        (F.col("_name").isNotNull() & F.col("_pair").isNull()).alias("id_mismatch"))
    return out.where(F.col("no_device") | F.col("no_account") | F.col("id_mismatch"))


def account_key_conflicts(accounts: DataFrame) -> DataFrame:
    """Folded usernames held by two or more distinct account rows."""
    folded = accounts.withColumn("folded", fold_username(F.col("username")))
    per_row = folded.groupBy("folded", "username", "user_id", "principal").agg(
        F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("folded")
            .agg(F.count(F.lit(1)).alias("distinct_rows"),
                 F.count_distinct("username").alias("variants"),
                 F.sum("n").alias("rows"),
                 F.count_distinct("user_id").alias("user_ids"),
                 F.count_distinct("principal").alias("principals"))
            .where(F.col("distinct_rows") > 1)
            .select("folded", "variants", F.col("rows").cast("long"), "user_ids", "principals"))


def archived_link_reappearance(links: DataFrame, archive: DataFrame) -> DataFrame:
    """Archived link keys that are still (or again) in the stored links."""
    archived = archive.groupBy(*LINK_KEY).agg(
        F.count(F.lit(1)).alias("archived"), F.max("removed_at").alias("last_removed_at"))
    stored = links.groupBy(*LINK_KEY).agg(
        F.count(F.lit(1)).alias("link_rows"),
        F.bool_or(F.coalesce(F.col("flag"), F.lit(False))).alias("flagged"))
    return archived.join(stored, LINK_KEY).select(
        *LINK_KEY, "archived", "last_removed_at", "link_rows", "flagged")


# Reference SQL (DuckDB dialect) for the audits, over the stored table names.
DUPLICATE_LINK_KEYS_SQL = """
SELECT device_id, user_id, count(*) AS rows,
       count(DISTINCT (username, flag)) AS distinct_rows,
       count(DISTINCT username) AS usernames
FROM links GROUP BY device_id, user_id HAVING count(*) > 1
"""

ORPHAN_LINKS_SQL = """
SELECT * FROM (
  SELECT l.*,
         NOT EXISTS (SELECT 1 FROM devices d WHERE d.device_id = l.device_id) AS no_device,
         NOT EXISTS (SELECT 1 FROM accounts a WHERE a.username = l.username) AS no_account,
         EXISTS (SELECT 1 FROM accounts a WHERE a.username = l.username)
           AND NOT EXISTS (SELECT 1 FROM accounts a
                           WHERE a.username = l.username AND a.user_id = l.user_id)
           AS id_mismatch
  FROM links l) t
WHERE no_device OR no_account OR id_mismatch
"""

ACCOUNT_KEY_CONFLICTS_SQL = """
SELECT lower(rtrim(username, ' ')) AS folded, count(DISTINCT username) AS variants,
       count(*) AS rows, count(DISTINCT user_id) AS user_ids,
       count(DISTINCT principal) AS principals
FROM accounts GROUP BY 1
HAVING count(DISTINCT (username, user_id, principal)) > 1
"""

ARCHIVED_LINK_REAPPEARANCE_SQL = """
SELECT a.device_id, a.user_id, a.archived, a.last_removed_at, l.link_rows, l.flagged
FROM (SELECT device_id, user_id, count(*) AS archived, max(removed_at) AS last_removed_at
      FROM link_archive GROUP BY device_id, user_id) a
JOIN (SELECT device_id, user_id, count(*) AS link_rows, bool_or(coalesce(flag, false)) AS flagged
      FROM links GROUP BY device_id, user_id) l
  ON a.device_id = l.device_id AND a.user_id = l.user_id
"""
