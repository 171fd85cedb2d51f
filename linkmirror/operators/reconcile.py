"""Link planning: which device links to add or remove so a person's accounts share devices.

Several directory accounts can belong to one person (a *principal*).  For a
device and a principal, ``g`` is the strongest removal flag among the
device's links to any of the principal's accounts (true 1, false 0, NULLs
ignored).  Every account of the principal should then carry the link with
that flag: ``g = 0`` asks for an association, ``g = 1`` for a removal.  A
candidate that a stored link already satisfies with the same flag is
dropped, so a flagged link is never itself removed, only its siblings.

The plan is one lazy DataFrame.  Two rewrites keep it cheap at scale:

1. the flag is aggregated per (device, principal) *before* the sibling join
   (eager aggregation), so a device linked to all *k* accounts of a principal
   gives *k* rows instead of *k²*;
2. the two set differences (stored links with flag 0, then with flag 1) are
   one anti-join against the stored links whose flag is not NULL.

Joins on username and principal split off hot keys (the shared kiosk
account) and join them map-side, see :mod:`linkmirror.operators.skew`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkmirror.functions.text import fold_username
from linkmirror.operators.skew import HOT_MIN_ROWS, HOT_SHARE, hot_keys, join_splitting_hot_keys
from linkmirror.sources.tables import ensure_checkpoint_dir, materialize

ASSOCIATE = "associate"
DISASSOCIATE = "disassociate"


def flag_as_int(col: str = "flag"):
    """The removal flag as an aggregable integer: true 1, false 0, NULL stays NULL."""
    return F.col(col).cast("int")


def filter_links(links: DataFrame, value: int = 1) -> DataFrame:
    """Links whose flag as an integer equals ``value``; NULL flags pass neither 0 nor 1."""
    return (links.where(flag_as_int() == F.lit(value))
            .select("device_id", "username", "user_id", flag_as_int().alias("flag")))


def attach_principal(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Each link paired with every account of the same username (inner, binary)."""
    acc = accounts.select("username", "principal", F.col("user_id").alias("account_user_id"))
    return (join_splitting_hot_keys(links.select("device_id", "user_id", "username", "flag"),
                                    acc, ["username"])
            .select("device_id", "user_id", "username", "flag", "principal", "account_user_id"))


def hot_principals(links: DataFrame, accounts: DataFrame, share: float = HOT_SHARE,
                   min_rows: int = HOT_MIN_ROWS) -> DataFrame:
    """Principals whose accounts together hold a large share of the stored links.

    Links are counted per username before they meet the directory, so the
    count reads one column and no join of all links runs for it.
    """
    per_name = links.groupBy("username").agg(F.count(F.lit(1)).alias("links"))
    owned = (accounts.where(F.col("principal").isNotNull()).select("username", "principal")
             .join(per_name, "username").groupBy("principal").agg(F.sum("links").alias("links")))
    return materialize(owned.where(F.col("links") >= max(min_rows, int(links.count() * share))).select("principal"))


def expand_to_siblings(attached: DataFrame, accounts: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Each attached link paired with every account of its principal, itself included.

    ``hot`` may pass the :func:`hot_principals` of the stored links; without it they are counted in ``attached``.
    """
    sib = accounts.where(F.col("principal").isNotNull()).select(
        "principal", F.col("username").alias("sibling_username"),
        F.col("user_id").alias("sibling_user_id"))
    owned = attached.where(F.col("principal").isNotNull()).select("device_id", "flag", "principal")
    return join_splitting_hot_keys(owned, sib, ["principal"], hot=hot).select(
        "device_id", "flag", "principal", "sibling_username", "sibling_user_id")


def group_max_flag(expanded: DataFrame) -> DataFrame:
    """Strongest flag per (device, sibling username, sibling user id); NULL user ids group together."""
    return (expanded.groupBy("device_id", F.col("sibling_username").alias("username"),
                             F.col("sibling_user_id").alias("user_id"))
            .agg(F.max(flag_as_int()).alias("g")))


def except_links_with_flag(grouped: DataFrame, links: DataFrame, value: int) -> DataFrame:
    """Distinct ``grouped`` rows minus the stored links whose flag equals ``value``.

    One arm of the planning difference: applied with 0 and then 1 it equals
    :func:`except_stored_links`, which does both in one anti-join.
    """
    stored = filter_links(links, value).select("device_id", "username", "user_id",
                                               F.col("flag").alias("g"))
    return grouped.select("device_id", "username", "user_id", "g").subtract(stored)


def except_stored_links(grouped: DataFrame, links: DataFrame) -> DataFrame:
    """Distinct ``grouped`` rows minus stored links with the same non-NULL flag (NULL-safe)."""
    stored = links.where(F.col("flag").isNotNull()).select(
        "device_id", "username", "user_id", flag_as_int().alias("g"))
    return grouped.select("device_id", "username", "user_id", "g").subtract(stored)


def link_candidates(links: DataFrame, accounts: DataFrame, lenient: bool = False) -> DataFrame:
    """Every (device, username, user_id) the plan considers, with its flag ``g``.

    ``lenient`` matches usernames ignoring case and trailing blanks; the
    candidate keeps the account's own username either way.  Hot usernames
    are measured once on the stored links; their principals are the hot
    principals of the sibling join.
    """
    name = fold_username(F.col("username")) if lenient else F.col("username")
    per_name = (links.groupBy("device_id", name.alias("_name"))
                .agg(F.max(flag_as_int()).alias("f")))
    owners = (accounts.where(F.col("principal").isNotNull())
              .select(name.alias("_name"), "principal").distinct())
    hot_names = hot_keys(links.select(name.alias("_name")), ["_name"])
    hot_principals = (owners.join(F.broadcast(hot_names), "_name", "left_semi")
                      .select("principal").distinct())
    owned = join_splitting_hot_keys(per_name, owners, ["_name"], hot=hot_names)
    per_principal = owned.groupBy("device_id", "principal").agg(F.max("f").alias("g"))
    siblings = (accounts.where(F.col("principal").isNotNull())
                .select("principal", "username", "user_id").distinct())
    spread = join_splitting_hot_keys(per_principal, siblings, ["principal"], hot=hot_principals)
    return (spread.groupBy("device_id", "username", "user_id")
            .agg(F.max("g").alias("g")))


def _cancel_stored(candidates: DataFrame, links: DataFrame, lenient: bool) -> DataFrame:
    """``candidates`` without those that a stored link satisfies with the same flag.

    The flags stored for a link are gathered first.  The join then needs only
    the columns that the candidates are already grouped by, not their flag as
    well, so the candidates are not shuffled again for it.
    """
    name = "username"
    if lenient:
        name = "_name"
        links, candidates = (side.withColumn(name, fold_username(F.col("username"))) for side in (links, candidates))
    key = ["device_id", name, "user_id"]
    stored = (links.where(F.col("flag").isNotNull()).groupBy(*key)
              .agg(F.min(flag_as_int()).alias("_least"), F.max(flag_as_int()).alias("_most")))
    satisfied = (F.col("g") == F.col("_least")) | (F.col("g") == F.col("_most"))
    return (candidates.join(stored, key, "left").where(~F.coalesce(satisfied, F.lit(False)))
            .select(*(c for c in candidates.columns if c != "_name")))


def route_changes(delta: DataFrame) -> DataFrame:
    """``g = 0`` becomes ``associate``, ``g = 1`` ``disassociate``; NULL flag or user id is dropped."""
    return (delta.where(F.col("g").isNotNull() & F.col("user_id").isNotNull()
                        & F.col("device_id").isNotNull())
            .select("device_id", "user_id", "username",
                    F.when(F.col("g") == 0, F.lit(ASSOCIATE))
                    .otherwise(F.lit(DISASSOCIATE)).alias("action")))


def plan_link_changes(links: DataFrame, accounts: DataFrame, lenient: bool = False) -> DataFrame:
    """The links to add and remove: ``device_id, user_id, username, action``."""
    candidates = link_candidates(links, accounts, lenient).where(
        F.col("g").isNotNull() & F.col("user_id").isNotNull())
    return route_changes(_cancel_stored(candidates, links, lenient))


def replan_link_changes(planned: DataFrame, links: DataFrame, accounts: DataFrame, touched: DataFrame,
                        lenient: bool = False) -> DataFrame:
    """The plan for ``links``, given the one from before the devices in ``touched`` gained, lost or changed links.

    A planned change depends on the links of its own device and on the
    directory, so only the touched devices are planned again.  ``planned``
    must have been made with the same ``accounts``.
    """
    devices = touched.select("device_id").distinct()
    again = plan_link_changes(links.join(devices, "device_id", "left_semi"), accounts, lenient)
    return planned.join(devices, "device_id", "left_anti").unionByName(again)


def plan_rejects(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Candidates the plan skips: all flags NULL (``null_flag``) or no user id (``null_user_id``)."""
    return (link_candidates(links, accounts)
            .where(F.col("g").isNull() | F.col("user_id").isNull())
            .select("device_id", "username", "user_id",
                    F.when(F.col("g").isNull(), F.lit("null_flag"))
                    .otherwise(F.lit("null_user_id")).alias("reason")))


def order_changes(changes: DataFrame) -> DataFrame:
    """Number the changes in sending order: additions first, then by username, device, user.

    A global sort, then a gap-free 1-based ``seq`` without pulling rows into
    one task: the sorted partitions are counted, and each row's number is its
    position inside its partition plus the rows of all earlier partitions.
    The sorted rows are checkpointed so both passes see the same partitions.
    """
    spark = changes.sparkSession
    ensure_checkpoint_dir(spark)
    order = [F.col("action").asc(), F.col("username").asc(), F.col("device_id").asc(),
             F.col("user_id").asc()]
    sorted_rows = (changes.orderBy(*order)
                   .withColumn("_row", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    part = F.shiftright(F.col("_row"), 33)
    counts = (sorted_rows.groupBy(part.alias("_part")).count()
              .withColumn("_offset", F.sum("count").over(
                  Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
              .select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset")))
    within = F.col("_row").bitwiseAND(F.lit((1 << 33) - 1))
    return (sorted_rows.withColumn("_part", part)
            .join(F.broadcast(counts), "_part")
            .select("device_id", "user_id", "username", "action",
                    (F.col("_offset") + within + 1).cast("long").alias("seq")))


def plan_impact_by_principal(changes: DataFrame, accounts: DataFrame) -> DataFrame:
    """Planned additions, removals and touched devices per principal, with its account count."""
    owners = (accounts.where(F.col("principal").isNotNull())
              .select("principal", "username", "user_id").distinct())
    touched = join_splitting_hot_keys(changes, owners, ["username", "user_id"])
    impact = touched.groupBy("principal").agg(
        F.count_if(F.col("action") == ASSOCIATE).alias("associate"),
        F.count_if(F.col("action") == DISASSOCIATE).alias("disassociate"),
        F.count_distinct("device_id").alias("devices"))
    sizes = owners.groupBy("principal").agg(F.count(F.lit(1)).alias("accounts"))
    return impact.join(sizes, "principal")


def principal_sizes(links: DataFrame, accounts: DataFrame) -> DataFrame:
    """Sibling-group size and device reach per principal, and the rows the sibling step makes."""
    acc = accounts.where(F.col("principal").isNotNull())
    per_principal = acc.groupBy("principal").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_distinct("username").alias("usernames"),
        F.count_distinct("user_id").alias("user_ids"))
    per_name = acc.groupBy("principal", "username").agg(F.count(F.lit(1)).alias("n_acc"))
    link_counts = links.groupBy("username").agg(F.count(F.lit(1)).alias("n_links"))
    reach = (join_splitting_hot_keys(per_name, link_counts, ["username"])
             .groupBy("principal")
             .agg(F.sum("n_links").alias("link_rows"),
                  F.sum(F.col("n_links") * F.col("n_acc")).alias("attached")))
    device_names = links.select("username", "device_id").distinct()
    devices = (join_splitting_hot_keys(device_names, per_name.select("principal", "username"),
                                       ["username"])
               .groupBy("principal").agg(F.count_distinct("device_id").alias("devices")))
    return (per_principal.join(reach, "principal", "left").join(devices, "principal", "left")
            .select("principal", "accounts", "usernames", "user_ids",
                    F.coalesce("devices", F.lit(0)).alias("devices"),
                    F.coalesce("link_rows", F.lit(0)).cast("long").alias("link_rows"),
                    (F.coalesce("attached", F.lit(0)) * F.col("accounts")).cast("long")
                    .alias("expansion")))


# Reference SQL (DuckDB dialect) over tables named links and accounts: the
# planning query written as the plain chain of joins, grouping and set
# difference, without the rewrites above.  Tests compare the jobs with it.
ATTACH_PRINCIPAL_SQL = """
SELECT l.device_id, l.user_id, l.username, l.flag, a.principal, a.user_id AS account_user_id
FROM links l JOIN accounts a ON l.username = a.username
"""

EXPAND_TO_SIBLINGS_SQL = """
SELECT t.device_id, t.flag, t.principal, s.username AS sibling_username,
       s.user_id AS sibling_user_id
FROM (SELECT l.device_id, l.flag, a.principal
      FROM links l JOIN accounts a ON l.username = a.username
      WHERE a.principal IS NOT NULL) t
JOIN accounts s ON t.principal = s.principal
"""

GROUP_MAX_FLAG_SQL = """
SELECT t.device_id, s.username, s.user_id, max(CAST(t.flag AS INTEGER)) AS g
FROM (SELECT l.device_id, l.flag, a.principal
      FROM links l JOIN accounts a ON l.username = a.username
      WHERE a.principal IS NOT NULL) t
JOIN accounts s ON t.principal = s.principal
GROUP BY t.device_id, s.username, s.user_id
"""

EXCEPT_STORED_LINKS_SQL = """
SELECT * FROM (""" + GROUP_MAX_FLAG_SQL + """)
EXCEPT
SELECT device_id, username, user_id, CAST(flag AS INTEGER) FROM links WHERE flag IS NOT NULL
"""

FILTER_LINKS_BY_FLAG_SQL = """
SELECT device_id, username, user_id, CAST(flag AS INTEGER) AS flag
FROM links WHERE CAST(flag AS INTEGER) = 1
"""

PLAN_LINK_CHANGES_SQL = """
SELECT device_id, user_id, username,
       CASE WHEN g = 0 THEN 'associate' ELSE 'disassociate' END AS action
FROM (""" + EXCEPT_STORED_LINKS_SQL + """) kept
WHERE g IS NOT NULL AND user_id IS NOT NULL
"""

PLAN_LINK_CHANGES_CI_SQL = """
WITH fl AS (SELECT *, lower(rtrim(username, ' ')) AS fu FROM links),
     fa AS (SELECT *, lower(rtrim(username, ' ')) AS fu FROM accounts),
     cand AS (
       SELECT t.device_id, s.username, s.user_id, max(CAST(t.flag AS INTEGER)) AS g
       FROM (SELECT fl.device_id, fl.flag, fa.principal
             FROM fl JOIN fa ON fl.fu = fa.fu WHERE fa.principal IS NOT NULL) t
       JOIN accounts s ON t.principal = s.principal
       GROUP BY t.device_id, s.username, s.user_id)
SELECT c.device_id, c.user_id, c.username,
       CASE WHEN c.g = 0 THEN 'associate' ELSE 'disassociate' END AS action
FROM cand c
WHERE c.g IS NOT NULL AND c.user_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM fl
                  WHERE fl.flag IS NOT NULL AND fl.device_id = c.device_id
                    AND fl.fu = lower(rtrim(c.username, ' ')) AND fl.user_id = c.user_id
                    AND CAST(fl.flag AS INTEGER) = c.g)
"""

PLAN_REJECTS_SQL = """
SELECT device_id, username, user_id,
       CASE WHEN g IS NULL THEN 'null_flag' ELSE 'null_user_id' END AS reason
FROM (""" + GROUP_MAX_FLAG_SQL + """) c
WHERE g IS NULL OR user_id IS NULL
"""

ORDER_CHANGES_SQL = """
SELECT device_id, user_id, username, action,
       row_number() OVER (ORDER BY action, username, device_id, user_id) AS seq
FROM (""" + PLAN_LINK_CHANGES_SQL + """) p
"""

PLAN_IMPACT_BY_PRINCIPAL_SQL = """
WITH p AS (""" + PLAN_LINK_CHANGES_SQL + """),
     owners AS (SELECT DISTINCT principal, username, user_id FROM accounts
                WHERE principal IS NOT NULL)
SELECT o.principal,
       count(*) FILTER (WHERE p.action = 'associate') AS associate,
       count(*) FILTER (WHERE p.action = 'disassociate') AS disassociate,
       count(DISTINCT p.device_id) AS devices,
       (SELECT count(*) FROM owners o2 WHERE o2.principal = o.principal) AS accounts
FROM p JOIN owners o ON p.username = o.username AND p.user_id = o.user_id
GROUP BY o.principal
"""

PRINCIPAL_SIZES_SQL = """
WITH acc AS (SELECT * FROM accounts WHERE principal IS NOT NULL),
     pn AS (SELECT DISTINCT principal, username FROM acc),
     att AS (SELECT a.principal, count(*) AS n
             FROM links l JOIN acc a ON l.username = a.username GROUP BY a.principal),
     lr AS (SELECT pn.principal, count(*) AS link_rows, count(DISTINCT l.device_id) AS devices
            FROM links l JOIN pn ON l.username = pn.username GROUP BY pn.principal)
SELECT acc.principal, count(*) AS accounts, count(DISTINCT acc.username) AS usernames,
       count(DISTINCT acc.user_id) AS user_ids,
       coalesce(any_value(lr.devices), 0) AS devices,
       coalesce(any_value(lr.link_rows), 0) AS link_rows,
       coalesce(any_value(att.n), 0) * count(*) AS expansion
FROM acc LEFT JOIN lr ON acc.principal = lr.principal
         LEFT JOIN att ON acc.principal = att.principal
GROUP BY acc.principal
"""
