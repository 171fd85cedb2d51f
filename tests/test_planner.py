"""Hand cases for link planning, one device per rule of the plan."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.operators import reconcile, skew

ACCOUNTS = [
    ("ann", "U1", "P1"),
    ("ann.adm", "U2", "P1"),
    ("ann.svc", "U3", "P1"),
    ("bob", "U4", "P2"),
    ("cat", "U5", None),
    ("dan", None, "P2"),
]

LINKS = [
    ("D1", "U1", "ann", False),                                  # spread to siblings
    ("D2", "U1", "ann", True), ("D2", "U2", "ann.adm", False),   # flagged link not removed
    ("D3", "U1", "ann", None),                                   # all-NULL group
    ("D4", "U1", "ann", False), ("D4", "U2", "ann.adm", None),   # NULL-flag link added again
    ("D5", "U4", "bob", False),                                  # sibling without user id
    ("D6", "U5", "cat", False),                                  # NULL principal
    ("D7", "U9", "ghost", False),                                # no account
    ("D8", "U1", "ann", True), ("D8", "U2", "ann.adm", True), ("D8", "U3", "ann.svc", True),
    ("D9", "U1", "ann", True), ("D9", "U2", "ann.adm", None),    # NULL flag under a flagged one
]

EXPECTED = {
    ("D1", "U2", "ann.adm", "associate"), ("D1", "U3", "ann.svc", "associate"),
    ("D4", "U2", "ann.adm", "associate"), ("D4", "U3", "ann.svc", "associate"),
    ("D2", "U2", "ann.adm", "disassociate"), ("D2", "U3", "ann.svc", "disassociate"),
    ("D9", "U2", "ann.adm", "disassociate"), ("D9", "U3", "ann.svc", "disassociate"),
}


def _tables(spark):
    return (spark.createDataFrame(LINKS, schemas.LINKS),
            spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS))


def test_plan_hand_case(spark):
    links, accounts = _tables(spark)
    got = {tuple(r) for r in reconcile.plan_link_changes(links, accounts).collect()}
    assert got == EXPECTED


def test_rejects_hand_case(spark):
    links, accounts = _tables(spark)
    got = {tuple(r) for r in reconcile.plan_rejects(links, accounts).collect()}
    assert got == {
        ("D3", "ann", "U1", "null_flag"), ("D3", "ann.adm", "U2", "null_flag"),
        ("D3", "ann.svc", "U3", "null_flag"), ("D5", "dan", None, "null_user_id"),
    }


def test_plan_equals_plain_chain(spark):
    """The eager-aggregation plan equals attach, expand, group, subtract, route."""
    links, accounts = _tables(spark)
    grouped = reconcile.group_max_flag(
        reconcile.expand_to_siblings(reconcile.attach_principal(links, accounts), accounts))
    plain = reconcile.route_changes(reconcile.except_stored_links(grouped, links))
    assert {tuple(r) for r in plain.collect()} == EXPECTED
    two_arms = reconcile.except_links_with_flag(
        reconcile.except_links_with_flag(grouped, links, 0), links, 1)
    assert {tuple(r) for r in reconcile.route_changes(two_arms).collect()} == EXPECTED


def test_order_changes_numbers_in_sending_order(spark):
    links, accounts = _tables(spark)
    ordered = reconcile.order_changes(reconcile.plan_link_changes(links, accounts))
    rows = [tuple(r) for r in ordered.orderBy("seq").collect()]
    assert [r[4] for r in rows] == list(range(1, 9))
    assert [(r[0], r[1]) for r in rows] == [
        ("D1", "U2"), ("D4", "U2"), ("D1", "U3"), ("D4", "U3"),
        ("D2", "U2"), ("D9", "U2"), ("D2", "U3"), ("D9", "U3")]


def test_applying_additions_leaves_none_to_plan(spark):
    links, accounts = _tables(spark)
    plan = reconcile.plan_link_changes(links, accounts)
    added = (plan.where(F.col("action") == "associate")
             .select("device_id", "user_id", "username", F.lit(False).alias("flag")))
    after = reconcile.plan_link_changes(links.unionByName(added), accounts)
    assert after.where(F.col("action") == "associate").count() == 0


def test_lenient_matching_folds_case_and_trailing_blanks(spark):
    links = spark.createDataFrame([("D1", "U1", "Ann ", False)], schemas.LINKS)
    accounts = spark.createDataFrame(
        [("ann", "U1", "P1"), ("ann.adm", "U2", "P1")], schemas.ACCOUNTS)
    assert reconcile.plan_link_changes(links, accounts).count() == 0
    got = {tuple(r) for r in reconcile.plan_link_changes(links, accounts, lenient=True).collect()}
    # the stored "Ann " link already satisfies "ann" once folded, so only the sibling is added
    assert got == {("D1", "U2", "ann.adm", "associate")}


def test_hot_username_split_gives_same_rows(spark):
    """A username holding most link rows is joined map-side with the same result."""
    rows = [(f"D{i}", "K1", "kiosk", i % 3 == 0) for i in range(300)]
    rows += [(f"D{i}", "U1", "ann", False) for i in range(5)]
    links = spark.createDataFrame(rows, schemas.LINKS)
    accounts = spark.createDataFrame(
        [("kiosk", "K1", "PK"), ("kiosk.adm", "K2", "PK"), ("ann", "U1", "P1")],
        schemas.ACCOUNTS)
    owners = accounts.drop("user_id")
    split = skew.join_splitting_hot_keys(links, owners, ["username"], share=0.5, min_rows=10)
    plain = links.join(owners, "username")
    assert sorted(map(tuple, split.collect())) == sorted(map(tuple, plain.collect()))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_key_with_many_rows_on_both_sides_is_spread_over_tasks(spark, how):
    names = spark.range(900).select(F.col("id").alias("device"), F.lit("hot").alias("k"))
    names = names.unionByName(spark.createDataFrame([(-1, "alone"), (-1, "alone")], "device long, k string"))
    others = spark.range(700).select(F.col("id").alias("account"), F.lit("hot").alias("k"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = skew.grid_join(names, others, ["k"], how, rows_per_block=20)
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        assert sum(tasks) == 900 * 700 + (2 if how == "left" else 0)
        assert joined.distinct().count() == 900 * 700 + (1 if how == "left" else 0)
        assert max(tasks) < 2 * sum(tasks) / len(tasks)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_stored_link_satisfies_with_each_of_its_flags(spark):
    links = spark.createDataFrame([("D1", "U1", "ann", False), ("D1", "U2", "ann.adm", True), ("D1", "U2", "ann.adm", None),
                                   ("D1", "U3", "ann.svc", True), ("D1", "U3", "ann.svc", False)], schemas.LINKS)
    accounts = spark.createDataFrame(ACCOUNTS, schemas.ACCOUNTS)
    for lenient in (False, True):
        plan = reconcile.plan_link_changes(links, accounts, lenient)
        assert [tuple(r) for r in plan.collect()] == [("D1", "U1", "ann", "disassociate")]


def test_candidates_are_not_shuffled_again_to_meet_the_stored_links(spark):
    links, accounts = _tables(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = reconcile.plan_link_changes(links, accounts)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    shuffles = re.findall(r"hashpartitioning\(device_id#\d+, username#\d+, user_id#\d+, ([^)]*)\)", plan)
    assert len(shuffles) == 2 and not any("g#" in s for s in shuffles)
