"""Properties of the labelled merge, checked against a plain Python merge on random tables."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from linkmirror import schemas
from linkmirror.operators import merge

KEY = ["device_id", "user_id"]
DEVICES = st.sampled_from(["D1", "D2", "D3"])
USERS = st.sampled_from(["U1", "U2"])
NAMES = st.sampled_from(["ann", "Ann", "bob", None])
FLAGS = st.sampled_from([True, False, None])

stored_rows = st.lists(st.tuples(DEVICES, USERS, NAMES, FLAGS), max_size=8)
source_rows = st.dictionaries(st.tuples(DEVICES, USERS), NAMES, max_size=6)
quarantined = st.sets(DEVICES, max_size=1)


def _python_merge(stored, source, held):
    """The merge rules written out row by row."""
    out, labels = [], []
    for device, user, name, flag in stored:
        if device in held:
            labels.append(("quarantined", device, user))
            out.append((device, user, name, flag))
        elif (device, user) not in source:
            labels.append(("delete", device, user))
        elif source[(device, user)] != name:
            labels.append(("update", device, user))
            out.append((device, user, source[(device, user)], flag))
        else:
            labels.append(("unchanged", device, user))
            out.append((device, user, name, flag))
    stored_keys = {(d, u) for d, u, _, _ in stored}
    for (device, user), name in source.items():
        if (device, user) not in stored_keys:
            labels.append(("insert", device, user))
            out.append((device, user, name, False))
    return Counter(out), Counter(labels)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored=stored_rows, source=source_rows, held=quarantined)
def test_sync_merge_matches_python(spark, stored, source, held):
    target = spark.createDataFrame(stored, schemas.LINKS)
    src = spark.createDataFrame([(d, u, n) for (d, u), n in source.items()],
                                "device_id string, user_id string, username string")
    hold = spark.createDataFrame([(d,) for d in held], "device_id string")
    labelled = merge.sync_merge(target, src, KEY, ["username"], ["username"],
                                defaults={"flag": False}, quarantine=hold).cache()
    want_rows, want_labels = _python_merge(stored, source, held)
    got_rows = Counter(tuple(r) for r in merge.merged_table(labelled).collect())
    got_labels = Counter((r["action"], r["device_id"], r["user_id"]) for r in labelled.collect())
    assert got_rows == want_rows
    assert got_labels == want_labels
    labelled.unpersist()
