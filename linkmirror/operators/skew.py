"""Join helpers that keep hot keys and small sides in check.

Two rules apply throughout the library:

* a side is broadcast only after its row count has been measured and found
  under a limit; above the limit the ordinary shuffle join is used;
* a key that holds a large share of one side (the shared kiosk account, one
  snapshot's pages) must not land in one task: such keys are split off and
  joined map-side against the few rows of the other side that carry them, or,
  where those are many as well, both sides are cut into blocks that meet in a
  grid of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkmirror.sources.tables import materialize

# Row limit under which a measured side is broadcast.
BROADCAST_ROWS = 100_000
# Rows of one key and side that meet in one cell of a grid join.
GRID_ROWS = 10_000
# A key holding at least this share of the rows of the big side is hot.
HOT_SHARE = 0.01
# Below this many rows per key no split is worth its extra pass.
HOT_MIN_ROWS = 100_000


def hot_keys(df: DataFrame, keys: Sequence[str], share: float | None = None,
             min_rows: int | None = None) -> DataFrame:
    """Keys of ``df`` holding at least ``share`` of its rows (and ``min_rows``), cached.

    There can be at most ``1 / share`` of them, so the result is small by
    construction.  Counting is a partial aggregation: each task combines its
    own rows before the shuffle.  Pass only the key columns of a stored
    table, so the columnar scan reads nothing else.
    """
    share = HOT_SHARE if share is None else share
    min_rows = HOT_MIN_ROWS if min_rows is None else min_rows
    keyed = df.select(*keys)
    total = keyed.count()
    threshold = max(min_rows, int(total * share))
    return materialize(keyed.groupBy(*keys).count().where(F.col("count") >= threshold)
                       .select(*keys))


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, keys: Sequence[str],
                            how: str = "inner", share: float | None = None,
                            min_rows: int | None = None,
                            max_broadcast_rows: int = BROADCAST_ROWS,
                            hot: DataFrame | None = None) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys`` without sending a hot key to one task.

    Rows of ``big`` whose key is hot are joined map-side against a broadcast
    copy of the ``small`` rows carrying those keys; the rest take the normal
    shuffle join.  The union is the same as ``big.join(small, keys, how)`` for
    ``inner`` and ``left`` joins.  If the small rows of the hot keys are
    themselves too many to broadcast, they go through :func:`grid_join`.  ``hot`` may pass hot
    keys measured once on a stored table, so several joins share one count.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(big, keys, share, min_rows)
    if hot.limit(1).count() == 0:
        return big.join(small, list(keys), how)
    hot_b = F.broadcast(hot)
    small_hot = small.join(hot_b, list(keys), "left_semi")
    cold = big.join(hot_b, list(keys), "left_anti").join(small, list(keys), how)
    warm = big.join(hot_b, list(keys), "left_semi")
    if small_hot.limit(max_broadcast_rows + 1).count() > max_broadcast_rows:
        return cold.unionByName(grid_join(warm, small_hot, keys, how))
    return cold.unionByName(warm.join(F.broadcast(small_hot), list(keys), how))


def grid_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner",
              rows_per_block: int = GRID_ROWS) -> DataFrame:
    """Equi-join of few keys with many rows on both sides, as ``left.join(right, keys, how)``.

    The rows of a key are cut into blocks of about ``rows_per_block`` by their
    hash.  Each left block meets each right block in a cell of its own, so a
    cell makes at most the square of that many rows, and a row is copied once
    per block of the other side, which is far less than the join itself makes.
    A left join cuts the left side only, so that a row can tell that it has no match.
    ``keys`` must hold few distinct values, as :func:`hot_keys` finds them.
    """
    def blocks(side: DataFrame, name: str) -> DataFrame:
        return side.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / rows_per_block).alias(name))

    grid = blocks(left, "_lefts").join(blocks(right, "_rights"), list(keys), "left")
    grid = F.broadcast(materialize(grid.withColumn(
        "_rights", F.coalesce("_rights", F.lit(1)) if how == "inner" else F.lit(1).cast("long"))))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row with its own block, once for every block of the other side."""
        return (side.join(grid, list(keys))
                .withColumns({f"{own}_block": F.pmod(F.xxhash64(*side.columns), f"{own}s"),
                              f"{other}_block": F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1))})
                .drop("_lefts", "_rights"))

    cell = ["_left_block", "_right_block"]
    return (dealt(left, "_left", "_right").join(dealt(right, "_right", "_left"), [*keys, *cell], how)
            .drop(*cell))
