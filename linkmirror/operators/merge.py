"""Set-based merges of a stored table with a source snapshot.

``MERGE`` is expressed as joins so that it runs on any table format:

* update (``when matched then update``): left join, source value wins even
  when NULL or equal;
* insert (``when not matched by target``): source anti-join target;
* prune (``when not matched by source then delete``): target semi-join source;
* delete by keys: target anti-join keys.

:func:`sync_merge` does all three in one full outer join on the keys and
labels each row ``insert``, ``update``, ``unchanged``, ``delete`` or
``quarantined``; the new table is every row not labelled ``delete``.  Key
equality is plain ``=``, so a NULL key never matches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
DELETE = "delete"
QUARANTINED = "quarantined"


class SourceKeyError(RuntimeError):
    """Raised when a merge source holds a NULL key or one key with two different rows."""


class EmptySourceError(RuntimeError):
    """Raised when a merge would delete every stored row because the source is empty."""


def check_source_keys(source: DataFrame, keys: Sequence[str], label: str = "source") -> None:
    """Raise :class:`SourceKeyError` on a NULL key part or a key held by two distinct rows.

    Exact repeats of one row are allowed (they are de-duplicated before the
    merge); two different rows for one key would make the result depend on
    row order.
    """
    any_null = F.col(keys[0]).isNull()
    for k in keys[1:]:
        any_null = any_null | F.col(k).isNull()
    null_key = source.where(any_null).limit(1).collect()
    if null_key:
        raise SourceKeyError(f"{label} has a row with a NULL key: {null_key[0].asDict()}")
    dup = (source.distinct().groupBy(*keys).count().where(F.col("count") > 1)
           .limit(1).collect())
    if dup:
        raise SourceKeyError(
            f"{label} holds key {[dup[0][k] for k in keys]} with different values")


def guard_unique(df: DataFrame, keys: Sequence[str], label: str = "source",
                 allow_repeats: bool = True) -> DataFrame:
    """One row per key, failing the job on a NULL key part or a key with different rows.

    Unlike :func:`check_source_keys` this adds no separate pass: the check is
    an expression (``raise_error``) in the same plan, evaluated as the rows
    are produced.  With ``allow_repeats=False`` even exact repeats of a key
    fail.  The grouping combines map-side, so a repeated key costs no more
    than any other.
    """
    cols = [c for c in df.columns if c not in keys]
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.struct(*cols)).alias("_lo"), F.max(F.struct(*cols)).alias("_hi"))
    any_null = F.col(keys[0]).isNull()
    for k in keys[1:]:
        any_null = any_null | F.col(k).isNull()
    key_text = F.concat_ws(", ", *[F.coalesce(F.col(k).cast("string"), F.lit("NULL"))
                                   for k in keys])
    clash = ~F.col("_lo").eqNullSafe(F.col("_hi"))
    if not allow_repeats:
        clash = clash | (F.col("_rows") > 1)
    first = (F.when(any_null, F.raise_error(F.concat(F.lit(f"{label} has a NULL key: "), key_text)))
             .when(clash, F.raise_error(F.concat(F.lit(f"{label} holds key ("), key_text,
                                                 F.lit(") more than once"))))
             .otherwise(F.col(keys[0])))
    # A generator, unlike a plain column, is evaluated even when only the rows are counted.
    return grouped.select(F.explode(F.array(first)).alias(keys[0]), *keys[1:],
                          *[F.col(f"_lo.{c}").alias(c) for c in cols])


def merge_update(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of matched target rows with the source values, NULLs included."""
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in columns],
                        F.lit(True).alias("_matched"))
    joined = target.join(src, list(keys), "left")
    out = [
        F.when(F.col("_matched"), F.col(f"_src_{c}")).otherwise(F.col(c)).alias(c)
        if c in columns else F.col(c)
        for c in target.columns
    ]
    return joined.select(*out)


def merge_insert(target: DataFrame, source: DataFrame, keys: Sequence[str],
                 defaults: Mapping[str, Any] | None = None) -> DataFrame:
    """Append source rows whose key the target lacks; missing columns take ``defaults``."""
    defaults = dict(defaults or {})
    new = source.join(target.select(*keys), list(keys), "left_anti")
    cols = []
    for f in target.schema.fields:
        if f.name in new.columns:
            cols.append(F.col(f.name).cast(f.dataType))
        else:
            cols.append(F.lit(defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return target.unionByName(new.select(*cols))


def merge_prune(target: DataFrame, source_keys: DataFrame, keys: Sequence[str],
                allow_empty: bool = False) -> DataFrame:
    """Keep the target rows whose key the source still lists.

    An empty source would delete everything; that raises unless ``allow_empty``.
    """
    if not allow_empty and source_keys.limit(1).count() == 0:
        raise EmptySourceError("the source is empty; pass allow_empty=True to delete every row")
    return target.join(source_keys.select(*keys), list(keys), "left_semi")


def delete_by_keys(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove every target row whose key appears in ``keys_df`` (NULL parts never match)."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def _differs(a: Column, b: Column) -> Column:
    return ~a.eqNullSafe(b)


def sync_merge(target: DataFrame, source: DataFrame, keys: Sequence[str],
               compare_columns: Sequence[str], update_columns: Sequence[str],
               defaults: Mapping[str, Any] | None = None,
               quarantine: DataFrame | None = None) -> DataFrame:
    """Label every stored row and every new source key, and carry the row as it ends up.

    ``source`` must hold each key once (see :func:`check_source_keys`).
    ``quarantine`` lists key values (on a subset of ``keys``) whose stored
    rows must be left exactly as they are.  The result has the target's
    columns plus ``action``; repeated stored rows stay repeated.
    """
    defaults = dict(defaults or {})
    src_cols = [c for c in source.columns if c not in keys]
    src = source.select(*keys, *[F.col(c).alias(f"_src_{c}") for c in src_cols],
                        F.lit(True).alias("_in_src"))
    tgt = target.withColumn("_in_tgt", F.lit(True))
    if quarantine is not None:
        qkeys = list(quarantine.columns)
        marks = quarantine.distinct().withColumn("_quarantined", F.lit(True))
        tgt = tgt.join(marks, qkeys, "left")
    else:
        tgt = tgt.withColumn("_quarantined", F.lit(None).cast("boolean"))
    joined = tgt.join(src, list(keys), "full_outer")
    in_tgt = F.coalesce(F.col("_in_tgt"), F.lit(False))
    in_src = F.coalesce(F.col("_in_src"), F.lit(False))
    changed = F.lit(False)
    for c in compare_columns:
        changed = changed | _differs(F.col(c), F.col(f"_src_{c}"))
    action = (
        F.when(in_tgt & F.coalesce(F.col("_quarantined"), F.lit(False)), F.lit(QUARANTINED))
        .when(in_tgt & ~in_src, F.lit(DELETE))
        .when(in_tgt & changed, F.lit(UPDATE))
        .when(in_tgt, F.lit(UNCHANGED))
        .otherwise(F.lit(INSERT))
    )
    joined = joined.withColumn("action", action)
    out = []
    for f in target.schema.fields:
        c = f.name
        if c in keys:
            out.append(F.col(c))
            continue
        if c in src_cols:
            inserted = F.col(f"_src_{c}")
        else:
            inserted = F.lit(defaults.get(c)).cast(f.dataType)
        updated = F.col(f"_src_{c}") if c in update_columns and c in src_cols else F.col(c)
        out.append(
            F.when(F.col("action") == INSERT, inserted)
            .when(F.col("action") == UPDATE, updated)
            .when((F.col("action") == UNCHANGED) & F.lit(c in update_columns and c in src_cols),
                  F.col(f"_src_{c}") if c in src_cols else F.col(c))
            .otherwise(F.col(c)).cast(f.dataType).alias(c))
    return joined.select(*out, "action")


def merged_table(labelled: DataFrame) -> DataFrame:
    """The new table: every labelled row except deletions, without the label."""
    return labelled.where(F.col("action") != DELETE).drop("action")


# Reference SQL (DuckDB dialect): stored links without the archived keys.
PURGE_ARCHIVED_LINKS_SQL = """
SELECT l.* FROM links l
WHERE NOT EXISTS (SELECT 1 FROM link_archive a
                  WHERE a.device_id = l.device_id AND a.user_id = l.user_id)
"""
