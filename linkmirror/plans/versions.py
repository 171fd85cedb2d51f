"""Mirror a staged run into bucketed tables, writing only the buckets that change.

The run's rows are dealt into the buckets of the stored tables once.  Stored
rows are then compared where they lie: they are read, but neither shuffled nor
written again unless their bucket has a change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.operators import merge
from linkmirror.plans import mirror
from linkmirror.sources.buckets import (BucketedTable, fitting_buckets, load_version, opened, save_version,
                                        write_buckets)
from linkmirror.sources.tables import write_table


@dataclass(frozen=True)
class StoredTables:
    """One version of both stored tables."""

    devices: BucketedTable
    links: BucketedTable


def store_tables(devices: DataFrame, links: DataFrame, folder: str) -> StoredTables:
    """Deal both tables into buckets below ``folder``: the first version."""
    tables = StoredTables(
        write_buckets(devices.select(*schemas.DEVICES.fieldNames()), mirror.DEVICE_KEY, fitting_buckets(devices),
                      f"{folder}/devices"),
        write_buckets(links.select(*schemas.LINKS.fieldNames()), mirror.LINK_KEY, fitting_buckets(links),
                      f"{folder}/links"))
    save(devices.sparkSession, tables, folder)
    return tables


def save(spark: SparkSession, tables: StoredTables, folder: str) -> None:
    save_version(spark, tables.devices, f"{folder}/device_buckets")
    save_version(spark, tables.links, f"{folder}/link_buckets")


def load(spark: SparkSession, folder: str) -> StoredTables:
    """The version that was saved in ``folder``."""
    return StoredTables(
        load_version(spark, f"{folder}/device_buckets", schemas.DEVICES, mirror.DEVICE_KEY),
        load_version(spark, f"{folder}/link_buckets", schemas.LINKS, mirror.LINK_KEY))


def _merged(spark: SparkSession, stored: BucketedTable, listed: DataFrame,
            label: Callable[[DataFrame, DataFrame], DataFrame], folder: str) -> BucketedTable:
    """The next version of one table; its changed rows go to ``<folder>/changes``."""
    source = write_buckets(listed, stored.keys, len(stored.folders), f"{folder}/listed")
    with opened(spark, stored) as rows, opened(spark, source) as new:
        changes = write_table(label(rows, new).where(F.col("action") != merge.UNCHANGED),
                              f"{folder}/changes", mode="overwrite")
    touched = {r[0] for r in changes.where(F.col("action") != merge.QUARANTINED)
               .select(stored.bucket()).distinct().collect()}
    if not touched:
        return stored
    with opened(spark, stored, touched) as rows, opened(spark, source, touched) as new:
        written = write_buckets(merge.merged_table(label(rows, new)), stored.keys, len(stored.folders),
                                f"{folder}/buckets", dealt=True)
    return stored.with_buckets(touched, written)


def merge_snapshot(staged: mirror.StagedSnapshot, stored: StoredTables, folder: str) -> StoredTables:
    """Make the stored tables match a staged run; the new version is saved in ``folder``.

    Changed rows and those of quarantined devices are kept with their
    ``action`` in ``devices/changes`` and ``links/changes``.  Both new tables
    are checked before the version is saved, and until then nothing refers to
    the new buckets.  Quarantined devices are looked up without moving the
    links while Spark finds their list small enough to broadcast.
    """
    spark = staged.devices.sparkSession
    quarantine = mirror.quarantined_devices(staged)
    listed_links = staged.links.select("device_id", "user_id", "username").distinct()
    tables = StoredTables(
        _merged(spark, stored.devices, staged.devices,
                lambda rows, new: mirror.label_devices(rows, new, quarantine), f"{folder}/devices"),
        _merged(spark, stored.links, listed_links,
                lambda rows, new: mirror.label_links(rows, new, quarantine), f"{folder}/links"))
    with opened(spark, tables.devices) as devices, opened(spark, tables.links) as links:
        mirror.validate_tables(devices, links)
    save(spark, tables, folder)
    return tables
