"""Stored tables in buckets by key, whose versions share the buckets that did not change.

Each bucket of a table is a folder of its own, and a version of the table is
the list of its buckets' folders.  A merge writes new folders for the buckets
it touches and a new list; all other buckets stay where they are, and earlier
versions stay readable.

For a merge, :func:`opened` presents the folders to Spark as one table that is
partitioned and bucketed by bucket number.  Two tables with the same keys and
number of buckets are then joined where they lie, without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkmirror.sources.tables import write_table

BUCKET = "_bucket"
ROWS_PER_BUCKET = 1_000_000
LEAST_BUCKETS = 8


@dataclass(frozen=True)
class BucketedTable:
    """A version of a stored table: the folder of each bucket, or None for an empty one."""

    schema: StructType
    keys: tuple[str, ...]
    folders: tuple[str | None, ...]

    def bucket(self) -> Column:
        """The bucket of a row with the key columns."""
        return bucket_of(self.keys, len(self.folders))

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows, in no particular layout."""
        folders = [f for f in self.folders if f]
        return spark.read.schema(self.schema).parquet(*folders) if folders else spark.createDataFrame([], self.schema)

    def with_buckets(self, touched: Collection[int], other: BucketedTable) -> BucketedTable:
        """This version with the ``touched`` buckets taken from ``other``."""
        return replace(self, folders=tuple(other.folders[i] if i in touched else f
                                           for i, f in enumerate(self.folders)))


def bucket_of(keys: Sequence[str], buckets: int) -> Column:
    """Spark's own bucket number, so that a task of a hash partitioning holds exactly one bucket."""
    return F.pmod(F.hash(*keys), F.lit(buckets))


def fitting_buckets(df: DataFrame) -> int:
    """Number of buckets for a table of the size of ``df``."""
    return max(LEAST_BUCKETS, df.count() // ROWS_PER_BUCKET)


def write_buckets(df: DataFrame, keys: Sequence[str], buckets: int, folder: str,
                  dealt: bool = False) -> BucketedTable:
    """Write ``df`` in buckets below ``folder``, replacing what an interrupted run left there.

    ``dealt`` tells that the rows come from a merge of opened tables and lie in their buckets already.
    """
    spark, name = df.sparkSession, f"buckets_{uuid.uuid4().hex}"
    rows = df if dealt else df.repartition(buckets, *keys)
    try:
        (rows.withColumn(BUCKET, bucket_of(keys, buckets)).write.partitionBy(BUCKET)
         .bucketBy(buckets, *keys).sortBy(*keys).option("path", folder).mode("overwrite").saveAsTable(name))
        filled = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")  # the catalog entry only: the files lie outside the warehouse
    return BucketedTable(df.schema, tuple(keys), tuple(
        f"{folder}/{BUCKET}={i}" if i in filled else None for i in range(buckets)))


@contextmanager
def opened(spark: SparkSession, table: BucketedTable, only: Collection[int] | None = None) -> Iterator[DataFrame]:
    """The rows of all or ``only`` some buckets, as a frame that Spark knows to be bucketed.

    The frame is valid inside the ``with`` block.
    """
    name, buckets, keys = f"buckets_{uuid.uuid4().hex}", len(table.folders), ", ".join(f"`{k}`" for k in table.keys)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table.schema)
    used = [(i, f) for i, f in enumerate(table.folders) if f and (only is None or i in only)]

    def quoted(path: str) -> str:
        return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"

    top = next((f.rsplit("/", 1)[0] for f in table.folders if f), None)
    if top is None:
        yield spark.createDataFrame([], table.schema)
        return
    try:
        spark.sql(f"CREATE TABLE {name} ({columns}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) "
                  f"CLUSTERED BY ({keys}) SORTED BY ({keys}) INTO {buckets} BUCKETS LOCATION {quoted(top)}")
        if used:
            spark.sql(f"ALTER TABLE {name} ADD " + " ".join(
                f"PARTITION ({BUCKET}={i}) LOCATION {quoted(f)}" for i, f in used))
        yield spark.table(name).drop(BUCKET)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def save_version(spark: SparkSession, table: BucketedTable, path: str) -> None:
    """Write down where the buckets of this version are: one small row per bucket."""
    write_table(spark.createDataFrame(list(enumerate(table.folders)), "bucket int, folder string").coalesce(1),
                path, mode="overwrite")


def load_version(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> BucketedTable:
    rows = spark.read.schema("bucket int, folder string").parquet(path).orderBy("bucket").collect()
    return BucketedTable(schema, tuple(keys), tuple(r["folder"] for r in rows))
