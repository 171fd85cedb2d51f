"""Readers and writers for the stored tables.

Readers bind the fixed schemas in :mod:`linkmirror.schemas`.  Writers never
overwrite a path that might be read in the same plan: every new version of a
table goes to a fresh folder under the run's workspace, and the caller gets
the written table back, read from storage.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkmirror import schemas

CHECKPOINT_CONF = "spark.checkpoint.dir"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` with its fixed schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


WAREHOUSE_CONF = "spark.sql.warehouse.dir"


def workspace_root(spark: SparkSession) -> str:
    """The shared folder job outputs and checkpoints live below.

    That is the folder the cluster names in ``spark.checkpoint.dir``; a
    session without one uses a folder inside its table warehouse
    (``spark.sql.warehouse.dir``), which is shared storage as well.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get(WAREHOUSE_CONF, None)
        if not warehouse:
            raise RuntimeError(
                f"neither {CHECKPOINT_CONF} nor {WAREHOUSE_CONF} is set; "
                "jobs need a shared folder for their outputs")
        root = f"{warehouse.rstrip('/')}/_linkmirror"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the workspace when it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{workspace_root(spark)}/checkpoints")


def materialize(df: DataFrame) -> DataFrame:
    """Compute a small derived table once and cut its lineage.

    The rows are written to the session's checkpoint folder, so they survive
    the loss of an executor, and a later read of the same (possibly grown)
    source builds a fresh plan instead of hitting a stale cached one.  The
    rows are held while the checkpoint is written, so they are computed once.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = held.checkpoint(eager=True)
    held.unpersist()
    return out


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on whatever file system Spark resolves it to."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used: ``<workspace>/linkmirror/<job>/<time>-<id>``."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{workspace_root(spark)}/linkmirror/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself made in this run, and nothing else."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)


def move_files(spark: SparkSession, source: str, target: str, prefix: str) -> None:
    """Move the data files that Spark wrote to ``source`` into ``target``, with ``prefix`` before their names."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(source).getFileSystem(spark._jsc.hadoopConfiguration())
    for status in store.listStatus(path(source)):
        name = status.getPath().getName()
        if name.startswith("part-") and not store.rename(status.getPath(), path(f"{target}/{prefix}{name}")):
            raise OSError(f"could not move {source}/{name} to {target}")


def write_table(df: DataFrame, path: str, schema: StructType | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return it read back from there."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(schema or df.schema).parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_jdbc(spark: SparkSession, url: str, table: str, schema: StructType,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, partitions: int | None = None,
              properties: dict[str, str] | None = None) -> DataFrame:
    """Read a stored table over JDBC and bind it to ``schema`` by column name.

    With ``partition_column`` and its bounds the read is split into
    ``partitions`` parallel range queries instead of one connection.
    Timestamps without a zone are read as TIMESTAMP_NTZ.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("preferTimestampNTZ", "true"))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(partitions or 1)))
    df = reader.load()
    by_name = {c.lower(): c for c in df.columns}
    return df.select(*[df[by_name[f.name.lower()]].cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
               batch_size: int = 10_000, properties: dict[str, str] | None = None) -> None:
    """Write ``df`` to a JDBC table in batches of ``batch_size`` rows per round trip."""
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode(mode).save()
