"""Readers and writers: fixed-schema Parquet reads and JDBC round trips.

The JDBC tests use Derby's embedded in-memory database, which lives inside
the test's own JVM and opens no port.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkmirror import schemas
from linkmirror.sources import tables
from tests.conftest import data_dir
from tests.helpers import rows_of

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_fixed_schema_read(spark):
    links = tables.read_table(spark, data_dir("sf0.001"), "links")
    assert links.schema == schemas.LINKS


def test_jdbc_round_trip_keeps_rows_and_types(spark):
    url = "jdbc:derby:memory:linkmirror_links;create=true"
    links = tables.read_table(spark, data_dir("odd"), "links")
    archive = tables.read_table(spark, data_dir("odd"), "link_archive")
    tables.write_jdbc(links, url, "links", mode="overwrite", batch_size=500, properties=DERBY)
    tables.write_jdbc(archive, url, "link_archive", mode="overwrite", properties=DERBY)
    back = tables.read_jdbc(spark, url, "links", schemas.LINKS, properties=DERBY)
    assert back.schema == schemas.LINKS and rows_of(back) == rows_of(links)
    archived = tables.read_jdbc(spark, url, "link_archive", schemas.LINK_ARCHIVE,
                                properties=DERBY)
    assert archived.schema == schemas.LINK_ARCHIVE and rows_of(archived) == rows_of(archive)


def test_partitioned_jdbc_read(spark):
    url = "jdbc:derby:memory:linkmirror_log;create=true"
    log = tables.read_table(spark, data_dir("sf0.01"), "send_log")
    tables.write_jdbc(log, url, "send_log", mode="overwrite", properties=DERBY)
    bounds = log.agg(F.min("call_id"), F.max("call_id")).first()
    back = tables.read_jdbc(spark, url, "send_log", schemas.SEND_LOG, partition_column="call_id",
                            lower_bound=bounds[0], upper_bound=bounds[1], partitions=4,
                            properties=DERBY)
    assert back.rdd.getNumPartitions() == 4
    assert rows_of(back) == rows_of(log)


def test_write_table_refuses_an_existing_folder(spark, scratch):
    links = tables.read_table(spark, data_dir("sf0.001"), "links")
    tables.write_table(links, f"{scratch}/links")
    with pytest.raises(Exception):
        tables.write_table(links, f"{scratch}/links")
