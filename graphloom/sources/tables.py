"""Reading the stored tables and cutting lineage between iterations."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table, ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and scratch tables.

    It must be reachable from every executor (HDFS, object store or a shared
    mount), because saved rounds have to survive the loss of an executor.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not configured and sc.master.startswith("local"):
            # A single-JVM session has no executors to lose, so a private folder
            # is as good as a shared one there.
            configured = tempfile.mkdtemp(prefix="graphloom-checkpoints-")
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        sc.setCheckpointDir(configured)
        found = sc.getCheckpointDir()
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder for a table this run writes."""
    return f"{checkpoint_dir(spark).rstrip('/')}/graphloom-{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration's table with a reliable checkpoint.

    The data is written to the shared checkpoint folder, so a lost executor does
    not force the whole iteration history to be recomputed.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, used to co-partition loop tables."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize_by(df: DataFrame, key: str) -> DataFrame:
    """Checkpoint ``df`` hash-partitioned on ``key``.

    The saved table keeps that partitioning, so a later join or grouping on the
    same key with the same partition count needs no shuffle of this side; loops
    that reuse the table every round shuffle only what changes.

    Adaptive execution re-plans the write and then reports its partitioning as
    unknown, so it is paused for this one write and restored right after.
    """
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(df.repartition(shuffle_partitions(spark), key))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)
