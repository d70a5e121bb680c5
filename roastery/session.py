"""Session helpers: a sensible local session and the shared checkpoint folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app_name: str = "roastery", cores: int = 8) -> SparkSession:
    """A local session with adaptive execution, UTC time and the UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that reliable checkpoints and scratch tables go to.

    The cluster names it in ``spark.checkpoint.dir`` (or through
    ``SparkContext.setCheckpointDir``).  Nothing here invents a local folder:
    without a configured folder the job cannot survive executor loss, so it
    stops with a clear message instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
        "(for example on HDFS or an object store) before running this job."
    )


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder under the checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/roastery-{purpose}-{uuid.uuid4().hex}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


# Bytes of compressed files for each share of a join: rows of ids take many times the room once they are sorted.
SHARE_BYTES = 4 << 20


def shares(*tables: DataFrame) -> int:
    """Into how many shares to deal out rows of these tables for a join: at least as many as the session sets.

    The number grows with the files that the tables are read from, so that a
    task holds no more rows of a larger table.  Tables that are not read from files,
    whose size Spark does not know, add nothing.
    """
    read = 0
    for df in tables:
        leaves = df._jdf.queryExecution().analyzed().collectLeaves()
        sizes = [int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())]
        read += sum(size for size in sizes if size < 1 << 62)
    return max(shuffle_partitions(tables[0].sparkSession), -(-read // SHARE_BYTES))


@contextmanager
def shuffles_cleaned(spark: SparkSession) -> Iterator[None]:
    """Within it a write's shuffle files go as soon as the write ends.

    By default they stay on the executors' disks until the driver happens to
    collect its garbage, so a job that stores many tables piles them all up.
    """
    before = spark.conf.get(CLEAN_SHUFFLES, None)
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEAN_SHUFFLES)
        else:
            spark.conf.set(CLEAN_SHUFFLES, before)


def pinned(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` as stored in a fresh scratch folder: worked out once, and of a size that the optimizer can see."""
    spark, path = df.sparkSession, scratch_path(df.sparkSession, purpose)
    with shuffles_cleaned(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
