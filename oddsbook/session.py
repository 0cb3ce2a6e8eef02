"""Spark session settings and shared folders."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

COMPRESSION = "zstd"  # of stored tables: most of their text is hex digits, which it writes in half the room


def build_session(master: str | None = None, app_name: str = "oddsbook",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings the jobs assume.

    Times are UTC instants, so the session zone is pinned to UTC. AQE is on so
    that joins against tables whose size depends on the data (tokens, blocks,
    markets) become broadcast joins only when their measured size is small, and
    so that the hot token and the hot traders split into several tasks.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session zone to UTC; every timestamp in the data is a UTC instant."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    A cluster names it in ``spark.checkpoint.dir``; only when that is unset (a
    local run or a test) is a fresh folder made here.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir() or configured
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    local = tempfile.mkdtemp(prefix="oddsbook-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir() or local


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, in any store that Spark reads."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh path under the shared checkpoint folder for a staged table."""
    base = checkpoint_dir(spark)
    return os.path.join(base, "staged", f"{name}-{uuid.uuid4().hex[:16]}")


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    Later plans read the stored copy -- with column pruning and filter pushdown --
    instead of re-deriving it, and a lost executor recomputes from the copy.
    """
    path = staging_path(spark, name)
    df.write.option("compression", COMPRESSION).parquet(path)
    # The schema is known, so the read skips inferring it from the file footers.
    return spark.read.schema(df.schema).parquet(path)


def fingerprint(spark: SparkSession, paths) -> str:
    """A change marker for input tables: size and modification time of every file, also inside partition folders.

    Each level of folders is one listing whose text comes back whole, so the
    driver makes a few calls per table however many files it has.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    marks = []
    for p in paths:
        fs = jvm.org.apache.hadoop.fs.Path(p).getFileSystem(conf)
        for level in ("", "/*", "/*/*", "/*/*/*"):
            found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(p + level))
            if not found:
                break
            listing = jvm.org.apache.commons.lang3.ArrayUtils.toString(found)
            marks.append(re.sub(r"access_time=\d+", "", listing))  # reading a file changes nothing
    return hashlib.sha256("".join(marks).encode()).hexdigest()
