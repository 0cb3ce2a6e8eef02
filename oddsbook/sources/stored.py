"""Tables that jobs keep between runs, under names that a later session finds.

Small tables that change by key are written whole: each version has a numbered
folder, and the last complete one counts. The price history grows by day. It is
partitioned by day, appended to, and only the days that hold expired rows are
written anew.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import COMPRESSION, path_exists, stage


def tables_dir(spark: SparkSession, *names: str) -> str:
    """A folder in the session's warehouse that depends on ``names`` alone."""
    key = hashlib.sha256("\n".join(names).encode()).hexdigest()[:16]
    return os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "oddsbook", key)


# ---- tables written whole -----------------------------------------------------------------------

def _last_version(spark: SparkSession, path: str) -> int:
    """The number of the last complete version, or -1."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(path, "version=*", "_SUCCESS"))
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    listing = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(found)
    return max(map(int, re.findall(r"version=(\d+)/_SUCCESS", listing)), default=-1)


def read_version(spark: SparkSession, path: str) -> DataFrame | None:
    """The current version of a table, or None before the first."""
    last = _last_version(spark, path)
    return None if last < 0 else spark.read.parquet(os.path.join(path, f"version={last}"))


def _content(table: DataFrame) -> tuple:
    """A fingerprint of a table's rows in any order."""
    return tuple(table.agg(F.count("*"), F.bit_xor(F.xxhash64(F.to_json(F.struct(*sorted(table.columns)))))).first())


def write_version(table: DataFrame, path: str) -> DataFrame:
    """Write the next version of a table and return it; equal rows leave the current version in place.

    Readers see the new version once it is complete, so a failed write changes
    nothing and is overwritten by the next one.
    """
    spark = table.sparkSession
    table = stage(spark, table, os.path.basename(path))
    last = _last_version(spark, path)
    current = read_version(spark, path)
    if current is not None and sorted(current.dtypes) == sorted(table.dtypes) and _content(current) == _content(table):
        return current
    table.write.mode("overwrite").parquet(os.path.join(path, f"version={last + 1}"))
    return read_version(spark, path)


# ---- price history by day -----------------------------------------------------------------------

DAY = "day"
TICK_KEY = ["tx_hash", "log_index"]
MAX_SENT_MARKETS = 1_000_000  # market ids that are sent to every task, about 100 bytes each


def read_history(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The stored ticks with their ``day``; filters on it skip whole folders, filters on ``ts`` skip parts of files."""
    schema = T.StructType([f for f in schema.fields if f.name != DAY]).add(DAY, T.DateType())
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _by_day(rows: DataFrame, by_time: bool) -> DataFrame:
    """The rows as they are written: sorted, so that the files' time ranges are narrow, and few tasks for each day.

    Rows that come in order of time already stay in their tasks. Of others, large
    days take several tasks, and small ones share a task.
    """
    return (rows if by_time else rows.hint("rebalance", DAY)).sortWithinPartitions(DAY, "ts")


def append_history(ticks: DataFrame, path: str, key: Sequence[str] = TICK_KEY, by_time: bool = False) -> None:
    """Add the rows whose ``key`` is not stored yet, each to the folder of its day by ``ts``. A repeated call adds nothing.

    ``by_time`` tells that ``ticks`` are read from a table stored in order of time.
    """
    spark = ticks.sparkSession
    fresh = ticks.withColumn(DAY, F.to_date("ts"))
    if path_exists(spark, path):
        days = [r[0] for r in fresh.select(DAY).distinct().collect()]
        known = read_history(spark, path, ticks.schema).where(F.col(DAY).isin(days)).select(DAY, *key)
        fresh, by_time = stage(spark, fresh.join(known, [DAY, *key], "left_anti"), "new-ticks"), False
    if not fresh.isEmpty():
        _by_day(fresh, by_time).write.option("compression", COMPRESSION).mode("append").partitionBy(DAY).parquet(path)


def marked_markets(markets: DataFrame) -> tuple[DataFrame, bool]:
    """(condition_id, resolved = true) of resolved markets, and whether they are few.

    Few are sent to every task, so that the ticks, far more, stay where they are.
    """
    marked = markets.select("condition_id", F.lit(True).alias("resolved")).distinct()
    few = marked.count() <= MAX_SENT_MARKETS
    return F.broadcast(marked) if few else marked, few


def prune_history(spark: SparkSession, path: str, schema: T.StructType, resolved: DataFrame, cutoff) -> None:
    """Remove the ticks before ``cutoff`` whose ``condition_id`` is in ``resolved``; only their days are written anew."""
    history = read_history(spark, path, schema)
    resolved, few = marked_markets(resolved)
    old = history.where(F.col(DAY) <= F.to_date(cutoff)).join(resolved, "condition_id", "left")
    expired = (F.col("ts") < cutoff) & F.col("resolved").isNotNull()
    days = old.groupBy(DAY).agg(F.count_if(expired).alias("expired"), F.count("*").alias("stored")).where("expired > 0").collect()
    left = [r[DAY] for r in days if r["expired"] < r["stored"]]
    if left:  # the new files take the place of the old ones when all are written
        kept = old.where(F.col(DAY).isin(left) & ~expired).select(*history.columns)
        (_by_day(kept, few).write.option("compression", COMPRESSION).mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(path))
    nothing = spark.createDataFrame([], history.drop(DAY).schema)
    for day in {r[DAY] for r in days} - set(left):  # nothing of these is left to write, so each is emptied by itself
        nothing.write.mode("overwrite").parquet(os.path.join(path, f"{DAY}={day}"))
