"""Skew-safe running totals over ordered groups.

A plain ``Window.partitionBy(key).orderBy(...)`` running sum sends every row of a
key to one task, and one trader-token pair may hold a large share of all trades.
Groups of up to ``BUSY_ROWS`` rows keep that window: one shuffle, and what is then
grouped by the same key needs no other. A larger group is cut into segments (for
ledger facts, ranges of block numbers):

1. totals per (key, segment), aggregated partially on the map side;
2. exclusive running totals over the segments of each key -- a window over one
   row per segment, small whatever the group size;
3. rows joined to their segment's offset, then a running window per
   (key, segment), so the work of a hot key spreads over its segments.

The result equals the single running window; tests check that for several
segment sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import stage

BUSY_ROWS = 200_000  # a group with more rows is shared by several tasks
MAX_REPEATED = 4_000_000  # hashes of repeated keys that are sent to every task


def busy_groups(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Hashes of the groups with more than ``BUSY_ROWS`` rows; only hashes and counts are shuffled."""
    counts = df.groupBy(F.xxhash64(*keys).alias("_group")).agg(F.count("*").alias("_rows"))
    return [r["_group"] for r in counts.where(F.col("_rows") > BUSY_ROWS).collect()]


def exclusive_running(df: DataFrame, keys: Sequence[str], order: Sequence[str], segment: Column,
                      sums: Mapping[str, Column] | None = None,
                      lasts: Mapping[str, Column] | None = None,
                      initial: DataFrame | None = None, busy: Sequence[int] | None = None) -> DataFrame:
    """Add, for each row, totals over the earlier rows of its group.

    ``sums`` maps an output name to a numeric expression; ``<name>`` gets the sum
    of that expression over rows strictly before this one (0 when none).
    ``lasts`` maps a name to an expression; ``<name>`` gets its last non-NULL
    value strictly before this row (NULL when none). Rows are ordered by
    ``order`` (ascending, a total order within a group). ``initial`` (keys plus
    one column per name) gives each group's totals from before its first row,
    as when a stream continues from stored state. Rows without a key or segment are
    left out. ``busy`` names the groups to cut
    into segments when :func:`busy_groups` was already asked for them.
    """
    sums = dict(sums or {})
    lasts = dict(lasts or {})
    keys = list(keys)
    if initial is not None:
        return _segmented(df, keys, order, segment, sums, lasts, initial)
    df = df.where(segment.isNotNull()).dropna(subset=keys)
    if busy is None:
        busy = busy_groups(df, keys)
    if not busy:
        return _whole_groups(df, keys, order, sums, lasts)
    is_busy = F.xxhash64(*keys).isin(list(busy))
    return _whole_groups(df.where(~is_busy), keys, order, sums, lasts).unionByName(
        _segmented(df.where(is_busy), keys, order, segment, sums, lasts))


def _whole_groups(df: DataFrame, keys: list[str], order: Sequence[str], sums: Mapping[str, Column],
                  lasts: Mapping[str, Column]) -> DataFrame:
    """The running totals by one window over each group."""
    before = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return df.select("*", *[F.coalesce(F.sum(e).over(before), F.lit(0)).alias(n) for n, e in sums.items()],
                     *[F.last(e, ignorenulls=True).over(before).alias(n) for n, e in lasts.items()])


def _segmented(df: DataFrame, keys: list[str], order: Sequence[str], segment: Column, sums: Mapping[str, Column],
               lasts: Mapping[str, Column], initial: DataFrame | None = None) -> DataFrame:
    """The running totals by segments of each group."""
    seg_keys = keys + ["_segment"]
    staged = df.select("*", segment.alias("_segment"),
                       *[e.alias(f"_s_{n}") for n, e in sums.items()],
                       *[e.alias(f"_l_{n}") for n, e in lasts.items()])
    pos = F.struct(*[F.col(c) for c in order])
    seg_aggs = [F.sum(f"_s_{n}").alias(f"_ts_{n}") for n in sums]
    seg_aggs += [F.max_by(f"_l_{n}", F.when(F.col(f"_l_{n}").isNotNull(), pos)).alias(f"_tl_{n}") for n in lasts]
    if not seg_aggs:
        seg_aggs = [F.count("*").alias("_rows")]
    totals = staged.groupBy(*seg_keys).agg(*seg_aggs)
    w_seg = Window.partitionBy(*keys).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *seg_keys,
        *[F.sum(f"_ts_{n}").over(w_seg).alias(f"_os_{n}") for n in sums],
        *[F.last(f"_tl_{n}", ignorenulls=True).over(w_seg).alias(f"_ol_{n}") for n in lasts])
    if initial is not None:
        init = initial.select(*keys, *[F.col(n).alias(f"_i_{n}") for n in list(sums) + list(lasts)])
        offsets = offsets.join(init, keys, "left").select(
            *seg_keys,
            *[(F.coalesce(F.col(f"_os_{n}"), F.lit(0)) + F.coalesce(F.col(f"_i_{n}"), F.lit(0))).alias(f"_os_{n}")
              for n in sums],
            *[F.coalesce(F.col(f"_ol_{n}"), F.col(f"_i_{n}")).alias(f"_ol_{n}") for n in lasts])
    j = staged.join(offsets, seg_keys)
    w_in = (Window.partitionBy(*seg_keys).orderBy(*[F.col(c) for c in order])
            .rowsBetween(Window.unboundedPreceding, -1))
    out_cols = []
    for n in sums:
        inner = F.coalesce(F.sum(f"_s_{n}").over(w_in), F.lit(0))
        out_cols.append((inner + F.coalesce(F.col(f"_os_{n}"), F.lit(0))).alias(n))
    for n in lasts:
        out_cols.append(F.coalesce(F.last(f"_l_{n}", ignorenulls=True).over(w_in), F.col(f"_ol_{n}")).alias(n))
    result = j.select(*df.columns, *out_cols)
    return result


def first_of_key(df: DataFrame, keys: Sequence[str | Column], order: Column) -> DataFrame:
    """The first row of each key by ``order``.

    Rows are sorted once, after they were dealt out by key. An aggregation to the
    smallest struct, or a filter on ``row_number``, would also sort every input
    split as a whole, and a wide table's splits outgrow a task's memory.
    """
    before = F.lag(F.lit(True)).over(Window.partitionBy(*keys).orderBy(order))
    return df.select("*", before.alias("_before")).where(F.col("_before").isNull()).drop("_before")


def first_of_repeated(df: DataFrame, keys: Sequence[str], order: Column) -> DataFrame:
    """The same rows as :func:`first_of_key`, for stored tables in which few keys are repeated.

    Hashes of the keys are counted first, so only rows whose hash occurs again are
    dealt out by key; all others stay where they are. With very many repeated keys
    every row is dealt out.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*keys))
    counts = hashed.groupBy("_hash").agg(F.count("*").alias("_rows"))
    repeated = stage(df.sparkSession, counts.where("_rows > 1").select("_hash"), "repeated-keys")
    if repeated.count() > MAX_REPEATED:
        return first_of_key(df, keys, order)
    several = hashed.join(F.broadcast(repeated), "_hash", "left_semi").drop("_hash")
    return hashed.join(F.broadcast(repeated), "_hash", "left_anti").drop("_hash").unionByName(first_of_key(several, keys, order))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... by ``order`` (a total order) over all rows, without one task.

    An unpartitioned ``row_number`` window moves every row into a single task.
    Here the rows are range-sorted across tasks, each row is tagged with its task
    and its position there, and the sorted copy is stored in the shared folder so
    the tags stay fixed. Row counts per task (one row per sort partition, so at
    most ``spark.sql.shuffle.partitions`` rows) give each task's offset.
    """
    spark = df.sparkSession
    tagged = df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                       F.monotonically_increasing_id().alias("_pos"))
    stored = stage(spark, tagged, "numbered")
    per_part = stored.groupBy("_part").agg(F.count("*").alias("_rows"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_part", "_first", F.coalesce(F.sum("_rows").over(w), F.lit(0)).alias("_offset"))
    j = stored.join(F.broadcast(offsets), "_part")
    number = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return j.select(*df.columns, number.alias(name))
