"""Running totals of groups, with and without groups that are cut into segments."""

import random

import pytest
from pyspark.sql import functions as F

from oddsbook.functions import scans


def _expected(rows):
    found, seen = set(), {}
    for key, place, value in sorted(rows, key=lambda r: r[1]):
        total, last = seen.get(key, (0, None))
        found.add((key, place, total, last))
        seen[key] = (total + (value or 0), last if value is None else value)
    return found


@pytest.mark.parametrize("busy_rows", [0, 20, 1000])
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_totals_do_not_depend_on_which_groups_are_cut(spark, monkeypatch, busy_rows, width):
    monkeypatch.setattr(scans, "BUSY_ROWS", busy_rows)
    rng = random.Random(width)
    rows = [(rng.choice("aaaab"), i, rng.choice([None, 1, 2, 3])) for i in range(60)] + [("c", 60, 5)]
    df = spark.createDataFrame(rows, "key string, place int, value int")
    got = scans.exclusive_running(df, ["key"], ["place"], F.floor(F.col("place") / width),
                                  sums={"total": F.coalesce("value", F.lit(0))}, lasts={"last": F.col("value")})
    assert {(r.key, r.place, r.total, r.last) for r in got.collect()} == _expected(rows)


def test_totals_and_sums_of_small_groups_share_one_shuffle(spark):
    df = spark.range(100).select((F.col("id") % 9).alias("key"), F.col("id").alias("place"))
    got = scans.exclusive_running(df, ["key"], ["place"], F.floor(F.col("place") / 10), sums={"total": F.col("place")})
    plan = got.groupBy("key").agg(F.sum("total"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
