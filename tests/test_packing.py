"""Hashes and addresses that move between tasks as bytes. All texts here are made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

import builders
from oddsbook.functions.packing import DIGITS, pack, unpack
from oddsbook.operators import positions

HASH = "0x" + "0123456789abcdef" * 4
TEXTS = [None, "", "0x", "0", HASH, HASH + "_0", HASH + "_12", HASH + "\n", HASH.upper(), HASH[:-1], HASH[:-1] + "g", "\x00" + HASH,
         "\x01" * 33, "996394404739", "é" + HASH, HASH + "é", " " + HASH, HASH[:42], HASH[:42] + "_1"]


@pytest.mark.parametrize("name", ["tx_hash", "trader"])
def test_any_text_comes_back_and_stays_distinct(spark, name):
    packed = pack(spark.createDataFrame([(t, t) for t in TEXTS], f"text string, {name} string"), name)
    assert packed.select(name).distinct().count() == len(TEXTS)
    assert all(r.text == r[name] for r in unpack(packed, name).collect())


def test_a_hash_takes_half_the_room(spark):
    row = pack(spark.createDataFrame([(HASH,)], "tx_hash string"), "tx_hash").select(F.length("tx_hash")).first()
    assert row[0] == 1 + DIGITS["tx_hash"] // 2


def test_positions_move_their_keys_as_bytes(spark):
    facts = builders.trades_df(spark, [builders.trade(1, builders.hours_before(2), 10, 4, True)]).select(
        "*", F.lit(builders.MARKET).alias("condition_id"), F.lit(0).alias("outcome_index"))
    found = positions.user_positions(facts)
    plan = found._jdf.queryExecution().executedPlan().toString()
    before = re.split(r"Exchange hashpartitioning", plan)[-1]  # what runs first stands last
    assert before.count("unhex") >= 1
    assert [(r.trader, r.condition_id) for r in found.collect()] == [(builders.TRADER, builders.MARKET)]
