"""The first row of each key, without a sort of the landed rows before they are dealt out."""

import pytest
from pyspark.sql import functions as F

from oddsbook.functions import scans
from oddsbook.operators import decode, ledger
from oddsbook.plans.ledger import Ledger


@pytest.mark.parametrize("pick, most", [(scans.first_of_key, 0), (scans.first_of_repeated, 0), (scans.first_of_repeated, 99)])
def test_first_arrival_wins_and_keys_may_be_null(spark, monkeypatch, pick, most):
    monkeypatch.setattr(scans, "MAX_REPEATED", most)
    rows = [("a", 0, 5, "late"), ("a", 0, 2, "first"), (None, 0, 4, "x"), (None, 0, 3, "y"), ("b", 1, None, "unnumbered"),
            ("a", 1, 9, "other"), ("c", 0, None, "unnumbered"), ("c", 0, 7, "numbered")]
    trades = spark.createDataFrame(rows, "tx_hash string, log_index int, ingest_seq long, trader string")
    found = {tuple(r) for r in ledger.append_unique_trades(trades, pick=pick).collect()}
    assert found == {("a", 0, 2, "first"), (None, 0, 3, "y"), ("b", 1, None, None), ("a", 1, 9, "other"), ("c", 0, 7, "numbered")}


@pytest.mark.parametrize("table, pick", [("trades", ledger.append_unique_trades), ("raw_logs", decode.distinct_typed_logs)])
def test_input_splits_are_not_sorted(spark, data_root, table, pick):
    landed = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").where(F.col("log_index") >= 0)
    plan = pick(landed)._jdf.queryExecution().executedPlan().toString()
    before_exchange = plan.split("Exchange hashpartitioning", 1)[1]
    assert "Sort" not in before_exchange


def test_trades_are_dealt_out_once_to_be_stored(spark, data_root):
    lg = Ledger(spark, f"{data_root}/sf0.001")
    plan = lg._find_trades()._jdf.queryExecution().executedPlan().toString()
    wide = [line for line in plan.splitlines() if "Exchange" in line and "Broadcast" not in line]
    assert len([line for line in wide if "rangepartitioning" in line]) == 1
    assert len(wide) == 2  # the other one is for repeated keys only
    assert lg.facts.inputFiles() and set(lg.facts.inputFiles()) <= set(lg.unique_trades.inputFiles())
