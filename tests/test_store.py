"""Stored ledger tables are shared by jobs over the same inputs and rebuilt when the inputs change."""

from builders import condition, conditions_df, hours_before, trade, trades_df
from oddsbook.plans.ledger import Ledger


def test_new_landed_files_are_staged_again(spark, tmp_path):
    data = str(tmp_path)
    conditions_df(spark, [condition()]).write.parquet(f"{data}/market_conditions.parquet")
    first = [trade(i, hours_before(10 - i), 10, 5, True) for i in range(1, 4)]
    trades_df(spark, first).write.parquet(f"{data}/trades.parquet")

    a = Ledger(spark, data).unique_trades
    b = Ledger(spark, data).unique_trades
    assert a is b
    assert a.count() == 3

    # A later arrival lands as a new file: one new trade and a repeat of trade 1.
    later = [trade(4, hours_before(1), 10, 6, False), trade(1, hours_before(9), 10, 5, True, seq=99)]
    trades_df(spark, later).write.mode("append").parquet(f"{data}/trades.parquet")
    c = Ledger(spark, data).unique_trades
    assert c is not a
    assert c.count() == 4
    assert sorted(r.log_index for r in c.collect()) == [1, 2, 3, 4]
