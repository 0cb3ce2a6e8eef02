"""Positions and realized PnL under lifetime-average rules."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import AS_OF, MARKET, conditions_df, condition, hours_before, trade, trades_df
from oddsbook.functions import scans
from oddsbook.operators import ledger, positions


def _facts(spark, rows):
    tokens = ledger.expand_position_tokens(ledger.upsert_conditions(conditions_df(spark, [condition()])))
    return ledger.trades_with_outcome(ledger.append_unique_trades(trades_df(spark, rows)), tokens, AS_OF)


def _one_position_rows():
    # Sell before any buy, two buys, an oversell, then a cheap buy.
    steps = [(10, 6, False), (100, 50, True), (50, 40, True), (60, 42, False), (100, 55, False), (50, 10, True)]
    return [trade(i + 1, hours_before(10 - i), s, c, b) for i, (s, c, b) in enumerate(steps)]


@pytest.mark.parametrize("segment_blocks", [1, 2, 3, 50_000])
def test_worked_position(spark, segment_blocks):
    facts = _facts(spark, _one_position_rows())
    pos = positions.user_positions(facts, segment_blocks).collect()
    assert len(pos) == 1
    p = pos[0]
    assert p.shares_bought == Decimal("200") and p.shares_sold == Decimal("160")
    assert p.shares_held == Decimal("40")
    assert p.total_cost == Decimal("100") and p.total_proceeds == Decimal("97")
    assert p.average_buy_price == Decimal("0.5")
    assert p.realized_pnl == Decimal("1")
    sells = positions.realized_pnl(facts, segment_blocks).orderBy("log_index").collect()
    assert [r.pnl for r in sells] == [Decimal("6"), Decimal("-5")]
    assert [r.avg_buy_price for r in sells] == [Decimal("0.6"), Decimal("0.6")]
    assert [r.cumulative_pnl for r in sells] == [Decimal("6"), Decimal("1")]


@pytest.mark.parametrize("segment_blocks", [1, 2, 3])
def test_worked_position_in_segments(spark, monkeypatch, segment_blocks):
    monkeypatch.setattr(scans, "BUSY_ROWS", 0)
    test_worked_position(spark, segment_blocks)


def test_user_stats_counts_ignored_sells(spark):
    rows = _one_position_rows()
    stats = positions.user_stats(ledger.append_unique_trades(trades_df(spark, rows))).collect()
    assert stats[0].total_trades == 6 and stats[0].total_volume == Decimal("203")


def _sequential(rows):
    """A plain sequential walk of the rules, for comparison."""
    out = {}
    for r in sorted(rows, key=lambda r: (r["block_number"], r["log_index"], r["tx_hash"])):
        k = (r["trader"], r["condition_id"], r["outcome_index"])
        s = out.setdefault(k, dict(bought=Decimal(0), sold=Decimal(0), cost=Decimal(0), proceeds=Decimal(0),
                                   realized=Decimal(0), last_buy=None, buys=0))
        if r["is_buy"]:
            s["bought"] += r["token_amount"]
            s["cost"] += r["collateral_amount"]
            s["last_buy"] = r["price"]
            s["buys"] += 1
        elif s["buys"] > 0:
            avg = (s["cost"] / s["bought"]).quantize(Decimal("0.000001"), "ROUND_HALF_UP") if s["bought"] > 0 \
                else s["last_buy"]
            if avg:
                s["realized"] += r["collateral_amount"] - r["token_amount"] * avg
            s["sold"] += r["token_amount"]
            s["proceeds"] += r["collateral_amount"]
    return {k: v for k, v in out.items() if v["buys"] > 0}


def test_window_form_equals_sequential_walk(spark, sf001):
    from oddsbook.plans.ledger import Ledger
    facts = Ledger(spark, sf001, stage=False).facts
    rows = [r.asDict() for r in facts.select("trader", "condition_id", "outcome_index", "block_number", "log_index",
                                            "tx_hash", "is_buy", "token_amount", "collateral_amount",
                                            "price").collect()]
    expected = _sequential(rows)
    for seg in (97, 50_000):
        got = {(r.trader, r.condition_id, r.outcome_index): r for r in positions.user_positions(facts, seg).collect()}
        assert set(got) == set(expected)
        for k, e in expected.items():
            g = got[k]
            assert g.shares_bought == e["bought"] and g.shares_sold == e["sold"]
            assert g.total_cost == e["cost"] and g.total_proceeds == e["proceeds"]
            assert g.realized_pnl == e["realized"].quantize(Decimal("0.000001"))


def test_unrealized_and_portfolio(spark):
    rows = [trade(1, hours_before(5), 100, 50, True), trade(2, hours_before(4), 10, 6, True,
                                                            token=MARKET + "_1")]
    facts = _facts(spark, rows)
    pos = positions.user_positions(facts)
    prices = spark.createDataFrame([(MARKET, Decimal("0.7"), Decimal("0.3"))],
                                   "condition_id string, yes_price decimal(18,6), no_price decimal(18,6)")
    pnl = {r.outcome_index: r for r in positions.user_market_pnl(pos, prices).collect()}
    assert pnl[0].unrealized_pnl == Decimal("20")
    assert pnl[1].unrealized_pnl == Decimal("-3")
    stats = positions.user_stats(ledger.append_unique_trades(trades_df(spark, rows)))
    port = positions.user_portfolio(stats, pos, prices).collect()[0]
    assert port.position_count == 2
    assert port.portfolio_value == Decimal("73")
    assert port.unrealized_pnl == Decimal("17")
    top = positions.top_positions(pos, prices).where(F.col("outcome_index") == 1).collect()
    assert top[0].value == Decimal("3")


def test_products_round_once(spark):
    """PnL, holder values and portfolio sums equal exact decimal arithmetic rounded once.

    Amounts and prices with six random decimals make products with twelve, so a
    product rounded to seven decimals and then to six would show up here.
    """
    import random
    rnd = random.Random(11)
    q6 = Decimal("0.000001")

    def dec6(lo, hi):
        return Decimal(rnd.randint(lo * 10 ** 6, hi * 10 ** 6)) * q6

    rows, i = [], 0
    traders = [f"0x{n:040x}" for n in range(1, 121)]
    for trader in traders:
        for outcome in (0, 1):
            i += 1
            rows.append(trade(i, hours_before(20 - outcome), dec6(1, 500), dec6(1, 300), True,
                              token=f"{MARKET}_{outcome}", trader=trader, block=10 * i))
            i += 1
            rows.append(trade(i, hours_before(10 - outcome), dec6(1, 200), dec6(1, 200), False,
                              token=f"{MARKET}_{outcome}", trader=trader, block=10 * i))
    facts = _facts(spark, rows)
    yes = Decimal("0.613579")
    prices = spark.createDataFrame([(MARKET, yes, Decimal(1) - yes)],
                                   "condition_id string, yes_price decimal(18,6), no_price decimal(18,6)")
    pos = {(r.trader, r.outcome_index): r for r in positions.user_positions(facts).collect()}
    sells = {r.tx_hash: r for r in positions.realized_pnl(facts).collect()}
    by_key = {}
    for r in rows:
        by_key.setdefault((r[5], int(r[6].rsplit("_", 1)[1])), []).append(r)
    for key, (buy, sell) in by_key.items():
        avg = (buy[9] / buy[8]).quantize(q6, "ROUND_HALF_UP")
        pnl = (sell[9] - sell[8] * avg).quantize(q6, "ROUND_HALF_UP")
        assert sells[sell[0]].avg_buy_price == avg
        assert sells[sell[0]].pnl == pnl, key
        assert pos[key].realized_pnl == pnl
    pos_df = positions.user_positions(facts)
    top = {(r.trader, r.outcome_index): r.value for r in positions.top_positions(pos_df, prices, 200).collect()}
    stats = positions.user_stats(ledger.append_unique_trades(trades_df(spark, rows)))
    port = {r.trader: r for r in positions.user_portfolio(stats, pos_df, prices).collect()}
    for trader in traders:
        value, unreal = Decimal(0), Decimal(0)
        for outcome, mark in ((0, yes), (1, Decimal(1) - yes)):
            p = pos[(trader, outcome)]
            if p.shares_held > 0:
                assert top[(trader, outcome)] == (p.shares_held * mark).quantize(q6, "ROUND_HALF_UP")
                value += p.shares_held * mark
                unreal += p.shares_held * (mark - p.average_buy_price)
        assert port[trader].portfolio_value == value.quantize(q6, "ROUND_HALF_UP"), trader
        assert port[trader].unrealized_pnl == unreal.quantize(q6, "ROUND_HALF_UP"), trader
