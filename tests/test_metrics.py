"""Market metrics on a worked example: trailing windows, sample statistics, the simpler definition."""

from decimal import Decimal

from builders import AS_OF, MARKET, condition, conditions_df, hours_before, trade, trades_df
from oddsbook.operators import ledger, listings, metrics, reports


def _setup(spark):
    # Outcome-0 trades 30h, exactly 24h, 20h, 6h and 30min before as_of.
    ages = [30, 24, 20, 6, 0.5]
    prices = ["0.40", "0.45", "0.50", "0.55", "0.60"]
    cash = [10, 20, 30, 40, 80]
    rows = []
    for i, (age, p, c) in enumerate(zip(ages, prices, cash)):
        shares = Decimal(c) / Decimal(p)
        rows.append(trade(i + 1, hours_before(age), shares, c, True))
    markets = ledger.upsert_conditions(conditions_df(spark, [condition()]))
    tokens = ledger.expand_position_tokens(markets)
    unique = ledger.append_unique_trades(trades_df(spark, rows))
    facts = ledger.trades_with_outcome(unique, tokens, AS_OF)
    return markets, tokens, unique, facts


def test_trailing_windows(spark):
    markets, _, _, facts = _setup(spark)
    v = metrics.market_volumes(facts, markets, AS_OF).collect()[0]
    assert [v.volume_1h, v.volume_4h, v.volume_12h, v.volume_24h, v.volume_7d] == \
        [Decimal(x) for x in (80, 80, 120, 150, 180)]
    c = metrics.market_trade_counts(facts, markets, AS_OF).collect()[0]
    assert [c.trade_count_1h, c.trade_count_4h, c.trade_count_12h, c.trade_count_24h, c.trade_count_7d] == \
        [1, 1, 2, 3, 5]


def test_sample_statistics(spark):
    markets, tokens, unique, facts = _setup(spark)
    empty_balances = spark.createDataFrame([], "user string, token_id string, balance decimal(24,6)")
    m = metrics.market_metrics(markets, facts, unique, empty_balances, tokens, None, AS_OF).collect()[0]
    assert m.yes_price == Decimal("0.6") and m.no_price == Decimal("0.4")
    assert m.price_12h_change_pct == Decimal("9.0909")
    assert m.price_24h_change_pct == Decimal("20.0000")
    assert m.price_momentum == Decimal("0.5000")
    assert m.volume_momentum == Decimal("1.0000")
    assert m.adjusted_volatility == Decimal("0.0707")
    assert m.open_interest == Decimal("0") and m.turnover_ratio == Decimal("0")


def test_simple_definition(spark):
    markets, _, _, facts = _setup(spark)
    s = reports.simple_market_metrics(markets, facts, AS_OF).collect()[0]
    p = reports.price_as_of(facts, AS_OF).collect()[0]
    assert p.price_24h_ago == Decimal("0.45") and p.change == Decimal("0.15")
    assert s.liquidity == Decimal("375")


def test_single_trade_market(spark):
    rows = [trade(1, hours_before(2), 100, 50, True)]
    markets = ledger.upsert_conditions(conditions_df(spark, [condition()]))
    tokens = ledger.expand_position_tokens(markets)
    unique = ledger.append_unique_trades(trades_df(spark, rows))
    facts = ledger.trades_with_outcome(unique, tokens, AS_OF)
    empty_balances = spark.createDataFrame([], "user string, token_id string, balance decimal(24,6)")
    m = metrics.market_metrics(markets, facts, unique, empty_balances, tokens, None, AS_OF).collect()[0]
    assert m.volume_momentum == Decimal("-1.0000")
    assert m.price_momentum == Decimal("0") and m.adjusted_volatility == Decimal("0")
    listing = listings.active_markets(markets, metrics.market_metrics(
        markets, facts, unique, empty_balances, tokens, None, AS_OF)).collect()
    assert listing[0].rank == 1 and listing[0].condition_id == MARKET


def test_market_without_facts_has_null_prices(spark):
    markets = ledger.upsert_conditions(conditions_df(spark, [condition()]))
    tokens = ledger.expand_position_tokens(markets)
    unique = ledger.append_unique_trades(trades_df(spark, []))
    facts = ledger.trades_with_outcome(unique, tokens, AS_OF)
    empty_balances = spark.createDataFrame([], "user string, token_id string, balance decimal(24,6)")
    m = metrics.market_metrics(markets, facts, unique, empty_balances, tokens, None, AS_OF).collect()[0]
    assert m.volume_24h == Decimal("0") and m.trade_count_24h == 0
    assert m.yes_price is None and m.turnover_ratio is None and m.computed_at_block is None


def test_global_row_number_matches_single_window(spark):
    """Numbering over a distributed sort equals a single row_number window, ties broken by the key."""
    import random

    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from oddsbook.functions.scans import global_row_number

    rnd = random.Random(5)
    rows = [(i, rnd.choice([None, 1, 2, 3, 5, 8]), rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, grp int, v double").repartition(7)
    order = [F.col("grp").desc_nulls_first(), F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.n for r in global_row_number(df, order, "n").collect()}
    want = {r.id: r.n for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, 3001))
