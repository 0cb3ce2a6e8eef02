"""Trader positions, realized PnL under lifetime-average rules, and trader reports.

Per (trader, market, outcome), facts are walked in chain order: sells before the
first buy are ignored; buys add shares and cost; an accepted sell realizes
``collateral - shares * avg`` where ``avg`` is the lifetime cost / shares bought
before it (rounded to 6 decimals), or the latest buy's price when no shares were
bought. Sells never reduce cost and nothing resets, so every quantity depends
only on running totals of earlier buys -- no recursion, no UDF. Running totals
use :func:`oddsbook.functions.scans.exclusive_running`, which spreads a hot
position over block-range segments instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.packing import pack, unpack
from ..functions.scans import busy_groups, exclusive_running
from .metrics import AMOUNT, PRICE

POSITION_KEY = ("trader", "condition_id", "outcome_index")
ORDER = ("block_number", "log_index", "tx_hash")

# Block-range width of one running-total segment. About a day of blocks on a
# 2-second chain; the result does not depend on it.
DEFAULT_SEGMENT_BLOCKS = 50_000


def exact_product(amount, price):
    """``amount * price`` rounded once, half away from zero, to 6 decimals.

    Multiplying decimal(24,6) by decimal(18,6) directly gives Spark's capped type
    decimal(38,7), so a later cast to 6 decimals would round twice. A 38-digit
    left operand makes the product's type decimal(38,6), rounded from the exact
    product.
    """
    return amount.cast("decimal(38,6)") * price


def exact_sum_of_products(amount, price):
    """Aggregate ``sum(amount * price)``, exact until one final rounding to 6 decimals.

    Each product is split by the whole and fractional parts of ``price``; both
    partial products fit decimal(38) without rounding, and so do their sums, so
    only the final addition rounds.
    """
    whole = F.floor(price)
    frac = (price - whole).cast("decimal(7,6)")
    return F.sum(amount * whole.cast("decimal(13,0)")) + F.sum(amount * frac)


def average_price(cost, bought, last_buy_price):
    """cost / bought rounded half away from zero to 6 decimals, else the latest buy's price."""
    # A wide quotient keeps lifetime totals exact; its scale is 6, rounded half away from zero.
    q = F.round(cost.cast("decimal(38,6)") / bought.cast("decimal(38,6)"), 6)
    return F.when(bought > 0, q).otherwise(last_buy_price).try_cast(PRICE)


def annotated_facts(facts: DataFrame, segment_blocks: int = DEFAULT_SEGMENT_BLOCKS,
                    state: DataFrame | None = None, busy: list[int] | None = None) -> DataFrame:
    """Facts with the running position state before each one and its realized PnL.

    Adds ``accepted`` (a buy, or a sell after some buy), ``avg_buy_price`` (the
    average in force before the fact) and ``pnl`` (for accepted sells, else 0).
    ``state`` (see :func:`position_state`) continues positions stored earlier;
    ``busy`` names the positions with very many facts if they are known.
    """
    buy = F.col("is_buy")
    base = facts.select(*POSITION_KEY, *ORDER, "block_timestamp", "is_buy", "token_amount",
                        "collateral_amount", "price")
    seg = F.floor(F.col("block_number") / F.lit(segment_blocks))
    initial = None
    if state is not None:
        initial = state.select(*POSITION_KEY, F.col("buys").alias("buys_before"),
                               F.col("bought").alias("bought_before"), F.col("cost").alias("cost_before"),
                               "last_buy_price")
    run = exclusive_running(
        base, POSITION_KEY, ORDER, seg,
        sums={"buys_before": F.when(buy, F.lit(1)).otherwise(F.lit(0)),
              "bought_before": F.when(buy, F.col("token_amount")).otherwise(F.lit(0)),
              "cost_before": F.when(buy, F.col("collateral_amount")).otherwise(F.lit(0))},
        lasts={"last_buy_price": F.when(buy, F.col("price"))},
        initial=initial, busy=busy)
    accepted = buy | (F.col("buys_before") > 0)
    avg = average_price(F.col("cost_before"), F.col("bought_before"), F.col("last_buy_price"))
    sell = (~buy) & accepted
    pnl = F.when(sell & avg.isNotNull() & (avg != 0),
                 F.col("collateral_amount") - exact_product(F.col("token_amount"), avg)).otherwise(F.lit(0))
    return run.select("*", accepted.alias("accepted"), avg.alias("avg_buy_price"),
                      pnl.cast(AMOUNT).alias("pnl"))


def realized_pnl(facts: DataFrame, segment_blocks: int = DEFAULT_SEGMENT_BLOCKS) -> DataFrame:
    """One row per accepted sell with its PnL and the position's cumulative PnL up to it."""
    busy = busy_groups(facts, POSITION_KEY)
    ann = annotated_facts(facts, segment_blocks, busy=busy)
    sells = ann.where(F.col("accepted") & ~F.col("is_buy"))
    seg = F.floor(F.col("block_number") / F.lit(segment_blocks))
    cum = exclusive_running(sells, POSITION_KEY, ORDER, seg, sums={"pnl_before": F.col("pnl")}, busy=busy)
    return cum.select("tx_hash", "log_index", *POSITION_KEY, "avg_buy_price", "pnl",
                      (F.col("pnl_before") + F.col("pnl")).cast(AMOUNT).alias("cumulative_pnl"))


STATE_COLUMNS = ("bought", "sold", "cost", "proceeds", "realized", "buys", "last_buy_price", "last_position",
                 "first_trade_at", "last_trade_at")


def position_state(facts: DataFrame, segment_blocks: int = DEFAULT_SEGMENT_BLOCKS,
                   state: DataFrame | None = None) -> DataFrame:
    """Running totals per position after ``facts`` (continuing ``state`` when given).

    The state holds what the next fact needs: shares bought and sold, cost,
    proceeds, realized PnL, number of buys, the latest buy's price and the chain
    position of the latest fact. Keys without a buy have ``buys`` 0.
    """
    ann = annotated_facts(facts, segment_blocks, state)
    buy = F.col("is_buy")
    sell = (~buy) & F.col("accepted")
    pos = F.struct(*ORDER)
    acc = F.col("accepted")
    per = ann.groupBy(*POSITION_KEY).agg(
        F.coalesce(F.sum(F.when(buy, F.col("token_amount"))), F.lit(0)).alias("bought"),
        F.coalesce(F.sum(F.when(sell, F.col("token_amount"))), F.lit(0)).alias("sold"),
        F.coalesce(F.sum(F.when(buy, F.col("collateral_amount"))), F.lit(0)).alias("cost"),
        F.coalesce(F.sum(F.when(sell, F.col("collateral_amount"))), F.lit(0)).alias("proceeds"),
        F.sum("pnl").alias("realized"),
        F.count_if(buy).alias("buys"),
        F.max_by(F.col("price"), F.when(buy, pos)).alias("last_buy_price"),
        F.max(pos).alias("last_position"),
        F.min(F.when(acc, F.col("block_timestamp"))).alias("first_trade_at"),
        F.max(F.when(acc, F.col("block_timestamp"))).alias("last_trade_at"))
    if state is None:
        return _typed_state(per)
    s = state.select(*POSITION_KEY, *[F.col(c).alias(f"_s_{c}") for c in STATE_COLUMNS])
    j = s.join(per, list(POSITION_KEY), "full")

    def add(c):
        return (F.coalesce(F.col(f"_s_{c}"), F.lit(0)) + F.coalesce(F.col(c), F.lit(0))).alias(c)
    return _typed_state(j.select(
        *POSITION_KEY, *[add(c) for c in ("bought", "sold", "cost", "proceeds", "realized", "buys")],
        F.coalesce(F.col("last_buy_price"), F.col("_s_last_buy_price")).alias("last_buy_price"),
        F.greatest(F.col("last_position"), F.col("_s_last_position")).alias("last_position"),
        F.least(F.col("first_trade_at"), F.col("_s_first_trade_at")).alias("first_trade_at"),
        F.greatest(F.col("last_trade_at"), F.col("_s_last_trade_at")).alias("last_trade_at")))


# Running totals are kept wide so that a stored state never overflows as facts accumulate.
STATE_TOTAL = "decimal(38,6)"


def _typed_state(df: DataFrame) -> DataFrame:
    return df.select(
        *POSITION_KEY, *[F.col(c).cast(STATE_TOTAL).alias(c) for c in ("bought", "sold", "cost", "proceeds",
                                                                        "realized")],
        F.col("buys").cast("long").alias("buys"), F.col("last_buy_price").cast(PRICE).alias("last_buy_price"),
        "last_position", "first_trade_at", "last_trade_at")


def positions_from_state(state: DataFrame) -> DataFrame:
    """The position rows of a state table; keys that never had a buy are not positions."""
    bought = F.col("bought").cast(AMOUNT)
    sold = F.col("sold").cast(AMOUNT)
    cost = F.col("cost").cast(AMOUNT)
    return state.where(F.col("buys") > 0).select(
        *POSITION_KEY,
        bought.alias("shares_bought"), sold.alias("shares_sold"), (bought - sold).cast(AMOUNT).alias("shares_held"),
        cost.alias("total_cost"), F.col("proceeds").cast(AMOUNT).alias("total_proceeds"),
        average_price(cost, bought, F.col("last_buy_price")).alias("average_buy_price"),
        F.coalesce(F.col("realized"), F.lit(0)).cast(AMOUNT).alias("realized_pnl"),
        "first_trade_at", "last_trade_at")


def user_positions(facts: DataFrame, segment_blocks: int = DEFAULT_SEGMENT_BLOCKS) -> DataFrame:
    """Per position: shares bought, sold and held, cost, proceeds, average buy price,
    realized PnL and the span of accepted facts. Positions exist once they have a buy."""
    names = ("trader", "condition_id")
    return unpack(positions_from_state(position_state(pack(facts, *names), segment_blocks)), *names)


def user_stats(trades: DataFrame) -> DataFrame:
    """Per trader over every deduplicated trade (any token, buys and sells)."""
    return trades.groupBy("trader").agg(
        F.sum("collateral_amount").cast(AMOUNT).alias("total_volume"),
        F.count("*").cast("long").alias("total_trades"),
        F.min("block_timestamp").alias("first_trade_at"),
        F.max("block_timestamp").alias("last_trade_at"))


def marks(prices: DataFrame, mode: str = "outcome") -> DataFrame:
    """(condition_id, yes_price, no_price) of each market with a sample."""
    return prices.select("condition_id", "yes_price", "no_price")


def _mark(mode: str = "outcome"):
    if mode == "yes":
        return F.col("yes_price")
    return F.when(F.col("outcome_index") == 0, F.col("yes_price")).otherwise(F.col("no_price"))


def user_market_pnl(positions: DataFrame, prices: DataFrame, mark: str = "outcome") -> DataFrame:
    """Realized, unrealized and total PnL per position, marked at the latest outcome price.

    ``mark='yes'`` marks every outcome at the YES price instead.
    """
    j = positions.join(prices.select("condition_id", "yes_price", "no_price"), "condition_id", "left")
    m = _mark(mark)
    held = F.col("shares_held")
    unreal = F.when((held > 0) & m.isNotNull() & (m != 0), held * (m - F.col("average_buy_price"))) \
        .otherwise(F.lit(0)).cast(AMOUNT)
    return j.select(*POSITION_KEY, "realized_pnl", unreal.alias("unrealized_pnl"),
                    (F.col("realized_pnl") + unreal).cast(AMOUNT).alias("total_pnl"))


def user_portfolio(stats: DataFrame, positions: DataFrame, prices: DataFrame) -> DataFrame:
    """Trader stats plus open-position value, unrealized PnL and open-position count."""
    open_pos = positions.where(F.col("shares_held") > 0)
    j = open_pos.join(prices.select("condition_id", "yes_price", "no_price"), "condition_id", "left")
    m = _mark()
    held = F.col("shares_held")
    valued = m.isNotNull() & (m != 0)
    valued_held = F.when(valued, held)
    per = j.groupBy("trader").agg(
        exact_sum_of_products(valued_held, m).alias("portfolio_value"),
        exact_sum_of_products(valued_held, m - F.col("average_buy_price")).alias("unrealized_pnl"),
        F.count("*").alias("position_count"))
    out = stats.join(per, "trader", "left")
    return out.select(
        "trader", "total_volume", "total_trades", "first_trade_at", "last_trade_at",
        F.coalesce(F.col("portfolio_value"), F.lit(0)).cast(AMOUNT).alias("portfolio_value"),
        F.coalesce(F.col("unrealized_pnl"), F.lit(0)).cast(AMOUNT).alias("unrealized_pnl"),
        F.coalesce(F.col("position_count"), F.lit(0)).cast("long").alias("position_count"))


def top_positions(positions: DataFrame, prices: DataFrame, limit: int = 10) -> DataFrame:
    """Per market with a sample and outcome 0 or 1: the largest holders by value."""
    held = positions.where((F.col("shares_held") > 0) & F.col("outcome_index").isin(0, 1))
    j = held.join(prices.select("condition_id", "yes_price", "no_price"), "condition_id", "inner")
    value = exact_product(F.col("shares_held"), _mark()).cast(AMOUNT)
    w = Window.partitionBy("condition_id", "outcome_index").orderBy(F.col("value").desc_nulls_first(),
                                                                    F.col("trader").asc())
    ranked = (j.withColumn("value", value).withColumn("rank", F.row_number().over(w))
              .where(F.col("rank") <= limit))
    return ranked.select("condition_id", "outcome_index", F.col("rank").cast("int").alias("rank"), "trader",
                         "shares_held", "average_buy_price", "value")
