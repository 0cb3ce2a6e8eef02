"""How markets and traders changed over time: trends of volume and open interest, and each trader's value by day."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeutil
from ..session import stage
from . import positions
from .metrics import AMOUNT, PRICE, exact_ratio

TREND_WINDOWS = timeutil.WINDOWS[:4]
ORDER = positions.ORDER
KEY = list(positions.POSITION_KEY)


def _change_pct(now, before):
    return F.when(before <= 0, F.lit(0).cast("decimal(10,4)")).otherwise(exact_ratio((now - before) * 100, before))


def market_trends(facts: DataFrame, deltas: DataFrame, blocks: DataFrame, tokens: DataFrame, markets: DataFrame,
                  as_of) -> DataFrame:
    """Per market, how much its volume and open interest changed over 1, 4, 12 and 24 hours, in percent.

    Volume is compared with the window of equal length before. Earlier open
    interest sums the balance changes of blocks up to the last one that was
    mined by then. Both come from one aggregation with a sum for each window.
    """
    aggs = []
    for name, length in TREND_WINDOWS:
        at, start, before = F.col("block_timestamp"), timeutil.minus(as_of, length), timeutil.minus(as_of, 2 * length)
        aggs += [F.sum(F.when(at > start, F.col("collateral_amount"))).alias(f"volume_{name}"),
                 F.sum(F.when((at > before) & (at <= start), F.col("collateral_amount"))).alias(f"before_{name}")]
    longest = timeutil.minus(as_of, 2 * TREND_WINDOWS[-1][1])
    volumes = facts.where(F.col("block_timestamp") > longest).groupBy("condition_id").agg(*aggs)

    heads = blocks.agg(*[F.max(F.when(F.col("timestamp") <= timeutil.minus(as_of, length), F.col("number"))).alias(f"head_{name}")
                         for name, length in TREND_WINDOWS])  # one row
    by_token = deltas.crossJoin(F.broadcast(heads)).groupBy("token_id").agg(
        F.sum("delta").alias("open_interest"),
        *[F.sum(F.when(F.col("block_number") <= F.col(f"head_{name}"), F.col("delta"))).alias(f"open_interest_{name}_ago")
          for name, _ in TREND_WINDOWS])
    names = ["open_interest", *[f"open_interest_{name}_ago" for name, _ in TREND_WINDOWS]]
    interest = (by_token.join(tokens.select(F.col("position_id").alias("token_id"), "condition_id"), "token_id")
                .groupBy("condition_id").agg(*[F.sum(c).alias(c) for c in names]))

    joined = markets.select("condition_id").join(volumes, "condition_id", "left").join(interest, "condition_id", "left")
    amounts = [c for c in joined.columns if c != "condition_id"]
    known = joined.select("condition_id", *[F.coalesce(c, F.lit(0)).cast(AMOUNT).alias(c) for c in amounts])
    return known.select(
        "condition_id",
        *[_change_pct(F.col(f"volume_{name}"), F.col(f"before_{name}")).alias(f"volume_{name}_change_pct") for name, _ in TREND_WINDOWS],
        *names[1:],
        *[_change_pct(F.col("open_interest"), F.col(f"open_interest_{name}_ago")).alias(f"oi_{name}_change_pct")
          for name, _ in TREND_WINDOWS])


# ---- portfolio by day ---------------------------------------------------------------------------

TOTALS = ("bought", "sold", "cost", "realized", "buys")


def _midnight_after(time) -> F.Column:
    """The first midnight at or after a time."""
    day = F.date_trunc("day", time)
    return F.when(time == day, day).otherwise(day + F.expr("INTERVAL 1 DAY"))


def _out_of_order(facts: DataFrame) -> DataFrame:
    """The positions with a fact that a later midnight adds before one of an earlier midnight in chain order.

    Such facts lie in blocks that days share, or that come before those of an
    earlier day. Few do, and only these are compared.
    """
    spans = facts.groupBy("as_of").agg(F.min("block_number").alias("low"), F.max("block_number").alias("high"))  # a row per day
    by_day = Window.orderBy("as_of")
    spans = spans.select("as_of", F.max("high").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
                         F.min("low").over(by_day.rowsBetween(1, Window.unboundedFollowing)).alias("later"))
    facts = facts.join(F.broadcast(spans), "as_of").where("block_number <= earlier or block_number >= later")
    place = F.struct(*ORDER)
    days = facts.groupBy(*KEY, "as_of").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earlier = Window.partitionBy(*KEY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("before", F.max("last").over(earlier)).where("first < before").select(*KEY).distinct()


def daily_positions(facts: DataFrame, as_of) -> DataFrame:
    """The state of each position at the midnights after its facts, up to ``as_of``, with ``until``, the next such midnight.

    Facts are walked once, and a day's sums are added to those of the days
    before. Where time and chain order disagree, a late fact changes what sells
    earned on earlier days, so these few positions are worked out anew for every
    midnight.
    """
    spark = facts.sparkSession
    facts = facts.withColumn("as_of", _midnight_after(F.col("block_timestamp"))).where(F.col("as_of") <= timeutil.ts(as_of))
    mixed = stage(spark, _out_of_order(facts), "positions-out-of-order")
    accepted_sell = F.col("accepted") & ~F.col("is_buy")
    walked = positions.annotated_facts(facts.join(mixed, KEY, "left_anti"))
    days = walked.withColumn("as_of", _midnight_after(F.col("block_timestamp"))).groupBy(*KEY, "as_of").agg(
        F.sum(F.when(F.col("is_buy"), F.col("token_amount")).otherwise(0)).alias("bought"),
        F.sum(F.when(accepted_sell, F.col("token_amount")).otherwise(0)).alias("sold"),
        F.sum(F.when(F.col("is_buy"), F.col("collateral_amount")).otherwise(0)).alias("cost"),
        F.sum("pnl").alias("realized"), F.count_if("is_buy").alias("buys"),
        F.max_by("price", F.when(F.col("is_buy"), F.struct(*ORDER))).alias("last_buy_price"))
    so_far = Window.partitionBy(*KEY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    until = F.lead("as_of").over(Window.partitionBy(*KEY).orderBy("as_of")).alias("until")
    days = days.select(*KEY, "as_of", *[F.sum(c).over(so_far).cast("decimal(38,6)").alias(c) for c in TOTALS],
                       F.last("last_buy_price", ignorenulls=True).over(so_far).alias("last_buy_price"), until)

    each = facts.join(mixed, KEY, "left_semi").withColumn(
        "as_of", F.explode(F.sequence("as_of", timeutil.ts(as_of), F.expr("INTERVAL 1 DAY"))))
    # The midnight becomes a part of the position's key.
    again = positions.position_state(each.withColumn("trader", F.struct("trader", "as_of"))).select(
        "trader.trader", *KEY[1:], "trader.as_of", *[F.col(c).cast("decimal(38,6)").alias(c) for c in TOTALS], "last_buy_price")
    return days.unionByName(again.select("*", until))


def daily_prices(facts: DataFrame, as_of) -> DataFrame:
    """(condition_id, as_of, until, yes_price): outcome 0's last price in chain order, as known at midnights with new facts."""
    newest = (facts.where("outcome_index = 0").withColumn("as_of", _midnight_after(F.col("block_timestamp")))
              .where(F.col("as_of") <= timeutil.ts(as_of))
              .groupBy("condition_id", "as_of").agg(F.max(F.struct(*ORDER, "price")).alias("newest")))
    by_day = Window.partitionBy("condition_id").orderBy("as_of")
    return newest.select("condition_id", "as_of", F.lead("as_of").over(by_day).alias("until"),
                         F.max("newest").over(by_day)["price"].cast(PRICE).alias("yes_price"))


def _midnights(as_of) -> F.Column:
    """The midnights from a row's ``as_of`` to before its ``until``."""
    day = F.expr("INTERVAL 1 DAY")
    return F.sequence("as_of", F.coalesce(F.col("until") - day, timeutil.ts(as_of)), day)


def _price_lists(facts: DataFrame, as_of) -> DataFrame:
    """(condition_id, first_price, yes_prices): each market's prices at all midnights from the first one with a price."""
    every = daily_prices(facts, as_of).select("condition_id", F.explode(_midnights(as_of)).alias("as_of"), "yes_price")
    lists = every.groupBy("condition_id").agg(F.array_sort(F.collect_list(F.struct("as_of", "yes_price"))).alias("days"))
    return lists.select("condition_id", F.col("days")[0]["as_of"].alias("first_price"), F.col("days.yes_price").alias("yes_prices"))


def portfolio_history(facts: DataFrame, as_of) -> DataFrame:
    """Per trader and midnight up to ``as_of``: portfolio value, open positions, profit, and drawdown from the best day.

    A trader's rows start at the first midnight with a position. Later days
    without trades have rows too, because prices move. A position moves to its
    trader's task once for each day with trades, with the prices until the next
    one, and is repeated for every midnight only there.
    """
    states = daily_positions(facts, as_of).where("buys > 0").join(_price_lists(facts, as_of), "condition_id", "left")
    bought, cost = F.col("bought").cast(AMOUNT), F.col("cost").cast(AMOUNT)
    skipped = F.datediff("as_of", "first_price")  # below 0: midnights before the first price
    states = states.select(
        "trader", "as_of", "until", "outcome_index", "realized", (bought - F.col("sold").cast(AMOUNT)).cast(AMOUNT).alias("held"),
        positions.average_price(cost, bought, F.col("last_buy_price")).alias("average"),
        F.least(skipped, F.lit(0)).alias("unpriced"),
        F.slice("yes_prices", F.greatest(skipped, F.lit(0)) + 1, F.size(_midnights(as_of))).alias("yes_prices"))
    rows = states.repartition("trader").select("*", F.posexplode(_midnights(as_of)).alias("place", "midnight"))
    yes = F.get("yes_prices", F.col("place") + F.col("unpriced"))
    rows = rows.select("trader", F.col("midnight").alias("as_of"), "realized", "held", "average",
                       F.when(F.col("outcome_index") == 0, yes).otherwise((1 - yes).cast(PRICE)).alias("mark"))
    valued = F.when((F.col("held") > 0) & (F.col("mark") != 0), F.col("held"))

    def total(column):
        return F.coalesce(column, F.lit(0)).cast(AMOUNT)

    days = rows.groupBy("trader", "as_of").agg(
        total(positions.exact_sum_of_products(valued, F.col("mark"))).alias("portfolio_value"),
        F.count_if(F.col("held") > 0).alias("position_count"), total(F.sum("realized")).alias("realized_pnl"),
        total(positions.exact_sum_of_products(valued, F.col("mark") - F.col("average"))).alias("unrealized_pnl"))
    so_far = Window.partitionBy("trader").orderBy("as_of")
    days = days.withColumn("total_pnl", (F.col("realized_pnl") + F.col("unrealized_pnl")).cast(AMOUNT))
    best = F.greatest(F.max("total_pnl").over(so_far), F.lit(0).cast(AMOUNT))
    return days.withColumn("drawdown", (best - F.col("total_pnl")).cast(AMOUNT))


# ---- trades of wallets with themselves ----------------------------------------------------------

ROUND_TRIP = timedelta(hours=24)


def wash_trading(fills: DataFrame, blocks: DataFrame) -> DataFrame:
    """Per token: the volume of fills, of those within one wallet, and of those that two wallets also traded the other way.

    The way back counts up to 24 hours before or after. Time is cut into spans of
    that length: a fill of the same span is near enough, and of the two spans
    beside it only the nearest fill matters. So each pair of wallets is reduced
    to a row per span before it meets the fills again.
    """
    micros = ROUND_TRIP // timedelta(microseconds=1)
    taker_buys = F.col("side") == 0
    pair = ["token_id", "low", "high"]
    timed = fills.join(blocks.select(F.col("number").alias("block_number"), F.unix_micros("timestamp").alias("at")), "block_number")
    timed = stage(fills.sparkSession, timed.select(
        "token_id", F.least("maker", "taker").alias("low"), F.greatest("maker", "taker").alias("high"), "taker_amount", "at",
        (F.when(taker_buys, F.col("taker")).otherwise(F.col("maker")) == F.least("maker", "taker")).alias("low_buys"),
        F.floor(F.col("at") / micros).alias("span")), "timed-fills")
    spans = timed.where("low != high").groupBy(*pair, "span", "low_buys").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    # What a span offers to the fills of the other direction in itself and in its neighbours.
    never, span = F.lit(None).cast("long"), F.col("span")

    def offer(to, following, previous, same):
        return F.struct(to.alias("span"), following.alias("next"), previous.alias("previous"), F.lit(same).alias("same"))

    offers = spans.select(*pair, (~F.col("low_buys")).alias("low_buys"), F.inline(F.array(
        offer(span - 1, F.col("first"), never, False), offer(span, never, never, True), offer(span + 1, never, F.col("last"), False))))
    offers = offers.groupBy(*pair, "span", "low_buys").agg(F.max("next").alias("next"), F.max("previous").alias("previous"),
                                                           F.max("same").alias("same"))
    back = (F.col("same") | (F.col("next") - F.col("at") <= micros) | (F.col("at") - F.col("previous") <= micros))
    own = F.col("low") == F.col("high")
    judged = timed.join(offers, [*pair, "span", "low_buys"], "left").select(
        *pair, "taker_amount", own.alias("own"), (~own & F.coalesce(back, F.lit(False))).alias("back"))

    wallets = (judged.where("own or back").select("token_id", F.explode(F.array("low", "high")).alias("wallet")).distinct()
               .groupBy("token_id").agg(F.count("*").alias("wash_wallets")))

    def volume(which, name):
        return F.coalesce(F.sum(F.when(which, F.col("taker_amount"))), F.lit(0)).cast("decimal(38,6)").alias(name)

    sums = judged.groupBy("token_id").agg(F.count("*").alias("fill_count"), volume(F.lit(True), "volume"),
                                          volume(F.col("own"), "self_volume"), volume(F.col("back"), "round_trip_volume"))
    washed = F.col("self_volume").cast("double") + F.col("round_trip_volume").cast("double")
    return sums.join(wallets, "token_id", "left").select(
        "token_id", "fill_count", "volume", "self_volume", "round_trip_volume",
        F.when(F.col("volume") > 0, F.least(washed / F.col("volume").cast("double"), F.lit(1.0))).alias("wash_share"),
        F.coalesce("wash_wallets", F.lit(0)).cast("long").alias("wash_wallets"))
