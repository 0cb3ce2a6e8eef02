"""Per-market metrics: trailing volumes and counts, traders, open interest, price
statistics over the newest outcome-0 trades, turnover, and the metrics snapshot.

Plan shape: facts are aggregated per market *before* they meet the market
table, so every join below is between per-market rows. All trailing windows are
one ``groupBy`` with conditional sums (partial aggregation on the map side, so a
busy market costs one row per map task, not a hot reducer). The newest-100
sample is a ``row_number`` filter, which Spark plans as a window group limit
that already cuts each map task's rows to 100 per market before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeutil

AMOUNT = "decimal(24,6)"
PRICE = "decimal(18,6)"
RATIO = "decimal(10,4)"


VOLUME_COLUMNS = tuple(f"volume_{s}" for s, _ in timeutil.WINDOWS) + ("volume_all",)
COUNT_COLUMNS = tuple(f"trade_count_{s}" for s, _ in timeutil.WINDOWS)


def trailing_activity(facts: DataFrame, as_of) -> DataFrame:
    """Per market with facts: collateral and trade counts over each trailing window, in one aggregation.

    Windows have a strict lower bound (``block_timestamp > as_of - W``). One
    ``groupBy`` with conditional sums means one scan and one shuffle of the facts
    for every window at once; the map side pre-aggregates, so a busy market
    ships one row per task. Columns a caller does not use are pruned from the
    aggregation by the optimizer.
    """
    aggs = []
    for suffix, delta in timeutil.WINDOWS:
        aggs.append(F.sum(F.when(F.col("block_timestamp") > timeutil.minus(as_of, delta),
                                 F.col("collateral_amount"))).alias(f"volume_{suffix}"))
    aggs.append(F.sum("collateral_amount").alias("volume_all"))
    for suffix, delta in timeutil.WINDOWS:
        aggs.append(F.count_if(F.col("block_timestamp") > timeutil.minus(as_of, delta))
                    .alias(f"trade_count_{suffix}"))
    return facts.groupBy("condition_id").agg(*aggs)


def _volume(c):
    return F.coalesce(F.col(c), F.lit(0)).cast(AMOUNT).alias(c)


def _count(c):
    return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)


def market_volumes(facts: DataFrame, markets: DataFrame, as_of) -> DataFrame:
    """Collateral per market over trailing 1h, 4h, 12h, 24h, 7d (strict lower bound) and all time."""
    per = trailing_activity(facts, as_of).select("condition_id", *VOLUME_COLUMNS)
    j = markets.select("condition_id").join(per, "condition_id", "left")
    return j.select("condition_id", *[_volume(c) for c in VOLUME_COLUMNS])


def market_trade_counts(facts: DataFrame, markets: DataFrame, as_of) -> DataFrame:
    """Trade count per market over trailing 1h, 4h, 12h, 24h and 7d."""
    facts = facts.where(F.col("block_timestamp") > timeutil.minus(as_of, timeutil.WINDOWS[-1][1]))  # reaches the scan
    per = trailing_activity(facts, as_of).select("condition_id", *COUNT_COLUMNS)
    j = markets.select("condition_id").join(per, "condition_id", "left")
    return j.select("condition_id", *[_count(c) for c in COUNT_COLUMNS])


def traders_24h(facts: DataFrame, as_of) -> DataFrame:
    """Per market with a fact in the trailing 24 hours: its exact number of distinct traders.

    The 24h filter runs first (and reaches the scan), then one distinct on
    (market, trader) and a count, rather than a count-distinct that would
    expand every fact.
    """
    since = timeutil.minus(as_of, timedelta(hours=24))
    return (facts.where(F.col("block_timestamp") > since)
            .select("condition_id", "trader").distinct()
            .groupBy("condition_id").agg(F.count("*").alias("unique_traders_24h")))


def market_unique_traders(facts: DataFrame, markets: DataFrame, as_of) -> DataFrame:
    """Exact distinct traders per market in the trailing 24 hours."""
    j = markets.select("condition_id").join(traders_24h(facts, as_of), "condition_id", "left")
    return j.select("condition_id", _count("unique_traders_24h"))


def balances_by_market(balances: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per market with balances: the sum of every holder's balance over all its outcomes."""
    return (balances.join(tokens.select(F.col("position_id").alias("token_id"), "condition_id"), "token_id")
            .groupBy("condition_id").agg(F.sum("balance").alias("open_interest")))


def open_interest(balances: DataFrame, tokens: DataFrame, markets: DataFrame) -> DataFrame:
    """Sum of all holders' balances over all outcomes of each market, negatives included."""
    j = markets.select("condition_id").join(balances_by_market(balances, tokens), "condition_id", "left")
    return j.select("condition_id", _volume("open_interest"))


def recent_yes_trades(facts: DataFrame, n: int = 100) -> DataFrame:
    """Per market, its newest ``n`` outcome-0 facts in chain order; rn 1 is newest."""
    w = Window.partitionBy("condition_id").orderBy(F.col("block_number").desc(), F.col("log_index").desc(),
                                                   F.col("tx_hash").desc())
    ranked = (facts.where(F.col("outcome_index") == 0)
              .select("condition_id", "tx_hash", "log_index", "block_number", "block_timestamp", "price",
                      "collateral_amount")
              .withColumn("rn", F.row_number().over(w))
              .where(F.col("rn") <= n))
    return ranked.select("condition_id", F.col("rn").cast("int").alias("rn"), "tx_hash", "log_index",
                         "block_number", "block_timestamp", "price", "collateral_amount")


def sample_stats(sample: DataFrame, as_of) -> DataFrame:
    """Price and volume statistics of each market's sample, one row per market.

    current = price at rn 1; oldest = price at the largest rn; base_W = price of
    the oldest sample row inside the trailing W, else current. The newer half is
    rn <= floor(k/2). Volatility is the population standard deviation.
    """
    rn = F.col("rn")
    since12 = timeutil.minus(as_of, timedelta(hours=12))
    since24 = timeutil.minus(as_of, timedelta(hours=24))
    with_k = sample.withColumn("k", F.count("*").over(Window.partitionBy("condition_id")))
    half = F.floor(F.col("k") / 2)
    return with_k.groupBy("condition_id").agg(
        F.min_by("price", rn).alias("current"),
        F.max_by("price", rn).alias("oldest"),
        F.max_by("price", F.when(F.col("block_timestamp") > since12, rn)).alias("base12"),
        F.max_by("price", F.when(F.col("block_timestamp") > since24, rn)).alias("base24"),
        F.coalesce(F.sum(F.when(rn <= half, F.col("collateral_amount"))), F.lit(0)).alias("recent_volume"),
        F.coalesce(F.sum(F.when(rn > half, F.col("collateral_amount"))), F.lit(0)).alias("older_volume"),
        F.stddev_pop(F.col("price").cast("double")).alias("volatility"),
        F.count("*").alias("k"))


def _pct_change(current, base):
    return F.when(base <= 0, F.lit(0)).otherwise((current - base) * 100 / base)


def latest_prices(stats: DataFrame) -> DataFrame:
    return stats.select("condition_id", F.col("current").cast(PRICE).alias("yes_price"),
                        (F.lit(1) - F.col("current")).cast(PRICE).alias("no_price"))


def price_changes(stats: DataFrame) -> DataFrame:
    cur = F.col("current")
    b12 = F.coalesce(F.col("base12"), cur)
    b24 = F.coalesce(F.col("base24"), cur)
    return stats.select("condition_id",
                        ratio(_pct_change(cur, b12)).alias("price_12h_change_pct"),
                        ratio(_pct_change(cur, b24)).alias("price_24h_change_pct"))


def price_momentum(stats: DataFrame) -> DataFrame:
    old = F.col("oldest")
    return stats.select("condition_id",
                        ratio(F.when(old <= 0, F.lit(0)).otherwise((F.col("current") - old) / old))
                        .alias("price_momentum"))


def volume_momentum(stats: DataFrame) -> DataFrame:
    return stats.select("condition_id", _volume_momentum(F.col("recent_volume"), F.col("older_volume"))
                        .alias("volume_momentum"))


def price_volatility(stats: DataFrame) -> DataFrame:
    return stats.select("condition_id", ratio(F.col("volatility")).alias("adjusted_volatility"))


def ratio(value) -> F.Column:
    """Round half away from zero to 4 decimals; NULL when the result does not fit decimal(10,4)."""
    return F.round(value, 4).try_cast(RATIO)


def exact_ratio(part, whole) -> F.Column:
    """``part / whole`` (``whole`` above 0) rounded once, half away from zero, to 4 decimals; NULL when it doesn't fit.

    Decimal division rounds to fewer digits than the quotient has, so the
    rounded quotient is found by whole-number division instead.
    """
    part, whole = part.cast("decimal(30,6)"), whole.cast("decimal(30,6)")
    steps = F.call_function("div", F.abs(part) * F.lit(20_000) + whole, whole * F.lit(2))
    size = (steps.cast("decimal(20,0)") / F.lit(10_000)).try_cast(RATIO)
    return F.when(F.abs(part) / F.lit(1_000_000) < whole, F.when(part < 0, -size).otherwise(size)).try_cast(RATIO)


def _volume_momentum(recent, older) -> F.Column:
    return F.when(older <= 0, F.lit(0).cast(RATIO)).otherwise(exact_ratio(recent - older, older))


def _turnover(volume_24h, liquidity, has_sample):
    return (F.when(~has_sample, F.lit(None))
            .when(liquidity <= 0, F.lit(0).cast(RATIO))
            .otherwise(exact_ratio(volume_24h, liquidity)))


def turnover_ratio(volumes: DataFrame, liquidity: DataFrame | None, stats: DataFrame,
                   markets: DataFrame) -> DataFrame:
    """24h volume / stated liquidity; 0 without positive liquidity; NULL without a sample."""
    base = markets.select("condition_id")
    if liquidity is not None:
        base = base.join(liquidity.select("condition_id", "total_liquidity"), "condition_id", "left")
    else:
        base = base.withColumn("total_liquidity", F.lit(None).cast(AMOUNT))
    j = (base.join(volumes.select("condition_id", "volume_24h"), "condition_id", "left")
         .join(stats.select("condition_id", F.lit(True).alias("_has_sample")), "condition_id", "left"))
    liq = F.coalesce(F.col("total_liquidity"), F.lit(0)).cast(AMOUNT)
    turnover = _turnover(F.col("volume_24h"), liq, F.col("_has_sample").isNotNull())
    return j.select("condition_id", liq.alias("total_liquidity"), turnover.alias("turnover_ratio"))


METRIC_COLUMNS = ("condition_id", "volume_1h", "volume_4h", "volume_12h", "volume_24h", "volume_7d",
                  "trade_count_24h", "unique_traders_24h", "open_interest", "yes_price", "no_price",
                  "price_12h_change_pct", "price_24h_change_pct", "price_momentum", "volume_momentum",
                  "adjusted_volatility", "total_liquidity", "turnover_ratio", "computed_at_block")


def market_metrics(markets: DataFrame, facts: DataFrame, unique_trades: DataFrame, balances: DataFrame,
                   tokens: DataFrame, liquidity: DataFrame | None, as_of, ids: DataFrame | None = None,
                   n: int = 100) -> DataFrame:
    """The metrics snapshot: one row per market.

    ``ids`` (a DataFrame with ``condition_id``) restricts the refresh; unknown ids
    are ignored. ``computed_at_block`` is the highest block over all facts up to
    ``as_of`` (NULL when there are none), the same on every row.
    """
    if ids is not None:
        markets = markets.join(ids.select("condition_id").distinct(), "condition_id", "left_semi")
        facts = facts.join(ids.select("condition_id").distinct(), "condition_id", "left_semi")
    # Three passes over the facts: trailing activity, 24h traders and the newest-n
    # sample. Each is reduced to one row per market before it meets the others.
    activity = trailing_activity(facts, as_of).select("condition_id", *VOLUME_COLUMNS[:-1], "trade_count_24h")
    traders = traders_24h(facts, as_of)
    oi = balances_by_market(balances, tokens)
    stats = sample_stats(recent_yes_trades(facts, n), as_of).select(
        "condition_id", "current", "base12", "base24", "oldest", "recent_volume", "older_volume", "volatility",
        "k")
    head = (unique_trades.where(F.col("block_timestamp") <= timeutil.ts(as_of))
            .agg(F.max("block_number").alias("computed_at_block")))
    j = (markets.select("condition_id")
         .join(activity, "condition_id", "left")
         .join(traders, "condition_id", "left")
         .join(oi, "condition_id", "left")
         .join(stats, "condition_id", "left"))
    if liquidity is not None:
        j = j.join(liquidity.select("condition_id", "total_liquidity"), "condition_id", "left")
    else:
        j = j.withColumn("total_liquidity", F.lit(None).cast(AMOUNT))
    j = j.crossJoin(F.broadcast(head))
    cur = F.col("current")
    old = F.col("oldest")
    older = F.col("older_volume")
    liq = F.coalesce(F.col("total_liquidity"), F.lit(0)).cast(AMOUNT)
    volume_24h = F.coalesce(F.col("volume_24h"), F.lit(0)).cast(AMOUNT)
    return j.select(
        "condition_id", *[_volume(c) for c in VOLUME_COLUMNS[:-1]],
        _count("trade_count_24h"), _count("unique_traders_24h"), _volume("open_interest"),
        cur.cast(PRICE).alias("yes_price"), (F.lit(1) - cur).cast(PRICE).alias("no_price"),
        ratio(_pct_change(cur, F.coalesce(F.col("base12"), cur))).alias("price_12h_change_pct"),
        ratio(_pct_change(cur, F.coalesce(F.col("base24"), cur))).alias("price_24h_change_pct"),
        ratio(F.when(old <= 0, F.lit(0)).otherwise((cur - old) / old)).alias("price_momentum"),
        F.when(cur.isNotNull(), _volume_momentum(F.col("recent_volume"), older)).alias("volume_momentum"),
        ratio(F.col("volatility")).alias("adjusted_volatility"),
        liq.alias("total_liquidity"),
        _turnover(volume_24h, liq, F.col("k").isNotNull()).alias("turnover_ratio"),
        F.col("computed_at_block").cast("long").alias("computed_at_block"))


def refresh_metrics(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Next metrics table: refreshed markets replace their rows, others keep theirs."""
    kept = stored.join(fresh.select("condition_id"), "condition_id", "left_anti")
    return kept.unionByName(fresh)
