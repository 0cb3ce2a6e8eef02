"""Platform summaries and the simpler per-market metric definition.

One-row summaries are global aggregates: each map task sends one partial row,
so they cost a scan and nothing more. Combined summaries join one-row results
with a broadcast cross join (one row each, a fixed size).
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import timeutil
from .metrics import AMOUNT, PRICE


def price_as_of(facts: DataFrame, as_of, lookback: timedelta = timedelta(hours=24)) -> DataFrame:
    """Per market with facts: the latest price and the last price at or before ``as_of - lookback``."""
    cutoff = timeutil.minus(as_of, lookback)
    order = F.struct("block_number", "log_index", "tx_hash")
    per = facts.groupBy("condition_id").agg(
        F.max_by("price", order).alias("latest_price"),
        F.max_by("price", F.when(F.col("block_timestamp") <= cutoff, order)).alias("price_24h_ago"))
    base = F.col("price_24h_ago")
    change = F.when(base.isNull() | (base == 0), F.lit(0)).otherwise(F.col("latest_price") - base)
    return per.select("condition_id", F.col("latest_price").cast(PRICE).alias("latest_price"),
                      base.cast(PRICE).alias("price_24h_ago"), change.cast(PRICE).alias("change"))


def simple_market_metrics(markets: DataFrame, facts: DataFrame, as_of) -> DataFrame:
    """Per market: 24h count and traders; 24h, 7d and all-time volume; last price of any
    outcome (0.5 without facts); the as-of change; a placeholder liquidity."""
    since24 = timeutil.minus(as_of, timedelta(hours=24))
    since7d = timeutil.minus(as_of, timedelta(days=7))
    ts = F.col("block_timestamp")
    per = facts.groupBy("condition_id").agg(
        F.count_if(ts > since24).alias("trade_count_24h"),
        F.sum(F.when(ts > since24, F.col("collateral_amount"))).alias("volume_24h"),
        F.sum(F.when(ts > since7d, F.col("collateral_amount"))).alias("volume_7d"),
        F.sum("collateral_amount").alias("volume_all"))
    traders = (facts.where(ts > since24).select("condition_id", "trader").distinct()
               .groupBy("condition_id").agg(F.count("*").alias("unique_traders_24h")))
    prices = price_as_of(facts, as_of)
    j = (markets.select("condition_id")
         .join(per, "condition_id", "left")
         .join(traders, "condition_id", "left")
         .join(prices, "condition_id", "left"))
    v24 = F.coalesce(F.col("volume_24h"), F.lit(0)).cast(AMOUNT)
    yes = F.coalesce(F.col("latest_price"), F.lit(0.5).cast(PRICE))
    liq = F.when(v24 > 0, v24 * F.lit(2.5).cast("decimal(2,1)")).otherwise(F.lit(1000))
    return j.select(
        "condition_id",
        F.coalesce("trade_count_24h", F.lit(0)).cast("long").alias("trade_count_24h"),
        F.coalesce("unique_traders_24h", F.lit(0)).cast("long").alias("unique_traders_24h"),
        v24.alias("volume_24h"),
        F.coalesce(F.col("volume_7d"), F.lit(0)).cast(AMOUNT).alias("volume_7d"),
        F.coalesce(F.col("volume_all"), F.lit(0)).cast(AMOUNT).alias("volume_all"),
        yes.cast(PRICE).alias("yes_price"), (F.lit(1) - yes).cast(PRICE).alias("no_price"),
        F.coalesce(F.col("change"), F.lit(0)).cast(PRICE).alias("price_change_24h"),
        liq.cast(AMOUNT).alias("liquidity"))


def market_detail(markets: DataFrame, simple_metrics: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Each market, resolved or not, with its simple metrics or NULLs."""
    if ids is not None:
        markets = markets.join(ids.select("condition_id"), "condition_id", "left_semi")
    j = markets.select("condition_id", "question", "category", "resolved").join(
        simple_metrics.select("condition_id", "volume_24h", "yes_price", "trade_count_24h"), "condition_id", "left")
    return j.select("condition_id", "question", "category", "resolved", "volume_24h", "yes_price",
                    "trade_count_24h")


def platform_totals(markets: DataFrame, facts_all: DataFrame, blocks: DataFrame) -> DataFrame:
    """Market counts, all-time trades, volume and traders, and the highest block."""
    m = markets.agg(F.count("*").alias("total_markets"), F.count_if(F.col("resolved")).alias("resolved_markets"))
    t = facts_all.agg(F.count("*").alias("total_trades"),
                      F.coalesce(F.sum("collateral_amount"), F.lit(0)).cast(AMOUNT).alias("total_volume"),
                      F.count_distinct("trader").alias("unique_traders"))
    b = blocks.agg(F.max("number").alias("latest_block"))
    j = m.crossJoin(F.broadcast(t)).crossJoin(F.broadcast(b))
    return j.select(F.col("total_markets").cast("long"),
                    (F.col("total_markets") - F.col("resolved_markets")).cast("long").alias("active_markets"),
                    F.col("resolved_markets").cast("long"), F.col("total_trades").cast("long"), "total_volume",
                    F.col("unique_traders").cast("long"), F.col("latest_block").cast("long"))


def indexer_stats(markets: DataFrame, facts_all: DataFrame, metrics: DataFrame, as_of) -> DataFrame:
    """Markets, trades, summed 24h volume, distinct 24h traders and the highest trade block."""
    since24 = timeutil.minus(as_of, timedelta(hours=24))
    m = markets.agg(F.count("*").alias("total_markets"),
                    F.count_if(~F.col("resolved")).alias("unresolved_markets"))
    t = facts_all.agg(F.count("*").alias("total_trades"), F.max("block_number").alias("latest_block"))
    tr = facts_all.where(F.col("block_timestamp") > since24).agg(
        F.count_distinct("trader").alias("traders_24h"))
    v = metrics.agg(F.sum("volume_24h").cast(AMOUNT).alias("volume_24h"))
    j = m.crossJoin(F.broadcast(t)).crossJoin(F.broadcast(tr)).crossJoin(F.broadcast(v))
    return j.select(F.col("total_markets").cast("long"), F.col("unresolved_markets").cast("long"),
                    F.col("total_trades").cast("long"), "volume_24h", F.col("traders_24h").cast("long"),
                    F.col("latest_block").cast("long"))


def table_counts(unique_trades: DataFrame, markets: DataFrame, stats: DataFrame) -> DataFrame:
    """Row counts of stored trades, conditions and users, labelled."""
    def labelled(df: DataFrame, label: str) -> DataFrame:
        return df.agg(F.count("*").cast("long").alias("row_count")).select(F.lit(label).alias("label"),
                                                                           "row_count")
    return (labelled(unique_trades, "Trades").unionByName(labelled(markets, "Conditions"))
            .unionByName(labelled(stats, "Users")))
