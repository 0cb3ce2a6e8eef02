"""Listings and top-k reports over markets and trades.

Global top-k is ``orderBy().limit()`` (a take-ordered plan: each task keeps its
own k rows, the final merge sees tasks x k rows). Per-group top-k is a
``row_number`` filter, planned as a window group limit that cuts rows before
the shuffle, so a busy market never ships more than k rows per map task.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import timeutil
from ..functions.scans import exclusive_running, global_row_number

ACTIVE_MARKET_COLUMNS = ("rank", "condition_id", "question", "description", "category", "end_date", "resolved",
                         "created_at", "volume_1h", "volume_4h", "volume_12h", "volume_24h", "yes_price",
                         "no_price", "total_liquidity", "open_interest", "trade_count_24h", "unique_traders_24h",
                         "price_12h_change_pct", "price_24h_change_pct", "turnover_ratio", "price_momentum")


def top_k(df: DataFrame, order: list[Column], limit: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows by ``order`` numbered 1..limit (all rows when ``limit`` is None).

    With a limit the numbering window runs over at most ``limit`` rows. Without
    one the numbering is spread over the tasks of a distributed sort.
    """
    if limit is None:
        return global_row_number(df, order, rank_col)
    df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int"))


def unresolved_with_metrics(markets: DataFrame, metrics: DataFrame) -> DataFrame:
    """Unresolved markets left-joined to their metrics row (no ranking)."""
    m = markets.where(~F.col("resolved")).select("condition_id", "question", "description", "category",
                                                  "end_date", "resolved", "created_at")
    return m.join(metrics, "condition_id", "left")


def _volume_order() -> list[Column]:
    return [F.coalesce(F.col("volume_24h"), F.lit(0)).desc(), F.col("condition_id").asc()]


def active_markets(markets: DataFrame, metrics: DataFrame, limit: int = 50) -> DataFrame:
    """Unresolved markets with their metrics, by 24h volume (missing as 0) descending, then id."""
    return top_k(unresolved_with_metrics(markets, metrics), _volume_order(), limit).select(*ACTIVE_MARKET_COLUMNS)


def markets_in_category(markets: DataFrame, metrics: DataFrame, category: str, limit: int = 20) -> DataFrame:
    """The active listing restricted to one category (ignoring case, no trimming), ranked 1..limit.

    The category filter runs before the top-k, so no ranking over all markets is needed.
    """
    sel = unresolved_with_metrics(markets, metrics).where(F.lower(F.col("category")) == category.lower())
    return top_k(sel, _volume_order(), limit).select("rank", "condition_id", "category", "volume_24h")


def _ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only, as a case-insensitive LIKE on ASCII does."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def like_pattern(q: str) -> str:
    """A LIKE pattern matching ``q`` anywhere; ``%`` and ``_`` in ``q`` stay wildcards."""
    return "%" + q.replace("\\", "\\\\") + "%"


def search_indexed_markets(markets: DataFrame, simple_metrics: DataFrame, q: str, limit: int = 20) -> DataFrame:
    """Stored markets (resolved included) whose question, description or category contains ``q``."""
    pat = like_pattern(q.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")))
    hit = None
    for c in ("question", "description", "category"):
        h = F.coalesce(_ascii_lower(F.col(c)).like(pat), F.lit(False))
        hit = h if hit is None else (hit | h)
    sel = markets.where(hit).select("condition_id", "question")
    j = sel.join(simple_metrics.select("condition_id", "volume_24h"), "condition_id", "left")
    order = [F.coalesce(F.col("volume_24h"), F.lit(0)).desc(), F.col("condition_id").asc()]
    return top_k(j, order, limit).select("rank", "condition_id", "question", "volume_24h")


def market_trades(facts: DataFrame, limit: int = 100) -> DataFrame:
    """Per market, its newest ``limit`` facts of any outcome; rn 1 newest."""
    w = Window.partitionBy("condition_id").orderBy(F.col("block_number").desc(), F.col("log_index").desc(),
                                                   F.col("tx_hash").desc())
    ranked = facts.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= limit)
    return ranked.select("condition_id", F.col("rn").cast("int").alias("rn"), "tx_hash", "log_index",
                         "outcome_index", "trader", "is_buy", "token_amount", "collateral_amount", "price",
                         "block_timestamp")


def recent_trades(facts: DataFrame, limit: int = 100) -> DataFrame:
    """The ``limit`` newest facts overall; rn 1 newest."""
    order = [F.col("block_number").desc(), F.col("log_index").desc(), F.col("tx_hash").desc()]
    return top_k(facts, order, limit, "rn").select("rn", "tx_hash", "log_index", "condition_id", "outcome_index",
                                                   "trader", "price", "collateral_amount", "block_timestamp")


def price_history_range(ticks: DataFrame, as_of, hours: int = 24, segment_seconds: int = 3600) -> DataFrame:
    """Ticks with ``as_of - hours < ts <= as_of``, numbered per market oldest first.

    The number is a running count per market, computed per time segment with
    offsets across segments, so a busy market's ticks spread over several tasks.
    """
    if not 1 <= hours <= 168:
        raise ValueError("hours must be between 1 and 168")
    sel = ticks.where((F.col("ts") > timeutil.minus(as_of, timedelta(hours=hours)))
                      & (F.col("ts") <= timeutil.ts(as_of)))
    segment = F.floor(F.unix_seconds(F.col("ts")) / F.lit(segment_seconds))
    numbered = exclusive_running(sel, ["condition_id"], ["ts", "tx_hash", "log_index"], segment,
                                 sums={"_before": F.lit(1)})
    return numbered.select("condition_id", (F.col("_before") + 1).cast("int").alias("seq"), "ts", "outcome_index",
                           F.col("close").alias("price"), "volume")


def recently_traded_markets(facts: DataFrame, as_of, cap: int | None = None) -> DataFrame:
    """Distinct markets with a known-token fact in the last hour; ``cap`` keeps the first ids."""
    ids = (facts.where(F.col("block_timestamp") > timeutil.minus(as_of, timedelta(hours=1)))
           .select("condition_id").distinct())
    if cap is not None:
        ids = ids.orderBy("condition_id").limit(cap)
    return ids


def recently_traded_with_fallback(unique_trades: DataFrame, tokens: DataFrame, markets: DataFrame,
                                  as_of) -> DataFrame:
    """Markets traded in 24 hours; an unknown token is named by its first 64 characters."""
    recent = unique_trades.where((F.col("block_timestamp") <= timeutil.ts(as_of))
                                 & (F.col("block_timestamp") > timeutil.minus(as_of, timedelta(hours=24))))
    toks = recent.select("token_id").distinct()
    t = tokens.select(F.col("position_id").alias("token_id"), "condition_id")
    ids = (toks.join(t, "token_id", "left")
           .select(F.coalesce(F.col("condition_id"), F.substring("token_id", 1, 64)).alias("market_id"))
           .distinct())
    known = markets.select(F.col("condition_id").alias("market_id"), F.lit(True).alias("_k"))
    return (ids.join(known, "market_id", "left")
            .select("market_id", F.coalesce(F.col("_k"), F.lit(False)).alias("known")))
