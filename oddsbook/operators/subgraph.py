"""Subgraph jobs: typed market-maker pools and redemptions, their listings and summaries.

Items come from :func:`oddsbook.sources.catalog.subgraph_items`. Numbers and
epoch seconds arrive as text and are read with ``try_cast``, so a bad value
becomes NULL instead of failing the job. Top-k listings are ``orderBy().limit()``
and one-row summaries join as broadcast one-row tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.scans import global_row_number

POOL_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("question", T.StringType()),
    T.StructField("outcomes", T.ArrayType(T.StringType())),
    T.StructField("outcomeTokenPrices", T.ArrayType(T.StringType())),
    T.StructField("creator", T.StringType()), T.StructField("creationTimestamp", T.StringType()),
    T.StructField("lastActiveDay", T.StringType()), T.StructField("usdVolumeBeforeFees", T.StringType()),
    T.StructField("usdLiquidityMeasure", T.StringType()),
    T.StructField("collateralToken", T.StructType([
        T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()),
        T.StructField("name", T.StringType()), T.StructField("decimals", T.StringType())])),
    T.StructField("conditions", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])

REDEMPTION_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                                  for n in ("id", "payout", "redeemer", "timestamp", "condition")])

TRADE_SCHEMA = T.StructType([T.StructField(n, T.StringType())
                             for n in ("id", "timestamp", "trader", "collateralAmount", "outcomeTokensAmount",
                                       "fpmmAddress", "outcomeIndex")])

POSITION_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in ("id", "condition", "outcomeIndex")])

# The crypto terms searched by the multi-topic listing, in order.
CRYPTO_TERMS = ("bitcoin", "ethereum", "crypto", "btc", "eth", "solana", "dogecoin")


def of_entity(items: DataFrame, entity: str, schema: T.StructType) -> DataFrame:
    return (items.where(F.col("entity") == entity)
            .select("page_no", "pos", "id", F.from_json("item", schema, {"mode": "PERMISSIVE"}).alias("x")))


_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799  # years 1 to 9999


def _num(c: Column) -> Column:
    """Text as a double; the cast alone would also read suffixes such as ``1.5d``."""
    return F.when(F.trim(c).rlike(_NUMBER), F.trim(c).try_cast("double"))


def _epoch(c: Column) -> Column:
    secs = F.trim(c).try_cast("long")
    return F.when(secs.between(_FIRST_SECOND, _LAST_SECOND), F.timestamp_seconds(secs))


def normalize_amm_markets(items: DataFrame) -> DataFrame:
    pools = of_entity(items, "fixedProductMarketMakers", POOL_SCHEMA)
    return pools.select(
        "page_no", "pos", "id", F.col("x.question").alias("question"),
        _epoch(F.col("x.creationTimestamp")).alias("created_at"),
        _epoch(F.col("x.lastActiveDay")).alias("last_active_at"),
        F.transform("x.outcomeTokenPrices", lambda p: _num(p)).alias("prices"),
        _num(F.col("x.usdVolumeBeforeFees")).alias("volume_usd"),
        _num(F.col("x.usdLiquidityMeasure")).alias("liquidity_usd"),
        F.col("x.collateralToken.symbol").alias("collateral_symbol"),
        F.transform("x.conditions", lambda c: c["id"]).alias("condition_ids"))


def normalize_redemptions(items: DataFrame) -> DataFrame:
    r = of_entity(items, "redemptions", REDEMPTION_SCHEMA)
    raw = F.trim(F.col("x.payout"))
    # Moving the point in the text keeps all 38 digits, which a division would round.
    digits = F.regexp_extract(raw, "^[+-]?0*([0-9]+)$", 1)
    padded = F.lpad(digits, F.greatest(F.length(digits), F.lit(7)), F.lit("0"))
    sign = F.when(raw.startswith("-"), "-").otherwise("")
    payout = F.when(digits != "", F.concat(sign, F.regexp_replace(padded, "([0-9]{6})$", ".$1"))
                    .try_cast("decimal(38,6)"))
    return r.select("page_no", "pos", "id", payout.alias("payout_usd"), F.col("x.redeemer").alias("redeemer"),
                    F.col("x.condition").alias("condition"), _epoch(F.col("x.timestamp")).alias("redeemed_at"))


def _ranked(df: DataFrame, order, limit: int | None, name: str = "rank") -> DataFrame:
    if limit is None:
        return global_row_number(df, list(order), name)
    df = df.orderBy(*order).limit(limit)
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def pool_order() -> list[Column]:
    return [F.col("created_at").desc_nulls_last(), F.col("id").asc()]


def newest_amm_markets(pools: DataFrame, min_volume: float = 0, limit: int | None = 10) -> DataFrame:
    kept = pools.where(F.col("volume_usd") > F.lit(min_volume))
    return _ranked(kept, pool_order(), limit).select("rank", "id", "question", "created_at", "volume_usd")


def amm_topic_search(pools: DataFrame, topic: str = "bitcoin", limit: int | None = 5) -> DataFrame:
    kept = pools.where((F.col("volume_usd") > 0)
                       & F.coalesce(F.lower("question").contains(topic.lower()), F.lit(False)))
    return _ranked(kept, pool_order(), limit).select("rank", "id", "question", "created_at")


def multi_topic_markets(pools: DataFrame, terms=CRYPTO_TERMS, per_term: int = 3) -> DataFrame:
    """Up to ``per_term`` newest pools per term, in term order, each pool listed once.

    The term list is a fixed handful, joined by broadcast; the per-term cut is a
    window group limit.
    """
    spark = pools.sparkSession
    t = spark.createDataFrame([(i, term) for i, term in enumerate(terms)], "term_no int, term string")
    base = pools.where(F.col("volume_usd") > 0).select("id", "question", "created_at")
    hits = base.join(F.broadcast(t), F.coalesce(F.lower(base["question"]).contains(t["term"]), F.lit(False)))
    w = Window.partitionBy("term_no").orderBy(*pool_order())
    top = hits.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= per_term)
    first = (top.groupBy("id").agg(F.min_by(F.struct("term_no", "_r", "term", "question"),
                                            F.struct("term_no", "_r")).alias("f")))
    out = first.select("id", "f.term_no", "f._r", "f.term", "f.question")
    return out.withColumn("seq", F.row_number().over(Window.orderBy("term_no", "_r")).cast("int")) \
        .select("seq", "term", "id", "question")


def redemption_order() -> list[Column]:
    return [F.col("redeemed_at").desc_nulls_last(), F.col("id").desc()]


def recent_redemptions(redemptions: DataFrame, limit: int | None = 20) -> DataFrame:
    return _ranked(redemptions, redemption_order(), limit).select("rank", "id", "payout_usd", "redeemer",
                                                               "redeemed_at")


def largest_redemptions(redemptions: DataFrame, limit: int | None = 10) -> DataFrame:
    kept = redemptions.where(F.col("payout_usd").isNotNull())
    return _ranked(kept, (F.col("payout_usd").desc(), F.col("id").asc()), limit).select(
        "rank", "id", "payout_usd", "redeemer")


def redemption_activity(redemptions: DataFrame, n: int = 50) -> DataFrame:
    newest = redemptions.orderBy(*redemption_order()).limit(n)
    p = F.coalesce(F.col("payout_usd"), F.lit(0).cast("decimal(38,6)"))
    agg = newest.agg(F.sum(p).alias("t"), F.max(p).alias("m"), F.count("*").alias("c"))
    return agg.select(
        F.coalesce("t", F.lit(0)).cast("decimal(38,6)").alias("total_usd"),
        F.when(F.col("c") > 0, F.col("t").cast("double") / F.col("c")).otherwise(F.lit(0.0)).alias("mean_usd"),
        F.coalesce("m", F.lit(0)).cast("decimal(38,6)").alias("max_usd"),
        F.col("c").cast("long").alias("redemption_count"))


def subgraph_listing(items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` positions and conditions with the largest ids (binary string order)."""
    pos = of_entity(items, "positions", POSITION_SCHEMA).where(F.col("id").isNotNull())
    pos_first = pos.groupBy("id").agg(F.min_by(F.struct(F.col("x.condition").alias("condition"),
                                                        F.col("x.outcomeIndex").alias("oi")),
                                               F.struct("page_no", "pos")).alias("f"))
    order = (F.col("id").desc(),)
    positions = _ranked(pos_first, order, limit).select(
        F.lit("positions").alias("entity"), "rank", "id", F.col("f.condition").alias("condition"),
        F.trim(F.col("f.oi")).try_cast("int").alias("outcome_index"))
    cond = items.where((F.col("entity") == "conditions") & F.col("id").isNotNull()).select("id").distinct()
    conditions = _ranked(cond, order, limit).select(
        F.lit("conditions").alias("entity"), "rank", "id", F.lit(None).cast("string").alias("condition"),
        F.lit(None).cast("int").alias("outcome_index"))
    return positions.unionByName(conditions)


def recent_subgraph_trades(items: DataFrame, limit: int = 10) -> DataFrame:
    limit = min(limit, 100)
    tr = of_entity(items, "trades", TRADE_SCHEMA)
    typed = tr.select("id", F.col("x.trader").alias("trader"),
                      F.trim(F.col("x.timestamp")).try_cast("long").alias("timestamp_s"),
                      F.col("x.collateralAmount").alias("collateral_amount"),
                      F.col("x.outcomeTokensAmount").alias("outcome_tokens_amount"),
                      F.col("x.fpmmAddress").alias("fpmm_address"),
                      F.trim(F.col("x.outcomeIndex")).try_cast("int").alias("outcome_index"))
    return _ranked(typed, (F.col("timestamp_s").desc_nulls_last(), F.col("id").desc()), limit).select(
        "rank", "id", "trader", "timestamp_s", "collateral_amount", "outcome_tokens_amount", "fpmm_address",
        "outcome_index")


def activity_summary(pools: DataFrame, redemptions: DataFrame, items: DataFrame) -> DataFrame:
    busy = newest_amm_markets(pools, 0, 5).agg(F.count_if(F.col("volume_usd") > 100).alias("busy_new_pools"))
    recent = redemption_activity(redemptions, 50).select(F.col("total_usd").alias("recent_redeemed_usd"))
    largest = largest_redemptions(redemptions, 1).agg(F.max("payout_usd").alias("largest_payout_usd"))
    conds = subgraph_listing(items, 10).where(F.col("entity") == "conditions").agg(
        F.count("*").alias("condition_count"))
    j = busy.crossJoin(F.broadcast(recent)).crossJoin(F.broadcast(largest)).crossJoin(F.broadcast(conds))
    return j.select(F.col("busy_new_pools").cast("long"),
                    F.coalesce("recent_redeemed_usd", F.lit(0)).cast("decimal(38,6)").alias("recent_redeemed_usd"),
                    F.coalesce("largest_payout_usd", F.lit(0)).cast("decimal(38,6)").alias("largest_payout_usd"),
                    F.col("condition_count").cast("long"))
