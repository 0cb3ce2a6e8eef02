"""Watching the catalog: every version of a market with its time, and price targets that contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.scans import exclusive_running
from ..session import stage
from .catalog import normalize_catalog_markets, iso_date

STATE = ("question", "yes_price", "no_price", "volume_usd", "liquidity_usd", "is_active")
SIGHTING_KEY = ("page_no", "pos")


def market_sightings(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Each typed market of each page with ``ts``, the time at which the page was fetched."""
    times = pages.select("page_no", F.col("fetched_at").alias("ts"))
    return (normalize_catalog_markets(docs).where("id is not null").join(times, "page_no")
            .select(*SIGHTING_KEY, "id", "ts", *STATE))


def market_versions(sightings: DataFrame) -> DataFrame:
    """One row per version of a market: its state, when it held, and how often it was seen.

    Of sightings at the same time the last of the highest page counts. A market
    seen very often is worked on day by day instead of in one task.
    """
    spark, day = sightings.sparkSession, F.unix_date(F.to_date("ts"))
    seen = sightings.groupBy("id", "ts").agg(F.max_by(F.struct(*STATE), F.struct(*SIGHTING_KEY)).alias("state"))
    changes = exclusive_running(stage(spark, seen, "market-sightings"), ["id"], ["ts"], day, lasts={"before": F.col("state")})
    changes = changes.select("id", "ts", "state", (~F.col("state").eqNullSafe(F.col("before"))).alias("is_new"))
    numbered = exclusive_running(stage(spark, changes, "market-changes"), ["id"], ["ts"], day,
                                 sums={"earlier": F.col("is_new").cast("long")})
    version = F.col("earlier") + F.col("is_new").cast("long")
    # The first sighting of a version also ends the one before.
    never, ts, state = F.lit(None).cast("timestamp"), F.col("ts"), F.col("state")
    seen_here = F.struct(version.alias("version"), ts.alias("seen"), never.alias("ended"), state.alias("state"))
    ended = F.struct(F.when(F.col("is_new"), version - 1).alias("version"), never.alias("seen"), ts.alias("ended"),
                     F.when(F.lit(False), state).alias("state"))
    events = numbered.select("id", F.inline(F.array(seen_here, ended)))
    return events.where("version > 0").groupBy("id", "version").agg(
        F.max("state").alias("state"), F.min("seen").alias("valid_from"), F.min("ended").alias("valid_to"),
        F.count("seen").alias("sightings")).select("id", "version", "state.*", "valid_from", "valid_to", "sightings")


# A dollar amount: digits, perhaps with commas between them and decimals, then k or m for thousands or millions.
AMOUNT_PATTERN = r"\$([0-9]+(?:,[0-9]+)*(?:\.[0-9]+)?)(?:([km])(?![\p{L}\p{N}_]))?"


def mispriced_thresholds(docs: DataFrame) -> DataFrame:
    """Pairs of markets that ask the same of two amounts, where the harder target ends no later and yet is dearer.

    The higher amount is the harder one, unless the question has the word below
    or under. Questions are compared without the amount's value. Only markets of
    one question meet each other.
    """
    ends = F.coalesce(F.col("d.endDateIso"), F.col("d.end_date_iso"))
    typed = normalize_catalog_markets(docs).select(
        "page_no", "pos", "id", "question", "yes_price", "is_active", "parse_error")
    prices = F.size(F.from_json("d.outcomePrices", "array<string>"))
    more = docs.select("page_no", "pos", iso_date(ends).alias("ends"), prices.alias("n_prices"))
    markets = typed.join(more, ["page_no", "pos"]).where("id is not null")
    fields = [c for c in markets.columns if c != "id"]
    last = markets.groupBy("id").agg(F.max_by(F.struct(*fields), F.struct("page_no", "pos")).alias("m")).select("id", "m.*")
    usable = last.where("is_active and not parse_error and n_prices >= 2 and ends is not null")

    question = F.trim(F.regexp_replace(F.lower("question"), r"(?U)\s+", " "))
    asked = usable.select("id", "yes_price", "ends", question.alias("question")).where(
        F.regexp_count("question", F.lit(AMOUNT_PATTERN)) == 1)
    digits = F.regexp_replace(F.regexp_extract("question", AMOUNT_PATTERN, 1), ",", "").try_cast("decimal(30,12)")
    unit = F.regexp_extract("question", AMOUNT_PATTERN, 2)
    factor = F.when(unit == "k", 1_000).when(unit == "m", 1_000_000).otherwise(1).cast("decimal(7,0)")
    sign = F.when(F.col("question").rlike(r"(?U)\b(below|under)\b"), -1).otherwise(1)
    targets = stage(docs.sparkSession, asked.select(
        "id", "yes_price", "ends", F.regexp_replace("question", AMOUNT_PATTERN, r"\$").alias("asks"),
        (digits * factor).cast("decimal(38,6)").alias("amount"), sign.alias("sign")).where("amount is not null"), "price-targets")
    h, e = targets.alias("h"), targets.alias("e")
    contradicts = ((F.col("h.asks") == F.col("e.asks")) & (F.col("h.amount") * F.col("h.sign") > F.col("e.amount") * F.col("h.sign"))
                   & (F.col("h.ends") <= F.col("e.ends")) & (F.col("h.yes_price") > F.col("e.yes_price")))
    return h.join(e, contradicts).select(
        F.col("h.id").alias("harder_id"), F.col("e.id").alias("easier_id"), F.col("h.amount").alias("harder_amount"),
        F.col("e.amount").alias("easier_amount"), (F.col("h.yes_price") - F.col("e.yes_price")).alias("gap"))
