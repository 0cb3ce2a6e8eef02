"""Logged catalog requests: intents, filters, and the catalog items each request returns.

Answering every request does not search the catalog once per request. The
catalog is ranked once per (kind, topic, volume floor): one broadcast join of
the items with the fixed topic list (28 words), a window group limit keeping the
first 100 per combination, so the ranked table is bounded by
2 kinds x 29 topics x 2 floors x 100 rows whatever the catalog size. Requests
then meet it with an equi-join on (kind, topic, floor) and a ``rank <= limit``
filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as tx

MAX_LIMIT = 100
TRENDING_FLOOR = 1000.0


def label_request_intents(requests: DataFrame) -> DataFrame:
    """Intent of each request by ordered keyword groups; ``general`` when none hits."""
    t = tx.request_text("query")
    intent = F.lit("general")
    for name, words in reversed(tx.INTENT_KEYWORDS):
        intent = F.when(tx.contains_any(t, words), F.lit(name)).otherwise(intent)
    return requests.select("request_id", intent.alias("intent"))


def tag_request_filters(requests: DataFrame) -> DataFrame:
    """Result limit, topic and active-only flag of each request."""
    t = tx.request_text("query")
    digits = F.regexp_extract(t, tx.LIMIT_PATTERN, 1)
    number = F.when(digits != "", F.least(digits.try_cast("decimal(38,0)"), F.lit(MAX_LIMIT)))
    limit = (F.when(number.isNotNull(), number)
             .when(t.contains("few"), F.lit(5))
             .when(t.contains("many") | t.contains("all"), F.lit(50))
             .otherwise(F.lit(20)))
    return requests.select("request_id", limit.cast("int").alias("result_limit"),
                           tx.first_match(t, tx.TOPICS).alias("topic"),
                           tx.contains_any(t, tx.ACTIVE_WORDS).alias("active_only"))


def _ranked(items: DataFrame, kind: str, fields) -> DataFrame:
    """Items ranked in catalog order per (topic, floor), first ``MAX_LIMIT`` kept."""
    spark = items.sparkSession
    topics = spark.createDataFrame([(t,) for t in tx.TOPICS], "topic string")
    base = items.select("page_no", "pos", "id", "volume_usd", *[f.alias(f"_f{i}") for i, f in enumerate(fields)])
    hit = F.lit(False)
    for i in range(len(fields)):
        hit = hit | F.coalesce(F.lower(F.col(f"_f{i}")).contains(F.col("topic")), F.lit(False))
    with_topic = base.join(F.broadcast(topics), hit, "inner").select("page_no", "pos", "id", "volume_usd", "topic")
    no_topic = base.select("page_no", "pos", "id", "volume_usd", F.lit(None).cast("string").alias("topic"))
    both = with_topic.unionByName(no_topic)
    floors = spark.createDataFrame([(0.0,), (TRENDING_FLOOR,)], "min_volume double")
    floored = both.crossJoin(F.broadcast(floors)).where(F.col("volume_usd") >= F.col("min_volume"))
    w = Window.partitionBy("topic", "min_volume").orderBy("page_no", "pos")
    ranked = floored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= MAX_LIMIT)
    return ranked.select(F.lit(kind).alias("kind"), "topic", "min_volume", F.col("rank").cast("int"),
                         "page_no", "pos", "id")


def match_requests(requests: DataFrame, markets: DataFrame, events: DataFrame) -> DataFrame:
    """Every request with the catalog markets and events it returns, ranked in catalog order.

    ``markets`` are typed active markets (cleaned question and description);
    ``events`` are active event rollups (cleaned title and description).
    """
    intents = label_request_intents(requests)
    filters = tag_request_filters(requests)
    req = intents.join(filters, "request_id")
    kinds = (F.when(F.col("intent") == "events", F.array(F.lit("event")))
             .when(F.col("intent") == "markets", F.array(F.lit("market")))
             .otherwise(F.array(F.lit("market"), F.lit("event"))))
    floor = F.when(F.col("intent") == "trending", F.lit(TRENDING_FLOOR)).otherwise(F.lit(0.0))
    wanted = req.select("request_id", F.explode(kinds).alias("kind"), "topic", floor.alias("min_volume"),
                        "result_limit")
    ranked = (_ranked(markets, "market", [F.col("question"), F.col("description")])
              .unionByName(_ranked(events, "event", [F.col("title"), F.col("description")])))
    # The ranked table is bounded (see module notes), so broadcasting it is safe.
    cond = ((wanted["kind"] == ranked["kind"]) & wanted["topic"].eqNullSafe(ranked["topic"])
            & (wanted["min_volume"] == ranked["min_volume"]) & (ranked["rank"] <= wanted["result_limit"]))
    j = wanted.join(F.broadcast(ranked), cond, "inner")
    return j.select("request_id", wanted["kind"], ranked["rank"], "page_no", "pos", "id")
