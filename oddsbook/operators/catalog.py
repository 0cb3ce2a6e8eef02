"""Catalog jobs: status scans, typed markets, event rollups, keyword filters,
search, digests and expiry buckets over landed catalog documents.

Catalog order is ``(page_no, pos)``, the position of a document in the landed
replies; every "first n" follows it. Filters run before limits. Counts next to
a limited listing come from a global aggregate joined back as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as tx
from ..functions import timeutil
from ..functions.scans import global_row_number


def catalog_order() -> list[Column]:
    return [F.col("page_no").asc(), F.col("pos").asc()]


def status_filter(docs: DataFrame, active=True, closed=False, archived=False, tag: str | None = None) -> DataFrame:
    """Documents whose flags equal the parameters (missing never matches) and whose tags hold ``tag``."""
    cond = F.lit(True)
    for name, want in (("active", active), ("closed", closed), ("archived", archived)):
        if want is not None:
            cond = cond & F.coalesce(F.col(f"d.{name}") == F.lit(want), F.lit(False))
    if tag is not None:
        cond = cond & F.coalesce(F.array_contains(F.col("d.tags"), tag), F.lit(False))
    return docs.where(cond)


def scan_catalog_markets(docs: DataFrame, active=True, closed=False, archived=False,
                         tag: str | None = None) -> DataFrame:
    return status_filter(docs, active, closed, archived, tag).select("page_no", "pos", F.col("d.id").alias("id"),
                                                                     "doc")


def scan_catalog_events(docs: DataFrame, active=True, closed=False, archived=False,
                        tag: str | None = None) -> DataFrame:
    return status_filter(docs, active, closed, archived, tag).select(
        "page_no", "pos", F.col("d.id").alias("id"), F.col("d.title").alias("title"),
        F.coalesce(F.size("d.markets"), F.lit(0)).cast("int").alias("market_count"))


def clean_catalog_text(docs: DataFrame) -> DataFrame:
    return docs.select("page_no", "pos", tx.clean(F.col("d.question")).alias("question"),
                       tx.clean(F.col("d.description")).alias("description"))


def _prices(op: Column) -> tuple[Column, Column, Column]:
    """(yes, no, parse_error) from outcomePrices text: a JSON array of numbers."""
    arr = F.from_json(op, T.ArrayType(T.StringType()), {"mode": "PERMISSIVE"})
    bad_json = op.isNotNull() & arr.isNull()
    nums = F.transform(arr, lambda x: x.try_cast("double"))
    non_number = F.coalesce(F.exists(nums, lambda v: v.isNull()), F.lit(False))
    error = bad_json | non_number
    two = (F.coalesce(F.size(arr), F.lit(0)) >= 2) & ~error
    yes = F.when(two, F.get(nums, 0)).otherwise(F.lit(0.5))
    no = F.when(two, F.get(nums, 1)).otherwise(F.lit(0.5))
    return yes, no, error


def normalize_catalog_markets(docs: DataFrame) -> DataFrame:
    """Typed markets: prices, volume and liquidity defaults, status, cleaned question, date text."""
    yes, no, error = _prices(F.col("d.outcomePrices"))
    is_active = F.coalesce(F.col("d.active"), F.lit(False)) & ~F.coalesce(F.col("d.closed"), F.lit(True))
    return docs.select(
        "page_no", "pos", F.col("d.id").alias("id"),
        tx.clean(F.col("d.question")).alias("question"),
        yes.alias("yes_price"), no.alias("no_price"),
        F.coalesce(F.col("d.volumeNum"), F.lit(0.0)).alias("volume_usd"),
        F.coalesce(F.col("d.liquidityNum"), F.lit(0.0)).alias("liquidity_usd"),
        is_active.alias("is_active"),
        F.when(is_active, F.lit("active")).otherwise(F.lit("closed")).alias("status"),
        F.coalesce(F.col("d.createdAt"), F.lit("")).alias("created_at"),
        F.coalesce(F.col("d.endDateIso"), F.lit("")).alias("end_date"),
        error.alias("parse_error"),
        tx.clean(F.col("d.description")).alias("description"),
        F.col("d.question").alias("raw_question"),
        F.col("d.description").alias("raw_description"))


NORMALIZED_MARKET_COLUMNS = ("page_no", "pos", "id", "question", "yes_price", "no_price", "volume_usd",
                             "liquidity_usd", "is_active", "status", "created_at", "end_date", "parse_error")


def rollup_catalog_events(docs: DataFrame) -> DataFrame:
    """Per event: summed volume and liquidity of its nested markets and their count.

    The nested markets travel inside their event row, so the sums are array
    aggregates with no shuffle.
    """
    ms = F.col("d.markets")
    vol = F.coalesce(F.aggregate(F.transform(ms, lambda m: F.coalesce(m["volumeNum"], F.lit(0.0))), F.lit(0.0),
                                 lambda a, b: a + b), F.lit(0.0))
    liq = F.coalesce(F.aggregate(F.transform(ms, lambda m: F.coalesce(m["liquidityNum"], F.lit(0.0))), F.lit(0.0),
                                 lambda a, b: a + b), F.lit(0.0))
    return docs.select(
        "page_no", "pos", F.col("d.id").alias("id"),
        tx.clean(F.col("d.title")).alias("title"), tx.clean(F.col("d.description")).alias("description"),
        vol.alias("volume_usd"), liq.alias("liquidity_usd"),
        F.coalesce(F.size("d.markets"), F.lit(0)).cast("int").alias("market_count"),
        F.when(F.coalesce(F.col("d.active"), F.lit(False)), F.lit("active")).otherwise(F.lit("closed"))
        .alias("status"),
        F.col("d.title").alias("raw_title"), F.col("d.description").alias("raw_description"),
        "d")


ROLLUP_COLUMNS = ("page_no", "pos", "id", "title", "description", "volume_usd", "liquidity_usd", "market_count",
                  "status")


def first_n(df: DataFrame, limit: int | None, rank_col: str = "rank") -> DataFrame:
    """The first ``limit`` rows in catalog order, numbered from 1."""
    if limit is None:
        return global_row_number(df, catalog_order(), rank_col)
    df = df.orderBy(*catalog_order()).limit(limit)
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*catalog_order())).cast("int"))


def _with_total(kept: DataFrame, limited: DataFrame, name: str) -> DataFrame:
    total = kept.agg(F.count("*").cast("long").alias(name))
    return limited.crossJoin(F.broadcast(total))


def _phrase(fields: list[Column], search: str | None) -> Column:
    if search is None:
        return F.lit(True)
    s = search.lower()
    cond = F.lit(False)
    for f in fields:
        cond = cond | F.coalesce(F.lower(f).contains(s), F.lit(False))
    return cond


def filter_catalog_markets(markets: DataFrame, search: str | None = "bitcoin", min_volume: float = 0,
                           limit: int | None = 20) -> DataFrame:
    """Active-flag markets whose cleaned question or description holds ``search``, volume floor, first n."""
    kept = markets.where(_phrase([F.col("question"), F.col("description")], search)
                         & (F.col("volume_usd") >= F.lit(min_volume)))
    limited = first_n(kept, limit)
    return _with_total(kept, limited, "total_matches").select(
        "rank", "page_no", "pos", "id", "question", "volume_usd", "total_matches")


def filter_catalog_events(events: DataFrame, search: str | None = "election", min_volume: float = 0,
                          limit: int | None = 20) -> DataFrame:
    kept = events.where(_phrase([F.col("title"), F.col("description")], search)
                        & (F.col("volume_usd") >= F.lit(min_volume)))
    limited = first_n(kept, limit)
    return _with_total(kept, limited, "total_matches").select(
        "rank", "page_no", "pos", "id", "title", "volume_usd", "total_matches")


def searchable_text(fields: list[Column]) -> Column:
    """Each present field followed by a space, lower-cased."""
    parts = [F.when(f.isNotNull(), F.concat(f, F.lit(" "))).otherwise(F.lit("")) for f in fields]
    return F.lower(F.concat(*parts))


def filter_any_term(items: DataFrame, terms: list[str], fields: list[Column] | None = None) -> DataFrame:
    """Items whose text holds any of ``terms`` ignoring case; ``matched`` is the first term found.

    An empty term list keeps everything with ``matched`` NULL.
    """
    if fields is None:
        fields = [F.col("d.question"), F.col("d.title"), F.col("d.description")]
    if not terms:
        return items.withColumn("matched", F.lit(None).cast("string"))
    txt = searchable_text(fields)
    lowered = [t.lower() for t in terms]
    matched = F.lit(None).cast("string")
    for term, low in reversed(list(zip(terms, lowered))):
        matched = F.when(txt.contains(low), F.lit(term)).otherwise(matched)
    return items.withColumn("matched", matched).where(F.col("matched").isNotNull())


def market_search_fields() -> list[Column]:
    return [F.col("d.question"), F.col("d.title"), F.col("d.description")]


def crypto_summary(active_docs: DataFrame, page_limit: int = 50,
                   terms=("crypto", "bitcoin", "ethereum")) -> DataFrame:
    """Among the first ``page_limit`` markets, those mentioning any term, with their count."""
    first = active_docs.orderBy(*catalog_order()).limit(page_limit)
    kept = filter_any_term(first, list(terms), market_search_fields())
    total = kept.agg(F.count("*").cast("long").alias("match_count"))
    return kept.crossJoin(F.broadcast(total)).select(
        "page_no", "pos", F.col("d.id").alias("id"), tx.clean(F.col("d.question")).alias("question"),
        "match_count")


def search_catalog(market_docs: DataFrame, events: DataFrame, text: str = "bitcoin election", limit: int = 20,
                   mode: str = "any") -> DataFrame:
    """Search markets and events at once, ``limit`` per kind, tagged by kind."""
    if mode == "phrase":
        markets = filter_catalog_markets(normalize_catalog_markets(market_docs), text, 0, limit)
        evs = filter_catalog_events(events, text, 0, limit)
    else:
        terms = text.split()
        markets = first_n(filter_any_term(market_docs, terms, market_search_fields()), limit)
        evs = first_n(filter_any_term(events, terms, [F.col("title"), F.col("description")]), limit)
    market_id = F.col("id") if "id" in markets.columns else F.col("d.id")
    m = markets.select(F.lit("market").alias("kind"), "rank", "page_no", "pos", market_id.alias("id"))
    e = evs.select(F.lit("event").alias("kind"), "rank", "page_no", "pos", "id")
    return m.unionByName(e)


def iso_date(text_col: Column) -> Column:
    """The UTC date of an ISO date or date-time text, NULL when unparsable."""
    t = F.trim(text_col)
    parsed = F.coalesce(
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS][.SSS][XXX][X]")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS][.SSS][XXX][X]")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd'T'HH:mm[XXX][X]")),
        F.try_to_timestamp(t, F.lit("yyyy-MM-dd")))
    return F.to_date(parsed)


def market_digest(docs: DataFrame, as_of) -> DataFrame:
    """Per document: question cut to 80 characters, end date text and signed days to it, flags,
    24h volume and liquidity."""
    q = F.coalesce(F.col("d.question"), F.lit(""))
    short = F.when(F.length(q) > 80, F.concat(F.substring(q, 1, 80), F.lit("..."))).otherwise(q)
    end = iso_date(F.col("d.endDate"))
    as_of_date = F.to_date(timeutil.ts(as_of))
    return docs.select(
        "page_no", "pos", short.alias("question_short"), F.col("d.endDate").alias("end_text"),
        F.datediff(end, as_of_date).cast("int").alias("days_to_end"),
        F.col("d.active").alias("active"), F.col("d.closed").alias("closed"), F.col("d.archived").alias("archived"),
        F.col("d.volume24hr").alias("volume_24h"), F.col("d.liquidityNum").alias("liquidity"))


def expiry_buckets(active_docs: DataFrame, as_of) -> DataFrame:
    """Markets counted by expiry bucket with up to three sample questions each.

    ``past`` (which also takes missing and unparsable dates) shows samples only
    when the other buckets are empty.
    """
    end = iso_date(F.col("d.endDate"))
    as_of_date = F.to_date(timeutil.ts(as_of))
    bucket = (F.when(end > as_of_date, F.lit("future"))
              .when(F.year(end) == F.year(as_of_date), F.lit("current"))
              .otherwise(F.lit("past")))
    b = active_docs.select("page_no", "pos", bucket.alias("bucket"), F.col("d.question").alias("question"))
    counts = b.groupBy("bucket").agg(F.count("*").cast("long").alias("market_count"))
    # A row_number filter is planned as a window group limit: each task ships at
    # most three rows per bucket before the shuffle.
    w = Window.partitionBy("bucket").orderBy(*catalog_order())
    firsts = (b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 3)
              .groupBy("bucket").agg(F.sort_array(F.collect_list(F.struct("_rn", "question"))).alias("_s")))
    per = counts.join(firsts, "bucket", "left")
    others = per.where(F.col("bucket") != "past").agg(F.count("*").alias("_others"))
    j = per.crossJoin(F.broadcast(others))
    samples = F.transform("_s", lambda s: s["question"])
    empty = F.array().cast("array<string>")
    return j.select("bucket", "market_count",
                    F.when((F.col("bucket") == "past") & (F.col("_others") > 0), empty)
                    .otherwise(samples).alias("samples"))


def catalog_market_detail(markets: DataFrame, subgraph_trades: DataFrame, n: int = 5) -> DataFrame:
    """Each catalog market by id (last document wins) with the ``n`` newest subgraph trade ids of any market.

    The trade list is one global top-n: a single bounded row, broadcast to all markets.
    """
    last = (markets.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.max_by(F.struct("question", "yes_price", "volume_usd"),
                                        F.struct("page_no", "pos")).alias("m")))
    ts = F.col("item_ts")
    newest = (subgraph_trades.select("id", F.get_json_object("item", "$.timestamp").try_cast("long").alias("item_ts"))
              .orderBy(ts.desc_nulls_last(), F.col("id").desc()).limit(n))
    ids = newest.agg(F.transform(F.sort_array(F.collect_list(F.struct(
        F.coalesce(ts, F.lit(-(2 ** 62))).alias("t"), F.col("id").alias("i"))), asc=False),
        lambda s: s["i"]).alias("global_recent_trade_ids"))
    return last.crossJoin(F.broadcast(ids)).select(
        "id", F.col("m.question").alias("question"), F.col("m.yes_price").alias("yes_price"),
        F.col("m.volume_usd").alias("volume_usd"), "global_recent_trade_ids")
