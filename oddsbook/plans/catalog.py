"""Named catalog, request and subgraph jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeutil
from ..operators import catalog, catalog_watch, requests, subgraph
from ..session import prepare
from ..sources import catalog as sources
from ..sources.tables import Tables

AS_OF = timeutil.DEFAULT_AS_OF


class Catalog:
    """Catalog documents, typed markets and events, and subgraph items of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF):
        prepare(spark)
        self.t = Tables(spark, data_dir)
        self.as_of = as_of

    @cached_property
    def market_docs(self) -> DataFrame:
        return sources.market_documents(self.t.catalog_market_pages)

    @cached_property
    def active_market_docs(self) -> DataFrame:
        return catalog.status_filter(self.market_docs)

    @cached_property
    def event_docs(self) -> DataFrame:
        return sources.event_documents(self.t.catalog_event_pages)

    @cached_property
    def markets(self) -> DataFrame:
        return catalog.normalize_catalog_markets(self.market_docs)

    @cached_property
    def active_markets(self) -> DataFrame:
        return catalog.normalize_catalog_markets(self.active_market_docs)

    @cached_property
    def active_events(self) -> DataFrame:
        return catalog.rollup_catalog_events(catalog.status_filter(self.event_docs))

    @cached_property
    def items(self) -> DataFrame:
        return sources.subgraph_items(self.t.subgraph_responses)

    @cached_property
    def pools(self) -> DataFrame:
        return subgraph.normalize_amm_markets(self.items)

    @cached_property
    def redemptions(self) -> DataFrame:
        return subgraph.normalize_redemptions(self.items)


def scan_catalog_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.scan_catalog_markets(Catalog(spark, data_dir).market_docs)


def scan_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.scan_catalog_events(Catalog(spark, data_dir).event_docs)


def clean_catalog_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.clean_catalog_text(Catalog(spark, data_dir).market_docs)


def normalize_catalog_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).markets.select(*catalog.NORMALIZED_MARKET_COLUMNS)


def rollup_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.rollup_catalog_events(Catalog(spark, data_dir).event_docs).select(*catalog.ROLLUP_COLUMNS)


def filter_catalog_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_catalog_markets(Catalog(spark, data_dir).active_markets, "bitcoin", 0, 20)


def filter_catalog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.filter_catalog_events(Catalog(spark, data_dir).active_events, "election", 0, 20)


def filter_any_term(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    kept = catalog.filter_any_term(c.active_market_docs, ["election", "crypto", "nba"],
                                   catalog.market_search_fields())
    return kept.select("page_no", "pos", F.col("d.id").alias("id"), "matched")


def crypto_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.crypto_summary(Catalog(spark, data_dir).active_market_docs, 50)


def search_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return catalog.search_catalog(c.active_market_docs, c.active_events, "bitcoin election", 20, "any")


def market_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return catalog.market_digest(c.market_docs, c.as_of)


def expiry_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return catalog.expiry_buckets(c.active_market_docs, c.as_of)


def mispriced_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets whose price target is harder than another's of the same question, and dearer."""
    return catalog_watch.mispriced_thresholds(Catalog(spark, data_dir).market_docs)


def catalog_market_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    trades = c.items.where(F.col("entity") == "trades")
    return catalog.catalog_market_detail(c.markets, trades, 5)


def label_request_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.label_request_intents(Catalog(spark, data_dir).t.catalog_requests)


def tag_request_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.tag_request_filters(Catalog(spark, data_dir).t.catalog_requests)


def match_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return requests.match_requests(c.t.catalog_requests, c.active_markets, c.active_events)


def scan_subgraph_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).items


def normalize_amm_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).pools


def normalize_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).redemptions


def newest_amm_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.newest_amm_markets(Catalog(spark, data_dir).pools, 0, 10)


def amm_topic_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.amm_topic_search(Catalog(spark, data_dir).pools, "bitcoin", 5)


def multi_topic_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.multi_topic_markets(Catalog(spark, data_dir).pools)


def recent_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.recent_redemptions(Catalog(spark, data_dir).redemptions, 20)


def largest_redemptions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.largest_redemptions(Catalog(spark, data_dir).redemptions, 10)


def redemption_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.redemption_activity(Catalog(spark, data_dir).redemptions, 50)


def activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Catalog(spark, data_dir)
    return subgraph.activity_summary(c.pools, c.redemptions, c.items)


def subgraph_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.subgraph_listing(Catalog(spark, data_dir).items, 10)


def recent_subgraph_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return subgraph.recent_subgraph_trades(Catalog(spark, data_dir).items, 10)
