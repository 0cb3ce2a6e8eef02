"""Catalog documents, text cleaning, requests and subgraph replies.

The documents, requests and GraphQL replies here are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from oddsbook.functions import text as tx
from oddsbook.operators import catalog, requests, subgraph
from oddsbook.sources import catalog as sources


def _pages(spark, bodies):
    return spark.createDataFrame([(i, None, b) for i, b in enumerate(bodies)],
                                 "page_no long, fetched_at timestamp, body string")


DOCS = [
    {"id": "1", "question": "“Will Bitcoin rise?”\u0007", "outcomePrices": "[\"0.2\", \"0.8\"]",
     "volumeNum": 10.0, "active": True, "closed": False, "archived": False, "tags": ["crypto"]},
    {"id": "2", "question": "Bad prices", "outcomePrices": "[0.60, ", "active": True, "archived": False},
    {"id": "3", "question": "One price", "outcomePrices": "[\"0.7\"]", "volumeNum": None, "active": True,
     "closed": False, "archived": False},
    {"id": "4", "question": "Real array", "outcomePrices": ["0.3", "0.7"], "active": False, "closed": True},
    {"id": "5", "question": "Word", "outcomePrices": "[\"x\", \"0.5\"]", "active": True, "closed": False,
     "archived": False, "description": "election – night…"},
]


def test_normalize_and_scan(spark):
    docs = sources.market_documents(_pages(spark, [json.dumps(DOCS), json.dumps({"error": "rate limited"})]))
    rows = {r.id: r for r in catalog.normalize_catalog_markets(docs).collect()}
    assert set(rows) == {"1", "2", "3", "4", "5"}
    assert (rows["1"].yes_price, rows["1"].no_price, rows["1"].parse_error) == (0.2, 0.8, False)
    assert rows["1"].question == '"Will Bitcoin rise?"'
    assert (rows["2"].yes_price, rows["2"].parse_error, rows["2"].is_active) == (0.5, True, False)
    assert (rows["3"].yes_price, rows["3"].parse_error, rows["3"].volume_usd) == (0.5, False, 0.0)
    assert (rows["4"].yes_price, rows["4"].status) == (0.3, "closed")
    assert rows["5"].parse_error is True and rows["5"].yes_price == 0.5
    scanned = catalog.scan_catalog_markets(docs).collect()
    assert [r.id for r in scanned] == ["1", "3", "5"]
    assert [r.id for r in catalog.scan_catalog_markets(docs, tag="crypto").collect()] == ["1"]


def test_clean_text_is_idempotent(spark):
    df = spark.createDataFrame([("a“b” ‘c’ –— … x y​\u0001\tz\n",)],
                               "t string")
    once = df.select(tx.clean("t").alias("t"))
    twice = once.select(tx.clean("t").alias("t"))
    assert once.collect()[0].t == "a\"b\" 'c' -- ... x y\tz\n"
    assert once.collect() == twice.collect()


def test_events_rollup_and_filters(spark):
    events = [{"id": "e1", "title": "Election night", "active": True, "closed": False, "archived": False,
               "markets": [{"volumeNum": 5.0, "liquidityNum": 1.0}, {"volumeNum": None}]},
              {"id": "e2", "title": "No markets", "active": True, "closed": False, "archived": False},
              {"id": "e3", "title": "Closed election", "active": False}]
    docs = sources.event_documents(_pages(spark, [json.dumps(events)]))
    roll = {r.id: r for r in catalog.rollup_catalog_events(docs).collect()}
    assert (roll["e1"].volume_usd, roll["e1"].market_count) == (5.0, 2)
    assert (roll["e2"].volume_usd, roll["e2"].market_count) == (0.0, 0)
    assert roll["e3"].status == "closed"
    active = catalog.rollup_catalog_events(catalog.status_filter(docs))
    f = catalog.filter_catalog_events(active, "election").collect()
    assert [(r.id, r.total_matches) for r in f] == [("e1", 1)]


def test_any_term_and_empty_terms(spark):
    docs = catalog.status_filter(sources.market_documents(_pages(spark, [json.dumps(DOCS)])))
    kept = catalog.filter_any_term(docs, ["ELECTION", "bitcoin"], catalog.market_search_fields())
    assert {(r.d.id, r.matched) for r in kept.collect()} == {("1", "bitcoin"), ("5", "ELECTION")}
    assert catalog.filter_any_term(docs, [], catalog.market_search_fields()).count() == 3


def test_request_intents_and_filters(spark):
    texts = ["Show me recent crypto prediction events", "Which odds moved on the senate vote?",
             "Get 5 latest AI-related predictions", "list a few climate questions", "popular football",
             "500 results about rain", None, "   "]
    req = spark.createDataFrame(list(enumerate(texts)), "request_id long, query string")
    intents = [r.intent for r in requests.label_request_intents(req).orderBy("request_id").collect()]
    assert intents == ["events", "markets", "markets", "general", "trending", "search", "general", "general"]
    tags = [(r.result_limit, r.topic) for r in requests.tag_request_filters(req).orderBy("request_id").collect()]
    assert tags[:6] == [(20, "crypto"), (20, "vote"), (20, "ai"), (5, "climate"), (50, None), (100, "ai")]


def test_graphql_errors_skip_reply(spark):
    bodies = [json.dumps({"data": {"redemptions": [{"id": "r1", "payout": "2500000", "timestamp": "1700000000"},
                                                   {"id": "r2", "payout": None, "timestamp": "x"}]}}),
              json.dumps({"data": {"redemptions": [{"id": "r3", "payout": "1"}]}, "errors": [{"m": "partial"}]}),
              json.dumps({"errors": [{"m": "timeout"}]})]
    responses = spark.createDataFrame([(i, "redemptions", b) for i, b in enumerate(bodies)],
                                      "page_no long, entity string, body string")
    items = sources.subgraph_items(responses)
    assert [r.id for r in items.orderBy("page_no", "pos").collect()] == ["r1", "r2"]
    red = {r.id: r for r in subgraph.normalize_redemptions(items).collect()}
    assert str(red["r1"].payout_usd) == "2.500000" and red["r2"].payout_usd is None
    act = subgraph.redemption_activity(subgraph.normalize_redemptions(items)).collect()[0]
    assert act.redemption_count == 2 and str(act.total_usd) == "2.500000"
    assert subgraph.largest_redemptions(subgraph.normalize_redemptions(items)).where(F.col("rank") == 1) \
        .collect()[0].id == "r1"
