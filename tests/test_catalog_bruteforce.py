"""Catalog and request jobs against plain-Python walks of the same landed replies (sf0.01)."""

import json
import os
import unicodedata
from datetime import date, datetime

import pytest

from oddsbook.operators import requests
from oddsbook.plans import catalog as jobs

AS_OF_DATE = date(2024, 1, 31)


# Typographic characters and their plain spelling.
PLAIN = {0x201C: '"', 0x201D: '"', 0x2018: "'", 0x2019: "'", 0x2013: "-", 0x2014: "-", 0x2026: "...", 0xA0: " "}


def _clean(text):
    """Plain punctuation, and no character of the Unicode classes C (control) and Z (separator) but space, tab, newline."""
    if text is not None:
        return "".join(c for c in text.translate(PLAIN) if c in " \t\n" or unicodedata.category(c)[0] not in "CZ")


@pytest.fixture(scope="module")
def docs(sf001):
    import duckdb
    con = duckdb.connect()
    out = []
    for page_no, body in con.execute(
            f"SELECT page_no, body FROM read_parquet('{os.path.join(sf001, 'catalog_market_pages.parquet')}') "
            "ORDER BY page_no").fetchall():
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if isinstance(arr, list):
            out += [(page_no, pos, d) for pos, d in enumerate(arr)]
    return out


def _active(d):
    return d.get("active") is True and d.get("closed") is False and d.get("archived") is False


def _prices(d):
    op = d.get("outcomePrices")
    err = False
    if isinstance(op, str):
        try:
            op = json.loads(op)
        except ValueError:
            op, err = [], True
    if op is None:
        op = []
    if not isinstance(op, list):
        op, err = [], True
    nums = []
    for x in op:
        try:
            nums.append(float(x))
        except (TypeError, ValueError):
            err = True
    if len(op) >= 2 and not err:
        return nums[0], nums[1], err
    return 0.5, 0.5, err


def test_normalize(spark, sf001, docs):
    got = {(r.page_no, r.pos): r for r in jobs.normalize_catalog_markets(spark, sf001).collect()}
    assert len(got) == len(docs)
    for page_no, pos, d in docs:
        r = got[(page_no, pos)]
        yes, no, err = _prices(d)
        assert (r.yes_price, r.no_price, r.parse_error) == (yes, no, err), d
        assert r.volume_usd == (d.get("volumeNum") or 0.0)
        active = bool(d.get("active", False)) and not d.get("closed", True)
        assert r.is_active == active
        assert r.end_date == (d.get("endDateIso") or "")
        assert r.question == _clean(d.get("question"))


def test_filter_markets(spark, sf001, docs):
    kept = [(p, q, d) for p, q, d in docs if _active(d)
            and ("bitcoin" in (_clean(d.get("question")) or "").lower()
                 or "bitcoin" in (_clean(d.get("description")) or "").lower())]
    got = jobs.filter_catalog_markets(spark, sf001).orderBy("rank").collect()
    assert [(r.page_no, r.pos) for r in got] == [(p, q) for p, q, _ in kept[:20]]
    assert all(r.total_matches == len(kept) for r in got)


def test_any_term(spark, sf001, docs):
    terms = ["election", "crypto", "nba"]
    expected = {}
    for p, q, d in docs:
        if not _active(d):
            continue
        text = "".join(d[k] + " " for k in ("question", "title", "description") if d.get(k) is not None).lower()
        hit = next((t for t in terms if t in text), None)
        if hit:
            expected[(p, q)] = hit
    got = {(r.page_no, r.pos): r.matched for r in jobs.filter_any_term(spark, sf001).collect()}
    assert got == expected


def _end_date(text):
    if not text:
        return None
    try:
        if "T" in text or " " in text:
            return datetime.fromisoformat(text.replace("Z", "+00:00")).date()
        return date.fromisoformat(text)
    except ValueError:
        return None


def test_digest_and_buckets(spark, sf001, docs):
    got = {(r.page_no, r.pos): r for r in jobs.market_digest(spark, sf001).collect()}
    counts = {}
    for p, q, d in docs:
        end = _end_date(d.get("endDate"))
        assert got[(p, q)].days_to_end == (None if end is None else (end - AS_OF_DATE).days)
        qs = d.get("question") or ""
        assert got[(p, q)].question_short == (qs[:80] + "..." if len(qs) > 80 else qs)
        if _active(d):
            b = "future" if end and end > AS_OF_DATE else ("current" if end and end.year == 2024 else "past")
            counts[b] = counts.get(b, 0) + 1
    buckets = {r.bucket: r.market_count for r in jobs.expiry_buckets(spark, sf001).collect()}
    assert buckets == counts


def test_requests(spark):
    # Requests made up for this test, with intent, limit, topic and active-only flag worked out by hand.
    expected = [
        ("What is happening with the senate vote?", "events", 20, "vote", False),
        ("ODDS for all nba matches", "markets", 50, "match", False),
        ("a few popular climate bets", "trending", 5, "climate", False),
        ("12 markets still ongoing", "markets", 12, None, True),
        ("0 items on rugby", "general", 0, None, False),
        ("123456789012345678901234567890 events", "events", 100, None, False),
        ("7results looking for snow", "search", 7, None, False),
        ("x7 results on snow", "general", 20, None, False),
        ("\u201cNew\u201d\u2026 ethereum\u200b?", "recent", 20, "ethereum", False),
        ("  current football ", "recent", 50, None, True),
        ("", "general", 20, None, False),
        (None, "general", 20, None, False),
    ]
    asked = spark.createDataFrame([(i, r[0]) for i, r in enumerate(expected)], "request_id long, query string")
    intents = {r.request_id: r.intent for r in requests.label_request_intents(asked).collect()}
    tags = {r.request_id: (r.result_limit, r.topic, r.active_only) for r in requests.tag_request_filters(asked).collect()}
    for i, (query, intent, *filters) in enumerate(expected):
        assert (intents[i], tags[i]) == (intent, tuple(filters)), query


def test_match_requests(spark, sf001, docs):
    import duckdb
    con = duckdb.connect()
    events = []
    for page_no, body in con.execute(
            f"SELECT page_no, body FROM read_parquet('{os.path.join(sf001, 'catalog_event_pages.parquet')}') "
            "ORDER BY page_no").fetchall():
        try:
            arr = json.loads(body)
        except ValueError:
            continue
        if isinstance(arr, list):
            events += [(page_no, pos, e) for pos, e in enumerate(arr)]
    intents = {r.request_id: r.intent for r in jobs.label_request_intents(spark, sf001).collect()}
    tags = {r.request_id: r for r in jobs.tag_request_filters(spark, sf001).collect()}
    markets = [(p, q, d.get("id"), d.get("volumeNum") or 0.0,
                ((_clean(d.get("question")) or "").lower(), (_clean(d.get("description")) or "").lower()))
               for p, q, d in docs if _active(d)]
    evs = [(p, q, e.get("id"), sum((m.get("volumeNum") or 0.0) for m in (e.get("markets") or [])),
            ((_clean(e.get("title")) or "").lower(), (_clean(e.get("description")) or "").lower()))
           for p, q, e in events if _active(e)]
    expected = set()
    for rid, intent in intents.items():
        kinds = ["event"] if intent == "events" else ["market"] if intent == "markets" else ["market", "event"]
        floor = 1000.0 if intent == "trending" else 0.0
        topic, limit = tags[rid].topic, tags[rid].result_limit
        for kind in kinds:
            items = markets if kind == "market" else evs
            kept = [i for i in items if i[3] >= floor and (topic is None or any(topic in t for t in i[4]))]
            for rank, i in enumerate(kept[:limit], start=1):
                expected.add((rid, kind, rank, i[0], i[1], i[2]))
    got = {(r.request_id, r.kind, r.rank, r.page_no, r.pos, r.id) for r in jobs.match_requests(spark, sf001).collect()}
    assert got == expected


@pytest.fixture(scope="module")
def events(sf001):
    import duckdb
    rows = duckdb.connect().execute(
        f"SELECT page_no, body FROM read_parquet('{os.path.join(sf001, 'catalog_event_pages.parquet')}') ORDER BY page_no").fetchall()
    pages = [(page_no, json.loads(body)) for page_no, body in rows]
    return [(page_no, pos, e) for page_no, page in pages if isinstance(page, list) for pos, e in enumerate(page) if _active(e)]


def test_active_events_with_their_number_of_markets(spark, sf001, events):
    got = {(r.page_no, r.pos): (r.id, r.title, r.market_count) for r in jobs.scan_catalog_events(spark, sf001).collect()}
    assert got == {(p, i): (e.get("id"), e.get("title"), len(e.get("markets") or [])) for p, i, e in events}


def _mentions(d, fields, terms):
    return any(t in (_clean(d.get(f)) or "").lower() for f in fields for t in terms)


def test_summary_and_search_by_any_word(spark, sf001, docs, events):
    active = [(p, i, d) for p, i, d in docs if _active(d)]
    market_fields = ("question", "title", "description")
    crypto = [(p, i) for p, i, d in active[:50] if _mentions(d, market_fields, ("crypto", "bitcoin", "ethereum"))]
    got = jobs.crypto_summary(spark, sf001).collect()
    assert sorted((r.page_no, r.pos) for r in got) == crypto and {r.match_count for r in got} <= {len(crypto)}

    words = ("bitcoin", "election")
    expected = [("market", p, i) for p, i, d in active if _mentions(d, market_fields, words)][:20]
    expected += [("event", p, i) for p, i, e in events if _mentions(e, ("title", "description"), words)][:20]
    found = jobs.search_catalog(spark, sf001).collect()
    assert [(r.kind, r.page_no, r.pos) for r in sorted(found, key=lambda r: (r.kind == "event", r.rank))] == expected


def test_market_detail_takes_the_last_document_of_an_id(spark, data_root, sf001, docs):
    last = {d["id"]: d for _, _, d in docs if d.get("id") is not None}
    got = {r.id: r for r in jobs.catalog_market_detail(spark, sf001).collect()}
    assert got.keys() == last.keys()
    assert all(r.yes_price == _prices(last[i])[0] for i, r in got.items())
    trades = jobs.recent_subgraph_trades(spark, os.path.join(data_root, "sf0.1")).where("rank <= 5").orderBy("rank").collect()
    assert jobs.catalog_market_detail(spark, os.path.join(data_root, "sf0.1")).first().global_recent_trade_ids == [t.id for t in trades]
