"""Subgraph jobs against plain-Python walks of the landed GraphQL replies (sf0.1 carries every entity)."""

import json
import os
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from oddsbook.plans import catalog as jobs


@pytest.fixture(scope="module")
def items(data_root):
    import duckdb
    path = os.path.join(data_root, "sf0.1", "subgraph_responses.parquet")
    out = {}
    for page_no, entity, body in duckdb.connect().execute(
            f"SELECT page_no, entity, body FROM read_parquet('{path}') ORDER BY page_no").fetchall():
        try:
            reply = json.loads(body)
        except ValueError:
            continue
        if not isinstance(reply, dict) or "errors" in reply or not isinstance(reply.get("data"), dict):
            continue
        arr = reply["data"].get(entity)
        if isinstance(arr, list):
            out.setdefault(entity, []).extend((page_no, pos, x) for pos, x in enumerate(arr))
    return out


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def _epoch(v):
    try:
        return datetime.fromtimestamp(int(str(v).strip()), timezone.utc).replace(tzinfo=None)
    except (TypeError, ValueError):
        return None


def test_pools(spark, data_root, items):
    sf = os.path.join(data_root, "sf0.1")
    pools = [(x.get("id"), x.get("question"), _epoch(x.get("creationTimestamp")), _num(x.get("usdVolumeBeforeFees")))
             for _, _, x in items.get("fixedProductMarketMakers", [])]
    kept = sorted((p for p in pools if p[3] is not None and p[3] > 0),
                  key=lambda p: (p[2] is None, -(p[2].timestamp() if p[2] else 0), p[0]))
    got = [r.id for r in jobs.newest_amm_markets(spark, sf).orderBy("rank").collect()]
    assert got == [p[0] for p in kept[:10]]
    topic = [p for p in kept if p[1] and "bitcoin" in p[1].lower()]
    assert [r.id for r in jobs.amm_topic_search(spark, sf).orderBy("rank").collect()] == [p[0] for p in topic[:5]]


def test_redemptions(spark, data_root, items):
    sf = os.path.join(data_root, "sf0.1")
    reds = []
    for _, _, x in items.get("redemptions", []):
        p = x.get("payout")
        payout = Decimal(p.strip()) / Decimal(10 ** 6) if isinstance(p, str) and p.strip().isdigit() else None
        reds.append((x.get("id"), payout, _epoch(x.get("timestamp"))))
    largest = sorted((r for r in reds if r[1] is not None), key=lambda r: (-r[1], r[0]))[:10]
    got = [(r.id, r.payout_usd) for r in jobs.largest_redemptions(spark, sf).orderBy("rank").collect()]
    assert got == [(r[0], r[1]) for r in largest]
    newest = sorted(reds, key=lambda r: (r[2] is None, -(r[2].timestamp() if r[2] else 0)), reverse=False)
    act = jobs.redemption_activity(spark, sf).collect()[0]
    assert act.redemption_count == min(50, len(reds))
    if len(reds) <= 50:
        assert act.total_usd == sum((r[1] or Decimal(0)) for r in newest)


def test_listing(spark, data_root, items):
    sf = os.path.join(data_root, "sf0.1")
    conds = sorted({x.get("id") for _, _, x in items.get("conditions", []) if x.get("id") is not None},
                   key=lambda s: s.encode(), reverse=True)[:10]
    got = [r.id for r in jobs.subgraph_listing(spark, sf).where("entity = 'conditions'").orderBy("rank").collect()]
    assert got == conds


def _newest(rows, time, limit):
    """Newest first, without a time last, equal times by id from the largest."""
    by_id = sorted(rows, key=lambda x: x["id"].encode(), reverse=True)
    return sorted(by_id, key=lambda x: (time(x) is None, -(time(x) or 0)))[:limit]


def _seconds(x):
    text = str(x.get("timestamp") or "").strip()
    return int(text) if text.isdigit() else None


def test_newest_redemptions_and_trades(spark, data_root, items):
    sf = os.path.join(data_root, "sf0.1")
    for entity, job, limit in (("redemptions", jobs.recent_redemptions, 20), ("trades", jobs.recent_subgraph_trades, 10)):
        rows = [x for _, _, x in items.get(entity, []) if x.get("id")]
        got = [r.id for r in job(spark, sf).orderBy("rank").collect()]
        assert got == [x["id"] for x in _newest(rows, _seconds, limit)], entity


def test_topics_list_each_pool_once_and_the_summary_adds_up(spark, data_root, items):
    sf = os.path.join(data_root, "sf0.1")
    pools = [dict(x, timestamp=x.get("creationTimestamp")) for _, _, x in items.get("fixedProductMarketMakers", [])
             if (_num(x.get("usdVolumeBeforeFees")) or 0) > 0]
    pools = sorted(pools, key=lambda x: (_seconds(x) is None, -(_seconds(x) or 0), x["id"]))
    expected = {}
    for term in ("bitcoin", "ethereum", "crypto", "btc", "eth", "solana", "dogecoin"):
        for x in [x for x in pools if term in (x.get("question") or "").lower()][:3]:
            expected.setdefault(x["id"], term)
    got = [(r.id, r.term) for r in jobs.multi_topic_markets(spark, sf).orderBy("seq").collect()]
    assert got == list(expected.items())

    summary = jobs.activity_summary(spark, sf).first()
    largest = jobs.largest_redemptions(spark, sf).where("rank = 1").first()
    assert summary.busy_new_pools == sum(_num(x["usdVolumeBeforeFees"]) > 100 for x in pools[:5])
    assert summary.recent_redeemed_usd == jobs.redemption_activity(spark, sf).first().total_usd
    assert summary.largest_payout_usd == (largest.payout_usd if largest else 0)
    assert summary.condition_count == min(10, len({x["id"] for _, _, x in items.get("conditions", []) if x.get("id")}))
