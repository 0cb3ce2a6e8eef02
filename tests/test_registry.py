"""The markets table built from the chain, against the same merge done market by market."""

import json
import os
from datetime import datetime

from oddsbook.plans import history
from oddsbook.plans import ledger as jobs
from oddsbook.plans.ledger import Ledger
from oddsbook.sources import stored


def end_date(doc):
    text = doc.get("endDateIso") if doc.get("endDateIso") is not None else doc.get("end_date_iso")
    try:
        return datetime.strptime(text.strip(), "%Y-%m-%d")
    except (AttributeError, ValueError):
        return None


def test_markets_from_logs_with_metadata_and_resolutions(spark, odd_dir):
    lg = Ledger(spark, odd_dir)
    expected = {}
    for r in sorted(jobs.decode_condition_preparations(spark, odd_dir).collect(),
                    key=lambda r: (r.created_at_block, r.log_index, r.created_at_tx)):
        market = expected.setdefault(r.condition_id, {"created_at_block": r.created_at_block, "created_at_tx": r.created_at_tx,
                                                      "created_at": r.created_at})
        market.update(oracle=r.oracle, question_id=r.question_id, outcome_slot_count=r.outcome_slot_count)
    for page in sorted(lg.t.catalog_market_pages.collect(), key=lambda r: r.page_no):
        docs = json.loads(page.body)
        for doc in docs if isinstance(docs, list) else []:
            key = (doc.get("condition_id") or "").strip() or (doc.get("conditionId") or "").strip()
            new = {"question": doc.get("question"), "description": doc.get("description"), "category": doc.get("category"),
                   "image_url": doc.get("image"), "end_date": end_date(doc)}
            if key.lower() in expected:
                expected[key.lower()].update({k: v for k, v in new.items() if v is not None})
    for r in jobs.resolve_conditions(spark, odd_dir).where("resolved").collect():
        if r.condition_id in expected:
            expected[r.condition_id].update(resolved=True, resolved_at=r.resolved_at, payout_numerators=r.payout_numerators)

    found = history.market_registry(spark, odd_dir)
    rows = found.collect()
    assert len(rows) == len(expected) > 0 and any(r.resolved for r in rows) and any(r.question for r in rows)
    for r in rows:
        want = {"resolved": False} | expected[r.condition_id]
        assert r.asDict() == {c: want.get(c) for c in found.columns} | {"condition_id": r.condition_id}

    tokens = stored.read_version(spark, os.path.join(lg.tables_dir, "registry_tokens"))
    assert tokens.count() == sum(r.outcome_slot_count for r in rows)
    versions = os.listdir(os.path.join(lg.tables_dir, "registry").removeprefix("file:"))
    history.market_registry(spark, odd_dir)  # a repeated run writes nothing
    assert os.listdir(os.path.join(lg.tables_dir, "registry").removeprefix("file:")) == versions
