"""The four log decoders against a plain-Python decoder of the same landed logs (sf0.01)."""

import os

import pytest

from oddsbook.operators import decode as dec
from oddsbook.plans import ledger as jobs


@pytest.fixture(scope="module")
def logs(sf001):
    import duckdb
    con = duckdb.connect()
    rows = con.execute(f"SELECT tx_hash, log_index, data, block_number, address, topics FROM "
                       f"read_parquet('{os.path.join(sf001, 'raw_logs.parquet')}')").fetchall()
    best = {}
    for tx, li, data, block, addr, topics in rows:
        k = (tx, li)
        if k not in best or (data, block) < (best[k][0], best[k][1]):
            best[k] = (data, block, addr, topics)
    tmap = dict(con.execute(f"SELECT chain_token_id, position_id FROM "
                            f"read_parquet('{os.path.join(sf001, 'token_map.parquet')}')").fetchall())
    return best, tmap


def _words(data):
    h = data[2:] if data[:2].lower() == "0x" else data
    return [h[i:i + 64] for i in range(0, len(h) - len(h) % 64, 64)], h


def _uint(w):
    try:
        return int(w, 16) if len(w) == 64 else None
    except ValueError:
        return None


def test_decoders(spark, sf001, logs):
    best, tmap = logs
    prep, res, tr, fills = {}, {}, {}, {}
    for (tx, li), (data, block, addr, topics) in best.items():
        t0 = (topics[0] if topics else "").lower()
        words, h = _words(data)
        if t0 == dec.PREPARATION_TOPIC and len(topics) >= 4 and words:
            n = _uint(words[0])
            if n is not None and n <= 2 ** 31 - 1:
                prep[(tx, li)] = (topics[1].lower(), "0x" + topics[2][-40:].lower(), n)
        elif t0 == dec.RESOLUTION_TOPIC and len(topics) >= 4 and words:
            off = _uint(words[0])
            if off is None or off % 32:
                continue
            o = off // 32
            if len(words) <= o:
                continue
            n = _uint(words[o])
            if n is None or len(h) < 64 * (o + 1 + n):
                continue
            items = [_uint(words[o + 1 + k]) for k in range(n)]
            if all(v is not None and v < 10 ** 38 for v in items):
                res[(tx, li)] = items
        elif t0 == dec.TRANSFER_TOPIC and len(topics) >= 4 and words:
            v = _uint(words[0])
            tid = _uint(topics[3][2:])
            if v is not None and v < 10 ** 18 and tid is not None:
                tr[(tx, li)] = (tmap.get(str(tid), str(tid)), v)
        elif t0 == dec.FILL_TOPIC and len(topics) >= 3 and len(words) >= 4:
            tid, ma, ta, side = (_uint(w) for w in words[:4])
            if None not in (tid, ma, ta, side) and ma < 10 ** 18 and ta < 10 ** 18 and side in (0, 1):
                fills[(tx, li)] = (tmap.get(str(tid), str(tid)), ma, ta, side)
    got_prep = {(r.created_at_tx, r.log_index): (r.condition_id, r.oracle, r.outcome_slot_count)
                for r in jobs.decode_condition_preparations(spark, sf001).collect()}
    got_res = {(r.tx_hash, r.log_index): [int(x) for x in r.payout_numerators]
               for r in jobs.decode_condition_resolutions(spark, sf001).collect()}
    got_tr = {(r.tx_hash, r.log_index): (r.token_id, int(r.value)) for r in jobs.decode_transfers(spark, sf001).collect()}
    got_fills = {(r.tx_hash, r.log_index): (r.token_id, int(r.maker_amount), int(r.taker_amount), r.side)
                 for r in jobs.decode_order_fills(spark, sf001).collect()}
    assert got_prep == prep
    assert got_res == res
    assert got_tr == tr
    assert got_fills == fills


def test_block_times_audit_rows_and_open_interest(spark, sf001):
    import json
    from collections import defaultdict

    from oddsbook.plans import ledger as jobs
    lg = jobs.Ledger(spark, sf001)
    times = {b.number: b.timestamp for b in lg.blocks.collect()}
    timed = jobs.attach_block_time(spark, sf001).collect()
    assert len(timed) == lg.t.raw_logs.select("tx_hash", "log_index").distinct().count()
    assert any(r.rejected for r in timed)
    assert all((r.block_timestamp, r.rejected) == (times.get(r.block_number), r.block_number not in times) for r in timed)

    audit = {(r.tx_hash, r.log_index): r for r in jobs.event_log_audit(spark, sf001).collect()}
    contract = {(r.tx_hash, r.log_index): r.address for r in timed}
    made = jobs.decode_condition_preparations(spark, sf001).collect()
    settled = jobs.decode_condition_resolutions(spark, sf001).collect()
    fills = jobs.decode_order_fills(spark, sf001).collect()
    assert len(audit) == len(made) + len(settled) + len(fills) and min(map(len, (made, settled, fills))) > 0
    assert all(r.contract_address == contract[key] and r.processed for key, r in audit.items())
    for r in settled:
        row = audit[r.tx_hash, r.log_index]
        args = json.loads(row.event_args)
        assert (row.event_name, args["conditionId"], args["payoutNumerators"]) == (
            "ConditionResolution", r.condition_id, [str(v) for v in r.payout_numerators])
    for r in fills:
        args = json.loads(audit[r.tx_hash, r.log_index].event_args)
        assert (args["maker"], args["tokenId"], int(args["makerAmount"])) == (r.maker, r.chain_token_id, r.maker_amount)

    held = defaultdict(int)
    for b in jobs.token_balances(spark, sf001).collect():
        held[b.token_id.rpartition("_")[0]] += b.balance
    interest = {r.condition_id: r.open_interest for r in jobs.open_interest(spark, sf001).collect()}
    assert interest == {m: held.get(m, 0) for m in interest}


def test_open_interest_counts_every_holder(spark):
    """Balances made up for this test; one holder owes shares."""
    from oddsbook.operators import metrics
    balances = spark.createDataFrame([("a", "m_0", 5), ("b", "m_1", 4), ("c", "m_0", -2), ("d", "other", 9)],
                                     "user string, token_id string, balance int").selectExpr(
        "user", "token_id", "cast(balance as decimal(24,6)) balance")
    tokens = spark.createDataFrame([("m_0", "m", 0), ("m_1", "m", 1)], "position_id string, condition_id string, outcome_index int")
    markets = spark.createDataFrame([("m",), ("n",)], "condition_id string")
    assert {r.condition_id: r.open_interest for r in metrics.open_interest(balances, tokens, markets).collect()} == {"m": 7, "n": 0}
