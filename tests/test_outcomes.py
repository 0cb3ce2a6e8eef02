"""Candles, settled results, forecasts and cheap sets against plain walks over the landed rows."""

from collections import defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from oddsbook.operators import decode
from oddsbook.plans import history
from oddsbook.plans import ledger as jobs

MICRO = Decimal("0.000001")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def facts(spark, folder):
    rows = jobs.trades_with_outcome(spark, folder).collect()
    return sorted(rows, key=lambda r: (r.block_number, r.log_index, r.tx_hash))


@pytest.fixture(scope="module")
def settled(spark, folder):
    return {r.condition_id: r for r in jobs.resolve_conditions(spark, folder).collect()
            if r.resolved and sum(r.payout_numerators) > 0}


def test_candles_hold_every_tick_once_per_interval(spark, folder):
    block = {(r.tx_hash, r.log_index): r.block_number for r in jobs.append_unique_trades(spark, folder).collect()}
    ticks = sorted(history.price_ticks(spark, folder).collect(),
                   key=lambda r: (block[r.tx_hash, r.log_index], r.log_index, r.tx_hash))
    expected = defaultdict(list)
    for t in ticks:
        for label, start in (("1m", t.ts.replace(second=0, microsecond=0)),
                             ("1h", t.ts.replace(minute=0, second=0, microsecond=0)),
                             ("1d", t.ts.replace(hour=0, minute=0, second=0, microsecond=0))):
            expected[t.condition_id, t.outcome_index, label, start].append(t)
    found = {(r.condition_id, r.outcome_index, r.interval_label, r.ts): tuple(r)[4:]
             for r in jobs.price_candles(spark, folder).collect()}
    assert found == {k: (v[0].close, max(t.close for t in v), min(t.close for t in v), v[-1].close,
                         sum(t.volume for t in v), len(v)) for k, v in expected.items()}


def test_traders_are_paid_their_share_of_settled_markets(spark, folder, settled):
    results = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for p in jobs.user_positions(spark, folder).collect():
        if p.condition_id in settled:
            numerators = settled[p.condition_id].payout_numerators
            part = numerators[p.outcome_index] if p.outcome_index < len(numerators) else 0
            paid = max(p.shares_held, Decimal(0)) * part / sum(numerators)
            paid = paid.quantize(MICRO, ROUND_HALF_UP)
            own = results[p.trader, p.condition_id]
            own[0] += paid
            own[1] += p.total_proceeds + paid - p.total_cost
    expected = defaultdict(list)
    for (trader, _), own in results.items():
        expected[trader].append(own)
    found = {r.trader: tuple(r)[1:] for r in jobs.trader_results(spark, folder).collect()}
    assert found == {t: (len(v), sum(r > 0 for _, r in v), sum(r < 0 for _, r in v), sum(p for p, _ in v),
                         sum(r for _, r in v), max((r for _, r in v if r > 0), default=None),
                         min((r for _, r in v if r < 0), default=None)) for t, v in expected.items()}


def test_forecasts_are_the_last_prices_before_each_horizon(spark, folder, facts, settled):
    expected = defaultdict(list)
    for hours in (1, 4, 12, 24, 168):
        last = {}
        for f in facts:
            m = settled.get(f.condition_id)
            if m and m.resolved_at and f.outcome_index == 0 and f.block_timestamp <= m.resolved_at - timedelta(hours=hours):
                last[f.condition_id] = min(max(f.price, Decimal(0)), Decimal(1))
        for market, price in last.items():
            n = settled[market].payout_numerators
            expected[hours, min(int(price * 10), 9)].append((float(price), float(n[0] / sum(n))))
    found = {(r.horizon_hours, r.band): tuple(r)[2:] for r in jobs.forecast_accuracy(spark, folder).collect()}
    assert found.keys() == expected.keys()
    for k, v in expected.items():
        n = len(v)
        assert found[k] == pytest.approx((n, sum(p for p, _ in v) / n, sum(o for _, o in v) / n,
                                          sum((p - o) ** 2 for p, o in v) / n))


def test_cheap_sets_open_and_close_with_the_running_cost(spark, folder, facts):
    size = {r.condition_id: r.outcome_slot_count for r in jobs.upsert_conditions(spark, folder).collect()}
    blocks = defaultdict(lambda: defaultdict(list))
    for f in facts:
        blocks[f.condition_id][f.block_number].append(f)
    expected = {}
    for market, own in blocks.items():
        price, window = {}, None
        for number, trades in own.items():
            price.update({t.outcome_index: t.price for t in trades})
            at = trades[-1].block_timestamp
            if size[market] >= 2 and len(price) == size[market] and sum(price.values()) < 1:
                window = window or [None, at, None, Decimal(9), 0, number]
                window[3], window[4] = min(window[3], sum(price.values())), window[4] + len(trades)
                expected[market, window[5]] = window
            elif window:
                window[0], window[2], window = number, at, None
    found = {(r.condition_id, r.opened_block): list(tuple(r)[2:]) for r in jobs.arbitrage_windows(spark, folder).collect()}
    assert found == {k: v[:5] for k, v in expected.items()}


def test_resolutions_are_read_at_any_byte_offset_and_never_fail(spark):
    # Log data made up for this test.
    word = "{:064x}".format
    topics = [decode.RESOLUTION_TOPIC, "0x" + word(1), "0x" + word(2), "0x" + word(3)]
    data = {"aligned": word(32) + word(2) + word(1) + word(0), "unaligned": word(33) + "ff" + word(1) + word(7),
            "long": word(32) + word(2 ** 26) + word(1), "far": word(2 ** 30) + word(1), "huge": word(2 ** 255) + word(1),
            "none": word(32) + word(0), "large": word(32) + word(1) + word(10 ** 38)}
    logs = spark.createDataFrame([(k, 0, "0xa", topics, "0x" + v, 5) for k, v in data.items()],
                                 "tx_hash string, log_index int, address string, topics array<string>, data string, block_number long")
    blocks = spark.createDataFrame([], "number long, timestamp timestamp")
    found = {r.tx_hash: [int(n) for n in r.payout_numerators]
             for r in decode.decode_condition_resolutions(logs, blocks).collect()}
    assert found == {"aligned": [1, 0], "unaligned": [7], "none": []}


def test_two_cursors_on_one_address_both_get_its_logs(spark):
    logs = spark.createDataFrame([("0xA", ["t"], "0x", b, "h", b) for b in (5, 15)],
                                 "address string, topics array<string>, data string, block_number long, tx_hash string, log_index int")
    cursors = spark.createDataFrame([("one", "0xa", 0), ("two", "0xA", 4)],
                                    "name string, address string, last_processed_block long")
    head = spark.createDataFrame([(20,)], "head long")
    found = decode.scan_log_range(logs, cursors, head, 10).collect()
    assert {(r.name, r.block_number) for r in found} == {("one", 5), ("two", 5)}
