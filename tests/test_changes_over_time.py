"""Trends, portfolios by day, wash trading, catalog versions and price targets against plain walks over the rows."""

import json
from collections import defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from builders import MARKET, TRADER, condition, conditions_df, trade, trades_df
from oddsbook.operators import catalog_watch, ledger, metrics, positions
from oddsbook.operators import history as changes
from oddsbook.plans import history as jobs
from oddsbook.plans import ledger as ledger_jobs
from oddsbook.sources.catalog import market_documents

AS_OF = datetime(2024, 1, 31)
WINDOWS = {"1h": 1, "4h": 4, "12h": 12, "24h": 24}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def change(now, before):
    return Decimal(0) if before <= 0 else ((now - before) * 100 / before).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_trends_equal_a_walk_over_trades_and_transfers(spark, folder):
    facts = ledger_jobs.trades_with_outcome(spark, folder).collect()
    blocks = ledger_jobs.upsert_blocks(spark, folder).collect()
    market = {r.position_id: r.condition_id for r in ledger_jobs.expand_position_tokens(spark, folder).collect()}
    legs = [r for r in ledger_jobs.transfer_deltas(spark, folder).collect() if r.token_id in market]
    found = {r.condition_id: r for r in jobs.market_trends(spark, folder).collect()}
    assert set(found) == {r.condition_id for r in ledger_jobs.upsert_conditions(spark, folder).collect()}
    now_held = defaultdict(Decimal)
    for leg in legs:
        now_held[market[leg.token_id]] += leg.delta
    for name, hours in WINDOWS.items():
        start, before = AS_OF - timedelta(hours=hours), AS_OF - timedelta(hours=2 * hours)
        head = max((b.number for b in blocks if b.timestamp <= start), default=-1)
        new, old, held = defaultdict(Decimal), defaultdict(Decimal), defaultdict(Decimal)
        for f in facts:
            if start < f.block_timestamp <= AS_OF:
                new[f.condition_id] += f.collateral_amount
            elif before < f.block_timestamp <= start:
                old[f.condition_id] += f.collateral_amount
        for leg in legs:
            if leg.block_number <= head:
                held[market[leg.token_id]] += leg.delta
        for cid, row in found.items():
            assert row[f"volume_{name}_change_pct"] == change(new[cid], old[cid])
            assert row[f"open_interest_{name}_ago"] == held[cid]
            assert row[f"oi_{name}_change_pct"] == change(now_held[cid], held[cid])


def portfolio_at(facts, unique, as_of):
    """(trader -> value, count, realized, unrealized) by the single-date operators."""
    facts = facts.where(F.col("block_timestamp") <= F.lit(as_of))
    held = positions.user_positions(facts)
    prices = metrics.latest_prices(metrics.sample_stats(metrics.recent_yes_trades(facts), as_of))
    folio = positions.user_portfolio(positions.user_stats(unique.where(F.col("block_timestamp") <= F.lit(as_of))), held, prices)
    realized = held.groupBy("trader").agg(F.sum("realized_pnl").alias("realized"))
    return {r.trader: (r.portfolio_value, r.position_count, r.realized, r.unrealized_pnl)
            for r in folio.join(realized, "trader").collect()}


def check_days(history, facts, unique, days):
    rows = history.collect()
    for day in days:
        found = {r.trader: (r.portfolio_value, r.position_count, r.realized_pnl, r.unrealized_pnl)
                 for r in rows if r.as_of == day.replace(tzinfo=None)}
        assert found == portfolio_at(facts, unique, day)
    by_trader = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.as_of):
        by_trader[r.trader].append(r)
    for own in by_trader.values():
        assert [r.as_of for r in own] == [own[0].as_of + timedelta(days=i) for i in range(len(own))] and own[-1].as_of == AS_OF
        best = Decimal(0)
        for r in own:
            best = max(best, r.total_pnl)
            assert r.total_pnl == r.realized_pnl + r.unrealized_pnl and r.drawdown == best - r.total_pnl


def test_portfolios_by_day_equal_those_of_each_date(spark, folder):
    facts, unique = ledger_jobs.trades_with_outcome(spark, folder), ledger_jobs.append_unique_trades(spark, folder)
    check_days(jobs.portfolio_history(spark, folder), facts, unique,
               [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (9, 31)])


def test_portfolios_hold_when_time_and_chain_order_disagree(spark):
    start = datetime(2024, 1, 28, 12, tzinfo=timezone.utc)
    rows = [trade(1, start, 10, 5, True), trade(2, start + timedelta(days=2), 10, 1, True), trade(3, start, 5, 4, False),
            trade(4, datetime(2024, 1, 29, tzinfo=timezone.utc), 3, 2, True, trader="0x" + "7" * 40)]
    unique = ledger.append_unique_trades(trades_df(spark, rows))
    facts = ledger.trades_with_outcome(unique, ledger.expand_position_tokens(
        ledger.upsert_conditions(conditions_df(spark, [condition(MARKET)]))))
    history = changes.portfolio_history(facts, AS_OF)
    check_days(history, facts, unique, [datetime(2024, 1, d, tzinfo=timezone.utc) for d in (29, 30, 31)])
    assert history.where(F.col("trader") == TRADER).count() == 3


def test_positions_move_once_and_are_repeated_for_midnights_only_then(spark, folder):
    plan = jobs.portfolio_history(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    lines = plan.splitlines()
    repeated = next(i for i, line in enumerate(lines) if "Generate posexplode" in line)
    assert any("RepartitionByExpression [trader" in line for line in lines[repeated:repeated + 4])


def check_wash(found, fills, time):
    by_token = defaultdict(list)
    for f in fills:
        if f.block_number in time:
            buyer, seller = (f.taker, f.maker) if f.side == 0 else (f.maker, f.taker)
            by_token[f.token_id].append((buyer, seller, time[f.block_number], f.taker_amount))
    found = {r.token_id: r for r in found.collect()}
    assert set(found) == set(by_token)
    for token, own in by_token.items():
        alone = [f for f in own if f[0] == f[1]]
        back = [f for f in own if f[0] != f[1] and any(
            g[:2] == f[1::-1] and abs(g[2] - f[2]) <= timedelta(hours=24) for g in own)]
        row, volume = found[token], sum(f[3] for f in own)
        assert (row.fill_count, row.volume, row.self_volume, row.round_trip_volume) == (
            len(own), volume, sum(f[3] for f in alone), sum(f[3] for f in back))
        assert row.wash_wallets == len({w for f in alone + back for w in f[:2]})
        share = float(row.self_volume + row.round_trip_volume) / float(volume) if volume else None
        assert row.wash_share == pytest.approx(share)


def test_wash_trading_equals_a_comparison_of_all_fills(spark, folder):
    check_wash(jobs.wash_trading(spark, folder), ledger_jobs.decode_order_fills(spark, folder).collect(),
               {b.number: b.timestamp for b in ledger_jobs.upsert_blocks(spark, folder).collect()})


def test_the_way_back_counts_up_to_a_day(spark):
    # Wallets and fills made up for the test: the third comes exactly a day after the second, the last a second too late.
    start = datetime(2024, 1, 5, 23)
    times = [start, start + timedelta(hours=30), start + timedelta(hours=54), start + timedelta(hours=78, seconds=1)]
    blocks = spark.createDataFrame(list(enumerate(times)), "number long, timestamp timestamp")
    rows = [(i, "t", "a", "b", side, Decimal(i + 1)) for i, side in enumerate((0, 1, 0, 1))] + [(0, "t", "c", "c", 0, Decimal(0)), (9, "t", "a", "b", 0, Decimal(1))]
    fills = spark.createDataFrame(rows, "block_number long, token_id string, maker string, taker string, side int, taker_amount decimal(24,6)")
    found = changes.wash_trading(fills, blocks)
    assert found.first().round_trip_volume == 5
    check_wash(found, fills.collect(), dict(enumerate(times)))


def versions(sightings):
    """The versions of each market by a walk over its sightings in order of time."""
    seen = {}
    for s in sorted(sightings, key=lambda s: (s.page_no, s.pos)):
        seen[s.id, s.ts] = tuple(s[c] for c in catalog_watch.STATE)
    found = defaultdict(list)
    for (market, ts), state in sorted(seen.items()):
        own = found[market]
        if own and own[-1][0] == state:
            own[-1][3] += 1
            continue
        if own:
            own[-1][2] = ts
        own.append([state, ts, None, 1])
    return {(m, i + 1): tuple(v) for m, own in found.items() for i, v in enumerate(own)}


def found_versions(table):
    return {(r.id, r.version): (tuple(r[c] for c in catalog_watch.STATE), r.valid_from, r.valid_to, r.sightings)
            for r in table.collect()}


def test_catalog_versions_equal_a_walk_over_the_pages(spark, folder):
    pages = spark.read.parquet(f"{folder}/catalog_market_pages.parquet")
    sightings = catalog_watch.market_sightings(market_documents(pages), pages).collect()
    assert found_versions(jobs.catalog_history(spark, folder)) == versions(sightings)


def page(number, hour, *markets):
    docs = [{"id": i, "question": q, "volumeNum": v, "active": True, "closed": False} for i, q, v in markets]
    return number, json.dumps(docs), datetime(2024, 1, 1, hour)


def test_catalog_pages_may_land_late_and_twice(spark, tmp_path):
    # Markets made up for the test. The first comes back to an earlier state.
    rows = [page(1, 1, ("a", "Q", 1.0), ("b", None, 1.0)), page(2, 2, ("a", "Q", 2.0)), page(3, 3, ("a", "Q", 1.0), ("a", "Q", 3.0)),
            page(4, 4, ("a", "Q", 1.0), (None, "Q", 1.0)), page(5, 4, ("b", None, 1.0))]
    pages = spark.createDataFrame(rows, "page_no long, body string, fetched_at timestamp")
    path = str(tmp_path / "sightings")
    jobs.keep_catalog_history(pages.where("page_no in (3, 1)"), path)
    jobs.keep_catalog_history(pages.where("page_no > 2"), path)
    found = found_versions(jobs.keep_catalog_history(pages, path))
    assert found == versions(catalog_watch.market_sightings(market_documents(pages), pages).collect())
    assert [found["a", i][0][3] for i in range(1, 5)] == [1.0, 2.0, 3.0, 1.0] and found["b", 1][3] == 2


def test_a_harder_target_must_not_be_dearer(spark):
    # Questions made up for the test.
    def market(i, question, yes, end="2024-03-01", **more):
        return {"id": i, "question": question, "outcomePrices": f'["{yes}", "{1 - yes}"]', "endDateIso": end,
                "active": True, "closed": False, **more}
    docs = [market("a", "Will gold reach $4,000 by March?", 0.3), market("b", "Will  gold reach $5k by March?", 0.5),
            market("c", "will gold reach $4.5K by March? ", 0.1), market("d", "Will gold reach $4000 by March?", 0.2),
            market("e", "Will gold reach $9m by March?", 0.9, end="2024-04-01"), market("f", "Will tin fall below $10?", 0.2),
            market("g", "Will tin fall below $8.5?", 0.25), market("h", "Will tin fall from $9 to $8?", 0.9),
            market("i", "Will gold reach $7k by March?", 0.9, closed=True), market("j", "Will gold reach $8k by March?", 0.9, end="soon"),
            market("k", "Will it reach $5kg?", 0.5), market("k", "Will gold reach $1 by March?", 0.05)]
    pages = spark.createDataFrame([(1, json.dumps(docs))], "page_no long, body string")
    found = {(r.harder_id, r.easier_id): r for r in catalog_watch.mispriced_thresholds(market_documents(pages)).collect()}
    assert set(found) == {("b", "a"), ("b", "c"), ("b", "d"), ("g", "f"), ("a", "k"), ("c", "k"), ("d", "k"), ("b", "k")}
    assert found["b", "c"].harder_amount == 5000 and found["b", "c"].easier_amount == 4500
    assert found["g", "f"].gap == pytest.approx(0.05)
