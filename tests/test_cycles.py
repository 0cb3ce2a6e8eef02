"""Indexing cycles continue where the last one ended and lose or double nothing when one fails."""

import pytest
from builders import CONDITION_SCHEMA, TRADE_SCHEMA, condition, hours_before
from oddsbook.operators import decode, positions
from oddsbook.plans import cycles
from oddsbook.plans import ledger as jobs
from oddsbook.plans.ledger import Ledger


def rows(table):
    return sorted(map(tuple, table.collect()), key=repr)


def test_a_failed_cycle_is_repeated_and_the_next_one_continues(spark, sf001, tmp_path, monkeypatch):
    lg, once, twice = Ledger(spark, sf001), str(tmp_path / "once"), str(tmp_path / "twice")
    span = 10 ** 9
    assert cycles.run_cycle(lg, once, span) is not None
    assert cycles.run_cycle(lg, once, span) is None  # every cursor is at the head

    head = lg.blocks.agg({"number": "max"}).first()[0]
    first = lg.t.log_cursors.agg({"last_processed_block": "min"}).first()[0]
    half = (min(first, cycles.START_BLOCK) - head) // -2 + 1
    whole = cycles._write_totals
    monkeypatch.setattr(cycles, "_write_totals", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        cycles.run_cycle(lg, twice, half)
    monkeypatch.setattr(cycles, "_write_totals", whole)
    reports = []
    while (report := cycles.run_cycle(lg, twice, half)) is not None:
        reports.append({r.name: r for r in report.collect()})
    assert len(reports) >= 2
    for name, earlier in reports[0].items():
        later = reports[1][name]
        assert later.start_block is None or later.start_block == earlier.next_cursor + 1
    assert rows(cycles.cycle_tables(spark, twice)) == rows(cycles.cycle_tables(spark, once))


def test_cycles_write_what_one_pass_over_their_logs_gives(spark, sf001):
    lg = Ledger(spark, sf001)
    state = cycles.cycle_state(spark, sf001).collect()
    entries = {}
    for r in state:
        assert (r.table_name, r.entry) not in entries
        entries[r.table_name, r.entry] = r.amount
    head = lg.blocks.selectExpr("max(number) AS head")
    logs = decode.distinct_logs(decode.scan_log_range(lg.t.raw_logs, lg.t.log_cursors, head, 10 ** 9).drop("name"))
    transfers = decode.decode_transfers(logs, lg.blocks, lg.t.token_map)
    balances = decode.token_balances(decode.transfer_deltas(transfers)).collect()
    assert {e: a for (t, e), a in entries.items() if t == "balances"} == {f"{b.user}:{b.token_id}": b.balance for b in balances}
    trades = decode.normalize_chain_trades(decode.decode_order_fills(logs, lg.t.token_map), lg.blocks)
    held = positions.user_positions(jobs.ledger.trades_with_outcome(trades, lg.tokens)).collect()
    assert {e: a for (t, e), a in entries.items() if t == "positions"} == {
        f"{p.trader}:{p.condition_id}_{p.outcome_index}": p.realized_pnl for p in held}
    counted = sum(t in ("preparations", "resolutions", "transfers", "trades", "rejects") for t, _ in entries)
    assert counted == logs.count()


def test_a_hybrid_cycle_indexes_new_logs_and_counts_their_trades(spark, sf001, tmp_path, monkeypatch):
    lg, state = Ledger(spark, sf001), str(tmp_path / "state")
    monkeypatch.setattr(cycles, "new_state_dir", lambda _: state)
    cycles.hybrid_index_cycle(spark, sf001)
    expected = cycles.cycle_ranges(lg.t.log_cursors, lg.blocks).select("name", "next_cursor")
    saved, number = cycles.saved_cursors(spark, state, lg.t.log_cursors)
    assert number == 1 and rows(saved.select("name", "last_processed_block")) == rows(expected)

    found = cycles.run_hybrid_cycle(lg, state, 10 ** 9)  # up to the head
    written = cycles.read_batches(spark, state, "trades").select(*decode.TRADE_OUTPUT)
    day = f"block_timestamp > timestamp'{lg.as_of}' - interval 24 hours"
    new = jobs.ledger.trades_with_outcome(written, lg.tokens, lg.as_of).where(day).count()
    landed = lg.facts.where(day).count()
    assert new > 0 and found.agg({"trade_count_24h": "sum"}).first()[0] == landed + new
    assert found.where("question is not null").count() > 0


def test_a_market_known_only_from_its_log_is_stored_and_traded(spark, tmp_path):
    """A preparation, a token's first trade and a later one, all made up for this test."""
    word = "{:064x}".format
    market, data, state = "0x" + word(77), str(tmp_path / "data"), str(tmp_path / "state")

    def log(block, topics, *words):
        return ("0xc", ["0x" + t.removeprefix("0x") for t in topics], "0x" + "".join(map(word, words)), block, f"0x{block}", 0)

    fill = [decode.FILL_TOPIC, word(1), word(2)]
    tables = {
        "raw_logs": ([log(11, [decode.PREPARATION_TOPIC, word(77), word(5), word(6)], 2), log(12, fill, 9, 10, 4, 0),
                      log(150, fill, 9, 5, 3, 0)],
                     "address string, topics array<string>, data string, block_number long, tx_hash string, log_index int"),
        "log_cursors": ([("contract", "0xc", 10)], "name string, address string, last_processed_block long"),
        "chain_blocks": ([(n, "h", hours_before(10), "p", None, None, n) for n in (11, 12, 150)],
                         "number long, hash string, timestamp timestamp, parent_hash string, gas_used long, gas_limit long, ingest_seq long"),
        "token_map": ([("9", market + "_1")], "chain_token_id string, position_id string"),
        "market_conditions": ([condition()], CONDITION_SCHEMA), "trades": ([], TRADE_SCHEMA),
    }
    for name, (rows_, schema) in tables.items():
        spark.createDataFrame(rows_, schema).write.parquet(f"{data}/{name}.parquet")
    lg = Ledger(spark, data)
    while cycles.run_cycle(lg, state) is not None:
        pass
    stored = cycles.read_batches(spark, state, "conditions").collect()
    assert [(r.condition_id, r.outcome_slot_count, r.question, r.created_at_block) for r in stored] == [(market, 2, None, 11)]
    assert sorted(r.position_id for r in cycles.read_batches(spark, state, "tokens").collect()) == [market + "_0", market + "_1"]
    held = {r.entry: (r.block_number, r.amount) for r in cycles.cycle_tables(spark, state).collect() if r.table_name == "positions"}
    assert held == {f"0x{2:040x}:{market}_1": (150, 0)}
