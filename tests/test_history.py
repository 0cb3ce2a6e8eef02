"""The stored price history: appended to by day, pruned by day, and equal to one kept run by run in plain Python."""

import os
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from builders import condition, conditions_df, hours_before, trade, trades_df
from oddsbook.functions import timeutil
from oddsbook.plans import history
from oddsbook.plans.ledger import Ledger
from oddsbook.sources import stored

SCHEMA = "tx_hash string, log_index int, condition_id string, ts timestamp, volume decimal(24,6)"
START = datetime(2024, 1, 1, 2, tzinfo=timezone.utc)


def ticks_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def some_ticks():
    """Ticks of two markets every seven hours, also exactly at a run and exactly 90 days before one."""
    times = [START - timedelta(days=3) + timedelta(hours=7 * i) for i in range(40)] + [START, START + timedelta(days=1)]
    return [(f"0x{i}", i, "settled" if i % 2 else "open", ts, Decimal(i + 1)) for i, ts in enumerate(times)]


def files(path):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, fs in os.walk(path) for f in fs
            if f.startswith("part-")}


def test_a_repeated_append_adds_nothing_and_late_ticks_join_their_day(spark, tmp_path):
    path, rows = str(tmp_path / "h"), some_ticks()
    stored.append_history(ticks_df(spark, rows[:-5]), path)
    before = files(path)
    stored.append_history(ticks_df(spark, rows[:-5]), path)
    assert files(path) == before
    stored.append_history(ticks_df(spark, rows), path)
    found = stored.read_history(spark, path, ticks_df(spark, rows).schema)
    assert sorted(r.log_index for r in found.collect()) == list(range(len(rows)))
    assert found.where("day != date(ts)").count() == 0


def test_pruning_writes_only_the_days_that_lose_ticks(spark, tmp_path):
    path, ticks = str(tmp_path / "h"), ticks_df(spark, [(f"0x{i}", i, c, START + timedelta(days=d), Decimal(1)) for i, (c, d) in enumerate(
        [("settled", 0), ("settled", 1), ("open", 1), ("open", 2), ("settled", 5)])])
    stored.append_history(ticks, path)
    before = files(path)
    settled = spark.createDataFrame([("settled",)], "condition_id string")
    for _ in range(2):  # the second time nothing is left to do
        stored.prune_history(spark, path, ticks.schema, settled, timeutil.ts(START + timedelta(days=3)))
        assert sorted(r.log_index for r in stored.read_history(spark, path, ticks.schema).collect()) == [2, 3, 4]
    after = files(path)
    assert {f for f in before if "2024-01-03" in f or "2024-01-06" in f} == {f for f in before if after.get(f) == before[f]}


def test_ticks_in_order_of_time_are_written_without_a_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "stage", lambda *_: 1 / 0)  # nor are they written twice
    path, rows = str(tmp_path / "h"), some_ticks()
    ticks = ticks_df(spark, sorted(rows, key=lambda r: r[3])).coalesce(1)
    assert "Exchange" not in stored._by_day(ticks.selectExpr("*", "date(ts) day"), True)._jdf.queryExecution().executedPlan().toString()
    stored.append_history(ticks, path, by_time=True)
    stored.prune_history(spark, path, ticks.schema, spark.createDataFrame([("settled",)], "condition_id string"),
                         timeutil.ts(START + timedelta(days=3)))
    found = stored.read_history(spark, path, ticks.schema).collect()
    assert sorted(r.log_index for r in found) == [r[1] for r in rows if r[2] == "open" or r[3] >= START + timedelta(days=3)]


def run_by_run(rows, runs):
    kept, last, report = [], None, []
    for run in runs:
        new = [r for r in rows if r[3] <= run and (last is None or r[3] > last)]
        gone = [r for r in kept + new if r[2] == "settled" and r[3] < run - timedelta(days=90)]
        kept, last = [r for r in kept + new if r not in gone], run
        report.append((run, len(new), len(gone), len(kept), sum(r[4] for r in kept)))
    return report


@pytest.mark.parametrize("calls", [1, 3])
def test_upkeep_equals_runs_done_one_by_one(spark, tmp_path, monkeypatch, calls):
    rows, path = some_ticks(), str(tmp_path / "h")
    ticks, settled = ticks_df(spark, rows), spark.createDataFrame([("settled",)], "condition_id string")
    runs = [START + timedelta(days=d) for d in (*range(12), 88, 89, 90, 91, 92, 120)]
    for k in range(calls):
        upto = runs[:len(runs) * (k + 1) // calls]
        prune = stored.prune_history
        monkeypatch.setattr(stored, "prune_history", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # a call that fails half-way is repeated
            history.keep_history(ticks, settled, path, upto)
        monkeypatch.setattr(stored, "prune_history", prune)
        for _ in range(2):
            found = history.keep_history(ticks, settled, path, upto)
            got = sorted((r.run_at.astimezone(timezone.utc), *r[1:]) for r in found.select(
                "run_at", "appended", "deleted", "remaining", "remaining_volume").collect())
            assert got == run_by_run(rows, upto)
            assert stored.read_history(spark, f"{path}/history", ticks.schema).count() == got[-1][3]


def test_a_later_ledger_finds_the_stored_ticks(spark, tmp_path):
    data, tables = str(tmp_path / "data"), str(tmp_path / "tables")
    conditions_df(spark, [condition()]).write.parquet(f"{data}/market_conditions.parquet")
    trades_df(spark, [trade(i, hours_before(30 * i), 10, 5, True) for i in range(1, 4)]).write.parquet(f"{data}/trades.parquet")
    assert Ledger(spark, data, tables_dir=tables).ticks.count() == 3
    before = files(tables)
    assert Ledger(spark, data, tables_dir=tables).ticks.count() == 3 and files(tables) == before
    trades_df(spark, [trade(9, hours_before(1), 10, 6, False)]).write.mode("append").parquet(f"{data}/trades.parquet")
    assert Ledger(spark, data, tables_dir=tables).ticks.count() == 4
    assert before.items() <= files(tables).items()


def test_a_session_appends_the_ticks_of_the_same_inputs_once(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    rows = Ledger(spark, folder).ticks.count()
    monkeypatch.setattr(stored, "append_history", None)
    assert Ledger(spark, folder).ticks.count() == rows > 0


def test_stored_ticks_are_written_in_little_room(spark, tmp_path):
    stored.append_history(ticks_df(spark, some_ticks()), str(tmp_path / "h"))
    found = files(tmp_path / "h")
    assert found and all(f.endswith(".zstd.parquet") for f in found)


def test_daily_maintenance_refreshes_metrics_and_keeps_the_history(spark, data_root):
    from oddsbook.plans import cycles
    from oddsbook.plans import ledger as jobs
    folder = os.path.join(data_root, "sf0.001")
    refreshed = {r.condition_id: r for r in cycles.maintenance_cycle(spark, folder).collect()}
    assert refreshed == {r.condition_id: r for r in jobs.market_metrics(spark, folder).collect()}
    lg = Ledger(spark, folder)
    kept = stored.read_history(spark, os.path.join(lg.tables_dir, "maintained_history"), lg.ticks.schema)
    assert kept.count() == lg.ticks.count() > 0  # nothing is older than 90 days yet
