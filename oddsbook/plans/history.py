"""Jobs that keep tables between runs: the price history by day, and the markets with their metadata.

Each job takes ``(spark, data_dir)``, brings its stored table up to date and returns
it. The tables lie in the ledger's ``tables_dir``, where a later session over the
same inputs finds them, so a repeated run adds nothing. Jobs with different dates
or rules keep tables of their own.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import timeutil
from ..operators import catalog_watch, decode, ledger
from ..operators import history as changes
from ..session import path_exists
from ..sources import stored
from ..sources.catalog import market_documents
from .ledger import Ledger

RETENTION = timedelta(days=90)
FIRST_RUN = datetime(2024, 1, 1, 2, tzinfo=timezone.utc)
LAST_RUN = datetime(2024, 4, 15, 2, tzinfo=timezone.utc)


def _without_day(history: DataFrame) -> DataFrame:
    return history.drop(stored.DAY)


# ---- price history ------------------------------------------------------------------------------

def price_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One price tick per deduplicated trade of a known market, appended to the stored history."""
    return _without_day(Ledger(spark, data_dir).ticks)


def prune_price_history(spark: SparkSession, data_dir: str, as_of="2024-04-15T00:00:00+00:00") -> DataFrame:
    """The stored ticks after those of resolved markets from more than 90 days before ``as_of`` are removed."""
    lg = Ledger(spark, data_dir)
    return pruned_history(lg, os.path.join(lg.tables_dir, "pruned_history"), as_of).select(
        "tx_hash", "log_index", "condition_id", "outcome_index", "ts", "close", "volume")


def pruned_history(lg: Ledger, path: str, as_of) -> DataFrame:
    """Append the ledger's ticks to the history at ``path``, then remove those of resolved markets that are too old at ``as_of``."""
    ticks = _without_day(lg.ticks)
    cutoff = timeutil.minus(as_of, RETENTION)
    resolved = lg.markets.where("resolved").select("condition_id")
    new = ticks
    if path_exists(lg.spark, path):  # what an earlier call removed is not added again
        new = ticks.where(F.col("ts") >= cutoff).unionByName(
            ticks.where(F.col("ts") < cutoff).join(resolved, "condition_id", "left_anti"))
    stored.append_history(new, path, by_time=True)
    stored.prune_history(lg.spark, path, ticks.schema, resolved, cutoff)
    return _without_day(stored.read_history(lg.spark, path, ticks.schema))


def keep_history(ticks: DataFrame, resolved: DataFrame, path: str, runs: Sequence[datetime], by_time: bool = False) -> DataFrame:
    """Bring the price history at ``path`` up to the last of ``runs`` and return a row for every run so far.

    A run appends the ticks since the run before it, up to its own time, then
    deletes those of resolved markets from more than 90 days before it. Runs that
    are due are done together: one pass over the ticks finds what each of them
    adds and removes, as if they had run one by one. A tick that lands after its
    run is not picked up. Runs at or before the last stored one do nothing.

    The report is written before anything is deleted and counts as done at the
    end, so a failed call is repeated with the same result. ``by_time`` tells that
    ``ticks`` are read from a table stored in order of time.
    """
    spark = ticks.sparkSession
    history, planned, done = (os.path.join(path, name) for name in ("history", "planned", "runs"))
    before = stored.read_version(spark, done)
    last = before.agg(F.max(F.struct(F.col("run_at"), "remaining", "remaining_volume")).alias("r")).first().r if before else None
    due = sorted(r for r in runs if last is None or r > last.run_at.astimezone(timezone.utc))
    if not due:
        return before
    times = F.array(*[timeutil.ts(r) for r in due])
    new = ticks.where(F.col("ts") <= timeutil.ts(due[-1]))
    if last:
        new = new.where(F.col("ts") > F.lit(last.run_at))
    stored.append_history(new, history, by_time=by_time)

    if (plan := stored.read_version(spark, planned)) is None or plan.agg(F.max("run_at")).first()[0].astimezone(timezone.utc) < due[-1]:
        rows = stored.read_history(spark, history, ticks.schema).join(stored.marked_markets(resolved)[0], "condition_id", "left")
        added = F.size(F.filter(times, lambda r: r < F.col("ts")))  # the number of the run, from 0
        if last:
            added = F.when(F.col("ts") > F.lit(last.run_at), added)
        # The first run that lies more than the retention after the tick, but not before the one that adds it.
        expired = F.greatest(F.size(F.filter(times, lambda r: r - F.lit(RETENTION) <= F.col("ts"))), F.coalesce(added, F.lit(0)))
        events = rows.select("volume", F.inline(F.array(
            F.struct(added.alias("run"), F.lit(1).alias("sign")),
            F.struct(F.when(F.col("resolved") & (expired < len(due)), expired).alias("run"), F.lit(-1).alias("sign")))))
        sums = events.where("run is not null").groupBy("run").agg(
            F.count_if(F.col("sign") == 1).alias("appended"), F.count_if(F.col("sign") == -1).alias("deleted"),
            F.sum(F.col("sign") * F.col("volume")).cast("decimal(38,6)").alias("volume"))
        all_runs = spark.createDataFrame([(i, r) for i, r in enumerate(due)], "run int, run_at timestamp")
        so_far = Window.orderBy("run")  # one row per run
        start, start_volume = (last.remaining, last.remaining_volume) if last else (0, 0)
        counted = all_runs.join(sums, "run", "left").na.fill(0, ["appended", "deleted"])
        report = counted.select(
            "run_at", "appended", "deleted",
            (F.sum(F.col("appended") - F.col("deleted")).over(so_far) + start).alias("remaining"),
            (F.sum(F.coalesce("volume", F.lit(0))).over(so_far) + F.lit(start_volume)).cast("decimal(38,6)").alias("remaining_volume"))
        plan = stored.write_version(before.unionByName(report) if before else report, planned)
    stored.prune_history(spark, history, ticks.schema, resolved, timeutil.minus(due[-1], RETENTION))
    return stored.write_version(plan, done)


def price_history_upkeep(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each daily run from 1 January to 15 April 2024 added to and removed from the stored price history."""
    lg = Ledger(spark, data_dir)
    days = (LAST_RUN - FIRST_RUN).days
    return keep_history(_without_day(lg.ticks), lg.markets.where("resolved"), os.path.join(lg.tables_dir, "kept_history"),
                        [FIRST_RUN + timedelta(days=d) for d in range(days + 1)], by_time=True)


# ---- markets ------------------------------------------------------------------------------------

def fill_placeholder_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored markets after recent ones without a question got placeholder metadata."""
    lg = Ledger(spark, data_dir)
    filled = ledger.fill_placeholder_metadata(lg.stored_markets, lg.as_of, 100)
    return stored.write_version(filled, os.path.join(lg.tables_dir, "markets_with_placeholders")).select(
        "condition_id", "question", "description", "category", "end_date", "image_url", "resolution_source")


def enrich_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored markets after the catalog's documents overwrote their metadata."""
    lg = Ledger(spark, data_dir)
    enriched = ledger.enrich_conditions(lg.stored_markets, market_documents(lg.t.catalog_market_pages))
    return stored.write_version(enriched, os.path.join(lg.tables_dir, "markets")).select(
        "condition_id", "question", "description", "category", "image_url", "end_date")


def market_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The markets table built from the chain: created by preparation logs, described by the catalog, settled by resolutions.

    The markets and their position tokens are stored; the market arrivals of the exchange are not read.
    """
    lg = Ledger(spark, data_dir)
    created = ledger.markets_from_preparations(decode.decode_condition_preparations(lg.logs, lg.blocks))
    described = ledger.enrich_conditions(created, market_documents(lg.t.catalog_market_pages))
    markets = stored.write_version(ledger.resolve_conditions(described, lg.resolutions).select(
        "condition_id", "oracle", "question_id", "outcome_slot_count", "created_at_block", "created_at_tx", "created_at",
        "question", "description", "category", "image_url", "end_date", "resolved", "resolved_at", "payout_numerators"),
        os.path.join(lg.tables_dir, "registry"))
    stored.write_version(ledger.expand_position_tokens(markets), os.path.join(lg.tables_dir, "registry_tokens"))
    return markets


def catalog_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each catalog market with the time it was valid, from the stored sightings of all pages so far."""
    lg = Ledger(spark, data_dir)
    return keep_catalog_history(lg.t.catalog_market_pages, os.path.join(lg.tables_dir, "catalog_sightings"))


def keep_catalog_history(pages: DataFrame, path: str) -> DataFrame:
    """Add the markets of ``pages`` to the sightings stored at ``path``; the versions of all markets seen so far.

    Pages may come in any order, and again.
    """
    sightings = catalog_watch.market_sightings(market_documents(pages), pages)
    stored.append_history(sightings, path, catalog_watch.SIGHTING_KEY)
    return catalog_watch.market_versions(stored.read_history(pages.sparkSession, path, sightings.schema))


# ---- markets, traders and tokens over time ------------------------------------------------------

def market_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each market's volume and open interest over 1, 4, 12 and 24 hours."""
    lg = Ledger(spark, data_dir)
    return changes.market_trends(lg.facts, decode.transfer_deltas(lg.transfers), lg.blocks, lg.tokens, lg.stored_markets, lg.as_of)


def portfolio_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value, profit and drawdown of every trader at each midnight."""
    lg = Ledger(spark, data_dir)
    return changes.portfolio_history(lg.facts, lg.as_of).select(
        "trader", "as_of", "portfolio_value", "position_count", "realized_pnl", "unrealized_pnl", "total_pnl", "drawdown")


def wash_trading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per token, how much volume wallets traded with themselves or back and forth."""
    lg = Ledger(spark, data_dir)
    return changes.wash_trading(lg.fills, lg.blocks)
