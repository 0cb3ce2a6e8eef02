"""Indexing cycles: read each contract's next block range, decode and store its
events, bring balances, positions and trader totals up to date, and advance the cursors.

``run_cycle`` performs one cycle against a state folder. Every table there is a
set of folders named by cycle number, and the cursors are written last. A cycle
that fails before them is started again under the same number and overwrites
what it left, so no log counts twice; the next cycle, in any later session,
continues from the cursors saved last.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import decode, ledger, listings, metrics, positions
from ..session import checkpoint_dir, stage
from ..sources.catalog import market_documents
from ..sources import stored
from ..streaming import changes, totals
from ..streaming.runner import batch_path, latest_by_key, read_batches, write_batch
from . import history
from .ledger import Ledger, sent_tokens

START_BLOCK = 50_000_000
LOG_KEY = ["tx_hash", "log_index"]
EVENT_KEY = LOG_KEY + ["event_type"]


def cycle_ranges(cursors: DataFrame, blocks: DataFrame, batch: int = 100, start_block: int = START_BLOCK):
    """Per cursor: its range ``last+1 .. min(last+batch, head)`` (NULL when caught up) and next cursor."""
    head = blocks.agg(F.max("number").alias("head"))
    return decode.cursor_ranges(cursors, head, batch, start_block)


def logs_in_ranges(raw_logs: DataFrame, ranges: DataFrame) -> DataFrame:
    return decode.logs_in_ranges(raw_logs, ranges)


def accepted_keys(logs: DataFrame, blocks: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """(tx_hash, log_index) of logs accepted by the preparation, resolution, transfer or fill decoder."""
    prep = decode.decode_condition_preparations(logs, blocks).select(F.col("created_at_tx").alias("tx_hash"),
                                                                     "log_index")
    res = decode.decode_condition_resolutions(logs, blocks).select(*LOG_KEY)
    tr = decode.transfers_with_rejects(logs, blocks, token_map).where(F.col("reject_reason").isNull()) \
        .select(*LOG_KEY)
    fills = decode.fills_with_rejects(logs, token_map).where(F.col("reject_reason").isNull()).select(*LOG_KEY)
    return prep.unionByName(res).unionByName(tr).unionByName(fills).distinct()


def cycle_report(raw_logs: DataFrame, cursors: DataFrame, blocks: DataFrame, token_map: DataFrame | None,
                 batch: int = 100) -> DataFrame:
    """Per cursor: range, logs read, events accepted, rejected, and the next cursor."""
    ranges = cycle_ranges(cursors, blocks, batch)
    in_range = logs_in_ranges(raw_logs, ranges)
    return _counted(ranges, in_range, accepted_keys(decode.distinct_typed_logs(in_range.drop("name")), blocks, token_map))


def _counted(ranges: DataFrame, in_range: DataFrame, accepted: DataFrame) -> DataFrame:
    """The report over each range's logs, given the distinct keys of the accepted ones."""
    keys = in_range.select("name", *LOG_KEY).distinct()
    ok = accepted.withColumn("_ok", F.lit(1))
    per = (keys.join(ok, LOG_KEY, "left").groupBy("name")
           .agg(F.count("*").alias("logs_read"), F.count("_ok").alias("events_processed")))
    j = ranges.join(per, "name", "left")
    read = F.coalesce(F.col("logs_read"), F.lit(0)).cast("long")
    done = F.coalesce(F.col("events_processed"), F.lit(0)).cast("long")
    return j.select("name", F.col("start_block").cast("long"), F.col("end_block").cast("long"),
                    read.alias("logs_read"), done.alias("events_processed"), (read - done).alias("rejected"),
                    F.col("next_cursor").cast("long"))


def saved_cursors(spark: SparkSession, state_dir: str, landed: DataFrame) -> tuple[DataFrame, int]:
    """The cursors to continue from and the number of the next cycle; the ``landed`` ones before the first."""
    saved = read_batches(spark, state_dir, "cursors")
    if not saved.columns:
        return landed.select("name", "address", "last_processed_block"), 0
    last = saved.agg(F.max("batch")).first()[0]
    return saved.where(F.col("batch") == last).select("name", "address", "last_processed_block"), last + 1


def born_markets(lg: Ledger, state_dir: str, number: int) -> DataFrame:
    """The markets that are known only from preparation logs of the cycles up to ``number``."""
    prepared = read_batches(lg.spark, state_dir, "preparations", before=number + 1)
    return ledger.markets_from_preparations(prepared.join(lg.stored_markets, "condition_id", "left_anti"))


def run_cycle(lg: Ledger, state_dir: str, batch: int = 100) -> DataFrame | None:
    """Perform the next cycle: write all its tables under ``state_dir``, then the cursors.

    Returns the cycle's report per contract, or None when every cursor is at the
    head. Markets first seen in a preparation log are stored with their tokens.
    Balances, positions and trader totals continue from the stored ones for the
    keys that the cycle touched; readers take each key's latest row.
    """
    spark, t = lg.spark, lg.t
    cursors, number = saved_cursors(spark, state_dir, t.log_cursors)
    ranges = stage(spark, cycle_ranges(cursors, lg.blocks, batch), "cycle-ranges")
    if ranges.where("end_block is not null").isEmpty():
        return None
    logs = decode.distinct_typed_logs(logs_in_ranges(t.raw_logs, ranges).drop("name"))
    seen = changes.stored_matches(spark, state_dir, "seen_logs", EVENT_KEY, logs, number)
    logs = stage(spark, logs if seen is None else logs.join(seen.select(*EVENT_KEY), EVENT_KEY, "left_anti"), "cycle-logs")
    changes.write_changes(logs.select(*EVENT_KEY), state_dir, "seen_logs", number, EVENT_KEY)
    trades = stage(spark, decode.chain_trades_with_rejects(decode.decode_order_fills(logs, t.token_map), lg.blocks), "cycle-trades")
    no_block = trades.where(F.col("reject_reason").isNotNull()).select(
        *LOG_KEY, F.lit("fill").alias("event_type"), "block_number", F.col("reject_reason").alias("reason"))
    prepared = decode.decode_condition_preparations(logs, lg.blocks)
    tables = {
        "preparations": prepared,
        "resolutions": decode.decode_condition_resolutions(logs, lg.blocks),
        "transfers": decode.decode_transfers(logs, lg.blocks, t.token_map),
        "trades": trades.where(F.col("reject_reason").isNull()).select(*decode.TRADE_OUTPUT),
        "event_logs": decode.event_log_audit(logs, t.token_map),
        "rejects": decode.rejected_logs(logs, lg.blocks, t.token_map).unionByName(no_block),
        "blocks": lg.blocks.join(logs.select(F.col("block_number").alias("number")).distinct(), "number", "left_semi"),
    }
    for name, table in tables.items():
        write_batch(table, state_dir, name, number)
    written = {name: spark.read.parquet(batch_path(state_dir, name, number)) for name in tables}
    born = stage(spark, born_markets(lg, state_dir, number), "born-markets")
    touched = lg.stored_markets.unionByName(born).join(
        written["preparations"].select("condition_id").distinct(), "condition_id", "left_semi")
    write_batch(touched, state_dir, "conditions", number)
    write_batch(ledger.expand_position_tokens(touched), state_dir, "tokens", number)
    _write_totals(lg, state_dir, number, written["transfers"], written["trades"], born)
    # A fill whose block is missing was decoded, so it counts as accepted.
    rejected = read_batches(spark, state_dir, "rejects", before=number + 1).where(F.col("reason") != decode.BLOCK_MISSING)
    accepted = read_batches(spark, state_dir, "seen_logs", before=number + 1).join(rejected, EVENT_KEY, "left_anti")
    report = _counted(ranges, logs_in_ranges(t.raw_logs, ranges), accepted.select(*LOG_KEY).distinct())
    write_batch(report, state_dir, "reports", number)
    next_cursors = cursors.join(ranges.select("name", "next_cursor"), "name").select(
        "name", "address", F.col("next_cursor").cast("long").alias("last_processed_block"))
    write_batch(next_cursors, state_dir, "cursors", number)
    return spark.read.parquet(batch_path(state_dir, "reports", number))


def _write_totals(lg: Ledger, state_dir: str, number: int, transfers: DataFrame, trades: DataFrame, born: DataFrame) -> None:
    """Advance the balances, positions and trader totals that the cycle's new facts name."""
    totals.advance_balances(lg.spark, state_dir, number, decode.transfer_deltas(transfers))
    totals.advance_user_stats(lg.spark, state_dir, number, trades)
    tokens = lg.tokens.unionByName(ledger.expand_position_tokens(born))
    so_far = read_batches(lg.spark, state_dir, "trades", before=number + 1).drop("batch")
    totals.advance_positions(lg.spark, state_dir, number, stage(lg.spark, ledger.trades_with_outcome(trades, tokens), "cycle-facts"),
                             ledger.trades_with_outcome(so_far, tokens))


def new_state_dir(spark: SparkSession) -> str:
    """A fresh state folder in the shared folder."""
    return os.path.join(checkpoint_dir(spark), "cycles", uuid.uuid4().hex[:16])


def refresh_metrics(lg: Ledger, state_dir: str, number: int, markets: DataFrame, choose) -> DataFrame:
    """Recompute and write the metrics of the markets that ``choose(facts, trades, tokens)`` returns.

    The trades and transfers of the cycles are added to those landed or indexed before them.
    """
    spark = lg.spark

    def with_written(table: DataFrame, name: str) -> DataFrame:
        written = read_batches(spark, state_dir, name, table.schema).select(*table.columns)
        # Cycles write little beside the landed table, so only the few keys in both are sought there.
        known = table.select(*LOG_KEY).join(written.select(*LOG_KEY), LOG_KEY, "left_semi")
        return table.unionByName(written.join(known, LOG_KEY, "left_anti"))

    tokens = stage(spark, ledger.expand_position_tokens(markets), "cycle-tokens")
    trades = with_written(lg.unique_trades.select(*decode.TRADE_OUTPUT), "trades")
    found = stage(spark, ledger.trades_with_outcome(trades, sent_tokens(tokens), how="left"), "cycle-trades")
    trades = found.select(*decode.TRADE_OUTPUT)
    facts = ledger.trades_up_to(found.where("outcome_index is not null"), lg.as_of)
    transfers = with_written(decode.decode_transfers(_indexed_before(lg), lg.blocks, lg.t.token_map), "transfers")
    balances = stage(spark, decode.token_balances(decode.transfer_deltas(transfers)), "cycle-balances")
    ids = stage(spark, choose(facts, trades, tokens), "refreshed-markets")
    write_batch(metrics.market_metrics(markets, facts, trades, balances, tokens, lg.t.market_liquidity, lg.as_of, ids),
                state_dir, "metrics", number)
    return spark.read.parquet(batch_path(state_dir, "metrics", number))


def cycle_markets(lg: Ledger, state_dir: str, number: int) -> DataFrame:
    """All markets after the cycles up to ``number``: landed ones, those first seen in logs, and their resolutions."""
    resolutions = decode.decode_condition_resolutions(_indexed_before(lg), lg.blocks)
    written = read_batches(lg.spark, state_dir, "resolutions", resolutions.schema).select(*resolutions.columns)
    markets = lg.stored_markets
    if number >= 0:
        markets = markets.unionByName(born_markets(lg, state_dir, number))
    return stage(lg.spark, ledger.resolve_conditions(markets, resolutions.unionByName(written)), "cycle-markets")


def index_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One indexing cycle over the landed tables: per contract, range, logs read, accepted, rejected, next cursor.

    The metrics of markets traded in the last hour are refreshed after it, with the cycle's own trades.
    """
    lg, state_dir = Ledger(spark, data_dir), new_state_dir(spark)
    report = run_cycle(lg, state_dir)
    number = -1 if report is None else 0
    refresh_metrics(lg, state_dir, 0, cycle_markets(lg, state_dir, number),
                    lambda facts, trades, tokens: listings.recently_traded_markets(facts, lg.as_of))
    return report if report is not None else cycle_report(lg.t.raw_logs, lg.t.log_cursors, lg.blocks, lg.t.token_map)


def cycle_tables(spark: SparkSession, state_dir: str) -> DataFrame:
    """What the cycles of a state folder have written, as (table_name, entry, block_number, amount)."""
    def rows(name: str, entry, block, amount=None, table=None) -> DataFrame:
        table = read_batches(spark, state_dir, name) if table is None else table
        amount = F.lit(None) if amount is None else F.col(amount)
        return table.select(F.lit(name).alias("table_name"), entry.alias("entry"), F.col(block).cast("long").alias("block_number"),
                            amount.cast(metrics.AMOUNT).alias("amount"))

    log = F.concat_ws(":", "tx_hash", "log_index")
    state = changes.current_rows(spark, state_dir, "position_state", totals.POSITION_KEY)
    held = positions.positions_from_state(state)
    state = state.select(*totals.POSITION_KEY, F.col("last_position.block_number").alias("last_block"))
    parts = [rows("preparations", F.concat_ws(":", "created_at_tx", "log_index"), "created_at_block"),
             rows("resolutions", log, "block_number"), rows("transfers", log, "block_number", "value"),
             rows("trades", log, "block_number", "collateral_amount"), rows("rejects", log, "block_number"),
             rows("balances", F.concat_ws(":", "user", "token_id"), "last_block", "balance", totals.current_balances(spark, state_dir)),
             rows("positions", F.concat(F.col("trader"), F.lit(":"), F.col("condition_id"), F.lit("_"), F.col("outcome_index")),
                  "last_block", "realized_pnl", held.join(state, totals.POSITION_KEY)),
             rows("cursors", F.col("name"), "last_processed_block", None,
                  latest_by_key(read_batches(spark, state_dir, "cursors"), ["name"]))]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def cycle_state(spark: SparkSession, data_dir: str, cycles: int = 2) -> DataFrame:
    """Run cycles, each from the cursors the last one saved, until all reach the head; the tables they wrote."""
    lg, state_dir = Ledger(spark, data_dir), new_state_dir(spark)
    span = lg.blocks.agg(F.max("number").alias("head")).crossJoin(lg.t.log_cursors.agg(
        F.min(F.coalesce("last_processed_block", F.lit(START_BLOCK))).alias("first"))).first()
    batch = max(1, -(-(span["head"] - span["first"]) // cycles))
    while run_cycle(lg, state_dir, batch) is not None:
        pass
    return cycle_tables(spark, state_dir)


def _indexed_before(lg: Ledger) -> DataFrame:
    """The landed logs that lie behind the landed cursors: cycles continue after them."""
    last = F.coalesce("last_processed_block", F.lit(START_BLOCK))
    behind = lg.t.log_cursors.groupBy(F.lower("address").alias("_address")).agg(F.max(last).alias("_last"))
    logs = lg.logs
    return logs.join(F.broadcast(behind), (F.lower(logs["address"]) == F.col("_address"))
                     & (logs["block_number"] <= F.col("_last")), "left_semi")


def run_hybrid_cycle(lg: Ledger, state_dir: str, batch: int = 100) -> DataFrame:
    """Perform the next cycle, then enrich the stored markets from the catalog and refresh metrics with what the cycles wrote.

    The markets table under ``state_dir`` gets a new version, also when every
    cursor was at the head already; later cycles keep its metadata where the
    catalog has none. Returns the refreshed metrics of the markets traded in 24
    hours, with question and category.
    """
    spark, table = lg.spark, os.path.join(state_dir, "markets")
    run_cycle(lg, state_dir, batch)
    last = saved_cursors(spark, state_dir, lg.t.log_cursors)[1] - 1
    markets = cycle_markets(lg, state_dir, last)
    if (before := stored.read_version(spark, table)) is not None:
        kept = before.select("condition_id", *[F.col(c).alias(f"_{c}") for c in ledger.METADATA_COLUMNS])
        markets = markets.join(kept, "condition_id", "left").select(*[
            F.coalesce(f"_{c}", c).alias(c) if c in ledger.METADATA_COLUMNS else F.col(c) for c in markets.columns])
    enriched = stored.write_version(ledger.enrich_conditions(markets, market_documents(lg.t.catalog_market_pages)), table)

    def traded_in_a_day(facts: DataFrame, trades: DataFrame, tokens: DataFrame) -> DataFrame:
        found = listings.recently_traded_with_fallback(trades, tokens, enriched, lg.as_of)
        return found.where("known").select(F.col("market_id").alias("condition_id"))

    fresh = refresh_metrics(lg, state_dir, max(last, 0), enriched, traded_in_a_day)
    return fresh.join(enriched.select("condition_id", "question", "category"), "condition_id", "left")


def hybrid_index_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hybrid cycle: new logs indexed, markets enriched from the catalog, metrics refreshed for markets traded in 24 hours.

    Returns the refreshed metrics rows with the enriched question and category.
    Unknown ids named by the fallback rule are ignored by the refresh.
    """
    return run_hybrid_cycle(Ledger(spark, data_dir), new_state_dir(spark))


def maintenance_cycle(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """Daily upkeep: refresh the top ``limit`` unresolved markets by stored 24h volume.

    The stored metrics are the full snapshot; the chosen markets are refreshed
    and replace their rows. Then the stored price history takes the new ticks and
    loses the old ones of resolved markets; the next call continues from it.
    """
    lg = Ledger(spark, data_dir)
    # The stored snapshot is a table of its own: write it to the shared folder so
    # the refresh plans against it, not against its whole history.
    stored = stage(spark, lg.metrics, "metrics")
    top = listings.active_markets(lg.markets, stored, limit).select("condition_id")
    fresh = metrics.market_metrics(lg.markets, lg.facts, lg.unique_trades, lg.balances, lg.tokens,
                                   lg.t.market_liquidity, lg.as_of, top)
    refreshed = stage(spark, metrics.refresh_metrics(stored, fresh), "metrics")
    history.pruned_history(lg, os.path.join(lg.tables_dir, "maintained_history"), lg.as_of)
    return refreshed

