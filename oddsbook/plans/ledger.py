"""Named ledger jobs: each takes ``(spark, data_dir)`` and returns a DataFrame.

``Ledger`` wires the landed tables of one folder to the operators once, so
every job below is a lazy plan from the Parquet scans to its result; nothing is
collected to the driver.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import timeutil
from ..functions.packing import DIGITS, pack, unpack
from ..functions.scans import first_of_key, first_of_repeated
from ..operators import decode, ledger, listings, metrics, outcomes, positions, reports
from ..session import checkpoint_dir, fingerprint, prepare, stage
from ..sources import stored
from ..sources.tables import LEDGER_TABLES, Tables, table_path

AS_OF = timeutil.DEFAULT_AS_OF
MAX_SENT_TOKENS = 1_000_000  # position tokens that are sent to every task, about 200 bytes each

# Stored ledger tables of this process, keyed by application, checkpoint folder,
# data folder, as_of, table name and the fingerprint of the landed inputs.
_STORED: dict[tuple, DataFrame] = {}


def sent_tokens(tokens: DataFrame) -> DataFrame:
    """The stored tokens, sent to every task if they are few: the trades, far wider and more, then stay where they are."""
    return F.broadcast(tokens) if tokens.count() <= MAX_SENT_TOKENS else tokens


class Ledger:
    """Derived ledger tables of one data folder, built lazily and shared between jobs.

    The stored tables of the ledger (distinct logs, blocks, markets, tokens,
    distinct trades, balances) feed many branches of one job.
    With ``stage`` (the default) each is written once as Parquet to the shared
    checkpoint folder when first needed, as the indexer would store it; later
    plans read it back (pruning columns) instead of re-deriving it in every
    branch, and a lost executor recomputes from the stored copy, not the raw scans.

    Stored tables are shared by every ``Ledger`` of the same session, data folder
    and ``as_of`` for as long as the landed inputs are unchanged (see
    :func:`oddsbook.session.fingerprint`), so a second job over the same folder
    reads the stored tables instead of deriving them again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, as_of=AS_OF, stage: bool = True, tables_dir: str | None = None):
        prepare(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.t = Tables(spark, data_dir)
        self.as_of = as_of
        self.stage = stage
        self._tables_dir = tables_dir
        self._pick_first = first_of_repeated if stage else first_of_key

    @cached_property
    def _inputs(self) -> str:
        return fingerprint(self.spark, [table_path(self.data_dir, name) for name in LEDGER_TABLES])

    @cached_property
    def _inputs_key(self) -> tuple:
        return (self.spark.sparkContext.applicationId, checkpoint_dir(self.spark), self.data_dir,
                str(self.as_of), self._inputs)

    @cached_property
    def tables_dir(self) -> str:
        """Where jobs over these inputs keep the tables that later runs and sessions continue from."""
        return self._tables_dir or stored.tables_dir(self.spark, self.data_dir, self._inputs)

    def _share(self, build: Callable[[], DataFrame], name: str) -> DataFrame:
        """The table of this name for all ledgers over these inputs; ``build`` is only called when there is none yet."""
        if not self.stage:
            return build()
        key = self._inputs_key + (name,)
        if key not in _STORED:
            _STORED[key] = build()
        return _STORED[key]

    def _store(self, build: Callable[[], DataFrame], name: str) -> DataFrame:
        """The same for a table that is written once."""
        return self._share(lambda: stage(self.spark, build(), name) if self.stage else build(), name)

    @cached_property
    def blocks(self) -> DataFrame:
        return self._store(lambda: ledger.upsert_blocks(self.t.chain_blocks), "blocks")

    @cached_property
    def logs(self) -> DataFrame:
        return self._store(lambda: decode.distinct_typed_logs(self.t.raw_logs, self._pick_first), "logs")

    @cached_property
    def resolutions(self) -> DataFrame:
        return decode.decode_condition_resolutions(self.logs, self.blocks)

    @cached_property
    def stored_markets(self) -> DataFrame:
        return self._store(lambda: ledger.upsert_conditions(self.t.market_conditions), "stored_markets")

    @cached_property
    def markets(self) -> DataFrame:
        return self._store(lambda: ledger.resolve_conditions(self.stored_markets, self.resolutions), "markets")

    @cached_property
    def tokens(self) -> DataFrame:
        return self._store(lambda: ledger.expand_position_tokens(self.stored_markets), "tokens")

    def _find_trades(self) -> DataFrame:
        tokens = sent_tokens(self.tokens) if self.stage else self.tokens
        unique = ledger.append_unique_trades(self.t.trades, pick=self._pick_first)
        found = ledger.trades_with_outcome(unique, tokens, how="left")
        if self.stage:  # in order of time, so that a query of the last hours skips the files of earlier ones
            found = unpack(pack(found, *DIGITS).repartitionByRange("block_timestamp"), *DIGITS).sortWithinPartitions("block_timestamp")
        return found

    @cached_property
    def trades(self) -> DataFrame:
        """Every distinct trade with its market and outcome, which are null for unknown tokens."""
        return self._store(self._find_trades, "trades")

    @cached_property
    def unique_trades(self) -> DataFrame:
        return self._share(lambda: self.trades.select(*self.t.trades.columns), "unique_trades")

    @cached_property
    def trades_to_date(self) -> DataFrame:
        return ledger.trades_up_to(self.unique_trades, self.as_of)

    @cached_property
    def facts(self) -> DataFrame:
        return ledger.trades_up_to(self.trades.where(F.col("outcome_index").isNotNull()), self.as_of)

    @cached_property
    def transfers(self) -> DataFrame:
        return decode.decode_transfers(self.logs, self.blocks, self.t.token_map)

    @cached_property
    def balances(self) -> DataFrame:
        return self._store(lambda: decode.token_balances(decode.transfer_deltas(self.transfers)), "balances")

    @cached_property
    def fills(self) -> DataFrame:
        return decode.decode_order_fills(self.logs, self.t.token_map)

    @cached_property
    def sample_stats(self) -> DataFrame:
        return self._store(lambda: metrics.sample_stats(metrics.recent_yes_trades(self.facts), self.as_of), "sample_stats")

    @cached_property
    def prices(self) -> DataFrame:
        return metrics.latest_prices(self.sample_stats)

    @cached_property
    def metrics(self) -> DataFrame:
        return self._store(lambda: metrics.market_metrics(self.markets, self.facts, self.unique_trades, self.balances,
                                                  self.tokens, self.t.market_liquidity, self.as_of), "metrics")

    @cached_property
    def simple_metrics(self) -> DataFrame:
        return self._store(lambda: reports.simple_market_metrics(self.markets, self.facts, self.as_of), "simple_metrics")

    @cached_property
    def positions(self) -> DataFrame:
        return self._store(lambda: positions.user_positions(self.facts), "positions")

    @cached_property
    def user_stats(self) -> DataFrame:
        return positions.user_stats(self.trades_to_date)

    def _keep_ticks(self) -> DataFrame:
        path = os.path.join(self.tables_dir, "price_history")
        few = self.stage and self.stored_markets.count() <= stored.MAX_SENT_MARKETS
        known = F.broadcast(self.stored_markets) if few else self.t.market_conditions
        ticks = ledger.price_ticks(self.unique_trades, known)
        stored.append_history(ticks, path, by_time=few)  # stored trades are in order of time, and stay so
        return stored.read_history(self.spark, path, ticks.schema)

    @cached_property
    def ticks(self) -> DataFrame:
        """The stored price history with its ``day``, after this ledger's ticks are appended to it.

        A session appends the ticks of the same inputs once: to find again that all
        are stored would move every tick.
        """
        return self._share(self._keep_ticks, f"ticks in {self.tables_dir}")


# ---- tables and upserts -------------------------------------------------------------------------

def upsert_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current block table: last arrival wins per block number."""
    return Ledger(spark, data_dir).blocks


def upsert_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current market table merged from market arrivals."""
    return Ledger(spark, data_dir).stored_markets


def expand_position_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """One position token per outcome slot of every market."""
    return Ledger(spark, data_dir).tokens


def append_unique_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trade facts, first arrival wins."""
    return Ledger(spark, data_dir).unique_trades


def resolve_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets with their resolution state from resolution logs."""
    return Ledger(spark, data_dir).markets.select(
        "condition_id", "resolved", "resolved_at_block", "resolved_at_tx", "resolved_at", "payout_numerators")


def trades_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated trades of known tokens with market and outcome."""
    return Ledger(spark, data_dir).facts.select(
        "tx_hash", "log_index", "condition_id", "outcome_index", "trader", "block_number", "block_timestamp",
        "is_buy", "token_amount", "collateral_amount", "price")


def ingest_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indexing source, saved progress and status from its run log."""
    return ledger.ingest_progress(Ledger(spark, data_dir).t.indexer_runs)


# ---- decoding -----------------------------------------------------------------------------------

def scan_log_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked contract, the logs of its next block range."""
    lg = Ledger(spark, data_dir)
    head = lg.t.chain_blocks.agg(F.max("number").alias("head"))
    return decode.scan_log_range(lg.t.raw_logs, lg.t.log_cursors, head, 100)


def attach_block_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct log with its block time; missing blocks are rejects."""
    lg = Ledger(spark, data_dir)
    return decode.attach_block_time(decode.distinct_logs(lg.logs), lg.blocks)


def decode_condition_preparations(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return decode.decode_condition_preparations(lg.logs, lg.blocks)


def decode_condition_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).resolutions


def decode_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).transfers


def decode_order_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).fills


def normalize_chain_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return decode.normalize_chain_trades(lg.fills, lg.blocks)


def transfer_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.transfer_deltas(Ledger(spark, data_dir).transfers)


def token_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).balances


def event_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return decode.event_log_audit(lg.logs, lg.t.token_map).select(
        "tx_hash", "log_index", "block_number", "contract_address", "event_name", "event_args", "processed")


# ---- metrics ------------------------------------------------------------------------------------

def market_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return metrics.market_volumes(lg.facts, lg.stored_markets, lg.as_of)


def market_trade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return metrics.market_trade_counts(lg.facts, lg.stored_markets, lg.as_of)


def market_unique_traders(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return metrics.market_unique_traders(lg.facts, lg.stored_markets, lg.as_of)


def open_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return metrics.open_interest(lg.balances, lg.tokens, lg.stored_markets)


def turnover_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    vols = metrics.market_volumes(lg.facts, lg.stored_markets, lg.as_of)
    return metrics.turnover_ratio(vols, lg.t.market_liquidity, lg.sample_stats, lg.stored_markets)


def recent_yes_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.recent_yes_trades(Ledger(spark, data_dir).facts, 100)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).prices


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_changes(Ledger(spark, data_dir).sample_stats)


def price_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_momentum(Ledger(spark, data_dir).sample_stats)


def volume_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.volume_momentum(Ledger(spark, data_dir).sample_stats)


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.price_volatility(Ledger(spark, data_dir).sample_stats)


def market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics snapshot of every market."""
    return Ledger(spark, data_dir).metrics


def active_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 unresolved markets with the highest 24h volume, with their metrics."""
    lg = Ledger(spark, data_dir)
    return listings.active_markets(lg.markets, lg.metrics, 50)


def markets_in_category(spark: SparkSession, data_dir: str, category: str = "politics",
                        limit: int = 20) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return listings.markets_in_category(lg.markets, lg.metrics, category, limit)


def search_indexed_markets(spark: SparkSession, data_dir: str, q: str = "bitcoin", limit: int = 20) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return listings.search_indexed_markets(lg.stored_markets, lg.simple_metrics, q, limit)


# ---- reports ------------------------------------------------------------------------------------

def simple_market_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).simple_metrics


def price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return reports.price_as_of(lg.facts, lg.as_of)


def market_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return reports.market_detail(lg.markets, lg.simple_metrics)


def recently_traded_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return listings.recently_traded_markets(lg.facts, lg.as_of)


def recently_traded_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return listings.recently_traded_with_fallback(lg.unique_trades, lg.tokens, lg.stored_markets, lg.as_of)


def platform_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return reports.platform_totals(lg.markets, lg.trades_to_date, lg.t.chain_blocks)


def indexer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return reports.indexer_stats(lg.markets, lg.trades_to_date, lg.metrics, lg.as_of)


def indexer_stats_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side output of :func:`indexer_stats`: ingest progress sorted by name."""
    return ingest_progress(spark, data_dir).orderBy("name")


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return reports.table_counts(lg.unique_trades, lg.stored_markets, lg.user_stats)


def market_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.market_trades(Ledger(spark, data_dir).facts, 100)


def recent_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.recent_trades(Ledger(spark, data_dir).facts, 100)


def price_history_range(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    first_day = F.to_date(timeutil.minus(lg.as_of, timedelta(hours=24)))  # earlier days' folders are not read
    return listings.price_history_range(lg.ticks.where(F.col(stored.DAY) >= first_day), lg.as_of, 24)


# ---- positions ----------------------------------------------------------------------------------

def user_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).positions


def realized_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions.realized_pnl(Ledger(spark, data_dir).facts)


def user_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return Ledger(spark, data_dir).user_stats


def user_market_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return positions.user_market_pnl(lg.positions, lg.prices)


def user_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return positions.user_portfolio(lg.user_stats, lg.positions, lg.prices)


def top_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    lg = Ledger(spark, data_dir)
    return positions.top_positions(lg.positions, lg.prices, 10)


# ---- outcomes -----------------------------------------------------------------------------------

def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price candles per market, outcome and minute, hour and day."""
    lg = Ledger(spark, data_dir)
    return outcomes.price_candles(ledger.price_ticks(lg.unique_trades, lg.t.market_conditions, "block_number"))


def trader_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trader's wins, losses and net result over settled markets."""
    lg = Ledger(spark, data_dir)
    return outcomes.trader_results(lg.positions, lg.markets)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close prices came to the result, by hours before resolution and price band."""
    lg = Ledger(spark, data_dir)
    return outcomes.forecast_accuracy(lg.facts, lg.markets)


def arbitrage_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which one share of every outcome cost less than 1 together."""
    lg = Ledger(spark, data_dir)
    return outcomes.arbitrage_windows(lg.facts, lg.stored_markets)
