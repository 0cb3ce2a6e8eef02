"""Each ledger query against its DuckDB reference SQL, on the sf0.01 and odd tables."""

import pytest

from compare import diff, duck
from oddsbook.plans import history as history_jobs
from oddsbook.plans import ledger as ledger_jobs
from oddsbook.plans.reference_sql import BY_QUERY

NAMES = sorted(BY_QUERY)


def job(name):
    return getattr(history_jobs, name, None) or getattr(ledger_jobs, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_sf001(spark, sf001, name):
    result = job(name)(spark, sf001)
    assert diff(result, duck(sf001), BY_QUERY[name]) is None


@pytest.mark.parametrize("name", ["append_unique_trades", "upsert_conditions", "market_volumes", "user_stats",
                                  "latest_prices", "price_ticks", "simple_market_metrics", "price_changes",
                                  "realized_pnl", "user_positions", "user_portfolio", "top_positions",
                                  "turnover_ratio", "decode_condition_resolutions", "resolve_conditions",
                                  "platform_totals", "market_detail", "indexer_stats", "prune_price_history", "price_history_upkeep",
                                  "markets_in_category", "search_indexed_markets"])
def test_matches_reference_sql_odd(spark, odd_dir, name):
    result = job(name)(spark, odd_dir)
    assert diff(result, duck(odd_dir), BY_QUERY[name]) is None
