"""Readers for the landed Parquet tables.

Each table is one Parquet file (or folder) named after it inside a data folder.
Readers only declare the scan; Catalyst prunes columns and pushes filters such
as ``block_timestamp <= as_of`` into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LEDGER_TABLES = ("chain_blocks", "market_conditions", "trades", "raw_logs", "token_map",
                 "market_liquidity", "log_cursors", "indexer_runs")
CATALOG_TABLES = ("catalog_market_pages", "catalog_event_pages", "subgraph_responses",
                  "catalog_requests")


def table_path(data_dir: str, name: str) -> str:
    path = os.path.join(data_dir, f"{name}.parquet")
    if os.path.exists(path) or "://" in data_dir:
        return path
    return os.path.join(data_dir, name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table by name from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Tables:
    """Lazy handle on the landed tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
