"""oddsbook: prediction-market analytics on Spark.

Landed chain logs, exchange fills and market-catalog replies become tables of
markets, trades, balances and positions; from those the library computes
trailing volumes, open interest, price statistics, trader profit and loss,
listings and keyword search, in batch with DataFrames and incrementally with
Structured Streaming.

Layout:

* ``sources``   -- readers for landed tables, catalog pages and GraphQL replies
* ``functions`` -- column expressions: hex words, 256-bit ids, text cleaning
* ``operators`` -- DataFrame -> DataFrame jobs (ledger, metrics, positions,
  catalog, requests, subgraph)
* ``plans``     -- named jobs of ``(spark, data_dir)`` wiring tables to operators
* ``streaming`` -- Structured Streaming twins of the batch jobs
"""

__all__ = ["session"]
