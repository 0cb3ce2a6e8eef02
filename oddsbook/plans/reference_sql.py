"""Reference SQL (DuckDB dialect) for the ledger queries whose result SQL can state.

Each statement reads the landed tables, registered as views under their table
names, and computes one query independently of the Spark code. Tests run both
and compare them. The shared steps (first-arrival trades, merged markets,
position tokens, known-token facts up to the default ``as_of``) are common
table expressions at the top of every statement.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2024-01-31 00:00:00+00'"

# First arrival per (tx_hash, log_index); merged markets; one token per outcome slot;
# deduplicated trades of known tokens up to as_of.
BASE_CTES = f"""
WITH ut AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY ingest_seq) AS rn FROM trades)
  WHERE rn = 1
),
mk AS (
  SELECT condition_id,
         arg_max(oracle, ingest_seq) AS oracle,
         arg_max(question_id, ingest_seq) AS question_id,
         arg_max(outcome_slot_count, ingest_seq) AS outcome_slot_count,
         arg_min(created_at_block, ingest_seq) AS created_at_block,
         arg_min(created_at_tx, ingest_seq) AS created_at_tx,
         arg_min(created_at, ingest_seq) AS created_at,
         arg_max(question, ingest_seq) FILTER (WHERE question IS NOT NULL) AS question,
         arg_max(description, ingest_seq) FILTER (WHERE description IS NOT NULL) AS description,
         arg_max(end_date, ingest_seq) FILTER (WHERE end_date IS NOT NULL) AS end_date,
         arg_max(category, ingest_seq) FILTER (WHERE category IS NOT NULL) AS category,
         arg_max(image_url, ingest_seq) FILTER (WHERE image_url IS NOT NULL) AS image_url
  FROM market_conditions GROUP BY condition_id
),
tok AS (
  SELECT condition_id || '_' || CAST(i AS VARCHAR) AS position_id, condition_id, CAST(i AS INTEGER) AS outcome_index
  FROM (SELECT condition_id, unnest(range(outcome_slot_count)) AS i FROM mk WHERE outcome_slot_count > 0)
),
upto AS (
  SELECT * FROM ut WHERE block_timestamp <= {AS_OF}
),
facts AS (
  SELECT upto.*, tok.condition_id, tok.outcome_index FROM upto JOIN tok ON upto.token_id = tok.position_id
)
"""


def _q(body: str) -> str:
    return BASE_CTES + body


UPSERT_BLOCKS = """
SELECT number, arg_max(hash, ingest_seq) AS hash, arg_max("timestamp", ingest_seq) AS "timestamp",
       arg_max(parent_hash, ingest_seq) AS parent_hash,
       arg_max(struct_pack(v := gas_used), ingest_seq).v AS gas_used,
       arg_max(struct_pack(v := gas_limit), ingest_seq).v AS gas_limit
FROM chain_blocks GROUP BY number
"""

UPSERT_CONDITIONS = _q("""
SELECT condition_id, oracle, question_id, outcome_slot_count, created_at_block, created_at_tx, created_at,
       question, description, end_date, category, image_url, false AS resolved
FROM mk
""")

EXPAND_POSITION_TOKENS = _q("""
SELECT position_id, condition_id, condition_id AS collection_id, outcome_index FROM tok
""")

APPEND_UNIQUE_TRADES = _q("SELECT * FROM ut")

TRADES_WITH_OUTCOME = _q("""
SELECT tx_hash, log_index, condition_id, outcome_index, trader, block_number, block_timestamp, is_buy,
       token_amount, collateral_amount, price
FROM facts
""")

MARKET_VOLUMES = _q(f"""
SELECT mk.condition_id,
  CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 1 HOUR), 0) AS DECIMAL(24,6)) AS volume_1h,
  CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 4 HOUR), 0) AS DECIMAL(24,6)) AS volume_4h,
  CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 12 HOUR), 0) AS DECIMAL(24,6)) AS volume_12h,
  CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR), 0) AS DECIMAL(24,6)) AS volume_24h,
  CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 7 DAY), 0) AS DECIMAL(24,6)) AS volume_7d,
  CAST(coalesce(sum(collateral_amount), 0) AS DECIMAL(24,6)) AS volume_all
FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id
GROUP BY mk.condition_id
""")

MARKET_TRADE_COUNTS = _q(f"""
SELECT mk.condition_id,
  count(facts.tx_hash) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 1 HOUR) AS trade_count_1h,
  count(facts.tx_hash) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 4 HOUR) AS trade_count_4h,
  count(facts.tx_hash) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 12 HOUR) AS trade_count_12h,
  count(facts.tx_hash) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS trade_count_24h,
  count(facts.tx_hash) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 7 DAY) AS trade_count_7d
FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id
GROUP BY mk.condition_id
""")

MARKET_UNIQUE_TRADERS = _q(f"""
SELECT mk.condition_id,
  count(DISTINCT facts.trader) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS unique_traders_24h
FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id
GROUP BY mk.condition_id
""")

# The newest 100 outcome-0 facts per market, rn 1 newest.
_SAMPLE = """
, sample AS (
  SELECT * FROM (
    SELECT condition_id, tx_hash, log_index, block_number, block_timestamp, price, collateral_amount,
           CAST(row_number() OVER (PARTITION BY condition_id
                                   ORDER BY block_number DESC, log_index DESC, tx_hash DESC) AS INTEGER) AS rn
    FROM facts WHERE outcome_index = 0)
  WHERE rn <= 100
)
"""

RECENT_YES_TRADES = _q(_SAMPLE + """
SELECT condition_id, rn, tx_hash, log_index, block_number, block_timestamp, price, collateral_amount FROM sample
""")

LATEST_PRICES = _q(_SAMPLE + """
SELECT condition_id, price AS yes_price, CAST(1 - price AS DECIMAL(18,6)) AS no_price FROM sample WHERE rn = 1
""")

PRICE_MOMENTUM = _q(_SAMPLE + """
, ends AS (
  SELECT condition_id, arg_min(price, rn) AS newest, arg_max(price, rn) AS oldest FROM sample GROUP BY condition_id
)
SELECT condition_id,
  TRY_CAST(round(CASE WHEN oldest <= 0 THEN 0 ELSE (CAST(newest AS DECIMAL(38,18)) - oldest) / oldest END, 4)
           AS DECIMAL(10,4)) AS price_momentum
FROM ends
""")

VOLUME_MOMENTUM = _q(_SAMPLE + """
, k AS (SELECT condition_id, count(*) AS k FROM sample GROUP BY condition_id),
halves AS (
  SELECT s.condition_id,
         coalesce(sum(collateral_amount) FILTER (WHERE rn <= k.k // 2), 0) AS recent,
         coalesce(sum(collateral_amount) FILTER (WHERE rn > k.k // 2), 0) AS older
  FROM sample s JOIN k USING (condition_id) GROUP BY s.condition_id
)
SELECT condition_id,
  TRY_CAST(round(CASE WHEN older <= 0 THEN 0 ELSE (CAST(recent AS DECIMAL(38,12)) - older) / older END, 4)
           AS DECIMAL(10,4)) AS volume_momentum
FROM halves
""")

USER_STATS = _q("""
SELECT trader, CAST(sum(collateral_amount) AS DECIMAL(24,6)) AS total_volume, count(*) AS total_trades,
       min(block_timestamp) AS first_trade_at, max(block_timestamp) AS last_trade_at
FROM upto GROUP BY trader
""")

MARKET_TRADES = _q("""
SELECT * FROM (
  SELECT condition_id,
         CAST(row_number() OVER (PARTITION BY condition_id
                                 ORDER BY block_number DESC, log_index DESC, tx_hash DESC) AS INTEGER) AS rn,
         tx_hash, log_index, outcome_index, trader, is_buy, token_amount, collateral_amount, price, block_timestamp
  FROM facts)
WHERE rn <= 100
""")

RECENT_TRADES = _q("""
SELECT CAST(row_number() OVER (ORDER BY block_number DESC, log_index DESC, tx_hash DESC) AS INTEGER) AS rn,
       tx_hash, log_index, condition_id, outcome_index, trader, price, collateral_amount, block_timestamp
FROM facts ORDER BY block_number DESC, log_index DESC, tx_hash DESC LIMIT 100
""")

PRICE_AS_OF = _q(f"""
, per AS (
  SELECT condition_id,
         arg_max(price, (block_number, log_index, tx_hash)) AS latest_price,
         arg_max(price, (block_number, log_index, tx_hash))
           FILTER (WHERE block_timestamp <= {AS_OF} - INTERVAL 24 HOUR) AS price_24h_ago
  FROM facts GROUP BY condition_id
)
SELECT condition_id, latest_price, price_24h_ago,
       CAST(CASE WHEN price_24h_ago IS NULL OR price_24h_ago = 0 THEN 0 ELSE latest_price - price_24h_ago END
            AS DECIMAL(18,6)) AS change
FROM per
""")

TABLE_COUNTS = _q("""
SELECT 'Trades' AS label, (SELECT count(*) FROM ut) AS row_count
UNION ALL SELECT 'Conditions', (SELECT count(*) FROM mk)
UNION ALL SELECT 'Users', (SELECT count(DISTINCT trader) FROM upto)
""")

INGEST_PROGRESS = """
SELECT name,
       arg_max(end_block, run_seq) FILTER (WHERE error_message IS NULL) AS last_processed_block,
       coalesce(sum(events_processed) FILTER (WHERE error_message IS NULL), 0) AS total_events_processed,
       CASE WHEN arg_max(struct_pack(e := error_message), run_seq).e IS NULL THEN 'RUNNING' ELSE 'ERROR' END
         AS status,
       arg_max(struct_pack(e := error_message), run_seq).e AS error_message,
       arg_max(finished_at, run_seq) AS updated_at
FROM indexer_runs GROUP BY name
"""

# One price tick per deduplicated trade of a stored market, as a common table expression named ticks.
_TICKS = """
, split AS (
  SELECT tx_hash, log_index, block_timestamp, price, collateral_amount,
         CASE WHEN strpos(token_id, '_') > 0
              THEN left(token_id, length(token_id) - length(split_part(token_id, '_', -1)) - 1)
              ELSE token_id END AS condition_id,
         CASE WHEN strpos(token_id, '_') = 0 THEN 0
              WHEN regexp_full_match(split_part(token_id, '_', -1), '[0-9]+')
              THEN TRY_CAST(split_part(token_id, '_', -1) AS INTEGER) END AS outcome_index
  FROM ut
),
ticks AS (
  SELECT tx_hash, log_index, condition_id, outcome_index, block_timestamp AS ts, '1m' AS interval_label,
         price AS open, price AS high, price AS low, price AS close, collateral_amount AS volume,
         CAST(1 AS BIGINT) AS trade_count
  FROM split
  WHERE outcome_index IS NOT NULL AND condition_id IN (SELECT condition_id FROM market_conditions)
)
"""

PRICE_TICKS = _q(_TICKS + "SELECT * FROM ticks")


RECENTLY_TRADED_MARKETS = _q(f"""
SELECT DISTINCT condition_id FROM facts WHERE block_timestamp > {AS_OF} - INTERVAL 1 HOUR
""")

RECENTLY_TRADED_WITH_FALLBACK = _q(f"""
, ids AS (
  SELECT DISTINCT coalesce(tok.condition_id, left(upto.token_id, 64)) AS market_id
  FROM upto LEFT JOIN tok ON upto.token_id = tok.position_id
  WHERE upto.block_timestamp > {AS_OF} - INTERVAL 24 HOUR
)
SELECT market_id, market_id IN (SELECT condition_id FROM mk) AS known FROM ids
""")

# The simple per-market metrics, as a common table expression named simple.
_SIMPLE = f"""
, per AS (
  SELECT condition_id,
    count(*) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS trade_count_24h,
    count(DISTINCT trader) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS unique_traders_24h,
    sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS volume_24h,
    sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 7 DAY) AS volume_7d,
    sum(collateral_amount) AS volume_all,
    arg_max(price, (block_number, log_index, tx_hash)) AS latest_price,
    arg_max(price, (block_number, log_index, tx_hash))
      FILTER (WHERE block_timestamp <= {AS_OF} - INTERVAL 24 HOUR) AS price_24h_ago
  FROM facts GROUP BY condition_id
)
, simple AS (
SELECT mk.condition_id,
  coalesce(trade_count_24h, 0) AS trade_count_24h,
  coalesce(unique_traders_24h, 0) AS unique_traders_24h,
  CAST(coalesce(volume_24h, 0) AS DECIMAL(24,6)) AS volume_24h,
  CAST(coalesce(volume_7d, 0) AS DECIMAL(24,6)) AS volume_7d,
  CAST(coalesce(volume_all, 0) AS DECIMAL(24,6)) AS volume_all,
  CAST(coalesce(latest_price, 0.5) AS DECIMAL(18,6)) AS yes_price,
  CAST(1 - coalesce(latest_price, 0.5) AS DECIMAL(18,6)) AS no_price,
  CAST(CASE WHEN price_24h_ago IS NULL OR price_24h_ago = 0 THEN 0 ELSE latest_price - price_24h_ago END
       AS DECIMAL(18,6)) AS price_change_24h,
  CAST(CASE WHEN coalesce(volume_24h, 0) > 0 THEN coalesce(volume_24h, 0) * 2.5 ELSE 1000 END
       AS DECIMAL(24,6)) AS liquidity
FROM mk LEFT JOIN per USING (condition_id)
)
"""

SIMPLE_MARKET_METRICS = _q(_SIMPLE + "SELECT * FROM simple")

FILL_PLACEHOLDER_METADATA = _q(f"""
, chosen AS (
  SELECT condition_id FROM mk
  WHERE question IS NULL AND created_at > {AS_OF} - INTERVAL 30 DAY
  ORDER BY created_at, condition_id LIMIT 100
)
SELECT mk.condition_id,
  CASE WHEN c.condition_id IS NOT NULL THEN 'Market question for ' || left(mk.condition_id, 10) ELSE question END
    AS question,
  CASE WHEN c.condition_id IS NOT NULL THEN 'Market description' ELSE description END AS description,
  CASE WHEN c.condition_id IS NOT NULL THEN 'General' ELSE category END AS category,
  CASE WHEN c.condition_id IS NOT NULL THEN {AS_OF} + INTERVAL 30 DAY ELSE end_date END AS end_date,
  CASE WHEN c.condition_id IS NOT NULL THEN NULL ELSE image_url END AS image_url,
  CASE WHEN c.condition_id IS NOT NULL THEN 'TBD' END AS resolution_source
FROM mk LEFT JOIN chosen c ON c.condition_id = mk.condition_id
""")

PRICE_HISTORY_RANGE = _q(f"""
SELECT condition_id,
       CAST(row_number() OVER (PARTITION BY condition_id ORDER BY block_timestamp, tx_hash, log_index) AS INTEGER)
         AS seq,
       block_timestamp AS ts, outcome_index, price, collateral_amount AS volume
FROM (
  SELECT ut.*,
         CASE WHEN strpos(token_id, '_') > 0
              THEN left(token_id, length(token_id) - length(split_part(token_id, '_', -1)) - 1)
              ELSE token_id END AS condition_id,
         CASE WHEN strpos(token_id, '_') = 0 THEN 0
              WHEN regexp_full_match(split_part(token_id, '_', -1), '[0-9]+')
              THEN TRY_CAST(split_part(token_id, '_', -1) AS INTEGER) END AS outcome_index
  FROM ut)
WHERE outcome_index IS NOT NULL AND condition_id IN (SELECT condition_id FROM market_conditions)
  AND block_timestamp > {AS_OF} - INTERVAL 24 HOUR AND block_timestamp <= {AS_OF}
""")

PRICE_CHANGES = _q(_SAMPLE + f"""
, ends AS (
  SELECT condition_id, arg_min(price, rn) AS cur,
         arg_max(price, rn) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 12 HOUR) AS b12,
         arg_max(price, rn) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS b24
  FROM sample GROUP BY condition_id
)
SELECT condition_id,
  TRY_CAST(round(CASE WHEN coalesce(b12, cur) <= 0 THEN 0
                      ELSE (CAST(cur AS DECIMAL(38,18)) - coalesce(b12, cur)) * 100 / coalesce(b12, cur) END, 4)
           AS DECIMAL(10,4)) AS price_12h_change_pct,
  TRY_CAST(round(CASE WHEN coalesce(b24, cur) <= 0 THEN 0
                      ELSE (CAST(cur AS DECIMAL(38,18)) - coalesce(b24, cur)) * 100 / coalesce(b24, cur) END, 4)
           AS DECIMAL(10,4)) AS price_24h_change_pct
FROM ends
""")

PRICE_VOLATILITY = _q(_SAMPLE + """
SELECT condition_id, TRY_CAST(round(stddev_pop(CAST(price AS DOUBLE)), 4) AS DECIMAL(10,4)) AS adjusted_volatility
FROM sample GROUP BY condition_id
""")

# Per position in chain order: running totals of earlier buys and the realized PnL of
# each accepted sell. The average is cost / shares rounded half away from zero to 6
# decimals, done in integer micro-units so that it is exact.
_POSITION_FACTS = """
, ann AS (
  SELECT f.*,
    coalesce(sum(CASE WHEN is_buy THEN 1 ELSE 0 END) OVER w, 0) AS buys_before,
    coalesce(sum(CASE WHEN is_buy THEN token_amount ELSE 0 END) OVER w, 0) AS bought_before,
    coalesce(sum(CASE WHEN is_buy THEN collateral_amount ELSE 0 END) OVER w, 0) AS cost_before,
    last_value(CASE WHEN is_buy THEN price END IGNORE NULLS) OVER w AS last_buy_price
  FROM facts f
  WINDOW w AS (PARTITION BY trader, condition_id, outcome_index ORDER BY block_number, log_index, tx_hash
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
avgd AS (
  SELECT *, is_buy OR buys_before > 0 AS accepted,
    TRY_CAST(CASE WHEN bought_before > 0
         THEN CAST((2 * CAST(cost_before * 1000000 AS HUGEINT) * 1000000 + CAST(bought_before * 1000000 AS HUGEINT))
                   // (2 * CAST(bought_before * 1000000 AS HUGEINT)) AS DECIMAL(30,0)) * 0.000001
         ELSE last_buy_price END AS DECIMAL(18,6)) AS avg_buy_price
  FROM ann
),
pnl AS (
  SELECT *,
    CAST(CASE WHEN NOT is_buy AND accepted AND avg_buy_price IS NOT NULL AND avg_buy_price <> 0
              THEN collateral_amount - token_amount * avg_buy_price ELSE 0 END AS DECIMAL(24,6)) AS pnl
  FROM avgd
),
pos AS (
  SELECT trader, condition_id, outcome_index,
    coalesce(sum(token_amount) FILTER (WHERE is_buy), 0) AS bought,
    coalesce(sum(token_amount) FILTER (WHERE NOT is_buy AND accepted), 0) AS sold,
    coalesce(sum(collateral_amount) FILTER (WHERE is_buy), 0) AS cost,
    coalesce(sum(collateral_amount) FILTER (WHERE NOT is_buy AND accepted), 0) AS proceeds,
    sum(pnl) AS realized,
    arg_max(price, (block_number, log_index, tx_hash)) FILTER (WHERE is_buy) AS last_buy_price,
    min(block_timestamp) FILTER (WHERE accepted) AS first_trade_at,
    max(block_timestamp) FILTER (WHERE accepted) AS last_trade_at
  FROM pnl GROUP BY trader, condition_id, outcome_index
  HAVING count(*) FILTER (WHERE is_buy) > 0
),
positions AS (
  SELECT trader, condition_id, outcome_index,
    CAST(bought AS DECIMAL(24,6)) AS shares_bought, CAST(sold AS DECIMAL(24,6)) AS shares_sold,
    CAST(bought - sold AS DECIMAL(24,6)) AS shares_held,
    CAST(cost AS DECIMAL(24,6)) AS total_cost, CAST(proceeds AS DECIMAL(24,6)) AS total_proceeds,
    TRY_CAST(CASE WHEN bought > 0
         THEN CAST((2 * CAST(cost * 1000000 AS HUGEINT) * 1000000 + CAST(bought * 1000000 AS HUGEINT))
                   // (2 * CAST(bought * 1000000 AS HUGEINT)) AS DECIMAL(30,0)) * 0.000001
         ELSE last_buy_price END AS DECIMAL(18,6)) AS average_buy_price,
    CAST(coalesce(realized, 0) AS DECIMAL(24,6)) AS realized_pnl,
    first_trade_at, last_trade_at
  FROM pos
)
"""

REALIZED_PNL = _q(_POSITION_FACTS + """
SELECT tx_hash, log_index, trader, condition_id, outcome_index, avg_buy_price, pnl,
  CAST(sum(pnl) OVER (PARTITION BY trader, condition_id, outcome_index ORDER BY block_number, log_index, tx_hash
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(24,6)) AS cumulative_pnl
FROM pnl WHERE NOT is_buy AND accepted
""")

USER_POSITIONS = _q(_POSITION_FACTS + "SELECT * FROM positions")

# Marks: the latest YES price for outcome 0, its complement otherwise; NULL without a sample.
_MARKS = """
, marks AS (SELECT condition_id, price AS yes_price, CAST(1 - price AS DECIMAL(18,6)) AS no_price
            FROM sample WHERE rn = 1),
marked AS (
  SELECT p.*, CASE WHEN p.outcome_index = 0 THEN m.yes_price ELSE m.no_price END AS mark,
         m.condition_id IS NOT NULL AS has_sample
  FROM positions p LEFT JOIN marks m USING (condition_id)
)
"""

USER_MARKET_PNL = _q(_SAMPLE + _POSITION_FACTS + _MARKS + """
SELECT trader, condition_id, outcome_index, realized_pnl,
  CAST(CASE WHEN shares_held > 0 AND mark IS NOT NULL AND mark <> 0
            THEN shares_held * (mark - average_buy_price) ELSE 0 END AS DECIMAL(24,6)) AS unrealized_pnl,
  CAST(realized_pnl + CASE WHEN shares_held > 0 AND mark IS NOT NULL AND mark <> 0
                           THEN shares_held * (mark - average_buy_price) ELSE 0 END AS DECIMAL(24,6)) AS total_pnl
FROM marked
""")

TOP_POSITIONS = _q(_SAMPLE + _POSITION_FACTS + _MARKS + """
SELECT * FROM (
  SELECT condition_id, outcome_index,
    CAST(row_number() OVER (PARTITION BY condition_id, outcome_index
                            ORDER BY shares_held * mark DESC NULLS FIRST, trader) AS INTEGER) AS rank,
    trader, shares_held, average_buy_price, CAST(shares_held * mark AS DECIMAL(24,6)) AS value
  FROM marked WHERE has_sample AND outcome_index IN (0, 1) AND shares_held > 0)
WHERE rank <= 10
""")

USER_PORTFOLIO = _q(_SAMPLE + _POSITION_FACTS + _MARKS + """
, per AS (
  SELECT trader,
    sum(shares_held * mark) FILTER (WHERE mark IS NOT NULL AND mark <> 0) AS portfolio_value,
    sum(shares_held * (mark - average_buy_price)) FILTER (WHERE mark IS NOT NULL AND mark <> 0) AS unrealized_pnl,
    count(*) AS position_count
  FROM marked WHERE shares_held > 0 GROUP BY trader
),
stats AS (
  SELECT trader, CAST(sum(collateral_amount) AS DECIMAL(24,6)) AS total_volume, count(*) AS total_trades,
         min(block_timestamp) AS first_trade_at, max(block_timestamp) AS last_trade_at
  FROM upto GROUP BY trader
)
SELECT trader, total_volume, total_trades, first_trade_at, last_trade_at,
  CAST(coalesce(portfolio_value, 0) AS DECIMAL(24,6)) AS portfolio_value,
  CAST(coalesce(unrealized_pnl, 0) AS DECIMAL(24,6)) AS unrealized_pnl,
  coalesce(position_count, 0) AS position_count
FROM stats LEFT JOIN per USING (trader)
""")

# volume_24h / liquidity rounded half away from zero to 4 decimals, in exact integer micro-units.
TURNOVER_RATIO = _q(_SAMPLE + f"""
, vol AS (
  SELECT mk.condition_id,
    CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR), 0)
         AS DECIMAL(24,6)) AS volume_24h
  FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id GROUP BY mk.condition_id
),
liq AS (
  SELECT vol.*, CAST(coalesce(l.total_liquidity, 0) AS DECIMAL(24,6)) AS total_liquidity,
         vol.condition_id IN (SELECT condition_id FROM sample) AS has_sample
  FROM vol LEFT JOIN market_liquidity l USING (condition_id)
)
SELECT condition_id, total_liquidity,
  CASE WHEN NOT has_sample THEN NULL
       WHEN total_liquidity <= 0 THEN CAST(0 AS DECIMAL(10,4))
       ELSE TRY_CAST(CAST((2 * CAST(volume_24h * 1000000 AS HUGEINT) * 10000 + CAST(total_liquidity * 1000000 AS HUGEINT))
                          // (2 * CAST(total_liquidity * 1000000 AS HUGEINT)) AS DECIMAL(30,0)) * 0.0001
                     AS DECIMAL(10,4)) END AS turnover_ratio
FROM liq
""")

# Resolution logs decoded from raw_logs: distinct logs (smallest data, then block, on a
# disagreeing repeat), the payout array read from data (offset word, length word, items),
# each item below 10^38, and the block time of the latest block arrival.
_RESOLUTIONS = """
, dl AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY tx_hash, log_index ORDER BY data, block_number, address, topics) AS rn
    FROM raw_logs)
  WHERE rn = 1
),
blk AS (SELECT number, arg_max("timestamp", ingest_seq) AS ts FROM chain_blocks GROUP BY number),
r0 AS (
  SELECT tx_hash, log_index, block_number, lower(topics[2]) AS condition_id,
         CASE WHEN lower(substring(data, 1, 2)) = '0x' THEN substring(data, 3) ELSE data END AS hex
  FROM dl
  WHERE lower(topics[1]) = '0x68a4a0e73e821586ece7323abff173c5a6862c6635081f35edb905eae89421ea' AND len(topics) >= 4
),
r1 AS (
  SELECT *,
    CASE WHEN regexp_full_match(substring(hex, 1, 64), '[0-9a-fA-F]{64}')
              AND regexp_full_match(substring(hex, 1, 48), '0*')
              AND TRY_CAST('0x' || substring(hex, 49, 16) AS UBIGINT) <= 2147483647
              AND TRY_CAST('0x' || substring(hex, 49, 16) AS UBIGINT) % 32 = 0
         THEN CAST(TRY_CAST('0x' || substring(hex, 49, 16) AS UBIGINT) // 32 AS BIGINT) END AS off
  FROM r0
),
r2 AS (SELECT *, substring(hex, 1 + 64 * off, 64) AS lw FROM r1 WHERE off IS NOT NULL),
r3 AS (
  SELECT *,
    CASE WHEN regexp_full_match(lw, '[0-9a-fA-F]{64}') AND regexp_full_match(substring(lw, 1, 48), '0*')
              AND TRY_CAST('0x' || substring(lw, 49, 16) AS UBIGINT) <= 2147483647
         THEN CAST(TRY_CAST('0x' || substring(lw, 49, 16) AS UBIGINT) AS BIGINT) END AS n
  FROM r2
),
r4 AS (
  SELECT *, list_transform(range(1, n + 1), lambda k: substring(hex, 1 + 64 * (off + k), 64)) AS items
  FROM r3 WHERE n IS NOT NULL AND length(hex) >= 64 * (off + 1 + n)
),
r5 AS (
  SELECT *, list_transform(items, lambda w:
    CASE WHEN regexp_full_match(w, '[0-9a-fA-F]{64}') AND regexp_full_match(substring(w, 1, 32), '0*')
              AND CAST(TRY_CAST('0x' || substring(w, 33, 16) AS UBIGINT) AS UHUGEINT) * CAST('18446744073709551616' AS UHUGEINT)
                  + CAST(TRY_CAST('0x' || substring(w, 49, 16) AS UBIGINT) AS UHUGEINT)
                  < CAST('100000000000000000000000000000000000000' AS UHUGEINT)
         THEN CAST(CAST(TRY_CAST('0x' || substring(w, 33, 16) AS UBIGINT) AS UHUGEINT) * CAST('18446744073709551616' AS UHUGEINT)
                   + CAST(TRY_CAST('0x' || substring(w, 49, 16) AS UBIGINT) AS UHUGEINT) AS DECIMAL(38,0)) END) AS payouts
  FROM r4
),
resolutions AS (
  SELECT condition_id, block_number, log_index, tx_hash, blk.ts AS "timestamp", payouts AS payout_numerators
  FROM r5 LEFT JOIN blk ON blk.number = r5.block_number
  WHERE NOT list_contains(list_transform(payouts, lambda x: x IS NULL), true)
),
resolved AS (
  SELECT mk.condition_id, last.condition_id IS NOT NULL AS resolved,
         last.block_number AS resolved_at_block, last.tx_hash AS resolved_at_tx, last."timestamp" AS resolved_at,
         last.payout_numerators
  FROM mk LEFT JOIN (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY condition_id
                                   ORDER BY block_number DESC, log_index DESC, tx_hash DESC) AS rn
      FROM resolutions)
    WHERE rn = 1) last ON last.condition_id = mk.condition_id
)
"""

DECODE_CONDITION_RESOLUTIONS = _q(_RESOLUTIONS + "SELECT * FROM resolutions")

RESOLVE_CONDITIONS = _q(_RESOLUTIONS + "SELECT * FROM resolved")

PLATFORM_TOTALS = _q(_RESOLUTIONS + """
SELECT (SELECT count(*) FROM mk) AS total_markets,
       (SELECT count(*) FILTER (WHERE NOT resolved) FROM resolved) AS active_markets,
       (SELECT count(*) FILTER (WHERE resolved) FROM resolved) AS resolved_markets,
       (SELECT count(*) FROM upto) AS total_trades,
       (SELECT CAST(coalesce(sum(collateral_amount), 0) AS DECIMAL(24,6)) FROM upto) AS total_volume,
       (SELECT count(DISTINCT trader) FROM upto) AS unique_traders,
       (SELECT max(number) FROM chain_blocks) AS latest_block
""")

MARKET_DETAIL = _q(_RESOLUTIONS + _SIMPLE + """
SELECT mk.condition_id, mk.question, mk.category, r.resolved, s.volume_24h, s.yes_price, s.trade_count_24h
FROM mk JOIN resolved r USING (condition_id) LEFT JOIN simple s USING (condition_id)
""")

INDEXER_STATS = _q(_RESOLUTIONS + f"""
, vol AS (
  SELECT mk.condition_id,
    CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR), 0)
         AS DECIMAL(24,6)) AS v
  FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id GROUP BY mk.condition_id
)
SELECT (SELECT count(*) FROM mk) AS total_markets,
       (SELECT count(*) FILTER (WHERE NOT resolved) FROM resolved) AS unresolved_markets,
       (SELECT count(*) FROM upto) AS total_trades,
       (SELECT CAST(sum(v) AS DECIMAL(24,6)) FROM vol) AS volume_24h,
       (SELECT count(DISTINCT trader) FROM upto WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR) AS traders_24h,
       (SELECT max(block_number) FROM upto) AS latest_block
""")

# Retention as of 2024-04-15 with 90 days: ticks before 2024-01-16 of resolved markets are dropped.
PRUNE_PRICE_HISTORY = _q(_RESOLUTIONS + _TICKS + """
SELECT tx_hash, log_index, condition_id, outcome_index, ts, close, volume FROM ticks
WHERE NOT (ts < TIMESTAMPTZ '2024-01-16 00:00:00+00'
           AND condition_id IN (SELECT condition_id FROM resolved WHERE resolved))
""")

# Daily runs at 02:00 UTC: a tick is added by the first run that is not before it, and removed by the first one
# more than 90 days after it if its market is resolved.
PRICE_HISTORY_UPKEEP = _q(_RESOLUTIONS + _TICKS + """
, runs AS (SELECT TIMESTAMPTZ '2024-01-01 02:00:00+00' + INTERVAL 1 DAY * i AS run_at FROM range(106) AS r(i))
, lives AS (
  SELECT volume, (SELECT min(run_at) FROM runs WHERE run_at >= ts) AS added_at,
    CASE WHEN condition_id IN (SELECT condition_id FROM resolved WHERE resolved)
         THEN (SELECT min(run_at) FROM runs WHERE run_at >= ts AND run_at - INTERVAL 90 DAY > ts) END AS removed_at
  FROM ticks
)
SELECT run_at, count(*) FILTER (WHERE added_at = run_at) AS appended, count(*) FILTER (WHERE removed_at = run_at) AS deleted,
  count(*) FILTER (WHERE added_at <= run_at AND (removed_at IS NULL OR removed_at > run_at)) AS remaining,
  CAST(coalesce(sum(volume) FILTER (WHERE added_at <= run_at AND (removed_at IS NULL OR removed_at > run_at)), 0)
       AS DECIMAL(38,6)) AS remaining_volume
FROM runs LEFT JOIN lives ON true GROUP BY run_at
""")

# Unresolved markets of category 'politics' (any case), by 24h volume then id; first 20.
MARKETS_IN_CATEGORY = _q(_RESOLUTIONS + f"""
, vol AS (
  SELECT mk.condition_id,
    CAST(coalesce(sum(collateral_amount) FILTER (WHERE block_timestamp > {AS_OF} - INTERVAL 24 HOUR), 0)
         AS DECIMAL(24,6)) AS volume_24h
  FROM mk LEFT JOIN facts ON facts.condition_id = mk.condition_id GROUP BY mk.condition_id
)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY v.volume_24h DESC, mk.condition_id) AS INTEGER) AS rank,
         mk.condition_id, mk.category, v.volume_24h
  FROM mk JOIN resolved r USING (condition_id) JOIN vol v USING (condition_id)
  WHERE NOT r.resolved AND lower(mk.category) = 'politics')
WHERE rank <= 20
""")

# Stored markets whose question, description or category contains 'bitcoin' (ASCII letters in
# any case), by simple 24h volume (NULL as 0) then id; first 20.
_ASCII_LOWER = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
SEARCH_INDEXED_MARKETS = _q(_SIMPLE + f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY coalesce(s.volume_24h, 0) DESC, mk.condition_id) AS INTEGER) AS rank,
         mk.condition_id, mk.question, s.volume_24h
  FROM mk LEFT JOIN simple s USING (condition_id)
  WHERE coalesce({_ASCII_LOWER.format('mk.question')} LIKE '%bitcoin%', false)
     OR coalesce({_ASCII_LOWER.format('mk.description')} LIKE '%bitcoin%', false)
     OR coalesce({_ASCII_LOWER.format('mk.category')} LIKE '%bitcoin%', false))
WHERE rank <= 20
""")

# Query name -> reference SQL.
BY_QUERY = {
    "upsert_blocks": UPSERT_BLOCKS,
    "upsert_conditions": UPSERT_CONDITIONS,
    "expand_position_tokens": EXPAND_POSITION_TOKENS,
    "append_unique_trades": APPEND_UNIQUE_TRADES,
    "trades_with_outcome": TRADES_WITH_OUTCOME,
    "market_volumes": MARKET_VOLUMES,
    "market_trade_counts": MARKET_TRADE_COUNTS,
    "market_unique_traders": MARKET_UNIQUE_TRADERS,
    "recent_yes_trades": RECENT_YES_TRADES,
    "latest_prices": LATEST_PRICES,
    "price_momentum": PRICE_MOMENTUM,
    "volume_momentum": VOLUME_MOMENTUM,
    "user_stats": USER_STATS,
    "market_trades": MARKET_TRADES,
    "recent_trades": RECENT_TRADES,
    "price_as_of": PRICE_AS_OF,
    "table_counts": TABLE_COUNTS,
    "ingest_progress": INGEST_PROGRESS,
    "price_ticks": PRICE_TICKS,
    "recently_traded_markets": RECENTLY_TRADED_MARKETS,
    "recently_traded_with_fallback": RECENTLY_TRADED_WITH_FALLBACK,
    "simple_market_metrics": SIMPLE_MARKET_METRICS,
    "fill_placeholder_metadata": FILL_PLACEHOLDER_METADATA,
    "price_history_range": PRICE_HISTORY_RANGE,
    "price_changes": PRICE_CHANGES,
    "price_volatility": PRICE_VOLATILITY,
    "realized_pnl": REALIZED_PNL,
    "user_positions": USER_POSITIONS,
    "user_market_pnl": USER_MARKET_PNL,
    "top_positions": TOP_POSITIONS,
    "user_portfolio": USER_PORTFOLIO,
    "turnover_ratio": TURNOVER_RATIO,
    "decode_condition_resolutions": DECODE_CONDITION_RESOLUTIONS,
    "resolve_conditions": RESOLVE_CONDITIONS,
    "platform_totals": PLATFORM_TOTALS,
    "market_detail": MARKET_DETAIL,
    "indexer_stats": INDEXER_STATS,
    "prune_price_history": PRUNE_PRICE_HISTORY,
    "price_history_upkeep": PRICE_HISTORY_UPKEEP,
    "markets_in_category": MARKETS_IN_CATEGORY,
    "search_indexed_markets": SEARCH_INDEXED_MARKETS,
}
