"""Decoding landed contract logs into ledger facts.

Logs are keyed by ``(tx_hash, log_index)``; a log landed twice counts once.
Each decoder keeps the logs of one event type (``topics[0]``), reads the indexed
arguments from ``topics`` and the rest from 64-hex-digit words of ``data``, and
splits its input into accepted rows and rejects with a reason. Everything is
built-in column expressions over one pass of the logs; the only shuffles are the
log de-duplication and the joins to blocks and the token map.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import hexwords as hx
from ..functions.scans import first_of_key

# topics[0] of the four tracked events.
PREPARATION_TOPIC = "0xd273fc5c47a97772d64a388d3ca4fb4ed93c9d8cb69e541a1d4cc40e546dc3e5"
RESOLUTION_TOPIC = "0x68a4a0e73e821586ece7323abff173c5a6862c6635081f35edb905eae89421ea"
TRANSFER_TOPIC = "0xa7da65ff6b1c4a0068162b70298ad6e538da84768244317c05326ce67df7c978"
FILL_TOPIC = "0x2b12e6b613089714d1fe0faaa87fe63b5c7cac58a894766779302a447f0eb1db"

EVENT_TYPES = {PREPARATION_TOPIC: "preparation", RESOLUTION_TOPIC: "resolution",
               TRANSFER_TOPIC: "transfer", FILL_TOPIC: "fill"}

BLOCK_MISSING = "block missing"  # why a decoded fill is no trade

# Collateral of every exchange fill: USDC on Polygon.
COLLATERAL_TOKEN = "0x2791Bca1f2de4661ED88A30C99A7a9449Aa84174"


def distinct_logs(raw_logs: DataFrame) -> DataFrame:
    """One row per ``(tx_hash, log_index)``; disagreeing repeats keep the smallest data, then block.

    The rows of :func:`distinct_typed_logs` may be given instead of the landed ones.
    """
    picked = (raw_logs.groupBy("tx_hash", "log_index")
              .agg(F.min(F.struct("data", "block_number", "address", "topics")).alias("l")))
    return picked.select("tx_hash", "log_index", "l.address", "l.topics", "l.data", "l.block_number")


def distinct_typed_logs(raw_logs: DataFrame, pick=first_of_key) -> DataFrame:
    """One row per ``(tx_hash, log_index, event_type)``, picked like :func:`distinct_logs`.

    Decoders take these: a repeat that names another event is a log of that event, not a rival.
    ``pick`` is as in :func:`oddsbook.operators.ledger.append_unique_trades`.
    """
    typed = raw_logs.select("tx_hash", "log_index", event_type().alias("event_type"), "address", "topics", "data", "block_number")
    return pick(typed, ["tx_hash", "log_index", "event_type"], F.struct("data", "block_number", "address", "topics"))


def event_type(topics_col="topics"):
    t0 = F.lower(F.get(F.col(topics_col), 0))
    expr = F.lit("unknown")
    for topic, name in EVENT_TYPES.items():
        expr = F.when(t0 == topic, F.lit(name)).otherwise(expr)
    return expr


def of_type(logs: DataFrame, topic: str) -> DataFrame:
    return logs.where(F.lower(F.get(F.col("topics"), 0)) == topic)


def attach_block_time(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Each distinct log with its block's timestamp; a missing block marks it rejected."""
    times = blocks.select(F.col("number").alias("block_number"), F.col("timestamp").alias("block_timestamp"))
    j = logs.join(times, "block_number", "left")
    return j.select("tx_hash", "log_index", "address", "block_number", "block_timestamp",
                    F.col("block_timestamp").isNull().alias("rejected"))


def _with_time(df: DataFrame, blocks: DataFrame, name: str) -> DataFrame:
    times = blocks.select(F.col("number").alias("block_number"), F.col("timestamp").alias(name))
    return df.join(times, "block_number", "left")


def _topic_count():
    return F.size(F.col("topics"))


def decode_condition_preparations(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Market creations: condition id, oracle, question id and slot count; metadata empty."""
    prep = of_type(logs, PREPARATION_TOPIC)
    slots = hx.small_uint(hx.word("data", 0), 2 ** 31 - 1)
    decoded = prep.select(
        F.lower(F.get("topics", 1)).alias("condition_id"),
        hx.address_from_word(F.get("topics", 2)).alias("oracle"),
        F.lower(F.get("topics", 3)).alias("question_id"),
        slots.cast("int").alias("outcome_slot_count"),
        F.col("block_number").alias("created_at_block"),
        F.col("tx_hash").alias("created_at_tx"),
        "log_index", "block_number",
        ((_topic_count() >= 4) & (hx.word_count("data") >= 1) & slots.isNotNull()).alias("_ok"))
    ok = decoded.where("_ok").drop("_ok")
    timed = _with_time(ok, blocks, "created_at")
    return timed.select("condition_id", "oracle", "question_id", "outcome_slot_count", "created_at_block",
                        "created_at_tx", "created_at", "log_index")



def _payouts(logs: DataFrame) -> DataFrame:
    """Accepted resolution logs with their payout vector, a dynamic array in ``data``.

    Word 0 is a byte offset; the word there is the length L, followed by L items.
    A log too short for its offset, length or items, or with an item of 10^38 or
    more, is dropped.
    """
    res = of_type(logs, RESOLUTION_TOPIC).where(_topic_count() >= 4)
    step = res.select("*", hx.payload("data").alias("_hex"), hx.small_uint(hx.word("data", 0), 2 ** 29).alias("_off"))
    # Positions are hex digits in 64-bit arithmetic; whatever lies beyond the data is NULL before it is read.
    room = F.length("_hex").cast("long") - 2 * F.col("_off") - hx.WORD
    length_word = F.when(room >= 0, F.substring(F.col("_hex"), (1 + 2 * F.col("_off")).cast("int"), F.lit(hx.WORD)))
    step = step.withColumn("_len", hx.small_uint(length_word, 2 ** 31 - 1))
    step = step.withColumn("_len", F.when(F.col("_len") <= F.floor(room / hx.WORD), F.col("_len").cast("int")))
    # Items sit right after the length word; each must be a full word below 10^38.
    items = F.expr("""
        CASE WHEN _len = 0 THEN cast(array() AS array<string>)
             WHEN _len > 0 THEN transform(sequence(1, _len), k -> substring(_hex, cast(1 + 2 * _off + 64 * k AS int), 64))
        END""")
    step = step.withColumn("_items", items)
    step = step.withColumn("payout_numerators",
                           F.transform("_items", lambda w: hx.uint128_decimal(w)))
    ok = step.where(F.col("payout_numerators").isNotNull()
                    & (F.coalesce(F.array_position(F.transform("payout_numerators", lambda v: v.isNull()), True),
                                  F.lit(0)) == 0))
    return ok.select(F.lower(F.get("topics", 1)).alias("condition_id"), "block_number", "log_index", "tx_hash",
                     "payout_numerators", "address", "topics")


def decode_condition_resolutions(logs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Market resolutions with their payout vector and block time."""
    timed = _with_time(_payouts(logs), blocks, "timestamp")
    return timed.select("condition_id", "block_number", "log_index", "tx_hash", "timestamp",
                        F.col("payout_numerators").cast("array<decimal(38,0)>").alias("payout_numerators"))


def _map_token(df: DataFrame, token_map: DataFrame | None, chain_col: str) -> DataFrame:
    """token_id = mapped position id, else the base-10 chain id."""
    if token_map is None:
        return df.withColumn("token_id", F.col(chain_col))
    m = token_map.select(F.col("chain_token_id").alias(chain_col), F.col("position_id").alias("_pos"))
    return (df.join(m, chain_col, "left")
            .withColumn("token_id", F.coalesce(F.col("_pos"), F.col(chain_col))).drop("_pos"))


def transfers_with_rejects(logs: DataFrame, blocks: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """All transfer logs, decoded, with ``reject_reason`` NULL for accepted rows."""
    tr = of_type(logs, TRANSFER_TOPIC)
    value = hx.amount(hx.word("data", 0))
    topic3 = hx.topic_hex(F.get("topics", 3))
    step = tr.select(
        "tx_hash", "log_index", "block_number",
        hx.address_from_word(F.get("topics", 1)).alias("from_address"),
        hx.address_from_word(F.get("topics", 2)).alias("to_address"),
        topic3.alias("_id_hex"),
        value.alias("value"),
        F.when(_topic_count() < 4, F.lit("fewer than 4 topics"))
        .when(hx.word_count("data") < 1, F.lit("no data word"))
        .when(~hx.is_hex_word(topic3), F.lit("bad token id"))
        .when(value.isNull(), F.lit("value of 10^18 or more")).alias("reject_reason"))
    step = hx.with_uint256_text(step, "_id_hex", "_id_dec")
    step = step.withColumn("chain_token_id",
                           F.when(F.col("reject_reason").isNull(), F.col("_id_dec"))).drop("_id_hex", "_id_dec")
    step = _map_token(step, token_map, "chain_token_id")
    return _with_time(step, blocks, "timestamp")


def decode_transfers(logs: DataFrame, blocks: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """Share transfers with base-10 (or mapped) token ids."""
    all_rows = transfers_with_rejects(logs, blocks, token_map)
    return all_rows.where(F.col("reject_reason").isNull()).select(
        "from_address", "to_address", "token_id", "value", "block_number", "log_index", "tx_hash", "timestamp")


def fills_with_rejects(logs: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """All fill logs, decoded, with ``reject_reason`` NULL for accepted rows."""
    fl = of_type(logs, FILL_TOPIC)
    w0 = hx.word("data", 0)
    maker_amount = hx.amount(hx.word("data", 1))
    taker_amount = hx.amount(hx.word("data", 2))
    side = hx.small_uint(hx.word("data", 3), 1)
    step = fl.select(
        "tx_hash", "log_index", "block_number", F.col("address").alias("exchange_address"),
        hx.address_from_word(F.get("topics", 1)).alias("maker"),
        hx.address_from_word(F.get("topics", 2)).alias("taker"),
        w0.alias("_id_hex"),
        maker_amount.alias("maker_amount"), taker_amount.alias("taker_amount"),
        side.cast("int").alias("side"),
        F.when(_topic_count() < 3, F.lit("fewer than 3 topics"))
        .when(hx.word_count("data") < 4, F.lit("fewer than 4 data words"))
        .when(~hx.is_hex_word(w0), F.lit("bad token id"))
        .when(maker_amount.isNull() | taker_amount.isNull(), F.lit("amount of 10^18 or more"))
        .when(side.isNull(), F.lit("side not 0 or 1")).alias("reject_reason"))
    step = hx.with_uint256_text(step, "_id_hex", "_id_dec")
    step = step.withColumn("chain_token_id",
                           F.when(F.col("reject_reason").isNull(), F.col("_id_dec"))).drop("_id_hex", "_id_dec")
    return _map_token(step, token_map, "chain_token_id")


FILL_COLUMNS = ("tx_hash", "log_index", "block_number", "exchange_address", "maker", "taker", "chain_token_id",
                "token_id", "maker_amount", "taker_amount", "side")


def decode_order_fills(logs: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """Exchange fills: maker, taker, token, both amounts and side."""
    return fills_with_rejects(logs, token_map).where(F.col("reject_reason").isNull()).select(*FILL_COLUMNS)


def fill_rejects(logs: DataFrame, token_map: DataFrame | None) -> DataFrame:
    return fills_with_rejects(logs, token_map).where(F.col("reject_reason").isNotNull()) \
        .select("tx_hash", "log_index", "block_number", "reject_reason")


def transfer_rejects(logs: DataFrame, blocks: DataFrame, token_map: DataFrame | None) -> DataFrame:
    return transfers_with_rejects(logs, blocks, token_map).where(F.col("reject_reason").isNotNull()) \
        .select("tx_hash", "log_index", "block_number", "reject_reason")


def rejected_logs(logs: DataFrame, blocks: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """Every log that no decoder outputs, with its event type and what is wrong with it.

    A missing block or an unmapped token is no reason to reject.
    """
    key = ["tx_hash", "log_index"]
    unknown = logs.where(event_type() == "unknown").select(
        *key, F.lit("unknown").alias("event_type"), "block_number", F.lit("unknown event type").alias("reason"))
    slots = hx.small_uint(hx.word("data", 0), 2 ** 31 - 1)
    preparations = of_type(logs, PREPARATION_TOPIC).select(
        *key, F.lit("preparation").alias("event_type"), "block_number",
        F.when(_topic_count() < 4, "fewer than 4 topics").when(hx.word_count("data") < 1, "no data word")
        .when(slots.isNull(), "slot count too large or not a number").alias("reason")).where("reason is not null")
    resolved = _payouts(logs).select(*key)
    resolutions = (of_type(logs, RESOLUTION_TOPIC).join(resolved, key, "left_anti").select(
        *key, F.lit("resolution").alias("event_type"), "block_number",
        F.when(_topic_count() < 4, "fewer than 4 topics")
        .otherwise("payouts cut short, too large or not numbers").alias("reason")))
    moves = [rejects.select(*key, F.lit(name).alias("event_type"), "block_number", F.col("reject_reason").alias("reason"))
             for name, rejects in (("transfer", transfer_rejects(logs, blocks, token_map)),
                                   ("fill", fill_rejects(logs, token_map)))]
    return unknown.unionByName(preparations).unionByName(resolutions).unionByName(moves[0]).unionByName(moves[1])


TRADE_OUTPUT = ("tx_hash", "log_index", "block_number", "block_timestamp", "exchange_address", "trader",
                "token_id", "collateral_token", "token_amount", "collateral_amount", "price", "is_buy", "order_id")


def chain_trades_with_rejects(fills: DataFrame, blocks: DataFrame) -> DataFrame:
    """Trades from accepted fills, with ``reject_reason`` set when the block is missing."""
    timed = _with_time(fills, blocks, "block_timestamp")
    shares = F.col("maker_amount")
    cash = F.col("taker_amount")
    price = F.when(shares == 0, F.lit(0.5).cast("decimal(18,6)")) \
        .otherwise(F.try_divide(cash.cast("decimal(38,6)"), shares.cast("decimal(38,6)")))
    return timed.select(
        "tx_hash", "log_index", "block_number", "block_timestamp", "exchange_address",
        F.col("taker").alias("trader"), "token_id",
        F.lit(COLLATERAL_TOKEN).alias("collateral_token"),
        shares.cast("decimal(24,6)").alias("token_amount"),
        cash.cast("decimal(24,6)").alias("collateral_amount"),
        price.alias("_price"),
        (F.col("side") == 0).alias("is_buy"),
        F.lit(None).cast("string").alias("order_id"),
        F.when(F.col("block_timestamp").isNull(), F.lit(BLOCK_MISSING)).alias("reject_reason"),
    ).withColumn("price", F.expr("try_cast(_price as decimal(18,6))")).drop("_price")


def normalize_chain_trades(fills: DataFrame, blocks: DataFrame) -> DataFrame:
    """The taker trades shares for collateral at an unclamped price; 0.5 for zero shares."""
    return chain_trades_with_rejects(fills, blocks).where(F.col("reject_reason").isNull()).select(*TRADE_OUTPUT)


def transfer_deltas(transfers: DataFrame) -> DataFrame:
    """Signed balance changes: ``from`` leg -value, ``to`` leg +value; zero-address legs omitted."""
    legs = transfers.select(
        "tx_hash", "log_index", "token_id", "block_number", "timestamp",
        F.inline(F.array(
            F.struct(F.lit("from").alias("leg"), F.col("from_address").alias("user"),
                     (-F.col("value")).cast("decimal(24,6)").alias("delta")),
            F.struct(F.lit("to").alias("leg"), F.col("to_address").alias("user"),
                     F.col("value").cast("decimal(24,6)").alias("delta")))))
    legs = legs.where(F.col("user") != hx.ZERO_ADDRESS)
    return legs.select("tx_hash", "log_index", "leg", "user", "token_id", "delta", "block_number", "timestamp")


def token_balances(deltas: DataFrame) -> DataFrame:
    """Net balance per (user, token) with the latest leg's block, tx and time."""
    agg = deltas.groupBy("user", "token_id").agg(
        F.sum("delta").cast("decimal(24,6)").alias("balance"),
        F.max_by(F.struct(F.col("block_number").alias("last_block"), F.col("tx_hash").alias("last_tx"),
                          F.col("timestamp").alias("last_time")),
                 F.struct("block_number", "log_index", "tx_hash")).alias("l"))
    return agg.select("user", "token_id", "balance", "l.last_block", "l.last_tx", "l.last_time")


def cursor_ranges(cursors: DataFrame, head: DataFrame, batch: int = 100,
                  start_block: int = 50_000_000) -> DataFrame:
    """Per cursor: ``start_block = last+1`` and ``end_block = min(last+batch, head)`` (NULL when caught up).

    ``head`` is a one-row DataFrame with column ``head``; a missing cursor block counts as ``start_block``.
    """
    last = F.coalesce(F.col("last_processed_block"), F.lit(start_block))
    caught_up = last >= F.col("head")
    return cursors.crossJoin(F.broadcast(head)).select(
        "name", F.lower("address").alias("address"),
        F.when(~caught_up, last + 1).alias("start_block"),
        F.when(~caught_up, F.least(last + batch, F.col("head"))).alias("end_block"),
        F.when(~caught_up, F.least(last + batch, F.col("head"))).otherwise(last).alias("next_cursor"))


def logs_in_ranges(raw_logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Logs inside each cursor's block range, tagged with the cursor name; once for every cursor on their address.

    The span of all ranges is read first, so it reaches the Parquet scan as a
    literal and row groups outside it are skipped.
    """
    open_ranges = ranges.where(F.col("start_block").isNotNull())
    span = open_ranges.agg(F.min("start_block").alias("lo"), F.max("end_block").alias("hi")).first()
    near = raw_logs.where(F.col("block_number").between(span["lo"], span["hi"]) if span["lo"] is not None else F.lit(False))
    log, cursor = near.alias("log"), open_ranges.alias("cursor")
    inside = ((F.lower("log.address") == F.col("cursor.address"))
              & F.col("log.block_number").between(F.col("cursor.start_block"), F.col("cursor.end_block")))
    return log.join(cursor, inside).select(
        "cursor.name", *[f"log.{c}" for c in ("address", "topics", "data", "block_number", "tx_hash", "log_index")])


def scan_log_range(raw_logs: DataFrame, cursors: DataFrame, head: DataFrame, batch: int = 100,
                   start_block: int = 50_000_000) -> DataFrame:
    """Per tracked contract, the distinct logs in blocks ``last+1 .. min(last+batch, head)``."""
    ranges = cursor_ranges(cursors, head, batch, start_block)
    return logs_in_ranges(raw_logs, ranges).distinct()


def event_log_audit(logs: DataFrame, token_map: DataFrame | None) -> DataFrame:
    """Audit rows for accepted preparation, resolution and fill logs with JSON arguments."""
    prep = of_type(logs, PREPARATION_TOPIC)
    slots = hx.small_uint(hx.word("data", 0), 2 ** 31 - 1)
    prep_rows = prep.where((_topic_count() >= 4) & (hx.word_count("data") >= 1) & slots.isNotNull()).select(
        "tx_hash", "log_index", "block_number", F.col("address").alias("contract_address"),
        F.lit("ConditionPreparation").alias("event_name"),
        F.to_json(F.struct(
            F.lower(F.get("topics", 1)).alias("conditionId"),
            hx.address_from_word(F.get("topics", 2)).alias("oracle"),
            F.lower(F.get("topics", 3)).alias("questionId"),
            slots.cast("string").alias("outcomeSlotCount"))).alias("event_args"))
    res_rows = _payouts(logs).select(
        "tx_hash", "log_index", "block_number", F.col("address").alias("contract_address"),
        F.lit("ConditionResolution").alias("event_name"),
        F.to_json(F.struct(
            F.col("condition_id").alias("conditionId"),
            hx.address_from_word(F.get("topics", 2)).alias("oracle"),
            F.lower(F.get("topics", 3)).alias("questionId"),
            F.transform("payout_numerators", lambda v: v.cast("decimal(38,0)").cast("string")).alias("payoutNumerators")))
        .alias("event_args"))
    fills = decode_order_fills(logs, None)
    fill_rows = fills.select(
        "tx_hash", "log_index", "block_number", F.col("exchange_address").alias("contract_address"),
        F.lit("OrderFilled").alias("event_name"),
        F.to_json(F.struct(
            "maker", "taker",
            F.col("chain_token_id").alias("tokenId"),
            F.col("maker_amount").cast("decimal(24,0)").cast("string").alias("makerAmount"),
            F.col("taker_amount").cast("decimal(24,0)").cast("string").alias("takerAmount"),
            F.col("side").cast("string").alias("side"))).alias("event_args"))
    return (prep_rows.unionByName(res_rows).unionByName(fill_rows)
            .withColumn("processed", F.lit(True)))
