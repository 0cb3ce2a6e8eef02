"""Stored ledger tables: blocks, markets, position tokens, trades and price ticks.

Every operator takes the landed arrivals (each row carries ``ingest_seq``, its
arrival order) and returns the next version of a table. Upserts are one
``groupBy`` on the natural key with ``min_by`` / ``max_by`` over the arrival
order, so they aggregate partially on the map side and shuffle once on the key.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import timeutil
from ..functions.scans import first_of_key

BLOCK_COLUMNS = ("number", "hash", "timestamp", "parent_hash", "gas_used", "gas_limit")
CONDITION_COLUMNS = ("condition_id", "oracle", "question_id", "outcome_slot_count", "created_at_block",
                     "created_at_tx", "created_at", "question", "description", "end_date", "category",
                     "image_url")
METADATA_COLUMNS = ("question", "description", "end_date", "category", "image_url")
TRADE_COLUMNS = ("tx_hash", "log_index", "block_number", "block_timestamp", "exchange_address", "trader",
                 "token_id", "collateral_token", "token_amount", "collateral_amount", "price", "is_buy",
                 "order_id")

# Chain order of ledger facts; every "first", "last" and "newest" uses it.
CHAIN_ORDER = ("block_number", "log_index", "tx_hash")


def chain_order(desc: bool = False, prefix: str = "") -> list[Column]:
    cols = [F.col(prefix + c) for c in CHAIN_ORDER]
    return [c.desc() for c in cols] if desc else [c.asc() for c in cols]


def _unpack(struct_col: str, names) -> list[Column]:
    return [F.col(f"{struct_col}.{n}").alias(n) for n in names]


def upsert_blocks(arrivals: DataFrame) -> DataFrame:
    """One row per block number, taken whole from its latest arrival.

    A later arrival with NULL gas fields replaces earlier values.
    """
    latest = (arrivals.groupBy("number")
              .agg(F.max_by(F.struct(*[c for c in BLOCK_COLUMNS if c != "number"]), F.col("ingest_seq"))
                   .alias("b")))
    return latest.select("number", *_unpack("b", [c for c in BLOCK_COLUMNS if c != "number"]))


def block_times(blocks: DataFrame) -> DataFrame:
    """(number, timestamp) of the current block table."""
    return blocks.select(F.col("number").alias("block_number"), F.col("timestamp").alias("block_time"))


def upsert_conditions(arrivals: DataFrame, replace: bool = False) -> DataFrame:
    """Merge market arrivals into one current row per ``condition_id``.

    Creation fields keep their first arrival; oracle, question id and slot count
    take the latest; each metadata field takes its latest non-NULL value. With
    ``replace`` every column comes from the latest arrival. ``resolved`` starts
    false; :func:`resolve_conditions` sets it.
    """
    seq = F.col("ingest_seq")
    if replace:
        latest = arrivals.groupBy("condition_id").agg(
            F.max_by(F.struct(*CONDITION_COLUMNS[1:]), seq).alias("c"))
        out = latest.select("condition_id", *_unpack("c", CONDITION_COLUMNS[1:]))
    else:
        aggs = [
            F.min_by(F.struct("created_at_block", "created_at_tx", "created_at"), seq).alias("first"),
            F.max_by(F.struct("oracle", "question_id", "outcome_slot_count"), seq).alias("last"),
        ]
        for c in METADATA_COLUMNS:
            aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), seq)).alias(c))
        merged = arrivals.groupBy("condition_id").agg(*aggs)
        out = merged.select(
            "condition_id",
            "last.oracle", "last.question_id", "last.outcome_slot_count",
            "first.created_at_block", "first.created_at_tx", "first.created_at",
            *METADATA_COLUMNS)
    return out.withColumn("resolved", F.lit(False))


def markets_from_preparations(preparations: DataFrame) -> DataFrame:
    """One market row per prepared condition, without metadata.

    Creation fields come from its first log in chain order; oracle, question id
    and slot count from its last.
    """
    order = F.struct("created_at_block", "log_index", "created_at_tx")
    per = preparations.groupBy("condition_id").agg(
        F.min_by(F.struct("created_at_block", "created_at_tx", "created_at"), order).alias("first"),
        F.max_by(F.struct("oracle", "question_id", "outcome_slot_count"), order).alias("last"))
    return per.select("condition_id", "last.oracle", "last.question_id", "last.outcome_slot_count",
                      "first.created_at_block", "first.created_at_tx", "first.created_at",
                      *[F.lit(None).cast("timestamp" if c == "end_date" else "string").alias(c) for c in METADATA_COLUMNS],
                      F.lit(False).alias("resolved"))


def expand_position_tokens(markets: DataFrame) -> DataFrame:
    """One position token per outcome slot: ``<condition_id>_<i>`` for i in 0..n-1."""
    n = F.col("outcome_slot_count")
    return (markets.where(n > 0)
            .select("condition_id", F.explode(F.sequence(F.lit(0), n - 1)).alias("outcome_index"))
            .select(F.concat_ws("_", "condition_id", F.col("outcome_index").cast("string")).alias("position_id"),
                    "condition_id",
                    F.col("condition_id").alias("collection_id"),
                    F.col("outcome_index").cast("int").alias("outcome_index")))


def append_unique_trades(arrivals: DataFrame, stored: DataFrame | None = None, pick=first_of_key) -> DataFrame:
    """First arrival wins per ``(tx_hash, log_index)``.

    With ``stored`` (an earlier version of the table) only new keys are appended.
    ``pick`` finds the first rows: :func:`first_of_key`, or
    :func:`~oddsbook.functions.scans.first_of_repeated` for a large table.
    """
    cols = [c for c in arrivals.columns if c not in ("tx_hash", "log_index")]
    seq = F.col("ingest_seq")
    # A trade without any arrival number keeps its key alone.
    first = pick(arrivals, ["tx_hash", "log_index"], seq.asc_nulls_last()).select(
        "tx_hash", "log_index", *[F.when(seq.isNotNull(), F.col(c)).alias(c) for c in cols])
    if stored is None:
        return first
    fresh = first.join(stored.select("tx_hash", "log_index"), ["tx_hash", "log_index"], "left_anti")
    return stored.unionByName(fresh)


def trades_up_to(unique_trades: DataFrame, as_of) -> DataFrame:
    """Facts at or before ``as_of``; later facts are excluded before anything else."""
    return unique_trades.where(F.col("block_timestamp") <= timeutil.ts(as_of))


def trades_with_outcome(unique_trades: DataFrame, tokens: DataFrame, as_of=None, how: str = "inner") -> DataFrame:
    """Facts of known position tokens with their market and outcome.

    With ``how="left"`` trades of unknown tokens stay, without market and outcome.

    An inner equi-join on the token id. The token table grows with the number of
    markets, so no broadcast is forced: AQE turns the join into a broadcast when
    the measured token table is small and splits the hot token otherwise.
    """
    facts = trades_up_to(unique_trades, as_of) if as_of is not None else unique_trades
    t = tokens.select(F.col("position_id").alias("token_id"), "condition_id", "outcome_index")
    return facts.join(t, "token_id", how)


def split_token(token: Column) -> tuple[Column, Column]:
    """(condition_id, outcome_index) of a ``<condition>_<i>`` token id.

    Without ``_`` the whole token is the condition and the outcome is 0; a
    suffix that is not a decimal integer gives a NULL outcome.
    """
    has_sep = F.instr(token, "_") > 0
    suffix = F.substring_index(token, "_", -1)
    cond = F.when(has_sep, F.expr("substring(token_id, 1, length(token_id) - length(substring_index(token_id, '_', -1)) - 1)")) \
        .otherwise(token)
    outcome = F.when(has_sep, F.when(suffix.rlike("^[0-9]+$"), F.expr("try_cast(substring_index(token_id, '_', -1) as int)"))) \
        .otherwise(F.lit(0))
    return cond, outcome


def price_ticks(unique_trades: DataFrame, market_conditions: DataFrame, *more: str) -> DataFrame:
    """One price-history tick per deduplicated trade of a known market, with ``more`` of the trade's columns."""
    cond, outcome = split_token(F.col("token_id"))
    known = market_conditions.select("condition_id").distinct()
    ticks = (unique_trades
             .select("tx_hash", "log_index", cond.alias("condition_id"), outcome.alias("outcome_index"),
                     F.col("block_timestamp").alias("ts"), "price", "collateral_amount", *more)
             .where(F.col("outcome_index").isNotNull())
             .join(known, "condition_id", "left_semi"))
    return ticks.select(
        "tx_hash", "log_index", "condition_id", F.col("outcome_index").cast("int").alias("outcome_index"), "ts",
        F.lit("1m").alias("interval_label"),
        F.col("price").alias("open"), F.col("price").alias("high"), F.col("price").alias("low"),
        F.col("price").alias("close"),
        F.col("collateral_amount").alias("volume"), F.lit(1).cast("long").alias("trade_count"), *more)


def resolve_conditions(markets: DataFrame, resolutions: DataFrame) -> DataFrame:
    """Mark markets resolved; the latest resolution in chain order wins.

    Resolutions of unknown markets are ignored. Positions are not settled.
    """
    last = (resolutions.groupBy("condition_id")
            .agg(F.max_by(F.struct(F.col("block_number").alias("resolved_at_block"),
                                   F.col("tx_hash").alias("resolved_at_tx"),
                                   F.col("timestamp").alias("resolved_at"),
                                   "payout_numerators"),
                          F.struct(*CHAIN_ORDER)).alias("r")))
    base = markets.drop("resolved", "resolved_at_block", "resolved_at_tx", "resolved_at", "payout_numerators")
    joined = base.join(last, "condition_id", "left")
    return joined.select(
        *base.columns,
        F.col("r").isNotNull().alias("resolved"),
        F.col("r.resolved_at_block").alias("resolved_at_block"),
        F.col("r.resolved_at_tx").alias("resolved_at_tx"),
        F.col("r.resolved_at").alias("resolved_at"),
        F.col("r.payout_numerators").alias("payout_numerators"))


def fill_placeholder_metadata(markets: DataFrame, as_of, cap: int | None = 100) -> DataFrame:
    """Placeholder metadata for recently created markets that have no question.

    The first ``cap`` eligible markets by (created_at, condition_id) get all six
    placeholder fields; every other market is unchanged with a NULL source.
    """
    eligible = markets.where(F.col("question").isNull()
                             & (F.col("created_at") > timeutil.minus(as_of, timedelta(days=30))))
    chosen = eligible.select("condition_id", "created_at")
    if cap is not None:
        chosen = chosen.orderBy("created_at", "condition_id").limit(cap)
    chosen = chosen.select("condition_id", F.lit(True).alias("_fill"))
    end = timeutil.plus(as_of, timedelta(days=30))
    j = markets.join(chosen, "condition_id", "left")
    fill = F.coalesce(F.col("_fill"), F.lit(False))
    out = j.select(
        *[c for c in markets.columns if c not in ("question", "description", "category", "end_date", "image_url",
                                                   "resolution_source")],
        F.when(fill, F.concat(F.lit("Market question for "), F.substring("condition_id", 1, 10)))
        .otherwise(F.col("question")).alias("question"),
        F.when(fill, F.lit("Market description")).otherwise(F.col("description")).alias("description"),
        F.when(fill, F.lit("General")).otherwise(F.col("category")).alias("category"),
        F.when(fill, end).otherwise(F.col("end_date")).alias("end_date"),
        F.when(fill, F.lit(None).cast("string")).otherwise(F.col("image_url")).alias("image_url"),
        F.when(fill, F.lit("TBD")).otherwise(F.lit(None).cast("string")).alias("resolution_source"))
    return out


def ingest_progress(runs: DataFrame) -> DataFrame:
    """Saved progress and status per indexing source from its run log."""
    ok = F.col("error_message").isNull()
    seq = F.col("run_seq")
    per = runs.groupBy("name").agg(
        F.max_by(F.col("end_block"), F.when(ok, seq)).alias("last_processed_block"),
        F.coalesce(F.sum(F.when(ok, F.col("events_processed"))), F.lit(0)).cast("long")
        .alias("total_events_processed"),
        F.max_by(F.struct("error_message", "finished_at"), seq).alias("latest"))
    return per.select(
        "name", F.col("last_processed_block").cast("long").alias("last_processed_block"),
        "total_events_processed",
        F.when(F.col("latest.error_message").isNull(), F.lit("RUNNING")).otherwise(F.lit("ERROR")).alias("status"),
        F.col("latest.error_message").alias("error_message"),
        F.col("latest.finished_at").alias("updated_at"))


ENRICHED_FIELDS = ("question", "description", "category", "image_url", "end_date")


def catalog_metadata(catalog_docs: DataFrame) -> DataFrame:
    """Per catalog key, the last non-NULL value of each metadata field in catalog order.

    The key is ``condition_id``, or ``conditionId`` when that is missing or
    empty, lower-cased; keyless documents are skipped. The end date is
    ``endDateIso`` (else ``end_date_iso``) read as a UTC date at midnight.
    """
    def nonempty(c):
        return F.when(F.length(F.trim(c)) > 0, c)
    key = F.lower(F.coalesce(nonempty(F.col("d.condition_id")), nonempty(F.col("d.conditionId"))))
    end_text = F.coalesce(F.col("d.endDateIso"), F.col("d.end_date_iso"))
    end = F.to_timestamp(F.try_to_timestamp(F.trim(end_text), F.lit("yyyy-MM-dd")))
    docs = catalog_docs.select(
        key.alias("_key"), F.struct("page_no", "pos").alias("_order"),
        F.col("d.question").alias("question"), F.col("d.description").alias("description"),
        F.col("d.category").alias("category"), F.col("d.image").alias("image_url"), end.alias("end_date"))
    docs = docs.where(F.col("_key").isNotNull())
    return docs.groupBy("_key").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("_order"))).alias(c) for c in ENRICHED_FIELDS])


def enrich_conditions(markets: DataFrame, catalog_docs: DataFrame) -> DataFrame:
    """Stored markets with metadata overwritten by non-NULL catalog values; never inserts markets."""
    meta = catalog_metadata(catalog_docs).select("_key", *[F.col(c).alias(f"_new_{c}") for c in ENRICHED_FIELDS])
    j = markets.withColumn("_key", F.lower("condition_id")).join(meta, "_key", "left")
    keep = [c for c in markets.columns if c not in ENRICHED_FIELDS]
    return j.select(*keep, *[F.coalesce(F.col(f"_new_{c}"), F.col(c)).alias(c) for c in ENRICHED_FIELDS])
