"""Small input tables built inside tests. All hashes, addresses and amounts here are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from decimal import Decimal

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)
MARKET = "0x" + "c" * 64
TRADER = "0x" + "3" * 40

TRADE_SCHEMA = ("tx_hash string, log_index int, block_number long, block_timestamp timestamp, "
                "exchange_address string, trader string, token_id string, collateral_token string, "
                "token_amount decimal(24,6), collateral_amount decimal(24,6), price decimal(18,6), "
                "is_buy boolean, order_id string, ingest_seq long")

CONDITION_SCHEMA = ("condition_id string, oracle string, question_id string, outcome_slot_count int, "
                    "created_at_block long, created_at_tx string, created_at timestamp, question string, "
                    "description string, end_date timestamp, category string, image_url string, ingest_seq long")


def trade(i: int, ts: datetime, shares, cash, is_buy: bool, token: str = MARKET + "_0", trader: str = TRADER,
          block: int | None = None, seq: int | None = None):
    shares, cash = Decimal(str(shares)), Decimal(str(cash))
    price = (cash / shares).quantize(Decimal("0.000001")) if shares else Decimal("0.5")
    return (f"0x{i:064x}", i, block if block is not None else 1000 + i, ts, "0x" + "e" * 40, trader, token,
            "0x" + "4" * 40, shares, cash, price, is_buy, None, seq if seq is not None else i)


def condition(cid: str = MARKET, slots: int = 2, question: str | None = "Q?", category: str = "Politics",
              seq: int = 0, created: datetime | None = None):
    return (cid, "0x" + "1" * 40, "0x" + "2" * 64, slots, 1, "0x" + "5" * 64,
            created or datetime(2024, 1, 1, tzinfo=timezone.utc), question, "desc", None, category, None, seq)


def trades_df(spark, rows):
    return spark.createDataFrame(rows, TRADE_SCHEMA)


def conditions_df(spark, rows):
    return spark.createDataFrame(rows, CONDITION_SCHEMA)


def hours_before(h: float) -> datetime:
    return AS_OF - timedelta(hours=h)
