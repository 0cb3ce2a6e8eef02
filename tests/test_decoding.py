"""Log decoding: 256-bit ids, amounts, payout arrays, rejects, and decode-of-encode round trips.

Hashes, addresses and amounts below are made up for the tests.
"""

import random

from pyspark.sql import functions as F

from oddsbook.functions import hexwords as hx
from oddsbook.operators import decode

ZERO32 = "0x" + "0" * 64


def _word(n: int) -> str:
    return format(n, "064x")


def _topic_addr(addr: str) -> str:
    return "0x" + "0" * 24 + addr[2:]


def test_uint256_text_matches_python(spark):
    rnd = random.Random(7)
    values = [0, 1, 2 ** 32 - 1, 2 ** 32, 2 ** 64, 10 ** 8 - 1, 10 ** 8, 10 ** 16, 10 ** 18, 10 ** 77 - 1, 10 ** 77,
              2 ** 255, 2 ** 256 - 1]
    values += [rnd.getrandbits(256) for _ in range(200)] + [rnd.getrandbits(rnd.randint(1, 256)) for _ in range(50)]
    df = spark.createDataFrame([(_word(v),) for v in values], "h string")
    got = [r[0] for r in hx.with_uint256_text(df, "h", "n").select("n").collect()]
    assert got == [str(v) for v in values]


def test_amount_limits(spark):
    vals = [0, 5, 10 ** 18 - 1, 10 ** 18, 2 ** 200]
    df = spark.createDataFrame([(_word(v),) for v in vals] + [("zz",)], "w string")
    got = [r[0] for r in df.select(hx.amount("w")).collect()]
    assert [g if g is None else int(g) for g in got] == [0, 5, 10 ** 18 - 1, None, None, None]


def _logs(spark, rows):
    return spark.createDataFrame(rows, "address string, topics array<string>, data string, block_number long, "
                                       "tx_hash string, log_index int")


def test_transfer_round_trip_and_rejects(spark):
    a, b = "0x" + "ab" * 20, "0x" + "cd" * 20
    big_id = 2 ** 256 - 1
    rows = [
        ("0xc0", [decode.TRANSFER_TOPIC, _topic_addr(a), _topic_addr(b), "0x" + _word(big_id)],
         "0x" + _word(1500), 7, "0x01", 1),
        ("0xc0", [decode.TRANSFER_TOPIC, ZERO32, _topic_addr(b), "0x" + _word(42)], "0x" + _word(10), 7, "0x02", 1),
        ("0xc0", [decode.TRANSFER_TOPIC, _topic_addr(a), _topic_addr(b)], "0x" + _word(10), 7, "0x03", 1),
        ("0xc0", [decode.TRANSFER_TOPIC, _topic_addr(a), _topic_addr(b), "0x" + _word(1)], "0x" + _word(10 ** 18),
         7, "0x04", 1),
        ("0xc0", [decode.TRANSFER_TOPIC, _topic_addr(a), _topic_addr(b), "0x" + _word(1)], "0x1234", 8, "0x05", 1),
    ]
    logs = decode.distinct_logs(_logs(spark, rows + rows[:1]))
    blocks = spark.createDataFrame([(7, None)], "number long, timestamp timestamp")
    tmap = spark.createDataFrame([("42", "0xmarket_0")], "chain_token_id string, position_id string")
    tr = {r.tx_hash: r for r in decode.decode_transfers(logs, blocks, tmap).collect()}
    assert set(tr) == {"0x01", "0x02"}
    assert tr["0x01"].token_id == str(big_id) and int(tr["0x01"].value) == 1500
    assert tr["0x01"].from_address == a and tr["0x01"].to_address == b
    assert tr["0x02"].token_id == "0xmarket_0"
    rej = {r.tx_hash: r.reject_reason for r in decode.transfer_rejects(logs, blocks, tmap).collect()}
    assert set(rej) == {"0x03", "0x04", "0x05"}
    legs = decode.transfer_deltas(decode.decode_transfers(logs, blocks, tmap))
    assert legs.where(F.col("tx_hash") == "0x02").count() == 1
    bal = {(r.user, r.token_id): int(r.balance) for r in decode.token_balances(legs).collect()}
    assert bal[(a, str(big_id))] == -1500 and bal[(b, str(big_id))] == 1500


def test_fills_to_trades(spark):
    maker, taker = "0x" + "11" * 20, "0x" + "22" * 20
    data = "0x" + _word(77) + _word(200) + _word(50) + _word(0)
    zero_shares = "0x" + _word(77) + _word(0) + _word(50) + _word(1)
    bad_side = "0x" + _word(77) + _word(1) + _word(50) + _word(2)
    rows = [("0xEX", [decode.FILL_TOPIC, _topic_addr(maker), _topic_addr(taker)], data, 9, "0x10", 3),
            ("0xEX", [decode.FILL_TOPIC, _topic_addr(maker), _topic_addr(taker)], zero_shares, 9, "0x11", 3),
            ("0xEX", [decode.FILL_TOPIC, _topic_addr(maker), _topic_addr(taker)], bad_side, 9, "0x12", 3),
            ("0xEX", [decode.FILL_TOPIC, _topic_addr(maker), _topic_addr(taker)], data, 99, "0x13", 3)]
    logs = decode.distinct_logs(_logs(spark, rows))
    blocks = spark.createDataFrame([(9, None)], "number long, timestamp timestamp") \
        .withColumn("timestamp", F.lit("2024-01-02 00:00:00").cast("timestamp"))
    fills = decode.decode_order_fills(logs, None)
    assert {r.tx_hash for r in fills.collect()} == {"0x10", "0x11", "0x13"}
    trades = {r.tx_hash: r for r in decode.normalize_chain_trades(fills, blocks).collect()}
    assert set(trades) == {"0x10", "0x11"}
    assert str(trades["0x10"].price) == "0.250000" and trades["0x10"].is_buy
    assert str(trades["0x11"].price) == "0.500000" and not trades["0x11"].is_buy
    assert trades["0x10"].trader == taker


def test_resolution_payouts(spark):
    cid = "0x" + "aa" * 32
    good = "0x" + _word(32) + _word(2) + _word(1) + _word(0)
    empty = "0x" + _word(32) + _word(0)
    short = "0x" + _word(32) + _word(3) + _word(1)
    huge = "0x" + _word(32) + _word(1) + _word(10 ** 38)
    rows = [("0xc0", [decode.RESOLUTION_TOPIC, cid, ZERO32, ZERO32], d, 5, f"0x2{i}", 0)
            for i, d in enumerate([good, empty, short, huge])]
    res = {r.tx_hash: r for r in decode.decode_condition_resolutions(
        decode.distinct_logs(_logs(spark, rows)), spark.createDataFrame([], "number long, timestamp timestamp"))
        .collect()}
    assert set(res) == {"0x20", "0x21"}
    assert [int(x) for x in res["0x20"].payout_numerators] == [1, 0]
    assert res["0x21"].payout_numerators == []
