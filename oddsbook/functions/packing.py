"""Hashes and addresses as bytes while rows move between tasks.

A hash is 66 characters of hex text that no compressor of a shuffle makes smaller,
and a ledger row holds several. As bytes each takes half the room. Any text can be
packed: one that doesn't start with such a number stays as it is, behind a mark.
Packed values are equal when their texts are, so they serve as keys, but they
don't sort like their texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGITS = {"tx_hash": 64, "order_id": 64, "token_id": 64, "condition_id": 64, "trader": 40}  # hex digits after 0x
AS_BYTES, AS_TEXT = bytearray([1]), bytearray([0])


def _packed(text: Column, digits: int) -> Column:
    number = F.unhex(F.substring(text, 3, digits))
    rest = F.substring(text, 3 + digits, 2 ** 31 - 1).cast("binary")
    return F.when(text.rlike(f"^0x[0-9a-f]{{{digits}}}"), F.concat(F.lit(AS_BYTES), number, rest)) \
        .otherwise(F.concat(F.lit(AS_TEXT), text.cast("binary")))


def _unpacked(packed: Column, digits: int) -> Column:
    number = F.lower(F.hex(F.substring(packed, 2, digits // 2)))
    rest = F.substring(packed, 2 + digits // 2, 2 ** 31 - 1).cast("string")
    return F.when(F.substring(packed, 1, 1) == F.lit(AS_BYTES), F.concat(F.lit("0x"), number, rest)) \
        .otherwise(F.substring(packed, 2, 2 ** 31 - 1).cast("string"))


def pack(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the text of these columns (of ``DIGITS``) as bytes."""
    return df.withColumns({c: _packed(F.col(c), DIGITS[c]) for c in columns})


def unpack(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with the text that :func:`pack` was given."""
    return df.withColumns({c: _unpacked(F.col(c), DIGITS[c]) for c in columns})
