"""Column expressions for reading contract logs.

A log's ``data`` is ``0x`` followed by 64-hex-digit words; indexed arguments sit
in ``topics`` as 32-byte words. Everything here is a built-in Spark expression,
so decoding stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = 64
ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"

# Amounts must stay below 10^18 so they fit decimal(24,6) as whole units.
AMOUNT_LIMIT = 10 ** 18


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def payload(data) -> Column:
    """The hex digits of ``data`` after its ``0x`` prefix."""
    d = col_(data)
    return F.when(F.lower(F.substring(d, 1, 2)) == "0x", F.substring(d, 3, 1 << 30)).otherwise(d)


def word_count(data) -> Column:
    """Number of full 64-digit words in ``data``."""
    return F.floor(F.length(payload(data)) / WORD).cast("int")


def word(data, i: int) -> Column:
    """Word ``i`` (0-based) of ``data`` as 64 hex digits; may be short when truncated."""
    return F.substring(payload(data), 1 + WORD * i, WORD)


def is_hex_word(w) -> Column:
    return col_(w).rlike("^[0-9a-fA-F]{64}$")


def address_from_word(w) -> Column:
    """An address left-padded to 32 bytes: ``0x`` plus its last 40 digits, lower-case."""
    c = col_(w)
    return F.concat(F.lit("0x"), F.lower(F.substring(c, -40, 40)))


def topic_hex(topic) -> Column:
    """The 64 digits of a topic without ``0x``."""
    t = col_(topic)
    return F.when(F.lower(F.substring(t, 1, 2)) == "0x", F.substring(t, 3, 1 << 30)).otherwise(t)


def _low_digits_only(c: Column, digits: int) -> Column:
    """True when ``c`` is a full word whose only non-zero hex digits are its last ``digits``.

    One anchored pattern checks both the word's shape and its zero head.
    """
    return c.rlike(f"^0{{{WORD - digits}}}[0-9a-fA-F]{{{digits}}}$")


def small_uint(w, max_value: int) -> Column:
    """A word as an unsigned integer when it is at most ``max_value`` (< 2^63), else NULL."""
    c = col_(w)
    value = F.conv(F.substring(c, WORD - 15, 16), 16, 10).cast("decimal(20,0)")
    ok = _low_digits_only(c, 16) & (value <= F.lit(max_value).cast("decimal(20,0)"))
    return F.when(ok, value.cast("long"))


def amount(w) -> Column:
    """A word as a ``decimal(24,6)`` amount of whole units; NULL when 10^18 or more."""
    c = col_(w)
    value = F.conv(F.substring(c, WORD - 14, 15), 16, 10).cast("decimal(20,0)")
    ok = _low_digits_only(c, 15) & (value < F.lit(AMOUNT_LIMIT).cast("decimal(20,0)"))
    return F.when(ok, value.cast("decimal(24,6)"))


def uint128_decimal(w) -> Column:
    """A word as ``decimal(38,0)``; NULL when it is 10^38 or more."""
    c = col_(w)
    hi = F.conv(F.substring(c, 33, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(c, 49, 16), 16, 10).cast("decimal(38,0)")
    two64 = F.lit(str(2 ** 64)).cast("decimal(38,0)")
    total = F.try_add(F.try_multiply(hi, two64), lo)
    return F.when(_low_digits_only(c, 32), total)


# Base-10 text of a 256-bit unsigned integer given as 64 hex digits, in 64-bit
# integer arithmetic that Spark compiles to code. The number is eight 32-bit chunks
# c_i (c_0 least significant); output limb k in base 10^8 collects c_i times limb k
# of 2^(32 i), plus the carry of limb k-1. A sum stays below 8 * 2^32 * 10^8 plus a
# carry, far from the 2^63 limit, and 10 limbs hold the 78 digits of 2^256 - 1.
_CHUNKS = 8
_LIMB = 10 ** 8
_LIMB_DIGITS = 8
_LIMBS = 10


def _base_limbs(n: int) -> list[int]:
    out = []
    while n:
        out.append(n % _LIMB)
        n //= _LIMB
    return out


_CHUNK_WEIGHTS = [_base_limbs(2 ** (32 * i)) for i in range(_CHUNKS)]


def with_uint256_text(df, hex_col: str, out_col: str):
    """``df`` with ``out_col``: the base-10 text (no leading zeros) of the 64 hex digits in ``hex_col``.

    Exact up to 2^256-1. ``hex_col`` should hold exactly 64 hex digits; callers
    guard validity with :func:`is_hex_word` (other values give NULL or garbage).
    Each carry step is its own projection, so every partial sum is computed once
    per row rather than re-expanded into the next step.
    """
    tmp = f"_u256_{out_col}"
    h = F.col(hex_col)
    chunk_cols = [f"{tmp}_c{i}" for i in range(_CHUNKS)]
    step = df.select("*", *[F.conv(F.substring(h, 1 + 8 * (_CHUNKS - 1 - i), 8), 16, 10).cast("long").alias(c)
                            for i, c in enumerate(chunk_cols)])
    sums = []
    for k in range(_LIMBS):
        terms = [F.col(c) * F.lit(w[k]) for c, w in zip(chunk_cols, _CHUNK_WEIGHTS) if k < len(w) and w[k]]
        if sums:
            terms.append(F.expr(f"`{sums[-1]}` div {_LIMB}"))
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        sums.append(f"{tmp}_s{k}")
        step = step.withColumn(sums[-1], total)
    limbs = [F.col(s) % _LIMB for s in sums]
    digits = F.concat(*[F.lpad(limb.cast("string"), _LIMB_DIGITS, "0") for limb in reversed(limbs)])
    trimmed = F.ltrim(digits, F.lit("0"))
    text = F.when(trimmed == "", F.lit("0")).otherwise(trimmed)
    return step.withColumn(out_col, text).drop(*chunk_cols, *sums)
