"""Verdicts on web addresses from a few host rules and a long list of blocked pages.

The list may have far more entries than a broadcast can hold. A blocked Bloom
filter of its canonical addresses is broadcast instead: each address falls into
one 512-bit block and sets one bit in each of its eight words. Pages that miss a
bit are not listed. The few others are joined with the list itself, so a false
positive of the filter changes no verdict.
"""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 17  # 8 MB of filter; a longer list only sends more pages to the exact join
_BITS_PER_ADDRESS = 12
_WORDS = 8


def _rest(url: Column) -> Column:
    """What follows the first ``://``, or null."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url)))


def host(url: Column) -> Column:
    """The host in lower case (A-Z), empty for a null or an address without ``://``."""
    raw = F.regexp_extract(_rest(url), "^[^/?#]*", 0)
    return F.coalesce(F.translate(raw, ascii_uppercase, ascii_lowercase), F.lit(""))


def path(url: Column) -> Column:
    """From the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(url: Column) -> Column:
    """One spelling for addresses of one page: no scheme, ``www.``, closing slash, fragment or campaign parameters."""
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.array_sort(F.filter(
        F.split(query, "&"), lambda p: (p != "") & ~p.startswith("utm_"))), "&")
    page = F.concat(F.regexp_replace(host(url), r"^www\.", ""), F.regexp_replace(path(url), "/+$", ""))
    return F.when(_rest(url).isNotNull(), F.when(kept != "", F.concat_ws("?", page, kept)).otherwise(page))


def _rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]], field: int | None) -> Column:
    """The longest fitting rule's text, or its verdict; null if none fits."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r[0] + r[1]), len(r[0]), r)):
        fits = ((host == rule[0]) | host.endswith("." + rule[0])) & path.startswith(rule[1])
        result = F.when(fits, rule[0] + rule[1] if field is None else rule[field]).otherwise(result)
    return result


def _place(address: Column, n_blocks: int) -> tuple[Column, list[Column]]:
    """An address's block and its bit in each of the block's words."""
    hashed = F.xxhash64(address)
    bits = F.xxhash64(hashed)
    return (F.pmod(hashed, F.lit(n_blocks)).cast("int"),
            [F.call_function("shiftleft", F.lit(1).cast("long"),
                             F.shiftrightunsigned(bits, 6 * i).bitwiseAND(63).cast("int")) for i in range(_WORDS)])


def build_filter(addresses: DataFrame, n_blocks: int) -> DataFrame:
    """The filter's filled blocks (block, w0 .. w7) from one column of canonical addresses."""
    block, bits = _place(F.col(addresses.columns[0]), n_blocks)
    return addresses.select(block.alias("block"), *[b.alias(f"w{i}") for i, b in enumerate(bits)]).groupBy("block").agg(
        *[F.bit_or(f"w{i}").alias(f"w{i}") for i in range(_WORDS)])


def judge(pages: DataFrame, blocked: DataFrame, rules: Sequence[tuple[str, str, str]] = ()) -> DataFrame:
    """(page_id, host, path, rule, listed, verdict) for every row of ``pages`` (page_id, url).

    ``rules`` are (host, start of path, verdict). A rule fits its host and all
    subdomains, and the longest one that fits decides. Without one, an address on
    the ``blocked`` list (url) is blocked and any other allowed. Null addresses
    and those without ``://`` have empty parts, fit nothing and are allowed.
    Repeated rows each give a row, repeated list entries change nothing, and
    other columns are not used.
    """
    addresses = blocked.select(canonical(F.col("url")).alias("address")).where("address is not null").distinct()
    n_blocks = min(MAX_BLOCKS, 1 + addresses.count() * _BITS_PER_ADDRESS // (64 * _WORDS))
    url = F.col("url")
    parts = pages.select("page_id", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("address"))
    block, bits = _place(F.col("address"), n_blocks)
    probed = parts.withColumn("block", block).join(F.broadcast(build_filter(addresses, n_blocks)), "block", "left")
    hit = F.lit(True)
    for i, bit in enumerate(bits):
        hit &= F.col(f"w{i}").bitwiseAND(bit) != 0
    probed = probed.select("page_id", "host", "path", "address",
                           (F.col("address").isNotNull() & F.coalesce(hit, F.lit(False))).alias("possible"))
    exact = probed.where("possible").join(addresses.withColumn("listed", F.lit(True)), "address", "left")
    columns = ["page_id", "host", "path", F.coalesce("listed", F.lit(False)).alias("listed")]
    both = exact.select(*columns).union(probed.where("not possible").withColumn("listed", F.lit(False)).select(*columns))
    rule = [_rule(F.col("host"), F.col("path"), rules, field) for field in (None, 2)]
    return both.select("page_id", "host", "path", rule[0].alias("rule"), "listed", F.coalesce(
        rule[1], F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
