"""Secrets in texts: strong ones by pattern, weak ones only where their counterparts stand close by.

A keyword with a long value, an access key id and a long hexadecimal run are
reported wherever they occur. User names, endpoints and mixed-character strings
are harmless alone. They are reported when a part that completes them is within
the same scope, found by an interval join over scope-sized buckets: a bucket
keeps the first and last part of each role, so a candidate meets a handful of
rows however many parts a text has. Everything is column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddsbook.session import stage

SCOPE_CHARS = 200

STRONG_KINDS = ("assign", "access", "hex")
WEAK_KINDS = ("user", "endpoint", "key")
KINDS = STRONG_KINDS + WEAK_KINDS

# Kind -> pattern with the value in group 1, the shortest value that counts, and a text that holds no match without one of these.
PATTERNS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               12, ("passw", "secret", "token", "api")),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18, ("akia",)),
    "hex": (r"([0-9a-f]{16,})", 16, None),
    "user": (r"""(?i:user(?:_?name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]+)""",
             3, ("user", "login", "client", "account")),
    "endpoint": (r"""((?:[a-z][a-z0-9+.-]{0,30}://|(?i:host|server|endpoint)\x20*[:=]\x20*)[^\s"'<>]+)""",
                 8, ("://", "host", "server", "endpoint")),
    "key": (r"(?<![A-Za-z0-9+/])(?=[A-Za-z+/]*[0-9])(?=[a-z0-9+/]*[A-Z])([A-Za-z0-9+/]{32,})", 32, None),
}
ROLES = {"identifier": ("access", "user"), "secret": ("assign", "hex", "key"), "endpoint": ("endpoint",)}
# Which roles complete a weak part.
COMPLETED_BY = {"user": ("secret",), "key": ("identifier", "endpoint"), "endpoint": ("secret",)}

_SPANS = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, kind: str) -> Column:
    """Spans of a pattern's leftmost matches in code points, from the lengths of the texts between and in them."""
    pattern, shortest, words = PATTERNS[kind]
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("before"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(1)).alias("value"))
    none = F.array().cast(_SPANS)

    def add(found: Column, part: Column) -> Column:
        start = found["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end")))
        spans = F.when(F.length(part["value"]) >= shortest, F.concat(found["spans"], span)).otherwise(found["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    spans = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda found: found["spans"])
    if words:
        lower = F.lower(text)
        may_match = F.lit(False)
        for word in words:
            may_match |= F.contains(lower, F.lit(word))
    else:
        may_match = F.rlike(text, F.lit(pattern))
    return F.when(may_match, spans).otherwise(none)


def _role(kind: Column) -> Column:
    role = F.lit(None).cast("string")
    for name, kinds in ROLES.items():
        role = F.when(kind.isin(*[KINDS.index(k) for k in kinds]), name).otherwise(role)
    return role


def _linked(found: DataFrame, scope: int) -> DataFrame:
    """(doc_id, doc_hash, linked): the weak parts with a completing part at most ``scope`` characters away."""
    doc = ["doc_id", "doc_hash"]
    parts = found.select(*doc, F.explode(F.concat("strong", "weak")).alias("part")).distinct()
    parts = parts.withColumn("role", _role(F.col("part.kind"))).withColumn(
        "bucket", F.floor(F.col("part.start") / scope))
    buckets = parts.groupBy(*doc, "role", "bucket").agg(F.min("part.start").alias("first"), F.max("part.start").alias("last"))
    roles = F.lit(None).cast("array<string>")
    for kind, completing in COMPLETED_BY.items():
        roles = F.when(F.col("part.kind") == KINDS.index(kind), F.array(*map(F.lit, completing))).otherwise(roles)
    wanted = (parts.where(F.col("part.kind") >= len(STRONG_KINDS)).select(
        *doc, "part", F.explode(roles).alias("role"), F.col("bucket").alias("own"))
        .withColumn("bucket", F.explode(F.sequence(F.col("own") - 1, F.col("own") + 1))))
    near = ((F.col("bucket") == F.col("own")) | (F.abs(F.col("part.start") - F.col("first")) <= scope)
            | (F.abs(F.col("part.start") - F.col("last")) <= scope))
    w, b = wanted.alias("w"), buckets.alias("b")
    same = F.col("w.doc_id").eqNullSafe(F.col("b.doc_id"))
    for c in ("doc_hash", "role", "bucket"):
        same &= F.col(f"w.{c}") == F.col(f"b.{c}")
    return (w.join(b, same).select("w.doc_id", "w.doc_hash", "part", "own", "w.bucket", "first", "last").where(near)
            .groupBy(*doc).agg(F.collect_set("part").alias("linked")))


def find_secrets(docs: DataFrame, scope: int = SCOPE_CHARS) -> DataFrame:
    """(doc_id, strong, linked) for every row of ``docs`` (doc_id, text).

    Both are spans (start, kind, end) in code points, the end exclusive, ordered
    by start and kind; ``kind`` counts through ``KINDS``. Null and empty texts
    have none. Repeated rows each give a row, and other columns are not used.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    strong = F.array_sort(F.concat(*[_matches(text, k) for k in STRONG_KINDS]))
    weak = F.concat(*[_matches(text, k) for k in WEAK_KINDS])
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("doc_hash"),
                        strong.alias("strong"), weak.alias("weak"))
    found = stage(spark, found, "secret-parts")
    # What lies in a strong span is reported already.
    apart = F.filter("weak", lambda w: ~F.exists("strong", lambda s: (w["start"] < s["end"]) & (s["start"] < w["end"])))
    found = found.withColumn("weak", apart)
    with_weak = found.where(F.size("weak") > 0)
    linked = _linked(with_weak, scope).alias("l")
    f = found.alias("f")
    return (f.join(linked, F.col("f.doc_id").eqNullSafe(F.col("l.doc_id")) & (F.col("f.doc_hash") == F.col("l.doc_hash")),
                   "left")
            .select("f.doc_id", "strong", F.array_sort(F.coalesce("linked", F.array().cast(_SPANS))).alias("linked")))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")
