"""Readers for landed catalog replies and GraphQL replies.

A landed reply is one row ``(page_no, body)``. A catalog body is a JSON array of
documents or an error object; a GraphQL body is ``{"data": {entity: [...]}}``,
possibly with ``errors``. Bodies are split into one row per document with
``from_json`` to ``array<string>`` (objects come back as their JSON text) and
``posexplode``, then each document is parsed against a declared schema, so the
work is per row and spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MARKET_FIELDS = [
    ("id", T.StringType()), ("slug", T.StringType()), ("conditionId", T.StringType()),
    ("condition_id", T.StringType()), ("question", T.StringType()), ("title", T.StringType()), ("description", T.StringType()),
    ("category", T.StringType()), ("image", T.StringType()), ("createdAt", T.StringType()),
    ("endDate", T.StringType()), ("endDateIso", T.StringType()), ("end_date_iso", T.StringType()),
    ("outcomePrices", T.StringType()), ("clobTokenIds", T.StringType()),
    ("volumeNum", T.DoubleType()), ("liquidityNum", T.DoubleType()), ("volume24hr", T.DoubleType()),
    ("active", T.BooleanType()), ("closed", T.BooleanType()), ("archived", T.BooleanType()),
    ("tags", T.ArrayType(T.StringType())),
]
MARKET_SCHEMA = T.StructType([T.StructField(n, t) for n, t in MARKET_FIELDS])

EVENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("title", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("active", T.BooleanType()),
    T.StructField("closed", T.BooleanType()), T.StructField("archived", T.BooleanType()),
    T.StructField("tags", T.ArrayType(T.StringType())),
    T.StructField("markets", T.ArrayType(MARKET_SCHEMA)),
])

JSON_OPTIONS = {"mode": "PERMISSIVE"}


def documents(pages: DataFrame, schema: T.StructType) -> DataFrame:
    """One row per array element of each body: page_no, pos (0-based), doc (JSON text), d (parsed).

    Bodies that are not JSON arrays give no rows.
    """
    arr = F.from_json(F.col("body"), T.ArrayType(T.StringType()), JSON_OPTIONS)
    exploded = pages.select("page_no", F.posexplode(arr).alias("pos", "doc"))
    return exploded.select("page_no", F.col("pos").cast("int").alias("pos"), "doc",
                           F.from_json(F.col("doc"), schema, JSON_OPTIONS).alias("d"))


def market_documents(pages: DataFrame) -> DataFrame:
    return documents(pages, MARKET_SCHEMA)


def event_documents(pages: DataFrame) -> DataFrame:
    return documents(pages, EVENT_SCHEMA)


def subgraph_items(responses: DataFrame) -> DataFrame:
    """One row per element of ``data.<entity>`` of each reply without an ``errors`` key.

    Columns: page_no, entity, pos, id, item (the element's JSON text).
    """
    reply = F.from_json(F.col("body"), T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)
    staged = responses.select("page_no", "entity", reply.alias("r"))
    ok = staged.where(F.col("r").isNotNull() & ~F.map_contains_key("r", "errors"))
    data = F.from_json(F.col("r")["data"], T.MapType(T.StringType(), T.StringType()), JSON_OPTIONS)
    items = F.from_json(data[F.col("entity")], T.ArrayType(T.StringType()), JSON_OPTIONS)
    exploded = ok.select("page_no", "entity", F.posexplode(items).alias("pos", "item"))
    return exploded.select("page_no", "entity", F.col("pos").cast("int").alias("pos"),
                           F.get_json_object("item", "$.id").alias("id"), "item")
