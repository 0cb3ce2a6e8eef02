"""Documents that contain benchmark questions, also with other numbers, names or units filled in.

Texts are turned into templates: numbers, names inside a sentence, and units
after a number become typed placeholders. A benchmark item is found in a
document when at least four fifths of its five-word template windows are there
and its placeholders are filled consistently: wherever the item repeats a value,
the document repeats one too. A document can hold several questions of one
template, so each place where the item could lie is checked and the best counts.
Everything is column expressions and hash joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
MIN_SHARE = 0.8
MAX_BROADCAST_WINDOWS = 1_000_000  # 16 bytes each; more benchmark windows are joined by a shuffle

UNITS = ("%", "mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yards", "miles", "mile", "meters", "metres",
         "mg", "g", "kg", "grams", "pounds", "lb", "lbs", "tons", "ml", "l", "liters", "litres", "gallons",
         "seconds", "minutes", "hours", "hour", "days", "day", "weeks", "months", "years", "year",
         "mph", "kmh", "dollars", "euros", "cents", "degrees", "percent")

_NAME = "\x01"
_MARK_NAMES = r"(\p{Lu})(?<=[\p{Ll}\p{N},;] .)"
_BETWEEN_WORDS = "[^\\p{L}\\p{N}\x01.,]+"


def _words(text: Column) -> Column:
    """Lower-case words of a text; one that was capitalised inside a sentence starts with a mark."""
    marked = F.regexp_replace(text, _MARK_NAMES, _NAME + "$1")
    return F.split(F.btrim(F.lower(marked), F.lit(" \n\t.,;:!?()\"'")), _BETWEEN_WORDS)


def _template(words: Column) -> Column:
    """The words without stops and commas after them, with placeholders for numbers, names and units."""
    def is_number(word):  # digits sort between the mark of a name and the letters
        return word.between("0", ":")

    def typed(word, i):
        after_number = (i > 0) & is_number(F.get(words, i - 1))
        return (F.when(is_number(word), "<number>").when(word < "0", "<name>")
                .when(after_number & F.rtrim(word, F.lit(".,")).isin(*UNITS), "<unit>")
                .otherwise(F.rtrim(word, F.lit(".,"))))

    return F.transform(words, typed)


def _windows(texts: DataFrame, size: int) -> DataFrame:
    """A row per ``size`` template words in a row: their hash ``window`` and ``place``; the words stay beside it."""
    words = texts.withColumn("words", _words(F.col("text"))).withColumn("template", _template(F.col("words")))
    last = F.size("template") - size  # no filter on it: it would be pushed below and the words split twice
    return (words.withColumn("place", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))))
            .withColumn("window", F.xxhash64(*[F.get("template", F.col("place") + i) for i in range(size)])))


def _filled(name: str, size: int) -> Column:
    """The window's words, and nulls where the template has the word itself."""
    return F.array(*[F.when(F.get("template", F.col("place") + i).startswith("<"),
                            F.rtrim(F.get("words", F.col("place") + i), F.lit(".,"))) for i in range(size)]).alias(name)


def _slots(windows: Column, shift: Column) -> Column:
    """Pairs (asked, given) of an item's values and a document's, with the item laid ``shift`` words into the document.

    Each window is read at its place nearest to there, so words put in or left out on the way do no harm.
    """
    def pairs(window):
        nearest = F.array_min(F.transform(window["here"], lambda here: F.struct(
            F.abs(here["place"] - window["place"] - shift).alias("far"), here["place"], here["given"])))
        return F.filter(F.arrays_zip(window["asked"].alias("asked"), nearest["given"].alias("given")),
                        lambda slot: slot["asked"].isNotNull())

    return F.flatten(F.transform(windows, pairs))


def contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS,
                 min_share: float = MIN_SHARE) -> DataFrame:
    """(doc_id, doc_hash, item_id, share, consistency) for each document of ``docs`` that contains a ``benchmark`` item.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. ``share`` is
    the part of the item's distinct windows that the document has,
    ``consistency`` the part of its placeholders filled as elsewhere in the same
    occurrence, at the best one. Items with equal templates count as the one with the smallest id.
    Items of fewer words than a window can't be told from chance and match
    nothing, as do null and empty texts. Repeated documents give one row;
    ``doc_hash`` tells apart different texts under one doc_id.
    """
    items = _windows(benchmark.select("item_id", "text"), window_words).select(
        "item_id", F.xxhash64("template").alias("item"), "place", "window", _filled("asked", window_words))
    first = items.groupBy("item").agg(F.min("item_id").alias("item_id"))
    items = (items.join(first, ["item", "item_id"]).groupBy("item_id", "window")
             .agg(F.min(F.struct("place", "asked")).alias("item")))
    sizes = items.groupBy("item_id").agg(F.count("*").alias("n_windows"))
    wanted = items.select("window").distinct()
    if wanted.count() <= MAX_BROADCAST_WINDOWS:
        wanted = F.broadcast(wanted)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("doc_hash"), "text")
    hits = (_windows(texts, window_words).join(wanted, "window")
            .select("doc_id", "doc_hash", "window", F.struct("place", _filled("given", window_words)).alias("here"))
            .groupBy("doc_id", "doc_hash", "window").agg(F.collect_set("here").alias("here")))
    found = hits.join(items, "window").join(sizes, "item_id")
    pair = ["doc_id", "doc_hash", "item_id"]
    shares = (found.groupBy(*pair).agg(
        (F.count("*") / F.first("n_windows")).alias("share"),
        F.collect_list(F.struct("item.place", "item.asked", "here")).alias("windows"))
              .where(F.col("share") >= min_share))
    shifts = F.flatten(F.transform("windows", lambda w: F.transform(w["here"], lambda here: here["place"] - w["place"])))
    placed = shares.select(*pair, "share", "windows", F.explode(F.array_distinct(shifts)).alias("shift"))
    occurrence = [*pair, "share", "shift"]
    # How often each value of the item is filled with its usual value in the document.
    return (placed.select(*occurrence, F.explode_outer(_slots(F.col("windows"), F.col("shift"))).alias("slot"))
            .groupBy(*occurrence, "slot").count()
            .groupBy(*occurrence, "slot.asked").agg(F.max("count").alias("usual"), F.sum("count").alias("n"))
            .groupBy(*occurrence).agg((F.sum("usual") / F.sum("n")).alias("consistency"))
            .groupBy(*pair, "share").agg(F.max("consistency").alias("consistency"))
            .where(F.col("consistency") >= min_share))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item."""
    found = contaminated(docs, benchmark).select(F.col("doc_id").alias("_found_id"), F.col("doc_hash").alias("_found_hash"))
    return docs.join(found, docs["doc_id"].cast("long").eqNullSafe(F.col("_found_id"))
                     & (F.xxhash64(docs["text"]) == F.col("_found_hash")), "left_anti")
