"""Licence notices in texts, found through their rarest words.

Every template is indexed by its rarest words with their positions; how rare a
word is follows from the number of documents that hold it. A text is looked up by
the rarest indexed word it has of each template. Word and template position give
the place where the notice would start, and there the template's words and its
key phrase are compared. Texts without any indexed word cost one set operation.
Everything is column expressions over one row, so a text never leaves its task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Label, words of the notice, and the phrase that must stand in it. A notice that is all key phrase must match exactly.
TEMPLATES = (
    ("mit", "under the mit license", "under the mit license"),
    ("apache-2", "apache license version 2", "apache license version 2"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files the software to deal in the software without restriction",
     "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at "
                 "http www apache org licenses license 2 0", "except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met", "redistribution and use in source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
            "granted", "with or without fee"),
    ("gpl-2", "gnu general public license version 2", "gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0",
     "mozilla public license"),
    ("cc-by", "creative commons attribution 4 0 international", "creative commons attribution 4 0 international"),
    ("cc-by-sa", "creative commons attribution sharealike", "creative commons attribution sharealike"),
    ("cc-by-nc", "creative commons attribution noncommercial", "creative commons attribution noncommercial"),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     "released into the public domain"),
)
# Places of these count as plain mentions; they are the templates before the first full notice.
PHRASES = 3
LEAST_SHARE = 0.6  # of a notice's words that stand where the template has them

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """A text's words in lower case: runs of letters, digits and characters beyond ASCII. Null has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text.cast("string"), F.lit(""))), _SEPARATORS), "")


def word_rarity(texts: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Inverse document frequency of each word of ``vocabulary`` over all rows of ``texts`` (words)."""
    listed = F.array(F.lit(""), *map(F.lit, vocabulary))  # "" counts the rows
    found = texts.select(F.explode(F.array_intersect(listed, F.array_append("words", ""))).alias("word"))
    counts = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    return {w: math.log((counts.get("", 0) + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def _index(rarity: dict[str, float], templates) -> list[list[tuple[str, list[int]]]]:
    """Per template its rarest words, rarest first, each with its positions."""
    index = []
    for _, notice, phrase in templates:
        own = notice.split()
        ranked = sorted(set(own), key=lambda w: (-rarity[w], w))
        # An exact notice has its rarest word or isn't there; a longer one may have lost some.
        kept = ranked[:1 if notice == phrase else max(2, len(own) // 5)]
        index.append([(w, [i for i, x in enumerate(own) if x == w]) for w in kept])
    return index


def find_licenses(docs: DataFrame, templates=TEMPLATES, least_share: float = LEAST_SHARE) -> DataFrame:
    """``docs`` (doc_id, text) as one row per row: ``doc_id``, ``n_words`` and ``notices``.

    ``notices`` are structs of ``template`` (its number in ``templates``), ``start``
    (the word at which it begins, from 0), ``words`` (its length) and ``share`` (of its
    words that stand in their places), by start and template. Null and empty texts
    have none. Repeated rows and ids each give a row; other columns are not used.
    """
    texts = docs.select("doc_id", words(F.col("text")).alias("words"))
    vocabulary = sorted({w for _, notice, _ in templates for w in notice.split()})
    index = _index(word_rarity(texts, vocabulary), templates)

    indexed = F.array(*map(F.lit, sorted({w for rare in index for w, _ in rare})))
    lookup = F.array(*[F.struct(F.lit(t).alias("template"), F.array(*[
        F.struct(F.lit(w).alias("word"), F.array(*map(F.lit, at)).alias("at")) for w, at in rare]).alias("rare"))
        for t, rare in enumerate(index)])
    notices = F.array(*[F.struct(F.array(*map(F.lit, notice.split())).alias("words"), F.lit(f" {phrase} ").alias("phrase"))
                        for _, notice, phrase in templates])

    none = F.array().cast("array<struct<template:int,start:int,words:int,share:double>>")
    present = texts.select("*", F.array_intersect(indexed, "words").alias("present"))
    # The rarest word that the text has of each template.
    chosen = F.filter(F.transform(lookup, lambda t: F.struct(t["template"].alias("template"), F.get(
        F.filter(t["rare"], lambda r: F.array_contains("present", r["word"])), F.lit(0)).alias("rare"))),
        lambda t: t["rare"].isNotNull())
    anchored = present.select("*", F.when(F.size("present") > 0, chosen).alias("anchors"))
    anchored = anchored.select("*", F.transform("anchors", lambda a: a["rare"]["word"]).alias("anchor_words"))
    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), lambda i: F.array_contains("anchor_words", F.get("words", i)))
    placed = anchored.select("*", F.when(F.size("anchors") > 0, places).alias("places"))
    starts = F.flatten(F.transform("places", lambda i: F.flatten(F.transform(
        F.filter("anchors", lambda a: a["rare"]["word"] == F.get("words", i)),
        lambda a: F.transform(a["rare"]["at"], lambda at: F.struct((i - at).alias("start"), a["template"].alias("template")))))))
    started = placed.select("doc_id", "words", F.array_sort(F.array_distinct(starts)).alias("starts"))

    def compared(s: Column) -> Column:
        notice = F.get(notices, s["template"])
        length = F.size(notice["words"])
        same = F.size(F.filter(F.sequence(F.lit(0), length - 1),
                               lambda k: F.get("words", s["start"] + k) == F.get(notice["words"], k)))
        stretch = F.concat(F.lit(" "), F.array_join(F.slice("words", F.greatest(s["start"], F.lit(0)) + 1, length), " "), F.lit(" "))
        return F.struct(s["template"].alias("template"), s["start"].alias("start"), length.alias("words"),
                        F.when(F.contains(stretch, notice["phrase"]), same / length).otherwise(0.0).alias("share"))

    checked = started.select("doc_id", F.size("words").cast("long").alias("n_words"), F.transform("starts", compared).alias("found"))
    return checked.select("doc_id", "n_words", F.coalesce(F.filter("found", lambda n: n["share"] >= least_share), none).alias("notices"))


def labels(notices: Column, templates=TEMPLATES) -> Column:
    """The distinct licence labels of some notices, sorted and comma-joined."""
    names = F.array(*[F.lit(label) for label, *_ in templates])
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: F.get(names, n["template"])))), ",")
