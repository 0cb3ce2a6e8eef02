"""Licence notices against a plain search for the phrases. The texts are made up for the tests."""

import random
import re

from oddsbook.llm import licenses

PHRASES = {t[1]: t[0] for t in licenses.TEMPLATES[:licenses.PHRASES]}


def test_phrases_are_found_wherever_they_stand(spark):
    rng = random.Random(5)
    bits = [*PHRASES, "under", "the", "MIT", "License", "mit license", "CC BY-NC", "cc", "by", "apache", "version-2", "é", "", "99"]
    texts = [None, "", "...", "MIT", "Under the MIT License", "under the mit licenses", *PHRASES]
    texts += [rng.choice([" ", "\n", "-", "..", "\0"]).join(rng.choices(bits, k=rng.randrange(1, 40))) for _ in range(200)]
    docs = spark.createDataFrame([(i % 50, i, t) for i, t in enumerate(texts)], "doc_id long, words long, text string")
    found = licenses.find_licenses(docs.drop("doc_id").withColumnRenamed("words", "doc_id"))
    for r in found.collect():
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[r.doc_id] or "").lower())
        expected = sorted((i, label) for phrase, label in PHRASES.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        places = [(n.start, licenses.TEMPLATES[n.template][0]) for n in r.notices if n.template < licenses.PHRASES]
        assert (r.n_words, places) == (len(words), expected), texts[r.doc_id]


def test_notices_with_changed_words_need_their_key_phrase(spark):
    notice = licenses.TEMPLATES[3][1]
    texts = [notice, notice.replace("any person", "each user"), notice.replace("free of charge", "for a fee"),
             "so " * 50_000 + notice, notice + " " + notice]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(n.start, round(n.share, 2)) for n in r.notices] for r in licenses.find_licenses(docs).collect()}
    length = len(notice.split())
    assert found == {0: [(0, 1.0)], 1: [(0, round(1 - 2 / length, 2))], 2: [], 3: [(50_000, 1.0)], 4: [(0, 1.0), (length, 1.0)]}
    assert licenses.find_licenses(docs.where("false")).count() == 0
