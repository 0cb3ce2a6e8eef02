"""URL verdicts and near-duplicate vectors against plain walks over small made-up rows."""

import random

import numpy as np

from oddsbook.llm import embeddings, url_filter
from oddsbook.llm.components import connected_components

RULES = [("org", "/", "allow"), ("site.org", "/shop/", "block"), ("com", "/de/", "block")]


def test_verdicts_follow_rules_then_the_list(spark):
    urls = ["https://www.site.org/shop/1", "http://SITE.org/about", "https://a.com/de/x?y#z", "https://a.com/fr/x",
            "http://www.a.com/fr/x/?utm_source=feed#top", "https://b.net", None, "", "no scheme", "https://mysite.org",
            "https://a.com/fr/x"]
    pages = spark.createDataFrame([(i, u, "clash", 1) for i, u in enumerate(urls)],
                                  "page_id long, url string, verdict string, block int")
    blocked = spark.createDataFrame([("http://a.com/fr/x",), ("http://a.com/fr/x/",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, blocked, RULES).collect()}
    assert found == {
        0: ("www.site.org", "/shop/1", "site.org/shop/", "block"), 1: ("site.org", "/about", "org/", "allow"),
        2: ("a.com", "/de/x", "com/de/", "block"), 3: ("a.com", "/fr/x", None, "block"),
        4: ("www.a.com", "/fr/x/", None, "block"), 5: ("b.net", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("", "", None, "allow"), 9: ("mysite.org", "", None, "allow"),
        10: ("a.com", "/fr/x", None, "block")}
    assert url_filter.judge(pages, blocked.limit(0), RULES).where("listed").count() == 0


def test_a_full_filter_lets_false_positives_through_but_blocks_none(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_BLOCKS", 1)
    listed = spark.range(3000).selectExpr("concat('http://h.net/', id) AS url")
    pages = spark.range(6000).selectExpr("id AS page_id", "concat('https://h.net/', id) AS url")
    assert {r.page_id for r in url_filter.judge(pages, listed).where("verdict = 'block'").collect()} == set(range(3000))


def test_vector_links_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(40, 20))
    near = [b + rng.normal(size=20) * s for b in base for s in (0.05, 0.2, 0.3, 0.35)]
    vectors = [*base, *near, base[0], base[0], 3 * base[1]]
    odd = [None, [0.0] * 20, [None] + [1.0] * 19, [float("nan")] * 20, [float("inf")] + [1.0] * 19, [1.0, 2.0], []]
    rows = [(i, v if v is None else [x if x is None else float(x) for x in v], 1) for i, v in enumerate([*vectors, *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, node int")
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in group:
        group = np.array([group[row].min() for row in linked])
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    assert len(found) == len(rows)
    assert [found[i].n_links for i in range(len(unit))] == (linked.sum(1) - 1).tolist()
    assert [found[i].component_id for i in range(len(unit))] == group.tolist()
    for i in range(len(unit), len(rows)):
        assert (found[i].n_links, found[i].component_id) == (0, i)
    assert embeddings.near_duplicates(table.limit(0)).count() == 0


def test_tiny_and_huge_vectors_repeated_and_missing_ids(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=12)
    near = [(i, (base + rng.normal(size=12) * 0.01).tolist()) for i in range(20)]
    rows = near + [(20, (base * 1e-200).tolist()), (21, (base * 1e250).tolist()), (22, [5e-324] + [0.0] * 11),
                   (3, None), (None, (-base).tolist()), (None, None)]
    found = embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert len(found) == len(rows)
    links = sorted(((r.vec_id, r.n_links) for r in found), key=str)
    assert links == sorted([(i, 21) for i in range(22)] + [(22, 0), (3, 0), (None, 0), (None, 0)], key=str)


def test_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "_VECTORS_PER_LIST", 20)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(600, 24))
    x = np.concatenate([centres, centres + rng.normal(size=centres.shape) * 0.25])  # cosines around the limit
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.95).sum(1) - 1
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(table).collect()}
    assert all(found[i] <= n for i, n in enumerate(expected.tolist()))
    assert sum(found.values()) >= 0.9 * expected.sum() > 0


def test_components_of_chains_stars_and_repeats(spark):
    rng = random.Random(0)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 30)] + [(3, 3), (5, None), (8, 7)]
    rng.shuffle(links)
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 100 for i in range(100, 161)}, **{i: 7 for i in range(7, 30)}}
