"""URL filters, hard negatives and ranked search on small made-up rows, odd ones included, against brute force."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from hydroroll.llm import hard_negatives, lexical_search, url_filter

RANDOM = np.random.default_rng(11)


# --- URL filters ----------------------------------------------------------------

RULES = [("org", "/", "allow"), ("a.org", "/x/", "block"), ("a.org", "/x/y", "allow"), ("net", "/é", "block"), ("net", "/é", "allow"), ("", "/", "block")]
URLS = [
    "http://a.org/x/1",
    "https://sub.A.ORG/x/yes?q=/x/",
    "http://ba.org/x/",
    "http://org/",
    "http://a.org",
    "http://b.net/épée#top",
    "http://free-bets.b.net/",
    "http://m.free-bets.b.net/é",
    "http://alphabets.net/",
    "http://a.org/x/1",
    "a.org/x/1",
    "",
    None,
    "http://" + "w." * 3000 + "org/" + "x" * 9000,
]


def expected_verdict(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].lower(), found[2]) if found else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in RULES if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule = max(fits, default=(0, None, "block" if "free-bets" in host else "allow"))
    return host, path, *rule[1:]


@pytest.mark.parametrize("held_bytes", [1 << 20, 20])
def test_urls_are_judged_like_rule_by_rule(spark, held_bytes):
    pages = spark.createDataFrame([(i, u, "mine", 5) for i, u in enumerate(URLS)], "page_id long, url string, judged_so_far string, key int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    bad = url_filter.hosts_naming(pages, ["bets", "casino"])
    assert [r.host for r in bad.collect()] == ["free-bets.b.net"]
    rows = url_filter.judged(pages, rules, bad, "judged", shard_keys=10, held_bytes=held_bytes).collect()
    assert {r.page_id: tuple(r.judged) for r in rows} == {i: expected_verdict(u) for i, u in enumerate(URLS)}
    assert all((r.judged_so_far, r.key) == ("mine", 5) for r in rows)


def test_no_pages_and_no_rules(spark):
    pages, rules = spark.createDataFrame([], "url string"), spark.createDataFrame([], "host string, path string, verdict string")
    assert url_filter.judged(pages, rules, rules.select("host"), "judged").collect() == []
    one = spark.createDataFrame([("http://a.org/",)], "url string")
    assert tuple(url_filter.judged(one, rules, rules.select("host"), "judged").first().judged) == ("a.org", "/", None, "allow")


@pytest.mark.parametrize("listed", [0, 1, 30, 4000, 5000])
def test_cascade_is_exact_over_its_universe(listed):
    one, two = RANDOM.integers(0, 1 << 63, (2, 5000)).astype(np.uint64)
    inside = np.arange(5000) < listed
    assert (url_filter.Cascade.over(one, two, inside).holds(one, two) == inside).all()


# --- Hard negatives -------------------------------------------------------------


def mined(vectors, is_anchor):
    """Rows (vec_id, vector, label) searched one by one."""
    rows = {}
    for vec_id, vector, label in vectors:
        if vec_id is not None and vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            rows[vec_id] = ([math.floor(256 * x) for x in vector], label)
    out = set()
    for a, (point, label) in rows.items():
        if is_anchor(a):
            scored = sorted((-sum(x * y for x, y in zip(point, p)), i) for i, (p, _) in rows.items() if i != a)
            for s, i in [x for x in scored if rows[x[1]][1] == label][:5]:
                fits = [x for x in scored if rows[x[1]][1] != label and -30 * s <= -100 * x[0] <= -90 * s][:10]
                out |= {(a, i, r + 1, j, -s, -n) for r, (n, j) in enumerate(fits)}
    return out


@pytest.mark.parametrize("block_rows", [None, 16])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, block_rows):
    points = RANDOM.normal(size=(120, 6)).astype(np.float32)
    points[50:70] = points[3]  # ties
    rows = [(i, [float(x) for x in p], int(RANDOM.integers(0, 3))) for i, p in enumerate(points)]
    rows += [(200, None, 1), (201, [float("nan")] * 6, 1), (202, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (203, [0.0] * 6, 1), (204, [1.0] * 6, None), (205, [2.0, 1.0], 2), (210, [], 0), (220, [-3.0] * 6, 1)]
    if block_rows:
        run = hard_negatives.against_anchors
        monkeypatch.setattr(hard_negatives, "against_anchors", lambda *a: run(*a, block_bytes=8 * 6 * block_rows))
    df = spark.createDataFrame([*rows, rows[3], rows[10]], "vec_id long, embedding array<double>, label int").withColumn("norm", F.lit("x"))
    found = hard_negatives.hard_negatives(df.repartition(3), F.col("vec_id") % 10 == 0).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == mined(rows, lambda i: i % 10 == 0)


def test_hard_negatives_of_huge_components_and_of_nothing(spark):
    schema = "vec_id long, embedding array<double>, label int"
    rows = [(0, [3e6, 1.0], 1), (1, [3e6, 2.0], 1), (2, [2e6, 0.5], 2)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, schema), F.col("vec_id") == 0)
    assert {tuple(r) for r in found.collect()} == mined(rows, lambda i: i == 0) != set()
    assert hard_negatives.hard_negatives(spark.createDataFrame([], schema), F.col("vec_id") == 0).collect() == []


# --- Ranked search --------------------------------------------------------------

WORDS = ["Well", "river", "basin", "año", "of", "the", "x1", "水", "flow"]


def searched(docs, items, most):
    def terms(text):
        return re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", "".join(c.lower() if c.isascii() else c for c in text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs if i is not None]
    sizes = [sum(c.values()) for _, c in counts]
    n_documents, n_terms, held = sum(s > 0 for s in sizes), sum(sizes), Counter(t for _, c in counts for t in c)
    out = []
    for item, text in set(items):
        found = []
        for (doc, c), n in zip(counts, sizes):
            length = 75 + 25 * n * n_documents // max(1, n_terms)
            parts = [math.floor(1000 * math.log((2 * n_documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * length)) for t in terms(text) if c[t]]
            found += [(-sum(parts), doc)] if sum(parts) > 0 else []
        out += [(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(found)[:most])]
    return sorted(out)


def test_ranked_documents_equal_brute_force(spark):
    docs = [(i, "-".join(RANDOM.choice(WORDS, int(RANDOM.integers(1, 40))))) for i in range(150)]
    docs += [(200 + i, docs[7][1]) for i in range(30)] + [(300, None), (301, ""), (302, "?! \n"), (303, "the " * 5000), (None, "river"), (5, "river x1")]
    items = [(1, "river OF x1, the"), (2, "Año año 水"), (2, "flow"), (3, "nowhere"), (4, None), (5, ""), (1, "river OF x1, the")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("n_terms", F.lit(1)).repartition(3)
    for characters in 1 << 20, 10:
        rows = lexical_search.ranked_documents(table, spark.createDataFrame(items, "item_id int, text string"), 20, characters, rows=32).collect()
        assert sorted(tuple(r) for r in rows) == searched(docs, items, 20)


def test_ranked_search_of_nothing(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "river")], "item_id long, text string")
    assert lexical_search.ranked_documents(none, one).collect() == []
    assert lexical_search.ranked_documents(one.toDF("doc_id", "text"), one.limit(0)).collect() == []
