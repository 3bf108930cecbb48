"""Inner-product search against brute force, and url verdicts."""

import random

from pyspark.sql import functions as F

from partflow.llm.host_trust import RULES, judge_urls, spread_trust
from partflow.llm.inner_product_search import search, usable


def test_search_matches_brute_force(spark):
    draw = random.Random(4)
    rows = [(i, [draw.randrange(-50, 50) for _ in range(6)]) for i in range(300)] + [(300 + i, [9] * 6) for i in range(40)] + [(999, [7, 7])]
    found = search(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 20 == 0).collect()
    want = set()
    for q, a in rows:
        if q % 20 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b, strict=False)), i) for i, b in rows if i != q)[:5]
            want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored, 1)}
    assert set(map(tuple, found)) == want
    assert search(spark.createDataFrame([], "id long, vector array<long>"), F.col("id") == 0).isEmpty()


def test_usable_vectors(spark):
    table = spark.createDataFrame([(1, [1.0]), (2, None), (3, [None]), (4, [float("nan")]), (5, [float("-inf")])], "id int, v array<float>")
    assert [r["id"] for r in table.where(usable(F.col("v"))).collect()] == [1]


def test_url_verdicts(spark):
    rows = [(1, "https://A.Example.NET/en/x?q", None), (2, "http://b.net/", ""), (3, "http://b.net?x", None), (4, "http://x.org/fr/", None),
            (5, None, None), (6, "nothing", None), (7, "http://linker.io/a", '<a href="http://b.net/bad">x</a>'), (8, "http://badnet/", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in judge_urls(pages, RULES).collect()}
    assert found == {
        1: ("a.example.net", "/en/x", "example.net/en/", "allow"), 2: ("b.net", "/", "net/", "block"), 3: ("b.net", "", None, "block"),
        4: ("x.org", "/fr/", "org/fr/", "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
        7: ("linker.io", "/a", None, "block"), 8: ("badnet", "/", None, "allow"),
    }
    assert judge_urls(pages.where("false"), RULES).isEmpty()


def test_trust_follows_links_and_distrust_goes_against_them(spark):
    edges = spark.createDataFrame([("good", "a", 1.0), ("b", "bad", 1.0)], "source string, target string, share double")
    seeds = spark.createDataFrame([("good", 1, 0), ("bad", 0, 1)], "host string, trusted long, blocked long")
    found = {r["host"]: r for r in spread_trust(edges, seeds).collect()}
    assert found["a"]["trust"] > 0 == found["a"]["distrust"] and found["b"]["distrust"] > 0 == found["b"]["trust"]


def test_distrust_reaches_far_hosts(spark):
    edges = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1.0) for i in range(9)], "source string, target string, share double")
    seeds = spark.createDataFrame([("h0", 0, 1)], "host string, trusted long, blocked long")
    found = {r["host"]: r["distrust"] for r in spread_trust(edges, seeds).collect()}
    assert abs(found["h9"] - 0.15 * 0.85**9) < 1e-6
