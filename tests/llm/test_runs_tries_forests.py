"""Periodic runs, conversation tries and the hash forest against brute force."""

import random
from collections import defaultdict

import numpy as np
import pytest

from partflow.llm.conversation_trie import ids_digest, prefix_trie
from partflow.llm.hash_forest import HashForest, neighbours
from partflow.llm.periodic_runs import find_runs, periodic_runs


def all_runs(words, periods, least):
    """Every stretch that repeats some period, tried for each period in turn."""
    found = {}
    for period in range(1, len(words) // periods + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(least, periods * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted(((s, e - s, q) for (s, e), q in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    draw = random.Random(3)
    for _ in range(400):
        words = []
        while len(words) < draw.randint(0, 160):
            if words and draw.random() < 0.4:
                period = draw.randint(1, min(len(words), 25))
                for _ in range(draw.randint(1, 70)):
                    words.append(words[-period])
            else:
                words.append(draw.randint(0, 3))
        periods, least = draw.choice([2, 3, 4]), draw.choice([2, 10, 24])
        got = find_runs(np.array(words, np.int64), len(words), periods, least)
        assert [tuple(run) for run in got.tolist()] == all_runs(words, periods, least)


def test_runs_of_odd_texts(documents):
    long = " ".join(f"w{i % 977}" for i in range(30_000))
    texts = [None, "", " \n ", "a " * 23, "a\t" * 24, "x " + "b c " * 20 + "b", "é é " * 30, long, "a " * 24]
    rows = {r.doc_id: r for r in periodic_runs(documents(enumerate(texts))).collect()}
    runs = {i: [tuple(run) for run in rows[i].runs] for i in rows}
    assert runs == {
        0: [], 1: [], 2: [], 3: [], 4: [(0, 24, 1)], 5: [(1, 41, 2)], 6: [(0, 30, 1)], 7: [(0, 30_000, 977)], 8: [(0, 24, 1)],
    }
    assert rows[0].collapsed == "" and rows[5].collapsed == "x b c" and rows[6].collapsed == "é é"
    assert rows[7].collapsed == " ".join(f"w{i}" for i in range(977))
    assert periodic_runs(documents([])).count() == 0


@pytest.mark.parametrize("cells", [64, 1 << 20])
def test_trie_equals_brute_force(spark, cells):
    draw = random.Random(5)
    talks = {c: [("user" if d % 2 else None, draw.choice(["a b", "", None, "c"])) for d in range(draw.randint(0, 5))] for c in range(-3, 90)}
    # made-up turns with clashing extra columns; some turns have no number
    rows = [(c, None if d == 0 and c % 3 else d, *turn, 1) for c, talk in talks.items() for d, turn in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    nodes, ends = prefix_trie(turns, ids, cells)

    members, children = defaultdict(list), defaultdict(set)
    for c, talk in sorted(talks.items()):
        path = tuple((role or "", text or "") for role, text in talk)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
            if d:
                children[path[: d - 1]].add(path[:d])

    def below(node):
        return [node] + [x for child in children[node] for x in below(child)]

    def words(node):
        return len(node[-1][1].split()) if node else 0

    want = {
        (m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), len(children[p]), sum(not children[x] for x in below(p)),
                         sum((len(members[x]) - 1) * words(x) for x in below(p)))
        for p, m in members.items()
    }
    got = nodes.collect()
    columns = ("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_words")
    assert len(got) == len(want)
    assert {(r.conv_id, r.depth): tuple(r[c] for c in columns) for r in got} == want
    ended = {r.conv_id for r in ends.collect()}
    assert all(len(members[tuple((a or "", b or "") for a, b in talks[c])]) == 1 for c in set(talks) - ended)


def test_trie_without_conversations(spark):
    nodes, ends = prefix_trie(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0


def test_digest_of_many_ids(spark):
    import hashlib

    ids = spark.range(-5000, 20_000).selectExpr("struct(1L as a, id % 2 as b) as node", "id as conv_id")
    got = {r.node.b: r.digest for r in ids_digest(ids).collect()}
    for b, digest in got.items():
        text = ",".join(str(i) for i in range(-5000, 20_000) if (i % 2 if i >= 0 else -(-i % 2)) == b)
        assert digest == hashlib.sha256(text.encode()).hexdigest()


def test_forest_finds_most_neighbours():
    draw = np.random.default_rng(2)
    centres = draw.standard_normal((40, 24))
    rows = centres[draw.integers(0, 40, 4000)] * draw.uniform(0.2, 3, (4000, 1)) + 0.3 * draw.standard_normal((4000, 24))
    ids = draw.permutation(4000)
    found = HashForest(rows, ids).search(rows[:200], ids[:200], 10)
    hits = 0
    for place, (names, scores) in enumerate(found):
        products = rows @ rows[place]
        products[place] = -np.inf
        hits += len(set(names) & set(ids[np.argsort(-products)[:10]]))
        assert np.allclose(scores, [products[ids == name][0] for name in names])
    assert hits >= 0.9 * 2000


def test_neighbours_of_odd_tables(spark):
    # equal vectors, a shorter one and one of other length
    rows = [(0, [1.0, 0.0]), (9, [2.0, 0.0]), (4, [2.0, 0.0]), (5, [2.0, 0.0]), (7, [-1.0]), (8, [0.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    got = neighbours(table, table["id"] == 0, k=4).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(0, 1, 4, 2.0), (0, 2, 5, 2.0), (0, 3, 9, 2.0), (0, 4, 8, 0.0)]
    assert neighbours(table, table["id"] == 0, k=10).count() == 5
    assert neighbours(table.limit(0), table["id"] == 0).count() == 0
