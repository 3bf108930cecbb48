"""Exact and near duplicates, and shards, against plain Python on small made-up texts."""

import itertools
import random

from partflow.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from partflow.llm.near_duplicates import near_duplicates
from partflow.llm.sharding import shard_documents

ODD = [(1, "One TWO"), (2, "one two"), (3, "Éa"), (4, "éa"), (5, None), (6, ""), (7, "one two"), (8, "x" * 200_000)]


def test_exact_duplicates(documents):
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_duplicates(documents(ODD)).collect()}
    assert found == {
        1: (7, 3, False), 2: (7, 3, False), 7: (7, 3, True), 3: (3, 1, True), 4: (4, 1, True),
        5: (6, 2, False), 6: (6, 2, True), 8: (8, 1, True),
    }
    left = drop_exact_duplicates(documents(ODD))
    assert left.columns == documents(ODD).columns
    assert {r["doc_id"] for r in left.collect()} == {3, 4, 6, 7, 8}
    assert exact_duplicates(documents([])).isEmpty()


def test_frequent_texts_and_the_rest_agree(documents):
    rows = [(i, f"text {i % 7 if i % 2 else i}") for i in range(400)]
    result = exact_duplicates(documents(rows), frequent=3, tracked=8).collect()
    groups = {}
    for i, text in rows:
        groups.setdefault(text, []).append(i)
    want = {i: (max(g), len(g)) for g in groups.values() for i in g}
    assert len(result) == 400 and {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in result} == want


def test_near_duplicates_match_all_pairs(documents):
    draw = random.Random(1)
    base = [[f"w{draw.randrange(5000)}" for _ in range(draw.randrange(30, 120))] for _ in range(30)]
    rows = []
    for words in base:
        for _ in range(draw.randrange(1, 6)):
            copy = list(words)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "changed"
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "two words"), (904, "Two words!")]
    sets = {i: {tuple((t or "").lower().replace("!", "").split()[k:k + 5]) for k in range(max(1, len((t or "").split()) - 4))}
            for i, t in rows}
    label = {i: i for i, _ in rows}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] != {()} and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = {i: low if c == high else c for i, c in label.items()}
    found = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_duplicates(documents(rows)).collect()}
    sizes = list(label.values())
    assert found == {i: (c, sizes.count(c)) for i, c in label.items()}
    assert near_duplicates(documents([])).isEmpty()


def test_similar_pairs_in_a_large_family_are_found(documents):
    # all texts are made from one template and differ in some places; a few pairs differ in fewer
    draw = random.Random(5)
    template, rows = [f"w{i}" for i in range(400)], []
    for i in range(300):
        words = list(template)
        for place in draw.sample(range(0, 400, 8), 12):
            words[place] = f"own{i}"
        rows.append((i, " ".join(words)))
        if i % 10 == 0:
            for place in draw.sample(range(4, 400, 8), 6):
                words[place] = f"pair{i}"
            rows.append((1000 + i, " ".join(words)))
    sets = {i: {tuple(text.split()[k:k + 5]) for k in range(396)} for i, text in rows}
    alike = [(a, b) for a, b in itertools.combinations(sets, 2) if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(documents(rows)).collect()}
    assert len(alike) >= 30 and all(found[a] == found[b] for a, b in alike)
    assert len(set(found.values())) >= 250


def test_shards_are_even_and_keep_copies_together(documents):
    rows = [(i, f"text {i}") for i in range(300)] + [(1000 + i, f"copy {i % 20}") for i in range(80)]
    rows += [(2000 + i, "hot") for i in range(200)] + [(3000, None), (3001, "")]
    placed = shard_documents(documents(rows), shards=7).collect()
    shards = {}
    for r in placed:
        shards.setdefault(r["shard"], []).append(r["slot"])
    assert len(placed) == len(rows) and sorted(shards) == list(range(7))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    text, groups = dict(rows), {}
    for r in placed:
        groups.setdefault(text[r["doc_id"]], set()).add(r["shard"])
    assert sum(len(groups[f"copy {i}"]) == 1 for i in range(20)) >= 18
    assert shard_documents(documents([]), shards=7).isEmpty()


def test_a_hot_text_does_not_cut_other_groups(documents):
    rows = [(i, "hot") for i in range(1200)] + [(2000 + i, f"pair {i // 2}") for i in range(600)] + [(3000 + i, f"text {i}") for i in range(600)]
    text, groups = dict(rows), {}
    for r in shard_documents(documents(rows), shards=24).collect():
        groups.setdefault(text[r["doc_id"]], set()).add(r["shard"])
    assert all(len(groups[f"pair {i}"]) == 1 for i in range(300))


def test_empty_texts_share_a_shard(documents):
    rows = [(i, None if i % 2 else "") for i in range(20)] + [(100 + i, f"text {i}") for i in range(180)]
    placed = shard_documents(documents(rows), shards=4).where("doc_id < 100")
    assert placed.select("shard").distinct().count() == 1
