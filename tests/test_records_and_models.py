"""Run records, encoders with few rows, and repeatable models, on small made-up rows."""

import random

import numpy as np
from pyspark.ml.functions import array_to_vector

from partflow.models import boosting as bt
from partflow.models import histograms


def test_scores_do_not_depend_on_shuffle_partitions(spark):
    draw = random.Random(5)
    rows = [(i, int(i % 4 == 0), draw.random() / 2 + (i % 4 == 0), draw.random()) for i in range(600)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    scores = []
    try:
        for partitions in ("4", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            table = spark.createDataFrame(rows, "Id long, Response int, a double, b double").distinct()
            train = bt.sized(bt.assemble(table, ["a", "b"]))
            model = bt.fit(train, bt.BoostParams(rounds=3, max_depth=3))
            scores.append({r["Id"]: r["probability"][1] for r in model.transform(train).collect()})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == scores[1]
    labels = {i: y for i, y, _, _ in rows}
    assert min(s for i, s in scores[0].items() if labels[i]) > max(s for i, s in scores[0].items() if not labels[i])


def test_trees_split_the_few_values_of_a_sparse_column(spark):
    draw = random.Random(4)
    rows = [(i, draw.random() if i % 20 == 0 else None, 1.0) for i in range(6000)]
    table = spark.createDataFrame([(i, int((a or 0) > 0.8), a, b) for i, a, b in rows], "Id long, Response int, a double, b double")
    vec = bt.sized(bt.assemble(table, ["a", "b"]))
    model = bt.fit(vec, bt.BoostParams(rounds=2, max_depth=2, colsample=1, subsample=1))
    scores = {1: [], 0: []}
    for r in model.transform(vec).collect():
        scores[r["label"]].append(r["probability"][1])
    assert sorted(scores[1])[len(scores[1]) // 10] > sorted(scores[0])[-20]


def test_splits_follow_from_sums_without_the_usual_bin():
    cuts = histograms.cuts_of(np.array([-9.0] * 90 + list(range(40))), 8)
    assert len(cuts) <= 7 and cuts[0] < 0 and cuts[-1] > 30
    assert list(histograms.cuts_of(np.array([1.0, 3.0, np.nan]), 8)) == [2.0]
    # two columns with three bins: the rows that are not in a cell lie in the column's usual bin
    sums = np.array([[0, 4, 0, 0, 0, 5, 10], [0, 4, 0, 0, 0, -1, 4.0]])
    gain, column, cut, total, left = histograms.best_split(sums, np.array([0, 1]), np.array([True, True]), 1)
    assert (column, cut, list(left)) == (1, 1, [5, 5]) and abs(gain - (5 + 1 / 5 - 16 / 10)) < 1e-9 and list(total) == [10, 4]


def test_passes_over_small_training_input_take_one_task(spark):
    draw = random.Random(4)
    rows = [(float(a > 0.6), [a, draw.choice([0.0, 0.0, 1.0]), -1.0]) for a in (draw.random() for _ in range(600))]
    vec = spark.createDataFrame(rows, "label double, values array<double>").select("label", array_to_vector("values").alias("features"))
    p = bt.BoostParams(subsample=1.0, colsample=1.0, max_depth=3)
    many, one = (histograms.Boosting(vec.repartition(n), p).grow(7) for n in (12, 1))
    assert many.blocks.getNumPartitions() == 1
    assert many.trees == one.trees and many.trees[0].rows[0] == 600
    many.release()
    one.release()


def test_counts_by_node_match_each_cell():
    draw = np.random.default_rng(5)
    bins, usual = draw.integers(0, 3, (4, 5000)).astype(np.uint8), np.array([0, 1, 2, 0])
    stored = (bins != usual[:, None]).T
    block = histograms.Block(0, b"", np.zeros(5000), None, None, None, None, np.concatenate([[0], np.cumsum(stored.sum(1))]),
                             (bins.T + 3 * np.arange(4))[stored], None)
    node, value = draw.integers(0, 6, 5000), draw.integers(-9, 9, 5000).astype(float)
    sums = np.zeros((5, 2, 13))
    histograms.add_counts(block, node, [None, value], sums)
    for n in range(5):
        for q, values in enumerate((np.ones(5000), value)):
            want = [values[(node == n) & (bins[c] == b) & (b != usual[c])].sum() for c in range(4) for b in range(3)]
            assert sums[n, q].tolist() == [*want, values[node == n].sum()]
