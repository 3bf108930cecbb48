import math

from partflow.jobs import splits


def test_random_split_share(spark, sf01):
    p = splits.random_split(spark, sf01).toPandas()
    n = len(p)
    share = (p.split == "val").mean()
    assert abs(share - 0.3) <= 4 * math.sqrt(0.21 / n)
    assert p.Id.is_unique


def test_random_split_repeatable_and_partition_free(spark, sf01):
    a = splits.random_split(spark, sf01).toPandas().sort_values("Id").reset_index(drop=True)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = splits.random_split(spark, sf01).toPandas().sort_values("Id").reset_index(drop=True)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a.equals(b)


def test_exact_split_size(spark, sf01):
    p = splits.exact_split(spark, sf01).toPandas()
    assert (p.split == "val").sum() == math.ceil(0.3 * len(p))


def test_holdout_split_shares(spark, sf01):
    p = splits.holdout_split(spark, sf01).toPandas()
    n = len(p)
    for name, q in (("train", 0.64), ("val", 0.16), ("holdout", 0.2)):
        assert abs((p.split == name).mean() - q) <= 4 * math.sqrt(q * (1 - q) / n)


def test_downsample_keeps_positives(spark, sf01):
    p = splits.downsample_negatives(spark, sf01).toPandas()
    from partflow.jobs.common import labels, tables
    y = labels(tables(spark, sf01)).toPandas()
    assert (p.Response == 1).sum() == (y.Response == 1).sum()
    m = (y.Response == 0).sum()
    assert abs((p.Response == 0).sum() / m - 0.1) <= 4 * math.sqrt(0.09 / m)


def test_stratified_folds_balanced(spark, sf01):
    p = splits.stratified_folds(spark, sf01).toPandas()
    for _, g in p.groupby("Response"):
        sizes = g.fold.value_counts().reindex(range(4), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    assert p.Id.is_unique
