"""Training and joins on many or wide parts, on small made-up rows."""

import random

import pytest
from pyspark.sql import functions as F

from partflow.jobs import drift, flows
from partflow.models import boosting as bt
from partflow.sources import parts


@pytest.fixture()
def parts_dir(spark, tmp_out):
    """The six part tables, each with two columns of one station."""
    draw = random.Random(3)
    for split, odd in (("train", 0), ("test", 1)):
        rows = [(2 * i + odd, draw.random(), draw.random(), int(draw.random() > 0.8)) for i in range(400)]
        numbers = spark.createDataFrame(rows, "Id long, L0_S0_F0 double, L0_S0_F2 double, Response int")
        noisy = F.when(F.col("L0_S0_F0") > 0.7, 1 - F.col("Response")).otherwise(F.col("Response"))
        numbers = numbers.withColumn("Response", noisy.cast("int")) if split == "train" else numbers.drop("Response")
        numbers.coalesce(1).write.parquet(f"{tmp_out}/{split}_numeric.parquet")
        ids = spark.createDataFrame([(r[0], float(r[0] // 7), float(r[0] // 7 + 1)) for r in rows], "Id long, L0_S0_D1 double, L0_S0_D3 double")
        ids.write.parquet(f"{tmp_out}/{split}_date.parquet")
        ids.selectExpr("Id", "concat('T', Id % 3) AS L0_S0_F4", "'T1' AS L0_S0_F6").write.parquet(f"{tmp_out}/{split}_categorical.parquet")
    return tmp_out


def test_training_uses_more_tasks_for_more_rows(spark):
    assert bt.sized(spark.range(100_000).withColumnRenamed("id", "Id")).rdd.getNumPartitions() >= 8
    assert bt.training_partitions(0) == bt.training_partitions(1000) == 1
    assert bt.training_partitions(10**9) == 5000


def test_preview_sorts_only_the_rows_it_shows(spark, parts_dir):
    shown = flows.preview_derived(spark, parts_dir, n=5)
    assert [r["Id"] for r in shown.select("Id").collect()] == [0, 2, 4, 6, 8]
    assert "<= 8)" in shown._jdf.queryExecution().optimizedPlan().toString()


def test_drift_deals_wide_rows_by_their_number(spark, parts_dir, monkeypatch):
    monkeypatch.setattr(parts, "TASK_ROWS", 25)
    counts = drift._value_counts(parts.PartTables(spark, parts_dir), "numeric", ["L0_S0_F0", "L0_S0_F2"])
    assert counts._jdf.queryExecution().executedPlan().toString().count("hashpartitioning(Id#") == 2
    assert "REPARTITION_BY_NUM" in counts._jdf.queryExecution().executedPlan().toString()
