"""Trial analyses, the resampled training run and the compacted dates, on small tables made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from partflow.jobs import flows
from partflow.models import boosting as bt

FAMILIES = {"date": ["L3_S29_D1", "L3_S29_D2", "L3_S30_D3"], "numeric": ["L3_S29_F4", "L3_S30_F5"], "categorical": ["L3_S30_F6"]}


def campaign(spark, folder, parts=400):
    """Parts fail if the measurement at station S30 is high; every tenth part skips S29."""
    draw = random.Random(4)
    rows = []
    for i in range(parts):
        high, start = draw.random(), i / 10
        first = (None, None, None) if i % 10 == 0 else (start, start + 1, draw.random())
        rows.append((i, *first[:2], start + 2, first[2], high, "T1" if i % 3 else None, int(high > 0.75)))
    columns = ["L3_S29_D1", "L3_S29_D2", "L3_S30_D3", "L3_S29_F4", "L3_S30_F5"]
    schema = "Id long, " + ", ".join(f"{c} double" for c in columns) + ", L3_S30_F6 string, Response int"
    spark.createDataFrame(rows + rows[:5], schema).write.parquet(f"{folder}/trial_parts.parquet")


def test_resampled_run_repeats_itself(spark, data_root):
    small = os.path.join(data_root, "sf0.001")
    settings = {"patience": 1, "most_rounds": 2, "p": bt.BoostParams(max_depth=2)}
    once, again = (flows.resampled_scoring_run(spark, small, **settings) for _ in range(2))
    assert once.exceptAll(again).isEmpty() and again.exceptAll(once).isEmpty()
    parts = spark.read.parquet(f"{small}/test_numeric.parquet").select("Id").distinct()
    assert once.select("Id").exceptAll(parts).isEmpty() and parts.exceptAll(once.select("Id")).isEmpty()
    assert once.where((F.col("probability") > F.col("threshold")).cast("int") != F.col("prediction")).isEmpty()
