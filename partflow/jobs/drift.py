"""How far train and test parts differ, column by column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY
from partflow.functions.sqltext import ident, stack, text
from partflow.jobs.common import tables
from partflow.plans.ordering import ordered_scan
from partflow.session import cut_lineage
from partflow.sources.parts import FAMILIES, SPLITS, PartTables, distinct_wide_parts, table_name, wide_row_tasks


def _value_counts(t: PartTables, family: str, columns: list[str]) -> DataFrame:
    """``place, value, train, test``: parts of each split with each value of the column at that place.

    Missing cells count under NULL.  Columns travel as their place in the list, not by name.
    """
    cell = "{}" if family == "categorical" else "nanvl({}, CAST(NULL AS DOUBLE))"
    cells = stack([(str(i), cell.format(ident(c))) for i, c in enumerate(columns)], ("place", "value"))
    rows = [
        distinct_wide_parts(table.selectExpr(KEY, *map(ident, columns)).repartition(wide_row_tasks(table), KEY)).selectExpr(
            f"{split == 'train'} AS is_train", cells)
        for split in SPLITS
        for table in [t.raw(family, split)]
    ]
    return reduce(DataFrame.unionByName, rows).groupBy("place", "value").agg(
        F.count_if("is_train").alias("train"), F.count_if(~F.col("is_train")).alias("test"))


def train_test_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing shares of every station column in train and test, and the distance of its values.

    For dates and measurements the distance is the largest gap between the two cumulative
    distributions (Kolmogorov-Smirnov), for categories half the sum of the share differences
    (total variation).  It is NULL where a split has no value.  A model trained on a column with
    a large distance may not carry over to new parts.
    """
    t = tables(spark, tables_dir)
    frames = []
    for family in FAMILIES:
        columns = t.columns(family, "train")
        counts = cut_lineage(_value_counts(t, family, columns))
        present = F.col("value").isNotNull()
        totals = counts.groupBy("place").agg(
            *[F.sum(s).alias(f"{s}_parts") for s in SPLITS],
            *[F.sum(F.when(present, F.col(s)).otherwise(0)).alias(f"{s}_values") for s in SPLITS])
        values = counts.where(present)
        if family == "categorical":
            share, distance = "{}", F.sum("gap") / 2
        else:
            values = ordered_scan(values, ["value"], partition_by=["place"], sums=list(SPLITS))
            share, distance = "_cum_{}", F.max("gap")
        # One row per column, so the totals are small enough to broadcast.
        gaps = values.join(F.broadcast(totals), "place").select("place", F.abs(
            F.try_divide(share.format("train"), "train_values") - F.try_divide(share.format("test"), "test_values")).alias("gap"))
        names = F.expr("array(" + ", ".join(map(text, columns)) + ")")
        frames.append(totals.join(gaps.groupBy("place").agg(distance.alias("distance")), "place", "left").select(
            F.lit(family).alias("family"), F.get(names, F.col("place")).alias("column_name"),
            *[F.try_divide(F.col(f"{s}_parts") - F.col(f"{s}_values"), f"{s}_parts").alias(f"{s}_missing") for s in SPLITS],
            "distance"))
    return reduce(DataFrame.unionByName, frames)


def _drift_sql(family):
    kind = "VARCHAR" if family == "categorical" else "DOUBLE"
    cells = " UNION ALL ".join(
        f"SELECT column_name, {'v' if kind == 'VARCHAR' else 'CASE WHEN NOT isnan(v) THEN v END'} AS v, {s == 'train'} AS is_train "
        f"FROM (SELECT COLUMNS('^L\\d+_S')::{kind} FROM (SELECT DISTINCT * FROM {table_name(family, s)})) "
        f"UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))" for s in SPLITS)
    share = ("{0}" if family == "categorical" else "sum({0}) OVER (PARTITION BY column_name ORDER BY v)") + \
        " / nullif(sum({0}) OVER (PARTITION BY column_name), 0)"
    total = "sum(gap) / 2" if family == "categorical" else "max(gap)"
    return f"""SELECT '{family}' AS family, m.column_name, m.train_missing, m.test_missing, g.distance FROM
(WITH c AS ({cells}) SELECT column_name, count(*) FILTER (is_train AND v IS NULL) / count(*) FILTER (is_train) AS train_missing,
  count(*) FILTER (NOT is_train AND v IS NULL) / count(*) FILTER (NOT is_train) AS test_missing FROM c GROUP BY 1) m
LEFT JOIN (WITH c AS ({cells}),
  k AS (SELECT column_name, v, count(*) FILTER (is_train) AS a, count(*) FILTER (NOT is_train) AS b FROM c WHERE v IS NOT NULL GROUP BY 1, 2),
  s AS (SELECT column_name, abs({share.format('a')} - {share.format('b')}) AS gap FROM k)
  SELECT column_name, {total} AS distance FROM s GROUP BY 1) g USING (column_name)"""


TRAIN_TEST_DRIFT_SQL = "\nUNION ALL\n".join(map(_drift_sql, FAMILIES))
