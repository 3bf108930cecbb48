"""Splitting and resampling jobs over the labelled training parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL
from partflow.jobs.common import labels, tables
from partflow.operators import sampling as smp


def random_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each training part goes to validation with probability 0.3."""
    return smp.random_split(labels(tables(spark, tables_dir))).select(KEY, "split")


def exact_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shuffled split with exactly ceil(0.3 n) validation parts."""
    return smp.exact_split(labels(tables(spark, tables_dir))).select(KEY, "split")


def holdout_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """20% holdout, then 20% of the rest for validation."""
    return smp.holdout_split(labels(tables(spark, tables_dir))).select(KEY, "split")


def alternating_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Even positions in Id order fit encoders ('visible'), odd ones train models ('blind')."""
    return smp.alternating_split(labels(tables(spark, tables_dir)).select(KEY)).select(KEY, "position", "split")


ALTERNATING_SPLIT_SQL = """WITH p AS (SELECT DISTINCT Id FROM train_numeric)
SELECT Id, row_number() OVER (ORDER BY Id) - 1 AS position,
  CASE WHEN (row_number() OVER (ORDER BY Id) - 1) % 2 = 0 THEN 'visible' ELSE 'blind' END AS split FROM p"""


def upsample_positives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing part three times in all, copies numbered 0..2."""
    return smp.upsample_positives(labels(tables(spark, tables_dir))).select(KEY, F.col("copy").cast("int"), LABEL)


UPSAMPLE_POSITIVES_SQL = """WITH p AS (SELECT DISTINCT Id, Response FROM train_numeric)
SELECT Id, CAST(c.copy AS INT) AS copy, Response FROM p, LATERAL (SELECT * FROM range(0, 1 + 2 * Response) r(copy)) c"""


def downsample_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every failing part and a seeded tenth of the others."""
    return smp.downsample_negatives(labels(tables(spark, tables_dir))).select(KEY, LABEL)


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four folds with equal class balance."""
    return smp.stratified_folds(labels(tables(spark, tables_dir))).select(KEY, "fold", LABEL)
