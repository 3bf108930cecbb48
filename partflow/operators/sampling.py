"""Splits, folds and resampling keyed by repeatable draws.

Every draw is :func:`partflow.functions.draws.uniform` of a seed and the Id,
so an assignment never depends on partitioning, row order or task retries.
Exact-size splits and folds need positions in a shuffled order; those come
from the bucketed order plan, not from a single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partflow.functions.draws import uniform
from partflow.plans.ordering import with_positions


def random_split(df: DataFrame, fraction: float = 0.3, seed: int = 7, key: str = "Id") -> DataFrame:
    """'val' when the part's draw is at most ``fraction``, else 'train'."""
    u = uniform(seed, key)
    return df.withColumn("split", F.when(u <= fraction, F.lit("val")).otherwise(F.lit("train")))


def exact_split(df: DataFrame, fraction: float = 0.3, seed: int = 7, key: str = "Id") -> DataFrame:
    """Exactly ``ceil(n * fraction)`` parts in 'val': the first ones in ``(u, Id)`` order."""
    n = df.count()
    k = -(-int(round(n * fraction * 1e9)) // int(1e9))
    ranked = with_positions(df.withColumn("_u", uniform(seed, key)), ["_u", key], key=key)
    split = F.when(F.col("_position") < k, F.lit("val")).otherwise(F.lit("train"))
    return ranked.select(*df.columns, split.alias("split"))


def holdout_split(df: DataFrame, holdout: float = 0.2, val: float = 0.2, seed: int = 7, key: str = "Id") -> DataFrame:
    """'holdout' with probability ``holdout``; of the rest, 'val' with probability ``val``."""
    u1, u2 = uniform(seed, key), uniform(seed + 1, key)
    split = F.when(u1 < holdout, F.lit("holdout")).when(u2 < val, F.lit("val")).otherwise(F.lit("train"))
    return df.withColumn("split", split)


def alternating_split(df: DataFrame, key: str = "Id") -> DataFrame:
    """'visible' at even 0-based positions in key order, 'blind' at odd ones."""
    ranked = with_positions(df, [key], key=key)
    split = F.when(F.col("_position") % 2 == 0, F.lit("visible")).otherwise(F.lit("blind"))
    return ranked.select(*df.columns, F.col("_position").alias("position"), split.alias("split"))


def upsample_positives(df: DataFrame, k: int = 2, label: str = "Response") -> DataFrame:
    """Adds ``k`` copies of every positive row; ``copy`` numbers them from 0."""
    return df.select("*", F.explode(F.sequence(F.lit(0), F.lit(k) * F.col(label))).alias("copy"))


def downsample_negatives(df: DataFrame, keep: float = 0.1, seed: int = 7, key: str = "Id",
                         label: str = "Response") -> DataFrame:
    """All positives, and negatives whose draw is below ``keep``."""
    return df.where((F.col(label) == 1) | (uniform(seed, key) < keep))


def stratified_folds(df: DataFrame, k: int = 4, seed: int = 7, key: str = "Id", label: str = "Response") -> DataFrame:
    """Fold = position within the class in ``(u, Id)`` order, modulo ``k``."""
    ranked = with_positions(df.withColumn("_u", uniform(seed, key)), ["_u", key], key=key, partition_by=[label])
    return ranked.select(*df.columns, (F.col("_position") % k).cast("int").alias("fold"))
