"""Threshold metrics over any ``(label, score)`` table.

A positive decision is always ``score > threshold``.  Curves cut only at
distinct scores, so tied scores never fall on both sides of a cut.  Running
counts over the sorted distinct scores come from the bucketed order plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partflow.plans.ordering import ordered_scan


def mcc_value(tp: Column, tn: Column, fp: Column, fn: Column) -> Column:
    """Matthews correlation in double precision; 0 when the denominator is 0."""
    tp, tn, fp, fn = (c.cast("double") for c in (tp, tn, fp, fn))
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    return F.when(den == 0, F.lit(0.0)).otherwise((tp * tn - fp * fn) / den)


def confusion(df: DataFrame, decision: Column, label: str = "label", by: list[str] = ()) -> DataFrame:
    """``tp, tn, fp, fn`` and ``mcc`` of 0/1 decisions, overall or per group."""
    y = F.col(label) == 1
    d = decision == 1
    g = df.groupBy(*by) if by else df.groupBy()
    agg = g.agg(F.count_if(d & y).alias("tp"), F.count_if(~d & ~y).alias("tn"),
                F.count_if(d & ~y).alias("fp"), F.count_if(~d & y).alias("fn"))
    return agg.select("*", mcc_value(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")).alias("mcc"))


def score_counts(scored: DataFrame, score: str = "score", label: str = "label", by: list[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score (map-side combined)."""
    return scored.groupBy(*by, score).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                          F.count_if(F.col(label) != 1).alias("_neg"))


def _totals(counts: DataFrame, by: list[str]) -> DataFrame:
    g = counts.groupBy(*by) if by else counts.groupBy()
    return g.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))


def _with_totals(counts: DataFrame, by: list[str]) -> DataFrame:
    tot = _totals(counts, by)
    if by:
        # One row per group; groups are splits or folds, so the table is small.
        return counts.join(F.broadcast(tot), list(by))
    return counts.join(F.broadcast(tot.withColumn("_one", F.lit(1))), F.lit(True)).drop("_one")


def mcc_curve(scored: DataFrame, score: str = "score", label: str = "label", by: list[str] = ()) -> DataFrame:
    """Confusion counts and MCC at every distinct score used as a threshold."""
    c = score_counts(scored, score, label, list(by))
    run = ordered_scan(c, [score], partition_by=list(by), sums=["_pos", "_neg"])
    run = _with_totals(run, list(by))
    fn, tn = F.col("_cum__pos"), F.col("_cum__neg")
    tp, fp = F.col("_P") - fn, F.col("_N") - tn
    return run.select(*by, F.col(score).alias("threshold"), tp.alias("tp"), tn.alias("tn"), fp.alias("fp"),
                      fn.alias("fn"), mcc_value(tp, tn, fp, fn).alias("mcc"),
                      ((tp + fp) / (F.col("_P") + F.col("_N"))).alias("positive_rate"))


def best_threshold(curve: DataFrame, by: list[str] = ()) -> DataFrame:
    """Largest MCC and its threshold; the highest threshold wins ties."""
    g = curve.groupBy(*by) if by else curve.groupBy()
    b = g.agg(F.max(F.struct("mcc", "threshold", "positive_rate")).alias("_b"))
    return b.select(*by, F.col("_b.threshold").alias("threshold"), F.col("_b.mcc").alias("mcc"),
                    F.col("_b.positive_rate").alias("positive_rate"))


def flagged_counts(scored: DataFrame, thresholds: list[float], score: str = "score", label: str = "label") -> DataFrame:
    """Per threshold index ``i``: positives and negatives with ``score > thresholds[i]``.

    Each row counts how many thresholds lie below its score (a compare per
    threshold, no row expansion); a small table of those counts then gives
    every threshold's confusion counts.
    """
    grid = F.array(*[F.lit(float(t)) for t in thresholds])
    below = F.size(F.filter(grid, lambda t: t < F.col(score)))
    c = scored.groupBy(below.alias("_b")).agg(F.count_if(F.col(label) == 1).alias("_pos"),
                                               F.count_if(F.col(label) != 1).alias("_neg"))
    idx = F.explode(F.sequence(F.lit(0), F.lit(len(thresholds) - 1))).alias("i")
    tot = c.agg(F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    upto = F.when(F.col("_b") > 0, F.sequence(F.lit(0), F.col("_b") - 1)).otherwise(F.array().cast("array<int>"))
    per = c.select("_b", "_pos", "_neg", F.explode(upto).alias("i"))
    hits = per.groupBy("i").agg(F.sum("_pos").alias("tp"), F.sum("_neg").alias("fp"))
    ii = tot.select("_P", "_N", idx)
    j = ii.join(hits, "i", "left")
    tp, fp = F.coalesce("tp", F.lit(0)), F.coalesce("fp", F.lit(0))
    return j.select(F.col("i").cast("int"), F.element_at(grid, F.col("i") + 1).alias("threshold"),
                    tp.alias("tp"), (F.col("_N") - fp).alias("tn"), fp.alias("fp"), (F.col("_P") - tp).alias("fn"))


def roc_auc(scored: DataFrame, score: str = "score", label: str = "label", by: list[str] = ()) -> DataFrame:
    """P(random positive scores above random negative), ties counting one half."""
    c = score_counts(scored, score, label, list(by))
    run = ordered_scan(c, [score], partition_by=list(by), sums=["_neg"])
    below = F.col("_cum__neg") - F.col("_neg")
    part = F.col("_pos").cast("double") * below + 0.5 * F.col("_pos") * F.col("_neg")
    g = run.groupBy(*by) if by else run.groupBy()
    agg = g.agg(F.sum(part).alias("_s"), F.sum("_pos").alias("_P"), F.sum("_neg").alias("_N"))
    den = F.col("_P").cast("double") * F.col("_N")
    return agg.select(*by, F.when(den > 0, F.col("_s") / den).alias("auc"))


def threshold_for_rate(scored: DataFrame, rate: float, score: str = "score") -> DataFrame:
    """The distinct score whose flagged share is closest to ``rate`` (higher on ties)."""
    c = scored.groupBy(score).agg(F.count(F.lit(1)).alias("_k"))
    run = ordered_scan(c, [score], sums=["_k"])
    tot = c.agg(F.sum("_k").alias("_n"))
    j = run.join(F.broadcast(tot), F.lit(True))
    r = (F.col("_n") - F.col("_cum__k")) / F.col("_n")
    best = j.select(F.col(score).alias("threshold"), r.alias("rate")).agg(
        F.min(F.struct(F.abs(F.col("rate") - F.lit(rate)).alias("d"), (-F.col("threshold")).alias("nt"),
                       "threshold", "rate")).alias("_b"))
    return best.select(F.col("_b.threshold").alias("threshold"), F.col("_b.rate").alias("rate"))
