"""Metric jobs over scored training parts.

They take the stand-in score of :func:`partflow.jobs.common.scored_parts`, so
their results are exact functions of the part table; any model's scores can be
passed to the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from partflow.functions.names import KEY, LABEL
from partflow.jobs.common import scored_parts, tables
from partflow.operators import metrics as mt
from partflow.operators.sampling import alternating_split
from partflow.session import work_dir
from partflow.sources.parts import distinct_parts

GRID = [0.01 + i * 0.98 / 49 for i in range(50)]
RATE_GRID = [(5 + k) / 100 for k in range(36)]
FIXED = [0.08, 0.09, 0.1, 0.2, 0.3, 0.4]
ASSUMED_RATE = 0.0058

_SCORED_SQL = """s AS (SELECT Id, Response AS label, ((Id % 1000) + 600 * Response) / 1600.0 AS score
  FROM (SELECT DISTINCT Id, Response FROM train_numeric))"""
_MCC_SQL = """CASE WHEN (tp + fp) * (tp + fn) * (tn + fp) * (tn + fn) = 0 THEN 0.0 ELSE
  (tp * tn - fp * fn) / sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn)) END"""


def _scored(spark, tables_dir):
    return scored_parts(tables(spark, tables_dir))


def mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matthews correlation of the decision ``score > 0.5``."""
    s = _scored(spark, tables_dir)
    return mt.confusion(s, (F.col("score") > 0.5).cast("int"))


MCC_SQL = f"""WITH {_SCORED_SQL},
c AS (SELECT count(*) FILTER (WHERE score > 0.5 AND label = 1) AS tp, count(*) FILTER (WHERE score <= 0.5 AND label = 0) AS tn,
             count(*) FILTER (WHERE score > 0.5 AND label = 0) AS fp, count(*) FILTER (WHERE score <= 0.5 AND label = 1) AS fn FROM s),
d AS (SELECT tp, tn, fp, fn, tp::DOUBLE AS a, tn::DOUBLE AS b, fp::DOUBLE AS c2, fn::DOUBLE AS e FROM c)
SELECT tp, tn, fp, fn, CASE WHEN (a + c2) * (a + e) * (b + c2) * (b + e) = 0 THEN 0.0
  ELSE (a * b - c2 * e) / sqrt((a + c2) * (a + e) * (b + c2) * (b + e)) END AS mcc FROM d"""


def mcc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts and MCC at every distinct score."""
    return mt.mcc_curve(_scored(spark, tables_dir)).drop("positive_rate")


_CURVE_SQL = f"""{_SCORED_SQL},
k AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY score),
r AS (SELECT score, sum(pos) OVER w AS fn, sum(neg) OVER w AS tn, (SELECT sum(pos) FROM k) AS P, (SELECT sum(neg) FROM k) AS N
      FROM k WINDOW w AS (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT score AS threshold, CAST(P - fn AS BIGINT) AS tp, CAST(tn AS BIGINT) AS tn, CAST(N - tn AS BIGINT) AS fp,
             CAST(fn AS BIGINT) AS fn FROM r),
curve AS (SELECT *, {_MCC_SQL.replace('tp', 'tp::DOUBLE').replace('tn', 'tn::DOUBLE').replace('fp', 'fp::DOUBLE').replace('fn', 'fn::DOUBLE')} AS mcc,
          (tp + fp) / (tp + fp + tn + fn) AS positive_rate FROM q)"""

MCC_CURVE_SQL = f"WITH {_CURVE_SQL} SELECT threshold, tp, tn, fp, fn, mcc FROM curve"


def best_mcc_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct score with the best MCC (highest on ties) and its flagged share."""
    return mt.best_threshold(mt.mcc_curve(_scored(spark, tables_dir)))


BEST_MCC_THRESHOLD_SQL = f"""WITH {_CURVE_SQL}
SELECT threshold, mcc, positive_rate FROM curve ORDER BY mcc DESC, threshold DESC LIMIT 1"""


def grid_mcc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MCC at 50 evenly spaced thresholds and the best of them (lowest index on ties)."""
    c = mt.flagged_counts(_scored(spark, tables_dir), GRID)
    m = c.select("i", "threshold", mt.mcc_value(F.col("tp"), F.col("tn"), F.col("fp"), F.col("fn")).alias("mcc"))
    best = m.agg(F.max(F.struct("mcc", (-F.col("i")).alias("ni"))).alias("_b")).select((-F.col("_b.ni")).alias("_bi"))
    return m.join(F.broadcast(best), F.lit(True)).select("i", "threshold", "mcc", (F.col("i") == F.col("_bi")).alias("is_best"))


GRID_MCC_SQL = f"""WITH {_SCORED_SQL},
g AS (SELECT CAST(i AS INT) AS i, 0.01 + i * 0.98 / 49 AS threshold FROM range(0, 50) r(i)),
c AS (SELECT g.i, g.threshold,
        count(*) FILTER (WHERE s.score > g.threshold AND s.label = 1)::DOUBLE AS tp,
        count(*) FILTER (WHERE s.score <= g.threshold AND s.label <> 1)::DOUBLE AS tn,
        count(*) FILTER (WHERE s.score > g.threshold AND s.label <> 1)::DOUBLE AS fp,
        count(*) FILTER (WHERE s.score <= g.threshold AND s.label = 1)::DOUBLE AS fn
      FROM g, s GROUP BY g.i, g.threshold),
m AS (SELECT i, threshold, {_MCC_SQL} AS mcc FROM c)
SELECT i, threshold, mcc, i = (SELECT i FROM m ORDER BY mcc DESC, i LIMIT 1) AS is_best FROM m"""


def apply_thresholds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0/1 decisions at each fixed threshold, one row per part and threshold."""
    s = _scored(spark, tables_dir)
    t = F.explode(F.array(*[F.lit(x) for x in FIXED])).alias("threshold")
    return s.select(KEY, "score", t).select(KEY, "threshold", (F.col("score") > F.col("threshold")).cast("int").alias("prediction"))


APPLY_THRESHOLDS_SQL = f"""WITH {_SCORED_SQL}
SELECT Id, t AS threshold, CAST(score > t AS INT) AS prediction
FROM s, (SELECT unnest([0.08, 0.09, 0.1, 0.2, 0.3, 0.4]::DOUBLE[]) AS t)"""


def choose_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of the best-MCC thresholds on the 'visible' (train) and 'blind' (validation) parts."""
    s = alternating_split(_scored(spark, tables_dir))
    b = mt.best_threshold(mt.mcc_curve(s, by=["split"]), by=["split"])
    r = b.agg(F.max(F.when(F.col("split") == "visible", F.col("threshold"))).alias("train_threshold"),
              F.max(F.when(F.col("split") == "blind", F.col("threshold"))).alias("val_threshold"))
    return r.select("*", ((F.col("train_threshold") + F.col("val_threshold")) / 2).alias("threshold"))


def positive_rate_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of parts flagged at thresholds 0.05..0.40 in steps of 0.01."""
    c = mt.flagged_counts(_scored(spark, tables_dir), RATE_GRID)
    n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
    return c.select(F.col("i").alias("k"), "threshold", ((F.col("tp") + F.col("fp")) / n).alias("rate"))


POSITIVE_RATE_CURVE_SQL = f"""WITH {_SCORED_SQL},
g AS (SELECT CAST(k AS INT) AS k, (5 + k) / 100 AS threshold FROM range(0, 36) r(k))
SELECT g.k, g.threshold, count(*) FILTER (WHERE s.score > g.threshold) / count(*) AS rate FROM g, s GROUP BY g.k, g.threshold"""


def threshold_for_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct score whose flagged share is closest to the assumed failure rate."""
    return mt.threshold_for_rate(_scored(spark, tables_dir), ASSUMED_RATE)


THRESHOLD_FOR_RATE_SQL = f"""WITH {_SCORED_SQL},
k AS (SELECT score, count(*) AS n FROM s GROUP BY score),
r AS (SELECT score AS threshold, ((SELECT count(*) FROM s) - sum(n) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
             / (SELECT count(*) FROM s) AS rate FROM k)
SELECT threshold, rate FROM r ORDER BY abs(rate - 0.0058), threshold DESC LIMIT 1"""


def holdout_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout MCC and flagged share at the best thresholds of train, validation and holdout parts."""
    s = _scored(spark, tables_dir)
    split = F.when(F.col(KEY) % 5 == 0, "holdout").when(F.col(KEY) % 5 == 1, "val").otherwise("train")
    s = s.withColumn("source", split)
    best = mt.best_threshold(mt.mcc_curve(s, by=["source"]), by=["source"]).select("source", "threshold")
    # Three thresholds reach the driver; the holdout rows are scored against them in Spark.
    cuts = {r["source"]: r["threshold"] for r in best.collect()}
    hold = s.where(F.col("source") == "holdout")
    frames = []
    for src in ("train", "val", "holdout"):
        if src not in cuts:
            continue
        t = cuts[src]
        c = mt.confusion(hold, (F.col("score") > F.lit(t)).cast("int"))
        frames.append(c.select(F.lit(src).alias("source"), F.lit(t).alias("threshold"), "mcc",
                               ((F.col("tp") + F.col("fp")) / (F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn"))).alias("positive_rate")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the scores (ties count one half)."""
    return mt.roc_auc(_scored(spark, tables_dir))


ROC_AUC_SQL = f"""WITH {_SCORED_SQL},
k AS (SELECT score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY score),
r AS (SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM k)
SELECT CASE WHEN sum(pos) * sum(neg) = 0 THEN NULL ELSE sum(pos * below + 0.5 * pos * neg) / (sum(pos)::DOUBLE * sum(neg)) END AS auc FROM r"""


def write_predictions(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Stand-in probabilities for all parts, written as test probabilities, test decisions and
    labelled training predictions, all keyed by Id."""
    t = tables(spark, tables_dir)
    parts = distinct_parts(t.stacked("numeric", columns=[], label=True))
    p = (F.col(KEY) % 1000) / 1000.0
    scored = parts.select(KEY, "is_train", p.alias("probability"), (p > threshold).cast("int").alias("prediction"), LABEL)
    out = work_dir(spark, "predictions")
    test = scored.where(~F.col("is_train"))
    test.select(KEY, F.col("probability").alias(LABEL)).write.option("header", True).csv(f"{out}/test_probability")
    test.select(KEY, F.col("prediction").alias(LABEL)).write.option("header", True).csv(f"{out}/test_decision")
    scored.where("is_train").select(KEY, F.col("probability").alias("Prediction"), LABEL).write.option(
        "header", True).csv(f"{out}/train_prediction")
    return scored.select(KEY, "probability", "prediction", LABEL)


WRITE_PREDICTIONS_SQL = """WITH p AS (SELECT DISTINCT Id, Response FROM train_numeric UNION ALL SELECT DISTINCT Id, NULL FROM test_numeric)
SELECT Id, (Id % 1000) / 1000.0 AS probability, CAST((Id % 1000) / 1000.0 > 0.5 AS INT) AS prediction, Response FROM p"""

def _best_by_group_sql(source: str, group: str) -> str:
    """Best-MCC threshold per group of ``source`` (columns group, score, label); highest on ties."""
    return f"""k AS (SELECT {group} AS grp, score, count(*) FILTER (WHERE label = 1) AS pos,
                    count(*) FILTER (WHERE label <> 1) AS neg FROM {source} GROUP BY ALL),
r AS (SELECT grp, score, sum(pos) OVER w AS fn, sum(neg) OVER w AS tn, sum(pos) OVER (PARTITION BY grp) AS P,
             sum(neg) OVER (PARTITION BY grp) AS N FROM k
      WINDOW w AS (PARTITION BY grp ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
q AS (SELECT grp, score, (P - fn)::DOUBLE AS tp, tn::DOUBLE AS tn, (N - tn)::DOUBLE AS fp, fn::DOUBLE AS fn FROM r),
m AS (SELECT grp, score, {_MCC_SQL} AS mcc FROM q),
b AS (SELECT grp, score AS t FROM (SELECT *, row_number() OVER (PARTITION BY grp ORDER BY mcc DESC, score DESC) AS o FROM m)
      WHERE o = 1)"""


CHOOSE_THRESHOLD_SQL = f"""WITH {_SCORED_SQL},
a AS (SELECT *, CASE WHEN (row_number() OVER (ORDER BY Id) - 1) % 2 = 0 THEN 'visible' ELSE 'blind' END AS split FROM s),
{_best_by_group_sql('a', 'split')}
SELECT (SELECT t FROM b WHERE grp = 'visible') AS train_threshold, (SELECT t FROM b WHERE grp = 'blind') AS val_threshold,
  ((SELECT t FROM b WHERE grp = 'visible') + (SELECT t FROM b WHERE grp = 'blind')) / 2 AS threshold"""

HOLDOUT_REPORT_SQL = f"""WITH {_SCORED_SQL},
a AS (SELECT *, CASE WHEN Id % 5 = 0 THEN 'holdout' WHEN Id % 5 = 1 THEN 'val' ELSE 'train' END AS source FROM s),
{_best_by_group_sql('a', 'source')},
h AS (SELECT b.grp AS source, b.t AS threshold,
        count(*) FILTER (WHERE a.score > b.t AND a.label = 1)::DOUBLE AS tp, count(*) FILTER (WHERE a.score <= b.t AND a.label <> 1)::DOUBLE AS tn,
        count(*) FILTER (WHERE a.score > b.t AND a.label <> 1)::DOUBLE AS fp, count(*) FILTER (WHERE a.score <= b.t AND a.label = 1)::DOUBLE AS fn
      FROM b, a WHERE a.source = 'holdout' GROUP BY b.grp, b.t)
SELECT source, threshold, {_MCC_SQL} AS mcc, (tp + fp) / (tp + tn + fp + fn) AS positive_rate FROM h"""
