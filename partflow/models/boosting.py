"""Boosted-tree failure models that save, load and score as MLlib models.

``histograms`` does the distributed training.  Two things MLlib lacks are
built here from its saved node table:

* per-round scores (a tree limit): ``leafCol`` gives each row's leaf in every
  tree; a leaf's value comes from the node table, where a leaf's index is its
  rank by node id among the tree's leaves.  The margin after round r is the
  prefix sum of ``weight * leaf value`` and the probability is
  ``1 / (1 + exp(-2 * margin))``;
* split-count importance (how often a feature is split on), which is not
  MLlib's gain-based ``featureImportances``.

The model (trees x leaves values) is the only thing that reaches the driver;
scoring stays in generated JVM code with no shuffle.
"""

from __future__ import annotations

import math
import uuid
from array import array
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.common import _py2java
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from partflow.functions.names import KEY
from partflow.models.histograms import Boosting
from partflow.operators import metrics as mt

FILL = -999999.0


@dataclass(frozen=True)
class BoostParams:
    eta: float = 0.02
    max_depth: int = 6
    min_child_weight: int = 3
    subsample: float = 0.7
    colsample: float = 0.77
    rounds: int = 100
    seed: int = 0
    max_bins: int = 32

    def with_(self, **kw) -> "BoostParams":
        return replace(self, **kw)

    def as_record(self) -> dict:
        return asdict(self)


def assemble(df: DataFrame, features: list[str], *, label: str | None = "Response", key: str = "Id",
             fill: float = FILL, keep: list[str] = ()) -> DataFrame:
    """``key, label, features`` (a vector), NULL features filled; key and label never among features."""
    feats = [c for c in features if c not in (key, label)]
    filled = df.select(key, *keep, *([F.col(label).cast("double").alias("label")] if label else []),
                       *[F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c) for c in feats])
    va = VectorAssembler(inputCols=feats, outputCol="features")
    cols = [key, *keep] + (["label"] if label else []) + ["features"]
    return va.transform(filled).select(*cols)


def training_partitions(rows: int, most_rows: int = 200_000) -> int:
    """Tasks for training on ``rows`` rows: 9 for a hundred thousand, 26 for a million, at most ``most_rows`` rows each.

    Every task sends histograms of all features for each level of each tree, so their
    number grows more slowly than the rows.
    """
    return max(1, math.ceil(math.sqrt(rows / 1500)), math.ceil(rows / most_rows))


def sized(df: DataFrame, key: str = KEY) -> DataFrame:
    """Cached training input, dealt by a hash of the key and sorted, in ``training_partitions`` tasks.

    MLlib draws its row samples per partition, so the same seed gives the same
    trees only if the rows lie in the same partitions and order.  Both follow from
    the rows alone here, not from the cluster or its shuffle settings.
    """
    partitions = training_partitions(df.select(key).count())
    return df.repartition(partitions, key).sortWithinPartitions(key).cache()


def classifier(grown: Boosting, rounds: int | None = None, start: float = 0.0) -> GBTClassificationModel:
    """The first ``rounds`` trees, or all, as an MLlib model; ``start`` is added to the first tree's leaves."""
    context = grown.spark.sparkContext
    jvm, gateway = context._jvm, context._gateway
    ml, variance = jvm.org.apache.spark.ml, jvm.org.apache.spark.mllib.tree.impurity.VarianceCalculator
    columns, trees = len(grown.cuts), grown.trees[:rounds]
    parts = gateway.new_array(ml.regression.DecisionTreeRegressionModel, len(trees))
    weights = gateway.new_array(jvm.double, len(trees))
    for i, tree in enumerate(trees):
        values = [v + start for v in tree.value] if i == 0 else tree.value
        sums = _py2java(context, [array("d", (n, n * v, n * v * v)) for n, v in zip(tree.rows, values, strict=True)])
        nodes = [None] * len(values)
        # children have higher numbers than their parent
        for n in reversed(range(len(nodes))):
            stats = variance(sums[n], int(tree.rows[n]))
            if tree.column[n] < 0:
                nodes[n] = ml.tree.LeafNode(values[n], 0.0, stats)
            else:
                split = ml.tree.ContinuousSplit(tree.column[n], float(grown.cuts[tree.column[n]][tree.cut[n]]))
                left, right = (nodes[c] for c in tree.children[n])
                nodes[n] = ml.tree.InternalNode(values[n], 0.0, tree.gain[n], left, right, split, stats)
        parts[i] = ml.regression.DecisionTreeRegressionModel(f"dtr_{uuid.uuid4().hex[:12]}", nodes[0], columns)
        # MLlib takes 1 / (1 + exp(-2 * margin)) as the probability
        weights[i] = grown.weight(i) / (2 if grown.newton else 1)
    made = ml.classification.GBTClassificationModel(f"gbtc_{uuid.uuid4().hex[:12]}", parts, weights, columns, 2)
    return GBTClassificationModel(made).setLeafCol("_leaf")


def class_prior(train: DataFrame) -> float:
    """Share of positive labels: recorded with the model (the first tree absorbs it)."""
    return train.agg(F.avg("label")).first()[0]


def fit(train: DataFrame, p: BoostParams) -> GBTClassificationModel:
    grown = Boosting(train.select("label", "features"), p).grow(p.rounds)
    grown.release()
    return classifier(grown)


def fit_many(train: DataFrame, params: list[BoostParams], parallelism: int | None = None) -> list[GBTClassificationModel]:
    """Fits several models on the same cached input as concurrent Spark jobs."""
    # Each fit is a chain of small jobs; Spark runs jobs from several threads side by side.
    workers = parallelism or train.sparkSession.sparkContext.defaultParallelism
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        return list(pool.map(lambda q: fit(train, q), params))


def save(model: GBTClassificationModel, path: str) -> str:
    model.write().overwrite().save(path)
    return path


def load(path: str) -> GBTClassificationModel:
    return GBTClassificationModel.load(path)


def node_table(spark: SparkSession, model_path: str, features: list[str], weights: list[float]) -> DataFrame:
    """Every node of every tree: ids, split feature and value, children, leaf value, tree weight."""
    raw = spark.read.parquet(f"{model_path}/data").select(F.col("treeID").alias("tree"), F.col("nodeData.*"))
    names = F.array(*[F.lit(f) for f in features])
    w = F.array(*[F.lit(float(x)) for x in weights])
    leaf = F.col("leftChild") == -1
    return raw.select(
        "tree", F.col("id").alias("node_id"), leaf.alias("is_leaf"),
        F.when(~leaf, F.element_at(names, F.col("split.featureIndex") + 1)).alias("feature"),
        F.when(~leaf, F.col("split.leftCategoriesOrThreshold")[0]).alias("split_value"),
        F.when(~leaf, F.col("leftChild")).alias("left_child"), F.when(~leaf, F.col("rightChild")).alias("right_child"),
        F.when(leaf, F.col("prediction")).alias("leaf_value"), F.element_at(w, F.col("tree") + 1).alias("tree_weight"))


def leaf_value_arrays(nodes: DataFrame) -> list[list[float]]:
    """Per tree, ``weight * value`` of its leaves in leaf-index order (the model, not the data)."""
    leaves = nodes.where("is_leaf").select("tree", "node_id", (F.col("leaf_value") * F.col("tree_weight")).alias("v"))
    per = leaves.groupBy("tree").agg(F.sort_array(F.collect_list(F.struct("node_id", "v"))).alias("l"))
    rows = per.select("tree", F.transform("l", lambda x: x["v"]).alias("v")).collect()
    out = [None] * len(rows)
    for r in rows:
        out[r["tree"]] = list(r["v"])
    return out


def round_margins(scored: DataFrame, values: list[list[float]], leaf_col: str = "_leaf") -> Column:
    """Array of margins after each round (prefix sums over trees)."""
    table = F.array(*[F.array(*[F.lit(float(v)) for v in tree]) for tree in values])
    leaves = vector_to_array(F.col(leaf_col))
    contrib = F.transform(leaves, lambda l, t: F.element_at(F.element_at(table, t + 1), l.cast("int") + 1))
    start = F.array().cast("array<double>")
    return F.aggregate(contrib, start, lambda acc, x: F.concat(
        acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0.0)) + x)))


def probability(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0) * margin))


@dataclass
class FittedModel:
    model: GBTClassificationModel
    path: str
    features: list[str]
    prior: float
    nodes: DataFrame
    values: list[list[float]]

    def score(self, vec: DataFrame, keep: list[str] = ()) -> DataFrame:
        """Full-model failure probability (MLlib's own transform)."""
        out = self.model.transform(vec)
        return out.select(*vec.columns, vector_to_array("probability")[1].alias("probability")).drop("features")

    def margins(self, vec: DataFrame) -> DataFrame:
        """Adds ``_margins``: the margin after every round."""
        out = self.model.transform(vec)
        return out.select(*[c for c in vec.columns if c != "features"], round_margins(out, self.values).alias("_margins"))

    def score_limit(self, vec: DataFrame, limit: int) -> DataFrame:
        m = self.margins(vec)
        return m.select(*[c for c in m.columns if c != "_margins"],
                        probability(F.element_at("_margins", F.lit(limit))).alias("probability"))


def fit_and_save(train: DataFrame, features: list[str], p: BoostParams, path: str) -> FittedModel:
    """Fits, saves, reloads from storage and reads the node table of the reloaded model."""
    model = fit(train, p)
    return attach(train.sparkSession, model, features, path, class_prior(train))


def attach(spark: SparkSession, model: GBTClassificationModel, features: list[str], path: str, prior: float) -> FittedModel:
    return reload(spark, features, save(model, path), prior)


def reload(spark: SparkSession, features: list[str], path: str, prior: float) -> FittedModel:
    """A saved model with its node table."""
    reloaded = load(path)
    nodes = node_table(spark, path, features, list(reloaded.treeWeights))
    return FittedModel(reloaded, path, features, prior, nodes, leaf_value_arrays(nodes))


def split_counts(nodes: DataFrame) -> DataFrame:
    """``feature, splits, fscore``: internal nodes per feature and their share of all splits."""
    c = nodes.where(~F.col("is_leaf")).groupBy("feature").agg(F.count(F.lit(1)).alias("splits"))
    tot = c.agg(F.sum("splits").alias("_t"))
    return c.join(F.broadcast(tot), F.lit(True)).select("feature", "splits", (F.col("splits") / F.col("_t")).alias("fscore"))


def per_round_long(margins: DataFrame, by: list[str] = (), label: str = "label") -> DataFrame:
    """``(round, *by, label, score)`` rows from a per-round margin array."""
    return margins.select(*by, label, F.posexplode("_margins").alias("round", "_m")).select(
        F.col("round").cast("int"), *by, label, F.col("_m").alias("score"))


def best_mcc_by_round(margins: DataFrame, by: list[str] = (), label: str = "label") -> DataFrame:
    """Best MCC over thresholds for every round (and group).  MCC depends only on the
    order of scores, so margins stand in for probabilities."""
    long = per_round_long(margins, list(by), label)
    curve = mt.mcc_curve(long, label=label, by=["round", *by])
    return mt.best_threshold(curve, by=["round", *by])


def stop_round(history: list[tuple[int, float]], patience: int = 10) -> tuple[int, int]:
    """``(best_round, last_round)``: stop at the first round ``patience`` past the best so far.

    ``history`` is (round, metric) in round order; ties keep the earliest best.
    """
    best_r, best_v, last = None, None, None
    for r, v in history:
        last = r
        if best_v is None or v > best_v:
            best_r, best_v = r, v
        if r - best_r >= patience:
            break
    return best_r, last
