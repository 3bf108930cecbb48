"""End-to-end flows: from the raw part tables to decisions, importances and run records.

Each flow writes its intermediate stages under a run folder; a stage already
written (its ``_SUCCESS`` marker exists) is read back instead of recomputed, so
a restarted flow resumes from the last written stage.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from partflow.functions.names import KEY, LABEL, base_feature, parse, station_columns
from partflow.jobs.common import numeric_ids, tables
from partflow.jobs.models import fold_histories, summarise_folds
from partflow.jobs.runs import record_run
from partflow.models import boosting as bt
from partflow.models.growing import fit_settled
from partflow.operators import categorical as cat
from partflow.operators import encoding as enc
from partflow.operators import metrics as mt
from partflow.operators import selection as sel
from partflow.operators.features import family_features, gap_features, part_feature_names, part_features
from partflow.operators.joins import add_columns
from partflow.operators.neighbours import FILE_EDGE, id_gaps, previous_value_diff
from partflow.operators.sampling import alternating_split, downsample_negatives, holdout_split, random_split, stratified_folds, upsample_positives
from partflow.operators.selection import runs as importance_runs
from partflow.session import checkpoint_root, work_dir
from partflow.sources import io
from partflow.sources.parts import FAMILIES, PartTables, distinct_parts, table_path
from partflow.jobs.storage import shard_evenly_plan
from partflow.jobs.assemble import gap_feature_table, start_times


def stage(spark: SparkSession, run_dir: str, name: str, build, partition_by: str | None = None) -> DataFrame:
    """Reads ``run_dir/name`` if it was written completely, otherwise builds and writes it."""
    path = f"{run_dir}/{name}"
    if not io.exists(spark, f"{path}/table/_SUCCESS"):
        df = build()
        spark.createDataFrame([(df.schema.json(),)], "s string").coalesce(1).write.mode("overwrite").text(f"{path}/schema")
        w = df.write.mode("overwrite")
        (w.partitionBy(partition_by) if partition_by else w).parquet(f"{path}/table")
    # The stored schema keeps partition columns typed (Parquet folders only hold text).
    schema = T.StructType.fromJson(json.loads(spark.read.text(f"{path}/schema").first()[0]))
    return spark.read.schema(schema).parquet(f"{path}/table")


def _features_of(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in (KEY, LABEL, "is_train", "split", "fold", "label")]


def encoded_part_features(t: PartTables, wanted: list[str] | None = None) -> DataFrame:
    """All parts with raw and derived features, or those ``wanted``; categories as codes fitted over train and test."""
    columns = [c for c in t.columns("categorical", "test") if wanted is None or c in wanted]
    if not columns:
        return part_features(t, wanted=wanted)
    codes = cat.label_encode_all(distinct_parts(t.stacked("categorical", None if wanted is None else columns)).drop("is_train"), columns)
    # some parts have no category row
    return part_features(t, wanted=wanted).drop(*columns).join(codes, KEY, "left").fillna(0, columns)


def _most_important(spark: SparkSession, tables_dir: str, available: list[str], k: int) -> list[str]:
    """The ``k`` features with the highest mean importance over the saved runs that are available."""
    ranked = sel.rank_features(sel.mean_importance(importance_runs(spark.read.parquet(table_path(tables_dir, "importance_runs")))))
    known = set(available)
    return [r["feature"] for r in ranked.orderBy("position").select("feature").collect() if r["feature"] in known][:k]


def run_folder(spark: SparkSession, tables_dir: str, flow: str, **settings) -> str:
    """The folder of a flow over these input files with these settings: the same for a restart, new for new input."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
        [table_path(tables_dir, f"{kind}_{family}") for kind in ("train", "test") for family in FAMILIES])
    state = files.select(F.concat_ws("|", "path", "length", F.col("modificationTime").cast("double")).alias("f")).agg(
        F.sha2(F.concat_ws("\n", F.sort_array(F.collect_list("f")), F.lit(json.dumps(settings, sort_keys=True))), 256)).first()[0]
    return f"{checkpoint_root(spark)}/partflow/{flow}/{state[:32]}"


def train_and_predict(spark: SparkSession, tables_dir: str, run_dir: str | None = None, patience: int = 10,
                      val_fraction: float = 0.3, seed: int = 7, most_rounds: int = 1000, p: bt.BoostParams = bt.BoostParams()) -> DataFrame:
    """Raw tables to test decisions: features, split, early-stopped boosted trees, MCC threshold.

    Every whole stage leaves a marker in the run folder.  A restart with the same input
    files and settings goes on after the last of them.
    """
    t = tables(spark, tables_dir)
    run_dir = run_dir or run_folder(spark, tables_dir, "train_and_predict", patience=patience, val_fraction=val_fraction,
                                    seed=seed, most_rounds=most_rounds, model=p.as_record())
    feats_df = stage(spark, run_dir, "features", lambda: encoded_part_features(t), partition_by="is_train")
    features = _features_of(feats_df)
    split = stage(spark, run_dir, "split", lambda: random_split(
        feats_df.where("is_train").select(KEY), val_fraction, seed))
    train_rows = feats_df.where("is_train").join(split, KEY)
    vec = bt.sized(bt.assemble(train_rows, features, keep=["split"]))
    fm, best_round, history = fit_settled(vec, features, p, f"{run_dir}/model", patience, most_rounds)
    limit = best_round + 1
    scored = fm.score_limit(vec, limit)
    curve = mt.mcc_curve(scored.select("split", "label", F.col("probability").alias("score")), by=["split"])
    th = {r["split"]: r for r in mt.best_threshold(curve, by=["split"]).collect()}
    threshold = (th["train"]["threshold"] + th["val"]["threshold"]) / 2
    importance = stage(spark, run_dir, "importance", lambda: bt.split_counts(fm.nodes.where(F.col("tree") < limit)))
    if not io.read_note(spark, f"{run_dir}/recorded"):
        record_run(spark, f"{run_dir}/runs", "train_and_predict", importance, p, best_round=best_round, best_mcc=th["val"]["mcc"],
                   best_threshold=threshold, val_fraction=val_fraction, early_stop_rounds=patience, model_file=fm.path,
                   train_threshold=th["train"]["threshold"], val_threshold=th["val"]["threshold"], train_mcc=th["train"]["mcc"])
        io.write_note(spark, {"rounds": len(history)}, f"{run_dir}/recorded")
    test = bt.assemble(feats_df.where(~F.col("is_train")), features, label=None)
    out = fm.score_limit(test, limit)
    return out.select(KEY, "probability", (F.col("probability") > F.lit(threshold)).cast("int").alias("prediction"))


def _numeric_and_dates(t: PartTables) -> DataFrame:
    """Training parts: numeric columns plus date-derived and completeness features (train tables only)."""
    frames = []
    for fam in ("date", "numeric", "categorical"):
        f = family_features(t, fam, raw=(fam == "numeric"), derived=True, train_only=True)
        frames.append(f.drop("is_train"))
    return add_columns(frames[1], frames[0], frames[2])


def target_encoded_model(spark: SparkSession, tables_dir: str, rounds: int = 69,
                         thresholds=(0.08, 0.09, 0.1, 0.2, 0.3, 0.4)) -> DataFrame:
    """Compact flow: start time, id gaps, leave-one-out category encoding on alternate parts, boosted trees."""
    t = tables(spark, tables_dir)
    gaps = gap_feature_table(spark, tables_dir)
    gaps = gaps.select(KEY, "is_train", "StartTime", "id_diff_file", "id_diff_file_reverse", "id_diff_time", "id_diff_time_reverse")
    num = distinct_parts(t.stacked("numeric", label=True)).drop("is_train")
    cats = distinct_parts(t.stacked("categorical")).drop("is_train")
    base = add_columns(gaps, num, cats)
    ccols = t.columns("categorical", "test")
    alt = alternating_split(base.where("is_train").select(KEY)).select(KEY, "split")
    # stored once, as the encoder and the model read it several times
    out_dir = work_dir(spark, "target_encoded_model")
    base.join(alt, KEY, "left").write.parquet(f"{out_dir}/parts")
    base = spark.read.parquet(f"{out_dir}/parts")
    te = cat.target_encode_all(base, ccols, fit=F.col("split") == "visible",
                               apply=(F.col("split") == "blind") | ~F.col("is_train"))
    model_rows = base.where((F.col("split") == "blind") | ~F.col("is_train")).drop(*ccols).join(te, KEY, "left")
    features = [c for c in model_rows.columns if c not in (KEY, LABEL, "is_train", "split")]
    train = bt.sized(bt.assemble(model_rows.where("is_train"), features))
    p = bt.BoostParams(eta=0.021, max_depth=7, rounds=rounds)
    fm = bt.attach(spark, bt.fit(train, p), features, f"{out_dir}/model", bt.class_prior(train))
    fm.score(train).select(KEY, F.col("probability").alias("Prediction"), F.col("label").cast("int").alias(LABEL)).write.option(
        "header", True).csv(f"{out_dir}/train_scores")
    test = bt.assemble(model_rows.where(~F.col("is_train")), features, label=None)
    scored = fm.score(test).cache()
    for th in thresholds:
        scored.select(KEY, (F.col("probability") > th).cast("int").alias(LABEL)).write.option("header", True).csv(
            f"{out_dir}/decisions_{th}")
    ths = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("threshold")
    return scored.select(KEY, ths, "probability").select(
        KEY, "threshold", "probability", (F.col("probability") > F.col("threshold")).cast("int").alias("prediction"))


def cv_auc_gap_model(spark: SparkSession, tables_dir: str, k: int = 4, rounds: int = 10, patience: int = 1) -> DataFrame:
    """Cross-validated ROC AUC per boosting round of a small model on start time and the four id gaps."""
    g = gap_feature_table(spark, tables_dir).where("is_train")
    features = ["StartTime", "id_diff_file", "id_diff_file_reverse", "id_diff_time", "id_diff_time_reverse"]
    folds = stratified_folds(g.select(KEY, LABEL, *features), k=k)
    vec = bt.sized(bt.assemble(folds, features, keep=["fold"]))
    p = bt.BoostParams(eta=0.1, max_depth=4, subsample=0.7, colsample=0.7, rounds=rounds, min_child_weight=1)
    s = summarise_folds(fold_histories(spark, vec, features, p, k, "auc")).cache()
    hist = [(r["round"], r["test_mean"]) for r in s.orderBy("round").collect()]
    _, last = bt.stop_round(hist, patience)
    return s.where(F.col("round") <= last).select(
        (F.col("round") + 1).cast("int").alias("round"), F.col("train_mean").alias("train_auc_mean"),
        F.col("train_std").alias("train_auc_std"), F.col("test_mean").alias("test_auc_mean"),
        F.col("test_std").alias("test_auc_std"))


def holdout_training_run(spark: SparkSession, tables_dir: str, k: int = 50, patience: int = 10, most_rounds: int = 200) -> DataFrame:
    """Top-50 features, 64/16/20 split, positives tripled in training, holdout MCC at three thresholds."""
    t = tables(spark, tables_dir)
    chosen = _most_important(spark, tables_dir, part_feature_names(t), k)
    out_dir = work_dir(spark, "holdout_training_run")
    # stored once, as the splits, the model and the scores read them
    encoded_part_features(t, chosen).where("is_train").select(KEY, LABEL, *chosen).write.parquet(f"{out_dir}/features")
    rows = holdout_split(spark.read.parquet(f"{out_dir}/features"))
    rows.select(KEY, "split").write.partitionBy("split").parquet(f"{out_dir}/splits")
    train = upsample_positives(rows.where(F.col("split") == "train")).drop("copy")
    p = bt.BoostParams(eta=0.023)
    vec = bt.sized(bt.assemble(train.unionByName(rows.where(F.col("split") == "val")), chosen, keep=["split"]))
    vec_all = bt.assemble(rows, chosen, keep=["split"]).cache()
    fm, best_round, _ = fit_settled(vec, chosen, p, f"{out_dir}/model", patience, most_rounds)
    limit = best_round + 1
    scored = fm.score_limit(vec_all, limit).select("split", "label", F.col("probability").alias("score")).cache()
    best = {r["split"]: r["threshold"] for r in mt.best_threshold(mt.mcc_curve(scored, by=["split"]), by=["split"]).collect()}
    hold = scored.where(F.col("split") == "holdout")
    frames = []
    for src in ("train", "val", "holdout"):
        c = mt.confusion(hold, (F.col("score") > F.lit(best[src])).cast("int"))
        n = F.col("tp") + F.col("tn") + F.col("fp") + F.col("fn")
        frames.append(c.select(F.lit(src).alias("threshold_source"), F.lit(best[src]).alias("threshold"), "mcc",
                               ((F.col("tp") + F.col("fp")) / n).alias("positive_rate")))
    result = frames[0].unionByName(frames[1]).unionByName(frames[2])
    record_run(spark, f"{out_dir}/runs", "holdout_training_run", bt.split_counts(fm.nodes.where(F.col("tree") < limit)), p,
               best_round=best_round, best_threshold=best["val"], features=",".join(chosen), early_stop_rounds=patience)
    return result


def resampled_scoring_run(spark: SparkSession, tables_dir: str, k: int = 50, patience: int = 10, most_rounds: int = 200,
                          keep: float = 0.1, seed: int = 7, p: bt.BoostParams = bt.BoostParams(eta=0.023)) -> DataFrame:
    """Test decisions of a model that trains with target-encoded values on all failures and a tenth of the other parts.

    A fifth of the labelled parts teaches only the encodings, which are stored as a table and
    then applied to all other parts.  Dropping negatives shifts the training scores, so the
    threshold comes from validation parts, which keep their true share of failures.
    """
    t = tables(spark, tables_dir)
    out_dir = work_dir(spark, "resampled_scoring_run")
    chosen = _most_important(spark, tables_dir, part_feature_names(t), k)
    categories = [c for c in t.columns("categorical", "test") if c.startswith("L1_S24_")]
    timed = ["start_date", "start_date_id_diff", "start_date_id_diff_reverse", "L3_S30_start_date"]
    sources = [F.col(c).alias(f"{c}_source") for c in timed] + [F.nullif(F.col(c), F.lit(0)).alias(f"{c}_source") for c in categories]
    every = encoded_part_features(t, [*chosen, *timed, *categories]).join(numeric_ids(t).select(KEY), KEY, "left_semi")
    role = F.when(F.col("is_train"), F.when(F.col("split") == "holdout", "encode").otherwise(F.col("split"))).otherwise("test")
    holdout_split(every, seed=seed).select(KEY, LABEL, role.alias("split"), *chosen, *sources).write.parquet(f"{out_dir}/features")
    parts = spark.read.parquet(f"{out_dir}/features")
    encoded = [f"{c}_source" for c in timed + categories]
    cat.learn_targets(parts.where("split = 'encode'"), encoded).write.parquet(f"{out_dir}/encoder")
    others = parts.where("split <> 'encode'")
    codes = cat.apply_targets(others, encoded, spark.read.parquet(f"{out_dir}/encoder"))
    model_parts = others.drop(*encoded).join(codes, KEY)
    features = [*chosen, *(f"{c}_te" for c in encoded)]
    train = downsample_negatives(model_parts.where("split = 'train'"), keep, seed + 2)
    labelled = train.unionByName(model_parts.where("split = 'val'"))
    parts.where("split = 'encode'").select(KEY, LABEL, "split").unionByName(labelled.select(KEY, LABEL, "split")).write.partitionBy(
        "split").parquet(f"{out_dir}/splits")
    vec = bt.sized(bt.assemble(labelled, features, keep=["split"]))
    fm, best_round, _ = fit_settled(vec, features, p, f"{out_dir}/model", patience, most_rounds)
    limit = best_round + 1
    fm.score_limit(vec.where("split = 'val'"), limit).select(KEY, "label", F.col("probability").alias("score")).write.parquet(
        f"{out_dir}/validation_scores")
    vec.unpersist()
    best = mt.best_threshold(mt.mcc_curve(spark.read.parquet(f"{out_dir}/validation_scores"))).first()
    used = bt.split_counts(fm.nodes.where(F.col("tree") < limit))
    record_run(spark, f"{out_dir}/runs", "resampled_scoring_run", used, p, best_round=best_round, best_mcc=best["mcc"],
               best_threshold=best["threshold"], features=",".join(features), early_stop_rounds=patience, model_file=fm.path)
    test = bt.assemble(model_parts.where("split = 'test'"), features, label=None)
    fm.score_limit(test, limit).select(KEY, "probability").write.parquet(f"{out_dir}/probabilities")
    scored = spark.read.parquet(f"{out_dir}/probabilities").select(KEY, "probability", F.lit(best["threshold"]).alias("threshold"))
    decided = scored.withColumn("prediction", (F.col("probability") > F.col("threshold")).cast("int"))
    decided.select(KEY, "prediction").write.parquet(f"{out_dir}/decisions")
    return decided


def shard_window_importance(spark: SparkSession, tables_dir: str, width: int = 6, step: int = 3, n: int = 24,
                            rounds: int = bt.BoostParams.rounds, parallelism: int | None = None) -> DataFrame:
    """Split-count importance of models trained on overlapping windows of consecutive shards."""
    t = tables(spark, tables_dir)
    df = _numeric_and_dates(t)
    features = _features_of(df)
    sharded = shard_evenly_plan(df, n)
    vec = bt.assemble(sharded, features, keep=["shard"]).cache()
    starts = list(range(0, n - width + 1, step))
    windows = [bt.sized(vec.where(F.col("shard").between(s, s + width - 1))) for s in starts]
    p = bt.BoostParams(rounds=rounds)
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=parallelism or spark.sparkContext.defaultParallelism) as pool:
        models = list(pool.map(lambda d: bt.fit(d, p), windows))
    out_dir = work_dir(spark, "shard_window_importance")
    frames = []
    for s, model in zip(starts, models):
        fm = bt.attach(spark, model, features, f"{out_dir}/w{s}/model", 0.0)
        frames.append(bt.split_counts(fm.nodes).select(F.lit(s).alias("window_start"), F.lit(width).alias("window_width"),
                                                        "feature", "fscore"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def staged_feature_tables(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """Overall train and test feature tables: compacted dates with ranks, gaps and start-date
    differences, encoded categories, deduplicated numerics, joined, filled with -19, written."""
    from partflow.jobs.profiles import compact_station_dates, drop_duplicate_columns
    t = tables(spark, tables_dir)
    run_dir = run_dir or work_dir(spark, "staged_feature_tables")
    dates = compact_station_dates(spark, tables_dir)
    ranks = family_features(t, "date", raw=False).select(KEY, *[c for c in family_features(t, "date", raw=False).columns
                                                                if c.endswith("_rank")])
    gaps = gap_features(t.stacked("date"), t.columns("date"), ["start_date", "end_date"])
    spans = dates.select(KEY, F.coalesce(F.array_min(F.array(*[F.col(c) for c in dates.columns if c.endswith("_start_date")])),
                                         F.lit(-9.0)).alias("_s"))
    sdd = previous_value_diff(spans, "_s", [KEY], first=-12345.0).select(KEY, F.col("_s_diff").cast("long").alias("start_date_diff"))
    ccols = t.columns("categorical", "test")
    cats = cat.label_encode_all(distinct_parts(t.stacked("categorical")).drop("is_train"), ccols)
    dup = {r["column_name"] for r in drop_duplicate_columns(spark, tables_dir).collect()}
    ncols = [c for c in t.columns("numeric", "test") if c not in dup]
    num = distinct_parts(t.stacked("numeric", columns=ncols, label=True)).drop("is_train")
    # Some parts have no date row, so the part list comes from all families.
    parts = reduce(DataFrame.unionByName, [t.stacked(f, columns=[]) for f in FAMILIES]).distinct()
    joined = parts.join(dates.drop("is_train"), KEY, "left").join(ranks, KEY, "left").join(gaps, KEY, "left").join(sdd, KEY, "left").join(num, KEY, "left").join(cats, KEY, "left")
    fill_cols = [c for c in joined.columns if c not in (KEY, "is_train", LABEL)]
    filled = enc.fill_sentinel(joined, enc.SENTINELS["assembled"], fill_cols)
    return stage(spark, run_dir, "overall", lambda: filled, partition_by="is_train")


def select_features(spark: SparkSession, tables_dir: str, list_name: str = "hand_picked") -> DataFrame:
    """Training parts with the listed raw columns that exist, always with Id and Response, in schema order.

    Only the families that hold a listed column are scanned, and only those columns.
    """
    t = tables(spark, tables_dir)
    wanted = {r["feature"] for r in sel.list_lines(spark.read.parquet(table_path(tables_dir, "feature_lists")),
                                                   list_name).select("feature").distinct().collect()}
    df = distinct_parts(t.raw("numeric", "train").select(KEY, *[c for c in t.columns("numeric", "train") if c in wanted], LABEL))
    for fam in ("date", "categorical"):
        cols = [c for c in t.columns(fam, "train") if c in wanted]
        if cols:
            df = df.join(distinct_parts(t.raw(fam, "train").select(KEY, *cols)), KEY, "left")
    order = [KEY] + [c for fam in ("date", "numeric", "categorical") for c in t.columns(fam, "train") if c in wanted] + [LABEL]
    return df.select(*order)


def preview_derived(spark: SparkSession, tables_dir: str, n: int = 10000, derived_only: bool = True) -> DataFrame:
    """The first n training parts by Id with their derived columns (or all columns), for inspection.

    The last of these Ids is found first, so only the wide rows that are shown meet in one task.
    """
    t = tables(spark, tables_dir)
    ids = reduce(DataFrame.unionByName, [t.raw(f, "train").select(KEY) for f in FAMILIES]).distinct()
    last = ids.orderBy(KEY).limit(n).agg(F.max(KEY)).first()[0]
    df = part_features(t, raw=not derived_only).where("is_train").where(F.col(KEY) <= F.lit(last))
    return df.orderBy(KEY).limit(n)
