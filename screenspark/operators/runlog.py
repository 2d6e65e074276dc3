"""Reports over the run log: tags from paths, leaderboards, best runs and pivots.

All inputs are rows of the metrics scan (one per metrics file). Picking the
best row of a group uses ``row_number() <= 1`` windows, which Spark plans as a
group limit applied before the shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# the model kinds a variant name can mention; a later one in this list wins
MODEL_KINDS = ["svm", "logreg", "cnb", "cosine"]
BASELINE_STAGE = "stage1_grid"
# later stages that show the best baseline SVM run beside their own runs
COMPARED_STAGES = ["stage2_normalization", "stage3_fixed", "stage4_features"]
LEADERBOARD_COLUMNS = ["b_f1", "b_recall", "b_precision", "b_roc_auc", "b_wss", "hr_recall"]
PIVOT_METRICS = ["precision", "recall", "f1", "f2", "roc_auc", "wss"]


def tag_runs(scan: DataFrame) -> DataFrame:
    """Stage, variant, model, normalization, balancing, features and display name per path."""
    rel = F.regexp_replace("path", "^archive/", "")
    parts = F.split(rel, "/")
    variant = F.regexp_replace(F.try_element_at(parts, F.lit(3)), "_[0-9]{8}_[0-9]{6}$", "")
    lv = F.lower(F.col("variant"))
    tokens = F.split(lv, "_")
    model = F.lit("svm")
    for kind in MODEL_KINDS:
        model = F.when(F.array_contains(tokens, kind), F.lit(kind)).otherwise(model)
    norm = (F.when(lv.contains("stemming"), "stemming")
            .when(lv.contains("lemmatization"), "lemmatization").otherwise("none"))
    bal = (F.when(lv.contains("smote"), "smote")
           .when(lv.contains("undersample"), "undersample").otherwise("none"))
    feats = (F.when(lv.contains("criteria") & lv.contains("mesh"), "rules+tags")
             .when(lv.contains("criteria"), "rules").when(lv.contains("mesh"), "tags")
             .otherwise("text"))
    tagged = (scan.withColumn("stage", F.try_element_at(parts, F.lit(2)))
              .withColumn("variant", variant)
              .withColumn("model", model).withColumn("normalization", norm)
              .withColumn("balancing", bal).withColumn("features", feats))
    display = F.concat_ws(
        " + ", F.col("model"),
        F.when(F.col("normalization") != "none", F.col("normalization")),
        F.when(F.col("balancing") != "none", F.col("balancing")),
        F.when(F.col("features") != "text", F.col("features")))
    return tagged.withColumn("display_name", display)


def _first_per(df: DataFrame, keys: list[str], *order: Column) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def leaderboard(tagged: DataFrame, metric: str = "b_f1", top: int = 10) -> DataFrame:
    """The top runs by one metric (ties by path) with the columns where each holds the best."""
    w = Window.orderBy(F.col(metric).desc(), F.col("path").asc())
    top_rows = tagged.orderBy(F.col(metric).desc(), F.col("path").asc()).limit(top)
    ranked = top_rows.withColumn("rank", F.row_number().over(w).cast("int"))
    # the window spans the kept rows only, at most ``top`` of them
    everything = Window.partitionBy()
    best = F.filter(
        F.array(*[F.when(F.col(c) == F.max(c).over(everything), F.lit(c)) for c in LEADERBOARD_COLUMNS]),
        lambda x: x.isNotNull())
    return ranked.withColumn("best_columns", best)


def best_run_per_stage(tagged: DataFrame) -> DataFrame:
    """Best run of each stage for the balanced and the high-recall objective."""
    bal = _first_per(tagged, ["stage"], F.col("b_f1").desc(), F.col("path")).select(
        "stage", F.lit("balanced").alias("objective"), "path", "display_name",
        F.col("b_f1").alias("value"))
    hr = _first_per(tagged, ["stage"], F.col("hr_recall").desc(), F.col("hr_f1").desc(),
                    F.col("path")).select(
        "stage", F.lit("high_recall").alias("objective"), "path", "display_name",
        F.col("hr_recall").alias("value"))
    return bal.unionByName(hr)


def best_baseline_svm(tagged: DataFrame) -> DataFrame:
    base = tagged.filter((F.col("stage") == BASELINE_STAGE) & (F.col("model") == "svm"))
    return base.orderBy(F.col("b_f1").desc(), F.col("path")).limit(1)


def stage_tables(tagged: DataFrame) -> DataFrame:
    """Runs per stage, plus the best baseline SVM run as a reference row in later stages."""
    cols = ["path", "display_name", "b_f1", "b_recall", "b_precision", "b_roc_auc", "b_wss"]
    own = tagged.select(F.col("stage").alias("cohort"), *cols, F.lit(False).alias("is_reference"))
    cohorts = tagged.filter(F.col("stage").isin(COMPARED_STAGES)).select(
        F.col("stage").alias("cohort")).distinct()
    ref = best_baseline_svm(tagged).select(
        F.explode(F.array(*[F.lit(c) for c in COMPARED_STAGES])).alias("cohort"), *cols,
        F.lit(True).alias("is_reference"))
    added = ref.join(cohorts, "cohort", "left_semi")
    return own.unionByName(added)


def metric_pivot(tagged: DataFrame) -> DataFrame:
    """Balanced metrics as rows and model kinds as columns, from each kind's best run."""
    best = _first_per(tagged, ["model"], F.col("b_f1").desc(), F.col("path"))
    stacked = best.select("model", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(f"b_{m}").alias("v")) for m in PIVOT_METRICS]))
        .alias("s")).select("model", "s.metric", "s.v")
    wide = stacked.groupBy("metric").pivot("model", MODEL_KINDS).agg(F.first("v"))
    spark = tagged.sparkSession
    names = spark.createDataFrame([(m, i) for i, m in enumerate(PIVOT_METRICS)], "metric string, pos int")
    out = names.join(wide, "metric", "left")
    return out.orderBy("pos").select("metric", *[F.coalesce(F.col(k), F.lit(0.0)).alias(k)
                                                 for k in MODEL_KINDS])


def baseline_uplift(tagged: DataFrame) -> DataFrame:
    """F1 gain of each model kind's best later-stage run over its best baseline run."""
    base = _first_per(tagged.filter(F.col("stage") == BASELINE_STAGE), ["model"],
                      F.col("b_f1").desc(), F.col("path")).select(
        "model", F.col("path").alias("baseline_path"), F.col("b_f1").alias("baseline_f1"))
    best = _first_per(tagged.filter(F.col("stage") != BASELINE_STAGE), ["model"],
                      F.col("b_f1").desc(), F.col("path")).select(
        "model", F.col("path").alias("best_path"), F.col("b_f1").alias("best_f1"))
    gain = (F.col("best_f1") - F.col("baseline_f1")) * 100
    return (base.join(best, "model").withColumn("gain_points", gain)
            .select("model", "baseline_path", "best_path", "baseline_f1", "best_f1", "gain_points",
                    (F.col("gain_points") > 0).alias("helped"),
                    (F.col("gain_points") < 0).alias("hurt"),
                    (F.abs("gain_points") < 0.1).alias("flat")))


def run_thresholds(scan: DataFrame) -> DataFrame:
    """The recorded threshold of each run, from its first metrics path in path order."""
    return _first_per(scan, ["run_id"], F.col("path")).select("run_id", "threshold")
