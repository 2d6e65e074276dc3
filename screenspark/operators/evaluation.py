"""Evaluation of scored records: confusion counts, curves, thresholds, work saved.

Every function takes a table of scored rows and the names of its grouping,
label, score and decision columns, so one job evaluates any number of runs,
folds or topics at once. Curves are built from *score points*: one row per
(group, distinct score) with the positives and negatives at that score and
the running counts above it. The points come from one pre-aggregation and one
bucketed running sum (see ``functions.ordering``), never a per-group sort of
all rows in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenspark.functions.metrics import fbeta, ratio
from screenspark.functions.ordering import ranked, running_totals

TARGET_RECALL = 0.95


def confusion_counts(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                     label: str = "true_label", decision: str = "predicted_label") -> DataFrame:
    """tp, fp, tn, fn, precision, recall, f1 and f2 per group."""
    y, d = F.col(label), F.col(decision)
    out = df.groupBy(*group_cols).agg(
        F.count_if(y & d).alias("tp"),
        F.count_if(~y & d).alias("fp"),
        F.count_if(~y & ~d).alias("tn"),
        F.count_if(y & ~d).alias("fn"),
    )
    return add_rates(out)


def add_rates(df: DataFrame, tp="tp", fp="fp", fn="fn") -> DataFrame:
    return (df.withColumn("precision", ratio(F.col(tp), F.col(tp) + F.col(fp)))
              .withColumn("recall", ratio(F.col(tp), F.col(tp) + F.col(fn)))
              .withColumn("f1", fbeta("precision", "recall", 1.0))
              .withColumn("f2", fbeta("precision", "recall", 2.0)))


def class_report(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                 label: str = "true_label", decision: str = "predicted_label") -> DataFrame:
    """Per-class precision, recall, f1, support, plus accuracy, macro and weighted rows."""
    g = list(group_cols)
    c = confusion_counts(df, g, label, decision)
    per_class = []
    for name, tp, fp, fn in (("0", "tn", "fn", "fp"), ("1", "tp", "fp", "fn")):
        p = ratio(F.col(tp), F.col(tp) + F.col(fp))
        r = ratio(F.col(tp), F.col(tp) + F.col(fn))
        per_class.append(c.select(
            *g, F.lit(name).alias("label"), p.alias("precision"), r.alias("recall"),
            fbeta(p, r, 1.0).alias("f1"), (F.col(tp) + F.col(fn)).alias("support")))
    classes = per_class[0].unionByName(per_class[1])
    summary = classes.groupBy(*g).agg(
        F.avg("precision").alias("m_p"), F.avg("recall").alias("m_r"), F.avg("f1").alias("m_f1"),
        F.sum(F.col("precision") * F.col("support")).alias("w_p"),
        F.sum(F.col("recall") * F.col("support")).alias("w_r"),
        F.sum(F.col("f1") * F.col("support")).alias("w_f1"),
        F.sum("support").alias("n"))
    macro = summary.select(*g, F.lit("macro avg").alias("label"), F.col("m_p").alias("precision"),
                           F.col("m_r").alias("recall"), F.col("m_f1").alias("f1"),
                           F.col("n").alias("support"))
    weighted = summary.select(
        *g, F.lit("weighted avg").alias("label"), ratio("w_p", "n").alias("precision"),
        ratio("w_r", "n").alias("recall"), ratio("w_f1", "n").alias("f1"),
        F.col("n").alias("support"))
    accuracy = c.select(
        *g, F.lit("accuracy").alias("label"), F.lit(None).cast("double").alias("precision"),
        F.lit(None).cast("double").alias("recall"),
        ratio(F.col("tp") + F.col("tn"), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("f1"),
        (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("support"))
    return classes.unionByName(macro).unionByName(weighted).unionByName(accuracy)


def score_points(df: DataFrame, group_cols: Sequence[str] = ("run_id",),
                 label: str = "true_label", score: str = "probability") -> DataFrame:
    """One row per (group, distinct score): threshold, pos and neg at it, running
    tp and fp at score >= threshold, and the group totals P, Q (negatives), rows."""
    g = list(group_cols)
    per_score = df.groupBy(*g, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label)).alias("pos"),
        F.count_if(~F.col(label)).alias("neg"))
    cum = running_totals(per_score, g, "threshold", ["pos", "neg"], descending=True)
    totals = per_score.groupBy(*g).agg(F.sum("pos").alias("P"), F.sum("neg").alias("Q"))
    return (cum.join(totals, g, "inner")
               .withColumnRenamed("cum_pos", "tp").withColumnRenamed("cum_neg", "fp")
               .withColumn("rows", F.col("P") + F.col("Q")))


def pr_points(points: DataFrame) -> DataFrame:
    """Add precision, recall, f1 and the no-skill rate to score points."""
    return (points.withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
                  .withColumn("recall", ratio("tp", "P"))
                  .withColumn("f1", fbeta("precision", "recall", 1.0))
                  .withColumn("no_skill", ratio("P", "rows")))


def roc_curve(points: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    g = list(group_cols)
    curve = points.select(*g, "threshold", ratio("fp", "Q").alias("fpr"), ratio("tp", "P").alias("tpr"))
    start = points.select(*g).distinct().select(
        *g, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"),
        F.lit(0.0).alias("tpr"))
    return curve.unionByName(start)


def curve_areas(points: DataFrame, group_cols: Sequence[str] = ("run_id",)) -> DataFrame:
    """ROC AUC, average precision and trapezoidal PR AUC from score points.

    Each point's predecessor on the curve is the same running count minus the
    point's own rows, so the areas need no lag over an ordered window.
    """
    g = list(group_cols)
    prev_tp = F.col("tp") - F.col("pos")
    prev_fp = F.col("fp") - F.col("neg")
    prec = ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    prev_prec = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    d_recall = ratio("pos", "P")
    roc_piece = F.col("neg") * (F.col("tp") + prev_tp) / 2.0
    out = points.groupBy(*g).agg(
        F.first("P").alias("P"), F.first("Q").alias("Q"),
        F.sum(roc_piece).alias("roc_sum"),
        F.sum(d_recall * prec).alias("average_precision"),
        F.sum(d_recall * (prec + prev_prec) / 2.0).alias("pr_auc"))
    return out.select(
        *g,
        F.when((F.col("P") > 0) & (F.col("Q") > 0),
               F.col("roc_sum") / (F.col("P") * F.col("Q"))).alias("roc_auc"),
        "average_precision", "pr_auc")


def _f1_order() -> Column:
    """f1 by one division of whole numbers, so that equal values compare as equal."""
    return 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("P"))


def _distance_order(target: float) -> Column:
    """Distance of recall from the target times positives, in whole millionths."""
    return F.abs(F.col("tp") * 1_000_000 - F.col("P") * round(target * 1_000_000))


def threshold_highest(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    """Largest threshold whose recall reaches the target (none without positives)."""
    g = list(group_cols)
    best = F.max_by(F.struct("threshold", "tp", "fp", "precision", "recall", "f1"), "threshold")
    return (pr.filter((F.col("P") > 0) & (F.col("recall") >= target))
              .groupBy(*g).agg(best.alias("b")).select(*g, "b.*"))


def threshold_best_f1(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    """Highest f1 among thresholds reaching the target; lowest threshold on ties."""
    g = list(group_cols)
    best = F.max_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(_f1_order(), -F.col("threshold")))
    return (pr.filter((F.col("P") > 0) & (F.col("recall") >= target))
              .groupBy(*g).agg(best.alias("b")).select(*g, "b.*"))


def threshold_plateau(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    """Lowest threshold among those with the smallest recall still >= target."""
    g = list(group_cols)
    best = F.min_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct("recall", "threshold"))
    return (pr.filter((F.col("P") > 0) & (F.col("recall") >= target))
              .groupBy(*g).agg(best.alias("b")).select(*g, "b.*"))


def threshold_nearest(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    """Threshold with recall nearest the target (possibly below); lowest on ties."""
    g = list(group_cols)
    best = F.min_by(F.struct("threshold", "precision", "recall", "f1"),
                    F.struct(_distance_order(target), F.col("threshold")))
    return pr.groupBy(*g).agg(best.alias("b")).select(*g, "b.*")


def operating_points(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    g = list(group_cols)
    fields = F.struct("threshold", "precision", "recall", "f1")
    best_f1 = pr.groupBy(*g).agg(
        F.max_by(fields, F.struct(_f1_order(), -F.col("threshold"))).alias("b")
    ).select(*g, F.lit("best_f1").alias("point"), "b.*")
    best_f1_r = pr.filter(F.col("recall") >= target).groupBy(*g).agg(
        F.max_by(fields, F.struct(_f1_order(), -F.col("threshold"))).alias("b")
    ).select(*g, F.lit("best_f1_recall95").alias("point"), "b.*")
    nearest = pr.groupBy(*g).agg(
        F.min_by(fields, F.struct(_distance_order(target), F.col("threshold"))).alias("b")
    ).select(*g, F.lit("nearest_recall95").alias("point"), "b.*")
    return best_f1.unionByName(best_f1_r).unionByName(nearest)


def wss_best(pr: DataFrame, group_cols=("run_id",), target: float = TARGET_RECALL) -> DataFrame:
    """max over thresholds with recall >= target of (tn + fn)/N - (1 - recall),
    floored at 0 (threshold null when the floor wins)."""
    g = list(group_cols)
    wss = (F.col("rows") - F.col("tp") - F.col("fp")) / F.col("rows") - (1.0 - F.col("recall"))
    cand = pr.withColumn("w", F.when(F.col("recall") >= target, wss))
    # w times rows and positives, which a group's thresholds have in common
    whole = F.when(F.col("recall") >= target, (F.col("rows") - F.col("tp") - F.col("fp")) * F.col("P")
                   - (F.col("P") - F.col("tp")) * F.col("rows"))
    best = cand.groupBy(*g).agg(
        F.max_by(F.struct("w", "threshold"), F.struct(whole, -F.col("threshold"))).alias("b"),
        F.max("w").alias("wmax"))
    return best.select(
        *g,
        F.when(F.col("wmax") > 0, F.col("wmax")).otherwise(F.lit(0.0)).alias("wss"),
        F.when(F.col("wmax") > 0, F.col("b.threshold")).alias("threshold"))


def threshold_sweep(df: DataFrame, group_cols=("run_id",), label="true_label",
                    score="probability", steps: int = 100) -> DataFrame:
    """Counts and rates at the fixed thresholds i/(steps-1), i = 0..steps-1.

    Each row is counted once, at the largest step i with i/(steps-1) <= score;
    a running sum over the steps of each group (a fixed number of rows per
    group) gives the counts at every step.
    """
    g = list(group_cols)
    m = steps - 1
    s = F.col(score)
    i0 = F.floor(s * m).cast("int")
    step = (F.when((i0 + 1) / F.lit(float(m)) <= s, i0 + 1)
             .when(i0 / F.lit(float(m)) > s, i0 - 1).otherwise(i0))
    step = F.least(F.greatest(step, F.lit(-1)), F.lit(m))
    per_step = df.groupBy(*g, step.alias("i")).agg(
        F.count_if(F.col(label)).alias("pos"), F.count_if(~F.col(label)).alias("neg"))
    totals = per_step.groupBy(*g).agg(F.sum("pos").alias("P"))
    grid = totals.select(*g, "P", F.explode(F.sequence(F.lit(0), F.lit(m))).alias("i"))
    filled = grid.join(per_step, [*g, "i"], "left").fillna(0, ["pos", "neg"])
    # each group has exactly `steps` rows here, so this window is bounded
    down = Window.partitionBy(*g).orderBy(F.col("i").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    counts = filled.select(*g, "i", "P", F.sum("pos").over(down).alias("tp"),
                           F.sum("neg").over(down).alias("fp"))
    out = (counts.withColumn("threshold", F.col("i") / F.lit(float(m)))
                 .withColumn("precision", ratio(F.col("tp"), F.col("tp") + F.col("fp")))
                 .withColumn("recall", ratio("tp", "P"))
                 .withColumn("f1", fbeta("precision", "recall", 1.0))
                 .withColumn("f2", fbeta("precision", "recall", 2.0)))
    return out.select(*g, "i", "threshold", F.col("tp").cast("long").alias("tp"),
                      F.col("fp").cast("long").alias("fp"), "precision", "recall", "f1", "f2")


def rank_rows(df: DataFrame, group_cols=("run_id",), label="true_label",
              score="probability", tie="record_id") -> DataFrame:
    """Rank rows by score descending, ties by record id; adds rank and the
    running count of positives cum_pos."""
    return ranked(df.withColumn("pos", F.col(label).cast("int")), list(group_cols), score,
                  tie, descending=True, rank_col="rank", extra_sums=["pos"])


def group_sizes(df: DataFrame, group_cols=("run_id",), label="true_label") -> DataFrame:
    return df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("N"),
                                       F.count_if(F.col(label)).alias("P"))


def wss_by_rank(ranks: DataFrame, sizes: DataFrame, group_cols=("run_id",),
                target: float = TARGET_RECALL) -> DataFrame:
    """1 - r/N - (1 - target), r the rank of positive number ceil(P * target)."""
    g = list(group_cols)
    need = sizes.filter(F.col("P") > 0).withColumn(
        "positives_needed", F.ceil(F.col("P") * target).cast("long"))
    hit = ranks.filter(F.col("pos") == 1).join(need, g, "inner").filter(
        F.col("cum_pos") == F.col("positives_needed"))
    return hit.select(*g, "positives_needed", F.col("rank").cast("long").alias("rank"),
                      (1.0 - F.col("rank") / F.col("N") - (1.0 - target)).alias("wss"))


def screening_cutoff(ranks: DataFrame, sizes: DataFrame, group_cols=("run_id",),
                     score="probability", target: float = TARGET_RECALL) -> DataFrame:
    """Smallest depth r whose positives reach target x P, with score and precision there."""
    g = list(group_cols)
    reach = ranks.join(sizes.filter(F.col("P") > 0), g, "inner").filter(
        F.col("cum_pos") >= F.col("P") * target)
    first = reach.groupBy(*g).agg(
        F.min_by(F.struct("rank", score, "cum_pos", "N"), "rank").alias("b"))
    return first.select(
        *g, F.col("b.rank").cast("long").alias("rows_to_read"), F.col(f"b.{score}").alias("score"),
        (F.col("b.cum_pos") / F.col("b.rank")).alias("precision"),
        (F.col("b.rank") / F.col("b.N")).alias("share_read"))


def metrics_at_k(ranks: DataFrame, sizes: DataFrame, group_cols=("run_id",)) -> DataFrame:
    """Precision, recall, f1 of reading the top k rows for k 50, 100, 200, 20% and 30%."""
    g = list(group_cols)
    ks = sizes.select(*g, "N", "P", F.explode(F.array(
        F.struct(F.lit("k50").alias("k_label"), F.lit(50).cast("long").alias("k")),
        F.struct(F.lit("k100").alias("k_label"), F.lit(100).cast("long").alias("k")),
        F.struct(F.lit("k200").alias("k_label"), F.lit(200).cast("long").alias("k")),
        F.struct(F.lit("p20").alias("k_label"), F.floor(F.col("N") * 0.2).cast("long").alias("k")),
        F.struct(F.lit("p30").alias("k_label"), F.floor(F.col("N") * 0.3).cast("long").alias("k")),
    )).alias("kk")).select(*g, "N", "P", "kk.*").filter((F.col("k") > 0) & (F.col("k") <= F.col("N")))
    at = ranks.select(*g, "rank", "cum_pos")
    joined = ks.join(at, [*(ks[c] == at[c] for c in g), ks["k"] == at["rank"]], "inner")
    out = joined.select(*[ks[c] for c in g], "k_label", "k", F.col("cum_pos").cast("long").alias("hits"),
                        F.col("P"))
    out = (out.withColumn("precision", F.col("hits") / F.col("k"))
              .withColumn("recall", ratio("hits", "P"))
              .withColumn("f1", fbeta("precision", "recall", 1.0)))
    return out.drop("P")


def cascade_rerank(first: DataFrame, second: DataFrame, top_share: float = 0.3) -> DataFrame:
    """Reorder the top floor(top_share x N) rows of the first ranking by the second score.

    first and second hold (record_id, probability[, true_label]) for one run each;
    only records scored by both take part.
    """
    both = first.select("record_id", F.col("probability").alias("first_score"), "true_label").join(
        second.select("record_id", F.col("probability").alias("second_score")), "record_id", "inner")
    r1 = ranked(both, [], "first_score", "record_id", rank_col="first_rank")
    n = both.count()
    n_top = int(n * top_share)
    top = r1.filter(F.col("first_rank") <= n_top)
    top = ranked(top, [], "second_score", "first_rank", rank_col="new_rank")
    rest = r1.filter(F.col("first_rank") > n_top).withColumn("new_rank", F.col("first_rank"))
    out = top.unionByName(rest)
    return out.select("record_id", F.col("new_rank").cast("long"), F.col("first_rank").cast("long"),
                      "first_score", "second_score", "true_label")
