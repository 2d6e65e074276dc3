"""Evaluation of every stored run: metrics, curves, thresholds, work saved, ranks.

Each function reads the predictions table under ``data_dir`` and evaluates all
runs in one job. The ``*_SQL`` constants state the same results in plain SQL
over tables registered under their own names; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.operators import evaluation as ev
from screenspark.plans.common import labelled_predictions, load_predictions, load_records, scored_predictions

TARGET = ev.TARGET_RECALL


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts, precision, recall, F1 and F2 of each run's stored decisions."""
    c = ev.confusion_counts(labelled_predictions(spark, data_dir))
    return c.select("run_id", "tp", "fp", "tn", "fn", "precision", "recall", "f1", "f2")


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with accuracy and averages, per run."""
    return ev.class_report(labelled_predictions(spark, data_dir)).select(
        "run_id", "label", "precision", "recall", "f1", "support")


def _points(spark, data_dir):
    return ev.score_points(scored_predictions(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each run at every distinct score, plus the (0, 0) start."""
    return ev.roc_curve(_points(spark, data_dir)).select("run_id", "threshold", "fpr", "tpr")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points of each run at every distinct score."""
    pr = ev.pr_points(_points(spark, data_dir))
    return pr.select("run_id", "threshold", "tp", "fp", "precision", "recall", "f1", "no_skill")


def curve_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC, average precision and trapezoidal PR AUC per run, from exact curves."""
    return ev.curve_areas(_points(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best-F1 point, best F1 with recall >= 0.95, and the point nearest recall 0.95."""
    return ev.operating_points(ev.pr_points(_points(spark, data_dir))).select(
        "run_id", "point", "threshold", "precision", "recall", "f1")


def threshold_highest(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Highest threshold whose recall still reaches the target."""
    return ev.threshold_highest(ev.pr_points(_points(spark, data_dir)), target=target).select(
        "run_id", "threshold", "tp", "fp", "precision", "recall", "f1")


def threshold_best_f1(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Best-F1 threshold among those reaching the target recall."""
    return ev.threshold_best_f1(ev.pr_points(_points(spark, data_dir)), target=target)


def threshold_plateau(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Lowest threshold with the smallest recall at or above the target."""
    return ev.threshold_plateau(ev.pr_points(_points(spark, data_dir)), target=target)


def threshold_nearest(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Threshold whose recall is nearest the target, even below it."""
    return ev.threshold_nearest(ev.pr_points(_points(spark, data_dir)), target=target)


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and rates of each run at the 100 thresholds i/99."""
    return ev.threshold_sweep(scored_predictions(spark, data_dir))


def wss_at_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Work saved at the stored decisions: (tn + fn)/rows - 0.05, whatever the recall."""
    c = ev.confusion_counts(labelled_predictions(spark, data_dir))
    n = F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")
    return c.select("run_id", ((F.col("tn") + F.col("fn")) / n - 0.05).alias("wss"), "recall")


def wss_best(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Best work saved over thresholds reaching the target recall, floored at 0."""
    return ev.wss_best(ev.pr_points(_points(spark, data_dir)), target=target)


def _ranks(df):
    return ev.rank_rows(df), ev.group_sizes(df)


def wss_by_rank(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Work saved by ranking: 1 - r/N - (1 - target) at the needed positive's rank."""
    ranks, sizes = _ranks(scored_predictions(spark, data_dir))
    return ev.wss_by_rank(ranks, sizes, target=target)


def screening_cutoff(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Rows to read in ranked order to reach 95% recall, with score and precision there."""
    ranks, sizes = _ranks(scored_predictions(spark, data_dir))
    return ev.screening_cutoff(ranks, sizes, target=target)


def metrics_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 of reading each run's top k rows."""
    ranks, sizes = _ranks(scored_predictions(spark, data_dir))
    return ev.metrics_at_k(ranks, sizes).select(
        "run_id", "k_label", "k", "hits", "precision", "recall", "f1")


def run_evaluation(spark: SparkSession, data_dir: str, target: float = TARGET) -> DataFrame:
    """Every run in one job: counts, metrics, areas, threshold, work saved, reading depth."""
    scored = scored_predictions(spark, data_dir).cache()
    conf = ev.confusion_counts(scored).select("run_id", "precision", "recall", "f1")
    points = ev.pr_points(ev.score_points(scored)).cache()
    areas = ev.curve_areas(points).select("run_id", "roc_auc", "average_precision")
    thr = ev.threshold_highest(points, target=target).select("run_id", "threshold")
    wss = ev.wss_best(points, target=target).select("run_id", "wss")
    ranks, sizes = _ranks(scored)
    by_rank = ev.wss_by_rank(ranks, sizes, target=target).select("run_id", F.col("wss").alias("wss_rank"))
    cut = ev.screening_cutoff(ranks, sizes, target=target).select("run_id", "rows_to_read")
    base = sizes.select("run_id", F.col("N").alias("rows"), F.col("P").alias("positives"))
    out = base
    for t in (conf, areas, thr, wss, by_rank, cut):
        out = out.join(t, "run_id", "left")
    has_pos = F.col("positives") > 0
    undefined = ["precision", "recall", "f1", "roc_auc", "average_precision", "wss"]
    out = out.select("run_id", "rows", "positives",
                     *[F.when(has_pos, F.col(c)).alias(c) if c in undefined else F.col(c)
                       for c in ["precision", "recall", "f1", "roc_auc", "average_precision",
                                 "threshold", "wss", "wss_rank", "rows_to_read"]])
    return out


def topic_screening(spark: SparkSession, data_dir: str, run_id: int = 5000,
                    target: float = TARGET) -> DataFrame:
    """Per review topic, the reading that the corpus-wide run needs for 95% recall."""
    preds = scored_predictions(spark, data_dir).filter(F.col("run_id") == run_id)
    topics = load_records(spark, data_dir).select("record_id", "topic_id")
    rows = preds.join(topics, "record_id", "inner").select(
        "topic_id", "record_id", "true_label", "probability")
    g = ["topic_id"]
    sizes = ev.group_sizes(rows, g)
    areas = ev.curve_areas(ev.score_points(rows, g), g).select("topic_id", "roc_auc")
    ranks = ev.rank_rows(rows, g)
    cut = ev.screening_cutoff(ranks, sizes, g, target=target).select(
        "topic_id", "rows_to_read", "share_read")
    out = sizes.join(areas, g, "left").join(cut, g, "left")
    return out.select("topic_id", F.col("N").alias("rows"), F.col("P").alias("positives"),
                      F.when(F.col("P") > 0, F.col("roc_auc")).alias("roc_auc"),
                      "rows_to_read", "share_read")


def default_rerank_runs(spark: SparkSession, data_dir: str) -> tuple[int, int]:
    """The two lowest run ids that score only validation rows and carry probabilities."""
    preds = labelled_predictions(spark, data_dir)
    runs = (preds.groupBy("run_id")
            .agg(F.bool_and(F.col("split") == "val").alias("v"),
                 F.count("probability").alias("scored"))
            .filter(F.col("v") & (F.col("scored") > 0))
            .orderBy("run_id").limit(2).collect())
    ids = [r["run_id"] for r in runs]
    if len(ids) < 2:
        raise ValueError("need two validation runs with probabilities")
    return ids[0], ids[1]


def _rerank_inputs(spark, data_dir, first, second, labelled=True):
    if first is None or second is None:
        first, second = default_rerank_runs(spark, data_dir)
    scored = (scored_predictions(spark, data_dir) if labelled
              else load_predictions(spark, data_dir, F.col("probability").isNotNull()))
    # two runs' rows, read by several branches of the plan: kept in memory once
    a = scored.filter(F.col("run_id") == first).select("record_id", "probability", "true_label").cache()
    b = scored.filter(F.col("run_id") == second).select("record_id", "probability").cache()
    return a, b


def cascade_rerank(spark: SparkSession, data_dir: str, first: int | None = None,
                   second: int | None = None) -> DataFrame:
    """Reorder the top 30% of the first run's ranking by the second run's score."""
    a, b = _rerank_inputs(spark, data_dir, first, second, labelled=False)
    return ev.cascade_rerank(a, b)


def rerank_study(spark: SparkSession, data_dir: str, first: int | None = None,
                 second: int | None = None, target: float = TARGET) -> DataFrame:
    """Metrics at fixed depths and the 95% recall cutoff of the two-stage ranking."""
    a, b = _rerank_inputs(spark, data_dir, first, second)
    order = ev.cascade_rerank(a, b).select(
        F.lit(0).alias("g"), "record_id", F.col("new_rank").alias("rank"),
        F.col("true_label").cast("int").alias("pos"), F.col("second_score")).cache()
    # cumulative positives along the new order; the order is a total rank 1..N
    ranks = ev.running_totals(order, ["g"], "rank", ["pos"], descending=False)
    sizes = order.groupBy("g").agg(F.count(F.lit(1)).alias("N"), F.sum("pos").alias("P"))
    at_k = ev.metrics_at_k(ranks, sizes, ["g"]).select("k_label", "k", "precision", "recall", "f1")
    reach = ranks.join(sizes.filter(F.col("P") > 0), "g").filter(F.col("cum_pos") >= F.col("P") * target)
    cut = reach.groupBy("g").agg(F.min_by(F.struct("rank", "cum_pos", "P"), "rank").alias("b")).select(
        F.lit("cutoff_95").alias("k_label"), F.col("b.rank").cast("long").alias("k"),
        (F.col("b.cum_pos") / F.col("b.rank")).alias("precision"),
        (F.col("b.cum_pos") / F.col("b.P")).alias("recall"))
    cut = cut.withColumn("f1", ev.fbeta("precision", "recall", 1.0))
    return at_k.unionByName(cut)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over tables registered under their names.

_LABELLED = """
p AS (SELECT DISTINCT run_id, record_id, split, true_label, predicted_label, probability,
             high_recall_pred
      FROM predictions WHERE true_label IS NOT NULL)"""

_POINTS = _LABELLED + """,
s AS (SELECT * FROM p WHERE probability IS NOT NULL),
tot AS (SELECT run_id, count(*) FILTER (WHERE true_label) AS P,
               count(*) FILTER (WHERE NOT true_label) AS Q FROM s GROUP BY run_id),
ps AS (SELECT run_id, probability AS threshold,
              count(*) FILTER (WHERE true_label) AS pos,
              count(*) FILTER (WHERE NOT true_label) AS neg
       FROM s GROUP BY run_id, probability),
pts AS (SELECT ps.run_id, threshold, pos, neg, P, Q, P + Q AS rows,
               sum(pos) OVER w AS tp, sum(neg) OVER w AS fp
        FROM ps JOIN tot USING (run_id)
        WINDOW w AS (PARTITION BY ps.run_id ORDER BY threshold DESC
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
              CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS recall FROM pts),
prf AS (SELECT *, CASE WHEN precision + recall > 0
                       THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
        FROM pr)"""

CONFUSION_METRICS_SQL = "WITH" + _LABELLED + """,
c AS (SELECT run_id,
             count(*) FILTER (WHERE true_label AND predicted_label) AS tp,
             count(*) FILTER (WHERE NOT true_label AND predicted_label) AS fp,
             count(*) FILTER (WHERE NOT true_label AND NOT predicted_label) AS tn,
             count(*) FILTER (WHERE true_label AND NOT predicted_label) AS fn
      FROM p GROUP BY run_id),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM c)
SELECT run_id, tp, fp, tn, fn, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CASE WHEN precision + recall > 0 THEN 5 * precision * recall / (4 * precision + recall) ELSE 0 END AS f2
FROM r"""

CLASS_REPORT_SQL = "WITH" + _LABELLED + """,
c AS (SELECT run_id,
             count(*) FILTER (WHERE true_label AND predicted_label) AS tp,
             count(*) FILTER (WHERE NOT true_label AND predicted_label) AS fp,
             count(*) FILTER (WHERE NOT true_label AND NOT predicted_label) AS tn,
             count(*) FILTER (WHERE true_label AND NOT predicted_label) AS fn
      FROM p GROUP BY run_id),
k AS (SELECT run_id, '0' AS label, tn AS a, fn AS b, fp AS m FROM c
      UNION ALL SELECT run_id, '1', tp, fp, fn FROM c),
pr AS (SELECT run_id, label, a + m AS support,
              CASE WHEN a + b > 0 THEN a::DOUBLE / (a + b) ELSE 0 END AS precision,
              CASE WHEN a + m > 0 THEN a::DOUBLE / (a + m) ELSE 0 END AS recall FROM k),
cls AS (SELECT run_id, label, precision, recall,
               CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall)
                    ELSE 0 END AS f1, support FROM pr)
SELECT * FROM cls
UNION ALL SELECT run_id, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)
          FROM cls GROUP BY run_id
UNION ALL SELECT run_id, 'weighted avg', sum(precision * support) / sum(support),
          sum(recall * support) / sum(support), sum(f1 * support) / sum(support), sum(support)
          FROM cls GROUP BY run_id
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, (tp + tn)::DOUBLE / (tp + fp + tn + fn),
          tp + fp + tn + fn FROM c"""

ROC_CURVE_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, CASE WHEN Q > 0 THEN fp::DOUBLE / Q ELSE 0 END AS fpr,
       CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS tpr FROM pts
UNION ALL SELECT DISTINCT run_id, NULL, 0.0, 0.0 FROM pts"""

PR_CURVE_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, tp, fp, precision, recall, f1,
       CASE WHEN rows > 0 THEN P::DOUBLE / rows ELSE 0 END AS no_skill FROM prf"""

CURVE_AREAS_SQL = "WITH" + _POINTS + """,
seq AS (SELECT *, CASE WHEN Q > 0 THEN fp::DOUBLE / Q ELSE 0 END AS fpr,
               CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS tpr FROM prf),
lagged AS (SELECT *, coalesce(lag(fpr) OVER w, 0) AS fpr0, coalesce(lag(tpr) OVER w, 0) AS tpr0,
                  coalesce(lag(recall) OVER w, 0) AS r0, coalesce(lag(precision) OVER w, 1) AS p0
           FROM seq WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC))
SELECT run_id,
       CASE WHEN max(P) > 0 AND max(Q) > 0 THEN sum((fpr - fpr0) * (tpr + tpr0) / 2) END AS roc_auc,
       sum((recall - r0) * precision) AS average_precision,
       sum((recall - r0) * (precision + p0) / 2) AS pr_auc
FROM lagged GROUP BY run_id"""

OPERATING_POINTS_SQL = "WITH" + _POINTS + """,
a AS (SELECT run_id, 'best_f1' AS point, threshold, precision, recall, f1,
             row_number() OVER (PARTITION BY run_id ORDER BY 2 * tp / (tp + fp + P) DESC, threshold ASC) AS rn FROM prf
      UNION ALL
      SELECT run_id, 'best_f1_recall95', threshold, precision, recall, f1,
             row_number() OVER (PARTITION BY run_id ORDER BY 2 * tp / (tp + fp + P) DESC, threshold ASC) FROM prf
      WHERE recall >= 0.95
      UNION ALL
      SELECT run_id, 'nearest_recall95', threshold, precision, recall, f1,
             row_number() OVER (PARTITION BY run_id ORDER BY abs(100 * tp - 95 * P), threshold) FROM prf)
SELECT run_id, point, threshold, precision, recall, f1 FROM a WHERE rn = 1"""

THRESHOLD_HIGHEST_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, tp, fp, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY threshold DESC) AS rn
  FROM prf WHERE P > 0 AND recall >= 0.95) WHERE rn = 1"""

THRESHOLD_BEST_F1_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY 2 * tp / (tp + fp + P) DESC, threshold ASC) AS rn
  FROM prf WHERE P > 0 AND recall >= 0.95) WHERE rn = 1"""

THRESHOLD_PLATEAU_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY recall ASC, threshold ASC) AS rn
  FROM prf WHERE P > 0 AND recall >= 0.95) WHERE rn = 1"""

THRESHOLD_NEAREST_SQL = "WITH" + _POINTS + """
SELECT run_id, threshold, precision, recall, f1 FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY abs(100 * tp - 95 * P), threshold) AS rn
  FROM prf) WHERE rn = 1"""

THRESHOLD_SWEEP_SQL = "WITH" + _LABELLED + """,
s AS (SELECT * FROM p WHERE probability IS NOT NULL),
g AS (SELECT run_id, count(*) FILTER (WHERE true_label) AS P FROM s GROUP BY run_id),
grid AS (SELECT run_id, P, i::INTEGER AS i, i / 99.0 AS threshold FROM g, range(100) t(i)),
c AS (SELECT grid.run_id, i, threshold, P,
             count(s.record_id) FILTER (WHERE s.true_label) AS tp,
             count(s.record_id) FILTER (WHERE NOT s.true_label) AS fp
      FROM grid LEFT JOIN s ON s.run_id = grid.run_id AND s.probability >= grid.threshold
      GROUP BY grid.run_id, i, threshold, P),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
             CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS recall FROM c)
SELECT run_id, i, threshold, tp, fp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1,
       CASE WHEN precision + recall > 0 THEN 5 * precision * recall / (4 * precision + recall) ELSE 0 END AS f2
FROM r"""

WSS_AT_DECISION_SQL = "WITH" + _LABELLED + """
SELECT run_id,
       count(*) FILTER (WHERE NOT predicted_label)::DOUBLE / count(*) - 0.05 AS wss,
       CASE WHEN count(*) FILTER (WHERE true_label) > 0
            THEN (count(*) FILTER (WHERE true_label AND predicted_label))::DOUBLE
                 / count(*) FILTER (WHERE true_label) ELSE 0 END AS recall
FROM p GROUP BY run_id"""

WSS_BEST_SQL = "WITH" + _POINTS + """,
w AS (SELECT run_id, threshold, (rows - tp - fp)::DOUBLE / rows - (1 - recall) AS w,
             (rows - tp - fp) * P - (P - tp) * rows AS whole
      FROM prf WHERE recall >= 0.95),
b AS (SELECT run_id, threshold, w FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY whole DESC, threshold ASC) AS rn
        FROM w) WHERE rn = 1)
SELECT t.run_id, CASE WHEN b.w > 0 THEN b.w ELSE 0 END AS wss,
       CASE WHEN b.w > 0 THEN b.threshold END AS threshold
FROM (SELECT DISTINCT run_id FROM pts) t LEFT JOIN b USING (run_id)"""

_RANKED = _LABELLED + """,
s AS (SELECT * FROM p WHERE probability IS NOT NULL),
rk AS (SELECT run_id, record_id, probability, true_label,
              row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, record_id) AS rank,
              sum(true_label::INT) OVER (PARTITION BY run_id ORDER BY probability DESC, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
              count(*) OVER (PARTITION BY run_id) AS N,
              sum(true_label::INT) OVER (PARTITION BY run_id) AS P
       FROM s)"""

WSS_BY_RANK_SQL = "WITH" + _RANKED + """
SELECT run_id, ceil(P * 0.95)::BIGINT AS positives_needed, rank::BIGINT AS rank,
       1 - rank::DOUBLE / N - (1 - 0.95) AS wss
FROM rk WHERE P > 0 AND true_label AND cum_pos = ceil(P * 0.95)"""

SCREENING_CUTOFF_SQL = "WITH" + _RANKED + """
SELECT run_id, rank::BIGINT AS rows_to_read, probability AS score,
       cum_pos::DOUBLE / rank AS precision, rank::DOUBLE / N AS share_read FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY rank) AS rn
  FROM rk WHERE P > 0 AND cum_pos >= P * 0.95) WHERE rn = 1"""

METRICS_AT_K_SQL = "WITH" + _RANKED + """,
sz AS (SELECT DISTINCT run_id, N, P FROM rk),
ks AS (SELECT run_id, N, P, 'k50' AS k_label, 50::BIGINT AS k FROM sz
       UNION ALL SELECT run_id, N, P, 'k100', 100 FROM sz
       UNION ALL SELECT run_id, N, P, 'k200', 200 FROM sz
       UNION ALL SELECT run_id, N, P, 'p20', floor(N * 0.2)::BIGINT FROM sz
       UNION ALL SELECT run_id, N, P, 'p30', floor(N * 0.3)::BIGINT FROM sz),
h AS (SELECT ks.run_id, k_label, k, ks.P, rk.cum_pos::BIGINT AS hits
      FROM ks JOIN rk ON rk.run_id = ks.run_id AND rk.rank = ks.k WHERE k > 0 AND k <= ks.N),
r AS (SELECT *, hits::DOUBLE / k AS precision,
             CASE WHEN P > 0 THEN hits::DOUBLE / P ELSE 0 END AS recall FROM h)
SELECT run_id, k_label, k, hits, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r"""

_RUN_PAIR = _LABELLED + """,
s AS (SELECT * FROM p WHERE probability IS NOT NULL),
runs AS (SELECT run_id FROM p GROUP BY run_id
         HAVING bool_and(split = 'val') AND count(probability) > 0 ORDER BY run_id LIMIT 2),
r1 AS (SELECT min(run_id) AS a, max(run_id) AS b FROM runs),
both_ AS (SELECT x.record_id, x.probability AS first_score, y.probability AS second_score,
                 x.true_label
          FROM s x JOIN s y ON x.record_id = y.record_id, r1
          WHERE x.run_id = r1.a AND y.run_id = r1.b),
f AS (SELECT *, row_number() OVER (ORDER BY first_score DESC, record_id) AS first_rank,
             count(*) OVER () AS N FROM both_),
t AS (SELECT *, CASE WHEN first_rank <= floor(0.3 * N)
                     THEN row_number() OVER (PARTITION BY first_rank <= floor(0.3 * N)
                                             ORDER BY second_score DESC, first_rank)
                     ELSE first_rank END AS new_rank FROM f)"""

CASCADE_RERANK_SQL = "WITH" + _RUN_PAIR + """
SELECT record_id, new_rank::BIGINT AS new_rank, first_rank::BIGINT AS first_rank, first_score,
       second_score, true_label FROM t"""

RERANK_STUDY_SQL = "WITH" + _RUN_PAIR + """,
o AS (SELECT new_rank AS rank, true_label,
             sum(true_label::INT) OVER (ORDER BY new_rank) AS cum_pos, N,
             sum(true_label::INT) OVER () AS P FROM t),
sz AS (SELECT DISTINCT N, P FROM o),
ks AS (SELECT 'k50' AS k_label, 50::BIGINT AS k, N, P FROM sz
       UNION ALL SELECT 'k100', 100, N, P FROM sz UNION ALL SELECT 'k200', 200, N, P FROM sz
       UNION ALL SELECT 'p20', floor(N * 0.2)::BIGINT, N, P FROM sz
       UNION ALL SELECT 'p30', floor(N * 0.3)::BIGINT, N, P FROM sz),
h AS (SELECT k_label, k, ks.P, cum_pos AS hits FROM ks JOIN o ON o.rank = ks.k
      WHERE k > 0 AND k <= ks.N
      UNION ALL
      SELECT 'cutoff_95', rank, P, cum_pos FROM (
        SELECT *, row_number() OVER (ORDER BY rank) AS rn FROM o WHERE P > 0 AND cum_pos >= P * 0.95)
      WHERE rn = 1),
r AS (SELECT k_label, k, hits::DOUBLE / k AS precision,
             CASE WHEN P > 0 THEN hits::DOUBLE / P ELSE 0 END AS recall FROM h)
SELECT k_label, k, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM r"""

RUN_EVALUATION_SQL = "WITH" + _POINTS + """,
conf AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE true_label) AS positives,
                count(*) FILTER (WHERE true_label AND predicted_label) AS tp,
                count(*) FILTER (WHERE NOT true_label AND predicted_label) AS fp,
                count(*) FILTER (WHERE true_label AND NOT predicted_label) AS fn
         FROM s GROUP BY run_id),
cm AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0 END AS precision,
              CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0 END AS recall FROM conf),
seq AS (SELECT *, CASE WHEN Q > 0 THEN fp::DOUBLE / Q ELSE 0 END AS fpr,
               CASE WHEN P > 0 THEN tp::DOUBLE / P ELSE 0 END AS tpr FROM prf),
lagged AS (SELECT *, coalesce(lag(fpr) OVER w, 0) AS fpr0, coalesce(lag(tpr) OVER w, 0) AS tpr0,
                  coalesce(lag(recall) OVER w, 0) AS r0
           FROM seq WINDOW w AS (PARTITION BY run_id ORDER BY threshold DESC)),
areas AS (SELECT run_id, sum((fpr - fpr0) * (tpr + tpr0) / 2) AS roc_auc,
                 sum((recall - r0) * precision) AS average_precision FROM lagged GROUP BY run_id),
thr AS (SELECT run_id, max(threshold) AS threshold FROM prf WHERE P > 0 AND recall >= 0.95
        GROUP BY run_id),
wb AS (SELECT run_id, max((rows - tp - fp)::DOUBLE / rows - (1 - recall)) AS w FROM prf
       WHERE recall >= 0.95 GROUP BY run_id),
rk AS (SELECT run_id, true_label,
              row_number() OVER (PARTITION BY run_id ORDER BY probability DESC, record_id) AS rank,
              sum(true_label::INT) OVER (PARTITION BY run_id ORDER BY probability DESC, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
              count(*) OVER (PARTITION BY run_id) AS N,
              sum(true_label::INT) OVER (PARTITION BY run_id) AS P FROM s),
wr AS (SELECT run_id, 1 - rank::DOUBLE / N - 0.05 AS wss_rank FROM rk
       WHERE P > 0 AND true_label AND cum_pos = ceil(P * 0.95)),
cut AS (SELECT run_id, min(rank)::BIGINT AS rows_to_read FROM rk WHERE P > 0 AND cum_pos >= P * 0.95
        GROUP BY run_id)
SELECT cm.run_id, rows, positives,
       CASE WHEN positives > 0 THEN precision END AS precision,
       CASE WHEN positives > 0 THEN recall END AS recall,
       CASE WHEN positives > 0 THEN CASE WHEN precision + recall > 0
            THEN 2 * precision * recall / (precision + recall) ELSE 0 END END AS f1,
       CASE WHEN positives > 0 AND positives < rows THEN roc_auc END AS roc_auc,
       CASE WHEN positives > 0 THEN average_precision END AS average_precision,
       threshold,
       CASE WHEN positives > 0 THEN CASE WHEN wb.w > 0 THEN wb.w ELSE 0 END END AS wss,
       wss_rank, rows_to_read
FROM cm LEFT JOIN areas USING (run_id) LEFT JOIN thr USING (run_id) LEFT JOIN wb USING (run_id)
        LEFT JOIN wr USING (run_id) LEFT JOIN cut USING (run_id)"""

TOPIC_SCREENING_SQL = """
WITH s AS (SELECT DISTINCT run_id, record_id, true_label, probability FROM predictions
           WHERE run_id = 5000 AND true_label IS NOT NULL AND probability IS NOT NULL),
r AS (SELECT DISTINCT record_id, topic_id FROM records),
t AS (SELECT r.topic_id, s.record_id, s.true_label, s.probability FROM s JOIN r USING (record_id)),
tot AS (SELECT topic_id, count(*) AS rows, count(*) FILTER (WHERE true_label) AS P,
               count(*) FILTER (WHERE NOT true_label) AS Q FROM t GROUP BY topic_id),
pairs AS (SELECT a.topic_id,
                 sum(CASE WHEN a.probability > b.probability THEN 1.0
                          WHEN a.probability = b.probability THEN 0.5 ELSE 0 END) AS wins
          FROM t a JOIN t b ON a.topic_id = b.topic_id AND a.true_label AND NOT b.true_label
          GROUP BY a.topic_id),
rk AS (SELECT topic_id, row_number() OVER (PARTITION BY topic_id ORDER BY probability DESC, record_id) AS rank,
              sum(true_label::INT) OVER (PARTITION BY topic_id ORDER BY probability DESC, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos
       FROM t),
cut AS (SELECT rk.topic_id, min(rank) AS r FROM rk JOIN tot USING (topic_id)
        WHERE P > 0 AND cum_pos >= P * 0.95 GROUP BY rk.topic_id)
SELECT topic_id, rows, P AS positives,
       CASE WHEN P > 0 AND Q > 0 THEN coalesce(wins, 0) / (P * Q) END AS roc_auc,
       r::BIGINT AS rows_to_read, r::DOUBLE / rows AS share_read
FROM tot LEFT JOIN pairs USING (topic_id) LEFT JOIN cut USING (topic_id)"""
