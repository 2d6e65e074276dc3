"""Queries over the log of past experiment runs.

The run log is the ``run_files`` table: every file found under the results
folders. The scan flattens the usable metrics files; the reports tag each run
from its path and rank, group and pivot the runs. ``predictions_scan`` and
``threshold_apply`` join the log back to the stored predictions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.operators import runlog as rl
from screenspark.plans.common import load_predictions, read_table
from screenspark.sources.runlog import COUNTS, METRICS, log_skipped, scan_metrics


def metrics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_metrics(read_table(spark, data_dir, "run_files"))


def tagged_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return rl.tag_runs(metrics_scan(spark, data_dir))


def run_metrics_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flattened row per usable metrics file; skipped files are counted in the log."""
    files = read_table(spark, data_dir, "run_files")
    log_skipped(files)
    return scan_metrics(files)


def predictions_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions of the runs that have a usable metrics file."""
    runs = metrics_scan(spark, data_dir).select("run_id").distinct()
    return load_predictions(spark, data_dir).join(runs, "run_id", "left_semi").select(
        "run_id", "record_id", "split", "true_label", "predicted_label", "probability",
        "high_recall_pred")


def run_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, variant, model, normalization, balancing, features and display name per run."""
    return tagged_runs(spark, data_dir).select(
        "path", "stage", "variant", "model", "normalization", "balancing", "features",
        "display_name")


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best runs by balanced F1, with the columns where each holds the best value."""
    return rl.leaderboard(tagged_runs(spark, data_dir)).select(
        "rank", "path", "display_name", *rl.LEADERBOARD_COLUMNS, "best_columns")


def best_run_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best run per stage for the balanced and the high-recall objective."""
    return rl.best_run_per_stage(tagged_runs(spark, data_dir))


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per stage, with the best baseline SVM run as reference in later stages."""
    return rl.stage_tables(tagged_runs(spark, data_dir))


def metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced metrics by model kind, from each kind's best run; missing kinds give 0."""
    return rl.metric_pivot(tagged_runs(spark, data_dir))


def baseline_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 gain of each model kind's best later run over its best baseline run."""
    return rl.baseline_uplift(tagged_runs(spark, data_dir))


def threshold_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's recorded threshold applied to its stored probabilities."""
    thresholds = rl.run_thresholds(metrics_scan(spark, data_dir))
    preds = load_predictions(spark, data_dir, F.col("probability").isNotNull())
    # one threshold per run: the run log is small next to the predictions
    return preds.join(F.broadcast(thresholds), "run_id").select(
        "run_id", "record_id", "threshold",
        (F.col("probability") >= F.col("threshold")).alias("decision"))


# --- reference SQL (DuckDB) --------------------------------------------------------------

def _num(path: str) -> str:
    v = f"TRY_CAST(json_extract_string(body, '{path}') AS DOUBLE)"
    return f"(CASE WHEN {v} IS NULL OR isnan({v}) THEN 0 ELSE {v} END)"


def _section_sql(name: str, prefix: str) -> str:
    cols = [f"{_num(f'$.{name}.{m}')} AS {prefix}_{m}" for m in METRICS]
    wss = (f"coalesce(TRY_CAST(json_extract_string(body, '$.{name}.wss_at_95') AS DOUBLE), "
           f"TRY_CAST(json_extract_string(body, '$.{name}.\"wss@95\"') AS DOUBLE))")
    cols.append(f"(CASE WHEN {wss} IS NULL OR isnan({wss}) THEN 0 ELSE {wss} END) AS {prefix}_wss")
    cols += [f"CAST(trunc({_num(f'$.{name}.{k}')}) AS BIGINT) AS {prefix}_{c}" for k, c in COUNTS.items()]
    return ",\n       ".join(cols)


_SCAN = f"""
f AS (SELECT path, run_id, file_id, modified_at, body FROM run_files
      WHERE path LIKE '%/metrics.json' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.balanced') = 'OBJECT'
        AND json_type(body, '$.high_recall') = 'OBJECT'),
d AS (SELECT * FROM f
      QUALIFY row_number() OVER (PARTITION BY path ORDER BY modified_at DESC, file_id) = 1),
scan AS (
SELECT path, run_id, json_extract_string(body, '$.model_name') AS model_name,
       {_num('$.threshold')} AS threshold,
       CASE WHEN json_exists(body, '$.balanced.wss_at_95') THEN 'wss_at_95'
            WHEN json_exists(body, '$.balanced."wss@95"') THEN 'wss@95' END AS wss_key,
       {_section_sql('balanced', 'b')},
       {_section_sql('high_recall', 'hr')}
FROM d)"""

_TAGS = "WITH" + _SCAN + """,
t0 AS (SELECT *, regexp_replace(path, '^archive/', '') AS rel FROM scan),
t1 AS (SELECT *, split_part(rel, '/', 2) AS stage,
              regexp_replace(split_part(rel, '/', 3), '_[0-9]{8}_[0-9]{6}$', '') AS variant
       FROM t0),
t2 AS (SELECT *, string_split(lower(variant), '_') AS tok, lower(variant) AS lv FROM t1),
t3 AS (SELECT *,
         CASE WHEN list_contains(tok, 'cosine') THEN 'cosine' WHEN list_contains(tok, 'cnb') THEN 'cnb'
              WHEN list_contains(tok, 'logreg') THEN 'logreg' ELSE 'svm' END AS model,
         CASE WHEN lv LIKE '%stemming%' THEN 'stemming'
              WHEN lv LIKE '%lemmatization%' THEN 'lemmatization' ELSE 'none' END AS normalization,
         CASE WHEN lv LIKE '%smote%' THEN 'smote'
              WHEN lv LIKE '%undersample%' THEN 'undersample' ELSE 'none' END AS balancing,
         CASE WHEN lv LIKE '%criteria%' AND lv LIKE '%mesh%' THEN 'rules+tags'
              WHEN lv LIKE '%criteria%' THEN 'rules' WHEN lv LIKE '%mesh%' THEN 'tags'
              ELSE 'text' END AS features
       FROM t2),
tags AS (SELECT *, concat_ws(' + ', model,
                   CASE WHEN normalization <> 'none' THEN normalization END,
                   CASE WHEN balancing <> 'none' THEN balancing END,
                   CASE WHEN features <> 'text' THEN features END) AS display_name
         FROM t3)"""

RUN_METRICS_SCAN_SQL = "WITH" + _SCAN + "\nSELECT * FROM scan"

PREDICTIONS_SCAN_SQL = "WITH" + _SCAN + """
SELECT DISTINCT p.run_id, p.record_id, p.split, p.true_label, p.predicted_label, p.probability,
       p.high_recall_pred
FROM (SELECT DISTINCT * FROM predictions) p WHERE p.run_id IN (SELECT run_id FROM scan)"""

RUN_TAGS_SQL = _TAGS + """
SELECT path, stage, variant, model, normalization, balancing, features, display_name FROM tags"""

RUN_LEADERBOARD_SQL = _TAGS + """,
top AS (SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY b_f1 DESC, path) AS INTEGER) AS rank
                       FROM tags) WHERE rank <= 10)
SELECT rank, path, display_name, b_f1, b_recall, b_precision, b_roc_auc, b_wss, hr_recall,
       list_filter([CASE WHEN b_f1 = max(b_f1) OVER () THEN 'b_f1' END,
                    CASE WHEN b_recall = max(b_recall) OVER () THEN 'b_recall' END,
                    CASE WHEN b_precision = max(b_precision) OVER () THEN 'b_precision' END,
                    CASE WHEN b_roc_auc = max(b_roc_auc) OVER () THEN 'b_roc_auc' END,
                    CASE WHEN b_wss = max(b_wss) OVER () THEN 'b_wss' END,
                    CASE WHEN hr_recall = max(hr_recall) OVER () THEN 'hr_recall' END],
                   lambda x: x IS NOT NULL) AS best_columns
FROM top"""

BEST_RUN_PER_GROUP_SQL = _TAGS + """
SELECT stage, 'balanced' AS objective, path, display_name, b_f1 AS value FROM tags
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY b_f1 DESC, path) = 1
UNION ALL
SELECT stage, 'high_recall', path, display_name, hr_recall FROM tags
QUALIFY row_number() OVER (PARTITION BY stage ORDER BY hr_recall DESC, hr_f1 DESC, path) = 1"""

STAGE_TABLES_SQL = _TAGS + """,
ref AS (SELECT * FROM tags WHERE stage = 'stage1_grid' AND model = 'svm'
        ORDER BY b_f1 DESC, path LIMIT 1)
SELECT stage AS cohort, path, display_name, b_f1, b_recall, b_precision, b_roc_auc, b_wss,
       false AS is_reference FROM tags
UNION ALL
SELECT c.cohort, r.path, r.display_name, r.b_f1, r.b_recall, r.b_precision, r.b_roc_auc, r.b_wss,
       true
FROM (SELECT DISTINCT stage AS cohort FROM tags
      WHERE stage IN ('stage2_normalization', 'stage3_fixed', 'stage4_features')) c, ref r"""

METRIC_PIVOT_SQL = _TAGS + """,
best AS (SELECT * FROM tags QUALIFY row_number() OVER (PARTITION BY model ORDER BY b_f1 DESC, path) = 1),
m(metric, pos) AS (VALUES ('precision', 0), ('recall', 1), ('f1', 2), ('f2', 3), ('roc_auc', 4),
                          ('wss', 5)),
long AS (SELECT model, 'precision' AS metric, b_precision AS v FROM best
         UNION ALL SELECT model, 'recall', b_recall FROM best
         UNION ALL SELECT model, 'f1', b_f1 FROM best
         UNION ALL SELECT model, 'f2', b_f2 FROM best
         UNION ALL SELECT model, 'roc_auc', b_roc_auc FROM best
         UNION ALL SELECT model, 'wss', b_wss FROM best)
SELECT m.metric,
       coalesce(max(v) FILTER (WHERE model = 'svm'), 0) AS svm,
       coalesce(max(v) FILTER (WHERE model = 'logreg'), 0) AS logreg,
       coalesce(max(v) FILTER (WHERE model = 'cnb'), 0) AS cnb,
       coalesce(max(v) FILTER (WHERE model = 'cosine'), 0) AS cosine
FROM m LEFT JOIN long USING (metric) GROUP BY m.metric, m.pos ORDER BY m.pos"""

BASELINE_UPLIFT_SQL = _TAGS + """,
base AS (SELECT model, path AS baseline_path, b_f1 AS baseline_f1 FROM tags WHERE stage = 'stage1_grid'
         QUALIFY row_number() OVER (PARTITION BY model ORDER BY b_f1 DESC, path) = 1),
best AS (SELECT model, path AS best_path, b_f1 AS best_f1 FROM tags WHERE stage <> 'stage1_grid'
         QUALIFY row_number() OVER (PARTITION BY model ORDER BY b_f1 DESC, path) = 1),
g AS (SELECT *, (best_f1 - baseline_f1) * 100 AS gain_points FROM base JOIN best USING (model))
SELECT model, baseline_path, best_path, baseline_f1, best_f1, gain_points, gain_points > 0 AS helped,
       gain_points < 0 AS hurt, abs(gain_points) < 0.1 AS flat FROM g"""

THRESHOLD_APPLY_SQL = "WITH" + _SCAN + """,
thr AS (SELECT run_id, threshold FROM scan
        QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY path) = 1),
p AS (SELECT DISTINCT run_id, record_id, probability FROM predictions WHERE probability IS NOT NULL)
SELECT p.run_id, p.record_id, thr.threshold, p.probability >= thr.threshold AS decision
FROM p JOIN thr USING (run_id)"""

