"""Comparing stored runs record by record.

The compared runs are those that scored the validation split only; they are
compared on the records every one of them scored. ``model_comparison`` and
``category_sink`` write their tables for reviewers; ``run_report`` joins the
run-log leaderboard with McNemar tests between its runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenspark.operators import comparison as cmp
from screenspark.functions.metrics import erfc_sql
from screenspark.operators import runlog as rl
from screenspark.plans.common import labelled_predictions, load_predictions, load_records, val_only_runs
from screenspark.plans.runlog import _TAGS, tagged_runs
from screenspark.session import new_run_folder


def _compared(spark: SparkSession, data_dir: str):
    runs = val_only_runs(load_predictions(spark, data_dir))
    return cmp.common_records(labelled_predictions(spark, data_dir), runs)


def _titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_records(spark, data_dir).select("record_id", "title")


def error_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """TP, FP, TN or FN of every labelled record in every run."""
    return cmp.error_categories(labelled_predictions(spark, data_dir))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records all compared runs get right, all get wrong, or disagree on."""
    rows, n = _compared(spark, data_dir)
    return cmp.agreement(rows, n)


def model_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record and pair of compared runs whose decisions differ."""
    rows, _ = _compared(spark, data_dir)
    return cmp.disagreements(rows)


def unanimous_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per error category shared by all compared runs: count and three example titles."""
    rows, _ = _compared(spark, data_dir)
    return cmp.unanimous(rows, _titles(spark, data_dir))


def mcnemar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """McNemar test between every pair of compared runs."""
    rows, _ = _compared(spark, data_dir)
    return cmp.mcnemar(cmp.pair_counts(rows)).select(
        "run_a", "run_b", "both_right", "b_only", "c_only", "both_wrong", "statistic", "p_value",
        "significant", "winner")


def write_categories(rows: DataFrame, titles: DataFrame, path: str) -> None:
    """Titles of each run's records, one output folder per run and error category."""
    (rows.select("run_id", "record_id", cmp.category().alias("category"))
     .join(titles, "record_id", "left")
     .write.partitionBy("run_id", "category").parquet(path))


_CATEGORY_FILES = T.StructType([T.StructField("record_id", T.LongType()),
                                T.StructField("title", T.StringType()),
                                T.StructField("run_id", T.LongType()),
                                T.StructField("category", T.StringType())])


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_CATEGORY_FILES).parquet(path).select(
        "run_id", "category", "record_id", "title")


def category_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles written per run and error category, read back from the files."""
    path = new_run_folder(spark, "category_sink")
    write_categories(labelled_predictions(spark, data_dir), _titles(spark, data_dir), path)
    return read_categories(spark, path)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category counts and shares per validation run; writes titles, agreement, disagreements."""
    val = labelled_predictions(spark, data_dir, F.col("split") == "val")
    runs = val.select("run_id").distinct()
    rows, n = cmp.common_records(val, runs)
    rows = rows.cache()
    folder = new_run_folder(spark, "model_comparison")
    write_categories(rows, _titles(spark, data_dir), f"{folder}/titles")
    cmp.agreement(rows, n).write.parquet(f"{folder}/agreement")
    cmp.disagreements(rows).write.parquet(f"{folder}/disagreements")
    counts = rows.groupBy("run_id", cmp.category().alias("category")).agg(
        F.count(F.lit(1)).alias("count"))
    totals = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.join(totals, "run_id").select(
        "run_id", "category", "count", (F.col("count") * 100.0 / F.col("n")).alias("percent"))


def run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard runs with how many other leaderboard runs each beats significantly.

    Runs are compared with McNemar on the records both scored, when their
    predictions cover the same split. Writes the run table and the tests.
    """
    tagged = tagged_runs(spark, data_dir)
    board = rl.leaderboard(tagged).select(
        "path", "run_id", "stage", "display_name", F.col("b_f1").alias("f1"),
        F.col("b_recall").alias("recall"), F.col("b_precision").alias("precision"),
        F.col("b_roc_auc").alias("roc_auc"), F.col("b_wss").alias("wss"), "hr_recall", "hr_f1").cache()
    folder = new_run_folder(spark, "run_report")
    tagged.write.parquet(f"{folder}/runs")
    preds = labelled_predictions(spark, data_dir).join(
        F.broadcast(board.select("run_id").distinct()), "run_id", "left_semi")
    splits = preds.groupBy("run_id").agg(F.array_sort(F.collect_set("split")).alias("splits"))
    tests = cmp.mcnemar(cmp.pair_counts(preds))
    same = (tests.join(splits.select(F.col("run_id").alias("run_a"), F.col("splits").alias("sa")), "run_a")
            .join(splits.select(F.col("run_id").alias("run_b"), F.col("splits").alias("sb")), "run_b")
            .filter(F.col("sa") == F.col("sb")).drop("sa", "sb"))
    same.write.parquet(f"{folder}/significance")
    sig = spark.read.parquet(f"{folder}/significance")
    beaten = (sig.filter(F.col("winner").isNotNull())
              .select(F.col("winner").alias("run_id"),
                      F.when(F.col("winner") == F.col("run_a"), F.col("run_b"))
                      .otherwise(F.col("run_a")).alias("loser")))
    wins = beaten.groupBy("run_id").agg(F.count_distinct("loser").alias("wins"))
    return (board.join(wins, "run_id", "left")
            .select("path", "stage", "display_name", "f1", "recall", "precision", "roc_auc", "wss",
                    "hr_recall", "hr_f1", F.coalesce("wins", F.lit(0)).cast("bigint").alias("wins")))


# --- reference SQL (DuckDB) --------------------------------------------------------------

_CAT = """CASE WHEN true_label AND predicted_label THEN 'TP' WHEN NOT true_label AND predicted_label THEN 'FP'
            WHEN NOT true_label AND NOT predicted_label THEN 'TN' ELSE 'FN' END"""

_LAB = """
p AS (SELECT * FROM (SELECT DISTINCT * FROM predictions) QUALIFY row_number() OVER
        (PARTITION BY run_id, record_id ORDER BY scored_at) = 1),
l AS (SELECT * FROM p WHERE true_label IS NOT NULL)"""

_V = _LAB + """,
v AS (SELECT run_id FROM p GROUP BY run_id HAVING bool_and(coalesce(split = 'val', false))),
nv AS (SELECT count(*) AS n FROM v),
lv AS (SELECT * FROM l WHERE run_id IN (SELECT run_id FROM v)),
full_recs AS (SELECT record_id FROM lv GROUP BY record_id HAVING count(*) = (SELECT n FROM nv)),
rows AS (SELECT * FROM lv WHERE record_id IN (SELECT record_id FROM full_recs))"""

ERROR_CATEGORIES_SQL = "WITH" + _LAB + f"""
SELECT run_id, record_id, {_CAT} AS category FROM l"""

MODEL_AGREEMENT_SQL = "WITH" + _V + """,
per AS (SELECT record_id, sum(CAST(true_label = predicted_label AS INTEGER)) AS c FROM rows GROUP BY record_id)
SELECT (SELECT n FROM nv) AS runs, count(*) AS records,
       count(*) FILTER (WHERE c = (SELECT n FROM nv)) AS all_correct,
       count(*) FILTER (WHERE c = 0) AS all_wrong,
       count(*) FILTER (WHERE c > 0 AND c < (SELECT n FROM nv)) AS disagree
FROM per"""

MODEL_DISAGREEMENTS_SQL = "WITH" + _V + """
SELECT a.record_id, a.run_id AS run_a, b.run_id AS run_b, a.predicted_label AS pred_a,
       b.predicted_label AS pred_b, a.true_label
FROM rows a JOIN rows b ON a.record_id = b.record_id AND a.run_id < b.run_id
WHERE a.predicted_label <> b.predicted_label"""

UNANIMOUS_CASES_SQL = "WITH" + _V + f""",
c AS (SELECT record_id, {_CAT} AS category FROM rows),
u AS (SELECT record_id, min(category) AS category FROM c GROUP BY record_id
      HAVING count(DISTINCT category) = 1),
n AS (SELECT category, count(*) AS count FROM u GROUP BY category),
e AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY record_id) AS INTEGER) AS example
      FROM u),
r AS (SELECT DISTINCT ON (record_id) record_id, title FROM records ORDER BY record_id)
SELECT e.category, n.count, e.example, e.record_id, r.title
FROM e JOIN n USING (category) LEFT JOIN r USING (record_id) WHERE e.example <= 3"""

_STAT = "CASE WHEN b_only + c_only = 0 THEN 0.0 ELSE power(abs(b_only - c_only) - 1, 2) / (b_only + c_only) END"

MCNEMAR_PAIRS_SQL = "WITH" + _V + f""",
pc AS (SELECT a.run_id AS run_a, b.run_id AS run_b,
              count(*) FILTER (WHERE a.true_label = a.predicted_label AND b.true_label = b.predicted_label) AS both_right,
              count(*) FILTER (WHERE a.true_label = a.predicted_label AND b.true_label <> b.predicted_label) AS b_only,
              count(*) FILTER (WHERE a.true_label <> a.predicted_label AND b.true_label = b.predicted_label) AS c_only,
              count(*) FILTER (WHERE a.true_label <> a.predicted_label AND b.true_label <> b.predicted_label) AS both_wrong
       FROM rows a JOIN rows b ON a.record_id = b.record_id AND a.run_id < b.run_id
       GROUP BY a.run_id, b.run_id),
st AS (SELECT *, {_STAT} AS statistic FROM pc),
pv AS (SELECT *, CASE WHEN b_only + c_only = 0 THEN 1.0 ELSE {erfc_sql('sqrt(statistic / 2)')} END AS p_value FROM st)
SELECT run_a, run_b, both_right, b_only, c_only, both_wrong, statistic, p_value, p_value < 0.05 AS significant,
       CASE WHEN p_value < 0.05 AND b_only > c_only THEN run_a
            WHEN p_value < 0.05 AND c_only > b_only THEN run_b END AS winner
FROM pv"""

CATEGORY_SINK_SQL = "WITH" + _LAB + f""",
r AS (SELECT DISTINCT ON (record_id) record_id, title FROM records ORDER BY record_id)
SELECT run_id, {_CAT} AS category, record_id, r.title FROM l LEFT JOIN r USING (record_id)"""

MODEL_COMPARISON_SQL = "WITH" + _LAB + f""",
val AS (SELECT * FROM l WHERE split = 'val'),
nv AS (SELECT count(DISTINCT run_id) AS n FROM val),
full_recs AS (SELECT record_id FROM val GROUP BY record_id HAVING count(*) = (SELECT n FROM nv)),
rows AS (SELECT * FROM val WHERE record_id IN (SELECT record_id FROM full_recs)),
c AS (SELECT run_id, {_CAT} AS category FROM rows)
SELECT run_id, category, count(*) AS count,
       count(*) * 100.0 / sum(count(*)) OVER (PARTITION BY run_id) AS percent
FROM c GROUP BY run_id, category"""

RUN_REPORT_SQL = _TAGS + f""",
top AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY b_f1 DESC, path) AS rank FROM tags)
        WHERE rank <= 10),
p AS (SELECT DISTINCT * FROM predictions),
l AS (SELECT * FROM p WHERE true_label IS NOT NULL AND run_id IN (SELECT run_id FROM top)),
sp AS (SELECT run_id, list_sort(list(DISTINCT split)) AS splits FROM l GROUP BY run_id),
pc AS (SELECT a.run_id AS run_a, b.run_id AS run_b,
              count(*) FILTER (WHERE a.true_label = a.predicted_label AND b.true_label <> b.predicted_label) AS b_only,
              count(*) FILTER (WHERE a.true_label <> a.predicted_label AND b.true_label = b.predicted_label) AS c_only
       FROM l a JOIN l b ON a.record_id = b.record_id AND a.run_id < b.run_id
       GROUP BY a.run_id, b.run_id),
st AS (SELECT *, {_STAT} AS statistic FROM pc),
pv AS (SELECT *, CASE WHEN b_only + c_only = 0 THEN 1.0 ELSE {erfc_sql('sqrt(statistic / 2)')} END AS p_value FROM st),
same AS (SELECT pv.* FROM pv JOIN sp sa ON sa.run_id = pv.run_a JOIN sp sb ON sb.run_id = pv.run_b
         WHERE sa.splits = sb.splits AND p_value < 0.05 AND b_only <> c_only),
beaten AS (SELECT CASE WHEN b_only > c_only THEN run_a ELSE run_b END AS run_id,
                  CASE WHEN b_only > c_only THEN run_b ELSE run_a END AS loser FROM same),
w AS (SELECT run_id, count(DISTINCT loser) AS wins FROM beaten GROUP BY run_id)
SELECT path, stage, display_name, b_f1 AS f1, b_recall AS recall, b_precision AS precision,
       b_roc_auc AS roc_auc, b_wss AS wss, hr_recall, hr_f1, coalesce(w.wins, 0) AS wins
FROM top LEFT JOIN w USING (run_id)"""
