"""End-to-end screening jobs: experiments, cross-validation, searches, hold-out tests.

Each job reads the tables, runs its stages as one Spark plan per stage, and
writes what it produces (predictions, metrics, searched settings, fitted
models) under a fresh folder of the session's output root, reading written
tables back instead of recomputing long lineages.
"""

from __future__ import annotations

import json
from dataclasses import asdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.functions.metrics import fbeta, ratio
from screenspark.functions.text import combine_keep
from screenspark.operators import evaluation as ev
from screenspark.operators import features as fe
from screenspark.operators import models as mo
from screenspark.operators import sampling as sa
from screenspark.operators import splits as sp
from screenspark.operators import tuning as tu
from screenspark.plans.common import labelled_records, load_predictions, load_records, read_table
from screenspark.plans.models import score_records
from screenspark.plans.prepare import prepare_corpus
from screenspark.session import cut_lineage, new_run_folder

TARGET = 0.95
SEED = 42
#: The run that scored every record, each in its split.
SPLIT_RUN = 5000
#: Scores from which each kind of model takes a record for relevant by default; cosine has a setting of its own.
DEFAULT_CUTS = {"cnb": 0.5, "logreg": 0.5, "svm": 0.0}
METRIC_COLUMNS = ["true_positives", "false_positives", "true_negatives", "false_negatives",
                  "precision", "recall", "f1", "f2"]


def prepared_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus (filters, cleaning, titled rows) restricted to labelled records."""
    corpus = prepare_corpus(load_records(spark, data_dir))
    return corpus.filter(F.col("relevant").isNotNull()).select(
        "record_id", "relevant", combine_keep("title", "abstract").alias("text"))


def _counts_row(prefix: str, y, d) -> list:
    return [F.count_if(y & d).alias(f"{prefix}tp"), F.count_if(~y & d).alias(f"{prefix}fp"),
            F.count_if(~y & ~d).alias(f"{prefix}tn"), F.count_if(y & ~d).alias(f"{prefix}fn")]


def _metrics_cols(prefix: str) -> list:
    tp, fp, tn, fn = (F.col(f"{prefix}{c}") for c in ("tp", "fp", "tn", "fn"))
    p, r = ratio(tp, tp + fp), ratio(tp, tp + fn)
    return [tp.alias("true_positives"), fp.alias("false_positives"), tn.alias("true_negatives"),
            fn.alias("false_negatives"), p.alias("precision"), r.alias("recall"),
            fbeta(p, r, 1.0).alias("f1"), fbeta(p, r, 2.0).alias("f2")]


def two_mode_report(scored: DataFrame, group: list[str], label: str, score: str,
                    balanced: str, high_recall: str) -> DataFrame:
    """Rows (group..., mode) for the default and the high-recall decision, one pass each.

    Both confusion tables come from one aggregate; a group whose high-recall
    decision is null on every row gets no high_recall row. ROC AUC and the
    best work saved come from the group's score curve.
    """
    y = F.col(label)
    counts = scored.groupBy(*group).agg(
        F.count(F.lit(1)).alias("rows"),
        *_counts_row("b_", y, F.col(balanced)),
        *_counts_row("h_", y, F.col(high_recall)),
        F.count(F.col(high_recall)).alias("h_known"))
    bal = counts.select(*group, F.lit("balanced").alias("mode"), "rows", *_metrics_cols("b_"))
    hr = counts.filter(F.col("h_known") > 0).select(
        *group, F.lit("high_recall").alias("mode"), "rows", *_metrics_cols("h_"))
    points = ev.pr_points(ev.score_points(scored, group, label=label, score=score))
    areas = ev.curve_areas(points, group).select(*group, "roc_auc")
    wss = ev.wss_best(points, group, TARGET).select(*group, "wss")
    return bal.unionByName(hr).join(areas, group, "left").join(wss, group, "left")


def holdout_eval(spark: SparkSession, data_dir: str, split_run: int = SPLIT_RUN) -> DataFrame:
    """Every stored model on the test records, at its own decision and at its high-recall threshold.

    The threshold is chosen on validation records and never retuned; a model without relevant ones has no
    high-recall row. A record's split is the one that run ``split_run`` scored it in.
    """
    folder = new_run_folder(spark, "holdout_eval")
    records = labelled_records(spark, data_dir)
    split = load_predictions(spark, data_dir, F.col("run_id") == split_run).select("record_id", "split")
    scored = score_records(records, read_table(spark, data_dir, "models"), read_table(spark, data_dir, "model_terms"))
    scored.select("model_id", "record_id", F.round("score", 9).alias("score"), "decision").join(
        records.select("record_id", "relevant"), "record_id").join(split, "record_id").write.parquet(f"{folder}/scores")
    report_holdout(spark.read.parquet(f"{folder}/scores")).write.parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


def report_holdout(scored: DataFrame) -> DataFrame:
    """A row per model and mode from scored (model_id, record_id, relevant, split, score, decision)."""
    points = ev.pr_points(ev.score_points(scored.where("split = 'val'"), ["model_id"], "relevant", "score"))
    thresholds = ev.threshold_highest(points, ["model_id"], TARGET).select("model_id", "threshold")
    test = scored.where("split = 'test'").join(thresholds, "model_id", "left")
    report = two_mode_report(test.withColumn("high", F.col("score") >= F.col("threshold")), ["model_id"], "relevant",
                             "score", "decision", "high")
    return report.join(thresholds, "model_id", "left").select(
        "model_id", "mode", F.when(F.col("mode") == "high_recall", F.col("threshold")).alias("threshold"),
        "rows", *METRIC_COLUMNS, "roc_auc", "wss")


def split_counts(docs: DataFrame, n_max: int) -> DataFrame:
    """(record_id, term, count) of n-grams 1..n_max."""
    return fe.counts_within_rows(docs, n_max=n_max)


def fit_text_model(counts: DataFrame, labels: DataFrame, train_ids: DataFrame, kind: str,
                   text: tu.TextSetting, alpha: float = 1.0, norm: bool = False,
                   threshold: float = 0.1) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Vocabulary and weights fitted on training rows; TF-IDF of all rows.

    Returns (vocab, weights, feats) with feats (record_id, term, idx, value).
    """
    train_counts = counts.join(train_ids, "record_id", "left_semi")
    n_train = train_ids.count()
    kept = counts.filter(F.size(F.split("term", " ")) <= text.ngram_max)
    vocab = fe.fit_vocabulary(train_counts.filter(F.size(F.split("term", " ")) <= text.ngram_max),
                              n_train, text.min_df, text.max_df, text.max_features)
    feats = fe.tfidf(kept, vocab, text.max_features)
    train_feats = feats.join(train_ids, "record_id", "left_semi")
    train_labels = labels.join(train_ids, "record_id", "left_semi")
    if kind == "cnb":
        weights = mo.complement_nb(train_feats, train_labels, key=("term",), alpha=alpha, norm=norm)
    elif kind == "cosine":
        weights = mo.centroid(train_feats, train_labels, key=("term",))
    else:
        weights = mo.fit_linear(train_feats, sp.class_weights(train_labels), vocab, kind).withColumnRenamed("feature", "term")
    return vocab, weights, feats


def score_rows(feats: DataFrame, weights: DataFrame, rows: DataFrame, kind: str,
               max_features: int, threshold: float = 0.1) -> DataFrame:
    """(record_id, relevant, margin, score, decision) for the given rows. A weight without a term is the intercept."""
    f = feats.join(rows.select("record_id"), "record_id", "left_semi")
    dots = mo.dot_scores(f, weights, key=("term",), known_max=max_features)
    out = rows.join(dots.select("record_id", "dot", "x2", "w2"), "record_id", "left")
    dot = F.coalesce(F.col("dot"), F.lit(0.0))
    if kind == "cosine":
        w2 = weights.agg(F.sum(F.col("coefficient") * F.col("coefficient")).alias("w2_all"))
        out = mo.with_totals(out, w2)
        score = mo.cosine(dot, F.coalesce("x2", F.lit(0.0)), F.col("w2_all"))
        return out.select("record_id", "relevant", dot.alias("margin"), score.alias("score"),
                          (score >= threshold).alias("decision"))
    intercept = weights.where("term IS NULL").first()
    margin = dot + F.lit(intercept["coefficient"] if intercept else 0.0)
    return out.select("record_id", "relevant", margin.alias("margin"),
                      (margin if kind == "svm" else mo.sigmoid(margin)).alias("score"), (margin > 0).alias("decision"))


def run_experiment(docs: DataFrame, split: DataFrame, folder: str, kind: str = "cnb",
                   text: tu.TextSetting = tu.TextSetting(min_df=3, max_df=0.9, max_features=10_000,
                                                         ngram_max=3),
                   alpha: float = 1.0, norm: bool = False, cos_threshold: float = 0.1,
                   target: float = TARGET, counts: DataFrame | None = None) -> DataFrame:
    """Fit on training rows, choose the high-recall threshold on validation rows, report.

    Writes validation predictions, the fitted model tables and one metrics
    record with the settings; returns the two metric rows (balanced, high_recall).
    """
    spark = docs.sparkSession
    labels = docs.select("record_id", "relevant")
    train_ids = split.filter(F.col("split") == "train").select("record_id")
    val = split.filter(F.col("split") == "val").select("record_id").join(labels, "record_id")
    if counts is None:
        split_counts(docs, text.ngram_max).write.parquet(f"{folder}/counts")
        counts = spark.read.parquet(f"{folder}/counts")
    vocab, weights, feats = fit_text_model(counts, labels, train_ids, kind, text, alpha, norm)
    weights.write.parquet(f"{folder}/model/weights")
    vocab.write.parquet(f"{folder}/model/vocabulary")
    weights = spark.read.parquet(f"{folder}/model/weights")
    scored = score_rows(feats, weights, val, kind, text.max_features, cos_threshold)
    scored.write.parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    points = ev.pr_points(ev.score_points(scored.withColumn("g", F.lit(0)), ["g"], "relevant", "score"))
    thr_row = ev.threshold_highest(points, ["g"], target).select("threshold").first()
    threshold = float(thr_row["threshold"]) if thr_row else None
    hr = (F.col("score") >= F.lit(threshold)) if threshold is not None else F.lit(None).cast("boolean")
    report = two_mode_report(scored.withColumn("g", F.lit(0)).withColumn("hr", hr), ["g"], "relevant",
                             "score", "decision", "hr")
    settings = {"model": kind, **asdict(text), "target_recall": target}
    if kind == "cnb":
        settings.update(alpha=alpha, norm=norm)
    elif kind == "cosine":
        settings.update(cos_threshold=cos_threshold)
    else:
        settings.update(c=1.0)
    out = report.select(
        "mode", F.lit(kind).alias("model"),
        F.when(F.col("mode") == "high_recall", F.lit(threshold)).otherwise(
            F.lit(DEFAULT_CUTS.get(kind, cos_threshold))).cast("double").alias("threshold"),
        *METRIC_COLUMNS, "roc_auc", "wss", F.lit(json.dumps(settings, sort_keys=True)).alias("settings"))
    out.coalesce(1).write.json(f"{folder}/metrics")
    return spark.read.schema(out.schema).json(f"{folder}/metrics")


def experiment_run(spark: SparkSession, data_dir: str, kind: str = "cnb") -> DataFrame:
    """One screening experiment on the prepared labelled corpus (seeded 80/10/10 split). kind: cnb, cosine, logreg or svm."""
    docs = prepared_labelled(spark, data_dir)
    split = sp.stratified_split(docs.select("record_id", "relevant"), SEED)
    folder = new_run_folder(spark, "experiment_run")
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    out = run_experiment(docs, split, folder, kind)
    return out.select("mode", "model", "threshold", *METRIC_COLUMNS, "roc_auc", "wss")


def validate_together(docs: DataFrame, split: DataFrame, folder: str, texts: list[tu.TextSetting],
                      models: list[tu.NbSetting | tu.CosineSetting]) -> DataFrame:
    """Scores and decisions on validation rows of every text and model setting, all fitted together on training rows.

    The fitted models and the scores (tcfg, mcfg, record_id, relevant, margin, score, decision, settings) are stored.
    """
    margins, fitted = tu.validated(docs, split, texts, models)
    fitted.write.parquet(f"{folder}/models")
    cosine = F.array(*[F.lit(isinstance(m, tu.CosineSetting)) for m in models])[F.col("mcfg")]
    cut = F.array(*[F.lit(m.threshold if isinstance(m, tu.CosineSetting) else 0.0) for m in models])[F.col("mcfg")]
    settings = F.array(*[F.array(*[F.lit(json.dumps({**asdict(t), **asdict(m)}, sort_keys=True)) for m in models]) for t in texts])
    margins.select("*", F.when(cosine, F.col("margin")).otherwise(mo.sigmoid(F.col("margin"))).alias("score"),
                   F.when(cosine, F.col("margin") >= cut).otherwise(F.col("margin") > cut).alias("decision"),
                   settings[F.col("tcfg")][F.col("mcfg")].alias("settings")).write.parquet(f"{folder}/predictions")
    return docs.sparkSession.read.parquet(f"{folder}/predictions")


def report_together(scored: DataFrame, group: list[str]) -> DataFrame:
    """two_mode_report of each group, with its settings and the threshold that keeps the target recall."""
    points = ev.pr_points(ev.score_points(scored, group, "relevant", "score"))
    thresholds = ev.threshold_highest(points, group, TARGET).select(*group, "threshold").join(
        scored.select(*group, "settings").distinct(), group, "right").persist()
    report = two_mode_report(scored.join(F.broadcast(thresholds.drop("settings")), group, "left").withColumn(
        "high", F.col("score") >= F.col("threshold")), group, "relevant", "score", "decision", "high")
    return report.join(F.broadcast(thresholds), group, "left")


# -- cross-validation and searches -------------------------------------------

CV_TEXT = tu.TextSetting(min_df=3, max_df=0.9, max_features=10_000, ngram_max=2)


def _folds(docs: DataFrame, k: int) -> DataFrame:
    return sp.stratified_kfold(docs.select("record_id", "relevant"), k, SEED)


def cross_validate(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Mean and population deviation over stratified folds of the refitted pipeline's metrics."""
    lab = labelled_records(spark, data_dir)
    docs = lab.select("record_id", "relevant", combine_keep("title", "abstract").alias("text"))
    folds = _folds(docs, k)
    scores = cut_lineage(tu.cv_scores(docs, folds, k, [CV_TEXT], [tu.NbSetting(1.0, False)]))
    per_fold = tu.fold_metrics(scores, with_auc=True)
    long = per_fold.select("fold", F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v"))
        for m in ("precision", "recall", "f1", "roc_auc")])).alias("m")).select("fold", "m.*")
    return long.groupBy("metric").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("std"),
                                      F.count("v").cast("int").alias("folds"))


GRID_TEXT = [tu.TextSetting(min_df=a, max_df=b, max_features=10_000, ngram_max=n)
             for a in (1, 3, 5) for b in (0.9, 1.0) for n in (1, 2)]
GRID_NB = [tu.NbSetting(alpha=a, norm=z) for a in (0.1, 1.0) for z in (False, True)]


def search(docs: DataFrame, folds: DataFrame, k: int, text_grid, nb_grid) -> DataFrame:
    return tu.rank_configs(tu.summarize(tu.cv_metrics(docs, folds, k, text_grid, nb_grid), text_grid, nb_grid))


def refit_and_store(docs: DataFrame, best: dict, folder: str) -> None:
    """Fit the chosen configuration on all the given rows and write its tables."""
    spark = docs.sparkSession
    fe.vocabulary(fe.term_totals(docs, best["ngram_max"]), docs.count(), best["min_df"], best["max_df"],
                  best["max_features"]).write.parquet(f"{folder}/model/vocabulary")
    vocab = spark.read.parquet(f"{folder}/model/vocabulary")
    feats = fe.entries(fe.tfidf_vectors(docs.select("relevant", "text"), vocab, best["ngram_max"]), vocab)
    mo.complement_nb(feats, None, key=("term",), alpha=best["alpha"], norm=best["norm"]).write.parquet(f"{folder}/model/weights")
    spark.createDataFrame([(json.dumps(best, sort_keys=True, default=str),)], "settings string") \
        .write.json(f"{folder}/model/settings")


def grid_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validate 48 naive Bayes configurations in one job; refit and store the best."""
    lab = labelled_records(spark, data_dir)
    docs = lab.select("record_id", "relevant", combine_keep("title", "abstract").alias("text"))
    folds = _folds(docs, k)
    folder = new_run_folder(spark, "grid_search")
    ranked = search(docs, folds, k, GRID_TEXT, GRID_NB)
    ranked.write.parquet(f"{folder}/search")
    ranked = spark.read.parquet(f"{folder}/search")
    best = ranked.filter("best").first().asDict()
    refit_and_store(docs, best, folder)
    return ranked.select("config_id", "min_df", "max_df", "ngram_max", "alpha", "norm",
                         "mean_test_f1", "mean_test_recall", "mean_test_precision", "best")


SEARCH_TEXT = [tu.TextSetting(min_df=a, max_df=b, max_features=m, ngram_max=n)
               for a in (1, 2, 3, 5, 10) for b in (0.85, 0.9, 0.95, 1.0)
               for m in (5_000, 10_000, 20_000) for n in (2, 3)]
SEARCH_NB = [tu.NbSetting(alpha=a, norm=z) for a in (0.1, 0.5, 1.0, 2.0, 5.0) for z in (False, True)]


def model_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Stage-one search over the full text grid and the naive Bayes grid on training rows.

    Refits the best mean-F1 configuration on all training rows, and evaluates
    it and the high-recall choice on the validation rows.
    """
    docs = prepared_labelled(spark, data_dir)
    split = sp.stratified_split(docs.select("record_id", "relevant"), SEED)
    folder = new_run_folder(spark, "model_search")
    split.write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    train = docs.join(split.filter(F.col("split") == "train"), "record_id", "left_semi")
    folds = _folds(train, k)
    tu.cv_metrics(train, folds, k, SEARCH_TEXT, SEARCH_NB).write.parquet(f"{folder}/folds")
    per_fold = spark.read.parquet(f"{folder}/folds")
    ranked = tu.rank_configs(tu.summarize(per_fold, SEARCH_TEXT, SEARCH_NB), TARGET)
    ranked.write.parquet(f"{folder}/search")
    ranked = spark.read.parquet(f"{folder}/search")
    best = ranked.filter("best").first().asDict()
    refit_and_store(train, best, f"{folder}/best")
    chosen = [ranked.filter(name).first() for name in ("best", "high_recall")]
    texts = [tu.TextSetting(c["min_df"], c["max_df"], c["max_features"], c["ngram_max"]) for c in chosen]
    # each choice has its own text and model setting
    own = validate_together(docs, split, f"{folder}/validate", texts, [tu.NbSetting(c["alpha"], c["norm"]) for c in chosen])
    report_together(own.where("tcfg = mcfg"), ["tcfg", "mcfg"]).withColumn(
        "choice", F.when(F.col("tcfg") == 0, "best").otherwise("high_recall")).write.json(f"{folder}/validate/metrics")
    return ranked.select("config_id", "settings", "mean_test_f1", "mean_test_recall",
                         "mean_test_precision", "rank", "best", "high_recall")


# -- ablation over variants ---------------------------------------------------

ABLATION_MODELS = ("cnb", "cosine")
ABLATION_NORMALIZATIONS = ("none", "stemming", "lemmatization")
ABLATION_NGRAMS = (1, 2, 3)


def normalized_docs(docs: DataFrame, normalization: str, lexicon: DataFrame | None = None) -> DataFrame:
    """docs with text replaced by its stemmed or lemmatized form."""
    from screenspark.plans import features as pf
    if normalization == "none":
        return docs
    if normalization == "stemming":
        norm = docs.select("record_id", pf.stem_texts("text").alias("normalized_text"))
    elif normalization == "lemmatization":
        norm = pf.lemmatize(docs.select("record_id", "text"), lexicon)
    else:
        raise ValueError(f"unknown normalization: {normalization}")
    return docs.drop("text").join(norm.withColumnRenamed("normalized_text", "text"), "record_id")


def ablation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model x normalization x n-gram variant on one shared split; validation metrics.

    The split is drawn once. N-grams are counted once per normalization, and all its variants are
    fitted together.
    """
    docs = prepared_labelled(spark, data_dir)
    folder = new_run_folder(spark, "ablation_matrix")
    docs.write.parquet(f"{folder}/texts")
    docs = spark.read.parquet(f"{folder}/texts")
    sp.stratified_split(docs.select("record_id", "relevant"), SEED).write.parquet(f"{folder}/split")
    split = spark.read.parquet(f"{folder}/split")
    lexicon = read_table(spark, data_dir, "lexicon")
    texts = [tu.TextSetting(min_df=3, max_df=0.9, max_features=10_000, ngram_max=n) for n in ABLATION_NGRAMS]
    models = {"cnb": tu.NbSetting(), "cosine": tu.CosineSetting()}
    scored = None
    for normalization in ABLATION_NORMALIZATIONS:
        own = validate_together(normalized_docs(docs, normalization, lexicon), split, f"{folder}/{normalization}", texts,
                                [models[m] for m in ABLATION_MODELS]).withColumn("normalization", F.lit(normalization))
        scored = own if scored is None else scored.unionByName(own)
    scored = scored.withColumns({"model": F.array(*map(F.lit, ABLATION_MODELS))[F.col("mcfg")],
                                 "ngram_max": F.array(*map(F.lit, ABLATION_NGRAMS))[F.col("tcfg")]})
    report = report_together(scored, ["model", "normalization", "ngram_max"])
    report.write.json(f"{folder}/metrics")
    rows = F.col("true_positives") + F.col("false_positives") + F.col("true_negatives") + F.col("false_negatives")
    return spark.read.schema(report.schema).json(f"{folder}/metrics").where("mode = 'balanced'").select(
        "model", "normalization", "ngram_max", rows.alias("rows"),
        (F.col("true_positives") + F.col("false_negatives")).alias("positives"),
        "true_positives", "false_positives", "f1", "recall", "roc_auc", "wss")


# -- stage-two search: normalization and SMOTE inside every fold -------------

SMOTE_SEARCH_NORMALIZATIONS = ("stemming", "lemmatization")
SMOTE_SEARCH_TEXT = tu.TextSetting(min_df=3, max_df=0.9, max_features=10_000, ngram_max=2)
SMOTE_SEARCH_NB = [tu.NbSetting(alpha=a, norm=z) for a in (0.1, 1.0) for z in (False, True)]


def balanced_sums(rows: DataFrame, folds: dict[int, tu.Fold], sums: dict[tuple[int, int], np.ndarray],
                  folder: str) -> dict[tuple[int, int], np.ndarray]:
    """Class sums of each fold's training rows together with their SMOTE rows, which are stored; for one text setting."""
    found = dict(sums)
    for f, fold in folds.items():
        train = rows.where(F.col("fold") != f)
        sizes = sp.class_counts(train)
        if len(sizes) < 2:
            continue
        small = min(sizes, key=lambda c: (sizes[c], c))
        vectors = tu.fold_vectors(train.where(F.col("relevant") == small), fold).persist()
        sa.smote_vectors(vectors.select(F.lit(0).alias("part"), "record_id", "idx", "val"), 1, sizes[small],
                         max(sizes.values()) - sizes[small]).write.parquet(f"{folder}/fold={f}")
        vectors.unpersist()
        # a row per term of the vocabulary
        made = rows.sparkSession.read.parquet(f"{folder}/fold={f}").select(F.explode(F.arrays_zip("idx", "val")).alias("e")).groupBy(
            "e.idx").agg(F.sum("e.val").alias("value")).toArrow()
        more = np.zeros(len(fold.idf))
        more[made["idx"].to_numpy()] = made["value"].to_numpy()
        found[f, 0] = found[f, 0] + np.outer([not small, small], more[fold.held[0]])
    return found


def smote_search(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Cross-validated naive Bayes settings with stemmed or lemmatized text and SMOTE in every fold.

    SMOTE runs on each fold's training rows only, after that fold's own
    vocabulary is fitted, so no held-out row shapes a synthetic row.
    """
    docs = prepared_labelled(spark, data_dir)
    split = sp.stratified_split(docs.select("record_id", "relevant"), SEED)
    folder = new_run_folder(spark, "smote_search")
    split.write.parquet(f"{folder}/split")
    train = docs.join(spark.read.parquet(f"{folder}/split").filter(F.col("split") == "train"),
                      "record_id", "left_semi")
    folds = _folds(train, k)
    folds.write.parquet(f"{folder}/folds")
    folds = spark.read.parquet(f"{folder}/folds")
    train.write.parquet(f"{folder}/train")
    train = spark.read.parquet(f"{folder}/train")
    lexicon = read_table(spark, data_dir, "lexicon")
    for normalization in SMOTE_SEARCH_NORMALIZATIONS:
        nd = normalized_docs(train, normalization, lexicon)
        _, rows, kept, sums = tu.fitted_folds(nd.select("record_id", "text"), folds, k, [SMOTE_SEARCH_TEXT])
        sums = spark.sparkContext.broadcast(balanced_sums(rows, kept.value, sums.value, f"{folder}/synthetic/normalization={normalization}"))
        tu.each_margin(tu.held_out_margins(rows, kept, sums, SMOTE_SEARCH_NB, "relevant"), len(SMOTE_SEARCH_NB)).select(
            "fold", "mcfg", "record_id", "relevant", "margin").write.parquet(f"{folder}/scores/normalization={normalization}")
    scores = spark.read.parquet(f"{folder}/scores")
    y, d = F.col("relevant"), F.col("margin") > 0
    per_fold = scores.groupBy("normalization", "mcfg", "fold").agg(
        F.count_if(y & d).alias("tp"), F.count_if(~y & d).alias("fp"), F.count_if(y & ~d).alias("fn"))
    per_fold = per_fold.select("normalization", "mcfg", "fold",
                               ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                               ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))
    per_fold = per_fold.withColumn("f1", fbeta("precision", "recall", 1.0))
    summary = per_fold.groupBy("normalization", "mcfg").agg(
        F.avg("f1").alias("mean_test_f1"), F.avg("recall").alias("mean_test_recall"),
        F.avg("precision").alias("mean_test_precision"))
    grid = spark.createDataFrame(
        [(n, i, ni * len(SMOTE_SEARCH_NB) + i + 1, s.alpha, s.norm)
         for ni, n in enumerate(SMOTE_SEARCH_NORMALIZATIONS) for i, s in enumerate(SMOTE_SEARCH_NB)],
        "normalization string, mcfg int, config_id long, alpha double, norm boolean")
    ranked = tu.rank_configs(grid.join(summary, ["normalization", "mcfg"], "left"), TARGET)
    return ranked.select("config_id", "normalization", "alpha", "norm", "mean_test_f1", "mean_test_recall",
                         "mean_test_precision", "rank", "best")
