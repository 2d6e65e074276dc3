"""Classifiers on long feature tables: closed-form fits, MLlib fits, and scoring.

All four model kinds reduce to a weight per feature, so every fit returns a
weights table ``(feature, coefficient)`` (plus an intercept) and one scorer
serves them all. Closed-form fits (complement naive Bayes, centroid cosine)
are grouped aggregates over the non-zero entries; the logistic and SVM fits
hand MLlib sparse vectors that are read from a table.

Weights tables are model-sized (bounded by the vocabulary), so scoring joins
them to the record-sized feature table by broadcast when a size check allows,
and by a shuffle join otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenspark.operators import features as fe
from screenspark.operators import svm
from screenspark.session import new_run_folder

# A side of at most this many rows is broadcast to every task.
BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame, known_max: int | None = None, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast df when its row count is provably at most ``limit``.

    A statically known bound (e.g. max_features) avoids the count; otherwise
    the count runs on the (already aggregated) side itself.
    """
    n = known_max if known_max is not None else df.count()
    return F.broadcast(df) if n <= limit else df


def with_totals(df: DataFrame, totals: DataFrame, group: Sequence[str] = (), how: str = "inner") -> DataFrame:
    """Attach per-group totals; without groups the one total row is read and added as literals."""
    if group:
        return df.join(totals, list(group), how)
    row = totals.first()
    return df.select("*", *[F.lit(row[c] if row is not None else None).alias(c) for c in totals.columns])


def complement_nb(features: DataFrame, labels: DataFrame | None, key: Sequence[str] = ("feature",),
                  group: Sequence[str] = (), alpha: float = 1.0, norm: bool = False,
                  label: str = "relevant") -> DataFrame:
    """Complement naive Bayes weight per feature: w[true] - w[false].

    s[c,f] = alpha + sum of values over rows not of class c;
    L[c,f] = ln(s[c,f] / sum_f s[c,f]); w = -L, or L / sum_f L with norm.
    ``group`` keys (e.g. fold, config) fit many models in the same job.
    Without ``labels``, the features have a column of them.
    """
    g, k = list(group), list(key)
    joined = features if labels is None else features.join(labels.select("record_id", *g, label), ["record_id", *g])
    sums = joined.groupBy(*g, *k).agg(
        F.sum(F.when(F.col(label), F.col("value")).otherwise(0.0)).alias("pos_sum"),
        F.sum(F.when(~F.col(label), F.col("value")).otherwise(0.0)).alias("neg_sum"))
    # complement of class true is the negative rows, and vice versa
    s = (sums.withColumn("s_true", F.col("neg_sum") + alpha)
             .withColumn("s_false", F.col("pos_sum") + alpha))
    totals = s.groupBy(*g).agg(F.sum("s_true").alias("t_true"), F.sum("s_false").alias("t_false"))
    logged = with_totals(s, totals, g)
    logged = (logged.withColumn("l_true", F.log(F.col("s_true") / F.col("t_true")))
                    .withColumn("l_false", F.log(F.col("s_false") / F.col("t_false"))))
    if norm:
        sums_l = logged.groupBy(*g).agg(F.sum("l_true").alias("sl_true"), F.sum("l_false").alias("sl_false"))
        logged = with_totals(logged, sums_l, g)
        w_true = F.col("l_true") / F.col("sl_true")
        w_false = F.col("l_false") / F.col("sl_false")
    else:
        w_true, w_false = -F.col("l_true"), -F.col("l_false")
    return logged.select(*g, *k, (w_true - w_false).alias("coefficient"))


def centroid(features: DataFrame, labels: DataFrame, key: Sequence[str] = ("feature",),
             group: Sequence[str] = (), label: str = "relevant") -> DataFrame:
    """Mean feature vector of the positive rows, one row per non-zero feature."""
    g, k = list(group), list(key)
    pos = labels.filter(F.col(label)).select("record_id", *g)
    n_pos = pos.groupBy(*g).agg(F.count(F.lit(1)).alias("n_pos"))
    # features have many rows per record, so they stay where they are while the positive ids are few
    sums = features.join(small_side(pos), ["record_id", *g]).groupBy(*g, *k).agg(F.sum("value").alias("s"))
    joined = with_totals(sums, n_pos, g)
    return joined.select(*g, *k, (F.col("s") / F.col("n_pos")).alias("coefficient"))


def dot_scores(features: DataFrame, weights: DataFrame, key: Sequence[str] = ("feature",),
               group: Sequence[str] = (), known_max: int | None = None) -> DataFrame:
    """Per (group, record): x.w, |x|^2 over the record's features, and the weights' |w|^2.

    Records with no feature do not appear; callers left-join from their records.
    """
    g, k = list(group), list(key)
    w = small_side(weights.select(*g, *k, "coefficient"), known_max)
    xw = features.join(w, [*g, *k], "left")
    per = xw.groupBy(*g, "record_id").agg(
        F.sum(F.col("value") * F.coalesce(F.col("coefficient"), F.lit(0.0))).alias("dot"),
        F.sum(F.col("value") * F.col("value")).alias("x2"))
    w2 = weights.groupBy(*g).agg(F.sum(F.col("coefficient") * F.col("coefficient")).alias("w2"))
    return with_totals(per, w2, g, "left")


def cosine(dot, x2, w2):
    """x.w / (|x| |w|), 0 when either norm is 0."""
    den = F.sqrt(x2) * F.sqrt(w2)
    return F.when(den > 0, dot / den).otherwise(F.lit(0.0))


def sigmoid(x):
    return 1.0 / (1.0 + F.exp(-x))


def record_vectors(features: DataFrame) -> DataFrame:
    """(record_id, idx, val) arrays per record, sorted by idx."""
    per = features.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("idx").cast("int").alias("i"),
                                             F.col("value").cast("double").alias("v")))).alias("e"))
    return per.select("record_id", F.transform("e", lambda s: s["i"]).alias("idx"),
                      F.transform("e", lambda s: s["v"]).alias("val"))


def stored_vectors(rows: DataFrame, size: int, *others: str) -> DataFrame:
    """rows (others, idx, val) with MLlib sparse vectors, features, in place of the arrays.

    Spark SQL has no sparse-vector constructor. A vector is stored as its type (0), size, rising indices
    and values, so a table of such columns can be read as one of vectors, without any Python per row.
    """
    folder = new_run_folder(rows.sparkSession, "vectors")
    vector = F.struct(F.lit(0).cast("byte").alias("type"), F.lit(size).alias("size"),
                      F.col("idx").alias("indices"), F.col("val").alias("values"))
    kept = rows.select(*others)
    rows.select(*others, vector.alias("features")).write.parquet(folder)
    return rows.sparkSession.read.schema(T.StructType([*kept.schema.fields, T.StructField("features", VectorUDT())])).parquet(folder)


def fit_linear(features: DataFrame, labels: DataFrame, vocab: DataFrame, kind: str = "logreg",
               c: float = 1.0, penalty: str = "l2", weight: str = "weight", label: str = "relevant",
               max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """fit_vectors of labelled records, whose features are a row (record_id, idx, value) each."""
    none = F.array()
    vectors = labels.select("record_id", label, weight).join(record_vectors(features), "record_id", "left").withColumns(
        {"idx": F.coalesce("idx", none.cast("array<int>")), "val": F.coalesce("val", none.cast("array<double>"))})
    return fit_vectors(vectors, vocab, kind, c, penalty, weight, label, max_iter, tol)


def fit_vectors(vectors: DataFrame, vocab: DataFrame, kind: str = "logreg", c: float = 1.0, penalty: str = "l2",
                weight: str = "weight", label: str = "relevant", max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """Class-weighted logistic regression (MLlib) or linear SVM on vectors (label, weight, idx, val).

    Both minimize penalty + C * sum weight * loss. MLlib minimizes mean weighted
    loss + regParam * penalty; regParam = 1 / (C * sum of weights) gives the same
    optimum. max_iter, tol and penalty are for logistic regression; the SVM stops
    at a known distance from its optimum. Returns (feature, coefficient) rows plus
    one row with a null feature holding the intercept.
    """
    size = vocab.count()
    if kind == "svm":
        fitted = svm.fit_vectors(vectors, size, c, weight, label)
        coef, bias = fitted[:-1].tolist(), float(fitted[-1])
    elif kind == "logreg":
        data = stored_vectors(vectors.withColumn("label", F.col(label).cast("double")), size, "label", weight)
        total_weight = data.agg(F.sum(weight)).first()[0]
        model = LogisticRegression(regParam=1.0 / (c * total_weight), elasticNetParam=1.0 if penalty == "l1" else 0.0,
                                   standardization=False, fitIntercept=True, weightCol=weight,
                                   maxIter=max_iter, tol=tol, family="binomial").fit(data)
        coef, bias = model.coefficients.toArray().tolist(), float(model.intercept)
    else:
        raise ValueError(f"unknown linear model kind: {kind}")
    # the coefficient array is model-sized: one value per vocabulary term
    spark = vectors.sparkSession
    coef_df = spark.createDataFrame(list(enumerate(coef)), "idx int, coefficient double")
    terms = vocab.select(F.col("term").alias("feature"), "idx").join(F.broadcast(coef_df), "idx")
    intercept = spark.createDataFrame([(None, bias)], "feature string, coefficient double")
    return terms.select("feature", "coefficient").unionByName(intercept)


def platt(margins: DataFrame, label: str = "relevant", margin: str = "margin",
          max_iter: int = 1000, tol: float = 1e-12) -> tuple[float, float, int]:
    """Sigmoid p = 1 / (1 + exp(a f + b)) fitted to margins with smoothed targets.

    Targets are (P+1)/(P+2) for positives and 1/(Q+2) for negatives. Each row
    is emitted once as each class, weighted t and 1 - t, so an unregularized
    weighted logistic regression on the one margin feature gives -a and -b.
    """
    counts = margins.agg(F.count_if(F.col(label)).alias("p"), F.count_if(~F.col(label)).alias("q")).first()
    p, q = counts["p"], counts["q"]
    t = F.when(F.col(label), F.lit((p + 1.0) / (p + 2.0))).otherwise(F.lit(1.0 / (q + 2.0)))
    base = margins.select(F.col(margin).cast("double").alias("f"), t.alias("t"))
    both = base.select("f", F.explode(F.array(
        F.struct(F.lit(1.0).alias("label"), F.col("t").alias("w")),
        F.struct(F.lit(0.0).alias("label"), (1.0 - F.col("t")).alias("w")))).alias("r"))
    data = both.select(F.array(F.col("f")).alias("fa"), "r.label", "r.w")
    from pyspark.ml.functions import array_to_vector
    data = data.select(array_to_vector("fa").alias("features"), "label", "w")
    model = LogisticRegression(regParam=0.0, standardization=False, fitIntercept=True, weightCol="w",
                               maxIter=max_iter, tol=tol, family="binomial").fit(data)
    return -float(model.coefficients[0]), -float(model.intercept), p + q


def stored_text_scores(docs: DataFrame, text_terms: DataFrame, n_max: int = 3) -> DataFrame:
    """(model_id, record_id, dot, x2) of the text features of stored models, for every record that has some.

    Terms are counted, weighted and summed within the record's row: no row per record and term is made.
    text_terms (model_id, feature, idf, coefficient) has the size of the models and goes to every task.
    """
    known = text_terms.where("idf IS NOT NULL").select(
        "model_id", "feature", "idf", F.coalesce("coefficient", F.lit(0.0)).alias("coefficient")).toArrow()
    terms = pc.unique(known["feature"])
    place, owner = pc.index_in(known["feature"], value_set=terms).to_numpy(), known["model_id"].to_numpy()
    models = {m: (place[owner == m], known["idf"].to_numpy()[owner == m], known["coefficient"].to_numpy()[owner == m])
              for m in np.unique(owner).tolist()}
    shared = docs.sparkSession.sparkContext.broadcast(models)
    size, names = len(terms), ["model_id", "record_id", "dot", "x2"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = np.repeat(np.arange(len(batch)), batch["idx"].value_lengths().to_numpy())
            idx, weight = batch["idx"].flatten().to_numpy(), 1 + np.log(batch["count"].flatten().to_numpy())
            for model, (place, *values) in shared.value.items():
                idf, coefficient = np.zeros((2, size))
                idf[place], coefficient[place] = values
                raw = weight * idf[idx]
                length = np.sqrt(np.bincount(row, raw * raw, len(batch)))
                has = np.flatnonzero(length)
                dot = np.bincount(row, raw * coefficient[idx], len(batch))[has] / length[has]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(has), model)), batch["record_id"].take(pa.array(has)),
                                                  pa.array(dot), pa.array(np.ones(len(has)))], names)

    return fe.known_terms(docs.select("record_id", "text"), terms, n_max).mapInArrow(
        run, "model_id long, record_id long, dot double, x2 double")


def score_stored(docs: DataFrame, rule_long: DataFrame, tag_long: DataFrame,
                 models: DataFrame, terms: DataFrame, n_max: int = 3) -> DataFrame:
    """Margin, score, decision and high-recall decision per (model, record).

    docs: (record_id, text); rule_long: (record_id, feature) of set flags;
    tag_long: (record_id, feature) of a record's tags. Text features are
    sublinear tf x idf, L2-normalized over the model's text features present
    in the record.
    """
    terms = terms.dropDuplicates(["model_id", "source", "feature"])
    by_source = {s: small_side(terms.filter(F.col("source") == s)
                               .select("model_id", "feature", "coefficient"))
                 for s in ("rules", "tags")}
    text = stored_text_scores(docs, terms.filter(F.col("source") == "text"), n_max)
    ones = [rule_long.join(by_source["rules"], "feature"), tag_long.join(by_source["tags"], "feature")]
    flat = [o.groupBy("model_id", "record_id").agg(F.sum("coefficient").alias("dot"),
                                                     F.count(F.lit(1)).cast("double").alias("x2"))
            for o in ones]
    parts = text.unionByName(flat[0]).unionByName(flat[1]).groupBy("model_id", "record_id").agg(
        F.sum("dot").alias("dot"), F.sum("x2").alias("x2"))
    w2 = terms.groupBy("model_id").agg(F.sum(F.col("coefficient") * F.col("coefficient")).alias("w2"))
    # one row per stored model, read back to the driver to fan every record out to them
    info = [r.asDict() for r in models.select("model_id", "kind", "intercept", "threshold")
            .join(w2, "model_id", "left").collect()]
    fan = F.explode(F.array(*[F.struct(F.lit(m["model_id"]).cast("long").alias("model_id"),
                                       F.lit(m["kind"]).alias("kind"),
                                       F.lit(m["intercept"]).cast("double").alias("intercept"),
                                       F.lit(m["threshold"]).cast("double").alias("threshold"),
                                       F.lit(m["w2"] or 0.0).cast("double").alias("w2"))
                              for m in info]))
    base = docs.select("record_id", fan.alias("m")).select("record_id", "m.*")
    out = base.join(parts, ["model_id", "record_id"], "left").fillna(0.0, ["dot", "x2"])
    margin = F.col("intercept") + F.col("dot")
    score = (F.when(F.col("kind") == "cosine", cosine(F.col("dot"), F.col("x2"), F.col("w2")))
             .when(F.col("kind") == "svm", margin).otherwise(sigmoid(margin)))
    return (out.withColumn("margin", margin).withColumn("score", score)
            .withColumn("decision", F.when(F.col("kind") == "cosine", F.col("score") >= 0.1)
                        .otherwise(F.col("margin") > 0))
            .withColumn("high_recall", F.col("score") >= F.col("threshold"))
            .select("model_id", "record_id", "margin", "score", "decision", "high_recall"))
