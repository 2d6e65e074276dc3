import math
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from screenspark.operators import features as fe
from screenspark.plans import features as plan

from helpers import assert_same, duck

CASES = [
    ("ngram_counts", plan.ngram_counts, plan.NGRAM_COUNTS_SQL),
    ("vocabulary_fit", plan.vocabulary_fit, plan.VOCABULARY_FIT_SQL),
    ("tfidf", plan.tfidf, plan.TFIDF_SQL),
    ("tag_multi_hot", plan.tag_multi_hot, plan.TAG_MULTI_HOT_SQL),
    ("tag_word_bag", plan.tag_word_bag, plan.TAG_WORD_BAG_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, fn, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), duck(odd, sql))


def test_tfidf_example(spark):
    docs = spark.createDataFrame([(1, "aa bb aa"), (2, "aa cc"), (3, "aa bb")], "record_id long, text string")
    counts = fe.ngram_counts(docs, n_max=1)
    vocab = fe.fit_vocabulary(counts, 3, min_df=1, max_df=1.0)
    got = {(r.record_id, r.term): r.value for r in fe.tfidf(counts, vocab).collect()}
    assert abs(got[(1, "aa")] - 0.795961) < 1e-6 and abs(got[(1, "bb")] - 0.605349) < 1e-6
    for rec in (1, 2, 3):
        assert abs(sum(v * v for (r, _), v in got.items() if r == rec) - 1) < 1e-12


def test_ngram_counts_law(spark, sf01):
    counts = plan.ngram_counts(spark, sf01)
    uni = counts.filter(~F.col("term").contains(" ")).agg(F.sum("count")).first()[0]
    tokens = plan.raw_docs(plan.load_records(spark, sf01)).select(
        F.size(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]{2,}"), 0)).alias("n")
    ).agg(F.sum("n")).first()[0]
    assert uni == tokens


def test_feature_union_sources(spark, sf01):
    u = plan.feature_union(spark, sf01)
    sources = {r.source for r in u.select("source").distinct().collect()}
    assert sources == {"text", "rules", "tags"}
    assert u.filter(F.col("value") == 0).count() == 0
    assert u.groupBy("record_id", "source", "feature").count().filter("count > 1").count() == 0


_WS = re.compile(r"\s+")
_CTRL = re.compile(r"[\x00-\x1f\x7f-\x9f]")


def _clean(t):
    return _CTRL.sub("", _WS.sub(" ", t or "")).strip()


def _docs(data_dir):
    r = pd.read_parquet(os.path.join(data_dir, "records.parquet")).drop_duplicates("record_id")
    return {row.record_id: _clean(row.title) + " " + _clean(row.abstract) for row in r.itertuples()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_lemmatize_brute_force(spark, folder):
    d = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    lex = pd.read_parquet(os.path.join(d, "lexicon.parquet"))
    forms = dict(zip(lex.form, lex.lemma))
    got = {r.record_id: r.normalized_text for r in plan.corpus_lemmatize(spark, d).collect()}
    want = {k: " ".join(forms.get(t, t) for t in v.split()) for k, v in _docs(d).items()}
    assert got == want


def test_lemmatize_empty_lexicon(spark):
    docs = spark.createDataFrame([(1, " a  b c"), (2, "")], "record_id long, text string")
    lex = spark.createDataFrame([], "form string, lemma string")
    got = {r.record_id: r.normalized_text for r in plan.lemmatize(docs, lex).collect()}
    assert got == {1: "a b c", 2: ""}


def test_counts_within_rows_equal_grouped_counts_in_little_memory(spark):
    # made-up texts: repeated words, no words, no text, letters beyond ASCII
    docs = spark.createDataFrame([(1, "Aa bb aa BB aa"), (2, ""), (3, None), (4, "zz"), (5, "Ärzte x_ ٣٣ ärzte x_")],
                                 "record_id long, text string")
    for n in (1, 3):
        found = {tuple(r) for r in fe.counts_within_rows(docs, n_max=n).collect()}
        assert found == {tuple(r) for r in fe.ngram_counts(docs, n_max=n).collect()}
    assert fe.counts_within_rows(docs.limit(0)).count() == 0
    # no aggregate holds the terms of a whole task
    plan = fe.counts_within_rows(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan


def test_tfidf_within_rows_equals_tfidf(spark):
    # made-up records, one without known terms
    docs = spark.createDataFrame([(1, "aa bb aa cc"), (2, "bb cc bb cc"), (3, "zz"), (4, None), (5, "cc aa bb")],
                                 "record_id long, text string")
    counts = fe.ngram_counts(docs)
    vocab = fe.fit_vocabulary(counts, 5, 2, 1.0, 6)
    want = {(r.record_id, r.term, r.idx): r.value for r in fe.tfidf(counts, vocab).collect()}
    vectors = fe.tfidf_vectors(docs, vocab)
    got = {(r.record_id, r.term, r.idx): r.value for r in fe.entries(vectors, vocab).collect()}
    assert vectors.count() == 5 and set(got) == set(want)
    assert all(abs(got[key] - want[key]) < 1e-12 for key in want)


def test_terms_summed_within_batches_equal_sums_of_counts(spark):
    # made-up texts in two folds, one without words
    docs = spark.createDataFrame([(1, "aa bb aa", 0), (2, "bb aa bb aa", 1), (3, None, 1), (4, "aa bb", 1)],
                                 "record_id long, text string, fold int").repartition(2)
    want = {r.term: (r.df, r.cf) for r in fe.ngram_counts(docs, n_max=3).groupBy("term").agg(
        F.count("*").alias("df"), F.sum("count").alias("cf")).collect()}
    assert {r.term: (r.df, r.cf) for r in fe.term_totals(docs, 3).collect()} == want
    folds = {r.term: [tuple(x) for x in r.own] for r in fe.term_totals(docs, 3, fold="fold", k=2).collect()}
    assert folds["aa"] == [(1, 2), (2, 3)] and folds["bb aa bb"] == [(0, 0), (1, 1)] and set(folds) == set(want)
    # what Python returns has a row per batch and term
    assert "Generate" not in fe.term_totals(docs)._jdf.queryExecution().executedPlan().toString()


def test_vectors_of_fit_records_equal_their_features(spark):
    # made-up records: one not screened, one without text
    rows = [(1, True, "red stone", "red knife"), (2, False, "stone", None), (3, None, "red red", "stone"), (4, False, None, None)]
    records = spark.createDataFrame(rows, "record_id long, relevant boolean, title string, abstract string")
    setting = {"min_df": 1, "max_df": 1.0, "max_features": 4}
    vocab, counts = plan.fitted_vocabulary(records, **setting)
    want = {(r.record_id, r.idx): r.value for r in fe.tfidf(counts, vocab).collect()}
    vectors = {r.record_id: r for r in plan.fitted_vectors(records, **setting)[1].collect()}
    assert {i: r.relevant for i, r in vectors.items()} == {1: True, 2: False, 4: False}
    got = {(i, at): value for i, r in vectors.items() for at, value in zip(r.idx, r.val)}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
