import pytest
from pyspark.sql import functions as F
from screenspark.functions.text import clean_text, combine_keep, combine_skip, year_from_date
from screenspark.operators import prepare as prep
from screenspark.plans import prepare as plan

from helpers import assert_same, duck


def test_clean_cases(spark):
    df = spark.createDataFrame([(None,), (" a\t\nb ",), ("c \x00 d",), ("x\x85y\x7fz",)], "t string")
    assert [r[0] for r in df.select(clean_text("t")).collect()] == ["", "a b", "c  d", "x yz"]


def test_year_cases(spark):
    df = spark.createDataFrame([("1998 Dec-2001 Jan",), ("id 120195",), ("1899",), (None,)], "d string")
    assert [r[0] for r in df.select(year_from_date("d")).collect()] == [1998, 2019, None, None]


def test_filters_and_log(spark):
    rows = [(1, 1999, ["Journal Article"]), (2, 2000, ["Review"]), (3, None, ["Network Meta-Analysis"]),
            (4, 2010, ["Review", "Systematic Review"]), (5, 2010, ["Journal Article; Review"]),
            (6, 2010, None), (7, 1995, ["Review"]), (8, 2001, [" Review "])]
    df = spark.createDataFrame(rows, "record_id long, publication_year int, publication_types array<string>") \
        .withColumn("pmid", F.col("record_id")).withColumn("title", F.lit("t")) \
        .withColumn("relevant", F.lit(True)).withColumn("language", F.lit("eng"))
    kept = sorted(r.record_id for r in prep.apply_filters(df).collect())
    assert kept == [4, 5, 6, 8]
    log = {r.record_id: r.criterion for r in prep.exclusion_log(df).collect()}
    assert log == {1: "publication_year", 2: "publication_type", 3: "publication_type",
                   7: "publication_year"}
    f = prep.filter_funnel(df).first()
    assert (f.original_count, f.excluded_by_year, f.excluded_by_pub_type, f.included_count) == (8, 2, 2, 4)


def test_combine_variants(spark):
    df = spark.createDataFrame([(None, "b"), ("  ", " "), ("a ", None)], "title string, abstract string")
    got = df.select(combine_keep("title", "abstract"), combine_skip("title", "abstract")).collect()
    assert [tuple(r) for r in got] == [(" b", "b"), ("    ", ""), ("a  ", "a")]


RULE_CASES = [
    ("Age range 4-70 in 120 patients", {"under18_mention", "combined_population_exclusion"}),
    ("Mean age 40, treated 2005-2010", {"under18_mention", "combined_population_exclusion"}),
    ("A cohort study of 1,020 patients", {"included_study_design", "patients_under_30"}),
    ("A case report", {"case_study_few_patients"}),
    ("Case report, n = 12", {"patients_under_30"}),
    ("Gamma Knife occlusion rates in 30 patients", {"supported_intervention", "occlusion_reporting"}),
    ("Cavernous malformations: a meta analysis", set()),
    ("linear accelerator based\nradiosurgery", set()),
    ("linear accelerator based radiosurgery", {"supported_intervention"}),
]


CASES = [
    ("text_clean", plan.text_clean, plan.TEXT_CLEAN_SQL),
    ("year_extract", plan.year_extract, plan.YEAR_EXTRACT_SQL),
    ("required_fields", plan.required_fields, plan.REQUIRED_FIELDS_SQL),
    ("year_filter", plan.year_filter, plan.YEAR_FILTER_SQL),
    ("pubtype_filter", plan.pubtype_filter, plan.PUBTYPE_FILTER_SQL),
    ("language_filter", plan.language_filter, plan.LANGUAGE_FILTER_SQL),
    ("exclusion_log", plan.exclusion_log, plan.EXCLUSION_LOG_SQL),
    ("filter_funnel", plan.filter_funnel, plan.FILTER_FUNNEL_SQL),
    ("text_combine", plan.text_combine, plan.TEXT_COMBINE_SQL),
    ("corpus_load", plan.corpus_load, plan.CORPUS_LOAD_SQL),
    ("prepare_job", plan.prepare_job, plan.PREPARE_JOB_SQL),
    ("rule_phrase_flags", plan.rule_phrase_flags, plan.RULE_PHRASE_FLAGS_SQL),
    ("rule_numeric_flags", plan.rule_numeric_flags, plan.RULE_NUMERIC_FLAGS_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, fn, sql):
    assert_same(fn(spark, sf01), duck(sf01, sql))


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, name, fn, sql):
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(fn(spark, odd), duck(odd, sql))
