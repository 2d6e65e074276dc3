"""Audits of what an evaluation rests on: leaks from training records, and the criteria of the screening protocol."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.functions import rules
from screenspark.functions.metrics import fbeta, ratio
from screenspark.functions.text import clean_text, combine_keep
from screenspark.operators import prepare as prep
from screenspark.plans.common import labelled_predictions, labelled_records, load_predictions, load_records
from screenspark.plans.jobs import SPLIT_RUN
from screenspark.session import cut_lineage, new_run_folder


def article_keys(records: DataFrame) -> DataFrame:
    """(record_id, article) with up to two names of the article that a record is of: its pmid, and its text.

    Texts are equal when title and abstract are, whatever their case and white space; both have to be there.
    """
    title, abstract = (F.lower(clean_text(c)) for c in ("title", "abstract"))
    # a digest instead of the text, which may be long
    text = F.when((title != "") & (abstract != ""), F.sha2(F.to_json(F.array(title, abstract)), 256))
    names = F.array_compact(F.array(F.concat(F.lit("pmid "), F.col("pmid").cast("string")), text))
    return records.select("record_id", F.explode(names).alias("article"))


def seen_records(evaluated: DataFrame, taught: DataFrame) -> DataFrame:
    """(record_id, taught_ids) of evaluated records that are the same article as taught ones."""
    both = article_keys(evaluated).join(
        article_keys(taught).select("article", F.col("record_id").alias("taught_id")), "article")
    return both.groupBy("record_id").agg(F.array_sort(F.collect_set("taught_id")).alias("taught_ids"))


def leakage_audit(spark: SparkSession, data_dir: str, split_run: int = SPLIT_RUN) -> DataFrame:
    """Each run's recall and F1 on all its held-out records, and on those whose article no training record is of.

    The seen records are stored, each with the training records of the same article.
    """
    split = load_predictions(spark, data_dir, F.col("run_id") == split_run).select("record_id", F.col("split").alias("part"))
    records = load_records(spark, data_dir).join(split, "record_id")
    folder = new_run_folder(spark, "leakage_audit")
    seen_records(records.where("part IN ('val', 'test')"), records.where("part = 'train' AND relevant IS NOT NULL")
                 ).write.parquet(f"{folder}/seen")
    seen = spark.read.parquet(f"{folder}/seen").select("record_id", F.lit(True).alias("seen"))
    held = records.where("part IN ('val', 'test')").select("record_id").join(seen, "record_id", "left")
    rows = labelled_predictions(spark, data_dir).select("run_id", "record_id", "true_label", "predicted_label").join(
        held, "record_id")
    y, d, new = F.col("true_label"), F.col("predicted_label"), F.col("seen").isNull()
    counts = rows.groupBy("run_id").agg(
        F.count("*").alias("rows"), F.count("seen").alias("seen_rows"), *[
            F.count_if(c & w).alias(f"{name}{k}") for name, w in (("", F.lit(True)), ("new_", new))
            for k, c in (("tp", y & d), ("fp", ~y & d), ("fn", y & ~d))])

    def measures(name: str) -> list:
        tp, fp, fn = (F.col(f"{name}{k}") for k in ("tp", "fp", "fn"))
        return [ratio(tp, tp + fn), fbeta(ratio(tp, tp + fp), ratio(tp, tp + fn), 1.0)]
    left = F.col("rows") > F.col("seen_rows")
    return counts.select(
        "run_id", "rows", "seen_rows", *[m.alias(n) for m, n in zip(measures(""), ("recall", "f1"))],
        *[F.when(left, m).alias(n) for m, n in zip(measures("new_"), ("unseen_recall", "unseen_f1"))])


def failed_criteria(records: DataFrame) -> DataFrame:
    """records (topic_id, relevant, ...) with ``failed``: which criteria of the protocol each fails, in their order."""
    flags = rules.all_flags(combine_keep("title", "abstract"))
    marked = records.select("topic_id", "relevant", "publication_year", "language", "publication_types", *flags)

    def any_of(*names: str) -> F.Column:
        return F.greatest(*[F.col(n) for n in names]) == 1 if len(names) > 1 else F.col(names[0]) == 1
    criteria = {
        "publication_year": prep.year_fails(F.col("publication_year")),
        "language": ~prep.language_ok(F.col("language")),
        "population": any_of("pediatric_population", "pregnancy_mention", "excluded_malformation"),
        "age_mention_in_text": any_of("under18_mention"),
        "study_design": prep.pubtype_reason(F.col("publication_types")).isNotNull()
        | any_of("excluded_study_design", "case_study_few_patients"),
        "outcome_reporting": ~any_of("occlusion_reporting"),
        "intervention_exposure": ~any_of("supported_intervention"),
        "automatic_exclusion_keywords": any_of("exclusion_keywords"),
        "patient_minimum": any_of("patients_under_30"),
    }
    return marked.select("topic_id", "relevant", F.array(*[
        F.struct(F.lit(name).alias("criterion"), F.coalesce(fails, F.lit(False)).alias("fails"))
        for name, fails in criteria.items()]).alias("criteria"))


def protocol_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each topic and exclusion criterion: how many screened records fail it, and how many relevant ones that would lose."""
    marked = cut_lineage(failed_criteria(labelled_records(spark, data_dir)))
    failed = F.filter("criteria", lambda c: c["fails"])["criterion"]
    rows = marked.select("topic_id", "relevant", failed.alias("failed"), F.explode("criteria").alias("c")).select(
        "topic_id", "relevant", "failed", "c.*")
    first = F.col("fails") & (F.get("failed", F.lit(0)) == F.col("criterion"))
    return rows.groupBy("topic_id", "criterion").agg(
        F.count("*").alias("rows"), F.count_if("fails").alias("failed"),
        F.count_if(F.col("fails") & F.col("relevant")).alias("lost"), F.count_if(first).alias("first_failed"),
        F.count_if(F.col("fails") & (F.size("failed") == 1)).alias("only_failed"))
