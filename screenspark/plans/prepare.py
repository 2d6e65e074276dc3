"""Preparing the screening corpus from raw exported records.

Queries over the records table: cleaning, year extraction, metadata filters
with their audit trail and funnel, text combination, rule features, loading
the corpus and the full preparation job that writes corpus, log and funnel.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.functions import rules
from screenspark.functions.text import clean_text, combine_keep, year_from_date
from screenspark.operators import prepare as prep
from screenspark.plans.common import load_records
from screenspark.session import new_run_folder

log = logging.getLogger(__name__)

CORPUS_COLUMNS = ["record_id", "pmid", "topic_id", "title", "abstract", "relevant",
                  "publication_year", "publication_types", "language", "mesh_terms"]


def text_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned title and abstract of every record."""
    return load_records(spark, data_dir).select(
        "record_id", clean_text("title").alias("title"), clean_text("abstract").alias("abstract"))


def year_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year found in the free-text date, and the year used (the stored column wins)."""
    r = load_records(spark, data_dir)
    from_date = year_from_date("publication_date")
    year = F.col("publication_year") if "publication_year" in r.columns else from_date
    return r.select("record_id", from_date.alias("year_from_date"), year.cast("int").alias("year"))


def required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with a non-empty cleaned title; missing abstracts become ''."""
    r = load_records(spark, data_dir).select("record_id", "title", "abstract")
    kept = prep.drop_untitled(r)
    dropped = r.count() - kept.count()
    log.info("required_fields: dropped %d records without a title", dropped)
    return kept.select("record_id", "title", "abstract")


def year_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records published in 2000 or later, or of unknown year."""
    r = load_records(spark, data_dir)
    return r.filter(~prep.year_fails(F.col("publication_year"))).select(
        "record_id", "publication_year")


def pubtype_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep flag and reason of the publication-type filter for every record."""
    reason = prep.pubtype_reason(F.col("publication_types"))
    return load_records(spark, data_dir).select(
        "record_id", reason.isNull().alias("keep"), reason.alias("reason"))


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records in English, French or of unknown language (an optional filter)."""
    return load_records(spark, data_dir).filter(prep.language_ok(F.col("language"))).select(
        "record_id", "language")


def exclusion_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit trail of records dropped by the metadata filters, written as a table."""
    logged = prep.exclusion_log(load_records(spark, data_dir))
    path = new_run_folder(spark, "exclusion_log")
    logged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input, excluded per criterion, kept rows and retention of the filters."""
    return prep.filter_funnel(load_records(spark, data_dir))


def text_combine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title and abstract joined, keeping and skipping empty parts."""
    return prep.combined_text(load_records(spark, data_dir))


def rule_phrase_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight phrase-list flags of every record on title plus abstract."""
    text = combine_keep("title", "abstract")
    return load_records(spark, data_dir).select("record_id", *rules.phrase_flags(text))


def rule_numeric_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age range, sample size, small case studies and the population exclusion flag."""
    text = combine_keep("title", "abstract")
    return load_records(spark, data_dir).select("record_id", *rules.numeric_flags(text))


def corpus_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus as models read it: label kept (null stays null), abstract '' when null,
    unknown year 0; one row per record, nothing filtered."""
    r = load_records(spark, data_dir)
    out = r.select("record_id", "title", F.coalesce("abstract", F.lit("")).alias("abstract"),
                   "relevant", F.coalesce("publication_year", F.lit(0)).alias("publication_year"),
                   "publication_date", "publication_types", "language", "mesh_terms")
    counts = out.agg(F.count(F.lit(1)).alias("rows"), F.count_if("relevant").alias("positives")).first()
    log.info("corpus_load: %d records, %d relevant", counts["rows"], counts["positives"])
    return out


def prepare_corpus(records: DataFrame, use_language: bool = False) -> DataFrame:
    """Filters on raw values, then cleaning and the required title."""
    kept = prep.apply_filters(records, use_language)
    cleaned = prep.clean_columns(kept).filter(F.col("title") != "")
    return cleaned.select(*CORPUS_COLUMNS)


def prepare_job(spark: SparkSession, data_dir: str, use_language: bool = False) -> DataFrame:
    """Raw exported records to the screening corpus; writes corpus, log and funnel.

    Every run writes into a new folder, so a rerun after a stop replaces the
    output instead of adding to it. Returns the corpus as written.
    """
    records = load_records(spark, data_dir)
    folder = new_run_folder(spark, "prepare_job")
    prepare_corpus(records, use_language).write.parquet(f"{folder}/corpus")
    prep.exclusion_log(records, use_language).write.parquet(f"{folder}/exclusion_log")
    prep.filter_funnel(records, use_language).write.parquet(f"{folder}/funnel")
    return spark.read.parquet(f"{folder}/corpus")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect).

_R = "WITH r AS (SELECT DISTINCT * FROM records)"

_CLEAN = ("trim(regexp_replace(regexp_replace(coalesce({c}, ''), "
          "'[\\t-\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+', ' ', 'g'), '\\p{{Cc}}', '', 'g'))")

TEXT_CLEAN_SQL = _R + f"""
SELECT record_id, {_CLEAN.format(c='title')} AS title, {_CLEAN.format(c='abstract')} AS abstract
FROM r"""

YEAR_EXTRACT_SQL = _R + """
SELECT record_id,
       CAST(nullif(regexp_extract(publication_date, '(19|20)[0-9]{2}', 0), '') AS INTEGER)
         AS year_from_date,
       publication_year AS year
FROM r"""

REQUIRED_FIELDS_SQL = _R + f""",
c AS (SELECT record_id, {_CLEAN.format(c='title')} AS title,
             {_CLEAN.format(c='abstract')} AS abstract FROM r)
SELECT record_id, title, abstract FROM c WHERE title <> ''"""

YEAR_FILTER_SQL = _R + """
SELECT record_id, publication_year FROM r
WHERE publication_year >= 2000 OR publication_year IS NULL"""

_PUBTYPE_REASON = """CASE
  WHEN len(list_filter(list_transform(coalesce(publication_types, []), lambda x: lower(coalesce(x, ''))),
           lambda x: x LIKE '%meta-analysis%' OR x LIKE '%meta analysis%')) > 0 THEN 'meta-analysis'
  WHEN len(list_filter(list_transform(coalesce(publication_types, []), lambda x: lower(coalesce(x, ''))),
           lambda x: x = 'review')) > 0
   AND len(list_filter(list_transform(coalesce(publication_types, []), lambda x: lower(coalesce(x, ''))),
           lambda x: x LIKE '%systematic review%')) = 0 THEN 'generic review'
END"""

PUBTYPE_FILTER_SQL = _R + f""",
c AS (SELECT record_id, {_PUBTYPE_REASON} AS reason FROM r)
SELECT record_id, reason IS NULL AS keep, reason FROM c"""

LANGUAGE_FILTER_SQL = _R + """
SELECT record_id, language FROM r
WHERE language IS NULL OR lower(trim(language)) IN ('eng', 'fre', 'english', 'french', 'en', 'fr')"""

_MARKED = _R + f""",
m AS (SELECT *, {_PUBTYPE_REASON} AS pt_reason FROM r),
x AS (SELECT *, CASE WHEN publication_year < 2000 THEN 'publication_year'
                     WHEN pt_reason IS NOT NULL THEN 'publication_type' END AS criterion FROM m)"""

EXCLUSION_LOG_SQL = _MARKED + """
SELECT record_id, pmid, substring(title, 1, 100) AS title_head, relevant, criterion,
       CASE WHEN criterion = 'publication_year' THEN CAST(publication_year AS VARCHAR)
            ELSE array_to_string(publication_types, '; ') END AS value,
       CASE WHEN criterion = 'publication_year'
            THEN 'Published before 2000: ' || CAST(publication_year AS VARCHAR)
            ELSE 'Excluded ' || pt_reason END AS reason
FROM x WHERE criterion IS NOT NULL"""

FILTER_FUNNEL_SQL = _MARKED + """
SELECT count(*) AS original_count,
       count(*) FILTER (WHERE criterion = 'publication_year') AS excluded_by_year,
       count(*) FILTER (WHERE criterion = 'publication_type') AS excluded_by_pub_type,
       0::BIGINT AS excluded_by_language,
       count(criterion) AS excluded_total,
       count(*) - count(criterion) AS included_count,
       CASE WHEN count(*) > 0 THEN (count(*) - count(criterion))::DOUBLE / count(*) ELSE 0 END
         AS retention
FROM x"""

TEXT_COMBINE_SQL = _R + """
SELECT record_id, coalesce(title, '') || ' ' || coalesce(abstract, '') AS combined,
       concat_ws(' ', nullif(trim(title), ''), nullif(trim(abstract), '')) AS combined_skip
FROM r"""

CORPUS_LOAD_SQL = _R + """
SELECT record_id, title, coalesce(abstract, '') AS abstract, relevant,
       coalesce(publication_year, 0) AS publication_year, publication_date, publication_types,
       language, mesh_terms
FROM r"""

PREPARE_JOB_SQL = _MARKED + f""",
c AS (SELECT record_id, pmid, topic_id, {_CLEAN.format(c='title')} AS title,
             {_CLEAN.format(c='abstract')} AS abstract, relevant, publication_year,
             publication_types, language, mesh_terms
      FROM x WHERE criterion IS NULL)
SELECT * FROM c WHERE title <> ''"""

# RE2 has no lookaround: boundaries are consumed instead, which gives the same
# matches for existence tests and for the leftmost extraction used here.
_W = "[^\\p{L}\\p{N}_]"
_B0, _B1 = f"(?:^|{_W})", f"(?:{_W}|$)"


def _phrase_expr(name: str) -> str:
    alts = [p.replace("-", "\\-") for p in rules.MEDICAL_RULES[name]]
    if name == "supported_intervention":
        alts.append("linear accelerator.*?radiosurgery")
    pattern = f"(?i){_B0}(?:{'|'.join(alts)}){_B1}"
    return f"CAST(regexp_matches(t, '{pattern}') AS INTEGER)"


def _phrase_sql(name: str) -> str:
    return f"{_phrase_expr(name)} AS {name}"


_TEXT = "WITH r AS (SELECT DISTINCT * FROM records), " \
        "x AS (SELECT record_id, coalesce(title, '') || ' ' || coalesce(abstract, '') AS t FROM r)"

RULE_PHRASE_FLAGS_SQL = _TEXT + "\nSELECT record_id,\n  " + ",\n  ".join(
    _phrase_sql(n) for n in rules.PHRASE_FLAGS) + "\nFROM x"

_AGE = f"(?i){_B0}age[^\\p{{L}}\\p{{N}}_\\n].*?([0-9]{{1,2}})[-–][0-9]{{1,2}}"
_SIZE = (f"(?i){_B0}(?:n ?= ?([0-9]+){_B1}|"
         f"([0-9]+)[\\t-\\r\\x{{1C}}-\\x{{1F}}\\x{{85}}\\p{{Z}}]+patients?{_B1})")
_CASE = f"(?i){_B0}case (?:study|report){_B1}"

RULE_NUMERIC_FLAGS_SQL = _TEXT + f""",
f AS (SELECT record_id, t,
             CAST(nullif(regexp_extract(t, '{_AGE}', 1), '') AS INTEGER) AS age_low,
             coalesce(nullif(regexp_extract(t, '{_SIZE}', 1), ''),
                      nullif(regexp_extract(t, '{_SIZE}', 2), '')) AS size_text,
             regexp_matches(t, '{_CASE}') AS case_study,
             {_phrase_expr('pediatric_population')} AS ped,
             {_phrase_expr('pregnancy_mention')} AS preg,
             {_phrase_expr('excluded_malformation')} AS malf
      FROM x),
g AS (SELECT *, TRY_CAST(size_text AS DECIMAL(38,0)) AS size FROM f)
SELECT record_id,
       CAST(coalesce(age_low < 18, false) AS INTEGER) AS under18_mention,
       CAST(size_text IS NOT NULL AND coalesce(size < 30, false) AS INTEGER) AS patients_under_30,
       CAST(case_study AND (size_text IS NULL OR coalesce(size < 10, false)) AS INTEGER)
         AS case_study_few_patients,
       CAST(coalesce(age_low < 18, false) OR ped = 1 OR preg = 1 OR malf = 1 AS INTEGER)
         AS combined_population_exclusion,
       age_low, TRY_CAST(size_text AS INTEGER) AS sample_size
FROM g"""
