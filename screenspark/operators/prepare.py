"""Corpus preparation: metadata filters with an audit trail, cleaning, required fields.

Every step is a narrow projection or filter on the records, so the whole
preparation runs in the scan stage; the funnel counts are one aggregate.
Filters see raw values and run in a fixed order (year, then publication
type, then the optional language test); the exclusion log names the first
criterion a record fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenspark.functions.text import clean_text, combine_keep, combine_skip

MIN_YEAR = 2000
# Language codes and names kept by the optional language filter, exact match.
ACCEPTED_LANGUAGES = ["eng", "fre", "english", "french", "en", "fr"]


def year_fails(year: Column, min_year: int = MIN_YEAR) -> Column:
    """True when the year is known and before min_year; unknown years pass."""
    return F.coalesce(year < min_year, F.lit(False))


def pubtype_reason(types: Column) -> Column:
    """'meta-analysis', 'generic review' or null (kept).

    Elements are lowercased, never trimmed or split, so 'Journal Article; Review'
    and ' Review ' are not plain reviews.
    """
    low = F.transform(F.coalesce(types, F.array().cast("array<string>")),
                      lambda t: F.lower(F.coalesce(t, F.lit(""))))
    meta = F.exists(low, lambda t: t.contains("meta-analysis") | t.contains("meta analysis"))
    plain = F.exists(low, lambda t: t == "review")
    systematic = F.exists(low, lambda t: t.contains("systematic review"))
    return (F.when(meta, F.lit("meta-analysis"))
             .when(plain & ~systematic, F.lit("generic review")))


def language_ok(language: Column, accepted=ACCEPTED_LANGUAGES) -> Column:
    return language.isNull() | F.lower(F.trim(language)).isin(*accepted)


def with_exclusion(records: DataFrame, use_language: bool = False,
                   min_year: int = MIN_YEAR) -> DataFrame:
    """Add criterion, value and reason of the first failed filter (null: kept)."""
    year = F.col("publication_year")
    reason = pubtype_reason(F.col("publication_types"))
    lang_fail = ~language_ok(F.col("language")) if use_language else F.lit(False)
    criterion = (F.when(year_fails(year, min_year), F.lit("publication_year"))
                  .when(reason.isNotNull(), F.lit("publication_type"))
                  .when(lang_fail, F.lit("language")))
    value = (F.when(criterion == "publication_year", year.cast("string"))
              .when(criterion == "publication_type", F.array_join(F.col("publication_types"), "; "))
              .when(criterion == "language", F.col("language")))
    why = (F.when(criterion == "publication_year",
                  F.concat(F.lit(f"Published before {min_year}: "), year.cast("string")))
            .when(criterion == "publication_type", F.concat(F.lit("Excluded "), reason))
            .when(criterion == "language", F.lit("Language not accepted")))
    return (records.withColumn("criterion", criterion).withColumn("value", value)
                   .withColumn("reason", why))


def exclusion_log(records: DataFrame, use_language: bool = False) -> DataFrame:
    """One row per dropped record with its first failed criterion."""
    marked = with_exclusion(records, use_language)
    return marked.filter(F.col("criterion").isNotNull()).select(
        "record_id", "pmid", F.substring("title", 1, 100).alias("title_head"), "relevant",
        "criterion", "value", "reason")


def filter_funnel(records: DataFrame, use_language: bool = False) -> DataFrame:
    """Input rows, rows excluded per criterion, kept rows and retention rate."""
    marked = with_exclusion(records, use_language)
    c = F.col("criterion")
    agg = marked.agg(
        F.count(F.lit(1)).alias("original_count"),
        F.count_if(c == "publication_year").alias("excluded_by_year"),
        F.count_if(c == "publication_type").alias("excluded_by_pub_type"),
        F.count_if(c == "language").alias("excluded_by_language"))
    total = F.col("excluded_by_year") + F.col("excluded_by_pub_type") + F.col("excluded_by_language")
    return agg.select(
        "original_count", "excluded_by_year", "excluded_by_pub_type", "excluded_by_language",
        total.alias("excluded_total"), (F.col("original_count") - total).alias("included_count"),
        F.when(F.col("original_count") > 0,
               (F.col("original_count") - total) / F.col("original_count"))
         .otherwise(F.lit(0.0)).alias("retention"))


def apply_filters(records: DataFrame, use_language: bool = False) -> DataFrame:
    return with_exclusion(records, use_language).filter(F.col("criterion").isNull()).drop(
        "criterion", "value", "reason")


def clean_columns(records: DataFrame, cols=("title", "abstract")) -> DataFrame:
    """Clean the text columns in place; a missing text column is added as ''."""
    out = records
    for c in cols:
        out = out.withColumn(c, clean_text(c) if c in records.columns else F.lit(""))
    return out


def drop_untitled(records: DataFrame) -> DataFrame:
    """Drop rows whose cleaned title is empty; abstract '' where null."""
    return (clean_columns(records).filter(F.col("title") != "")
            .withColumn("abstract", F.coalesce(F.col("abstract"), F.lit(""))))


def combined_text(records: DataFrame) -> DataFrame:
    return records.select("record_id", combine_keep("title", "abstract").alias("combined"),
                          combine_skip("title", "abstract").alias("combined_skip"))
