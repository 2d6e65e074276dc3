"""Remove boilerplate lines: those that many distinct sites have.

Each line is known by the hash of its trimmed text. A HyperLogLog sketch per line hash counts
the sites that have it; sketches merge in the aggregation. Lines whose estimate is too near
the threshold to tell get an exact count of distinct sites. A line over the threshold stays
in the document with the smallest id and goes from all others, so no text vanishes altogether.

Blank lines always stay. A null text stays null; a missing site counts as one site. Other
columns are kept as they are, and every input row comes out once, repeated ones too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_SITES = 10
#: Each sketch has 2 ** LOG_REGISTERS registers.
LOG_REGISTERS = 10


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """Line keys on min_sites sites or more, each with the smallest id that has it, from rows (id, site, key)."""
    margin = 4 * 1.04 / 2 ** (LOG_REGISTERS / 2)
    spread = lines.groupBy("key").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LOG_REGISTERS))).alias("sites"),
        F.min("id").alias("first_id")).where(F.col("sites") >= (1 - margin) * min_sites - 1)
    unsure = F.col("sites") <= (1 + margin) * min_sites + 1
    exact = (lines.join(spread.where(unsure), "key").groupBy("key", "first_id", "site").agg(F.lit(1))
             .groupBy("key", "first_id").count().where(F.col("count") >= min_sites))
    return spread.where(~unsure).select("key", "first_id").unionByName(exact.select("key", "first_id"))


def without_boilerplate(docs: DataFrame, id_col: str = "doc_id", site_col: str = "source", text_col: str = "text",
                        min_sites: int = MIN_SITES) -> DataFrame:
    """docs with boilerplate lines taken out of text_col, and removed_lines: how many were."""
    lines = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                        F.explode(F.split(text_col, "\n")).alias("line")).where(F.trim("line") != "").select(
        "id", "site", _key(F.col("line")).alias("key"))
    drop = (lines.select("id", "key").join(boilerplate(lines, min_sites), "key").where(F.col("id") > F.col("first_id"))
            .groupBy("id").agg(F.collect_set("key").alias("_drop")))
    marked = docs.drop("removed_lines").join(drop.withColumnRenamed("id", "_id"), F.col(id_col) == F.col("_id"), "left")
    before = F.split(text_col, "\n")
    after = F.filter(before, lambda line: (F.trim(line) == "") | ~F.array_contains("_drop", _key(line)))
    marked = marked.withColumn("_after", F.when(F.col("_drop").isNotNull(), after))
    return marked.withColumns({
        "removed_lines": F.coalesce(F.size(before) - F.size("_after"), F.lit(0)),
        text_col: F.coalesce(F.array_join("_after", "\n"), F.col(text_col))}).drop("_id", "_drop", "_after")


def cleaned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its boilerplate lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return without_boilerplate(docs)


#: The same with exact counts of distinct sites.
CLEANED_DOCUMENTS_SQL = """
WITH lines AS (
    SELECT doc_id, coalesce(source, '') AS site, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM documents),
spread AS (
    SELECT trim(line, ' ') AS line, min(doc_id) AS first_id FROM lines WHERE trim(line, ' ') <> ''
    GROUP BY 1 HAVING count(DISTINCT site) >= 10),
marked AS (
    SELECT l.doc_id, l.line, l.line_no, s.line IS NOT NULL AND l.doc_id > s.first_id AS gone
    FROM lines l LEFT JOIN spread s ON trim(l.line, ' ') = s.line)
SELECT doc_id, any_value(source) AS source,
       CASE WHEN any_value(text) IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT gone), '') END AS text,
       count(*) FILTER (gone)::INT AS removed_lines
FROM documents LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""
