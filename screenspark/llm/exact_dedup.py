"""Exact duplicates by deterministic block naming.

Each text, with every run of white space replaced by one space, is cut into blocks of
BLOCK_BYTES. The distinct blocks are sorted, and a block's name is its number. Then each
pair of neighbouring names is named the same way, and so on, until a document has one name:
documents have the same name at the same level exactly when their texts are equal.

Blocks are looked up by SHA-256; a digest shared by two different blocks stops the job, so
names are free of collisions. A null text is an empty one. A row repeated with its id is the
same document and comes out once. A null id stays last in its group. No rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.session import cut_lineage

BLOCK_BYTES = 8192
SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACE, " ")


def _named(keys: DataFrame, order: list[str]) -> DataFrame:
    """Number distinct rows: sorted within each hash partition, partitions one after the other."""
    return keys.distinct().sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id())


def block_names(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: id, text_sha256, and its identity (level, name)."""
    text = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).cast("binary").alias("text"))
    count = F.greatest(F.lit(1), F.ceil(F.length("text") / block_bytes)).cast("int")
    blocks = text.select(
        "id", F.sha2("text", 256).alias("text_sha256"), count.alias("left"),
        F.posexplode(F.transform(F.sequence(F.lit(0), count - 1),
                                 lambda i: F.substring(F.col("text"), i * block_bytes + 1, F.lit(block_bytes)))
                     ).alias("at", "block")).withColumn("digest", F.unhex(F.sha2("block", 256)))
    names = cut_lineage(_named(blocks.select("digest", "block"), ["block"]).select("digest", "name"))
    if names.groupBy("digest").count().where("count > 1").head(1):
        raise ValueError("two different blocks have the same SHA-256")
    rows = cut_lineage(blocks.drop("block").join(names, "digest").drop("digest"))

    level, done = 0, []
    while True:
        done.append(rows.where("left = 1").select("id", "text_sha256", F.lit(level).alias("level"), "name"))
        rows = rows.where("left > 1")
        if not rows.head(1):
            break
        level += 1
        pairs = rows.groupBy("id", "text_sha256", F.ceil(F.col("left") / 2).cast("int").alias("left"),
                             F.floor(F.col("at") / 2).cast("int").alias("at")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"))
        pairs = cut_lineage(pairs)
        names = cut_lineage(_named(pairs.select("first", "second"), ["first", "second"]))
        rows = cut_lineage(pairs.join(names, ["first", "second"]).drop("first", "second"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    return found.distinct()


def duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: its id, keep_id (the smallest id with an equal text), group_size, kept and text_sha256."""
    named = cut_lineage(block_names(docs, id_col, text_col))
    groups = named.groupBy("level", "name").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return named.join(groups, ["level", "name"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256")


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact copies among all documents."""
    return duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))


#: The same by grouping whole normalised texts.
DEDUPLICATED_DOCUMENTS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents)
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = min(doc_id) OVER g AS kept, sha256(text) AS text_sha256
FROM t WINDOW g AS (PARTITION BY text)
"""
