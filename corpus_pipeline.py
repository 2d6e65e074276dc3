"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before it kept and returns them with the same
columns; the last returns packed pieces. Between stages the documents are stored as Parquet,
so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.llm.bpe import added_tokens_of_file, ranks_of_file, tokenizer_file
from screenspark.llm.line_dedup import without_boilerplate
from screenspark.llm.near_dups import near_duplicates
from screenspark.llm.packing import pack
from screenspark.llm.quality_model import fit, score
from screenspark.llm.quality_rules import judged, only_kept, references
from screenspark.session import new_run_folder


def classified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier scores 0.5 or more."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return score(docs, fit(docs, labels)).where("score >= 0.5").select(docs.columns)


def by_the_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break no quality rule."""
    return only_kept(judged(docs, references(docs))).select(docs.columns)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without boilerplate lines; those that held nothing else go."""
    cleaned = without_boilerplate(docs).where("removed_lines = 0 OR trim(text) != ''")
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each class of near duplicates, once; those without an id stay."""
    known = docs.where("doc_id IS NOT NULL")
    kept = near_duplicates(known).where("doc_id = class_id").select("doc_id").distinct()
    once = known.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)
    return once.unionByName(docs.where("doc_id IS NULL"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack(docs.select("doc_id", "text"), ranks_of_file(spark, tokenizer_file("byte_bpe_50k.tiktoken")),
                added_tokens=added_tokens_of_file(spark, tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", classified),
    ("quality rules", by_the_rules),
    ("line dedup", without_common_lines),
    ("n-gram Jaccard join", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in sf_dir; returns the packed pieces."""
    folder = new_run_folder(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
