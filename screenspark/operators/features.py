"""Text, tag and rule features in long form: one row per (record, feature).

Long tables keep the work proportional to the non-zero entries. The records
arrive hash-partitioned on record_id (from de-duplication), and the per-term
counts and per-record norms are grouped on keys that contain record_id, so
Spark reuses that partitioning instead of shuffling again. The vocabulary is
bounded by ``max_features`` and is broadcast only under that bound.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenspark.functions.text import ngrams, remove_stop_words, tag_list, tag_words, tokens

# a vocabulary at most this long is broadcast to the tasks; a longer one is joined
BROADCAST_TERMS = 200_000


def grams_of_rows(tok: pa.Array, n_max: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
    """For each n up to n_max: rows, places in an array of distinct n-grams, and counts of the n-grams of lists of tokens."""
    lengths = pc.fill_null(pc.list_value_length(tok), 0).to_numpy(zero_copy_only=False)
    words = tok.flatten().dictionary_encode()
    code, known = words.indices.to_numpy().astype(np.int64), words.dictionary
    row = np.repeat(np.arange(len(tok)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(row))  # tokens from here to the row's end
    at, gram, terms = np.arange(len(row)), code, known
    for n in range(1, n_max + 1):
        if n > 1:
            more = left[at] >= n
            at = at[more]
            pair, gram = np.unique(gram[more] * len(known) + code[at + n - 1], return_inverse=True)
            terms = pc.binary_join_element_wise(
                terms.take(pa.array(pair // max(len(known), 1))), known.take(pa.array(pair % max(len(known), 1))), " ")
        each, count = np.unique(row[at] * max(len(terms), 1) + gram, return_counts=True)
        owner, each = np.divmod(each, max(len(terms), 1))
        yield owner, each, count, terms


def counted_ngrams(tok: Column, n_max: int) -> Column:
    """The distinct word n-grams of 1..n_max tokens of each row, as an array of (term, count)."""

    @F.arrow_udf("array<struct<term: string, count: bigint>>")
    def count(tok: pa.Array) -> pa.Array:
        found = [(owner, terms.take(pa.array(each)), count) for owner, each, count, terms in grams_of_rows(tok, n_max)]
        owner = np.concatenate([f[0] for f in found])
        order = np.argsort(owner, kind="stable")
        grams = pa.StructArray.from_arrays(
            [pa.concat_arrays([f[1] for f in found]).take(pa.array(order)),
             pa.array(np.concatenate([f[2] for f in found])[order].astype(np.int64))], ["term", "count"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner[order], np.arange(len(tok) + 1)).astype(np.int32)), grams)

    return count(tok)


def known_terms(docs: DataFrame, terms: pa.Array, n_max: int, text: str = "text", idf: np.ndarray | None = None) -> DataFrame:
    """docs with two arrays in place of the text: places in ``terms`` of the row's n-grams, rising, and their counts.

    With ``idf`` of the terms, the second array is val, the TF-IDF values at length 1. ``terms`` is a
    vocabulary, small enough for every task to hold.
    """
    shared = docs.sparkSession.sparkContext.broadcast((terms, idf))
    last = F.array(F.lit(0)).alias("count") if idf is None else F.array(F.lit(0.0)).alias("val")
    others = [c for c in docs.columns if c != text]
    rows = docs.select(*others, tokens(text).alias("tok"))
    schema = rows.select(*others, F.array(F.lit(0)).alias("idx"), last).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, idf = shared.value
        for batch in batches:
            found = []
            for owner, each, count, grams in grams_of_rows(batch.column(len(others)), n_max):
                place = pc.fill_null(pc.index_in(grams, value_set=terms.cast(grams.type)), -1).to_numpy()[each]
                found.append((owner[place >= 0], place[place >= 0], count[place >= 0]))
            owner, place, count = map(np.concatenate, zip(*found))
            order = np.lexsort((place, owner))  # equal texts give equal arrays
            owner, place, value = owner[order], place[order].astype(np.int32), count[order].astype(np.int32)
            if idf is not None:
                value = (1 + np.log(value)) * idf[place]
                value /= np.sqrt(np.bincount(owner, value * value, len(batch)))[owner]
            ends = pa.array(np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(others)], *(pa.ListArray.from_arrays(ends, pa.array(x)) for x in (place, value))], schema.names)

    return rows.mapInArrow(run, schema)


def ngram_counts(docs: DataFrame, text: str = "text", n_max: int = 2, stop_words=None) -> DataFrame:
    """(record_id, term, count) for the word n-grams of 1..n_max tokens."""
    tok = remove_stop_words(tokens(text), stop_words)
    grams = docs.select("record_id", F.explode(ngrams(tok, 1, n_max)).alias("term"))
    return grams.groupBy("record_id", "term").agg(F.count(F.lit(1)).alias("count"))


def counts_within_rows(docs: DataFrame, text: str = "text", n_max: int = 2) -> DataFrame:
    """ngram_counts of docs with one row per record, for counts that are stored or returned.

    They are counted within the record's row, so a task needs no table of all its records' terms.
    Rows lose the partitioning by record that ngram_counts keeps for the features of the same job.
    """
    each = docs.select("record_id", counted_ngrams(tokens(text), n_max).alias("grams"))
    return each.select("record_id", F.explode("grams").alias("g")).select("record_id", "g.term", "g.count")


def term_totals(docs: DataFrame, n_max: int = 2, text: str = "text", fold: str | None = None, k: int = 1) -> DataFrame:
    """(term, df, cf, own): how many docs have each n-gram of 1..n_max words, and how often it occurs in all.

    own is an array of the same two numbers for each value 0..k-1 of the column ``fold``. Terms are summed
    within each batch of docs, so a row per batch and term is exchanged, not one per record and term.
    """
    part = F.lit(0) if fold is None else F.col(fold)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(1).to_numpy()
            for owner, each, count, terms in grams_of_rows(batch.column(0), n_max):
                at, size = each * k + part[owner], len(terms) * k
                ends = pa.array(np.arange(len(terms) + 1) * k, pa.int32())
                yield pa.RecordBatch.from_arrays([terms, *(pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int64))) for x in (
                    np.bincount(at, minlength=size), np.bincount(at, count, size)))], ["term", "dfs", "cfs"])

    each = docs.select(tokens(text).alias("tok"), part.cast("int").alias("part")).mapInArrow(
        run, "term string, dfs array<bigint>, cfs array<bigint>")
    summed = each.groupBy("term").agg(*[F.sum(F.col(c)[i]).alias(f"{c}{i}") for i in range(k) for c in ("dfs", "cfs")])
    return summed.select(
        "term", *[sum((F.col(f"{c}s{i}") for i in range(1, k)), F.col(f"{c}s0")).alias(c) for c in ("df", "cf")],
        F.array(*[F.struct(F.col(f"dfs{i}").alias("df"), F.col(f"cfs{i}").alias("cf")) for i in range(k)]).alias("own"))


def _limit(value, n: int) -> float:
    """A document-frequency bound: an int is a count, a float a fraction of n."""
    return value if isinstance(value, int) else value * n


def fit_vocabulary(counts: DataFrame, n_docs: int, min_df=3, max_df=0.9,
                   max_features: int | None = 10_000) -> DataFrame:
    """The vocabulary of the records whose n-gram counts (record_id, term, count) these are."""
    stats = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("count").alias("cf"))
    return vocabulary(stats, n_docs, min_df, max_df, max_features)


def vocabulary(stats: DataFrame, n_docs: int, min_df=3, max_df=0.9, max_features: int | None = 10_000) -> DataFrame:
    """Terms (term, df, cf) kept by document frequency, the most frequent kept, indexed in term order."""
    stats = stats.select("term", "df", "cf")
    kept = stats.filter((F.col("df") >= _limit(min_df, n_docs)) & (F.col("df") <= _limit(max_df, n_docs)))
    if max_features is not None:
        kept = kept.orderBy(F.col("cf").desc(), F.col("term").asc()).limit(max_features)
        # at most max_features rows: one ordered window is cheap
        kept = kept.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))
    else:
        ordered = kept.orderBy("term").rdd.zipWithIndex().map(lambda p: (*p[0], p[1]))
        kept = ordered.toDF(["term", "df", "cf", "idx"]).withColumn("idx", F.col("idx").cast("int"))
    idf = F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0
    return kept.select("term", "idx", "df", "cf", idf.alias("idf"))


def _vocab_side(vocab: DataFrame, max_features: int | None) -> DataFrame:
    return F.broadcast(vocab) if max_features is not None and max_features <= BROADCAST_TERMS else vocab


def tfidf(counts: DataFrame, vocab: DataFrame, max_features: int | None = 10_000) -> DataFrame:
    """Sublinear tf times idf, scaled to unit length per record; zero entries dropped."""
    v = _vocab_side(vocab.select("term", "idx", "idf"), max_features)
    raw = counts.join(v, "term").withColumn("raw", (1.0 + F.log("count")) * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("record_id")))
    return (raw.withColumn("value", F.col("raw") / norm).filter(F.col("value") > 0)
            .select("record_id", "term", "idx", "value"))


def tfidf_vectors(docs: DataFrame, vocab: DataFrame, n_max: int = 2, text: str = "text") -> DataFrame:
    """docs with the arrays idx and val in place of the text, valued as in tfidf; for vocabularies with few terms.

    They are made within the record's row, so that no row per record and term is exchanged.
    """
    known = vocab.select("term", "idx", "idf").toArrow().sort_by("idx")
    return known_terms(docs, known["term"].combine_chunks(), n_max, text, known["idf"].to_numpy())


def entries(vectors: DataFrame, vocab: DataFrame) -> DataFrame:
    """Vectors with a row (term, idx, value) for each entry, as tfidf gives them."""
    others = [c for c in vectors.columns if c not in ("idx", "val")]
    each = vectors.select(*others, F.explode(F.arrays_zip("idx", "val")).alias("e"))
    return each.select(*others, "e.idx", F.col("e.val").alias("value")).join(
        F.broadcast(vocab.select("term", "idx")), "idx").select(*others, "term", "idx", "value")


def tag_vocabulary(records: DataFrame, fit: DataFrame) -> DataFrame:
    return (records.join(fit, "record_id", "left_semi")
            .select(F.explode(tag_list("mesh_terms")).alias("tag")).distinct())


def tag_multi_hot(records: DataFrame, fit: DataFrame) -> DataFrame:
    """(record_id, tag, 1) for each whole tag of a record seen among the fit records."""
    tags = records.select("record_id", F.explode(tag_list("mesh_terms")).alias("tag"))
    return tags.join(tag_vocabulary(records, fit), "tag", "left_semi").select(
        "record_id", "tag", F.lit(1).alias("value"))


def tag_word_bag(records: DataFrame, fit: DataFrame, max_words: int = 1000) -> DataFrame:
    """(record_id, word, 1) for the tag-string words among the most common in fit records."""
    words = records.select("record_id", F.explode(tag_words("mesh_terms")).alias("word"))
    vocab = (words.join(fit, "record_id", "left_semi").groupBy("word")
             .agg(F.count(F.lit(1)).alias("docs"))
             .orderBy(F.col("docs").desc(), F.col("word").asc()).limit(max_words).select("word"))
    # the vocabulary has at most max_words rows
    return words.join(F.broadcast(vocab), "word").select("record_id", "word", F.lit(1).alias("value"))


def rule_features(flags: DataFrame, names: list[str]) -> DataFrame:
    """Long form of 0/1 rule flag columns: one row per set flag."""
    stacked = flags.select("record_id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("feature"), F.col(n).cast("double").alias("value")) for n in names]))
        .alias("f")).select("record_id", "f.feature", "f.value")
    return stacked.filter(F.col("value") != 0)


def feature_union(text: DataFrame, rules: DataFrame, tags: DataFrame) -> DataFrame:
    """One long table (record_id, source, feature, value) of all feature families."""
    return (text.select("record_id", F.lit("text").alias("source"), F.col("term").alias("feature"),
                        F.col("value").cast("double"))
            .unionByName(rules.select("record_id", F.lit("rules").alias("source"), "feature", "value"))
            .unionByName(tags.select("record_id", F.lit("tags").alias("source"),
                                     F.col("tag").alias("feature"), F.col("value").cast("double")))
            .filter(F.col("value") != 0))
