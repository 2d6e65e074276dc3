"""Quality rules: repetition counts, and how far a text's character classes and common words
lie from what is usual in its language.

References are the mean histograms of each language over all documents. A document is
rejected when the Jensen-Shannon distance (0 to 1) between its histogram and the reference is
over a limit, for character classes or for common words. Short texts have ragged histograms,
so limits are loose at first and tighten with length.

Null and empty texts have no words and fail the base rule. Documents of no stated language, or
of one with under MIN_DOCUMENTS documents, are compared with the language they are nearest to,
by character classes only: other common words than in any known language are no fault there.
Without any reference the distances are null and the base rule decides alone.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenspark.session import cut_lineage

WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: The mean of fewer documents is too ragged to serve as a reference.
MIN_DOCUMENTS = 20
#: From so many words on: the greatest distance of character classes, and of common words.
LIMITS = ((20, 0.33, 0.45), (100, 0.24, 0.36), (200, 0.19, 0.25), (500, 0.16, 0.2))

#: Frequent function words of English, French, German and Spanish.
COMMON_WORDS = (
    "the of and to in a is that for it was on with he be "
    "de la le et les des en un une du que est pour dans qui "
    "der die und den von zu das mit sich des auf ist im dem nicht "
    "el y los se del las por con no para al lo como su es"
).split()
WORDS = list(dict.fromkeys(COMMON_WORDS))


def split_words(text: Column) -> Column:
    """Words of a text; splitting at a single space needs no pattern matching."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def with_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_dup_lines and n_repeat_words of the whole text, whose words are in _words."""
    lines = F.filter(F.split(F.coalesce(F.col(text_col), F.lit("")), "\n"),
                     lambda line: F.btrim(line, F.lit(" \t\n\x0B\f\r")) != "")
    docs = docs.withColumns({"_lines": lines, "_keys": F.transform("_words", lambda w: F.xxhash64(w))})
    docs = docs.withColumns({
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.slice(
            F.transform("_keys", lambda w, i: F.xxhash64(w, *[F.get("_keys", i + k) for k in range(1, WINDOW)])),
            F.lit(1), F.greatest(F.size("_keys") - WINDOW + 1, F.lit(0)))}).drop("_lines", "_keys")
    # only texts with a repeated window sort theirs; equal windows then stand side by side
    docs = docs.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    same = lambda x, i, step: F.coalesce(F.get("_sorted", i + step)["h"] == x["h"], F.lit(False))
    docs = docs.withColumn("_repeats", F.sort_array(F.transform(
        F.filter("_sorted", lambda x, i: same(x, i, -1) | same(x, i, 1)), lambda x: x["i"]))).drop("_sorted")
    covered = F.transform("_repeats", lambda at, i: F.least(
        F.lit(WINDOW), F.coalesce(F.get("_repeats", i + 1) - at, F.lit(WINDOW))).cast("long"))
    return docs.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b), F.lit(0).cast("long"))).drop("_repeats")


def with_histograms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add _words, n_words, word_chars, n_symbols, and _classes and _common:
    shares of character classes, and of each common word and the rest."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    # each common word becomes one sign of a short string, in which signs are cheap to count
    signs = "".join(chr(0x4E00 + i) for i in range(len(WORDS)))
    listed = F.array(*map(F.lit, WORDS))
    docs = docs.withColumns({"_words": split_words(text), "_rest": F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]+", "")})
    docs = docs.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "_signs": F.array_join(F.transform(
            F.filter("_words", lambda w: w.isin(WORDS)),
            lambda w: F.substring(F.lit(signs), F.array_position(listed, w).cast("int"), F.lit(1))), "")})
    count = lambda pattern: F.length(F.regexp_replace("_rest", f"[^{pattern}]+", ""))
    docs = docs.withColumns({
        "_all": F.length(text), "n_symbols": count("#*$%&|<>").cast("long"), "_capital": count(r"\p{Lu}"),
        "_digit": count(r"\p{Nd}"), "_stop": count(".,;:!?"), "_mark": count(r"\p{P}\p{S}")})
    classes = [F.col("_all") - F.col("word_chars"), F.col("_capital"), F.col("_digit"), F.col("_stop"),
               F.col("_mark") - F.col("_stop"), F.col("word_chars") - F.col("_capital") - F.col("_digit") - F.col("_mark")]
    common = [F.length("_signs") - F.length(F.replace("_signs", F.lit(s))) for s in signs]
    common.append(F.col("n_words") - F.length("_signs"))
    return docs.withColumns({
        "_classes": F.array(*[x / F.greatest(F.col("_all"), F.lit(1)) for x in classes]),
        "_common": F.array(*[x / F.greatest(F.col("n_words"), F.lit(1)) for x in common])}).drop(
        "_all", "_rest", "_capital", "_digit", "_stop", "_mark", "_signs")


def references(docs: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Mean histograms of each language that has MIN_DOCUMENTS documents with text."""
    shares = with_histograms(docs.select(F.col(lang_col).alias("_lang"), text_col), text_col).where(
        F.col("_lang").isNotNull() & (F.length(text_col) > 0))
    sums = shares.groupBy("_lang").agg(
        F.count("*").alias("n"),
        *[F.sum(F.col("_classes")[i]).alias(f"c{i}") for i in range(6)],
        *[F.sum(F.col("_common")[i]).alias(f"w{i}") for i in range(len(WORDS) + 1)])
    return cut_lineage(sums.where(F.col("n") >= MIN_DOCUMENTS).select(
        "_lang", F.array(*[F.col(f"c{i}") / F.col("n") for i in range(6)]).alias("_usual_classes"),
        F.array(*[F.col(f"w{i}") / F.col("n") for i in range(len(WORDS) + 1)]).alias("_usual_common")))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares."""
    part = lambda a, b: F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)
    terms = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(terms, F.lit(0.0), lambda x, y: x + y) / 2))


def judged(docs: DataFrame, usual: DataFrame, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """Add the counts, base_failed, class_distance, word_distance and kept; usual: from references()."""
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             "class_distance", "word_distance", "kept"]
    found = with_counts(with_histograms(docs.drop(*added), text_col), text_col)
    found = found.join(F.broadcast(usual), F.col(lang_col) == F.col("_lang"), "left")
    own = F.col("_lang").isNotNull()
    every = usual.agg(F.collect_list(F.struct("_usual_classes", "_usual_common")).alias("_every"))
    found = found.join(F.broadcast(every), ~own, "left")
    apart = lambda r: F.struct(distance(F.col("_classes"), r["_usual_classes"]).alias("classes"),
                               distance(F.col("_common"), r["_usual_common"]).alias("common"))
    nearest = F.array_min(F.transform(F.transform("_every", apart), lambda d: F.struct(
        (d["classes"] + d["common"]).alias("sum"), d["classes"].alias("classes"), d["common"].alias("common"))))
    found = found.withColumn("_nearest", nearest)
    found = found.withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "class_distance": F.when(own, distance(F.col("_classes"), F.col("_usual_classes"))).otherwise(
            F.col("_nearest")["classes"]),
        "word_distance": F.when(own, distance(F.col("_common"), F.col("_usual_common"))).otherwise(
            F.col("_nearest")["common"])})
    rules = [F.col("base_failed")] + [
        (F.col("n_words") >= least) & (F.coalesce(F.col("class_distance") > classes, F.lit(False))
                                       | (own & (F.col("word_distance") > common)))
        for least, classes, common in LIMITS]
    return found.withColumn("kept", ~reduce(lambda a, b: a | b, rules)).select(*docs.drop(*added).columns, *added)


def only_kept(verdicts: DataFrame) -> DataFrame:
    """Rows that judged() keeps. Spark would push a plain filter below all the expressions that kept
    is made of and copy them into it again and again, so rows are dropped by exploding an empty array."""
    one = F.when(F.col("kept"), F.array(F.lit(1)))
    return verdicts.select("*", F.explode(one).alias("_one")).drop("_one")


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the rules to every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judged(docs, references(docs)).drop("lang", "text")


#: The counts and the base rule, without the verdict.
COUNTED_DOCUMENTS_SQL = r"""
WITH d AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS word_no,
           unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS win FROM d),
repeated AS (
    SELECT doc_id, word_no FROM (SELECT *, count(*) OVER (PARTITION BY doc_id, win) AS n FROM windows) WHERE n > 1),
covered AS (SELECT doc_id, count(DISTINCT word_no + k) AS n FROM repeated, range(8) r(k) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(covered.n, 0) AS n_repeat_words,
       len(words) < 20 OR 100 * coalesce(covered.n, 0) > 30 * len(words) AS base_failed
FROM d LEFT JOIN covered USING (doc_id)
"""
