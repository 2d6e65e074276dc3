"""Feature tables of the screening corpus: n-grams, vocabulary, TF-IDF, tags, rules.

The fit rows are the labelled records (``relevant`` not null); vocabularies are
learnt on them and applied to the records a query asks for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from screenspark.functions import rules
from screenspark.functions.text import clean_text, combine_keep
from screenspark.operators import features as fe
from screenspark.plans.common import labelled_records, load_records, read_table

MIN_DF, MAX_DF, MAX_FEATURES, NGRAM_MAX = 3, 0.9, 10_000, 2
# a lexicon up to this many forms is broadcast; a larger one is joined by form
BROADCAST_FORMS = 2_000_000


def raw_docs(records: DataFrame) -> DataFrame:
    return records.select("record_id", "relevant", combine_keep("title", "abstract").alias("text"))


def clean_docs(records: DataFrame) -> DataFrame:
    return records.select("record_id", "relevant",
                          combine_keep(clean_text("title"), clean_text("abstract")).alias("text"))


def fit_ids(records: DataFrame) -> DataFrame:
    return records.filter(F.col("relevant").isNotNull()).select("record_id")


def ngram_counts(spark: SparkSession, data_dir: str, n_max: int = NGRAM_MAX) -> DataFrame:
    """Word n-gram counts of every record's combined title and abstract."""
    return fe.counts_within_rows(raw_docs(load_records(spark, data_dir)), n_max=n_max)


def _learnt(fit: DataFrame, min_df, max_df, max_features, n_max: int) -> DataFrame:
    return fe.vocabulary(fe.term_totals(fit, n_max), fit.count(), min_df, max_df, max_features).persist()


def fitted_vocabulary(records: DataFrame, min_df=MIN_DF, max_df=MAX_DF, max_features=MAX_FEATURES,
                      n_max: int = NGRAM_MAX) -> tuple[DataFrame, DataFrame]:
    """The vocabulary learnt on the fit records, and the fit records' n-gram counts."""
    fit = raw_docs(records).filter(F.col("relevant").isNotNull())
    return _learnt(fit, min_df, max_df, max_features, n_max), fe.counts_within_rows(fit, n_max=n_max)


def fitted_vectors(records: DataFrame, min_df=MIN_DF, max_df=MAX_DF, max_features: int = MAX_FEATURES,
                   n_max: int = NGRAM_MAX) -> tuple[DataFrame, DataFrame]:
    """The vocabulary learnt on the fit records, and their TF-IDF vectors (record_id, relevant, idx, val)."""
    fit = raw_docs(records).filter(F.col("relevant").isNotNull()).persist(StorageLevel.MEMORY_AND_DISK)
    vocab = _learnt(fit, min_df, max_df, max_features, n_max)
    # made once, read by the fits and scores of the models built on them
    return vocab, fe.tfidf_vectors(fit, vocab, n_max).persist(StorageLevel.MEMORY_AND_DISK)


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary pruned by document frequency, the most frequent terms, with smoothed IDF."""
    vocab, _ = fitted_vocabulary(labelled_records(spark, data_dir))
    return vocab


def tfidf_table(records: DataFrame, max_features: int | None = MAX_FEATURES, **kw) -> DataFrame:
    if max_features is None or max_features > fe.BROADCAST_TERMS:
        vocab, counts = fitted_vocabulary(records, max_features=max_features, **kw)
        return fe.tfidf(counts, vocab, max_features)
    vocab, vectors = fitted_vectors(records, max_features=max_features, **kw)
    return fe.entries(vectors.drop("relevant"), vocab)


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sublinear, unit-length TF-IDF features of the fit records."""
    return tfidf_table(labelled_records(spark, data_dir)).select("record_id", "term", "value")


def tag_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-tag indicators over the tags seen in the fit records."""
    r = load_records(spark, data_dir)
    return fe.tag_multi_hot(r, fit_ids(r))


def tag_word_bag(spark: SparkSession, data_dir: str, max_words: int = 1000) -> DataFrame:
    """Binary bag of the most common tag-string words."""
    r = load_records(spark, data_dir)
    return fe.tag_word_bag(r, fit_ids(r), max_words)


def rule_table(records: DataFrame) -> DataFrame:
    text = combine_keep("title", "abstract")
    flags = records.select("record_id", *rules.all_flags(text))
    return fe.rule_features(flags, rules.RULE_FLAGS)


def union_table(records: DataFrame) -> DataFrame:
    # matching the rules takes longer than all else, and a record has few flags and tags: they are made once
    rules_and_tags = [x.persist(StorageLevel.MEMORY_AND_DISK) for x in (
        rule_table(records), fe.tag_multi_hot(records, fit_ids(records)))]
    return fe.feature_union(tfidf_table(records), *rules_and_tags)


def feature_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text, rule and tag features in one long table with their source."""
    return union_table(load_records(spark, data_dir))


@pandas_udf(T.StringType())
def stem_texts(texts):
    from screenspark.functions.stemmer import stem_text
    return texts.map(stem_text)


def corpus_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token of the cleaned combined text replaced by its Snowball stem."""
    docs = clean_docs(load_records(spark, data_dir))
    return docs.select("record_id", stem_texts("text").alias("normalized_text"))


def lemmatize(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Tokens equal to a lexicon form (case-sensitive) become its lemma; order kept."""
    forms = lexicon.select("form", "lemma").dropDuplicates(["form"])
    if forms.count() <= BROADCAST_FORMS:
        forms = F.broadcast(forms)
    toks = docs.select("record_id", F.posexplode_outer(
        F.filter(F.split("text", r"\s+"), lambda t: t != "")).alias("pos", "form"))
    joined = toks.join(forms, "form", "left")
    word = F.coalesce("lemma", "form")
    per = joined.groupBy("record_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("form").isNotNull(), F.struct("pos", word.alias("w")))))
        .alias("t"))
    return per.select("record_id", F.array_join(F.transform("t", lambda s: s["w"]), " ")
                      .alias("normalized_text"))


def corpus_lemmatize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every whitespace token of the cleaned combined text replaced by its lemma."""
    docs = clean_docs(load_records(spark, data_dir))
    return lemmatize(docs, read_table(spark, data_dir, "lexicon"))


_R = "WITH r AS (SELECT DISTINCT ON (record_id) * FROM records ORDER BY record_id)"
_TOK = r"""
d AS (SELECT record_id, relevant, coalesce(title, '') || ' ' || coalesce(abstract, '') AS text FROM r),
t AS (SELECT record_id, relevant, regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}') AS tok FROM d),
g AS (SELECT record_id, relevant, unnest(tok) AS term FROM t
      UNION ALL
      SELECT record_id, relevant, unnest(list_transform(range(1, len(tok)),
             lambda i: tok[i] || ' ' || tok[i + 1])) FROM t),
c AS (SELECT record_id, relevant, term, count(*) AS count FROM g GROUP BY record_id, relevant, term)"""

NGRAM_COUNTS_SQL = _R + "," + _TOK + "\nSELECT record_id, term, count FROM c"

_VOCAB = _R + "," + _TOK + """,
fc AS (SELECT * FROM c WHERE relevant IS NOT NULL),
n AS (SELECT count(*) AS n FROM r WHERE relevant IS NOT NULL),
st AS (SELECT term, count(*) AS df, sum(count) AS cf FROM fc GROUP BY term),
kept AS (SELECT * FROM st WHERE df >= 3 AND df <= 0.9 * (SELECT n FROM n)
         ORDER BY cf DESC, term LIMIT 10000),
vocab AS (SELECT term, CAST(row_number() OVER (ORDER BY term) - 1 AS INTEGER) AS idx, df, cf,
                 ln((1 + (SELECT n FROM n)) / (1 + df)) + 1 AS idf FROM kept)"""

VOCABULARY_FIT_SQL = _VOCAB + "\nSELECT * FROM vocab"

_TFIDF = _VOCAB + """,
raw AS (SELECT fc.record_id, fc.term, (1 + ln(fc.count)) * v.idf AS raw FROM fc JOIN vocab v USING (term)),
tfidf AS (SELECT record_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY record_id)) AS value FROM raw)"""

TFIDF_CTES = _TFIDF
TFIDF_SQL = _TFIDF + "\nSELECT * FROM tfidf WHERE value > 0"

_TAGS = """
tg AS (SELECT DISTINCT record_id, relevant, trim(x, ' ') AS tag
       FROM (SELECT record_id, relevant, unnest(string_split(coalesce(mesh_terms, ''), ';')) AS x FROM r)
       WHERE trim(x, ' ') <> ''),
tv AS (SELECT DISTINCT tag FROM tg WHERE relevant IS NOT NULL),
tags AS (SELECT record_id, tag, 1 AS value FROM tg WHERE tag IN (SELECT tag FROM tv))"""

TAG_MULTI_HOT_SQL = _R + "," + _TAGS + "\nSELECT * FROM tags"

TAG_WORD_BAG_SQL = _R + r""",
w AS (SELECT DISTINCT record_id, relevant,
             unnest(regexp_extract_all(lower(coalesce(mesh_terms, '')), '[\p{L}\p{N}_]{2,}')) AS word FROM r),
v AS (SELECT word, count(*) AS docs FROM w WHERE relevant IS NOT NULL GROUP BY word
      ORDER BY docs DESC, word LIMIT 1000)
SELECT record_id, word, 1 AS value FROM w WHERE word IN (SELECT word FROM v)"""
