"""Small tables made up for the tests, with nulls, empty and long texts, ties and repeated rows."""

import html
import os
import random
import re
from collections import Counter

import duckdb
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from screenspark.llm import (bpe, exact_dedup, html_text, line_dedup, near_dups, packing,
                             quality_model, quality_rules, warc)
from screenspark.session import new_run_folder

WORDS = "the of and to in alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi pi rho".split()


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randint(0, 30)) * (rng.random() < 0.5) for _ in range(n))


LONG = prose(1, 6000)
TEXTS = [None, "", " \n\t ", "one", "one", "A  b\nc", "A b c", LONG, LONG, LONG + " x", "é \n x　y 's <|endoftext|>",
         prose(2, 300), prose(2, 300).replace("the", "The", 1), "w" * 5000, "a\nb\nb\n a \nb", prose(3, 40)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i == 3 else "en", f"site{i % 3}", "extra") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, name string")


@pytest.fixture(scope="module")
def ranks(spark):
    return bpe.ranks_of_file(spark, bpe.tokenizer_file("byte_bpe_50k.tiktoken"))


def coder(ranks):
    return tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_two_other_encoders_and_decode_to_the_text(docs, ranks):
    same = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    same.encode_special_tokens = True
    for row in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = TEXTS[row.doc_id] or ""
        assert row.ids == coder(ranks).encode_ordinary(text) == same.encode(text, add_special_tokens=False).ids
        assert row.decoded == text.encode() and row.name == "extra"
    assert bpe.encode(docs.limit(0), ranks).count() == 0


def test_packing_keeps_every_id_once_and_fills_sequences(docs, ranks):
    pieces = packing.pack(docs.coalesce(1), ranks).toPandas()
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]]
        ids = coder(ranks).encode_ordinary(TEXTS[doc] or "") + [0]
        assert b"".join(own.ids) == b"".join(i.to_bytes(4, "little") for i in ids)
        assert set(own.doc_tokens) == {len(ids)}
    filled = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() <= 1024
        filled += 1024 - own.length.sum()
    assert filled < 1024


def test_packed_ids_equal_the_tokenizer_file_with_its_default_settings(spark, ranks):
    path = bpe.tokenizer_file("byte_bpe_50k.json")
    texts = [*TEXTS, "a <|endoftext|> b", "a  <|endoftext|>  b<|endoftext|><|endoftext|>c", "<|endoftext|", "<|endoftext|>"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.pack(docs, ranks, added_tokens=bpe.added_tokens_of_file(spark, path)).toPandas()
    same = Tokenizer.from_file(path)
    for doc, own in pieces.sort_values("start").groupby("doc_id"):
        ids = same.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert b"".join(own.ids) == b"".join(i.to_bytes(4, "little") for i in ids)


def test_the_cheapest_sequence_with_room_gets_the_next_piece():
    doc, _, size, seq, _ = packing.assign(packing.np.array([6, 5, 3, 2]), sequence=8).T
    assert dict(zip(doc.tolist(), size.tolist())) == {0: 6, 1: 5, 2: 3, 3: 2}
    assert seq[1] == seq[2] and seq[0] == seq[3] != seq[1]


def test_exact_copies_match_grouping_by_text(docs):
    repeated = docs.union(docs.where("doc_id = 7"))
    got = {r.doc_id: r for r in exact_dedup.duplicates(repeated).collect()}
    texts = {i: re.sub(r"[ \t-\r]+", " ", t or "") for i, t in enumerate(TEXTS)}
    for i, t in texts.items():
        group = [j for j, u in texts.items() if u == t]
        assert (got[i].keep_id, got[i].group_size, got[i].kept) == (min(group), len(group), i == min(group))
    small = exact_dedup.block_names(docs, block_bytes=4).groupBy("level", "name").agg(F.collect_set("id").alias("ids"))
    assert sorted(sorted(r.ids) for r in small.collect()) == sorted(
        {tuple(j for j, u in texts.items() if u == t) for t in texts.values()} and
        [list(g) for g in {tuple(j for j, u in texts.items() if u == t) for t in texts.values()}])
    assert exact_dedup.duplicates(docs.limit(0)).count() == 0


def test_lines_of_many_sites_stay_in_one_document(spark):
    rows = [(i, f"s{i}", f"own {i}\n common \n\nrare") for i in range(12)] + [
        (20 + i, "s1", "one site") for i in range(30)] + [(90, None, None)]
    rows = [(i, s, t if i < 9 or i > 19 else t.replace("rare", "other")) for i, s, t in rows]
    got = {r.doc_id: r for r in line_dedup.without_boilerplate(
        spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert got[0].text == "own 0\n common \n\nrare" and got[0].removed_lines == 0
    assert got[5].text == "own 5\n\nrare" and got[5].removed_lines == 1  # 9 sites are too few for "rare"
    assert got[25].text == "one site" and got[90].text is None and len(got) == len(rows)


def test_counts_and_lines_match_sql_on_whole_tables(spark, sf001):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{sf001}/documents.parquet'")
    for run, sql in ((quality_rules.judged_documents, quality_rules.COUNTED_DOCUMENTS_SQL),
                     (line_dedup.cleaned_documents, line_dedup.CLEANED_DOCUMENTS_SQL),
                     (exact_dedup.deduplicated_documents, exact_dedup.DEDUPLICATED_DOCUMENTS_SQL)):
        want = con.execute(sql).df().sort_values("doc_id").reset_index(drop=True)
        got = run(spark, sf001).toPandas().sort_values("doc_id").reset_index(drop=True)[want.columns]
        assert got.astype(object).equals(want.astype(object)) or (got.astype(str) == want.astype(str)).all().all()


def test_rules_on_odd_rows(docs):
    got = {r.doc_id: r for r in quality_rules.judged(docs, quality_rules.references(docs)).collect()}
    assert len(got) == len(TEXTS) and not any(got[i].kept for i in range(7)) and got[14].n_dup_lines == 2
    assert got[0].n_words == 0 and got[7].n_words == 6000 and got[11].n_repeat_words == 0
    assert {r.doc_id for r in quality_rules.only_kept(
        quality_rules.judged(docs, quality_rules.references(docs))).collect()} == {i for i in got if got[i].kept}
    empty = docs.limit(0)
    assert quality_rules.references(empty).count() <= 1


def test_clean_texts_of_no_or_a_rare_language_are_kept(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang", "text")
    docs = docs.withColumn("lang", F.when(F.col("doc_id") % 4 > 0, F.col("lang")))
    # made up for the test: words that are in no list of common words
    rare = " ".join(f"{a}{b}" for a in "kolu vesi tahto meri pilvi".split() for b in "ssa lla sta lle ksi nen".split())
    docs = docs.union(spark.createDataFrame([(-1, "fi", rare + ".")], docs.schema)).cache()
    usual = quality_rules.references(docs)
    got = quality_rules.judged(docs, usual).where("lang IS NULL AND n_words >= 20").join(
        spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    shares = dict(map(tuple, got.collect()))
    assert shares[1] > 0.97 and shares[0] < 0.4
    assert quality_rules.judged(docs.where("doc_id = -1"), usual).head().kept
    assert quality_rules.judged(docs.where("doc_id = -1"), usual.limit(0)).head().kept


def test_near_duplicates_match_comparing_all_pairs(spark):
    base = [prose(100 + i, 60).split() for i in range(12)]
    texts = [None, "", "two words", "two words"]
    for i, words in enumerate(base):
        texts += [" ".join(words)] * (1 + i % 2)
        texts += [" ".join(words[:k] + ["new"] + words[k + 1:]) for k in range(0, 8 * (i % 4), 8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    words = [(t or "").split() for t in texts]
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} for w in words]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    firsts = {tuple(w): i for i, w in reversed(list(enumerate(words)))}
    root = list(range(len(texts)))
    for _ in texts:
        root = [min(root[b] for b in range(len(texts)) if near(a, b)) for a in range(len(texts))]
    for r in near_dups.near_duplicates(docs).collect():
        assert r.class_id == root[r.doc_id]
        assert r.links == sum(near(r.doc_id, b) and words[b] != words[r.doc_id] for b in firsts.values())


def test_one_of_each_keeps_rows_without_id_and_drops_repeated_ones(spark):
    rows = [(1, prose(1, 50)), (1, prose(1, 50)), (2, prose(1, 50)), (3, prose(2, 50)), (None, prose(3, 50))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted(map(tuple, got), key=str) == sorted([rows[0], rows[3], rows[4]], key=str)


def test_tiles_compare_every_pair_once(spark, monkeypatch):
    monkeypatch.setattr(near_dups, "TILE", 5)
    words = prose(5, 400).split()
    texts = [" ".join(words[:k * 9] + ["new"] + words[k * 9 + 1:]) for k in range(17)]
    got = near_dups.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.class_id, r.links) for r in got} == {(0, 16)}


def test_archives_hold_each_payload_once(spark):
    pages = [(1, "u", "a"), (2, None, "a"), (3, "x y", None), (4, "u", "a\r\n\r\nWARC/1.1\r\n\r\n"), (5, "u", ""), (9, "u", "é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    folder = new_run_folder(spark, "archive-test")
    warc.write_archives(df, folder)
    got = {r.page_id: r for r in warc.read_archives(spark, folder).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: 2, 2: None, 3: 5, 4: None, 5: None, 9: None}
    assert bytes(got[4].payload).decode() == pages[3][2] and got[1].payload is None and got[1].payload_bytes == 1
    assert got[1].payload_digest == "Q336IN72UWT7ZYK5DXOLT2XK5I3XMZ5Y"


def test_main_text_leaves_boilerplate_out():
    good = "This is the text of the article and it is long enough for that."
    page = (f"<title>No</title><header><h1>Site</h1></header><div class='cookie-notice'>{good}</div><div id=x><h2>Title</h2>"
            f"<p>{html.escape('R&D')}<br>{good}<p>Short.</div><ul><li><a href=/a>{good}</a></ul>"
            f"<div class=comments><p>{good}</div><script>'<p>'</script><footer>{good}</footer>")
    assert html_text.main_text(page) == f"Title\n\nR&D {good}\n\nShort."
    assert html_text.main_text(f"<nav>{good}</nav><article><p>Two words</article>{good}") == "Two words"
    assert html_text.main_text(None) == html_text.main_text("<p>") == ""


def test_main_text_survives_marked_frames_and_teasers():
    one = "This is the text of the article and it is long enough for that."
    two = "The second part of it is in the same place and has more to say."
    text = f"<p>{one}<p>{two}"
    for page in (f"<main>{text}</main><article class=card><p>Teaser</article>",
                 f"<div>{text}</div><article><p>Teaser</article><article><p>Teaser</article>",
                 f"<div>{text}</div><article class=comment><p>{two}</article>",
                 f"<div class='layout has-sidebar'>{text}</div><footer>{one}</footer>",
                 f"<div class=content-sidebar-wrap><nav>Menu</nav>{text}<div class=sidebar>{one}</div></div>",
                 f"<form><div>{text}</div></form>",
                 f"<article>{text}</article><div class=comments>{text}{text}</div>"):
        assert html_text.main_text(page) == f"{one}\n\n{two}"


def test_main_text_in_other_languages_and_short_lines():
    russian = "Это первый длинный абзац статьи на русском языке и в нём много слов подряд."
    japanese = "これは日本語で書かれた長い段落であり、記事の本文として残るべきものです。"
    link = "<p><a href=/a>Link</a>"
    for text in (russian, japanese):
        for tag in ("article", "div"):
            assert html_text.main_text(f"<{tag}><p>{text}{link}<p>{text}</{tag}>") == f"{text}\n\n{text}"
    assert html_text.main_text(f"<p>A short line<p>Another one{link}") == "A short line\n\nAnother one"


def test_classifier_on_held_out_documents(spark, sf01):
    got = quality_model.scored_documents(spark, sf01).where("held_out")
    right = got.join(spark.read.parquet(f"{sf01}/labels.parquet"), "doc_id").selectExpr("avg(int(predicted = quality))")
    assert right.head()[0] >= 0.95


def test_classifier_without_labels_or_words(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in quality_model.score(docs, quality_model.fit(docs, none)).collect()} == {0.5}
    some = spark.createDataFrame([(11, 1), (13, 0), (99, 1), (0, None), (7, 1)], "doc_id long, quality int")
    rows = quality_model.score(docs, quality_model.fit(docs, some)).collect()
    assert len(rows) == len(TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert Counter(r.score for r in rows if not (r.text or "").strip()).most_common(1)[0][1] == 3
