"""Repeated passages against a plain count of all windows; the texts are made up."""

import random
import re

import numpy as np
import pytest

from screenspark.llm import substring_dedup, words
from screenspark.llm.fm_index import FMIndex


def plain(texts, window):
    """Kept words of texts (id to text), by a dictionary of all windows."""
    split = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in texts.items()}
    seen, out = set(), {}
    for i in sorted(split):
        w, gone = split[i], set()
        for s in range(len(w) - window + 1):
            if (key := tuple(w[s:s + window])) in seen:
                gone.update(range(s, s + window))
            seen.add(key)
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def made_up_texts():
    rng = random.Random(5)

    def prose(n):
        return " ".join(f"w{min(int(rng.paretovariate(0.7)), 3000)}" for _ in range(n))
    common, long = prose(60), prose(3000)
    texts = [None, "", " \n ", "one", prose(19), long, long, "x " + long.replace(" ", "\n", 50), prose(500)]
    texts += [f"{prose(rng.randint(0, 30))}\t{common} {prose(rng.randint(0, 30))}" for _ in range(60)]
    texts += [common, common + " " + common, "a b " * 200, "a b " * 300, "é ü　ß " * 30, "y" * 5000 + " " + common[:200]]
    for _ in range(40):  # near copies with a word changed
        parts = long.split()[:400]
        parts[rng.randrange(400)] = "changed"
        texts.append(" ".join(parts))
    return {i * 3: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("shared", [substring_dedup.SHARED, 30])
def test_removed_words_equal_a_plain_search(spark, monkeypatch, shared):
    texts = made_up_texts()
    rows = [(i, "kept", t, 7) for i, t in texts.items()]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, id string, text string, n_words int").repartition(5)
    plain_repeats = substring_dedup.repeats
    monkeypatch.setattr(substring_dedup, "repeats", lambda d, w: plain_repeats(d, w, shared=shared, shard=300))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in substring_dedup.without_repeats(docs).collect()}
    want = plain(texts, substring_dedup.WINDOW)
    assert got == want and sum(w[1] for w in want.values()) > 10_000


def test_rows_without_id_repeated_rows_and_no_rows(spark):
    text = " ".join(f"v{i}" for i in range(50))
    docs = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in substring_dedup.without_repeats(docs).collect())
    assert got == [(0, 0), (1, 0), (1, 0), (2, 50)]
    assert substring_dedup.without_repeats(docs.limit(0)).count() == 0


def test_index_finds_every_pattern():
    rng = np.random.default_rng(1)
    text = np.append(rng.integers(1, 5, 3000), 0)
    starts = np.arange(2990)
    found, place = FMIndex(text, 7).repeated(text, starts, 7)
    first, count = {}, {}
    for s in range(2994):
        key = tuple(text[s:s + 7].tolist())
        first.setdefault(key, s)
        count[key] = count.get(key, 0) + 1
    keys = [tuple(text[s:s + 7].tolist()) for s in starts]
    assert found.tolist() == [s for s, k in zip(starts, keys) if count[k] > 1]
    assert place.tolist() == [first[keys[s]] for s in found]


def test_long_words_have_keys_of_their_own():
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a  # such pairs have equal rolling sums modulo 2 ** 64
    data = np.frombuffer((a + b).encode(), np.uint8)
    keys = words.run_keys(data, np.array([0, len(a)]), np.array([len(a), len(data)]))
    assert keys[0] != keys[1]
