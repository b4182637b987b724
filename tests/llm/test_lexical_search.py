"""Ranked search against a plain version that scores every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from samples import ODD_TEXTS
from tallystream.llm import lexical_search
from tallystream.llm.lexical_search import search_texts
from tallystream.llm.queries import benchmark_matches

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain_search(docs, queries, k):
    """(item, rank, key, score) from (key, text) rows, by the formula as it is stated."""
    held = [(key, Counter(plain_words(text))) for key, text in docs]
    held = [(key, words, sum(words.values())) for key, words in held if words]
    n_docs, length = len(held), sum(n for _, _, n in held)
    df = Counter(w for _, words, _ in held for w in words)
    weight = {w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * d + 1))) for w, d in df.items()}
    out = []
    for item, text in queries:
        asked, scores = Counter(plain_words(text)), []
        for key, words, n in held:
            m = 100 - 25 + (25 * n * n_docs) // length
            score = sum(times * weight[w] * (1_000_000_000 * words[w] // (1000 * words[w] + 12 * m)) for w, times in asked.items() if w in words)
            if score > 0:
                scores.append((-score, key))
        out += [(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def collection(n=400):
    rng = random.Random(11)
    vocabulary = [f"{rng.choice(['Ab', 'été', 'x'])}{i}" for i in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 60))) for _ in range(n)]
    texts += [texts[0]] * 40 + ODD_TEXTS  # a group of copies, so that equal scores are cut
    queries = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 12))) for _ in range(30)] + [texts[0], "x1 x1 X1", "", None, "a,b;ONE", "naïve CAFÉ café"]
    return list(enumerate(texts)), list(enumerate(queries))


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SLICE_BYTES", 2000)
    docs, queries = collection()
    frames = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id int, text string")
    for k in (1, 5, 20):
        assert sorted(map(tuple, search_texts(frames[0].repartition(5), frames[1], k).collect())) == plain_search(docs, queries, k)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 100)  # many blocks of queries
    assert sorted(map(tuple, search_texts(frames[0], frames[1].limit(12), 5).collect())) == plain_search(docs, queries[:12], 5)


def test_few_accumulators_are_made(spark):
    """The rare word decides, so documents with only the common one get no accumulator."""
    lists = lexical_search.pa.array([[0], [0, 1], [0, 1], [0]] * 50)
    times = lexical_search.pa.array([[1], [1, 1], [1, 1], [1]] * 50)
    total = spark.sql("SELECT 1000L AS documents, 1500L AS length").first()
    weights = np.array([10, 5000])
    postings = lexical_search.Postings(np.array([1, 2, 2, 1] * 50), lists, times, weights, total)
    scores = postings.scores({0: 1, 1: 1}, weights, 10, 1)
    assert (scores > 0).reshape(-1, 4).all(axis=0).tolist() == [False, True, True, False] and scores[0] == 0


def test_repeated_and_null_keys_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "red fish"), (3, "red fish"), (3, "red fish"), (1, "blue"), (2, None)], "doc_id long, text string")
    queries = spark.createDataFrame([("q", "fish"), ("q", "fish"), (None, "Blue")], "item_id string, text string")
    found = search_texts(docs.withColumn("key", docs.doc_id), queries, 3).collect()
    assert [r.key for r in sorted(found, key=lambda r: (r.item or "", r.rank))] == [1, None, None, 3, 3, 3, 3]
    assert search_texts(docs.limit(0), queries).count() == 0 and search_texts(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_query_returns_the_twenty_best(spark, data_dir, tables):
    docs = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{tables}/documents.parquet").where("doc_id IS NOT NULL").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{data_dir}/{tables}/benchmark.parquet").select("item_id", "text").collect()]
    assert sorted(map(tuple, benchmark_matches(spark, f"{data_dir}/{tables}").collect())) == plain_search(docs, items, 20)
