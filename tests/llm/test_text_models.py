import os
import random
from pathlib import Path

import sentencepiece
from pyspark.sql import functions as F

from tallystream.llm.language import fit_languages, label_languages
from tallystream.llm.quality import fit_quality, score_quality
from tallystream.llm.token_counts import count_tokens
from samples import ODD_TEXTS, labelled_texts, prose

SCHEMA = "doc_id long, text string, lang string, quality int"


def test_quality_of_unseen_texts(spark):
    docs = spark.createDataFrame(labelled_texts(), SCHEMA)
    model = fit_quality(docs.where("doc_id < 200"))
    scored = score_quality(docs.where("doc_id >= 200"), model).collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in scored) >= 0.97 * len(scored)


def test_quality_of_odd_texts(spark):
    model = fit_quality(spark.createDataFrame(labelled_texts(60), SCHEMA))
    odd = spark.createDataFrame([(t, "old") for t in ODD_TEXTS * 2], "text string, SCORE string")
    scores = [r.score for r in score_quality(odd, model).collect()]
    assert len(scores) == 2 * len(ODD_TEXTS) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1]  # null as empty
    assert score_quality(odd.limit(0), model).count() == 0


def test_quality_without_one_of_the_labels(spark):
    model = fit_quality(spark.createDataFrame([(1, "fine", "en", 1), (2, None, "en", 0)], SCHEMA))
    assert score_quality(spark.createDataFrame([("x",)], "text string"), model).first().score > 0.5


def test_languages_of_unseen_texts_and_spans(spark):
    docs = spark.createDataFrame(labelled_texts(), SCHEMA)
    model = fit_languages(docs.where("doc_id < 200"))
    found = label_languages(docs.where("doc_id >= 200"), model).collect()
    assert sum(r.lang_pred == r.lang for r in found) >= 0.98 * len(found)
    rng = random.Random(1)
    mixed = prose(rng, "en", 40) + " " + prose(rng, "de", 25)
    row = label_languages(spark.createDataFrame([(mixed,)], "text string"), model).first()
    assert row.lang_pred == "en" and [s.lang for s in row.lang_spans] == ["en", "de"]
    assert abs(row.lang_spans[1].start - 40) <= 2 and row.lang_spans[0].words + row.lang_spans[1].words == 65


def test_scripts_rule_out_languages(spark):
    # Invented lines; the second language is written in Cyrillic letters.
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and dog", "en"), ("дом и лес над рекой", "ru")] * 5)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    row = label_languages(spark.createDataFrame([("щжы",)], "text string"), model).first()
    assert row.lang_pred == "ru"


def test_languages_of_odd_texts(spark):
    model = fit_languages(spark.createDataFrame(labelled_texts(60), SCHEMA))
    odd = spark.createDataFrame([(t, 1) for t in ODD_TEXTS], "text string, lang_pred int")
    for r in label_languages(odd, model).collect():
        lettered = any(c.isalpha() for c in r.text or "")
        assert (r.lang_pred == "und") == (not lettered) and 0 <= r.score <= 1
    assert label_languages(odd.limit(0), model).count() == 0
    unknowing = fit_languages(spark.createDataFrame([], SCHEMA))
    assert {r.lang_pred for r in label_languages(odd, unknowing).collect()} == {"und"}


def test_token_counts_equal_the_library(spark):
    model = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(3)
    parts = [" "] * 6 + ["  ", "\n", "▁", "a", "the", "ing", "é", "日", "\t", "--"]
    uneven = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(2000)]
    texts = ODD_TEXTS + uneven + [r[1] for r in labelled_texts(60)]
    docs = spark.createDataFrame([(t, 0) for t in texts], "text string, N_tokens int")
    for r in count_tokens(docs, model).collect():
        assert r.n_tokens == len(library.encode(r.text or "")), r.text
    assert count_tokens(docs.where(F.lit(False)), model).count() == 0
