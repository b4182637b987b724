import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    texts = [f"{word} one two three four five six seven" for word in ("red", "green", "blue")]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[2]), (4, texts[1]), (6, None), (6, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(
        [(None, texts[0]), (4, texts[1]), (5, texts[2]), (6, None), (6, None)], key=str)


def test_run_returns_encoded_documents(spark, data_dir):
    found = corpus_pipeline.run(spark, os.path.join(data_dir, "sf0.001"))
    assert found.columns == ["doc_id", "source", "lang", "piece_ids"]
    assert found.where("size(piece_ids) > 0").count() == found.count() > 0


def test_stages_take_odd_documents(spark, data_dir):
    odd = spark.createDataFrame(
        [(1, None, None, None, None), (2, "", "en", "src0", 0), (None, "the and of", "en", "src1", 10)],
        "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd, os.path.join(data_dir, "sf0.001")).count() <= 3
        assert stage(spark, odd.limit(0), os.path.join(data_dir, "sf0.001")).count() == 0


def test_columns_with_names_used_within_stay(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.001")
    mine = {name: F.concat(F.lit(name), "doc_id") for name in ("_quality", "_Language", "_share", "_spans", "_row")}
    docs = spark.read.parquet(f"{tables}/documents.parquet").withColumns(mine)
    for _, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns
        assert kept.count() == kept.where(" AND ".join(f"`{name}` = concat('{name}', doc_id)" for name in mine)).count() > 0
