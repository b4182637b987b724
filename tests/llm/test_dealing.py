from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallystream.llm.balanced_ring import assign_shards, flows
from tallystream.llm.mixing import sample_mixture, word_count


def test_shards_are_even_and_slots_without_gaps(spark):
    rows = spark.range(5000).selectExpr("id AS doc_id", "id % 7 AS shard")
    found = assign_shards(rows, shards=24).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == 5000 and len(sizes) == 24 and max(sizes.values()) - min(sizes.values()) <= 1
    assert {(r.shard, r.slot) for r in found} == {(s, i) for s, n in sizes.items() for i in range(n)}


def test_one_more_shard_moves_few_rows(spark):
    rows = spark.range(6000).withColumnRenamed("id", "doc_id")
    before = {r.doc_id: r.shard for r in assign_shards(rows, shards=12).collect()}
    after = {r.doc_id: r.shard for r in assign_shards(rows, shards=13).collect()}
    assert sum(before[k] != after[k] for k in before) < 0.45 * len(before)  # without a ring it is 12 of 13


def test_shards_of_repeated_and_null_keys(spark):
    rows = spark.range(900).select(F.when(F.col("id") % 3 > 0, F.lit(5)).alias("doc_id"), F.col("id").alias("x"))
    sizes = Counter(r.shard for r in assign_shards(rows, shards=7).collect())
    assert sum(sizes.values()) == 900 and max(sizes.values()) - min(sizes.values()) <= 1
    assert assign_shards(rows.limit(0)).count() == 0
    assert assign_shards(rows.limit(2), shards=5).count() == 2


def test_overflow_goes_on_clockwise():
    # Arcs of shards 0, 1, 2: the first has too many rows, which fill the next two in turn.
    assert flows([7, 1, 1], [0, 1, 2], 3) == [(0, 0, 3, 0, 0), (1, 0, 1, 1, 0), (2, 0, 1, 2, 0), (0, 3, 5, 1, 1), (0, 5, 7, 2, 1)]


TARGETS = {"source": {"a": 1, "b": 1}, "lang": {"en": 3, "de": 1, "nowhere": 5}}


def attributes():
    return {"source": F.col("source"), "lang": F.col("lang")}


def mixture_rows(spark):
    return spark.range(8000).selectExpr(
        "id AS doc_id", "CASE WHEN id % 10 < 7 THEN 'a' ELSE 'b' END AS source",
        "CASE WHEN id % 3 = 0 THEN 'de' ELSE 'en' END AS lang", "repeat('w ', int(id % 9)) || 'w' AS text", "'old' AS chance")


def test_expected_shares_meet_the_targets(spark):
    rows = mixture_rows(spark)
    sampled = sample_mixture(rows, attributes(), TARGETS, word_count(F.col("text")))
    chances = sampled.groupBy("source", "lang").agg(F.first("chance").alias("chance"), F.countDistinct("chance").alias("n"))
    expected = rows.drop("chance").join(chances, ["source", "lang"]).withColumn("w", word_count(F.col("text")) * F.col("chance"))
    assert {r.n for r in chances.collect()} == {1} and chances.agg(F.max("chance")).first()[0] == pytest.approx(1)
    total = expected.agg(F.sum("w")).first()[0]
    shares = {r[0]: r[1] / total for c in ("source", "lang") for r in expected.groupBy(c).agg(F.sum("w")).collect()}
    assert shares == pytest.approx({"a": 0.5, "b": 0.5, "en": 0.75, "de": 0.25}, abs=1e-3)
    drawn = {r[0]: r[1] for r in sampled.groupBy("source").agg(F.sum(word_count(F.col("text")))).collect()}
    assert drawn["a"] / sum(drawn.values()) == pytest.approx(0.5, abs=0.05)


def test_a_rare_class_is_kept_whole_and_does_not_shrink_the_others(spark):
    rows = spark.range(6000).selectExpr(
        "id AS doc_id", "CASE WHEN id < 12 THEN 'rare' WHEN id % 5 < 3 THEN 'a' ELSE 'b' END AS source",
        "CASE WHEN id % 4 = 0 THEN 'de' ELSE 'en' END AS lang", "'w w' AS text")
    targets = {"source": {"a": 1, "b": 1, "rare": 1}, "lang": {"en": 3, "de": 1}}
    drawn = sample_mixture(rows, attributes(), targets, word_count(F.col("text")))
    kept = {r["source"]: r["count"] for r in drawn.groupBy("source").count().collect()}
    assert kept["rare"] == 12 and kept["b"] > 0.99 * 2395
    assert kept["a"] / kept["b"] == pytest.approx(1, abs=0.05)


def test_rows_without_target_keep_their_share(spark):
    rows = mixture_rows(spark).withColumn("lang", F.when(F.col("doc_id") % 5 > 0, F.col("lang")))
    targets = {"source": {"a": 1}, "lang": {"en": 3, "de": 1}}
    words = word_count(F.col("text"))
    sampled = sample_mixture(rows, attributes(), targets, words)
    chances = sampled.groupBy("source", "lang").agg(F.first("chance").alias("w"))
    same = [rows[c].eqNullSafe(chances[c]) for c in ("source", "lang")]
    weighed = rows.drop("chance").join(chances, same).groupBy(rows["lang"]).agg(F.sum(words * F.col("w")), F.sum(words)).collect()
    whole, before = sum(r[1] for r in weighed), sum(r[2] for r in weighed)
    shares = {r[0]: (r[1] / whole, r[2] / before) for r in weighed}
    none = shares[None][1]
    assert shares[None][0] == pytest.approx(none, abs=1e-3)
    assert (shares["en"][0], shares["de"][0]) == pytest.approx((0.75 * (1 - none), 0.25 * (1 - none)), abs=1e-3)


def test_rows_without_tokens_take_no_part(spark):
    schema = "doc_id long, source string, lang string, text string"
    rows = spark.createDataFrame([(1, None, "en", None), (2, "a", "de", ""), (4, "a", "en", "x y"), (4, "a", "en", "x y")], schema)
    words = word_count(F.col("text"))
    assert [r.doc_id for r in sample_mixture(rows, attributes(), TARGETS, words).collect()] == [4, 4]
    assert sample_mixture(rows, attributes(), {"lang": {"en": 0, "de": 1}}, words).count() == 0
    assert sample_mixture(rows.limit(0), attributes(), TARGETS, words).count() == 0
