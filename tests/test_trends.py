"""Hourly word counts and those of the day before, however the stream is cut."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from brute import trimmed_tokens
from compare import as_bag, diff
from tallystream.plans import jobs
from tallystream.sources.topics import RECORD_SCHEMA, topic_stream
from tallystream.streaming.trends import run_trending_words, trending_words


def plain_trends(records):
    """(hour, word, count, count of the 24 hours before) from (time, bytes) rows."""
    hours = Counter()
    for at, value in records:
        hour = at.replace(minute=0, second=0, microsecond=0)
        for token in trimmed_tokens(None if value is None else bytes(value).decode("utf-8", "replace")):
            hours[hour, token] += 1
    return Counter((h, w, n, sum(hours[h - dt.timedelta(hours=i), w] for i in range(1, 25) if (h - dt.timedelta(hours=i), w) in hours))
                   for (h, w), n in list(hours.items()))


def test_job_counts_every_word_of_the_topic(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    records = spark.read.parquet(f"{tables}/message_log.parquet").where("topic = 'message'").select("timestamp", "value").collect()
    found, want = as_bag(jobs.trending_words_job(spark, tables).collect()), plain_trends(records)
    assert found == want, diff(found, want)


def test_late_records_correct_both_counts(spark, tmp_path):
    start = dt.datetime(2025, 3, 3, 23, 30)
    parts = [[(0, "up up down"), (24, "up")], [(2, "up"), (25, "down")], [(-1, "up"), (-24, "up x"), (300, None)], [(1, "")]]
    landing, seen = f"{tmp_path}/topic", []
    for number, part in enumerate(parts):
        rows = [(None, None if text is None else text.encode(), "message", 0, number * 10 + i, start + dt.timedelta(hours=h), 0) for i, (h, text) in enumerate(part)]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        seen += [(r[5], r[1]) for r in rows]
        run_trending_words(spark, topic_stream(spark, landing), f"{tmp_path}/job")  # resumed each time
        assert as_bag(trending_words(spark, f"{tmp_path}/job").collect()) == plain_trends(seen)
    assert trending_words(spark, f"{tmp_path}/job").agg(F.sum("word_count")).first()[0] == 10
