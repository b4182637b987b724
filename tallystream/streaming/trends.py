"""Hourly word counts of a text topic, next to each word's count in the day before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions.time import utc_date_string
from tallystream.operators.words import tokenize_trimmed
from tallystream.sinks.store import touched_days, upsert_store, write_store
from tallystream.sources.store import StoreLayout, read_store
from tallystream.streaming.jobs import run_batches
from tallystream.streaming.ledger import each_position_once

SECONDS_PER_HOUR, HOURS_BEFORE = 3_600, 24

#: Hours are counted from 1970-01-01 00:00 UTC.
TRENDS = StoreLayout(
    T.StructType([T.StructField("day", T.StringType()), T.StructField("hour", T.LongType()), T.StructField("word", T.StringType()),
                  T.StructField("word_count", T.LongType()), T.StructField("day_before", T.LongType())]),
    keys=("word", "hour", "day"), updates=("word_count", "day_before"), day="day")


def _with_neighbours(days: list[str]) -> list[str]:
    """The days, and those before and after them."""
    near = {dt.date.fromisoformat(day).toordinal() + step for day in days for step in (-1, 0, 1)}
    return [dt.date.fromordinal(n).isoformat() for n in sorted(near)]


def corrected_counts(stored: DataFrame, added: DataFrame) -> DataFrame:
    """The documents that change when counts are added to their hours.

    Those are the hours with new words and the 24 after them, whose count of the day before may change, too. A
    word has one row for each hour, however common it is.
    """
    keys = [*TRENDS.keys]
    own = stored.select(*keys, "word_count", F.lit(0).alias("new")).join(added.select("word").distinct(), "word", "left_semi")
    hours = own.unionByName(added.select(*keys, "word_count", F.lit(1).alias("new"))).groupBy(*keys).agg(
        F.sum("word_count").alias("word_count"), F.max("new").alias("new"))
    by_hour = Window.partitionBy("word").orderBy("hour")
    before = F.coalesce(F.sum("word_count").over(by_hour.rangeBetween(-HOURS_BEFORE, -1)), F.lit(0))
    changes = F.max("new").over(by_hour.rangeBetween(-HOURS_BEFORE, 0)) == 1
    return hours.select(*keys, "word_count", before.alias("day_before"), changes.alias("changes")).where("changes").drop("changes")


def run_trending_words(spark: SparkSession, records: DataFrame, job_dir: str, trigger: dict | None = None) -> None:
    """Keep the hourly counts of a text stream's words in a store below ``job_dir``; see ``trending_words``.

    Words count in the hour of their record, however late it is read. A trigger reads the days around those that
    its records lie in, and a replayed trigger adds nothing.
    """
    store = f"{job_dir}/store"

    def count(batch: DataFrame, number: int) -> None:
        hour = F.floor(F.unix_seconds("timestamp") / SECONDS_PER_HOUR).alias("hour")
        timed = batch.select("value", hour, utc_date_string(F.col("timestamp")).alias("day"))
        added = tokenize_trimmed(timed, keep=["hour", "day"]).groupBy("hour", "day", F.col("token").alias("word")).agg(
            F.count(F.lit(1)).alias("word_count")).persist()
        try:
            stored = read_store(spark, store, TRENDS, _with_neighbours(touched_days(added, TRENDS)))
            upsert_store(spark, store, corrected_counts(stored, added), f"{job_dir}/staging/batch={number}", TRENDS)
        finally:
            added.unpersist()

    write_store(spark.createDataFrame([], TRENDS.schema), store, "ignore", TRENDS)
    run_batches(records, each_position_once(None, count), f"{job_dir}/checkpoint", trigger)


def trending_words(spark: SparkSession, job_dir: str) -> DataFrame:
    """Per hour and word: its occurrences in that hour, and in the 24 hours before."""
    return read_store(spark, f"{job_dir}/store", TRENDS).select(
        F.timestamp_seconds(F.col("hour") * SECONDS_PER_HOUR).alias("hour_ts"), "word", "word_count", "day_before")
