"""Topic records: archived tables, live subscriptions and offset selection.

A topic record has the Kafka source schema. Offline, a topic is a Parquet
table (or a folder of landed Parquet files) with that schema; live, it is a
``kafka`` source. All selection here is declarative, so topic and offset
predicates reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
RECORD_KEY = ["topic", "partition", "offset"]

# Starting-offset sentinels of a topic subscription.
LATEST = -1
EARLIEST = -2


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read an archived topic table with the record schema."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path).select(*RECORD_COLUMNS)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); repeated copies are dropped.

    Copies of a record are identical rows, so a ``distinct`` over the row
    removes them; it runs as a hash aggregate, where keeping the first row
    per key would sort.
    """
    return records.distinct()


def topic_names(topics: str | list[str]) -> list[str]:
    """Split a comma-separated subscription; names are taken verbatim."""
    if isinstance(topics, str):
        return topics.split(",")
    return list(topics)


def select_topics(records: DataFrame, topics: str | list[str]) -> DataFrame:
    """Records of the named topics, one per distinct position."""
    return distinct_records(records.where(F.col("topic").isin(topic_names(topics))))


def union_streams(records: DataFrame, streams: list[list[str]]) -> DataFrame:
    """Union of several topic selections, keeping a record once per selection."""
    parts = [select_topics(records, names) for names in streams]
    return reduce(lambda a, b: a.unionByName(b), parts)


def from_offsets(records: DataFrame, starts: DataFrame,
                 topics: str | list[str] = "message") -> DataFrame:
    """Records at or after the requested start offset of their partition.

    ``starts`` has (topic, partition, start_offset) with at most one row per
    topic partition; -2 keeps every record, -1 keeps none, and a partition
    without a row keeps none (the reset policy is ``latest``).
    """
    names = topic_names(topics)
    wanted = (starts.where(F.col("topic").isin(names))
              .where(F.col("start_offset") != F.lit(LATEST))
              .select("topic", "partition", "start_offset"))
    kept = records.where(F.col("topic").isin(names)).join(
        wanted, ["topic", "partition"], "inner")
    kept = kept.where((F.col("start_offset") == F.lit(EARLIEST))
                      | (F.col("offset") >= F.col("start_offset")))
    return kept.select(*RECORD_COLUMNS)


def offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps and times."""
    out = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_distinct("offset").alias("records"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))
    return out.select(
        "topic", "partition", "first_offset", "last_offset", "records",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records"))
        .alias("missing_offsets"),
        "first_ts", "last_ts")


def starting_offsets_json(starts: DataFrame, topic_partitions: DataFrame) -> DataFrame:
    """The ``startingOffsets`` JSON a Kafka subscription needs, as one row.

    Kafka requires every partition of a subscribed topic to be listed, so
    partitions without a requested start are set to latest (-1). The result
    is one small row per subscription and is meant to be read with
    ``first()`` when the stream is started.
    """
    full = (topic_partitions.select("topic", "partition").distinct()
            .join(starts.select("topic", "partition", "start_offset"),
                  ["topic", "partition"], "left")
            .select("topic", F.col("partition").cast("string").alias("partition"),
                    F.coalesce("start_offset", F.lit(LATEST)).alias("start_offset")))
    per_topic = full.groupBy("topic").agg(
        F.map_from_entries(F.collect_list(F.struct("partition", "start_offset"))).alias("p"))
    return per_topic.agg(F.to_json(F.map_from_entries(
        F.collect_list(F.struct("topic", "p")))).alias("startingOffsets"))


def topic_stream(spark: SparkSession, source: str, *, topics: str | None = None,
                 options: dict[str, str] | None = None, starts: DataFrame | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``source`` is either ``kafka`` (``options`` carries
    ``kafka.bootstrap.servers`` and friends, ``topics`` is the comma-separated
    subscription, and ``starts`` one start offset for every partition of it) or a folder, or
    glob path, where topic records land as Parquet files with the record schema. A landed
    folder is read file by file in arrival order, which is how archived topics are replayed.
    """
    opts = dict(options or {})
    if source == "kafka":
        reader = spark.readStream.format("kafka").options(**opts)
        if topics is not None:
            reader = reader.option("subscribe", topics)
        if starts is not None:
            reader = reader.option("startingOffsets", starting_offsets_json(starts, starts).first()[0])
        return reader.load().select(*RECORD_COLUMNS)
    reader = spark.readStream.schema(RECORD_SCHEMA).options(**opts)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source).select(*RECORD_COLUMNS)
    if topics is not None:
        stream = stream.where(F.col("topic").isin(topic_names(topics)))
    return stream
