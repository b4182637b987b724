"""Publishing text values to a topic.

Values are published with no key. To Kafka the write asks for
acknowledgement from all in-sync replicas (``kafka.acks=all``); offline, a
topic is a folder of Parquet files with the record schema. It plays the broker: each writing task is a
partition, and a record gets the next offset of its partition and, if it has none, the time of writing
(create time, type 0).
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.session import commit_row, committed_row
from tallystream.sources.topics import RECORD_COLUMNS
from tallystream.streaming.ledger import TriggerTable

PUBLISH_OPTIONS = {"kafka.acks": "all"}

#: Folder column of a topic: each call of ``publish`` and each trigger of a stream has a folder of its own.
PUBLISHED = "published"

OFFSETS = "topic string, partition int, next long"
#: Bits of a row's number within its task, in Spark's increasing ids.
ROW_BITS = 33


def as_messages(values: DataFrame, value: Column, topic: str) -> DataFrame:
    """Rows to publish: null key, the text as UTF-8 bytes, and the topic."""
    return values.select(F.lit(None).cast("binary").alias("key"),
                         F.encode(value, "UTF-8").alias("value"),
                         F.lit(topic).alias("topic"))


def _next_offsets(spark: SparkSession, target: str) -> DataFrame:
    """The next offset of each partition of a topic folder, which need not exist yet."""
    try:
        records = spark.read.parquet(target)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], OFFSETS)
    return _after(records)


def _after(records: DataFrame) -> DataFrame:
    return records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next"))


def _as_records(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Messages as records of the topic, from the given offsets on."""
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << ROW_BITS) - 1))
    time = F.col("timestamp") if "timestamp" in messages.columns else F.current_timestamp()
    placed = messages.select("key", "value", "topic", F.spark_partition_id().alias("partition"), place.alias("place"),
                             time.alias("timestamp"), F.lit(0).alias("timestampType"))
    numbered = placed.join(offsets, ["topic", "partition"], "left")
    return numbered.withColumn("offset", F.coalesce("next", F.lit(0)) + F.col("place")).select(*RECORD_COLUMNS)


def publish(messages: DataFrame, target: str, options: dict[str, str] | None = None) -> None:
    """Publish messages to Kafka (``target="kafka"``) or to a topic folder.

    A ``timestamp`` column gives the create times in a topic folder; Kafka's writer sets its own. A further
    call adds its records to the topic, behind the offsets that are there.
    """
    if target == "kafka":
        opts = {**PUBLISH_OPTIONS, **(options or {})}
        messages.select("key", "value", "topic").write.format("kafka").options(**opts).save()
        return
    records = _as_records(messages, _next_offsets(messages.sparkSession, target))
    records.write.parquet(f"{target}/{PUBLISHED}={uuid.uuid4().hex[:12]}")


def publish_trigger(messages: DataFrame, target: str, ledger: str, trigger: int) -> None:
    """Publish one trigger's messages to a topic folder, for use in ``foreachBatch``.

    ``ledger`` is a folder of the job's own. The records are complete there, offsets and times included,
    before the topic gets them. A replayed trigger publishes just those again, in the place of what its first
    attempt left, so every message is in the topic once and at one position.
    """
    spark = messages.sparkSession
    offsets = TriggerTable(spark, f"{ledger}/offsets", ["topic", "partition"], {"next": F.max})
    ready = committed_row(spark, f"{ledger}/ready/{trigger}", "folder string")
    if ready is None:
        folder = f"{ledger}/messages/{uuid.uuid4().hex[:12]}"
        earlier = offsets.before(trigger, OFFSETS) if trigger else _next_offsets(spark, target)
        _as_records(messages, earlier).write.parquet(folder)
        after = _after(spark.read.parquet(folder))
        offsets.write(trigger, after if trigger else earlier.unionByName(after).groupBy("topic", "partition").agg(F.max("next").alias("next")))
        commit_row(spark.range(1).select(F.lit(folder).alias("folder")), f"{ledger}/ready/{trigger}")
    else:
        folder = ready.folder
    name = uuid.uuid5(uuid.NAMESPACE_URL, ledger).hex[:12]
    spark.read.parquet(folder).write.mode("overwrite").parquet(f"{target}/{PUBLISHED}={name}-{trigger}")


def publish_stream(messages: DataFrame, target: str, checkpoint: str,
                   options: dict[str, str] | None = None, trigger: dict | None = None):
    """Publish a streaming frame of messages to Kafka or to a topic folder.

    In a topic folder each message has one position, also after a stop or a replayed trigger (see
    ``publish_trigger``). Returns the started query.
    """
    if target == "kafka":
        writer = messages.select("key", "value", "topic").writeStream.format("kafka").options(**{**PUBLISH_OPTIONS, **(options or {})})
    else:
        writer = messages.writeStream.foreachBatch(lambda batch, number: publish_trigger(batch, target, f"{checkpoint}-ledger", number))
    query = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query
