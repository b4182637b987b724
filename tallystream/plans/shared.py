"""Queries that replay the shared tables (events, lineitem) as order streams.

``events`` is rendered as archived order-topic records with JSON payloads,
which exercises decoding, and as ready-made orders for the running totals.
``lineitem`` gives a larger input for the expiring totals, one batch per
ship day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions.time import floor_to_seconds, ntz_as_utc
from tallystream.operators import totals as TT
from tallystream.operators.sequence import number_in_order
from tallystream.plans import table_path

# Event ids per numbering bucket when offsets are assigned.
OFFSET_BUCKET = 1 << 16
# Events whose id is a multiple of this have their payload cut in half.
CUT_EVERY = 97


def _instant(df: DataFrame, name: str) -> Column:
    """A timestamp column as a UTC instant; wall-clock (NTZ) values are read as UTC."""
    if isinstance(df.schema[name].dataType, T.TimestampNTZType):
        return ntz_as_utc(F.col(name))
    return F.col(name)


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "events"))


def events_orders(events: DataFrame, batch_seconds: int) -> DataFrame:
    """Orders rendered from events that carry a ``k`` in props and a time."""
    k = F.get_json_object(F.col("props"), "$.k")
    return events.where(k.isNotNull() & F.col("ts").isNotNull()).select(
        floor_to_seconds(_instant(events, "ts"), batch_seconds).alias("batch_ts"),
        F.concat(F.lit("P"), k).alias("product_id"),
        (F.lit(1) + F.col("event_id") % 5).cast("long").alias("quantity"))


def events_order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events rendered as order-topic records with JSON payloads, some cut short."""
    ev = _events(spark, tables_dir)
    k = F.get_json_object(F.col("props"), "$.k")
    payload = F.struct(
        F.concat(F.lit("S"), (F.col("user_id") % 10).cast("string")).alias("storeId"),
        F.col("event_type").alias("storeType"),
        F.concat(F.lit("E"), (F.col("event_id") % 20).cast("string")).alias("staffId"),
        F.concat(F.lit("C"), F.col("user_id").cast("string")).alias("customerId"),
        F.when(k.isNotNull(), F.concat(F.lit("P"), k)).alias("productId"),
        F.date_format(F.col("ts") - F.expr("INTERVAL 7 HOURS"), "yyyy-MM-dd HH:mm:ss")
         .alias("timestamp"),
        (F.lit(1) + F.col("event_id") % 5).cast("int").alias("prodNum"),
        F.col("value").alias("prodFee"))
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    cut = F.when(F.col("event_id") % CUT_EVERY == 0,
                 F.substring(text, 1, F.floor(F.length(text) / 2).cast("int"))).otherwise(text)
    records = ev.select(
        F.col("event_type").alias("topic"),
        (F.col("event_id") % 3).cast("int").alias("partition"),
        "event_id",
        floor_to_seconds(_instant(ev, "ts"), 3600).alias("timestamp"),
        F.encode(cut, "UTF-8").alias("value"))
    numbered = number_in_order(records, ["topic", "partition"], ["event_id"],
                               F.floor(F.col("event_id") / OFFSET_BUCKET), name="offset")
    return numbered.select("topic", "partition", "offset", "timestamp", "value")


def events_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly batches of event orders through the running totals; last per day."""
    orders = events_orders(_events(spark, tables_dir), 3600)
    sums = TT.batch_product_sums(orders)
    totals = TT.carry_totals(sums, bucket_seconds=TT.bucket_seconds_for(3600))
    return TT.last_total_per_date(totals).select(
        "product_id", "record_date", "total_count")


def events_stream_totals(spark: SparkSession, tables_dir: str,
                         before: str = "2024-01-04 00:00:00") -> DataFrame:
    """Twelve-hour batches of early event orders through the expiring totals."""
    ev = _events(spark, tables_dir)
    cutoff = F.lit(before).cast(ev.schema["ts"].dataType.simpleString())
    orders = events_orders(ev.where(F.col("ts") < cutoff), 12 * 3600)
    return TT.carry_totals(TT.batch_product_sums(orders), idle_seconds=TT.IDLE_TIMEOUT_SECONDS,
                           bucket_seconds=TT.bucket_seconds_for(12 * 3600))


def lineitem_orders(lineitem: DataFrame) -> DataFrame:
    """Line items as orders: part as product, quantity truncated, one batch per ship day."""
    rows = lineitem.where(F.col("l_partkey").isNotNull() & F.col("l_quantity").isNotNull()
                          & F.col("l_shipdate").isNotNull())
    return rows.select(
        floor_to_seconds(_instant(lineitem, "l_shipdate"), 86_400).alias("batch_ts"),
        F.col("l_partkey").cast("string").alias("product_id"),
        F.col("l_quantity").cast("long").alias("quantity"))


def lineitem_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shipped quantity per part as daily batches through the expiring totals."""
    lineitem = spark.read.parquet(table_path(tables_dir, "lineitem")).select(
        "l_partkey", "l_quantity", "l_shipdate")
    return TT.carry_totals(TT.batch_product_sums(lineitem_orders(lineitem)),
                           idle_seconds=TT.IDLE_TIMEOUT_SECONDS,
                           bucket_seconds=TT.bucket_seconds_for(86_400))
