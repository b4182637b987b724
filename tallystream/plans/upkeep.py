"""Jobs that keep orders and stored totals in order: repair, recovery, and archives that others can work with."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import decode as D
from tallystream.operators.masking import mask_orders
from tallystream.operators.repair import repair_store
from tallystream.plans import table_path
from tallystream.plans.jobs import archived_topic_stream, new_totals_plan
from tallystream.plans.orders import ORDER_TOPICS, order_log
from tallystream.session import new_run_dir
from tallystream.sinks.store import write_store
from tallystream.sinks.topics import publish_trigger
from tallystream.sources import topics as TP
from tallystream.sources.store import read_store
from tallystream.streaming import jobs as J
from tallystream.streaming.ledger import each_position_once


def run_store_repair(documents: DataFrame, store: str, set_aside: str) -> None:
    """Write the repaired store, and every other document with its reason to a table. Neither may exist yet."""
    spark = documents.sparkSession
    reasoned = new_run_dir(spark, "store-repair")
    repair_store(documents).write.parquet(reasoned)
    judged = spark.read.parquet(reasoned)
    write_store(judged.where("reason IS NULL"), store)
    judged.where("reason IS NOT NULL").write.parquet(set_aside)


def store_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored totals, one readable document for each product and day."""
    run = new_run_dir(spark, "repaired-store")
    run_store_repair(read_store(spark, table_path(tables_dir, "total_store")), f"{run}/store", f"{run}/set-aside")
    repaired = read_store(spark, f"{run}/store")
    return repaired.withColumn("total_count", F.col("total_count").cast("long"))


def totals_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The totals of products and days that follow from the stored ones and the orders after them."""
    plan = new_totals_plan(spark, tables_dir, "totals-recovery")
    J.run_totals_recovery(spark, archived_topic_stream(spark, tables_dir, "order_log", ORDER_TOPICS), plan)
    return J.stored_results(spark, plan)


def masked_archive_job(spark: SparkSession, tables_dir: str, secret: bytes | None = None) -> DataFrame:
    """The orders of a copy of the archive that has tokens for customer and staff ids.

    Tokens are the same in every run with the same ``secret``; without one, this run makes its own.
    """
    copy = f"{new_run_dir(spark, 'masked-archive')}/order_log"
    mask_orders(order_log(spark, tables_dir), secret or secrets.token_bytes(32)).write.parquet(copy)
    return D.decode_orders(TP.read_records(spark, copy))


def clean_orders_job(spark: SparkSession, tables_dir: str, topic: str = "orders-clean") -> DataFrame:
    """Publish every valid order once to a topic of its own, which other jobs can read instead of the raw ones.

    Equal payloads of a partition are one order, sent again by its producer. What has been sent is known by
    its digest, in the state of the stream. Rejected records go to a quarantine table.
    """
    run = new_run_dir(spark, "clean-orders")
    decoded = D.with_decoded_order(archived_topic_stream(spark, tables_dir, "order_log", ORDER_TOPICS))
    sent = F.when(F.col("valid"), F.sha2("value", 256)).otherwise(F.col("offset").cast("string"))
    once = decoded.select(*TP.RECORD_KEY, F.col("timestamp").alias("record_ts"), "value", "valid", sent.alias("sent")).dropDuplicates(
        ["topic", "partition", "sent"])

    def work(fresh: DataFrame, trigger: int) -> None:
        rejected = fresh.where("NOT valid").select(*TP.RECORD_KEY, "record_ts", F.col("value").alias("raw_value"))
        rejected.write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={trigger}")
        messages = fresh.where("valid").select(F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"))
        publish_trigger(messages, f"{run}/topic", f"{run}/ledger", trigger)

    J.use_rocksdb(spark)
    J.run_batches(once, each_position_once(None, work), f"{run}/checkpoint")
    return TP.read_records(spark, f"{run}/topic").select("topic", "partition", "offset", "key", "value")
