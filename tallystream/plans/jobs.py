"""Job queries: run a streaming or batch job end to end and read its result.

Each run works in a fresh folder below ``spark.checkpoint.dir``: the job's
store is loaded there from the stored-totals export, and its checkpoints,
quarantine and outputs stay beside it.
"""

from __future__ import annotations

import contextlib

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions.time import floor_to_seconds, utc_date_string
from tallystream.operators import decode as D
from tallystream.operators import totals as TT
from tallystream.plans import table_path
from tallystream.plans.orders import ORDER_TOPICS
from tallystream.plans.store import init_store
from tallystream.plans.words import with_file_numbers
from tallystream.session import materialize, new_run_dir
from tallystream.sinks.store import upsert_store, write_store
from tallystream.sinks.topics import as_messages, publish
from tallystream.sources import topics as TP
from tallystream.sources.lines import line_stream, read_lines
from tallystream.sources.store import StoreLayout, read_store
from tallystream.streaming import jobs as J
from tallystream.streaming.keyed import KeyedSums
from tallystream.streaming.ledger import SeenPositions, each_position_once
from tallystream.streaming.trends import run_trending_words, trending_words


def landed_table(tables_dir: str, name: str) -> str:
    """A path for streams of a table, be it one file or a folder of part files.

    File streams take no plain path of a single file, but a pattern that only this table matches.
    """
    return table_path(tables_dir, name)[:-1] + "[t]"


def archived_topic_stream(spark: SparkSession, tables_dir: str, table: str,
                          topics: str | None = None) -> DataFrame:
    """An archived topic table replayed as a stream of its landed file(s)."""
    return TP.topic_stream(spark, landed_table(tables_dir, table), topics=topics)


def new_totals_plan(spark: SparkSession, tables_dir: str, name: str) -> J.TotalsJobPlan:
    """A fresh job folder with a working store loaded from the export."""
    run = new_run_dir(spark, name)
    plan = J.TotalsJobPlan(job_dir=f"{run}/job", store=f"{run}/store")
    init_store(spark, table_path(tables_dir, "total_store"), plan.store)
    return plan


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the order topics as archived (copies included)."""
    return TP.read_records(spark, table_path(tables_dir, "order_log")).where(
        F.col("topic").isin(TP.topic_names(ORDER_TOPICS)))


def _totals_job(spark: SparkSession, tables_dir: str, seeded: bool) -> DataFrame:
    plan = new_totals_plan(spark, tables_dir, "product-totals" if seeded else "unseeded-totals")
    records = archived_topic_stream(spark, tables_dir, "order_log", ORDER_TOPICS)
    start = J.replay_start(order_records(spark, tables_dir))
    J.run_product_totals(spark, records, plan, start=start, seeded=seeded)
    return J.stored_results(spark, plan)


def product_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming product totals, seeded from the start day's stored totals."""
    return _totals_job(spark, tables_dir, seeded=True)


def unseeded_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming product totals from zero, with the idle reset."""
    return _totals_job(spark, tables_dir, seeded=False)


class _Stop(RuntimeError):
    """Ends a streaming query in the middle of a batch."""


def product_totals_restart(spark: SparkSession, tables_dir: str, parts: int = 4) -> DataFrame:
    """The totals job over an archive that arrives in parts, stopped after each and once within.

    The parts follow each other in time and hold about as many records each. The job is started anew for every
    part and goes on from its checkpoint. In the last one it is stopped after its totals are written and before
    the store has them, and then resumed.
    """
    plan = new_totals_plan(spark, tables_dir, "product-totals-restart")
    landing, records = f"{plan.job_dir}/landing", order_records(spark, tables_dir)
    start = J.replay_start(records)
    time = F.unix_micros("timestamp")
    ends = records.select(F.percentile_approx(time, [i / parts for i in range(1, parts)])).first()[0] or []
    bounds = [None, *sorted(set(ends)), None]

    def stop(batch_id: int, stage: str) -> None:
        if stage == "emitted":
            raise _Stop(f"stopped inside batch {batch_id}")

    for after, upto in zip(bounds, bounds[1:]):
        part = records if after is None else records.where(time > after)
        (part if upto is None else part.where(time <= upto)).write.mode("append").parquet(landing)
        if upto is None:
            with contextlib.suppress(StreamingQueryException):
                J.run_product_totals(spark, TP.topic_stream(spark, landing), plan, start=start, hook=stop)
        J.run_product_totals(spark, TP.topic_stream(spark, landing), plan, start=start)
    return J.stored_results(spark, plan)


def run_totals_backfill(spark: SparkSession, records: DataFrame, plan: J.TotalsJobPlan, *,
                        start: DataFrame, seeded: bool = True,
                        idle_seconds: int | None = TT.IDLE_TIMEOUT_SECONDS) -> None:
    """The product-totals job as one batch run over archived records.

    Batches are still the two-second record-time batches, so seeding, the
    idle reset and the last-batch-of-the-date rule apply as in the stream.
    The start and seed are frozen in the job folder at the first run; a
    rerun on the same records rewrites the same store.
    """
    fixed = J.freeze_start(spark, plan, start, seeded)
    D.rejected_orders(records).write.mode("overwrite").parquet(plan.quarantine)
    sums = TT.batch_sums_from_records(records)
    seeds = spark.read.parquet(fixed.seed) if fixed.seed else None
    totals = TT.carry_totals(sums, idle_seconds=idle_seconds, seeds=seeds,
                             start=F.lit(fixed.start_ts).cast("timestamp"))
    totals.write.mode("overwrite").parquet(f"{plan.emitted}/batch_id=0")
    updates = TT.last_total_per_date(spark.read.parquet(f"{plan.emitted}/batch_id=0"))
    upsert_store(spark, plan.store, updates, new_run_dir(spark, "backfill-staging"))


def product_totals_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch rerun of the product totals job over the whole order archive."""
    plan = new_totals_plan(spark, tables_dir, "product-totals-backfill")
    records = order_records(spark, tables_dir)  # copies are removed by the decode
    run_totals_backfill(spark, records, plan, start=J.replay_start(records))
    return J.stored_results(spark, plan)


def quarantine_replay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the quarantined orders that give product and quantity; return the totals that change.

    The store first gets the totals of the valid orders and then those of all readable ones, by the same
    rules. What stays unreadable is written beside it, with its bytes.
    """
    plan = new_totals_plan(spark, tables_dir, "quarantine-replay")
    records = order_records(spark, tables_dir)
    run_totals_backfill(spark, records, plan, start=J.replay_start(records))
    old = J.stored_results(spark, plan).select("product_id", "record_date", F.col("total_count").alias("old_count"))

    readable = materialize(D.readable_quantities(records))
    seeds = spark.read.parquet(J.committed_start(spark, plan).seed)
    sums = TT.batch_product_sums(TT.product_quantities(readable))
    new = TT.last_total_per_date(TT.carry_totals(sums, idle_seconds=TT.IDLE_TIMEOUT_SECONDS, seeds=seeds))
    compared = new.join(old, ["product_id", "record_date"], "left")
    changed = materialize(compared.where(~F.col("total_count").eqNullSafe(F.col("old_count"))))
    upsert_store(spark, plan.store, changed, new_run_dir(spark, "replay-staging"))
    rejected = spark.read.parquet(plan.quarantine)
    rejected.join(readable, TP.RECORD_KEY, "left_anti").write.parquet(f"{plan.job_dir}/unreadable")
    return changed.select("product_id", "record_date", "old_count", F.col("total_count").alias("new_count"))


#: Sales per store and day, kept by the store's own keys.
SALES = StoreLayout(
    T.StructType([T.StructField("store_id", T.StringType()), T.StructField("record_date", T.StringType()),
                  T.StructField("orders", T.LongType()), T.StructField("quantity", T.LongType()),
                  T.StructField("fee_total", T.DoubleType()), T.StructField("updated_at", T.TimestampType())]),
    keys=("store_id", "record_date"), updates=("orders", "quantity", "fee_total", "updated_at"), day="record_date")


def store_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming orders, quantity and fees per store and day, upserted into a store of their own."""
    run = new_run_dir(spark, "store-sales")
    write_store(spark.createDataFrame([], SALES.schema), f"{run}/store", layout=SALES)
    decoded = D.decoded_rows(archived_topic_stream(spark, tables_dir, "order_log", ORDER_TOPICS))
    how = {"orders": "sum", "quantity": "sum", "fee_total": "sum", "updated_at": "max"}
    sums = KeyedSums(spark, run, f"{run}/store", SALES, how)

    def count(fresh: DataFrame, trigger: int) -> None:
        usable = F.col("valid") & F.col("store_id").isNotNull()
        fresh.where(~usable).select(*D.ORDER_OUTPUT, "raw_value").write.mode("overwrite").parquet(f"{run}/quarantine/batch_id={trigger}")
        sums.add(fresh.where(usable).select(
            "store_id", utc_date_string(F.col("record_ts")).alias("record_date"), F.lit(1).cast("long").alias("orders"),
            F.col("prod_num").cast("long").alias("quantity"), F.col("prod_fee").alias("fee_total"),
            floor_to_seconds(F.col("record_ts"), TT.ORDER_BATCH_SECONDS).alias("updated_at")), trigger)

    J.run_batches(decoded, each_position_once(SeenPositions(spark, f"{run}/positions"), count), f"{run}/checkpoint")
    return read_store(spark, f"{run}/store", SALES)


def run_order_ingest(records: DataFrame, valid_path: str, rejected_path: str) -> None:
    """Split every distinct record into a valid-orders and a rejected table.

    Each table has its own pass over the archive, which moves only what that
    table keeps. Both paths must not exist yet.
    """
    D.decode_orders(records).write.mode("errorifexists").parquet(valid_path)
    D.rejected_orders(records).write.mode("errorifexists").parquet(rejected_path)


def order_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the whole order archive into valid and rejected tables; read valid."""
    run = new_run_dir(spark, "order-ingest")
    records = TP.read_records(spark, table_path(tables_dir, "order_log"))
    run_order_ingest(records, f"{run}/valid_orders", f"{run}/rejected_records")
    return spark.read.parquet(f"{run}/valid_orders")


def topic_word_count_job(spark: SparkSession, tables_dir: str,
                         topics: str = "message") -> DataFrame:
    """Streaming word count of the text topic from the requested start offsets."""
    run = new_run_dir(spark, "topic-word-count")
    starts = spark.read.parquet(table_path(tables_dir, "start_offsets"))
    stream = archived_topic_stream(spark, tables_dir, "message_log")
    J.run_topic_word_count(TP.from_offsets(stream, starts, topics), run)
    return J.counted_words(spark, run, "batch_ts")


def trending_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming hourly word counts of the text topic, with each word's count in the 24 hours before."""
    run = new_run_dir(spark, "trending-words")
    run_trending_words(spark, archived_topic_stream(spark, tables_dir, "message_log", "message"), run)
    return trending_words(spark, run)


def line_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming word count of the landed lines, one batch per file."""
    run = new_run_dir(spark, "line-word-count")
    J.run_line_word_count(line_stream(spark, landed_table(tables_dir, "line_files"), files_per_batch=None), run)
    return J.counted_words(spark, run, "file_path")


def line_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines, read as a stream, with the number of their file in arrival order."""
    run = new_run_dir(spark, "line-source")
    J.run_line_source(line_stream(spark, landed_table(tables_dir, "line_files"), files_per_batch=None), run)
    return with_file_numbers(spark.read.parquet(f"{run}/lines"))


def topic_publish(spark: SparkSession, tables_dir: str, topic: str = "message") -> DataFrame:
    """Publish every landed line to a topic and read the published records back."""
    run = new_run_dir(spark, "topic-publish")
    lines = read_lines(spark, table_path(tables_dir, "line_files"))
    publish(as_messages(lines, F.col("value"), topic), f"{run}/topic")
    published = TP.read_records(spark, f"{run}/topic")
    return published.select("topic", "key", "value")
