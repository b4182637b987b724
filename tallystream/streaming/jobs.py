"""The streaming jobs.

Product totals: order records → decode → copies removed → (valid)
two-second batches → seeded running total with the idle reset → keyed
upsert into the store; rejected records go to a quarantine table. Topic word count: text records
from requested offsets → record dump and word counts per one-second batch.
Line word count: landed files → word counts per file. Previews show ten
counts of each batch.

No job drops a late record: whatever arrives is counted or set aside.

Every job keeps its checkpoints and the tables it writes under one job
folder. Sinks are written per micro-batch into a folder named by the batch
id inside that job folder (a replayed batch replaces what its failed
attempt left there), or upserted by key, so a batch replayed after a
failure rewrites the same rows.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallystream.functions.time import floor_to_seconds, utc_date_string
from tallystream.operators import decode as D
from tallystream.operators import store as S
from tallystream.operators import totals as TT
from tallystream.operators import words as W
from tallystream.operators.repair import latest_totals
from tallystream.session import commit_row, committed_row
from tallystream.sinks.store import upsert_store
from tallystream.sources.store import read_store
from tallystream.sources.topics import RECORD_KEY
from tallystream.streaming.ledger import SeenPositions, each_position_once
from tallystream.streaming.totals import RunningTotals

START_SCHEMA = "start_ts timestamp, seed_day string, seed string"

BatchHook = Callable[[int, str], None]
#: Called with the preview of each trigger of a word count.
Preview = Callable[[DataFrame], None]
PRINTED_ROWS = 50


def use_rocksdb(spark: SparkSession) -> None:
    """Keep the state of streams that are started from now on in RocksDB, on disk beyond what memory holds."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass",
                   "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(query_builder, checkpoint: str, trigger: dict):
    """Start a query; wait for it only when its trigger makes it finish by itself.

    ``availableNow`` and ``once`` runs return after processing what is there.
    A ``processingTime`` query keeps running and is returned to the caller,
    who stops it with ``query.stop()``; an interrupted batch is replayed from
    the checkpoint on the next start.
    """
    query = query_builder.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    if trigger.get("availableNow") or trigger.get("once"):
        query.awaitTermination()
    return query


def run_batches(rows: DataFrame, work: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None):
    """Give each trigger's rows of a stream to ``work``; by default, those that are there, and then stop."""
    return _run(rows.writeStream.foreachBatch(work), checkpoint, trigger or {"availableNow": True})


@dataclass
class TotalsJobPlan:
    """Where a product-totals job keeps its state and outputs."""
    job_dir: str
    store: str

    @property
    def start(self) -> str:
        return f"{self.job_dir}/start"

    @property
    def quarantine(self) -> str:
        return f"{self.job_dir}/quarantine"

    @property
    def emitted(self) -> str:
        return f"{self.job_dir}/emitted"

    def checkpoint(self, name: str) -> str:
        return f"{self.job_dir}/checkpoints/{name}"

    def staging(self, batch_id: int) -> str:
        """The staging folder of one batch's upsert, where a replay finds what was complete."""
        return f"{self.job_dir}/staging/batch={batch_id}"


def committed_start(spark: SparkSession, plan: TotalsJobPlan) -> Row | None:
    """The fixed start of a job: first batch, seed day and where the seed is; None before the first run."""
    return committed_row(spark, plan.start, START_SCHEMA)


def freeze_start(spark: SparkSession, plan: TotalsJobPlan, start: DataFrame, seeded: bool) -> Row:
    """Fix the job start and the seed once, at the first run of a job.

    ``start`` is a one-row frame with ``start_ts`` (the first batch) and
    ``seed_day``. The seed is copied from the store's valid rows of that day
    into the job folder; later runs reuse the copy, so a restart never
    seeds again from rows the job itself has written. The start, with the
    place of the seed, is committed last: a run that was stopped before that
    leaves nothing that a later one would take for complete.
    """
    fixed = committed_start(spark, plan)
    if fixed is None:
        start_ts, day = start.select("start_ts", "seed_day").first()
        seed = f"{plan.job_dir}/seed/{uuid.uuid4().hex[:12]}" if seeded else None
        if seeded:
            S.seed_for_day(S.coerce_store_rows(read_store(spark, plan.store)), day).write.parquet(seed)
        commit_row(spark.createDataFrame([(start_ts, day, seed)], START_SCHEMA), plan.start)
        fixed = committed_start(spark, plan)
    return fixed


def replay_start(records: DataFrame, batch_seconds: int = TT.ORDER_BATCH_SECONDS,
                 probe: int = 10_000) -> DataFrame:
    """Start of a replay: the first valid order's batch and the first record's date.

    The first valid order is looked for among the ``probe`` earliest records
    (a top-k, so only those are decoded); when none of them is valid the
    whole archive is decoded. Either way the result is exact: if any of the
    earliest records is valid, the earliest valid record is among them.
    """
    def first_batch(rows: DataFrame):
        valid = D.with_decoded_order(rows).where("valid")
        return valid.select(F.min(floor_to_seconds(F.col("timestamp"), batch_seconds))).first()[0]

    start = first_batch(records.orderBy("timestamp").limit(probe))
    if start is None:
        start = first_batch(records)
    first_day = records.select(utc_date_string(F.min("timestamp")).alias("seed_day"))
    spark = records.sparkSession
    at = spark.createDataFrame([(start,)], "start_ts timestamp")
    return at.select("start_ts", first_day.scalar().alias("seed_day"))


def micros(spark: SparkSession, at: datetime | None) -> int | None:
    """A collected timestamp as epoch microseconds, whatever the zone of this machine."""
    return spark.range(1).select(F.unix_micros(F.lit(at).cast("timestamp"))).first()[0]


def run_product_totals(spark: SparkSession, records: DataFrame, plan: TotalsJobPlan, *,
                       start: DataFrame, seeded: bool = True,
                       idle_seconds: int | None = TT.IDLE_TIMEOUT_SECONDS,
                       trigger: dict | None = None, hook: BatchHook | None = None,
                       dedupe_copies: bool = True, batch_seconds: int = TT.ORDER_BATCH_SECONDS):
    """Run the product-totals job on a stream of order records.

    ``records`` is a streaming DataFrame with the record schema (a Kafka
    subscription or a landed topic folder). The default trigger processes
    what is available and stops; pass ``{"processingTime": "2 seconds"}``
    for a live job. Offsets and the products' last totals live in the job
    folder, so calling this again resumes where the last run stopped.
    Returns the streaming query.

    Each record is decoded once. Rejected ones go to the quarantine table. The others are summed by
    product and batch, carried on from the products' last totals, and the last total of each date is
    upserted into the store. Exported archives can hold copies of a record, which are dropped by the positions
    read so far. A live subscription never delivers a position twice, so ``dedupe_copies=False`` spares
    it that table.
    """
    fixed = freeze_start(spark, plan, start, seeded)
    renewed = F.lit(micros(spark, fixed.start_ts)).cast("long")
    seeds = spark.read.parquet(fixed.seed).select("product_id", "total_count", renewed.alias("last_us")) if fixed.seed else None
    return _carry_on(spark, records, plan, seeds, idle_seconds, trigger, hook, dedupe_copies, batch_seconds)


def _carry_on(spark: SparkSession, records: DataFrame, plan: TotalsJobPlan, seeds: DataFrame | None, idle_seconds: int | None,
              trigger: dict | None, hook: BatchHook | None, dedupe_copies: bool, batch_seconds: int,
              wanted: Callable[[DataFrame], DataFrame] = lambda orders: orders):
    """The totals job from given seeds, over those orders that ``wanted`` leaves."""
    like = spark.createDataFrame([], "product_id string")
    totals = RunningTotals(like, plan.job_dir, ["product_id"], idle_seconds, seeds, batch_seconds)
    positions = SeenPositions(spark, f"{plan.job_dir}/positions") if dedupe_copies else None

    decoded = D.with_decoded_order(records).select(
        *RECORD_KEY, F.col("timestamp").alias("record_ts"), "valid", "product_id", F.col("prod_num").cast("long").alias("quantity"),
        F.when(~F.col("valid"), F.col("value")).alias("raw_value"))

    def sink(fresh: DataFrame, batch_id: int) -> None:
        rejected = fresh.where("NOT valid").select(*RECORD_KEY, "record_ts", "raw_value")
        rejected.write.mode("overwrite").parquet(f"{plan.quarantine}/batch_id={batch_id}")
        orders = fresh.where("valid").withColumn("batch_ts", floor_to_seconds(F.col("record_ts"), batch_seconds))
        emitted = totals.add(wanted(orders), batch_id)
        if hook is not None:
            hook(batch_id, "emitted")
        updates = TT.last_total_per_date(emitted.select("batch_ts", "product_id", "total_count"))
        upsert_store(spark, plan.store, updates, plan.staging(batch_id))
        if hook is not None:
            hook(batch_id, "upserted")

    return _run(decoded.writeStream.foreachBatch(each_position_once(positions, sink)), plan.checkpoint("totals"),
                trigger or {"availableNow": True})


def restored_totals(spark: SparkSession, plan: TotalsJobPlan) -> DataFrame:
    """Each product's latest total in the store as it was when the recovery began; see ``operators.repair.latest_totals``.

    It is copied to the job folder once, so a resumed recovery does not take its own totals for restored ones.
    """
    folder = committed_row(spark, plan.start, "restored string")
    if folder is None:
        copy = f"{plan.job_dir}/restored/{uuid.uuid4().hex[:12]}"
        latest_totals(S.coerce_store_rows(read_store(spark, plan.store))).write.parquet(copy)
        commit_row(spark.range(1).select(F.lit(copy).alias("restored")), plan.start)
        folder = committed_row(spark, plan.start, "restored string")
    return spark.read.parquet(folder.restored)


def run_totals_recovery(spark: SparkSession, records: DataFrame, plan: TotalsJobPlan, *,
                        idle_seconds: int | None = TT.IDLE_TIMEOUT_SECONDS, trigger: dict | None = None,
                        hook: BatchHook | None = None, dedupe_copies: bool = True, batch_seconds: int = TT.ORDER_BATCH_SECONDS):
    """Continue the product totals from the store alone, as after the loss of a job's checkpoint.

    ``records`` is a stream of the orders from before the loss on. A product goes on from its latest stored total,
    which was renewed when it was stored; orders of batches up to then are in it and are skipped. Products without
    a stored total, or whose latest ones disagree, start at zero with all their orders. Those that disagree are
    listed in ``disagreeing`` below the job folder. Recovering once more from the resulting store changes nothing.
    """
    restored = restored_totals(spark, plan)
    restored.where("total_count IS NULL").select("product_id", "updated_at").write.mode("overwrite").parquet(f"{plan.job_dir}/disagreeing")
    seeds = restored.where("total_count IS NOT NULL").select("product_id", "total_count", F.unix_micros("updated_at").alias("last_us"))

    def unstored(orders: DataFrame) -> DataFrame:
        found = orders.join(seeds.select("product_id", "last_us"), "product_id", "left")
        return found.where(F.col("last_us").isNull() | (F.unix_micros("batch_ts") > F.col("last_us"))).drop("last_us")

    return _carry_on(spark, records, plan, seeds, idle_seconds, trigger, hook, dedupe_copies, batch_seconds, unstored)


def emitted_totals(spark: SparkSession, plan: TotalsJobPlan) -> DataFrame:
    """The totals that the job has emitted, one for each product and batch.

    A batch that arrived over several triggers was emitted several times; the last total has it all.
    """
    return spark.read.parquet(plan.emitted).groupBy("product_id", "batch_ts").agg(
        F.max_by("total_count", "batch_id").alias("total_count"))


def stored_results(spark: SparkSession, plan: TotalsJobPlan) -> DataFrame:
    """The stored total and time of each (product, date) that the job has written, read from the store."""
    touched = emitted_totals(spark, plan).select(
        "product_id", utc_date_string(F.col("batch_ts")).alias("record_date")).distinct()
    stored = S.coerce_store_rows(read_store(spark, plan.store)).join(touched, ["product_id", "record_date"], "left_semi")
    return stored.select("product_id", "record_date", "total_count", "updated_at").distinct()


# ---------------------------------------------------------------- word counts

def print_preview(preview: DataFrame) -> None:
    """Print the first rows of a preview on the driver's console."""
    preview.show(PRINTED_ROWS, truncate=60)


def write_word_batch(out_dir: str, batch_col: str, tokens_of: Callable[[DataFrame], DataFrame],
                     dump_of: Callable[[DataFrame], DataFrame] | None = None, show: Preview | None = print_preview):
    """foreachBatch sink of a word count: what this trigger adds to the counts, a preview, and the optional dump.

    Each output goes to a folder named by the trigger's id, which a replay replaces. The preview has up to ten
    counts of each batch that the trigger has records of, and is given to ``show``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        if dump_of is not None:
            dump_of(batch).write.mode("overwrite").parquet(f"{out_dir}/dump/batch_id={batch_id}")
        part = f"{out_dir}/counts/batch_id={batch_id}"
        W.word_counts(tokens_of(batch), [batch_col]).write.mode("overwrite").parquet(part)
        preview = f"{out_dir}/preview/batch_id={batch_id}"
        W.preview(batch.sparkSession.read.parquet(part), batch_col).write.mode("overwrite").parquet(preview)
        if show is not None:
            show(batch.sparkSession.read.parquet(preview).orderBy(batch_col, "word"))
    return sink


def counted_words(spark: SparkSession, out_dir: str, batch_col: str) -> DataFrame:
    """The counts of a word count job so far, one row per batch and word.

    A batch whose records came over several triggers has a part of its counts in each.
    """
    return folder_table(spark, f"{out_dir}/counts").groupBy(batch_col, "word").agg(
        F.sum("word_count").alias("word_count"))


def word_preview(spark: SparkSession, out_dir: str, batch_col: str) -> DataFrame:
    """Up to ten counts of each batch so far, for watching a job."""
    return W.preview(counted_words(spark, out_dir, batch_col), batch_col)


def run_line_word_count(lines: DataFrame, out_dir: str, trigger: dict | None = None, show: Preview | None = print_preview):
    """Count words per landed file, the batch of this job, however the stream is cut."""
    def tokens_of(batch: DataFrame) -> DataFrame:
        return W.tokenize_lines(batch, keep=["file_path"])
    sink = write_word_batch(out_dir, "file_path", tokens_of, show=show)
    return _run(lines.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint",
                trigger or {"availableNow": True})


def run_topic_word_count(records: DataFrame, out_dir: str, trigger: dict | None = None,
                         batch_seconds: int = W.WORD_BATCH_SECONDS, show: Preview | None = print_preview):
    """Dump every record and count words per one-second batch of the topic."""
    def tokens_of(batch: DataFrame) -> DataFrame:
        return W.tokenize_trimmed(W.record_batches(batch, batch_seconds), keep=["batch_ts"])
    sink = write_word_batch(out_dir, "batch_ts", tokens_of, W.record_dump, show)
    return _run(records.writeStream.foreachBatch(sink), f"{out_dir}/checkpoint",
                trigger or {"availableNow": True})


def run_line_source(lines: DataFrame, out_dir: str, trigger: dict | None = None):
    """Land every streamed line once, with its file and the file's time."""
    landed = lines.writeStream.format("parquet").option("path", f"{out_dir}/lines")
    return _run(landed, f"{out_dir}/checkpoint", trigger or {"availableNow": True})


def folder_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written batch by batch, without its batch folder column."""
    return spark.read.parquet(path).drop("batch_id")
