"""Writing a keyed store as a Parquet table with a folder for each day.

An upsert writes just its updates, as a part of the store's changes, and a reader merges them into the
documents. So its cost goes with the updates, not with the documents of the days that they touch. Every ``UPSERTS``
upserts the changes are merged for good: only the days that they touch are read and replaced. Other days, and
documents of other keys on those days, stay as they are. The merged days are complete in a folder of their own
before the first one is replaced, and a run after a stop takes them from there. It assumes a single writer; a
connector with native upserts is the alternative.

Within a day, documents are sorted by the other keys, and each file has bloom filters of them, so that a scan
of one product skips most of a large store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators.store import new_documents
from tallystream.session import commit_row, committed_row
from tallystream.sources.store import (CHANGES, FOLDER, LOG, TOTALS, StoreLayout, latest_changes, pending_changes,
                                       read_store)

#: Upserts whose changes are merged into the documents at once.
UPSERTS = 20


def _foldered(rows: DataFrame, layout: StoreLayout) -> DataFrame:
    return rows.withColumn(FOLDER, F.concat(F.lit("d"), F.col(layout.day)))


def _writer(documents: DataFrame, layout: StoreLayout):
    """Writes documents to the folders of their days, sorted by key."""
    keys = [key for key in layout.keys if key != layout.day]
    blooms = {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys}
    rows = _foldered(documents.select(*layout.columns), layout).sortWithinPartitions(FOLDER, *keys)
    return rows.write.options(**blooms, **layout.options).partitionBy(FOLDER)


def write_store(documents: DataFrame, path: str, mode: str = "errorifexists",
                layout: StoreLayout = TOTALS) -> None:
    """Write documents as a new store."""
    _writer(documents, layout).mode(mode).parquet(path)


def touched_days(updates: DataFrame, layout: StoreLayout = TOTALS) -> list[str]:
    """The distinct days of a set of updates."""
    return [r[0] for r in updates.select(layout.day).distinct().collect() if r[0] is not None]


def _log(spark: SparkSession, path: str, block: int, number: int, part: str | None, staging: str | None) -> None:
    commit_row(spark.createDataFrame([(number, part, staging)], LOG), f"{path}/{CHANGES}/log/{block}")


def _ready_merge(spark: SparkSession, path: str, block: int) -> str | None:
    """Where the merged days of a block are complete, if its merge has come that far."""
    ready = committed_row(spark, f"{path}/{CHANGES}/merges/{block}", "merged string")
    return None if ready is None else ready.merged


def merge_changes(spark: SparkSession, path: str, layout: StoreLayout = TOTALS) -> None:
    """Merge all changes into the documents and begin a new block of the log, which still knows the last upsert."""
    block, log = pending_changes(spark, path)
    merged = _ready_merge(spark, path, block)
    if merged is None:
        changes = latest_changes(spark, path, log, layout)
        days = [] if changes is None else touched_days(changes, layout)
        if not days:
            return
        merged = f"{path}/{CHANGES}/merged/{uuid.uuid4().hex[:12]}"
        write_store(read_store(spark, path, layout, days), merged, layout=layout)
        commit_row(spark.range(1).select(F.lit(merged).alias("merged")), f"{path}/{CHANGES}/merges/{block}")
    documents = spark.read.schema(layout.schema).parquet(merged)
    _writer(documents, layout).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    _log(spark, path, block + 1, 0, None, max(log, key=lambda row: row.number).staging)


def upsert_store(spark: SparkSession, path: str, updates: DataFrame, staging: str,
                 layout: StoreLayout = TOTALS) -> None:
    """Upsert rows, one for each key, into the store at ``path`` on the layout's keys.

    ``staging`` names this set of updates: a second call with it, as a replayed trigger makes it, changes nothing.
    """
    if layout.format != "parquet":
        updates.write.format(layout.format).options(**layout.options).mode("append").save()
        return
    block, log = pending_changes(spark, path)
    known = any(row.staging == staging for row in log)
    if len(log) > UPSERTS or _ready_merge(spark, path, block) is not None:
        merge_changes(spark, path, layout)
        block, log = pending_changes(spark, path)
    if known:
        return
    number, part = 1 + max((row.number for row in log), default=0), uuid.uuid4().hex[:12]
    kinds = {f.name: f.dataType for f in layout.schema.fields}
    rows = updates.select(*[F.col(c).cast(kinds[c]).alias(c) for c in layout.keys + layout.updates], F.lit(number).alias("_number"))
    _foldered(rows, layout).where(F.col(layout.day).isNotNull()).write.partitionBy(FOLDER).parquet(f"{path}/{CHANGES}/parts/part={part}")
    _log(spark, path, block, number, part, staging)


def append_store(path: str, rows: DataFrame, run_id: str | None = None) -> None:
    """Append stored totals as new documents, without matching keys."""
    write_store(new_documents(rows, run_id), path, "append")


def append_trigger(path: str, rows: DataFrame, job_dir: str, trigger: int) -> None:
    """Append one trigger's stored totals as new documents, once however often the trigger is replayed.

    The job keeps a record of the triggers that it has begun to append and of those that are done. Where a
    trigger was begun and not done, only the documents that the store does not have yet are appended.
    """
    spark, record = rows.sparkSession, f"{job_dir}/appended/{trigger}"
    mark = spark.range(1).select(F.lit(trigger).alias("trigger"))
    if committed_row(spark, f"{record}/done", "trigger int") is not None:
        return
    documents = new_documents(rows, f"{job_dir}-{trigger}")
    if committed_row(spark, f"{record}/begun", "trigger int") is None:
        commit_row(mark, f"{record}/begun")
    else:
        there = read_store(spark, path, days=touched_days(documents)).select("doc_id")
        documents = documents.join(there, "doc_id", "left_anti")
    write_store(documents, path, "append")
    commit_row(mark, f"{record}/done")
