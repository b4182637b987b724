"""Streams of the caller's own records: sums into a keyed store, and decoded events.

The store gets, for the keys that a trigger touched, what all triggers together give. So neither a stop, a late
record nor the way the stream is cut changes the result.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators.decode import decode_with_schema
from tallystream.sinks.store import touched_days, upsert_store
from tallystream.sources.store import StoreLayout, read_store
from tallystream.sources.topics import RECORD_KEY
from tallystream.streaming.totals import run_running_totals

COMBINE = {"sum": F.sum, "max": F.max, "min": F.min}


class KeyedSums:
    """Adds what the rows of a stream contribute to the documents of a keyed store.

    Rows have the layout's keys, none of them null, and for every update field what a row contributes to it;
    ``combine`` says how contributions come together: ``sum``, ``max`` or ``min``. The store itself holds what
    all triggers have given so far, so a trigger reads only the days that it touches. A replayed trigger, which
    the store knows by its name below ``job_dir``, adds nothing.
    """

    def __init__(self, spark: SparkSession, job_dir: str, store: str, layout: StoreLayout, combine: Mapping[str, str]) -> None:
        self.spark, self.job_dir, self.store, self.layout = spark, job_dir, store, layout
        self.columns = {name: COMBINE[combine[name]] for name in layout.updates}

    def _combined(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.layout.keys).agg(*[how(name).alias(name) for name, how in self.columns.items()])

    def add(self, rows: DataFrame, trigger: int) -> None:
        """Add a trigger's rows to the documents of their keys."""
        added = self._combined(rows).persist()
        try:
            stored = read_store(self.spark, self.store, self.layout, touched_days(added, self.layout)).select(added.columns)
            earlier = stored.join(added.select(*self.layout.keys), [*self.layout.keys], "left_semi")
            upsert_store(self.spark, self.store, self._combined(earlier.unionByName(added)), f"{self.job_dir}/staging/batch={trigger}", self.layout)
        finally:
            added.unpersist()


def run_decoding(records: DataFrame, schema: T.StructType, out_dir: str, required: list[str] | None = None) -> None:
    """Decode a stream of JSON events into the caller's schema until nothing is left to read.

    ``events`` gets position, time and the decoded struct, ``quarantine`` the position and bytes of the rest.
    """
    decoded = decode_with_schema(records, schema, required).select(
        *RECORD_KEY, F.col("timestamp").alias("record_ts"), "valid", "decoded", "raw_value")
    parts = {"events": decoded.where("valid").drop("valid", "raw_value"),
             "quarantine": decoded.where("NOT valid").drop("valid", "decoded")}
    for name, part in parts.items():
        part.writeStream.format("parquet").option("path", f"{out_dir}/{name}").option(
            "checkpointLocation", f"{out_dir}/checkpoints/{name}").trigger(availableNow=True).start().awaitTermination()


def run_event_totals(records: DataFrame, schema: T.StructType, keys: Mapping[str, str], quantity: str, batch_ts: Column,
                     job_dir: str, history: str, batch_seconds: int) -> None:
    """Running totals of a stream of the caller's own JSON events, appended to a history batch by batch.

    ``keys`` maps the names of the key columns to fields of ``schema``, ``quantity`` names the field to add up, and
    ``batch_ts`` gives an event's batch from those fields. ``history`` gets the keys, ``batch_ts`` and
    ``total_count``, in a part for each trigger that a replay replaces. A stopped job goes on from ``job_dir``.
    Events that do not decode, or that have no quantity, go to ``quarantine`` there.
    """
    decoded = decode_with_schema(records, schema, required=[quantity])
    quarantine = decoded.where("NOT valid").select(*RECORD_KEY, F.col("timestamp").alias("record_ts"), "raw_value")
    quarantine.writeStream.format("parquet").option("path", f"{job_dir}/quarantine").option(
        "checkpointLocation", f"{job_dir}/checkpoints/quarantine").trigger(availableNow=True).start().awaitTermination()
    events = decoded.where("valid").select("decoded.*")
    rows = events.select(*[F.col(field).alias(name) for name, field in keys.items()], batch_ts.alias("batch_ts"),
                         F.col(quantity).cast("long").alias("quantity"))

    def append(emitted: DataFrame, trigger: int) -> None:
        emitted.select(*keys, "batch_ts", "total_count").write.mode("overwrite").parquet(f"{history}/batch_id={trigger}")

    run_running_totals(rows, job_dir, list(keys), append, batch_seconds=batch_seconds)
