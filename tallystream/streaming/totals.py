"""Running totals of a stream, carried on from one trigger to the next.

A trigger's rows are summed by key and batch first, so that a key with very many rows is spread over tasks and
costs one row for each batch. The sums are then carried on from a table of each key's last total, in which every
trigger keeps the totals that it changed. All of it is Spark's own functions: no row goes through Python.

No row is lost for being late. Totals count arrivals: a row of an earlier batch than its key's last one joins
that last batch. A key that has been idle for longer than ``idle_seconds``, measured by the newest batch of the
stream, is dropped from the table, as its next total starts at zero anyway. If a row from before that time
arrives for such a key after all, it counts in the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.functions.time import MICROS_PER_SECOND
from tallystream.operators.sequence import with_matches
from tallystream.operators.totals import bucket_seconds_for, carry_totals
from tallystream.streaming.ledger import TriggerTable, latest

#: Called with what a trigger emitted and the trigger's number; it may be called again with the same.
TotalsSink = Callable[[DataFrame, int], None]


class RunningTotals:
    """The last total of each key, and the totals that follow from a trigger's rows.

    Everything lies below ``job_dir``: the table of last totals in ``totals``, and what each trigger emitted in
    ``emitted``. ``seeds`` has the keys, ``total_count`` and ``last_us``, the time in microseconds at which it
    was renewed. ``like`` is any frame with the keys, for their types. A null key is a key like any other.
    """

    def __init__(self, like: DataFrame, job_dir: str, keys: Sequence[str], idle_seconds: int | None = None,
                 seeds: DataFrame | None = None, batch_seconds: int = 1) -> None:
        self.spark, self.emitted, self.keys, self.seeds = like.sparkSession, f"{job_dir}/emitted", list(keys), seeds
        self.idle_seconds, self.batch_seconds = idle_seconds, batch_seconds
        number = F.lit(0).cast("long")
        self.schema = like.select(*keys, number.alias("total_count"), number.alias("last_us")).schema
        self.table = TriggerTable(self.spark, f"{job_dir}/totals", self.keys, {"total_count": latest, "last_us": latest},
                                  first=seeds, kept=lambda totals: self._live(totals)[0])

    def _live(self, totals: DataFrame) -> tuple[DataFrame, int | None]:
        """The totals that can still be carried on, and the newest batch if others may have been dropped."""
        if self.idle_seconds is None:
            return totals, None
        newest = totals.select(F.max("last_us")).first()[0]
        return (totals, None) if newest is None else (totals.where(F.col("last_us") >= self._oldest(newest)), newest)

    def _oldest(self, newest: int) -> int:
        return newest - self.idle_seconds * MICROS_PER_SECOND

    def _dropped(self, late: DataFrame, live: DataFrame, trigger: int) -> DataFrame:
        """Those keys of late sums whose total was dropped; only such sums make it read what was emitted before."""
        known = self.spark.read.parquet(self.emitted).where(F.col("batch_id") < trigger).select(*self.keys)
        known = known if self.seeds is None else known.unionByName(self.seeds.select(*self.keys))
        return late.select(*self.keys).intersect(known).exceptAll(live.select(*self.keys))

    def _arrived(self, sums: DataFrame, trigger: int) -> tuple[DataFrame, DataFrame]:
        """The sums by the batch that they count in, and the totals that they are carried on from."""
        known = self.table.before(trigger, self.schema)
        live, newest = self._live(known) if trigger else (known, None)  # seeds say nothing of how far the stream is
        last = live.select(*self.keys, "last_us")
        if newest is not None:
            late = sums.where(F.col("_us") < self._oldest(newest))
            if not late.isEmpty():
                last = last.unionByName(self._dropped(late, live, trigger).withColumn("last_us", F.lit(newest)))
        at = F.timestamp_micros(F.greatest("_us", "last_us"))
        arrived = with_matches(sums, last, self.keys).groupBy(*self.keys, at.alias("batch_ts")).agg(F.sum("quantity").alias("quantity"))
        return arrived, live.select(*self.keys, "total_count", F.timestamp_micros("last_us").alias("batch_ts"))

    def add(self, rows: DataFrame, trigger: int) -> DataFrame:
        """Count a trigger's rows, which have the keys, ``batch_ts`` and ``quantity``; returns the totals emitted.

        There is one for each key and batch. Where a total was dropped for idleness, ``idle_since`` and
        ``dropped_total`` tell of it.
        """
        by_batch = rows.where("batch_ts IS NOT NULL").groupBy(*self.keys, F.unix_micros("batch_ts").alias("_us"))
        sums, carried = self._arrived(by_batch.agg(F.sum("quantity").alias("quantity")), trigger)
        totals = carry_totals(sums, idle_seconds=self.idle_seconds, seeds=carried, key=self.keys, diagnostics=True,
                              bucket_seconds=bucket_seconds_for(self.batch_seconds))
        part = f"{self.emitted}/batch_id={trigger}"
        totals.write.mode("overwrite").parquet(part)
        emitted = self.spark.read.parquet(part)
        self.table.write(trigger, emitted.groupBy(*self.keys).agg(
            F.max_by("total_count", "batch_ts").alias("total_count"), F.max(F.unix_micros("batch_ts")).alias("last_us")))
        return emitted


def run_running_totals(rows: DataFrame, job_dir: str, keys: Sequence[str], sink: TotalsSink, idle_seconds: int | None = None,
                       seeds: DataFrame | None = None, batch_seconds: int = 1, trigger: dict | None = None):
    """Running totals by any keys over a stream of the caller's own rows.

    ``rows`` has the keys, ``batch_ts`` and ``quantity``. What each trigger emits is written below ``job_dir``
    first and then given to ``sink``. A stopped job goes on from ``job_dir`` when it is run again.
    """
    totals = RunningTotals(rows, job_dir, keys, idle_seconds, seeds, batch_seconds)

    def run(batch: DataFrame, number: int) -> None:
        sink(totals.add(batch, number), number)

    query = rows.writeStream.foreachBatch(run).option("checkpointLocation", f"{job_dir}/checkpoints/totals").trigger(
        **(trigger or {"availableNow": True})).start()
    if not trigger:
        query.awaitTermination()
    return query
