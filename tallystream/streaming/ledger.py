"""What a streaming job remembers, as tables with one part for each trigger.

A trigger writes only the rows that it changes, in a part named by its number, which a replay replaces. Rows of
a key are merged when the table is read. After every ``PARTS`` triggers the merged table is written once more,
so a read takes in at most that many parts, however long the job has been running. What a trigger reads are the
parts before it: a replay sees what the first attempt saw.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.sources.topics import RECORD_KEY

#: Triggers after which the parts of a table are merged into one.
PARTS = 20

#: The trigger that a row was written in.
TRIGGER = "_trigger"


def latest(column: str) -> Column:
    """Merge by taking the value of the last trigger."""
    return F.max_by(column, TRIGGER)


@dataclass(frozen=True)
class TriggerTable:
    """A table below ``path`` whose rows are merged by ``keys``, each other column in its own way.

    ``first`` are rows from before the first trigger. ``kept`` chooses the rows that are worth keeping when
    parts are merged for good; without it, all are.
    """
    spark: SparkSession
    path: str
    keys: Sequence[str]
    merge: Mapping[str, Callable[[str], Column]]
    first: DataFrame | None = None
    kept: Callable[[DataFrame], DataFrame] | None = None

    def _merged(self, rows: DataFrame) -> DataFrame:
        columns = [how(name).alias(name) for name, how in self.merge.items()]
        return rows.groupBy(*self.keys).agg(*columns, F.max(TRIGGER).alias(TRIGGER))

    def _rows(self, trigger: int, schema: T.StructType) -> DataFrame:
        """All rows from before a trigger, not merged."""
        base = trigger // PARTS * PARTS
        parts = [f"{self.path}/parts/{i}" for i in range(base, trigger)] + [f"{self.path}/merged/{base}"] * (base > 0)
        rows = self.spark.read.schema(schema).parquet(*parts) if parts else self.spark.createDataFrame([], schema)
        if base > 0 or self.first is None:
            return rows
        return rows.unionByName(self.first.withColumn(TRIGGER, F.lit(-1).cast("long")))

    def before(self, trigger: int, schema: T.StructType | str) -> DataFrame:
        """The table as the triggers before this one left it. ``schema`` is that of the rows written."""
        stated = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        return self._merged(self._rows(trigger, T.StructType([*stated.fields, T.StructField(TRIGGER, T.LongType())]))).drop(TRIGGER)

    def write(self, trigger: int, rows: DataFrame) -> DataFrame:
        """Keep what a trigger changes, at most one row for each key; returns the rows as written."""
        part = f"{self.path}/parts/{trigger}"
        rows.withColumn(TRIGGER, F.lit(trigger).cast("long")).write.mode("overwrite").parquet(part)
        written = self.spark.read.parquet(part)
        if (trigger + 1) % PARTS == 0:
            merged = self._merged(self._rows(trigger, written.schema).unionByName(written))
            merged = self.kept(merged) if self.kept else merged
            merged.write.mode("overwrite").parquet(f"{self.path}/merged/{trigger + 1}")
        return written.drop(TRIGGER)


SEEN_KEY = ["topic", "partition", "block"]
SEEN_SCHEMA = "topic string, partition int, block long, bits binary"


def _bit(bits: Column, place: Column) -> Column:
    """Whether a bit of a bitmap is set."""
    byte = F.conv(F.hex(F.substring(bits, (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return F.getbit(byte, (place % 8).cast("int")) == 1


class SeenPositions:
    """The record positions that a stream has read, with a bit for each offset.

    Bitmaps cover blocks of 32,768 offsets of a partition, so the table takes 4 KB for each block however
    often it is read, and a trigger writes only the blocks that its records lie in.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = TriggerTable(spark, path, SEEN_KEY, {"bits": F.bitmap_or_agg})

    def unseen(self, records: DataFrame, trigger: int) -> DataFrame:
        """The records at positions that no trigger before this one has read, each position once.

        Records of one position are copies. They must be equal in the columns given.
        """
        block = F.bitmap_bucket_number("offset").alias("block")
        seen = self.table.before(trigger, SEEN_SCHEMA)
        found = records.distinct().select("*", block).join(seen, SEEN_KEY, "left")
        fresh = F.col("bits").isNull() | ~_bit(F.col("bits"), F.bitmap_bit_position("offset"))
        return found.where(fresh).select(*records.columns)

    def add(self, records: DataFrame, trigger: int) -> None:
        """Remember the positions of a trigger's records."""
        blocks = records.select(*RECORD_KEY, F.bitmap_bucket_number("offset").alias("block")).groupBy(*SEEN_KEY)
        self.table.write(trigger, blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("offset")).alias("bits")))


def each_position_once(positions: SeenPositions | None, work: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that gives ``work`` a trigger's records, without those read before.

    The records are read and converted once, however often ``work`` uses them. Without ``positions``, the
    stream is trusted to deliver each record once.
    """
    def run(batch: DataFrame, trigger: int) -> None:
        fresh = (positions.unseen(batch, trigger) if positions else batch).persist()
        try:
            work(fresh, trigger)
            if positions:
                positions.add(fresh, trigger)
        finally:
            fresh.unpersist()
    return run
