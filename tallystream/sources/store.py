"""The stored totals: one document per (product, date), exported as found.

Every field is read as text or timestamp exactly as stored; coercion into
typed totals happens in ``operators.store``. A ``StoreLayout`` describes other
stores: their fields, keys, and the fields that an upsert sets.

A Parquet store has a folder for each day, and beside them the changes of its last upserts, which a
reader merges into the documents. ``sinks.store`` writes both.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.operators.merge import upsert_documents

STORE_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("total_count", T.StringType()),
    T.StructField("updated_at", T.TimestampType()),
    T.StructField("record_date", T.StringType()),
])
STORE_COLUMNS = [f.name for f in STORE_SCHEMA.fields]
STORE_KEY = ["product_id", "record_date"]


# Folder column of a Parquet store: the day field behind a letter, so that empty and odd texts keep
# folders of their own. The field itself stays in the files, exactly as stored.
FOLDER = "stored_day"


@dataclass(frozen=True)
class StoreLayout:
    """What a keyed store holds and how it is reached.

    ``updates`` are the fields that an upsert sets, ``day`` is the key field that cuts a Parquet store
    into folders, and ``doc_id`` the field, if any, that gets an id made from the keys in new documents.
    With another format than Parquet, the format's connector does the upsert, as ``options`` tell it; for
    Parquet, they are the writer's.
    """
    schema: T.StructType
    keys: tuple[str, ...]
    updates: tuple[str, ...]
    day: str
    doc_id: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


TOTALS = StoreLayout(STORE_SCHEMA, ("product_id", "record_date"), ("total_count", "updated_at"),
                     day="record_date", doc_id="doc_id")


# Changes lie in a folder that Spark's own readers pass over. Their log is cut into blocks, one for each time
# that changes are merged into the documents, and only the last block tells of changes still to be merged.
CHANGES = "_changes"
LOG = "number int, part string, staging string"


def _log_rows(spark: SparkSession, path: str, block: int) -> list[Row] | None:
    try:
        return spark.read.schema(LOG).parquet(f"{path}/{CHANGES}/log/{block}/*").collect()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def pending_changes(spark: SparkSession, path: str) -> tuple[int, list[Row]]:
    """The number and the rows of the log's last block, found by doubling steps and then halving them."""
    block, rows, step = 0, _log_rows(spark, path, 0), 1
    if rows is None:
        return 0, []
    while (later := _log_rows(spark, path, block + step)) is not None:
        block, rows, step = block + step, later, step * 2
    while step > 1:
        step //= 2
        if (later := _log_rows(spark, path, block + step)) is not None:
            block, rows = block + step, later
    return block, rows


def _foldered(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(FOLDER, T.StringType())])


def _in_days(rows: DataFrame, days: list[str] | None) -> DataFrame:
    return rows if days is None else rows.where(F.col(FOLDER).isin([f"d{day}" for day in days]))


def latest_changes(spark: SparkSession, path: str, log: list[Row], layout: StoreLayout, days: list[str] | None = None) -> DataFrame | None:
    """What the changes in the log come to: the last update of each key, or None if there are none."""
    parts = [row.part for row in log if row.part is not None]
    if not parts:
        return None
    fields = [f for f in layout.schema.fields if f.name in layout.keys + layout.updates]
    schema = _foldered(T.StructType([*fields, T.StructField("_number", T.IntegerType())]))
    rows = _in_days(spark.read.schema(schema).option("basePath", f"{path}/{CHANGES}/parts").parquet(
        *[f"{path}/{CHANGES}/parts/part={part}" for part in parts]), days)
    return rows.groupBy(*layout.keys).agg(F.max_by(F.struct(*layout.updates), "_number").alias("_set")).select(*layout.keys, "_set.*")


def read_store(spark: SparkSession, path: str, layout: StoreLayout = TOTALS,
               days: list[str] | None = None) -> DataFrame:
    """The documents of a store, or only those of some days, whose folders alone are read then."""
    if layout.format != "parquet":
        found = spark.read.format(layout.format).options(**layout.options).schema(layout.schema).load()
        return found if days is None else found.where(F.col(layout.day).isin(days))
    schema = layout.schema if days is None else _foldered(layout.schema)
    documents = _in_days(spark.read.schema(schema).parquet(path), days).select(*layout.columns)
    changes = latest_changes(spark, path, pending_changes(spark, path)[1], layout, days)
    return documents if changes is None else upsert_documents(documents, changes, layout)


def store_filter(field: str, value: str) -> Column:
    """Equality on one stored field, compared exactly as text."""
    if field not in ("product_id", "record_date"):
        raise ValueError(f"store scans filter on product_id or record_date, not {field!r}")
    return F.col(field) == F.lit(value)
