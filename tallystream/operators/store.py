"""Stored totals: coercion into typed rows, seeds, key conflicts and new documents.

The store holds one document per (product_id, record_date), exported as
found: counts are text and any field may be missing. Coercion accepts a
count only when it is an optionally signed run of ASCII digits that fits
64 bits; other documents are set aside unchanged for repair.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.operators.merge import key_doc_id
from tallystream.sources.store import STORE_COLUMNS, STORE_KEY

COUNT_PATTERN = r"\A[+-]?[0-9]+\z"


def _count_value(text: Column) -> Column:
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("long"))


def _readable(store: DataFrame) -> Column:
    complete = F.lit(True)
    for name in ("product_id", "total_count", "updated_at", "record_date"):
        complete = complete & F.col(name).isNotNull()
    return F.coalesce(complete & _count_value(F.col("total_count")).isNotNull(), F.lit(False))


def coerce_store_rows(store: DataFrame) -> DataFrame:
    """Typed stored totals: documents with all four fields and a valid count."""
    return store.where(_readable(store)).select(
        "doc_id", "product_id", _count_value(F.col("total_count")).alias("total_count"),
        "updated_at", "record_date")


def rejected_store_rows(store: DataFrame) -> DataFrame:
    """Documents that cannot be read as typed totals, exactly as stored."""
    return store.where(~_readable(store)).select(*STORE_COLUMNS)


def scan_store(store: DataFrame, condition: Column) -> DataFrame:
    """Typed stored totals matching a condition (pushed to the scan)."""
    return coerce_store_rows(store.where(condition))


def seed_for_day(typed: DataFrame, day: Column | str) -> DataFrame:
    """Starting totals per product from the typed rows of one day.

    A product with more than one row that day is left out: its start is
    ambiguous.
    """
    at = F.lit(day) if isinstance(day, str) else day
    rows = typed.where(F.col("record_date") == at)
    per_product = rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("total_count").alias("total_count"))
    return per_product.where(F.col("_rows") == 1).select("product_id", "total_count")


def store_key_conflicts(store: DataFrame) -> DataFrame:
    """(product_id, record_date) keys held by two or more documents.

    ``counts`` lists the documents' count texts ascending, nulls last. Keys
    are counted first (combining map-side); lists are built only for the
    keys held more than once.
    """
    keyed = store.where(F.col("product_id").isNotNull() & F.col("record_date").isNotNull())
    shared_keys = keyed.groupBy(*STORE_KEY).agg(F.count(F.lit(1)).alias("copies")) \
                       .where(F.col("copies") >= 2)
    held = keyed.join(shared_keys.select(*STORE_KEY), STORE_KEY, "left_semi")
    grouped = held.groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.flatten(F.collect_list(F.array("total_count"))).alias("counts"))
    return grouped.select(*STORE_KEY, "copies", F.array_sort("counts").alias("counts"))


def new_documents(rows: DataFrame, run_id: str | None = None) -> DataFrame:
    """Rows (product_id, record_date, total_count, updated_at) as new documents.

    Each gets a new doc_id that is unique across appends: it is derived from
    the key and an id of this append. ``rows`` must hold one row per key.
    """
    run = run_id or uuid.uuid4().hex
    count_text = F.col("total_count").cast("long").cast("string")
    return rows.select(
        key_doc_id(F.lit(run), F.col("product_id"), F.col("record_date")).alias("doc_id"),
        "product_id", count_text.alias("total_count"), "updated_at", "record_date")


def totals_diff(typed: DataFrame, implied: DataFrame) -> DataFrame:
    """Stored totals next to the totals the order archive implies, per key.

    ``typed`` are coerced store rows; ``implied`` has one row per
    (product_id, record_date) with ``total_count`` and ``updated_at``.
    Only dates the implied totals cover are compared. ``status`` is
    ``match``, ``differs``, ``missing`` (no stored row), ``extra`` (stored
    but not implied) or ``ambiguous`` (two or more stored rows).
    """
    dates = implied.select("record_date").distinct()
    stored = typed.join(dates, "record_date", "left_semi").groupBy(*STORE_KEY).agg(
        F.count(F.lit(1)).alias("stored_docs"), F.max("total_count").alias("_stored_max"))
    wanted = implied.select(*STORE_KEY, F.col("total_count").alias("implied_total"),
                            F.col("updated_at").alias("implied_at"))
    both = stored.join(wanted, STORE_KEY, "full_outer")
    stored_total = F.when(F.col("stored_docs") == 1, F.col("_stored_max"))
    status = (F.when(F.col("stored_docs") >= 2, F.lit("ambiguous"))
              .when(F.col("stored_docs").isNull(), F.lit("missing"))
              .when(F.col("implied_total").isNull(), F.lit("extra"))
              .when(stored_total == F.col("implied_total"), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select(
        *STORE_KEY, F.coalesce(F.col("stored_docs"), F.lit(0)).alias("stored_docs"),
        stored_total.alias("stored_total"), "implied_total",
        (F.col("implied_total") - stored_total).alias("difference"), "implied_at",
        status.alias("status"))
