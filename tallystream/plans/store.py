"""Queries over the stored totals: coercion, seeds, conflicts, scans and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import store as S
from tallystream.plans import table_path
from tallystream.operators.totals import last_total_per_date
from tallystream.plans.orders import (first_record_date, order_log, product_totals,
                                      seeded_expiring_totals)
from tallystream.session import new_run_dir
from tallystream.sinks.store import append_store, upsert_store, write_store
from tallystream.sources.store import read_store, store_filter


def total_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_store(spark, table_path(tables_dir, "total_store"))


def coerce_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored totals as typed rows; unreadable documents are left out."""
    return S.coerce_store_rows(total_store(spark, tables_dir))


def rejected_store_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored documents that cannot be read as typed totals, unchanged."""
    return S.rejected_store_rows(total_store(spark, tables_dir))


def seed_for_day(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Starting total per product for one day (default: first order record's date)."""
    at = day if day is not None else first_record_date(order_log(spark, tables_dir))
    return S.seed_for_day(S.coerce_store_rows(total_store(spark, tables_dir)), at)


def store_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys held by more than one document, with their counts."""
    return S.store_key_conflicts(total_store(spark, tables_dir))


def store_scan(spark: SparkSession, tables_dir: str, field: str = "record_date",
               value: str | None = None) -> DataFrame:
    """Typed stored totals whose ``field`` equals ``value`` exactly."""
    if value is None:
        cond = F.col(field) == first_record_date(order_log(spark, tables_dir))
    else:
        cond = store_filter(field, value)
    return S.scan_store(total_store(spark, tables_dir), cond)


def init_store(spark: SparkSession, export_path: str, store_path: str) -> None:
    """Load an export of stored totals into a store partitioned by record_date."""
    write_store(read_store(spark, export_path), store_path)


def store_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge per-product daily totals into a working copy of the store."""
    run = new_run_dir(spark, "store-upsert")
    init_store(spark, table_path(tables_dir, "total_store"), f"{run}/store")
    upsert_store(spark, f"{run}/store", product_totals(spark, tables_dir), f"{run}/staging")
    return read_store(spark, f"{run}/store")


def store_append(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append per-product daily totals to a working copy of the store."""
    run = new_run_dir(spark, "store-append")
    init_store(spark, table_path(tables_dir, "total_store"), f"{run}/store")
    append_store(f"{run}/store", product_totals(spark, tables_dir))
    return read_store(spark, f"{run}/store")


def store_totals_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored totals compared with the seeded, expiring totals the archive implies."""
    implied = last_total_per_date(seeded_expiring_totals(spark, tables_dir))
    return S.totals_diff(S.coerce_store_rows(total_store(spark, tables_dir)), implied)
