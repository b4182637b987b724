"""Named queries: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` is a folder holding one Parquet table per name
(``order_log.parquet``, ``total_store.parquet`` and so on).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))
