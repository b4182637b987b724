"""Landed text lines: tables of lines and streams of landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("value", T.StringType()),
])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed lines (file_path, line_no, modified_at, value)."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def line_stream(spark: SparkSession, folder: str, *, files_per_batch: int | None = 1,
                landed_as: str = "parquet", options: dict[str, str] | None = None) -> DataFrame:
    """Stream landed files from ``folder``, ``files_per_batch`` files per trigger (None: all there are).

    Files are taken in modification-time order, each exactly once. Landed
    line tables keep their own file_path and line_no. Raw text files are split
    only at line feeds (a carriage return stays part of the line) and carry
    their path from the file metadata.
    """
    reader = spark.readStream.options(**(options or {}))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if landed_as == "parquet":
        return reader.schema(LINE_SCHEMA).parquet(folder)
    lines = reader.option("lineSep", "\n").text(folder)
    return lines.select(F.col("_metadata.file_path").alias("file_path"),
                        F.col("_metadata.file_modification_time").alias("modified_at"),
                        "value")


def socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines read from a TCP text server, one row per line (``value``).

    Spark's socket source keeps no offsets, so it cannot replay after a
    restart; landed files (``line_stream``) are the durable choice.
    """
    return spark.readStream.format("socket").option("host", host).option("port", port).load()
