"""Queries over the text topic and the landed lines: tokens and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystream.operators import words as W
from tallystream.operators.sequence import number_in_order
from tallystream.plans import table_path
from tallystream.sources import topics as TP
from tallystream.sources.lines import read_lines


def message_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.read_records(spark, table_path(tables_dir, "message_log"))


def line_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, table_path(tables_dir, "line_files"))


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each text-topic record's value decoded as UTF-8."""
    return W.payload_text(message_log(spark, tables_dir))


def tokenize_trimmed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each trimmed text-topic record."""
    return W.tokenize_trimmed(message_log(spark, tables_dir))


def batch_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per one-second batch over the whole text topic."""
    tokens = W.tokenize_trimmed(W.record_batches(message_log(spark, tables_dir)), keep=["batch_ts"])
    return W.word_counts(tokens, ["batch_ts"])


def batch_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten smallest words of each batch with their counts."""
    return W.preview(batch_word_counts(spark, tables_dir), "batch_ts")


def topic_from_offsets(spark: SparkSession, tables_dir: str, topics: str = "message") -> DataFrame:
    """Text-topic records from the requested start offsets."""
    starts = spark.read.parquet(table_path(tables_dir, "start_offsets"))
    return TP.from_offsets(message_log(spark, tables_dir), starts, topics)


def record_dump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every selected text-topic record with position, key and value as text."""
    return W.record_dump(topic_from_offsets(spark, tables_dir))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every landed line, split on single spaces."""
    return W.tokenize_lines(line_files(spark, tables_dir))


def word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word's count over all landed lines and its number of files."""
    return W.word_totals(W.tokenize_lines(line_files(spark, tables_dir)))


def file_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per landed file (the line word count's batches, as a table)."""
    tokens = W.tokenize_lines(line_files(spark, tables_dir), keep=["file_path"])
    return W.word_counts(tokens, ["file_path"])


def running_word_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word across landed files in arrival order."""
    files = line_files(spark, tables_dir).groupBy("file_path").agg(
        F.min("modified_at").alias("modified_at"))
    return W.running_word_totals(file_word_counts(spark, tables_dir), files)


def documents_line_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line word count over document texts: lines in four batches by doc_id."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    lines = docs.select((F.col("doc_id") % 4).alias("batch"),
                        F.explode(F.split(F.col("text"), "\n", -1)).alias("value"))
    return W.word_counts(W.tokenize_lines(lines, keep=["batch"]), ["batch"])



def with_file_numbers(lines: DataFrame) -> DataFrame:
    """Every landed line with its file's number in arrival order.

    Files are ordered by modification time, ties by path, and numbered 1, 2, 3...
    """
    files = lines.groupBy("file_path").agg(F.min("modified_at").alias("modified_at"))
    day = F.floor(F.unix_seconds("modified_at") / F.lit(86_400))
    numbered = number_in_order(files, [], ["modified_at", "file_path"], day,
                               ties="row", base=1, name="batch_no")
    return lines.join(numbered.select("file_path", "batch_no"), "file_path", "inner").select(
        "file_path", "line_no", F.col("batch_no").cast("long").alias("batch_no"), "value")


def numbered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lines with their files' numbers, from the table."""
    return with_file_numbers(line_files(spark, tables_dir))
