"""Tokenizing text and counting words per batch.

Two tokenizers exist because the two word-count jobs differ: landed lines
are split as they are (trailing empty tokens dropped), while topic records
are first stripped of control characters and spaces at both ends (all
empty tokens kept). Words compare exactly, byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystream.functions.text import space_tokens, trimmed_space_tokens, utf8_text
from tallystream.functions.time import SECONDS_PER_DAY, floor_to_seconds
from tallystream.operators.sequence import number_in_order, running_sum_in_order

# Micro-batch length of the topic word count, in seconds.
WORD_BATCH_SECONDS = 1
# Rows shown per batch by the preview of a running word count.
PREVIEW_ROWS = 10
# Files whose counts of one word are summed together in a running total.
FILES_PER_BUCKET = 10_000


def tokenize_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each line: ``keep`` columns, pos (1-based), token."""
    cols = keep if keep is not None else ["file_path", "line_no"]
    return lines.select(*cols, F.posexplode(space_tokens(F.col("value"))).alias("pos", "token")) \
                .withColumn("pos", (F.col("pos") + 1).cast("int"))


def payload_text(records: DataFrame) -> DataFrame:
    """Each record's value as UTF-8 text, bad bytes replaced by U+FFFD."""
    return records.select("topic", "partition", "offset", utf8_text(F.col("value")).alias("text"))


def tokenize_trimmed(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per token of each trimmed record; a null value gives none."""
    cols = keep if keep is not None else ["topic", "partition", "offset"]
    text = utf8_text(F.col("value"))
    return records.select(*cols, F.posexplode(trimmed_space_tokens(text)).alias("pos", "token")) \
                  .withColumn("pos", (F.col("pos") + 1).cast("int"))


def record_batches(records: DataFrame, seconds: int = WORD_BATCH_SECONDS) -> DataFrame:
    """Tag each record with its batch: the record timestamp floored to ``seconds``."""
    return records.withColumn("batch_ts", floor_to_seconds(F.col("timestamp"), seconds))


def word_counts(tokens: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Occurrences of each word per batch; nothing carries between batches."""
    return tokens.groupBy(*batch_cols, F.col("token").alias("word")).agg(
        F.count(F.lit(1)).alias("word_count"))


def preview(counts: DataFrame, batch_col: str, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The counts of the ``rows`` smallest words of each batch (code-point order).

    The per-batch limit is applied before the shuffle as well as after it,
    so each batch moves at most ``rows`` rows per input partition.
    """
    first = Window.partitionBy(batch_col).orderBy("word")
    return counts.withColumn("_rank", F.row_number().over(first)) \
                 .where(F.col("_rank") <= rows).drop("_rank")


def word_totals(tokens: DataFrame) -> DataFrame:
    """Occurrences of each word over all lines and the number of files with it."""
    per_file = tokens.groupBy(F.col("token").alias("word"), "file_path").agg(
        F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.sum("n").alias("word_count"),
                                        F.count(F.lit(1)).alias("files"))


def running_word_totals(file_counts: DataFrame, files: DataFrame) -> DataFrame:
    """Running count per word over files in arrival order.

    ``file_counts`` has (file_path, word, word_count); ``files`` has one row
    per file with (file_path, modified_at), which fixes the order (ties by
    path). A common word occurs in nearly every file, so its history is
    summed per run of ``FILES_PER_BUCKET`` files and the runs are chained,
    rather than scanned in one task.
    """
    day = F.floor(F.unix_seconds("modified_at") / F.lit(SECONDS_PER_DAY))
    numbered = number_in_order(files, [], ["modified_at", "file_path"], day, ties="row", name="_file")
    ordered = file_counts.join(numbered.select("file_path", "_file"), "file_path", "inner")
    bucket = F.floor(F.col("_file") / F.lit(FILES_PER_BUCKET))
    totals = running_sum_in_order(ordered, ["word"], ["_file"], bucket, "word_count", "total_count")
    return totals.select("file_path", "word", "total_count")


def record_dump(records: DataFrame) -> DataFrame:
    """Each record's position with its key and value decoded as UTF-8 text."""
    return records.select("topic", "partition", "offset",
                          utf8_text(F.col("key")).alias("key_text"),
                          utf8_text(F.col("value")).alias("value_text"))
