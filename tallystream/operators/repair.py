"""Repair of stored totals: one readable document for each product and day, and a reason for every other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.sources.store import STORE_COLUMNS

# Sign, digits, digits after the point, and exponent of a decimal number.
DECIMAL = r"\A([+-]?)([0-9]+)(?:\.([0-9]*))?(?:[eE]([+-]?[0-9]+))?\z"
# Years begin at 1, and both separators are the same.
DATE = r"\A(?!0000)[0-9]{4}([-/])[0-9]{2}\1[0-9]{2}\z"

#: Why a document is set aside, in the order in which the checks apply.
SET_ASIDE = ["incomplete", "unreadable_count", "unreadable_date", "outdated", "disagreeing", "repeated"]


def whole_number(text: Column) -> Column:
    """The value of a decimal number, such as ``12.0`` or ``12e3``, if it is whole and fits 64 bits; else null.

    The digits are moved as text, so nothing is rounded.
    """
    number = F.btrim(text, F.lit(" "))
    sign, whole, fraction, exponent = (F.regexp_extract(number, DECIMAL, i) for i in range(1, 5))
    digits = F.regexp_replace(F.concat(whole, fraction), r"\A0+", "")
    kept = F.regexp_replace(digits, r"0+\z", "")
    power = F.when(exponent == "", F.lit(0)).otherwise(exponent.try_cast("int"))
    zeros = power.cast("long") - F.length(fraction) + F.length(digits) - F.length(kept)
    moved = F.when(zeros.between(0, 18), F.concat(sign, kept, F.repeat(F.lit("0"), zeros.cast("int"))).try_cast("long"))
    return F.when(number.rlike(DECIMAL), F.when(digits == "", F.lit(0).cast("long")).otherwise(moved))


def written_date(text: Column) -> Column:
    """A real date written ``yyyy-MM-dd`` or ``yyyy/MM/dd``, as ``yyyy-MM-dd``; else null."""
    dashed = F.translate(text, "/", "-")
    return F.when(text.rlike(DATE) & dashed.try_cast("date").isNotNull(), dashed)


def repair_store(store: DataFrame) -> DataFrame:
    """Every document with ``reason``: null for those that make up the repaired store, with count and day rewritten.

    The document written last stands for its product and day. If several were written at that time, it is the one of
    lowest id, or none if their counts disagree. All other documents are as they were, with the first reason of
    ``SET_ASIDE`` that applies to them. A key held by very many documents is judged by sums that combine early.
    """
    read = store.select(*STORE_COLUMNS, whole_number(F.col("total_count")).alias("_count"), written_date(F.col("record_date")).alias("_day"))
    complete = F.lit(True)
    for name in ("product_id", "total_count", "updated_at", "record_date"):
        complete = complete & F.col(name).isNotNull()
    unread = (F.when(~complete, F.lit("incomplete")).when(F.col("_count").isNull(), F.lit("unreadable_count"))
              .when(F.col("_day").isNull(), F.lit("unreadable_date")))
    judged = read.withColumn("_unread", unread)
    by_time = judged.where("_unread IS NULL").groupBy("product_id", "_day", "updated_at").agg(
        F.min("_count").alias("least"), F.max("_count").alias("most"), F.min("doc_id").alias("first"))
    last = by_time.groupBy("product_id", "_day").agg(
        F.max_by(F.struct("updated_at", "least", "most", "first"), "updated_at").alias("_last"))
    reason = (F.when(F.col("_unread").isNotNull(), F.col("_unread"))
              .when(F.col("updated_at") < F.col("_last.updated_at"), F.lit("outdated"))
              .when(F.col("_last.least") < F.col("_last.most"), F.lit("disagreeing"))
              .when(F.col("doc_id") != F.col("_last.first"), F.lit("repeated")))
    reasoned = judged.join(last, ["product_id", "_day"], "left").withColumn("reason", reason)
    repaired = {"total_count": F.col("_count").cast("string"), "record_date": F.col("_day")}
    return reasoned.select(*[F.when(F.col("reason").isNull(), repaired[c]).otherwise(F.col(c)).alias(c) if c in repaired else F.col(c)
                             for c in STORE_COLUMNS], "reason")


def latest_totals(typed: DataFrame) -> DataFrame:
    """Each product's stored total of latest ``updated_at``, whatever its day; null where such totals disagree."""
    by_time = typed.groupBy("product_id", "updated_at").agg(F.min("total_count").alias("least"), F.max("total_count").alias("most"))
    last = by_time.groupBy("product_id").agg(F.max_by(F.struct("updated_at", "least", "most"), "updated_at").alias("last"))
    return last.select("product_id", F.when(F.col("last.least") == F.col("last.most"), F.col("last.least")).alias("total_count"),
                       "last.updated_at")
