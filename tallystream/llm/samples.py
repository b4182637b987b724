"""Bounded samples of labelled rows, for fitting small models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.llm.text_batches import unit_hash


def balanced_sample(rows: DataFrame, key: str, label: str, per_label: int, counts: dict | None = None) -> DataFrame:
    """About ``per_label`` rows of every label, or all of them if there are fewer.

    A row's place in the sample follows from its key, so a repeated run fits the same model. Rows
    without a label are left out. The labels themselves must be few: their counts pass the driver.
    ``counts`` has the number of rows by label, if it is known already.
    """
    if counts is None:
        counts = dict(rows.where(F.col(label).isNotNull()).groupBy(label).count().collect())
    if not counts:
        return rows.where(F.lit(False))
    chosen = F.lit(False)
    for value, count in counts.items():
        chosen |= (F.col(label) == F.lit(value)) & (unit_hash(F.col(key), F.lit("sample")) < per_label / count)
    return rows.where(chosen)
