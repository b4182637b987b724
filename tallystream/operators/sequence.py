"""Numbering rows in order without funnelling a whole group into one task.

A plain ``row_number()`` over a group puts the whole group in one task.
Here the order is cut into buckets of a monotone bucket column: each bucket
is numbered on its own, and a small table of per-bucket counts turns the
local numbers into global ones with a prefix sum.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def number_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                    bucket: Column, *, ties: str = "rank", base: int = 0,
                    name: str = "seq") -> DataFrame:
    """Add ``name``: the position of each row within its group in order.

    ``bucket`` must not decrease along ``order_cols`` within a group, so that
    every row of an earlier bucket sorts before every row of a later one.
    ``ties="rank"`` gives equal rows the same number (the count of rows that
    sort strictly before); ``ties="row"`` numbers rows consecutively.
    Numbers start at ``base``.

    For ``ties="rank"`` rows are first counted per distinct order value, so
    many copies of one value cost one row in the numbering, not one each.
    """
    if ties == "rank":
        values = df.groupBy(*group_cols, *order_cols).agg(F.count(F.lit(1)).alias("_n"))
        upto = running_sum_in_order(values, group_cols, order_cols, bucket, "_n", "_upto")
        ranked = upto.select(*group_cols, *order_cols,
                             (F.col("_upto") - F.col("_n") + F.lit(base)).alias(name))
        return join_on_groups(df, ranked, [*group_cols, *order_cols])
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = counts.select(*group_cols, "_bucket",
                          F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_prior"))
    local_order = Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
    numbered = tagged.withColumn("_local", F.row_number().over(local_order) - 1)
    out = join_on_groups(numbered, prior, [*group_cols, "_bucket"])
    return out.withColumn(name, F.col("_prior") + F.col("_local") + F.lit(base)) \
              .drop("_bucket", "_prior", "_local")


def with_matches(rows: DataFrame, per_group: DataFrame, keys: list[str]) -> DataFrame:
    """Attach per-group values to rows, nulls where a group has none; a null group value is a group of its own."""
    return join_on_groups(rows, per_group, keys, "left")


def join_on_groups(rows: DataFrame, per_group: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Attach per-group values to rows; a null group value is a group of its own."""
    right = per_group.select(*[F.col(k).alias(f"_g_{k}") for k in keys],
                             *[c for c in per_group.columns if c not in keys])
    cond = None
    for k in keys:
        term = rows[k].eqNullSafe(right[f"_g_{k}"])
        cond = term if cond is None else cond & term
    return rows.join(right, cond, how).drop(*[f"_g_{k}" for k in keys])


def running_sum_in_order(df: DataFrame, group_cols: list[str], order_cols: list[str],
                         bucket: Column, value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one.

    Rows are ordered by ``order_cols`` (which must not tie within a group);
    ``bucket`` must not decrease along that order. Each bucket is summed on
    its own, and a prefix sum over per-bucket totals adds what came before,
    so a group with a very long history is spread over its buckets.
    """
    tagged = df.withColumn("_bucket", bucket)
    totals = tagged.groupBy(*group_cols, "_bucket").agg(F.sum(value).alias("_bucket_total"))
    earlier = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    prior = totals.select(*group_cols, "_bucket",
                          F.coalesce(F.sum("_bucket_total").over(earlier), F.lit(0))
                          .alias("_prior"))
    upto = (Window.partitionBy(*group_cols, "_bucket").orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum(value).over(upto))
    out = join_on_groups(local, prior, [*group_cols, "_bucket"])
    total = F.col("_prior") + F.col("_local")
    return out.withColumn(name, total).drop("_bucket", "_prior", "_local")
