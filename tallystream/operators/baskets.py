"""Products that the same customers buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystream.session import materialize

#: Products of one customer that are paired with as many others at once.
PRODUCTS_PER_BLOCK = 2_000


def bought_together(orders: DataFrame, block: int = PRODUCTS_PER_BLOCK) -> DataFrame:
    """For every two products that a customer has bought, how many customers bought both, and each of them.

    ``orders`` has customer_id, product_id and prod_num; returns and orders without a customer do not count.
    ``product_a`` comes before ``product_b`` in code point order. All pairs are there, however many products a
    customer has: those of a busy one are cut into blocks, and each two blocks are paired by a task of their own.
    Pairs are counted where they are made, before they are shuffled.
    """
    bought = materialize(orders.where("customer_id IS NOT NULL AND product_id IS NOT NULL AND prod_num > 0")
                         .select("customer_id", "product_id").distinct())
    baskets = bought.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                                F.count(F.lit(1)).alias("products")).where("products > 1")
    placed = bought.join(baskets, "customer_id").withColumn("own", F.pmod(F.xxhash64("product_id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = placed.select("customer_id", F.col("own").alias("block_a"), others.alias("block_b"), F.col("product_id").alias("product_a"))
    second = placed.select("customer_id", others.alias("block_a"), F.col("own").alias("block_b"), F.col("product_id").alias("product_b"))
    pairs = first.join(second, ["customer_id", "block_a", "block_b"]).where("product_a < product_b")
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("customers"))
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    for side in ("a", "b"):
        counted = counted.join(buyers.toDF(f"product_{side}", f"customers_{side}"), f"product_{side}")
    return counted.select("product_a", "product_b", "customers", "customers_a", "customers_b")
