"""Queries over the archived order topics: decoding, batch sums and totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions.time import utc_date_string
from tallystream.operators import baskets
from tallystream.operators import decode as D
from tallystream.operators import store as S
from tallystream.operators import totals as TT
from tallystream.plans import table_path
from tallystream.sources import topics as TP
from tallystream.sources.store import read_store

ORDER_TOPICS = "orders,orders-web"


def order_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TP.read_records(spark, table_path(tables_dir, "order_log"))


def first_record_date(records: DataFrame) -> Column:
    """UTC date of the earliest record, as a scalar subquery: the default start day."""
    return utc_date_string(records.select(F.min("timestamp")).scalar())


def start_seeds(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """Seeds of the start day (default: the UTC date of the first order record)."""
    typed = S.coerce_store_rows(read_store(spark, table_path(tables_dir, "total_store")))
    at = day if day is not None else first_record_date(order_log(spark, tables_dir))
    return S.seed_for_day(typed, at)


def decode_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed orders of every valid distinct order record."""
    return D.decode_orders(order_log(spark, tables_dir))


def rejected_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct order records that are not valid orders, with raw bytes."""
    return D.rejected_orders(order_log(spark, tables_dir))


def decode_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition counts of records, valid orders, rejects and tombstones."""
    return D.decode_audit(order_log(spark, tables_dir))


def rejection_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected order records per topic, arrival day and first failing check."""
    return D.rejection_reasons(order_log(spark, tables_dir))


def order_payload_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, day and payload field: presence, JSON nulls and unusable values."""
    return D.payload_field_quality(order_log(spark, tables_dir))


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid orders whose payload time lags their arrival by more than an hour."""
    return TT.late_orders(D.decoded_rows(order_log(spark, tables_dir)).where("valid")).distinct()


def order_day_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity per product and order day: known at the day's close, and arrived afterwards."""
    orders = D.decoded_rows(order_log(spark, tables_dir)).where("valid")
    return TT.order_day_close(orders.select(*TP.RECORD_KEY, "record_ts", "order_ts", "product_id",
                                            "prod_num").distinct())


def order_payload_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic, arrival day and payload field: the JSON types sent, and which are wrong."""
    return D.payload_types(order_log(spark, tables_dir))


def resent_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that arrived more than once, with the quantity that the repeats add."""
    return D.resent_orders(order_log(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every two products, how many customers bought both, and how many bought each."""
    return baskets.bought_together(D.decoded_rows(order_log(spark, tables_dir)).where("valid"))


def product_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid order as (key, two-second batch, product, 64-bit quantity)."""
    orders = D.decoded_rows(order_log(spark, tables_dir)).where("valid")
    return TT.product_quantities(orders).distinct()


def batch_product_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and order count per product per two-second batch."""
    return TT.batch_sums_from_records(order_log(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quantity per product over batches, no seed, no idle reset."""
    return TT.running_totals(batch_product_sums(spark, tables_dir))


def expiring_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quantity per product, reset after more than 24 h idle."""
    return TT.expiring_totals(batch_product_sums(spark, tables_dir))


def seeded_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running quantity per product from the start day's stored totals."""
    return TT.seeded_totals(batch_product_sums(spark, tables_dir), start_seeds(spark, tables_dir))


def seeded_expiring_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded running quantity with the 24 h idle reset: the totals job's core."""
    return TT.seeded_expiring_totals(batch_product_sums(spark, tables_dir),
                                     start_seeds(spark, tables_dir))


def state_expiries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drop of a product's carried total after more than 24 h idle."""
    return TT.state_expiries(batch_product_sums(spark, tables_dir), start_seeds(spark, tables_dir))


def stamp_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded expiring totals stamped with the batch clock and its UTC date."""
    return TT.stamp_totals(seeded_expiring_totals(spark, tables_dir)).select(
        "batch_ts", "product_id", "total_count", "updated_at", "record_date")


def product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product and day, the running total the store ends up holding."""
    return TT.last_total_per_date(running_totals(spark, tables_dir)).select(
        "product_id", "record_date", "total_count", "updated_at")


def daily_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity and orders per product per arrival day, restarting daily."""
    return TT.daily_product_totals(product_quantities(spark, tables_dir))


def topic_source(spark: SparkSession, tables_dir: str, topics: str = ORDER_TOPICS) -> DataFrame:
    """Distinct records of a comma-separated topic list, names taken verbatim."""
    return TP.select_topics(order_log(spark, tables_dir), topics)


def union_streams(spark: SparkSession, tables_dir: str,
                  streams: list[list[str]] | None = None) -> DataFrame:
    """Union of several topic selections, duplicates kept."""
    return TP.union_streams(order_log(spark, tables_dir), streams or [["orders"], ["orders-web"]])


def topic_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition of both archives: offsets, records, gaps and times."""
    both = order_log(spark, tables_dir).unionByName(
        TP.read_records(spark, table_path(tables_dir, "message_log")))
    return TP.offset_ranges(both)


# The order payload as typed fields, for decoding with a caller schema.
ORDER_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("storeId", T.StringType()), T.StructField("storeType", T.StringType()),
    T.StructField("staffId", T.StringType()), T.StructField("customerId", T.StringType()),
    T.StructField("productId", T.StringType()), T.StructField("timestamp", T.StringType()),
    T.StructField("prodNum", T.IntegerType()), T.StructField("prodFee", T.DoubleType()),
])


def decode_with_schema(spark: SparkSession, tables_dir: str,
                       schema: T.StructType = ORDER_PAYLOAD_SCHEMA,
                       required: list[str] | None = None) -> DataFrame:
    """Decode every record of both archives into ``schema``; flag valid rows."""
    both = order_log(spark, tables_dir).unionByName(
        TP.read_records(spark, table_path(tables_dir, "message_log")))
    needed = required if required is not None else ["productId"]
    decoded = D.decode_with_schema(both, schema, needed)
    return decoded.select("topic", "partition", "offset", "valid", "decoded.*", "raw_value")
