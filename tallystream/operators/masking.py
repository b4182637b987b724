"""Order records without readable customer and staff ids."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.functions.orders import MILLIS_MAX
from tallystream.operators.decode import with_decoded_order
from tallystream.sources.topics import RECORD_COLUMNS

#: Hexadecimal digits of a token: 128 bits, so that two ids never meet by chance.
TOKEN_DIGITS = 32


def tokenizer(secret: bytes, kind: str):
    """A function that turns ids, given as bytes, into tokens: equal ones for equal ids of a kind.

    Only who knows the secret can tell which id a token stands for. It is a Python function because the literals
    of Spark's own functions show in query plans and event logs, where the secret must not be.
    """
    key = hmac.digest(secret, kind.encode(), "sha256")

    @F.pandas_udf("string")
    def token(ids: pd.Series) -> pd.Series:
        return ids.map(lambda data: None if data is None else hmac.digest(key, data, "sha256").hex()[:TOKEN_DIGITS])

    return token


def _wall_time(at: Column) -> Column:
    """A time as orders write it: in whole seconds, seven hours behind UTC."""
    seconds = F.unix_seconds(at) - 7 * 3600
    return (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))).cast("string")


def mask_orders(records: DataFrame, secret: bytes) -> DataFrame:
    """The records with tokens in place of customer and staff ids, also in the record keys.

    Valid orders are written anew from what they decode to, so their typed fields stay the same. Of rejected records
    nothing is left but an empty value, which is rejected, too; tombstones stay null.
    """
    customer, staff = tokenizer(secret, "customer"), tokenizer(secret, "staff")
    orders = with_decoded_order(records)
    fields = {"storeId": F.col("store_id"), "storeType": F.col("store_type"), "staffId": staff(F.encode("staff_id", "UTF-8")),
              "customerId": customer(F.encode("customer_id", "UTF-8")), "productId": F.col("product_id"),
              "prodNum": F.col("prod_num"), "prodFee": F.col("prod_fee")}
    millis = F.unix_millis("order_ts")
    # Times of the last hours of the year 9999 have no place among the milliseconds that orders may give.
    times = {"timestamp": F.when(millis <= MILLIS_MAX, millis)}, {"timestamp": _wall_time(F.col("order_ts"))}
    early, late = (F.to_json(F.struct(*[value.alias(name) for name, value in (fields | time).items()])) for time in times)
    payload = F.encode(F.when(millis > MILLIS_MAX, late).otherwise(early), "UTF-8")
    masked = {"key": F.encode(customer(F.col("key")), "UTF-8"),
              "value": F.when(F.col("valid"), payload).when(F.col("value").isNotNull(), F.lit(b""))}
    return orders.select(*[masked.get(name, F.col(name)).alias(name) for name in RECORD_COLUMNS])
