"""Decode topic records into typed orders and quarantine the rest.

Decoding is a narrow projection evaluated where the records are read; only
the decoded columns (or, for rejected records, the raw bytes) travel to the
shuffle that removes repeated copies of a record.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystream.functions import orders as O
from tallystream.functions.time import ntz_as_utc, utc_date_string
from tallystream.sources.topics import RECORD_KEY

ORDER_OUTPUT = ["topic", "partition", "offset", "record_ts"] + O.ORDER_COLUMNS
# A time of day followed by a zone: a letter or a sign.
ZONED_TIME = r":[0-9:.]*\s*[A-Za-z+-]"
REJECT_OUTPUT = ["topic", "partition", "offset", "record_ts", "raw_value"]


def _parse_stage(records: DataFrame, value_col: str, names: list[str], typed: Iterable[str] = ()) -> DataFrame:
    """Parse each payload once; later stages only read the parsed struct.

    The parse is kept in its own projection: an expensive expression that
    is referenced many times is not inlined into the next projection, so
    the JSON is parsed once per record even though conditional branches
    read its fields several times.
    """
    value = F.col(value_col)
    text = value.cast("string")
    return records.withColumns({
        "_parsed": F.from_json(text, O.text_schema(names, typed), O.JSON_OPTIONS),
        "_shape_ok": (value.isNotNull() & F.is_valid_utf8(text)
                      & O.is_json_object_text(text) & O.only_known_names(text, names)),
    })


def _filter_fence() -> Column:
    """An always-true, non-deterministic term for the ``valid`` flag.

    A filter on ``valid`` would otherwise be pushed below the projections
    (and below a preceding ``distinct``), carrying a second copy of the
    parse with it. The optimizer does not push filters through a projection
    that holds a non-deterministic expression, so this term keeps the filter
    above the single parse.
    """
    return F.spark_partition_id() >= F.lit(0)


def _drop_stage_columns(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


# Why a record is rejected, in the order the checks apply.
REJECT_REASONS = ["tombstone", "not_utf8", "not_json_object", "unknown_name",
                  "missing_product", "bad_quantity", "bad_fee", "bad_time"]


def _reject_reason(value: Column) -> Column:
    text = value.cast("string")
    parsed_ok = (F.col("_parsed").isNotNull()
                 & F.col("_parsed").getField(O.CORRUPT_COLUMN).isNull())
    return (F.when(value.isNull(), F.lit("tombstone"))
            .when(~F.is_valid_utf8(text), F.lit("not_utf8"))
            .when(~O.is_json_object_text(text) | ~F.coalesce(parsed_ok, F.lit(False)),
                  F.lit("not_json_object"))
            .when(~F.coalesce(O.only_known_names(text, O.ORDER_FIELDS), F.lit(False)),
                  F.lit("unknown_name"))
            .when(F.col("_raw_productId").isNull(), F.lit("missing_product"))
            .when(~F.col("_quantity_ok"), F.lit("bad_quantity"))
            .when(~F.col("_fee_ok"), F.lit("bad_fee"))
            .when(~F.col("_ts_ok"), F.lit("bad_time")))


def with_decoded_order(records: DataFrame, value_col: str = "value",
                       reasons: bool = False) -> DataFrame:
    """Add the eight typed order columns and a ``valid`` flag to each record.

    A record is valid when its value is UTF-8 text holding one JSON object
    (leading white space allowed, trailing text ignored) that uses only the
    order's wire names, has a non-null productId and whose quantity, fee and
    time all convert. A repeated name takes its last value. With
    ``reasons``, a ``reject_reason`` column names the first check a rejected
    record fails (one of ``REJECT_REASONS``).
    """
    parsed = _parse_stage(records, value_col, O.ORDER_FIELDS, typed=["timestamp"])
    raw = {name: F.col("_parsed").getField(name) for name in O.ORDER_FIELDS}
    fields = parsed.withColumns({
        "_ok": F.coalesce(F.col("_shape_ok") & F.col("_parsed").isNotNull()
                          & F.col("_parsed").getField(O.CORRUPT_COLUMN).isNull()
                          & raw["productId"].isNotNull(), F.lit(False)),
        **{f"_raw_{name}": raw[name] for name in O.ORDER_FIELDS},
    })
    quantity, quantity_ok = O.to_quantity(F.col("_raw_prodNum"))
    fee, fee_ok = O.to_fee(F.col("_raw_prodFee"))
    order_ts, ts_ok = O.to_order_time(F.col("_raw_timestamp"))
    converted = fields.withColumns({
        "_quantity": quantity, "_quantity_ok": quantity_ok,
        "_fee": fee, "_fee_ok": fee_ok, "_order_ts": order_ts, "_ts_ok": ts_ok,
    })
    valid = (F.col("_ok") & F.col("_quantity_ok") & F.col("_fee_ok") & F.col("_ts_ok")
             & _filter_fence())
    typed = {
        "store_id": F.col("_raw_storeId"), "store_type": F.col("_raw_storeType"),
        "staff_id": F.col("_raw_staffId"), "customer_id": F.col("_raw_customerId"),
        "product_id": F.col("_raw_productId"), "order_ts": F.col("_order_ts"),
        "prod_num": F.col("_quantity"), "prod_fee": F.col("_fee"),
    }
    out = converted.withColumn("valid", valid)
    out = out.withColumns({name: F.when(F.col("valid"), expr) for name, expr in typed.items()})
    if reasons:
        out = out.withColumn("reject_reason",
                             F.when(~F.col("valid"), _reject_reason(F.col(value_col))))
    return _drop_stage_columns(out)


def decode_records(records: DataFrame) -> DataFrame:
    """Decode every distinct record, keeping the raw bytes of rejected ones.

    Output: the record key, ``record_ts``, ``valid``, the typed order columns
    (null when rejected), ``raw_value`` (null when valid) and ``tombstone``.
    Records are decoded where they are read. Copies of a record decode alike, so a
    ``distinct`` over the decoded row removes them, and of the payloads only the rejected
    ones are shuffled. Queries that drop columns drop them before that shuffle, if they select
    them from ``decoded_rows``.
    """
    return decoded_rows(records).distinct()


def decoded_rows(records: DataFrame) -> DataFrame:
    """The rows of ``decode_records`` with copies of records still in them."""
    return with_decoded_order(records).select(
        *RECORD_KEY, F.col("timestamp").alias("record_ts"), "valid", *O.ORDER_COLUMNS,
        F.when(~F.col("valid"), F.col("value")).alias("raw_value"),
        F.col("value").isNull().alias("tombstone"))


def decode_orders(records: DataFrame) -> DataFrame:
    """Typed orders of the valid distinct records."""
    return decoded_rows(records).where("valid").select(*ORDER_OUTPUT).distinct()


def rejected_orders(records: DataFrame) -> DataFrame:
    """Distinct records that are not valid orders, with their raw bytes."""
    return decoded_rows(records).where(~F.col("valid")).select(*REJECT_OUTPUT).distinct()


def decode_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct records, valid orders, rejected, tombstones."""
    decoded = decoded_rows(records).select(*RECORD_KEY, "valid", "tombstone").distinct()
    return decoded.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("valid")).alias("valid_orders"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.count_if(F.col("tombstone")).alias("tombstones"))


def decode_with_schema(records: DataFrame, schema: T.StructType,
                       required: list[str] | None = None,
                       value_col: str = "value") -> DataFrame:
    """Decode JSON payloads into a caller-supplied schema.

    Adds three columns to the records: ``decoded``, a struct of the schema's fields (null when
    rejected), ``valid``, and ``raw_value``, the bytes of rejected records. A record is valid when
    its value is UTF-8 text holding one JSON object, uses only the schema's names, has every
    ``required`` field, and every field that is not null converts. Plain fields are read as text and
    cast, numbers only from text that writes a number in full, and times without a zone are UTC. Arrays, maps and structs are parsed
    as JSON of their type. Field names may be any, as they stay inside the struct.
    """
    names = [f.name for f in schema.fields]
    parsed = _parse_stage(records, value_col, names)
    ok = (F.col("_shape_ok") & F.col("_parsed").isNotNull()
          & F.col("_parsed").getField(O.CORRUPT_COLUMN).isNull())
    fields = []
    for f in schema.fields:
        raw = F.col("_parsed").getField(f.name)
        value = _converted(raw, f.dataType)
        fields.append(value.alias(f.name))
        ok = ok & (raw.isNull() | value.isNotNull())
        if required and f.name in required:
            ok = ok & raw.isNotNull()
    staged = parsed.withColumn("_fields", F.struct(*fields)).withColumn(
        "_valid", F.coalesce(ok, F.lit(False)) & _filter_fence())
    kept = [F.col(c) for c in records.columns if c not in ("decoded", "valid", "raw_value")]
    return staged.select(*kept, F.when(F.col("_valid"), F.col("_fields")).alias("decoded"),
                         F.col("_valid").alias("valid"),
                         F.when(~F.col("_valid"), F.col(value_col)).alias("raw_value"))


def _converted(raw: Column, kind: T.DataType) -> Column:
    """A field's text as its declared type, or null if it does not convert."""
    if isinstance(kind, T.StringType):
        return raw
    if isinstance(kind, (T.ArrayType, T.MapType, T.StructType)):
        wrapped = T.StructType([T.StructField("v", kind), T.StructField(O.CORRUPT_COLUMN, T.StringType())])
        parsed = F.from_json(F.concat(F.lit('{"v":'), raw, F.lit("}")), wrapped, O.JSON_OPTIONS)
        return F.when(parsed.getField(O.CORRUPT_COLUMN).isNull(), parsed.getField("v"))
    cast = raw.try_cast(kind)
    if isinstance(kind, T.TimestampType):
        return F.when(raw.rlike(ZONED_TIME), cast).otherwise(ntz_as_utc(raw.try_cast("timestamp_ntz")))
    return F.when(raw.rlike(O.NUMBER_PATTERN), cast) if isinstance(kind, T.NumericType) else cast


def rejection_reasons(records: DataFrame) -> DataFrame:
    """Distinct rejected records per topic, arrival day and reason, for triage."""
    decoded = with_decoded_order(records, reasons=True).where(
        ~F.col("valid")).select(*RECORD_KEY, "timestamp", "reject_reason").distinct()
    return decoded.groupBy("topic", utc_date_string(F.col("timestamp")).alias("record_date"),
                           "reject_reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"))


def _payload_objects(records: DataFrame) -> DataFrame:
    """The records whose value is one JSON object, with its top-level ``_keys``."""
    text = F.col("value").cast("string")
    parsed = _parse_stage(records, "value", O.ORDER_FIELDS, typed=["timestamp"])
    is_object = (F.col("_parsed").isNotNull() & F.col("_parsed").getField(O.CORRUPT_COLUMN).isNull()
                 & F.is_valid_utf8(text) & O.is_json_object_text(text) & _filter_fence())
    return parsed.withColumns({"_keys": F.json_object_keys(text), "_object": is_object}).where("_object")


def _count_marks(objects: DataFrame, marks: list[Column], day: str) -> DataFrame:
    """Per topic, ``day``, wire field and ``mark`` (0 to 7), the number of distinct ``records``.

    All marks of a record travel as one number, three bits for each field. Equal numbers are counted before
    they are split into fields, so the fields of single records never become rows.
    """
    packed = sum((F.shiftleft(mark.cast("long"), 3 * i) for i, mark in enumerate(marks)), F.lit(0).cast("long"))
    marked = objects.select(*RECORD_KEY, utc_date_string(F.col("timestamp")).alias(day), packed.alias("marks")).distinct()
    alike = marked.groupBy("topic", day, "marks").agg(F.count(F.lit(1)).alias("records"))
    fields = [F.struct(F.lit(n).alias("field"), F.shiftright("marks", 3 * i).bitwiseAND(F.lit(7)).cast("int").alias("mark"))
              for i, n in enumerate(O.ORDER_FIELDS)]
    each = alike.select("topic", day, "records", F.inline(F.array(*fields)))
    return each.groupBy("topic", day, "field", "mark").agg(F.sum("records").alias("records"))


def payload_field_quality(records: DataFrame) -> DataFrame:
    """Per topic, arrival day and wire field: how often it is present, null or unusable.

    Counts distinct records whose value is a JSON object. ``present`` counts
    records naming the field, ``null_values`` those giving it JSON null, and
    ``unconvertible`` those whose non-null value fails its conversion
    (quantity, fee and time; text fields always convert).
    """
    checks = {"prodNum": O.to_quantity, "prodFee": O.to_fee, "timestamp": O.to_order_time}
    marks = []
    for name in O.ORDER_FIELDS:
        raw = F.col("_parsed").getField(name)
        absent = raw.isNull() | F.is_variant_null(raw) if name == "timestamp" else raw.isNull()
        present = F.array_contains("_keys", F.lit(name))
        bad = ~absent & ~checks[name](raw)[1] if name in checks else F.lit(False)
        marks.append(F.when(present, F.when(absent, 3).otherwise(1)).otherwise(0) + F.when(bad, 4).otherwise(0))
    counted = _count_marks(_payload_objects(records), marks, "record_date")

    def marked(bit: int) -> Column:
        return F.sum(F.when(F.col("mark").bitwiseAND(F.lit(bit)) != 0, F.col("records")).otherwise(0))

    return counted.groupBy("topic", "record_date", "field").agg(
        F.sum("records").alias("records"), marked(1).alias("present"),
        marked(2).alias("null_values"), marked(4).alias("unconvertible"))


def payload_types(records: DataFrame) -> DataFrame:
    """Per topic, arrival day, wire field and JSON type: distinct records, and whether the type is wrong.

    Counts records whose value is one JSON object, valid order or not. Quantity and fee are declared as
    numbers, the other fields as strings; null is never wrong.
    """
    objects = _payload_objects(records).withColumn("_typed", O.parse_variants(F.col("value").cast("string"), O.ORDER_FIELDS))
    marks = [F.when(F.array_contains("_keys", F.lit(n)), O.json_type_number(F.col("_typed").getField(n))).otherwise(0)
             for n in O.ORDER_FIELDS]
    counted = _count_marks(objects, marks, "arrival_date").where("mark > 0")
    declared = F.when(F.col("field").isin("prodNum", "prodFee"), F.lit("number")).otherwise(F.lit("string"))
    json_type = F.element_at(F.array(*map(F.lit, O.JSON_TYPES)), F.col("mark"))
    typed = counted.select("topic", "arrival_date", "field", json_type.alias("json_type"), "records")
    return typed.withColumn("wrong_type", ~F.col("json_type").isin("null") & (F.col("json_type") != declared))


def resent_orders(records: DataFrame) -> DataFrame:
    """Orders that a producer sent more than once: equal bytes at several offsets of a partition.

    ``extra_quantity`` is what the repeats add to totals that count every arrival. Payloads are compared
    by a digest, so their bytes are not shuffled.
    """
    sent = with_decoded_order(records).where("valid").select(
        *RECORD_KEY, F.sha2("value", 256).alias("digest"), "product_id", "prod_num").distinct()
    grouped = sent.groupBy("topic", "partition", "digest").agg(
        F.min("offset").alias("first_offset"), F.count(F.lit(1)).alias("times_sent"),
        F.first("product_id").alias("product_id"), F.first("prod_num").cast("long").alias("prod_num"))
    return grouped.where("times_sent > 1").select(
        "topic", "partition", "first_offset", "times_sent", "product_id",
        (F.col("prod_num") * (F.col("times_sent") - 1)).alias("extra_quantity"))


def readable_quantities(records: DataFrame) -> DataFrame:
    """Position, time, product and quantity of every distinct record that gives both.

    Those are the valid orders and, with ``valid`` false, the rejected ones whose faults lie in fields
    that totals do not use: any other names, a bad fee or a bad time.
    """
    text = F.col("value").cast("string")
    checked = with_decoded_order(records).select(*RECORD_KEY, "timestamp", "value", "valid")
    parsed = _parse_stage(checked, "value", O.ORDER_FIELDS)
    quantity, fits = O.to_quantity(F.col("_parsed").getField("prodNum"))
    product = F.col("_parsed").getField("productId")
    readable = (F.is_valid_utf8(text) & O.is_json_object_text(text) & product.isNotNull() & fits
                & F.col("_parsed").getField(O.CORRUPT_COLUMN).isNull() & _filter_fence())
    return parsed.where(F.coalesce(readable, F.lit(False))).select(
        *RECORD_KEY, F.col("timestamp").alias("record_ts"), "valid",
        product.alias("product_id"), quantity.alias("prod_num")).distinct()
