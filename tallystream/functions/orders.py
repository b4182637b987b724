"""Order payload decoding as column expressions.

An order payload is a UTF-8 JSON object. Only the eight wire names below
are allowed, exactly cased. Every field is first read as text (a non-string
JSON value becomes its compact JSON text) and then converted, so that a
quantity of ``"3"`` or ``3.9`` is accepted while ``"abc"`` is not. A record
is valid only when every conversion succeeds; the caller splits valid from
rejected rows with the ``valid`` flag.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wire field names of an order payload, in payload order.
ORDER_FIELDS = ["storeId", "storeType", "staffId", "customerId", "productId",
                "timestamp", "prodNum", "prodFee"]

# Column names the decoded fields take, in the same order.
ORDER_COLUMNS = ["store_id", "store_type", "staff_id", "customer_id", "product_id",
                 "order_ts", "prod_num", "prod_fee"]

# Payload times are wall-clock text at a fixed UTC-7 offset (no daylight saving).
ORDER_TIME_OFFSET = "-07:00"
ORDER_TIME_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# A decimal number as JSON writes it, or the looser ".5", "5." and "+5" of numeric strings. Casts
# alone also take Java's "3d" and "0x1p3".
NUMBER_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

CORRUPT_COLUMN = "_corrupt_record"

INT_MIN = -2_147_483_648
INT_MAX = 2_147_483_647
# Epoch milliseconds of 0001-01-01 and 9999-12-31 23:59:59.999 UTC.
MILLIS_MIN = -62_135_596_800_000
MILLIS_MAX = 253_402_300_799_999

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    "allowSingleQuotes": "false",
    "timeZone": "UTC",
}


def text_schema(field_names: list[str], typed: Iterable[str] = ()) -> T.StructType:
    """Schema with a corrupt-record column, for lossless parsing: strings, and variants for the ``typed`` fields."""
    kinds = [T.VariantType() if n in typed else T.StringType() for n in field_names]
    return T.StructType([*map(T.StructField, field_names, kinds), T.StructField(CORRUPT_COLUMN, T.StringType())])


def is_json_object_text(text: Column) -> Column:
    """True when the text, after JSON white space, opens an object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def only_known_names(text: Column, names: list[str]) -> Column:
    """True when every top-level name of the JSON object is one of ``names``."""
    allowed = F.array(*[F.lit(n) for n in names])
    return F.size(F.array_except(F.json_object_keys(text), allowed)) == F.lit(0)


def to_number(raw: Column) -> Column:
    """The number that a text writes in full, else null."""
    return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast("double"))


def to_quantity(raw: Column) -> tuple[Column, Column]:
    """Quantity: absent is 0, else a number truncated toward zero within 32 bits."""
    number = to_number(raw)
    fits = (number > F.lit(INT_MIN - 1.0)) & (number < F.lit(INT_MAX + 1.0))
    ok = raw.isNull() | (number.isNotNull() & fits)
    value = F.when(raw.isNull(), F.lit(0)).when(ok, number.cast("int"))
    return value.cast("int"), F.coalesce(ok, F.lit(False))


def to_fee(raw: Column) -> tuple[Column, Column]:
    """Fee: absent is 0.0, else any finite number or numeric string."""
    number = to_number(raw)
    finite = ~F.isnan(number) & (F.abs(number) < F.lit(float("inf")))
    ok = raw.isNull() | (number.isNotNull() & finite)
    value = F.when(raw.isNull(), F.lit(0.0)).when(ok, number)
    return value.cast("double"), F.coalesce(ok, F.lit(False))


def to_order_time(value: Column) -> tuple[Column, Column]:
    """Order time: epoch milliseconds when integral, else exact UTC-7 wall time.

    ``value`` is the field as a variant, whose type tells the JSON number -5, a time, from the string "-5" and
    the number 5.0, which are none.
    """
    raw = F.try_variant_get(value, "$", "string")
    kind = F.schema_of_variant(value)
    millis = F.when((kind == "BIGINT") | ((kind == "STRING") & ~raw.startswith("-")), raw.try_cast("long"))
    from_millis = F.when(millis.between(MILLIS_MIN, MILLIS_MAX), F.timestamp_millis(F.when(millis.between(MILLIS_MIN, MILLIS_MAX), millis)))
    wall = F.try_to_timestamp(F.concat(raw, F.lit(" " + ORDER_TIME_OFFSET)),
                              F.lit("yyyy-MM-dd HH:mm:ss XXX"))
    time = F.when(raw.rlike(ORDER_TIME_PATTERN), wall).when(raw.rlike(r"\A-?[0-9]+\z"), from_millis)
    return time, F.coalesce(raw.isNull() | time.isNotNull(), F.lit(False))


# The types of JSON values, numbered from 1.
JSON_TYPES = ["null", "string", "number", "boolean", "object", "array"]


def parse_variants(text: Column, names: list[str]) -> Column:
    """The last value of each name in a JSON object, as variants, which keep the type as it is written."""
    return F.from_json(text, T.StructType([T.StructField(n, T.VariantType()) for n in names]), JSON_OPTIONS)


def json_type_number(value: Column) -> Column:
    """The number in ``JSON_TYPES`` of a variant's type; a missing value is a null."""
    found = F.create_map(*[F.lit(x) for pair in (("VO", 1), ("ST", 2), ("BO", 4), ("OB", 5), ("AR", 6)) for x in pair])
    declared = F.schema_of_variant(value)
    return F.when(declared.isNull(), 1).otherwise(F.coalesce(found[F.substring(declared, 1, 2)], F.lit(3)))
