"""Helpers to compare Spark results with other engines row for row."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def normalize(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    return value


def as_bag(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in rows)


def diff(left: Counter, right: Counter, limit: int = 5):
    return list((left - right).items())[:limit], list((right - left).items())[:limit]
