"""Time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Floor a timestamp to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar day of a timestamp, as days since 1970-01-01."""
    return F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * MICROS_PER_SECOND)).cast("int")


def utc_date_string(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd``; years from 10000 on have more digits."""
    return F.ltrim(F.date_format(F.date_from_unix_date(utc_day(ts)), "yyyy-MM-dd"), F.lit("+"))


def ntz_as_utc(ts_ntz: Column) -> Column:
    """Read a TIMESTAMP_NTZ wall time as a UTC instant, keeping microseconds."""
    seconds = F.unix_timestamp(ts_ntz)
    frac = F.date_format(ts_ntz, "SSSSSS").cast("long")
    return F.timestamp_micros(seconds * MICROS_PER_SECOND + frac)


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact difference of two timestamps in (fractional) seconds."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(MICROS_PER_SECOND)
