"""Time keys of a hit, by integer arithmetic on epoch milliseconds (UTC, zone-free)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000
BUCKET_MS = 600_000  # ten minutes


def epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def _floor_div(ms: Column, unit: int) -> Column:
    return ((ms - F.pmod(ms, F.lit(unit))) / F.lit(unit)).cast("long")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(_floor_div(epoch_ms(ts), DAY_MS).cast("int"))


def local_day(ts: Column, tz: str = "UTC") -> Column:
    """The calendar date of a timestamp in zone ``tz`` (UTC by default)."""
    if tz == "UTC":
        return utc_day(ts)
    return utc_day(F.from_utc_timestamp(ts, tz))


def bucket(ts: Column) -> Column:
    """floor(epoch ms / 600000)."""
    return _floor_div(epoch_ms(ts), BUCKET_MS)


def offset_ms(ts: Column) -> Column:
    return F.pmod(epoch_ms(ts), F.lit(BUCKET_MS)).cast("long")


def bucket_start(ts: Column) -> Column:
    """The timestamp rounded down to a multiple of ten minutes since the epoch."""
    return F.timestamp_millis(bucket(ts) * F.lit(BUCKET_MS))


def legacy_day(day: Column) -> Column:
    """The old day label: year, '0', zero-based month, '0', day of month, unpadded."""
    return F.concat(F.year(day).cast("string"), F.lit("0"), (F.month(day) - 1).cast("string"),
                    F.lit("0"), F.dayofmonth(day).cast("string"))


GRAINS = ("day", "week", "month", "quarter", "half_year")


def period_start(day: Column, grain: str) -> Column:
    """First day of the period holding ``day``: weeks start on Monday, half-years on
    1 January and 1 July."""
    if grain == "day":
        return day
    if grain in ("week", "month", "quarter"):
        return F.trunc(day, grain)
    if grain == "half_year":
        return F.make_date(F.year(day), F.when(F.month(day) <= 6, 1).otherwise(7), F.lit(1))
    raise ValueError(f"unknown grain {grain!r}")


def periods(day: Column, grains=GRAINS) -> Column:
    """An array of (grain, period_start) structs, one per grain, for ``explode``."""
    return F.array(*[F.struct(F.lit(g).alias("grain"), period_start(day, g).alias("period_start"))
                     for g in grains])
