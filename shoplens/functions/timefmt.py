"""Time keys and labels for event times held as ``timestamp_ntz``.

Event times are the shop's wall-clock times, so every key here is computed
from the local fields (hour, minute, second) and never passes through the
session time zone. (``date_format`` would: it turns local times into instants.)
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_of(ts: Column) -> Column:
    """``ts`` truncated to the minute, still ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.lit(0))


def whole_second(ts: Column) -> Column:
    """``ts`` without fractions of a second."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts),
                                F.hour(ts), F.minute(ts), F.second(ts))


def time_title(ts: Column) -> Column:
    """Unpadded ``H:m`` label of the chart axis: 09:05:30 gives ``9:5``."""
    return F.concat_ws(":", F.hour(ts), F.minute(ts))


def hours_of_day(ts: Column) -> Column:
    """Time of day in hours, rounded to 6 places: 09:05:30 gives 9.091667."""
    seconds = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    return F.round(seconds.cast("double") / F.lit(3600.0), 6)


def minute_of_day(ts: Column) -> Column:
    """Minutes since local midnight, the key that lines up two days' curves."""
    return F.hour(ts) * 60 + F.minute(ts)


def day_text(day: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text, the form used inside store keys."""
    return day.cast("date").cast("string")


def compact_day(day: Column) -> Column:
    """A date as ``yyyyMMdd``."""
    return F.replace(day_text(day), F.lit("-"), F.lit(""))


def minute_key(ts: Column) -> Column:
    """``yyyyMMddHHmm`` row key of a curve point."""
    return F.regexp_replace(F.substring(ts.cast("string"), 1, 16), "[^0-9]", "")


def local_date(instant: Column, offset_hours: int = 8) -> Column:
    """Local calendar date of a UTC instant in a fixed-offset zone.

    Computed from epoch seconds, so the session time zone plays no part.
    """
    seconds = F.unix_seconds(instant) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def local_instant(ts_ntz: Column, offset_hours: int = 8) -> Column:
    """The UTC instant of a local wall-clock time in a fixed-offset zone."""
    sign = "+" if offset_hours >= 0 else "-"
    zone = f"{sign}{abs(offset_hours):02d}:00"
    return F.make_timestamp(F.year(ts_ntz), F.month(ts_ntz), F.dayofmonth(ts_ntz),
                            F.hour(ts_ntz), F.minute(ts_ntz), F.second(ts_ntz), F.lit(zone))


def day_open(day: Column, offset_hours: int = 8) -> Column:
    """The UTC instant at which a local day begins.

    ``day`` is read only once, as Spark may compute it anew, from the raw line, for
    each time that it is read.
    """
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400 - offset_hours * 3600)


def day_close(day: Column, offset_hours: int = 8) -> Column:
    """The UTC instant at which a local day ends."""
    return day_open(F.date_add(day, 1), offset_hours)


def hour_of(instant: Column) -> Column:
    """An instant truncated to the whole hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(instant) / F.lit(3600)) * 3600)


def normalize_dates(df, column: str, fallback_ts=None, lenient: bool = False,
                    name: str = "day"):
    """Adds the day of the time text in ``column``, with a policy for bad values.

    A real ``yyyy-MM-dd`` date at the start of the text is the day. With
    ``lenient`` an impossible date rolls over the calendar (2014-02-30 is
    2014-03-02). Text without a date gives ``fallback_ts``'s date when one is
    given (a column or a value), else null, so the caller can reject the row.
    """
    from shoplens.functions.fields import lenient_day, parse_day

    text = F.col(column)
    day = lenient_day(text) if lenient else parse_day(text)
    if fallback_ts is not None:
        fallback = fallback_ts if isinstance(fallback_ts, Column) else F.lit(fallback_ts)
        day = F.coalesce(day, F.to_date(fallback))
    return df.withColumn(name, day)
