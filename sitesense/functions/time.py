"""Event-time expressions: the two wire fields and the UTC timestamp they stand for.

Sensors send event time as two strings, ``ts_date`` (yyyyMMdd) and ``ts_time``
(HH:mm:ss), in UTC wall-clock time. The session time zone must be UTC (see
``sitesense.config.use_utc``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_TEXT = r"^[0-9]{8}\z"
_TIME_TEXT = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def valid_date_text(ts_date: Column) -> Column:
    """Eight digits forming a real calendar date."""
    return ts_date.rlike(_DATE_TEXT) & F.try_to_timestamp(ts_date, F.lit("yyyyMMdd")).isNotNull()


def valid_time_text(ts_time: Column) -> Column:
    """Two-digit HH:mm:ss with hour 0-23, minute and second 0-59."""
    return ts_time.rlike(_TIME_TEXT)


def parse_event_time(ts_date: Column, ts_time: Column) -> Column:
    """The UTC timestamp of the two wire fields, null when either is not valid."""
    # Eight digits that are no calendar date fail in the conversion.
    ok = F.coalesce(ts_date.rlike(_DATE_TEXT) & valid_time_text(ts_time), F.lit(False))
    return F.when(ok, F.try_to_timestamp(F.concat(ts_date, F.lit(" "), ts_time), F.lit("yyyyMMdd HH:mm:ss")))


def date_text(ts: Column) -> Column:
    """Event date as the yyyyMMdd wire field."""
    return F.date_format(ts, "yyyyMMdd")


def time_text(ts: Column) -> Column:
    """Event time of day as the HH:mm:ss wire field."""
    return F.date_format(ts, "HH:mm:ss")


def epoch_bucket(ts: Column, seconds: int) -> Column:
    """Index of the epoch-aligned interval of ``seconds`` holding ``ts``."""
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000.0)
