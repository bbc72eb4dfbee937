"""Time expressions. Text times are read as UTC instants whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from quarry.functions._util import as_col

_ISO = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}:[0-9]{2}:[0-9]{2})Z?\z"
_DATE_ONLY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def utc_timestamp_from_text(col) -> Column:
    """Read 'YYYY-MM-DD HH:MM:SS', its ISO form with 'T' and optional 'Z', or a bare date
    (midnight) as a UTC timestamp. NULL or unreadable text, such as Feb 30, gives NULL.

    The zone is written into the text before parsing, so the result does not depend on
    ``spark.sql.session.timeZone``.
    """
    c = as_col(col)
    text = F.regexp_replace(c, _ISO, "$1 $2")
    text = F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit(" 00:00:00"))).otherwise(text)
    return F.try_to_timestamp(F.concat(text, F.lit(" UTC")), F.lit("yyyy-MM-dd HH:mm:ss VV"))


def as_utc_timestamp(col, data_type=None) -> Column:
    """A timestamp from a column that may already be one (CSV schema inference) or text."""
    c = as_col(col)
    if isinstance(data_type, TimestampType):
        return c
    if isinstance(data_type, TimestampNTZType):
        # A wall-clock time read as UTC: move it to the session's wall clock, then cast.
        return F.convert_timezone(F.lit("UTC"), F.current_timezone(), c).cast("timestamp")
    if data_type is None or isinstance(data_type, StringType):
        return utc_timestamp_from_text(c)
    return utc_timestamp_from_text(c.cast("string"))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 UTC of a timestamp (floor for pre-epoch instants)."""
    return F.unix_seconds(as_col(ts))


def seconds_between(start, end) -> Column:
    """Whole epoch seconds of ``end`` minus those of ``start``; NULL if either is NULL."""
    return epoch_seconds(end) - epoch_seconds(start)


def format_duration(seconds) -> Column:
    """Render seconds as 'D days, H hours, M minutes, S seconds'.

    Each part is truncated toward zero and carries the sign of a negative value:
    90061 gives '1 days, 1 hours, 1 minutes, 1 seconds' and -3700 gives
    '0 days, -1 hours, -1 minutes, -40 seconds'. NULL stays NULL.
    """
    s = as_col(seconds).cast("long")
    days = _truncating_div(s, 86400)
    rest = s % 86400
    hours = _truncating_div(rest, 3600)
    minutes = _truncating_div(rest % 3600, 60)
    secs = rest % 60
    return F.when(
        s.isNotNull(),
        F.format_string("%d days, %d hours, %d minutes, %d seconds", days, hours, minutes, secs),
    )


def _truncating_div(col: Column, divisor: int) -> Column:
    """Integer division truncating toward zero, as SQL ``div`` does for longs."""
    return F.call_function("div", col, F.lit(divisor))


def utc_date_from_epoch(seconds) -> Column:
    """Calendar date in UTC of epoch seconds, without going through the session zone."""
    return F.date_from_unix_date(F.floor(as_col(seconds) / F.lit(86400)).cast("int"))


def utc_year_from_epoch(seconds) -> Column:
    """Calendar year in UTC of epoch seconds."""
    return F.year(utc_date_from_epoch(seconds))


def utc_date(ts) -> Column:
    """Calendar date in UTC of a timestamp, whatever the session zone."""
    return utc_date_from_epoch(F.unix_seconds(as_col(ts)))
