"""UTC date and timestamp helpers. Results don't depend on the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkline.functions import ColumnOrName

# Durations in microseconds, the unit of Spark's timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def start_of_day(day: date) -> Column:
    """Return the timestamp of midnight UTC at the start of `day`."""
    return F.timestamp_seconds(
        F.lit(int(datetime.combine(day, time(), UTC).timestamp()))
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def floor_to_interval(timestamp: ColumnOrName, interval_micros: int) -> Column:
    """Round a timestamp down to a multiple of `interval_micros` since the Unix epoch."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(interval_micros))
    )


def utc_day(timestamp: ColumnOrName) -> Column:
    return _to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: ColumnOrName) -> Column:
    return F.trunc(utc_day(timestamp), "month")


def utc_quarter(timestamp: ColumnOrName) -> Column:
    return F.trunc(utc_day(timestamp), "quarter")


def format_iso_seconds(timestamp: ColumnOrName) -> Column:
    """Format a timestamp for daily exports, truncated to seconds: 2024-03-05T06:07:08.000Z."""
    return F.concat(_format_utc_datetime(timestamp), F.lit(".000Z"))


def format_iso_micros(timestamp: ColumnOrName) -> Column:
    """The stream records' format: 2024-03-05T06:07:08.120000Z, without a fraction of zero."""
    micros = F.pmod(F.unix_micros(timestamp), F.lit(SECOND))
    fraction = F.when(
        micros > 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    )
    return F.concat(_format_utc_datetime(timestamp), fraction.otherwise(""), F.lit("Z"))


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch)


def _format_utc_datetime(timestamp: ColumnOrName) -> Column:
    return F.replace(_to_utc_ntz(timestamp).cast("string"), F.lit(" "), F.lit("T"))
