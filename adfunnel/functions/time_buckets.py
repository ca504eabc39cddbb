"""UTC time buckets that do not depend on the session time zone.

Buckets are computed from ``unix_micros`` with exact integer arithmetic, so a
job gives the same dates and hours whatever ``spark.sql.session.timeZone`` the
caller runs with.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(value, unit: int) -> Column:
    """Floor division of a long column by a positive constant, exactly."""
    v = _col(value)
    return ((v - F.pmod(v, F.lit(unit))) / F.lit(unit)).cast("long")


def truncate_micros(ts, unit: int) -> Column:
    """``ts`` rounded down to a multiple of ``unit`` microseconds since the epoch."""
    m = F.unix_micros(_col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(unit)))


def utc_date(ts) -> Column:
    """Calendar date of ``ts`` in UTC; NULL for a NULL time."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_hour(ts) -> Column:
    """Hour of day of ``ts`` in UTC, 0 to 23."""
    return F.pmod(floor_div(F.unix_micros(_col(ts)), MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def utc_minute_start(ts) -> Column:
    return truncate_micros(ts, MICROS_PER_MINUTE)


def whole_second(ts) -> Column:
    """``ts`` cut to whole seconds, keeping the timestamp type."""
    return truncate_micros(ts, MICROS_PER_SECOND)


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds as a double, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS_PER_SECOND))
