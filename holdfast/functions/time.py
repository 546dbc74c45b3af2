"""UTC time bucketing that does not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """Start of the UTC hour holding ``ts``."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def utc_date(ts) -> Column:
    """UTC calendar date of ``ts``."""
    micros = F.unix_micros(_col(ts))
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))).cast("double") / F.lit(
        float(MICROS_PER_SECOND)
    )
