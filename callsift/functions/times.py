"""Date and time arithmetic on TIMESTAMP_NTZ values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNIX_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the month."""
    return F.trunc(F.to_date(time), "month")


def weeks_since_epoch(time: Column | str) -> Column:
    """Return the number of whole weeks since the Unix epoch."""
    return F.floor(F.unix_date(F.to_date(time)) / 7)


def hour_of(time: Column | str) -> Column:
    """Truncate to the hour. Avoids `date_trunc`, which depends on the session time zone and its DST transitions."""
    return F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def minutes_interval(minutes: int | Column) -> Column:
    return F.make_dt_interval(mins=F.lit(minutes))


def to_epoch_micros(time: Column | str) -> Column:
    """Convert a UTC timestamp to microseconds since the Unix epoch."""
    since_epoch = F.to_timestamp_ntz(time) - F.expr(_UNIX_EPOCH_SQL)
    return (since_epoch.cast("decimal(20, 6)") * 1_000_000).cast("long")


def from_epoch_micros(micros: Column | str) -> Column:
    return F.expr(_UNIX_EPOCH_SQL) + F.try_multiply(
        F.expr("INTERVAL 1 MICROSECOND"), micros
    )
