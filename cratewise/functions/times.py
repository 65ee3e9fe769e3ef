"""Column expressions for timestamps, dates and delivery delays."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
)

from cratewise.functions.numbers import int_div

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# A delivery is on time if it arrives at most this many hours after its planned ETA.
GRACE_HOURS = 2


def periods_since_epoch(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of periods of length `period_micros` since the Unix epoch, rounded down."""
    epoch_micros = unix_micros(timestamp)
    return int_div(epoch_micros - pmod(epoch_micros, lit(period_micros)), period_micros)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        periods_since_epoch(timestamp, MICROS_PER_DAY).cast("int")
    )


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_micros(unix_date(date_col).cast("bigint") * MICROS_PER_DAY)


def to_local_time(timestamp: Column | str, timezone: str = "UTC") -> Column:
    """Convert a timestamp to TIMESTAMP_NTZ in `timezone`. A plain cast would depend on the session time zone."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(timestamp)
    utc_ntz = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    return (
        utc_ntz
        if timezone == "UTC"
        else convert_timezone(lit("UTC"), lit(timezone), utc_ntz)
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed difference `end - start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def delay_hours(
    planned: Column | str = "planned_eta", actual: Column | str = "delivered_at"
) -> Column:
    """Return the signed delay in hours, rounded half away from zero to two places; null if either input is null."""
    micros = micros_between(planned, actual)
    micros_per_hundredth = MICROS_PER_HOUR // 100
    hundredths = int_div(
        micros
        + when(micros < 0, -micros_per_hundredth // 2).otherwise(
            micros_per_hundredth // 2
        ),
        micros_per_hundredth,
    )
    return (hundredths.cast("decimal(12,0)") * lit(Decimal("0.01"))).cast(
        "decimal(12,2)"
    )


def is_on_time(
    grace_hours: float = GRACE_HOURS,
    planned: Column | str = "planned_eta",
    actual: Column | str = "delivered_at",
) -> Column:
    """Check whether a delivery arrived by the end of the grace period, at microsecond precision."""
    return micros_between(planned, actual) <= round(grace_hours * MICROS_PER_HOUR)
