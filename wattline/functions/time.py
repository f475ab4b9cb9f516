"""Instants, UTC days and hours.

Days and hours are taken from epoch microseconds with integer arithmetic, so
they are UTC whatever the session time zone is.
"""

from pyspark.sql import Column, functions as F

# Accepted period-start layout: date, 'T', hours:minutes, optional seconds,
# then 'Z' or an offset such as +01:00. Parsing is strict: impossible dates,
# surrounding spaces and other layouts give NULL.
INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm[:ss]XXX"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def parse_instant(text: Column) -> Column:
    """Text → timestamp, NULL when the text is not an instant in the accepted layout."""
    return F.try_to_timestamp(text, F.lit(INSTANT_PATTERN))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC."""
    micros = F.unix_micros(ts)
    days = ((micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts: Column) -> Column:
    """Hour of the day (0-23) of an instant in UTC, as bigint."""
    in_day = F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY))
    return ((in_day - F.pmod(in_day, F.lit(MICROS_PER_HOUR))) / MICROS_PER_HOUR).cast("long")


def day_start_micros(day: Column, plus_days: int = 0) -> Column:
    """Epoch microseconds of 00:00 UTC of ``day`` plus ``plus_days`` days."""
    return (F.unix_date(day) + F.lit(plus_days)).cast("long") * F.lit(MICROS_PER_DAY)


def shift_minutes(ts: Column, minutes: Column) -> Column:
    """``ts`` moved by a whole number of minutes (NULL when either is NULL)."""
    return F.timestamp_micros(F.unix_micros(ts) + minutes.cast("long") * MICROS_PER_MINUTE)


def resolution_minutes(resolution: Column) -> Column:
    """Minutes of a PT15M / PT30M / PT60M resolution; NULL for anything else."""
    return (
        F.when(resolution == "PT15M", F.lit(15))
        .when(resolution == "PT30M", F.lit(30))
        .when(resolution == "PT60M", F.lit(60))
    )


def clock_hours(first: Column, last: Column) -> Column:
    """Hours since the epoch that the time from `first` to `last`, in epoch microseconds, covers in part."""
    return F.sequence(F.floor(first / MICROS_PER_HOUR), F.floor((last - 1) / MICROS_PER_HOUR))
