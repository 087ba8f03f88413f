"""UTC date and timestamp conversions, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_seconds,
    trunc,
    unix_date,
    unix_seconds,
)

SECONDS_PER_DAY = 86_400


def utc_day(moment: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(moment: Column) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_day(moment), "month")


def utc_midnight(day: Column) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)
