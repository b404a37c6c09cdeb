"""Time expressions: parts of epoch milliseconds and of date-time text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Form of a creation time sent as text, with no zone.
DATETIME_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def local_wall_clock(epoch_ms: Column, zone: str) -> Column:
    """Wall-clock time (timestamp without zone) of epoch milliseconds in ``zone``.

    The time is built in UTC and moved from there, so the session's zone, and
    hours that its clock changes repeat, have no part in it.
    """
    start = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    utc = start + F.make_dt_interval(secs=epoch_ms.cast("decimal(18,3)") / 1000)
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def epoch_time_parts(epoch_ms: Column, zone: str = "UTC") -> dict[str, Column]:
    """Date, two-digit hour and ``HH:mm`` of epoch milliseconds in ``zone``."""
    wall = local_wall_clock(epoch_ms, zone)
    hour = F.lpad(F.hour(wall).cast("string"), 2, "0")
    minute = F.lpad(F.minute(wall).cast("string"), 2, "0")
    return {
        "date": F.to_date(wall),
        "hour": hour,
        "hour_minute": F.concat(hour, F.lit(":"), minute),
    }


def text_time_parts(text: Column) -> dict[str, Column]:
    """Date, hour and ``HH:mm`` of ``yyyy-MM-dd HH:mm:ss`` text, with no zone conversion."""
    return {
        "date": F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"),
        "hour": F.substring(text, 12, 2),
        "hour_minute": F.substring(text, 12, 5),
    }


def text_epoch_ms(text: Column, hours_ahead: int) -> Column:
    """Epoch milliseconds of ``yyyy-MM-dd HH:mm:ss`` text on a clock ``hours_ahead`` of UTC; null if there is no such time."""
    wall = F.when(text.rlike(DATETIME_TEXT), text.try_cast("timestamp_ntz"))
    days = F.datediff(F.to_date(wall), F.lit("1970-01-01").cast("date")).cast("bigint")
    seconds = F.hour(wall) * 3600 + F.minute(wall) * 60 + F.second(wall)
    return (days * 86_400 + seconds - hours_ahead * 3600) * 1000


def days_before(day: Column, days: int) -> Column:
    """Calendar day ``days`` before ``day`` (a date or ``yyyy-MM-dd`` text); null when
    the text is not a date."""
    return F.date_sub(F.try_to_date(day.cast("string"), "yyyy-MM-dd"), days)
