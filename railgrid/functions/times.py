"""Service-time and date text as column expressions.

Service times are ``HH:MM:SS`` text counted from the start of the service
day, so hours run past 23. Dates are ``yyyyMMdd`` text. All helpers are
built-in Spark expressions, so they stay inside whole-stage code generation,
and none of them raises on bad text whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A valid service time: one or two hour digits, then minutes and seconds 00-59.
SERVICE_TIME_PATTERN = r"^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])\z"
MAX_SERVICE_HOUR = 47
DATE_TEXT_PATTERN = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def leading_int(text: Column | str) -> Column:
    """Leading integer of a text, as a lenient integer cast reads it.

    Optional leading spaces, an optional sign, then digits. Text with no such
    prefix gives 0; NULL stays NULL.
    """
    t = _col(text)
    digits = F.regexp_extract(t, r"^ *([+-]?[0-9]+)", 1)
    return F.when(t.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
    )


def clock_hour(time_text: Column | str) -> Column:
    """Clock hour of a service time: leading integer of its first two characters, mod 24.

    ``25:10:00`` gives 1, ``7:05:00`` gives 7, ``--:--`` gives 0.
    """
    return leading_int(F.substring(_col(time_text), 1, 2)) % F.lit(24)


def is_valid_time(time_text: Column | str) -> Column:
    """True for ``H:MM:SS`` or ``HH:MM:SS`` with hours up to 47; NULL input gives false."""
    t = _col(time_text)
    hours = F.regexp_extract(t, SERVICE_TIME_PATTERN, 1)
    return F.coalesce(
        t.rlike(SERVICE_TIME_PATTERN) & (hours.try_cast("int") <= F.lit(MAX_SERVICE_HOUR)),
        F.lit(False),
    )


def service_minutes(time_text: Column | str) -> Column:
    """Minutes after the service day's start (seconds dropped); NULL unless valid."""
    t = _col(time_text)
    hours = F.regexp_extract(t, SERVICE_TIME_PATTERN, 1).try_cast("bigint")
    minutes = F.regexp_extract(t, SERVICE_TIME_PATTERN, 2).try_cast("bigint")
    return F.when(is_valid_time(t), hours * 60 + minutes)


def parse_date(date_text: Column | str) -> Column:
    """Date from exactly eight digits ``yyyyMMdd`` forming a real date, else NULL."""
    t = _col(date_text)
    return F.when(t.rlike(DATE_TEXT_PATTERN), F.try_to_date(t, "yyyyMMdd"))
