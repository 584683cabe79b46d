"""Render timestamps in UTC whatever the session time zone is.

``date_format`` renders in the session zone. These helpers work from the epoch
value instead, so the text is the UTC wall clock on any cluster setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400


def _utc_seconds_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(_DAY))


def utc_hms(ts: Column) -> Column:
    """'HH:mm:ss' of the instant in UTC."""
    s = _utc_seconds_of_day(ts)
    return F.format_string("%02d:%02d:%02d", (s / 3600).cast("int"),
                           ((s % 3600) / 60).cast("int"), (s % 60).cast("int"))


def utc_minute(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm' of the instant in UTC."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _DAY).cast("int"))
    s = _utc_seconds_of_day(ts)
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit(" "),
                    F.format_string("%02d:%02d", (s / 3600).cast("int"),
                                    ((s % 3600) / 60).cast("int")))
