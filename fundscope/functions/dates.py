"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / F.lit(86400)).cast("int"))


def days(end, start) -> Column:
    """end - start in whole days (NULL if either is NULL)."""
    e = F.col(end) if isinstance(end, str) else end
    s = F.col(start) if isinstance(start, str) else start
    return F.datediff(e, s)
