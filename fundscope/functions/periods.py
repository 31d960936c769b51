"""Pandemic period of a project, by its activation date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD_START = "2020-01-01"
PERIOD_END = "2021-12-31"


def period(start_date="start_date") -> Column:
    """'PRE' before 2020-01-01, 'DURING' through 2021-12-31, 'POST' later, NULL without a date."""
    d = F.col(start_date) if isinstance(start_date, str) else start_date
    return (F.when(d < F.lit(PERIOD_START).cast("date"), "PRE")
            .when(d <= F.lit(PERIOD_END).cast("date"), "DURING")
            .when(d.isNotNull(), "POST"))
