"""Calendar parts of the event time."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_of_month(ts: Column) -> Column:
    return F.dayofmonth(ts)


def day_of_week_monday0(ts: Column) -> Column:
    """Monday 0 to Sunday 6 (Spark's ``weekday``; ``dayofweek`` would give Sunday 1)."""
    return F.weekday(ts)


def month_of_year(ts: Column) -> Column:
    return F.month(ts)
