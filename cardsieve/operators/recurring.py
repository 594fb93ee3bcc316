"""Regular payments: the same amount from one account to one merchant, at even distances in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.recurrence import IN_GROUP, with_repeat_key
from cardsieve.schema import EVENT_TIME, REPEAT_KEY


def recurring_payments(cleaned: DataFrame, tolerance_percent: int = 20, min_days: int = 3) -> DataFrame:
    """Account, merchant and amount of every regular payment, with ``n_days, first_day, last_day, period_days``.

    ``period_days`` is the median distance between payment days, and none may differ
    from it by more than ``tolerance_percent``. Several payments on a day count
    once, so repeated records change nothing and a task holds at most one row per
    calendar day of a key. Records without an event time or with a missing part of
    the key are left out.
    """
    keyed = with_repeat_key(cleaned).where(F.col(IN_GROUP) & F.col(EVENT_TIME).isNotNull())
    days = keyed.select(*REPEAT_KEY, F.to_date(EVENT_TIME).alias("day")).distinct()
    before = F.lag("day").over(Window.partitionBy(*REPEAT_KEY).orderBy("day"))
    gaps = days.withColumn("gap", F.date_diff("day", before))
    groups = gaps.groupBy(*REPEAT_KEY).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.percentile("gap", F.lit(0.5)).alias("period_days"),
        F.min("gap").alias("shortest"),
        F.max("gap").alias("longest"),
    )
    off = F.greatest(F.col("longest") - F.col("period_days"), F.col("period_days") - F.col("shortest"))
    regular = (F.col("n_days") >= min_days) & (off * 100 <= F.col("period_days") * tolerance_percent)
    return groups.where(regular).drop("shortest", "longest")
