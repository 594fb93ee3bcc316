"""Pairing of reversals with the charges that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.recurrence import (
    BUCKET,
    DEFAULT_BUCKET_SECONDS,
    IN_GROUP,
    KEY_COLS,
    T_SEC,
    with_event_time,
    with_repeat_key,
)
from cardsieve.schema import REVERSAL, TXN_ID


def _with_sums(rows: DataFrame, part: list[str]) -> DataFrame:
    """Add each record's ``_step``, 1 for a charge and -1 for a reversal, its running sum in ``part`` and the lowest sum so far."""
    so_far = Window.partitionBy(*part).orderBy(T_SEC, TXN_ID).rowsBetween(Window.unboundedPreceding, 0)
    return (
        rows.withColumn("_step", F.when(F.col("_back"), -1).otherwise(1))
        .withColumn("_sum", F.sum("_step").over(so_far))
        .withColumn("_low", F.min("_sum").over(so_far))
    )


def mark_cancelled(rows: DataFrame, part: list[str]) -> DataFrame:
    """Add ``_cancelled``, true for the charges that a reversal of the same ``part`` cancels.

    These are the charges that :func:`match_reversals` finds, but here one task
    counts a whole ``part``, so that records are shuffled once. ``_back`` tells reversals.
    """
    standing = F.col("_sum") - F.least(F.lit(0), F.col("_low"))
    levels = _with_sums(rows, part).withColumn("_level", standing + F.col("_back").cast("int"))
    then = F.lead("_back", 1, False).over(Window.partitionBy(*part, "_level").orderBy(T_SEC, TXN_ID))
    marked = levels.withColumn("_then_back", then)
    cancelled = F.col("_then_back") & ~F.col("_back") & F.col(TXN_ID).isNotNull()
    return marked.withColumn("_cancelled", cancelled).select(*rows.columns, "_cancelled")


def match_reversals(txns: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row per reversal with ``charge_txn_id`` and ``seconds_between``, both null if it cancels nothing.

    Among the records of one account, merchant and amount, each reversal cancels
    the nearest earlier charge that is still standing, as closing brackets close
    opening ones. A charge's level is the number of charges standing after it; the
    record before a reversal on the same level is its charge, or else a reversal.
    Levels are counted per hour first and then carried over the hours, so that a
    frequent key is not counted in one task. Records equal in ``txnId`` count once.
    """
    rows = with_repeat_key(with_event_time(txns.dropDuplicates([TXN_ID])))
    back = F.coalesce(F.col("transactionType") == REVERSAL, F.lit(False))
    own = [TXN_ID, "accountNumber", "transactionAmount"]
    rows = rows.select(*own, *KEY_COLS, T_SEC, back.alias("_back"), (F.col(IN_GROUP) & F.col(T_SEC).isNotNull()).alias("_in"))

    hour = [*KEY_COLS, BUCKET]
    steps = _with_sums(rows.where("_in").withColumn(BUCKET, F.floor(F.col(T_SEC) / bucket_seconds)), hour)
    before = Window.partitionBy(*KEY_COLS).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    hours = (
        steps.groupBy(*hour)
        .agg(F.sum("_step").alias("_total"), F.min("_sum").alias("_lowest"))
        .withColumn("_start", F.coalesce(F.sum("_total").over(before), F.lit(0)))
        .withColumn("_low_before", F.min(F.col("_start") + F.col("_lowest")).over(before))
        .select(*hour, "_start", "_low_before")
    )
    lowest = F.least(F.lit(0), F.col("_low_before"), F.col("_start") + F.col("_low"))
    standing = F.col("_start") + F.col("_sum") - lowest
    levels = steps.join(hours, hour).withColumn("_level", standing + F.col("_back").cast("int"))

    on_level = Window.partitionBy(*KEY_COLS, "_level").orderBy(T_SEC, TXN_ID)
    last = F.lag(F.struct("_back", TXN_ID, T_SEC)).over(on_level)
    charge = F.when(~F.col("_last._back"), F.col("_last"))
    matched = levels.withColumn("_last", last).where("_back").select(
        *own, charge[TXN_ID].alias("charge_txn_id"), (F.col(T_SEC) - charge[T_SEC]).alias("seconds_between")
    )
    none = F.lit(None).cast("long")
    others = rows.where("_back and not _in").select(*own, none.alias("charge_txn_id"), none.alias("seconds_between"))
    return matched.unionByName(others)
