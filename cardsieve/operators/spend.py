"""What accounts really spent, without reversed purchases and double charges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.operators.recurrence import (
    BUCKET,
    BUSY_RECORDS,
    GAP,
    IN_GROUP,
    K_ACCOUNT,
    K_AMOUNT,
    KEY_COLS,
    MALFORMED,
    T,
    T_SEC,
    annotate_gaps,
    busy_keys,
    with_event_time,
    with_repeat_key,
)
from cardsieve.operators.reversals import mark_cancelled, match_reversals
from cardsieve.schema import EVENT_TIME, MULTI_SWIPE_SECONDS, REPEAT_KEY, REVERSAL, TXN_ID


def net_spend(txns: DataFrame, busy_records: int = BUSY_RECORDS) -> DataFrame:
    """Per account and month, the charged amount and its reversed, multi-swipe and net parts.

    Gaps are taken between the charges that no reversal cancels, so a new swipe
    soon after a reversed purchase stays charged. Records equal in ``txnId``
    count once; those with a malformed time are left out, and those without a
    time have a null month. Only the records of keys with ``busy_records`` or
    more are split by time, as in :func:`annotate_gaps`.
    """
    txns = txns.select(TXN_ID, *REPEAT_KEY, EVENT_TIME, "transactionType")
    busy = busy_keys(with_repeat_key(txns), busy_records)
    once = with_repeat_key(txns.dropDuplicates([TXN_ID]))
    if busy:
        split = F.col(IN_GROUP) & F.xxhash64(*KEY_COLS).isin(busy)
        rows = _fates(once.where(~split)).unionByName(_fates_of_busy_keys(once.where(split).select(*txns.columns)))
    else:
        rows = _fates(once)
    amount = F.col("transactionAmount")
    parts = [
        F.sum(F.when(F.col("fate") == fate, amount).otherwise(0.0)).alias(f"{fate}_amount")
        for fate in ("reversed", "multi_swipe", "net")
    ]
    return rows.groupBy("accountNumber", "month").agg(
        F.count(F.lit(1)).alias("n_charges"), F.sum(amount).alias("charged_amount"), *parts
    )


def _month() -> Column:
    return F.trunc(F.col(T).cast("date"), "month").alias("month")


def _fates(once: DataFrame) -> DataFrame:
    """``accountNumber, month, transactionAmount, fate`` of every charge, with one shuffle by repeat key."""
    back = F.col("transactionType").eqNullSafe(REVERSAL).alias("_back")
    # Records without a time or a whole key meet no other, so they may go anywhere.
    alone = F.when(~F.col(IN_GROUP) | F.col(T_SEC).isNull(), F.xxhash64(TXN_ID)).alias(BUCKET)
    rows = with_event_time(once).where(~F.col(MALFORMED)).select(TXN_ID, *KEY_COLS, alone, T_SEC, _month(), back)
    part = [*KEY_COLS, BUCKET]
    earlier = Window.partitionBy(*part).orderBy(T_SEC, TXN_ID).rowsBetween(Window.unboundedPreceding, -1)
    standing = ~F.col("_back") & ~F.col("_cancelled")
    last = F.last(F.when(standing, F.col(T_SEC)), ignorenulls=True).over(earlier)
    marked = mark_cancelled(rows, part).withColumn(GAP, F.col(T_SEC) - last).where(~F.col("_back"))
    fate = F.when(F.col("_cancelled"), "reversed").when(F.col(GAP).between(1, MULTI_SWIPE_SECONDS), "multi_swipe").otherwise("net")
    return marked.select(
        F.col(K_ACCOUNT).alias("accountNumber"), "month", F.col(K_AMOUNT).alias("transactionAmount"), fate.alias("fate")
    )


def _fates_of_busy_keys(once: DataFrame) -> DataFrame:
    """The same for keys with so many records that one task should not hold them."""
    cancelled = match_reversals(once).where("charge_txn_id is not null").select(F.col("charge_txn_id").alias("_cancelled"))
    charges = with_event_time(once.where(~F.col("transactionType").eqNullSafe(REVERSAL))).where(~F.col(MALFORMED))
    charges = charges.join(cancelled, F.col(TXN_ID) == F.col("_cancelled"), "left")
    standing = annotate_gaps(charges.where("_cancelled is null"))
    columns = ["accountNumber", _month(), "transactionAmount"]
    swipe = F.col(GAP).between(1, MULTI_SWIPE_SECONDS)
    return standing.select(*columns, F.when(swipe, "multi_swipe").otherwise("net").alias("fate")).unionByName(
        charges.where("_cancelled is not null").select(*columns, F.lit("reversed").alias("fate"))
    )
