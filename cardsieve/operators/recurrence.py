"""Repeat analysis: gaps between records of the same account, merchant and amount.

A record's gap is the whole number of seconds since the previous record with
the same repeat key ``K = (accountNumber, merchantName, transactionAmount)``,
ordered by event time (nulls last) and then ``txnId``. It is 0 for the first
record of a key, for records without an event time and for records whose key
has a null part (blank merchant names count as null).

Scale. A plain ``lag`` over ``Window.partitionBy(K)`` puts every record of a
key into one task; one fleet account with fixed amounts can hold a large
share of all records, so that task would sort a large part of the table.
Here such a key's records are split by time bucket, which bounds the work of
one task to one key and ``bucket_seconds``. What the first record of a bucket
needs from earlier buckets comes in one of two ways:

* ``annotate_near_gaps`` finds gaps up to a limit, which is all that the
  cleaning asks for. The last records of each bucket are also dealt to the
  next one, so the table is read and shuffled once and joined with nothing.
* ``annotate_gaps`` finds gaps of any length. It splits only busy keys, and
  joins a summary with the last event time of each of their buckets, carried
  forward by a window over the summary. Without a busy key there is no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import epoch_ntz, blank_to_null, epoch_seconds, event_time_malformed, parse_event_time
from cardsieve.schema import EVENT_TIME, MULTI_SWIPE_SECONDS, REPEAT_KEY, REVERSAL, TXN_ID

DEFAULT_BUCKET_SECONDS = 3600
NEAR_REPEAT_SECONDS = 1800
BUSY_RECORDS = 1_000_000
_MOST_BUSY_KEYS = 1000
_NULL_TIME_BUCKET = 2**62  # bucket of records without an event time: sorts after every real bucket

# Helper columns added by ``with_event_time`` and ``annotate_gaps``.
T = "_t"
T_SEC = "_t_sec"
MALFORMED = "_malformed"
K_ACCOUNT, K_MERCHANT, K_AMOUNT = "_k_account", "_k_merchant", "_k_amount"
KEY_COLS = [K_ACCOUNT, K_MERCHANT, K_AMOUNT]
IN_GROUP = "_in_group"
BUCKET = "_bucket"
GAP = "multiSwipeDiffSeconds"
COUNT = "merchantRecurrenceCount"
FATE = "_fate"

KEPT, MALFORMED_TIME, REVERSAL_REASON, MULTI_SWIPE = "kept", "malformed_time", "reversal", "multi_swipe"


def with_event_time(df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Add the parsed event time ``_t``, its epoch seconds and the ``_malformed`` flag."""
    t = parse_event_time(time_col)
    return (
        df.withColumn(T, t)
        .withColumn(T_SEC, epoch_seconds(F.col(T)))
        .withColumn(MALFORMED, event_time_malformed(time_col, F.col(T)))
    )


def with_repeat_key(df: DataFrame, key: tuple[str, str, str] = REPEAT_KEY) -> DataFrame:
    """Add the normalised key columns and ``_in_group`` (all three parts present)."""
    account, merchant, amount = key
    out = (
        df.withColumn(K_ACCOUNT, F.col(account))
        .withColumn(K_MERCHANT, blank_to_null(merchant))
        .withColumn(K_AMOUNT, F.col(amount))
    )
    return out.withColumn(IN_GROUP, F.col(K_ACCOUNT).isNotNull() & F.col(K_MERCHANT).isNotNull() & F.col(K_AMOUNT).isNotNull())


def busy_keys(keyed: DataFrame, busy_records: int) -> list[int]:
    """Hashes of the keys with about ``busy_records`` records or more, at most a thousand.

    One pass over the key columns without a shuffle of records. The counts are
    estimates, which is enough: splitting a key or not never changes a gap.
    """
    hashes = keyed.where(F.col(IN_GROUP)).select(F.xxhash64(*KEY_COLS).alias("_key"))
    top = hashes.agg(F.expr(f"approx_top_k(_key, {_MOST_BUSY_KEYS}, {10 * _MOST_BUSY_KEYS})").alias("top")).first()["top"]
    return [r["item"] for r in top or [] if r["count"] >= busy_records]


def annotate_gaps(
    df: DataFrame,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    busy_records: int = BUSY_RECORDS,
    key: tuple[str, str, str] = REPEAT_KEY,
    time_col: str = EVENT_TIME,
    with_count: bool = False,
) -> DataFrame:
    """Add ``multiSwipeDiffSeconds`` (and optionally ``merchantRecurrenceCount``) to raw records.

    Malformed event times are kept and marked ``_malformed``; they take no part
    in any gap or count, and their own gap is null. Callers that leave them out
    should filter them first, which keeps them out of the shuffle. Keys with
    ``busy_records`` or more are split by time; the bucket of all others is null.
    """
    if T not in df.columns:
        df = with_event_time(df, time_col)
    df = with_repeat_key(df, key)
    busy = busy_keys(df, busy_records)
    bucket = F.coalesce(F.floor(F.col(T_SEC) / F.lit(bucket_seconds)).cast("bigint"), F.lit(_NULL_TIME_BUCKET))
    # Records without a whole key have no gap, so they may go anywhere.
    bucket = F.when(~F.col(IN_GROUP), F.xxhash64(TXN_ID)).when(F.xxhash64(*KEY_COLS).isin(busy), bucket)
    df = df.withColumn(BUCKET, bucket)

    part = [*KEY_COLS, BUCKET]
    w_in = Window.partitionBy(*part).orderBy(F.col(T_SEC).asc_nulls_last(), F.col(TXN_ID).asc_nulls_last())
    staged = df.withColumn("_prev_in_bucket", F.lag(T_SEC).over(w_in))

    if with_count:
        staged = staged.withColumn("_n_here", F.count(F.when(~F.col(MALFORMED), 1)).over(Window.partitionBy(*part)))
    if busy:
        joined = staged.join(_bucket_summary(staged), on=part, how="left")
    else:
        joined = staged.withColumns({c: F.lit(None).cast("bigint") for c in ("_prev_bucket_last", "_key_count")})
    t_sec = F.col(T_SEC)
    gap = (
        F.when(F.col(MALFORMED), F.lit(None).cast("bigint"))
        .when(~F.col(IN_GROUP) | t_sec.isNull(), F.lit(0).cast("bigint"))
        .when(F.col("_prev_in_bucket").isNotNull(), t_sec - F.col("_prev_in_bucket"))
        .otherwise(F.coalesce(t_sec - F.col("_prev_bucket_last"), F.lit(0).cast("bigint")))
    )
    out = joined.withColumn(GAP, gap.cast("bigint"))
    if with_count:
        out = out.withColumn(
            COUNT, F.when(F.col(IN_GROUP) & ~F.col(MALFORMED), F.coalesce("_key_count", "_n_here")).cast("bigint")
        )
    return out.drop("_prev_in_bucket", "_prev_bucket_last", "_key_count", "_n_here")


def _bucket_summary(staged: DataFrame) -> DataFrame:
    """Per bucket of a busy key: the last event time of earlier buckets, and the key's record count.

    Computed on the partitioning of the gap window, so it adds no shuffle of the records.
    """
    split = staged.where(F.col(IN_GROUP) & F.col(BUCKET).isNotNull())
    summary = split.groupBy(*KEY_COLS, BUCKET).agg(
        F.count(F.when(~F.col(MALFORMED), 1)).alias("_n_bucket"),
        F.max(T_SEC).alias("_last_in_bucket"),
    )
    key = Window.partitionBy(*KEY_COLS)
    return summary.select(
        *KEY_COLS,
        BUCKET,
        F.lag("_last_in_bucket").over(key.orderBy(BUCKET)).alias("_prev_bucket_last"),
        F.sum("_n_bucket").over(key).alias("_key_count"),
    )


def annotate_near_gaps(
    df: DataFrame,
    within: int,
    *,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    key: tuple[str, str, str] = REPEAT_KEY,
    time_col: str = EVENT_TIME,
    previous: Column | None = None,
) -> DataFrame:
    """Add ``multiSwipeDiffSeconds`` as far as it is at most ``within`` seconds; longer gaps count as 0.

    ``previous`` is an expression over the record before, added as ``_previous``
    where there is a gap. Malformed event times are marked and have a null gap.
    """
    if T not in df.columns:
        df = with_event_time(df, time_col)
    df = with_repeat_key(df, key)
    t_sec = F.col(T_SEC)
    own, last = (F.floor(t / F.lit(bucket_seconds)) for t in (t_sec, t_sec + F.lit(within)))
    # Records without a time or a whole key have no gap, so they may go anywhere.
    buckets = F.when(F.col(IN_GROUP) & t_sec.isNotNull(), F.sequence(own, last)).otherwise(F.array(F.xxhash64(TXN_ID)))
    dealt = df.select("*", F.posexplode(buckets).alias("_nth_bucket", BUCKET))

    w = Window.partitionBy(*KEY_COLS, BUCKET).orderBy(t_sec.asc_nulls_last(), F.col(TXN_ID).asc_nulls_last())
    since = t_sec - F.lag(T_SEC).over(w)
    near = F.when(F.col(IN_GROUP) & since.between(1, within), since)
    out = dealt.withColumn(GAP, F.when(~F.col(MALFORMED), F.coalesce(near, F.lit(0))).cast("bigint"))
    if previous is not None:
        out = out.withColumn("_previous", F.lag(previous).over(w))
        out = out.withColumn("_previous", F.when(F.col(GAP) > 0, F.col("_previous")))
    return out.where("_nth_bucket = 0").drop("_nth_bucket")


def fate(gap: Column | None = None, type_col: str = "transactionType", limit: int = MULTI_SWIPE_SECONDS) -> Column:
    """What the cleaning does with a gap-annotated record: kept, or the removal reason."""
    gap = F.col(GAP) if gap is None else gap
    return (
        F.when(F.col(MALFORMED), F.lit(MALFORMED_TIME))
        .when(F.col(type_col).eqNullSafe(F.lit(REVERSAL)), F.lit(REVERSAL_REASON))
        .when((gap == 0) | (gap > limit), F.lit(KEPT))
        .otherwise(F.lit(MULTI_SWIPE))
    )


def annotate_fate(df: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Raw records with ``_fate`` (kept / malformed_time / reversal / multi_swipe) and the gap that decides it."""
    return annotate_near_gaps(df, MULTI_SWIPE_SECONDS, bucket_seconds=bucket_seconds).withColumn(FATE, fate())


def well_formed(df: DataFrame, time_col: str = EVENT_TIME) -> DataFrame:
    """Raw records with the parsed event time, leaving out malformed event times."""
    return with_event_time(df, time_col).where(~F.col(MALFORMED))


def swipe_gap_seconds(
    raw: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, busy_records: int = BUSY_RECORDS
) -> DataFrame:
    """``txnId, multiSwipeDiffSeconds`` for every record with a well-formed or missing event time."""
    return annotate_gaps(well_formed(raw), bucket_seconds=bucket_seconds, busy_records=busy_records).select(TXN_ID, GAP)


def annotate_recurrence(
    raw: DataFrame, *, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, busy_records: int = BUSY_RECORDS
) -> DataFrame:
    """Recurrence count, multi-swipe gap and recurrence gap (gap when the count is above 1) per record."""
    out = annotate_gaps(well_formed(raw), bucket_seconds=bucket_seconds, busy_records=busy_records, with_count=True)
    return out.select(
        TXN_ID,
        COUNT,
        GAP,
        F.when(F.col(COUNT) > 1, F.col(GAP)).cast("bigint").alias("merchantRecurrenceDiffSeconds"),
    )


def recurrence_counts(raw: DataFrame, key: tuple[str, str, str] = REPEAT_KEY) -> DataFrame:
    """Records per complete repeat key over all time, reversals and repeated records included.

    A plain grouped count: partial aggregation before the shuffle absorbs a hot key.
    """
    keyed = with_repeat_key(raw, key).where(F.col(IN_GROUP))
    return keyed.groupBy(
        F.col(K_ACCOUNT).alias(key[0]), F.col(K_MERCHANT).alias(key[1]), F.col(K_AMOUNT).alias(key[2])
    ).agg(F.count(F.lit(1)).alias(COUNT))


def near_repeats(
    raw: DataFrame, *, max_seconds: int = NEAR_REPEAT_SECONDS, bucket_seconds: int = 4 * NEAR_REPEAT_SECONDS
) -> DataFrame:
    """Records repeating an earlier record of the same key less than ``max_seconds`` later."""
    out = annotate_near_gaps(well_formed(raw), max_seconds, bucket_seconds=bucket_seconds)
    return out.where((F.col(GAP) > 0) & (F.col(GAP) < max_seconds)).select(
        TXN_ID,
        *REPEAT_KEY,
        F.col(T).alias(EVENT_TIME),
        "transactionType",
        GAP,
    )


def multi_swipe_chains(
    raw: DataFrame,
    *,
    limit: int = MULTI_SWIPE_SECONDS,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    busy_records: int = BUSY_RECORDS,
) -> DataFrame:
    """Chains of close repeats that the cleaning collapses to their first record.

    In key order a chain starts at a timed record with gap 0 or above ``limit``
    and takes each following record with gap 1 to ``limit``. Chains are found
    with the same key-and-bucket split as the gaps: inside a bucket a running
    ``last`` finds the current start; followers at the head of a bucket take
    the last start of earlier buckets from the bucket summary.
    """
    if bucket_seconds < limit:
        raise ValueError("bucket_seconds must be at least the multi-swipe limit")
    g = annotate_gaps(well_formed(raw), bucket_seconds=bucket_seconds, busy_records=busy_records).where(F.col(IN_GROUP) & F.col(T_SEC).isNotNull())
    gap = F.col(GAP)
    is_start = (gap == 0) | (gap > limit)
    start = F.when(is_start, F.struct(F.col(T_SEC).alias("s_sec"), F.col(TXN_ID).alias("s_id")))
    part = [*KEY_COLS, BUCKET]
    w_run = (
        Window.partitionBy(*part)
        .orderBy(F.col(T_SEC).asc(), F.col(TXN_ID).asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    g = g.withColumn("_start_in_bucket", F.last(start, ignorenulls=True).over(w_run)).withColumn("_is_start", is_start)

    summary = g.where(F.col(BUCKET).isNotNull()).groupBy(*part).agg(F.max_by(start, F.when(is_start, F.struct(T_SEC, TXN_ID))).alias("_last_start"))
    w_carry = Window.partitionBy(*KEY_COLS).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry_start", F.last("_last_start", ignorenulls=True).over(w_carry)).select(
        *part, "_carry_start"
    )
    followers = (
        g.where(~F.col("_is_start"))
        .join(summary, on=part, how="left")
        .withColumn("_chain", F.coalesce("_start_in_bucket", "_carry_start"))
    )
    chains = followers.groupBy(*KEY_COLS, F.col("_chain")).agg(
        F.count(F.lit(1)).alias("_n_followers"), F.max(T_SEC).alias("_last_sec"), F.max(T).alias("_last_t")
    )
    return chains.select(
        F.col(K_ACCOUNT).alias("accountNumber"),
        F.col(K_MERCHANT).alias("merchantName"),
        F.col(K_AMOUNT).alias("transactionAmount"),
        F.col("_chain.s_id").alias("first_txn_id"),
        F.timestamp_add("SECOND", F.col("_chain.s_sec"), epoch_ntz()).alias("first_time"),
        (F.col("_n_followers") + 1).cast("bigint").alias("n_rows"),
        F.col("_last_t").alias("last_time"),
        (F.col("_last_sec") - F.col("_chain.s_sec")).cast("bigint").alias("span_seconds"),
    )


def sorted_transactions(raw: DataFrame, key: tuple[str, str, str] = REPEAT_KEY) -> DataFrame:
    """``position, txnId`` of every record in key, event-time and txnId order (nulls last).

    A malformed event time sorts as null; blank merchant names sort as null.
    """
    from cardsieve.operators.ordering import with_positions

    g = with_repeat_key(with_event_time(raw), key).select(*KEY_COLS, T, TXN_ID)
    order = [F.col(c).asc_nulls_last() for c in (*KEY_COLS, T, TXN_ID)]
    return with_positions(g, order).select("position", TXN_ID)
