"""Cleaning of raw card records: drop malformed times, reversals and multi-swipes.

A record is kept when its event time is well formed (or missing), its type is
not exactly ``REVERSAL`` (null and blank types stay) and its gap is 0 or above
180 seconds. Gaps are computed on all records before anything is removed, so a
purchase shortly after its reversal goes, and a chain of close repeats
collapses to its first record however long it lasts.

Every report here is one aggregation over the same records with their fate
(``recurrence.annotate_fate``): one shuffle for the gaps, then partial
aggregation for the reports. Only the rejects, which show gaps of any length,
need more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators import recurrence as rec
from cardsieve.schema import EVENT_TIME, RAW_COLUMNS, TXN_ID


def _restore_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(rec.T).alias(EVENT_TIME) if c == EVENT_TIME else F.col(c) for c in columns])


def clean_transactions(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Kept records with every input column; ``transactionDateTime`` holds the parsed time."""
    columns = list(raw.columns)
    return cleaned_from_annotated(rec.annotate_fate(rec.well_formed(raw), bucket_seconds=bucket_seconds), columns)


def split_clean(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """All raw records with their fate; malformed records included."""
    return rec.annotate_fate(raw, bucket_seconds=bucket_seconds)


def cleaned_from_annotated(annotated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    columns = columns or RAW_COLUMNS
    return _restore_columns(annotated.where(F.col(rec.FATE) == rec.KEPT), columns)


def cleaning_rejects(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Every removed record with its reason and gap, the event time as raw text."""
    return rejects_from_annotated(rec.annotate_gaps(raw, bucket_seconds=bucket_seconds).withColumn(rec.FATE, rec.fate()))


def rejects_from_annotated(annotated: DataFrame) -> DataFrame:
    return annotated.where(F.col(rec.FATE) != rec.KEPT).select(
        TXN_ID,
        F.col(rec.FATE).alias("reason"),
        F.col(rec.GAP),
        F.col(EVENT_TIME),
    )


def quarantined_times(annotated: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Records whose event time is malformed, all columns with the raw text."""
    return annotated.where(F.col(rec.FATE) == rec.MALFORMED_TIME).select(*(columns or RAW_COLUMNS))


def _fate_counts() -> list:
    fate = F.col(rec.FATE)
    return [
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(fate == rec.MALFORMED_TIME).alias("malformed_rows"),
        F.count_if(fate == rec.REVERSAL_REASON).alias("reversal_rows"),
        F.count_if(fate == rec.MULTI_SWIPE).alias("multi_swipe_rows"),
        F.count_if(fate == rec.KEPT).alias("kept_rows"),
    ]


def clean_shape_report(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """One row: raw and cleaned row and column counts, and rows removed per reason."""
    return shape_report(split_clean(raw, bucket_seconds=bucket_seconds), len(raw.columns))


def shape_report(annotated: DataFrame, n_cols: int) -> DataFrame:
    a = annotated.agg(*_fate_counts())
    return a.select(
        F.col("input_rows"),
        F.lit(n_cols).cast("int").alias("input_columns"),
        "malformed_rows",
        "reversal_rows",
        "multi_swipe_rows",
        F.col("kept_rows").alias("output_rows"),
        F.lit(n_cols).cast("int").alias("output_columns"),
    )


def cleaning_by(annotated: DataFrame, group: str | object, name: str) -> DataFrame:
    return annotated.groupBy(F.col(group).alias(name) if isinstance(group, str) else group.alias(name)).agg(
        *_fate_counts()
    )


def cleaning_by_account(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per account: input, malformed, reversal, multi-swipe and kept record counts."""
    return cleaning_by(split_clean(raw, bucket_seconds=bucket_seconds), "accountNumber", "accountNumber")


def cleaning_by_merchant(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per merchant name as stored (null and blank together as null): the same counts."""
    return cleaning_by(split_clean(raw, bucket_seconds=bucket_seconds), F.col(rec.K_MERCHANT), "merchantName")


def daily_cleaning_summary(raw: DataFrame, *, bucket_seconds: int = rec.DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per calendar day of the event time (null or malformed time as a null day): counts and kept amount."""
    a = split_clean(raw, bucket_seconds=bucket_seconds)
    kept_amount = F.coalesce(
        F.sum(F.when(F.col(rec.FATE) == rec.KEPT, F.col("transactionAmount"))), F.lit(0.0)
    ).alias("kept_amount")
    return a.groupBy(F.to_date(F.col(rec.T)).alias("day")).agg(*_fate_counts(), kept_amount)
