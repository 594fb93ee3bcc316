"""Screens over ``network_txns``, whose merchants have an id of their own.

Records equal in ``txnId`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.functions import instrument_id, is_blank, parse_event_time
from cardsieve.operators import recurrence as rec
from cardsieve.plans.tables import read_table
from cardsieve.schema import EVENT_TIME, MULTI_SWIPE_SECONDS


def network_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_txns").dropDuplicates(["txnId"])


def instrument_velocity(
    spark: SparkSession, data_dir: str, burst_records: int = 8, burst_merchants: int = 6
) -> DataFrame:
    """Records and distinct merchants per payment instrument and clock hour; many of both are card testing."""
    t = parse_event_time("transactionDateTime")
    hour = F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    rows = network_txns(spark, data_dir).select(instrument_id().alias("paymentInstrumentId"), hour.alias("hour"), "merchantId")
    counted = (
        rows.where("paymentInstrumentId is not null and hour is not null")
        .groupBy("paymentInstrumentId", "hour")
        .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("merchantId").alias("n_merchants"))
    )
    burst = (F.col("n_records") >= burst_records) & (F.col("n_merchants") >= max(2, burst_merchants))
    return counted.withColumn("is_burst", burst)


def account_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account, how often the merchant's country differs from the acquirer's, among records that have both."""
    merchant, acquirer = F.col("merchantCountryCode"), F.col("acqCountry")
    both = ~is_blank(merchant) & ~is_blank(acquirer) & merchant.isNotNull() & acquirer.isNotNull()
    counted = network_txns(spark, data_dir).groupBy("accountNumber").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(both).alias("n_compared"),
        F.count_if(both & (merchant != acquirer)).alias("n_differing"),
    )
    return counted.withColumn("differing_share", F.try_divide("n_differing", "n_compared"))


def missed_multi_swipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-swipes by merchant id that the cleaning keeps, because the merchant's name is missing or differs.

    Each comes with the record just before it at the same account, merchant id and amount.
    """
    by_name = rec.annotate_fate(rec.well_formed(network_txns(spark, data_dir)))
    judged = by_name.withColumn("_by_name", F.col(rec.FATE)).drop(rec.BUCKET, rec.GAP)
    by_id = rec.annotate_near_gaps(
        judged,
        MULTI_SWIPE_SECONDS,
        key=("accountNumber", "merchantId", "transactionAmount"),
        previous=F.struct("txnId", "merchantName"),
    )
    return by_id.where((F.col("_by_name") == rec.KEPT) & (F.col(rec.GAP) > 0)).select(
        "txnId",
        "accountNumber",
        "merchantId",
        "transactionAmount",
        F.col(rec.T).alias(EVENT_TIME),
        "merchantName",
        F.col(rec.GAP).alias("gap_seconds"),
        F.col("_previous.txnId").alias("previous_txn_id"),
        F.col("_previous.merchantName").alias("previous_name"),
    )
