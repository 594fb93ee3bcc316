"""Merchant jobs over a folder with ``card_txns`` and ``network_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import merchants
from cardsieve.plans.tables import read_table


def merchant_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One standard name for every merchant name in both tables; copies of a record count once."""
    card, network = (
        read_table(spark, data_dir, name).select("txnId", "merchantName").distinct() for name in ("card_txns", "network_txns")
    )
    return merchants.merchant_directory(card.unionByName(network))
