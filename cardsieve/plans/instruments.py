"""Instrument screens and data-quality jobs over a folder holding ``card_txns``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import instruments, quality
from cardsieve.operators.cleaning import clean_transactions
from cardsieve.plans.cleaning import stored_cleaned_transactions
from cardsieve.plans.tables import card_txns


def instrument_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return instruments.instrument_ids(clean_transactions(card_txns(spark, data_dir)))


def screen_shared_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per instrument on the cleaned table written by the cleaning job (left unchanged)."""
    return instruments.accounts_per_instrument(stored_cleaned_transactions(spark, data_dir))


def approx_accounts_per_instrument(spark: SparkSession, data_dir: str) -> DataFrame:
    return instruments.approx_accounts_per_instrument(clean_transactions(card_txns(spark, data_dir)))


def shared_instrument_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return instruments.shared_instrument_accounts(clean_transactions(card_txns(spark, data_dir)))


def shared_card_account_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return instruments.shared_card_account_clusters(clean_transactions(card_txns(spark, data_dir)))


def quarantine_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.malformed_values(card_txns(spark, data_dir))
