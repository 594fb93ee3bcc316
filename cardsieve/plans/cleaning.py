"""Cleaning jobs over a folder holding the raw ``card_txns`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardsieve.operators import cleaning, recurrence, reversals, spend
from cardsieve.operators.ordering import preview_by
from cardsieve.plans.tables import card_txns
from cardsieve.session import new_run_dir
from cardsieve.sources.stage import current_version_path, read_stage_table, write_stage_table


def cleaned_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records without malformed times, reversals and multi-swipes; the event time parsed."""
    return cleaning.clean_transactions(card_txns(spark, data_dir))


def swipe_gap_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.swipe_gap_seconds(card_txns(spark, data_dir))


def recurrence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.recurrence_counts(card_txns(spark, data_dir))


def annotated_recurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.annotate_recurrence(card_txns(spark, data_dir))


def near_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.near_repeats(card_txns(spark, data_dir))


def cleaning_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_rejects(card_txns(spark, data_dir))


def clean_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_shape_report(card_txns(spark, data_dir))


def sorted_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.sorted_transactions(card_txns(spark, data_dir))


def multi_swipe_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    return recurrence.multi_swipe_chains(card_txns(spark, data_dir))


def matched_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reversal with the charge it cancels, which the cleaned table still holds."""
    return reversals.match_reversals(card_txns(spark, data_dir))


def net_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account and month, what was charged and what is left without reversed and repeated charges."""
    return spend.net_spend(card_txns(spark, data_dir))


def cleaning_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_by_account(card_txns(spark, data_dir))


def cleaning_by_merchant(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.cleaning_by_merchant(card_txns(spark, data_dir))


def daily_cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.daily_cleaning_summary(card_txns(spark, data_dir))


def run_cleaning(raw: DataFrame, out_dir: str) -> None:
    """The cleaning job: write every record by its fate, then the report of row and column counts.

    The records are written once. ``cleaned_table`` and ``quarantine_table``
    read their own folders of that table; the report is written last, so it
    marks a finished run.
    """
    columns = list(raw.columns)
    records = cleaning.split_clean(raw).select(*columns, recurrence.T, recurrence.FATE)
    write_stage_table(records, f"{out_dir}/records", partition_by=[recurrence.FATE])
    report = cleaning.shape_report(written_records(raw, out_dir), len(columns))
    write_stage_table(report, f"{out_dir}/report")


def written_records(raw: DataFrame, out_dir: str) -> DataFrame:
    """What ``run_cleaning`` wrote for ``raw``: all records, with the parsed event time and the fate."""
    schema = StructType([*raw.schema.fields]).add(recurrence.T, "timestamp_ntz").add(recurrence.FATE, "string")
    path = current_version_path(raw.sparkSession, f"{out_dir}/records")
    return raw.sparkSession.read.schema(schema).parquet(path)


def cleaned_table(raw: DataFrame, out_dir: str) -> DataFrame:
    """The cleaned table that ``run_cleaning`` wrote for ``raw``."""
    return cleaning.cleaned_from_annotated(written_records(raw, out_dir), list(raw.columns))


def quarantine_table(raw: DataFrame, out_dir: str) -> DataFrame:
    """The records with a malformed event time that ``run_cleaning`` set aside, with the raw text."""
    return cleaning.quarantined_times(written_records(raw, out_dir), list(raw.columns))


def stored_cleaned_transactions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the cleaning job into ``out_dir``, by default a fresh shared folder; returns the cleaned table."""
    raw, out_dir = card_txns(spark, data_dir), out_dir or new_run_dir(spark, "cleaning")
    run_cleaning(raw, out_dir)
    return cleaned_table(raw, out_dir)


def preview_cleaned(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The cleaned records with the k smallest txnIds (arrival order), copies included, with position."""
    cleaned = cleaned_transactions(spark, data_dir)
    return preview_by(cleaned, "txnId", k).withColumn("position", F.col("position").cast("int"))


def stage_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table as a stage table (replacing any earlier version) and read it back."""
    path = f"{new_run_dir(spark, 'stage')}/cleaned"
    write_stage_table(cleaned_transactions(spark, data_dir), path)
    return read_stage_table(spark, path)
