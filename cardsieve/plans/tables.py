"""Reading the stored input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir`` (``<data_dir>/<name>.parquet``)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw card authorisation records, one row per delivered record."""
    return read_table(spark, data_dir, "card_txns")
