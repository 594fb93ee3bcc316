"""Loading the JSON-lines card feed into the raw transaction table through a write-once CSV cache.

Steps, each committed atomically as a stage table below ``out_dir``:

1. ``checked_lines`` and ``quarantine``: every line parsed once, and the
   lines that are not valid records;
2. ``csv_cache``: accepted records as CSV, written only when no cache exists;
3. ``raw``: the raw table, always read from the cache.

A run resumes at the first step without a commit; a step stopped half way
left only an uncommitted version folder, which readers never see. Once the
cache exists nothing reads the feed again, even if its files change.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.schema import RAW_COLUMNS
from cardsieve.sources import csv_cache
from cardsieve.sources.json_lines import scan_json_lines, split_checked
from cardsieve.sources.stage import current_version_path, has_stage_table, read_stage_table, write_stage_table


@dataclass
class IngestOutputs:
    quarantine: str
    cache: str
    raw: str
    report: str


def outputs_of(out_dir: str) -> IngestOutputs:
    return IngestOutputs(f"{out_dir}/quarantine", f"{out_dir}/csv_cache", f"{out_dir}/raw", f"{out_dir}/shape")


def ingest_feed(spark: SparkSession, feed_root: str, out_dir: str) -> DataFrame:
    """Run (or resume) the load of the feed below ``feed_root``; returns the raw table."""
    out = outputs_of(out_dir)
    if not has_stage_table(spark, out.cache):
        checked_path = f"{out_dir}/checked_lines"
        if not has_stage_table(spark, checked_path):
            # The lines are parsed once; records and quarantine are both read from this table.
            write_stage_table(scan_json_lines(spark, feed_root).checked, checked_path)
        records, quarantine = split_checked(read_stage_table(spark, checked_path), ["file_name", "line_no"])
        if not has_stage_table(spark, out.quarantine):
            write_stage_table(quarantine, out.quarantine)
        write_stage_table(records.select(*RAW_COLUMNS), out.cache, writer_fn=csv_cache.write_csv)
    if not has_stage_table(spark, out.raw):
        cached = csv_cache.read_csv_cache(spark, current_version_path(spark, out.cache))
        write_stage_table(cached, out.raw)
    if not has_stage_table(spark, out.report):
        raw = read_stage_table(spark, out.raw)
        shape = raw.agg(F.count(F.lit(1)).alias("n_rows")).select(
            "n_rows", F.lit(len(raw.columns)).cast("int").alias("n_columns")
        )
        write_stage_table(shape, out.report)
    return read_stage_table(spark, out.raw)


def csv_round_trip(raw: DataFrame, folder: str) -> DataFrame:
    """Write ``raw`` as a CSV cache in ``folder`` and read it back typed."""
    csv_cache.write_csv(raw.select(*RAW_COLUMNS), folder)
    return csv_cache.read_csv_cache(raw.sparkSession, folder)


def csv_round_trip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw ``card_txns`` table of ``data_dir`` as a CSV cache and read it back typed."""
    from cardsieve.plans.tables import card_txns
    from cardsieve.session import new_run_dir

    return csv_round_trip(card_txns(spark, data_dir), f"{new_run_dir(spark, 'csv-round-trip')}/cache")
