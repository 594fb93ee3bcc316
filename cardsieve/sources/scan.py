"""Storing what a scan of feed files found: the records, and the lines that are none."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardsieve.sources.csv_cache import CsvScan
from cardsieve.sources.json_lines import ScanResult, split_checked
from cardsieve.sources.stage import read_stage_table, write_stage_table


def store_scan(scan: ScanResult | CsvScan, out_dir: str) -> DataFrame:
    """Write the tables ``quarantine`` and ``records`` below ``out_dir``; returns the stored records.

    The quarantine comes first, so records never stand without the lines left out of them.
    JSON lines are parsed once, into the table ``checked_lines`` that both are read from.
    """
    spark = scan.records.sparkSession
    records, quarantine = scan.records, scan.quarantine
    if isinstance(scan, ScanResult):
        write_stage_table(scan.checked, f"{out_dir}/checked_lines")
        found, rejected = split_checked(read_stage_table(spark, f"{out_dir}/checked_lines"), quarantine.columns[:-1])
        records, quarantine = found.select(*records.columns), rejected
    write_stage_table(quarantine, f"{out_dir}/quarantine")
    write_stage_table(records, f"{out_dir}/records")
    return read_stage_table(spark, f"{out_dir}/records")
