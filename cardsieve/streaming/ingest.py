"""Continuous, exactly-once load of JSON-lines feed files landing in a folder.

The file source remembers every file it has taken (by path) in the query's
checkpoint, so a file is read once even if it is touched again. A file is
always read whole within one micro-batch, so line numbers are computed per
micro-batch exactly as for a batch scan. Each micro-batch writes its records
and quarantine under its own batch id, replacing any partial output of an
earlier attempt, which makes replays after a restart idempotent. A micro-batch
takes the files that wait, up to a volume rather than a number of files: many
small files cost no more than a few large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardsieve.session import stored
from cardsieve.sources import fs
from cardsieve.sources.json_lines import parse_records, split_checked
from cardsieve.sources.lines import line_text, number_lines


def start_feed_stream(
    spark: SparkSession,
    feed_root: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    bytes_per_batch: int = 1 << 30,
    available_now: bool = True,
) -> StreamingQuery:
    lines = (
        spark.readStream.format("text")
        .option("maxBytesPerTrigger", bytes_per_batch)
        .option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .option("maxFileAge", "36500d")  # a file is loaded however old it is when it lands
        .load(feed_root)
        .select(
            line_text().alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
        )
    )

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch_id = f"{fs.stream_id(spark, checkpoint_dir)}-{epoch_id}"
        marker = f"{out_dir}/_done/{batch_id}"
        if fs.exists(spark, marker):
            return
        keys = ["file_name", "line_no"]
        checked = stored(parse_records(number_lines(spark, batch, feed_root), keys).checked, "checked-lines")
        records, quarantine = split_checked(checked, keys)
        records.write.mode("overwrite").parquet(f"{out_dir}/records/batch={batch_id}")
        quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch_id}")
        fs.create_marker(spark, marker)

    writer = lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def loaded_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records of every completed micro-batch."""
    done = set(fs.list_names(spark, f"{out_dir}/_done"))
    df = spark.read.parquet(f"{out_dir}/records")
    return df.where(F.col("batch").cast("string").isin(sorted(done))).drop("batch")
