"""Physical lines of text files with their 1-based line numbers, read splittably.

Spark's text source splits large files into blocks. Each line carries its file
and block start (``_metadata``) and a per-partition increasing id; a window
over ``(file, block)`` numbers lines inside the block, and the line counts of
earlier blocks of the same file (a small per-block table, carried forward by
a window per file) give the block's starting line. Only the lines move once;
no file has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsieve.sources import fs


def relative_name(spark: SparkSession, root: str, col: str = "_path"):
    """Path of a file relative to ``root``, from its URI-encoded qualified path."""
    prefix = fs.qualify(spark, root) + "/"
    plain = F.url_decode(F.replace(F.col(col), F.lit("+"), F.lit("%2B")))
    return F.substr(plain, F.lit(len(prefix) + 1))


def line_text(value: str = "value"):
    """A line without the carriage return of a CR LF line break; others are part of the text."""
    return F.regexp_replace(value, r"\r\z", "")


def numbered_lines(spark: SparkSession, root: str, *, glob: str | None = None) -> DataFrame:
    """``file_name, line_no, line`` for every line of every file below ``root`` (recursively).

    ``file_name`` is relative to ``root``; ``line`` has no line break.
    """
    reader = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    raw = reader.text(root).select(
        line_text().alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )
    return number_lines(spark, raw, root)


def number_lines(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Line numbers for ``line, _path, _block`` rows in file-scan order (see module docstring)."""
    raw = raw.withColumn("_seq", F.monotonically_increasing_id())
    w = Window.partitionBy("_path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_in_block", F.row_number().over(w))
    blocks = numbered.groupBy("_path", "_block").agg(F.max("_in_block").alias("_n"))
    w_file = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(w_file), F.lit(0))).drop("_n")
    out = numbered.join(blocks, ["_path", "_block"])
    return out.select(
        relative_name(spark, root).alias("file_name"),
        (F.col("_before") + F.col("_in_block")).cast("bigint").alias("line_no"),
        "line",
    )
