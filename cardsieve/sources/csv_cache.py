"""CSV caches of transaction records: writing, reading back typed, and scanning raw CSV lines.

A CSV cache has a header and no index column; nulls are empty fields, text
with a comma, quote or line break is quoted with ``"`` and inner quotes are
doubled. Blanks around values are kept on write and read. Reading back types
the columns the way a pandas-style reader would: empty text and NA tokens
become null, and the card digit fields and point-of-sale codes become
integers ('012' is 12); dates and times stay text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.functions import na_to_null
from cardsieve.schema import CSV_NA_TOKENS, NA_TOKENS, RAW_COLUMNS, TYPED_FIELDS
from cardsieve.sources.lines import numbered_lines

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])

#: A file with quoted line breaks is read by one task, so files must not grow with the table.
RECORDS_PER_FILE = 250_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header; nulls as empty fields, blanks kept."""
    df.write.options(**_CSV_OPTIONS).option("maxRecordsPerFile", RECORDS_PER_FILE).option("emptyValue", '""').mode("errorifexists").csv(path)


def _typed(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.BooleanType):
        return F.when(text.isin("True", "true", "TRUE"), F.lit(True)).when(text.isin("False", "false", "FALSE"), F.lit(False))
    if isinstance(dtype, T.StringType):
        return text
    return text.try_cast(dtype)


def type_text_columns(df: DataFrame, tokens: list[str]) -> tuple[DataFrame, Column]:
    """Null out NA tokens, cast to the typed raw schema; also return a 'every value fits' flag."""
    exprs, fits = [], F.lit(True)
    for name, dtype in TYPED_FIELDS:
        text = na_to_null(F.col(name), tokens, blank=False)
        value = _typed(text, dtype)
        exprs.append(value.alias(name))
        fits = fits & (text.isNull() | value.isNotNull())
    return df.select(*exprs), fits


def read_csv_cache(spark: SparkSession, path: str, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Read a CSV cache back with the typed raw schema."""
    text = spark.read.options(**_CSV_OPTIONS).option("multiLine", "true").schema(_TEXT_SCHEMA).csv(path)
    typed, _ = type_text_columns(text, tokens)
    return typed


@dataclass
class CsvScan:
    records: DataFrame
    quarantine: DataFrame


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside quoted text not counted."""
    unquoted = F.regexp_replace(line, r'"(?:[^"]|"")*"', "")
    return F.size(F.split(unquoted, ",", -1))


def scan_csv_lines(spark: SparkSession, root: str, tokens: list[str] = CSV_NA_TOKENS) -> CsvScan:
    """Typed records of every CSV file below ``root`` (line 1 is the header) and the quarantine.

    A data line whose field count is not 30, with an unclosed quote, or with a value that does not
    fit its column's type, goes to the quarantine with file, line and text.
    """
    lines = numbered_lines(spark, root).where(F.col("line_no") > 1)
    parsed = lines.select(
        "file_name",
        "line_no",
        "line",
        ((field_count(F.col("line")) == len(RAW_COLUMNS)) & (F.regexp_count("line", F.lit('"')) % 2 == 0)).alias("_count_ok"),
        F.from_csv(F.col("line"), _TEXT_SCHEMA.simpleString(), {"quote": '"', "escape": '"', "nullValue": ""}).alias("_r"),
    ).select("file_name", "line_no", "line", "_count_ok", "_r.*")
    exprs, fits = [], F.lit(True)
    for name, dtype in TYPED_FIELDS:
        text = na_to_null(F.col(name), tokens, blank=False)
        value = _typed(text, dtype)
        exprs.append(value.alias(name))
        fits = fits & (text.isNull() | value.isNotNull())
    checked = parsed.select("file_name", "line_no", "line", (F.col("_count_ok") & fits).alias("_ok"), *exprs)
    records = checked.where(F.col("_ok")).select(*RAW_COLUMNS)
    quarantine = checked.where(~F.col("_ok")).select("file_name", "line_no", F.col("line").alias("text"))
    return CsvScan(records, quarantine)
