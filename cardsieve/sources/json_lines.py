"""JSON-lines card records with a declared schema and a quarantine of lines that do not fit.

Each line is parsed once into a VARIANT (``try_parse_json``), and every
declared field is checked against the JSON type it arrived as:

* ``txnId``, ``accountNumber``, ``customerId``: a JSON integer or a digit string;
* the four money fields: a JSON number or numeric text;
* text fields: a JSON string, kept exactly (NA tokens included);
* flags: a JSON boolean.

A missing field or JSON ``null`` is null; unknown fields are ignored; escaped
and raw non-ASCII text read alike. A line blank after trimming is skipped. A
line that is not one JSON object, or has a field that does not fit, goes to
the quarantine with its file, line number and text. All checks are built-in
expressions, so parsing stays in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.schema import RAW_FIELDS
from cardsieve.sources.lines import numbered_lines

ID_FIELDS = {"txnId", "accountNumber", "customerId"}
MONEY_FIELDS = {"creditLimit", "availableMoney", "transactionAmount", "currentBalance"}
_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC_TEXT = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"


@dataclass
class ScanResult:
    records: DataFrame
    quarantine: DataFrame
    checked: DataFrame  # every non-blank line with ``_ok``, ``line`` and the parsed fields


def _fits(name: str, dtype: T.DataType) -> Column:
    """Whether a declared field, read into column ``name`` from the variant ``_v``, arrived as a type that fits."""
    kind = F.col(f"_kind.{name}")
    as_text = F.expr(f"try_variant_get(_v, '$.{name}', 'string')")
    if name in ID_FIELDS:
        fits = kind.isin(*_INT_TYPES) | ((kind == "STRING") & as_text.rlike(r"\A[0-9]+\z") & F.col(name).isNotNull())
    elif isinstance(dtype, T.DoubleType):
        fits = kind.isin("DOUBLE", "FLOAT", *_INT_TYPES) | kind.startswith("DECIMAL")
        if name in MONEY_FIELDS:
            fits |= (kind == "STRING") & as_text.rlike(_NUMERIC_TEXT)
    else:
        fits = kind == ("BOOLEAN" if isinstance(dtype, T.BooleanType) else "STRING")
    return F.coalesce((kind == "VOID") | fits, F.lit(True))  # a field that is missing has no type


def parse_records(lines: DataFrame, keep: list[str]) -> ScanResult:
    """Parse a ``line`` column (with context columns ``keep``) into typed records and a quarantine.

    The parsed line and its fields are yielded from arrays of one element. A filter on accepted lines stays above
    these; moved below them, it would parse a line anew for every field that it looks at.
    """
    present = lines.where(F.trim(F.col("line")) != F.lit(""))
    parsed = present.select(*keep, "line", F.explode(F.array(F.expr("try_parse_json(line)"))).alias("_v"))
    values = [F.expr(f"try_variant_get(_v, '$.{n}', '{t.simpleString()}')").alias(n) for n, t in RAW_FIELDS]
    kinds = [F.expr(f"schema_of_variant(variant_get(_v, '$.{n}'))").alias(n) for n, _ in RAW_FIELDS]
    read = parsed.select(*keep, "line", "_v", F.inline(F.array(F.struct(*values, F.struct(*kinds).alias("_kind")))))
    # The parser ignores what follows a value; a line with such a rest fails inside one of these two frames.
    whole = F.expr("json_array_length(concat('[', line, ']')) is not null and json_object_keys(concat('{\"v\":', line, '}')) is not null")
    is_object = F.expr("schema_of_variant(_v)").startswith("OBJECT") & whole
    fits = reduce(Column.__and__, [_fits(n, t) for n, t in RAW_FIELDS])
    ok = F.coalesce(is_object & fits, F.lit(False))
    checked = read.select(*keep, "line", ok.alias("_ok"), *[n for n, _ in RAW_FIELDS])
    return ScanResult(*split_checked(checked, keep), checked)


def split_checked(checked: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """Accepted records and quarantined lines of a checked-lines table."""
    records = checked.where(F.col("_ok")).select(*keep, *[n for n, _ in RAW_FIELDS])
    quarantine = checked.where(~F.col("_ok")).select(*keep, F.col("line").alias("text"))
    return records, quarantine


def scan_json_lines(spark: SparkSession, root: str) -> ScanResult:
    """Records and quarantine of every JSON-lines file below ``root``; keyed by ``file_name, line_no``."""
    return parse_records(numbered_lines(spark, root), ["file_name", "line_no"])
