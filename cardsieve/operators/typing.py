"""Typing of cleaned records for feature work.

Missing text (empty, blank or an NA token) becomes null; card digit fields and
the two point-of-sale codes become integers ('012' is 12); the open and
address-change dates parse as ``yyyy-MM-dd`` and the card expiry as ``M/yyyy``
or ``MM/yyyy`` (first day of the month). Unparseable text gives null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.functions import digits_to_int, na_to_null, parse_expiry_month, parse_iso_date
from cardsieve.schema import INTEGER_TEXT_COLUMNS, NA_TOKENS

ISO_DATE_COLUMNS = ["accountOpenDate", "dateOfLastAddressChange"]
EXPIRY_COLUMN = "currentExpDate"
DATE_COLUMNS = [*ISO_DATE_COLUMNS, EXPIRY_COLUMN]


def normalise_missing_text(df: DataFrame, tokens: list[str] = NA_TOKENS) -> DataFrame:
    """Every string column: blank text and NA tokens become null."""
    exprs = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.StringType):
            exprs.append(na_to_null(F.col(f.name), tokens).alias(f.name))
        else:
            exprs.append(F.col(f.name))
    return df.select(*exprs)


def type_cleaned(df: DataFrame) -> DataFrame:
    """Cleaned records typed for feature work (see module docstring)."""
    df = normalise_missing_text(df)
    exprs = []
    for name in df.columns:
        c = F.col(name)
        if name in INTEGER_TEXT_COLUMNS and isinstance(df.schema[name].dataType, T.StringType):
            exprs.append(digits_to_int(c).alias(name))
        elif name in ISO_DATE_COLUMNS:
            exprs.append(parse_iso_date(c).alias(name) if _is_text(df, name) else c)
        elif name == EXPIRY_COLUMN:
            exprs.append(parse_expiry_month(c).alias(name) if _is_text(df, name) else c)
        else:
            exprs.append(c)
    return df.select(*exprs)


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, T.StringType)


def parse_card_dates(cleaned: DataFrame) -> DataFrame:
    """``txnId`` and the three parsed card and account dates."""
    return cleaned.select(
        "txnId",
        *[parse_iso_date(na_to_null(F.col(c), [])).alias(c) for c in ISO_DATE_COLUMNS],
        parse_expiry_month(na_to_null(F.col(EXPIRY_COLUMN), [])).alias(EXPIRY_COLUMN),
    )


def _as_int(df_type: T.DataType, name: str):
    c = F.col(name)
    return digits_to_int(na_to_null(c, [])) if isinstance(df_type, T.StringType) else c.cast("int")


def cvv_match(df: DataFrame, entered: str = "enteredCVV", card: str = "cardCVV"):
    """True when both CVVs are present and equal as integers ('012' equals '12'); never null."""
    e = _as_int(df.schema[entered].dataType, entered)
    c = _as_int(df.schema[card].dataType, card)
    return F.coalesce(e == c, F.lit(False))
