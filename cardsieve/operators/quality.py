"""Values the jobs cannot parse, found up front: one row per record and failing column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.functions import is_blank, parse_event_time, parse_expiry_month, parse_iso_date

# Column -> check that a present, non-blank raw value must pass.
_CHECKS = {
    "transactionDateTime": lambda c: parse_event_time(c).isNotNull(),
    "accountOpenDate": lambda c: parse_iso_date(c).isNotNull(),
    "dateOfLastAddressChange": lambda c: parse_iso_date(c).isNotNull(),
    "currentExpDate": lambda c: parse_expiry_month(c).isNotNull(),
    "cardCVV": lambda c: c.rlike(r"\A\d{3}\z"),
    "enteredCVV": lambda c: c.rlike(r"\A\d{3}\z"),
    "cardLast4Digits": lambda c: c.rlike(r"\A\d{4}\z"),
}


def malformed_values(raw: DataFrame) -> DataFrame:
    """``txnId, column_name, raw_value`` for every present, non-blank value that fails its format."""
    items = []
    for name, check in _CHECKS.items():
        c = F.col(name).cast("string")
        bad = c.isNotNull() & ~is_blank(c) & ~F.coalesce(check(c), F.lit(False))
        items.append(F.when(bad, F.struct(F.lit(name).alias("column_name"), c.alias("raw_value"))))
    found = raw.select("txnId", F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("b"))
    return found.select("txnId", "b.column_name", "b.raw_value")
