"""Strict parsing of the feed's event time and date texts.

All parsers build values from their digits with ``try_make_*`` functions, so
they never depend on the session time zone and never raise: an impossible
value such as February 30 simply gives null, and callers decide whether that
is malformed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsieve.functions.text import _col, is_blank

EVENT_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"
ISO_DATE_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2})\z"
EXPIRY_PATTERN = r"\A(\d{1,2})/(\d{4})\z"

def epoch_ntz() -> Column:
    """The TIMESTAMP_NTZ 1970-01-01T00:00:00."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _part(c: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(c, pattern, idx).try_cast("int")


def _fixed(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).try_cast("int")


def parse_event_time(c: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text to TIMESTAMP_NTZ; anything else, null included, gives null.

    One regular-expression match validates the shape; the fields are then
    read at fixed positions.
    """
    c = _col(c)
    sec = _fixed(c, 18, 2)
    made = F.try_make_timestamp_ntz(
        _fixed(c, 1, 4), _fixed(c, 6, 2), _fixed(c, 9, 2), _fixed(c, 12, 2), _fixed(c, 15, 2), sec
    )
    # Seconds must be below 60; make_timestamp accepts 60 and rolls over.
    return F.when(c.rlike(EVENT_TIME_PATTERN) & (sec < 60), made)


def event_time_malformed(raw: Column | str, parsed: Column) -> Column:
    """True when the raw text is present and not blank but does not parse strictly."""
    raw = _col(raw)
    return raw.isNotNull() & ~is_blank(raw) & parsed.isNull()


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds from 1970-01-01T00:00:00 to a TIMESTAMP_NTZ."""
    return F.timestamp_diff("SECOND", epoch_ntz(), ts)


def parse_iso_date(c: Column | str) -> Column:
    """``yyyy-MM-dd`` text to DATE; blank, malformed or impossible dates give null."""
    c = _col(c)
    p = ISO_DATE_PATTERN
    return F.when(c.rlike(p), F.try_to_date(c, "yyyy-MM-dd"))


def parse_expiry_month(c: Column | str) -> Column:
    """``M/yyyy`` or ``MM/yyyy`` card expiry to the first day of that month; otherwise null."""
    c = _col(c)
    p = EXPIRY_PATTERN
    month = _part(c, p, 1)
    year = _part(c, p, 2)
    return F.when(c.rlike(p) & month.between(1, 12), F.make_date(year, month, F.lit(1)))
