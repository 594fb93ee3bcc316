"""Column expressions shared by the jobs; all built-in Spark functions, so they stay in generated code."""

from cardsieve.functions.text import blank_to_null, na_to_null, digits_to_int, is_blank
from cardsieve.functions.timeparse import (
    epoch_ntz,
    parse_event_time,
    event_time_malformed,
    epoch_seconds,
    parse_iso_date,
    parse_expiry_month,
)
from cardsieve.functions.calendar import day_of_month, day_of_week_monday0, month_of_year

__all__ = [
    "blank_to_null",
    "na_to_null",
    "digits_to_int",
    "is_blank",
    "epoch_ntz",
    "parse_event_time",
    "event_time_malformed",
    "epoch_seconds",
    "parse_iso_date",
    "parse_expiry_month",
    "day_of_month",
    "day_of_week_monday0",
    "month_of_year",
]
