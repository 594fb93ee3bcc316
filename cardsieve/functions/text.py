"""Normalisation of missing text values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True for empty or all-space text; null stays null."""
    return F.trim(_col(c)) == F.lit("")


def blank_to_null(c: Column | str) -> Column:
    """Empty or all-space text becomes null; other text is kept exactly as stored."""
    c = _col(c)
    return F.when(~is_blank(c), c)


def na_to_null(c: Column | str, tokens: Sequence[str], *, blank: bool = True) -> Column:
    """The given missing-value tokens (compared exactly) and empty text become null.

    With ``blank`` (the default) all-space text is null too; without it, only
    the empty string is.
    """
    c = _col(c)
    empty = is_blank(c) if blank else (c == F.lit(""))
    return F.when(~(empty | c.isin(list(tokens))), c)


def digits_to_int(c: Column | str) -> Column:
    """Digit text to an integer, so '012' is 12; text that is not a number gives null."""
    return _col(c).try_cast("int")
