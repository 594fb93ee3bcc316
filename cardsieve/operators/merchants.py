"""One standard name per merchant, whatever the spelling.

Names are compared in a common form. Two forms are alike when they hold the same
digits in order and differ by at most one edited character per full ten
characters of the longer one. Names linked through a chain of alike ones are one
merchant.

Alike forms are found without comparing all pairs. With ``k`` edits allowed, a
form is cut into ``k + 1`` segments, of which at least one stands unchanged in
every alike form, at nearly the same place. Forms meet on a segment, the digits
and both lengths, and only those that meet are compared.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.components import connected_components
from cardsieve.session import stored

CHARACTERS_PER_EDIT = 10


def comparable_name(name: str) -> Column:
    """Upper case, composed Unicode form, single blanks between words; Spark has no function for the second."""

    @F.arrow_udf("string")
    def compose(names: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in names:
            forms = (None if n is None else " ".join(unicodedata.normalize("NFC", n.upper()).split()) for n in batch.to_pylist())
            yield pa.array(forms, pa.string())

    return compose(name)


def _edits(length: Column) -> Column:
    return F.floor(length / CHARACTERS_PER_EDIT).cast("int")


def _segment_start(length: Column, i: Column) -> Column:
    return F.floor(i * length / (_edits(length) + 1)).cast("int")


def alike_forms(forms: DataFrame) -> DataFrame:
    """``src, dst``: pairs of different alike forms, from distinct non-null ``form``. A pair may appear more than once."""
    own = F.char_length("form")
    digits = F.regexp_replace("form", "[^0-9]", "")
    named = forms.select("form", digits.alias("digits"), own.alias("own"))
    i, long = F.col("i"), F.col("long")
    start, end = _segment_start(long, i), _segment_start(long, i + 1)

    # The longer form of a pair offers its own segments; forms under ten characters allow no edit.
    offered = named.where(F.col("own") >= CHARACTERS_PER_EDIT).withColumnRenamed("own", "long")
    offered = offered.select("*", F.explode(F.sequence(F.lit(0), _edits(long))).alias("i"))
    offered = offered.select(F.col("form").alias("src"), "digits", "long", "i", F.substring("form", start + 1, end - start).alias("segment"))

    # The shorter one looks for them, for every length that the longer may have. A segment moves by no more than
    # the edits before it, nor, counted from the end, by more than those after it.
    lengths = F.filter(
        F.sequence("own", F.col("own") + F.floor(F.col("own") / (CHARACTERS_PER_EDIT - 1)).cast("int") + 1),
        lambda n: (n - F.col("own") <= _edits(n)) & (n >= CHARACTERS_PER_EDIT),
    )
    sought = named.select("*", F.explode(lengths).alias("long"))
    sought = sought.select("*", F.explode(F.sequence(F.lit(0), _edits(long))).alias("i"))
    shift, after = long - F.col("own"), _edits(long) - i
    first = F.greatest(start - i, start - shift - after, F.lit(0))
    last = F.least(start + i, start - shift + after, F.col("own") - (end - start))
    sought = sought.withColumn("first", first).withColumn("last", last).where("first <= last")
    sought = sought.select("*", F.explode(F.sequence("first", "last")).alias("at"))
    sought = sought.select(F.col("form").alias("dst"), "digits", "long", "i", F.substring("form", F.col("at") + 1, end - start).alias("segment"))

    met = offered.join(sought, ["digits", "long", "i", "segment"]).where("src != dst")
    return met.where(F.levenshtein("src", "dst") <= _edits(long)).select("src", "dst")


def merchant_directory(records: DataFrame, name_col: str = "merchantName") -> DataFrame:
    """``merchantName, standard_name, n_records`` for every distinct name as stored.

    The standard name is the merchant's most frequent one, on a tie the first in
    code-point order. Null and blank names are left out; an empty table gives an
    empty directory. Work grows with the distinct names, not with the records,
    once these are counted.
    """
    counted = records.where(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("merchantName")).agg(F.count(F.lit(1)).alias("n_records"))
    names = stored(counted.withColumn("form", comparable_name("merchantName")).where("form != ''"), "merchant-names")
    merchants = connected_components(alike_forms(names.select("form").distinct()))
    named = names.join(merchants.withColumnRenamed("node", "form"), "form", "left")
    named = named.withColumn("merchant", F.coalesce("component", "form"))
    best = named.groupBy("merchant").agg(F.min(F.struct(-F.col("n_records"), "merchantName")).alias("best"))
    return named.join(best, "merchant").select("merchantName", F.col("best.merchantName").alias("standard_name"), "n_records")
