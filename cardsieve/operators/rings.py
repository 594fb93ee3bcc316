"""Rings of accounts that share several cards with each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.functions import instrument_id, parse_expiry_month
from cardsieve.session import stored


def account_cards(cleaned: DataFrame) -> DataFrame:
    """Distinct ``accountNumber, card``; a card's expiry is written as MM/yyyy. Records without a valid one are left out."""
    expiry = F.date_format(parse_expiry_month("currentExpDate"), "MM/yyyy")
    pairs = cleaned.select("accountNumber", instrument_id(expiry=expiry).alias("card"))
    return pairs.dropna().distinct()


def ring_strengths(pairs: DataFrame) -> DataFrame:
    """``accountNumber, n_cards, ring_strength`` for every account of ``accountNumber, card``.

    ``ring_strength`` is the largest k for which the account belongs to a set of
    accounts and cards that are each joined to at least k others of the set (its
    core number). It starts as the number of links and falls to the largest k for
    which k neighbours still have k or more, until nothing changes. Only what
    changed is told to the neighbours' next round, and a node's neighbours are
    counted per value before they meet, so one with very many is no burden.
    All tables grow with the number of nodes and each round joins them again, so
    joins are merge joins, which send none of them through the driver.
    Repeated pairs count once; those with a null are left out.
    """
    both = pairs.select("accountNumber", "card").dropna().distinct()
    account, card = (F.struct(F.lit(side).alias("side"), F.col(c).cast("string").alias("name")) for side, c in ((0, "accountNumber"), (1, "card")))
    links = both.select(account.alias("node"), card.alias("other"))
    links = stored(links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other"))), "ring-links")
    degrees = links.groupBy("node").agg(F.count(F.lit(1)).alias("k"))
    strengths = stored(degrees.withColumn("changed", F.lit(True)), "ring-strengths")
    while not strengths.where("changed").isEmpty():
        strengths = stored(_weakened(links, strengths), "ring-strengths")
    n_cards = both.groupBy("accountNumber").agg(F.count(F.lit(1)).alias("n_cards"))
    own = strengths.where("node.side = 0").select(F.col("node.name").cast("long").alias("accountNumber"), F.col("k").alias("ring_strength"))
    return n_cards.join(own.hint("merge"), "accountNumber")


def _weakened(links: DataFrame, strengths: DataFrame) -> DataFrame:
    """One round: each node's k falls to the largest that its neighbours support."""
    changed = strengths.where("changed").select(F.col("node").alias("other"))
    touched = changed.join(links.hint("merge"), "other").select("node").distinct()
    own = strengths.where("k > 1").join(touched.hint("merge"), "node").select("node", F.col("k").alias("own"))
    theirs = strengths.select(F.col("node").alias("other"), F.col("k").alias("theirs"))
    met = links.join(own.hint("merge"), "node").join(theirs.hint("merge"), "other")
    per_value = met.groupBy("node", "own", F.least("own", "theirs").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    at_least: Column = F.sum("n").over(Window.partitionBy("node").orderBy(F.desc("value")))
    held = per_value.withColumn("held", F.least("value", at_least)).groupBy("node").agg(F.max("held").alias("new"))
    joined = strengths.join(held.hint("merge"), "node", "left")
    return joined.select("node", F.coalesce("new", "k").alias("k"), F.coalesce(F.col("new") < F.col("k"), F.lit(False)).alias("changed"))
