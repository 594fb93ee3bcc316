"""How far the values of features have moved between two sets of records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordering import running_totals

DIGITS = 6


def feature_shift(history: DataFrame, new: DataFrame) -> DataFrame:
    """``feature, history_null_share, new_null_share, max_distance`` from two tables of ``feature, value``.

    ``max_distance`` is the largest difference, over all values v, between the
    shares of non-null values up to v (the Kolmogorov-Smirnov distance); null if
    a side has none. A null share is null if a side has no row of the feature.
    Values count to 6 decimals.

    Rows are counted per distinct value first. All features then share one
    running total in order of feature and value, from which each feature's
    start is taken off.
    """
    value = F.round("value", DIGITS) + F.lit(0.0)  # -0.0 is 0.0
    sides = [
        df.select("feature", value.alias("value"), F.lit(old).alias("old"), F.lit(1 - old).alias("new"))
        for df, old in ((history, 1), (new, 0))
    ]
    counts = sides[0].unionByName(sides[1]).groupBy("feature", "value").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    running = running_totals(counts, F.struct("feature", F.col("value").isNull(), "value").asc(), ["old", "new"])

    def non_null(c: str):
        return F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(c))), F.lit(0)).alias(f"{c}_values")

    totals = running.groupBy("feature").agg(
        *[F.min(f"before_{c}").alias(f"{c}_start") for c in ("old", "new")], *[F.sum(c).alias(f"{c}_rows") for c in ("old", "new")], *map(non_null, ("old", "new"))
    )

    def share(c: str):
        return F.try_divide(F.col(f"before_{c}") - F.col(f"{c}_start") + F.col(c), F.col(f"{c}_values"))

    def null_share(c: str):
        return F.try_divide(F.col(f"{c}_rows") - F.col(f"{c}_values"), F.col(f"{c}_rows"))

    distance = F.when(F.col("value").isNotNull(), F.abs(share("old") - share("new")))
    found = running.join(totals, "feature").groupBy("feature").agg(
        F.first(null_share("old")).alias("history_null_share"), F.first(null_share("new")).alias("new_null_share"), F.max(distance).alias("max_distance")
    )
    return found
