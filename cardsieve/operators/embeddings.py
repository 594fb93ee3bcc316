"""Short numeric vectors for the values of text columns with many values, such as merchant names.

Values that occur on the same records as similar other values get similar
vectors: all merchants of one category lie close together, however few records
one of them has. The table of what occurs together is sparse; MLlib's ALS
factorises it on the executors, and neither the values nor the table ever meet
in one place. What occurs together more often than by chance counts more.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.ordering import with_positions
from cardsieve.session import ensure_checkpoint_dir, stored

DIMENSIONS = 16
#: Weight of a pair that occurs no more often than by chance; it still ties a rare value to its only neighbours.
_CHANCE = 0.05


def value_pairs(df: DataFrame, columns: list[str], contexts: list[str]) -> DataFrame:
    """``column_name, level, context_column, context, n``: how often values of two columns share a record.

    Equal records are counted first, so a record's pairs are only spelled out
    once for all records that hold the same texts.
    """
    texts = list(dict.fromkeys([*columns, *contexts]))
    counted = df.groupBy(*texts).agg(F.count(F.lit(1)).alias("n"))
    pairs = [
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level"), F.lit(x).alias("context_column"), F.col(x).alias("context"))
        for c in columns
        for x in contexts
        if x != c
    ]
    rows = counted.select("n", F.explode(F.array(*pairs)).alias("p")).select("p.*", "n").dropna(subset=["level", "context"])
    return rows.groupBy("column_name", "level", "context_column", "context").agg(F.sum("n").alias("n"))


def pair_weights(pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``weight``: how much more often than by chance two values occur together.

    That is the logarithm of the ratio, times the share of the context column's
    entropy that the other column explains. A merchant explains its category but
    hardly the country, where a few records differ from the rest by accident.
    """
    kinds = ["column_name", "context_column"]
    of_level = pairs.groupBy(*kinds, "level").agg(F.sum("n").alias("n_level"))
    of_context = pairs.groupBy(*kinds, "context").agg(F.sum("n").alias("n_context"))
    of_all = pairs.groupBy(*kinds).agg(F.sum("n").alias("n_all"))
    known = pairs.join(of_level, [*kinds, "level"]).join(of_context, [*kinds, "context"]).join(of_all, kinds)
    known = known.withColumn("more", F.log(F.col("n") * F.col("n_all") / (F.col("n_level") * F.col("n_context"))))
    entropy = F.sum(F.col("n") * F.log(F.col("n_all") / F.col("n_context")))  # each context's share, spread over its pairs
    explained = known.groupBy(*kinds).agg(F.try_divide(F.sum(F.col("n") * F.col("more")), entropy).alias("explained"))
    share = F.greatest(F.coalesce("explained", F.lit(0.0)), F.lit(0.0))
    return known.join(explained, kinds).withColumn("weight", F.greatest("more", F.lit(0.0)) * share + _CHANCE)


def telling_pairs(weighted: DataFrame) -> DataFrame:
    """The pairs at least half as heavy as the heaviest of the same value.

    The factorisation asks whether two values belong together, so accidental
    company would count as much as a merchant's category.
    """
    best = weighted.groupBy("column_name", "level").agg((F.max("weight") / 2).alias("least"))
    return weighted.join(best, ["column_name", "level"]).where(F.col("weight") >= F.col("least"))


def fit_embeddings(
    df: DataFrame, columns: list[str], contexts: list[str], *, dimensions: int = DIMENSIONS, rounds: int = 8, seed: int = 2021
) -> DataFrame:
    """``column_name, level, vector`` for every distinct non-null value of ``columns``.

    ``contexts`` are the text columns that values are told apart by; a value's
    own column never counts. A value that never occurs with another text gets
    zeros. Without columns or values the result is empty.
    """
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, level string, vector array<double>")
    every = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in columns])).alias("p"))
    every = every.select("p.*").dropna().distinct()
    zeros = F.array_repeat(F.lit(0.0), dimensions)
    if len({*columns, *contexts}) < 2:
        return every.withColumn("vector", zeros)
    pairs = stored(value_pairs(df, columns, contexts), "value-pairs")
    levels = with_positions(pairs.select("column_name", "level").distinct(), [F.col("column_name"), F.col("level")], "row")
    others = with_positions(pairs.select("context_column", "context").distinct(), [F.col("context_column"), F.col("context")], "item")
    rated = telling_pairs(pair_weights(pairs)).join(levels, ["column_name", "level"]).join(others, ["context_column", "context"])
    rated = stored(rated.select(F.col("row").cast("int"), F.col("item").cast("int"), F.col("weight").cast("float")), "value-weights")
    if rated.isEmpty():
        return every.withColumn("vector", zeros)
    ensure_checkpoint_dir(spark)
    als = ALS(rank=dimensions, maxIter=rounds, regParam=0.05, alpha=20.0, implicitPrefs=True, seed=seed, userCol="row", itemCol="item", ratingCol="weight")
    factors = als.fit(rated).userFactors.select(F.col("id").cast("long").alias("row"), F.col("features").cast("array<double>").alias("vector"))
    found = levels.join(factors, "row").select("column_name", "level", "vector")
    return every.join(found, ["column_name", "level"], "left").withColumn("vector", F.coalesce("vector", zeros))


def embeddings_long(vectors: DataFrame) -> DataFrame:
    """``column_name, level, dimension, weight`` with one row per component, from dimension 1."""
    parts = vectors.select("column_name", "level", F.posexplode("vector").alias("i", "weight"))
    return parts.select("column_name", "level", (F.col("i") + 1).cast("int").alias("dimension"), "weight")


def vector_columns(column: str, dimensions: int) -> list[str]:
    return [f"{column}_v{i}" for i in range(1, dimensions + 1)]


def apply_embeddings(df: DataFrame, vectors: DataFrame, columns: list[str], dimensions: int = DIMENSIONS) -> DataFrame:
    """``df`` with its text ``columns`` replaced by the components of learned vectors, null for unknown values."""
    for c in columns:
        known = vectors.where(F.col("column_name") == c).select(F.col("level").alias(c), F.col("vector").alias("_vector"))
        parts = [F.get("_vector", F.lit(i)).alias(name) for i, name in enumerate(vector_columns(c, dimensions))]
        df = df.join(known, c, "left").select(*[x for x in df.columns if x != c], *parts)
    return df
