"""How far an area under the ROC curve can be trusted, by resampling."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.metrics import score_counts
from cardsieve.operators.ordering import running_totals


def roc_auc_bounds(df: DataFrame, label: str, score: str, *, buckets: int = 2000, resamples: int = 2000, seed: int = 42) -> DataFrame:
    """One row ``roc_auc, low, high``: the area, and the range of 95% of the areas of random resamples.

    A resample draws as many rows as there are, with replacement. The table is read
    once: rows are counted in at most ``buckets + 1`` ranges of the score with about
    equally many rows, and each resample draws the counts of these ranges anew.
    Within a range, the share of rightly ordered pairs is taken as measured, so the
    area itself is exact. Null scores are left out; all three are null when a class
    is missing, and resamples without both classes don't count.
    """
    counts = running_totals(score_counts(df, label, score), F.col("score").asc(), ["pos", "neg"], prefix="below_")
    rows = df.where(F.col(score).isNotNull()).count()
    bucket = F.floor((F.col("below_pos") + F.col("below_neg")) * buckets / max(rows, 1))
    ordered = F.col("pos") * (F.col("below_neg") + 0.5 * F.col("neg"))
    ranges = counts.groupBy(bucket.alias("bucket")).agg(F.sum("pos"), F.sum("neg"), F.sum(ordered)).orderBy("bucket").collect()
    pos, neg, pairs = (np.array([r[i] for r in ranges], dtype=float) for i in (1, 2, 3))
    if not pos.sum() or not neg.sum():
        return df.sparkSession.createDataFrame([(None, None, None)], "roc_auc double, low double, high double")
    area = float(pairs.sum() / pos.sum() / neg.sum())
    inside = pairs - pos * (neg.cumsum() - neg)
    share = np.divide(inside, pos * neg, out=np.zeros_like(inside), where=pos * neg > 0)
    chances = np.concatenate([pos, neg]) / rows

    @F.arrow_udf("double")
    def resampled_area(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in ids:
            areas = []
            for i in batch.to_pylist():
                p, n = np.split(np.random.default_rng([seed, i]).multinomial(rows, chances).astype(float), 2)
                both = p.sum() * n.sum()
                areas.append(float((p * (n.cumsum() - n + share * n)).sum() / both) if both else None)
            yield pa.array(areas, pa.float64())

    areas = df.sparkSession.range(resamples).select(resampled_area("id").alias("area"))
    low, high = (F.percentile("area", F.lit(q)).alias(name) for q, name in ((0.025, "low"), (0.975, "high")))
    return areas.agg(low, high).select(F.lit(area).alias("roc_auc"), "low", "high")
