import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardsieve.operators import embeddings as emb
from cardsieve.plans.features import stored_cleaned


def nearest_share(vectors, group):
    """The share of values whose most similar other value belongs to the same group."""
    names = sorted(vectors)
    m = np.array([vectors[n] for n in names])
    m = m / np.linalg.norm(m, axis=1, keepdims=True)
    similar = m @ m.T
    np.fill_diagonal(similar, -2)
    return np.mean([group[names[i]] == group[names[j]] for i, j in enumerate(similar.argmax(axis=1))])


def test_values_in_like_company_get_like_vectors(spark):
    rng = random.Random(5)
    rows = [(f"shop{i}", f"kind{i % 9}", rng.choice(["US", "US", "US", "CAN"]), None) for i in range(90) for _ in range(rng.randrange(1, 30))]
    rows += [(None, "kind1", "US", None), ("alone", None, None, None), ("rare", "kind2", "US", None)]
    df = spark.createDataFrame(rows, "name string, kind string, country string, nothing string")
    got = emb.fit_embeddings(df, ["name"], ["name", "kind", "country", "nothing"], dimensions=12).collect()
    vectors = {r.level: r.vector for r in got}
    assert len(got) == 92 and {len(v) for v in vectors.values()} == {12}
    assert vectors.pop("alone") == [0.0] * 12
    kinds = {name: kind for name, kind, _, _ in rows}
    assert nearest_share(vectors, kinds) > 0.95


def test_no_values(spark):
    df = spark.createDataFrame([(None, None)], "a string, b string")
    assert emb.fit_embeddings(df, ["a"], ["a", "b"]).collect() == []
    assert emb.fit_embeddings(df, [], ["a", "b"]).collect() == []
    assert emb.fit_embeddings(df.withColumn("a", F.lit("x")), ["a"], ["a"], dimensions=4).first().vector == [0.0] * 4
