import numpy as np
import pytest

from cardsieve.llm import exact_search
from cardsieve.llm.exact_search import exact_top
from cardsieve.llm.posting_lists import ListOptions, approximate_top
from cardsieve.llm.vectors import usable_vectors

RNG = np.random.default_rng(8)
CENTRES = RNG.normal(size=(12, 8)) * 3


def table(spark, integers):
    x = CENTRES[RNG.integers(0, 12, 900)] + RNG.normal(size=(900, 8))
    x[100:400] = x[100]  # one vector many times
    x = np.floor(x * 4) if integers else x
    rows = [(i * 3, v.tolist(), "clash") for i, v in enumerate(x)]
    rows += [rows[5], (None, [1.0] * 8, ""), (1, None, ""), (2, [1.0, None] * 4, ""), (4, [float("nan")] * 8, ""),
             (5, [float("inf")] * 8, ""), (7, [], ""), (8, [9.0], ""), (10, [0.0] * 8, "")]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string").repartition(4)


def slow(vectors, asked, k):
    ids = np.array(sorted(vectors))
    x = np.array([vectors[i] for i in ids])
    out = []
    for q in asked:
        score = (x * vectors[q]).sum(axis=1)
        order = [i for i in np.lexsort((ids, -score)) if ids[i] != q][:k]
        out += [(q, n + 1, ids[i], score[i]) for n, i in enumerate(order)]
    return out


@pytest.mark.parametrize("shard_rows", [150, 1 << 14])
def test_exact_search_equals_all_products(spark, shard_rows, monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", 20)
    monkeypatch.setattr(exact_search.BallTree.__init__, "__defaults__", (16,))
    vectors = usable_vectors(table(spark, True))
    plain = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    assert len(plain) == 901
    got = exact_top(vectors, vectors.where("vec_id % 20 = 0"), 7).collect()
    assert sorted(map(tuple, got)) == slow(plain, [i for i in sorted(plain) if i % 20 == 0], 7)


def test_few_and_no_vectors(spark):
    few = usable_vectors(table(spark, True).where("vec_id in (0, 3, 6)"))
    for search in (exact_top, approximate_top):
        assert len(search(few, few).collect()) == 6
        assert search(few.limit(0), few.limit(0)).collect() == []


def test_approximate_search_finds_most(spark):
    vectors = usable_vectors(table(spark, False))
    plain = {r.vec_id: np.array(r.vector) for r in vectors.collect()}
    queries = vectors.where("vec_id % 20 = 0 and vec_id != 10")
    options = ListOptions(list_rows=60, block_rows=50)
    got = {(r.query_id, r.vec_id): r.score for r in approximate_top(vectors, queries, 7, options).collect()}
    want = {(q, i): s for q, _, i, s in slow(plain, [i for i in sorted(plain) if i % 20 == 0 and i != 10], 7)}
    assert len(got) == len(want) and len(want.keys() & got.keys()) >= 0.9 * len(want)
    assert all(got[p] == pytest.approx(want[p]) for p in want.keys() & got.keys())


def test_approximate_search_fills_up_from_further_lists(spark):
    # Equally long vectors in tight groups of 1 to 4, far from each other, so that most lists hold fewer than are asked for.
    rows = [(4 * g + i, [10.0 * (j == g) + 0.01 * (j == (g + i) % 24) for j in range(24)]) for g in range(24) for i in range(g % 4 + 1)]
    rows = [(n, (np.array(x) / np.linalg.norm(x)).tolist()) for n, x in rows]
    vectors = usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    for k, want in ((7, 7), (100, len(rows) - 1)):
        got = approximate_top(vectors, vectors, k, ListOptions(list_rows=2)).groupBy("query_id").count().collect()
        assert len(got) == len(rows) and {r["count"] for r in got} == {want}


def test_zero_vectors_are_neither_queries_nor_neighbours(spark, tmp_path):
    from cardsieve.llm.queries import approximate_neighbours

    rows = [(i, [float(i == 20 or i % 7 == 1), float(i % 5)] if i % 20 or i == 20 else [0.0, 0.0]) for i in range(60)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    zero = {i for i, v in rows if not any(v)}
    got = approximate_neighbours(spark, str(tmp_path)).collect()
    assert {r.query_id for r in got} == {20} and len(got) == 20
    assert not zero & {r.vec_id for r in got}


def test_scores_of_integers_are_exact_beyond_the_precision_of_doubles(spark, tmp_path):
    from cardsieve.llm.queries import exact_neighbours

    x = np.random.default_rng(3).normal(size=(120, 8)) * 3e6
    x[60:] = x[:60] + np.arange(60)[:, None] % 3 / 64  # pairs whose scores differ in the last digits only
    spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    whole = [[int(c) for c in row] for row in np.floor(x * 64)]
    want = []
    for q in range(0, 120, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], row, strict=True)), i) for i, row in enumerate(whole) if i != q)
        want += [(q, n + 1, i, -score) for n, (score, i) in enumerate(scores[:20])]
    assert max(w[3] for w in want) > 2**54
    assert sorted(map(tuple, exact_neighbours(spark, str(tmp_path)).collect())) == want
