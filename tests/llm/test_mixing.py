import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardsieve.llm.mixing import MixOptions, SourceMix, cycled_weights

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected_targets(sizes, weights, most):
    """Share everything by weight, cap, and reshare the excess until nothing is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target = {s: 0.0 for s in names}
    open_, rest = set(names), float(sum(sizes.values()))
    while open_:
        total = sum(w[s] for s in open_)
        over = {s for s in open_ if rest * w[s] / total > most * sizes[s]}
        if not over:
            return target | {s: rest * w[s] / total for s in open_}
        for s in over:
            target[s] = float(most * sizes[s])
        rest -= sum(target[s] for s in over)
        open_ -= over
    return target


def rows_of(n=400):
    rows = []
    for i in range(n):
        source = [None, "", "a", "b", "é", "zz"][min(5, i % 9)]
        rows.append((i, " ".join(f"w{i}x{k}" for k in range(i % 37)), source, "extra"))
    return rows + [(900, None, "b", None), (901, " \t\n", "b", None), (None, "no id", "a", None), (5, rows[5][1], rows[5][2], "x")]


@pytest.fixture(scope="module")
def docs(spark):
    # "size" and "place" are names that the operator uses itself.
    return spark.createDataFrame(rows_of(), "doc_id long, text string, source string, size string").withColumn(
        "place", F.lit(1)
    )


@pytest.mark.parametrize("shard_words", [500, 1 << 19])
def test_targets_and_taken_words(docs, shard_words):
    mix = SourceMix(docs, cycled_weights(5, 2, 1), MixOptions(shard_words=shard_words))
    got = mix.taken().collect()
    sizes = {}
    for _, text, source, _ in rows_of():
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    want = expected_targets(sizes, (5, 2, 1), 3)
    assert len(got) == len(rows_of())
    for source, target in want.items():
        own = [r for r in got if r.source == source]
        assert {r.source_size for r in own} == {sizes[source]}
        assert all(r.target == pytest.approx(target) for r in own)
        assert sum(r.taken for r in own) == pytest.approx(target, rel=0.1, abs=20)
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    again = SourceMix(docs.repartition(5), cycled_weights(5, 2, 1), MixOptions(shard_words=shard_words)).taken()
    assert sorted(map(str, got)) == sorted(map(str, again.collect()))


def test_small_sources_reach_their_targets_over_many_shards(spark):
    # Short texts, about one to a shard: "full" is used as often as allowed, "some" less often; "one" is a single word.
    rows = [(i, "w " * 400, "big") for i in range(300)] + [(1000 + i, "w " * (i % 5 + 1), "full") for i in range(60)]
    rows += [(2000 + i, "w " * 7, "some") for i in range(200)] + [(3000, "w", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    weight = F.when(F.col("source") == "some", 0.02).otherwise(1.0)
    taken = SourceMix(docs, weight, MixOptions(shard_words=1000)).taken()
    got = {r.source: r for r in taken.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    assert (got["full"].taken, got["one"].taken) == (3 * 180, 3)
    assert 1400 < got["some"].target < 3 * 1400
    assert all(abs(r.taken - r.target) <= 16 for r in got.values())
    assert taken.where("taken > 3 * size").count() == 0


def test_mixed_documents_are_whole_and_hold_about_the_taken_words(docs):
    mix = SourceMix(docs, cycled_weights(5, 2, 1))
    out = mix.documents()
    assert out.columns == docs.columns
    taken, words, originals = Counter(), Counter(), {r[0]: r[1] for r in rows_of()}
    for r in mix.taken().collect():
        taken[r.source] += r.taken
    for r in out.collect():
        assert originals[r.doc_id] == r.text and WORD.search(r.text)
        words[r.source] += len(WORD.findall(r.text))
    assert all(abs(words[s] - n) <= 37 for s, n in taken.items())  # no text has more words


def test_whole_documents_reach_the_target_over_many_shards(spark):
    # One document of the small source to a shard, of which less than half is due each time.
    rows = [(i, "w " * 300, "big") for i in range(900)] + [(1000 + i, "w " * 200, "small") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = SourceMix(docs, F.when(F.col("source") == "small", 0.03).otherwise(1.0), MixOptions(shard_words=3000))
    due = {r.source: r.target for r in mix.targets.collect()}
    got = Counter(r.source for r in mix.documents().collect())
    assert 5000 < due["small"] < 10_000 and abs(200 * got["small"] - due["small"]) <= 400
    assert abs(300 * got["big"] - due["big"]) <= 600


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    mix = SourceMix(docs, cycled_weights(1))
    assert mix.taken().collect() == [] and mix.documents().collect() == []
