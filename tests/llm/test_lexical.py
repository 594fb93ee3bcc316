import math
import random
import re
from collections import Counter

from cardsieve.llm.lexical import LexicalOptions, ranked_search
from cardsieve.llm.queries import benchmark_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text):
    return TERM.findall((text or "").translate(SMALL))


def brute_force(docs, items, k):
    """Every query with every document."""
    held = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 50 + 50 * c.total() * n_docs // max(n_terms, 1)
            weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) for t in set(terms(text)) & c.keys()}
            scores.append((-sum(w * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t, w in weight.items()), i is None, i))
        best = [s for s in sorted(scores) if s[0] < 0][:k]
        out += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)]
    return sorted(out, key=str)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(13)
    vocabulary = [f"w{i}" for i in range(60)] + ["Ä", "ä", "漢字", "A", "a", "9", "x_y", "é-e"]
    docs = [(i, " ".join(rng.choices(vocabulary, weights=range(68, 0, -1), k=rng.randrange(40)))) for i in range(300)]
    docs += [(1000 + i, "w5 w6 w7 Ä same text") for i in range(40)] + [(7, docs[7][1]), (None, "w50 w51"), (2000, None), (2001, ""), (2002, " .,!")]
    docs += [(3000, "w1 long " * 200_000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 12)))) for i in range(30)]
    items += [(100, "w5 W5 same"), (101, None), (102, "..."), (103, "unheard"), (None, "w3")]
    left = spark.createDataFrame([(*d, 1.5) for d in docs], "doc_id long, text string, score double").repartition(5)
    right = spark.createDataFrame([(*i, "clash") for i in items], "item_id int, text string, doc_id string")
    expected = brute_force(docs, items, 7)
    assert rows(ranked_search(left, right, 7)) == expected
    # Few coordinates make the bounds loose, and few terms at a time take several scans; the result stays.
    assert rows(ranked_search(left, right, 7, LexicalOptions(width=8, block_docs=16, block_terms=20))) == expected


def test_benchmark_items_over_all_documents(spark, sf_small):
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf_small}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    assert rows(benchmark_search(spark, sf_small)) == brute_force(docs, items, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_search(docs.limit(0), items).collect() == [] == ranked_search(docs, items.limit(0)).collect()
    assert ranked_search(docs.limit(0), items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
