import itertools
import random
import re
import unicodedata
from collections import Counter

from pyspark.sql import functions as F

from cardsieve.operators.merchants import alike_forms, merchant_directory
from cardsieve.plans import merchants as jobs
from tests.test_components import brute_force


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        left, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            left, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, left + (x != y))
    return row[-1]


def alike_pairs(forms):
    by_digits = {}
    for form in forms:
        by_digits.setdefault(re.sub("[^0-9]", "", form), []).append(form)
    for same in by_digits.values():
        for a, b in itertools.combinations(sorted(same), 2):
            edits = max(len(a), len(b)) // 10
            # An edit takes away at most one character, which settles most pairs.
            if abs(len(a) - len(b)) <= edits and (Counter(a) - Counter(b)).total() <= edits and distance(a, b) <= edits:
                yield a, b


def slow_directory(counts):
    form = {n: " ".join(unicodedata.normalize("NFC", n.upper()).split()) for n in counts}
    merchant = brute_force(alike_pairs({f for f in form.values() if f}))
    groups = {}
    for n, f in form.items():
        if f:
            groups.setdefault(merchant.get(f, f), []).append(n)
    best = {n: min(g, key=lambda x: (-counts[x], x)) for g in groups.values() for n in g}
    return {(n, b, counts[n]) for n, b in best.items()}


def test_alike_forms_equal_brute_force(spark):
    rng = random.Random(3)
    forms = set()
    for length in (1, 8, 9, 10, 11, 19, 20, 21, 30, 41):
        for _ in range(6):
            base = [rng.choice("ABC 1é") for _ in range(length)]
            forms.add("".join(base))
            for _ in range(8):
                other = base[:]
                for _ in range(rng.randrange(1, 6)):
                    at = rng.randrange(len(other) + 1)
                    other[at : at + rng.randrange(2)] = rng.choice(["", "A", "B", "é"])
                forms.add("".join(other))
    got = {frozenset(r) for r in alike_forms(spark.createDataFrame([(f,) for f in forms], "form string")).collect()}
    want = set(map(frozenset, alike_pairs(forms)))
    assert got == want and len(want) > 100


def test_directory_of_odd_names(spark):
    names = ["Straße 12", "STRASSE  12", " strasse 12 ", "Strasse 13", "Corner Cafe", "Corner Caffe", "Korner Caffe", None, " ", "\t",
             "Café du Nord", "CAFÉ DU NORD", "b", "B", "b", "x" * 400, "x" * 399 + "y"]
    rows = spark.createDataFrame([(n, 1) for n in names], "merchantName string, form int")
    got = merchant_directory(rows)
    assert {tuple(r) for r in got.collect()} == slow_directory(Counter(n for n in names if n is not None))
    assert merchant_directory(rows.limit(0)).collect() == []


def test_job_equals_brute_force(spark, odd_dir):
    counts = Counter()
    for table in ("card_txns", "network_txns"):
        rows = spark.read.parquet(f"{odd_dir}/{table}.parquet").dropDuplicates(["txnId"])
        counts.update(r.merchantName for r in rows.where(F.col("merchantName").isNotNull()).collect())
    got = jobs.merchant_directory(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == slow_directory(counts) and len(got) == len(slow_directory(counts))
