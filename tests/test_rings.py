import random

import pytest

from cardsieve.operators.rings import _weakened, account_cards, ring_strengths
from tests.rows import records


def peeled(pairs):
    """Core numbers by removing ever more weakly linked nodes."""
    links = {}
    for a, c in pairs:
        links.setdefault(("a", a), set()).add(("c", c))
        links.setdefault(("c", c), set()).add(("a", a))
    strength, k = {}, 1
    cards = {n[1]: len(others) for n, others in links.items() if n[0] == "a"}
    while links:
        weak = [n for n, others in links.items() if len(others) < k]
        if not weak:
            k += 1
        for n in weak:
            strength[n] = k - 1
            for other in links.pop(n):
                if other in links:
                    links[other].discard(n)
    return {(a, cards[a], strength["a", a]) for a in cards}


rng = random.Random(11)
GRAPHS = {
    "random": [(rng.randrange(60), f"c{rng.randrange(50)}") for _ in range(260)],
    "ring of four within a crowd": [(a, f"r{c}") for a in range(4) for c in range(4)] + [(a, "r0") for a in range(4, 300)] + [(0, f"own{i}") for i in range(300)],
    "repeats and nulls": [(1, "x"), (1, "x"), (None, "x"), (2, None), (-3, "")],
    "no pairs": [],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_strengths_equal_peeling(spark, name):
    got = [tuple(r) for r in ring_strengths(spark.createDataFrame(GRAPHS[name], "accountNumber long, card string")).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == peeled({p for p in GRAPHS[name] if None not in p})


def test_one_card_has_one_expiry(spark):
    rows = [{"accountNumber": i, "currentExpDate": e} for i, e in enumerate(["6/2027", "06/2027", None, "13/2027", " "])]
    got = {tuple(r) for r in account_cards(records(spark, rows)).collect()}
    assert got == {(0, "42:12:06/2027"), (1, "42:12:06/2027")}


def test_rounds_send_no_table_through_the_driver(spark):
    links = spark.createDataFrame([("a", "x"), ("x", "a")], "node string, other string")
    strengths = spark.createDataFrame([("a", 2, True), ("x", 1, False)], "node string, k long, changed boolean")
    round_ = _weakened(links, strengths)
    assert "Broadcast" not in round_._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r) for r in round_.collect()} == {("a", 2, False), ("x", 1, False)}
