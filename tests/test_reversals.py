import random
from collections import defaultdict

from cardsieve.operators.reversals import match_reversals

SCHEMA = """txnId long, accountNumber long, merchantName string, transactionAmount double,
    transactionDateTime string, transactionType string"""


def slow(rows):
    """Keep the standing charges of each key on a stack."""
    standing, out = defaultdict(list), {}
    for txn, account, merchant, amount, time, kind in sorted(set(rows), key=lambda r: (r[4] or "", r[0])):
        back, match = kind == "REVERSAL", (None, None)
        if merchant and merchant.strip() and time and len(time) == 19:
            h, m, s = map(int, time[11:].split(":"))
            t, stack = h * 3600 + m * 60 + s, standing[account, merchant, amount]
            if not back:
                stack.append((txn, t))
            elif stack:
                charge, at = stack.pop()
                match = (charge, t - at)
        if back:
            out[txn] = (account, amount, *match)
    return out


def test_equals_a_stack(spark):
    rng = random.Random(3)
    rows = []
    for txn in range(600):
        time = f"2025-03-01T{rng.randrange(24):02}:{rng.randrange(3):02}:{rng.randrange(2):02}"
        kind = rng.choice(["REVERSAL", "REVERSAL", "PURCHASE", "PURCHASE", None, " "])
        rows.append((txn, rng.randrange(3), rng.choice(["a", "b", "b"]), rng.choice([1.5, 0.0]), time, kind))
    rows += [(700, 1, None, 1.5, "2025-03-01T10:00:00", "REVERSAL"), (701, 1, "b", 1.5, None, "REVERSAL"),
             (702, 1, "b", 1.5, "2025-03-01", "REVERSAL"), (703, 1, " ", 1.5, "2025-03-01T10:00:00", "REVERSAL")]
    got = match_reversals(spark.createDataFrame(rows + rows[:80], SCHEMA).repartition(3)).collect()
    want = slow(rows)
    assert {r.txnId: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert sum(m[2] is not None for m in want.values()) > 100


def test_empty_table(spark):
    assert match_reversals(spark.createDataFrame([], SCHEMA)).collect() == []
