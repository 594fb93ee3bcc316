import random

import pytest

from cardsieve.operators import instruments_sql
from cardsieve.plans import instruments as jobs
from tests.compare import assert_same


def _components_brute(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    roots = {n: find(n) for n in nodes}
    return {n: min(m for m in nodes if roots[m] == roots[n]) for n in nodes}


CASES = [
    (jobs.instrument_ids, instruments_sql.INSTRUMENT_IDS_SQL),
    (jobs.screen_shared_instruments, instruments_sql.ACCOUNTS_PER_INSTRUMENT_SQL),
    (jobs.shared_instrument_accounts, instruments_sql.SHARED_INSTRUMENT_ACCOUNTS_SQL),
    (jobs.quarantine_malformed_rows, instruments_sql.MALFORMED_VALUES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir, ["card_txns"])


def test_approx_accounts_within_bound(spark, odd_dir):
    exact = {r[0]: r[1] for r in jobs.screen_shared_instruments(spark, odd_dir).select("paymentInstrumentId", "n_accounts").collect()}
    approx = {r[0]: r[1] for r in jobs.approx_accounts_per_instrument(spark, odd_dir).collect()}
    assert exact.keys() == approx.keys()
    for k, n in exact.items():
        assert approx[k] == n if n == 1 else abs(approx[k] - n) <= 0.05 * n
