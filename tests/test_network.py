import datetime as dt

import pytest

from cardsieve.plans.network import account_drift_report, instrument_velocity, missed_multi_swipes

SCHEMA = """txnId long, accountNumber long, transactionDateTime string, merchantId long, acqCountry string,
    merchantCountryCode string, currentExpDate string, cardCVV string, cardLast4Digits string"""


def row(txn, time="2025-03-01T10:05:00", merchant=1, acquirer="US", country="US", account=1, expiry="06/2027"):
    return (txn, account, time, merchant, acquirer, country, expiry, "012", "3456")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("network"))
    rows = [row(i, merchant=i % 7) for i in range(20)] + [row(3), row(30, "2025-03-01T11:59:59", None), row(31, "2025-03-01"),
            row(32, expiry=None), row(40, acquirer="MEX", account=2), row(41, acquirer=" ", account=2), row(42, country=None, account=3)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/network_txns.parquet")
    return path


def test_velocity(spark, folder):
    got = {str(r.hour): (r.n_records, r.n_merchants, r.is_burst) for r in instrument_velocity(spark, folder).collect()}
    assert got == {"2025-03-01 10:00:00": (23, 7, True), "2025-03-01 11:00:00": (1, 0, False)}


def test_drift(spark, folder):
    got = {r.accountNumber: tuple(r)[1:] for r in account_drift_report(spark, folder).collect()}
    assert got == {1: (23, 23, 0, 0.0), 2: (2, 1, 1, 1.0), 3: (1, 0, 0, None)}


def test_missed_multi_swipes(spark, tmp_path):
    schema = """txnId long, accountNumber long, merchantId long, merchantName string, transactionAmount double,
        transactionDateTime string, transactionType string"""
    # Made-up swipes: seconds after 23:58:20, across the end of an hour.
    swipes = [(1, 7, "Cafe", 0, "PURCHASE"), (2, 7, "CAFE", 100, "PURCHASE"), (3, 7, None, 280, None), (4, 7, "Cafe", 461, "PURCHASE"),
              (5, 7, "Cafe ", 500, "REVERSAL"), (6, 7, "cafe", 550, "PURCHASE"), (7, None, "x", 551, "PURCHASE"), (8, 7, "cafe", 560, "PURCHASE")]
    start = dt.datetime(2025, 3, 1, 23, 58, 20)
    rows = [(i, 1, m, n, 5.0, (start + dt.timedelta(seconds=s)).isoformat(), t) for i, m, n, s, t in [*swipes, swipes[1]]]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/network_txns.parquet")
    got = {r.txnId: (r.gap_seconds, r.previous_txn_id, r.previous_name) for r in missed_multi_swipes(spark, str(tmp_path)).collect()}
    assert got == {2: (100, 1, "Cafe"), 3: (180, 2, "CAFE"), 6: (50, 5, "Cafe ")}
