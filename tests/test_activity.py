import pytest

from cardsieve.operators import activity


def cleaned(spark, rows):
    df = spark.createDataFrame(rows, "txnId long, accountNumber long, merchantName string, t string, transactionAmount double, isFraud boolean")
    return df.withColumn("transactionDateTime", df.t.cast("timestamp_ntz")).drop("t")


def test_edges_of_the_past(spark):
    times = {1: "2025-03-01 00:00:00", 2: "2025-03-01 00:59:59", 3: "2025-03-01 01:00:00", 4: "2025-03-01 01:00:00", 5: "2025-03-01 01:00:01", 6: None, 7: "2025-03-08 01:00:00"}
    rows = cleaned(spark, [(i, 1, "m", t, 0.1 * i, False) for i, t in times.items()] * 2)
    got = {r.txnId: (r.n_1h, r.n_24h, r.n_7d, r.amount_1h) for r in activity.account_activity_before(rows).collect()}
    assert got == {1: (0, 0, 0, 0), 2: (1, 1, 1, 0.1), 3: (2, 2, 2, 0.3), 4: (2, 2, 2, 0.3), 5: (3, 4, 4, 0.9), 6: (None,) * 4, 7: (0, 0, 3, 0)}


def test_a_label_reaches_no_record_before_it_is_known(spark):
    rows = [(1, 1, "m", "2025-01-01 00:00:00", 1.0, True), (2, 2, "m", "2025-01-30 23:59:59", 1.0, False), (3, 2, "m", "2025-01-31 00:00:00", 1.0, False), (4, 2, " ", "2025-01-31 00:00:00", 1.0, True)]
    honest = [(*r[:5], False) for r in rows]
    got, other = ({r.txnId: (r.n_known, r.n_known_fraud) for r in activity.merchant_fraud_known(cleaned(spark, x)).collect()} for x in (rows, honest))
    assert got == {1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (None, None)}
    assert other == got | {3: (1, 0)}
