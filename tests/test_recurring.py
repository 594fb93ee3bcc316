import datetime as dt

from pyspark.sql import functions as F

from cardsieve.operators.recurring import recurring_payments


def test_regular_payments(spark):
    # Made-up payment days per merchant, counted from 2025-01-01.
    days = {
        "monthly": [0, 30, 61, 90, 121], "at the limit": [0, 10, 20, 32], "beyond it": [0, 10, 20, 33], "two days": [0, 30],
        "mean of the middle": [0, 9, 20], "irregular": [0, 1, 40], "repeated": [0, 0, 7, 7, 14], " ": [0, 30, 60], None: [0, 30, 60],
    }
    start = dt.datetime(2025, 1, 1, 23, 59, 59)
    rows = [(1, m, 9.99, str(start + dt.timedelta(days=d)), 0) for m, ds in days.items() for d in ds]
    rows += [(1, "monthly", 9.99, None, 0), (None, "monthly", 9.99, rows[0][3], 0), (2, "monthly", 9.99, rows[0][3], 0)]
    df = spark.createDataFrame(rows, "accountNumber long, merchantName string, transactionAmount double, transactionDateTime string, gap int")
    df = df.withColumn("transactionDateTime", F.col("transactionDateTime").cast("timestamp_ntz"))
    got = {r.merchantName: (r.n_days, (r.last_day - r.first_day).days, r.period_days) for r in recurring_payments(df).collect()}
    assert got == {"monthly": (5, 121, 30.5), "at the limit": (4, 32, 10.0), "mean of the middle": (3, 20, 10.0), "repeated": (3, 14, 7.0)}
    assert recurring_payments(df.unionByName(df)).exceptAll(recurring_payments(df)).count() == 0
    assert recurring_payments(df.limit(0)).collect() == []
