"""Property tests: the distributed cleaning against a direct, row-by-row statement of the rules."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardsieve.operators import cleaning, recurrence
from tests.rows import records

BASE = dt.datetime(2024, 3, 1)


def brute_force(rows):
    """Gap and fate of every row, straight from the rules, with plain Python."""

    def key(r):
        m = r["merchantName"]
        m = None if m is None or m.strip() == "" else m
        return (r["accountNumber"], m, r["transactionAmount"]) if m is not None else None

    def t(r):
        return None if r["transactionDateTime"] is None else dt.datetime.fromisoformat(r["transactionDateTime"])

    gaps = {}
    groups: dict = {}
    for idx, r in enumerate(rows):
        k = key(r)
        if k is None or t(r) is None:
            gaps[idx] = 0
        else:
            groups.setdefault(k, []).append(idx)
    for k, idxs in groups.items():
        ordered = sorted(idxs, key=lambda i: (t(rows[i]), rows[i]["txnId"], i))
        prev = None
        for i in ordered:
            gaps[i] = 0 if prev is None else int((t(rows[i]) - prev).total_seconds())
            prev = t(rows[i])
    kept = [
        rows[i]["txnId"]
        for i in range(len(rows))
        if rows[i]["transactionType"] != "REVERSAL" and (gaps[i] == 0 or gaps[i] > 180)
    ]
    return sorted(kept), sorted((rows[i]["txnId"], gaps[i]) for i in range(len(rows)))


row = st.fixed_dictionaries(
    {
        "accountNumber": st.sampled_from([1, 2]),
        "merchantName": st.sampled_from(["a", "b", "B", "b ", "", None]),
        "transactionAmount": st.sampled_from([1.0, 2.5]),
        "offset": st.one_of(st.none(), st.integers(0, 4000), st.sampled_from([0, 60, 180, 181, 3599, 3600])),
        "transactionType": st.sampled_from(["PURCHASE", "REVERSAL", None, ""]),
    }
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40), st.sampled_from([1, 60, 180, 3600, 10**9]), st.booleans())
def test_cleaning_matches_brute_force(spark, rows, bucket, with_copies):
    recs = []
    for i, r in enumerate(rows):
        stamp = None if r["offset"] is None else (BASE + dt.timedelta(seconds=r["offset"])).isoformat()
        recs.append(
            {
                "txnId": i // 2 * 2 if with_copies and i % 2 else i,
                "accountNumber": r["accountNumber"],
                "merchantName": r["merchantName"],
                "transactionAmount": r["transactionAmount"],
                "transactionDateTime": stamp,
                "transactionType": r["transactionType"],
            }
        )
    if with_copies:
        # Rows sharing a txnId are identical copies.
        by_id = {}
        for r in recs:
            by_id.setdefault(r["txnId"], r)
        recs = [dict(by_id[r["txnId"]]) for r in recs]
    expected_kept, expected_gaps = brute_force(recs)
    df = records(spark, recs).repartition(3)
    got_kept = sorted(r["txnId"] for r in cleaning.clean_transactions(df, bucket_seconds=bucket).collect())
    got_gaps = sorted(
        (r["txnId"], r["multiSwipeDiffSeconds"]) for r in recurrence.swipe_gap_seconds(df, bucket_seconds=bucket, busy_records=4).collect()
    )
    assert got_kept == expected_kept
    assert got_gaps == expected_gaps


def test_cleaning_plan_has_one_scan_one_shuffle_and_no_join(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/card_txns.parquet")
    plan = cleaning.clean_transactions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1 and "Join" not in plan


def test_bins_sum_to_values_and_indicators_sum_to_one(spark, sf_small):
    from cardsieve.operators import features as feat
    from cardsieve.operators.profile import equal_width_histogram

    raw = spark.read.parquet(f"{sf_small}/card_txns.parquet")
    hist = equal_width_histogram(raw, "transactionAmount", 100)
    assert hist.agg(F.sum("count")).first()[0] == raw.where(F.col("transactionAmount").isNotNull()).count()
    cleaned = cleaning.clean_transactions(raw)
    state = feat.fit_features(cleaned)
    wide = feat.apply_features(cleaned, state)
    for col, inds in state.indicators.items():
        total = sum(F.col(c) for c in inds)
        assert wide.where(total != 1).count() == 0
    unit = (F.col("sin_tdom") ** 2 + F.col("cos_tdom") ** 2 - 1).cast("double")
    assert wide.where(F.abs(unit) > 1e-9).count() == 0
