import pytest
from pyspark.sql import functions as F

from cardsieve.operators import cleaning, cleaning_sql, recurrence
from cardsieve.plans import cleaning as jobs
from tests.compare import assert_same
from tests.rows import records, ts

# Made-up records: one account and amount; (txnId, merchant, offset seconds, type, expected gap, kept).
EDGE_CASES = [
    (1, "a", 0, "PURCHASE", 0, True),
    (2, "b", 0, "PURCHASE", 0, True),
    (3, "b", 60, "PURCHASE", 60, False),
    (4, "b", 240, "PURCHASE", 180, False),
    (5, "b", 421, "PURCHASE", 181, True),
    (6, "c", 0, "PURCHASE", 0, True),
    (7, "c", 0, "PURCHASE", 0, True),
    (8, "d", 0, "PURCHASE", 0, True),
    (9, "d", 100, "REVERSAL", 100, False),
    (10, "d", 200, "PURCHASE", 100, False),
    (11, None, 0, "PURCHASE", 0, True),
    (12, None, 30, "PURCHASE", 0, True),
    (13, "e", 0, None, 0, True),
    (14, "f", 0, "PURCHASE", 0, True),
    (15, "f", 60, "PURCHASE", 60, False),
    (16, "f", 60, "PURCHASE", 0, True),
    (17, "g", None, "PURCHASE", 0, True),
    (18, "g", 0, "PURCHASE", 0, True),
    (19, "   ", 0, "PURCHASE", 0, True),
    (20, "   ", 5, "PURCHASE", 0, True),
]


@pytest.fixture(scope="module")
def edge_raw(spark):
    rows = [
        {"txnId": i, "merchantName": m, "transactionDateTime": ts(o), "transactionType": t}
        for i, m, o, t, _, _ in EDGE_CASES
    ]
    # Made-up malformed event times: a space for T, a trailing Z, a date alone, February 30.
    for i, bad in enumerate(["2024-01-01 00:00:00", "2024-01-01T00:00:00Z", "2024-01-01", "2024-02-30T00:00:00"]):
        rows.append({"txnId": 100 + i, "merchantName": "h", "transactionDateTime": bad})
    return records(spark, rows)


@pytest.mark.parametrize("bucket", [1, 60, 3600, 10**9])
def test_edge_case_gaps_and_fates(spark, edge_raw, bucket):
    got = {r["txnId"]: r["multiSwipeDiffSeconds"] for r in recurrence.swipe_gap_seconds(edge_raw, bucket_seconds=bucket, busy_records=1).collect()}
    assert got == {i: g for i, _, _, _, g, _ in EDGE_CASES}
    kept = {r["txnId"] for r in cleaning.clean_transactions(edge_raw, bucket_seconds=bucket).collect()}
    assert kept == {i for i, *_, k in EDGE_CASES if k}


def test_malformed_times_are_rejected_with_reason(spark, edge_raw):
    rejects = {r["txnId"]: r["reason"] for r in cleaning.cleaning_rejects(edge_raw).collect()}
    assert {rejects[100 + i] for i in range(4)} == {"malformed_time"}
    assert rejects[9] == "reversal" and rejects[3] == "multi_swipe"
    shape = cleaning.clean_shape_report(edge_raw).first()
    assert shape["input_rows"] == shape["malformed_rows"] + shape["reversal_rows"] + shape["multi_swipe_rows"] + shape["output_rows"]


def test_cleaned_plus_rejects_rebuild_the_input(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    kept = cleaning.clean_transactions(raw).select("txnId")
    rejected = cleaning.cleaning_rejects(raw).select("txnId")
    assert kept.unionByName(rejected).exceptAll(raw.select("txnId")).count() == 0
    assert raw.select("txnId").exceptAll(kept.unionByName(rejected)).count() == 0


def test_chains_are_independent_of_bucket_size(spark, odd_dir):
    raw = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    a = recurrence.multi_swipe_chains(raw, bucket_seconds=180, busy_records=1)
    b = recurrence.multi_swipe_chains(raw, bucket_seconds=10**9)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


ORACLE_CASES = [
    (jobs.cleaned_transactions, cleaning_sql.CLEANED_TRANSACTIONS_SQL),
    (jobs.swipe_gap_seconds, cleaning_sql.SWIPE_GAP_SECONDS_SQL),
    (jobs.recurrence_counts, cleaning_sql.RECURRENCE_COUNTS_SQL),
    (jobs.annotated_recurrence, cleaning_sql.ANNOTATED_RECURRENCE_SQL),
    (jobs.near_repeats, cleaning_sql.NEAR_REPEATS_SQL),
    (jobs.cleaning_rejects, cleaning_sql.CLEANING_REJECTS_SQL),
    (jobs.clean_shape_report, cleaning_sql.CLEAN_SHAPE_REPORT_SQL),
    (jobs.sorted_transactions, cleaning_sql.SORTED_TRANSACTIONS_SQL),
    (jobs.multi_swipe_chains, cleaning_sql.MULTI_SWIPE_CHAINS_SQL),
    (jobs.cleaning_by_account, cleaning_sql.CLEANING_BY_ACCOUNT_SQL),
    (jobs.cleaning_by_merchant, cleaning_sql.CLEANING_BY_MERCHANT_SQL),
    (jobs.daily_cleaning_summary, cleaning_sql.DAILY_CLEANING_SUMMARY_SQL),
    (jobs.stage_table_round_trip, cleaning_sql.CLEANED_TRANSACTIONS_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLE_CASES, ids=[j.__name__ for j, _ in ORACLE_CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, job, sql, folder):
    data = request.getfixturevalue(folder)
    assert_same(job(spark, data), sql, data, ["card_txns"])


def test_preview_takes_five_smallest_distinct_ids(spark, odd_dir):
    df = jobs.preview_cleaned(spark, odd_dir)
    cleaned = jobs.cleaned_transactions(spark, odd_dir)
    smallest = [r[0] for r in cleaned.select("txnId").distinct().orderBy("txnId").limit(5).collect()]
    got = df.select("position", "txnId").collect()
    assert sorted({(r["position"], r["txnId"]) for r in got}) == list(zip(range(1, 6), smallest))
    copies = cleaned.where(F.col("txnId").isin(smallest)).count()
    assert df.count() == copies


@pytest.mark.parametrize("busy_records", [1, 5, 10**9])
def test_recurrence_does_not_depend_on_which_keys_are_split(spark, odd_dir, busy_records):
    raw = spark.read.parquet(f"{odd_dir}/card_txns.parquet")
    got = recurrence.annotate_recurrence(raw, busy_records=busy_records)
    assert_same(got, cleaning_sql.ANNOTATED_RECURRENCE_SQL, odd_dir, ["card_txns"])
