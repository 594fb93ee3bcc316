import math

import pytest
from pyspark.sql import functions as F

from cardsieve.operators import features as feat
from cardsieve.operators import features_sql, profile
from cardsieve.operators.cleaning import clean_transactions
from cardsieve.operators.typing import cvv_match, parse_card_dates
from cardsieve.plans import features as jobs
from tests.compare import assert_same
from tests.rows import records, ts


def test_cvv_match_reads_integers(spark):
    df = records(
        spark,
        [
            {"txnId": 1, "cardCVV": "012", "enteredCVV": "12"},
            {"txnId": 2, "cardCVV": "012", "enteredCVV": "013"},
            {"txnId": 3, "cardCVV": "012", "enteredCVV": ""},
            {"txnId": 4, "cardCVV": None, "enteredCVV": None},
        ],
    )
    got = {r["txnId"]: r["m"] for r in df.select("txnId", cvv_match(df).alias("m")).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}


def test_card_dates(spark):
    df = records(
        spark,
        [
            {"txnId": 1, "currentExpDate": "06/2027"},
            {"txnId": 2, "currentExpDate": "6/2027"},
            {"txnId": 3, "currentExpDate": None, "accountOpenDate": "2015-02-30"},
            {"txnId": 4, "currentExpDate": "x", "accountOpenDate": " "},
        ],
    )
    got = {r["txnId"]: (r["currentExpDate"], r["accountOpenDate"]) for r in parse_card_dates(df).collect()}
    assert str(got[1][0]) == "2027-06-01" and str(got[2][0]) == "2027-06-01"
    assert got[3] == (None, None) and got[4] == (None, None)


def _cleaned(spark, rows):
    return clean_transactions(records(spark, rows))


def test_one_hot_levels_null_level_and_unseen_values(spark):
    # Made-up records: 5 channel levels plus a null, and a 6-level column.
    rows = []
    for i, ch in enumerate(["a", "b", "c", "d", "e", None]):
        rows.append({"txnId": i, "merchantName": f"m{i}", "transactionDateTime": ts(i * 3600), "acqCountry": ch,
                     "merchantCountryCode": f"X{i}"})
    cleaned = _cleaned(spark, rows)
    state = feat.fit_features(cleaned)
    assert state.levels["acqCountry"] == ["a", "b", "c", "d", "e", None]
    assert state.indicators["acqCountry"][-1] == "acqCountry_null"
    assert "merchantCountryCode" not in state.levels
    wide = feat.apply_features(cleaned, state)
    inds = state.indicators["acqCountry"]
    sums = wide.select(sum(F.col(c) for c in inds).alias("s")).distinct().collect()
    assert [r["s"] for r in sums] == [1]
    unseen = feat.apply_features(_cleaned(spark, [{"txnId": 99, "acqCountry": "zz", "transactionDateTime": ts(0)}]), state)
    assert unseen.select(*inds).first().asDict() == {c: 0 for c in inds}


def test_indicator_names_are_sanitised_and_unique():
    taken: set[str] = set()
    assert feat.indicator_names("c", ["a b", "a_b", None], taken) == ["c_a_b", "c_a_b_2", "c_null"]


def test_cyclical_uses_observed_maximum_and_nulls_on_zero(spark):
    # 2024-01-01 is a Monday, 2024-01-07 a Sunday.
    rows = [{"txnId": 1, "transactionDateTime": "2024-01-01T00:00:00"},
            {"txnId": 2, "merchantName": "n", "transactionDateTime": "2024-01-07T00:00:00"}]
    cleaned = _cleaned(spark, rows)
    wide = feat.apply_features(cleaned, feat.fit_features(cleaned))
    got = {r["txnId"]: r for r in wide.collect()}
    for r in got.values():
        assert r["cos_tdow"] == pytest.approx(1.0) and r["sin_tdow"] == pytest.approx(0.0, abs=1e-12)
        assert r["sin_tdom"] ** 2 + r["cos_tdom"] ** 2 == pytest.approx(1.0)
    mondays = _cleaned(spark, [{"txnId": 1, "transactionDateTime": "2024-01-01T00:00:00"}])
    wide = feat.apply_features(mondays, feat.fit_features(mondays))
    row = wide.first()
    assert row["tdow_norm"] is None and row["cos_tdow"] is None and row["sin_tdow"] is None
    assert row["tdom_norm"] == pytest.approx(2 * math.pi)


def test_empty_columns_dropped_constant_kept(spark):
    rows = [{"txnId": i, "merchantName": f"m{i}", "transactionDateTime": ts(i), "echoBuffer": "NA"} for i in range(3)]
    cleaned = _cleaned(spark, rows)
    state = feat.fit_features(cleaned)
    assert "echoBuffer" in state.dropped_empty
    assert "merchantCategoryCode" not in state.dropped_empty  # one repeated value is not empty
    assert state.levels["merchantCategoryCode"] == ["fuel"]


def test_state_round_trip(spark, tmp_path):
    state = feat.FeatureState(["a"], ["b"], {"max_day_of_week": 6}, {"c": 2}, {"c": ["x", None]}, {"c": ["c_x", "c_null"]})
    path = str(tmp_path / "state.json")
    state.save(spark, path)
    assert feat.FeatureState.load(spark, path) == state


def test_feature_table_on_data(spark, sf_small):
    long = jobs.extracted_features(spark, sf_small)
    cleaned_rows = jobs.stored_cleaned(spark, sf_small).count()
    per_feature = long.groupBy("feature").count().collect()
    assert {r["count"] for r in per_feature} == {cleaned_rows}
    names = {r["feature"] for r in per_feature}
    assert {"enteredCVVMatch", "cos_tdow", "transactionType_null"} <= names
    assert not ({"accountNumber", "customerId", "cardLast4Digits", "echoBuffer", "txnId"} & names)


def test_histogram_bins(spark):
    # Made-up values 0, 1, 10 and a null in 5 bins.
    df = spark.createDataFrame([(0.0,), (1.0,), (10.0,), (None,)], "v double")
    got = [(r["bin"], r["count"]) for r in profile.equal_width_histogram(df, "v", 5).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 1)]
    const = spark.createDataFrame([(3.0,), (3.0,)], "v double")
    rows = profile.equal_width_histogram(const, "v", 4).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == 3.5 and sum(r["count"] for r in rows) == 2


def test_column_profile_counts(spark, sf_small):
    raw = spark.read.parquet(f"{sf_small}/card_txns.parquet")
    prof = {r["column_name"]: r for r in profile.column_profile(raw).collect()}
    assert prof["txnId"]["n_distinct"] == raw.select("txnId").distinct().count()
    assert prof["echoBuffer"]["non_null"] == 0 and prof["cardPresent"]["kind"] == "other"
    approx = {r["column_name"]: r["approx_distinct"] for r in profile.approx_column_cardinality(raw).collect()}
    for c, r in prof.items():
        assert abs(approx[c] - r["n_distinct"]) <= 0.05 * r["n_distinct"]


def test_leakage_drop_requires_the_columns(spark):
    import pytest as _pytest

    df = records(spark, [{"txnId": 1, "transactionDateTime": ts(0)}]).drop("customerId")
    with _pytest.raises(ValueError):
        feat.prepared(df)


SQL_CASES = [
    (jobs.parsed_card_dates, "CARD_DATES_SQL"),
    (jobs.cvv_match_flags, "CVV_MATCH_SQL"),
    (jobs.calendar_parts, "CALENDAR_PARTS_SQL"),
    (jobs.cycle_maxima, "CYCLE_MAXIMA_SQL"),
    (jobs.cyclical_time_features, "CYCLICAL_TIME_FEATURES_SQL"),
    (jobs.table_shape, "TABLE_SHAPE_SQL"),
    (jobs.amount_histogram, "AMOUNT_HISTOGRAM_SQL"),
    (jobs.multi_swipe_gap_histogram, "GAP_HISTOGRAM_SQL"),
    (jobs.column_profile, "COLUMN_PROFILE_SQL"),
    (jobs.empty_columns, "EMPTY_COLUMNS_SQL"),
    (jobs.categorical_columns, "CATEGORICAL_COLUMNS_SQL"),
    (jobs.one_hot_levels, "ONE_HOT_LEVELS_SQL"),
    (jobs.one_hot_indicators, "ONE_HOT_INDICATORS_SQL"),
]


@pytest.mark.parametrize("job,sql_name", SQL_CASES, ids=[n for _, n in SQL_CASES])
def test_matches_reference_sql(spark, odd_dir, job, sql_name):
    from cardsieve.operators import features_sql
    from tests.compare import assert_same

    assert_same(job(spark, odd_dir), getattr(features_sql, sql_name), odd_dir, ["card_txns"])


def test_features_without_any_entered_cvv_or_event_time(spark):
    from cardsieve.operators.cleaning import clean_transactions
    from cardsieve.operators.features import apply_features, fit_features
    from tests.rows import records

    for missing in ({"enteredCVV": None, "transactionDateTime": "2025-01-02T03:04:05"}, {"transactionDateTime": None}):
        cleaned = clean_transactions(records(spark, [{"txnId": i, **missing} for i in range(3)]))
        wide = apply_features(cleaned, fit_features(cleaned))
        assert {"enteredCVVMatch", "cos_tdom", "txn_day_of_week"} <= set(wide.columns)
        assert len(wide.collect()) == 3 and not set(missing) - {"transactionDateTime"} & set(wide.columns)


@pytest.mark.parametrize("job, sql", [(jobs.extracted_features, features_sql.EXTRACTED_FEATURES_SQL), (jobs.model_matrix, features_sql.MODEL_MATRIX_SQL)])
def test_feature_values_match_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small, ["card_txns"])


def test_every_column_has_one_role(spark, sf_small):
    rows = jobs.feature_column_roles(spark, sf_small).collect()
    roles = {r.column_name: r.role for r in rows}
    assert len(roles) == len(rows)
    some = {"txnId": "id", "isFraud": "label", "accountNumber": "leakage", "merchantCity": "empty", "acqCountry": "encoded"}
    some |= {"merchantName": "excluded", "currentExpDate": "excluded", "cardCVV": "feature", "cos_tdom": "feature"}
    assert {c: roles[c] for c in some} == some
    features = {r.feature for r in jobs.model_matrix(spark, sf_small).select("feature").distinct().collect()}
    assert {c for c, role in roles.items() if role == "feature"} == features
