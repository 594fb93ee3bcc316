import pytest
from pyspark.sql import functions as F

from cardsieve.operators import features as feat
from cardsieve.plans.features import stored_cleaned
from cardsieve.sources import fs


@pytest.fixture(scope="module")
def cleaned(spark, sf_small):
    one_level = F.when(F.col("txnId") % 2 == 0, "x")
    return stored_cleaned(spark, sf_small).withColumn("merchantCity", one_level).withColumn("creditLimit", F.lit(500.0))


def columns(cleaned, **options):
    state = feat.fit_features(cleaned, feat.FeatureOptions(**options))
    return state, feat.apply_features(cleaned, feat.FeatureState.from_json(state.to_json()))


def test_each_option_changes_only_its_own_columns(cleaned):
    _, before = columns(cleaned)
    _, without_helpers = columns(cleaned, drop_helpers=True)
    assert set(before.columns) - set(without_helpers.columns) == set(feat.HELPER_COLUMNS)

    state, varied = columns(cleaned, drop_constant=True)
    assert {"creditLimit", "merchantCity"} <= set(state.dropped_constant)
    gone = set(before.columns) - set(varied.columns)
    assert {"creditLimit", "merchantCity_x", "merchantCity_null"} <= gone and not set(varied.columns) - set(before.columns)
    typed = feat.prepared(cleaned)
    for c in state.dropped_constant:
        assert typed.select(c).dropna().distinct().count() == 1
    assert feat.LABEL in varied.columns

    _, periodic = columns(cleaned, true_periods=True)
    assert periodic.columns == before.columns
    full_turns = periodic.select(F.max(F.col("tdow_norm")), F.max("txn_day_of_week")).first()
    assert full_turns[0] == pytest.approx(2 * 3.141592653589793 * full_turns[1] / 7)

    state = feat.fit_features(cleaned, feat.FeatureOptions(embed_text=True))
    assert "merchantName" in state.embedded
    with pytest.raises(ValueError):
        feat.apply_features(cleaned, state)
