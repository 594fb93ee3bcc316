import random

import pytest

from cardsieve.operators.drift import feature_shift
from cardsieve.operators.features import apply_features, fit_features, model_feature_columns
from cardsieve.plans.drift import feature_shift_report
from cardsieve.plans.features import stored_cleaned
from cardsieve.plans.tables import card_txns


def shift(old, new):
    """The distance by its definition, at every value."""

    def nulls(side):
        return side.count(None) / len(side) if side else None

    a, b = ([round(x, 6) for x in side if x is not None] for side in (old, new))
    gaps = [abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in {*a, *b}] if a and b else [None]
    return nulls(old), nulls(new), max(gaps)


def test_equals_the_definition(spark):
    rng = random.Random(3)
    sides = [{f: [rng.choice([None, rng.gauss(i * s, 2), 0.0, -0.0, float(rng.randrange(4))]) for _ in range(200)] for i, f in enumerate("abcd")} for s in (0, 1)]
    sides[0] |= {"same": [1.0, 2.0], "gone": [1.0], "null": [None], "far": [1.0]}
    sides[1] |= {"same": [1.0, 2.0] * 3, "null": [1.0, None], "far": [2.0, 3.0]}
    frames = [spark.createDataFrame([(f, v) for f, values in side.items() for v in values], "feature string, value double").repartition(6) for side in sides]
    got = {r[0]: tuple(r)[1:] for r in feature_shift(*frames).collect()}
    assert got.keys() == sides[0].keys() | sides[1].keys()
    for feature, found in got.items():
        assert found == pytest.approx(shift(sides[0].get(feature, []), sides[1].get(feature, []))), feature
    assert got["same"][2] == 0 and got["far"][2] == 1 and got["gone"] == (0, None, None)


def test_report_has_every_model_feature(spark, sf_small):
    raw, cleaned = card_txns(spark, sf_small), stored_cleaned(spark, sf_small)
    features = model_feature_columns(apply_features(cleaned, fit_features(cleaned)))
    same = feature_shift_report(raw, raw).collect()
    assert sorted(r.feature for r in same) == sorted(features)
    assert {r.max_distance for r in same} <= {0.0, None}
    nothing_new = feature_shift_report(raw, raw.limit(0)).collect()
    assert len(nothing_new) == len(features) and {(r.new_null_share, r.max_distance) for r in nothing_new} == {(None, None)}
