import numpy as np
import pytest

from cardsieve.operators.auc_bounds import roc_auc_bounds


def area(pos, neg):
    pos, neg = np.sort(pos), np.sort(neg)
    return (np.searchsorted(neg, pos, "left") + np.searchsorted(neg, pos, "right")).sum() / 2 / len(pos) / len(neg)


def test_missing_classes_and_nulls(spark):
    one = spark.createDataFrame([(True, 1.0), (True, 2.0), (False, None)], "y boolean, s double")
    assert tuple(roc_auc_bounds(one, "y", "s").first()) == (None,) * 3
    assert tuple(roc_auc_bounds(one.limit(0), "y", "s").first()) == (None,) * 3
    apart = spark.createDataFrame([(True, 2.0), (None, 1.0)], "y boolean, s double")
    assert tuple(roc_auc_bounds(apart, "y", "s").first()) == (1.0,) * 3
