"""The job that compares new records with those a classifier was trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.operators import features as feat
from cardsieve.operators.cleaning import clean_transactions
from cardsieve.operators.drift import feature_shift
from cardsieve.session import stored


def feature_shift_report(history_raw: DataFrame, new_raw: DataFrame) -> DataFrame:
    """One row per model feature: null shares of both sides, and the largest distance between their values.

    Each side is cleaned on its own. The features are those fitted on the
    history, so a level that only new records have shows as a shift of the others.
    """
    history = stored(clean_transactions(history_raw), "history")
    state = feat.fit_features(history)
    wide, new = feat.apply_features(history, state), feat.apply_features(clean_transactions(new_raw), state)
    names = history.sparkSession.createDataFrame([(f,) for f in feat.model_feature_columns(wide)], "feature string")
    found = feature_shift(feat.model_matrix(wide), feat.model_matrix(new))
    return names.join(F.broadcast(found), "feature", "left")  # a row per feature
