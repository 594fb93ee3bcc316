"""Feature and profiling jobs over a folder holding the raw ``card_txns`` table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import features as feat
from cardsieve.operators import profile, recurrence
from cardsieve.operators.cleaning import clean_transactions
from cardsieve.operators.typing import cvv_match, parse_card_dates as _parse_dates
from cardsieve.plans.tables import card_txns
from cardsieve.schema import EVENT_TIME, LEAKAGE_COLUMNS, NA_TOKENS, TXN_ID
from cardsieve.session import new_run_dir, stored
from cardsieve.sources.stage import read_stage_table, write_stage_table


def stored_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned records as a table in the shared folder, from which fitting and applying read the columns they need."""
    return stored(clean_transactions(card_txns(spark, data_dir)), "cleaned")


def _fitted(spark: SparkSession, data_dir: str) -> tuple[DataFrame, feat.FeatureState]:
    cleaned = stored_cleaned(spark, data_dir)
    return cleaned, feat.fit_features(cleaned)


def extracted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job into a fresh shared folder; returns its table in long form: ``txnId, feature, num, text``."""
    _, outputs = run_feature_extraction(stored_cleaned(spark, data_dir), new_run_dir(spark, "features"))
    return feat.to_long(read_stage_table(spark, outputs.features))


def parsed_card_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parse_dates(clean_transactions(card_txns(spark, data_dir)))


def cvv_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_transactions(card_txns(spark, data_dir))
    return cleaned.select(TXN_ID, cvv_match(cleaned).alias(feat.CVV_MATCH))


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = clean_transactions(card_txns(spark, data_dir))
    return cleaned.select(TXN_ID, *feat.calendar_columns(F.col(EVENT_TIME)))


def cycle_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return _maxima(clean_transactions(card_txns(spark, data_dir)))


def _maxima(cleaned: DataFrame) -> DataFrame:
    t = F.col(EVENT_TIME)
    return cleaned.agg(*[F.max(fn(t)).cast("int").alias(m) for _, _, fn, m in feat.CALENDAR_PARTS])


def cyclical_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    times = stored(clean_transactions(card_txns(spark, data_dir)).select(TXN_ID, EVENT_TIME), "event-times")
    parts = times.select(TXN_ID, *feat.calendar_columns(F.col(EVENT_TIME)))
    cyc = feat.cyclical_columns(_maxima(times).first().asDict())
    return parts.select("*", *cyc[:3]).select("*", *cyc[3:]).select(TXN_ID, *feat.CYCLICAL_COLUMNS)


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = _fitted(spark, data_dir)
    return levels_table(spark, state)


def levels_table(spark: SparkSession, state: feat.FeatureState) -> DataFrame:
    rows = [
        (c, level, pos, ind)
        for c in state.levels
        for pos, (level, ind) in enumerate(zip(state.levels[c], state.indicators[c]), start=1)
    ]
    return spark.createDataFrame(rows, "source_column string, level string, position int, indicator string")


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, state = _fitted(spark, data_dir)
    wide = feat.apply_features(cleaned, state)
    names = [n for c in state.levels for n in state.indicators[c]]
    if not names:
        return spark.createDataFrame([], "txnId bigint, indicator string, value int")
    structs = [F.struct(F.lit(n).alias("indicator"), F.col(n).alias("value")) for n in names]
    return wide.select(TXN_ID, F.explode(F.array(*structs)).alias("p")).select(TXN_ID, "p.indicator", "p.value")


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, state = _fitted(spark, data_dir)
    return feat.model_matrix(feat.apply_features(cleaned, state))


def feature_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned, state = _fitted(spark, data_dir)
    wide = feat.apply_features(cleaned, state)
    return spark.createDataFrame(feat.column_roles(cleaned.columns, wide, state), "column_name string, role string")


def empty_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned columns (leakage and id left out) with no value once blanks and NA tokens count as null."""
    cleaned = clean_transactions(card_txns(spark, data_dir))
    cols = [c for c in cleaned.columns if c != TXN_ID and c not in LEAKAGE_COLUMNS]
    from cardsieve.operators.typing import normalise_missing_text

    counts = profile.non_null_counts(normalise_missing_text(cleaned.select(*cols), NA_TOKENS))
    return spark.createDataFrame([(c,) for c in cols if counts[c] == 0], "column_name string")


def categorical_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    _, state = _fitted(spark, data_dir)
    rows = [
        (c, n, "one_hot" if n <= feat.ONE_HOT_LIMIT else "high") for c, n in state.text_cardinality.items()
    ]
    return spark.createDataFrame(rows, "column_name string, n_distinct bigint, category string")


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_shape(card_txns(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile(card_txns(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_column_cardinality(card_txns(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    return profile.equal_width_histogram(card_txns(spark, data_dir), "transactionAmount", bins)


def multi_swipe_gap_histogram(spark: SparkSession, data_dir: str, bins: int = 300) -> DataFrame:
    gaps = stored(recurrence.near_repeats(card_txns(spark, data_dir)).select(recurrence.GAP), "near-gaps")
    return profile.equal_width_histogram(gaps, recurrence.GAP, bins)


@dataclass
class FeatureOutputs:
    state: str
    features: str
    report: str


def run_feature_extraction(cleaned: DataFrame, out_dir: str) -> tuple[feat.FeatureState, FeatureOutputs]:
    """The feature job: fit, save the state, write the wide feature table and a report of the fit."""
    spark = cleaned.sparkSession
    state = feat.fit_features(cleaned)
    outputs = FeatureOutputs(f"{out_dir}/feature_state.json", f"{out_dir}/features", f"{out_dir}/feature_report")
    state.save(spark, outputs.state)
    write_stage_table(feat.apply_features(cleaned, state), outputs.features)
    report = [(c, "dropped_empty", None) for c in state.dropped_empty] + [
        (c, "text_cardinality", n) for c, n in state.text_cardinality.items()
    ]
    write_stage_table(spark.createDataFrame(report, "column_name string, item string, value bigint"), outputs.report)
    return state, outputs
