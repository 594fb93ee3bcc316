"""Metric jobs: a fixed amount rule and the amount itself as baseline scorers on cleaned records.

The amount is the classic first fraud signal; scoring it against the label
gives the baseline any trained model has to beat, and exercises the metric
operators on every cleaned record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsieve.operators import auc_bounds, metrics
from cardsieve.operators.cleaning import clean_transactions
from cardsieve.plans.tables import card_txns
from cardsieve.schema import LABEL
from cardsieve.session import cut_lineage

AMOUNT_RULE_THRESHOLD = 150.0
SCORE = "transactionAmount"


def amount_rule_confusion(spark: SparkSession, data_dir: str, threshold: float = AMOUNT_RULE_THRESHOLD) -> DataFrame:
    """Confusion matrix of the rule 'amount above threshold' against the fraud label."""
    cleaned = clean_transactions(card_txns(spark, data_dir))
    pred = (F.col(SCORE) > F.lit(threshold)).cast("int")
    return metrics.confusion_matrix(cleaned.withColumn("_pred", F.coalesce(pred, F.lit(0))), LABEL, "_pred")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return cut_lineage(clean_transactions(card_txns(spark, data_dir)).select(LABEL, SCORE))


def amount_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_curve(_scored(spark, data_dir), LABEL, SCORE)


def amount_pr_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.pr_auc(_scored(spark, data_dir), LABEL, SCORE)


def amount_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_auc(_scored(spark, data_dir), LABEL, SCORE)


def amount_approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.approx_roc_auc(_scored(spark, data_dir), LABEL, SCORE)


def amount_roc_auc_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The area under the ROC curve of the amount, with its 95% range."""
    return auc_bounds.roc_auc_bounds(_scored(spark, data_dir), LABEL, SCORE)
