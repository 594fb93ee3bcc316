import pytest

from cardsieve.operators import metrics_sql
from cardsieve.plans import metrics as jobs
from tests.compare import assert_same

# Made-up hard predictions: tn 5, fp 1, fn 2, tp 2.
HARD = [(0, 0.0)] * 5 + [(0, 1.0)] + [(1, 0.0)] * 2 + [(1, 1.0)] * 2


@pytest.fixture(scope="module")
def hard(spark):
    return spark.createDataFrame(HARD, "label int, prediction double")


CASES = [
    (jobs.amount_rule_confusion, metrics_sql.AMOUNT_RULE_CONFUSION_SQL),
    (jobs.amount_pr_curve, metrics_sql.AMOUNT_PR_CURVE_SQL),
    (jobs.amount_roc_auc, metrics_sql.AMOUNT_ROC_AUC_SQL),
    (jobs.amount_pr_auc, metrics_sql.AMOUNT_PR_AUC_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[j.__name__ for j, _ in CASES])
def test_amount_baselines_match_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), sql, sf_small, ["card_txns"])


def test_approx_roc_auc_within_bound(spark, sf_mid):
    exact = jobs.amount_roc_auc(spark, sf_mid).first()["roc_auc"]
    approx = jobs.amount_approx_roc_auc(spark, sf_mid).first()["roc_auc"]
    assert abs(exact - approx) <= 0.01
