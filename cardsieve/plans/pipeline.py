"""The end-to-end fraud report from raw feed files: load, clean, extract features, train and report.

Each stage writes its table as a committed stage table below ``out_dir`` and
the next stage reads it back, so a restart resumes at the first stage without
a commit and a finished stage is never rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.operators import features as feat
from cardsieve.plans.cleaning import cleaned_table, run_cleaning
from cardsieve.plans.ingest import ingest_feed
from cardsieve.plans.model import holdout_report
from cardsieve.sources import fs
from cardsieve.sources.stage import has_stage_table, read_stage_table, write_stage_table


def fraud_report_from_feed(spark: SparkSession, feed_root: str, out_dir: str) -> DataFrame:
    """Run or resume the whole pipeline over the JSON-lines files below ``feed_root``; returns the report row."""
    raw = ingest_feed(spark, feed_root, f"{out_dir}/ingest")
    clean_dir = f"{out_dir}/clean"
    if not has_stage_table(spark, f"{clean_dir}/report"):
        run_cleaning(raw, clean_dir)
    cleaned = cleaned_table(raw, clean_dir)
    feat_dir = f"{out_dir}/features"
    if not has_stage_table(spark, f"{feat_dir}/features"):
        # As a stage table the state is committed whole, so a stop while it is written leaves nothing to stumble over.
        if not has_stage_table(spark, f"{feat_dir}/state"):
            fitted = feat.fit_features(cleaned).to_json()
            write_stage_table(spark.createDataFrame([(fitted,)], "state string"), f"{feat_dir}/state")
        state = feat.FeatureState.from_json(read_stage_table(spark, f"{feat_dir}/state").first()["state"])
        write_stage_table(feat.apply_features(cleaned, state), f"{feat_dir}/features")
    wide = read_stage_table(spark, f"{feat_dir}/features")
    report_dir = f"{out_dir}/report"
    if not has_stage_table(spark, report_dir):
        attempt = f"{out_dir}/model-{len(fs.list_names(spark, out_dir))}"
        write_stage_table(holdout_report(wide, attempt), report_dir)
    return read_stage_table(spark, report_dir)
