"""Preparation of a training corpus from ``documents``, stage by stage.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; all but
the last return the columns of the documents. A stage's rows are written
before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardsieve.llm import stages
from cardsieve.plans.tables import read_table
from cardsieve.session import stored

STAGES = [
    ("identify languages", stages.with_known_language),
    ("remove repeated lines", stages.without_repeated_lines),
    ("remove near duplicates", stages.without_near_duplicates),
    ("mix sources", stages.mixed_to_weights),
    ("tokenize", stages.tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
