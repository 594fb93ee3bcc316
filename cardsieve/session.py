"""Session-level helpers: the shared folder for job outputs and lineage cuts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cardsieve.sources import fs


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, taken from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and checkpoints below it, so they survive
    the loss of an executor. The setting is read, never set, here.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; cardsieve needs a shared folder for its outputs")
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, prefix: str) -> str:
    """A fresh, unique folder path below the shared folder (not created)."""
    return f"{shared_dir(spark)}/cardsieve/{prefix}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the shared folder if it has none."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder: recomputation after an executor loss reads it back."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings that hold within the block."""
    before = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20


def bound_text_batches(spark: SparkSession) -> None:
    """Let long texts reach Python a few megabytes at a time, unless the session has a limit of its own."""
    if spark.conf.get(ARROW_BATCH, None) is None:
        spark.conf.set(ARROW_BATCH, str(ARROW_BATCH_BYTES))


#: A step's shuffle files go once its table is written, and long texts reach Python a few megabytes at a time.
STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    ARROW_BATCH: str(ARROW_BATCH_BYTES),
}


#: Where ``stored`` notes its folders while ``stored_alone`` is at work.
_on_the_way: ContextVar[list[str] | None] = ContextVar("on_the_way", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a fresh folder below the shared folder and return the written table.

    Later steps read only the columns they need, and a lost executor costs
    no recomputation of what came before.
    """
    path = new_run_dir(df.sparkSession, name)
    with settings(df.sparkSession, STEP_SETTINGS):
        df.write.parquet(path)
    if (noted := _on_the_way.get()) is not None:
        noted.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """What ``make`` returns as a stored table; the tables that it stored on the way are deleted."""
    noted: list[str] = []
    token = _on_the_way.set(noted)
    try:
        df = make()
    finally:
        _on_the_way.reset(token)
    result = stored(df, name)
    for path in noted:
        fs.delete_own(df.sparkSession, path)
    return result
