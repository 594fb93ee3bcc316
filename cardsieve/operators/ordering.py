"""Global order and previews without pulling data into one task.

``with_positions`` numbers rows 1..n in a total order. A window without
``partitionBy`` would move every row into one task, so instead the rows are
range-partitioned by the sort (``orderBy``), tagged with their partition and
offset inside it, and each partition's start offset comes from the partition
sizes: one number per partition, which is the only thing the driver sees.
The tagged rows are checkpointed first so that the sizes and the tags come
from the same, fixed partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.session import cut_lineage

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its lower 33 bits


def with_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` with a 1-based ``name`` column following ``order`` (which must be total)."""
    tagged = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rix", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").count().collect()
    offsets, running = [], 0
    for row in sorted(sizes, key=lambda r: r["_pid"]):
        offsets.append((row["_pid"], running))
        running += row["count"]
    schema = T.StructType([T.StructField("_pid", T.IntegerType()), T.StructField("_offset", T.LongType())])
    # One row per partition: a size bounded by the partition count, safe to broadcast.
    offset_df = df.sparkSession.createDataFrame(offsets, schema)
    row_in_part = F.col("_rix") - F.shiftleft(F.col("_pid").cast("bigint"), _ROW_BITS)
    out = tagged.join(F.broadcast(offset_df), "_pid").withColumn(
        name, (F.col("_offset") + row_in_part + 1).cast("bigint")
    )
    return out.drop("_pid", "_rix", "_offset")


def smallest_distinct(df: DataFrame, col: str, k: int) -> list:
    """The ``k`` smallest distinct non-null values of ``col``, exactly.

    Each round is a top-k (per-partition top-k, then a merge) over the values
    above the last one found, so the driver only ever holds k values. Repeated
    values can hide distinct ones in a round; further rounds pick them up.
    """
    found: list = []
    values = df.select(col).where(F.col(col).isNotNull())
    while len(found) < k:
        need = k - len(found)
        cand = values if not found else values.where(F.col(col) > F.lit(found[-1]))
        batch = [r[0] for r in cand.orderBy(col).limit(need).collect()]
        if not batch:
            break
        for v in batch:
            if not found or v != found[-1]:
                found.append(v)
    return found[:k]


def preview_by(df: DataFrame, col: str, k: int = 5, name: str = "position") -> DataFrame:
    """Rows whose ``col`` is among the k smallest distinct values, with their 1-based rank."""
    values = smallest_distinct(df, col, k)
    if not values:
        return df.withColumn(name, F.lit(None).cast("int")).where(F.lit(False)).select(name, *df.columns)
    rank = F.lit(None).cast("int")
    for i, v in enumerate(values, start=1):
        rank = F.when(F.col(col) == F.lit(v), F.lit(i)).otherwise(rank)
    return df.where(F.col(col).isin(values)).select(rank.alias(name), *df.columns)


def running_totals(df: DataFrame, order: Column, columns: Sequence[str], prefix: str = "before_") -> DataFrame:
    """Add, for each column, the sum over all rows strictly before each row in ``order``.

    Rows are range-partitioned by ``order``; inside a partition a window keyed
    by the partition id gives the local running sum, and the totals of earlier
    partitions (one number per partition and column) are added as an offset.
    """
    ordered = df.orderBy(order).withColumn("_pid", F.spark_partition_id())
    ordered = cut_lineage(ordered)
    sums = ordered.groupBy("_pid").agg(*[F.sum(c).alias(c) for c in columns]).collect()
    running = {c: 0 for c in columns}
    rows = []
    for r in sorted(sums, key=lambda r: r["_pid"]):
        rows.append((r["_pid"], *[running[c] for c in columns]))
        for c in columns:
            running[c] += r[c] or 0
    schema = T.StructType(
        [T.StructField("_pid", T.IntegerType())] + [T.StructField(f"_off_{c}", T.LongType()) for c in columns]
    )
    offsets = df.sparkSession.createDataFrame(rows, schema)
    from pyspark.sql import Window

    w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    out = ordered.join(F.broadcast(offsets), "_pid")
    for c in columns:
        out = out.withColumn(f"{prefix}{c}", (F.col(f"_off_{c}") + F.coalesce(F.sum(c).over(w), F.lit(0))).cast("bigint"))
    return out.drop("_pid", *[f"_off_{c}" for c in columns])
