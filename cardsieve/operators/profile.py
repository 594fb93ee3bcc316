"""Column profiles, shapes and histograms.

Exact distinct counts use one unpivot of the profiled columns to
``(column, value-as-text)`` pairs, a distinct and a count per column: one
shuffle of distinct pairs, with map-side de-duplication first. (Several
``count_distinct`` calls in one ``agg`` would expand every row once per column
in the same way, but as separate aggregation branches.) Approximate counts use
HyperLogLog sketches (Apache DataSketches, ``hll_sketch_agg``), merged
map-side, so they cost one pass and no shuffle of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsieve.functions import blank_to_null


def blanks_to_null(df: DataFrame) -> DataFrame:
    return df.select(
        *[
            blank_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def table_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats counted) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select("n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def _canonical_text(f: T.StructField):
    c = F.col(f.name)
    if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
        # -0.0 and 0.0 are one value, as in a grouping.
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: ``column_name, n_distinct`` (0 for all-null columns)."""
    columns = columns if columns is not None else df.columns
    spark = df.sparkSession
    if not columns:
        return spark.createDataFrame([], "column_name string, n_distinct bigint")
    fields = [df.schema[c] for c in columns]
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("c"), _canonical_text(f).alias("v")) for f in fields])
        ).alias("p")
    ).select("p.c", "p.v")
    counted = pairs.where(F.col("v").isNotNull()).distinct().groupBy("c").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(F.broadcast(counted), names.column_name == counted.c, "left").select(
        "column_name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_distinct")
    )


def _kind(dt: T.DataType) -> str:
    if isinstance(dt, T.NumericType):
        return "numeric"
    if isinstance(dt, T.StringType):
        return "string"
    return "other"


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column: SQL type, kind, non-null count and exact distinct count; blank text counts as null."""
    df = blanks_to_null(raw)
    spark = df.sparkSession
    non_null = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns])
    non_null_long = non_null.unpivot([], df.columns, "column_name", "non_null")
    meta = spark.createDataFrame(
        [(f.name, f.dataType.simpleString(), _kind(f.dataType)) for f in raw.schema.fields],
        "column_name string, data_type string, kind string",
    )
    return (
        meta.join(non_null_long, "column_name")
        .join(distinct_counts(df), "column_name")
        .select("column_name", "data_type", "kind", F.col("non_null").cast("bigint"), "n_distinct")
    )


def sketch_input(f: T.StructField):
    """A column in a type the HLL sketch accepts: integers as they are, other values as canonical text."""
    if isinstance(f.dataType, (T.LongType, T.IntegerType, T.StringType)):
        return F.col(f.name)
    if isinstance(f.dataType, (T.ShortType, T.ByteType)):
        return F.col(f.name).cast("int")
    return _canonical_text(f)


def approx_distinct(c, lg_k: int = 14):
    """HLL estimate of distinct non-null values (relative standard error about 0.8% at lg_k 14)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("double")


def approx_column_cardinality(raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per column: HyperLogLog estimate of distinct non-null values (blank text as null)."""
    df = blanks_to_null(raw)
    est = df.agg(*[approx_distinct(sketch_input(f), lg_k).alias(f.name) for f in df.schema.fields])
    return est.unpivot([], df.columns, "column_name", "approx_distinct")


def non_null_counts(df: DataFrame) -> dict[str, int]:
    """Non-null values per column, as a dictionary (one number per column)."""
    row = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).first()
    return {c: int(row[c]) for c in df.columns}


def equal_width_histogram(df: DataFrame, col: str, bins: int) -> DataFrame:
    """``bin, lower, upper, count`` over the non-null values of ``col``; empty bins count 0.

    Bins span the minimum to the maximum (±0.5 around a constant); the last bin
    is closed. The range is one small aggregate whose two numbers become
    literals; bin counts are a grouped count with map-side combining; the bin
    list comes from ``range`` on the executors. No values: no rows.
    """
    spark = df.sparkSession
    values = df.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull() & ~F.isnan("v"))
    row = values.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    if row is None or row["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = float(row["lo"]), float(row["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    binned = values.select(
        F.least(F.lit(bins - 1), F.floor((F.col("v") - F.lit(lo)) / F.lit(width)).cast("int")).alias("bin")
    )
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )
