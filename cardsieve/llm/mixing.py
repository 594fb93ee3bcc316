"""Mixing text sources to target weights.

Each source gets a target number of words: its weight's share of all words,
but at most a few times what it holds; what it cannot fill goes to the others.
Documents are dealt into shards of about equal size. Blocks of equally many
words are allotted by Sainte-Laguë quotients: the j-th block of a source has the
quotient ``target / (2j - 1)``, and blocks are given in falling order of quotient
until one is worth less than half a block. This is done for the shards up to
each one together, so that what rounding leaves over in a shard counts in the
next, and a source's words are within a block of its target however many shards
there are. Where a source is used as often as allowed, its last block may be a
part of one. A shard's quota is taken from the source's documents in an order
that a seed fixes, starting again from the first when they are used up.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.session import stored

WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixOptions:
    """``max_repeats``: most times a source's words are used. ``block_words``: words per allotted block.

    ``shard_words``: words per shard; one task orders the documents of one source and shard.
    """

    max_repeats: int = 3
    block_words: int = 16
    shard_words: int = 1 << 19
    seed: int = 42


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(*weights: float) -> Column:
    """The weights in turn, over the sources in code-point order with null last."""
    turn = (F.col("source_rank") % len(weights) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)


def source_targets(sizes: DataFrame, weight: Column, max_repeats: int) -> DataFrame:
    """``source, source_size, target`` from ``source, source_size`` (one row per source).

    ``weight`` may use ``source``, ``source_size`` and ``source_rank``, the
    source's place from 0. A source below the water level ``level * weight``
    gets all it may give; the level is the highest that any split of the rest
    among the sources from some fill ratio upwards would reach.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    s = sizes.withColumn("source_rank", rank).withColumn("weight", weight.cast("double"))
    s = s.withColumn("most", F.col("source_size") * float(max_repeats))
    by_fill = Window.orderBy(F.try_divide("most", "weight").asc_nulls_last(), "source_rank")
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(0))
    rest = F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    s = s.withColumn("level", F.try_divide(rest, F.sum("weight").over(onward)))
    target = F.least("most", F.max("level").over(whole) * F.col("weight"))
    return s.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


class SourceMix:
    """A mix of ``docs`` by ``weight``; see :func:`source_targets` for what ``weight`` may use.

    Rows equal in id and number of words share a place in the seeded order, so
    repeated rows are used alike. Sources may be null; empty and null texts
    hold no words and are never taken. An empty table gives an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight: Column,
        options: MixOptions = MixOptions(),
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ) -> None:
        self._docs, self._options = docs, options
        self._id, self._text, self._source = id_col, text_col, source_col
        self._sizes = stored(self._placed(docs).select("id", "source", "size", "place"), "mix-sizes")
        per_source = self._sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        self.targets = stored(source_targets(per_source, weight, options.max_repeats).coalesce(1), "mix-targets")
        words = self.targets.agg(F.sum("source_size")).first()[0] or 0
        self._shards = max(1, -(-words // options.shard_words))
        self._quotas = stored(self._edges(), "mix-quotas")

    def _placed(self, docs: DataFrame) -> DataFrame:
        return docs.select(
            F.struct("*").alias("row"),
            F.col(self._id).alias("id"),
            F.col(self._source).alias("source"),
            word_count(F.col(self._text)).alias("size"),
        ).withColumn("place", F.xxhash64("id", "size", F.lit(self._options.seed)))

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64("place", F.lit("shard")), F.lit(self._shards))

    def _edges(self) -> DataFrame:
        """Per source and shard: whole passes over its documents, and the place and words where the last pass ends."""
        o = self._options
        # Rows at one place are one step of the order, whose rows share what is taken there.
        steps = (
            self._sizes.where("size > 0")
            .groupBy("source", self._shard().alias("shard"), "place", "size")
            .agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("words", F.col("size") * F.col("rows"))
        )
        cells = steps.groupBy("source", "shard").agg(F.sum("words").alias("held"))
        t = self.targets.withColumnRenamed("source", "of")
        most = F.lit(o.max_repeats)
        upto = Window.partitionBy("source").orderBy("shard")
        so_far = upto.rowsBetween(Window.unboundedPreceding, 0)
        cells = cells.join(t, F.col("source").eqNullSafe(F.col("of"))).withColumn("reached", F.sum("held").over(so_far))
        share = F.col("target") * F.col("reached") / F.col("source_size")
        full = F.col("target") >= F.col("source_size") * most
        due = F.when(full, F.col("reached") * most).otherwise(F.floor(share / o.block_words + 0.5) * o.block_words)
        # No shard gives more than all its words as often as allowed; what it lacks is due from the next.
        lacking = F.least(F.lit(0), F.min(F.col("due") - F.col("reached") * most).over(so_far))
        cells = cells.withColumn("due", due).withColumn("given", F.col("reached") * most + lacking)
        quota = F.col("given") - F.lag("given", 1, 0).over(upto)
        quotas = cells.withColumn("quota", quota).select(
            F.col("source").alias("of"),
            F.col("shard").alias("in"),
            F.floor(F.col("quota") / F.col("held")).alias("passes"),
            (F.col("quota") % F.col("held")).alias("part"),
        )
        order = Window.partitionBy("source", "shard").orderBy("place", "size")
        end = F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, 0))
        last = steps.withColumn("end", end).join(
            quotas, F.col("source").eqNullSafe(F.col("of")) & (F.col("shard") == F.col("in"))
        )
        # The step that holds the quota's last word; with no part to take, the first step, of which nothing is taken.
        left = F.col("part") - (F.col("end") - F.col("words"))
        inside = (left >= 0) & ((F.col("end") > F.col("part")))
        edges = last.where(inside).select(
            "of", "in", "passes", F.col("place").alias("edge"), F.col("size").alias("edge_size"),
            F.ceil(left / F.col("rows")).alias("edge_words"),
        )
        # Whole documents: what a source's partial uses come to over its shards is rounded, not each on its own.
        use = F.col("edge_words") / F.col("edge_size")
        uses = F.sum(use).over(Window.partitionBy("of").orderBy("in").rowsBetween(Window.unboundedPreceding, 0))
        return edges.withColumn("edge_whole", F.floor(uses + 0.5) > F.floor(uses - use + 0.5))

    def _with_taken(self, placed: DataFrame) -> DataFrame:
        """Add ``passes`` (whole uses of the document), ``part`` (words of one more, partial use) and its rounding ``more``."""
        q = self._quotas
        here = placed.withColumn("shard", self._shard())
        joined = here.join(q, here["source"].eqNullSafe(q["of"]) & (here["shard"] == q["in"]), "left")
        at, edge = F.struct("place", "size"), F.struct(F.col("edge"), F.col("edge_size"))
        extra = F.when(at < edge, F.col("size")).when(at == edge, F.least("size", "edge_words")).otherwise(0)
        used = F.col("size") > 0
        more = used & F.coalesce((at < edge) | ((at == edge) & F.col("edge_whole")), F.lit(False))
        return (
            joined.withColumn("passes", F.when(used, F.coalesce("passes", F.lit(0))).otherwise(0))
            .withColumn("part", F.when(used, F.coalesce(extra, F.lit(0))).otherwise(0))
            .withColumn("more", more.cast("int"))
        )

    def taken(self) -> DataFrame:
        """``id, source, size, source_size, target, taken`` for every document; ``taken`` counts repeated words."""
        t = self.targets.withColumnRenamed("source", "target_source")
        rows = self._with_taken(self._sizes).join(t, F.col("source").eqNullSafe(F.col("target_source")))
        taken = (F.col("passes") * F.col("size") + F.col("part")).cast("long")
        return rows.select("id", "source", "size", "source_size", "target", taken.alias("taken"))

    def documents(self) -> DataFrame:
        """The mixed rows, with the columns of the documents.

        A document appears once for each use. Texts stay whole, so a source's
        words differ from those taken by about a document.
        """
        rows = self._with_taken(self._placed(self._docs))
        uses = F.array_repeat("row", (F.col("passes") + F.col("more")).cast("int"))
        return rows.select(F.explode(uses).alias("row")).select("row.*")
