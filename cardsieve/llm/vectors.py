"""What the vector searches share: clean input, blocks of candidates and queries, and the best scores of a block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.session import stored

#: A search over one block: (candidates, queries, best scores so far) fills the last.
Search = Callable[[np.ndarray, np.ndarray, "BestScores"], None]


def usable_vectors(rows: DataFrame, value: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """``vec_id, vector`` from ``vec_id, embedding``, with ``value`` applied to each component as double.

    Left out are null ids and vectors, those with a null, infinite or NaN
    component, empty ones, and those of another length than most. Of rows that
    repeat an id, the smallest vector counts.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall(x, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    rows = rows.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
    usual = rows.agg(F.mode(F.size("embedding"))).first()[0] or 0
    x = F.transform(x, value)
    rows = rows.where(F.size("embedding") == usual).select(F.col("vec_id").cast("long"), x.alias("vector"))
    return stored(rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")


def candidates(vectors: DataFrame, k: int) -> DataFrame:
    """The rows that can be among the ``k`` best of any query.

    Equal vectors have equal scores, so only those with the k + 1 smallest ids
    can (one may be the query's own).
    """
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    return vectors.withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")


class BestScores:
    """The best candidates of each query in a block. ``floor`` holds scores below which a candidate is of no use.

    ``slack`` is how far a product of floating-point numbers may be from the score of its query and a candidate.
    """

    def __init__(self, ids: np.ndarray, own: np.ndarray, floor: np.ndarray, slack: np.ndarray, k: int) -> None:
        self.floor, self._slack, self._ids, self._own, self._k = floor - slack, slack, ids, own, k
        self._top = np.full((len(own), k), -np.inf)
        self._found: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, queries: np.ndarray, rows: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of some queries (rows of ``scores``) with some candidates (columns)."""
        scores = np.where(self._ids[rows] == self._own[queries][:, None], -np.inf, scores)
        q, c = np.nonzero((scores >= self.floor[queries][:, None]) & (scores > -np.inf))
        self._found.append((queries[q], rows[c]))
        touched = np.unique(q)
        top = np.concatenate((self._top[queries[touched]], scores[touched]), axis=1)
        top = np.partition(top, top.shape[1] - self._k, axis=1)[:, -self._k :]
        self._top[queries[touched]] = top
        # Both the k-th score and one that is to reach it may be off by the slack.
        worst = top.min(axis=1) - 2 * self._slack[queries[touched]]
        self.floor[queries[touched]] = np.maximum(self.floor[queries[touched]], worst)

    def hits(self, vectors: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, ...]:
        """Query ids, candidate ids and scores of the ``k`` best of each query, ties to the smaller id."""
        q = np.concatenate([np.zeros(0, np.int64), *(a for a, _ in self._found)])
        c = np.concatenate([np.zeros(0, np.int64), *(b for _, b in self._found)])
        score = np.empty(len(q), dtype=vectors.dtype)
        for i in range(0, len(q), 1 << 16):  # row by row, so that equal vectors get equal scores
            part = slice(i, i + (1 << 16))
            score[part] = _products(queries[q[part]], vectors[c[part]])
        keep = score >= self.floor[q]
        q, c, score = q[keep], c[keep], score[keep]
        order = np.lexsort((self._ids[c], -score, q))
        q, c, score = q[order], c[order], score[order]
        best = np.arange(len(q)) - np.searchsorted(q, q) < self._k
        return self._own[q[best]], self._ids[c[best]], score[best]


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of the rows of two matrices; exact for integers, where one beyond 64 bits raises."""
    found = (a * b).sum(axis=1)
    if found.dtype == np.int64 and (np.abs((a.astype(float) * b).sum(axis=1) - found) > 2.0**62).any():
        raise OverflowError("an inner product does not fit into 64 bits")
    return found


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    lists = column.combine_chunks()
    lists = pa.concat_arrays(lists.chunks) if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def search_blocks(vectors: DataFrame, queries: DataFrame, keys: list[str], k: int, search: Search) -> DataFrame:
    """``query_id, vec_id, score`` of the ``k`` best in each block of rows with equal ``keys``.

    ``queries`` has ``vec_id, vector, floor``; both sides of a block must fit into a task.
    Scores have the type of the components; those of integers are exact.
    """
    kind = vectors.schema["vector"].dataType.elementType.simpleString()

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(left) or not len(right):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), left["vector"].type.value_type)], names=names)
        rows, asked = matrix(left["vector"]), matrix(right["vector"])
        x, q = rows.astype(float, copy=False), asked.astype(float, copy=False)
        # Rounding in sums of products grows with the lengths of both vectors, not with the sum.
        slack = 4 * np.finfo(float).eps * (x.shape[1] + 2) * np.linalg.norm(q, axis=1) * np.linalg.norm(x, axis=1).max()
        best = BestScores(left["vec_id"].to_numpy(), right["vec_id"].to_numpy(), right["floor"].to_numpy(), slack, k)
        search(x, q, best)
        return pa.table(list(map(pa.array, best.hits(rows, asked))), names=names)

    left = vectors.select(*keys, "vec_id", "vector").groupBy(*keys)
    right = queries.select(*keys, "vec_id", "vector", "floor").groupBy(*keys)
    return left.cogroup(right).applyInArrow(block, f"query_id long, vec_id long, score {kind}")


def with_floor(queries: DataFrame, hits: DataFrame, k: int) -> DataFrame:
    """``queries`` with the ``k``-th best score that ``hits`` has for each, minus infinity if it has fewer."""
    known = hits.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("worst"), F.count(F.lit(1)).alias("n"))
    enough = F.when(F.col("n") >= k, F.col("worst").cast("double")).otherwise(float("-inf"))
    return queries.join(known, "vec_id", "left").withColumn("floor", F.coalesce(enough, F.lit(float("-inf")))).drop("worst", "n")


def ranked(hits: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` best of each query over all blocks."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = hits.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order).cast("int"))
    return best.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
