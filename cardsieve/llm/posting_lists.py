"""Approximate search for the largest inner products, over lists of vectors around centroids.

Centroids are fitted on a bounded sample. A vector near a boundary is listed
under every centroid that is almost as near as its nearest one. A query walks a
graph of neighbouring centroids, held in memory, to those nearest to it, and
searches the lists of all that are not much further away than the first, and
more lists where these hold too few vectors. Lists and their queries are cut
into blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.vectors import BestScores, candidates, matrix, ranked, search_blocks, with_floor
from cardsieve.session import stored


@dataclass(frozen=True)
class ListOptions:
    """``list_rows``: vectors per centroid aimed at; ``centroids``: most centroids. ``sample_rows``: most rows to fit on.

    ``boundary``: a vector is listed up to this multiple of its nearest distance, at most ``copies`` times.
    ``reach``: a query searches lists up to this multiple of its nearest centroid's distance.
    ``links``: neighbours of a centroid in the graph. ``block_rows``: most vectors, and most queries, of a block.
    """

    list_rows: int = 1024
    centroids: int = 4096
    sample_rows: int = 65_536
    boundary: float = 1.02
    copies: int = 3
    reach: float = 1.12
    links: int = 16
    block_rows: int = 1 << 13


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


def fit_centroids(sample: np.ndarray, n: int, rounds: int = 8, seed: int = 7) -> np.ndarray:
    """k-means; a centroid without vectors moves to one of the largest list."""
    rng = np.random.default_rng(seed)
    centroids = sample[rng.choice(len(sample), min(n, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = np.concatenate([_squares(part, centroids).argmin(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        size = np.bincount(nearest, minlength=len(centroids))
        order = np.argsort(nearest, kind="stable")
        used = np.flatnonzero(size)
        centroids[used] = np.add.reduceat(sample[order], (np.cumsum(size) - size)[used]) / size[used][:, None]
        for empty in np.flatnonzero(size == 0):
            centroids[empty] = sample[rng.choice(np.flatnonzero(nearest == size.argmax()))]
    return centroids


class CentroidGraph:
    """Centroids with links to their neighbours, and some at random so that every one can be reached."""

    def __init__(self, centroids: np.ndarray, links: int) -> None:
        n = len(centroids)
        rng = np.random.default_rng(11)
        near = [np.argsort(_squares(part, centroids), axis=1)[:, : links + 1] for part in np.array_split(centroids, n // 512 + 1)]
        ring = (np.arange(n) + 1)[:, None] % n
        self.centroids, self._links = centroids, np.concatenate((*[np.concatenate(near)], ring, rng.integers(0, n, (n, 4))), axis=1)

    def within(self, query: np.ndarray, reach: float) -> np.ndarray:
        """Centroids up to ``reach`` times the nearest distance, nearest first, found by walking from near to nearer ones.

        The walk goes on from every centroid within reach of the nearest seen so far.
        """
        seen = np.zeros(len(self.centroids), dtype=bool)
        distance = np.full(len(self.centroids), np.inf)
        edge, nearest = np.zeros(1, dtype=np.int64), np.inf
        open_ = np.zeros(len(self.centroids), dtype=bool)
        while len(edge):
            seen[edge] = open_[edge] = True
            apart = self.centroids[edge] - query
            distance[edge] = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            nearest = distance.min()
            go = np.flatnonzero(open_ & (distance <= reach * nearest))
            open_[go] = False
            edge = np.unique(self._links[go])
            edge = edge[~seen[edge]]
        found = np.flatnonzero(distance <= reach * nearest)
        return found[np.argsort(distance[found], kind="stable")]

    def holding(self, least: int, found: np.ndarray, query: np.ndarray, held: np.ndarray) -> np.ndarray:
        """``found`` and the next nearest centroids, until they have ``least`` of the vectors that ``held`` counts, or all."""
        have = held[found].sum()
        if have >= least:
            return found
        apart = self.centroids - query
        order = np.argsort(np.einsum("ij,ij->i", apart, apart), kind="stable")
        more = order[~np.isin(order, found)]
        return np.concatenate((found, more[: np.searchsorted(have + np.cumsum(held[more]), least) + 1]))


def _lists(
    vector: Column, graph: CentroidGraph, top_norm: float, options: ListOptions, held: np.ndarray | None = None, least: int = 0
) -> Column:
    """The numbers of the lists that hold a vector, nearest first.

    With ``held``, the vectors nearest to each centroid, they are the lists that
    a query searches; these hold ``least`` different vectors if there are so many.

    Vectors get one more component that makes them all equally long, and queries
    a zero; the nearest vector is then the one with the largest inner product.
    """
    is_query = held is not None

    @F.arrow_udf("array<int>")
    def lists(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            x = batch.flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            norms = (x * x).sum(axis=1)
            if is_query:
                x = x * (top_norm / np.sqrt(np.maximum(norms, 1e-300)))[:, None]
            more = np.zeros(len(x)) if is_query else np.sqrt(np.maximum(top_norm**2 - norms, 0))
            x = np.column_stack((x, more))
            if is_query:
                found = [graph.holding(least, graph.within(q, options.reach), q, held) for q in x]
            else:
                found = []
                for part in np.array_split(x, len(x) // 1024 + 1):
                    d = np.sqrt(_squares(part, graph.centroids))
                    near = np.argsort(d, axis=1, kind="stable")[:, : options.copies]
                    ok = np.take_along_axis(d, near, 1) <= options.boundary * d.min(axis=1, initial=np.inf)[:, None] + 1e-12
                    found += [row[keep] for row, keep in zip(near, ok, strict=True)]
            ends = np.cumsum([0, *map(len, found)])
            values = np.concatenate([np.zeros(0, np.int64), *found]).astype(np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))

    return lists(vector)


def _all_products(vectors: np.ndarray, queries: np.ndarray, best: BestScores) -> None:
    every = np.arange(len(vectors))
    for part in np.array_split(np.arange(len(queries)), len(queries) // 256 + 1):
        best.add(part, every, queries[part] @ vectors.T)


def approximate_top(vectors: DataFrame, queries: DataFrame, k: int = 20, options: ListOptions = ListOptions()) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query ``k`` other vectors with the largest inner products found.

    Both tables have ``vec_id, vector`` (see ``usable_vectors``). Every vector is
    listed, scores are exact, and equal ones go to the smaller id.
    """
    found = stored(candidates(vectors, k), "candidates")
    n, top = found.agg(F.count(F.lit(1)), F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))).first()
    if not n:
        return found.selectExpr("vec_id as query_id", "0 as rank", "vec_id", "double(0) as score")
    # One of so many vectors, by the hash of its id; the limit only guards the memory.
    drawn = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(-(-n // options.sample_rows))) == 0
    rows = found.where(drawn).orderBy("vec_id").limit(2 * options.sample_rows).select("vector").toArrow()
    sample = matrix(rows["vector"])
    norms = (sample * sample).sum(axis=1)
    sample = np.column_stack((sample, np.sqrt(np.maximum(top - norms, 0))))
    graph = CentroidGraph(fit_centroids(sample, min(options.centroids, -(-n // options.list_rows))), options.links)

    def numbered(rows: DataFrame, *search: np.ndarray | int) -> DataFrame:
        lists = _lists(F.col("vector"), graph, float(np.sqrt(top)), options, *search)
        return stored(rows.select("vec_id", "vector", lists.alias("lists")), "listed")

    listed = numbered(found)
    # Each vector counts once, in its first list; one of those that a query finds may be its own.
    held = np.zeros(len(graph.centroids), dtype=np.int64)
    for nearest, count in listed.groupBy(F.get("lists", F.lit(0))).count().collect():
        held[nearest] = count
    asked = numbered(queries, held, k + 1)

    def parts(rows: DataFrame) -> Column:
        """Per list, the number of parts that keeps each within ``block_rows``."""
        counts = rows.select(F.explode("lists").alias("list")).groupBy("list").count().collect()
        sizes = dict(map(tuple, counts))
        return F.array(*[F.lit(-(-sizes.get(i, 1) // options.block_rows)).cast("long") for i in range(len(graph.centroids))])

    part, block = F.get(parts(listed), F.col("list")), F.get(parts(asked), F.col("list"))
    rows = listed.select("vec_id", "vector", F.explode("lists").alias("list"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("vec_id"), part)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), block - 1)))
    own = F.pmod(F.xxhash64("vec_id", F.lit("block")), block)

    def ask(queries: DataFrame, lists: Column) -> DataFrame:
        q = queries.select("vec_id", "vector", "floor", F.explode(lists).alias("list"))
        q = q.withColumn("block", own).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), part - 1)))
        return search_blocks(rows, q, ["list", "part", "block"], k, _all_products)

    first = stored(ask(asked.withColumn("floor", F.lit(float("-inf"))), F.slice("lists", 1, 1)), "first-hits")
    best = ranked(first, k)
    rest = ask(with_floor(asked, best, k), F.slice("lists", F.lit(2), F.size("lists")))
    return ranked(first.unionByName(rest), k)
