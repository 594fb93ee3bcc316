"""Exact search for the largest inner products, with a ball tree in every shard.

A node of the tree is a ball around some vectors; no inner product in it exceeds
``q . centre + |q| * radius``. Nodes are searched from the highest bound, and
left out once their bound is below the query's current k-th score. Each query
is first searched in one shard; the k-th score found there goes with it to all
the others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.vectors import BestScores, candidates, ranked, search_blocks, with_floor
from cardsieve.session import stored

#: Vectors per shard, queries per block, and vectors per leaf of a tree.
SHARD_ROWS, BLOCK_QUERIES, LEAF_ROWS = 1 << 14, 1 << 12, 1 << 8


class BallTree:
    """Nodes in arrays, children after their parents; a leaf's children are -1."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.order = np.arange(len(vectors))
        self.centres, self.radii, self.children, self.spans = [], [], [], []
        waiting = [(0, len(vectors), -1, 0)]
        while waiting:
            begin, end, parent, side = waiting.pop()
            rows = vectors[self.order[begin:end]]
            centre = rows.mean(axis=0)
            apart = rows - centre
            distance = np.sqrt(np.einsum("ij,ij->i", apart, apart))
            node = len(self.radii)
            self.centres.append(centre)
            self.radii.append(distance.max())
            self.spans.append((begin, end))
            self.children.append([-1, -1])
            if parent >= 0:
                self.children[parent][side] = node
            if end - begin > leaf_rows and distance.max() > 0:
                # Halve the ball across the line from its centre to its furthest vector.
                half = (end - begin) // 2
                cut = np.argpartition(apart @ apart[distance.argmax()], half)
                self.order[begin:end] = self.order[begin:end][cut]
                waiting += [(begin, begin + half, node, 0), (begin + half, end, node, 1)]
        self.centres, self.radii, self.children = np.array(self.centres), np.array(self.radii), np.array(self.children)
        # Centres and radii are rounded, by a share of the vectors' lengths.
        self.radii += 1e-9 * np.sqrt(np.einsum("ij,ij->i", vectors, vectors).max())

    def bounds(self, queries: np.ndarray, norms: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Upper bounds of the products of each query with the vectors of its node."""
        return np.einsum("ij,ij->i", queries, self.centres[nodes]) + norms * self.radii[nodes]


def branch_and_bound(vectors: np.ndarray, queries: np.ndarray, best: BestScores) -> None:
    tree, norms = BallTree(vectors), np.sqrt(np.einsum("ij,ij->i", queries, queries))
    query, node = np.arange(len(queries)), np.zeros(len(queries), dtype=np.int64)
    leaves = []
    while len(query):
        bound = tree.bounds(queries[query], norms[query], node)
        ok = bound >= best.floor[query]
        query, node, bound = query[ok], node[ok], bound[ok]
        leaf = tree.children[node, 0] < 0
        leaves.append((query[leaf], node[leaf], bound[leaf]))
        query, node = np.repeat(query[~leaf], 2), tree.children[node[~leaf]].ravel()
    query, node, bound = (np.concatenate(x) for x in zip(*leaves, strict=True))
    order = np.lexsort((-bound, query))
    query, node, bound = query[order], node[order], bound[order]
    turn = np.arange(len(query)) - np.searchsorted(query, query)
    # In each turn every query visits its next-best leaf; queries at the same leaf share one product.
    order = np.lexsort((node, turn))
    query, node, bound, turn = query[order], node[order], bound[order], turn[order]
    visits = np.flatnonzero(np.concatenate(([True], (node[1:] != node[:-1]) | (turn[1:] != turn[:-1]))) if len(node) else [])
    for begin, end in zip(visits, np.append(visits[1:], len(node)), strict=True):
        q = query[begin:end][bound[begin:end] >= best.floor[query[begin:end]]]
        if len(q):
            first, last = tree.spans[node[begin]]
            rows = tree.order[first:last]
            best.add(q, rows, queries[q] @ vectors[rows].T)


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each query the ``k`` other vectors with the largest inner product.

    Both tables have ``vec_id, vector`` (see ``usable_vectors``). Equal scores go
    to the smaller id; a query gets fewer rows only if there are fewer vectors.
    Integer components give exact integer scores.
    """
    found = stored(candidates(vectors, k), "candidates")
    shards = max(1, -(-found.count() // SHARD_ROWS))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("shard")
    block = F.pmod(F.xxhash64("vec_id", F.lit("block")), F.lit(blocks)).alias("block")
    dealt = found.select("vec_id", "vector", shard, F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = queries.select("vec_id", "vector", shard.alias("home"), block)
    at_home = asked.withColumn("floor", F.lit(float("-inf"))).withColumnRenamed("home", "shard")
    first = stored(search_blocks(dealt, at_home, ["shard", "block"], k, branch_and_bound), "first-hits")
    others = with_floor(asked, first, k).withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    rest = search_blocks(dealt, others.where("shard != home"), ["shard", "block"], k, branch_and_bound)
    return ranked(first.unionByName(rest), k)
