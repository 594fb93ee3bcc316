"""Ranked search of many queries over all texts, with hashed sketches as upper bounds.

A term's impact on a document grows with its occurrences and falls with the
document's length; a document's score is the sum of weight times impact over a
query's terms. One scan counts the documents that hold each query term. In the
second, every document folds the impacts of all its terms into a sketch: each
term has a coordinate by its hash, which keeps the largest impact. A query's
terms looked up there give at least its score. Documents are then scored exactly
in falling order of that bound, until it is below the query's k-th best score so far.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.session import bound_text_batches, stored

#: Letters, digits and all beyond ASCII make up terms; A-Z become small and everything else a blank.
_TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in bytes(range(256)).lower())
#: Bytes of one text that are split at once.
_SLICE_BYTES = 1 << 20
#: Task results that are ranked together before the last ranking.
_TASKS_TOGETHER = 512


def term_lists(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a slice of it at a time; none for null."""
    data, start = (text or b"").translate(_TERM_BYTES), 0
    while start < len(data):
        end = data.find(b" ", start + _SLICE_BYTES)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


@dataclass(frozen=True)
class LexicalOptions:
    """``width``: coordinates of a sketch. ``block_docs``: documents whose sketches are held at once.

    ``block_terms``: query terms per search; more queries take further scans.
    """

    width: int = 1 << 14
    block_docs: int = 256
    block_terms: int = 1 << 14


@dataclass(frozen=True)
class Statistics:
    """Documents with a term, all their terms, and the documents that hold each query term."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def damping(self, length: int) -> int:
        """What holds the impact of a document's terms back: more for longer ones."""
        return 100 - 50 + 50 * length * self.documents // self.terms


def impact(occurrences: Any, damping: Any) -> Any:
    """A term's impact on a document, for single numbers or arrays."""
    return 1_000_000_000 * occurrences // (1000 * occurrences + 20 * damping)


def gather_statistics(docs: DataFrame, terms: set[bytes]) -> Statistics:
    """One scan of ``text``; at most one number per term and task is shuffled."""
    numbered = sorted(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, holding, documents, length = set(numbered), Counter(), 0, 0
        for text in chain.from_iterable(b.column(0).to_pylist() for b in batches):
            n, held = 0, set()
            for some in term_lists(text):
                n += len(some)
                held |= known.intersection(some)
            holding.update(held)
            documents, length = documents + (n > 0), length + n
        counts = [documents, length, *(holding[t] for t in numbered)]
        some = [i for i, c in enumerate(counts) if c]
        yield pa.record_batch([pa.array(some, pa.int32()), pa.array([counts[i] for i in some], pa.int64())], names=["number", "count"])

    counted = docs.select(F.col("text").cast("binary")).mapInArrow(count, "number int, count long")
    found = {r.number: r.n for r in counted.groupBy("number").agg(F.sum("count").alias("n")).collect()}
    return Statistics(found.get(0, 0), found.get(1, 0), {t: found[i] for i, t in enumerate(numbered, 2) if i in found})


@dataclass
class Query:
    """A query's weighted terms and the best documents found for it so far."""

    id: Any
    weights: dict[bytes, int]
    k: int
    found: list[tuple[int, bool, Any]] = field(default_factory=list)
    best_scores: list[int] = field(default_factory=list)

    @property
    def floor(self) -> int:
        """The least score that is still of use."""
        return self.best_scores[0] if len(self.best_scores) == self.k else 1

    def rescore(self, bounds: np.ndarray, docs: list[Counter], damping: list[int], ids: list[Any]) -> None:
        """Score documents exactly, highest bound first, until the bound falls below ``floor``."""
        some = np.flatnonzero(bounds >= self.floor)
        for i in some[np.argsort(-bounds[some], kind="stable")].tolist():
            if bounds[i] < self.floor:
                break
            held = docs[i]
            score = sum(w * impact(held[t], damping[i]) for t, w in self.weights.items() if t in held)
            if score >= self.floor:
                self.found.append((-score, ids[i] is None, ids[i]))
                (heapq.heappush if len(self.best_scores) < self.k else heapq.heappushpop)(self.best_scores, score)
        if len(self.found) > 4 * self.k:
            self.found = self.best()

    def best(self) -> list[tuple[int, bool, Any]]:
        return sorted(self.found)[: self.k]


def search_documents(
    docs: Iterable[tuple[Any, bytes | None]], queries: list[Query], statistics: Statistics, options: LexicalOptions
) -> None:
    """Fill ``queries`` with their best documents among ``docs``, pairs of id and text."""
    coordinates = sorted({hash(t) % options.width for q in queries for t in q.weights})
    row_of = np.full(options.width, -1)
    row_of[coordinates] = np.arange(len(coordinates))
    lookups = [(q, row_of[[hash(t) % options.width for t in q.weights]], np.array([*q.weights.values()], np.float64)) for q in queries if q.weights]

    def search(ids: list[Any], held: list[Counter]) -> None:
        damping = [statistics.damping(c.total()) for c in held]
        sizes = [len(c) for c in held]
        doc = np.repeat(np.arange(len(held)), sizes)
        row = row_of[np.fromiter(chain.from_iterable(map(hash, c) for c in held), np.int64, sum(sizes)) % options.width]
        occurrences = np.fromiter(chain.from_iterable(c.values() for c in held), np.int64, sum(sizes))
        asked = row >= 0
        row, doc, occurrences = row[asked], doc[asked], occurrences[asked]
        sketches = np.zeros((len(coordinates), len(held)))  # doubles hold these whole numbers exactly
        np.maximum.at(sketches, (row, doc), impact(occurrences, np.array(damping, np.int64)[doc]).astype(np.float64))
        for query, rows, weights in lookups:
            query.rescore(weights @ sketches[rows], held, damping, ids)

    ids, held = [], []
    for doc_id, text in docs:
        terms = Counter()
        for some in term_lists(text):
            terms.update(some)
        if terms:
            ids.append(doc_id)
            held.append(terms)
        if len(ids) == options.block_docs:
            search(ids, held)
            ids, held = [], []
    if ids:
        search(ids, held)


def _query_blocks(queries: DataFrame, most_terms: int) -> Iterator[list[tuple[Any, set[bytes]]]]:
    """Ids and terms of the queries, in lists of about ``most_terms`` different terms at most."""
    block, terms = [], set()
    for row in queries.select("item_id", F.col("text").cast("binary").alias("text")).toLocalIterator():
        own = set(chain.from_iterable(term_lists(row.text and bytes(row.text))))
        if block and len(terms | own) > most_terms:
            yield block
            block, terms = [], set()
        block.append((row.item_id, own))
        terms |= own
    if block:
        yield block


def _search_block(docs: DataFrame, block: list[tuple[Any, set[bytes]]], k: int, schema: str, options: LexicalOptions) -> DataFrame:
    """The best ``k`` documents of each task for each query of a block."""
    statistics = gather_statistics(docs, set().union(*(terms for _, terms in block)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = [Query(i, {t: statistics.weight(t) for t in sorted(terms) if t in statistics.holding}, k) for i, terms in block]
        search_documents(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches), queries, statistics, options)
        for number, query in enumerate(queries):
            if best := query.best():
                rows = [{"query": number, "item_id": query.id, "doc_id": doc_id, "score": -score} for score, _, doc_id in best]
                yield pa.RecordBatch.from_pylist(rows, schema=result)

    result = _arrow_schema(docs, schema)
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(search, schema)


def _arrow_schema(docs: DataFrame, schema: str) -> pa.Schema:
    """``schema`` as Arrow has it."""
    return docs.sparkSession.createDataFrame([], schema).toArrow().schema


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 50, options: LexicalOptions = LexicalOptions()) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query its ``k`` documents with the highest score above 0.

    ``docs`` has ``doc_id, text`` and ``queries`` has ``item_id, text``; other
    columns are ignored. Equal scores go to the smaller id, null last. Every row
    is a document or query of its own, repeated ones too; a null or empty text
    has no term, so it is never found and finds nothing.
    """
    bound_text_batches(docs.sparkSession)
    kinds = {name: df.schema[name].dataType.simpleString() for df, name in ((queries, "item_id"), (docs, "doc_id"))}
    schema = f"query int, item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long"
    ranked = None
    for block in _query_blocks(queries, options.block_terms):
        best = _search_block(docs, block, k, schema, options).withColumn("part", F.floor(F.spark_partition_id() / _TASKS_TOGETHER))
        for keys in (["query", "part"], ["query"]):
            order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
            best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        found = stored(best.select("item_id", "rank", "doc_id", "score"), "ranked")
        ranked = found if ranked is None else ranked.unionByName(found)
    empty = f"item_id {kinds['item_id']}, rank int, doc_id {kinds['doc_id']}, score long"
    return docs.sparkSession.createDataFrame([], empty) if ranked is None else ranked
