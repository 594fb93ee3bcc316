"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Fingerprints are linked when they differ in a few bits. Candidates come from
the pigeonring principle: lay the bits out as a ring of ``SEGMENTS`` segments.
If two fingerprints differ in at most ``t`` bits, there is a segment from which
every chain of ``k`` consecutive segments differs in at most ``k * t / SEGMENTS``
bits. For t = 4 the first segment is then equal, and the next differs in at most
one bit, so that one of its halves is equal too. Fingerprints therefore meet
under a key made of a segment and half of the next, and only pairs that pass
the longer chains have all their bits compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.operators.components import connected_components
from cardsieve.session import stored, stored_alone

#: Segment sizes around the ring, in bits from the highest.
SEGMENTS = (13, 13, 13, 13, 12)
#: Groups under one key up to this size are compared by shifted arrays, larger ones member by member.
SHIFTED = 64


def text_fingerprint(text: str, shingle_words: int, at_once: int = 1 << 16) -> int:
    """A bit is 1 if it is set in over half the XXH64 hashes of the text's word shingles; 0 without words."""
    words = text.encode("utf-8", "replace").lower().split()  # both touch ASCII only
    if not words:
        return 0
    if len(words) < shingle_words:
        found = iter([b" ".join(words)])
    else:
        found = map(b" ".join, zip(*(islice(words, k, None) for k in range(shingle_words))))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while digests := b"".join(map(xxhash.xxh64_digest, islice(found, at_once), repeat(42))):
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big")


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of a text as a signed 64-bit number; null counts as empty."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [text_fingerprint(t.as_py() or "", shingle_words) for t in batch]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return hashed(text)


def _chains(distance: int) -> list[list[tuple[int, int]]]:
    """For each first segment, the masks of its chains of growing length and the bits in which they may differ."""
    ends = np.cumsum(SEGMENTS)
    masks = [((1 << size) - 1) << int(64 - end) for size, end in zip(SEGMENTS, ends, strict=True)]
    n = len(masks)
    return [
        [(sum(masks[(i + j) % n] for j in range(k)), k * distance // n) for k in range(1, n + 1)] for i in range(n)
    ]


def _keys(fingerprint: Column) -> Column:
    """The keys under which a fingerprint meets its candidates: each segment with each half of the next."""
    begins = np.cumsum((0, *SEGMENTS)).tolist()

    def bits(begin: int, size: int) -> Column:
        return F.shiftrightunsigned(fingerprint, 64 - begin - size).bitwiseAND(F.lit((1 << size) - 1))

    keys = []
    for i, size in enumerate(SEGMENTS):
        j = (i + 1) % len(SEGMENTS)
        low = SEGMENTS[j] // 2
        for half, (begin, part) in enumerate(((begins[j], SEGMENTS[j] - low), (begins[j + 1] - low, low))):
            exact = F.shiftleft(bits(begins[i], size), 7) + bits(begin, part)
            keys.append(exact + F.lit((2 * i + half) << 20))
    return F.array(*keys)


class _Linker:
    """Links fingerprints that share a key, with as few links as keep each connected group together."""

    def __init__(self, distance: int) -> None:
        self._chains = _chains(distance)

    def _near(self, keys: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Where two fingerprints differ little enough, chain by chain; the last chain holds all bits."""
        left, differ, first = np.arange(len(a)), a ^ b, keys >> 21
        for k in range(len(SEGMENTS)):
            mask = np.array([c[k][0] for c in self._chains], dtype=np.uint64)
            most = self._chains[0][k][1]
            left = left[np.bitwise_count(differ[left] & mask[first[left]]) <= most]
        return left

    def links(self, keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Linked positions of whole groups of equal, sorted keys."""
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        sizes = np.diff(np.append(first, len(keys)))
        root = np.arange(len(keys))
        small = np.flatnonzero(np.repeat(sizes <= SHIFTED, sizes))
        k, p, pairs = keys[small], prints[small], []
        for shift in range(1, min(SHIFTED, len(k))):
            same = np.flatnonzero(k[shift:] == k[:-shift])
            if not len(same):
                break
            near = same[self._near(k[same], p[same], p[same + shift])]
            pairs.append((small[near], small[near + shift]))
        if pairs:
            a, b = (np.concatenate(x) for x in zip(*pairs, strict=True))
            while len(a):  # the smallest position of each connected group
                low = np.minimum(root[a], root[b])
                before = root.copy()
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
                if np.array_equal(before, root):
                    break
        for begin, size in zip(first[sizes > SHIFTED].tolist(), sizes[sizes > SHIFTED].tolist(), strict=True):
            self._walk(keys, prints, begin, size, root)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return linked, root[linked]

    def _walk(self, keys: np.ndarray, prints: np.ndarray, begin: int, size: int, root: np.ndarray) -> None:
        """Breadth-first search in a large group; a member leaves the comparisons once it is reached."""
        open_ = np.arange(begin, begin + size)
        while len(open_):
            reached, open_ = [int(open_[0])], open_[1:]
            start = reached[0]
            while reached and len(open_):
                x = reached.pop()
                near = self._near(keys[open_], np.full(len(open_), prints[x]), prints[open_])
                root[open_[near]] = start
                reached.extend(open_[near].tolist())
                open_ = np.delete(open_, near)


def fingerprint_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """``src, dst``: links between distinct ``fingerprint`` values that leave out no connection.

    A task holds the distinct fingerprints of one key, which are a 2**19th of
    all, and those of near copies of one text.
    """
    if distance >= len(SEGMENTS):
        raise ValueError(f"the distance must be below {len(SEGMENTS)}")
    linker = _Linker(distance)

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, prints = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)

        def found(n: int) -> pa.RecordBatch:
            a, b = linker.links(keys[:n], prints[:n])
            values = prints.view(np.int64)
            return pa.RecordBatch.from_arrays([pa.array(values[a]), pa.array(values[b])], ["src", "dst"])

        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy()))
            prints = np.concatenate((prints, batch["fingerprint"].to_numpy().view(np.uint64)))
            whole = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if whole:
                yield found(whole)
                keys, prints = keys[whole:], prints[whole:]
        if len(keys):
            yield found(len(keys))

    keyed = prints.select("fingerprint", F.explode(_keys(F.col("fingerprint"))).alias("key"))
    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(link, "src long, dst long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that a chain of links reaches,
    the row's own included; null only if all of those are null. Texts without
    words have fingerprint 0. Repeated rows and ids keep a row each. An empty
    table gives an empty result; other columns are left out.
    """
    return stored_alone(lambda: _grouped(docs, shingle_words, distance), "near-duplicates")


def _grouped(docs: DataFrame, shingle_words: int, distance: int) -> DataFrame:
    rows = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    named = prints.join(groups, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    lowest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = stored(named.join(lowest, "component").select("fingerprint", "component_id"), "fingerprint-groups")
    return rows.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")
