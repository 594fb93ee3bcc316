"""Removal of lines that repeat an earlier line of the corpus, exactly or nearly.

A line is the set of its five-word shingles. Two lines match if the Jaccard
similarity of their sets reaches a threshold, and a line goes if any line before
it, in order of document and place, matches it. The join is exact: the shingles
of a set are put in order of rarity, two matching sets share one of their first
few, and pairs that meet there are dropped early only where the sizes, the
places of the shared shingle or 64-bit summaries rule out a match.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.llm.words import WordHasher, mix, shingles, text_slices
from cardsieve.session import stored, stored_alone

#: Shingle counts are kept in so many buckets; they only decide the order, so sharing a bucket does no harm.
RARITY_BUCKETS = 1 << 16
#: Bits of the filter for lines whose sets are needed; the few others that it lets through find no pair.
FILTER_BITS = 1 << 23
#: A line is first compared with so many of the earliest lines that share its shingle.
HEADS = 8
#: Shingles are compared in so many rounds, each with its share of them, so that only that share is shuffled at a time.
ROUNDS = 2


@dataclass(frozen=True)
class LineMatch:
    shingle_words: int = 5
    similarity: float = 0.8

    def overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles that two sets of so many together must share."""
        return np.ceil(self.similarity / (1 + self.similarity) * sizes - 1e-9)

    def prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Shingles of a set of which a match shares at least one."""
        return sizes - np.ceil(self.similarity * sizes - 1e-9).astype(np.int64) + 1


@dataclass
class LineSets:
    """The lines with words of some texts; ``tokens[first[i]:first[i] + size[i]]`` is line i's set, rarest first."""

    text: np.ndarray
    line_no: np.ndarray
    tokens: np.ndarray
    first: np.ndarray
    size: np.ndarray


def _line_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number and first byte of every line, in order."""
    begins, breaks = offsets[:-1], np.flatnonzero(data == 0x0A)
    owner = np.searchsorted(offsets, breaks, side="right") - 1
    text = np.concatenate((np.arange(len(begins)), owner))
    begin = np.concatenate((begins, breaks + 1))
    order = np.lexsort((begin, text))
    text = text[order]
    return text, np.arange(len(text)) - np.searchsorted(text, text), begin[order]


class LineReader:
    """Cuts texts into lines and their shingle sets. ``rarity`` orders shingles; see :func:`shingle_rarity`."""

    def __init__(self, shingle_words: int, rarity: np.ndarray | None = None) -> None:
        self._words, self._shingle_words, self._rarity = WordHasher(), shingle_words, rarity

    def shingles(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every shingle and its line, and the lines' texts and numbers."""
        begins = offsets[:-1]
        text, line_no, line_begin = _line_bounds(data, offsets)
        starts, hashes = self._words.words(data, begins[begins < len(data)])
        bounds = np.append(np.searchsorted(starts, line_begin), len(starts))
        found, line = shingles(hashes, np.repeat(np.arange(len(text)), np.diff(bounds)), self._shingle_words)
        return found, line, text, line_no

    def sets(self, data: np.ndarray, offsets: np.ndarray) -> LineSets:
        found, line, text, line_no = self.shingles(data, offsets)
        tokens = self._rarity[found >> np.uint64(48)] | found >> np.uint64(7)
        order = np.argsort(tokens)
        # NumPy sorts 16-bit numbers by radix, and a slice rarely has more lines.
        owner = line[order].astype(np.uint16 if len(text) <= 1 << 16 else np.int64)
        order = order[np.argsort(owner, kind="stable")]
        tokens, line = tokens[order], line[order]
        new = np.ones(len(tokens), dtype=bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (line[1:] != line[:-1])
        tokens, line = tokens[new], line[new]
        first = np.flatnonzero(np.concatenate(([True], line[1:] != line[:-1]))) if len(line) else np.zeros(0, np.int64)
        own = line[first]
        return LineSets(text[own], line_no[own], tokens, first, np.diff(np.append(first, len(tokens))))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, bytes and offsets of the texts, a few at a time."""
    for batch in batches:
        ids = batch["doc_id"].to_numpy(zero_copy_only=False)
        for row, data, offsets in text_slices(batch["text"]):
            yield ids[row : row + len(offsets) - 1], data, offsets


def shingle_rarity(docs: DataFrame, shingle_words: int) -> np.ndarray:
    """Per bucket of shingles, their number in all lines as a level in the highest bits, which sorts rare ones first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader, total = LineReader(shingle_words), np.zeros(RARITY_BUCKETS, dtype=np.int64)
        for _, data, offsets in _slices(batches):
            found = reader.shingles(data, offsets)[0]
            total += np.bincount((found >> np.uint64(48)).astype(np.int64), minlength=RARITY_BUCKETS)
        bucket = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(total[bucket])], ["bucket", "n"])

    counts = docs.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(RARITY_BUCKETS)
    total[counts["bucket"]] = counts["n"]
    # Eight levels for each doubling above the usual count; what lies below is equally rare.
    level = np.clip(8 * np.log2((total + 1) / (np.median(total) + 1)), 0, 63)
    return level.astype(np.uint64) << np.uint64(57)


def _line_table(docs: DataFrame, match: LineMatch, rarity: np.ndarray) -> DataFrame:
    """Every line with words: its place, the key, size and summary of its set, and the set's rarest shingles."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader(match.shingle_words, rarity)
        for ids, data, offsets in _slices(batches):
            s = reader.sets(data, offsets)
            if not len(s.first):
                continue
            key = mix(np.add.reduceat(mix(s.tokens), s.first) + s.size.astype(np.uint64))
            summary = np.bitwise_xor.reduceat(np.uint64(1) << (s.tokens & np.uint64(63)), s.first)
            length = match.prefix(s.size)
            within = np.arange(len(s.tokens)) - np.repeat(s.first, s.size)
            rare = s.tokens[within < np.repeat(length, s.size)].view(np.int64)
            rare = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(length)), pa.int32()), pa.array(rare))
            columns = [ids[s.text], s.line_no, key.view(np.int64), s.size, summary.view(np.int64)]
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, columns), rare], ["doc_id", "line_no", "key", "size", "summary", "rare"]
            )

    return docs.mapInArrow(read, "doc_id long, line_no long, key long, size long, summary long, rare array<long>")


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    """Whole groups of equal ``token`` from sorted batches, as arrays by column."""
    rest: dict[str, np.ndarray] = {}
    for batch in batches:
        new = {n: batch[n].to_numpy(zero_copy_only=False) for n in batch.schema.names}
        rest = {n: np.concatenate((rest[n], new[n])) for n in new} if rest else new
        end = int(np.searchsorted(rest["token"], rest["token"][-1])) if len(rest["token"]) else 0
        if end:
            yield {n: v[:end] for n, v in rest.items()}
            rest = {n: v[end:] for n, v in rest.items()}
    if rest and len(rest["token"]):
        yield rest


def _may_match(g: dict[str, np.ndarray], a: np.ndarray, b: np.ndarray, match: LineMatch) -> tuple[np.ndarray, np.ndarray]:
    """Which pairs of rows sizes, places and summaries do not rule out, and how many tokens at least they differ in."""
    size, place, summary = g["extent"] >> 32, g["extent"] & 0xFFFFFFFF, g["summary"].view(np.uint64)
    both = size[a] + size[b]
    need = match.overlap(both)
    most = np.minimum(size[a] - place[a], size[b] - place[b])  # if they share no rarer token; else they meet there
    differ = np.bitwise_count(summary[a] ^ summary[b])
    return (np.minimum(size[a], size[b]) >= need) & (most >= need) & (both - differ >= 2 * need), differ


def _leading(g: dict[str, np.ndarray], match: LineMatch) -> np.ndarray:
    """The rows whose token is rare enough in its set for a match with a set of the same size or more.

    Two sets that match meet at their rarest common token, and there the smaller
    one is such a row. A passage that many longer lines share has none.
    """
    size, place = g["extent"] >> 32, g["extent"] & 0xFFFFFFFF
    return size - place >= match.overlap(2 * size)


_SHARED = "token long, doc_id long, line_no long, extent long, summary long, several boolean, doc_b long, line_b long"


def _shared(postings: DataFrame, match: LineMatch) -> DataFrame:
    """The rows whose token another line has too.

    ``doc_b, line_b`` is the most alike of the group's first lines that may match, if any;
    ``several`` tells whether the group has more than the two lines that this settles.
    """

    def several(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g in _groups(batches):
            same = g["token"][1:] == g["token"][:-1]
            leading = g["token"][_leading(g, match)]
            at = np.minimum(np.searchsorted(leading, g["token"]), max(len(leading) - 1, 0))
            keep = (np.append(same, False) | np.append(False, same)) & (leading[at] == g["token"] if len(leading) else False)
            g = {n: v[keep] for n, v in g.items()}
            rows = np.arange(len(g["token"]))
            first = np.searchsorted(g["token"], g["token"])
            best, least = np.full(len(rows), -1), np.full(len(rows), 65)
            for k in range(HEADS):
                a = rows[first + k < rows]
                b = first[a] + k
                ok, differ = _may_match(g, a, b, match)
                closer = ok & (differ < least[a])
                best[a[closer]], least[a[closer]] = b[closer], differ[closer]
            partner = [pa.array(g[n][best], mask=best < 0) for n in ("doc_id", "line_no")]
            more = pa.array(np.searchsorted(g["token"], g["token"], side="right") - first > 2)
            columns = [*map(pa.array, g.values()), more, *partner]
            yield pa.RecordBatch.from_arrays(columns, [*g, "several", "doc_b", "line_b"])

    dealt = postings.repartition("token").sortWithinPartitions("token", "doc_id", "line_no")
    return dealt.mapInArrow(several, _SHARED)


def _all_pairs(shared: DataFrame, match: LineMatch) -> DataFrame:
    """Each ``open`` line with every earlier line that may match."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for g in _groups(batches):
            first, leading = np.searchsorted(g["token"], g["token"]), _leading(g, match)
            every = np.arange(len(leading))
            # One of two lines that match leads, so the others need not meet each other.
            for later, earlier in ((g["open"] & leading, every), (g["open"] & ~leading, every[leading])):
                later = np.flatnonzero(later)
                nth, end = np.searchsorted(earlier, first[later]), np.searchsorted(earlier, later)
                while len(later := later[left := nth < end]):
                    nth, end = nth[left], end[left]
                    ok, _ = _may_match(g, later, earlier[nth], match)
                    a, b = later[ok], earlier[nth[ok]]
                    columns = [g["doc_id"][a], g["line_no"][a], g["doc_id"][b], g["line_no"][b]]
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["doc_id", "line_no", "doc_b", "line_b"])
                    nth = nth + 1

    dealt = shared.repartition("token").sortWithinPartitions("token", "doc_id", "line_no")
    return dealt.mapInArrow(pair, "doc_id long, line_no long, doc_b long, line_b long").distinct()


def _filter_bit(doc_id: np.ndarray, line_no: np.ndarray) -> np.ndarray:
    place = mix(doc_id.astype(np.int64).view(np.uint64)) + line_no.astype(np.int64).view(np.uint64)
    return (mix(place) % np.uint64(FILTER_BITS)).astype(np.int64)


def _sets_of(docs: DataFrame, wanted: DataFrame, match: LineMatch, rarity: np.ndarray) -> DataFrame:
    """``doc_id, line_no, tokens`` for the lines of ``wanted`` and some others, read again from the texts."""

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            bit = np.unique(_filter_bit(b["doc_id"].to_numpy(), b["line_no"].to_numpy()))
            yield pa.RecordBatch.from_arrays([pa.array(bit >> 6), pa.array(np.int64(1) << (bit & 63))], ["word", "bits"])

    words = wanted.mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toPandas()
    table = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    table[words["word"]] = words["bits"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = LineReader(match.shingle_words, rarity)
        for ids, data, offsets in _slices(batches):
            text, line_no, begin = _line_bounds(data, offsets)
            bit = _filter_bit(ids[text], line_no)
            hit = np.flatnonzero(table[bit >> 6] >> (bit & 63) & 1)
            if not len(hit):
                continue
            # The lines found become texts of their own, without their line feeds.
            end = np.append(begin[1:], len(data))
            end -= np.append(text[1:] == text[:-1], False)
            body = np.concatenate([data[i:j] for i, j in zip(begin[hit], end[hit])])
            s = reader.sets(body, np.append(0, np.cumsum(end[hit] - begin[hit])))
            own = hit[s.text]
            ends = pa.array(np.append(s.first, len(s.tokens)), pa.int32())
            tokens = pa.ListArray.from_arrays(ends, pa.array(s.tokens.view(np.int64)))
            columns = [pa.array(ids[text[own]]), pa.array(line_no[own]), tokens]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "line_no", "tokens"])

    return docs.mapInArrow(read, "doc_id long, line_no long, tokens array<long>")


def _matched(docs: DataFrame, pairs: DataFrame, match: LineMatch, rarity: np.ndarray) -> DataFrame:
    """The later lines of the pairs whose sets are similar enough."""

    def near() -> DataFrame:
        met = stored(pairs, "line-pairs")
        earlier = met.select(F.col("doc_b").alias("doc_id"), F.col("line_b").alias("line_no"))
        sets = stored(_sets_of(docs, met.select("doc_id", "line_no").unionByName(earlier), match, rarity), "line-sets")
        a, b = sets.withColumnRenamed("tokens", "a"), sets.toDF("doc_b", "line_b", "b")
        both = met.join(a, ["doc_id", "line_no"]).join(b, ["doc_b", "line_b"])
        shared = F.size(F.array_intersect("a", "b"))
        alike = shared >= match.similarity * (F.size("a") + F.size("b") - shared) - 1e-9
        return both.where(alike).select("doc_id", "line_no").distinct()

    return stored_alone(near, "near-lines")


def repeated_lines(docs: DataFrame, match: LineMatch = LineMatch()) -> DataFrame:
    """``doc_id, removed`` for every ``doc_id`` of ``doc_id, text`` that has lines to remove.

    ``removed`` holds the numbers, from 0, of the lines that match an earlier
    one. Blank lines are never removed, a line of fewer words than a shingle
    only matches its equals, and case matters. Documents are told apart by
    their id; rows that repeat an id count as one document, and rows without an
    id or text are left alone. An empty table gives an empty result.
    """
    return stored_alone(lambda: _removed(docs, match), "repeated-lines")


def _removed(docs: DataFrame, match: LineMatch) -> DataFrame:
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    rarity = shingle_rarity(docs, match.shingle_words)
    lines = stored(_line_table(docs, match, rarity), "lines")

    # Equal sets are one line for the join, at the place of the first.
    earliest = F.min(F.struct("doc_id", "line_no", "size", "summary", "rare")).alias("f")
    first = stored(lines.groupBy("key").agg(earliest, F.count(F.lit(1)).alias("n")).select("key", "n", "f.*"), "line-firsts")
    smallest = 1 / (1 - match.similarity) - 1  # smaller sets match only their equals
    postings = first.where(F.col("size") >= smallest - 1e-9).select(
        "doc_id", "line_no", "size", "summary", F.posexplode("rare").alias("place", "token")
    )
    extent = F.shiftleft("size", 32) + F.col("place")
    postings = postings.select("token", "doc_id", "line_no", extent.alias("extent"), "summary")
    rounds = [postings.where(F.pmod("token", F.lit(ROUNDS)) == k) for k in range(ROUNDS)]
    shared = reduce(DataFrame.unionByName, [stored(_shared(r, match), "shared-shingles") for r in rounds])
    place = ["doc_id", "line_no"]
    closest = shared.where("doc_b is not null").select(*place, "doc_b", "line_b").distinct()
    near = _matched(docs, closest, match, rarity)
    # Most lines of a large family are settled now; only the others meet all earlier ones.
    known = near.withColumn("known", F.lit(True))
    rest = shared.where("several").drop("several", "doc_b", "line_b").join(known, place, "left")
    rest = rest.withColumn("open", F.col("known").isNull()).drop("known")
    more = _matched(docs, _all_pairs(rest, match), match, rarity)

    copied = first.where("n > 1").select("key", F.struct(*place).alias("first"))
    again = lines.join(copied, "key").where(F.struct(*place) != F.col("first")).select(*place)
    gone = again.unionByName(near).unionByName(more)
    return gone.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.col("line_no").cast("int"))).alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """``text`` without the lines whose numbers ``removed`` holds."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    shorter = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    return F.when(F.coalesce(F.size(removed), F.lit(0)) > 0, shorter).otherwise(text)
