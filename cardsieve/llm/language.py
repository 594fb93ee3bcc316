"""Language identification by cross-parsing.

For every language a suffix automaton holds all substrings of some labelled
text. A document is cut from left to right into the longest phrases that occur
there; the language that needs the fewest phrases, weighted by the bits that
name a place in its text, is the prediction. Case is ignored, and every run of
characters other than letters counts as one space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_SPACE, _UNKNOWN = 0, 1
_CUT = 1 << 30  # marks a transition that begins a new phrase
_MASK = _CUT - 1


@dataclass(frozen=True)
class SampleBounds:
    """The labelled sample: at most so many documents per language, and so many characters of each and in all."""

    documents: int = 64
    document_chars: int = 2_000
    language_chars: int = 20_000


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the smallest automaton that accepts every substring of ``codes``, from state 0."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                twin = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = twin
                    p = link[p]
                link[q] = link[new] = twin
        last = new
    return step


def packed(states: np.ndarray, codes: np.ndarray, n: int) -> np.ndarray:
    """A different offset for each of ``n`` states, such that all transitions have places ``offset + code`` of their own.

    Few of the possible transitions exist, so states can share a stretch of the
    table. Those with many transitions choose their offsets first, at random;
    the range grows until all have found room.
    """
    rng = np.random.default_rng(3)
    degree = np.bincount(states, minlength=n)
    offsets = np.zeros(n, dtype=np.int64)
    width, size = int(codes.max(initial=0)) + 1, 2 * (len(codes) + n)
    taken, begun = np.zeros(size + width, dtype=bool), np.zeros(size, dtype=bool)
    rank = np.frexp(degree)[1]  # bits of the degree
    for r in range(int(rank.max(initial=0)), -1, -1):
        left = np.flatnonzero(rank == r)
        own = np.flatnonzero(rank[states] == r)
        while len(left):
            offsets[left] = rng.integers(0, size, len(left))
            at = offsets[states[own]] + codes[own]
            last, first = np.zeros(len(taken), dtype=np.int64), np.zeros(size, dtype=np.int64)
            last[at], first[offsets[left]] = states[own], left
            clash = np.zeros(n, dtype=bool)
            clash[states[own[taken[at] | (last[at] != states[own])]]] = True
            clash[left[begun[offsets[left]] | (first[offsets[left]] != left)]] = True
            taken[at[~clash[states[own]]]] = True
            begun[offsets[left[~clash[left]]]] = True
            left, own = left[clash[left]], own[clash[states[own]]]
            more = len(left) + len(own)
            taken, begun, size = np.pad(taken, (0, more)), np.pad(begun, (0, more)), size + more
    return offsets


class CrossParser:
    """Counts the phrases that documents need in each language."""

    #: Texts are parsed side by side in stretches of so many characters; a stretch's end also ends a phrase.
    STRETCH = 1024
    #: Characters parsed at once.
    BLOCK = 1 << 20

    def __init__(self, texts: dict[str, str]) -> None:
        self.languages = sorted(texts)
        letters = sorted({c for t in texts.values() for c in t.lower() if c.isalpha()})
        width = len(letters) + 2
        self._class = np.full(0x110000, _SPACE, dtype=np.min_scalar_type(width))
        self._class[[c for c in range(0x110000) if chr(c).isalpha()]] = _UNKNOWN
        self._class[[ord(c) for c in letters]] = range(2, width)
        # A state is named by its offset: its transition on a code is at the sum of both, if that place has its name.
        owners, targets, self._starts, self._bits, size = [], [], [], [], 0
        self._again = np.zeros((len(texts), width), dtype=np.int32)  # where a new phrase that begins with a code leads
        for language, again in zip(self.languages, self._again, strict=True):
            codes = self._codes(texts[language])
            automaton = suffix_automaton(codes.tolist())
            between = len(automaton)  # the state before a phrase, and after a character that the language lacks
            state = np.repeat(np.arange(between), [len(step) for step in automaton])
            code = np.array([c for step in automaton for c in step], dtype=np.int64)
            target = np.array([t for step in automaton for t in step.values()], dtype=np.int64)
            offsets = packed(state, code, between + 1)
            names = offsets + size
            owner = np.full(int(offsets.max()) + width, -1, dtype=np.int32)
            next_ = np.zeros(len(owner), dtype=np.int32)
            owner[offsets[state] + code], next_[offsets[state] + code] = names[state], names[target]
            again[:] = names[between] | _CUT
            again[code[state == 0]] = names[target[state == 0]] | _CUT
            owners.append(owner)
            targets.append(next_)
            self._starts.append(int(names[between]))
            self._bits.append(math.log2(len(codes) + 2))
            size += len(owner)
        self._owner = np.concatenate([np.zeros(0, dtype=np.int32), *owners])
        self._next = np.concatenate([np.zeros(0, dtype=np.int32), *targets])

    def _codes(self, text: str) -> np.ndarray:
        """Character classes of a text, with runs of non-letters as one space."""
        codes = self._class[np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)]
        return codes[~((codes == _SPACE) & (np.concatenate(([_SPACE], codes[:-1])) == _SPACE))]

    def costs(self, documents: list[np.ndarray]) -> np.ndarray:
        """Bits per character of every document (rows) in every language (columns)."""
        lengths = np.array([len(d) for d in documents], dtype=np.int64)
        parts = -(-lengths // self.STRETCH)
        owner = np.repeat(np.arange(len(documents)), parts)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
        begin = np.repeat(np.cumsum(lengths) - lengths, parts) + within * self.STRETCH
        size = np.minimum(self.STRETCH, np.repeat(lengths, parts) - within * self.STRETCH)
        order = np.argsort(-size, kind="stable")
        owner, begin, size = owner[order], begin[order], size[order]
        codes = np.concatenate(documents) if documents else np.zeros(0, dtype=np.uint8)
        state = np.repeat(np.array(self._starts, dtype=np.int32)[:, None], len(owner), axis=1)
        phrases = np.zeros(state.shape, dtype=np.int32)
        active = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
        for t, n in enumerate(active):
            code = codes[begin[:n] + t]
            at = state[:, :n] + code
            move = np.where(self._owner[at] == state[:, :n], self._next[at], self._again[:, code])
            phrases[:, :n] += move >> 30
            state[:, :n] = move & _MASK
        total = np.stack([np.bincount(owner, weights=p, minlength=len(documents)) for p in phrases], axis=1)
        return total * np.array(self._bits) / np.maximum(lengths, 1)[:, None]

    def predict(self, texts: Sequence[str | None] | pa.Array) -> tuple[list[str], list[float]]:
        """Language and confidence, ``1 - best / second best cost``, of each text."""
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        rows, codes, size = [], [], 0
        for i, text in enumerate(texts):
            own = self._codes((text.as_py() if isinstance(text, pa.Scalar) else text) or "")
            if own.any() and self.languages:
                rows.append(i)
                codes.append(own)
                size += len(own)
            if rows and (size >= self.BLOCK or i == len(texts) - 1):
                self._decide(rows, self.costs(codes), names, scores)
                rows, codes, size = [], [], 0
        if rows:
            self._decide(rows, self.costs(codes), names, scores)
        return names, scores

    def _decide(self, rows: list[int], costs: np.ndarray, names: list[str], scores: list[float]) -> None:
        best = costs.argmin(axis=1)
        ranked = np.sort(costs, axis=1)
        sure = 1 - ranked[:, 0] / ranked[:, 1] if costs.shape[1] > 1 else np.ones(len(rows))
        for i, b, s in zip(rows, best.tolist(), sure.tolist(), strict=True):
            names[i], scores[i] = self.languages[b], s


def labelled_sample(docs: DataFrame, bounds: SampleBounds = SampleBounds()) -> dict[str, str]:
    """Text per language from a bounded choice of ``doc_id, text, lang``, the same for the same rows.

    Rows without a language, an id or a letter in the text are not used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.select("doc_id", "lang").withColumn("nth", F.row_number().over(order)).where(
        F.col("nth") <= bounds.documents
    )
    ids = chosen.select("doc_id").distinct()
    texts = known.join(F.broadcast(ids), "doc_id", "left_semi").select(
        "lang", "doc_id", F.left("text", F.lit(bounds.document_chars)).alias("text")
    )
    out: dict[str, str] = {}
    for r in sorted(texts.collect(), key=lambda r: (r.lang, r.doc_id, r.text)):
        out[r.lang] = (out.get(r.lang, "") + " " + r.text)[: bounds.language_chars]
    return out


def language_of(text: Column, parser: CrossParser) -> Column:
    """A struct ``lang, score``: ``und`` with score 0 for null and for texts without a letter."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            names, scores = parser.predict(batch)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)
