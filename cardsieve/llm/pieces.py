"""SentencePiece BPE encoding by backtracking, without a queue of merges.

Merging always joins the best-scored neighbours, so a sequence of pieces is the
encoding of a text exactly if merging each two neighbours on their own gives the
same two pieces again. The encoder therefore walks through a text with the
longest piece at each position, takes a shorter one where neighbours don't keep
apart, and goes back a piece where none is left. A prefix of a text has only one
encoding, so a position that failed once has failed for good; one bit remembers it.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # stands for a blank within pieces
_UNKNOWN = 0


class Backtracker:
    """Finds the pieces of normalised text under one model's vocabulary.

    ``unreachable`` names pieces that merging never gives (see :func:`unreachable_pieces`).
    """

    def __init__(self, processor: sentencepiece.SentencePieceProcessor, unreachable: frozenset[int]) -> None:
        n = processor.vocab_size()
        special = {i for i in range(n) if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i) or processor.is_unused(i)}
        self.pieces = {processor.id_to_piece(i): i for i in range(n) if i not in special}
        self.score = {piece: processor.get_score(i) for piece, i in self.pieces.items()}.get
        self.bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text = {i: piece for piece, i in self.pieces.items()} | {_UNKNOWN: "?"}
        self.length = [len(self.text.get(i, "")) for i in range(n)]
        self.longest = ahocorasick.Automaton()
        usable = {piece: i for piece, i in self.pieces.items() if i not in unreachable}
        for piece, i in usable.items():
            self.longest.add_word(piece, i)
        self.longest.make_automaton()
        self.shorter = [-1] * n
        for piece, i in usable.items():
            self.shorter[i] = next((usable[p] for k in range(len(piece) - 1, 0, -1) if (p := piece[:k]) in usable), -1)
        self.merges = lru_cache(None)(self._merges)
        self.keep_apart = lru_cache(1 << 18)(self._keep_apart)

    def merge(self, text: str) -> Iterator[tuple[float, list[str]]]:
        """The parts of ``text`` before each merge, with its score, and at last the parts that can't be merged.

        The best-scored neighbours are joined first, of equal ones the leftmost.
        """
        parts = list(text)
        while True:
            found = [self.score(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(found, default=-np.inf)
            yield best, parts
            if best == -np.inf:
                return
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _merges(self, piece: int) -> tuple[list[float], list[str], list[str]]:
        """How a piece comes about: before each merge its score, the first part and the last part."""
        return tuple(zip(*((score, parts[0], parts[-1]) for score, parts in self.merge(self.text[piece])), strict=True))

    def _keep_apart(self, left: int, right: int) -> bool:
        """Whether merging the text of two neighbours gives the same two again.

        Both are put together anew, best score first; they keep apart if joining
        the parts at their border is never the best thing to do.
        """
        if left == _UNKNOWN or right == _UNKNOWN:  # no piece holds an unknown character
            return True
        next_left, _, ends = self.merges(left)
        next_right, starts, _ = self.merges(right)
        i = j = 0
        while True:
            a, b = next_left[i], next_right[j]
            across = self.score(ends[i] + starts[j], -np.inf)
            if across > a and across >= b:
                return False
            if a >= b:
                if a == -np.inf:
                    return True
                i += 1
            else:
                j += 1

    def encode(self, text: str) -> list[int]:
        """The ids of ``text``; an unknown character gives the ids of its bytes."""
        length = self.length
        starts = {end + 1 - length[piece]: piece for end, piece in self.longest.iter_long(text)}
        pieces = list(starts.values())
        if all(map(self.keep_apart, pieces, pieces[1:])) and sum(map(length.__getitem__, pieces)) == len(text):
            return pieces
        return self._backtrack(text, starts)

    def _longest_at(self, text: str, at: int) -> int:
        end, piece = next(self.longest.iter_long(text, at), (-1, _UNKNOWN))
        return piece if end + 1 - self.length[piece] == at else _UNKNOWN

    def _backtrack(self, text: str, starts: dict[int, int]) -> list[int]:
        """``starts`` has the longest piece at some positions already."""
        n, length, shorter, keep_apart = len(text), self.length, self.shorter, self.keep_apart
        failed = bytearray(n // 8 + 1)
        out, at, piece = [], 0, None
        while at < n:
            if piece is None:
                piece = starts.get(at)
                if piece is None:
                    piece = starts[at] = self._longest_at(text, at)
            while piece >= 0:
                end = at + length[piece]
                if not failed[end >> 3] >> (end & 7) & 1 and (not out or keep_apart(out[-1], piece)):
                    break
                piece = shorter[piece]
            if piece >= 0:
                out.append(piece)
                at, piece = end, None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                piece = out.pop()
                at -= length[piece]
                piece = shorter[piece]
        return self._with_bytes(out, text) if _UNKNOWN in out else out

    def _with_bytes(self, pieces: list[int], text: str) -> list[int]:
        out, at = [], 0
        for piece in pieces:
            out += [self.bytes[b] for b in text[at].encode()] if piece == _UNKNOWN else [piece]
            at += self.length[piece]
        return out


def unreachable_pieces(processor: sentencepiece.SentencePieceProcessor) -> frozenset[int]:
    """The pieces whose own text merges into other pieces; raises if the encoder can't handle the model."""
    tracker = Backtracker(processor, frozenset())
    if not processor.is_byte(tracker.bytes[0]) or processor.unk_id() != _UNKNOWN:
        raise ValueError("the model must fall back to bytes and have its unknown piece first")
    if not set("".join(tracker.pieces)) <= tracker.pieces.keys():
        raise ValueError("every character of a piece must be a piece itself")
    return frozenset(i for i in tracker.pieces.values() if tracker.merges(i)[1][-1] != tracker.text[i])


class KnownWords(dict):
    """The ids of words as bytes; a new word is encoded when it is looked up."""

    #: Words that are remembered at most; then the memory starts anew.
    MOST = 1 << 19

    def __init__(self, tracker: Backtracker) -> None:
        super().__init__()
        self._encode = tracker.encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.MOST:
            self.clear()
        ids = self[word] = array("i", self._encode(word)).tobytes()
        return ids


class PieceCodec:
    """Encodes and decodes texts with a serialised SentencePiece BPE model that falls back to bytes."""

    #: Words of one text held at once.
    AT_ONCE = 1 << 17

    def __init__(self, model: bytes) -> None:
        self._model = model
        self._unreachable = unreachable_pieces(sentencepiece.SentencePieceProcessor(model_proto=model))

    def encoder(self) -> Callable[[str], np.ndarray]:
        """A function from a text to its ids, without begin and end ids."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        tracker = Backtracker(processor, self._unreachable)
        ids_of = KnownWords(tracker).__getitem__
        # Where no piece goes on with a blank, nothing is merged across the start of a word's blanks.
        apart = not any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in tracker.pieces)
        words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else r"(?s).+")

        def encode(text: str) -> np.ndarray:
            text, out = processor.normalize(text), []
            found = map(re.Match.group, words.finditer(text)) if len(text) > self.AT_ONCE else iter(words.findall(text))
            while some := list(islice(found, self.AT_ONCE)):
                out.append(b"".join(map(ids_of, some)))
            return np.frombuffer(b"".join(out), dtype=np.int32)

        return encode

    def encode(self, text: Column) -> Column:
        """The ids of each whole text as ``array<int>``; none for null and empty texts."""

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for batch in batches:
                found = [encode(t.as_py() or "") for t in batch]
                ends = np.cumsum([0, *map(len, found)])
                yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The text that each ``array<int>`` of ids stands for; null for null."""
        model = self._model

        @F.arrow_udf("string")
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            processor = sentencepiece.SentencePieceProcessor(model_proto=model)
            for batch in batches:
                ids, ends, known = batch.values.to_numpy(), batch.offsets.to_numpy(), batch.is_valid().to_pylist()
                rows = (processor.decode(ids[a:b].tolist()) if ok else None for a, b, ok in zip(ends, ends[1:], known))
                yield pa.array(rows, pa.string())

        return text(ids)
