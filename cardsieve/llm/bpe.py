"""Byte-level BPE with a rank file, through a sentencepiece model made from the ranks.

The model's pieces are the vocabulary's byte strings, each byte written as one
character, scored by negative rank; the text is taken as it is. Merging the
best-scored pair first is then the same as merging the lowest rank first.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How a text is split before merging; no token spans two parts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_FIRST = 0x100  # the character that stands for byte 0; none of the 256 is a space or a control
_BETWEEN = 0x300


def read_ranks(path: str) -> list[bytes]:
    """The vocabulary of a ``.tiktoken`` file, in order of rank, which must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[i] for i in range(len(ranks))]


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field of a protocol-buffer message."""

    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes([*out, n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def sentencepiece_model(vocabulary: list[bytes]) -> bytes:
    """A serialised BPE model; piece 0 is the required unknown piece, piece ``rank + 1`` the token of that rank."""
    unknown = _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, 2))
    pieces = [
        _field(1, _field(1, token.encode()) + _field(2, float(-rank)) + _field(3, 1))
        for rank, token in enumerate(as_characters(vocabulary))
    ]
    trainer = _field(3, 2) + _field(4, len(vocabulary) + 1)  # BPE, vocabulary size
    normalizer = _field(1, b"identity") + b"".join(_field(n, 0) for n in (3, 4, 5))  # no prefix, trimming or escapes
    return b"".join([unknown, *pieces, _field(2, trainer), _field(3, normalizer)])


def as_characters(parts: list[bytes]) -> list[str]:
    """Each part with one character per byte."""
    joined = chr(_BETWEEN).join(p.decode("latin-1") for p in parts)
    units = np.frombuffer(joined.encode("utf-16-le"), dtype=np.uint16)
    shifted = np.where(units == _BETWEEN, units, units + _FIRST)
    return shifted.astype(np.uint16).tobytes().decode("utf-16-le").split(chr(_BETWEEN))


class BytePairCodec:
    """Encodes and decodes texts; ids are the ranks of ``vocabulary``."""

    #: Parts whose ids are remembered at most; then the memory starts anew.
    REMEMBERED = 1 << 16
    #: Parts of one text held at once.
    AT_ONCE = 1 << 14
    #: Texts whose ids and bytes are held at once.
    TEXTS_AT_ONCE = 256

    def __init__(self, vocabulary: list[bytes]) -> None:
        self._vocabulary, self._model = vocabulary, sentencepiece_model(vocabulary)

    def encoder(self):
        """A function from a text to its ids."""
        processor = sentencepiece.SentencePieceProcessor(model_proto=self._model)
        # Ids are remembered as bytes, which take a third of the memory of tuples.
        whole = {token: array("i", [rank]).tobytes() for rank, token in enumerate(self._vocabulary)}
        split, known = regex.compile(SPLIT), {}

        def encode(text: str) -> np.ndarray:
            out = []
            parts = map(regex.Match.group, split.finditer(text)) if len(text) > self.AT_ONCE else iter(split.findall(text))
            while some := list(islice(parts, self.AT_ONCE)):
                if new := list(set(some).difference(known)):
                    if len(known) + len(new) > self.REMEMBERED:
                        known.clear()
                        new = list(set(some))
                    as_bytes = [p.encode("utf-8", "replace") for p in new]
                    # A part that is itself a token stays whole, even where no merges lead to it.
                    merged = processor.encode(as_characters(as_bytes), num_threads=1)
                    ids = (whole.get(b) or array("i", [i - 1 for i in m]).tobytes() for b, m in zip(as_bytes, merged, strict=True))
                    known.update(zip(new, ids, strict=True))
                out.append(b"".join(map(known.__getitem__, some)))
            return np.frombuffer(b"".join(out), dtype=np.int32)

        return encode

    def encode(self, text: Column) -> Column:
        """The ids of each text as ``array<int>``; none for null and empty texts."""

        @F.arrow_udf("array<int>")
        def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for batch in batches:
                yield _encoded(batch, encode)

        return ids(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that each ``array<int>`` of ids stands for; null for null."""
        tokens = self._vocabulary

        @F.arrow_udf("binary")
        def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield _decoded(batch, tokens)

        return text(ids)

    def encode_and_decode(self, text: Column) -> Column:
        """``ids`` of each text, and the bytes ``decoded`` from them.

        One Python process does both, where ``decode`` after ``encode`` takes two for each task.
        """

        @F.arrow_udf("struct<ids: array<int>, decoded: binary>")
        def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = self.encoder()
            for batch in batches:
                for start in range(0, len(batch), self.TEXTS_AT_ONCE):
                    ids = _encoded(batch.slice(start, self.TEXTS_AT_ONCE), encode)
                    yield pa.StructArray.from_arrays([ids, _decoded(ids, self._vocabulary)], ["ids", "decoded"])

        return both(text)


def _encoded(texts: pa.Array, encode: Callable[[str], np.ndarray]) -> pa.ListArray:
    found = [encode(t.as_py() or "") for t in texts]
    ends = np.cumsum([0, *map(len, found)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))


def _decoded(ids: pa.ListArray, tokens: list[bytes]) -> pa.Array:
    return pa.array((None if r is None else b"".join(map(tokens.__getitem__, r.tolist())) for r in _rows(ids)), pa.binary())


def _rows(lists: pa.ListArray) -> Iterator[np.ndarray | None]:
    """The rows of a list column as arrays."""
    values = lists.values.to_numpy(zero_copy_only=False)
    offsets, valid = lists.offsets.to_numpy(), lists.is_valid().to_numpy(zero_copy_only=False)
    for i, ok in enumerate(valid):
        yield values[offsets[i] : offsets[i + 1]] if ok else None
