"""Personal data in texts: fixed formats, and identifiers found by the words around them.

E-mail addresses, IP addresses, card and phone numbers have formats of their
own. Each one found is a seed: the two words before it are a pattern. Patterns
and the identifiers they precede form a graph on which trust spreads in rounds:
a pattern is as good as the share of trusted identifiers among its own, and an
identifier as good as its best pattern. What else stands behind a trusted
pattern and looks like an identifier is personal data too.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardsieve.session import stored

KINDS = ("email", "ip", "card", "phone", "id")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD_END = re.compile(r"[\x20\x09-\x0D]|\Z")
_AROUND = "\"'`.,;:!?()[]{}<>"
_NOT_DIGIT = re.compile(r"[^0-9]+")


@dataclass(frozen=True)
class PatternRules:
    """``seeds``: distinct trusted identifiers that a pattern needs. ``trust``: score from which a pattern finds new ones.

    ``rounds``: how far trust spreads over the graph.
    """

    seeds: int = 10
    trust: float = 0.9
    rounds: int = 3


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each ``@`` with the longest name before it and a domain of two parts or more after it."""
    begin, at = 0, text.find("@")
    while at >= 0:
        name = len(text[begin:at]) - len(text[begin:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if name else None
        if domain:
            yield at - name, domain.end()
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every e-mail, IP, card and phone number, in order; ``kind`` is a place in KINDS.

    Matches of one kind do not overlap; one that fails its check is dropped as a whole.
    """
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) < 4 and int(p or 0) < 256 for p in (x.lstrip("0") for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = _NOT_DIGIT.sub("", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _like_identifiers(text: str) -> Iterator[tuple[int, int]]:
    """Words of six characters or more with at least three digits, without the punctuation around them."""
    begin = 0
    for m in re.finditer("[0-9]+", text):
        if m.start() < begin:
            continue
        before = text[begin : m.start()]
        start = m.start() - (len(before.split(" ")[-1].split()[-1:][0]) if before[-1:].strip() else 0)
        end = begin = _WORD_END.search(text, m.end()).start()
        word = text[start:end]
        start += len(word) - len(word.lstrip(_AROUND))
        word = word.strip(_AROUND)
        if len(word) >= 6 and len(_NOT_DIGIT.sub("", word)) >= 3:
            yield start, start + len(word)


def _pattern(text: str, start: int) -> str | None:
    """The two words before a place, in lower case; None if there are fewer or one has a digit."""
    width, words = 100, []
    while len(words) < 3 and width < 4 * start + 400:
        # The first of three words may be cut, the last two are whole.
        words = text[max(0, start - width) : start].lower().split()
        width *= 4
    known = " ".join(w.strip(_AROUND) for w in words[-2:])
    return known if len(words) > 1 and not re.search("[0-9@]", known) else None


def _apart(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that overlap none of ``taken``; both are in order of their starts."""
    n = reach = 0
    for a, b in spans:
        while n < len(taken) and taken[n][0] < b:
            reach = max(reach, taken[n][1])
            n += 1
        if reach <= a:
            yield a, b


_FOUND = """struct<base: array<struct<start: int, kind: int, end: int>>,
    mentions: array<struct<start: int, end: int, seed: boolean, pattern: string, value: string>>>"""


def _spans_and_mentions(text: Column) -> Column:
    """Fixed formats, and all identifiers that follow a possible pattern."""

    @F.arrow_udf(_FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        integer = pa.int32()
        span = pa.struct([("start", integer), ("kind", integer), ("end", integer)])
        mention = pa.struct(
            [("start", integer), ("end", integer), ("seed", pa.bool_()), ("pattern", pa.string()), ("value", pa.string())]
        )
        for batch in batches:
            rows = []
            for value in batch:
                text = value.as_py() or ""
                base = fixed_formats(text)
                taken = [(a, b) for a, _, b in base]
                more = _apart(_like_identifiers(text), taken)
                mentions = [
                    {"start": a, "end": b, "seed": seed, "pattern": pattern, "value": text[a:b]}
                    for spans, seed in ((taken, True), (more, False))
                    for a, b in spans
                    if (pattern := _pattern(text, a)) is not None
                ]
                rows.append({"base": [{"start": a, "kind": k, "end": b} for a, k, b in base], "mentions": mentions})
            yield pa.array(rows, pa.struct([("base", pa.list_(span)), ("mentions", pa.list_(mention))]))

    return find(text)


def trusted_patterns(mentions: DataFrame, rules: PatternRules) -> DataFrame:
    """``pattern`` for those that mostly precede trusted identifiers, from ``pattern, value, seed``."""
    graph = stored(mentions.groupBy("pattern", "value").agg(F.max("seed").alias("seed")), "pattern-graph")
    trust = F.when(F.col("seed"), 1.0).otherwise(0.0)
    scored = graph.withColumn("trust", trust)
    for n in range(rules.rounds):
        patterns = scored.groupBy("pattern").agg(
            F.avg("trust").alias("score"), F.count_if(F.col("trust") >= rules.trust).alias("trusted")
        )
        patterns = stored(patterns.where(F.col("trusted") >= rules.seeds), "pattern-scores")
        if n + 1 < rules.rounds:
            best = graph.join(patterns, "pattern").groupBy("value").agg(F.max("score").alias("best"))
            scored = graph.join(best, "value", "left").withColumn("trust", F.greatest(trust, F.coalesce("best", F.lit(0.0))))
    return patterns.where(F.col("score") >= rules.trust).select("pattern")


def personal_data(docs: DataFrame, rules: PatternRules = PatternRules()) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``doc_id, text``.

    Both are arrays of ``(start, kind, end)`` in characters from 0, in that
    order; ``kind`` is a place in KINDS. ``base`` holds the fixed formats and
    ``spans`` also what patterns found, as ``id``. Null texts count as empty,
    repeated rows keep a row each, and other columns are left out.
    """
    found = docs.select("doc_id", _spans_and_mentions(F.col("text")).alias("f")).select("doc_id", "f.*")
    found = stored(found.withColumn("row", F.monotonically_increasing_id()), "personal-data")
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    patterns = trusted_patterns(mentions, rules)
    span = F.struct("start", F.lit(KINDS.index("id")).alias("kind"), "end")
    new = mentions.where("not seed").join(patterns, "pattern").groupBy("row").agg(F.collect_list(span).alias("new"))
    spans = F.when(F.col("new").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "new")))
    return found.join(new, "row", "left").select("doc_id", "base", spans.alias("spans"))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )
