import random
import re

import pytest

from cardsieve.llm import lines as module
from cardsieve.llm.lines import repeated_lines, without_lines

WORDS = [f"w{i}" for i in range(4000)]


def slow(rows):
    """Compare every line with every earlier one."""
    seen, out = [], {}
    for doc, text in sorted({r for r in rows if None not in r}):
        for n, line in enumerate(text.split("\n")):
            words = re.findall(r"[^\x20\x09-\x0D]+", line)
            if not words:
                continue
            mine = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}
            if any(5 * len(mine & s) >= 4 * len(mine | s) for s in seen):
                out.setdefault(doc, []).append(n)
            seen.append(mine)
    return out


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS)
    return words


@pytest.mark.parametrize("heads", [1, 8])
def test_equals_comparing_all_lines(spark, heads, monkeypatch):
    monkeypatch.setattr(module, "HEADS", heads)
    rng = random.Random(7)
    common = [rng.choice(WORDS) for _ in range(60)]
    bases = [[rng.choice(WORDS) for _ in range(rng.randrange(1, 90))] for _ in range(25)]
    rows = []
    for doc in range(90):
        text = []
        for _ in range(rng.randrange(6)):
            kind = rng.random()
            if kind < 0.5:  # a family of near copies, some of them chains
                text.append(edited(rng, rng.choice(bases), rng.randrange(4)))
            elif kind < 0.7:  # a frequent passage within other words
                text.append([rng.choice(WORDS) for _ in range(rng.randrange(12))] + common)
            else:
                text.append([rng.choice(WORDS) for _ in range(rng.randrange(9))])
        rows.append((doc * 3 - 20, "\n".join(map(" ".join, text))))
    rows += [(None, "no id here at all"), (500, None), (501, ""), (502, "\n \n"), (503, "one\n\none\none two\r\n"), rows[5],
             (504, " ".join(common * 900))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, removed string")
    got = {r.doc_id: r.removed for r in repeated_lines(docs.repartition(5)).collect()}
    want = slow(rows)
    assert got == want and sum(map(len, want.values())) > 60


def test_a_passage_in_every_line_makes_no_pairs(spark):
    passage = " ".join(f"p{k}" for k in range(34))
    rows = [(i, " ".join(f"d{i}x{k}" for k in range(9)) + " " + passage) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    match = module.LineMatch()
    rarity = module.shingle_rarity(docs, 5)
    lines = module._line_table(docs, match, rarity).select("doc_id", "line_no", "size", "summary", module.F.posexplode("rare").alias("place", "token"))
    extent = module.F.shiftleft("size", 32) + module.F.col("place")
    shared = module._shared(lines.select("token", "doc_id", "line_no", extent.alias("extent"), "summary"), match)
    assert shared.count() < 100
    assert repeated_lines(docs).collect() == []


def test_text_without_lines(spark):
    rows = [("a\nb\n\nc\n", [1, 3]), ("a", [0]), ("a\nb", []), ("a\nb", None), (None, None)]
    docs = spark.createDataFrame(rows, "t string, r array<int>")
    got = [x.o for x in docs.select(without_lines(docs.t, docs.r).alias("o")).collect()]
    assert got == ["a\n\n", "", "a\nb", "a\nb", None]


def test_empty_table(spark):
    assert repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
