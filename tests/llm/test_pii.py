import random
import re

from pyspark.sql import functions as F

from cardsieve.llm.pii import KINDS, PatternRules, fixed_formats, personal_data, spans_text

# Made-up identifiers; the card numbers are well-known test numbers.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(p) <= 255 for p in text.split("."))
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "card":
        twice = [int(d) * 2 for d in digits[-2::-2]]
        total = sum(d - 9 if d > 9 else d for d in twice) + sum(map(int, digits[-1::-2]))
        return 14 <= len(digits) <= 19 and total % 10 == 0
    return True


def slow(text):
    found = [(m.start(), KINDS.index(k), m.end()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if passes(k, m[0])]
    return sorted(found)


def test_fixed_formats_equal_their_definition():
    rng = random.Random(6)
    parts = ["a", "B.c", "@", "@x.y", ".", "-", " ", "+", "1", "25", "255", "256", "4111111111111111", "+1 (555) 010-9999",
             "_", "é", "\n", "10.0.0.1", "5500 0000 0000 0004", "%"]
    for _ in range(6000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(14)))
        assert fixed_formats(text) == slow(text), text
    assert fixed_formats("1" * 300_000 + "@" * 100_000 + "a" * 300_000) == []


def test_patterns_find_unseen_identifiers(spark):
    texts = [f"Please Write To: u{i}@example.com today" for i in range(12)]
    texts += ["é write to Q-77123-99. Bye", "just say Q-77123-99 now", "in the year 2024001 there", None, "", "x " * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id long, text string, base int")
    got = personal_data(docs).select("doc_id", F.size("base").alias("n"), spans_text(F.col("spans")).alias("s")).collect()
    assert len(got) == len(texts) + 1
    found = {r.doc_id: (r.n, r.s) for r in got}
    assert found[0] == (1, "email:17:31") and found[12] == (0, "id:11:21")
    assert all(found[i] == (0, "") for i in range(13, len(texts)))
    assert personal_data(docs, PatternRules(seeds=20)).where("spans != base").count() == 0
    assert personal_data(docs.limit(0)).collect() == []


def test_patterns_reach_over_any_distance(spark):
    long = "w" * 5000
    texts = [f"{long} to: u{i}@example.com" for i in range(12)] + [f"{long} to:{' ' * 3000}Q-77123-99", "x " + "a1b2c3d4 " * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.s for r in personal_data(docs).select("doc_id", spans_text(F.col("spans")).alias("s")).collect()}
    assert found[12] == "id:8004:8014" and found[13] == ""
