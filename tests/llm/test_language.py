import os
import random

import numpy as np
from pyspark.sql import functions as F

from cardsieve.llm.language import CrossParser, language_of
from cardsieve.llm.queries import document_languages


def phrases(text, reference, stretch):
    """Phrases of a text by plain substring search, each stretch parsed on its own."""
    n = 0
    for s in range(0, len(text), stretch):
        part = text[s : s + stretch]
        while part:
            k = 1
            while k < len(part) and part[: k + 1] in reference:
                k += 1
            part, n = part[k:], n + 1
    return n


def test_phrases_against_substring_search():
    rng = random.Random(2)
    letters = "abcdé"
    reference = "".join(rng.choice(letters) for _ in range(700))
    parser = CrossParser({"x": reference})
    parser.STRETCH = 50
    texts = ["".join(rng.choice(letters + "z") for _ in range(rng.randrange(1, 300))) for _ in range(40)]
    bits = parser.costs([parser._codes(t) for t in texts])[:, 0]
    want = [phrases(t, reference, 50) for t in texts]
    assert np.allclose(bits * [len(t) for t in texts] / parser._bits[0], want)


def test_languages_with_large_alphabets():
    # Made-up languages: words of two letters from 400 Han characters or Hangul syllables, with other words in each.
    rng = random.Random(4)
    words = {name: [chr(first + rng.randrange(400)) + chr(first + rng.randrange(400)) for _ in range(300)]
             for name, first in (("han1", 0x4E00), ("han2", 0x4E00), ("hangul1", 0xAC00), ("hangul2", 0xAC00))}
    text = {name: lambda n, own=own: "".join(rng.choice(own) for _ in range(n)) for name, own in words.items()}
    parser = CrossParser({name: make(3000) for name, make in text.items()})
    wanted = [name for name in text for _ in range(20)]
    documents = [text[name](30) for name in wanted]
    assert parser.predict(documents)[0] == wanted
    reference = text["han1"](900)
    parser = CrossParser({"x": reference})
    bits = parser.costs([parser._codes(d) for d in documents])[:, 0]
    assert np.allclose(bits * [len(d) for d in documents] / parser._bits[0], [phrases(d, reference, 1024) for d in documents])


def test_odd_texts(spark):
    parser = CrossParser({"en": "the cat and the dog " * 9, "de": "der hund und die katze " * 9})
    texts = [None, "", " 12 *** \n", "The CAT, and", "Die Katze", "漢字", "und " * 90_000]
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, lang string")
    got = [r.p for r in docs.select("text", "lang", language_of(F.col("text"), parser).alias("p")).collect()]
    assert [p.lang for p in got][:5] == ["und", "und", "und", "en", "de"] and got[6].lang == "de"
    assert got[5].lang in ("de", "en") and all(0 <= p.score <= 1 for p in got) and got[0].score == 0
    assert CrossParser({}).predict(["text", None]) == (["und", "und"], [0.0, 0.0])


def test_held_out_accuracy(spark, sf_mid):
    docs = spark.read.parquet(os.path.join(sf_mid, "documents.parquet")).select("doc_id", "lang")
    held_out = document_languages(spark, sf_mid).where("held_out").join(docs, "doc_id").where("lang is not null")
    right, n = held_out.agg(F.count_if(F.col("lang_pred") == F.col("lang")), F.count(F.lit(1))).first()
    assert n > 100 and right / n > 0.97
