import hashlib
import random
import tracemalloc

import pytest
import tiktoken
from pyspark.sql import functions as F

from cardsieve.llm.bpe import SPLIT, BytePairCodec
from cardsieve.llm.queries import byte_pair_codec, token_digests


@pytest.fixture(scope="module")
def codec():
    return byte_pair_codec()


def test_ids_equal_the_reference_encoder_and_decode_to_the_text(spark, codec):
    ranks = {token: rank for rank, token in enumerate(codec._vocabulary)}
    reference = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(4)
    some = "ab  \n\t'sé漢😀0129…½\0\x1c\x85\xa0-_.,▁<|endoftext|>zqTheing"
    texts = ["".join(rng.choice(some) for _ in range(rng.randrange(60))) for _ in range(500)]
    texts += [None, "", " ", "<unk><s>", "a" * 20_000, " " * 9_999 + "x", "word and word\n" * 30_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    ids = docs.select("doc_id", codec.encode(F.col("text")).alias("found"))
    got = ids.select("doc_id", "found", codec.decode(F.col("found")).alias("bytes")).collect()
    assert len(got) == len(texts)
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.found == reference.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_digests_take_one_python_process_for_each_task(spark, codec, capsys):
    texts = ["one and one", None, "", "漢字 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = token_digests(docs, codec)
    assert {r.doc_id: r.decoded_sha256 for r in found.collect()} == {
        i: hashlib.sha256((t or "").encode()).hexdigest() for i, t in enumerate(texts)
    }
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_remembered_parts_take_little_memory():
    encode = BytePairCodec([bytes([b]) for b in range(256)]).encoder()
    text = " ".join(map(str, range(300_000)))
    tracemalloc.start()
    try:
        assert encode(text).tobytes() == bytes(b for c in text.encode() for b in (c, 0, 0, 0))
        assert tracemalloc.get_traced_memory()[0] < 16 << 20
    finally:
        tracemalloc.stop()
