import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cardsieve.llm import simhash
from cardsieve.llm.simhash import fingerprint_links, near_duplicates
from cardsieve.operators.components import connected_components


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints, distance=4):
    """Every pair is compared; the smallest member names each group."""
    name = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= distance and name[b] > name[a]:
                    name[b], changed = name[a], True
    return name


@pytest.mark.parametrize("shifted", [4, 64])
def test_links_leave_out_no_connection(spark, shifted, monkeypatch):
    monkeypatch.setattr(simhash, "SHIFTED", shifted)
    rng = random.Random(3)
    prints = {0, 2**64 - 1}
    for _ in range(12):  # close families around random centres, some of them chains
        p = rng.getrandbits(64)
        for _ in range(22):
            prints.add(p)
            q = p
            for b in rng.sample(range(64), rng.randint(1, 6)):
                q ^= 1 << b
            p = q if rng.random() < 0.4 else p
            prints.add(q)
    signed = [(int(np.uint64(p).view(np.int64)),) for p in prints]
    links = fingerprint_links(spark.createDataFrame(signed, "fingerprint long"))
    found = {r.node % 2**64: r.component for r in connected_components(links).collect()}
    want = groups(sorted(prints))
    for a in prints:
        for b in prints:
            assert (want[a] == want[b]) == (a == b or (a in found and found[a] == found.get(b)))


def test_documents(spark):
    rng = random.Random(1)
    base = " ".join(rng.choice("able BAKER carol déjà Élan fox".split()) + str(rng.randrange(50)) for _ in range(300))
    rows = [(9, base), (4, base + " end"), (7, base.upper().replace("É", "é")), (30, None), (20, " \n\t"), (21, ""),
            (50, "One two"), (51, "one\ttwo"), (52, "one two"), (60, "x " * 70_000), (61, "unlike anything else here"),
            (None, "unlike anything else here"), (9, base)]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    got = near_duplicates(docs.repartition(3)).select("doc_id", F.hex("fingerprint").alias("f"), "component_id").collect()
    prints = [slow_fingerprint(t) for _, t in rows]
    name = groups(sorted(set(prints)))
    want = []
    for (doc, _), p in zip(rows, prints, strict=True):
        same = [d for (d, _), q in zip(rows, prints, strict=True) if name[q] == name[p] and d is not None]
        want.append((doc, f"{p:X}", min(same)))
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert near_duplicates(docs.limit(0)).collect() == []
