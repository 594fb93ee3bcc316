import hashlib
import heapq
import random
import re

from cardsieve.llm.repair import repair_conversations, repair_digests

SOUND = re.compile(r"(s?(ua)+)?")
WORD = re.compile(r"[^\x20\x09-\x0D]")


def faults(turns):
    found = []
    for i, (role, text) in enumerate(turns):
        last = WORD.findall(text)[-1:]
        found.append("blank" if not last else "duplicate" if (role, text) in turns[:i] else "" if last[0] in ".!?" else "truncated")
    return found


def cheapest(turns):
    """Tries all edits in order of cost and initials, with the output checked against the grammar only at the end."""
    found = faults(turns)
    queue, most = [(0, "", 0, ())], len(turns) + 4
    while queue:
        cost, audit, at, out = heapq.heappop(queue)
        if at == len(turns) and SOUND.fullmatch("".join(role[:1] or "-" for role, _ in out)):
            return cost, audit, list(out)
        if len(out) < most:
            for role in ("user", "assistant"):
                if not out or out[-1][0][:1] != role[:1]:
                    heapq.heappush(queue, (cost + 2, audit + "I", at, (*out, (role, ""))))
        if at < len(turns):
            role, text = turns[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, out))
            if found[at] not in ("blank", "duplicate"):
                more = found[at] == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", at + 1, (*out, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", at + 1, (*out, (new, text))))


def expected(rows):
    turns = [(role or "", text or "") for _, role, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))]
    numbers = {t for t, _, _ in rows if t is not None}
    found = faults(turns)
    initials = [role[:1] for role, _ in turns]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return (gaps, *map(found.count, ("blank", "duplicate", "truncated")), illegal, *cheapest(turns))


def test_equals_a_search_through_all_edits(spark):
    # Made-up turns with damaged roles and texts.
    rng = random.Random(11)
    roles, texts = ["user", "assistant"] * 4 + ["system", "tool", "", None, "User"], ["Yes.", "No!", "Why? \n", "and then", "", " \t", None, "漢。"]
    convs = {i: [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) or f"{rng.random()}.") for _ in range(rng.randrange(1, 6))] for i in range(150)}
    convs[None] = [(1, "assistant", "Hi."), (1, "assistant", "Hi."), (1, "user", None)]
    rows = [(c, *t, "clash") for c, turns in convs.items() for t in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, signature string").repartition(5)
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.repaired]) for r in repair_conversations(df).collect()}
    assert got.keys() == convs.keys()
    for conv, turns in convs.items():
        assert got[conv] == expected(turns), turns


def test_long_conversations_and_those_that_lost_all_turns(spark):
    turns = [(1, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(20_000) if i != 777]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (2,)], "conv_id long")
    found = {r.conv_id: r for r in repair_digests(df, ids).collect()}
    assert found.keys() == {1, 2} and found[1].gaps == 1 and found[1].illegal == 1
    assert found[1].cost == 2 and found[1].audit == "K" * 777 + "I" + "K" * 19_222
    assert tuple(found[2])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_digests(empty, empty).collect() == []
