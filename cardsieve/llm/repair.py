"""Repairing the structure of conversations with the fewest edits.

A sound conversation has an optional system turn, then user and assistant turns
in alternation, at least one of each, or no turn at all. Only the roles and
faults of its turns decide on the repair, one character per turn: the
conversation's signature. Signatures are dealt and sorted from their ends, so
those that end alike lie together and share the nodes of one automaton. For each
node and state of the grammar, the cheapest way to the end is found once, from
the end backwards, for all conversations.

Edits are written by their initials: Keep (free), Rerole to user or assistant
(2), Delete (3; blank and duplicate turns must go) and Insert an empty turn (2).
A truncated turn that stays costs 1 more. Of equally cheap edits, those whose
initials come first in ASCII order are taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsieve.session import stored

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
#: The state after a kept turn, by state and the role's initial.
KEEPS = {(START, "s"): AFTER_SYSTEM, (START, "u"): AFTER_USER, (AFTER_SYSTEM, "u"): AFTER_USER} | {
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
#: The role that comes next in each state, which inserted and reroled turns get, and the state after it.
NEXT_ROLE = ["user", "user", "assistant", "user"]
NEXT_STATE = [AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER]
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
MUST_GO = "x"

_SPACES = " \t\n\v\f\r"
_REPAIR = "signature string, cost long, audit string, edits array<struct<turn: int, role: string>>"


class Way(NamedTuple):
    """The cheapest way from a node and state to the end: its first edits, up to one that uses up a turn.

    ``rank`` orders the ways of a node's states by the initials of all their edits.
    """

    cost: int
    edits: str
    state: int
    rank: int


Node = list[Way]


def _with_inserts(plain: list[tuple[int, str, int, int] | None]) -> Node:
    """A node from its states' best ways that don't begin with an insert, as ``(cost, edit, next state, its rank)``."""
    ways = []
    for state in range(4):
        found = []
        for inserts in range(3):  # a third insert comes back to a state that was there before
            if way := plain[state]:
                found.append((way[0] + INSERT * inserts, "I" * inserts + way[1], way[2], way[3]))
            state = NEXT_STATE[state]
        ways.append(min(found, key=lambda w: (w[0], w[1], w[3])))
    order = sorted({(w[1], w[3]) for w in ways})
    return [Way(cost, edits, state, order.index((edits, rank))) for cost, edits, state, rank in ways]


END: Node = _with_inserts([(0, "", START, 0), None, None, (0, "", AFTER_ASSISTANT, 0)])


def before(node: Node, turn: str) -> Node:
    """The node of one more turn in front: ``MUST_GO`` or a role's initial, in capitals if truncated."""
    plain = []
    for state in range(4):
        found = [(DELETE + node[state].cost, "D", state, node[state].rank)]
        if turn != MUST_GO:
            extra = TRUNCATED * turn.isupper()
            to = NEXT_STATE[state]
            found.append((REROLE + extra + node[to].cost, "R", to, node[to].rank))
            if (to := KEEPS.get((state, turn.lower()))) is not None:
                found.append((extra + node[to].cost, "K", to, node[to].rank))
        plain.append(min(found, key=lambda w: (w[0], w[1], w[3])))
    return _with_inserts(plain)


def follow(nodes: list[Node]) -> tuple[str, list[dict]]:
    """The cheapest edits' initials, and what is left: each turn's place, or null if inserted, and its role if new.

    ``nodes`` has the end first and the whole conversation last.
    """
    audit, left, state = [], [], START
    for turn, node in enumerate(reversed(nodes)):
        way = node[state]
        audit.append(way.edits)
        for edit in way.edits:
            if edit in "IR":
                left.append({"turn": turn if edit == "R" else None, "role": NEXT_ROLE[state]})
                state = NEXT_STATE[state]
            elif edit == "K":
                left.append({"turn": turn, "role": None})
        state = way.state
    return "".join(audit), left


def repair_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repairs of signatures that are sorted from their ends; only the nodes of the last one are held."""
    nodes, last = [END], ""
    for batch in batches:
        rows = []
        for signature in batch["signature"].to_pylist():
            turned = signature[::-1]
            del nodes[len(commonprefix((last, turned))) + 1 :]
            for turn in turned[len(nodes) - 1 :]:
                nodes.append(before(nodes[-1], turn))
            last = turned
            audit, left = follow(nodes)
            rows.append({"signature": signature, "cost": nodes[-1][START].cost, "audit": audit, "edits": left})
        kinds = [pa.string(), pa.int64(), pa.string(), pa.list_(pa.struct([("turn", pa.int32()), ("role", pa.string())]))]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(zip(("signature", "cost", "audit", "edits"), kinds)))


def with_faults(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, copy, fault``: the first fault of each turn, null if it has none."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    words = F.rtrim("text", F.lit(_SPACES))
    fault = F.when(words == "", "blank").when(F.col("copy") > 1, "duplicate").when(~F.right(words, F.lit(1)).isin(*".!?"), "truncated")
    return rows.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``conv_id, turn, role, text``.

    Returns ``conv_id``; ``gaps``, the turn numbers missing between the first and
    last; ``blank``, ``duplicate`` and ``truncated``, turns by their first fault;
    ``illegal``, neighbours whose roles can't follow each other; ``cost`` and
    ``audit`` of the repair; and ``repaired``, its turns as ``(role, text)``.

    Turns are in order of ``turn``, nulls first; equal ones in order of role and
    text. Null roles and texts count as empty, a null ``conv_id`` is a
    conversation of its own, and other columns are ignored. A conversation's
    turns meet in one task, since its repair is one value.
    """
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin(*"sua"), initial).otherwise("o")
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), MUST_GO).when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    rows = with_faults(turns).withColumn("symbol", symbol)
    listed = rows.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("turn", "role", "text", "copy", "symbol"))).alias("turns"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.size(F.collect_set("turn")), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
    )
    initials = F.transform("turns", lambda t: F.left(t["role"], F.lit(1)))
    n = F.size("turns") - 1
    pairs = F.zip_with(F.slice(initials, F.lit(1), n), F.slice(initials, F.lit(2), n), lambda a, b: F.concat(a, b))
    listed = stored(
        listed.select(
            "*",
            F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au"))).cast("long").alias("illegal"),
            F.array_join("turns.symbol", "").alias("signature"),
        ),
        "conversations",
    )
    from_end = F.reverse("signature")
    signatures = listed.select("signature").distinct().repartitionByRange(from_end).sortWithinPartitions(from_end)
    repairs = signatures.mapInArrow(repair_signatures, _REPAIR)

    def turn(edit: Column) -> Column:
        given = F.get("turns", edit["turn"])
        text = F.when(edit["turn"].isNull(), "").otherwise(given["text"])
        return F.struct(F.coalesce(edit["role"], given["role"]).alias("role"), text.alias("text"))

    return listed.join(repairs, "signature").select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", F.transform("edits", turn).alias("repaired")
    )


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every ``conv_id`` of ``conversations``, with a SHA-256 of its repaired turns.

    A conversation without turns has no fault and needs no repair.
    """
    lines = F.array_join(F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    found = repair_conversations(turns).withColumn("repaired_sha256", F.sha2(lines, 256)).withColumnRenamed("conv_id", "of")
    every = conversations.select("conv_id").distinct()
    joined = every.join(found, every["conv_id"].eqNullSafe(found["of"]), "left")
    numbers = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    return joined.select(
        "conv_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
