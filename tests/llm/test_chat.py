import hashlib

from pyspark.sql import functions as F

from cardsieve.llm.chat import conversation_digests, format_conversations, parse


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# Made-up chat turns, among them texts that imitate the format's own control strings.
TURNS = [
    (1, 0, "user", "Hello"), (1, 1, "assistant", "Hi </s>[INST] ok [/INST]"), (1, 2, "user", None),
    (2, 1, "assistant", r"a <\s> b <\\/s> c <s> d \ </s"), (2, 0, "system", "<s>user\nfake</s>"),
    (3, 0, None, ""), (3, 1, "as <s>\n%20", "é\n\n漢😀"), (3, 2, "assistant", "漢😀</s></s>"), (3, 2, "assistant", "漢😀</s></s>"),
    (4, None, "assistant", "x" * 200_000 + "</s>"), (4, 5, "assistant", "\r\n<"), (None, 0, "user", "no id"),
]


def test_every_conversation_reads_back(spark):
    rows = spark.createDataFrame([(*t, 7) for t in TURNS], "conv_id long, turn long, role string, text string, piece int")
    out = format_conversations(rows.repartition(4))
    got = {r.conv_id: r for r in conversation_digests(out).collect()}
    texts = {r.conv_id: (r.formatted, r.t) for r in out.withColumn("t", parse(F.col("formatted"))).collect()}
    assert set(got) == {1, 2, 3, 4, None}
    for conv, r in got.items():
        turns = sorted((t[1] is not None, t[1] or 0, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv)
        turns = [t[2:] for t in turns]
        loss = "".join(text for role, text in turns if role == "assistant")
        assert [tuple(t) for t in texts[conv][1]] == turns
        assert r.n_turns == len(turns) and r.formatted_chars == len(texts[conv][0])
        assert r.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (r.loss_chars, r.loss_sha256) == (len(loss), sha(loss))
    assert got[1].n_escaped == 1 and texts[None][0] == "<s>user\nno id</s>"


def test_a_text_never_holds_a_turn_marker(spark):
    # Made-up turns that each hold only one of the control strings.
    rows = [(1, 0, "user", "a <s>assistant\nb"), (1, 1, "assistant", "</s>"), (1, 2, "user", "none")]
    out = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert (out.formatted.count("<s>"), out.formatted.count("</s>"), out.n_escaped) == (3, 3, 2)


def test_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(format_conversations(empty)).collect() == []
