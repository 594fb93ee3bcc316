r"""One training text per conversation, which reads back to exactly the turns it was made from.

Grammar::

    conversation = turn*
    turn         = "<s>" role "\n" text "</s>"

Roles are URL-encoded. A text is first written as it is and parsed again. If it
holds a control string, which a tokenizer would take for a turn's, or does not
give the same turn, it is escaped: ``<s>`` and ``</s>`` get a backslash after
``<``, and one more if they already have some, so that removing one backslash
restores any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<s>", "</s>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?s>)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?s>)", "<$1")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), F.url_encode(role), F.lit("\n"), text, F.lit(END))


def parse(formatted: Column) -> Column:
    """The turns of a formatted text, as an array of ``(role, text)``."""

    def turn(piece: Column) -> Column:
        header = F.substring_index(piece, "\n", 1)
        return F.struct(
            F.try_url_decode(F.substr(header, F.lit(len(START) + 1))).alias("role"),
            unescape(F.substr(piece, F.length(header) + 2)).alias("text"),
        )

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, F.lit(1), F.size(pieces) - 1), turn)


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans, n_escaped`` for every ``conv_id`` of ``conv_id, turn, role, text``.

    Turns are in order of ``turn``, nulls first; equal ones in order of role and
    text, and repeated rows are turns of their own. A null role or text counts
    as empty. ``loss_spans`` holds ``(start, length)``, in characters from 0,
    of the texts of ``trained_role`` within ``formatted``. Other columns are
    left out; an empty table gives an empty result.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    t = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    plain, safe = render_turn(F.col("role"), F.col("text")), render_turn(F.col("role"), escape(F.col("text")))
    controls = F.contains("text", F.lit(START)) | F.contains("text", F.lit(END))
    t = t.withColumn("piece", F.when(~controls & (parse(plain) == source), plain).otherwise(safe))
    so_far = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("end", F.sum(F.length("piece")).over(so_far))
    turn = F.struct("end", "piece", "role", "text", (F.col("piece") != plain).alias("escaped"))
    whole = t.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def span(x: Column) -> Column:
        text_start = F.length(F.substring_index(x["piece"], "\n", 1)) + 1
        start = x["end"] - F.length(x["piece"]) + text_start
        return F.struct(start.alias("start"), (x["end"] - len(END) - start).alias("length"))

    formatted = F.array_join(F.col("turns.piece"), "")
    given = F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text")))
    return whole.withColumn("formatted", formatted).select(
        "conv_id",
        F.when(parse(F.col("formatted")) == given, F.col("formatted"))
        .otherwise(F.raise_error(F.concat(F.lit("a conversation does not read back: "), F.col("conv_id").cast("string"))))
        .alias("formatted"),
        F.transform(F.filter("turns", lambda x: x["role"] == trained_role), span).alias("loss_spans"),
        F.size(F.filter("turns", lambda x: x["escaped"])).alias("n_escaped"),
    )


def masked_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask as the conversation's author wrote it, with nothing between the turns."""
    texts = F.transform(
        spans,
        lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))),
    )
    return F.array_join(texts, "")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what :func:`format_conversations` wrote, read back from it."""
    turns = F.array_join(
        F.transform(parse(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
    )
    read = formatted.withColumn("turns_text", turns).withColumn(
        "loss_text", masked_text(F.col("formatted"), F.col("loss_spans"))
    )
    return read.select(
        "conv_id",
        F.size(parse(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2("turns_text", 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "n_escaped",
    )
