"""Chat transcripts for training, one example per assistant turn.

Turns are written one after another as

    [INST] role [/INST]text</s>

and every assistant turn becomes an example: the transcript before it is the context, and only its
own text is trained on. Contexts are cut from the transcript where examples are made and are never
shuffled. Control strings inside texts are escaped with a backslash after their first
character, and can be restored.

Everything here is DataFrame functions. Transcripts are kept in parts of PART_TURNS turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

PART_TURNS = 256
#: What follows the first character of each control string: <s>, </s>, [INST] and [/INST].
CONTROL = r"/?s>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)({CONTROL})", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*)({CONTROL})", "$1$2$3")


def or_empty(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(""))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Transcript parts: conv_id, part, text, and replies, the places of assistant texts in it.

    turns has conv_id, turn, role and text. Turns are ordered by turn, nulls first, then role and
    text; repeated rows are repeated turns. Null roles and texts count as empty. No turns, no parts.
    """
    said = F.struct(F.col("turn"), or_empty("role").alias("role"), or_empty("text").alias("text"))
    parts = turns.groupBy("conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part")).agg(F.array_sort(F.collect_list(said)).alias("turns"))
    head = lambda t: F.concat(F.lit("[INST] "), escape(t["role"]), F.lit(" [/INST]"))
    written = F.transform(
        "turns",
        lambda t: F.struct(t["role"].alias("role"), F.length(head(t)).alias("head"), F.concat(head(t), escape(t["text"]), F.lit("</s>")).alias("text")),
    )
    parts = parts.select("conv_id", "part", written.alias("turns"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("replies"))

    def add(state: Column, t: Column) -> Column:
        after = state["at"] + F.length(t["text"])
        reply = F.struct((state["at"] + t["head"]).alias("start"), (after - len("</s>")).alias("end"))
        return F.struct(after.alias("at"), F.when(t["role"] == "assistant", F.array_append(state["replies"], reply)).otherwise(state["replies"]).alias("replies"))

    return parts.select(
        "conv_id",
        "part",
        F.concat_ws("", F.col("turns.text")).alias("text"),
        F.aggregate("turns", start, add, lambda s: s["replies"]).alias("replies"),
    )


def reply_examples(parts: DataFrame) -> DataFrame:
    """One example per assistant turn: conv_id, part, reply, context and target, the only text to train on.

    The context is everything written before the target: all earlier parts and the beginning of its own.
    """
    earlier = W.partitionBy("conv_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    whole = parts.withColumn("before", F.array_join(F.collect_list("text").over(earlier), ""))
    each = whole.select("conv_id", "part", "before", "text", F.posexplode("replies").alias("reply", "at"))
    return each.select(
        "conv_id",
        "part",
        "reply",
        F.concat("before", F.left("text", F.col("at.start"))).alias("context"),
        F.substring(F.col("text"), F.col("at.start") + 1, F.col("at.end") - F.col("at.start")).alias("target"),
    )


def in_order(value: Column, *order: str) -> Column:
    """All values of a group joined, in the order of some columns."""
    sorted_values = F.array_sort(F.collect_list(F.struct(*order, value.alias("value"))))
    return F.array_join(F.transform(sorted_values, lambda v: v["value"]), "")


def read_back(parts: DataFrame) -> DataFrame:
    """What the transcripts say, per conversation: digests of all turns and of the trainable text.

    turns_sha256 covers role, newline, text and newline of each turn; loss_sha256 the texts of all
    examples, one after another, and context_chars adds up their contexts. A conversation without assistant turns has no trainable text.
    """
    pieces = F.split("text", "</s>")
    turn = F.transform(
        F.slice(pieces, 1, F.size(pieces) - 1),
        lambda t: F.concat(
            unescape(F.regexp_extract(t, r"(?s)^\[INST\] (.*?) \[/INST\]", 1)),
            F.lit("\n"),
            unescape(F.regexp_replace(t, r"(?s)^\[INST\] .*? \[/INST\]", "")),
            F.lit("\n"),
        ),
    )
    read = parts.select("conv_id", "part", (F.size(pieces) - 1).alias("n"), F.length("text").alias("chars"), F.array_join(turn, "").alias("said"))
    whole = read.groupBy("conv_id").agg(
        F.sum("n").cast("long").alias("n_turns"),
        F.sha2(in_order(F.col("said"), "part"), 256).alias("turns_sha256"),
        F.sum("chars").cast("long").alias("formatted_chars"),
    )
    trained = (
        reply_examples(parts)
        .groupBy("conv_id", "part")
        .agg(in_order(unescape(F.col("target")), "reply").alias("target"), F.count("*").alias("n"), F.sum(F.length("context")).alias("chars"))
        .groupBy(F.col("conv_id").alias("trained_id"))
        .agg(in_order(F.col("target"), "part").alias("target"), F.sum("n").alias("n_examples"), F.sum("chars").alias("context_chars"))
    )
    target = F.coalesce("target", F.lit(""))
    return whole.join(trained, F.col("conv_id").eqNullSafe(F.col("trained_id")), "left").select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length(target).cast("long").alias("loss_chars"),
        F.sha2(target, 256).alias("loss_sha256"),
        "formatted_chars",
        *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_examples", "context_chars")),
    )


def chat_digest(turns: DataFrame) -> DataFrame:
    """Format all conversations and read them back, one row for each."""
    return read_back(format_conversations(turns))
