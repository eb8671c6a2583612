"""Chat transcripts for training: one marked-up text per conversation, with the spans that carry loss.

A conversation's turns are collected as structs, sorted and joined with Spark
expressions. Turns of one role in a row share one block::

    <turn user>hello<next>are you there?</turn>
    <turn assistant>yes</turn>

Texts and roles never hold the characters of these marks: a backslash is written
``\\b``, ``<`` is ``\\l`` and ``>`` is ``\\g``, so every transcript reads back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEXT, CLOSE = "<next>", "</turn>\n"


def escape(text: Column) -> Column:
    for plain, written in (("\\", "\\b"), ("<", "\\l"), (">", "\\g")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def unescape(text: Column) -> Column:
    for plain, written in ((">", "\\g"), ("<", "\\l"), ("\\", "\\b")):
        text = F.replace(text, F.lit(written), F.lit(plain))
    return text


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss``.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. Turns are ordered by ``turn``
    (null first), then role and text; repeated rows are turns of their own. Null roles and texts count as
    empty. ``loss`` lists the ``start`` and ``length`` in code points of each text of
    ``trained_role``, marks left out. A conversation is one output value and is
    built in one task; conversations spread over all of them.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def written(t: Column, i: Column) -> Column:
        """What stands before the turn's text, the text, and whether it carries loss."""
        before = F.get("turns", i - 1)["role"]
        opened = F.concat(F.lit("<turn "), escape(t["role"]), F.lit(">"))
        lead = F.when(i == 0, opened).when(before == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(CLOSE), opened))
        return F.struct(lead.alias("lead"), escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained"))

    parts = sorted_turns.select("conv_id", F.transform("turns", written).alias("parts"))
    span = "struct<start:int,length:int>"

    def place(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["lead"])
        here = F.when(part["trained"], F.array(F.struct(start.alias("start"), F.length(part["text"]).alias("length")))).otherwise(F.array().cast(f"array<{span}>"))
        return F.struct((start + F.length(part["text"])).alias("at"), F.concat(done["loss"], here).alias("loss"))

    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{span}>").alias("loss"))
    return parts.select(
        "conv_id",
        F.concat(F.array_join(F.transform("parts", lambda p: F.concat(p["lead"], p["text"])), ""), F.lit(CLOSE)).alias("formatted"),
        F.aggregate("parts", none, place, lambda done: done["loss"]).alias("loss"),
    )


def read_chats(formatted: Column) -> Column:
    """The turns of a transcript, as an array of ``role, text``."""
    blocks = F.split(formatted, CLOSE)
    blocks = F.slice(blocks, F.lit(1), F.size(blocks) - 1)

    def turns(block: Column) -> Column:
        head = F.substring_index(block, ">", 1)
        role = unescape(F.replace(head, F.lit("<turn "), F.lit("")))
        body = F.substring(block, F.length(head) + 2, F.length(block))
        return F.transform(F.split(body, NEXT), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text under the loss spans, joined in order."""
    return F.array_join(F.transform(loss, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats all conversations and reads each transcript back.

    Returns ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``:
    counts and digests of the turns and of the loss text as the transcript gives them.
    """
    chats = format_chats(turns).withColumns({"read": read_chats(F.col("formatted")), "trained": read_loss(F.col("formatted"), F.col("loss"))})
    said = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
