"""Chat transcripts rebuilt from event logs and rendered for training.

A log has one row for each event of a message:

- ``delta`` adds text to the message (a streamed part, or the whole message),
- ``edit`` replaces the message's text so far,
- ``regenerate`` starts the message anew and discards all later messages that
  were logged before it.

Events of a message are folded in order of ``seq``; then the messages of a
conversation are put in order of ``message`` and rendered.  Each message is folded
before conversations are gathered, so a conversation only meets in one task as its
finished messages, which its transcript needs in any case.

A turn is rendered as ``<s>``, the role, a line break, the text and ``</s>``.  Inside
roles and texts ``&`` and ``<`` are written as ``&amp;`` and ``&lt;``, so no text can
hold a control string, and reading back gives exactly what went in.

All work is done by Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
ANSWERS = "assistant"
# Characters of the blocks in which long transcripts are read.
BLOCK = 1024


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("&lt;"), F.lit("<")), F.lit("&amp;"), F.lit("&"))


def _escaped_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("&nl;"))


def _plain_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("&nl;"), F.lit("\n")))


def messages(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``message``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``message`` (a number), ``seq``, ``kind``, ``role`` and
    ``text``.  Null roles and texts count as empty, an unknown or null kind as a delta.
    The role is that of the message's first event with one.  Events with the same
    ``seq`` are taken in order of their text.
    """
    restart = F.col("kind") == "regenerate"
    logged = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_list(F.struct(
            "seq", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("kind", F.lit("delta")).alias("kind")))).alias("events"),
        F.max(F.when(restart, F.col("seq"))).alias("restarted"))
    earlier = (Window.partitionBy("conv_id").orderBy("message")
               .rowsBetween(Window.unboundedPreceding, -1))
    valid = logged.withColumn("discarded", F.max("restarted").over(earlier)).select(
        "conv_id", "message", F.filter("events", lambda e: F.col("discarded").isNull()
                                       | (e["seq"] > F.col("discarded"))).alias("events"))
    # The fold starts at the last event that replaced what was there.
    start = F.coalesce(F.array_max(F.transform("events", lambda e, i: F.when(
        e["kind"].isin("edit", "regenerate"), i))), F.lit(0))
    roles = F.filter(F.col("events.role"), lambda r: r != "")
    return valid.where(F.size("events") > 0).select(
        "conv_id", "message", F.coalesce(F.get(roles, F.lit(0)), F.lit("")).alias("role"),
        F.array_join(F.slice(F.col("events.text"), start + 1, F.size("events")), "").alias("text"))


def transcripts(events: DataFrame) -> DataFrame:
    """One row a conversation: ``formatted``, and ``loss``, the spans to train on.

    A span is the text of one assistant turn: the turn's number and the character
    offsets of its escaped text in ``formatted``.
    """
    head = F.concat(F.lit(OPEN), _escaped_role(F.col("role")), F.lit("\n"))
    turns = messages(events).select("conv_id", "message", "role", head.alias("head"),
                                    escape(F.col("text")).alias("body"))
    order = Window.partitionBy("conv_id").orderBy("message")
    size = F.length("head") + F.length("body") + len(CLOSE)
    placed = (turns.withColumn("end", F.sum(size).over(order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - len(CLOSE))
        .withColumn("turn", F.row_number().over(order) - 1))
    span = F.when(F.col("role") == ANSWERS, F.struct(
        "turn", (F.col("end") - F.length("body")).alias("start"), "end"))
    return placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", F.concat("head", "body", F.lit(CLOSE)).alias("text")))
                     ).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss")
    ).select("conv_id", F.array_join("turns.text", "").alias("formatted"), "loss")


def _under_mask(blocks: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` of a text in blocks; only blocks that hold some are read."""
    first = F.floor(start / BLOCK)
    around = F.array_join(F.slice(blocks, (first + 1).cast("int"), (F.floor(end / BLOCK) - first + 1).cast("int")), "")
    return F.substr(around, (start - first * BLOCK + 1).cast("int"), (end - start).cast("int"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``turns`` (role, text) and ``trained`` (the texts under the loss mask) of each transcript.

    The texts under the mask are cut out of ``formatted`` by their offsets.
    """
    parts = F.split("formatted", CLOSE)
    turns = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.struct(
        _plain_role(F.substring_index(F.substr(t, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1)).alias("text")))
    blocks = F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))
    # Spans and blocks meet as values of one struct, so the text is cut into blocks once.
    return formatted.withColumn("turns", turns).withColumn("trained", F.get(F.transform(
        F.array(F.struct(blocks.alias("blocks"), "loss")), lambda whole: F.transform(
            whole["loss"], lambda s: unescape(_under_mask(whole["blocks"], s["start"], s["end"])))), F.lit(0)))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Checksums of what a reader of ``transcripts`` gets, one row a conversation."""
    read = read_back(formatted)
    told = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
