"""Chat transcripts rebuilt from an event log and rendered for training.

A log holds one row per event of a conversation: a whole ``message``, a streamed
``delta`` that adds text, an ``edit`` that replaces the text so far, or a
``regenerate`` that starts the answer again. The log is partitioned by
conversation and sorted by sequence number, the events of each message are
folded into its final text, and the messages are rendered between control
strings. Control strings inside a text are escaped and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import let

START, END = "<|im_start|>", "<|im_end|>"
#: Kinds of event after which earlier text of the same message no longer counts.
RESTARTS = ("message", "edit", "regenerate")


def escape(text: Column) -> Column:
    r"""Doubles each backslash and breaks up each ``<|``, so that no control string is left."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def message_events(turns: DataFrame) -> DataFrame:
    """Stored turns (conv_id, turn, role, text) as an event log with one whole message per row.

    Rows of one turn number, repeated rows included, stay messages of their own,
    in the order of role and text; a null turn comes first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "turn", "role", "text").withColumn("seq", F.row_number().over(order).cast("long"))
    return numbered.select("conv_id", "seq", F.col("seq").alias("message"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Conversations with their final ``messages``: structs of first sequence number, role and text.

    ``events`` holds conv_id, seq, message, kind, role and text. A message keeps
    its place when it is edited or regenerated later, and the role of its first
    event that names one. Null texts count as empty, null roles as ''. Events with
    equal sequence numbers are taken in the order of kind and text. An unknown
    kind adds text as a delta does.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    by_message = events.repartition("conv_id").groupBy("conv_id", "message").agg(F.sort_array(F.collect_list(event)).alias("log"))

    def final(log: Column) -> Column:
        restarts = F.transform(log, lambda e, i: F.when(e["kind"].isin(*RESTARTS), i + 1).otherwise(F.lit(1)))
        start = F.array_max(restarts)
        return let(start, lambda s: F.array_join(F.transform(F.slice(log, s, F.size(log)), lambda e: e["text"]), ""))

    messages = by_message.select(
        "conv_id",
        F.struct(
            F.col("log")[0]["seq"].alias("seq"),
            F.col("message").alias("message"),
            F.coalesce(F.get(F.filter("log", lambda e: e["role"] != ""), F.lit(0))["role"], F.lit("")).alias("role"),
            let(F.col("log"), final).alias("text"),
        ).alias("m"),
    )
    return messages.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("messages"))


def render(conversations: DataFrame) -> DataFrame:
    """Each conversation as ``segments``: its rendered text in pieces, each with a loss flag.

    The rendered text is the pieces joined without anything between. Only what an
    assistant said is under the loss mask, not the marks around it. A role is a
    one-line label; it is escaped like a text.
    """
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    no = F.lit(False)
    pieces = F.flatten(
        F.transform(
            "messages",
            lambda m: F.array(
                piece(F.concat(F.lit(START), escape(m["role"]), F.lit("\n")), no),
                piece(escape(m["text"]), m["role"] == "assistant"),
                piece(F.lit(f"{END}\n"), no),
            ),
        )
    )
    return conversations.select("conv_id", pieces.alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole rendered text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def under_loss(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse_turns(text: Column) -> Column:
    """The turns of a rendered text, each as its role, a line feed and its text, unescaped."""
    turns = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: unescape(F.substring(t, len(START) + 1, 1 << 30)))


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Formats stored turns and reads counts and digests back from the rendered output, one row per conversation."""
    shown = render(fold_events(message_events(turns))).select("conv_id", formatted(F.col("segments")).alias("text"), under_loss(F.col("segments")).alias("loss"))
    read = shown.select("conv_id", "loss", F.char_length("text").cast("long").alias("formatted_chars"), parse_turns(F.col("text")).alias("turns"))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
