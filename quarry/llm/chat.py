"""Chat formatting of turn tables, with Spark expressions only.

A conversation becomes one text.  Adjacent turns of one role share a block,
inside which their messages stay apart:

    <|im_start|>role<|im_sep|>message<|im_next|>message<|im_end|>

Texts and roles are escaped, so that no text can pass for a control string and
``read_turns`` gives back exactly what was formatted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, NEXT, END = "<|im_start|>", "<|im_sep|>", "<|im_next|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Break up every ``<|`` with a backslash, and double the backslashes that were there."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def format_conversations(turns: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with a loss mask.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``formatted`` and ``segments``: the formatted
    text in pieces ``(text, loss)``, where ``loss`` marks the messages of
    ``learned_role``.  Turns are put in order of ``turn``, then role, then text,
    so repeated rows stay and ties have one order; null turns come first.  Null
    roles and texts count as empty.  Rows without a ``conv_id`` form one conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each turn beside the role before it; the first one has none.
    rows = rows.select("conv_id", "turns", F.concat(
        F.array(F.lit(None).cast("string")), F.slice("turns.role", F.lit(1), F.size("turns") - 1)).alias("before"))

    def pieces(t: Column, before: Column) -> Column:
        block = F.concat(F.lit(START), escape(t["role"]), F.lit(SEPARATOR))
        opening = (F.when(before.isNull(), block).when(before == t["role"], F.lit(NEXT))
                   .otherwise(F.concat(F.lit(END), block)))
        return F.array(F.struct(opening.alias("text"), F.lit(False).alias("loss")),
                       F.struct(escape(t["text"]).alias("text"), (t["role"] == learned_role).alias("loss")))

    end = F.array(F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")))
    rows = rows.select("conv_id", F.concat(F.flatten(F.zip_with("turns", "before", pieces)), end).alias("segments"))
    return rows.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """Turns ``(role, text)`` of a formatted conversation, in order."""

    def messages(block: Column) -> Column:
        role = F.substring_index(block, SEPARATOR, 1)
        body = F.substring(block, F.length(role) + len(SEPARATOR) + 1, F.length(block))
        return F.transform(F.split(body, r"<\|im_next\|>"),
                           lambda text: F.struct(unescape(role).alias("role"), unescape(text).alias("text")))

    blocks = F.split(F.replace(formatted, F.lit(END), F.lit("")), r"<\|im_start\|>")
    return F.flatten(F.transform(F.filter(blocks, lambda _, i: i > 0), messages))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, and describe what can be read back from each.

    ``turns_sha256`` is the digest of role and text of all turns, each followed
    by a line feed; ``loss_chars`` and ``loss_sha256`` describe the unescaped
    text under the loss mask.
    """
    rows = format_conversations(turns).select(
        "conv_id", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return rows.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
