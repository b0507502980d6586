"""Chat conversations as training examples, one for each assistant turn.

Every assistant turn becomes an example whose context is all turns before it and of which
only that reply is trainable. The template writes a turn as ``<|turn|>role<|says|>text<|end|>``;
inside roles and texts ``<|`` gets a backslash, and one more where it had some, so a text can
never open a mark and every text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"


def escape(text: Column) -> Column:
    """Text that holds no template mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text", trainable: str = "assistant") -> DataFrame:
    """One row for each turn whose role is ``trainable``, with everything up to that turn.

    Columns: the conversation's key, ``turns`` (turns in the example), ``text`` (formatted),
    ``loss_start`` and ``loss_end`` (code points of the reply in it, end exclusive). Turns that
    follow the last reply, or a conversation without one, give one more example on which
    nothing is trainable (both places are the text's length), so no turn is lost.

    Null roles and texts count as empty. Rows are ordered by turn, null first, then by role
    and text; repeated rows are turns of their own. Turns without a conversation key form one
    conversation. An example holds its whole context, so a conversation has to fit in a row.
    """
    blank = F.lit("")
    row = F.struct(F.col(turn).alias("turn"), F.coalesce(F.col(role), blank).alias("role"), F.coalesce(F.col(text), blank).alias("text"))
    talks = turns.groupBy(F.col(conversation).alias("key")).agg(F.array_sort(F.collect_list(row)).alias("said"))
    talks = talks.select(
        "key",
        F.transform("said", lambda t: F.concat(F.lit(TURN), escape(t["role"]), F.lit(SAYS), escape(t["text"]), F.lit(END))).alias("parts"),
        F.transform("said", lambda t: F.when(t["role"] == trainable, F.length(escape(t["text"])))).alias("replies"))
    last = F.size("parts")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (i == last) | F.get("replies", i - 1).isNotNull())
    one = talks.select("key", "parts", "replies", F.explode(ends).alias("turns"))
    one = one.select("key", "turns", F.array_join(F.slice("parts", 1, F.col("turns")), "").alias("text"),
                     F.get("replies", F.col("turns") - 1).alias("reply"))
    end = F.length("text") - F.when(F.col("reply").isNull(), 0).otherwise(len(END))
    return one.select(F.col("key").alias(conversation), "turns", "text",
                      (end - F.coalesce("reply", F.lit(0))).alias("loss_start"), end.alias("loss_end"))


def read_back(formatted: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """Conversations from their examples: the key, ``turns`` (array of role and text),
    ``loss_text`` (all trainable text in order) and ``formatted_chars`` (of all examples)."""
    reply = F.expr("substring(text, loss_start + 1, loss_end - loss_start)")
    whole = formatted.groupBy(conversation).agg(
        F.max_by("text", "turns").alias("text"),
        F.array_sort(F.collect_list(F.struct("turns", unescape(reply).alias("reply")))).alias("replies"),
        F.sum(F.length("text")).alias("formatted_chars"))
    parts = F.filter(F.split("text", r"<\|end\|>"), lambda p: p != "")

    def parsed(part: Column) -> Column:
        sides = F.split(F.substr(part, F.lit(len(TURN) + 1)), r"<\|says\|>")
        return F.struct(unescape(sides[0]).alias("role"), unescape(sides[1]).alias("text"))

    return whole.select(conversation, F.transform(parts, parsed).alias("turns"),
                        F.array_join(F.transform("replies", lambda r: r["reply"]), "").alias("loss_text"), "formatted_chars")


def digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back and return a digest of each."""
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back(examples(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"), "formatted_chars")
