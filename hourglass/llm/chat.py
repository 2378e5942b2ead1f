"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example of its own: all turns before it
are context, and only the reply itself is trainable. A conversation that does
not end with an assistant turn also gets one example without a trainable part,
so that no turn is lost.

Turns are marked as ``<|im_start|>role``, newline, text, ``<|im_end|>``, newline.
Text that could be taken for a marker is escaped: in ``<|``, ``<\\|``, ``<\\\\|``
and so on, one backslash is added between ``<`` and ``|``, and reading removes
it again. Roles are percent-escaped where they hold ``%``, ``<`` or a newline.

Everything runs as DataFrame expressions. An example repeats its context, so
the output of a conversation grows with the square of its number of turns.

Null texts and roles count as empty; rows that share a turn number are ordered by
role and text; rows without a conversation id form one conversation. An empty
table gives an empty result. Other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    for plain, code in (("%", "%25"), ("\n", "%0A"), ("<", "%3C")):
        role = F.replace(role, F.lit(plain), F.lit(code))
    return role


def unescape_role(role: Column) -> Column:
    for plain, code in (("<", "%3C"), ("\n", "%0A"), ("%", "%25")):
        role = F.replace(role, F.lit(code), F.lit(plain))
    return role


def expand_replies(conversations: DataFrame) -> DataFrame:
    """One example per assistant turn of ``conversations`` (conv_id, turn, role, text).

    Returns ``conv_id, example, text, loss_start, loss_length, trainable``.
    ``example`` is the place of the last turn it holds; the loss mask covers
    ``loss_length`` characters of ``text`` from ``loss_start`` (from 0).
    """
    rows = conversations.select(
        "conv_id",
        F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                 F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    marked = turns.select(
        "conv_id",
        F.transform("turns", lambda t: F.concat(F.lit(START), escape_role(t.role), F.lit("\n"),
                                                escape_text(t.text), F.lit(END))).alias("marked"),
        F.transform("turns", lambda t: F.when(t.role == "assistant", F.length(escape_text(t.text)))
                    .otherwise(F.lit(-1))).alias("reply_length"))
    last = F.size("reply_length") - 1
    ends = F.filter(F.sequence(F.lit(0), last),
                    lambda i: (F.get("reply_length", i) >= 0) | (i == last))
    length = F.get("reply_length", F.col("example"))
    return (marked.select("*", F.explode(ends).alias("example"))
            .select("conv_id", "example",
                    F.array_join(F.slice("marked", F.lit(1), F.col("example") + 1), "").alias("text"),
                    F.greatest(length, F.lit(0)).alias("loss_length"),
                    (length >= 0).alias("trainable"))
            .select("conv_id", "example", "text",
                    (F.length("text") - F.lit(len(END)) - F.col("loss_length")).alias("loss_start"),
                    "loss_length", "trainable"))


def read_examples(examples: DataFrame) -> DataFrame:
    """Conversations as read back from the formatted text: their turns and trainable text.

    Returns ``conv_id, turns`` (array of role and text), ``loss_text`` (all text
    under the loss masks, in order) and ``formatted_chars``.
    """
    masked = unescape_text(F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_length")))
    whole = (examples.select("conv_id", "example", "text", masked.alias("reply"))
             .groupBy("conv_id")
             .agg(F.max_by("text", "example").alias("text"),
                  F.sort_array(F.collect_list(F.struct("example", "reply"))).alias("replies"),
                  F.sum(F.length("text").cast("long")).alias("formatted_chars")))
    parts = F.split("text", r"<\|im_end\|>\n", -1)

    def turn(part: Column) -> Column:
        line = F.locate("\n", part)
        return F.struct(
            unescape_role(F.substring(part, F.lit(len(START) + 1), line - len(START) - 1)).alias("role"),
            unescape_text(F.substring(part, line + 1, F.length(part))).alias("text"))

    return whole.select(
        "conv_id",
        F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn).alias("turns"),
        F.array_join(F.transform("replies", lambda r: r.reply), "").alias("loss_text"),
        "formatted_chars")


def round_trip_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations``, read the output back, and digest what it says.

    One row per conversation: ``n_turns``, ``turns_sha256`` (role, newline, text,
    newline of every turn), ``loss_chars`` and ``loss_sha256`` (the trainable
    text), ``formatted_chars``.
    """
    back = read_examples(expand_replies(conversations))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars")
