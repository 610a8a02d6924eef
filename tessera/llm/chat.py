"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all turns before it are context and only that
reply is trained on.  A template marks the turns; control strings inside texts are escaped, so no
text can end its turn or open another, and the formatted text can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    r"""``<|`` becomes ``<\|``, and one backslash is added where some stand there already."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def expand_conversations(turns: DataFrame, reply_role: str = "assistant") -> DataFrame:
    """One row per example of the table (conv_id, turn, role, text).

    Columns: conv_id, ``example`` (the number of turns it holds), ``formatted``, and the span of the
    reply in it, ``loss_start`` and ``loss_chars`` in characters from 0.  Turns after the last reply
    would be in no example, so a conversation that does not end with a reply gets a closing example
    with nothing to train on.  Null roles and texts are empty; turns with equal numbers are ordered by
    role and text, and repeated rows stay.
    """
    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("turns"))
    opening = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t["role"]), F.lit("\n")))
    marked = grouped.select("conv_id", "turns", opening.alias("opening")).withColumn(
        "marked", F.zip_with("opening", "turns", lambda o, t: F.concat(o, t["text"], F.lit(END))))
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda i: (F.col("turns")[i - 1]["role"] == reply_role) | (i == last))
    examples = marked.withColumn("example", F.explode(ends))
    context = F.array_join(F.slice("marked", F.lit(1), F.col("example") - 1), "")
    turn = F.col("example") - 1
    reply = F.when(F.col("turns")[turn]["role"] == reply_role, F.char_length(F.col("turns")[turn]["text"])).otherwise(0)
    return (examples.select("conv_id", "example", context.alias("context"), F.col("marked")[turn].alias("target"),
                            F.char_length(F.col("opening")[turn]).alias("opened"), reply.cast("long").alias("loss_chars"))
            .select("conv_id", "example", F.concat("context", "target").alias("formatted"),
                    (F.char_length("context") + F.col("opened")).cast("long").alias("loss_start"), "loss_chars"))


def trained_text(examples: DataFrame) -> Column:
    """The text under an example's loss mask, as it was before escaping."""
    return unescape(F.substring(examples["formatted"], (examples["loss_start"] + 1).cast("int"), examples["loss_chars"].cast("int")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of strings: role, line feed, text."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    return F.transform(turns, lambda t: unescape(F.substring(t, F.lit(len(START) + 1), F.char_length(t))))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What formatted examples hold for each conversation, read back from their text.

    Columns: conv_id, n_turns, turns_sha256 (role, line feed, text, line feed for each turn),
    loss_chars and loss_sha256 (all trained text in order), formatted_chars (of all examples).
    """
    read = examples.select("conv_id", "example", "formatted", trained_text(examples).alias("trained")).groupBy("conv_id").agg(
        read_turns(F.max_by("formatted", "example")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list(F.struct("example", "trained")))["trained"], "").alias("trained"),
        F.sum(F.char_length("formatted")).cast("long").alias("formatted_chars"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
                       F.char_length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars")
