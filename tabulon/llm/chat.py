"""Chat conversations as training examples, one for each reply.

Every assistant turn becomes an example of its own: all turns before it are
the context, and only the reply is learned.  A turn is written as
``<|turn|>role<|text|>text<|end|>``.  Strings in a text that a tokenizer could
take for control tokens get a backslash behind their first character, and
those that look escaped already get one more, so reading back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# What follows the first character of a control string: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
_REST = r"(\||/?s>|/?INST\]|</?SYS>>)"
REPLIES = "assistant"


def escape(text: Column) -> Column:
    """``text`` without control strings; ``unescape`` gives it back."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_REST}", r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_REST}", "$1$2$3")


def reply_examples(turns: DataFrame) -> DataFrame:
    """conv_id, example, context and reply for every assistant turn.

    ``turns`` has conv_id, turn, role and text; other columns are not used.
    ``example`` counts a conversation's examples from 1.  ``context`` ends with
    the head of the reply's turn, so context and reply together are the text to
    train on, and ``reply`` alone is under the loss mask.  Turns behind the last
    reply, or of a conversation without one, come as a last example whose reply
    is null.

    Turns go by number, null first, then by role and text; repeated rows are
    repeated turns.  Null texts and roles are empty ones, rows with a null
    conv_id are a conversation.  An example holds all turns before it, so a
    conversation has to fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    ordered = Window.partitionBy("conv_id").orderBy("turn", "_role", "_text")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    head = F.concat(F.lit(TURN), "_role", F.lit(TEXT))
    placed = turns.select("conv_id", "turn", escape(role).alias("_role"), escape(text).alias("_text")).select(
        "conv_id", "_text", head.alias("_head"), (F.col("_role") == REPLIES).alias("_reply"),
        F.collect_list(F.concat(head, "_text", F.lit(END))).over(before).alias("_before"),
        F.lead(F.lit(False), 1, True).over(ordered).alias("_last"),
        F.count_if(F.col("_role") == REPLIES).over(before).alias("_replies"),
    )
    own = F.when(F.col("_reply"), F.col("_head")).otherwise(F.concat("_head", "_text", F.lit(END)))
    return placed.filter("_reply or _last").select(
        "conv_id", (F.col("_replies") + 1).alias("example"),
        F.concat(F.array_join("_before", ""), own).alias("context"),
        F.when(F.col("_reply"), F.col("_text")).alias("reply"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold: its turns, and the text under the loss mask.

    ``turns`` is role and text of every turn, each followed by a line break;
    ``learned`` is all replies in order.  ``formatted_chars`` counts the
    characters of all examples.
    """
    whole = F.concat("context", F.coalesce(F.concat("reply", F.lit(END)), F.lit("")))
    read = examples.groupBy("conv_id").agg(
        F.max_by(whole, "example").alias("_whole"),
        F.sort_array(F.collect_list(F.when(F.col("reply").isNotNull(), F.struct("example", "reply")))).alias("_replies"),
        F.sum(F.length("context") + F.length(F.coalesce("reply", F.lit("")))).alias("formatted_chars"),
    )
    turns = F.replace(F.replace(F.replace("_whole", F.lit(TURN), F.lit("")), F.lit(TEXT), F.lit("\n")), F.lit(END), F.lit("\n"))
    return read.select(
        "conv_id", F.regexp_count("_whole", F.lit(r"<\|turn\|>")).cast("bigint").alias("n_turns"),
        unescape(turns).alias("turns"),
        F.array_join(F.transform("_replies", lambda r: unescape(r["reply"])), "").alias("learned"),
        "formatted_chars",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Digests of every conversation as its examples give it back."""
    read = read_back(reply_examples(turns))
    return read.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("bigint").alias("formatted_chars"),
    )
