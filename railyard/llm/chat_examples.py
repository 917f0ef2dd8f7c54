"""Prefix-target expansion: one training example per assistant turn.

Every assistant turn of a conversation becomes an example whose context is all
turns before it and whose only trainable part is that reply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A turn is written as "<turn ROLE>\nTEXT\n</turn>\n"; ROLE is URL-encoded.
TURN_END = "\n</turn>\n"
# Inside texts, one backslash is put before each of these strings, with the
# backslashes that precede it; taking one away again restores the text.
CONTROL = r"(\\*</?turn)"


def escape(text: Column) -> Column:
    """Mark control strings inside ``text``, so that they cannot be read as turn marks."""
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """The inverse of :func:`escape`."""
    return F.regexp_replace(text, r"\\" + CONTROL, "$1")


def chat_examples(conversations: DataFrame) -> DataFrame:
    """Expand ``conversations`` (conv_id, turn, role, text) into training examples.

    Returns one row per example: ``conv_id``, ``example`` (from 0), ``n_turns``
    (turns in the text), ``final`` (the conversation's last example), ``text``,
    and ``loss_start`` and ``loss_chars``, the trainable code points of
    ``text``. All earlier turns, earlier replies included, are context.

    Turns are ordered by ``turn`` (null first), then role and text, so ties
    have a fixed order; repeated rows are repeated turns. A null role or text
    is empty. Turns after the last reply, or a conversation without one, form
    a last example with nothing to train on, so no turn is lost. Other
    columns are ignored; no rows give no examples. The output grows with the
    square of a conversation's length: this is what the method produces.
    """
    turns = conversations.select(
        "conv_id", F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                            F.coalesce("text", F.lit("")).alias("text")).alias("t"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    head = lambda t: F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n"))
    whole = whole.select(
        "conv_id",
        F.transform("turns", lambda t: F.struct(
            (t["role"] == "assistant").alias("reply"), head(t).alias("head"), escape(t["text"]).alias("body"))
        ).alias("turns"))
    # The turn count of each example: up to each reply, and up to the end if the last turn is no reply.
    last = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), last), lambda n: (n == last) | F.element_at("turns", n)["reply"])
    examples = whole.select(
        "conv_id", "turns", F.size(ends).alias("_n"), F.posexplode(ends).alias("example", "n_turns"))
    write = lambda t: F.concat(t["head"], t["body"], F.lit(TURN_END))
    context = F.array_join(F.transform(F.slice("turns", F.lit(1), F.col("n_turns") - 1), write), "")
    target = F.element_at("turns", F.col("n_turns"))
    return examples.select(
        "conv_id", "example", "n_turns", (F.col("example") == F.col("_n") - 1).alias("final"),
        context.alias("_context"), target.alias("_target")).select(
        "conv_id", "example", "n_turns", "final", F.concat("_context", write(F.col("_target"))).alias("text"),
        (F.length("_context") + F.length("_target.head")).alias("loss_start"),
        F.when(F.col("_target.reply"), F.length("_target.body")).otherwise(0).alias("loss_chars"))


def read_turns(text: Column) -> Column:
    """The turns of an example's text as an array of (role, text), with the original texts."""
    parts = F.filter(F.split(text, TURN_END), lambda p: p != "")
    return F.transform(parts, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p, r"\A<turn ([^>]*)>", 1)).alias("role"),
        unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text")))


def example_digests(conversations: DataFrame) -> DataFrame:
    """Read each conversation back from its examples and describe it by digests.

    Returns per conversation ``conv_id``, ``n_turns``, ``turns_sha256`` (role,
    newline, text, newline of each turn), ``loss_chars`` and ``loss_sha256``
    (all trainable text in order), and ``formatted_chars`` and ``n_examples``
    over all its examples.
    """
    examples = chat_examples(conversations)
    turns = read_turns(F.col("text"))
    said = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = unescape(F.substr("text", F.col("loss_start") + 1, F.col("loss_chars")))
    read = examples.select(
        "conv_id", "example", F.length("text").cast("long").alias("chars"), trained.alias("trained"),
        F.when(F.col("final"), F.struct(F.size(turns).cast("long").alias("n_turns"),
                                        F.sha2(said, 256).alias("sha"))).alias("whole"))
    loss = F.array_join(F.col("_trained.trained"), "")
    return read.groupBy("conv_id").agg(
        F.max("whole").alias("_whole"), F.sort_array(F.collect_list(F.struct("example", "trained"))).alias("_trained"),
        F.sum("chars").alias("formatted_chars"), F.count("*").alias("n_examples")).select(
        "conv_id", F.col("_whole.n_turns").alias("n_turns"), F.col("_whole.sha").alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars", "n_examples")
