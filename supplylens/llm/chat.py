"""Chat formatting: turn trees of replies into training conversations.

Messages point at the message they answer. Joining a table of jumps with itself doubles the length of
its jumps, so that even a conversation of thousands of turns needs few joins to know every message's
depth and the mean score of its branch. The best branches of each tree are then
enumerated from leaf to root the same way, and each becomes one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supplylens.llm.storage import checkpointed

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: Strings that would break the template, and what stands for them; a backslash always comes first.
ESCAPES = (("\\", "\\b"), ("<|", "\\p"))
NEW_LINE = ("\n", "\\n")


def escaped(text: Column, line: bool = False) -> Column:
    """Text without control strings; :func:`unescaped` gives the text back exactly."""
    for plain, code in (*ESCAPES, *([NEW_LINE] if line else [])):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text: Column) -> Column:
    for plain, code in (NEW_LINE, *reversed(ESCAPES)):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def reply_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """(``leaf``, ``depth``, ``role``, ``text``, ``tree``) of the ``best`` branches of each tree.

    ``messages`` has ``message``, ``parent`` (null for a root), ``tree``, ``role``, ``text`` and ``score``.
    Branches rank by the mean score of their messages, then by length, then by their leaf. Messages
    whose parent is missing count as roots; messages in a circle have no root and are left out.
    """
    known = messages.select(F.col("message").alias("parent"))
    parents = messages.join(known, "parent").select("message", F.col("parent").alias("above"))
    nodes = messages.select("message", "tree", F.coalesce("score", F.lit(0.0)).cast("double").alias("sum"))
    jumps = checkpointed(nodes.join(parents, "message", "left").withColumn("steps", F.lit(1).cast("long")))
    levels = []
    limit = messages.count()
    while 1 << len(levels) <= 2 * limit:
        under = jumps.where("above is not null")  # messages that have not reached their root yet
        if under.isEmpty():
            break
        levels.append(under)
        further = jumps.select(
            F.col("message").alias("above"),
            F.col("above").alias("next"),
            F.col("sum").alias("more"),
            F.col("steps").alias("far"),
        )
        moved = under.join(further, "above").select(
            "message",
            "tree",
            (F.col("sum") + F.col("more")).alias("sum"),
            F.col("next").alias("above"),
            (F.col("steps") + F.col("far")).alias("steps"),
        )
        jumps = jumps.where("above is null").unionByName(checkpointed(moved))
    answered = parents.select(F.col("above").alias("message")).distinct()
    leaves = jumps.where("above is null").join(answered, "message", "left_anti")
    rank = F.struct(F.col("sum") / F.col("steps"), "steps", "message")
    if best == 1:
        chosen = leaves.groupBy("tree").agg(F.max(rank).alias("top")).select("top.message")
    else:
        order = Window.partitionBy("tree").orderBy(rank.desc())
        chosen = leaves.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    paths = chosen.select(F.col("message").alias("leaf"), "message")
    for level in reversed(levels):  # from the longest jumps to single steps
        up = level.select("message", "above")
        above = paths.join(up, "message").select("leaf", F.col("above").alias("message"))
        paths = checkpointed(paths.unionByName(above))
    depth = jumps.select("message", F.col("steps").alias("depth"))
    return paths.join(depth, "message").join(messages.select("message", "tree", "role", "text"), "message")


def format_conversations(paths: DataFrame) -> DataFrame:
    """One row per path: ``tree``, ``leaf``, ``formatted`` and its ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``loss``: true for what an assistant
    says, which is what a model should learn to write. Null roles and texts count as empty.
    """
    turn = F.struct("depth", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = paths.groupBy("tree", "leaf").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(OPEN), escaped(turn.role, line=True), F.lit("\n"))
        parts = ((head, F.lit(False)), (escaped(turn.text), turn.role == "assistant"), (F.lit(CLOSE), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    formatted = turns.select("tree", "leaf", F.flatten(F.transform("turns", segments)).alias("segments"))
    return formatted.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        text = F.substring(part, F.length(role) + 2, F.length(part))
        return F.struct(
            unescaped(F.substring(role, F.lit(len(OPEN) + 1), F.length(role))).alias("role"),
            unescaped(text).alias("text"),
        )

    return F.transform(parts, turn)


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of conversations stored as numbered turns: each turn answers the one before.

    Turns with the same number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = conversations.select("conv_id", "turn", "role", "text").withColumn("place", F.row_number().over(order))
    return placed.select(
        F.struct("conv_id", "place").alias("message"),
        F.when(F.col("place") > 1, F.struct("conv_id", (F.col("place") - 1).alias("place"))).alias("parent"),
        F.col("conv_id").alias("tree"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and describe the result, read back from the formatted text.

    ``turns_sha256`` digests role, new line, text, new line of each turn; ``loss_chars`` and
    ``loss_sha256`` describe all text under the loss mask.
    """
    formatted = format_conversations(reply_paths(linear_messages(conversations)))
    said = F.filter("segments", lambda s: s.loss)
    read = formatted.select(
        F.col("tree").alias("conv_id"),
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(said, lambda s: unescaped(s.text)), "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    line = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
