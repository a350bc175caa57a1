"""Reply trees to training conversations, in DataFrame operations alone.

Messages that answer each other form trees. Every path from a root to a leaf is one possible
conversation; the best-scored ones are written in a chat template with a mask for the loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tablesync.llm.store import saved

TURN_START, TURN_END, LEARNED_ROLE = "### ", "</turn>\n", "assistant"


def turns_as_messages(conversations: DataFrame) -> DataFrame:
    """Plain conversations as trees of one branch: each turn answers the one before it.

    Turns with equal numbers are taken by role and text; turns without a number come first.
    Turns without a conversation id are left out: nothing tells which of them belong together.
    """
    place = F.row_number().over(W.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("bigint")
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").alias("tree_id"),
        place.alias("message_id"),
        F.when(place > 1, place - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree_id, branch, place, message_id)``: the messages of each tree's best branches, in order.

    ``messages`` has ``tree_id, message_id, parent_id, score``. A branch runs from a root to a
    leaf and ranks by the sum of its scores (null counts zero), then by the smaller leaf id. A
    message whose parent is missing is a root; messages on or below a ring of replies have no
    root and are left out. Each self-join doubles the number of replies that are crossed at
    once, so a tree of depth ``d`` takes about ``log2(d)`` of them.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known")).distinct()
    hops = saved(
        nodes.join(parents, ["tree_id", "parent_id"], "left").select(
            "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("above"), F.col("score").alias("total")
        ),
        "hops",
    )
    largest = hops.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    levels = []
    while hops.where("above is not null").limit(1).count() and 1 << len(levels) <= largest:
        levels.append(hops)
        upper = hops.select("tree_id", F.col("message_id").alias("above"), F.col("above").alias("next"), F.col("total").alias("more"))
        longer = hops.where("above is not null").join(upper, ["tree_id", "above"]).select(
            "tree_id", "message_id", F.col("next").alias("above"), (F.col("total") + F.col("more")).alias("total")
        )
        hops = saved(hops.where("above is null").union(longer), "hops")  # a message at its root takes no further part
    answered = nodes.select("tree_id", F.col("parent_id").alias("message_id")).where("message_id is not null").distinct()
    leaves = hops.where("above is null").join(answered, ["tree_id", "message_id"], "left_anti")
    ranked = leaves.withColumn("branch", F.row_number().over(W.partitionBy("tree_id").orderBy(F.desc("total"), "message_id")))
    paths = ranked.where(F.col("branch") <= branches).select("tree_id", "branch", "message_id", F.lit(0).cast("bigint").alias("back"))
    for level in range(len(levels) - 1, -1, -1):
        above = levels[level].select("tree_id", "message_id", "above")
        here = F.struct("message_id", "back")
        higher = F.struct(F.col("above").alias("message_id"), (F.col("back") + (1 << level)).alias("back"))
        both = F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, higher))
        paths = paths.join(above, ["tree_id", "message_id"], "left").select("tree_id", "branch", F.explode(both).alias("at"))
        paths = paths.select("tree_id", "branch", "at.message_id", "at.back")
    return paths.select("tree_id", "branch", (-F.col("back")).alias("place"), "message_id")


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """``(tree_id, branch, formatted, loss)``: one row per path in the chat template.

    A turn reads ``### role: text</turn>`` and a line break. Control strings inside roles and
    texts are escaped so that they can be restored exactly; null counts as empty. ``loss`` lists
    ``(start, length)``, in characters, of the texts to learn from.
    """
    turn = F.struct("place", _escaped("role", True).alias("role"), _escaped("text").alias("text"))
    gathered = (
        paths.join(messages.select("tree_id", "message_id", "role", "text"), ["tree_id", "message_id"])
        .groupBy("tree_id", "branch")
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    )

    def head(t: Column) -> Column:
        return F.concat(F.lit(TURN_START), t["role"], F.lit(": "))

    def span(done: Column, t: Column) -> Column:
        start = done["end"] + F.length(head(t))
        own = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct(
            (start + F.length(t["text"]) + len(TURN_END)).alias("end"),
            F.when(t["role"] == LEARNED_ROLE, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.struct(F.lit(0).alias("end"), F.expr("cast(array() as array<struct<start:int,length:int>>)").alias("spans"))
    return gathered.select(
        "tree_id",
        "branch",
        F.concat_ws("", F.transform("turns", lambda t: F.concat(head(t), t["text"], F.lit(TURN_END)))).alias("formatted"),
        F.aggregate("turns", nothing, span, lambda done: done["spans"]).alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(TURN_START) + 1)), ": ", 1)
        return F.struct(
            restored(role).alias("role"), restored(F.substr(part, F.length(role) + len(TURN_START) + 3)).alias("text")
        )

    parts = F.split(formatted, TURN_END)
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask."""
    return F.concat_ws("", F.transform(loss, lambda s: restored(F.substr(formatted, s["start"] + 1, s["length"]))))


def _escaped(column: str, role: bool = False) -> Column:
    """Each backslash becomes ``\\b``, so ``\\e`` can break up control strings without being mistaken."""
    text = F.replace(F.coalesce(column, F.lit("")), F.lit("\\"), F.lit("\\b"))
    text = F.replace(F.replace(text, F.lit("</turn>"), F.lit("<\\e/turn>")), F.lit("### "), F.lit("#\\e## "))
    return F.replace(text, F.lit(":"), F.lit("\\c")) if role else text


def restored(text: Column) -> Column:
    """The text that was escaped."""
    return F.replace(F.replace(F.replace(text, F.lit("\\e"), F.lit("")), F.lit("\\c"), F.lit(":")), F.lit("\\b"), F.lit("\\"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: sizes and checksums of its turns and its learned text."""
    messages = saved(turns_as_messages(conversations), "messages")
    formatted = format_paths(messages, best_paths(messages))
    turns, learned = read_turns(F.col("formatted")), learned_text(F.col("formatted"), F.col("loss"))
    whole = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return formatted.select("tree_id", "formatted", turns.alias("turns"), learned.alias("learned")).select(
        F.col("tree_id").alias("conv_id"),
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
