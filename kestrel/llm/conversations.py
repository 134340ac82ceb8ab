"""Format reply trees as training conversations.

Messages name the message they answer. Iterative self-joins with doubling steps find each message's root,
depth and score along the way; the best branches of every tree are chosen, and the path from the root to each
chosen leaf becomes one conversation in a template that marks turns and the text to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.llm.storage import stored

START, END = "<|im_start|>", "<|im_end|>\n"

# Control strings of common chat templates; inside a text they get a backslash after their first character,
# and one more if they have some already, so that reading back restores every text exactly.
_CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"


def escape_controls(text: Column) -> Column:
    """``text`` without any string that the template or a tokenizer would take for a control."""
    return F.regexp_replace(text, rf"([<\[])(\\*){_CONTROL}", r"$1\\$2$3")


def restore_controls(text: Column) -> Column:
    """Undo ``escape_controls``."""
    return F.regexp_replace(text, rf"([<\[])\\(\\*){_CONTROL}", "$1$2$3")


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Root, depth and score sum of each message, and the tables that lead 1, 2, 4, ... messages up."""
    known = messages.select(F.col("message_id").alias("up"))
    now = messages.join(known, messages["parent_id"] == known["up"], "left").select(
        "message_id", "up", F.coalesce("up", "message_id").alias("top"), F.col("up").isNotNull().cast("int").alias("depth"), "score"
    )
    tables: list[DataFrame] = []
    below = None
    while True:
        now = stored(now, "reply-paths")
        linked = now.where("up IS NOT NULL").select("message_id", "up")
        # Every step takes some messages to their root; when none gets there, only circles are left.
        left = linked.count()
        if left in (0, below):
            break
        tables.append(linked)
        below = left
        above = now.select(
            F.col("message_id").alias("up"), F.col("up").alias("next"), F.col("top").alias("next_top"), F.col("depth").alias("more"), F.col("score").alias("above")
        )
        now = now.join(above, "up", "left").select(
            "message_id",
            F.col("next").alias("up"),
            F.coalesce("next_top", "top").alias("top"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            (F.col("score") + F.coalesce("above", F.lit(0.0))).alias("score"),
        )
    return now.where("up IS NULL").drop("up"), tables


def format_reply_trees(messages: DataFrame, *, branches: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``branches`` best root-to-leaf paths of each reply tree, formatted as conversations.

    ``messages`` needs message_id (unique), parent_id (null for a root), role, text and score; other columns
    are ignored. A path's score is the mean of its messages' scores (null counts as 0); ties go to the smaller
    leaf. A message whose parent is missing starts a tree; messages that answer each other in a circle have no
    root and are left out. Null texts and roles are empty, and a line break in a role becomes a space.

    Returns root_id, leaf_id, rank (from 1), ``formatted`` and ``learn``: the [start, end) places in
    ``formatted``, in characters, of the texts of role ``learn_from``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    nodes = messages.select("message_id", "parent_id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    placed, tables = _jumps(nodes)
    leaves = placed.join(nodes.select(F.col("parent_id").alias("message_id")).distinct(), "message_id", "left_anti")
    best = Window.partitionBy("top").orderBy((F.col("score") / (F.col("depth") + 1)).desc(), "message_id")
    chosen = leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches)
    # Every table doubles the part of each path that is known, from the leaf up.
    paths = chosen.select(F.col("top").alias("root_id"), F.col("message_id").alias("leaf_id"), "rank", "message_id")
    for up in reversed(tables):
        paths = stored(paths, "reply-paths")
        paths = paths.union(paths.join(up, "message_id").select("root_id", "leaf_id", "rank", F.col("up").alias("message_id")))
    head = F.concat(F.lit(START), escape_controls(F.translate(role, "\n", " ")), F.lit("\n"))
    turns = messages.select("message_id", (role == learn_from).alias("learn"), head.alias("head"), escape_controls(text).alias("body"))
    so_far = Window.partitionBy("leaf_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    body_end = F.sum(F.length("head") + F.length("body") + len(END)).over(so_far) - len(END)
    return (
        paths.join(placed.select("message_id", "depth"), "message_id")
        .join(turns, "message_id")
        .withColumn("end", body_end.cast("int"))
        .groupBy("root_id", "leaf_id", "rank")
        .agg(F.array_sort(F.collect_list(F.struct("depth", "learn", "end", "head", "body"))).alias("turns"))
        .select(
            "root_id",
            "leaf_id",
            "rank",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
            F.transform(
                F.filter("turns", lambda t: t["learn"]),
                lambda t: F.struct((t["end"] - F.length(t["body"])).alias("start"), t["end"].alias("end")),
            ).alias("learn"),
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as structs of role and text."""
    parts = F.split(formatted, r"<\|im_end\|>\n", -1)
    turns = F.slice(parts, 1, F.size(parts) - 1)

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substr(part, F.lit(len(START) + 1)), "\n", 1)
        text = F.substr(part, F.length(role) + len(START) + 2)
        return F.struct(restore_controls(role).alias("role"), restore_controls(text).alias("text"))

    return F.transform(turns, turn)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Format each conversation of ``turns`` (conv_id, turn, role, text) and describe what can be read back.

    Each row answers the one before it by turn; rows with equal turns follow each other by role and text, and
    rows without a turn come first. Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break per turn), loss_chars and loss_sha256 (of the assistant's texts end to end) and formatted_chars.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("n"))
    message_id = lambda n: F.struct("conv_id", n.alias("n"))
    messages = numbered.select(
        message_id(F.col("n")).alias("message_id"),
        F.when(F.col("n") > 1, message_id(F.col("n") - 1)).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )
    read = read_turns(F.col("formatted"))
    lines = F.array_join(F.transform(read, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.transform("learn", lambda p: restore_controls(F.substr(F.col("formatted"), p["start"] + 1, p["end"] - p["start"])))
    loss = F.array_join(learned, "")
    return format_reply_trees(stored(messages, "messages")).select(
        "root_id.conv_id",
        F.size(read).cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
