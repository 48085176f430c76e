"""Reply trees of messages, formatted as one training text per chosen branch.

Messages answer other messages.  Every path from a first message to one that
nobody answered is a branch.  Branches are ranked by the scores of their
messages, and each chosen one becomes a text with its turns marked, and with
the places of the assistant's words, on which a model is to be trained.

Paths are found by joining messages to their ancestors 1, 2, 4, 8... steps up,
so a long conversation takes few joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chirpflow.session import work_dir

START, END = "<|im_start|>", "<|im_end|>"
#: Strings with a meaning for chat templates, split where an escape goes.
CONTROL = ["<(?=\\|)", "<(?=/?s>)", "<(?=</?SYS>)", r"\[(?=/?INST\])"]


def escaped(text: Column) -> Column:
    """``text`` with no control string left; ``unescaped`` restores it.

    A backslash follows each backslash and each first character of a control
    string such as ``<|im_end|>``, ``</s>`` or ``[INST]``.
    """
    return F.regexp_replace(text, "(" + "|".join([r"\\", *CONTROL]) + ")", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<\[])\\", "$1")


def ancestor_jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Tables ``(tree, id, up)`` of ancestors 1, 2, 4... steps above each message.

    The second value has the messages that never reach a first message, since
    they answer each other in a circle.
    """
    ids = messages.select("tree", F.col("id").alias("up"))
    jump = messages.select("tree", "id", F.col("parent").alias("up")).join(ids, ["tree", "up"]).checkpoint()
    jumps, steps, most = [], 1, messages.count()
    while steps <= most and not jump.isEmpty():
        jumps.append(jump)
        further = jump.select("tree", F.col("id").alias("up"), F.col("up").alias("top"))
        jump = jump.join(further, ["tree", "up"]).select("tree", "id", F.col("top").alias("up")).checkpoint()
        steps *= 2
    return jumps, jump.select("tree", "id")


def branches(messages: DataFrame, per_tree: int = 1) -> DataFrame:
    """``(tree, leaf, id, above)`` for each message of the best branches.

    ``messages`` has unique ``(tree, id)``, ``parent`` and ``score``.  ``above``
    counts the answers below a message on its branch.  Branches rank by the sum
    of their scores, null as 0, then by the id of the last message.  A message
    whose parent is missing is a first message.  Messages without tree or id,
    and those in circles, are in no branch.
    """
    work_dir(messages.sparkSession)
    messages = messages.filter("tree is not null and id is not null")
    jumps, circles = ancestor_jumps(messages)
    answered = messages.select("tree", F.col("parent").alias("id"))
    leaves = messages.join(answered, ["tree", "id"], "left_anti").join(circles, ["tree", "id"], "left_anti")
    path = leaves.select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("above"))
    for power in reversed(range(len(jumps))):
        # Every distance is a sum of different powers of two in one way.
        higher = path.join(jumps[power], ["tree", "id"]).select("tree", "leaf", F.col("up").alias("id"), F.col("above") + (1 << power))
        path = path.unionByName(higher.toDF(*path.columns)).checkpoint()
    ranked = path.join(messages.select("tree", "id", "score"), ["tree", "id"])
    ranked = ranked.groupBy("tree", "leaf").agg(F.coalesce(F.sum("score"), F.lit(0.0)).alias("total"))
    place = F.row_number().over(W.partitionBy("tree").orderBy(F.desc("total"), "leaf"))
    best = ranked.withColumn("place", place).filter(F.col("place") <= per_tree).select("tree", "leaf")
    return path.join(best, ["tree", "leaf"])


def format_branches(messages: DataFrame, per_tree: int = 1, trained_role: str = "assistant") -> DataFrame:
    """``(tree, leaf, formatted, loss)`` of the best branches of each tree.

    A turn is ``<|im_start|>role``, a line break, the text and ``<|im_end|>``
    with a line break.  ``loss`` lists ``start`` and ``length``, in characters of
    ``formatted``, of the texts of ``trained_role``.  Null roles and texts are
    empty.  ``messages``: see ``branches``; also ``role`` and ``text``.
    """
    said = messages.select(
        "tree",
        "id",
        F.coalesce("role", F.lit("")).alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", " "), F.lit("\n"))
    turns = branches(messages, per_tree).join(said, ["tree", "id"]).withColumn("head", head)
    turns = turns.withColumn("turn", F.concat("head", "text", F.lit(END + "\n")))
    earlier = W.partitionBy("tree", "leaf").orderBy(F.desc("above")).rowsBetween(W.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")
    span = F.when(F.col("role") == trained_role, F.struct(start.alias("start"), F.length("text").alias("length")))
    turns = turns.withColumn("span", span)
    gathered = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "turn", "span")))
    return (
        turns.groupBy("tree", "leaf").agg(gathered.alias("turns"))
        .select("tree", "leaf", F.array_join("turns.turn", "").alias("formatted"), F.array_compact("turns.span").alias("loss"))
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role, text``."""
    turns = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda turn: turn != "")
    header = r"^<\|im_start\|>([^\n]*)\n"
    return F.transform(
        turns,
        lambda turn: F.struct(
            unescaped(F.regexp_extract(turn, header, 1)).alias("role"),
            unescaped(F.regexp_replace(turn, header, "")).alias("text"),
        ),
    )


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text that a model is trained on."""
    spans = F.transform(
        loss, lambda span: unescaped(F.substring(formatted, (span["start"] + 1).cast("int"), span["length"]))
    )
    return F.array_join(spans, "")


def threads(conversations: DataFrame) -> DataFrame:
    """Rows ``conv_id, turn, role, text`` as messages that each answer the one before.

    Rows of one turn follow by role, then text; rows without a turn come last.
    """
    order = W.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order)
    return conversations.select("conv_id", "role", "text", number.alias("id")).select(
        F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader finds in formatted conversations: turns and trained text, as digests."""
    read = formatted.select(
        "tree", "formatted", read_turns(F.col("formatted")).alias("turns"), read_loss(F.col("formatted"), F.col("loss")).alias("trained")
    )
    turns = F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")))
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
