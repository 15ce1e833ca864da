"""Training conversations from trees of replies.

Each message names the one it answers. Every path from a root to a leaf is a
branch, and every chosen branch becomes one conversation in a chat template.

Branches are found with self-joins on narrow rows. Each join doubles how far
a message can look up its tree, so the number of joins follows the logarithm
of the depth, and texts move only once, when their branch is put together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def escape_text(text: Column) -> Column:
    """Break every ``<|`` with a backslash, so that no control string is left; reversible."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """As ``escape_text``, and on one line."""
    return F.replace(F.replace(escape_text(role), F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))


def _unescape_role(role: Column) -> Column:
    return unescape_text(F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%")))


def threads_as_trees(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text), each answering the turn before.

    Returns tree, message, parent, role, text and score. Turns are ordered by
    number, then role, then text, nulls first; repeated ones all stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select("conv_id", "turn", "role", "text").select(
        F.col("conv_id").alias("tree"),
        F.row_number().over(order).cast("long").alias("message"),
        F.when(F.row_number().over(order) > 1, F.row_number().over(order) - 1).cast("long").alias("parent"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every root-to-leaf path: tree, leaf, message and ``up``, its distance from the leaf.

    A message whose parent is missing is a root. Messages that answer each
    other in a circle have no leaf, or no root above it, and are on no path.
    """
    nodes = messages.select("tree", "message", "parent").checkpoint()
    known = nodes.select("tree", F.col("message").alias("parent"))
    linked = nodes.where("parent IS NOT NULL").join(known, ["tree", "parent"], "left_semi")
    steps = [linked.select("tree", "message", F.col("parent").alias("above")).checkpoint()]
    total = nodes.count()
    while not steps[-1].isEmpty() and 1 << len(steps) <= 2 * total:
        near = steps[-1]
        far = near.select("tree", F.col("message").alias("above"), F.col("above").alias("next"))
        steps.append(near.join(far, ["tree", "above"]).select("tree", "message", F.col("next").alias("above")).checkpoint())
    answered = steps[0].select("tree", F.col("above").alias("message"))
    leaves = nodes.select("tree", "message").join(answered, ["tree", "message"], "left_anti")
    if not steps[-1].isEmpty():  # only circles reach this far
        circling = steps[-1].select("tree", "message")
        leaves = leaves.join(circling, ["tree", "message"], "left_anti")
    paths = leaves.select("tree", F.col("message").alias("leaf"), "message", F.lit(0).cast("long").alias("up"))
    for k in range(len(steps) - 2, -1, -1):
        higher = paths.join(steps[k], ["tree", "message"]).select(
            "tree", "leaf", F.col("above").alias("message"), (F.col("up") + (1 << k)).alias("up")
        )
        paths = paths.union(higher).checkpoint()
    return paths


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Format the ``best`` branches of each tree (all if None), ranked by mean message score.

    ``messages`` has tree, message, parent, role, text and score, with unique
    message ids in a tree. Returns one row per branch: tree, leaf, mean
    score, ``turns`` (the formatted turns in order; joined, they are the
    conversation) and ``loss``, the places of the assistant's own words:
    the turn, the first code point in it and the length. Null texts and roles
    count as empty, null scores as 0. Ties in rank go to the smaller leaf.
    """
    m = messages.select("tree", "message", "parent", "role", "text", "score").withColumn("tree", F.struct("tree"))
    paths = branches(m)
    if best is not None:
        scores = m.select("tree", "message", F.coalesce("score", F.lit(0.0)).alias("score"))
        ranked = paths.join(scores, ["tree", "message"]).groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
        chosen = ranked.withColumn("place", place).where(F.col("place") <= best)
        paths = paths.join(chosen.select("tree", "leaf"), ["tree", "leaf"], "left_semi")
    role, text = F.coalesce("role", F.lit("")), escape_text(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(START), _escape_role(role), F.lit("\n"))
    told = m.select(
        "tree",
        "message",
        F.coalesce("score", F.lit(0.0)).alias("score"),
        F.concat(head, text, F.lit(END + "\n")).alias("turn"),
        F.when(role == "assistant", F.struct(F.length(head).alias("start"), F.length(text).alias("length"))).alias("own"),
    )
    whole = paths.join(told, ["tree", "message"]).groupBy("tree", "leaf").agg(
        F.avg("score").alias("score"),
        F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("at"), "turn", "own"))).alias("parts"),
    )
    own = F.transform(
        "parts",
        lambda p, i: F.struct(i.alias("turn"), p["own"]["start"].alias("start"), p["own"]["length"].alias("length")),
    )
    return whole.select(
        F.col("tree.tree").alias("tree"),
        "leaf",
        "score",
        F.transform("parts", lambda p: p["turn"]).alias("turns"),
        F.filter(own, lambda s: s["start"].isNotNull()).alias("loss"),
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """Recover from formatted branches what went in.

    Returns tree, leaf, ``said`` (role and text of each turn) and ``learned``
    (the text under each part of the loss mask), all unescaped.
    """
    whole = F.array_join("turns", "")
    pieces = F.slice(F.split(whole, r"<\|im_start\|>"), 2, F.greatest(F.size("turns"), F.lit(1)))

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = piece.substr(F.length(role) + 2, F.length(piece) - F.length(role) - len(END) - 2)
        return F.struct(_unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    def masked(span: Column) -> Column:
        return unescape_text(F.element_at("turns", span["turn"] + 1).substr(span["start"] + 1, span["length"]))

    return formatted.select(
        "tree", "leaf", F.transform(pieces, turn).alias("said"), F.transform("loss", masked).alias("learned"),
        F.length(whole).alias("formatted_chars"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain conversations and describe what can be read back from the result.

    Returns conv_id, n_turns, turns_sha256 (of role, newline, text, newline
    for each turn), loss_chars and loss_sha256 (code points and digest of all
    text under the loss mask) and formatted_chars.
    """
    back = read_back(format_branches(threads_as_trees(turns)))
    said = F.array_join(F.transform("said", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join("learned", "")
    return back.select(
        F.col("tree").alias("conv_id"),
        F.size("said").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned.cast("binary"), 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"),
    )
