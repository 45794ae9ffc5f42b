"""Chat formatting: pick the best branches of reply trees and write each as one training conversation.

``messages`` have a ``tree_id``, a ``message_id``, the ``parent_id`` they reply to, ``role``, ``text`` and a
``score``. Each self-join doubles how far every message sees towards its root, so trees of any depth take
a logarithmic number of joins. This sums the scores along all paths from root to leaf first; only the
branches that rank best by their mean score are then spelled out message by message.

A conversation reads ``<|im_start|>role``, a newline, the text and ``<|im_end|>`` for each turn. Where a text or
role holds the beginning ``<|`` of a control string, a backslash goes in between, which reading takes out again.
``loss_spans`` mark the texts to learn from, as code points of the formatted conversation.

Null roles, texts and scores count as empty and 0. A message whose parent is missing starts a tree. Messages
with equal ids count once (the first by parent, role and text). Those that reply to each other in a
circle have no root and are left out, as are rows without a tree or an id. An empty table gives an empty result.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantflow.llm.common import small_batches, stored

START, END, BREAK = "<|im_start|>", "<|im_end|>", "<|newline|>"  # the last stands for a newline in a role


def messages_of_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Conversations without branches as messages, each replying to the one before by ``turn`` (nulls last, ties by role and text)."""
    order = Window.partitionBy(id_col).orderBy(F.asc_nulls_last("turn"), "role", "text")
    return (turns.where(F.col(id_col).isNotNull()).withColumn("message_id", F.row_number().over(order))
            .select(F.col(id_col).alias("tree_id"), "message_id", F.expr("nullif(message_id - 1, 0)").alias("parent_id"),
                    "role", "text", F.lit(0.0).alias("score")))


def _jumps(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Total and number of scores from every message up to its root, and tables that lead 1, 2, 4 ... messages up."""
    known = messages.select("tree_id", F.col("message_id").alias("up"), F.lit(True).alias("known"))
    links = messages.select("tree_id", F.col("message_id").alias("node"), F.col("parent_id").alias("up"), "score")
    now = stored(links.join(known, ["tree_id", "up"], "left")
                 .select("tree_id", "node", F.when(F.col("known"), F.col("up")).alias("up"), F.col("score").alias("total"), F.lit(1).cast("long").alias("n")))
    count, jumps = now.count(), []
    while not (open_ := now.where("up is not null")).isEmpty():
        if 1 << len(jumps) > count:  # further up than there are messages: a circle
            now = stored(now.where("up is null"))
            break
        jumps.append(open_.select("tree_id", "node", "up"))
        above = now.select("tree_id", F.col("node").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"), F.col("n").alias("m"))
        # Roots have no partner in this join; they stay as they are.
        now = stored(open_.join(above, ["tree_id", "up"]).select("tree_id", "node", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
                                                                 (F.col("n") + F.col("m")).alias("n")).union(now.where("up is null")))
    return now, jumps


def best_paths(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """The messages on the ``best`` paths of each tree (None: all): ``tree_id, leaf_id, path_rank, above, message_id``.

    ``above`` counts the steps up from the leaf. Ties go to the smaller leaf id.
    """
    ends, jumps = _jumps(messages)
    if jumps:
        ends = ends.join(jumps[0].select("tree_id", F.col("up").alias("node")).distinct(), ["tree_id", "node"], "left_anti")
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("n")), "node")
    ranked = ends.withColumn("path_rank", F.row_number().over(order))
    paths = stored(ranked.where(F.col("path_rank") <= best if best else F.lit(True))
                   .select("tree_id", F.col("node").alias("leaf_id"), "path_rank", F.lit(0).cast("long").alias("above"), F.col("node").alias("message_id")))
    for i, jump in enumerate(jumps):
        further = paths.join(jump.withColumnRenamed("node", "message_id"), ["tree_id", "message_id"])
        paths = stored(paths.union(further.select("tree_id", "leaf_id", "path_rank", F.col("above") + (1 << i), F.col("up"))))
    return paths


def escaped(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescaped(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_conversations(messages: DataFrame, best: int | None = 1, learn_from: str = "assistant") -> DataFrame:
    """One row per chosen path: ``tree_id, leaf_id, path_rank, n_turns, formatted, loss_spans``."""
    clean = (messages.where("tree_id is not null and message_id is not null")
             .groupBy("tree_id", "message_id").agg(F.min(F.struct("parent_id", "role", "text", "score")).alias("m"))
             .select("tree_id", "message_id", "m.parent_id", "m.role", "m.text", F.coalesce("m.score", F.lit(0)).cast("double").alias("score")))
    clean = stored(clean)
    head = F.concat(F.lit(START), F.regexp_replace(escaped(F.col("role")), "\n", BREAK), F.lit("\n"))
    turns = clean.select("tree_id", "message_id", head.alias("head"), escaped(F.col("text")).alias("body"), F.coalesce(F.col("role") == learn_from, F.lit(False)).alias("learn"))
    placed = best_paths(clean, best).join(turns, ["tree_id", "message_id"])
    before = Window.partitionBy("tree_id", "leaf_id").orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("body") + len(END) + 1
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    span = F.when(F.col("learn"), F.struct(start.alias("start"), (start + F.length("body")).alias("end")))
    turn = F.struct((-F.col("above")).alias("place"), F.concat("head", "body", F.lit(END + "\n")).alias("turn"), F.col("span"))
    return (placed.withColumn("span", span).groupBy("tree_id", "leaf_id", "path_rank").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("tree_id", "leaf_id", "path_rank", F.size("turns").cast("long").alias("n_turns"), F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_conversation(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    turns = [t.removeprefix(START).split("\n", 1) for t in formatted.split(END + "\n")[:-1]]
    return [(unescaped(role.replace(BREAK, "\n")), unescaped(text)) for role, text in turns]


def read_back(conversations: DataFrame) -> DataFrame:
    """The ``turns`` of formatted conversations, and the ``loss_texts`` under their spans."""
    small_batches(conversations.sparkSession)

    def run(batches):
        for batch in batches:
            texts, spans = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            turns = [[{"role": r, "text": t} for r, t in read_conversation(text)] for text in texts]
            learnt = [[unescaped(text[s["start"]:s["end"]]) for s in own] for text, own in zip(texts, spans)]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(turns, pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))),
                                   pa.array(learnt, pa.list_(pa.string()))], names=["tree_id", "formatted", "turns", "loss_texts"])

    tree = conversations.schema["tree_id"].dataType.simpleString()
    return conversations.select("tree_id", "formatted", "loss_spans").mapInArrow(
        run, f"tree_id {tree}, formatted string, turns array<struct<role:string,text:string>>, loss_texts array<string>")
