"""Conversations from reply trees: the best root-to-leaf paths, formatted for training.

A table of messages names each message's parent. Self-joins follow the parents:
every round doubles the distance, so a tree of any depth takes as many rounds
as the logarithm of its longest path. That gives each leaf the mean score of
its path. The best leaves of a tree are chosen, and the same jumps, taken again
from the leaves, list the messages on the chosen paths. Only ids and scores
take part in the rounds; texts join once at the end.

A message whose parent is NULL or missing is a root. Messages in a parent cycle
belong to no path. NULL roles and texts count as empty, a NULL score as 0. Ties
in score go to the lowest leaf id. Rows that repeat a message id keep one row.

In the format each turn is ``<|turn|>role<|text|>text<|end|>``. Inside roles and
texts every ``<|`` is written ``<||``, so no text can imitate a mark and reading
back is exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotline.llm.tables import written

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
MAX_ROUNDS = 40
FORMATTED = "formatted string, loss array<struct<start:int,end:int>>"


def escaped(text: str) -> str:
    return text.replace("<|", "<||")


def unescaped(text: str) -> str:
    return text.replace("<||", "<|")


def format_turns(turns: list[tuple[str, str]], trained: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """One conversation as a string, and the character ranges that count for the loss."""
    parts, loss, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escaped(role)}{TEXT}", escaped(text)
        if role == trained:
            loss.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), loss


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that format_turns was given."""
    marks = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
    return [(unescaped(role), unescaped(text)) for role, text in marks.findall(formatted)]


def turns_as_replies(conversations: DataFrame, conversation: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages (tree, id, parent, score, role, text) in which every turn answers the one before it.

    Turns of equal number are ordered by role and text; turns without a number come first.
    """
    order = Window.partitionBy("tree").orderBy("_turn", "role", "text")
    rows = conversations.select(F.col(conversation).alias("tree"), F.col(turn).alias("_turn"), "role", "text")
    rows = rows.withColumn("_at", F.row_number().over(order))
    name = lambda at: F.struct(F.col("tree"), at.alias("at"))
    return rows.select("tree", name(F.col("_at")).alias("id"), F.when(F.col("_at") > 1, name(F.col("_at") - 1)).alias("parent"), F.lit(0.0).alias("score"), "role", "text")


def best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, leaf, branch, place, id) of every message on the best ``branches`` paths of each tree; place 0 is the leaf."""
    nodes = messages.groupBy("id").agg(F.min_by(F.struct("tree", "parent", F.coalesce("score", F.lit(0.0)).alias("score")), F.xxhash64("tree", "parent", "score")).alias("m"))
    nodes = nodes.select("id", "m.tree", "m.parent", "m.score")
    known = nodes.select(F.col("id").alias("parent"))
    nodes = nodes.join(known.withColumn("_known", F.lit(True)), "parent", "left")
    nodes = written(nodes.select("tree", "id", F.when(F.col("_known"), F.col("parent")).alias("up"), "score", F.lit(1).cast("long").alias("steps")), "replies")
    leaves = nodes.select("tree", "id").join(nodes.select(F.col("up").alias("id")).distinct(), "id", "left_anti")

    jumps, totals = [], nodes
    for _ in range(MAX_ROUNDS):
        # only messages that haven't reached their root yet go on
        going = totals.where("up is not null")
        jumps.append(going.select("id", "up"))
        if not going.take(1):
            break
        above = totals.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("score").alias("_score"), F.col("steps").alias("_steps"))
        further = going.join(above, "up").select("tree", "id", F.col("_up").alias("up"), (F.col("score") + F.col("_score")).alias("score"), (F.col("steps") + F.col("_steps")).alias("steps"))
        totals = written(totals.where("up is null").union(further.select(totals.columns)), "replies")
    ranked = leaves.join(totals.where("up is null").select("id", (F.col("score") / F.col("steps")).alias("mean")), "id")
    best = ranked.withColumn("branch", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "id"))).where(F.col("branch") <= branches)
    paths = best.select("tree", F.col("id").alias("leaf"), "branch", F.lit(0).cast("long").alias("place"), "id")
    for k, jump in enumerate(jumps[:-1]):
        higher = paths.join(jump, "id").select("tree", "leaf", "branch", (F.col("place") + (1 << k)).alias("place"), F.col("up").alias("id"))
        paths = written(paths.union(higher), "paths")
    return paths


def format_trees(messages: DataFrame, branches: int = 1, trained: str = "assistant") -> DataFrame:
    """tree, branch, formatted and loss (character ranges) of the best paths of every tree."""
    messages = written(messages, "messages")
    texts = messages.select("id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).dropDuplicates(["id"])
    turns = best_paths(messages, branches).join(texts, "id").groupBy("tree", "leaf", "branch")
    turns = turns.agg(F.array_sort(F.collect_list(F.struct((-F.col("place")).alias("place"), "role", "text"))).alias("turns")).select("tree", "branch", "turns")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [format_turns([(x["role"], x["text"]) for x in turns], trained) for turns in batch.column(2).to_pylist()]
            loss = pa.array([[{"start": a, "end": b} for a, b in x] for _, x in made], pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([x for x, _ in made], pa.string()), loss], names=["tree", "branch", "formatted", "loss"])

    kind = turns.schema["tree"].dataType.simpleString()
    return turns.mapInArrow(fill, f"tree {kind}, branch int, {FORMATTED}")
