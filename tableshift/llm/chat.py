"""Reply trees as chat conversations.

Messages point to the message they answer. Stretches without branches are first contracted by doubling
jumps, so a conversation of n messages in a row takes log2(n) joins. Self-joins then walk from every leaf
up through the branchings to its root; the branches of a tree are ranked by score, and each chosen path is
formatted as one conversation.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableshift.operators.joins import materialize

# How a turn is written: TURN_START role newline text TURN_END newline.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
# Strings that common chat models read as commands. None of them survives inside a role or text.
CONTROL = re.compile(r"<(?=\|)|<(?=/?s>)|<(?=</?SYS>>)|\[(?=/?INST\])")


def escape(text: str) -> str:
    """Break up control strings with a backslash and double every backslash of the text."""
    return CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo :func:`escape`."""
    return re.sub(r"\\(\\?)", r"\1", text)


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """One conversation as text, with the stretches (start, end) of characters that count for the loss:
    the texts of the assistant. Line feeds in a role are written as \\n."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head = f"{TURN_START}{escape(role)}".replace("\n", "<\\n>") + "\n"
        body = escape(text)
        if role == "assistant":
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, TURN_END, "\n"]
        at += len(head) + len(body) + len(TURN_END) + 1
    return "".join(parts), spans


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Read the turns back from a formatted conversation."""
    turns = formatted.split(f"{TURN_END}\n")[:-1]
    split = (t[len(TURN_START):].split("\n", 1) for t in turns)
    return [(unescape(role.replace("<\\n>", "\n")), unescape(text)) for role, text in split]


def _chains(messages: DataFrame) -> DataFrame:
    """Add ``head`` (first message of the unbranched stretch a message is in) and ``step`` (place in it)."""
    spark, keys = messages.sparkSession, ["tree_id", "message_id"]
    links = messages.select(*keys, "parent_id")
    known = links.select("tree_id", F.col("message_id").alias("parent_id"))
    answers = links.join(known, ["tree_id", "parent_id"], "left_semi").groupBy("tree_id", "parent_id").agg(F.count(F.lit(1)).alias("answers"))
    at = materialize(links.join(answers, ["tree_id", "parent_id"], "left").select(
        *keys, F.when(F.col("answers").isNotNull(), F.col("parent_id")).alias("parent"),
        F.when(F.col("answers") == 1, F.col("parent_id")).alias("jump"), F.lit(0).cast("long").alias("step"),
        F.col("message_id").alias("head")), "chat-links")
    rounds = max(1, int(at.count()).bit_length() + 1)  # more only where messages answer each other in a ring
    done = at.filter("jump IS NULL")
    open_ = at.filter("jump IS NOT NULL").withColumn("step", F.lit(1).cast("long")).withColumn("head", F.col("jump"))
    for _ in range(rounds):
        if open_.isEmpty():
            return done
        ahead = done.unionByName(open_).select("tree_id", F.col("message_id").alias("jump"), F.col("jump").alias("next"),
                                               F.col("step").alias("more"), F.col("head").alias("first"))
        moved = materialize(open_.join(ahead, ["tree_id", "jump"]).select(
            *keys, "parent", F.col("next").alias("jump"), (F.col("step") + F.col("more")).alias("step"),
            F.col("first").alias("head")), "chat-jumps")
        done, open_ = done.unionByName(moved.filter("jump IS NULL")), moved.filter("jump IS NOT NULL")
    ring = open_.select(*keys, F.lit(None).cast("long").alias("parent"), F.lit(None).cast("long").alias("jump"),
                        F.lit(0).cast("long").alias("step"), F.col("message_id").alias("head"))
    return materialize(done.unionByName(ring), "chat-chains")


def reply_paths(messages: DataFrame, best: int | None = None) -> DataFrame:
    """Every path from a root to a leaf: tree_id, leaf_id, rank and turns, an ordered array of (role, text).

    ``messages`` has tree_id, message_id (unique in its tree), parent_id, role, text and score. Branches of
    a tree are ranked by the mean score of their messages, ties to the smaller leaf_id; ``best`` keeps
    that many of each tree, None all. A parent that is not there makes its answer a root. Messages that
    answer each other in a ring are roots too. Null roles and texts count as empty, null scores as 0.
    """
    chains = materialize(_chains(messages), "chat-placed")
    heads = chains.filter("message_id = head").select("tree_id", "head", F.col("parent").alias("above"))
    up = heads.join(chains.select("tree_id", F.col("message_id").alias("above"), F.col("head").alias("upper")), ["tree_id", "above"], "left").select("tree_id", "head", "upper")
    up = materialize(up, "chat-tree")
    leaves = up.join(up.select("tree_id", F.col("upper").alias("head")), ["tree_id", "head"], "left_anti")
    walk = leaves.select("tree_id", F.col("head").alias("leaf"), "head", "upper", F.lit(0).alias("level"))
    steps, level = [walk], 0
    while not (walk := walk.filter("upper IS NOT NULL")).isEmpty():
        level += 1
        above = up.select("tree_id", F.col("head").alias("upper"), F.col("upper").alias("next"))
        walk = materialize(walk.join(above, ["tree_id", "upper"]).select(
            "tree_id", "leaf", F.col("upper").alias("head"), F.col("next").alias("upper"), F.lit(level).alias("level")), "chat-walk")
        steps.append(walk)
    paths = steps[0]
    for s in steps[1:]:
        paths = paths.unionByName(s)
    placed = messages.join(chains.select("tree_id", "message_id", "head", "step"), ["tree_id", "message_id"])
    turn = F.struct((-F.col("level")).alias("level"), "step", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    found = (paths.join(placed, ["tree_id", "head"]).groupBy("tree_id", "leaf")
             .agg(F.sort_array(F.collect_list(turn)).alias("turns"), F.avg(F.coalesce("score", F.lit(0.0))).alias("score"))
             .withColumn("leaf_id", F.element_at("turns", -1)["message_id"]))
    order = Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id")
    ranked = found.withColumn("rank", F.row_number().over(order))
    ranked = ranked if best is None else ranked.filter(F.col("rank") <= best)
    return ranked.select("tree_id", "leaf_id", "rank", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def format_conversations(paths: DataFrame) -> DataFrame:
    """Add ``formatted`` and ``loss_spans`` (start and end of each assistant text) to reply paths."""
    @F.pandas_udf("formatted string, loss_spans array<struct<start:long,end:long>>")
    def write(turns: pd.Series) -> pd.DataFrame:
        done = [format_turns([(t["role"], t["text"]) for t in ts]) for ts in turns]
        return pd.DataFrame({"formatted": [f for f, _ in done],
                             "loss_spans": [[{"start": a, "end": b} for a, b in s] for _, s in done]})

    return paths.withColumn("_f", write("turns")).select("*", "_f.formatted", "_f.loss_spans").drop("_f")


def turn_log_messages(turns: DataFrame) -> DataFrame:
    """Turns of linear chats (conv_id, turn, role, text) as messages, each answering the one before.

    Rows of one turn follow in the order of role and text, so repeated rows stay.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return turns.withColumn("message_id", number).select(
        F.col("conv_id").alias("tree_id"), "message_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format linear chats and describe what reads back from the result: turns and loss mask as digests."""
    @F.pandas_udf("n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def read(formatted: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, masked in zip(formatted, spans):
            back = parse_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in masked)
            said = "".join(f"{role}\n{body}\n" for role, body in back)
            rows.append((len(back), hashlib.sha256(said.encode()).hexdigest(), len(loss),
                         hashlib.sha256(loss.encode()).hexdigest(), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    messages = materialize(turn_log_messages(turns), "chat-messages")
    done = format_conversations(reply_paths(messages))
    return done.withColumn("r", read("formatted", "loss_spans")).select(F.col("tree_id").alias("conv_id"), "r.*")
