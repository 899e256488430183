"""Format reply trees as training conversations.

Messages form trees: each names the message it answers. A path from a root to
a leaf is one possible conversation. Paths are found by self-joins that double
their reach each round (so a chain of n messages takes log n rounds), ranked
by the scores of their messages, and the best ones of each tree are written
with a template that marks turns and keeps a loss mask over assistant text.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tramlytics.sources.store import checkpoint_folder

OPEN, MIDDLE, CLOSE = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat templates use to steer a model, without their first character.
_CONTROL = re.compile(
    r"([<\[])(\\*)(\|im_start\|>|\|im_sep\|>|\|im_end\|>|\|endoftext\|>|s>|/s>|<SYS>>|</SYS>>|INST\]|/INST\])"
)


def escape(text: str) -> str:
    """Put one more backslash inside every control string, so that none is left."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Take one backslash out of every control string: the inverse of ``escape``."""
    return _CONTROL.sub(lambda m: m[1] + m[2][1:] + m[3], text)


def render(turns) -> tuple[str, list[int]]:
    """One conversation as text, and start and end (code points) of each assistant text in it."""
    parts, at, spans = [], 0, []
    for turn in turns:
        role, text = turn["role"] or "", escape(turn["text"] or "")
        head = OPEN + escape(role) + MIDDLE
        if role == "assistant":
            spans += [at + len(head), at + len(head) + len(text)]
        parts += [head, text, CLOSE]
        at += len(head) + len(text) + len(CLOSE)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn, read back from a formatted conversation."""
    turns = [x.removeprefix(OPEN).split(MIDDLE) for x in formatted.split(CLOSE)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def branch_paths(messages: DataFrame, best: int = 1) -> DataFrame:
    """Messages of the best root-to-leaf paths of each tree.

    ``messages`` has tree_id, message_id (unique, not null), parent_id and
    score. A message whose parent is null or missing is a root; messages in a
    reply cycle belong to no path. A path scores the mean of its messages
    (null: 0); ties go to the longer path, then to the smaller leaf id.
    Returns leaf_id, rank (from 1), depth (root 0) and message_id.
    """
    checkpoint_folder(messages.sparkSession)
    ids = messages.select(F.col("message_id").alias("parent_id"))
    known = messages.join(ids, "parent_id", "left_semi").select("message_id", "parent_id")
    reach = (
        messages.select("tree_id", "message_id", F.coalesce("score", F.lit(0.0)).cast("double").alias("total"))
        .join(known, "message_id", "left")
        .select("tree_id", "message_id", F.col("parent_id").alias("up"), "total", F.lit(1).cast("bigint").alias("steps"))
        .checkpoint()
    )
    size, jumps = reach.count(), []
    while reach.where("up is not null").limit(1).count() and 2 ** len(jumps) <= size:
        jumps.append(reach.where("up is not null").select("message_id", "up"))
        above = reach.select(
            F.col("message_id").alias("up"), F.col("up").alias("_up"), F.col("total").alias("_total"), F.col("steps").alias("_steps")
        )
        onward = reach.where("up is not null").join(above, "up").select(
            "tree_id", "message_id", F.col("_up").alias("up"),
            (F.col("total") + F.col("_total")).alias("total"), (F.col("steps") + F.col("_steps")).alias("steps"),
        )
        reach = onward.union(reach.where("up is null")).checkpoint()
    parents = known.select(F.col("parent_id").alias("message_id")).distinct()
    order = Window.partitionBy("tree_id").orderBy(F.desc(F.col("total") / F.col("steps")), F.desc("steps"), "message_id")
    path = (
        reach.where("up is null")
        .join(parents, "message_id", "left_anti")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select(F.col("message_id").alias("leaf_id"), "rank", (F.col("steps") - 1).alias("depth"), "message_id")
    )
    for power in reversed(range(len(jumps))):  # every distance is one sum of powers of two
        step = jumps[power].join(path, "message_id").select(
            "leaf_id", "rank", (F.col("depth") - 2**power).alias("depth"), F.col("up").alias("message_id")
        )
        path = path.union(step).checkpoint()
    return path


def format_trees(messages: DataFrame, best: int = 1) -> DataFrame:
    """The best paths of each reply tree, one formatted conversation a row.

    ``messages`` also has role and text (null counts as empty; other columns
    are ignored). Returns tree_id, rank, formatted and loss_spans: starts and
    ends, in code points, of the assistant texts a model should learn from.
    One conversation is one row, so it must fit in a task's memory.
    """
    texts = messages.select("tree_id", "message_id", "role", "text")
    turns = (
        branch_paths(messages, best)
        .join(texts, "message_id")
        .groupBy("tree_id", "leaf_id", "rank")
        .agg(F.sort_array(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))
    )

    @F.pandas_udf("formatted string, loss_spans array<bigint>")
    def template(conversation: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([render(x) for x in conversation], columns=["formatted", "loss_spans"])

    return turns.select("tree_id", "rank", template("turns").alias("x")).select("tree_id", "rank", "x.*")


def read_back(formatted: Column, loss_spans: Column) -> Column:
    """Digests of what a formatted conversation and its loss mask hold, parsed from the text."""

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, marks in zip(texts, spans):
            turns = parse(text)
            loss = "".join(unescape(text[a:b]) for a, b in zip(marks[::2], marks[1::2]))
            whole = "".join(f"{role}\n{said}\n" for role, said in turns)
            rows.append((len(turns), _sha(whole), len(loss), _sha(loss), len(text)))
        return pd.DataFrame(rows, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return digest(formatted, loss_spans)


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()


def reply_chains(conversations: DataFrame) -> DataFrame:
    """Plain conversations (conv_id, turn, role, text) as reply trees with one branch.

    Rows go by turn (null first), then role and text; each answers the one
    before it. Repeated rows stay separate turns.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = conversations.select("conv_id", "turn", "role", "text").withColumn("_n", F.row_number().over(order))
    at = lambda n: F.concat_ws(":", F.col("conv_id").cast("string"), n.cast("string"))
    return rows.select(
        F.col("conv_id").alias("tree_id"),
        at(F.col("_n")).alias("message_id"),
        F.when(F.col("_n") > 1, at(F.col("_n") - 1)).alias("parent_id"),
        F.lit(0.0).alias("score"),
        "role",
        "text",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Format every conversation and report what can be read back from the result."""
    done = format_trees(reply_chains(conversations))
    return done.select(F.col("tree_id").alias("conv_id"), read_back(F.col("formatted"), F.col("loss_spans")).alias("x")).select(
        "conv_id", "x.*"
    )

