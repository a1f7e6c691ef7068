"""Training texts from reply trees: every root-to-leaf path is a conversation; the best ones are formatted.

A message names the message it answers. Paths are found from the leaves upwards by self-joins whose
reach doubles each time, so a tree of depth ``d`` takes about ``log2(d)`` of them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txwatch.session import materialize

START, END = "<|im_start|>", "<|im_end|>"
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """``text`` without any ``<|``: a backslash goes before the bar, after any that stand there already."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    """Undoes ``escape``."""
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def format_turns(turns: list[tuple[str, str]]) -> tuple[str, list[list[int]]]:
    """One training text of ``(role, text)`` turns, and its loss mask as ranges of code points."""
    parts, mask, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{_escape_role(role)}\n", escape(text)
        if role == LEARNED_ROLE:
            mask.append([at + len(head), at + len(head) + len(body)])
        parts.append(f"{head}{body}{END}\n")
        at += len(parts[-1])
    return "".join(parts), mask


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    found = []
    for part in formatted.split(START)[1:]:
        role, _, rest = part.partition("\n")
        found.append((_unescape_role(role), unescape(rest[: rest.rindex(END)])))
    return found


def reply_paths(messages: DataFrame) -> DataFrame:
    """All root-to-leaf paths: ``(tree_id, leaf_id, message_id, distance)``, the distance counted from the leaf.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id`` (null, or no message of the tree, at a
    root). Messages that lead into a ring of replies have no root and give no path.
    """
    nodes = materialize(messages.where("message_id is not null").select("tree_id", "message_id", "parent_id"))
    same_tree = F.col("l.tree_id").eqNullSafe(F.col("r.tree_id"))
    up = nodes.alias("l").join(nodes.alias("r"), same_tree & (F.col("l.parent_id") == F.col("r.message_id")), "left")
    up = up.select("l.tree_id", F.col("l.message_id").alias("node"), F.col("r.message_id").alias("above"))
    up = materialize(up)
    roots = up.where("above is null").select("tree_id", "node")
    inner = up.where("above is not null")
    leaves = nodes.alias("l").join(inner.alias("r"), same_tree & (F.col("l.message_id") == F.col("r.above")), "left_anti")
    paths = materialize(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).cast("long").alias("distance")))
    jump, reach, most = inner, 1, nodes.count()
    partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while reach <= most and jump.limit(1).count():
        further = paths.alias("l").join(jump.alias("r"), same_tree & (F.col("l.message_id") == F.col("r.node")))
        further = further.select("l.tree_id", "l.leaf_id", F.col("r.above").alias("message_id"), (F.col("l.distance") + reach).alias("distance"))
        paths = materialize(paths.union(further).coalesce(partitions))  # a union has the partitions of both sides
        twice = jump.alias("l").join(jump.alias("r"), same_tree & (F.col("l.above") == F.col("r.node")))
        jump = materialize(twice.select("l.tree_id", "l.node", "r.above"))
        reach *= 2
    if reach <= most:
        return paths
    rooted = paths.alias("l").join(roots.alias("r"), same_tree & (F.col("l.message_id") == F.col("r.node")), "left_semi").select("tree_id", "leaf_id")
    return paths.alias("l").join(rooted.alias("r"), same_tree & (F.col("l.leaf_id") == F.col("r.leaf_id")), "left_semi")


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of every tree, each formatted as one conversation.

    ``messages`` has ``tree_id``, ``message_id`` (unique within its tree), ``parent_id``, ``role``, ``text`` and
    ``score``; other columns are ignored. A path ranks by the mean score of its messages, null counting as 0,
    ties by the smaller leaf id. Returns ``tree_id``, ``leaf_id``, ``branch`` (from 1), ``formatted`` and ``loss_mask`` (the
    ranges of ``formatted``, in code points, that a model learns to write: the assistant's texts). Control
    strings inside roles and texts are escaped and come back with ``read_turns``. Null roles and texts
    count as empty. An empty table gives an empty result.
    """
    content = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("score", F.lit(0)).alias("score"))
    paths = reply_paths(messages)
    same = F.col("l.tree_id").eqNullSafe(F.col("r.tree_id")) & (F.col("l.message_id") == F.col("r.message_id"))
    scored = paths.alias("l").join(content.select("tree_id", "message_id", "score").alias("r"), same)
    scored = scored.groupBy("l.tree_id", "l.leaf_id").agg(F.avg("r.score").alias("mean"))
    best = scored.withColumn("branch", F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("mean"), "leaf_id"))).where(F.col("branch") <= branches)
    of_best = F.col("l.tree_id").eqNullSafe(F.col("r.tree_id")) & (F.col("l.leaf_id") == F.col("r.leaf_id"))
    chosen = paths.alias("l").join(best.alias("r"), of_best).select("l.tree_id", "l.leaf_id", "l.message_id", "l.distance", "r.branch")
    turns = chosen.alias("l").join(content.alias("r"), same)
    turns = turns.groupBy("l.tree_id", "leaf_id", "branch").agg(F.sort_array(F.collect_list(F.struct((-F.col("distance")).alias("place"), "role", "text"))).alias("turns"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.pop("turns")]
            yield batch.assign(formatted=[text for text, _ in made], loss_mask=[mask for _, mask in made])

    kinds = {name: messages.schema[name].dataType.simpleString() for name in ("tree_id", "message_id")}
    return turns.mapInPandas(write, f"tree_id {kinds['tree_id']}, leaf_id {kinds['message_id']}, branch int, formatted string, loss_mask array<array<long>>")


def turns_as_replies(conversations: DataFrame) -> DataFrame:
    """Conversations without branches as reply trees: each row answers the one before it.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Rows follow each other by ``turn`` (null first), then ``role`` and
    ``text``; repeated rows are turns of their own.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    rows = conversations.select(F.col("conv_id").alias("tree_id"), place.alias("message_id"), "role", "text")
    return rows.withColumn("parent_id", F.col("message_id") - 1).withColumn("score", F.lit(0.0))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations say, read back from their texts: per conversation its number of turns and
    hashes of the turns and of the text under the loss mask."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, mask in zip(batch["tree_id"], batch["formatted"], batch["loss_mask"]):
                turns = read_turns(text)
                learned = "".join(unescape(text[start:end]) for start, end in mask)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append((conv_id, len(turns), _sha256(said), len(learned), _sha256(learned), len(text)))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pd.DataFrame(rows, columns=names)

    kind = formatted.schema["tree_id"].dataType.simpleString()
    return formatted.select("tree_id", "formatted", "loss_mask").mapInPandas(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
