"""Chat formatting of reply trees: the best branches of every tree, each as one training text.

Messages point to the message they answer. Self-joins that double their reach each time find
every message's way to its root, so even long threads take few rounds; branches are ranked by
the mean score of their messages.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import ship_package, work_folder
from .stores import stored

# What opens and closes the text of a turn, by role; any other role is named in its turn.
TURNS = {"system": ("<<SYS>>\n", "\n<</SYS>>"), "user": ("[INST] ", " [/INST]"), "assistant": (" ", " </s>")}
START, OTHER, OTHER_END = "<s>", "[ROLE ", "[/ROLE]"
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "[ROLE ", "[/ROLE]"]
_TO_ESCAPE = re.compile("|".join(map(re.escape, ["\\", *CONTROL])))
_ESCAPED = re.compile(r"\\(.)", re.S)
_ROLE = re.compile(r"\[ROLE ((?:\\.|[^\\\]])*)\]", re.S)


def escaped(text: str) -> str:
    """``text`` with a backslash inside every control string, which so loses its meaning."""
    return _TO_ESCAPE.sub(lambda m: "\\\\" if m[0] == "\\" else m[0][0] + "\\" + m[0][1:], text)


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def formatted(turns: list[tuple[str, str]]) -> tuple[str, list[int]]:
    """One text for (role, text) turns, and where the assistant's own words begin and end in it."""
    parts, marks, at = [START], [], len(START)
    for role, text in turns:
        before, after = TURNS.get(role) or (OTHER + escaped(role).replace("]", "\\]") + "]", OTHER_END)
        text = escaped(text)
        if role == "assistant":
            marks += [at + len(before), at + len(before) + len(text)]
        parts += [before, text, after]
        at += len(before) + len(text) + len(after)
    return "".join(parts), marks


def parsed(text: str) -> list[tuple[str, str]]:
    """The turns of a formatted text."""
    turns, at = [], len(START)
    while at < len(text):
        if named := _ROLE.match(text, at):
            role, begin, close = unescaped(named[1]), named.end(), OTHER_END
        else:
            role = next(r for r, (before, _) in TURNS.items() if text.startswith(before, at))
            begin, close = at + len(TURNS[role][0]), TURNS[role][1]
        end = text.index(close, begin)
        turns.append((role, unescaped(text[begin:end])))
        at = end + len(close)
    return turns


def replies(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees with a single branch.

    Every row answers the one before it; rows that repeat a turn follow one another.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select("conv_id", number.alias("message_id"), F.when(number > 1, number - 1).alias("parent_id"),
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
                                F.lit(0.0).alias("score"))


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The messages on the best ``branches`` root-to-leaf paths of every tree.

    ``messages`` has ``conv_id``, ``message_id`` (unique within it), ``parent_id``, ``role``, ``text`` and
    ``score``. A message whose parent is missing starts a tree of its own. The result adds
    ``leaf_id``, which names the path, and ``depth``; ties go to the smaller leaf id.
    """
    here, above = F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")), F.col("m.up") == F.col("p.message_id")
    thin = stored(messages.select("conv_id", "message_id", F.col("parent_id").alias("up"), F.coalesce("score", F.lit(0.0)).alias("total"),
                                  F.lit(1).cast("long").alias("depth")), "replies")
    ids = thin.select("conv_id", "message_id")
    known = thin.alias("m").join(ids.alias("p"), here & above, "left").select(
        "m.conv_id", "m.message_id", F.col("p.message_id").alias("up"), "m.total", "m.depth")
    first = stored(known, "replies")
    # Only messages that have not reached their root go on to the next round.
    rooted, open_, jumps = first.where("up is null"), first.where("up is not null"), []
    while not open_.isEmpty():
        jumps.append(open_)
        reached = stored(open_.alias("m").join(rooted.unionByName(open_).alias("p"), here & above).select(
            "m.conv_id", "m.message_id", "p.up", (F.col("m.total") + F.col("p.total")).alias("total"),
            (F.col("m.depth") + F.col("p.depth")).alias("depth")), "replies")
        rooted, open_ = rooted.unionByName(reached.where("up is null")), reached.where("up is not null")
    parents = first.select("conv_id", F.col("up").alias("message_id")).where("message_id is not null").distinct()
    same = F.col("m.conv_id").eqNullSafe(F.col("p.conv_id")) & (F.col("m.message_id") == F.col("p.message_id"))
    leaves = rooted.alias("m").join(parents.alias("p"), same, "left_anti")
    best = Window.partitionBy("conv_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id")
    path = stored(leaves.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= branches).select(
        "conv_id", F.col("message_id").alias("leaf_id"), "message_id"), "paths")
    for jump in jumps:  # each time, the path reaches twice as far up
        more = path.alias("m").join(jump.alias("p"), same).select("m.conv_id", "m.leaf_id", F.col("p.up").alias("message_id"))
        path = stored(path.unionByName(more), "paths")
    depth = rooted.select("conv_id", "message_id", "depth")
    path = path.alias("m").join(depth.alias("p"), same).select("m.*", "p.depth")
    return path.alias("m").join(messages.alias("p"), same).select("m.*", "p.role", "p.text")


def write_chats(messages: DataFrame, path: str, branches: int = 1) -> None:
    """Format every chosen path and write ``conv_id``, ``leaf_id``, ``text`` and ``loss_marks`` to the new folder ``path``.

    ``loss_marks`` holds the begin and end of each assistant text, in code points.
    """
    ship_package(messages.sparkSession)
    turns = F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns")

    def write(batches):
        for batch in batches:
            texts, marks = [], []
            for own in batch.column("turns").to_pylist():
                text, mark = formatted([(t["role"] or "", t["text"] or "") for t in own])
                texts.append(text)
                marks.append(mark)
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(marks, pa.list_(pa.int64()))],
                                  ["conv_id", "leaf_id", "text", "loss_marks"])

    (chosen_paths(messages, branches).groupBy("conv_id", "leaf_id").agg(turns)
     .mapInArrow(write, "conv_id long, leaf_id long, text string, loss_marks array<long>").write.parquet(path))


def read_chats(chats: DataFrame) -> DataFrame:
    """What a formatted table holds: turns and loss text of every conversation, as counts and digests."""
    ship_package(chats.sparkSession)

    def read(batches):
        for batch in batches:
            out = []
            for conv_id, text, marks in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "text", "loss_marks"))):
                turns = parsed(text)
                loss = "".join(unescaped(text[a:b]) for a, b in zip(marks[::2], marks[1::2]))
                digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
                out.append((conv_id, len(turns), digest, len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text)))
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(list(zip(*out)) or [()] * 6, types)], names)

    return chats.select("conv_id", "text", "loss_marks").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def formatted_chats(conversations: DataFrame) -> DataFrame:
    """Format plain conversations, write them, and describe what is read back from the written table."""
    path = work_folder(conversations.sparkSession, "chats")
    write_chats(replies(conversations), path)
    return read_chats(conversations.sparkSession.read.parquet(path))
