"""Rebuild conversations from messages that quote each other.

Replies carry what they answer as lines that begin with ">", once for each level
of quoting. Each quoted passage is hashed, without case, spacing and line breaks,
and joined with the latest earlier message that says it in its own words. Where
no message says the whole passage, its pairs of neighbouring sentences are looked
up, and its single sentences if these aren't known either. The message that most
of a reply's nearest quotes come from is its parent; if none of these is known,
the next level decides. Following parents up to a message without one gives the
conversation and the place in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch

QUOTE = re.compile(r"^((?:[ \t]*>)+) ?")


def passages(text: str) -> list[tuple[int, str]]:
    """(level, text) of the parts of a message: 0 for its own words, 1 for what it quotes, 2 for quotes in that."""
    out: list[tuple[int, str]] = []
    for line in text.splitlines():
        mark = QUOTE.match(line)
        level, rest = (mark[1].count(">"), line[mark.end() :]) if mark else (0, line)
        if out and out[-1][0] == level:
            out[-1] = (level, f"{out[-1][1]}\n{rest}")
        else:
            out.append((level, rest))
    return out


def sentences(passage: str) -> list[str]:
    """Sentences in lower case with single spaces, so that other line breaks don't matter."""
    return [s for s in re.split(r"(?<=[.!?]) ", " ".join(passage.lower().split())) if s]


def runs(passage: list[str]) -> list[tuple[int, str, int]]:
    """(rank, text, sentences) of what a passage can be found by: 0 for the whole, 1 for two neighbouring sentences, 2 for one."""
    whole = [(0, " ".join(passage), len(passage))] if passage else []
    pairs = [(1, f"{a} {b}", 1) for a, b in zip(passage, passage[1:])] if len(passage) > 2 else []
    return whole + pairs + ([(2, s, 1) for s in passage] if len(passage) > 1 else [])


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for frame in frames:
        own, said = [], []
        for text in frame.text.fillna(""):
            parts = passages(text)
            own.append("\n".join(p for level, p in parts if level == 0).strip())
            cut = [(level, sentences(p)) for level, p in parts]
            items = {(level, k, *run) for k, (level, p) in enumerate(cut) if level for run in runs(p)}
            mine = [p for level, p in cut if level == 0]
            items |= {(0, 0, 0, s, 0) for p in [*mine, sum(mine, [])] for _, s, _ in runs(p)}
            said.append(list(items))
        frame = frame.drop(columns="text").assign(text=own)
        frame["said"] = [[dict(zip(("level", "part", "rank", "run", "size"), i)) for i in x] for x in said]
        yield frame


def _latest_sayers(said: DataFrame, scratch: Scratch) -> DataFrame:
    """Every quote of said with the latest earlier message that says the same (original), if there is one.

    A phrase that very many messages say or quote is spread over many tasks: rows
    are dealt out in order of phrase and time, each part finds the latest sayer
    among its own rows, and what earlier parts end with is handed on.
    """
    order = ["channel", "hash", "sent", "message_id", "own"]
    # A message's quotes come before its own words, so it can't be its own parent.
    rows = said.withColumn("own", F.col("level") == 0).repartitionByRange(*order)
    rows = scratch.write(rows.withColumn("slice", F.spark_partition_id()), "phrases")
    m = F.struct("sent", "message_id")
    before = Window.partitionBy("slice", "channel", "hash").orderBy("sent", "message_id", "own").rowsBetween(Window.unboundedPreceding, 0)
    within = rows.withColumn("here", F.max(F.when(F.col("own"), m)).over(before)).where("NOT own")
    earlier = Window.partitionBy("channel", "hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy("channel", "hash", "slice").agg(F.max(F.when(F.col("own"), m)).alias("last"))
    # A slice can go on with one phrase only, so there is one row for each slice at most.
    ends = ends.withColumn("handed", F.max("last").over(earlier)).where("handed IS NOT NULL").drop("last")
    found = within.join(F.broadcast(ends), ["channel", "hash", "slice"], "left").withColumn("original", F.coalesce("here", "handed"))
    return found.where("original IS NOT NULL").select(m.alias("m"), "level", "part", "rank", "size", "original")


def conversations(messages: DataFrame) -> DataFrame:
    """Conversation, parent, place and own words of every message (channel, sent, message_id, text).

    Messages are linked within a channel, to earlier ones only: by sent, then
    message_id, which has to be unique. Returns message_id, conversation_id (its
    first message), parent_id, depth (replies since then) and text without
    quotes. Messages that quote nothing known begin a conversation. A null text
    counts as empty, a null channel as one of its own. Rows without sent or
    message_id are neither parents nor replies. Other columns are ignored.
    """
    scratch = Scratch(messages.sparkSession, "quotes")
    rows = messages.select(F.col("channel").cast("string").alias("channel"), F.col("sent").cast("long").alias("sent"), F.col("message_id").cast("long").alias("message_id"), "text")
    rows = rows.fillna("", ["channel"])
    kinds = "channel string, sent long, message_id long, text string, said array<struct<level:int,part:int,rank:int,run:string,size:int>>"
    # Pandas has no whole numbers with nulls, so ids go through it as text.
    as_text = rows.select("channel", F.col("sent").cast("string").alias("sent"), F.col("message_id").cast("string").alias("message_id"), "text")
    parsed = as_text.mapInPandas(_parse, kinds.replace("long", "string"))
    hashed = F.transform("said", lambda s: s.withField("hash", F.xxhash64(s["run"])).dropFields("run")).alias("said")
    parsed = scratch.write(parsed.select("channel", F.col("sent").cast("long").alias("sent"), F.col("message_id").cast("long").alias("message_id"), "text", hashed), "messages")
    said = parsed.where("sent IS NOT NULL AND message_id IS NOT NULL").select("channel", "sent", "message_id", F.inline("said"))
    quotes = _latest_sayers(said, scratch)
    quotes = quotes.withColumn("least", F.min("rank").over(Window.partitionBy("m", "level", "part"))).where("rank = least")
    votes = quotes.groupBy("m", "level", "original").agg(F.sum("size").alias("votes"))
    parent = votes.groupBy("m").agg(F.max(F.struct(-F.col("level"), "votes", "original")).alias("best"))
    parent = parent.select("m.message_id", F.col("best.original.message_id").alias("up"))
    links = scratch.write(parent.select("message_id", "up", F.lit(1).alias("depth")), "parents")
    parents = links.select("message_id", F.col("up").alias("parent_id"))
    while True:
        further = links.select(F.col("message_id").alias("up"), F.col("up").alias("top"), F.col("depth").alias("more"))
        joined = scratch.write(links.join(further, "up", "left"), "parents")
        if joined.where("top IS NOT NULL").isEmpty():
            break
        links = joined.select("message_id", F.coalesce("top", "up").alias("up"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
    out = parsed.select("message_id", "text").join(parents, "message_id", "left").join(links, "message_id", "left")
    return out.select("message_id", F.coalesce("up", "message_id").alias("conversation_id"), "parent_id", F.coalesce("depth", F.lit(0)).alias("depth"), "text")
