"""What conversations have in common: a tree of their openings.

Each distinct sequence of first turns is a node. Where many conversations start
alike, a cached opening saves encoding it again; the tree tells how much each
opening saves with all that follows it.

1. A turn's running totals of two hashes of (place, role, text) name the opening
   that ends with it, so a conversation of any length needs no list of its turns.
2. Nodes are numbered so that children of one parent follow each other. A parent
   then knows its first and last child, and nothing has to gather a node's
   children.
3. Euler tour: each node has an arc that enters and one that leaves it, linked in
   the order of a walk around the tree.
4. List ranking finds how much of the walk, of its leaves and of its savings is
   left from each arc on. Tasks first follow the links within blocks of arcs;
   what enters a block from another one is ranked by pointer jumping. A subtree
   has what is left on entering it, less what is left on leaving it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.tables import Scratch
from cohortkit.operators.running import row_numbers, running_totals, sorted_parts

BLOCK = 1 << 14  # arcs that one task follows at a time
FAMILY = 1 << 12  # children that look up their parent together
ENDS = 1 << 12  # conversations in one piece of a digest's text
SUMS = ["steps", "leaves", "saved"]


def _name(depth: Column, *sums: Column) -> Column:
    return F.md5(F.concat_ws(",", depth, *sums).cast("binary"))


def openings(turns: DataFrame, scratch: Scratch) -> DataFrame:
    """conv_id, depth, node, parent and chars for every row of turns (conv_id, turn, role, text)."""
    nothing = F.lit("")
    turns = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", nothing).alias("role"), F.coalesce("text", nothing).alias("text"))
    rows = turns.select(
        "conv_id",
        "turn",
        F.substring("role", 1, 50).alias("role"),
        F.substring("text", 1, 50).alias("text"),
        F.length("text").cast("long").alias("chars"),
        F.xxhash64(F.lit(1), "role", "text").alias("h1"),
        F.xxhash64(F.lit(2), "role", "text").alias("h2"),
    )
    order = ["turn", "role", "text", "h1", "h2"]
    rows = row_numbers(rows, ["conv_id"], order, "depth").select(
        "conv_id", "depth", "chars", *[F.xxhash64("depth", h).cast("decimal(20,0)").alias(h) for h in ("h1", "h2")]
    )
    parts = sorted_parts(rows, ["conv_id", "depth"])
    rows = running_totals(parts, ["conv_id"], ["depth"], {"s1": F.col("h1"), "s2": F.col("h2")})
    before = _name(F.col("depth") - 1, F.col("s1") - F.col("h1"), F.col("s2") - F.col("h2"))
    return scratch.write(rows.select("conv_id", "depth", "chars", _name(F.col("depth"), F.col("s1"), F.col("s2")).alias("node"), before.alias("parent")), "openings")


def _follow(table: pa.Table) -> pa.Table:
    """For each arc of a block: the first arc outside that its links lead to, and the sums of all arcs before that."""
    at = table.column("arc").to_numpy()
    to = table.column("to").to_numpy(zero_copy_only=False).astype(np.int64)  # -1 ends the walk
    sums = np.stack([table.column(c).to_numpy() for c in SUMS])
    order = np.argsort(at)
    place = np.minimum(np.searchsorted(at[order], to), len(at) - 1)
    place = order[place]
    inside = at[place] == to
    while inside.any():  # twice as far each time
        here, there = np.flatnonzero(inside), place[inside]
        new = sums[:, here] + sums[:, there]
        further, still = to[there], inside[there]
        onward = place[there]
        sums[:, here], to[here], inside[here], place[here] = new, further, still, onward
    return pa.table({"arc": at, "to": to, **dict(zip(SUMS, sums))})


LINKS = "arc long, to long, " + ", ".join(f"{c} long" for c in SUMS)


def rank_list(links: DataFrame, scratch: Scratch) -> DataFrame:
    """arc and what is left of each of SUMS from it to the end of the list, itself included.

    links: arc, to (the next arc, -1 after the last) and SUMS of each arc alone.
    """
    links = links.groupBy(F.expr(f"arc DIV {BLOCK}")).applyInArrow(_follow, LINKS)
    links = scratch.write(links, "followed")
    entries = links.where("to >= 0").select(F.col("to").alias("arc")).distinct()
    jumps = scratch.rewrite(links.join(entries, "arc", "left_semi"), "jumps")
    while not jumps.where("to >= 0").isEmpty():
        then = jumps.select(F.col("arc").alias("to"), F.col("to").alias("then"), *[F.col(c).alias(f"then_{c}") for c in SUMS])
        further = jumps.join(then, "to", "left")
        further = further.select("arc", F.coalesce("then", "to").alias("to"), *[(F.col(c) + F.coalesce(f"then_{c}", F.lit(0))).alias(c) for c in SUMS])
        jumps = scratch.rewrite(further, "jumps")
    rest = jumps.select(F.col("arc").alias("to"), *[F.col(c).alias(f"then_{c}") for c in SUMS])
    # Many arcs of a block leave it by one link, so they are at most BLOCK for one entry.
    return links.join(rest, "to", "left").select("arc", *[(F.col(c) + F.coalesce(f"then_{c}", F.lit(0))).alias(c) for c in SUMS])


def _nodes(rows: DataFrame, ids: DataFrame, scratch: Scratch) -> DataFrame:
    """One row for each node, numbered from 0 for the root, children of one parent in a row by conv_id."""
    one = ids.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = one.select(F.lit(0).cast("long").alias("number"), _name(*[F.lit("0")] * 3).alias("node"), F.lit(None).cast("string").alias("parent"), "conv_id", F.lit(0).cast("long").alias("depth"), "n_convs", F.lit(0).cast("long").alias("chars"))
    found = rows.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"))
    found = row_numbers(found, [], ["parent", "conv_id"])
    return scratch.write(root.unionByName(found), "nodes")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The tree of openings of turns (conv_id, turn, role, text), and where conversations end in it.

    The first table has a row for each node: number, conv_id (the smallest of its
    members, the conversations that start so), depth in turns, parent_conv_id,
    n_convs (members), n_children, n_leaves (nodes without children in its
    subtree, itself included), saved_tokens (over the subtree, each node's members
    but one times the characters of its last turn) and place, its rank on a walk
    around the tree: conversations in that order share the most with their
    neighbours. The second has number and conv_id of the node that each
    conversation ends in.

    Turns are ordered by turn, null first, then by role and text. Null roles and
    texts count as empty. A null conv_id is a conversation of its own. Repeated
    rows are turns of their own. conversations (conv_id) also names those without
    turns; these end in the root. Without any conversation both tables are empty.
    Other columns are ignored.
    """
    scratch = Scratch(turns.sparkSession, "prefix_tree")
    rows = openings(turns, scratch)
    # A conversation's longest opening is that with its last turn.
    longest = rows.groupBy("conv_id").agg(F.max(F.struct("depth", "node")).alias("last")).select("conv_id", "last.node")
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        longest = longest.unionByName(ids.exceptAll(longest.select("conv_id")).withColumn("node", _name(*[F.lit("0")] * 3)))
    longest = scratch.write(longest, "longest")
    nodes = _nodes(rows, longest, scratch)
    families = nodes.where("number > 0").groupBy("parent").agg(F.min("number").alias("first"), F.count("*").alias("n_children"))
    nodes = nodes.join(families.withColumnRenamed("parent", "node"), "node", "left").fillna(0, ["n_children"])
    nodes = scratch.write(nodes, "families")

    enter, leave = F.col("number") * 2, F.col("number") * 2 + 1
    last = nodes.where("n_children > 0").select((F.col("first") + F.col("n_children") - 1).alias("number"), leave.alias("up"))
    following = F.when(F.col("number") == 0, -1).otherwise(F.coalesce("up", enter + 2))
    leaf = F.col("n_children") == 0
    zero = F.lit(0).cast("long")
    arcs = nodes.join(last, "number", "left").select(
        F.inline(
            F.array(
                F.struct(enter.alias("arc"), F.when(leaf, leave).otherwise(F.col("first") * 2).alias("to"), F.lit(1).cast("long").alias("steps"), leaf.cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")),
                F.struct(leave.alias("arc"), following.cast("long").alias("to"), F.lit(1).cast("long").alias("steps"), zero.alias("leaves"), zero.alias("saved")),
            )
        )
    )
    ranked = rank_list(arcs, scratch)
    # Of both arcs of a node: what is left on entering less what is left on leaving.
    sign = F.when(F.col("arc") % 2 == 0, 1).otherwise(-1)
    sums = ranked.groupBy(F.expr("arc DIV 2").alias("number")).agg(
        F.sum(F.col("leaves") * sign).alias("n_leaves"), F.sum(F.col("saved") * sign).alias("saved_tokens"), F.max("steps").alias("left")
    )
    total = F.lit(2 * nodes.count())

    # A parent of many children is repeated for each FAMILY of them, so they don't meet in one task.
    parents = nodes.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.explode(F.expr(f"sequence(first DIV {FAMILY}, (first + n_children - 1) DIV {FAMILY})")).alias("family")
    )
    out = nodes.withColumn("family", F.expr(f"number DIV {FAMILY}")).join(parents, ["parent", "family"], "left").join(sums, "number")
    out = out.select("number", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", (total - F.col("left")).alias("place"))
    return out, longest.join(nodes.select("node", "number"), "node").select("number", "conv_id")


def id_digests(ends: DataFrame) -> DataFrame:
    """number and ids_sha256 for ends (number, conv_id): of each number's distinct ids, ascending and comma-joined.

    Ids are joined in pieces of bounded size. A digest has to read its pieces in
    order, so one task does that, piece by piece.
    """
    piece = F.expr(f"floor(conv_id / {ENDS})").alias("piece")
    pieces = ends.where("conv_id IS NOT NULL").groupBy("number", piece).agg(F.array_join(F.transform(F.array_sort(F.collect_set("conv_id")), lambda x: x.cast("string")), ",").alias("ids"))

    def digest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, so_far = None, None
        for frame in frames:
            done = []
            for now, ids in zip(frame.number, frame.ids):
                if now == number:
                    so_far.update(b"," + ids.encode())
                    continue
                if number is not None:
                    done.append((number, so_far.hexdigest()))
                number, so_far = now, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=["number", "ids_sha256"])
        if number is not None:
            yield pd.DataFrame([(number, so_far.hexdigest())], columns=["number", "ids_sha256"])

    return pieces.repartition("number").sortWithinPartitions("number", "piece").mapInPandas(digest, "number long, ids_sha256 string")
