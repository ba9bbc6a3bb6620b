"""Trees of openings on made-up chats, against one built from nested loops."""

import hashlib
import random
from collections import defaultdict

import pytest

from cohortkit.llm import prefix_tree


def plain_tree(chats):
    """chats: conv_id -> list of (role, text). Rows as prefix_tree returns them, and who ends where."""
    members, ends = defaultdict(set), defaultdict(set)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].add(c)
        ends[tuple(turns)].add(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)

    def below(node):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        parts = [below(child) for child in children[node]]
        return sum(p[0] for p in parts) or 1, own + sum(p[1] for p in parts)

    rows = {}
    for node, own in members.items():
        parent = min(members[node[:-1]]) if node else None
        rows[min(own), len(node)] = (parent, len(own), len(children[node]), *below(node))
    return rows, {(min(members[n]), len(n)): who for n, who in ends.items()}


def rows_of(found, ends):
    at = {r.number: (r.conv_id, r.depth) for r in found}
    who = defaultdict(set)
    for r in ends.collect():
        who[at[r.number]].add(r.conv_id)
    rows = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in found}
    assert len(rows) == len(found)
    return rows, who


@pytest.mark.parametrize("block, family", [(1 << 14, 1 << 12), (8, 4)])
def test_tree_equals_nested_loops(spark, monkeypatch, block, family):
    monkeypatch.setattr(prefix_tree, "BLOCK", block)
    monkeypatch.setattr(prefix_tree, "FAMILY", family)
    rng = random.Random(4)
    chats = {c: [(rng.choice("ua"), rng.choice(["", "hi", "é" * 3])) for _ in range(rng.randint(0, 5))] for c in range(120)}
    chats[500] = [("u", f"{i}") for i in range(60)]  # a long one
    rows = [(c, t, *turn, "x") for c, turns in chats.items() for t, turn in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string")
    nodes, ends = prefix_tree.prefix_tree(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"))
    found = nodes.collect()
    want, want_ends = plain_tree(chats)
    got, got_ends = rows_of(found, ends)
    assert got == want and got_ends == want_ends
    # On the walk a subtree stands together, so every parent comes before its children.
    place = {(r.conv_id, r.depth): r.place for r in found}
    assert sorted(place, key=place.get)[0] == (0, 0)
    assert all(place[r.parent_conv_id, r.depth - 1] < r.place for r in found if r.depth)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(1, None, None, "b"), (1, 0, "u", None), (1, 0, "u", None), (2, -1, "", "b"), (None, 1, "", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes, _ = prefix_tree.prefix_tree(turns)
    got = sorted((r.depth, r.conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens) for r in nodes.collect())
    assert got == [(0, 1, 3, 1, 1, 2), (1, 1, 3, 1, 1, 2), (2, 1, 1, 1, 1, 0), (3, 1, 1, 0, 1, 0)]
    nodes, ends = prefix_tree.prefix_tree(turns.where("conv_id = 9"))
    assert nodes.collect() == [] and ends.collect() == []


def test_digests_of_many_ids(spark):
    rows = [(0, i * 7) for i in range(3000)] + [(0, 7), (1, 5), (2, None)]
    got = prefix_tree.id_digests(spark.createDataFrame(rows, "number long, conv_id long")).collect()
    want = {0: ",".join(str(i * 7) for i in range(3000)), 1: "5"}
    assert {r.number: r.ids_sha256 for r in got} == {n: hashlib.sha256(t.encode()).hexdigest() for n, t in want.items()}
