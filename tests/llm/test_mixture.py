"""Mixes of made-up documents, against a plain version that takes documents one by one."""

import random
from collections import defaultdict

import pytest

from cohortkit.llm.mixture import draw, mix_sources


def plain_targets(sizes, weights, share, passes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    full = set()
    while True:
        left = share * sum(sizes.values()) - sum(passes * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        per = left / sum(weight[s] for s in open_) if open_ else 0
        over = {s for s in open_ if weight[s] * per >= passes * sizes[s]}
        if not over:
            return {s: passes * sizes[s] if s in full else weight[s] * per for s in names}
        full |= over


def plain_mix(rows, weights, share, passes):
    """rows: (doc_id, source, size, u, preference)"""
    sizes = defaultdict(int)
    for _, source, size, _, _ in rows:
        sizes[source] += size
    targets, copies = plain_targets(sizes, weights, share, passes), {}
    for source, target in targets.items():
        own = [r for r in rows if r[1] == source]
        whole = int(target // sizes[source]) if sizes[source] else 0
        rest = target - whole * sizes[source]
        copies |= {r[0]: whole for r in own}
        if not rest:
            continue
        p = rest / sizes[source]
        own = sorted((u / (1 - u) / (p / (1 - p) * liked), i, size) for i, _, size, u, liked in own if size)
        while own and own[0][2] <= rest:
            _, i, size = own.pop(0)
            copies[i] += 1
            rest -= size
        if own:
            best = min(own, key=lambda r: abs(r[2] - rest))
            if abs(best[2] - rest) < rest:
                copies[best[1]] += 1
    return targets, copies


@pytest.mark.parametrize("share, passes", [(1.5, 2.0), (0.4, 3.0), (2.5, 2.5)])
def test_mix_equals_plain_version(spark, share, passes):
    rng = random.Random(3)
    texts = [" ".join(["w w"] * int(rng.paretovariate(0.8))) for _ in range(400)]
    rows = [(i, rng.choice(["a", "a", "a", "b", "B", "é", None]), t, rng.choice([None, 0.5, 1.0, 4.0]), "x") for i, t in enumerate(texts)]
    rows += [(1000, "a", None, 1.0, "x"), (1001, "empty", " \t", 1.0, "x"), (1002, "tiny", "one", 1.0, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, liked double, size string")
    drawn = {r.doc_id: r.u for r in docs.select("doc_id", draw(11, "doc_id", "text").alias("u")).collect()}
    targets, copies = plain_mix([(i, s, len((t or "").split(" ")) if (t or "").strip() else 0, drawn[i], liked or 1.0) for i, s, t, liked, _ in rows], (3, 1, 2), share, passes)
    got = mix_sources(docs, share=share, passes=passes, preference="liked").collect()
    assert {r.doc_id: r.copies for r in got} == copies and len(got) == len(rows)
    taken = defaultdict(int)
    for r in got:
        assert r.target == pytest.approx(targets[r.source]) and r.taken == r.size * r.copies and r.copies <= passes + 1
        taken[r.source] += r.taken
    longest = {s: max(r.size for r in got if r.source == s) for s in targets}
    assert all(abs(taken[s] - t) <= longest[s] / 2 + 1 for s, t in targets.items())


def test_preferred_documents_come_more_often(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'s' AS source", "'one two' AS text", "if(id % 2 = 0, 3.0, 1.0) AS liked")
    taken = mix_sources(docs, share=0.5, preference="liked").where("taken > 0")
    share = {r.odd: r["count"] / 2000 for r in taken.groupBy((taken.doc_id % 2).alias("odd")).count().collect()}
    # Half of all are taken, at odds of three to one.
    assert share[0] / (1 - share[0]) / (share[1] / (1 - share[1])) == pytest.approx(3, rel=0.25)


def test_repeated_rows_and_no_rows(spark):
    rows = [(None, None, "a b")] * 40
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mix_sources(docs).collect()
    assert len(got) == 40 and sum(r.taken for r in got) == 120
    assert mix_sources(docs.where("doc_id = 1")).collect() == []
