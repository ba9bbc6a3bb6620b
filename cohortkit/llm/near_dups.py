"""Near-duplicate documents by SuperMinHash, banding and exact confirmation.

Two documents are linked when their sets of five-word shingles overlap by 75 %
or more of their union. Every linked document gets the smallest doc_id that it
can reach over links.

1. Documents with equal sets form one class, so exact copies cost one row.
2. SuperMinHash signs each class. For every shingle the slots get a permutation
   of the ranks 0, 1, 2, ... plus a fraction, and each slot keeps its least
   value. Once every slot holds a value of the current rank, later ranks can't
   lower any, so a text with many shingles stops after a rank or two. The
   permutation is affine modulo a prime: any two slots get two different ranks,
   each pair equally likely, which is what lowers the variance.
3. Classes that agree on all slots of a band share a bucket. In each bucket the
   members are held against one pivot only. Components of the confirmed links
   are contracted, and what is still apart is held against the whole bucket.
   A huge group of near copies so costs a few comparisons for each member.
4. Links are confirmed on the whole shingle sets. Members of a large bucket that
   are still apart are packed into blocks, and a task compares two blocks at once:
   one matrix product counts the shingles that any two sets share.

Sets are compared as 64-bit hashes. Bands miss a pair at exactly 75 % with a
chance of about 1 in 9,000, and fewer above it. In sets of a few shingles one
shingle wins slots at even distances, so each band takes scattered slots.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.components import Forest, components
from cohortkit.llm.tables import Bitmap, Scratch, read
from cohortkit.llm.words import find_words, mix, shingles, signed, slices

SHINGLE = 5
PERCENT = 75
SLOTS = 509  # a prime, so that every step of a permutation reaches all slots
BANDS, ROWS = 24, 4
PLACES = np.random.default_rng(1).permutation(SLOTS)[: BANDS * ROWS].reshape(BANDS, ROWS)
# Sketches keep four bits of each slot. At a similarity of 75 % they show less
# than 67 % by chance in about 1 of 30,000 cases.
SKETCH_BITS, SKETCH = 4, 32  # SKETCH: 64-bit values
SKETCH_PERCENT = 67
FEW = 8  # sets with fewer shingles vary more than that, so their sketches rule nothing out
FILTER_BITS = 1 << 26  # eight megabytes
PIVOT_ROUNDS = 2
LARGE = 256  # members from which a bucket is compared in blocks of that many
COLUMNS = 1 << 13  # shingles counted at a time
UNSET = np.uint64(2**64 - 1)


def superminhash(elements: np.ndarray, owner: np.ndarray, sets: int, slots: int = SLOTS) -> np.ndarray:
    """A row of slots for each set, from its element hashes; owner: the set of each element.

    Values hold the rank in the top two bytes and random bits below. Rows of empty sets stay UNSET.
    """
    signature = np.full(sets * slots, UNSET, np.uint64)
    step = mix(elements ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(slots - 1) + np.uint64(1)
    slot = mix(elements ^ np.uint64(0x14057B7EF767814F)) % np.uint64(slots)
    for rank in range(slots):
        if not len(elements):
            break
        value = mix(elements + np.uint64(rank * 0x9E3779B97F4A7C15 % 2**64)) >> np.uint64(16)
        np.minimum.at(signature, owner * slots + slot.astype(np.int64), value | np.uint64(rank << 48))
        slot = (slot + step) % np.uint64(slots)
        going = (signature.reshape(sets, slots) == UNSET).any(axis=1)[owner]
        if not going.all():
            elements, owner, step, slot = elements[going], owner[going], step[going], slot[going]
    return signature.reshape(sets, slots)


def bands(signature: np.ndarray) -> np.ndarray:
    """One hash for each set and band; equal where all slots of the band are."""
    out = np.empty((len(signature), BANDS), np.uint64)
    for band in range(BANDS):
        h = np.full(len(signature), band + 1, np.uint64)
        for k in range(ROWS):
            h = mix(h * np.uint64(0x2545F4914F6CDD1D) + signature[:, PLACES[band, k]])
        out[:, band] = h
    return out


def sketch(signature: np.ndarray) -> np.ndarray:
    """Four bits of each slot as SKETCH 64-bit values: first the lowest bit of all slots, then the next."""
    slots = np.zeros((len(signature), 64 * SKETCH // SKETCH_BITS), np.uint8)
    slots[:, : signature.shape[1]] = mix(signature) & np.uint64(15)
    return np.hstack([np.packbits(slots >> k & 1, axis=1).view(np.uint64) for k in range(SKETCH_BITS)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, where each text's begin, and an id of each text's set."""
    found = shingles(find_words(texts), SHINGLE)
    edges = np.searchsorted(found.text, np.arange(len(texts) + 1))
    sets = [np.unique(found.hash[a:b]) for a, b in zip(edges[:-1], edges[1:])]
    bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)
    flat = np.concatenate([*sets, np.zeros(0, np.uint64)])
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(flat), dtype=np.uint64)])
    return flat, bounds, mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))


SKETCHES = [f"s{k}" for k in range(SKETCH)]
SIGNED = "doc_id long, key long, n_shingles long, set_id long, bands array<long>, " + ", ".join(f"{s} long" for s in SKETCHES)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        flat, bounds, ids = shingle_sets(batch.column("text"))
        n, size = batch.num_rows, np.diff(bounds)
        signature = superminhash(flat, np.repeat(np.arange(n), size), n)
        bits = signed(sketch(signature))
        hashes = pa.array(signed(bands(signature)).ravel())
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                batch.column("key"),
                pa.array(size),
                pa.array(signed(ids)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), hashes),
                *(pa.array(np.ascontiguousarray(bits[:, k])) for k in range(SKETCH)),
            ],
            ["doc_id", "key", "n_shingles", "set_id", "bands", *SKETCHES],
        )


def _sets(needed: Bitmap):
    """set_id and shingles, as bytes, of the texts whose set may be needed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            flat, bounds, ids = shingle_sets(batch.column("text"))
            keep = np.flatnonzero(needed.may_have(ids))
            raw = [flat[bounds[k] : bounds[k + 1]].tobytes() for k in keep]
            yield pa.RecordBatch.from_arrays([pa.array(signed(ids[keep])), pa.array(raw, pa.binary())], ["set_id", "shingles"])

    return run


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        same = []
        for x, y in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            if len(x) > len(y):
                x, y = y, x
            at = np.searchsorted(y, x)
            shared = int((y[np.minimum(at, len(y) - 1)] == x).sum())
            same.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(same, pa.bool_()))


def _differ(x: str, y: str) -> Column:
    """On how many slots the sketches of two aliased classes differ."""
    bits = [F.col(f"{x}.{s}").bitwiseXOR(F.col(f"{y}.{s}")) for s in SKETCHES]
    width = SKETCH // SKETCH_BITS
    return reduce(Column.__add__, [F.bit_count(reduce(Column.bitwiseOR, bits[k::width])) for k in range(width)])


def _alike(x: str, y: str) -> Column:
    """Whether sizes and sketches of two aliased classes allow a link. One slot in 16 agrees by chance."""
    n, m = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    close = (F.greatest(n, m) < FEW) | (_differ(x, y) * 1600 <= (100 - SKETCH_PERCENT) * 15 * SLOTS)
    return (F.least(n, m) * 100 >= F.greatest(n, m) * PERCENT) & close


def _grouped(docs: DataFrame) -> DataFrame:
    """doc_id, key (a hash of id and text), n_shingles, component and its smallest doc_id; the last two null for empty sets."""
    scratch = Scratch(docs.sparkSession, "near_dups")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("doc_id", "text").alias("key"))
    rows = scratch.write(docs.mapInArrow(_sign, SIGNED), "signed")
    named = link_sets(docs, rows, scratch)
    set_id = F.when(F.col("n_shingles") > 0, F.col("set_id")).alias("set_id")
    return rows.select("doc_id", "key", "n_shingles", set_id).join(named, "set_id", "left").drop("set_id")


def near_duplicate_components(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of docs (doc_id, text).

    Null and blank texts have an empty set and link with nothing, not even each
    other. A text of one to four words counts as one shingle. Repeated rows each
    return a row. A row without doc_id takes part: it joins documents together,
    but its group is named by the smallest doc_id that isn't null. Other columns
    are ignored.
    """
    rows = _grouped(docs).select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return rows.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest doc_id.

    Texts without words are no duplicates of each other and stay.
    """
    scratch = Scratch(docs.sparkSession, "unique")
    rows = _grouped(docs).where("component IS NOT NULL").groupBy("component", "doc_id", "key").agg(F.count("*").alias("n"))
    rows = scratch.write(rows, "groups")
    first = rows.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("first"))
    rows = rows.join(first.select("component", "first.key", F.lit(True).alias("stays")), ["component", "key"], "left")
    # Most texts are alone in their group, so only the others are looked up. Their
    # keys are written first: Spark then knows whether they are few enough to send around.
    gone = scratch.write(rows.where("stays IS NULL").select("key").distinct(), "gone")
    repeated = scratch.write(rows.where("stays AND n > 1").select("key").distinct(), "repeated")
    marked = docs.select(F.struct("*").alias("row"), F.xxhash64(F.col("doc_id").cast("long"), "text").alias("key")).join(gone, "key", "left_anti")
    once = marked.join(repeated, "key", "left_semi").dropDuplicates(["key"])
    return marked.join(repeated, "key", "left_anti").union(once).select("row.*")


def link_sets(docs: DataFrame, rows: DataFrame, scratch: Scratch) -> DataFrame:
    """set_id, component and its smallest doc_id, for every set that isn't empty."""
    full = rows.where("n_shingles > 0")
    members = full.select(F.explode("bands").alias("bucket"), "set_id").distinct()
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = scratch.write(members.join(shared, "bucket"), "buckets")
    classes = full.join(members.select("set_id").distinct(), "set_id", "left_semi")
    classes = scratch.write(classes.select("set_id", "n_shingles", *SKETCHES).distinct(), "classes")
    # Sets are made anew from the texts, which costs less than moving either.
    sets = docs.select("text").mapInArrow(_sets(Bitmap(classes, "set_id", FILTER_BITS)), "set_id long, shingles binary")
    sets = scratch.write(sets.join(classes.select("set_id"), "set_id", "left_semi").dropDuplicates(["set_id"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        both = pairs.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("set_a")), "a")
        both = both.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("set_b")), "b")
        return scratch.write(both.select("a", "b", "set_a", "set_b").mapInArrow(_confirm, "a long, b long"), "links")

    links, apart = None, members.withColumn("group", F.col("set_id"))
    for turn in range(PIVOT_ROUNDS + 1):
        if turn < PIVOT_ROUNDS:
            new = confirmed(_with_pivots(apart, classes, turn))
        else:
            sizes = apart.groupBy("bucket").agg((F.count("*") > LARGE).alias("large"))
            apart = scratch.write(apart.join(sizes, "bucket"), "sized")
            new = confirmed(_still_apart(apart, classes))
            new = new.union(scratch.write(_in_blocks(apart.where("large"), sets), "links"))
        links = new if links is None else links.union(new)
        groups = components(links, scratch)
        if turn < PIVOT_ROUNDS:
            apart = scratch.write(_mixed_buckets(members, groups), "apart")
            if apart.isEmpty():
                break
    named = full.select("doc_id", "set_id").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    named = named.groupBy("set_id", F.coalesce("component", "set_id").alias("component")).agg(F.min("doc_id").alias("least"))
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    return named.join(least, "component").select("set_id", "component", "component_id")


def _with_pivots(apart: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """For each class the most alike of its buckets' pivots that isn't in its group yet."""
    order = F.struct(F.xxhash64("set_id", F.lit(turn)), "set_id", "group")
    pivot = apart.groupBy("bucket").agg(F.min(order).alias("p"))
    pairs = apart.join(pivot, "bucket").where("group != p.group").select(F.col("set_id").alias("a"), F.col("p.set_id").alias("b"))
    pairs = pairs.distinct().join(classes.alias("x"), F.col("a") == F.col("x.set_id"))
    pairs = pairs.join(classes.alias("y"), F.col("b") == F.col("y.set_id")).where(_alike("x", "y"))
    return pairs.groupBy("a").agg(F.min(F.struct(_differ("x", "y").alias("differ"), "b")).alias("best")).select("a", "best.b")


def _mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members, with their groups, of the buckets that hold more than one group."""
    members = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
    members = members.select("bucket", "set_id", F.coalesce("component", "set_id").alias("group"))
    mixed = members.groupBy("bucket").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least != most")
    return members.join(mixed.select("bucket"), "bucket")


def _with_largest(apart: DataFrame) -> DataFrame:
    """Of two groups in a bucket one isn't the bucket's largest, so only members of the others need all comparisons."""
    sizes = apart.groupBy("bucket", "group").agg(F.count("*").alias("n"))
    largest = sizes.groupBy("bucket").agg(F.max(F.struct("n", "group")).alias("m")).select("bucket", F.col("m.group").alias("largest"))
    return apart.join(largest, "bucket")


def _still_apart(apart: DataFrame, classes: DataFrame) -> DataFrame:
    """All pairs in buckets that aren't large which are in different groups and alike enough.

    A pair that shares several buckets is made in the first one only; if that is a
    large one, the pair is compared there.
    """
    buckets = apart.groupBy("set_id").agg(F.collect_set("bucket").alias("buckets"))  # one for each band at most
    rows = _with_largest(apart.where("NOT large")).join(classes, "set_id").join(buckets, "set_id")
    few = rows.where("group != largest")
    pairs = few.alias("x").join(
        rows.alias("y"),
        (F.col("x.bucket") == F.col("y.bucket"))
        & (F.col("x.group") != F.col("y.group"))
        & ((F.col("x.set_id") < F.col("y.set_id")) | (F.col("y.group") == F.col("y.largest")))
        & _alike("x", "y")
        & (F.col("x.bucket") == F.array_min(F.array_intersect("x.buckets", "y.buckets"))),
    )
    return pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))


def shared_shingles(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many elements each set of a shares with each of b."""
    flat = [np.concatenate([*sets, np.zeros(0, np.uint64)]) for sets in (a, b)]
    common = np.intersect1d(*flat)
    total = np.zeros((len(a), len(b)), np.float32)
    places = []
    for sets, all_ in zip((a, b), flat):
        at = np.searchsorted(common, all_)
        known = at < len(common)
        known[known] = common[at[known]] == all_[known]
        places.append((np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], at[known]))
    for first in range(0, len(common), COLUMNS):
        tables = []
        for sets, (row, at) in zip((a, b), places):
            here = (at >= first) & (at < first + COLUMNS)
            tables.append(np.zeros((len(sets), min(COLUMNS, len(common) - first)), np.float32))
            tables[-1][row[here], at[here] - first] = 1
        total += tables[0] @ tables[1].T
    return total


def _compare(table: pa.Table) -> pa.Table:
    """Links between the groups of one or two blocks: enough of them to connect all that belong together."""
    blocks = []
    for members in table.sort_by("block").column("members").to_pylist():
        blocks.append((np.array([m["group"] for m in members]), [np.frombuffer(m["shingles"], np.uint64) for m in members]))
    (group_a, a), (group_b, b) = blocks[0], blocks[-1]
    shared = shared_shingles(a, b)
    sizes = np.add.outer([len(s) for s in a], [len(s) for s in b])
    x, y = np.nonzero((100 * shared >= PERCENT * (sizes - shared)) & (group_a[:, None] != group_b))
    forest = Forest()
    forest.join(np.unique(np.stack([group_a[x], group_b[y]], axis=1), axis=0).tolist())
    links = forest.links()
    return pa.table({"a": pa.array([k for k, _ in links], pa.int64()), "b": pa.array([k for _, k in links], pa.int64())})


def _in_blocks(apart: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between groups of the same bucket, for buckets of any size.

    A bucket's members are dealt into blocks: first those of its largest group,
    which needn't meet each other, then the rest. A task gets two blocks.
    """
    rows = _with_largest(apart).withColumn("few", F.col("group") != F.col("largest"))
    counts = rows.groupBy("bucket").agg(*[F.ceil(F.count_if(side) / LARGE).alias(name) for name, side in (("rest", F.col("few")), ("main", ~F.col("few")))])
    block = F.when(F.col("few"), F.col("main") + F.pmod(F.xxhash64("set_id"), F.greatest("rest", F.lit(1)))).otherwise(F.pmod(F.xxhash64("set_id"), F.greatest("main", F.lit(1))))
    rows = rows.join(counts, "bucket").withColumn("block", block).join(sets, "set_id")
    blocks = rows.groupBy("bucket", "block", "main", "rest").agg(F.collect_list(F.struct("group", "shingles")).alias("members"))
    others = F.expr("filter(sequence(0L, main + rest - 1), k -> greatest(k, block) >= main)")
    pairs = blocks.select("bucket", "block", "members", F.explode(others).alias("other"))
    pairs = pairs.select("bucket", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "members")
    return pairs.groupBy("bucket", "i", "j").applyInArrow(_compare, "a long, b long")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicate_components(read(spark, data_dir, "documents"))
