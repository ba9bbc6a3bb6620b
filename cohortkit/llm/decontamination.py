"""Find benchmark passages in documents by greedy string tiling.

A tile is a run of words that stands in both texts. The longest tile is marked
first, then the longest that is left without overlap, and so on; the share of a
benchmark item's words under tiles is its coverage. As tiles may stand in any
order, a passage whose sentences were moved around is still found.

1. Every run of SEED words of both sides gets a rolling hash (Karp-Rabin).
2. A bitmap of fixed size over the benchmark's hashes drops nearly all document
   runs at once; Spark joins the rest with the benchmark's runs by hash.
3. Matching runs of a document and an item are all that tiling needs: runs that
   follow each other on both sides make up the tiles.

Words are runs of digits, letters and non-ASCII characters, A-Z lower-cased, so
changed punctuation and line breaks don't hide a passage.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import Bitmap, Scratch, read
from cohortkit.llm.words import LETTERS, find_words, shingles, signed, slices

SEED = 5  # words in the shortest tile
COVERAGE = 0.5  # share of an item's words that marks a document as contaminated
FILTER_BITS = 1 << 23  # one megabyte, whatever the benchmark's size

RUNS = "id long, n_words long, text_id long, at long, seed long"


def tile(matches: Iterable[tuple[int, int]], seed: int = SEED) -> list[tuple[int, int, int]]:
    """Greedy tiles (document word, item word, length) from the places where runs of seed words match.

    Longest first; of equally long ones that with the earliest place in the document, then in the item.
    """
    found = sorted({(d - i, d) for d, i in matches})
    heap: list[tuple[int, int, int]] = []
    k = 0
    while k < len(found):
        end = k
        while end + 1 < len(found) and found[end + 1] == (found[k][0], found[end][1] + 1):
            end += 1
        diagonal, d = found[k]
        heap.append((-(end - k + seed), d, d - diagonal))
        k = end + 1
    heapq.heapify(heap)
    used_d: set[int] = set()
    used_i: set[int] = set()
    tiles = []
    while heap:
        length, d, i = heapq.heappop(heap)
        free = [d + k not in used_d and i + k not in used_i for k in range(-length)]
        if all(free):
            tiles.append((d, i, -length))
            used_d.update(range(d, d - length))
            used_i.update(range(i, i - length))
            continue
        begin = None
        for k, is_free in enumerate([*free, False]):
            if is_free and begin is None:
                begin = k
            elif not is_free and begin is not None:
                if k - begin >= seed:
                    heapq.heappush(heap, (begin - k, d + begin, i + begin))
                begin = None
    return tiles


def _runs(bitmap: Bitmap | None):
    """Rows of RUNS for the runs of SEED words, or only those whose hash is in the bitmap."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"), LETTERS)
            found = shingles(words, SEED, short=False)
            keep = np.arange(len(found.hash)) if bitmap is None else np.flatnonzero(bitmap.may_have(found.hash))
            text = found.text[keep]
            # Tells apart different texts under one id.
            sums = np.concatenate([[np.uint64(0)], np.cumsum(found.hash, dtype=np.uint64)])
            edges = np.searchsorted(found.text, np.arange(batch.num_rows + 1))
            text_id = signed(sums[edges[1:]] - sums[edges[:-1]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id").take(pa.array(text)),
                    pa.array(words.counts[text]),
                    pa.array(text_id[text]),
                    pa.array(found.word[keep]),
                    pa.array(signed(found.hash[keep])),
                ],
                ["id", "n_words", "text_id", "at", "seed"],
            )

    return run


TILED = "doc_id long, item_id long, item_words long, matched_words long, longest_tile long, tiles array<struct<doc_word:long,item_word:long,words:long>>"


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            tiles = tile((m["at"], m["item_at"]) for m in row["matches"])
            rows.append(
                {
                    "doc_id": row["doc_id"],
                    "item_id": row["item_id"],
                    "item_words": row["item_words"],
                    "matched_words": sum(t[2] for t in tiles),
                    "longest_tile": max(t[2] for t in tiles),
                    "tiles": [dict(zip(("doc_word", "item_word", "words"), t)) for t in sorted(tiles)],
                }
            )
        kinds = [("doc_id", pa.int64()), ("item_id", pa.int64()), ("item_words", pa.int64()), ("matched_words", pa.int64()), ("longest_tile", pa.int64())]
        spans = pa.list_(pa.struct([("doc_word", pa.int64()), ("item_word", pa.int64()), ("words", pa.int64())]))
        yield pa.RecordBatch.from_pylist(rows, pa.schema([*kinds, ("tiles", spans)]))


def find_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """One row for each document (doc_id, text) and benchmark item (item_id, text) that it gives away.

    Returns doc_id, item_id, item_words, matched_words, longest_tile, tiles and
    coverage: the item's share of words under tiles, at least the given one.
    Clean documents return no row. Null and empty texts match nothing, and
    neither do items of fewer than SEED words. Rows without doc_id or item_id
    are reported with null there. Of repeated rows one is reported; of different
    texts under one id, that with the highest coverage. Other columns are ignored.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("id"), "text").mapInArrow(_runs(None), RUNS)
    items = items.select(
        F.col("id").alias("item_id"), F.col("n_words").alias("item_words"), F.col("text_id").alias("item_text"), F.col("at").alias("item_at"), "seed"
    ).distinct()
    runs = docs.select(F.col("doc_id").cast("long").alias("id"), "text").mapInArrow(_runs(Bitmap(items, "seed", FILTER_BITS)), RUNS)
    pairs = runs.withColumnRenamed("id", "doc_id").join(items, "seed")
    pairs = pairs.groupBy("doc_id", "text_id", "item_id", "item_text", "item_words").agg(F.collect_set(F.struct("at", "item_at")).alias("matches"))
    # A tile of SEED words shows one run, longer ones show more, so fewer runs can't reach the coverage.
    pairs = pairs.where(F.size("matches") * SEED >= F.col("item_words") * coverage)
    tiled = pairs.select("doc_id", "item_id", "item_words", "matches").mapInArrow(_tile, TILED)
    tiled = tiled.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= coverage)
    best = F.max(F.struct("coverage", "matched_words", "longest_tile", "item_words", "tiles")).alias("best")
    return tiled.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The rows of docs, with all their columns, that give no benchmark item away."""
    key = F.xxhash64("doc_id", "text")
    leaks = find_leaks(docs.select(key.alias("doc_id"), "text"), benchmark, coverage).select(F.col("doc_id").alias("key")).distinct()
    # Written first, so that Spark sends these few keys around instead of all texts.
    leaks = Scratch(docs.sparkSession, "leaks").write(leaks, "keys")
    return docs.select(F.struct("*").alias("row"), key.alias("key")).join(leaks, "key", "left_anti").select("row.*")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents give away which benchmark items."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
