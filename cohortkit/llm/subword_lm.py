"""Document probability under a subword lattice, and under counted words.

A word can be cut into pieces of an existing vocabulary in many ways. Its
probability is the sum over all of them of the product of the pieces'
probabilities, found from left to right in log space: each place in the word
adds up all pieces that end there. Pieces never reach over white space, so a
text's probability is the product over its words and one end mark.

The vocabulary's own order gives the first piece scores (frequent pieces come
first). Expectation-maximisation over the counted words of the training
documents then fits them: each pass counts how often each piece is used, over
all ways to cut all words. Single bytes are pieces too, so no word is impossible.

A word that training has seen is also a piece of its own: it gets its share of
all tokens, less a discount that goes to the lattice of smaller pieces.

1. Count each distinct word of the corpus once for each task, then overall.
2. Fit the piece scores and score each distinct word once.
3. Look up frequent words in a table of bounded size that every executor has;
   the rest, a few for each document, is joined by hash.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortkit.llm.tables import Scratch, read
from cohortkit.llm.words import find_words, mix, powers, signed, slices

MODEL = "piece_bpe_32k.model"
PASSES = 2  # of expectation-maximisation
FREQUENT = 1 << 18  # words in the table that every executor has: 6 MB
GROUP = 20_000  # words scored at once
LONGEST = 48  # bytes of a piece
DISCOUNT = 0.75  # taken from each seen word's count for words spelt from pieces
FLOOR = 0.1  # added to each piece's count
_BASE = 0x9E3779B97F4A7C15 | 1
_TABLE = 20  # bits of a piece table's index


class Lattice:
    """Piece probabilities and the sum over all ways to cut words into pieces."""

    def __init__(self, pieces: list[bytes], end: float, log_p: np.ndarray):
        """pieces: with a space for the start of a word; end: log probability of the end mark; log_p: of each piece."""
        self.pieces, self.end, self.log_p = pieces, end, log_p
        self._index()

    def __getstate__(self) -> tuple:
        return self.pieces, self.end, self.log_p

    def __setstate__(self, state: tuple) -> None:
        """Tasks get the pieces only and build the table, which is much larger, anew."""
        self.pieces, self.end, self.log_p = state
        self._index()

    def _index(self) -> None:
        size = np.array([len(p) for p in self.pieces])
        self.longest = int(size.max())
        rows = np.frombuffer(b"".join([p.ljust(self.longest) for p in self.pieces]), np.uint8).reshape(len(size), -1)
        keys = mix(self._key(rows)[np.arange(len(size)), size - 1] + size.astype(np.uint64))
        # A table of keys and piece numbers; keys that find their place taken go to a further one.
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        rest = np.arange(len(keys))
        while len(rest):
            if len(self.tables) == 3:
                raise ValueError("too many pieces for the table")
            table = np.zeros(1 << _TABLE, np.uint64), np.full(1 << _TABLE, -1, np.int32)
            at = self._place(keys[rest], len(self.tables))
            _, first = np.unique(at, return_index=True)
            table[0][at[first]], table[1][at[first]] = keys[rest[first]], rest[first]
            self.tables.append(table)
            rest = np.delete(rest, first)

    @staticmethod
    def _place(keys: np.ndarray, k: int) -> np.ndarray:
        return ((keys >> np.uint64(64 - _TABLE - 20 * k)) & np.uint64((1 << _TABLE) - 1)).astype(np.int64)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Number of the piece with each key, or -1."""
        ids = np.full(len(keys), -1, np.int32)
        for k, (known, numbers) in enumerate(self.tables):
            at = self._place(keys, k)
            ids = np.where(known[at] == keys, numbers[at], ids)
        return ids

    @staticmethod
    def _key(rows: np.ndarray) -> np.ndarray:
        """Hash of each row's first 1, 2, ... bytes."""
        return np.cumsum((rows.astype(np.uint64) + np.uint64(1)) * powers(_BASE, rows.shape[1]), axis=1, dtype=np.uint64)

    def _arcs(self, rows: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """(start, end, piece of each row's bytes there or -1), by end."""
        size = rows.shape[1]
        total = np.hstack([np.zeros((len(rows), 1), np.uint64), self._key(rows)])
        inverse = powers(pow(_BASE, -1, 1 << 64), size)
        for end in range(1, size + 1):
            for start in range(max(0, end - self.longest), end):
                ids = self._find(mix((total[:, end] - total[:, start]) * inverse[start] + np.uint64(end - start)))
                if start + 1 == end or (ids >= 0).any():
                    yield start, end, ids

    def score(self, rows: np.ndarray, weight: np.ndarray | None = None, used: np.ndarray | None = None) -> np.ndarray:
        """Log probability of words of one length, as rows of bytes.

        With weight and used, adds to used how often each piece is expected in the words, weight times each.
        """
        n, size = rows.shape
        log_p = np.append(self.log_p, -np.inf)
        forward = np.full((size + 1, n), -np.inf)
        forward[0] = 0
        arcs = []
        by_end: dict[int, list[np.ndarray]] = {}
        for start, end, ids in self._arcs(rows):
            if end not in by_end and by_end:
                last = end - 1
                forward[last] = np.logaddexp.reduce(by_end.pop(last))
            by_end.setdefault(end, []).append(forward[start] + log_p[ids])
            if used is not None:
                arcs.append((start, end, ids))
        forward[size] = np.logaddexp.reduce(by_end.pop(size))
        if used is not None:
            backward = np.full((size + 1, n), -np.inf)
            backward[size] = 0
            for start, end, ids in reversed(arcs):
                part = log_p[ids] + backward[end]
                backward[start] = np.logaddexp(backward[start], part)
            for start, end, ids in arcs:
                hit = np.flatnonzero(ids >= 0)
                share = np.exp(forward[start][hit] + log_p[ids[hit]] + backward[end][hit] - forward[size][hit])
                used += np.bincount(ids[hit], share * weight[hit], len(used))
        return forward[size]


def first_lattice(model: bytes) -> Lattice:
    """The pieces of a SentencePiece model, the n-th one weighing 1 / (n + 10), and all bytes."""
    sp = SentencePieceProcessor(model_proto=model)
    names = [sp.id_to_piece(i) for i in range(sp.get_piece_size()) if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))]
    pieces = [p.replace("▁", " ").encode() for p in names]
    pieces = [p for p in pieces if b" " not in p[1:] and b"\n" not in p and len(p) <= LONGEST]
    pieces = list(dict.fromkeys([*pieces, *(bytes([b]) for b in range(256))]))
    weight = 1 / (np.arange(len(pieces)) + 10.0)
    return Lattice(pieces, np.log(0.001), np.log(weight / weight.sum() * 0.999))


def _by_length(words: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers of words of one length, and their bytes after a space, GROUP at most at once."""
    raw = [b" " + w for w in words]
    size = np.array([len(r) for r in raw])
    order = np.argsort(size, kind="stable")
    for own in np.split(order, np.flatnonzero(np.diff(size[order])) + 1) if len(order) else []:
        step = max(1, GROUP * 10 // int(size[own[0]]))
        for k in range(0, len(own), step):
            part = own[k : k + step]
            yield part, np.frombuffer(b"".join([raw[i] for i in part]), np.uint8).reshape(len(part), -1)


def fit(words: DataFrame, lattice: Lattice, texts: int, passes: int = PASSES) -> Lattice:
    """Fit piece probabilities to the counted words (word, n) of so many texts. The driver gets one number for each piece and task."""
    counted = words.where("n > 0").select("word", "n")
    for _ in range(passes):
        current = lattice

        def expect(frames: Iterator[pd.DataFrame], current: Lattice = current) -> Iterator[pd.DataFrame]:
            used = np.zeros(len(current.pieces))
            for frame in frames:
                weight = frame.n.to_numpy(float)
                for own, rows in _by_length(frame.word):
                    current.score(rows, weight[own], used)
            at = np.flatnonzero(used)
            yield pd.DataFrame({"piece": at, "used": used[at]})

        sums = counted.mapInPandas(expect, "piece long, used double").groupBy("piece").agg(F.sum("used").alias("used")).toPandas()
        used = np.full(len(lattice.pieces), FLOOR)
        used[sums.piece.to_numpy(np.int64)] += sums.used.to_numpy(float)
        ends = texts + FLOOR
        total = used.sum() + ends
        lattice = Lattice(lattice.pieces, float(np.log(ends / total)), np.log(used / total))
    return lattice


def learns(doc_id: Column | str = "doc_id") -> Column:
    """Whether the model learns from a document: four fifths of them. Rows without doc_id are learnt from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 != 1, F.lit(True))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """word, its hash and its number in training texts, once for each distinct word of a slice."""
    for batch in slices(batches, "text", 16 << 20):
        words = find_words(batch.column("text"))
        _, first, back = np.unique(words.hash, return_index=True, return_inverse=True)
        counts = np.bincount(back, batch.column("learns").to_numpy(zero_copy_only=False)[words.text], len(first))
        names = pa.array([words.word(i) for i in first], pa.binary())
        yield pa.RecordBatch.from_arrays([names, pa.array(signed(words.hash[first])), pa.array(counts.astype(np.int64))], ["word", "hash", "n"])


LOOKED_UP = "doc_id long, learns boolean, n_tokens long, n_known long, base double, pieces double, score double, rare array<long>, times array<int>"


def _look_up(hashes: np.ndarray, known: np.ndarray, *values: np.ndarray):
    """Sums over the frequent words of each text, and hash and number of its other words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = find_words(batch.column("text"))
            n, text = batch.num_rows, words.text
            own = signed(words.hash)
            at = np.minimum(np.searchsorted(hashes, own), max(len(hashes) - 1, 0))
            found = hashes[at] == own if len(hashes) else np.zeros(len(own), bool)
            sums = [np.bincount(text[found], v[at[found]], n) for v in (known, *values)]
            rare, rare_text = own[~found], text[~found]
            order = np.lexsort((rare, rare_text))
            rare, rare_text = rare[order], rare_text[order]
            new = np.flatnonzero(np.append(True, (np.diff(rare) != 0) | (np.diff(rare_text) != 0))[: len(rare)])
            edges = pa.array(np.searchsorted(rare_text[new], np.arange(n + 1)).astype(np.int32))
            times = np.diff(np.append(new, len(rare))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("learns"),
                    pa.array(words.counts.astype(np.int64)),
                    pa.array(sums[0].astype(np.int64)),
                    *map(pa.array, sums[1:]),
                    pa.ListArray.from_arrays(edges, pa.array(rare[new])),
                    pa.ListArray.from_arrays(edges, pa.array(times)),
                ],
                ["doc_id", "learns", "n_tokens", "n_known", "base", "pieces", "score", "rare", "times"],
            )

    return run


def _frequent(words: DataFrame, most: int) -> DataFrame:
    """The words with the highest counts n, most of them at most: all from a count on that few enough words reach."""
    steps = words.where("n > 0").groupBy(F.floor(F.log2("n") * 16).alias("step")).agg(F.count("*").alias("words"), F.min("n").alias("n"))
    least, total = None, 0
    for _, count, n in sorted(steps.collect(), reverse=True):  # 16 steps for each doubling of the count
        total += count
        if total > most:
            break
        least = n
    return words.where(F.col("n") >= least) if least else words.where("false")


def score_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Log10 probabilities of every row of docs (doc_id, text) under the lattice and under counted words.

    Returns doc_id, held_out (never learnt from), n_tokens (words and one end
    mark), n_known (of them, seen in training), train_tokens, base_score, score
    (the lattice's, over all ways to cut each word into pieces) and words_score
    (where words seen in training are units as well). base_score adds 0.5 to each
    word's count, with one more word for all unseen ones. Null and empty texts are one end mark. Repeated rows and null
    doc_ids each return a row; other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession, "subword_lm")
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), learns().alias("learns"), "text")
    words = docs.mapInArrow(_count, "word binary, hash long, n long").groupBy("word", "hash").agg(F.sum("n").alias("n"))
    words = scratch.write(words, "words")
    texts = docs.where("learns").count()
    totals = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.when(F.col("n") > 0, 1))).first()
    # The end mark counts as one more token of each text, and as one more kind.
    train_tokens, kinds = totals[0] + texts, totals[1] + (texts > 0)
    lattice = fit(words, first_lattice(model), texts)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            value = np.zeros(len(frame))
            for own, rows in _by_length(frame.word):
                value[own] = lattice.score(rows)
            seen, spelt = np.maximum(frame.n.to_numpy(float) - DISCOUNT, 0), max(DISCOUNT * kinds, 0.5)
            with np.errstate(divide="ignore"):
                whole = np.logaddexp(np.log(seen), np.log(spelt) + value) - np.log(max(train_tokens, 1))
            yield pd.DataFrame({"hash": frame.hash, "n": frame.n, "pieces": value / np.log(10), "score": whole / np.log(10)})

    scored = scratch.write(words.mapInPandas(score, "hash long, n long, pieces double, score double"), "scored")
    top = _frequent(scored, FREQUENT).toPandas().sort_values("hash")
    count = top.n.to_numpy(float)
    table = docs.sparkSession.sparkContext.broadcast((top.hash.to_numpy(np.int64), count > 0, np.log10(count + 0.5), top.pieces.to_numpy(float), top.score.to_numpy(float)))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _look_up(*table.value)(batches)

    rows = scratch.write(docs.mapInArrow(look_up, LOOKED_UP).withColumn("row", F.monotonically_increasing_id()), "documents")
    rare = rows.select("row", F.explode(F.arrays_zip("rare", "times")).alias("w")).select("row", F.col("w.rare").alias("hash"), "w.times")
    rare = rare.join(scored, "hash").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.col("n") + 0.5)).alias("rare_base"),
        F.sum(F.col("times") * F.col("pieces")).alias("rare_pieces"),
        F.sum(F.col("times") * F.col("score")).alias("rare_score"),
    )
    tokens = F.col("n_tokens") + 1
    none = F.lit(0)
    return rows.join(rare, "row", "left").select(
        "doc_id",
        (~F.col("learns")).alias("held_out"),
        tokens.alias("n_tokens"),
        (F.col("n_known") + F.coalesce("rare_known", none) + int(texts > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base") + F.coalesce("rare_base", none) + float(np.log10(texts + 0.5)) - tokens * float(np.log10(train_tokens + 0.5 * (kinds + 1)))
        ).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", none) + float(np.log10(max(texts, 0.5) / max(train_tokens, 1)))).alias("words_score"),
        (F.col("pieces") + F.coalesce("rare_pieces", none) + lattice.end / float(np.log(10))).alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log10 probabilities of all documents; the piece vocabulary's folder is that in TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return score_documents(read(spark, data_dir, "documents"), f.read())
