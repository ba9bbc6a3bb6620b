"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a linear SVM.

The kernel of two words sums over all subsequences of ORDER characters that they
share, each the less worth the further it is stretched. A word with swapped,
inserted or gapped characters so stays close to the insult it stands for. A
text's kernel with a landmark is the sum over its words. Words are compared in
plain form: without separators, with letters for the signs that look like them,
and with runs of single letters joined, so "i-d-i-o-t", "i d i o t" and "1d10t"
all read "idiot".

Landmarks are word beginnings that occur in toxic texts of the labelled sample
and seldom in others. Each text becomes its kernels with the landmarks times the
inverse root of the landmarks' own kernel matrix (Nyström), so that products of
two texts' features stand for their kernel. These features are scaled to a length
below 1; a linear SVM with squared hinge loss separates the classes, and a
logistic curve turns its margin into a score from 0 to 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.tables import read
from cohortkit.llm.words import LETTERS, LOWER, NOT_SPACE, Words, find_words, slices, text_bytes

ORDER = 3  # characters of a subsequence
DECAY = 0.6  # per character that a subsequence stretches over
LANDMARKS = 24
SAMPLE = 10_000  # labelled rows that the classifier learns from at most
WINDOW = 24  # longer words are read in overlapping windows of so many bytes
LEAST_SHARE = 0.75  # of the letters of the one with fewer that a word and a landmark must share to count at all
LEAST_KERNEL = 0.3  # and so much of the kernel of two equal words; five letters with one replaced have 0.33
POWER = 3  # of the kernel, itself a kernel, that sets close words apart from somewhat alike ones
RARER = 4  # times less frequent a landmark must be in clean texts than in toxic ones
PREFIXES = range(4, 11)

# Each byte in plain form: every kind of space as 0x20, separators as 0.
PLAIN = np.where(NOT_SPACE, np.where(LETTERS, LOWER, 0), 0x20).astype(np.uint8)
PLAIN[list(b"0134578@$")] = list(b"oieastbas")


def kernel(words: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """The subsequence kernel of each row of words (bytes, 0 at the end) with one word, or with the same row of marks."""
    marks = np.where(marks == 0, 1, marks)  # the ends of rows match nothing
    n, size = len(words), marks.shape[-1]
    stretch = np.arange(size)[None, :] - np.arange(size)[:, None]
    spread = np.where(stretch >= 0, DECAY ** (2.0 + stretch), 0)
    # open[i][:, j]: subsequences of i characters begun in the word so far and in the landmark's first j.
    open_ = [np.ones((n, size + 1))] + [np.zeros((n, size + 1)) for _ in range(ORDER - 1)]
    total = np.zeros(n)
    for x in range(words.shape[1]):
        same = words[:, x, None] == marks
        total += DECAY**2 * (same * open_[-1][:, :-1]).sum(axis=1)
        for i in range(ORDER - 1, 0, -1):
            open_[i] *= DECAY
            open_[i][:, 1:] += (same * open_[i - 1][:, :-1]) @ spread
    return total


# The kernel with itself of a word of so many different characters; repeated ones only add to it.
OWN = np.array([kernel(np.arange(2, n + 2)[None, :], np.arange(2, n + 2))[0] for n in range(WINDOW + 2)])


def likeness(words: np.ndarray, mark: np.ndarray) -> np.ndarray:
    """The kernel of each row of words with mark, 1 for equal words, and 0 below LEAST_KERNEL; to the power of POWER."""
    value, own = kernel(words, mark), kernel(mark[None, :], mark)[0]
    near = np.flatnonzero(value > 0)
    near = near[value[near] >= LEAST_KERNEL * np.sqrt(own * OWN[(words[near] != 0).sum(axis=1)])]
    out = np.zeros(len(words))
    out[near] = value[near] / np.sqrt(own * kernel(words[near], words[near]))
    return np.where(out < LEAST_KERNEL, 0, out) ** POWER


def plain_words(texts: pa.Array) -> Words:
    """The words of each text in plain form."""
    raw, offsets = text_bytes(texts)
    data = PLAIN[raw]
    # Signs from U+0080 to U+00BF and from U+2000 to U+207F separate too, such as middle dots and joiners without width.
    for sign in (np.flatnonzero(raw == 0xC2), np.flatnonzero(raw == 0xE2)):
        if len(sign) and raw[sign[0]] == 0xE2:
            sign = sign[raw[sign + 1] <= 0x81]
            data[sign + 2] = 0
        data[sign] = data[sign + 1] = 0

    def found(keep: np.ndarray) -> Words:
        nonlocal data, offsets
        data, offsets = data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]
        return find_words(pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data)))

    words = found(data != 0)
    # Bytes from 0x80 to 0xBF go on with a character that has begun before.
    begun = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    single = begun[words.end] - begun[words.start] == 1
    run = np.flatnonzero(single[:-1] & single[1:] & (np.diff(words.text) == 0))
    if not len(run):
        return words
    gap = np.zeros(len(data) + 1, np.int8)
    gap[words.end[run]] += 1
    gap[words.start[run + 1]] -= 1
    return found(np.cumsum(gap[:-1], dtype=np.int8) == 0)


def _matrix(words: Words, which: np.ndarray) -> np.ndarray:
    """Rows of bytes for the given words, each after a space that marks where a word begins."""
    size = words.end[which] - words.start[which]
    at = np.arange(size.max(initial=0))
    rows = np.zeros((len(which), len(at) + 1), np.uint8)
    rows[:, 0] = 0x20
    has = at < size[:, None]
    rows[:, 1:][has] = words.data[(words.start[which][:, None] + at)[has]]
    return rows


def _letters(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which letters a word has, as bits."""
    if not len(start):
        return np.zeros(0, np.uint64)
    bits = np.uint64(1) << (data & 63).astype(np.uint64)
    edges = np.stack([start, end], axis=1).ravel()
    return np.bitwise_or.reduceat(np.append(bits, np.uint64(0)), edges)[::2]


def _in_windows(words: Words) -> Words:
    """The same words, with those over WINDOW bytes cut into windows that overlap by half."""
    size = words.end - words.start
    if not len(size) or size.max() <= WINDOW:
        return words
    step = WINDOW // 2
    parts = np.where(size > WINDOW, -(-(size - WINDOW) // step) + 1, 1)
    owner = np.repeat(np.arange(len(size)), parts)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts)
    start = words.start[owner] + k * step
    end = np.minimum(start + WINDOW, words.end[owner])
    bounds = np.concatenate([[0], np.cumsum(parts)])[words.bounds]
    return Words(words.data, start, end, bounds, words.hash[owner] + k.astype(np.uint64))


def kernels(texts: pa.Array, landmarks: list[bytes]) -> np.ndarray:
    """The kernel of each whole text with each landmark: the sum of likeness over the text's words, less for each the longer the text."""
    words = _in_windows(plain_words(texts))
    letters, owner = _letters(words.data, words.start, words.end), words.text
    kinds = np.bitwise_count(letters)
    out = np.zeros((len(texts), len(landmarks)))
    for m, landmark in enumerate(landmarks):
        mark = np.frombuffer(landmark, np.uint8)
        wanted = np.bitwise_or.reduce(np.uint64(1) << (mark[1:] & 63).astype(np.uint64))
        found = np.flatnonzero(np.bitwise_count(letters & wanted) >= LEAST_SHARE * np.minimum(kinds, int(wanted).bit_count()))
        if not len(found):
            continue
        _, first, back = np.unique(words.hash[found], return_index=True, return_inverse=True)
        np.add.at(out[:, m], owner[found], likeness(_matrix(words, found[first]), mark)[back])
    return out / np.sqrt(1 + words.counts / 100)[:, None]


def root(landmarks: list[bytes]) -> np.ndarray:
    """The inverse root of the landmarks' kernel matrix, which turns kernels into features."""
    marks = pa.array([m.decode("utf-8", "replace") for m in landmarks])
    values, vectors = np.linalg.eigh(kernels(marks, landmarks))
    return vectors / np.sqrt(np.maximum(values, 1e-6)) @ vectors.T


def features(texts: pa.Array, landmarks: list[bytes], whiten: np.ndarray) -> np.ndarray:
    """Features of each text, scaled to a length below 1 so that one with many insults doesn't outweigh the others."""
    x = kernels(texts, landmarks) @ whiten
    return x / np.sqrt(1 + (x * x).sum(axis=1, keepdims=True))


@dataclass
class Model:
    landmarks: list[bytes]
    whiten: np.ndarray
    weights: np.ndarray  # the last one is the bias
    slope: float
    shift: float

    def score(self, texts: pa.Array) -> np.ndarray:
        if not self.landmarks:
            return np.full(len(texts), 1 / (1 + np.exp(-self.shift)))
        margin = features(texts, self.landmarks, self.whiten) @ self.weights[:-1] + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.shift, -30, 30)))


def _svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights and bias of a linear SVM with squared hinge loss, by Newton steps; y is -1 or 1, both classes weigh the same."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-9])
    for _ in range(50):
        inside = y * (x @ w) < 1
        a = x[inside] * share[inside, None]
        new = np.linalg.solve(a.T @ x[inside] + ridge, a.T @ y[inside])
        if np.allclose(new, w, atol=1e-9):
            break
        w = new
    return w


def _logistic(margin: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into the chance of y = 1, by Newton steps on softened targets."""
    n1, n0 = (y > 0).sum(), (y < 0).sum()
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.stack([margin, np.ones(len(margin))], axis=1), np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (target - p) - 1e-6 * w)
        w = w + np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def _beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """toxic and each distinct beginning of a word, once for each text."""
    for batch in slices(batches, "text"):
        words = plain_words(batch.column("text"))
        toxic, begin = [], []
        for k, label in enumerate(batch.column("toxic").to_pylist()):
            own = {words.word(i)[: PREFIXES[-1]] for i in range(words.bounds[k], words.bounds[k + 1])}
            cut = {w[:n] for w in own for n in PREFIXES if len(w) >= n}
            begin += cut
            toxic += [label] * len(cut)
        yield pa.RecordBatch.from_arrays([pa.array(toxic, pa.int32()), pa.array(begin, pa.binary())], ["toxic", "begin"])


def _choose(sample: DataFrame, toxic: int, clean: int) -> list[bytes]:
    """Beginnings with the largest difference between the shares of toxic and of clean texts that have them."""
    counts = sample.mapInArrow(_beginnings, "toxic int, begin binary").groupBy("begin")
    counts = counts.agg((F.sum("toxic") / toxic).alias("bad"), (F.sum(1 - F.col("toxic")) / clean).alias("good"))
    counts = counts.where(F.col("bad") > RARER * F.col("good")).withColumn("lead", F.col("bad") - F.col("good"))
    best = counts.orderBy(F.desc("lead"), F.desc(F.length("begin")), "begin").limit(50 * LANDMARKS).collect()
    chosen: list[bytes] = []
    for row in best:
        mark = b" " + bytes(row.begin)
        own = np.frombuffer(mark, np.uint8)[None, :]
        if all(likeness(own, np.frombuffer(c, np.uint8))[0] < 0.6**POWER for c in chosen):
            chosen.append(mark)
        if len(chosen) == LANDMARKS:
            break
    return chosen


def train(labelled: DataFrame) -> Model:
    """Learn from labelled texts (text, toxic): SAMPLE rows at most should come in, as their features go to the driver.

    Rows without a label of 0 or 1 are left out. With one class only, every text
    gets that class's share, half if there is none.
    """
    labelled = labelled.where("toxic IN (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), "text")
    count = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = count.get(1, 0), count.get(0, 0)
    landmarks = _choose(labelled, toxic, clean) if toxic and clean else []
    if not landmarks:
        return Model([], np.zeros((0, 0)), np.zeros(1), 0.0, float(np.log((toxic + 1) / (clean + 1))))

    whiten = root(landmarks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            rows = features(batch.column("text"), landmarks, whiten)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(list(rows), pa.list_(pa.float64()))], ["toxic", "x"])

    rows = labelled.mapInArrow(run, "toxic int, x array<double>").toPandas()
    x, y = np.stack(rows.x.to_numpy()), np.where(rows.toxic.to_numpy() == 1, 1.0, -1.0)
    weights = _svm(x, y)
    return Model(landmarks, whiten, weights, *_logistic(x @ weights[:-1] + weights[-1], y))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score from 0 to 1 and predicted (1 from 0.5) of every row of docs (doc_id, text).

    Null and empty texts get the score of a text without any close word.
    Repeated rows and null doc_ids each return a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            score = model.score(batch.column("text"))
            predicted = pa.array((score >= 0.5).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), predicted], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of docs, with all their columns, that score under 0.5."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield batch.filter(pa.array(model.score(batch.column("text")) < 0.5))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is in the fifth that is kept for testing. Rows without doc_id are not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def train_on(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn from SAMPLE of the labelled documents outside the held-out fifth, chosen by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
    known = known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").alias("toxic"))
    # At most SAMPLE rows of two numbers, so every executor can have them.
    known = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    return train(docs.select("doc_id", "text").join(known, "doc_id"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, with the documents that the classifier never learns from marked as held out."""
    docs = read(spark, data_dir, "documents")
    scored = score_texts(docs, train_on(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")
