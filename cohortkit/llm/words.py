"""Words of whole Arrow text columns as positions and 64-bit hashes.

Texts are read as UTF-8 bytes with A-Z lower-cased. Everything runs on NumPy
arrays over slices of about a megabyte, so memory does not follow the batch.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20  # the arrays over a slice take about 40 times as much

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

# Bytes that belong to a word: everything but space and \t \n \v \f \r.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Digits, ASCII letters and every byte of a non-ASCII character.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(20240501).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    p = np.full(max(n, 1), base, dtype=np.uint64)
    p[0] = 1
    return np.multiply.accumulate(p)


@dataclass
class Words:
    data: np.ndarray  # lower-cased bytes of all texts, one after the other
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    bounds: np.ndarray  # text i holds words bounds[i] .. bounds[i + 1]
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        """Number of the text that each word is in."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def word(self, i: int) -> bytes:
        return self.data[self.start[i] : self.end[i]].tobytes()


def release_memory() -> None:
    """Give freed memory back to the system, as Python workers live on between tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows with about limit bytes of text each, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(total, total[at] + limit, side="right")) - 1)
            yield batch.slice(at, to - at)
            at = to
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and where each one starts; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Locate and hash the words of each text: longest runs of word_bytes."""
    raw, offsets = text_bytes(texts)
    data, n = LOWER[raw], len(raw)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = word_bytes[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[:-1][offsets[:-1] < n]] = False
    after[offsets[1:][offsets[1:] > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, start, end, np.searchsorted(start, offsets), _hash(data, inside, start, end))


def _hash(data: np.ndarray, inside: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    if not len(start):
        return np.zeros(0, np.uint64)
    data, inside, first = data[start[0] :], inside[start[0] :], start - start[0]
    within = np.arange(len(data)) - np.repeat(first, np.diff(first, append=len(data)))
    within[~inside] = 0
    values = _BYTES[data] * powers(_BASE, int((end - start).max()))[within]
    values[~inside] = 0
    return mix(np.add.reduceat(values, first) + (end - start).astype(np.uint64))


@dataclass
class Shingles:
    hash: np.ndarray
    text: np.ndarray  # number of the text each shingle is in, ascending
    word: np.ndarray  # number of the shingle's first word in its text


def shingles(words: Words, size: int, short: bool = True) -> Shingles:
    """Hash every run of size consecutive words within a text.

    With short, a text of fewer words counts as one shingle of all its words.
    """
    weights = powers(0xD1342543DE82EF95, size + 1)[1:]
    text, n = words.text, len(words.hash)
    full = np.flatnonzero(text[: n - size + 1] == text[size - 1 :]) if n >= size else np.zeros(0, np.int64)
    value = np.zeros(len(full), np.uint64)
    for k in range(size):
        value += words.hash[full + k] * weights[k]
    if short and len(few := np.flatnonzero((words.counts > 0) & (words.counts < size))):
        first = words.bounds[few]
        rest = np.zeros(len(few), np.uint64)
        for k in range(size - 1):
            has = words.counts[few] > k
            rest[has] += words.hash[first[has] + k] * weights[k]
        full, value = np.concatenate([full, first]), np.concatenate([value, rest + words.counts[few].astype(np.uint64)])
        order = np.argsort(full, kind="stable")
        full, value = full[order], value[order]
    owner = text[full]
    return Shingles(mix(value), owner, full - words.bounds[owner])


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's long."""
    return x.view(np.int64)
