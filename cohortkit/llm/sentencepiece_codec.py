"""Exact SentencePiece BPE encoding by backtracking, and decoding.

The library merges the best-scored neighbours of a text until none can be
merged. The same tokens are found from left to right: a sequence is the BPE
encoding if and only if each two neighbours are what merging their joined text
gives. So take the longest piece at each place (Aho-Corasick finds them all in
one pass), check it against the token before by merging the two again, fall
back to shorter pieces where that fails, and remember in a bitfield the places
from which the rest could not be reached.

Where no piece reaches from a word into the next one's space mark or over a line
break, each distinct stretch between such places is encoded once and then looked
up.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from cohortkit.llm.tables import read
from cohortkit.llm.words import release_memory, slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Distinct stretches that a task remembers, and how long these may be. The
# frequent ones come early; any others are encoded each time.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40


class Memo(dict):
    """Remembers what compute() gave for a text, within the limits above."""

    def __init__(self, compute: Callable[[str], str]):
        self.compute = compute

    def __missing__(self, text: str) -> str:
        value = self.compute(text)
        if len(text) <= REMEMBERED_LENGTH and len(self) < REMEMBERED:
            self[text] = value
        return value


class PieceCodec:
    """Encodes and decodes like the library does for a BPE model with identity normalisation and byte fallback."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        norm, kind = proto.normalizer_spec, proto.trainer_spec
        plain = not norm.precompiled_charsmap and not norm.remove_extra_whitespaces and not kind.treat_whitespace_as_suffix
        if not (plain and norm.add_dummy_prefix and norm.escape_whitespaces and kind.byte_fallback and kind.model_type == kind.BPE):
            raise ValueError("only BPE models with byte fallback and no text normalisation are supported")
        types = sentencepiece_model_pb2.ModelProto.SentencePiece
        if any(p.type in (types.USER_DEFINED, types.UNUSED) for p in proto.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == types.NORMAL}
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == types.NORMAL}
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == types.BYTE}
        self.raw = [p.piece.replace(SPACE, " ").encode() for p in proto.pieces]  # what each id decodes to
        for value, i in self.byte_ids.items():
            self.raw[i] = bytes([value])
        for i, p in enumerate(proto.pieces):
            if p.type in (types.CONTROL, types.UNKNOWN):
                self.raw[i] = b"" if p.type == types.CONTROL else kind.unk_surface.encode()
        self.halves: dict[str, tuple[str, str]] = {}
        reachable = [p for p in self.scores if len(p) == 1 or self._last_merge(p)]
        self.automaton = ahocorasick.Automaton()
        for p in reachable:
            self.automaton.add_word(p, len(p) - 1)
        self.automaton.make_automaton()
        known = set(reachable)
        self.shorter = {p: next((n for n in range(len(p) - 1, 1, -1) if p[:n] in known), 1) for p in reachable}
        long = [p for p in self.scores if len(p) > 1]
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in long):
            self.stretch = re.compile("(?s).+")
        else:
            self.stretch = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.fits = lru_cache(1 << 17)(self._fits)
        self.id_texts = Memo(self._id_text)
        self.uneven = False

    def forget(self) -> None:
        """Free what was remembered, as workers live on between tasks."""
        self.fits.cache_clear()
        self.id_texts.clear()
        release_memory()

    def merge(self, text: str, stop: int = 1) -> list[str]:
        """Merge the best-scored neighbours, the leftmost of equals, until none can be merged or stop parts are left."""
        parts = list(text)
        while len(parts) > stop:
            scores = [self.scores.get(a + b, float("-inf")) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == float("-inf"):
                break
            k = scores.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def _last_merge(self, piece: str) -> bool:
        """Whether merging makes this piece at all; halves gets its last two parts if each was there before, by score."""
        parts = self.merge(piece, stop=2)
        if len(parts) != 2:
            return False
        if all(len(p) == 1 or self.scores[p] > self.scores[piece] for p in parts):
            self.halves[piece] = (parts[0], parts[1])
        return True

    def _fits(self, left: str, right: str) -> bool:
        """Whether merging left + right gives these two again.

        Takes the merges of both back, the latest first, and looks at each step
        whether the two parts that then met would have been merged instead.
        """
        scores, halves = self.scores, self.halves
        a, b, before, wins_tie = left, right, float("-inf"), False
        while True:
            across = scores.get(a + b)
            if across is not None and (across > before or wins_tie and across == before):
                return False
            if len(a) == len(b) == 1:
                return True
            undo_left = len(b) == 1 or len(a) > 1 and scores[a] < scores[b]
            whole = a if undo_left else b
            if whole not in halves:
                return self.merge(left + right) == [left, right]
            before, wins_tie = scores[whole], not undo_left
            if undo_left:
                a = halves[a][1]
            else:
                b = halves[b][0]

    def split(self, text: str) -> list[str]:
        """The pieces of a stretch of text; characters without a piece stand alone."""
        longest = [1] * len(text)
        for end, rest in self.automaton.iter(text):
            longest[end - rest] = rest + 1  # matches end later and later, so the last is the longest
        fits, shorter, size = self.fits, self.shorter, len(text)
        failed = bytearray(size // 8 + 1)
        out: list[str] = []
        place = 0
        piece = text[: longest[0]]
        while True:
            to = place + len(piece)
            if not failed[to >> 3] >> (to & 7) & 1 and (not out or fits(out[-1], piece)):
                out.append(piece)
                if to == size:
                    return out
                place = to
                piece = text[to : to + longest[to]]
                continue
            while len(piece) == 1:  # nothing fits here: mark the place and shorten the piece before
                failed[place >> 3] |= 1 << (place & 7)
                piece = out.pop()
                place -= len(piece)
            piece = piece[: shorter[piece]]

    def encode_stretch(self, text: str) -> list[int]:
        pieces = self.split(text)
        try:
            return [self.ids[p] for p in pieces]
        except KeyError:
            return [i for p in pieces for i in ([self.ids[p]] if p in self.ids else [self.byte_ids[b] for b in p.encode()])]

    def stretches(self, text: str) -> list[str]:
        return self.stretch.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def encode(self, text: str) -> list[int]:
        return [i for s in self.stretches(text) for i in self.encode_stretch(s)]

    def decode(self, ids: list[int]) -> str:
        """Join pieces and bytes. The space mark that encoding put first goes; broken characters become U+FFFD."""
        out = b"".join([self.raw[i] for i in ids])
        first = next((i for i in ids if self.raw[i]), None)
        return out[first is not None and self.pieces[first][0] == SPACE :].decode(errors="replace")

    def id_text(self, text: str) -> tuple[int, str, str]:
        """Number of ids, the ids as comma-joined text, and the text that they decode to."""
        if not text:
            return 0, "", ""
        found = self.stretches(text)
        ids = ",".join(map(self.id_texts.__getitem__, found))
        decoded = self.decode(list(map(int, ids.split(",")))) if self.uneven else "".join(found).replace(SPACE, " ")[1:]
        return ids.count(",") + 1, ids, decoded

    def _id_text(self, stretch: str) -> str:
        """The ids of a stretch as text; decodes them, and notes if they don't give the stretch again."""
        ids = self.encode_stretch(stretch)
        self.uneven |= b"".join([self.raw[i] for i in ids]) != stretch.replace(SPACE, " ").encode()
        return ",".join(map(str, ids))


@lru_cache(1)
def codec(model: bytes) -> PieceCodec:
    """The worker's codec, kept between tasks."""
    return PieceCodec(model)


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The model file's content; the folder is that in the environment variable TOKENIZER_DIR by default."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def _column(encoder: Callable[[PieceCodec, str], list], model: bytes, names: list[str], kinds: list[pa.DataType]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in slices(batches, "text"):
            rows = [encoder(own, text.as_py() or "") for text in batch.column("text")]
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            rest = [batch.column(c) for c in batch.schema.names if c != "text"]
            yield pa.RecordBatch.from_arrays([*rest, *columns], [*(c for c in batch.schema.names if c != "text"), *names])
        own.forget()

    return run


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids (array of int) and restored (whether they decode to the text) of every row of docs (doc_id, text).

    Equal to the library's encode() without begin and end ids. Null counts as
    empty and has no ids. Repeated rows and null doc_ids each return a row; other
    columns are ignored.
    """

    def both(own: PieceCodec, text: str) -> list:
        _, ids, decoded = own.id_text(text)
        return [np.fromstring(ids, np.int32, sep=","), decoded == text]

    run = _column(both, model, ["ids", "restored"], [pa.list_(pa.int32()), pa.bool_()])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, ids array<int>, restored boolean")


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """doc_id and text of every row of encoded (doc_id, ids), equal to the library's decode(). Null ids give an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(model)
        for batch in batches:
            texts = [own.decode(ids or []) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return encoded.select(F.col("doc_id").cast("long").alias("doc_id"), "ids").mapInArrow(run, "doc_id long, text string")


def encode_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of the comma-joined ids and of the decoded text, for rows as in encode_texts."""

    def digest(own: PieceCodec, text: str) -> list:
        n, ids, decoded = own.id_text(text)
        return [n, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()]

    run = _column(digest, model, ["n_tokens", "ids_sha256", "decoded_sha256"], [pa.int64(), pa.string(), pa.string()])
    kinds = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, kinds)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents, for comparing encoders and for checking the round trip."""
    return encode_digests(read(spark, data_dir, "documents"), read_model())
