"""Byte-level BPE on padded matrices.

Distinct pieces of text are sorted by length into numpy matrices with a row for each.
In every round each row merges its leftmost pair of lowest rank; pairs are found in a hash
table, and rows without a pair leave the matrix.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of
from tidemark.llm.texts import slices, units, vocabulary_file

#: How texts are split before merging; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
NONE = np.int64(1 << 40)  # rank of a pair that never merges
WIDEST = 64  # bytes of the longest piece in a matrix
CELLS = 1 << 20  # of a matrix
CACHED = 500_000  # units whose ids a worker keeps, and as many from before


class PairTable:
    """Open-addressing hash table from a pair of ids to the id of their merge."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = {
            (ranks[t[:i]] << 32) | ranks[t[i:]]: r
            for t, r in ranks.items() for i in range(1, len(t)) if t[:i] in ranks and t[i:] in ranks
        }
        self.bits = max(4, (len(pairs) * 2).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NONE, np.int64)
        keys, values = np.fromiter(pairs, np.int64, len(pairs)), np.fromiter(pairs.values(), np.int64, len(pairs))
        slot = self._slot(keys)
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]  # of keys that meet in a slot, the last stays
            done = self.keys[slot] == keys
            self.values[slot[done]] = values[done]
            keys, values, slot = keys[~done], values[~done], (slot[~done] + 1) & ((1 << self.bits) - 1)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, or NONE; padding is negative and never found."""
        keys = ((left << 32) | right).ravel()
        out = np.full(keys.shape, NONE, np.int64)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        slot = self._slot(keys[open_])
        while len(open_):
            held = self.keys[slot]
            hit = held == keys[open_]
            out[open_[hit]] = self.values[slot[hit]]
            more = ~hit & (held != -1)
            open_, slot = open_[more], (slot[more] + 1) & ((1 << self.bits) - 1)
        return out.reshape(left.shape)


class Codec:
    """Encodes and decodes texts by the ranks in a file of base64 tokens."""

    _loaded: dict[str, "Codec"] = {}

    def __init__(self, ranks: dict[bytes, int]):
        self.whole = ranks
        self.pairs = PairTable(ranks)
        self.bytes_of = dict(zip(ranks.values(), ranks))
        self.first = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.split = regex.compile(PATTERN)
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # units in use move on from here, the others go

    @classmethod
    def load(cls, path: str) -> "Codec":
        if path not in cls._loaded:
            with open(path, "rb") as f:
                cls._loaded[path] = cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, f)})
        return cls._loaded[path]

    def _merge_matrix(self, pieces: list[bytes], width: int) -> Iterator[tuple[bytes, np.ndarray]]:
        ids = np.full((len(pieces), width), -1, np.int64)
        flat = self.first[np.frombuffer(b"".join(pieces), np.uint8)]
        lengths = np.array([len(p) for p in pieces])
        ids[np.arange(width) < lengths[:, None]] = flat
        rows = np.arange(len(pieces))
        ranks = self.pairs.ranks(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            every = np.arange(len(rows))
            best = ranks[every, at]
            done = best == NONE
            for r, row in zip(rows[done], ids[done]):
                yield pieces[r], row[row >= 0]
            rows, ids, ranks, at, best = rows[~done], ids[~done], ranks[~done], at[~done], best[~done]
            if not len(rows):
                return
            every = np.arange(len(rows))
            ids[every, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), 1)  # closes the gap
            if ids.shape[1] < 2:
                yield from ((pieces[r], row) for r, row in zip(rows, ids))
                return
            columns = np.arange(ids.shape[1] - 1)
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), 1)
            inner = at < ids.shape[1] - 1
            ranks[every[inner], at[inner]] = self.pairs.ranks(ids[every[inner], at[inner]], ids[every[inner], at[inner] + 1])
            before = at > 0
            ranks[every[before], at[before] - 1] = self.pairs.ranks(ids[every[before], at[before] - 1], ids[every[before], at[before]])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """One piece of any length: a round merges all pairs of the lowest rank, left to
        right, as no pair with a merged id ranks below it. Rounds are bounded by the ranks
        met, not by the length."""
        ids = self.first[np.frombuffer(piece, np.uint8)]
        while len(ids) > 1:
            ranks = self.pairs.ranks(ids[:-1], ids[1:])
            best = ranks.min()
            if best == NONE:
                break
            at = np.flatnonzero(ranks == best)
            run = np.flatnonzero(np.diff(at, prepend=-2) > 1)  # pairs that overlap: every other one merges
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
            ids[at] = best
            ids = np.delete(ids, at + 1)
        return ids

    def _encode_pieces(self, pieces: set[bytes]) -> dict[bytes, bytes]:
        out = {p: np.array([self.whole[p]], "<u4").tobytes() for p in pieces if p in self.whole}
        rest = sorted(pieces - out.keys(), key=len)
        start = 0
        while start < len(rest) and len(rest[start]) <= WIDEST:
            width = min(WIDEST, (len(rest[start]) + 3) // 4 * 4)
            end = start
            while end < len(rest) and len(rest[end]) <= width and (end - start) * width < CELLS:
                end += 1
            out.update((p, ids.astype("<u4").tobytes()) for p, ids in self._merge_matrix(rest[start:end], width))
            start = end
        out.update((p, self._merge_long(p).astype("<u4").tobytes()) for p in rest[start:])
        return out

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = [units(t) for t in texts]
        if len(self.cache) > CACHED:
            self.older, self.cache = self.cache, {}
        new = set().union(*cut).difference(self.cache)  # goes through the units, not through the cache
        self.cache.update((u, self.older[u]) for u in new if u in self.older)
        new = new.difference(self.older)
        split = {u: [p.encode() for p in self.split.findall(u)] for u in new}
        ids = self._encode_pieces({p for pieces in split.values() for p in pieces})
        self.cache.update((u, b"".join([ids[p] for p in pieces])) for u, pieces in split.items())
        return [b"".join(map(self.cache.__getitem__, c)) for c in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _digests(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.load(path)
        for batch in batches:
            for start, part in slices(batch.column("body")):
                ids = codec.encode(part)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(part)), pa.array([len(i) // 4 for i in ids], pa.int64()),
                     pa.array([hashlib.sha256(i).hexdigest() for i in ids]), pa.array([hashlib.sha256(codec.decode(i)).hexdigest() for i in ids])],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return run


def _encoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.load(path)
        for batch in batches:
            for start, part in slices(batch.column("body")):
                ids = [np.frombuffer(i, "<u4").astype(np.int32) for i in codec.encode(part)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(start, len(part)), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return run


def _decoder(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec.load(path)
        for batch in batches:
            texts = [codec.decode(np.array(i or [], "<u4").tobytes()).decode(errors="replace") for i in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return run


def _body(docs: DataFrame, id_col: str, text: str) -> tuple[DataFrame, str]:
    body = docs.select(F.col(id_col).alias("doc_id"), text_of(text).alias("body"))
    return body, body.schema["doc_id"].dataType.simpleString()


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id and ``ids``; null and empty texts have none."""
    body, kind = _body(docs, id_col, text)
    return body.mapInArrow(_encoder(ranks), f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, ranks: str) -> DataFrame:
    """The texts of rows with ``doc_id`` and ``ids``; null ids give an empty text."""
    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(_decoder(ranks), f"doc_id {kind}, text string")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens, a digest of its ids and one of the decoded bytes."""
    body, kind = _body(read_table(spark, folder, "documents"), "doc_id", "text")
    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    return body.mapInArrow(_digests(path), f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
