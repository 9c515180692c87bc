"""Packing documents into training sequences by vector best fit.

Texts become token ids; longer ones are cut. Pieces are dealt at random into blocks of a
fixed size, so that every block has the mix of the whole corpus, and each block is packed
on its own: the longest piece first, into the bin that it fits best under the limits on
tokens, documents and attention cost.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of, written
from tidemark.llm.texts import slices, vocabulary_file

SEQUENCE = 2048  # tokens of a sequence
END = 0  # id that closes every document
BLOCK = 8192  # pieces that are packed together
WEIGHTS = (1.0, 0.001, 0.001)  # of tokens, documents and attention cost in the choice of a bin
CACHED = 400_000  # words whose ids a worker keeps, and as many from before
CACHED_CHARS = 8_000_000  # of those words together: without spaces, a whole text is one word
PUNCTUATION = ".,!?;:#*$%&|()[]\"-"


class WordEncoder:
    """Ids of texts under a tokenizer that drops white space: every word is encoded once."""

    _loaded: dict[str, "WordEncoder"] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.ends = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.cache: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}  # words in use move on from here, the others go
        self.chars = 0  # of the words in the cache

    @classmethod
    def load(cls, path: str) -> "WordEncoder":
        if path not in cls._loaded:
            cls._loaded[path] = cls(path)
        return cls._loaded[path]

    def _encode_each(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.cache.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(words, found))

    def _encode_letters(self, words: list[str]) -> None:
        """Words of letters only have one last piece each, which shows where they end."""
        rest = iter(words)
        while group := list(islice(rest, 1000)):
            ids = np.array(self.tokenizer.encode(" ".join(group), add_special_tokens=False).ids, "<u4")
            stops = np.flatnonzero(self.ends[ids]) + 1
            if len(stops) != len(group):
                self._encode_each(group)
                continue
            whole, at = ids.tobytes(), [0, *(4 * stops).tolist()]
            self.cache.update((w, whole[a:b]) for w, a, b in zip(group, at, at[1:]))

    def _learn(self, words: set[str]) -> None:
        cut = {}
        for w in words:
            core = w.rstrip(PUNCTUATION)
            if core != w and core.isalpha():
                cut[w] = (core, w[len(core):])
        parts = (words - cut.keys()).union(*cut.values()).difference(self.cache)
        letters = [w for w in parts if w.isalpha()]
        self._encode_letters(letters)
        self._encode_each(list(parts.difference(letters)))
        self.cache.update((w, self.cache[a] + self.cache[b]) for w, (a, b) in cut.items())

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        cut = []
        for t in texts:
            if t.isascii() and "<|" not in t:  # special tokens are told by their case
                t = t.lower()
            # these four separate words for Python, but not for the tokenizer
            cut.append(t.split(" ") if any(c in t for c in "\x1c\x1d\x1e\x1f") else t.split())
        if len(self.cache) > CACHED or self.chars > CACHED_CHARS:
            self.older, self.cache, self.chars = self.cache, {}, 0
        new = set().union(*cut).difference(self.cache)  # goes through the words, not through the cache
        self.cache.update((w, self.older[w]) for w in new if w in self.older)
        self._learn(new.difference(self.older))
        self.chars += sum(map(len, new))
        return [b"".join(map(self.cache.__getitem__, c)) for c in cut]


def _cutter(path: str, size: int, with_ids: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = WordEncoder.load(path), np.array([END], "<u4").tobytes()
        for batch in batches:
            for start, part in slices(batch.column("body")):
                docs, pieces = [], []
                for k, ids in enumerate(encoder.encode(part)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        docs.append(start + k)
                        pieces.append((piece, at // 4, ids[at:at + 4 * size]))
                columns = [
                    batch.column("doc_id").take(pa.array(docs)),
                    pa.array([p[0] for p in pieces], pa.int32()),
                    pa.array([p[1] for p in pieces], pa.int64()),
                    pa.array([len(p[2]) // 4 for p in pieces], pa.int64()),
                    pa.array([zlib.crc32(p[2]) for p in pieces], pa.int64()),
                ]
                if with_ids:
                    columns.append(pa.array([np.frombuffer(p[2], "<u4").astype(np.int32) for p in pieces], pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    return run


def cut_documents(
    docs: DataFrame, tokenizer: str, size: int = SEQUENCE, with_ids: bool = False, id_col: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The pieces of every document: at most ``size`` ids each, the closing id included.

    Null and empty texts are one piece with the closing id alone. ``with_ids`` adds the ids.
    """
    body = docs.select(F.col(id_col).alias("doc_id"), text_of(text).alias("body"))
    kind = body.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return body.mapInArrow(_cutter(tokenizer, size, with_ids), schema)


def best_fit(demand: np.ndarray, capacity: np.ndarray, weights=WEIGHTS, rule: str = "norm") -> tuple[np.ndarray, np.ndarray]:
    """The bin of each item, and the order in which items went into bins.

    ``demand`` has a row for each item and a column for each limited quantity. An item
    goes only where all of them fit. Of those bins ``norm`` takes the one with the
    smallest weighted norm of what is left, ``dot`` the one whose free room has the
    largest weighted product with the demand.
    """
    weights = np.asarray(weights)[:, None]
    need = (demand / capacity).T
    order = np.argsort(-demand[:, 0], kind="stable")
    smallest = need[0].min() if len(demand) else 0
    bins, free, names, opened = np.empty(len(demand), np.int64), np.empty((len(capacity), len(demand))), np.empty(len(demand), np.int64), 0
    count = 0
    for k in order:
        left = free[:, :count] - need[:, k, None]
        fits = np.flatnonzero((left > -1e-9).all(axis=0))
        if len(fits):
            room = left[:, fits]
            score = (weights * room**2).sum(axis=0) if rule == "norm" else -(weights * free[:, fits] * need[:, k, None]).sum(axis=0)
            at = fits[score.argmin()]
            free[:, at] = left[:, at]
            bins[k] = names[at]
            if free[0, at] < smallest - 1e-9:  # nothing more fits: the last open bin takes the place
                count -= 1
                free[:, at], names[at] = free[:, count], names[count]
        else:
            bins[k] = opened
            if 1 - need[0, k] >= smallest - 1e-9:
                free[:, count], names[count] = 1 - need[:, k], opened
                count += 1
            opened += 1
    return bins, order


def pack(pieces: DataFrame, size: int = SEQUENCE, most_docs: int = SEQUENCE, most_attention: int = SEQUENCE**2, rule: str = "norm", block: int = BLOCK) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to written pieces with a ``length`` of at most ``size``.

    A sequence holds at most ``size`` tokens, ``most_docs`` pieces and ``most_attention``
    as the sum of squared lengths; the defaults of the last two never bind, which needs
    the fewest sequences. A piece that breaks a limit alone has a sequence of its own.
    """
    blocks = max(1, -(-pieces.count() // block))
    capacity = np.array([size, most_docs, most_attention], float)

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        length = rows["length"].to_numpy()
        bins, order = best_fit(np.stack([length, np.ones(len(length)), length.astype(float) ** 2], 1), capacity, rule=rule)
        by_bin = order[np.argsort(bins[order], kind="stable")]
        before = np.cumsum(length[by_bin]) - length[by_bin]
        first = np.diff(bins[by_bin], prepend=-1) != 0
        offset = np.empty(len(length), np.int64)
        offset[by_bin] = before - before[first][np.cumsum(first) - 1]
        return rows.assign(sequence_id=(rows["block"].to_numpy().astype(np.int64) << 32) | bins, offset=offset).drop(columns="block")

    dealt = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)).cast("int"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema) + ", sequence_id long, offset long"
    return dealt.groupBy("block").applyInPandas(fill, schema)


def pack_texts(docs: DataFrame, tokenizer: str, **limits) -> DataFrame:
    """Every piece of every document with its place in a sequence; ``limits`` are those of :func:`pack`."""
    return pack(written(cut_documents(docs, tokenizer), "pieces"), **limits)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_texts(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))
