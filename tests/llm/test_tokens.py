"""Token counts, BPE ids and round trips against the tokenizer libraries."""

from __future__ import annotations

import base64
import os
import random

import numpy as np
import pytest

from tidemark.llm import byte_bpe, token_counts
from tidemark.llm.texts import units, vocabulary_file

ODD = [
    None, "", " ", "  ", "a", " a", "a ", "a  b", "a \n b", "\n\na\n", "don't they'll", "x\u00a0y\u2003z \x85 q", "\x1c a \x1c\x1cb c\x1f d", "tab\t tab \ta",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "naïve Ünïcödé 漢字かな 12345 ½²", "🙂🙂 🙂", "a" * 5000, "ab" * 3000 + " " + "xyz" * 999, "\0 a\0 b",
    "The the THE the. the, the!! the\n", " " * 300 + "z", "\u0301a \u0301b e\u0301", "l'été qu'il 's 't", "-" * 400 + "=" * 77,
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    alphabet = ["a", "b", "th", "é", "ß", " ", " ", "  ", "\n", "\t", ".", "'s", "!!", "9", "漢", "\u2009", "\x1d", "🙂", "\0"]
    return ODD + ["".join(draw.choices(alphabet, k=draw.randint(1, 200))) for _ in range(400)]


def frame(spark, texts):
    return spark.createDataFrame([(k, t, 7, "x") for k, t in enumerate(texts)], "doc_id long, text string, row int, units string")


def test_units_join_to_the_text(texts):
    assert all("".join(units(t or "")) == (t or "") for t in texts)


@pytest.mark.parametrize("common", [1, 200_000])
def test_counts_equal_the_library(spark, texts, common):
    from tokenizers import Tokenizer

    path = vocabulary_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.count_tokens(frame(spark, texts), path, common_units=common).collect()}
    assert got == {k: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for k, t in enumerate(texts)}


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts):
    import tiktoken

    path = vocabulary_file("byte_bpe_multi_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_bpe.encode(frame(spark, texts), path)
    got = {r.doc_id: r.ids for r in encoded.collect()}
    assert {k: v for k, v in got.items() if v != library.encode_ordinary(texts[k] or "")} == {}
    assert {r.doc_id: r.text for r in byte_bpe.decode(encoded, path).collect()} == {k: t or "" for k, t in enumerate(texts)}


def test_long_and_short_merging_agree():
    codec = byte_bpe.Codec.load(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    draw = random.Random(3)
    pieces = list({bytes(draw.choices(b"aeithnrs", k=draw.randint(2, 60))) for _ in range(500)})
    for piece, ids in codec._merge_matrix(pieces, 60):
        assert np.array_equal(ids, codec._merge_long(piece)), piece
