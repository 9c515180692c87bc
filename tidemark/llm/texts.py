"""Cutting texts for tokenizers inside tasks."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1_000_000
_RARE_ASCII = "\t\r\x0b\x0c\x1c\x1d\x1e\x1f\0"
#: White space other than space and newline, and the mark that cuts texts.
_RARE = re.compile("[%s]" % re.escape("".join(map(chr, (
    0, 9, 11, 12, 13, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))))
_EDGE = re.compile(r"(?<=\S)(?= \S)")


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer's file; the folder is the same on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def units(text: str) -> list[str]:
    """Pre-tokens: the text cut before every single space between two visible characters.

    Byte-level tokenizers start a new match at each such space, so that encoding the
    units one by one gives the ids of the whole text. The units joined are the text.
    """
    odd = any(c in text for c in _RARE_ASCII) if text.isascii() else _RARE.search(text)
    if odd or "  " in text or " \n" in text or "\n " in text or text[:1] == " " or text[-1:] == " ":
        return _EDGE.split(text)
    return text.replace(" ", "\0 ").split("\0")


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts with at most ``limit`` bytes together, or one longer text, and where
    they start; bounds what a task holds as Python objects. Null is read as empty."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield start, [t or "" for t in column.slice(start, stop - start).to_pylist()]
        start = stop
