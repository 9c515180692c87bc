"""License notices in texts, exact and with typing errors.

A notice may have some edits. Split into one seed more than that, at least one seed stands
unharmed in every match, so exact seeds locate the candidates and only their surroundings
go through the bounded-error search of the regex library.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table, text_of

#: Phrases that name a license wherever their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Notices that are also found with a few errors.
NOTICES = {
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "licensed under the apache license": "apache",
    "apache license": "apache",
    "released under the mit license": "mit",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl",
    "creative commons attribution": "cc-by",
    "this work is dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
}
EDIT_SHARE = 0.1  # allowed edits by length
#: Bytes that belong to no word become spaces. Letters are lower-cased before.
_GAPS = bytes(b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


@dataclass(frozen=True)
class Fuzzy:
    """A notice with its seeds (and where they begin in it) and its error-tolerant pattern."""

    label: str
    size: int
    edits: int
    seeds: tuple[tuple[bytes, int], ...]
    pattern: regex.Pattern


def prepare(notice: str, label: str, share: float = EDIT_SHARE) -> Fuzzy:
    text = notice.encode()
    edits = int(len(text) * share)
    cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
    seeds = tuple((text[a:b], a) for a, b in zip(cuts, cuts[1:]))
    return Fuzzy(label, len(text), edits, seeds, regex.compile(b"(?b)(?<= )(?:%s){e<=%d}(?= )" % (regex.escape(text), edits)))


def find_fuzzy(line: bytes, notice: Fuzzy) -> list[tuple[int, int, int]]:
    """Start, end and edits of every match in a text whose words stand between single spaces."""
    windows = []
    for seed, at in notice.seeds:
        found = line.find(seed)
        while found >= 0:
            start = found - at - notice.edits - 1
            windows.append((max(0, start), start + notice.size + 2 * notice.edits + 2))
            found = line.find(seed, found + 1)
    out, last = [], 0
    for start, end in sorted(windows):
        start = max(start, last)
        if end > start and (m := notice.pattern.search(line, start, end)):
            out.append((m.start(), m.end(), sum(m.fuzzy_counts)))
            last = m.end()
    return out


def word_numbers(line: bytes, places: list[int]) -> Iterator[int]:
    """How many spaces stand before each of the rising ``places``."""
    count = last = 0
    for at in places:
        count += line.count(b" ", last, at)
        last = at
        yield count


def _scan(batches: Iterator[pa.RecordBatch], phrases: dict[str, str], notices: dict[str, str]) -> Iterator[pa.RecordBatch]:
    exact = [(b" %s " % p.encode(), label) for p, label in phrases.items()]
    fuzzy = [prepare(n, label) for n, label in notices.items()]
    place = pa.struct([("label", pa.string()), ("word", pa.int64())])
    match = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("edits", pa.int64()), ("similarity", pa.float64()), ("text", pa.string())])
    for batch in batches:
        sizes, places, matches = [], [], []
        for text in batch.column("body").to_pylist():
            words = text.encode().lower().translate(_GAPS).split()
            line = b" %s " % b" ".join(words)
            sizes.append(len(words))
            here = []
            for phrase, label in exact:
                found, at = [], line.find(phrase)
                while at >= 0:
                    found.append(at)
                    at = line.find(phrase, at + 1)
                here += [{"label": label, "word": word} for word in word_numbers(line, found)]
            places.append(here)
            near = []
            for n in fuzzy:
                found = find_fuzzy(line, n)
                ends = word_numbers(line, [at for a, b, _ in found for at in (a, b)])
                near += [
                    {"label": n.label, "first_word": first - 1, "last_word": next(ends) - 1, "edits": e,
                     "similarity": 1 - e / n.size, "text": line[a:b].decode(errors="replace")}
                    for (a, b, e), first in zip(found, ends)
                ]
            matches.append(near)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(places, pa.list_(place)), pa.array(matches, pa.list_(match))],
            ["doc_id", "n_words", "places", "matches"],
        )


def scan_notices(docs: DataFrame, id_col: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per document its id, ``n_words``, the ``places`` of exact phrases and the fuzzy ``matches``.

    Words are runs of ASCII letters and digits and of all characters beyond ASCII, with
    A-Z in lower case, and are counted from 0. A match tells its words, edits and text.
    Null and empty texts have no words and no matches.
    """
    body = docs.select(F.col(id_col).alias("doc_id"), text_of(text).alias("body"))
    kind = body.schema["doc_id"].dataType.simpleString()
    return body.mapInArrow(
        lambda batches: _scan(batches, phrases, notices),
        f"doc_id {kind}, n_words long, places array<struct<label: string, word: long>>, "
        "matches array<struct<label: string, first_word: long, last_word: long, edits: long, similarity: double, text: string>>",
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license labels, with where exact phrases stand and how sure the best match is."""
    found = scan_notices(read_table(spark, folder, "documents"))

    def joined(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    exact = F.size("places") > 0
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.word").alias("first_word"), F.array_max("places.word").alias("last_word"),
        joined(F.col("places.label")).alias("base_labels"), joined(F.concat("places.label", "matches.label")).alias("labels"),
        F.when(exact, F.lit(1.0)).otherwise(F.coalesce(F.array_max("matches.similarity"), F.lit(0.0))).alias("score"),
        "matches",
    )
