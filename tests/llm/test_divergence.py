"""Divergence of sources against SQL and plain counting, and the transducer against a list."""

from __future__ import annotations

import random

import duckdb
import numpy as np
import pytest

from compare import diff
from tidemark.llm import divergence


@pytest.fixture(scope="module")
def terms():
    draw = random.Random(8)
    made = {"".join(draw.choices("abcdeé漢ß", k=draw.randint(1, 9))).encode() for _ in range(4000)}
    return sorted(made | {b"a", b"ab", b"abc", b"x" * 300})


def test_places_are_positions_in_the_sorted_list(terms):
    machine = divergence.Transducer.build(terms)
    words = terms + [b"a" * 50, b"zz", b"x" * 299, b"x" * 301, "é".encode()[:1]]
    text = np.frombuffer(b"7".join(words) + b" ", np.uint8)
    starts = np.cumsum([0] + [len(w) + 1 for w in words[:-1]])
    found, places = machine.places(text, starts)
    assert dict(zip(found.tolist(), places.tolist())) == {k: k for k in range(len(terms))}


def test_equal_suffixes_share_states():
    stems = [bytes([a, b]) for a in b"abcdefgh" for b in b"abcdefgh"]
    assert len(divergence.Transducer.build([s + b"ation" for s in stems]).final) == 8
    assert len(divergence.Transducer.build([]).final) == 1


def check(spark, rows):
    docs = spark.createDataFrame([(k, *r, 1, "x") for k, r in enumerate(rows)], "doc_id long, text string, lang string, source string, place int, count string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    assert diff(divergence.source_divergence(docs), con, divergence.SOURCE_DIVERGENCE_SQL) is None


def corpus(seed: int = 2) -> list[tuple]:
    """Made-up documents in which sources favour different words, with ties, odd rows, a language
    without terms and one with a single source."""
    draw = random.Random(seed)
    rows = []
    for k in range(400):
        source = draw.choice(["s1", "s1", "s1", "s2", "s3", None, "Ä"])
        own = [f"{source}word".replace("1", "q")] * draw.randint(0, 3)
        rows.append((" ".join(draw.choices(["The", "the", "Ünder", "ünder", "Don't", "漢字", "tie", "eit", "x" * 50], k=draw.randint(0, 30)) + own), draw.choice(["en", "fr", None]), source))
    return rows + [(None, "en", "empty"), ("", "en", "empty"), ("rare words", "la", "s1"), ("other ones", "la", "s2"), ("1 2 3", "xx", "s9")] + [("alone here", "one", "s1")] * 12


def test_equals_sql(spark):
    check(spark, corpus())


def test_split_work_gives_the_same(spark, monkeypatch):
    for name, value in {"TRANSDUCER_TERMS": 4, "PASS_BYTES": 1, "WIDTH": 3, "SPAN": 2, "HELD_COUNTS": 1, "HELD_TERMS": 3, "FITTING_TRIES": 1}.items():
        monkeypatch.setattr(divergence, name, value)
    check(spark, corpus(3))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string, source string")
    assert divergence.source_divergence(docs).count() == 0


def test_large_counts_stay_exact():
    counts = np.array([0, 7, 2**55])
    total = 2**55 + 7
    assert divergence.shares(counts, total, 3).tolist() == [1 + 10**9 * (int(c) + 2) // (total + 6) for c in counts]


def test_documents_equal_sql(spark, data_dir):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_dir}/odd/documents.parquet')")
    assert diff(divergence.audit_sources(spark, f"{data_dir}/odd"), con, divergence.SOURCE_DIVERGENCE_SQL) is None
