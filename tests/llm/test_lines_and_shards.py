"""Boilerplate lines against exact site counts; shards against their laws."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import line_spread, shards

SCHEMA = "doc_id long, text string, source string, line string, size long"  # the last two clash with working columns


def corpus(seed=1, sites=40):
    """Made-up documents whose lines stand on known numbers of sites around a threshold of 10."""
    draw = random.Random(seed)
    rows = [(0, None, "s1"), (1, "", None), (2, "\n\n", "s2"), (2, "\n\n", "s2")]
    lines = {f"this shared line has number {k}": k for k in range(1, 25)}
    for line, spread in lines.items():
        for site in draw.sample(range(sites), spread):
            own = f"a line of its own {draw.random()}"
            rows.append((len(rows), "\n".join(draw.sample([f"  {line} ", own, "Read more", "Les.", "* * *", line], 6)), f"s{site}"))
    return rows


@pytest.mark.parametrize("small", [True, False])
def test_lines_on_ten_sites_go_but_in_their_first_document(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(line_spread, "small_side", lambda table: (table, False))
    rows = corpus()
    sites, first = defaultdict(set), {}
    for k, text, site in rows:
        for line in {x.strip(" ") for x in (text or "").split("\n") if any(c.isalnum() for c in x)}:
            sites[line].add(site)
            first[line] = min(first.get(line, k), k)
    want = []
    for k, text, site in rows:
        kept = [x for x in (text or "").split("\n") if len(sites[x.strip(" ")]) < 10 or first[x.strip(" ")] == k]
        want.append((k, None if text is None else "\n".join(kept)))
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = line_spread.remove_widespread_lines(docs)
    assert got.columns == [*docs.columns, "n_removed_lines"]
    assert sorted(((r.doc_id, r.text) for r in got.collect()), key=str) == sorted(want, key=str)


def check_shards(rows, texts, shards_, most):
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (k, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for k, t in texts
    )
    slots, size = defaultdict(list), defaultdict(int)
    for r in rows:
        slots[r.shard].append(r.slot)
        size[r.shard] += r.size
    assert set(slots) <= set(range(shards_))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    if most:
        mean = sum(size.values()) / shards_
        assert max(size.values()) < most * mean and min(size.values()) > (2 - most) * mean


@pytest.mark.parametrize("range_rows", [60, 1_000_000])
def test_shards_are_equal_and_gapless(spark, range_rows):
    draw = random.Random(2)
    texts = [(k, "ä" * int(draw.paretovariate(1.2) * 20)) for k in range(4000)] + [(5000 + k, "the same text") for k in range(2000)]
    docs = spark.createDataFrame([(k, t, "s", "x", 1) for k, t in texts], SCHEMA)
    check_shards(shards.shard(docs, 7, range_rows=range_rows).collect(), texts, 7, 1.05)


def test_odd_rows_and_few_rows(spark):
    texts = [(1, None), (1, None), (2, ""), (3, "x" * 100_000), (4, "y")]
    docs = spark.createDataFrame([(k, t, None, "x", 1) for k, t in texts], SCHEMA)
    check_shards(shards.shard(docs).collect(), texts, 24, None)
    assert shards.shard(docs.limit(0)).count() == 0


def test_documents_in_near_equal_shards(spark, data_dir):
    rows = shards.shard_documents(spark, f"{data_dir}/sf0.01")
    size = [r[0] for r in rows.groupBy("shard").agg({"size": "sum"}).select("sum(size)").collect()]
    assert len(size) == 24 and max(size) < 1.03 * min(size)
